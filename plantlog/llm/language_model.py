"""Train a word-level recurrent language model on a corpus and score whole documents with it.

The `gru` network predicts symbols. The most frequent words each get their own symbol, and all other words
are hashed into buckets by suffix. Within a symbol, a word's probability is proportional to its smoothed count
in the training corpus, with one extra entry for out-of-vocabulary words. The model is therefore a normalized
distribution over a vocabulary that grows with the corpus and remains a distributed table.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.llm.batches import (
    flatten_binary_array,
    map_batches,
    slice_batches_by_bytes,
)
from plantlog.llm.corpus import text_bytes, deduplicate_by_id, materialize_table
from plantlog.llm.gru import NUM_SYMBOLS, initial_weights, log_likelihoods, train

SMOOTHING = 0.1
BLOCK_BYTES = 8 << 20
# A prime close to NUM_SYMBOLS / 2.
SUFFIX_BUCKETS = 509
SUFFIX_BYTES = 3
LEARNING_RATE = 0.03
# Weight deltas are summed as integer multiples of this unit, so the result is independent of task order.
WEIGHT_DELTA_UNIT = 2.0**-16
# Text is lowercased, so this marker cannot collide with a real word.
END_WORD = b"END"

_BLOCK_SCHEMA = """block long, doc_ids array<long>, lengths array<long>, training array<boolean>,
    words array<binary>, counts array<int>, tokens binary"""


class Alphabet(NamedTuple):
    """Symbol ids for the `frequent` words followed by the suffix buckets, and each symbol's smoothed count."""

    frequent: list[bytes]
    numbers: np.ndarray
    masses: np.ndarray

    def symbols(self, words: pa.Array) -> np.ndarray:
        indices = (
            pc.index_in(words, pa.array(self.frequent, words.type))
            .fill_null(-1)
            .to_numpy()
        )
        return self.numbers[
            np.where(indices < 0, _hash_suffixes(words) - SUFFIX_BUCKETS, indices)
        ]


class LanguageModel(NamedTuple):
    """A trained model. Only `vocabulary`, a table of (word, count), grows with the corpus."""

    vocabulary: DataFrame
    n_tokens: int
    n_words: int
    alphabet: Alphabet
    weights: np.ndarray


def build_token_blocks(docs: DataFrame, training: Column | None = None) -> DataFrame:
    """Tokenize (doc_id, text) once for both training and scoring. `training` flags the rows to train on.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with `END_WORD`; null or empty
    text yields only that marker. Documents are stored in dictionary-encoded blocks of a few megabytes,
    so later steps shuffle a block's vocabulary rather than its tokens. Rows with a null id are dropped,
    the rest are deduplicated by id, and other columns are ignored.
    """

    def tokenize_batches(batches):
        for batch in slice_batches_by_bytes(batches, BLOCK_BYTES):
            texts = pc.ascii_lower(batch["text"].cast(pa.binary()).view(pa.string()))
            terminated = pc.ascii_ltrim_whitespace(
                pc.binary_join_element_wise(texts, END_WORD.decode(), " ")
            )
            words = pc.ascii_split_whitespace(terminated)
            lengths = pc.list_value_length(words).to_numpy()
            encoded = words.flatten().dictionary_encode()
            doc_ids = batch["doc_id"].to_numpy()
            is_training = batch["training"].to_numpy(zero_copy_only=False)
            tokens = encoded.indices.to_numpy().astype("<i4")
            counts = np.bincount(
                tokens[np.repeat(is_training, lengths)],
                minlength=len(encoded.dictionary),
            )
            list_columns = (
                doc_ids,
                lengths,
                is_training,
                encoded.dictionary.view(pa.binary()),
                counts,
            )
            yield doc_ids[:1], *(
                pa.ListArray.from_arrays([0, len(values)], values)
                for values in list_columns
            ), [tokens.tobytes()]

    is_training = (
        F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    )
    texts = deduplicate_by_id(docs).select(
        "doc_id", text_bytes(), is_training.alias("training")
    )
    return materialize_table(
        map_batches(texts, tokenize_batches, _BLOCK_SCHEMA), "token-blocks"
    )


def train_language_model(
    blocks: DataFrame, sync_rounds: int = 3, seed: int = 0
) -> LanguageModel:
    """Count words and train the network for one epoch on the training documents from `build_token_blocks`.

    Blocks are hash-partitioned into `sync_rounds` shards. Blocks in a shard train in parallel from the same
    weights, and their deltas are averaged before the next round. The weights therefore depend slightly on
    input partitioning; the counts do not. Without training documents, all symbols are equally likely.
    """
    word_counts = (
        blocks.select(F.inline(F.arrays_zip("words", "counts")))
        .toDF("word", "count")
        .filter("count > 0")
    )
    vocabulary = materialize_table(
        word_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    suffix_bucket = F.expr(
        f"bigint(conv(hex(substring(word, -{SUFFIX_BYTES})), 16, 10)) % {SUFFIX_BUCKETS}"
    )
    bucket_totals = np.zeros((SUFFIX_BUCKETS, 2), np.int64)
    for bucket, *counts in (
        vocabulary.groupBy(suffix_bucket).agg(F.sum("count"), F.count("*")).collect()
    ):
        bucket_totals[bucket] = counts
    top_words = vocabulary.orderBy(
        F.col("word") != F.lit(END_WORD), F.desc("count"), "word"
    ).take(NUM_SYMBOLS - SUFFIX_BUCKETS)
    alphabet = _build_alphabet(
        {END_WORD: 0} | {bytes(word): count for word, count in top_words}, bucket_totals
    )

    weights = initial_weights(alphabet.masses, seed)
    for shard in range(sync_rounds):
        shard_blocks = blocks.filter(
            F.pmod(F.xxhash64(F.lit(seed), "block"), sync_rounds) == shard
        )
        weights = weights + _mean_weight_delta(shard_blocks, alphabet, weights)
    return LanguageModel(
        vocabulary, *bucket_totals.sum(axis=0).tolist(), alphabet, weights
    )


def score_documents(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document from `build_token_blocks` in full, without truncation.

    Returns doc_id, n_tokens, n_known (tokens seen in training), score (the model's log10 probability) and
    base_score (the smoothed unigram baseline). Identical texts get equal scores; empty input returns no rows.
    """
    alphabet, weights = model.alphabet, model.weights
    total_mass = model.n_tokens + SMOOTHING * (model.n_words + 1)

    def score_batches(batches):
        for block in _rows(batches):
            lengths, tokens = block["lengths"].to_numpy(), block["tokens"]
            symbols = alphabet.symbols(block["words"])
            counts = np.zeros(len(symbols))
            if block["places"] is not None:
                counts[block["places"].to_numpy()] = block["counts"].to_numpy()
            word_stats = (
                (counts > 0).astype(np.int64),
                np.log10(counts + SMOOTHING),
                np.log10(alphabet.masses[symbols]),
            )
            starts = np.cumsum(lengths) - lengths
            n_known, log_counts, log_masses = (
                np.add.reduceat(values[tokens], starts) for values in word_stats
            )
            gru_scores = log_likelihoods(weights, symbols[tokens], lengths) / math.log(
                10
            )
            base_scores = log_counts - lengths * math.log10(total_mass)
            yield block[
                "doc_ids"
            ].to_numpy(), lengths, n_known, base_scores, gru_scores + log_counts - log_masses

    known_words = blocks.select(
        "block", F.posexplode("words").alias("place", "word")
    ).join(model.vocabulary, "word")
    counts = known_words.groupBy("block").agg(
        *(F.collect_list(name).alias(f"{name}s") for name in ("place", "count"))
    )
    blocks_with_counts = (
        blocks.drop("training", "counts")
        .join(materialize_table(counts, "word-counts"), "block", "left")
        .drop("block")
    )
    return map_batches(
        blocks_with_counts,
        score_batches,
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Return each word's last `SUFFIX_BYTES` bytes as an integer, modulo `SUFFIX_BUCKETS`."""
    data, offsets = flatten_binary_array(words)
    suffixes = np.zeros(len(words), np.int64)
    for offset_from_end in range(SUFFIX_BYTES, 0, -1):
        positions = offsets[1:] - offset_from_end
        suffixes = 256 * suffixes + data.take(positions, mode="clip") * (
            positions >= offsets[:-1]
        )
    return suffixes % SUFFIX_BUCKETS


def _build_alphabet(top_words: dict[bytes, int], bucket_totals: np.ndarray) -> Alphabet:
    """Assign symbol ids by descending mass, so each class holds symbols of similar frequency. The end symbol gets id 0."""
    masses = np.zeros(NUM_SYMBOLS)
    bucket_masses = masses[-SUFFIX_BUCKETS:]
    bucket_masses[:] = bucket_totals[:, 0] + SMOOTHING * (bucket_totals[:, 1] + 1)
    for index, (count, bucket) in enumerate(
        zip(top_words.values(), _hash_suffixes(pa.array(list(top_words))))
    ):
        masses[index] = count + SMOOTHING
        bucket_masses[bucket] -= masses[index] if count else 0
    order = np.append(0, 1 + np.argsort(-masses[1:], kind="stable"))
    return Alphabet(list(top_words), np.argsort(order).astype(np.int16), masses[order])


def _mean_weight_delta(
    blocks: DataFrame, alphabet: Alphabet, weights: np.ndarray
) -> np.ndarray:
    """Train on each block and return the token-weighted mean delta of `weights`, aggregated per task and then globally."""

    def train_partition(batches):
        delta_sum = np.zeros(len(weights), np.int64)
        n_tokens = 0
        for block in _rows(batches):
            is_training = np.repeat(
                block["training"].to_numpy(zero_copy_only=False),
                block["lengths"].to_numpy(),
            )
            symbols = alphabet.symbols(block["words"])[block["tokens"][is_training]]
            if len(symbols):
                delta = train(weights, symbols, LEARNING_RATE) - weights
                delta_sum += np.rint(delta * (len(symbols) / WEIGHT_DELTA_UNIT)).astype(
                    np.int64
                )
                n_tokens += len(symbols)
        if n_tokens:
            yield np.arange(len(weights)), delta_sum, np.full(len(weights), n_tokens)

    training_input = blocks.select("lengths", "training", "words", "tokens")
    deltas = map_batches(
        training_input, train_partition, "place int, change long, n_tokens long"
    )
    total_delta = (
        F.sum(F.col("change").cast("decimal(28)")).cast("double") * WEIGHT_DELTA_UNIT
    )
    means = (
        deltas.groupBy("place")
        .agg((total_delta / F.sum("n_tokens")).alias("mean"))
        .toArrow()
    )
    mean_delta = np.zeros_like(weights)
    mean_delta[means["place"].to_numpy()] = means["mean"].to_numpy()
    return mean_delta


def _rows(batches):
    """Yield each block as a dict of Arrow arrays, with `tokens` as NumPy indices into its words."""
    for batch in batches:
        for row in range(batch.num_rows):
            list_columns = {
                name: batch[name][row].values
                for name in batch.schema.names
                if name != "tokens"
            }
            yield {
                **list_columns,
                "tokens": np.frombuffer(batch["tokens"][row].as_buffer(), "<i4"),
            }
