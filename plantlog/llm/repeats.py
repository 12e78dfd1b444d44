"""Exact substring deduplication: find and remove long passages that occur more than once in a corpus.

The sparse suffix array from `suffix_array` is built in buckets, one per anchor n-gram:

1. Scan the texts for anchors and count them, shuffling only hashes and positions. Each task packs the
   positions of identical contexts into one row. An anchor that occurs once cannot be part of a repeat.
2. Deduplicate the remaining contexts, so the cost of a passage does not depend on its number of copies.
3. Fetch and sort each bucket's contexts, then scan its LCP interval tree for maximal repeats.
4. Split oversized buckets by searching them again with a longer n-gram. Once the n-gram is as long
   as the window, each bucket holds a single string.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from plantlog.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    map_batches,
    map_records,
    python_values,
    slice_batches_by_bytes,
)
from plantlog.llm.corpus import (
    document_texts,
    setting,
    text_bytes,
    deduplicate_by_id,
    materialize_table,
    materialize_bucketed_table,
)
from plantlog.llm.suffix_array import (
    POSITION_BITS,
    AnchorFinder,
    Repeat,
    maximal_repeats,
)
from plantlog.operators.lookups import with_shuffle_boundary

WINDOWS_PER_CHUNK = 1 << 15
BUCKET_SIZE = 1000
SLICE_BYTES = 1 << 20
POSITIONS_PER_ROW = 1024

# A position is three int64 values: (origin, part, start).
_POSITION_BYTES = 3 * 8
# Unicode has no whitespace characters above U+3000.
_WHITESPACE_BYTES = [
    chr(code_point).encode()
    for code_point in range(0x3001)
    if chr(code_point).isspace()
]
_IS_WHITESPACE = np.array([bytes([byte]) in _WHITESPACE_BYTES for byte in range(256)])
_MULTIBYTE_WHITESPACE = re.compile(
    b"|".join(space for space in _WHITESPACE_BYTES if len(space) > 1)
)


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    bucket_size: int = BUCKET_SIZE,
    passage_size: tuple[int, int] | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once.

    Takes (doc_id, text) and returns one row per document: doc_id, n_bytes, spans (sorted start and end offsets
    of the removed ranges) and kept (the remaining UTF-8 bytes). All occurrences are removed, including those
    that overlap or share a document. Repeats never cross documents. Null and empty texts yield empty output.
    Rows are deduplicated by id, null ids are dropped, other columns are ignored, and empty input yields no rows.
    `bucket_size` limits the number of suffixes sorted together and does not affect the result.

    Passing `passage_size` as (bytes, words) adds `passages`: the spans covered by repeats that reach either
    threshold. These show what `strip_repeated_text` would remove at that size and affect no other column.
    """
    texts = materialize_bucketed_table(document_texts(docs), "doc_id", "texts")
    deduplicated = (
        texts.join(
            _find_repeated_spans(texts, min_length, bucket_size), "doc_id", "left"
        )
        .withColumn("spans", F.coalesce("spans", F.array()))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            "spans",
            _text_outside_spans(bytes).alias("kept"),
        )
    )
    if passage_size is None:
        return deduplicated
    passage_bytes, passage_words = passage_size
    passages = _find_repeated_spans(
        texts, passage_bytes, bucket_size, passage_words
    ).withColumnRenamed("spans", "passages")
    return deduplicated.join(passages, "doc_id", "left").withColumn(
        "passages", F.coalesce("passages", F.array())
    )


def strip_repeated_text(
    docs: DataFrame, min_length: int = 400, min_words: int | None = None
) -> DataFrame:
    """Strip the spans found by `remove_repeats` from `text`, preserving all columns of `docs`.

    If `min_words` is set, also remove repeated passages of that many whole words, regardless of byte length.
    Words are separated by whitespace, which must match exactly between occurrences.
    Characters split by a span boundary are removed. Texts without repeats, including nulls, are unchanged.
    """
    rows = materialize_bucketed_table(
        deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row")),
        "doc_id",
        "texts",
    )
    texts = rows.select("doc_id", "row.text").select("doc_id", text_bytes())
    spans = _find_repeated_spans(texts, min_length, BUCKET_SIZE, min_words)
    text_to_strip = F.when(F.col("spans").isNotNull(), F.col("row.text").cast("binary"))
    rows = rows.join(spans, "doc_id", "left").withColumn("text", text_to_strip)
    stripped_text = _text_outside_spans(
        lambda segment: segment.decode(errors="ignore").encode()
    ).cast("string")
    return rows.select(
        F.col("row")
        .withField("text", F.coalesce(stripped_text, "row.text"))
        .alias("row")
    ).select("row.*")


def _find_repeated_spans(
    texts: DataFrame, min_length: int, bucket_size: int, min_words: int | None = None
) -> DataFrame:
    """Return (doc_id, spans) for each document that contains a repeat."""
    spans = find_occurrences(texts, min_length, bucket_size, cover_only=True).drop(
        "repeat"
    )
    if min_words is not None:
        spans = spans.unionByName(_find_short_repeats(texts, min_words, min_length))
    span_bounds = F.struct(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).alias("span")
    merged_spans = (
        with_span_groups(spans, ["doc_id"]).groupBy("doc_id", "run").agg(span_bounds)
    )
    return materialize_table(
        merged_spans.groupBy("doc_id").agg(
            F.sort_array(F.collect_list("span")).alias("spans")
        ),
        "spans",
    )


def _find_short_repeats(texts: DataFrame, min_words: int, byte_limit: int) -> DataFrame:
    """Return (doc_id, start, end) spans covering repeated windows of `min_words` words under `byte_limit` bytes.

    The suffix array finds all longer windows. Windows are compared by a 128-bit hash. Overlapping occurrences
    of a window are merged immediately, so a periodic text produces at most one row per word in its period.
    """
    if min_words < 1:
        raise ValueError(f"min_words is out of range: {min_words}")

    def hash_windows(records):
        for doc_id, text in records:
            normalized = (
                text
                if text.isascii()
                else _MULTIBYTE_WHITESPACE.sub(lambda match: b" " * len(match[0]), text)
            )
            is_space = _IS_WHITESPACE.take(
                np.frombuffer(b" " + normalized + b" ", np.uint8)
            )
            word_bounds = np.flatnonzero(is_space[1:] != is_space[:-1])
            ends = word_bounds[2 * min_words - 1 :: 2]
            starts = word_bounds[: 2 * len(ends) : 2]
            is_short, spans_by_digest = ends - starts < byte_limit, defaultdict(list)
            for start, end in zip(starts[is_short].tolist(), ends[is_short].tolist()):
                spans = spans_by_digest[xxh3_128_digest(text[start:end])]
                if spans and start <= spans[-1][1]:
                    spans[-1] = spans[-1][0], end, spans[-1][2] + 1
                else:
                    spans.append((start, end, 1))
            yield from (
                (doc_id, digest, *span)
                for digest, spans in spans_by_digest.items()
                for span in spans
            )

    schema = "doc_id long, digest binary, start long, end long, copies long"
    windows = materialize_table(
        map_records(texts, hash_windows, schema, 4096), "windows"
    )
    repeated = (
        windows.groupBy("digest")
        .agg(F.sum("copies").alias("total"))
        .filter("total > 1")
    )
    return windows.join(
        materialize_table(repeated.select("digest"), "repeated"), "digest"
    ).drop("digest", "copies")


def with_span_groups(spans: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Add a `run` column that groups overlapping or adjacent spans with the same keys (gaps and islands)."""
    window_spec = Window.partitionBy(*partition_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = spans.withColumn(
        "gap", F.when(F.col("start") <= prev_max_end, 0).otherwise(1)
    )
    return gaps.withColumn("run", F.sum("gap").over(window_spec))


def find_occurrences(
    texts: DataFrame, min_length: int, bucket_size: int, cover_only: bool
) -> DataFrame:
    """Return (doc_id, start, end, repeat) per occurrence, or far fewer spans over the same bytes if `cover_only`."""
    if not 1 <= min_length <= (1 << POSITION_BITS) - WINDOWS_PER_CHUNK:
        raise ValueError(f"min_length is out of range: {min_length}")
    # Chunks overlap so that each window is fully contained in exactly one chunk.
    offsets = F.sequence(
        F.lit(0).cast("long"), F.length("text") - min_length, F.lit(WINDOWS_PER_CHUNK)
    )
    chunks = (
        texts.filter(F.length("text") >= min_length)
        .select(
            F.col("doc_id").alias("origin"), F.explode(offsets).alias("part"), "text"
        )
        .withColumn(
            "text",
            F.substring(
                "text",
                (F.col("part") + 1).cast("int"),
                WINDOWS_PER_CHUNK + min_length - 1,
            ),
        )
        .withColumn("copies", F.lit(1))
    )
    ngram_sizes = sorted(
        {-(-min_length // 3), min_length - min_length // 25, min_length}
    )
    spans = _find_repeat_spans(chunks, min_length, ngram_sizes, bucket_size, cover_only)
    return spans.selectExpr(
        "origin AS doc_id", "part + start AS start", "part + end AS end", "repeat"
    )


def _find_repeat_spans(
    texts: DataFrame,
    window_size: int,
    ngram_sizes: list[int],
    bucket_size: int,
    cover_only: bool,
) -> DataFrame:
    """Return (origin, part, start, end, repeat) for texts keyed by (origin, part), each counted `copies` times."""
    anchors = materialize_table(
        _extract_anchor_contexts(texts, window_size, ngram_sizes[0]), "anchors"
    )
    needs_split = (
        (F.count("*") > bucket_size)
        & (F.min("context") != F.max("context"))
        & F.lit(len(ngram_sizes) > 1)
    )
    buckets = anchors.groupBy("bucket").agg(
        F.sum("copies").alias("total"), needs_split.alias("crowded")
    )
    repeated_anchors = materialize_table(
        anchors.join(
            materialize_table(buckets.filter("total > 1").drop("total"), "buckets"),
            "bucket",
        ),
        "shared",
    )

    # A context's bytes can be read from any of its occurrences.
    representative_cols = [
        F.first(name).alias(name)
        for name in ("origin", "part", "start", "length", "anchor", "crowded")
    ]
    distinct_contexts = repeated_anchors.groupBy("bucket", "context").agg(
        F.least(F.sum("copies"), F.lit(2)).alias("copies"), *representative_cols
    )
    context_texts = (
        distinct_contexts.join(texts.drop("copies"), ["origin", "part"])
        .withColumn("text", F.expr("substring(text, start + 1, length)"))
        .selectExpr(
            "bucket AS origin", "context AS part", "text", "copies", "anchor", "crowded"
        )
    )
    # Avoid shuffling texts already bucketed by origin, even though there is a second join key.
    with setting(
        texts.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    ):
        contexts = materialize_table(context_texts, "contexts")

    spans = _scan_buckets(
        contexts.filter("NOT crowded").drop("crowded"), window_size, cover_only
    )
    oversized_buckets = contexts.filter("crowded").drop("anchor", "crowded")
    if not oversized_buckets.isEmpty():
        sub_bucket_spans = _find_repeat_spans(
            oversized_buckets, window_size, ngram_sizes[1:], bucket_size, cover_only
        )
        if cover_only:
            sub_bucket_spans = with_shuffle_boundary(
                sub_bucket_spans.groupBy("origin", "part").agg(
                    F.min("start"), F.max("end"), F.lit(None)
                )
            )
        spans = spans.union(sub_bucket_spans)
    spans = spans.toDF("bucket", "context", "first", "last", "repeat")
    return _expand_to_positions(
        repeated_anchors.join(spans, ["bucket", "context"]), cover_only
    )


def _extract_anchor_contexts(
    texts: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Return the distinct contexts per `slice` of texts, with their first position and any others packed in `more`."""

    def extract_contexts(batches):
        finder = AnchorFinder(window_size, ngram_size, WINDOWS_PER_CHUNK + window_size)
        for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
            anchors_per_text, hashes = [], []
            for text in python_values(batch["text"]):
                anchors_per_text.append(anchors := finder.find(text))
                hashes += [
                    xxh3_64_intdigest(text[start:end])
                    for start, end in zip(anchors[1].tolist(), anchors[3].tolist())
                ]
            counts, context_hashes = [
                len(anchors[0]) for anchors in anchors_per_text
            ], np.array(hashes, np.uint64).view(np.int64)
            origins, parts, copies = (
                np.repeat(batch[name], counts) for name in ("origin", "part", "copies")
            )
            buckets, starts, anchor_positions, ends = map(
                np.concatenate, zip(*anchors_per_text)
            )

            order = np.argsort(context_hashes)
            is_row_start = np.arange(len(order)) % POSITIONS_PER_ROW == 0
            is_row_start[1:] |= (np.diff(context_hashes[order]) != 0) | (
                np.diff(buckets[order]) != 0
            )
            row_starts = np.flatnonzero(is_row_start)
            extra_positions = np.column_stack([origins, parts, starts])[
                order[~is_row_start]
            ].ravel()
            packed_positions = build_binary_array(
                extra_positions,
                (np.append(row_starts, len(order)) - np.arange(len(row_starts) + 1))
                * _POSITION_BYTES,
            )
            fields = (
                origins,
                parts,
                starts,
                buckets,
                context_hashes,
                ends - starts,
                anchor_positions - starts,
            )
            totals = np.add.reduceat(copies[order], row_starts)
            yield *(
                field[order[row_starts]] for field in fields
            ), packed_positions, totals, np.full(len(row_starts), origins[0] ^ parts[0])

    base_schema = "origin long, part long, start int, bucket long, context long, length int, anchor int"
    return map_batches(
        texts, extract_contexts, f"{base_schema}, more binary, copies int, slice long"
    )


def _expand_to_positions(context_spans: DataFrame, cover_only: bool) -> DataFrame:
    """Expand each context-relative span (`first` to `last`) into one span per position of that context.

    With `cover_only`, repartition by slice first so that spans can be merged as they are generated.
    """

    def unpack_positions(batches):
        for batch in slice_batches_by_bytes(batches, SLICE_BYTES, "more"):
            packed_positions, offsets = flatten_binary_array(batch["more"])
            row_indices = np.arange(batch.num_rows)
            source_rows = np.append(
                row_indices, np.repeat(row_indices, np.diff(offsets) // _POSITION_BYTES)
            )
            first_positions = np.column_stack(
                [batch[name] for name in ("origin", "part", "start")]
            )
            origins, parts, starts = np.vstack(
                [first_positions, packed_positions.view(np.int64).reshape(-1, 3)]
            ).T
            spans = (
                origins,
                parts,
                *(
                    starts + batch[bound].to_numpy()[source_rows]
                    for bound in ("first", "last")
                ),
            )
            spans = _merge_spans(*spans) if cover_only else spans
            yield *spans, (
                pa.nulls(len(spans[0]), batch["repeat"].type)
                if cover_only
                else batch["repeat"].take(source_rows)
            )

    context_spans = context_spans.select(
        "slice", "origin", "part", "start", "more", "first", "last", "repeat"
    )
    if cover_only:
        context_spans = context_spans.repartition("slice").sortWithinPartitions("slice")
    schema = "origin long, part long, start int, end int, repeat struct<origin: long, number: int>"
    return map_batches(context_spans, unpack_positions, schema)


def _merge_spans(
    origins: np.ndarray, parts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each text."""
    order = np.lexsort((starts, parts, origins))
    origins = origins[order]
    parts = parts[order]
    starts = starts[order]
    ends = ends[order]
    # Offset each text into a disjoint range so that one running maximum works for all texts.
    text_offsets = np.append(
        0, np.cumsum((np.diff(origins) != 0) | (np.diff(parts) != 0))
    ) << (POSITION_BITS + 1)
    group_starts = np.flatnonzero(
        np.append(
            True,
            (text_offsets + starts)[1:]
            > np.maximum.accumulate(text_offsets + ends)[:-1],
        )
    )
    return (
        origins[group_starts],
        parts[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )


def _scan_buckets(contexts: DataFrame, window_size: int, cover_only: bool) -> DataFrame:
    iter_spans = _iter_covering_spans if cover_only else _iter_occurrences

    def scan_partition(records):
        for bucket, rows in groupby(records, itemgetter(0)):
            # Two copies of a context are enough to detect all its repeats.
            entries = [
                (context_hash, text, anchor)
                for _, context_hash, text, copies, anchor in rows
                for _ in range(copies)
            ]
            repeats = maximal_repeats([entry[1:] for entry in entries], window_size)
            distinct_spans = {
                (*entries[member][::2], left_length, right_length, repeat_id)
                for member, left_length, right_length, repeat_id in iter_spans(repeats)
            }
            for (
                context_hash,
                anchor,
                left_length,
                right_length,
                repeat_id,
            ) in distinct_spans:
                yield bucket, context_hash, anchor - left_length, anchor + right_length, repeat_id

    partitioned = contexts.repartition("origin").sortWithinPartitions("origin", "part")
    spans = map_records(
        partitioned,
        scan_partition,
        "origin long, part long, start int, end int, number int",
        4096,
    )
    return spans.withColumn("repeat", F.struct("origin", "number")).drop("number")


def _iter_occurrences(repeats: Iterator[Repeat]) -> Iterator[tuple[int, int, int, int]]:
    """Yield (member, left_length, right_length, repeat_id) for every occurrence."""
    for repeat_id, (left_length, right_length, members) in enumerate(repeats):
        for member in members:
            yield member, left_length, right_length, repeat_id


def _iter_covering_spans(
    repeats: Iterator[Repeat],
) -> Iterator[tuple[int, int, int, int]]:
    """Yield one covering span per member. Its repeats all meet at its anchor, so their union is contiguous."""
    extents = {}
    for left_length, right_length, members in repeats:
        for member in members:
            max_left, max_right = extents.get(member, (0, 0))
            extents[member] = max(left_length, max_left), max(right_length, max_right)
    return (
        (member, left_length, right_length, 0)
        for member, (left_length, right_length) in extents.items()
    )


def _text_outside_spans(clean_segment: Callable[[bytes], bytes]) -> Column:
    """Concatenate the segments of `text` outside `spans`, applying `clean_segment` to each."""

    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(span[bound] for span in spans for bound in ("start", "end")),
            len(text),
        ]
        return b"".join(
            clean_segment(text[start:end])
            for start, end in zip(bounds[::2], bounds[1::2])
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(python_values(texts), spans.to_pylist())
        return pa.array(
            [
                remove_spans(text, text_spans) if text_spans else text
                for text, text_spans in pairs
            ],
            pa.binary(),
        )

    return remove_spans_udf("text", "spans")
