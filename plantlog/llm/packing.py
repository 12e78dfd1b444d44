"""Pack documents into fixed-length training sequences, splitting only those that exceed the capacity."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.llm.batches import map_batches, expand_ranges
from plantlog.llm.corpus import document_texts, materialize_table
from plantlog.llm.ordering import shuffled_running_total
from plantlog.llm.packing_plan import best_fit, fix_dominant_sets
from plantlog.llm.tokenizing import DocumentEncoder

_SLOT_INT_FIELDS = ("length", "first_rank", "end_rank", "each", "sequence", "place")
_SLOT_TYPE = pa.struct(
    {**dict.fromkeys(_SLOT_INT_FIELDS, pa.int64()), "dominant": pa.bool_()}
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Pack (doc_id, text) into sequences of at most `capacity` tokens, heuristically minimising their number.

    Returns one row per piece: doc_id, piece, start (token offset in the document), length, ids
    (little-endian u32 bytes), ids_crc32, sequence_id, offset, and dominant (whether the Martello-Toth
    reduction fixed its sequence). `eos_id` is appended to every document, so a null or empty text has
    length 1. Only documents longer than `capacity` are split: the first piece may be shorter and the rest
    are full length. Rows with a null id are dropped, duplicate ids count once, other columns are ignored,
    and empty input returns no rows.
    """
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_file, eos_id)

    def tokenize_and_split(batches):
        for doc_ids, doc_lengths, token_ids in encoder.encode(batches):
            piece_counts = -(-doc_lengths // capacity)
            piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
                + piece_indices * capacity
            )
            sizes = np.minimum(ends, capacity)
            payloads = [
                piece.tobytes() for piece in np.split(token_ids, np.cumsum(sizes)[:-1])
            ]
            yield np.repeat(
                doc_ids, piece_counts
            ), piece_indices, ends - sizes, sizes, payloads, list(
                map(zlib.crc32, payloads)
            )

    schema = (
        "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"
    )
    return place_pieces(
        materialize_table(
            map_batches(document_texts(docs), tokenize_and_split, schema), "pieces"
        ),
        capacity,
        seed,
    )


def place_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add sequence_id, offset and dominant to unique (doc_id, piece) rows with a `length` from 1 to `capacity`.

    The corpus is packed globally rather than per partition. Only the length histogram, at most
    `capacity` rows, is collected to the driver. Pieces of equal length are then ranked in a seeded
    random order to break ties, and assigned to slots by rank.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    # Safe to broadcast: the plan has a few patterns per length, so its size is bounded by the capacity.
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(_build_slot_table(histogram)).alias("slot")
    )
    with_amount = pieces.withColumn("amount", F.lit(1))
    ranked = shuffled_running_total(
        with_amount, "length", ["doc_id", "piece"], int(histogram.sum()), seed
    ).alias("item")
    join_condition = F.expr(
        "item.length = slot.length AND before >= first_rank AND before < end_rank"
    )
    return ranked.join(slots, join_condition).select(
        *(f"item.{name}" for name in pieces.columns),
        F.expr("sequence + (before - first_rank) DIV each").alias("sequence_id"),
        F.expr("place + (before - first_rank) % each * item.length").alias("offset"),
        "dominant",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output by sequence_id into doc_ids, their start offsets, and token ids as bytes."""
    members = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(members)
        .select(
            "sequence_id",
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def _build_slot_table(histogram: np.ndarray) -> pa.Table:
    """Build one row per run of each packing pattern, with its rank range and its first piece's sequence and offset."""
    fixed_patterns, remaining = fix_dominant_sets(histogram)
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern_index, (runs, num_sequences) in enumerate(
        [*fixed_patterns, *best_fit(remaining)]
    ):
        offset = 0
        for length, pieces_per_sequence in runs:
            end_rank = next_rank[length] + pieces_per_sequence * num_sequences
            slots.append(
                (
                    length,
                    next_rank[length],
                    end_rank,
                    pieces_per_sequence,
                    sequence_id,
                    offset,
                    pattern_index < len(fixed_patterns),
                )
            )
            next_rank[length] = end_rank
            offset += pieces_per_sequence * length
        sequence_id += num_sequences
    return pa.Table.from_struct_array(pa.array(slots, _SLOT_TYPE))
