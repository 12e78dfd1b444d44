"""Find the maximal repeats in a corpus and list all their occurrences."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.llm.batches import python_values
from plantlog.llm.corpus import (
    document_texts,
    materialize_table,
    materialize_bucketed_table,
)
from plantlog.llm.repeats import BUCKET_SIZE, find_occurrences, with_span_groups
from plantlog.llm.suffix_array import common_prefix

INITIAL_FLANK_BYTES = 64
FLANK_GROWTH = 16


def find_repeat_groups(
    docs: DataFrame, min_length: int = 400, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Extend each repeated substring of `min_length` bytes to the maximal repeat shared by all its occurrences.

    Returns one row per repeat and occurrence: the repeat key (first_doc_id, first_start, length),
    n_occurrences, doc_id and start. No repeat can be extended on either side without losing an occurrence.
    Together they cover exactly the spans from `remove_repeats`, and edge-case rows are handled the same way.
    """
    texts = materialize_bucketed_table(document_texts(docs), "doc_id", "texts")
    pending = _merge_overlapping_repeats(
        materialize_table(
            find_occurrences(texts, min_length, bucket_size, cover_only=False),
            "occurrences",
        )
    )
    finished = pending.limit(0)
    flank_bytes = INITIAL_FLANK_BYTES
    while not pending.isEmpty():
        extended = materialize_table(
            _extend_repeats(pending, texts, flank_bytes), "grown"
        )
        finished = finished.unionByName(extended.filter("NOT open").drop("open"))
        pending = extended.filter("open").drop("open")
        flank_bytes = flank_bytes * FLANK_GROWTH
    return finished.distinct()


def _merge_overlapping_repeats(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping fragments of a long repeat, found by neighbouring anchors, if their occurrence layouts match."""
    first_occurrences = materialize_table(
        occurrences.groupBy("repeat").agg(
            F.min(F.struct("doc_id", "start", "end")).alias("first")
        ),
        "firsts",
    )
    layout_hash = F.bit_xor(
        F.xxhash64("doc_id", F.col("start") - F.col("first.start"))
    ).alias("layout")
    fragments = (
        occurrences.join(first_occurrences, "repeat")
        .groupBy("repeat", "first")
        .agg(layout_hash, F.count("*").alias("n_occurrences"))
    )
    group_keys = ["doc_id", "layout", "n_occurrences"]
    merged = (
        with_span_groups(
            fragments.select("repeat", "first.*", "layout", "n_occurrences"), group_keys
        )
        .groupBy(*group_keys, "run")
        .agg(
            F.min_by("repeat", "start").alias("repeat"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .selectExpr(
            "repeat",
            "doc_id first_doc_id",
            "start first_start",
            "end - start length",
            "n_occurrences",
        )
    )
    return materialize_table(
        merged.join(occurrences, "repeat").drop("repeat", "end"), "stitched"
    )


def _extend_repeats(
    occurrences: DataFrame, texts: DataFrame, flank_bytes: int
) -> DataFrame:
    """Extend each repeat by up to `flank_bytes` on both sides, setting `open` if it may extend further.

    Fragment merging stops at a nested repeat that has additional occurrences. The common prefix of all flanks
    equals that of their minimum and maximum, so it can be computed without collecting each group.
    """
    repeat_keys = ["first_doc_id", "first_start", "length"]
    # Hex-encode the bytes so that they can be reversed as a string.
    flank_cols = {
        "back": F.expr(
            f"reverse(hex(substring(text, greatest(start - {flank_bytes}, 0) + 1, least(start, {flank_bytes}))))"
        ),
        "ahead": F.expr(f"hex(substring(text, start + length + 1, {flank_bytes}))"),
    }
    flanks = occurrences.join(texts, "doc_id").withColumns(flank_cols)
    match_lengths = flanks.groupBy(*repeat_keys).agg(
        *(
            _count_matching_bytes(F.min(side), F.max(side)).alias(side)
            for side in flank_cols
        )
    )
    left_length = F.col("back")
    right_length = F.col("ahead")
    extended_cols = {
        "first_start": F.col("first_start") - left_length,
        "start": F.col("start") - left_length,
        "length": left_length + F.col("length") + right_length,
        "open": F.greatest(left_length, right_length) == flank_bytes,
    }
    return (
        occurrences.join(materialize_table(match_lengths, "flanks"), repeat_keys)
        .withColumns(extended_cols)
        .drop(*flank_cols)
    )


def _count_matching_bytes(left_hex: Column, right_hex: Column) -> Column:
    @F.arrow_udf("long")
    def count_prefix_bytes(left: pa.Array, right: pa.Array) -> pa.Array:
        digit_counts = map(
            common_prefix,
            *(python_values(side.cast(pa.large_binary())) for side in (left, right)),
        )
        return pa.array([count // 2 for count in digit_counts], pa.int64())

    return count_prefix_bytes(left_hex, right_hex)
