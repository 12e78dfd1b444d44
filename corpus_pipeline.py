"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last preserve the columns of `docs`. Null text is treated as empty, and empty input yields empty output.
From the second stage on, rows with a null id are dropped and the rest are deduplicated by id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog.llm.corpus import materialize_table
from plantlog.llm.mixing import apply_schedule
from plantlog.llm.near_duplicates import remove_near_duplicates
from plantlog.llm.queries import (
    QUALITY_THRESHOLD,
    PASSAGE_BYTES,
    PASSAGE_WORDS,
    build_balanced_schedule,
    fit_quality_score,
    compute_piece_placements,
    read_table,
)
from plantlog.llm.repeats import strip_repeated_text


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table in `sf_dir`."""
    return docs.filter(
        fit_quality_score(docs, read_table(spark, sf_dir, "labels"))
        >= QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once, recompute `n_chars`, and drop documents left blank."""
    stripped = strip_repeated_text(docs, PASSAGE_BYTES, PASSAGE_WORDS).filter(
        F.col("text").rlike(r"\S")
    )
    return (
        stripped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else stripped
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources according to their target weights, dropping documents that exceed a source's quota."""
    return apply_schedule(docs, build_balanced_schedule(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into sequences, returning one row per document piece."""
    return compute_piece_placements(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name)
    return docs
