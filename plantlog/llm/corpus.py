"""Helpers for normalizing input documents and materializing intermediate tables."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog.scratch import materialize, scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keep row groups small: rows may be megabytes wide, and a reader holds a whole row group in memory.
_TABLE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def deduplicate_by_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per value of the integer column `id_col`.

    Rows with a null id are dropped because results reference rows by id. Among duplicates, one row
    is chosen deterministically. The duplicate check shuffles only the ids, and the full
    deduplication is skipped if they are already unique.
    """
    df = df.withColumn(id_col, F.col(id_col).cast("long")).filter(
        F.col(id_col).isNotNull()
    )
    if (
        df.groupBy(id_col)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
        .isEmpty()
    ):
        return df
    row_structs = df.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
    return (
        row_structs.groupBy("id")
        .agg(F.max_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def document_texts(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text as bytes) for each document, applying `deduplicate_by_id` and `text_bytes`."""
    return deduplicate_by_id(docs).select("doc_id", text_bytes())


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared scratch folder so that it survives executor loss.

    The upstream shuffle files are never read again, so Spark is configured to delete them immediately.
    """
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df, label, _TABLE_OPTIONS)


def materialize_bucketed_table(df: DataFrame, key: str, label: str) -> DataFrame:
    """Like `materialize_table`, but bucketed by `key` so that later joins on it shuffle only the other side."""
    spark = df.sparkSession
    name = f"{label}_{uuid.uuid4().hex}"
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(conf_key)) for conf_key in conf_keys)
    folder = scratch_folder(spark, label)
    writer = (
        df.repartition(num_buckets, key)
        .write.bucketBy(num_buckets, key)
        .format("parquet")
        .options(**_TABLE_OPTIONS)
    )
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        writer.saveAsTable(name, path=folder.qualified())
    folder.remove_at_exit()
    # Spark reads bucketing metadata only from the catalog, but the entry can be dropped once the DataFrame is resolved.
    bucketed_df = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
