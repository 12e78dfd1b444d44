"""Change detection between an incoming batch and the stored data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.operators.lookups import materialize_for_join
from plantlog.schemas import READINGS

CELL_KEY = ["source_file", "parameter_id", "parameter_name", "unit", "ts"]

Repartitioner = Callable[[DataFrame], DataFrame]


def compare_rows(
    batch: DataFrame, existing: DataFrame, repartitioner: Repartitioner | None = None
) -> DataFrame:
    """Return the null-safe distinct union of both tables, with a `known` flag for rows in `existing`."""
    columns = batch.columns
    combined = batch.withColumn("known", F.lit(False)).unionByName(
        existing.select(*columns, F.lit(True).alias("known"))
    )
    return (
        (repartitioner(combined) if repartitioner else combined)
        .groupBy(*columns)
        .agg(F.max("known").alias("known"))
    )


def find_new_rows(
    batch: DataFrame, existing: DataFrame, repartitioner: Repartitioner | None = None
) -> DataFrame:
    """Return the distinct rows of `batch` that are not in `existing`.

    Implements EXCEPT DISTINCT as a single aggregation: one shuffle instead of three, with duplicates
    combined map-side. A `repartitioner` that partitions by a subset of the columns replaces that shuffle.
    """
    return (
        compare_rows(batch, existing, repartitioner)
        .filter(~F.col("known"))
        .drop("known")
    )


def distinct_source_files(df: DataFrame) -> DataFrame:
    return materialize_for_join(df.select("source_file").distinct())


def filter_by_source_files(stored: DataFrame, files: DataFrame) -> DataFrame:
    """Filter `stored` to the given source files. Rows from other files can never be duplicates of theirs."""
    return stored.join(files, "source_file", "left_semi")


def find_new_readings(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct readings in `batch` that are not yet stored. A changed value counts as new."""
    return find_new_rows(
        batch.select(READINGS.names),
        filter_by_source_files(stored, distinct_source_files(batch)),
    )


def find_corrected_values(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Find stored cells that have a different value in `batch`. Appending the batch would keep both values.

    `stored_values` lists the cell's existing values, sorted with null last.
    """
    incoming = (
        batch.filter(F.isnotnull("ts"))
        .select(*CELL_KEY, F.col("value").alias("new_value"))
        .distinct()
    )
    values = F.sort_array(F.collect_set("value"))
    existing = (
        filter_by_source_files(stored, distinct_source_files(batch))
        .groupBy(*CELL_KEY)
        .agg(
            F.when(F.bool_or(F.isnull("value")), F.array_append(values, None))
            .otherwise(values)
            .alias("stored_values")
        )
    )
    is_stored = F.exists(
        "stored_values", lambda value: value.eqNullSafe(F.col("new_value"))
    )
    return incoming.join(existing, CELL_KEY).filter(~is_stored)
