"""Running totals within groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_STRETCH = 20_000
FEWEST_STRETCH_BITS = 10


def exclusive_running_sum(value_col: str, window: Window) -> Column:
    """Return the sum of `value_col` over the preceding rows of an ordered window."""
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(value_col)


def shuffled_running_total(
    df: DataFrame, group_col: str, key_cols: list[str], row_count: int, seed: int
) -> DataFrame:
    """Add `before`, the exclusive running sum of `amount` within each group in a seeded random order.

    Rows are ordered by a hash of the unique key `key_cols`, whose leading bits split each group into even
    buckets (`stretch`). Rows are summed within a bucket, and only bucket totals are summed across a
    group, so a skewed group is spread over the cluster. `row_count` sets the number of buckets and does
    not affect the result. `group_col` must not contain nulls.
    """
    bucket_bits = max(FEWEST_STRETCH_BITS, (row_count // ROWS_PER_STRETCH).bit_length())
    df = df.withColumn("draw", F.xxhash64(F.lit(seed), *key_cols))
    df = df.withColumn("stretch", F.shiftright("draw", 64 - bucket_bits))
    bucket_totals = df.groupBy(group_col, "stretch").agg(
        F.sum("amount").alias("amount")
    )
    bucket_offset = exclusive_running_sum(
        "amount", Window.partitionBy(group_col).orderBy("stretch")
    )
    sum_in_bucket = exclusive_running_sum(
        "amount", Window.partitionBy(group_col, "stretch").orderBy("draw", *key_cols)
    )
    return (
        df.join(
            bucket_totals.select(group_col, "stretch", bucket_offset.alias("earlier")),
            [group_col, "stretch"],
        )
        .withColumn("before", F.col("earlier") + sum_in_bucket)
        .drop("draw", "stretch", "earlier")
    )
