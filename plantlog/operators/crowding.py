"""Split skewed periods, where a high-frequency machine has too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlog.functions.times import SECOND, slot_number, to_seconds
from plantlog.operators.lookups import materialize_for_join


def find_skewed_periods(
    df: DataFrame, period_key: Sequence[str], rows_per_part: int
) -> DataFrame:
    """Return the periods with more than `rows_per_part` rows and the number of `parts` each one needs."""
    part_counts = df.groupBy(*period_key).agg(
        F.ceil(F.count("*") / rows_per_part).alias("parts")
    )
    return materialize_for_join(part_counts.filter("parts > 1"))


def split_by_time(
    df: DataFrame,
    skewed_periods: DataFrame,
    period_key: Sequence[str],
    rows_per_part: int,
    how: str = "inner",
) -> DataFrame:
    """Add `parts` and each row's zero-based `part`. Parts are ordered by time and hold about `rows_per_part` rows.

    A row's rank within its period is estimated from the cumulative count of preceding seconds and its
    offset within its own second, so bursts are split evenly regardless of their number or length.
    Rows with the same timestamp stay in the same part.
    """
    df = df.withColumn("second", F.zeroifnull(slot_number(F.col("ts"), SECOND)))
    histogram = (
        df.join(skewed_periods, list(period_key))
        .groupBy(*period_key, "parts", "second")
        .agg(
            F.count("*").alias("size"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn(
            "earlier",
            F.sum("size").over(Window.partitionBy(*period_key).orderBy("second"))
            - F.col("size"),
        )
    )
    elapsed, duration = (
        to_seconds(F.col(name) - F.col("first_ts")) for name in ("ts", "last_ts")
    )
    rank = F.col("earlier") + F.round(
        (F.col("size") - 1) * F.zeroifnull(F.try_divide(elapsed, duration))
    )
    return (
        df.join(materialize_for_join(histogram), [*period_key, "second"], how)
        .withColumn("part", F.zeroifnull(F.floor(rank / rows_per_part)))
        .drop("second", "size", "first_ts", "last_ts", "earlier")
    )
