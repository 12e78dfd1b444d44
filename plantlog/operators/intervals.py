"""Range-join timestamps to event windows using an equi-join on day buckets.

A pure inequality join compares every row with every window. Instead, each window is exploded to the
days it spans and each row is joined only to the windows for its own day. This produces no duplicate
pairs and lets Spark broadcast the windows or, if there are many, shuffle them.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.functions.times import DAY, slot_number, wall_clock

# File names can only encode years in this range. Other timestamps are clamped to the boundary days,
# which keeps an open-ended window from exploding into millions of rows.
_CALENDAR_BOUNDS = ("1969-01-01", "2069-01-01")


def join_windows(
    df: DataFrame,
    windows: DataFrame,
    ts_col: str,
    condition: Column,
    *,
    lead: timedelta = timedelta(0),
    on: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join the windows that satisfy `condition`, adding `seq`, `event`, `event_start` and `event_end`.

    `condition` must imply that `ts_col` is between `event_start` minus `lead` and `event_end`.
    Columns in `on` are additional equi-join keys.
    """
    first_day = _day_bucket(F.col("start_time") - F.lit(lead))
    last_day = _day_bucket(F.col("end_time"))
    windows_by_day = windows.select(
        *(F.col(key).alias(f"event_{key}") for key in on),
        "seq",
        "event",
        F.col("start_time").alias("event_start"),
        F.col("end_time").alias("event_end"),
        F.explode(F.when(first_day <= last_day, F.sequence(first_day, last_day))).alias(
            "event_day"
        ),
    )
    for key in on:
        condition &= F.col(key) == F.col(f"event_{key}")
    joined = df.join(
        windows_by_day,
        (_day_bucket(F.col(ts_col)) == F.col("event_day")) & condition,
        how,
    )
    return joined.drop("event_day", *(f"event_{key}" for key in on))


def during_event(ts_col: str) -> Column:
    return F.col(ts_col).between(F.col("event_start"), F.col("event_end"))


def with_event_names(df: DataFrame, windows: DataFrame, ts_col: str) -> DataFrame:
    """Deduplicate `df` and add the sorted `event_names` of the windows that contain each row's timestamp."""
    tagged = join_windows(df, windows, ts_col, during_event(ts_col), how="left")
    return tagged.groupBy(*df.columns).agg(
        F.sort_array(F.collect_set("event")).alias("event_names")
    )


def _day_bucket(ts: Column) -> Column:
    min_ts, max_ts = map(wall_clock, _CALENDAR_BOUNDS)
    return slot_number(F.least(F.greatest(ts, min_ts), max_ts), DAY)
