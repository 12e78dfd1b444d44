"""Extract numeric points from readings. A point is the maximum finite value of a series at one timestamp."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.analytics.blocks import (
    ZERO_DURATION,
    max_per_timestamp,
    assign_time_blocks,
)
from plantlog.functions.numbers import to_finite_number
from plantlog.schemas import MACHINE_KEY, SENSOR_KEY

# Samples further apart than this belong to separate recordings.
MAX_GAP = timedelta(minutes=30)


def select_timestamped_values(readings: DataFrame) -> DataFrame:
    """Drop readings without a timestamp and parse `value` into `number`, which is null unless finite."""
    return readings.filter(F.isnotnull("ts")).withColumn(
        "number", to_finite_number(F.col("value"))
    )


def sensor_points(readings: DataFrame) -> DataFrame:
    """Return each sensor's points, unsorted and evenly distributed across partitions."""
    samples = (
        select_timestamped_values(readings)
        .groupBy(*SENSOR_KEY, "ts")
        .agg(F.max("number").alias("number"))
    )
    return samples.filter(F.isnotnull("number"))


def partition_points_by_block(
    readings: DataFrame,
    series_key: Sequence[str] = SENSOR_KEY,
    *,
    before: timedelta = ZERO_DURATION,
    after: timedelta = ZERO_DURATION,
    depth: int = 1,
) -> DataFrame:
    """Partition the points of each series into sorted time blocks with one shuffle; see `assign_time_blocks`.

    Suits window functions as well as per-period aggregations, where partial aggregation then reduces
    the data before the next shuffle.
    """
    block_rows = assign_time_blocks(
        select_timestamped_values(readings), series_key, before, after, depth
    )
    return max_per_timestamp(block_rows, series_key).filter(F.isnotnull("number"))


def pivot_machine_points(
    readings: DataFrame, parameter_names: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Pivot to one row per machine and timestamp with each parameter's maximum finite value, ignoring units.

    `extra_aggs` are additional aggregates over the same readings.
    """
    rows = select_timestamped_values(
        readings.filter(F.col("parameter_name").isin(*parameter_names))
    )
    pivot_cols = (
        F.max(F.when(F.col("parameter_name") == name, F.col("number"))).alias(name)
        for name in parameter_names
    )
    return rows.groupBy(*MACHINE_KEY, "ts").agg(*pivot_cols, *extra_aggs)


def machine_samples(readings: DataFrame, parameter_names: Sequence[str]) -> DataFrame:
    """Return one row per machine and timestamp at which all of `parameter_names` have a point."""
    return pivot_machine_points(readings, parameter_names).dropna(
        subset=list(parameter_names)
    )
