"""Resample, align and interpolate irregularly sampled time series."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlog.analytics.blocks import (
    preceding_frame,
    max_per_timestamp,
    block_window,
    assign_time_blocks,
    cumulative_frame,
)
from plantlog.analytics.points import (
    MAX_GAP,
    partition_points_by_block,
    select_timestamped_values,
)
from plantlog.functions.times import (
    HOUR,
    TICK,
    slot_number,
    slot_start,
    overlapping_slots,
    to_seconds,
)
from plantlog.schemas import MACHINE_KEY, SENSOR_KEY
from plantlog.scratch import checkpoint


def hold_intervals(readings: DataFrame) -> DataFrame:
    """Return each point with the end of its hold interval, `until`: the next point's timestamp, at most `MAX_GAP` later."""
    block_rows = assign_time_blocks(
        select_timestamped_values(readings), SENSOR_KEY, after=MAX_GAP
    )
    # For duplicate timestamps the maximum value sorts last, so the others get zero-length intervals.
    next_ts = F.expr("lead(point_ts) IGNORE NULLS").over(
        block_window(SENSOR_KEY).orderBy("ts", "number")
    )
    return (
        block_rows.withColumn("point_ts", F.when(F.isnotnull("number"), F.col("ts")))
        .withColumn("until", F.least(next_ts, F.col("ts") + F.lit(MAX_GAP)))
        .filter(F.col("is_own") & (F.col("point_ts") < F.col("until")))
    )


def resample(readings: DataFrame, step: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Forward-fill each sensor's points as `held_value` onto the multiples of `step` within their hold intervals."""
    first_slot = slot_number(F.col("ts") - F.lit(TICK), step) + 1
    last_slot = slot_number(F.col("until") - F.lit(TICK), step)
    grid = hold_intervals(readings).withColumn(
        "tick",
        F.explode(F.when(first_slot <= last_slot, F.sequence(first_slot, last_slot))),
    )
    grid_ts = slot_start(F.col("tick"), step)
    return grid.select(
        *SENSOR_KEY,
        grid_ts.alias("grid_ts"),
        F.col("number").alias("held_value"),
        "point_ts",
    )


def time_weighted_averages(readings: DataFrame) -> DataFrame:
    """Compute hourly means weighted by each value's hold duration, so dense sampling adds no bias."""
    hold_duration = F.least("until", F.col("hour_start") + F.lit(HOUR)) - F.greatest(
        "ts", "hour_start"
    )
    total_seconds = to_seconds(F.sum("held"))
    return (
        hold_intervals(readings)
        .withColumn(
            "hour", F.explode(overlapping_slots(F.col("ts"), F.col("until"), HOUR))
        )
        .withColumn("hour_start", slot_start(F.col("hour"), HOUR))
        .withColumn("held", hold_duration)
        .groupBy(*SENSOR_KEY, "hour_start")
        .agg(
            total_seconds.alias("held_seconds"),
            (F.sum(F.col("number") * to_seconds(F.col("held"))) / total_seconds).alias(
                "weighted_mean"
            ),
        )
    )


def align_asof(
    readings: DataFrame,
    anchor: str,
    ts_col_by_parameter: Mapping[str, str],
    tolerance: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """As-of join each `anchor` point to the machine's latest point of each given parameter within `tolerance`.

    `ts_col_by_parameter` maps each parameter to join to the output column for its matched timestamp.
    """
    name = F.col("parameter_name")
    number = F.col("number")
    values = select_timestamped_values(
        readings.filter(name.isin(anchor, *ts_col_by_parameter))
    )
    block_rows = assign_time_blocks(
        values, [*MACHINE_KEY, "parameter_name"], before=tolerance
    )
    # Within a timestamp, each parameter's maximum value sorts last, and the anchor sorts after all other parameters.
    window = block_window(MACHINE_KEY).orderBy("ts", "is_anchor", "number")
    output_cols = {anchor: number}
    for parameter, ts_col in ts_col_by_parameter.items():
        is_point = (name == parameter) & number.isNotNull()
        latest_ts = F.max(F.when(is_point, F.col("ts"))).over(cumulative_frame(window))
        latest_value = F.last(F.when(is_point, number), ignorenulls=True).over(
            cumulative_frame(window)
        )
        within_tolerance = F.col("ts") - latest_ts <= F.lit(tolerance)
        output_cols |= {
            parameter: F.when(within_tolerance, latest_value),
            ts_col: F.when(within_tolerance, latest_ts),
        }
    return (
        block_rows.withColumn("is_anchor", name == anchor)
        .withColumns({**output_cols, "next_ts": F.lead("ts").over(window)})
        .filter(
            "is_own AND is_anchor AND number IS NOT NULL AND next_ts IS DISTINCT FROM ts"
        )
        .select(*MACHINE_KEY, "ts", *output_cols)
    )


def interpolate_missing(readings: DataFrame) -> DataFrame:
    """Return the timestamps at which a numeric sensor logged no finite value, with those of its previous and next points.

    `filled_value` is linearly interpolated between the two points if both are within `MAX_GAP`.
    """
    point = F.when(F.isnotnull("number"), F.struct("ts", "number"))
    samples = max_per_timestamp(
        assign_time_blocks(select_timestamped_values(readings), SENSOR_KEY), SENSOR_KEY
    ).withColumn("point", point)
    neighbour_exprs = {
        "earlier": "lag(point) IGNORE NULLS",
        "later": "lead(point) IGNORE NULLS",
    }
    with_neighbours = samples.withColumns(
        {
            name: F.expr(expr).over(block_window(SENSOR_KEY))
            for name, expr in neighbour_exprs.items()
        }
    )
    # Only the missing values and each block's first and last points are needed from here on.
    with_neighbours = checkpoint(
        with_neighbours.filter(
            F.isnull("point") | F.isnull("earlier") | F.isnull("later")
        )
    )

    block_bounds = with_neighbours.groupBy(*SENSOR_KEY, "block").agg(
        F.min("point").alias("first"), F.max("point").alias("last")
    )
    sensor_window = Window.partitionBy(*SENSOR_KEY)
    block_neighbours = block_bounds.select(
        *SENSOR_KEY,
        "block",
        F.max("last")
        .over(preceding_frame(sensor_window.orderBy("block")))
        .alias("before_block"),
        F.min("first")
        .over(preceding_frame(sensor_window.orderBy(F.desc("block"))))
        .alias("after_block"),
    )

    left = F.coalesce("earlier", "before_block")
    right = F.coalesce("later", "after_block")
    ts = F.col("ts")
    fraction = to_seconds(ts - left["ts"]) / to_seconds(right["ts"] - left["ts"])
    can_interpolate = (ts - left["ts"] <= F.lit(MAX_GAP)) & (
        right["ts"] - ts <= F.lit(MAX_GAP)
    )
    missing = with_neighbours.filter(F.isnull("point")).join(
        block_neighbours, [*SENSOR_KEY, "block"]
    )
    return missing.filter(left.isNotNull() | right.isNotNull()).select(
        *SENSOR_KEY,
        "ts",
        left["ts"].alias("previous_ts"),
        right["ts"].alias("next_ts"),
        F.when(
            can_interpolate,
            left["number"] + fraction * (right["number"] - left["number"]),
        ).alias("filled_value"),
    )


def daily_meter_use(readings: DataFrame, meter: str = "energy_total") -> DataFrame:
    """Sum a cumulative meter's positive deltas per machine and day. Rollovers contribute zero."""
    window = block_window(MACHINE_KEY)
    points = partition_points_by_block(
        readings.filter(F.col("parameter_name") == meter), MACHINE_KEY, before=MAX_GAP
    )
    deltas = points.withColumns(
        {
            "change": F.col("number") - F.lag("number").over(window),
            "length": F.col("ts") - F.lag("ts").over(window),
        }
    )
    return (
        deltas.filter(F.col("is_own") & (F.col("length") <= F.lit(MAX_GAP)))
        .groupBy(*MACHINE_KEY, F.col("ts").cast("date").alias("usage_date"))
        .agg(
            F.count("*").alias("step_count"),
            F.count_if(F.col("change") < 0).alias("drop_count"),
            F.sum(F.greatest("change", F.lit(0.0))).alias("energy_used"),
        )
    )
