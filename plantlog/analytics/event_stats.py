"""Per-event sensor statistics."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlog.analytics.points import (
    partition_points_by_block,
    select_timestamped_values,
)
from plantlog.functions.numbers import sample_stddev
from plantlog.functions.times import HOUR
from plantlog.operators.intervals import during_event, join_windows
from plantlog.operators.ledger import tag_events
from plantlog.schemas import MACHINE_KEY, SENSOR_KEY


def sensor_summary(
    readings: DataFrame, event_windows: DataFrame, baseline: timedelta = HOUR
) -> DataFrame:
    """Compute statistics per sensor and event, plus the sensor's mean over the preceding `baseline` period."""
    in_range = F.col("ts").between(
        F.col("event_start") - F.lit(baseline), F.col("event_end")
    )
    points = join_windows(
        partition_points_by_block(readings),
        event_windows,
        "ts",
        in_range,
        lead=baseline,
    )
    in_event = F.col("ts") >= F.col("event_start")
    value = F.when(in_event, F.col("number"))
    ts = F.when(in_event, F.col("ts"))
    return (
        points.groupBy("seq", "event", *SENSOR_KEY)
        .agg(
            F.count(value).alias("point_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            sample_stddev(value).alias("stddev_value"),
            F.min_by(value, ts).alias("opening_value"),
            F.max_by(value, ts).alias("closing_value"),
            F.avg(F.when(~in_event, F.col("number"))).alias("baseline_mean"),
        )
        .filter(F.col("point_count") > 0)
    )


def fleet_curves(
    readings: DataFrame, event_windows: DataFrame, step_minutes: int = 10
) -> DataFrame:
    """Compute the min, median and max across machines per event, parameter, unit and time offset.

    Values are averaged per machine first, so machines are weighted equally regardless of sample rate
    and the exact median only processes one value per machine.
    """
    elapsed_seconds = (F.col("ts") - F.col("event_start")).cast("long")
    curve_keys = ["seq", "event", "parameter_name", "unit", "offset_minutes"]
    return (
        join_windows(
            partition_points_by_block(readings), event_windows, "ts", during_event("ts")
        )
        .withColumn(
            "offset_minutes",
            F.floor(elapsed_seconds / (60 * step_minutes)) * step_minutes,
        )
        .groupBy(*curve_keys, *MACHINE_KEY)
        .agg(F.avg("number").alias("level"))
        .groupBy(*curve_keys)
        .agg(
            F.count("*").alias("machine_count"),
            F.min("level").alias("low_value"),
            F.median("level").alias("median_value"),
            F.max("level").alias("high_value"),
        )
    )


def top_machines(
    readings: DataFrame,
    ledger: DataFrame,
    parameter_name: str = "vib_rms",
    top_n: int = 5,
) -> DataFrame:
    """Return the `top_n` machines per event, ranked by peak sensor value in the files loaded for that event."""
    values = select_timestamped_values(
        readings.filter(F.col("parameter_name") == parameter_name)
    )
    peak_sort_key = F.when(
        F.isnotnull("number"), F.struct(-F.col("number"), "ts", "number")
    )
    # Pre-aggregate so only one peak per file fans out in the join to events.
    file_peaks = (
        values.groupBy("source_file", *MACHINE_KEY)
        .agg(F.min(peak_sort_key).alias("peak"))
        .dropna()
    )
    event_peaks = (
        tag_events(file_peaks, ledger, "inner")
        .groupBy("event", *MACHINE_KEY)
        .agg(F.min("peak").alias("peak"))
    )
    rank = F.row_number().over(
        Window.partitionBy("event").orderBy(F.desc("peak.number"), *MACHINE_KEY)
    )
    return event_peaks.select(
        "event",
        rank.alias("place"),
        *MACHINE_KEY,
        F.col("peak.number").alias("peak_value"),
        F.col("peak.ts").alias("peak_ts"),
    ).filter(F.col("place") <= top_n)
