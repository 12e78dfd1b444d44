"""Correct the timestamps of readings from faulty logger clocks.

The start time in a log's filename is the source of truth. It is used to correct two faults: a whole-hour
offset (e.g. a wrong time zone) and a clock that was reset (e.g. by a power outage) and kept running.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.functions.names import parse_start_time
from plantlog.functions.times import DAY, HOUR, SECOND, to_seconds
from plantlog.operators.catalog import MAX_LOG_DURATION
from plantlog.operators.lookups import materialize_for_join


def repaired_times(readings: DataFrame) -> DataFrame:
    """Return readings with incorrect timestamps, adding `fault` ("shifted" or "reset") and `repaired_ts`.

    `repaired_ts` is always within the log's time range. Rows still out of range after correction are omitted.
    """
    joined = readings.filter(F.isnotnull("ts")).join(
        materialize_for_join(clock_corrections(readings)), "source_file"
    )
    fault = F.when(_is_clock_reset(), "reset").otherwise("shifted")
    file_start = F.col("file_start")
    repaired_ts = F.col("ts") + F.when(_is_clock_reset(), F.col("jump")).otherwise(
        F.col("shift")
    )
    repairable = joined.filter(
        repaired_ts.between(file_start, file_start + F.lit(MAX_LOG_DURATION))
    )
    return repairable.select(
        *readings.columns, fault.alias("fault"), repaired_ts.alias("repaired_ts")
    )


def clock_corrections(readings: DataFrame) -> DataFrame:
    """Return the timestamp offsets to add per file with a faulty clock: `jump` after a reset, else `shift`.

    `shift` is the whole-hour offset that puts the most timestamps within the log's time range. Ties
    prefer zero, then the offset that gives the earliest start. Post-reset rows resume one mean sampling
    interval after the last pre-reset row. They are not corrected if they are too far apart to come
    from a single reset.
    """
    timestamps = (
        readings.filter(F.isnotnull("ts")).select("source_file", "ts").distinct()
    )
    hours_early = to_seconds(F.col("file_start") - F.col("ts")) / HOUR.total_seconds()
    candidate_shifts = F.when(
        ~_is_clock_reset(),
        F.sequence(F.ceil(hours_early), F.floor(hours_early + MAX_LOG_DURATION / HOUR)),
    )
    # Count each timestamp towards its few candidate shifts. Post-reset timestamps are grouped under a null shift.
    shift_counts = (
        timestamps.withColumn("file_start", parse_start_time(F.col("source_file")))
        .withColumn("hours", F.explode_outer(candidate_shifts))
        .groupBy("source_file", "file_start", "hours")
        .agg(
            F.count("*").alias("times"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    hours = F.col("hours")
    shift_stats = F.struct("hours", "times", "first", "last")
    file_stats = shift_counts.groupBy("source_file", "file_start").agg(
        F.max_by(
            shift_stats,
            F.when(hours.isNotNull(), F.struct("times", hours == 0, -hours)),
        ).alias("kept"),
        F.max(F.when(hours.isNull(), shift_stats)).alias("reset"),
    )

    best_fit, reset = F.col("kept"), F.col("reset")
    shift = F.lit(HOUR) * best_fit["hours"]
    total_seconds = sum(
        F.zeroifnull(to_seconds(stats["last"] - stats["first"]))
        for stats in (best_fit, reset)
    )
    interval_count = sum(
        F.zeroifnull(stats["times"] - 1) for stats in (best_fit, reset)
    )
    mean_interval = F.lit(SECOND) * F.greatest(
        F.round(F.try_divide(total_seconds, interval_count)), F.lit(1)
    )
    resume_ts = F.coalesce(best_fit["last"] + shift + mean_interval, "file_start")
    return file_stats.select(
        "source_file",
        "file_start",
        F.when(best_fit["hours"] != 0, shift).alias("shift"),
        F.when(
            reset["last"] - reset["first"] <= F.lit(MAX_LOG_DURATION),
            resume_ts - reset["first"],
        ).alias("jump"),
    ).dropna(how="all", subset=["shift", "jump"])


def _is_clock_reset() -> Column:
    """Check whether `ts` is more than a day from `file_start`, which no time zone offset can explain."""
    return F.abs(F.col("ts") - F.col("file_start")) > F.lit(DAY)
