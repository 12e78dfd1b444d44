"""Detect episodes in readings: run states, stuck values, overheating, sampling gaps and logging sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlog.analytics.blocks import (
    ZERO_DURATION,
    max_per_timestamp,
    block_window,
    assign_time_blocks,
    cumulative_frame,
    with_previous_timestamp,
)
from plantlog.analytics.points import MAX_GAP, partition_points_by_block
from plantlog.analytics.runs import find_runs
from plantlog.functions.times import (
    DAY,
    descending_time_key,
    slot_number,
    slot_start,
    overlapping_slots,
    to_seconds,
)
from plantlog.operators.intervals import with_event_names
from plantlog.operators.lookups import materialize_for_join
from plantlog.schemas import MACHINE_KEY, SENSOR_KEY
from plantlog.scratch import checkpoint

# If a machine logs several states at one timestamp, the one listed last takes precedence.
RUN_STATES = ("IDLE", "RUN", "STOP")

LOGGER_KEYS = (*MACHINE_KEY, "sensor_type")


def stuck_sensors(readings: DataFrame, min_points: int = 6) -> DataFrame:
    """Find runs in which a sensor repeats the same value. Zero is excluded, as it is normal for a machine at rest."""
    runs = find_runs(
        partition_points_by_block(readings),
        SENSOR_KEY,
        F.col("number"),
        min_points=min_points,
    )
    return runs.filter(F.col("label") != 0).select(
        *SENSOR_KEY,
        "first_ts",
        "last_ts",
        "point_count",
        F.col("label").alias("stuck_value"),
    )


def run_states(readings: DataFrame, after: timedelta = ZERO_DURATION) -> DataFrame:
    """Return each machine's `state` per timestamp, in sorted blocks. Values not in `RUN_STATES` are ignored."""
    states = F.lit(list(RUN_STATES))
    state_readings = readings.filter(
        (F.col("parameter_name") == "run_state") & F.col("value").isin(*RUN_STATES)
    )
    encoded = state_readings.filter(F.isnotnull("ts")).withColumn(
        "number", F.array_position(states, F.col("value")).cast("int")
    )
    samples = max_per_timestamp(
        assign_time_blocks(encoded, MACHINE_KEY, after=after), MACHINE_KEY
    )
    return samples.withColumn("state", F.element_at(states, F.col("number")))


def run_state_intervals(readings: DataFrame) -> DataFrame:
    """Return each machine's stop, idle and run intervals. Each ends where the next starts, unless a gap follows."""
    is_contiguous = F.col("following.ts") - F.col("last_ts") <= F.lit(MAX_GAP)
    return find_runs(run_states(readings), MACHINE_KEY, F.col("state")).select(
        *MACHINE_KEY,
        F.col("first_ts").alias("start_ts"),
        F.when(is_contiguous, F.col("following.ts"))
        .otherwise(F.col("last_ts"))
        .alias("end_ts"),
        F.col("label").alias("run_state"),
        F.when(is_contiguous, F.col("following.label")).alias("next_state"),
        F.col("point_count").alias("sample_count"),
    )


def daily_utilization(readings: DataFrame) -> DataFrame:
    """Compute seconds in each state and start counts per machine and day. These determine service intervals.

    A state lasts until the next sample if it is within `MAX_GAP`; longer gaps are not counted. A start
    is a transition from STOP to another state, attributed to the day of the last STOP sample.
    """
    ts = F.col("ts")
    next_ts = F.col("until")
    day = F.col("day")
    window = block_window(MACHINE_KEY)
    intervals = run_states(readings, after=MAX_GAP).withColumns(
        {"until": F.lead("ts").over(window), "next_state": F.lead("state").over(window)}
    )
    days = F.explode(overlapping_slots(ts, next_ts, DAY))
    duration = F.least(next_ts, slot_start(day + 1, DAY)) - F.greatest(
        ts, slot_start(day, DAY)
    )
    seconds_per_state = (
        F.zeroifnull(
            to_seconds(F.sum(F.when(F.col("state") == state, duration)))
        ).alias(f"{state.lower()}_seconds")
        for state in RUN_STATES
    )
    is_start = (
        (F.col("state") == "STOP")
        & (F.col("next_state") != "STOP")
        & (day == slot_number(ts, DAY))
    )
    return (
        intervals.filter(F.col("is_own") & (next_ts - ts <= F.lit(MAX_GAP)))
        .withColumn("day", days)
        .groupBy(*MACHINE_KEY, slot_start(day, DAY).cast("date").alias("usage_date"))
        .agg(*seconds_per_state, F.count_if(is_start).alias("start_count"))
    )


def temperature_excursions(
    readings: DataFrame,
    event_windows: DataFrame,
    start_threshold: float = 80,
    end_threshold: float = 75,
) -> DataFrame:
    """Find bearing overheating episodes, with the events active at each peak.

    The lower end threshold adds hysteresis, so a temperature fluctuating around the limit stays in one episode.
    """
    temperature = F.col("number")
    episodes = find_runs(
        partition_points_by_block(
            readings.filter(F.col("parameter_name") == "bearing_temp"), MACHINE_KEY
        ),
        MACHINE_KEY,
        temperature >= end_threshold,
        opens=temperature > start_threshold,
        peak=F.struct(temperature, descending_time_key(F.col("ts")), "ts"),
    ).select(
        *MACHINE_KEY,
        F.col("first_ts").alias("start_ts"),
        F.col("last_ts").alias("end_ts"),
        "point_count",
        F.col("peak.number").alias("peak_value"),
        F.col("peak.ts").alias("peak_ts"),
    )
    return with_event_names(episodes, event_windows, "peak_ts")


def sampling_gaps(readings: DataFrame, factor: int = 3) -> DataFrame:
    """Find sampling intervals that exceed `factor` times the logger's (lower) median interval."""
    timestamps = checkpoint(
        with_previous_timestamp(readings.filter(F.isnotnull("ts")), LOGGER_KEYS)
    )
    intervals = timestamps.withColumn("step", F.col("ts") - F.col("previous_ts"))
    # Compute the exact median from a histogram. It stays small: n distinct intervals need a time span of n^2/2.
    histogram = intervals.groupBy(*LOGGER_KEYS, "step").count()
    logger_window = Window.partitionBy(*LOGGER_KEYS)
    reaches_median = 2 * F.sum("count").over(
        cumulative_frame(logger_window.orderBy("step"))
    ) >= F.sum("count").over(logger_window)
    upper_half = (
        histogram.withColumn("past_half", reaches_median)
        .filter("past_half")
        .groupBy(*LOGGER_KEYS)
    )
    with_median = intervals.join(
        materialize_for_join(upper_half.agg(F.min("step").alias("usual"))),
        list(LOGGER_KEYS),
    )
    return with_median.filter(F.col("step") > F.col("usual") * factor).select(
        *LOGGER_KEYS,
        F.col("previous_ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        to_seconds(F.col("step")).alias("gap_seconds"),
        to_seconds(F.col("usual")).alias("usual_seconds"),
    )


def with_session_slot(df: DataFrame) -> DataFrame:
    """Add a `slot` of width `MAX_GAP`, so all timestamps in a slot belong to the same session."""
    return df.withColumn("slot", slot_number(F.col("ts"), MAX_GAP))


def logging_sessions(readings: DataFrame) -> DataFrame:
    """Sessionize each machine's readings, starting a new session after any gap longer than `MAX_GAP`."""
    slotted_readings = with_session_slot(
        readings.filter(F.isnotnull("ts")).select(*MACHINE_KEY, "ts", "source_file")
    )
    slots = slotted_readings.groupBy(*MACHINE_KEY, "slot").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    machine_window = Window.partitionBy(*MACHINE_KEY).orderBy("slot")
    is_same_session = F.col("first_ts") - F.lag("last_ts").over(
        machine_window
    ) <= F.lit(MAX_GAP)
    session_starts = slots.withColumn(
        "start_ts", F.when(is_same_session, None).otherwise(F.col("first_ts"))
    )
    sessions = session_starts.select(
        *MACHINE_KEY,
        "slot",
        F.max("start_ts").over(cumulative_frame(machine_window)).alias("start_ts"),
    )
    return (
        slotted_readings.join(sessions, [*MACHINE_KEY, "slot"])
        .groupBy(*MACHINE_KEY, "start_ts")
        .agg(
            F.max("ts").alias("end_ts"),
            F.count_distinct("ts").alias("time_count"),
            F.count_distinct("source_file").alias("file_count"),
        )
    )
