"""Live views of incoming readings (`schemas.READINGS`).

Loggers can deliver rows months late, so no watermark is safe. Only `LatestValues`, whose state is bounded
by the fleet size, uses Spark's state store. The other jobs keep their state in tables partitioned by day,
read only the partitions that a batch affects, and compact those fragmented by many batches.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog.analytics.episodes import logging_sessions, with_session_slot
from plantlog.analytics.points import MAX_GAP
from plantlog.functions.numbers import to_finite_number
from plantlog.functions.times import DAY, slot_number, slot_start
from plantlog.operators.intervals import with_event_names
from plantlog.operators.novelty import (
    distinct_source_files,
    filter_by_source_files,
    find_new_rows,
)
from plantlog.plans import rollup
from plantlog.schemas import (
    DOUBLE,
    LONG,
    MACHINE_KEY,
    READINGS,
    SENSOR_KEY,
    SENSORS,
    TEXT,
    TEXTS,
    TIME,
    schema_of,
)
from plantlog.scratch import materialize
from plantlog.sources.versioned import Layout, StreamBatch, VersionedTable
from plantlog.streaming.runner import StreamJob

# Compact a daily partition of an append-only table once it has this many segments.
SEGMENTS_PER_DAY = 16

_MACHINE_SCHEMA = schema_of(**dict.fromkeys(MACHINE_KEY, TEXT))


class LatestValues(StreamJob):
    """Tracks each sensor's latest reading and latest finite value. Late rows never overwrite newer ones."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        schema = schema_of(
            SENSORS,
            latest_ts=TIME,
            latest_value=TEXT,
            number_ts=TIME,
            latest_number=DOUBLE,
        )
        self.board = VersionedTable(spark, f"{folder}/board", Layout(schema))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = stream_df.filter(F.isnotnull("ts")).withColumn(
            "number", to_finite_number(F.col("value"))
        )
        reading = F.struct(
            F.col("ts").alias("latest_ts"), F.col("value").alias("latest_value")
        )
        numeric_reading = F.struct(
            F.col("ts").alias("number_ts"), F.col("number").alias("latest_number")
        )
        latest_df = parsed_df.groupBy(*SENSOR_KEY).agg(
            F.max(reading).alias("reading"),
            F.max(F.when(F.isnotnull("number"), numeric_reading)).alias("point"),
        )
        return latest_df.select(*SENSOR_KEY, "reading.*", "point.*")

    def apply(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        updates = materialize(batch_df, "changes")
        self.board.latest().rewrite(
            lambda df: df.join(updates, list(SENSOR_KEY), "left_anti").unionByName(
                updates
            )
        )


class WindowStats(StreamJob):
    """Aggregates each numeric sensor over sliding windows of `slides` steps. Duplicate rows count once."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        step: timedelta = timedelta(minutes=30),
        slides: int = 2,
    ):
        self.step, self.slides = step, slides
        counted_layout = Layout(
            schema_of(READINGS, counted_in=TEXT), lambda: F.col("ts"), grain="day"
        )
        self.counted = VersionedTable(spark, f"{folder}/counted", counted_layout)
        self.windows = VersionedTable(
            spark, f"{folder}/windows", rollup.summary_layout("window_start", "day")
        )

    def read(self) -> DataFrame:
        return self.windows.read().drop("reading_count", "sum_value")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(READINGS.names).filter(
            F.isnotnull("ts") & to_finite_number(F.col("value")).isNotNull()
        )

    def apply(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        windows = self.windows.latest()
        counted = self.counted.latest()
        if windows.has_applied(batch):
            return
        days = self.windows.layout.periods_of(self._in_windows(batch_df))
        # Tag rows with their batch so that a replay can find the rows it has already written.
        batch_tag = f"{batch.stream_id}/{batch.batch_id}"
        if counted.has_applied(batch):
            new_df = counted.read(days).filter(F.col("counted_in") == batch_tag)
        else:
            existing_df = filter_by_source_files(
                counted.read(days), distinct_source_files(batch_df)
            )
            new_df = counted.append(
                find_new_rows(batch_df, existing_df).withColumn(
                    "counted_in", F.lit(batch_tag)
                ),
                batch,
            )
        parsed_df = new_df.withColumn("number", to_finite_number(F.col("value")))
        new_stats = rollup.summarize(self._in_windows(parsed_df), "window_start")
        windows.rewrite(
            lambda df: rollup.merge_summaries(
                df.unionByName(new_stats), "window_start"
            ),
            days,
            batch,
        )
        _compact(self.counted)

    def _in_windows(self, df: DataFrame) -> DataFrame:
        latest_slot = slot_number(F.col("ts"), self.step)
        window_starts = (
            slot_start(latest_slot - offset, self.step) for offset in range(self.slides)
        )
        return df.withColumn("window_start", F.explode(F.array(*window_starts)))


class LoggingSessions(StreamJob):
    """Sessionizes readings into the periods when each machine was recording. A late row may merge two sessions.

    Sessions are partitioned by start date. The few that last longer than a day go in the undated
    partition, so a batch finds every session it can affect in that partition or in the adjacent days.
    """

    def __init__(self, spark: SparkSession, folder: str):
        sightings_layout = Layout(
            schema_of(_MACHINE_SCHEMA, ts=TIME, source_file=TEXT),
            lambda: F.col("ts"),
            grain="day",
        )
        sessions_schema = schema_of(
            _MACHINE_SCHEMA,
            start_ts=TIME,
            end_ts=TIME,
            time_count=LONG,
            file_count=LONG,
        )
        self.sightings = VersionedTable(spark, f"{folder}/sightings", sightings_layout)
        self.sessions = VersionedTable(
            spark,
            f"{folder}/sessions",
            Layout(sessions_schema, _partition_date, grain="day"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.isnotnull("ts")).select(
            self.sightings.layout.schema.names
        )

    def apply(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        """Recompute only the sessions within one time slot of a new row."""
        sightings = self.sightings.latest()
        sessions = self.sessions.latest()
        if not sightings.has_applied(batch):
            sightings.append(batch_df.distinct(), batch)

        slot_key = [*MACHINE_KEY, "slot"]
        new_slots = with_session_slot(batch_df).select(slot_key).distinct()
        candidates = sessions.read(
            [0, *self._days_of(new_slots, -DAY - MAX_GAP, -MAX_GAP, MAX_GAP)]
        )
        stale_df = (
            _explode_session_slots(candidates, margin=1)
            .join(new_slots, slot_key, "left_semi")
            .drop("slot")
            .distinct()
        )
        stale_slots = _explode_session_slots(stale_df, margin=0).select(
            *slot_key, "start_ts"
        )
        affected_slots = materialize(
            stale_slots.unionByName(new_slots, allowMissingColumns=True), "region"
        )
        days = self._days_of(affected_slots, timedelta(0))

        activity_df = with_session_slot(self.sightings.latest().read(days)).join(
            affected_slots, slot_key, "left_semi"
        )
        updates = logging_sessions(activity_df)
        session_key = [*MACHINE_KEY, "start_ts"]
        sessions.rewrite(
            lambda df: df.join(affected_slots, session_key, "left_anti").unionByName(
                updates
            ),
            days and [0, *days],
        )
        _compact(self.sightings)

    def _days_of(self, slots: DataFrame, *offsets: timedelta) -> list[int]:
        timestamps = F.array(
            *(slot_start(F.col("slot"), MAX_GAP) + F.lit(offset) for offset in offsets)
        )
        return self.sightings.layout.periods_of(
            slots.select(F.explode(timestamps).alias("ts"))
        )


class RangeAlerts(StreamJob):
    """Raises one alert for each value outside its sensor's min/max range in `history`.

    The ranges are written on the first start and never updated. Sensors with fewer than `min_history`
    numeric readings have no range.
    """

    def __init__(
        self,
        history: DataFrame,
        event_windows: DataFrame,
        folder: str,
        min_history: int = 20,
    ):
        spark = history.sparkSession
        bound_fields = {"known_low": DOUBLE, "known_high": DOUBLE}
        alerts_schema = schema_of(
            SENSORS, ts=TIME, value_numeric=DOUBLE, **bound_fields, event_names=TEXTS
        )
        self.history = history
        self.windows = event_windows
        self.min_history = min_history
        self.ranges = VersionedTable(
            spark, f"{folder}/ranges", Layout(schema_of(SENSORS, **bound_fields))
        )
        self.alerts = VersionedTable(
            spark,
            f"{folder}/alerts",
            Layout(alerts_schema, dated_by=lambda: F.col("ts")),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        ranges = self.ranges.latest()
        if ranges.version == 0:
            ranges.rewrite(lambda _: self._known_ranges())
        value = to_finite_number(F.col("value")).alias("value_numeric")
        joined_df = (
            stream_df.filter(F.isnotnull("ts"))
            .select(*SENSOR_KEY, "ts", value)
            .join(self.ranges.read(), list(SENSOR_KEY))
        )
        return joined_df.filter(
            "value_numeric < known_low OR value_numeric > known_high"
        )

    def apply(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        outliers = materialize(batch_df, "strays")
        alerts = self.alerts.latest()
        existing_alerts = alerts.read(self.alerts.layout.periods_of(outliers))
        alerts.append(
            with_event_names(
                find_new_rows(outliers, existing_alerts), self.windows, "ts"
            )
        )

    def _known_ranges(self) -> DataFrame:
        by_sensor = self.history.withColumn(
            "number", to_finite_number(F.col("value"))
        ).groupBy(*SENSOR_KEY)
        ranges = by_sensor.agg(
            F.min("number").alias("known_low"),
            F.max("number").alias("known_high"),
            F.count("number").alias("size"),
        )
        return ranges.filter(F.col("size") >= self.min_history)


def _compact(table: VersionedTable) -> None:
    snapshot = table.latest()
    snapshot.rewrite(lambda df: df, snapshot.fragmented_periods(SEGMENTS_PER_DAY))


def _partition_date() -> Column:
    return F.when(F.col("end_ts") - F.col("start_ts") <= F.lit(DAY), F.col("start_ts"))


def _explode_session_slots(sessions: DataFrame, margin: int) -> DataFrame:
    first_slot = slot_number(F.col("start_ts"), MAX_GAP)
    last_slot = slot_number(F.col("end_ts"), MAX_GAP)
    return sessions.withColumn(
        "slot", F.explode(F.sequence(first_slot - margin, last_slot + margin))
    )
