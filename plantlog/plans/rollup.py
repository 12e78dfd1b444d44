"""Aggregate tables per sensor and time window, maintained incrementally by merging in new readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog.functions.numbers import to_finite_number
from plantlog.functions.times import HOUR, floor_time
from plantlog.schemas import DOUBLE, LONG, SENSOR_KEY, SENSORS, TIME, schema_of
from plantlog.scratch import materialize
from plantlog.sources.versioned import Layout, StreamBatch, VersionedTable


def summary_layout(start_col: str, grain: str = "month") -> Layout:
    """Return the layout of a summary table whose window start time is in `start_col`."""
    measures = {"reading_count": LONG, "number_count": LONG}
    measures |= dict.fromkeys(
        ("min_value", "max_value", "sum_value", "mean_value"), DOUBLE
    )
    return Layout(
        schema_of(SENSORS, **{start_col: TIME}, **measures),
        dated_by=lambda: F.col(start_col),
        grain=grain,
    )


def summarize(numeric_readings: DataFrame, start_col: str) -> DataFrame:
    """Aggregate the `number` column per sensor and window."""
    return numeric_readings.groupBy(*SENSOR_KEY, start_col).agg(
        F.count("*").alias("reading_count"),
        F.count("number").alias("number_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.sum("number").alias("sum_value"),
        F.avg("number").alias("mean_value"),
    )


def merge_summaries(summaries: DataFrame, start_col: str) -> DataFrame:
    """Merge partial aggregates into one row per sensor and window."""
    return summaries.groupBy(*SENSOR_KEY, start_col).agg(
        F.sum("reading_count").alias("reading_count"),
        F.sum("number_count").alias("number_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("sum_value").alias("sum_value"),
        F.try_divide(F.sum("sum_value"), F.sum("number_count")).alias("mean_value"),
    )


class HourlyRollup:
    """Hourly aggregates with one row per sensor and `hour_start`. Readings with a null timestamp are excluded."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, summary_layout("hour_start"))

    def read(self) -> DataFrame:
        return self.table.read().drop("sum_value")

    def rebuild(self, readings: DataFrame) -> None:
        self.table.latest().rewrite(lambda _: self._hours(readings))

    def merge(
        self, new_readings: DataFrame, batch: StreamBatch | None = None
    ) -> DataFrame:
        """Merge in readings that have not been aggregated yet, such as the result of an append.

        Only the affected month partitions are rewritten, and passing `batch` makes retries
        idempotent. Returns the changed hourly rows with their new values and a
        `merge_action` of "updated" or "inserted".
        """
        join_keys = [*SENSOR_KEY, "hour_start"]
        changes = materialize(self._hours(new_readings), "hours")
        months = self.table.layout.periods_of(changes)
        snapshot = self.table.latest()
        if batch is None or not snapshot.has_applied(batch):
            snapshot.rewrite(
                lambda df: merge_summaries(df.unionByName(changes), "hour_start"),
                months,
                batch,
            )

        added_counts = changes.select(
            *join_keys, F.col("reading_count").alias("gained")
        )
        action = F.when(F.col("reading_count") > F.col("gained"), "updated").otherwise(
            "inserted"
        )
        changed_rows = self.table.latest().read(months).join(added_counts, join_keys)
        return changed_rows.withColumn("merge_action", action).drop(
            "sum_value", "gained"
        )

    @staticmethod
    def _hours(readings: DataFrame) -> DataFrame:
        numeric_readings = readings.filter(F.isnotnull("ts")).withColumns(
            {
                "hour_start": floor_time(F.col("ts"), HOUR),
                "number": to_finite_number(F.col("value")),
            }
        )
        return summarize(numeric_readings, "hour_start")
