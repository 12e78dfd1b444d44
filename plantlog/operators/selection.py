"""Filter stored readings and pivot them into wide time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.functions.numbers import to_number
from plantlog.functions.times import wall_clock
from plantlog.operators.ledger import get_event_files
from plantlog.schemas import MACHINE_KEY
from plantlog.scratch import materialize

# Sort by timestamp; the other columns are tie-breakers that make a limit deterministic.
READING_ORDER = ("ts", "parameter_name", "parameter_id", "source_file", "unit", "value")

# Default maximum number of readings in an extract.
DEFAULT_LIMIT = 1000

# Maximum number of readings to sort in a single task. Affects performance only, never the result.
ROWS_PER_SORT = 500_000

METADATA_COLUMNS = ("parameter_name", "parameter_id", "unit")


class PivotConflictError(ValueError):
    """Raised when multiple readings map to one pivot cell, rather than silently averaging or dropping them."""


def reading_order() -> list[Column]:
    return [F.asc_nulls_last(name) for name in READING_ORDER]


def filter_machine(readings: DataFrame, plant_code: str, machine_no: str) -> DataFrame:
    return readings.filter(
        (F.col("plant_code") == plant_code) & (F.col("machine_no") == machine_no)
    )


def filter_time_range(
    readings: DataFrame, start: str | date | None, end: str | date | None
) -> DataFrame:
    """Filter by optional, inclusive time bounds. Setting either one drops readings with a null timestamp."""
    if start:
        readings = readings.filter(F.col("ts") >= wall_clock(start))
    if end:
        readings = readings.filter(F.col("ts") <= wall_clock(end))
    return readings


def filter_sensors(
    readings: DataFrame, sensor_names: Sequence[str] | None
) -> DataFrame:
    """Keep the listed parameter names; an empty list keeps all."""
    if isinstance(sensor_names, str) and sensor_names:
        raise TypeError("sensor_names must be a list of texts, not one text")
    return (
        readings.filter(F.col("parameter_name").isin(*sensor_names))
        if sensor_names
        else readings
    )


def filter_event(
    readings: DataFrame, ledger: DataFrame, event: str | None
) -> DataFrame:
    """Keep all readings from the files loaded for `event`, including those outside its time window."""
    if not event:
        return readings
    return readings.join(
        get_event_files(ledger, event), "source_file", "left_semi"
    ).select(readings.columns)


def get_earliest_readings(readings: DataFrame, limit: int | None) -> DataFrame:
    """Return the earliest `limit` readings (null timestamps last), or all readings if `limit` is None."""
    if limit is None:
        return readings
    ordered = readings.orderBy(*reading_order())
    if limit <= ROWS_PER_SORT:
        return ordered.limit(max(limit, 0))
    # Spark's limit ends in a single task, so filter on row ids instead. They increase across a
    # distributed sort and are consecutive within each partition.
    id_columns = {
        "partition": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed = materialize(ordered.withColumns(id_columns), "ordered")
    for _, first_id, row_count in sorted(
        indexed.groupBy("partition").agg(F.min("place"), F.count("*")).collect()
    ):
        if limit <= row_count:
            return indexed.filter(F.col("place") < first_id + limit).drop(*id_columns)
        limit -= row_count
    return readings


def with_numeric_value(readings: DataFrame) -> DataFrame:
    """Add `value_numeric`, which is null for non-numeric values."""
    return readings.withColumn("value_numeric", to_number(F.col("value")))


def get_sensor_metadata(readings: DataFrame) -> DataFrame:
    """Return the distinct combinations of parameter name, id and unit, sorted."""
    return readings.select(*METADATA_COLUMNS).distinct().orderBy(*METADATA_COLUMNS)


def get_pivot_columns(readings: DataFrame) -> list[str]:
    """Return the sorted sensor names to pivot on, after checking that no cell has multiple readings."""
    max_values = int(readings.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    cell_counts = readings.groupBy("parameter_name", "ts").count()
    first_conflict = F.min(
        F.when(
            F.col("count") > 1,
            F.coalesce(F.col("ts").cast("string"), F.lit("null time")),
        )
    )
    sensors = sorted(
        cell_counts.groupBy("parameter_name")
        .agg(first_conflict)
        .limit(max_values + 1)
        .collect()
    )
    if len(sensors) > max_values:
        raise ValueError(
            f"more than {max_values} sensors (spark.sql.pivotMaxValues); name the ones you need"
        )
    for name, conflict_ts in sensors:
        if conflict_ts is not None:
            raise PivotConflictError(f"several readings of {name!r} at {conflict_ts}")
    return [name for name, _ in sensors]


def pivot_sensors(readings: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot to one row per `ts`, ascending, with one numeric column per name. Missing values are null."""
    # Pivot on position because sensor names may contain dots or differ only in case.
    position = F.array_position(
        F.lit(list(names)).cast("array<string>"), F.col("parameter_name")
    )
    cells = with_numeric_value(readings).withColumn("position", position)
    wide = (
        cells.groupBy("ts")
        .pivot("position", list(range(1, len(names) + 1)))
        .max("value_numeric")
    )
    return wide.orderBy(F.asc_nulls_last("ts")).toDF("ts", *names)


def unpivot_sensors(wide: DataFrame) -> DataFrame:
    """Unpivot a wide table to a fixed schema with one row per cell, including null cells."""
    names = wide.columns[1:]
    positional = wide.toDF("ts", *(f"sensor_{index}" for index in range(len(names))))
    values = F.array(*positional.columns[1:]).cast("array<double>")
    cells = positional.select(
        "ts", F.posexplode(values).alias("position", "value_numeric")
    )
    name = F.get(F.lit(names).cast("array<string>"), F.col("position"))
    return cells.select(
        "ts",
        (F.col("position") + 1).alias("column_no"),
        name.alias("parameter_name"),
        "value_numeric",
    )


def pivot_fleet(readings: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot to one row per machine and `ts`. Cells with multiple readings are null and listed in `clashing`."""
    numeric_readings = with_numeric_value(
        filter_sensors(readings, names).filter(F.isnotnull("ts"))
    )
    cells, conflicts = [], []
    for name in names:
        is_sensor = F.col("parameter_name") == name
        count = F.count_if(is_sensor)
        cells.append(
            F.when(count == 1, F.max(F.when(is_sensor, F.col("value_numeric")))).alias(
                name
            )
        )
        conflicts.append(F.when(count > 1, name))
    return numeric_readings.groupBy(*MACHINE_KEY, "ts").agg(
        *cells, F.array_compact(F.array(*conflicts)).alias("clashing")
    )
