"""Extract the readings of one machine as a wide time series."""

from collections.abc import Sequence
from datetime import date, datetime
from os import PathLike
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from plantlog.functions.times import to_naive_datetime
from plantlog.operators import selection
from plantlog.scratch import checkpoint
from plantlog.sources.store import Store


class Extract(NamedTuple):
    wide: DataFrame
    metadata: DataFrame


def extract(
    spark: SparkSession,
    store: str | PathLike | Store,
    plant_code: str,
    machine_no: str,
    start_time: str | date | None = None,
    end_time: str | date | None = None,
    event: str | None = None,
    sensor_names: Sequence[str] | None = None,
    limit: int | None = selection.DEFAULT_LIMIT,
    *,
    keep_absent_sensors: bool = False,
) -> Extract:
    """Return the earliest `limit` matching readings as a `wide` table, plus their sensor names, ids and units.

    `wide` has one row per `ts` and one numeric column per sensor name, both ascending. The limit
    counts readings, so the last row may be incomplete; pass None for no limit. An empty string or list
    disables that filter. A requested sensor with no readings gets a column only with `keep_absent_sensors`.

    Raises `PivotConflictError` if two selected readings have the same timestamp and sensor name.
    """
    store = store if isinstance(store, Store) else Store(spark, store)
    readings = checkpoint(
        select_readings(
            store,
            plant_code,
            machine_no,
            start_time,
            end_time,
            event,
            sensor_names,
            limit,
        )
    )
    pivot_columns = selection.get_pivot_columns(readings)
    if keep_absent_sensors and sensor_names:
        pivot_columns = sorted(set(sensor_names))
    return Extract(
        selection.pivot_sensors(readings, pivot_columns),
        selection.get_sensor_metadata(readings),
    )


def select_readings(
    store: Store,
    plant_code: str,
    machine_no: str,
    start_time: str | date | None = None,
    end_time: str | date | None = None,
    event: str | None = None,
    sensor_names: Sequence[str] | None = None,
    limit: int | None = selection.DEFAULT_LIMIT,
) -> DataFrame:
    """Return the readings that `extract` would pivot, in long format with string values."""
    snapshot = store.require().readings_table.latest()
    if not isinstance(plant_code, str) or not isinstance(machine_no, str):
        raise TypeError(
            "plant_code and machine_no must be text: '007' and '7' are different machines"
        )
    time_range = to_naive_datetime(start_time or datetime.min), to_naive_datetime(
        end_time or datetime.max
    )
    machine_filter = {"plant_code": plant_code, "machine_no": machine_no}
    readings = snapshot.read(
        values=machine_filter, during=time_range if start_time or end_time else None
    )
    readings = selection.filter_machine(readings, plant_code, machine_no)
    readings = selection.filter_time_range(readings, start_time, end_time)
    readings = selection.filter_sensors(readings, sensor_names)
    readings = selection.filter_event(readings, store.ledger(), event)
    return selection.get_earliest_readings(readings, limit)
