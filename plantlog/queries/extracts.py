"""Extracts and exports of stored readings."""

from pyspark.sql import DataFrame, SparkSession

from plantlog.operators import batch_extract, ledger, selection
from plantlog.plans import deliveries
from plantlog.plans.extract import extract
from plantlog.queries.dataset import Dataset
from plantlog.queries.loading import run_scheduled_ingest
from plantlog.schemas import MACHINE_KEY

TEST_RIG = {"plant_code": "KVR", "machine_no": "007"}
ENDURANCE_START = {
    **TEST_RIG,
    "start_time": "2024-01-05 01:00:00",
    "end_time": "2024-01-05 05:00:00",
    "event": "endurance_run",
    "sensor_names": ("bearing_temp", "shaft_speed", "vib_rms"),
}
MAIN_SENSORS = ("ambient_temp", "bearing_temp", "motor_load", "shaft_speed", "vib_rms")

_READING_COLUMNS = ("ts", "parameter_id", "parameter_name", "unit")


def extract_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the test rig's temperature, speed and vibration near the start of the endurance run."""
    return extract(
        spark,
        Dataset(spark, data_dir).store(),
        **ENDURANCE_START,
        keep_absent_sensors=True,
    ).wide


def earliest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 earliest readings in the store, useful for spotting clock resets."""
    earliest = selection.get_earliest_readings(
        Dataset(spark, data_dir).readings(), selection.DEFAULT_LIMIT
    )
    return selection.with_numeric_value(earliest).select(
        *MACHINE_KEY, *_READING_COLUMNS, "value_numeric"
    )


def sensor_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted sensor names, IDs and units that can map to an extract column."""
    return selection.get_sensor_metadata(Dataset(spark, data_dir).readings())


def extract_all_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the test rig's first readings of 2024 for all sensors, then unpivot to long format."""
    wide, _ = extract(
        spark, Dataset(spark, data_dir).store(), **TEST_RIG, start_time="2024-01-01"
    )
    return selection.unpivot_sensors(wide)


def ingest_then_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental ingest, then extract the newly loaded overspeed trial."""
    data = Dataset(spark, data_dir)
    store = data.store()
    run_scheduled_ingest(data, store)
    return extract(
        spark,
        store,
        **TEST_RIG,
        start_time="2024-01-05 05:10:00",
        event="overspeed_trial",
        sensor_names=("ambient_temp", "energy_total", "motor_load"),
        keep_absent_sensors=True,
    ).wide


def extract_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings matching each queued extract request."""
    data = Dataset(spark, data_dir)
    return batch_extract.run_extract_requests(
        data.table("extract_requests"), data.readings(), data.ledger()
    )


def extract_batch_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide-format result of each queued extract request that can be pivoted."""
    data = Dataset(spark, data_dir)
    requests = data.table("extract_requests")
    return deliveries.deliver_requests(
        requests, data.readings(), data.ledger(), data.new_folder("answers")
    )


def extract_batch_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor names, IDs and units in the result of each queued extract request."""
    return batch_extract.get_result_metadata(extract_batch(spark, data_dir))


def numeric_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored readings with values parsed as numbers; non-numeric values become null."""
    readings = selection.with_numeric_value(Dataset(spark, data_dir).readings())
    return readings.select(*MACHINE_KEY, *_READING_COLUMNS, "value_numeric")


def readings_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading once per event that its source file was loaded for."""
    data = Dataset(spark, data_dir)
    tagged = ledger.tag_events(data.readings(), data.ledger())
    return tagged.select(
        *MACHINE_KEY, *_READING_COLUMNS, "value", "source_file", "event"
    )


def export_event_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all summer campaign readings, partitioned by machine."""
    data = Dataset(spark, data_dir)
    return deliveries.export_event(
        data.readings(), data.ledger(), "summer_campaign", data.new_folder("export")
    )


def fleet_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the main sensors of all machines as one wide table."""
    data = Dataset(spark, data_dir)
    return deliveries.export_fleet_table(
        data.readings(), MAIN_SENSORS, data.new_folder("fleet")
    )
