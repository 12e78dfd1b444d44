"""Tests of the side outputs that delivery jobs write to their output folders."""

from plantlog.plans import deliveries
from plantlog.queries.dataset import ENCODING, NAME_PATTERNS, Dataset
from plantlog.queries.extracts import MAIN_SENSORS
from tests.support.tables import assert_same_rows, collect_rows


def get_quarantine_stages(spark, output_dir):
    return {
        row.stage for row in spark.read.parquet(f"{output_dir}/quarantine").collect()
    }


def test_each_file_job_quarantines_failures_from_its_own_stages(
    spark, awkward, tmp_path
):
    dataset = Dataset(spark, awkward.folder)
    deliveries.list_archives(dataset.logs(), f"{tmp_path}/a")
    deliveries.catalog_logs(dataset.logs(), NAME_PATTERNS, f"{tmp_path}/b")
    deliveries.transcode_logs(dataset.logs(), NAME_PATTERNS, ENCODING, f"{tmp_path}/c")
    deliveries.tabulate_logs(dataset.logs(), NAME_PATTERNS, ENCODING, f"{tmp_path}/d")
    expected = [
        {"archive"},
        {"archive", "name"},
        {"read", "decode"},
        {"read", "decode", "parse"},
    ]
    assert [get_quarantine_stages(spark, tmp_path / job) for job in "abcd"] == expected


def test_event_export_partitions_by_machine_and_writes_sensor_metadata(
    spark, awkward, tmp_path
):
    dataset = Dataset(spark, awkward.folder)
    exported_df = deliveries.export_event(
        dataset.readings(), dataset.ledger(), "summer_campaign", str(tmp_path)
    )
    partitions = {
        f"plant_code={row.plant_code}/machine_no={row.machine_no}"
        for row in exported_df.collect()
    }
    assert {
        str(path.relative_to(tmp_path / "readings"))
        for path in tmp_path.glob("readings/*/*")
    } == partitions
    sensors_df = exported_df.select("parameter_name", "parameter_id", "unit").distinct()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/sensors"), sensors_df)


def test_fleet_export_quarantines_exactly_the_conflicting_readings(
    spark, awkward, tmp_path
):
    deliveries.export_fleet_table(
        Dataset(spark, awkward.folder).readings(), MAIN_SENSORS, str(tmp_path)
    )
    conflicts = awkward.run(
        f"""
        SELECT * FROM stored_readings WHERE ts IS NOT NULL AND parameter_name IN {MAIN_SENSORS}
        QUALIFY count(*) OVER (PARTITION BY plant_code, machine_no, ts, parameter_name) > 1"""
    )
    assert conflicts
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), conflicts)


def test_each_conflicting_request_is_quarantined_with_one_example_conflict(
    spark, awkward, tmp_path
):
    dataset = Dataset(spark, awkward.folder)
    deliveries.deliver_requests(
        dataset.table("extract_requests"),
        dataset.readings(),
        dataset.ledger(),
        str(tmp_path),
    )
    conflicts = awkward.select(
        "SELECT request_id, ts, parameter_name FROM answers GROUP BY ALL HAVING count(*) > 1"
    )
    quarantined = collect_rows(spark.read.parquet(f"{tmp_path}/quarantine"))
    assert (
        sorted(row["request_id"] for row in quarantined)
        == sorted({row["request_id"] for row in conflicts})
        != []
    )
    assert all(row in conflicts for row in quarantined)
