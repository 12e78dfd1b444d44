"""Tests that selective jobs process a bounded number of rows, measured from their executed plans."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from plantlog import PackedLogs, Store, append_readings
from plantlog.operators import batch_extract, selection
from plantlog.operators.catalog import accepted, describe_entries
from plantlog.operators.requests import count_request_files
from plantlog.plans import ingest
from plantlog.plans.extract import select_readings
from plantlog.queries import files
from plantlog.schemas import (
    EXTRACT_REQUESTS,
    INGEST_REQUESTS,
    LEDGER,
    LOG_FILES,
    READINGS,
)
from plantlog.sources.versioned import Snapshot, StreamBatch
from plantlog.streaming import monitors
from tests.support.builders import NOON, at, event, make_reading
from tests.support.metrics import collect_plan_metrics
from tests.support.tables import assert_same_rows, make_df

NEW_YEAR = datetime(2024, 1, 1)


def make_regular_readings(spark, count: int, step: timedelta, machine: str = "007"):
    """Generate evenly spaced readings for one sensor, starting at `NEW_YEAR`."""
    ts = F.expr(f"TIMESTAMP_NTZ '{NEW_YEAR}'") + F.lit(step) * F.col("id")
    fields = {
        name: F.lit(value)
        for name, value in make_reading(None, 1, machine=machine).items()
    }
    return (
        spark.range(count)
        .withColumns({**fields, "ts": ts, "file_date": ts.cast("date")})
        .select(READINGS.names)
    )


def test_narrow_extract_prunes_scan_and_finds_timestamps_outside_partition_month(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    row_count = 366 * 24 * 120
    bad_timestamp_rows = [
        make_reading(ts, 2)
        for ts in (datetime(2000, 1, 1), datetime(2024, 6, 1, 1, 0, 0, 500), None)
    ]
    year_df = make_regular_readings(spark, row_count, timedelta(seconds=30))
    append_readings(store, year_df.union(make_df(spark, READINGS, bad_timestamp_rows)))

    selected_df = select_readings(
        store, "AB", "007", "2024-06-01T00:00", "2024-06-01T04:00"
    )
    assert sum(collect_plan_metrics(selected_df, "Scan parquet")) < 0.05 * row_count
    assert selected_df.count() == 4 * 120 + 2
    assert {path.split("month=")[1][:6] for path in selected_df.inputFiles()} == {
        "202406",
        "202411",
    }
    assert select_readings(store, "AB", "007", end_time="2001-01-01").count() == 1
    assert (
        select_readings(store, "AB", "007", limit=None).filter("ts IS NULL").count()
        == 1
    )


def test_partitions_without_timestamp_stats_are_still_scanned(spark, tmp_path):
    folder = "data/segment=old/month=202411"
    make_df(spark, READINGS, [make_reading(NOON, 1)]).write.parquet(
        f"{tmp_path}/readings/{folder}"
    )
    store = Store(spark, tmp_path)
    store.readings_table.version_file(1).publish_text(
        json.dumps({"folders": [folder], "adopted": [], "streams": {}})
    )
    append_readings(store, make_df(spark, READINGS, [make_reading(at(1), 2)]))
    assert select_readings(store, "AB", "007", NOON, at(1)).count() == 2


@pytest.mark.parametrize("limit", [11, 700, 1000, 1001])
def test_large_limit_avoids_single_task_sort(spark, monkeypatch, capsys, limit):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    readings_df = make_df(
        session,
        READINGS,
        [make_reading(at(n % 37) if n % 9 else None, n % 800) for n in range(1000)],
    )
    expected_df = selection.get_earliest_readings(readings_df, limit)
    monkeypatch.setattr(selection, "ROWS_PER_SORT", 10)
    actual_df = selection.get_earliest_readings(readings_df, limit)
    assert_same_rows(actual_df, expected_df)
    actual_df.explain()
    assert "TakeOrdered" not in capsys.readouterr().out


def test_file_bytes_for_unselected_hours_are_not_shuffled(unhinted):
    paths = [
        f"logs/AB#{machine}211124{hour:02d}0000_Vib.csv"
        for hour in range(24)
        for machine in range(10)
    ]
    logs = PackedLogs(
        make_df(
            unhinted,
            LOG_FILES,
            [{"file_path": path, "file_bytes": b"x"} for path in paths],
        )
    )
    contents_df = logs.read(logs.entries().filter(F.col("source_file").isin(paths[:3])))
    assert collect_plan_metrics(
        contents_df, "Exchange", "shuffleRecordsWritten", carrying="file_bytes"
    ) == [10]
    assert contents_df.count() == 3


def test_load_file_sets_scans_packed_logs_once(unhinted, awkward, monkeypatch):
    parser_inputs = []
    original_parse_logs = ingest.parse_logs
    monkeypatch.setattr(
        ingest,
        "parse_logs",
        lambda df, _: parser_inputs.append(df) or original_parse_logs(df),
    )
    files.load_file_sets(unhinted, awkward.folder)
    assert [collect_plan_metrics(df, "Scan") for df in parser_inputs] == [
        [len(awkward.rows("log_files"))]
    ]


def test_extract_request_aggregates_only_its_machine_and_joins_few_time_buckets(
    spark, monkeypatch
):
    hour_count = 366 * 24
    captured_dfs = []
    original_up_to_limit = batch_extract._up_to_limit
    monkeypatch.setattr(
        batch_extract,
        "_up_to_limit",
        lambda df: captured_dfs.append(df) or original_up_to_limit(df),
    )
    requested_df, other_df = (
        make_regular_readings(spark, hour_count, timedelta(hours=1), machine)
        for machine in ("007", "8")
    )
    request = {"request_id": 1, "plant_code": "AB", "machine_no": "007", "row_limit": 5}
    queue_df = make_df(spark, EXTRACT_REQUESTS, [request])
    ledger_df = make_df(spark, LEDGER, [])
    result_df = batch_extract.run_extract_requests(
        queue_df, requested_df.union(other_df), ledger_df
    )
    assert sorted(row.ts for row in result_df.collect()) == [
        NEW_YEAR + timedelta(hours=n) for n in range(5)
    ]
    assert sum(df.count() for df in captured_dfs) < hour_count / 30
    counts_df = spark.read.parquet(*captured_dfs[0].inputFiles())
    assert counts_df.select("machine_no").distinct().collect() == [("007",)]


def test_root_folder_requests_avoid_cross_join_with_files(unhinted):
    paths = [
        f"logs/AB#{machine}211124{hour}0000_Vib.csv"
        for hour in (10, 12, 14)
        for machine in range(200)
    ]
    logs = PackedLogs(
        make_df(unhinted, LOG_FILES, [{"file_path": path} for path in paths])
    )
    settings = {
        "target_folder": "logs",
        "name_patterns": ["Vib"],
        "text_encoding": "utf-8",
        "run_label": "",
    }
    event_lists = [
        [event("trial", at(1).isoformat(), at(130 + n).isoformat())] for n in range(100)
    ]
    requests = [
        {"run_id": n, "event_list": events, **settings}
        for n, events in enumerate(event_lists)
    ]
    marks = [
        {"source_file": path, **event("trial", NOON, at(179))} for path in paths[-50:]
    ]
    catalog_df = accepted(describe_entries(logs.entries()))
    file_counts_df = count_request_files(
        make_df(unhinted, INGEST_REQUESTS, requests),
        catalog_df,
        make_df(unhinted, LEDGER, marks),
    )
    assert max(collect_plan_metrics(file_counts_df, "Join")) <= 3 * len(requests)
    assert sorted(file_counts_df.collect()) == [
        (n, True, 600, 400, 350 if n < 50 else 400) for n in range(100)
    ]


@pytest.mark.parametrize("job_type", [monitors.WindowStats, monitors.LoggingSessions])
def test_late_row_scan_cost_does_not_grow_with_history(
    spark, tmp_path, monkeypatch, job_type
):
    job = job_type(spark, str(tmp_path))
    original_scan = Snapshot._scan
    batch_ids = iter(range(4))

    def apply_and_count_scanned_rows(minutes) -> int:
        scans = []
        with monkeypatch.context() as patch:
            patch.setattr(
                Snapshot,
                "_scan",
                lambda *args: scans.append(original_scan(*args)) or scans[-1],
            )
            job.apply(
                make_df(spark, READINGS, [make_reading(at(n), 1) for n in minutes]),
                StreamBatch("s", next(batch_ids)),
            )
        return sum(df.count() for df in scans)

    def make_minute_offsets(days: range) -> list[int]:
        return [1440 * day + minute for day in days for minute in range(0, 120, 2)]

    apply_and_count_scanned_rows(make_minute_offsets(range(-20, -18)))
    baseline_count = apply_and_count_scanned_rows([-20 * 1440 + 1])
    apply_and_count_scanned_rows(make_minute_offsets(range(-18, 0)))
    assert apply_and_count_scanned_rows([-20 * 1440 + 3]) <= baseline_count + 2


def test_fragmented_day_partition_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(monitors, "SEGMENTS_PER_DAY", 2)
    job = monitors.WindowStats(spark, str(tmp_path))
    for batch_id, minutes in enumerate([[1], [2], [1, 2, 3]]):
        job.apply(
            make_df(spark, READINGS, [make_reading(at(n), n) for n in minutes]),
            StreamBatch("s", batch_id),
        )
    assert len(job.counted.latest().folders) == 1
    assert [row.number_count for row in job.read().collect()] == [3, 3]
