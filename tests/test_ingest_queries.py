"""Compare end-to-end ingest runs with the brute-force reference implementation."""

from collections import Counter
from datetime import datetime

from tests.support.brute_force import (
    MemoryStore,
    group_by,
    parse_number,
    get_filename_prefix,
)
from tests.support.tables import assert_same_rows, parametrize_job_result


@parametrize_job_result("ingest_first_run")
def test_first_run(result, tables):
    run = MemoryStore().ingest(tables.logs, tables.events)
    assert_same_rows(result, run.added)


@parametrize_job_result("ingest_incremental")
def test_incremental_run(result, tables):
    run = tables.store().ingest(tables.logs, tables.events)
    assert_same_rows(result, run.added)


@parametrize_job_result("ingest_reread")
def test_reread_matches_run_without_ledger(result, tables):
    run = MemoryStore(tables.rows("stored_readings")).ingest(tables.logs, tables.events)
    assert_same_rows(result, run.added)


@parametrize_job_result("ledger_marks")
def test_ledger_marks(result, tables):
    run = tables.store().ingest(tables.logs, tables.events)
    assert_same_rows(result, run.marks)


@parametrize_job_result("ingest_ledger_update")
def test_ledger_update(result, tables):
    store = tables.store()
    store.ingest(tables.logs, tables.events)
    assert_same_rows(result, store.ledger.values())


@parametrize_job_result("ingest_report")
def test_report(result, tables):
    run = tables.store().ingest(tables.logs, tables.events)
    pending, rejected = (
        group_by(logs, lambda log: log.prefix) for logs in (run.pending, run.rejected)
    )
    added_counts = Counter(
        get_filename_prefix(reading.source_file) for reading in run.added
    )
    expected = [
        {
            "prefix": prefix,
            "catalog_files": len(logs),
            "pending_count": len(pending[prefix]),
            "rejected_count": len(rejected[prefix]),
            "rows_read": sum(len(log.readings()) for log in pending[prefix]),
            "rows_added": added_counts[prefix],
        }
        for prefix, logs in tables.logs.sets().items()
    ]
    assert_same_rows(result, expected)


@parametrize_job_result("ingest_rerun")
def test_rerun(result, tables):
    store, expected = tables.store(), []
    for run_no in (1, 2):
        run = store.ingest(tables.logs, tables.events)
        counts = map(
            len, (run.pending, run.rejected, run.added, store.readings, store.ledger)
        )
        count_columns = (
            "pending_count",
            "rejected_count",
            "rows_added",
            "store_rows",
            "ledger_rows",
        )
        expected.append({"run_no": run_no, **dict(zip(count_columns, counts))})
    assert_same_rows(result, expected)


@parametrize_job_result("ingest_restart")
def test_restart_matches_clean_run(result, tables):
    store = tables.store()
    store.ingest(tables.logs, tables.events)
    readings_by_file = group_by(store.readings, lambda reading: reading.source_file)
    marks_by_file = group_by(store.ledger.values(), lambda mark: mark["source_file"])
    expected = [
        {
            "source_file": path,
            "reading_count": len(readings_by_file[path]),
            "parameter_count": len(
                {reading.parameter_id for reading in readings_by_file[path]}
            ),
            "mark_count": len(marks_by_file[path]),
            "marked_until": max(
                (mark["end_time"] for mark in marks_by_file[path]), default=None
            ),
        }
        for path in {*readings_by_file, *marks_by_file}
    ]
    assert_same_rows(result, expected)


@parametrize_job_result("ingest_retry_encoding")
def test_retry_with_another_encoding(result, tables):
    store = MemoryStore()
    store.ingest(tables.logs, tables.events)
    retry = store.ingest(tables.logs, tables.events, "utf-8")
    assert_same_rows(result, retry.added)


@parametrize_job_result("ingest_then_extract")
def test_ingest_then_extract(result, tables):
    store = tables.store()
    sensors = ("ambient_temp", "energy_total", "motor_load")
    store.ingest(tables.logs, tables.events)
    matching = [
        reading
        for reading in store.readings
        if (reading.plant_code, reading.machine_no) == ("KVR", "007")
        and (reading.ts or datetime.min) >= datetime(2024, 1, 5, 5, 10)
        and reading.parameter_name in sensors
        and (reading.source_file, "overspeed_trial") in store.ledger
    ]
    selected = sorted(
        matching, key=lambda reading: (reading.ts, reading.parameter_name)
    )[:1000]
    expected = [
        {
            "ts": ts,
            **dict.fromkeys(sensors),
            **{
                reading.parameter_name: parse_number(reading.value)
                for reading in readings
            },
        }
        for ts, readings in group_by(selected, lambda reading: reading.ts).items()
    ]
    assert expected
    assert_same_rows(result, expected)
