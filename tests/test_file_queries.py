"""Compare queries over raw logs with the brute-force reference implementation."""

import hashlib
from collections import Counter

from plantlog.queries.dataset import NAME_PATTERNS
from plantlog.queries.sql import get_query_sql
from tests.support.brute_force import MemoryStore, group_by
from tests.support.tables import assert_same_rows, parametrize_job_result, collect_rows


def time_range(readings, min_key, max_key):
    timestamps = [reading.ts for reading in readings if reading.ts]
    return {
        min_key: min(timestamps, default=None),
        max_key: max(timestamps, default=None),
    }


def get_set_bounds(logs):
    return {
        "set_start": min(log.start_time for log in logs),
        "set_end": max(log.end_time for log in logs),
    }


@parametrize_job_result("zip_members")
def test_zip_members(result, tables):
    assert_same_rows(result, tables.logs.members)


@parametrize_job_result("file_catalog")
def test_file_catalog(result, tables):
    expected = [
        {**vars(log), "internal_path": log.source_zip and log.source_file}
        for log in tables.logs.catalog()
    ]
    assert_same_rows(result, expected)


@parametrize_job_result("file_sets")
def test_file_sets(result, tables):
    expected = [
        {
            **vars(logs[0]),
            **get_set_bounds(logs),
            "prefix": prefix,
            "file_count": len(logs),
            "files": [{**log.key, "sensor_type": log.sensor_type} for log in logs],
        }
        for prefix, logs in tables.logs.sets().items()
    ]
    assert_same_rows(result, expected)


@parametrize_job_result("file_event_overlap")
def test_file_event_overlap(result, tables):
    store = MemoryStore(ledger=tables.rows("load_ledger"))
    expected = [
        {**log.key, **event, "covered": store.covers(log, event)}
        for log in tables.logs.catalog()
        for event in log.events(tables.events)
    ]
    assert_same_rows(result, expected)


@parametrize_job_result("pending_files")
def test_pending_files(result, tables):
    pending = MemoryStore(ledger=tables.rows("load_ledger")).pending(
        tables.logs.catalog(), tables.events
    )
    file_sets = tables.logs.sets()
    expected = [
        {**vars(log), **get_set_bounds(file_sets[log.prefix]), "prefix": log.prefix}
        for log in pending
    ]
    assert_same_rows(result, expected)


@parametrize_job_result("plan_ingest_requests")
def test_plan_ingest_requests(result, tables):
    store = MemoryStore(ledger=tables.rows("load_ledger"))
    expected = []
    events_by_run = group_by(
        tables.run(get_query_sql("validate_events")), lambda entry: entry["run_id"]
    )
    for request in tables.rows("ingest_requests"):
        events, counts = events_by_run[request["run_id"]], [None] * 3
        is_complete = (
            None not in request.values() and None not in request["name_patterns"]
        )
        accepted = is_complete and all(entry["list_ok"] for entry in events)
        if accepted:
            logs, folder = (
                tables.logs.catalog(request["name_patterns"]),
                request["target_folder"] + "/",
            )
            logs = [
                log
                for log in logs
                if (log.source_zip or log.source_file).startswith(folder)
            ]
            counts = (
                len(logs),
                sum(bool(log.events(events)) for log in logs),
                len(store.pending(logs, events)),
            )
        count_columns = ("catalog_files", "overlapping_count", "pending_count")
        expected.append(
            {**request, "accepted": accepted, **dict(zip(count_columns, counts))}
        )
    assert_same_rows(result, expected)


@parametrize_job_result("transcode_logs")
def test_transcode_logs(result, tables):
    expected = [
        {**log.key, "line_count": len(lines), "clean_text": "\n".join(lines)}
        for log in tables.logs.catalog()
        if (lines := log.parse().lines) is not None
    ]
    assert_same_rows(result, expected)


@parametrize_job_result("parse_log_rows")
def test_parse_log_rows(result, tables):
    expected = [
        {**log.key, "row_no": row_no, "cells": cells}
        for log in tables.logs.catalog()
        for row_no, cells in enumerate(log.parse().rows, 1)
    ]
    assert_same_rows(result, expected)


@parametrize_job_result("log_columns")
def test_log_columns(result, tables):
    expected = [
        {**log.key, **column}
        for log in tables.logs.catalog()
        for column in log.parse().columns
    ]
    assert_same_rows(result, expected)


@parametrize_job_result("unpivot_logs")
def test_unpivot_logs(result, tables):
    expected = [
        {**log.key, **reading._asdict()}
        for log in tables.logs.catalog()
        for reading in log.readings()
    ]
    assert_same_rows(result, expected)


@parametrize_job_result("load_file_sets")
def test_load_file_sets(result, tables):
    owned_readings = MemoryStore().owned_readings(tables.logs.catalog())
    expected = [
        {**log.key, **reading._asdict(), "prefix": log.prefix}
        for log, reading in owned_readings
    ]
    assert_same_rows(result, expected)


@parametrize_job_result("rejected_files")
def test_rejected_files(result, tables):
    folder = tables.logs
    expected = [
        {"source_file": path, "source_zip": None, "stage": "archive"}
        for path in folder.broken_archives
    ]
    undated_logs = [
        log for log in folder.named if log.matches(NAME_PATTERNS) and not log.start_time
    ]
    expected += [{**log.key, "stage": "name"} for log in undated_logs]
    expected += [
        {**log.key, "stage": log.parse().stage}
        for log in folder.catalog()
        if log.parse().stage
    ]
    assert_same_rows(result.drop("reason"), expected)
    assert all(row["reason"] for row in collect_rows(result))


@parametrize_job_result("store_ledger_audit")
def test_store_ledger_audit(result, tables):
    store = tables.store()
    catalog_counts = Counter(log.source_file for log in tables.logs.catalog())
    reading_counts = Counter(reading.source_file for reading in store.readings)
    mark_counts = Counter(source_file for source_file, _ in store.ledger)
    expected = [
        {
            "source_file": path,
            "catalog_files": catalog_counts[path],
            "reading_count": reading_counts[path],
            "mark_count": mark_counts[path],
            "status": [["not_loaded", "no_readings"], ["unmarked", "loaded"]][
                path in reading_counts
            ][path in mark_counts],
        }
        for path in catalog_counts + reading_counts + mark_counts
    ]
    assert_same_rows(result, expected)


@parametrize_job_result("grown_files")
def test_grown_files(result, tables):
    store, expected = tables.store(), []
    stored_keys = {
        (reading.source_file, reading.parameter_id) for reading in store.readings
    }
    for log in tables.logs.catalog():
        missing = {
            row
            for row in log.readings()
            if (row.source_file, row.parameter_id) in stored_keys
        } - store.readings
        if missing and not store.pending([log], tables.events):
            missing_range = time_range(missing, "first_missing", "last_missing")
            expected.append({**log.key, "missing_rows": len(missing), **missing_range})
    assert_same_rows(result, expected)


@parametrize_job_result("endless_rereads")
def test_endless_rereads(result, tables):
    store = MemoryStore(ledger=tables.rows("load_ledger"))
    run = store.ingest(tables.logs, tables.events)
    expected = [
        {**log.key, **event, "cause": "rejected" if log.parse().stage else cause}
        for log in tables.logs.catalog()
        for cause in ["window" if log.prefix in run.productive else "empty_set"]
        for event in log.events(tables.events)
        if not store.covers(log, event)
    ]
    assert_same_rows(result, expected)


@parametrize_job_result("duplicate_logs")
def test_duplicate_logs(result, tables):
    expected = [
        {
            **log.key,
            "content_sha256": hashlib.sha256(data).hexdigest(),
            "byte_count": len(data),
            "copy_count": len(copies),
            "is_first": log is copies[0],
        }
        for data, copies in group_by(
            tables.logs.catalog(), lambda log: log.data
        ).items()
        if data is not None and len(copies) > 1
        for log in copies
    ]
    assert_same_rows(result, expected)


@parametrize_job_result("event_coverage")
def test_event_coverage(result, tables):
    expected = []
    for logs in group_by(
        tables.logs.catalog(), lambda log: (log.plant_code, log.machine_no)
    ).values():
        for event in tables.events:
            clipped = [
                (
                    max(log.start_time, event["start_time"]),
                    min(log.end_time, event["end_time"]),
                )
                for log in logs
            ]
            if spans := [(start, end) for start, end in clipped if start < end]:
                bounds = sorted(
                    {
                        event["start_time"],
                        event["end_time"],
                        *(bound for span in spans for bound in span),
                    }
                )
                intervals = group_by(
                    zip(bounds, bounds[1:]),
                    lambda interval: any(a <= interval[0] < b for a, b in spans),
                )
                covered, gaps = (
                    [(b - a).total_seconds() for a, b in intervals[is_covered]]
                    for is_covered in (True, False)
                )
                durations = {
                    "covered_seconds": sum(covered),
                    "longest_gap_seconds": max(gaps, default=0.0),
                }
                expected.append(
                    {**vars(logs[0]), **event, "file_count": len(spans), **durations}
                )
    assert_same_rows(result, expected)


@parametrize_job_result("stream_log_files")
def test_stream_log_files(result, tables):
    expected = [
        {
            **log.key,
            "reading_count": len(readings),
            "parameter_count": len({reading.parameter_id for reading in readings}),
            "null_values": sum(reading.value is None for reading in readings),
            **time_range(readings, "first_ts", "last_ts"),
        }
        for log in tables.logs.catalog()
        if log.events(tables.events) and (readings := log.readings())
    ]
    assert_same_rows(result, expected)
