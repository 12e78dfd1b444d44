"""Tests for extract filtering, row limits and pivoting."""

from itertools import product

import pytest

from plantlog import PivotConflictError, Store, append_readings, extract, upsert_ledger
from plantlog.operators import batch_extract
from plantlog.operators.batch_extract import run_extract_requests
from plantlog.queries.dataset import Dataset
from plantlog.queries.sql import get_query_sql
from plantlog.schemas import EXTRACT_REQUESTS, LEDGER, MARKS, READINGS
from tests.support.builders import at, event, make_reading
from tests.support.tables import assert_same_rows, make_df

PARAMETER_NAMES = ["A", "a", "a.b", "b`c", "ts", "Ａ", "𠀋"]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    rows = [
        make_reading(at(minute), minute + 0.5, name)
        for minute in range(3)
        for name in ("speed", "load")
    ]
    rows += [
        make_reading(None, 9, "speed"),
        make_reading(at(9), "ERR", "load", source_file="other.csv"),
    ]
    rows += [
        make_reading(at(0), value, name, machine="7")
        for value, name in enumerate(PARAMETER_NAMES)
    ]
    rows += [
        make_reading(at(minute), 1, machine="8", parameter_id=key)
        for minute, key in ((0, "x"), (1, "x"), (1, "y"))
    ]
    marks = [
        {
            **event(name, at(0), at(1)),
            "mark_no": 0,
            "source_file": rows[0]["source_file"],
        }
        for name in "ef"
    ]
    store = Store(spark, tmp_path_factory.mktemp("store"))
    append_readings(store, make_df(spark, READINGS, rows))
    upsert_ledger(store, make_df(spark, MARKS, marks))
    return store


def extract_timestamps(spark, store, **filters):
    return [
        row.ts for row in extract(spark, store, "AB", "007", **filters).wide.collect()
    ]


def test_empty_filters_are_ignored_and_ledger_marks_do_not_duplicate_rows(spark, store):
    assert extract_timestamps(
        spark, store, start_time="", event="", sensor_names=[]
    ) == [at(0), at(1), at(2), at(9), None]


def test_time_bounds_are_inclusive_and_exclude_null_timestamps(spark, store):
    assert extract_timestamps(
        spark, store, start_time=at(1), end_time=at(2).isoformat()
    ) == [at(1), at(2)]


def test_event_filter_selects_entire_files(spark, store):
    assert extract_timestamps(spark, store, event="e") == [at(0), at(1), at(2), None]


def test_limit_applies_to_readings_before_pivot(spark, store):
    assert extract(spark, store, "AB", "007", limit=3).wide.collect() == [
        (at(0), 0.5, 0.5),
        (at(1), 1.5, None),
    ]


def test_sensor_without_readings_gets_column_only_when_requested(spark, store):
    kwargs = {
        "plant_code": "AB",
        "machine_no": "007",
        "sensor_names": ["speed", "absent"],
    }
    assert extract(spark, store, **kwargs).wide.columns == ["ts", "speed"]
    assert extract(spark, store, **kwargs, keep_absent_sensors=True).wide.columns == [
        "ts",
        "absent",
        "speed",
    ]


def test_special_column_names_are_preserved_and_sorted_by_code_point(spark, store):
    wide_df, metadata_df = extract(spark, store, "AB", "7")
    assert wide_df.columns == ["ts", *PARAMETER_NAMES]
    assert wide_df.collect() == [(at(0), *range(len(PARAMETER_NAMES)))]
    assert [row.parameter_name for row in metadata_df.collect()] == PARAMETER_NAMES


def test_empty_result_has_only_timestamp_column(spark, store):
    wide_df, metadata_df = extract(spark, store, "AB", "07")
    assert (wide_df.columns, wide_df.count(), metadata_df.count()) == (["ts"], 0, 0)


def test_pivot_conflict_is_reported_only_within_limit(spark, store):
    with pytest.raises(PivotConflictError, match="'vib_rms' at 2024-11-21 12:01:00"):
        extract(spark, store, "AB", "8")
    assert extract(spark, store, "AB", "8", limit=2).wide.count() == 2


def test_rejects_invalid_arguments(spark, store, tmp_path):
    with pytest.raises(TypeError):
        extract(spark, store, "AB", 7)
    with pytest.raises(TypeError):
        extract(spark, store, "AB", "7", sensor_names="speed")
    with pytest.raises(FileNotFoundError):
        extract(spark, tmp_path, "AB", "7")


def test_batch_results_are_independent_of_slot_size(spark, tables):
    dataset = Dataset(spark, tables.folder)
    result_df = run_extract_requests(
        dataset.table("extract_requests"),
        dataset.readings(),
        dataset.ledger(),
        rows_per_slot=7,
    )
    assert_same_rows(result_df, tables.run(get_query_sql("extract_batch")))


def test_batch_extract_handles_skew_from_dense_repeated_and_null_timestamps(
    spark, monkeypatch
):
    monkeypatch.setattr(batch_extract, "ZOOM", 8)
    ts_rows = [make_reading(at(n / 10), n, name) for n in range(200) for name in "ab"]
    sensor_files = [
        (name, f"{file_no:02d}.csv") for name in "ab" for file_no in range(20)
    ]
    null_ts_rows = [
        make_reading(None, 1000 + n, name, source_file=path)
        for n, (name, path) in enumerate(sorted(sensor_files * 9))
    ]
    ts_rows += [{**row, "ts": at(30)} for row in null_ts_rows]
    cases = product([None, at(7.75)], ["ab", "b"], [1, 230, 555, 900])
    requests, expected = [], []
    for request_id, (start, names, limit) in enumerate(cases):
        params = {
            "request_id": request_id,
            "start_time": start,
            "sensor_names": list(names),
            "row_limit": limit,
        }
        requests.append({**ts_rows[0], **params})
        rows = (
            [row for row in ts_rows if row["ts"] >= start]
            if start
            else ts_rows + null_ts_rows
        )
        selected = enumerate(
            [row for row in rows if row["parameter_name"] in names][:limit], 1
        )
        expected += [
            {**row, **params, "row_no": row_no, "value_numeric": float(row["value"])}
            for row_no, row in selected
        ]
    inputs = (
        make_df(spark, EXTRACT_REQUESTS, requests),
        make_df(spark, READINGS, ts_rows + null_ts_rows),
        make_df(spark, LEDGER, []),
    )
    assert_same_rows(run_extract_requests(*inputs, rows_per_slot=10), expected)
