"""Tests for migrating tables from a single-node loader."""

import json

import pyarrow as pa
import pyarrow.parquet as pq

from plantlog import Store, cli
from tests.support.builders import at, make_reading
from tests.support.tables import assert_same_rows

LOOSE, MEMBER = "2024/AB#007211124120000_Vib.csv", "data/AB#007211124120000_Tmp.csv"


def write_export(path, rows):
    pq.write_table(pa.Table.from_pylist(rows), path)
    return str(path)


def test_import_makes_paths_relative_and_is_idempotent(spark, tmp_path, capsys):
    base_row = {
        "parameter_id": "P_vib_rms",
        "parameter_name": "vib_rms",
        "unit": "u",
        "value": "1",
        "sensor_type": "Vib",
    }
    windows_path = f"data/{LOOSE}".replace("/", "\\")
    files = [
        (windows_path, at(0)),
        (windows_path, None),
        (f"data/{LOOSE}", None),
        (MEMBER, at(1)),
        ("data/x.csv", at(2)),
    ]
    readings_path = write_export(
        tmp_path / "long",
        [{**base_row, "source_file": path, "timestamp": ts} for path, ts in files],
    )
    window = {"event": "trial", "start_time": at(0), "end_time": at(9)}
    marks = [
        {"source_file": MEMBER, "source_zip": "data\\old.zip"},
        {"source_file": windows_path},
    ]
    ledger_path = write_export(
        tmp_path / "loaded", [{**mark, **window} for mark in marks]
    )

    store = Store(spark, tmp_path / "store")
    for rows_added in (3, 0):
        cli.main(
            ["import", store.path, readings_path, ledger_path, "--log-root=./data/"]
        )
        assert json.loads(capsys.readouterr().out) == {
            "rows_added": rows_added,
            "quarantined": 1,
        }
    expected = [
        make_reading(ts, 1, source_file=path)
        for path, ts in ((LOOSE, at(0)), (LOOSE, None), (MEMBER, at(1)))
    ]
    assert_same_rows(store.readings(), expected)
    assert sorted(store.ledger().select("source_file", "source_zip").collect()) == [
        (LOOSE, None),
        (MEMBER, "old.zip"),
    ]
    assert {row.source_file for row in store.rejects().collect()} == {"x.csv"}
