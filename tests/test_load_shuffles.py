"""Test that readings are shuffled only once when loaded into a store."""

from datetime import date

import pytest

from plantlog import PackedLogs, Store, import_tables, ingest
from plantlog.schemas import LEDGER, LOG_FILES, READINGS
from tests.support.builders import at, event, make_reading
from tests.support.metrics import collect_plan_metrics
from tests.support.tables import assert_same_rows, make_df


@pytest.fixture
def shuffled_readings(spark, monkeypatch):
    """Record the number of readings in each upstream shuffle for every readings segment written."""
    df_class = type(spark.range(0))
    shuffle_counts = []
    original_sort = df_class.sortWithinPartitions

    def sort_spy(df, *sort_columns):
        if "value" in df.columns:
            shuffle_counts.append(
                collect_plan_metrics(
                    df, "Exchange", "shuffleRecordsWritten", carrying="value#"
                )
            )
        return original_sort(df, *sort_columns)

    monkeypatch.setattr(df_class, "sortWithinPartitions", sort_spy)
    return shuffle_counts


def test_import_shuffles_each_reading_once(spark, tmp_path, shuffled_readings):
    files = {
        "a_b#1/AB#007311268235959_Vib_Y#2.csv": ("007", date(2068, 12, 31)),
        "AB#7010169000000_Vib.csv": ("7", date(1969, 1, 1)),
        "AB#12345290224120000_Vib.csv": ("12345", date(2024, 2, 29)),
    }
    rows = [
        make_reading(at(n), n, machine=machine, source_file=path, file_date=file_date)
        for path, (machine, file_date) in files.items()
        for n in range(10)
    ]
    undated_rows = [
        make_reading(at(0), 0, source_file=path)
        for path in ("AB#007300224120000_Vib.csv", None)
    ]
    source_df = make_df(spark, READINGS, rows + undated_rows).drop(
        "plant_code", "machine_no", "file_date"
    )
    store = Store(spark, tmp_path)
    import_tables(
        store,
        source_df.withColumnRenamed("ts", "timestamp"),
        make_df(spark, LEDGER, []),
        "data",
    )
    assert shuffled_readings == [[30]]
    assert_same_rows(store.readings(), rows)
    assert store.rejects().count() == 2


def test_reread_log_is_deduplicated_against_stored_readings_in_one_shuffle(
    unhinted, tmp_path, shuffled_readings
):
    for num_samples in (20, 21):
        lines = [
            ",P1",
            ",vib_rms",
            ",u",
            *(f"2024-11-21 12:{n:02d}:00,{n}" for n in range(num_samples)),
        ]
        log = {"file_path": "AB#007211124120000_Vib.csv", "modified_at": at(30)}
        logs = PackedLogs(
            make_df(
                unhinted, LOG_FILES, [{**log, "file_bytes": "\n".join(lines).encode()}]
            )
        )
        run = ingest(
            unhinted,
            logs,
            ["Vib"],
            "utf-8",
            tmp_path,
            [event("trial", at(0), at(num_samples))],
        )
    assert shuffled_readings[-1] == [41]
    assert [row.value for row in run.added.collect()] == ["20"]
