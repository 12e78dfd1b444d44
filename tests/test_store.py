"""Tests for the store's atomic commits, partition layout and maintenance."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from plantlog import (
    ConcurrentWriteError,
    Store,
    append_readings,
    compact,
    purge_event,
    tune,
    upsert_ledger,
)
from plantlog.plans import updates
from plantlog.plans.extract import select_readings
from plantlog.plans.rollup import HourlyRollup
from plantlog.schemas import MARKS, READINGS
from plantlog.scratch import materialize, scratch_scope, shared_root
from plantlog.sources.filesystem import SharedPath
from plantlog.sources.versioned import StreamBatch
from tests.support.builders import at, event, make_reading
from tests.support.tables import assert_same_rows, make_df

MAY_FILE_FIELDS = {
    "source_file": "AB#007010524000000_Vib.csv",
    "file_date": date(2024, 5, 1),
}
ROWS = [
    make_reading(at(0), "1.5"),
    make_reading(at(0), "1.50"),
    make_reading(None, None),
    make_reading(at(1), "", machine="7"),
    make_reading(at(1), " a\nb", machine="", plant_code="a/b=%"),
    make_reading(at(2), 2, **MAY_FILE_FIELDS),
]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def append(store, rows):
    return append_readings(store, make_df(store.spark, READINGS, rows))


def upsert_marks(store, *row_event_pairs):
    marks = [
        {**event(name, at(0), at(1)), "mark_no": 0, "source_file": row["source_file"]}
        for row, name in row_event_pairs
    ]
    upsert_ledger(store, make_df(store.spark, MARKS, marks))


def get_partition_files(df, month):
    return {file for file in df.inputFiles() if f"month={month}" in file}


def test_append_deduplicates_rows(store):
    assert_same_rows(append(store, ROWS[:3] * 2), ROWS[:3])
    assert_same_rows(append(store, ROWS), ROWS[3:])
    assert append(store, ROWS).isEmpty()
    assert append(store, []).isEmpty()
    assert_same_rows(store.readings(), ROWS)
    assert store.readings_table.latest().version == 2


def test_large_segments_are_partitioned_by_machine_and_pruned_on_extract(
    store, monkeypatch
):
    append(store, ROWS[:1])
    monkeypatch.setattr(updates, "ROWS_PER_FOLDER", 0)
    append(store, ROWS)
    assert_same_rows(store.readings(), ROWS)
    assert_same_rows(select_readings(store, "a/b=%", ""), ROWS[4:5])
    selected_df = select_readings(store, "AB", "007")
    assert_same_rows(selected_df, [*ROWS[:3], ROWS[5]])
    partitioned_files = [
        file for file in selected_df.inputFiles() if "machine_no=" in file
    ]
    assert partitioned_files and all(
        "plant_code=AB/machine_no=007/" in file for file in partitioned_files
    )


def test_append_to_stale_snapshot_raises_and_leaves_table_unchanged(spark, store):
    stale_snapshot = store.readings_table.latest()
    append(store, ROWS[:1])
    with pytest.raises(ConcurrentWriteError):
        stale_snapshot.append(make_df(spark, READINGS, ROWS))
    assert_same_rows(store.readings(), ROWS[:1])


def test_upsert_rewrites_only_affected_month_partitions(store):
    upsert_marks(store, (ROWS[0], "e"), (MAY_FILE_FIELDS, "e"))
    before_df = store.ledger()
    upsert_marks(store, (ROWS[0], "f"))
    assert (
        get_partition_files(store.ledger(), 202405)
        == get_partition_files(before_df, 202405)
        != set()
    )
    assert (before_df.count(), store.ledger().count()) == (2, 3)


def test_compaction_merges_fragmented_partitions_and_keeps_old_snapshots_readable(
    store,
):
    for row in (*ROWS[:3], ROWS[5]):
        append(store, [row])
    before_df = store.readings()
    compact(store, min_segments=4)
    assert set(store.readings().inputFiles()) == set(before_df.inputFiles())
    compact(store)
    assert_same_rows(store.readings(), before_df)
    assert (
        len(get_partition_files(before_df, 202411)),
        len(get_partition_files(store.readings(), 202411)),
    ) == (3, 1)
    assert get_partition_files(store.readings(), 202405) == get_partition_files(
        before_df, 202405
    )
    retired = store.readings_table.retired_folders(
        store.readings_table.latest().version
    )
    assert [folder.rpartition("/")[2] for folder in retired] == ["month=202411"] * 3


@pytest.mark.parametrize("table", ["readings", "ledger"])
def test_failed_purge_can_be_retried_and_returns_full_report(store, monkeypatch, table):
    append(store, ROWS)
    upsert_marks(
        store, (ROWS[0], "old"), (MAY_FILE_FIELDS, "old"), (MAY_FILE_FIELDS, "kept")
    )
    original_publish = SharedPath.publish_text

    def fail_for_table(path, text):
        if f"/{table}/" in path.qualified():
            raise OSError("made-up outage")
        original_publish(path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(SharedPath, "publish_text", fail_for_table)
        purge_event(store, "old")
    assert store.ledger().count() == 3
    report_df = purge_event(store, "old")
    assert sorted(report_df.collect()) == [
        (MAY_FILE_FIELDS["source_file"], 0, 1, 1),
        (ROWS[0]["source_file"], 3, 0, 0),
    ]
    assert_same_rows(store.readings(), ROWS[3:])
    assert [row.event for row in store.ledger().collect()] == ["kept"]
    assert purge_event(store, "old").isEmpty()


def test_rollup_merge_is_idempotent_on_batch_retry(spark, tmp_path):
    rollup = HourlyRollup(spark, str(tmp_path))
    batch_df = make_df(
        spark, READINGS, [make_reading(at(1), 3), make_reading(at(60), 5)]
    )
    rollup.rebuild(make_df(spark, READINGS, [make_reading(at(0), 1)]))
    for _ in range(2):
        hourly_df = rollup.merge(batch_df, StreamBatch("nightly", 7)).select(
            "reading_count", "mean_value", "merge_action"
        )
        assert sorted(hourly_df.collect()) == [
            (1, 5.0, "inserted"),
            (2, 2.0, "updated"),
        ]


def test_adopted_files_are_never_modified(spark, store, tmp_path):
    external_dir = tmp_path / "given"
    make_df(spark, READINGS, ROWS[:2]).write.parquet(str(external_dir))
    original_contents = {path: path.read_bytes() for path in external_dir.iterdir()}
    assert_same_rows(append(store.adopt(str(external_dir)), ROWS), ROWS[2:])
    compact(store)
    assert_same_rows(store.readings(), ROWS)
    assert {
        path: path.read_bytes() for path in external_dir.iterdir()
    } == original_contents
    with pytest.raises(FileExistsError):
        store.adopt(str(external_dir))


def test_scratch_scope_removes_only_its_own_tables(spark):
    outside_df = materialize(spark.range(3), "outside")
    with scratch_scope():
        assert materialize(outside_df, "inside").count() == 3
    assert not list(Path(shared_root(spark)).glob("plantlog-inside-*"))
    assert outside_df.count() == 3


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)


def test_tune_sets_only_unset_config_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1m")
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    tune(session)
    assert session.conf.get("spark.sql.files.openCostInBytes") == "1m"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
