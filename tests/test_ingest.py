"""End-to-end ingest and extract tests on a small on-disk folder, with hand-computed expected results."""

import json
import os
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest
from pyarrow import fs

from plantlog import (
    InvalidEventError,
    LogFolder,
    PackedLogs,
    Store,
    cli,
    extract,
    ingest,
    load_file_sets,
)
from plantlog.operators.catalog import accepted, find_logs, group_file_sets
from plantlog.queries.dataset import Dataset
from plantlog.schemas import LOG_FILES
from plantlog.sources import file_tasks
from plantlog.sources.versioned import Snapshot
from tests.support.builders import NOON, SESSION_TIME_ZONE, make_archive, event
from tests.support.tables import assert_same_rows, make_df

PATTERNS = ["Cond", "Vib", "Tmp"]
STARTUP_EVENTS = [
    event("startup", "2024-11-21T00:00:00", datetime(2024, 11, 21, 0, 30))
]

COND, VIB = "TKY#101211124000000_Cond.csv", "TKY#101211124000000_Vib.csv"
COND_TEXT = """,P001,P002,P003,P004,
,回転数, 圧力 ,-,状態,
,rpm,MPa,-,-,
2024/11/21 00:00:00,1500,0.52,0,ON,
2024/11/21 00:00:01,1510,,0,ON,
2024/11/21 00:00:02,N/A,0.55,,,
bad-time,1530,0.56,0,OFF,
"""
VIB_TEXT = """,P001,V001,
,回転数,振動,
,rpm,mm/s,
2024/11/21 00:00:00,9999,1.1,
2024/11/21 00:00:01,9999,1.2,
"""
TMP_TEXT = ",T001,\n,温度,\n,℃,\n2024/11/21 02:00:00,61.5,\n"


def encode_log(text):
    return text.replace("\n", "\r\n").encode("shift_jis")


def write_file(path, data):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)
    mtime = datetime(2024, 11, 21, 3, tzinfo=ZoneInfo(SESSION_TIME_ZONE)).timestamp()
    os.utime(path, (mtime, mtime))


def get_row_counts(store):
    return store.readings().count(), store.ledger().count()


@pytest.fixture
def folder(tmp_path):
    root = tmp_path / "raw logs %20#"
    write_file(root / COND, encode_log(COND_TEXT))
    write_file(root / VIB, encode_log(VIB_TEXT))
    write_file(
        root / "old" / "archive.zip",
        make_archive(("2024/TKY#101211124020000_Tmp.csv", encode_log(TMP_TEXT))),
    )
    # Synthetic invalid inputs: a corrupt archive and a file that breaks the naming convention.
    write_file(root / "broken.zip", b"not an archive")
    write_file(root / "notes_Cond.csv", b"notes")
    return root


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "my store")


def test_ingest_extract_and_extend_event_window(spark, folder, store):
    run = ingest(spark, folder, PATTERNS, "shift_jis", store, STARTUP_EVENTS)
    assert get_row_counts(store) == (14, 2)
    assert sorted(run.counts.collect()) == [
        ("TKY#101211124000000", 2, 2, 0, 16, 14),
        ("TKY#101211124020000", 1, 0, 0, 0, 0),
    ]
    assert store.rejects().select("source_file", "stage").collect() == [
        ("broken.zip", "archive")
    ]

    wide_df, metadata_df = extract(
        spark,
        store.path,
        "TKY",
        "101",
        event="startup",
        sensor_names=["振動", "回転数"],
    )
    assert wide_df.columns == ["ts", "回転数", "振動"]
    assert [(row.ts and row.ts.second, *row[1:]) for row in wide_df.collect()] == [
        (0, 1500.0, 1.1),
        (1, 1510.0, 1.2),
        (2, None, None),
        (None, 1530.0, None),
    ]
    assert metadata_df.collect() == [
        ("回転数", "P001", "rpm"),
        ("振動", "V001", "mm/s"),
    ]

    versions = (
        store.readings_table.latest().version,
        store.ledger_table.latest().version,
    )
    assert ingest(
        spark, folder, PATTERNS, "shift_jis", store, STARTUP_EVENTS
    ).logs.isEmpty()
    assert (
        store.readings_table.latest().version,
        store.ledger_table.latest().version,
    ) == versions

    extended_run = ingest(
        spark,
        folder,
        PATTERNS,
        "shift_jis",
        store,
        [{**STARTUP_EVENTS[0], "end_time": "2024-11-21 02:30"}],
    )
    assert (
        extended_run.logs.count(),
        extended_run.added.count(),
        *get_row_counts(store),
    ) == (3, 1, 15, 3)
    assert {row.end_time for row in store.ledger().collect()} == {
        datetime(2024, 11, 21, 2, 30)
    }


def test_rerun_recovers_from_failure_between_readings_and_ledger_writes(
    spark, folder, store, monkeypatch
):
    def fail(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(Snapshot, "rewrite", fail)
        ingest(spark, folder, PATTERNS, "shift_jis", store, STARTUP_EVENTS)
    assert get_row_counts(store) == (14, 0)
    assert ingest(
        spark, folder, PATTERNS, "shift_jis", store, STARTUP_EVENTS
    ).added.isEmpty()
    assert get_row_counts(store) == (14, 2)


def test_repaired_log_is_retried_and_stored_parameters_keep_their_source_file(
    spark, folder, store
):
    # Inject a byte that is invalid in Shift-JIS.
    write_file(folder / COND, encode_log(COND_TEXT) + b"\xff")
    first_run = ingest(spark, folder, PATTERNS, "shift_jis", store, STARTUP_EVENTS)
    assert (COND, "decode") in first_run.rejects.select(
        "source_file", "stage"
    ).collect()
    assert get_row_counts(store) == (4, 1)

    write_file(folder / COND, encode_log(COND_TEXT))
    second_run = ingest(spark, folder, PATTERNS, "shift_jis", store, STARTUP_EVENTS)
    assert {row.parameter_id for row in second_run.added.collect()} == {"P002", "P004"}
    assert get_row_counts(store) == (12, 2)


def test_rejected_log_does_not_trigger_scan_of_stored_readings(
    spark, tmp_path, store, monkeypatch
):
    # A synthetic log with no header.
    write_file(tmp_path / "logs" / COND, b"1,2,3")
    original_read = Snapshot.read

    def read_ledger_only(snapshot, *filters):
        assert snapshot.table.path.endswith("/ledger")
        return original_read(snapshot, *filters)

    monkeypatch.setattr(Snapshot, "read", read_ledger_only)
    run = ingest(spark, tmp_path / "logs", PATTERNS, "shift_jis", store, STARTUP_EVENTS)
    assert run.counts.collect() == [("TKY#101211124000000", 1, 1, 1, 0, 0)]


def test_rows_appended_to_log_are_ingested_only_on_reread(spark, folder, store):
    ingest(spark, folder, PATTERNS, "shift_jis", store, STARTUP_EVENTS)
    write_file(folder / VIB, encode_log(VIB_TEXT + "2024/11/21 00:00:02,9999,1.3,\n"))
    assert ingest(
        spark, folder, PATTERNS, "shift_jis", store, STARTUP_EVENTS
    ).added.isEmpty()
    reread_run = ingest(
        spark, folder, PATTERNS, "shift_jis", store, STARTUP_EVENTS, reread=True
    )
    assert reread_run.added.select("parameter_id", "value").collect() == [
        ("V001", "1.3")
    ]
    assert get_row_counts(store) == (15, 2)


@pytest.mark.parametrize(
    "fault",
    [
        {"description": None},
        {"end_time": "2024/11/21"},
        {"end_time": "2024-11-21T01:00Z"},
    ],
)
def test_invalid_event_fails_before_any_write(spark, folder, store, fault):
    with pytest.raises(InvalidEventError, match=f"event 1 .* {next(iter(fault))}"):
        ingest(
            spark,
            folder,
            PATTERNS,
            "shift_jis",
            store,
            [*STARTUP_EVENTS, {**STARTUP_EVENTS[0], **fault}],
        )
    assert not os.path.exists(store.path)


def test_ingest_without_patterns_creates_empty_store(spark, folder, store):
    assert ingest(spark, folder, [], "shift_jis", store, []).catalog.isEmpty()
    assert extract(spark, store, "TKY", "101").wide.columns == ["ts"]


def test_loads_file_sets_without_store(spark, folder):
    source = LogFolder(spark, folder)
    file_sets_df = group_file_sets(accepted(find_logs(source.entries(), PATTERNS)))
    readings_df, rejects_df = load_file_sets(
        source, file_sets_df, "shift_jis", timestamp_format="yyyy/MM/dd ss:mm:HH"
    )
    assert sorted(
        row.ts.hour for row in readings_df.filter("parameter_id = 'V001'").collect()
    ) == [0, 1]
    assert (readings_df.count(), rejects_df.count()) == (15, 0)


def test_packed_table_and_unpacked_folder_contain_same_logs(spark, awkward, tmp_path):
    packed = Dataset(spark, awkward.folder).logs()
    unpacked = packed.unpack(tmp_path / "tree")
    assert_same_rows(
        packed.read_all(["Vib"], "shift_jis"), unpacked.read_all(["Vib"], "shift_jis")
    )
    with pytest.raises(LookupError):
        packed.read_all(["Vib"], "no such encoding")


def test_listing_returns_relative_paths_and_mtimes_in_plant_time_zone(spark, folder):
    listing = LogFolder(spark, folder, "Asia/Tokyo", subfolder="old").files().collect()
    assert listing == [("old/archive.zip", datetime(2024, 11, 21, 17))]


def test_lists_all_files_in_wide_and_deep_directory_trees(spark, tmp_path):
    paths = {f"{a}/x.csv" for a in range(70)} | {
        f"0/{b}/{'d/' * b}y.ZIP" for b in range(70)
    }
    for path in paths:
        write_file(tmp_path / path, b"")
    (tmp_path / "loop").symlink_to(tmp_path)
    assert sorted(
        row.file_path for row in LogFolder(spark, tmp_path).files().collect()
    ) == sorted(paths)


def test_unpack_rejects_existing_folder_and_path_traversal(spark, tmp_path):
    packed = PackedLogs(
        make_df(
            spark,
            LOG_FILES,
            [{"file_path": "../x.csv", "modified_at": NOON, "file_bytes": b""}],
        )
    )
    with pytest.raises(FileExistsError):
        packed.unpack(tmp_path)
    with pytest.raises(Exception, match="not a plain relative path"):
        packed.unpack(tmp_path / "tree")
    assert not (tmp_path / "x.csv").exists()


def test_unpack_rejects_filesystem_that_cannot_set_mtimes(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./shared", tmp_path.as_uri()
    )
    with pytest.raises(ValueError, match="modification times cannot be set"):
        PackedLogs(make_df(spark, LOG_FILES, [])).unpack("viewfs://remote/shared/tree")


def test_task_fails_when_shared_folder_is_not_mounted(tmp_path):
    with pytest.raises(file_tasks.StorageError):
        next(file_tasks.write_files(iter([]), f"file:{tmp_path}/not mounted"))


@pytest.mark.parametrize("slow_file", [COND, "archive.zip"])
def test_timeout_fails_ingest_and_retry_matches_clean_run(
    spark, folder, tmp_path, monkeypatch, slow_file
):
    class SlowFile:
        def size(self):
            return 1000

        def read_at(self, size, position):
            raise TimeoutError("made-up timeout")

        def close(self):
            pass

    class SlowStorage:
        def get_file_info(self, path):
            return fs.LocalFileSystem().get_file_info(path)

        def open_input_file(self, path):
            return (
                SlowFile()
                if path.endswith(slow_file)
                else fs.LocalFileSystem().open_input_file(path)
            )

    clean_store, retried_store = (
        Store(spark, tmp_path / name) for name in ("clean", "retried")
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up timeout"
    ):
        patch.setattr(
            file_tasks,
            "resolve",
            lambda root: (SlowStorage(), root.removeprefix("file:")),
        )
        ingest(spark, folder, PATTERNS, "shift_jis", retried_store, STARTUP_EVENTS)
    assert get_row_counts(retried_store) == (0, 0)
    for store in (clean_store, retried_store):
        ingest(spark, folder, PATTERNS, "shift_jis", store, STARTUP_EVENTS)
    assert_same_rows(retried_store.readings(), clean_store.readings())
    assert_same_rows(retried_store.rejects().drop("rejected_at"), clean_store.rejects())


def test_ingest_reports_scan_metrics_and_cleans_up_parsed_logs(
    spark, folder, store, tmp_path
):
    (folder / "elsewhere").symlink_to(folder / "old")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    entries_before = set(os.listdir(checkpoint_dir))
    run = ingest(spark, folder, ["Cond", "Tmp"], "shift_jis", store, STARTUP_EVENTS)
    assert run.scanned.first().asDict() == {
        "files_listed": 5,
        "files_matched": 3,
        "badly_named": 1,
        "links_skipped": 1,
    }
    assert dict(run.rejects.select("source_file", "stage").collect()) == {
        "broken.zip": "archive",
        "elsewhere": "link",
    }
    assert not [
        name
        for name in set(os.listdir(checkpoint_dir)) - entries_before
        if name.startswith("plantlog-logs-")
    ]
    with pytest.raises(FileNotFoundError):
        ingest(
            spark, tmp_path / "mistyped", PATTERNS, "shift_jis", store, STARTUP_EVENTS
        )


def test_cli_end_to_end(spark, folder, store, tmp_path, capsys):
    events_path = tmp_path / "events.json"
    events_path.write_text(json.dumps(STARTUP_EVENTS, default=str))
    cli.main(
        [
            "ingest",
            store.path,
            str(folder),
            f"--events={events_path}",
            "--encoding=shift_jis",
            "--patterns",
            *PATTERNS,
        ]
    )
    assert json.loads(capsys.readouterr().out)["rows_added"] == 14
    cli.main(["compact", store.path])
    cli.main(["extract", store.path, "TKY", "101", "--all", f"--output={tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out/wide").count() == 4
    cli.main(
        [
            "extract",
            store.path,
            "TKY",
            "101",
            "--sensors",
            "振動",
            "--format=csv",
            f"--output={tmp_path}/text",
        ]
    )
    (part_file,) = tmp_path.glob("text/wide/*.csv")
    assert part_file.read_text("utf-8").splitlines()[:2] == [
        "ts,振動",
        "2024-11-21 00:00:00.000000,1.1",
    ]
    cli.main(["report", store.path, "sensor_dictionary"])
    assert "V001" in capsys.readouterr().out
    with pytest.raises(FileNotFoundError):
        cli.main(["compact", f"{store.path} mistyped"])
    with pytest.raises(FileNotFoundError):
        cli.main(
            [
                "ingest",
                store.path,
                f"{folder} mistyped",
                f"--events={events_path}",
                "--patterns",
                *PATTERNS,
            ]
        )
    cli.main(["purge", store.path, "startup"])
    assert get_row_counts(store) == (0, 0)


def test_cli_lists_and_runs_builtin_jobs(spark, awkward, tmp_path, capsys):
    cli.main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert "ingest_first_run" in descriptions and all(
        description.endswith(".") for description in descriptions.values()
    )
    cli.main(["run", "numeric_readings", awkward.folder, f"--output={tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(
        awkward.rows("stored_readings")
    )
