"""Tests for failure recovery and late-arriving data in streaming jobs."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from plantlog import Store
from plantlog.schemas import EVENT_WINDOWS, LOG_FILES, MARKS, READINGS
from plantlog.sources.filesystem import SharedPath
from plantlog.sources.versioned import StreamBatch
from plantlog.streaming import loading, monitors
from plantlog.streaming.runner import read_inbox
from tests.support.builders import at, event, make_reading
from tests.support.tables import assert_same_rows, make_df


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that writes rows to the inbox and runs a job to completion.

    If `fail_after` is set, the job fails right after that many commits and is then restarted.
    """
    original_publish = SharedPath.publish_text

    def write_and_run(job, rows, schema=READINGS, fail_after=None):
        commits = []

        def publish_then_fail(path, text):
            original_publish(path, text)
            commits.append(path)
            if len(commits) == fail_after:
                raise OSError("made-up outage")

        def run_stream():
            job.start(
                read_inbox(spark, f"{tmp_path}/inbox", schema), f"{tmp_path}/checkpoint"
            ).awaitTermination()

        make_df(spark, schema, rows).write.mode("append").parquet(f"{tmp_path}/inbox")
        if fail_after:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="outage"
            ):
                patch.setattr(SharedPath, "publish_text", publish_then_fail)
                run_stream()
        run_stream()

    return write_and_run


@pytest.fixture
def windows(spark):
    return make_df(spark, EVENT_WINDOWS, [event("trial", at(0), at(10))])


def make_log_row(sensor_type, file_bytes):
    return {
        "file_path": f"AB#1211124120000_{sensor_type}.csv",
        "modified_at": at(60),
        "file_bytes": file_bytes,
    }


def test_logs_are_ingested_exactly_once_after_failure_before_ledger_write(
    spark, deliver, windows, tmp_path
):
    store = Store(spark, tmp_path / "store").create()
    job = loading.LogIngester(store, windows, [""], "utf-8")
    deliver(
        job,
        [make_log_row("Vib", b"t,P1\nt,speed\nt,rpm\n2024-11-21,1")] * 2,
        LOG_FILES,
        fail_after=1,
    )
    deliver(
        job,
        [make_log_row("Cond", b"t,P1,P2\nt,speed,load\nt,rpm,%\n2024-11-21,2,3")],
        LOG_FILES,
    )
    assert sorted(store.readings().select("parameter_id", "value").collect()) == [
        ("P1", "1"),
        ("P2", "3"),
    ]
    assert store.ledger().count() == 2


def test_replayed_log_batch_is_written_exactly_once(deliver, windows, tmp_path):
    job = loading.LogConverter(windows, [""], "utf-8", f"{tmp_path}/out")
    csv_bytes = b"t,P1\nt,speed\nt,rpm\n2024-11-21,1\n2024-11-21,1\n"
    deliver(
        job,
        [make_log_row("Cond", csv_bytes), make_log_row("Tmp", b"")],
        LOG_FILES,
        fail_after=1,
    )
    deliver(
        job,
        [make_log_row("Vib", csv_bytes), make_log_row("Aux", b"")],
        LOG_FILES,
        fail_after=2,
    )
    assert (job.readings.read().count(), job.quarantine.read().count()) == (4, 2)


def test_replayed_readings_batch_adds_no_duplicates(spark, deliver, tmp_path):
    job = loading.ReadingAppender(Store(spark, tmp_path / "store"))
    rows = [make_reading(None, None), make_reading(at(-9e5), 1)]
    deliver(job, rows[:1], fail_after=1)
    deliver(job, rows * 2)
    assert_same_rows(job.store.readings(), rows)


def test_ledger_keeps_earliest_mark_when_marks_arrive_out_of_order(
    spark, deliver, tmp_path
):
    def make_mark(mark_no):
        return {
            **event("e", at(mark_no), at(60)),
            "mark_no": mark_no,
            "source_file": "f",
            "source_zip": f"{mark_no}.zip",
        }

    job = loading.LedgerUpdater(Store(spark, tmp_path / "store"))
    deliver(job, [make_mark(2)], MARKS)
    deliver(job, [make_mark(1), make_mark(3)], MARKS, fail_after=1)
    assert_same_rows(job.store.ledger(), [make_mark(1)])


def test_window_stats_count_each_row_once_regardless_of_failure_point(
    spark, deliver, tmp_path
):
    job = monitors.WindowStats(spark, f"{tmp_path}/out")
    new_year = datetime(2024, 1, 1)
    deliver(job, [make_reading(new_year, 1)], fail_after=1)
    deliver(
        job,
        [
            make_reading(new_year, 1),
            make_reading(new_year, 4),
            make_reading(new_year, "ERR"),
        ],
        fail_after=2,
    )
    stats_df = job.read().select("window_start", "number_count", "mean_value")
    assert sorted(stats_df.collect()) == [
        (datetime(2023, 12, 31, 23, 30), 2, 2.5),
        (new_year, 2, 2.5),
    ]


def test_late_rows_do_not_overwrite_newer_values(spark, deliver, tmp_path):
    job = monitors.LatestValues(spark, f"{tmp_path}/out")
    deliver(job, [make_reading(at(5), "ERR"), make_reading(at(1), 7)], fail_after=1)
    deliver(
        job,
        [make_reading(at(5), None), make_reading(at(2), 3), make_reading(at(-9e5), 99)],
    )
    assert [row[4:] for row in job.board.read().collect()] == [
        (at(5), "ERR", at(2), 3.0)
    ]


def test_late_row_merges_sessions_across_month_boundary(spark, deliver, tmp_path):
    job = monitors.LoggingSessions(spark, f"{tmp_path}/out")
    before = datetime(2024, 1, 31, 23, 30)
    midnight = datetime(2024, 2, 1)
    after = datetime(2024, 2, 1, 0, 30)
    next_session_ts = datetime(2024, 2, 1, 1, 0, 0, 1)
    deliver(
        job,
        [make_reading(ts, 1) for ts in (before, after, next_session_ts)],
        fail_after=1,
    )
    assert job.sessions.read().count() == 3
    deliver(
        job,
        [make_reading(midnight, 1, source_file="late.csv"), make_reading(after, 2)],
        fail_after=2,
    )
    assert sorted(row[2:] for row in job.sessions.read().collect()) == [
        (before, after, 3, 2),
        (next_session_ts, next_session_ts, 1, 1),
    ]


def test_alert_is_raised_once_against_fixed_ranges(spark, deliver, windows, tmp_path):
    def make_job(history_values):
        history_df = make_df(
            spark, READINGS, [make_reading(None, value) for value in history_values]
        )
        return monitors.RangeAlerts(history_df, windows, f"{tmp_path}/out")

    deliver(make_job(range(20)), [make_reading(at(1), 19)])
    job = make_job(range(200))
    deliver(
        job, [make_reading(at(1), 50), make_reading(at(1), 50, "unknown")], fail_after=1
    )
    deliver(job, [make_reading(at(1), "50.0")])
    assert [row[4:] for row in job.alerts.read().collect()] == [
        (at(1), 50.0, 0.0, 19.0, ["trial"])
    ]


def test_sessions_extend_across_midnight_and_multiple_days(spark, tmp_path):
    job = monitors.LoggingSessions(spark, str(tmp_path))
    minutes = range(690, 6000, 30)
    for batch_id, batch in enumerate(
        [minutes[1:49], minutes[49:50], minutes[50:-1], minutes[-1:], minutes[:1]]
    ):
        job.apply(
            make_df(spark, READINGS, [make_reading(at(minute), 0) for minute in batch]),
            StreamBatch("s", batch_id),
        )
    sessions_df = job.sessions.read().select("start_ts", "end_ts", "time_count")
    assert sessions_df.collect() == [(at(minutes[0]), at(minutes[-1]), len(minutes))]
