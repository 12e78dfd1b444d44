"""Boundary tests for event overlap, coverage and ledger upserts."""

from plantlog.operators.ledger import (
    apply_marks,
    join_overlapping_events,
    with_coverage,
)
from plantlog.schemas import EVENT_WINDOWS, LEDGER, MARKS
from tests.support.builders import at, event
from tests.support.tables import make_df, collect_rows

# New window -> (is covered, window after the upsert), in minutes, given an existing ledger row for 0 to 120.
UPDATES = {
    (0, 120): (True, (0, 120)),
    (30, 60): (True, (0, 120)),
    (0, 180): (False, (0, 180)),
    (60, 180): (False, (60, 180)),
    (-60, 120): (False, (0, 120)),
}


def make_ledger_entry(name, start, end, **fields):
    return {
        "source_file": "log",
        "event": str(name),
        "start_time": at(start),
        "end_time": at(end),
        **fields,
    }


def get_event_overlaps(spark, spans):
    log_df = make_df(spark, LEDGER, [make_ledger_entry("", 0, 120)]).drop("event")
    windows = [
        event(str(span), at(span[0]), at(span[1]), seq)
        for seq, span in enumerate(spans)
    ]
    return join_overlapping_events(log_df, make_df(spark, EVENT_WINDOWS, windows))


def test_event_overlap_includes_log_end_and_excludes_log_start(spark):
    overlaps = {
        (-60, 0): False,
        (-60, 1): True,
        (120, 180): True,
        (121, 180): False,
        (90, 30): True,
        (-9e6, 9e7): True,
    }
    actual = sorted(row.event for row in get_event_overlaps(spark, overlaps).collect())
    assert actual == sorted(str(span) for span in overlaps if overlaps[span])


def test_coverage_requires_entire_window(spark):
    ledger_df = make_df(
        spark, LEDGER, [make_ledger_entry(span, 0, 120) for span in UPDATES]
    )
    actual = {
        row.event: row.covered
        for row in with_coverage(
            get_event_overlaps(spark, UPDATES), ledger_df
        ).collect()
    }
    assert actual == {str(span): covered for span, (covered, _) in UPDATES.items()}


def test_upsert_updates_window_only_for_later_end_time_and_preserves_source_zip(spark):
    ledger_df = make_df(
        spark, LEDGER, [make_ledger_entry(span, 0, 120) for span in UPDATES]
    )
    marks_df = make_df(
        spark,
        MARKS,
        [
            make_ledger_entry(span, *span, mark_no=-1, source_zip="new.zip")
            for span in UPDATES
        ],
    )
    expected = {
        str(span): make_ledger_entry(span, *after, source_zip=None)
        for span, (_, after) in UPDATES.items()
    }
    assert {
        row["event"]: row for row in collect_rows(apply_marks(ledger_df, marks_df))
    } == expected
