"""Find the logs that still need loading for each event, and record completed loads in the ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.functions.times import descending_time_key
from plantlog.operators.catalog import (
    MAX_LOG_DURATION,
    accepted,
    compute_set_bounds,
    with_prefix,
)
from plantlog.operators.intervals import join_windows
from plantlog.operators.lookups import with_shuffle_boundary
from plantlog.schemas import FILE_KEY, LEDGER, MACHINE_KEY

LEDGER_KEY = ["source_file", "event"]


def join_overlapping_events(
    spans: DataFrame,
    windows: DataFrame,
    start: str = "start_time",
    end: str = "end_time",
    on: Sequence[str] = (),
) -> DataFrame:
    """Join files or file sets to the events they overlap.

    An event that starts exactly at a span's end matches; one that ends exactly at its start does not.
    """
    overlaps = (F.col("event_start") <= F.col(end)) & (
        F.col(start) < F.col("event_end")
    )
    return join_windows(spans, windows, start, overlaps, lead=MAX_LOG_DURATION, on=on)


def find_overlapping_files(catalog: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the distinct files that overlap at least one event."""
    return join_overlapping_events(catalog, windows).select(*FILE_KEY).distinct()


def with_coverage(pairs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add `covered`: whether the file was loaded for this event name with a window containing the current one."""
    loaded = ledger.select(
        *LEDGER_KEY,
        F.col("start_time").alias("loaded_from"),
        F.col("end_time").alias("loaded_to"),
    )
    is_covered = (F.col("loaded_from") <= F.col("event_start")) & (
        F.col("loaded_to") >= F.col("event_end")
    )
    joined = pairs.join(loaded, LEDGER_KEY, "left")
    return joined.withColumn("covered", F.coalesce(is_covered, F.lit(False))).drop(
        "loaded_from", "loaded_to"
    )


def find_uncovered_pairs(
    catalog: DataFrame, windows: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the overlapping (file, event) pairs that the ledger does not cover."""
    return (
        with_coverage(join_overlapping_events(catalog, windows), ledger)
        .filter(~F.col("covered"))
        .drop("covered")
    )


def find_files_to_load(
    catalog: DataFrame, windows: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the distinct files that still need loading for at least one event."""
    return (
        find_uncovered_pairs(catalog, windows, ledger)
        .select(*FILE_KEY, *MACHINE_KEY, "sensor_type")
        .distinct()
    )


def with_set_bounds(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `prefix`, `set_start` and `set_end`. The bounds span the whole file set, including files not in `files`."""
    return with_prefix(files).join(
        with_shuffle_boundary(compute_set_bounds(catalog)), "prefix"
    )


def find_nonempty_sets(logs: DataFrame) -> DataFrame:
    """Return the prefixes of file sets whose parsed logs contain at least one reading."""
    return (
        with_prefix(logs.filter(F.col("reading_count") > 0)).select("prefix").distinct()
    )


def ledger_marks(logs: DataFrame, catalog: DataFrame, windows: DataFrame) -> DataFrame:
    """Build the marks (ledger updates) for the parsed `logs`: one per file and event that its file set overlaps.

    Rejected files and file sets with no readings are not marked, so the next run retries them.
    """
    nonempty_sets = compute_set_bounds(catalog).join(find_nonempty_sets(logs), "prefix")
    set_events = join_overlapping_events(nonempty_sets, windows, "set_start", "set_end")
    loaded_files = with_prefix(accepted(logs).select(*FILE_KEY))
    return loaded_files.join(set_events, "prefix").select(
        F.col("seq").cast("long").alias("mark_no"),
        *FILE_KEY,
        "event",
        F.col("event_start").alias("start_time"),
        F.col("event_end").alias("end_time"),
    )


def apply_marks(ledger: DataFrame, marks: DataFrame) -> DataFrame:
    """Upsert `marks` into the ledger, as if applied sequentially in `mark_no` order.

    A new (file, event) key is inserted. An existing row has both time bounds updated if the mark ends
    strictly later, and keeps its original `source_zip`.
    """
    return apply_unordered_marks(as_baseline_rows(ledger), marks).select(LEDGER.names)


def as_baseline_rows(ledger: DataFrame) -> DataFrame:
    """Add null mark numbers so that ledger rows sort before every mark, regardless of its `mark_no`."""
    return ledger.withColumns(
        dict.fromkeys(["first_mark", "window_mark"], F.lit(None).cast("long"))
    )


def apply_unordered_marks(ledger: DataFrame, marks: DataFrame) -> DataFrame:
    """Upsert like `apply_marks`, for batches of marks that may arrive out of order or more than once.

    `first_mark` and `window_mark` track which marks set each row's `source_zip` and time bounds.
    """
    updates = marks.select(
        *LEDGER.names,
        F.col("mark_no").alias("first_mark"),
        F.col("mark_no").alias("window_mark"),
    )
    window_sort_key = F.struct(
        descending_time_key(F.col("end_time")), "window_mark", "start_time", "end_time"
    )
    return (
        ledger.unionByName(updates)
        .groupBy(*LEDGER_KEY)
        .agg(
            F.min(F.struct("first_mark", "source_zip")).alias("first"),
            F.min(window_sort_key).alias("latest"),
        )
        .select(
            "source_file",
            "first.source_zip",
            "event",
            "latest.start_time",
            "latest.end_time",
            "first.first_mark",
            "latest.window_mark",
        )
    )


def get_event_files(ledger: DataFrame, event: str) -> DataFrame:
    return ledger.filter(F.col("event") == event).select("source_file")


def tag_events(readings: DataFrame, ledger: DataFrame, how: str = "left") -> DataFrame:
    """Join each reading to every `event` its file was loaded for. By default, unmatched readings get a null event."""
    return readings.join(ledger.select(*LEDGER_KEY), "source_file", how)
