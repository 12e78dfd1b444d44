"""Store updates. Every job is idempotent and can be rerun after an interruption."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.operators.audits import count_rows
from plantlog.operators.ledger import apply_marks, get_event_files, as_baseline_rows
from plantlog.operators.lookups import prefilter_by_keys
from plantlog.operators.novelty import find_new_rows
from plantlog.schemas import MACHINE_KEY, READINGS
from plantlog.scratch import materialize
from plantlog.session import tasks_to_fit_memory
from plantlog.sources.store import LEDGER_LAYOUT, READINGS_LAYOUT, Store
from plantlog.sources.versioned import Placement

# A segment is partitioned by plant, or by machine, once those partitions would average this many
# readings. Below this threshold, partitioning would split every append into many small files.
ROWS_PER_FOLDER = 2_000_000


@dataclass(frozen=True)
class Extent:
    """The row count and file date range of a batch of readings, and the partition columns suited to its size."""

    rows: int
    months: list[int]
    first: date | None
    last: date | None
    folder_by: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, weight: Column | None = None) -> "Extent":
        """Compute the extent from the machine key and `file_date` columns. Each row counts as `weight` readings."""
        row_count, months, min_date, max_date, *partition_counts = (
            df.withColumn("month", READINGS_LAYOUT.period())
            .agg(
                F.count("*") if weight is None else F.coalesce(F.sum(weight), F.lit(0)),
                F.collect_set("month"),
                F.min("file_date"),
                F.max("file_date"),
                *(
                    F.approx_count_distinct(
                        F.xxhash64("month", *MACHINE_KEY[:depth]), rsd=0.2
                    )
                    for depth in (1, 2)
                ),
            )
            .first()
        )
        depth = sum(
            row_count >= ROWS_PER_FOLDER * max(num_partitions, 1)
            for num_partitions in partition_counts
        )
        return cls(row_count, sorted(months), min_date, max_date, MACHINE_KEY[:depth])

    def clip(self, stored: DataFrame) -> DataFrame:
        """Filter stored readings to this file date range. Rows outside it cannot match the batch."""
        return stored.filter(F.col("file_date").between(self.first, self.last))


def append_readings(store: Store, batch: DataFrame) -> DataFrame:
    """Deduplicate `batch`, append the readings not already in the store, and return the appended rows."""
    file_counts = materialize(_count_rows_by_file(batch), "file-sizes")
    snapshot = store.readings_table.latest()
    extent = Extent.of(file_counts, F.col("count"))
    new_readings = cluster_new_readings(
        batch, extent.rows, extent.clip(snapshot.read(extent.months)), file_counts
    )
    return snapshot.append(
        new_readings, placement=Placement(extent.folder_by, clustered=True)
    )


def cluster_new_readings(
    batch: DataFrame, size: int, stored: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the distinct readings of `batch` (about `size` rows) that are not in `stored`, clustered for writing.

    `files` must list every `source_file` the two may share. A single range shuffle on the store's sort order
    serves both the deduplication and the write. It also co-locates similar rows, which improves compression.
    """
    layout = READINGS_LAYOUT
    existing = prefilter_by_keys(stored, files, ["source_file"])
    num_partitions = tasks_to_fit_memory(batch.sparkSession, size + existing.count())
    return find_new_rows(
        layout.with_period(batch),
        layout.with_period(existing),
        lambda df: df.repartitionByRange(num_partitions, layout.grain, *layout.sort_by),
    ).select(READINGS.names)


def upsert_ledger(
    store: Store, marks: DataFrame, months: Collection[int] | None = None
) -> None:
    """Upsert `marks` into the ledger, rewriting only the `months` of their files (inferred if omitted)."""
    if months is None:
        months = LEDGER_LAYOUT.periods_of(marks)
    store.ledger_table.latest().rewrite(
        lambda ledger: as_baseline_rows(apply_marks(ledger, marks)), months
    )


def purge_event(store: Store, event: str) -> DataFrame:
    """Delete an event's ledger marks and the readings of files that no other event references.

    Returns `readings_removed`, `readings_left` and `marks_left` for each of the event's files. Planned
    deletions are recorded first and the marks are deleted last, so an interrupted purge can be rerun
    and still produce a complete report.
    """
    readings = store.readings_table.latest()
    ledger = store.ledger_table.latest()
    marks = ledger.read()
    mark_counts = (
        marks.join(get_event_files(marks, event), "source_file", "left_semi")
        .groupBy("source_file")
        .count()
    )
    files = materialize(
        mark_counts.select("source_file", (F.col("count") == 1).alias("orphaned")),
        "purged-files",
    )
    row_counts = materialize(
        _count_rows_by_file(readings.read()).join(files, "source_file", "left"),
        "file-sizes",
    )
    purge_columns = {
        "event": F.lit(event),
        "ledger_version": F.lit(ledger.version).cast("long"),
    }

    months = READINGS_LAYOUT.periods_of(row_counts.filter("orphaned"))
    if months:
        orphans = (
            row_counts.filter("orphaned")
            .groupBy("source_file")
            .agg(F.sum("count").alias("readings_removed"))
        )
        orphans = store.purges_table.latest().append(orphans.withColumns(purge_columns))
        extent = Extent.of(
            row_counts.filter(READINGS_LAYOUT.period().isin(months)), F.col("count")
        )
        # Deleting rows preserves the existing clustering, so no shuffle is needed.
        placement = Placement(extent.folder_by, clustered=True)
        readings.rewrite(
            lambda df: df.join(orphans, "source_file", "left_anti"),
            months,
            placement=placement,
        )
    ledger.rewrite(
        lambda df: df.filter(F.col("event") != event), LEDGER_LAYOUT.periods_of(files)
    )

    purge_log = store.purges_table.read().filter(
        (F.col("event") == event) & (F.col("ledger_version") == ledger.version)
    )
    removed = purge_log.groupBy("source_file").agg(
        F.max("readings_removed").alias("readings_removed")
    )
    remaining = count_rows(
        {"readings_left": store.readings(), "marks_left": store.ledger()},
        ["source_file"],
    )
    return (
        files.select("source_file")
        .join(removed, "source_file", "left")
        .join(remaining, "source_file", "left")
        .fillna(0)
    )


def compact(store: Store, min_segments: int = 2) -> None:
    """Compact every month partition with at least `min_segments` segments, sorting by machine and time.

    Each month is rewritten in full, so raise `min_segments` if one late-arriving log should not trigger that.
    """
    snapshot = store.readings_table.latest()
    months = None if snapshot.adopted else snapshot.fragmented_periods(min_segments)
    snapshot.rewrite(
        lambda df: df,
        months,
        placement=Placement(Extent.of(snapshot.read(months)).folder_by),
    )


def _count_rows_by_file(readings: DataFrame) -> DataFrame:
    return readings.groupBy("source_file", *MACHINE_KEY, "file_date").count()
