"""Incrementally ingest the logs that overlap a list of events into a store."""

from collections.abc import Sequence
from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog.operators.catalog import accepted, rejected, classify_entries, with_prefix
from plantlog.operators.ledger import (
    ledger_marks,
    find_files_to_load,
    find_overlapping_files,
)
from plantlog.operators.ownership import keep_owned_columns, assign_parameter_owners
from plantlog.operators.parsing import parse_logs, split_logs, unpivot_readings
from plantlog.plans.updates import Extent, cluster_new_readings, upsert_ledger
from plantlog.schemas import FILE_KEY, MACHINE_KEY
from plantlog.scratch import checkpoint, materialize, scratch_scope
from plantlog.session import tasks_to_fit_memory
from plantlog.sources.events import Events, event_windows
from plantlog.sources.logs import LogFolder, LogSource
from plantlog.sources.store import READINGS_LAYOUT, Store
from plantlog.sources.versioned import Placement, Snapshot


@dataclass(frozen=True)
class IngestRun:
    """The results of one ingest run. They are materialized, so later runs do not change them.

    `listing` has one row per source entry, and `logs` has one summary row per file read.
    """

    windows: DataFrame
    listing: DataFrame
    catalog: DataFrame
    logs: DataFrame
    extent: Extent
    added: DataFrame
    rejects: DataFrame

    @property
    def scanned(self) -> DataFrame:
        """A single-row scan summary that helps distinguish a wrong pattern from an empty folder.

        Counts the listed entries (CSV files, archive members and unreadable archives), the files that
        match a pattern, the matching files with invalid names, and the skipped folder symlinks.
        """
        ignored, stage = (F.coalesce(name, F.lit("")) for name in ("ignored", "stage"))
        is_match = (ignored != "pattern") & ~stage.isin("archive", "link")
        return self.listing.agg(
            F.count_if(stage != "link").alias("files_listed"),
            F.count_if(is_match).alias("files_matched"),
            F.count_if(is_match & (stage == "name")).alias("badly_named"),
            F.count_if(stage == "link").alias("links_skipped"),
        )

    @property
    def counts(self) -> DataFrame:
        """Counts per file set: files found, read and rejected, and readings read and added."""
        catalog, logs, added = (
            with_prefix(df).groupBy("prefix")
            for df in (self.catalog, self.logs, self.added)
        )
        read_counts = logs.agg(
            F.count("*").alias("pending_count"),
            F.count("stage").alias("rejected_count"),
            F.sum("reading_count").alias("rows_read"),
        )
        return (
            catalog.agg(F.count("*").alias("catalog_files"))
            .join(read_counts, "prefix", "left")
            .join(added.agg(F.count("*").alias("rows_added")), "prefix", "left")
            .fillna(0)
        )


def ingest(
    spark: SparkSession,
    folder: str | PathLike | LogSource,
    name_patterns: Sequence[str],
    encoding: str,
    store: str | PathLike | Store,
    events: Events,
    *,
    timezone: str | None = None,
    timestamp_format: str | None = None,
    reread: bool = False,
) -> IngestRun:
    """Load in full every log that overlaps an event and is not yet in the ledger for that event.

    A log is considered if its name contains one of `name_patterns`. Invalid files are quarantined and
    stay pending without failing the run. A missing folder or a file system error aborts the run before
    anything is stored. `timezone` is the plant's time zone, needed to interpret file modification times.
    `timestamp_format` is a Spark datetime pattern for logs whose timestamps are not year-first.
    `reread` also reads logs already in the ledger, to pick up rows appended since they were loaded.

    Readings are written before the ledger. If a run fails between the two writes, the next run
    recovers by rereading the same files and skipping the readings that are already stored.
    """
    source = (
        folder if isinstance(folder, LogSource) else LogFolder(spark, folder, timezone)
    )
    store = store if isinstance(store, Store) else Store(spark, store)
    run = store_readings(
        source, name_patterns, encoding, store, events, timestamp_format, reread
    )
    record_marks(store, run)
    return run


def store_readings(
    source: LogSource,
    name_patterns: Sequence[str],
    encoding: str,
    store: Store,
    events: Events,
    timestamp_format: str | None = None,
    reread: bool = False,
) -> IngestRun:
    """Append new readings and quarantine invalid files. This is the first phase of `ingest`."""
    windows = event_windows(store.spark, events)
    listing = materialize(classify_entries(source.entries(), name_patterns), "catalog")
    log_files = listing.filter(F.isnull("ignored")).drop("ignored")
    catalog = accepted(log_files)
    files_to_load = (
        find_overlapping_files(catalog, windows)
        if reread
        else find_files_to_load(catalog, windows, store.ledger())
    )
    # The parsed logs are as large as the input, so release them as soon as their readings are stored.
    with scratch_scope():
        logs = read_logs(source, files_to_load, encoding, timestamp_format)
        summaries = checkpoint(
            logs.select(
                *FILE_KEY, *MACHINE_KEY, "file_date", "stage", "reason", "reading_count"
            )
        )
        # Rejected logs stay pending indefinitely; exclude them to avoid scanning their months on every run.
        extent = Extent.of(
            summaries.filter(F.col("reading_count") > 0), F.col("reading_count")
        )
        snapshot, added = (
            store.create().readings_table.latest(),
            store.readings_table.no_rows(),
        )
        if extent.rows:
            placement = Placement(extent.folder_by, clustered=True)
            added = snapshot.append(
                _new_readings(logs, extent, snapshot), placement=placement
            )
    rejects = store.quarantine(rejected(log_files).unionByName(rejected(summaries)))
    return IngestRun(windows, listing, catalog, summaries, extent, added, rejects)


def record_marks(store: Store, run: IngestRun) -> None:
    """Upsert the files that `run` loaded for each event into the ledger. This is the second phase of `ingest`."""
    upsert_ledger(
        store, ledger_marks(run.logs, run.catalog, run.windows), run.extent.months
    )


def read_logs(
    source: LogSource,
    files: DataFrame,
    encoding: str,
    timestamp_format: str | None = None,
) -> DataFrame:
    """Read and parse `files` exactly once, so downstream steps see the same data even if a log is still growing."""
    return materialize(
        parse_logs(source.read(files, encoding), timestamp_format), "logs"
    )


def load_file_sets(
    source: LogSource,
    file_sets: DataFrame,
    encoding: str,
    timestamp_format: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Convert file sets to (readings, rejects) without a store, taking each parameter from its owner file.

    `file_sets` is either the result of `group_file_sets` or the catalog rows of the files.
    """
    files = (
        file_sets.select(F.inline("files"))
        if "files" in file_sets.columns
        else file_sets
    )
    return _convert_logs(read_logs(source, files, encoding, timestamp_format))


def load_all_sets(
    source: LogSource,
    name_patterns: Sequence[str],
    encoding: str,
    timestamp_format: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load every file set matching the patterns, like `load_file_sets`, in a single pass over packed logs."""
    return _convert_logs(
        materialize(
            parse_logs(source.read_all(name_patterns, encoding), timestamp_format),
            "logs",
        )
    )


def _convert_logs(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    owners = materialize(assign_parameter_owners(logs), "owners")
    return with_prefix(unpivot_readings(keep_owned_columns(logs, owners))), rejected(
        logs
    )


def _new_readings(logs: DataFrame, extent: Extent, snapshot: Snapshot) -> DataFrame:
    """Return the distinct readings owned by `logs` that are not yet stored, clustered for writing.

    Unpivoting expands the data about 30x. Most logs are new and cannot contain duplicates, so
    they are shuffled once while still compact and then unpivoted directly into the output files.
    Only readings from the remaining logs are deduplicated row by row.
    """
    stored = snapshot.read(extent.months)
    num_partitions = tasks_to_fit_memory(logs.sparkSession, extent.rows)
    owners = materialize(assign_parameter_owners(logs, stored), "owners")
    owner_logs = keep_owned_columns(logs, owners)
    needs_dedup = F.col("may_repeat") | F.col("is_stored")

    new_chunks = split_logs(owner_logs.filter(~needs_dedup))
    new_chunks = new_chunks.repartitionByRange(
        num_partitions, READINGS_LAYOUT.period(), *MACHINE_KEY, F.get("times", 0)
    )

    logs_to_dedup = owner_logs.filter(needs_dedup)
    row_count = logs_to_dedup.agg(F.sum("reading_count")).first()[0] or 0
    incoming = unpivot_readings(
        split_logs(logs_to_dedup).repartition(num_partitions, "source_file", "records")
    )
    deduped = cluster_new_readings(
        incoming,
        row_count,
        extent.clip(stored),
        owners.filter("is_stored").select("owner.source_file"),
    )
    return unpivot_readings(new_chunks).drop("source_zip").unionByName(deduped)
