"""Versioned Parquet tables with atomic commits.

Spark cannot update Parquet in place, and overwriting a path that a job is reading destroys its data.
Each commit therefore writes a new segment, then a small numbered manifest of the active directories:

    <table>/data/segment=<id>/month=202401/...parquet
    <table>/data-plant_code/segment=<id>/month=202401/plant_code=TKY/...parquet
    <table>/versions/00000007.json

Readers see the old version or the new one, never a mix. Files are never deleted, so running queries
are unaffected. Data is replaced by period (a month or day partition): an update rewrites only the
affected periods.
"""

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantlog.functions.times import SECOND, slot_number
from plantlog.schemas import LONG, schema_of
from plantlog.sources.filesystem import SharedPath

# Spark does not skip data using Parquet statistics on TIMESTAMP_NTZ columns, so the time is also stored as a number.
_CLOCK_SECOND_COLUMN = "clock_second"

TimeRange = tuple[datetime, datetime]


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed after this one read the table. Nothing was committed; retry the job."""


class StreamBatch(NamedTuple):
    """A micro-batch identifier, recorded with its commit so that replays can be detected."""

    stream_id: str
    batch_id: int


@dataclass(frozen=True)
class Layout:
    """A table's schema, partition date expression and sort order within files.

    `grain` is the partition granularity, "month" or "day". `timed_by` names the timestamp column for data skipping.
    """

    schema: StructType
    dated_by: Callable[[], Column] | None = None
    sort_by: tuple[str, ...] = ()
    grain: str = "month"
    timed_by: str | None = None

    def period(self) -> Column:
        """Return a row's period as YYYYMM or YYYYMMDD, or 0 for rows and tables without a date."""
        if self.dated_by is None:
            return F.lit(0)
        date_col = self.dated_by()
        return F.zeroifnull(
            _month(date_col)
            if self.grain == "month"
            else _month(date_col) * 100 + F.day(date_col)
        )

    def periods_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct periods in `df`. The result is bounded by the date range, not the row count."""
        return sorted(df.agg(F.collect_set(self.period())).first()[0])

    def with_period(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, self.period().alias(self.grain))

    def cluster(self, df: DataFrame) -> DataFrame:
        """Add the period column and repartition so each task writes few files. Skewed keys are split across tasks."""
        df = self.with_period(df)
        if self.sort_by:
            return df.repartitionByRange(self.grain, *self.sort_by)
        return df.hint("rebalance", self.grain) if self.dated_by else df


@dataclass(frozen=True)
class Placement:
    """Write options for a segment.

    `folder_by` subpartitions each period by leading sort columns, which must be non-null strings.
    `clustered` indicates that the rows are already well distributed and need no shuffle.
    """

    folder_by: Sequence[str] = ()
    clustered: bool = False


class VersionedTable:
    """A versioned table stored in a directory. Reads return no rows until the first write."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout

    def latest(self) -> "Snapshot":
        """Return the latest snapshot. Versions are contiguous, so an exponential search avoids listing them all."""
        version, step = 0, 1
        while step:
            if self.version_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return self.at(version) if version else Snapshot(self, version=0)

    def at(self, version: int) -> "Snapshot":
        return Snapshot(
            self, version, **json.loads(self.version_file(version).read_text())
        )

    def read(self) -> DataFrame:
        return self.latest().read()

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
        columns = [
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
            for column in self.layout.schema
        ]
        return self.spark.range(0).selectExpr(*columns).limit(0)

    def retired_folders(self, min_retained_version: int) -> list[str]:
        """List directories referenced only by versions before `min_retained_version`, for a retention job to delete."""
        referenced = {
            folder
            for version in range(1, min_retained_version)
            for folder in self.at(version).folders
        }
        return sorted(
            f"{self.path}/{folder}"
            for folder in referenced - set(self.at(min_retained_version).folders)
        )

    def version_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/versions/{version:08d}.json")


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. Commits from a stale snapshot fail (optimistic concurrency).

    `clock_months` maps each directory to the months of its timestamps. With an incorrect clock these differ
    from its period, and a single clock reset would stretch a min/max range over decades.
    """

    table: VersionedTable
    version: int
    folders: list[str] = field(default_factory=list)
    adopted: list[str] = field(default_factory=list)
    streams: dict[str, int] = field(default_factory=dict)
    clock_months: dict[str, list[int]] = field(default_factory=dict)

    def read(
        self,
        periods: Collection[int] | None = None,
        values: Mapping[str, str] | None = None,
        during: TimeRange | None = None,
    ) -> DataFrame:
        """Read the snapshot, optionally pruning by `periods`, column `values` and the time range `during`.

        Pruning only skips partitions and pages that cannot match; the caller must still filter the result.
        """
        folders = [
            folder
            for folder in self._folders_of(periods)
            if not during or self._reaches(folder, during)
        ]
        return self._scan(folders, self.adopted, values, during)

    def appended_since(self, base_snapshot: "Snapshot") -> DataFrame:
        """Return the rows appended since `base_snapshot`."""
        if self.adopted != base_snapshot.adopted or not set(
            base_snapshot.folders
        ) <= set(self.folders):
            raise ValueError(
                f"{self.table.path} was rewritten after version {base_snapshot.version}"
            )
        return self._scan(sorted(set(self.folders) - set(base_snapshot.folders)))

    def has_applied(self, batch: StreamBatch) -> bool:
        return self.streams.get(batch.stream_id, -1) >= batch.batch_id

    def fragmented_periods(self, min_segments: int) -> list[int]:
        segment_counts = Counter(map(_parse_period, self.folders))
        return sorted(
            period
            for period in segment_counts
            if segment_counts[period] >= min_segments
        )

    def create(self) -> None:
        """Commit an empty first version if the table does not exist."""
        if self.version == 0:
            self._commit([], [])

    def adopt(self, parquet_path: str) -> None:
        """Register existing Parquet files in the table without copying or ever modifying them."""
        self._commit(
            self.folders,
            [*self.adopted, SharedPath(self.table.spark, parquet_path).qualified()],
        )

    def append(
        self,
        df: DataFrame,
        batch: StreamBatch | None = None,
        placement: Placement | None = None,
    ) -> DataFrame:
        """Append `df` and return the written rows, read back from the table."""
        new_folders = self._write_segment(df, placement or Placement())
        if new_folders:
            self._commit(self.folders, self.adopted, batch, new_folders)
        return self._scan(list(new_folders))

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        periods: Collection[int] | None = None,
        batch: StreamBatch | None = None,
        placement: Placement | None = None,
    ) -> None:
        """Overwrite `periods` (default: all) with the result of applying `transform` to their rows.

        `transform` must pass unrelated rows through unchanged: the first rewrite after `adopt` covers
        the whole table, because it migrates the adopted rows to the table's own layout.
        """
        if periods is not None and not periods:
            return
        replaced_folders = self._folders_of(None if self.adopted else periods)
        new_folders = self._write_segment(
            transform(self._scan(replaced_folders, self.adopted)),
            placement or Placement(),
        )
        self._commit(
            sorted(set(self.folders) - set(replaced_folders)), [], batch, new_folders
        )

    def _folders_of(self, periods: Collection[int] | None) -> list[str]:
        return [
            folder
            for folder in self.folders
            if periods is None or _parse_period(folder) in periods
        ]

    def _reaches(self, folder: str, during: TimeRange) -> bool:
        start_month, end_month = (ts.year * 100 + ts.month for ts in during)
        return any(
            start_month <= month <= end_month
            for month in self.clock_months.get(folder, [start_month])
        )

    def _scan(
        self,
        folders: Sequence[str],
        adopted_paths: Sequence[str] = (),
        values: Mapping[str, str] | None = None,
        during: TimeRange | None = None,
    ) -> DataFrame:
        """Read the given directories with one scan per partition layout, regardless of the segment count."""
        spark = self.table.spark
        schema = self.table.layout.schema
        dfs = [
            spark.read.schema(schema).parquet(path).select(schema.names)
            for path in adopted_paths
        ]
        paths_by_scan = defaultdict(list)
        for folder in folders:
            root = folder.partition("/")[0]
            pruning_cols = takewhile(
                lambda name: _needs_no_escape((values or {}).get(name, "")),
                _folder_columns(root),
            )
            partition_suffix = "".join(
                f"/{name}={values[name]}" for name in pruning_cols
            )
            path = f"{self.table.path}/{folder}{partition_suffix}"
            if not partition_suffix or SharedPath(spark, path).exists():
                # Directories written before `clock_months` was tracked also lack the numeric time column.
                paths_by_scan[
                    root, during if folder in self.clock_months else None
                ].append(path)
        for (root, time_range), paths in paths_by_scan.items():
            reader = spark.read.schema(
                schema_of(schema, **{_CLOCK_SECOND_COLUMN: LONG})
                if time_range
                else schema
            )
            df = reader.option("basePath", f"{self.table.path}/{root}").parquet(*paths)
            if time_range:
                df = df.filter(
                    F.col(_CLOCK_SECOND_COLUMN).between(
                        *((ts - datetime.min) // SECOND for ts in time_range)
                    )
                )
            # Spark reads empty partition values back as null.
            restored_cols = {
                name: F.coalesce(name, F.lit("")) for name in _folder_columns(root)
            }
            dfs.append(df.withColumns(restored_cols).select(schema.names))
        return reduce(DataFrame.unionByName, dfs) if dfs else self.table.no_rows()

    def _write_segment(
        self, df: DataFrame, placement: Placement
    ) -> dict[str, list[int]]:
        """Write a segment and return its directories, each mapped to its `clock_months` if `timed_by` is set."""
        spark = self.table.spark
        layout = self.table.layout
        segment = (
            f"{'-'.join(['data', *placement.folder_by])}/segment=s{uuid.uuid4().hex}"
        )
        path = f"{self.table.path}/{segment}"
        df = layout.with_period(df) if placement.clustered else layout.cluster(df)
        if layout.timed_by:
            df = df.withColumn(
                _CLOCK_SECOND_COLUMN, slot_number(F.col(layout.timed_by), SECOND)
            )
        sorted_df = df.sortWithinPartitions(layout.grain, *layout.sort_by)
        sorted_df.write.partitionBy(layout.grain, *placement.folder_by).parquet(path)
        period_dirs, months = [
            name
            for name in SharedPath(spark, path).child_names()
            if name.startswith(layout.grain)
        ], {}
        if period_dirs and layout.timed_by:
            by_period = (
                spark.read.schema(layout.schema)
                .parquet(path)
                .groupBy(F.col(layout.grain).cast("int"))
            )
            months = dict(
                by_period.agg(F.collect_set(_month(F.col(layout.timed_by)))).collect()
            )
        return {
            f"{segment}/{name}": sorted(months.get(_parse_period(name), []))
            for name in period_dirs
        }

    def _commit(
        self,
        retained_folders: list[str],
        adopted_paths: list[str],
        batch: StreamBatch | None = None,
        new_folders: Mapping[str, list[int]] | None = None,
    ) -> None:
        streams = (
            {**self.streams, batch.stream_id: batch.batch_id} if batch else self.streams
        )
        manifest = {
            "folders": [*retained_folders, *(new_folders or {})],
            "adopted": adopted_paths,
            "streams": streams,
        }
        if self.table.layout.timed_by:
            months = {**self.clock_months, **(new_folders or {})}
            manifest["clock_months"] = {
                folder: months[folder]
                for folder in manifest["folders"]
                if folder in months
            }
        try:
            self.table.version_file(self.version + 1).publish_text(json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.table.path} has changed since version {self.version}"
            ) from error


def _month(date_col: Column) -> Column:
    return F.year(date_col) * 100 + F.month(date_col)


def _parse_period(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _folder_columns(root: str) -> list[str]:
    return root.split("-")[1:]


def _needs_no_escape(value: str) -> bool:
    return value.isascii() and value.isalnum()
