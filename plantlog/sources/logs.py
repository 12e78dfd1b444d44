"""Raw log sources: a directory tree, or a packed table with one row per file.

Both separate listing from reading, so jobs can filter by file name and read only the small
subset they need.
"""

import codecs
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plantlog.functions.names import (
    base_name,
    contains_any,
    has_suffix,
    parse_date_hour,
    parse_start_time,
    pattern_list,
)
from plantlog.operators.catalog import SKIPPED_LINK_REASON, accepted, find_logs
from plantlog.schemas import FILE_KEY
from plantlog.scratch import checkpoint, materialize
from plantlog.session import task_count
from plantlog.sources import file_tasks
from plantlog.sources.filesystem import SharedPath

# Per-stage number of queued subdirectories at which a listing task defers them to the next stage.
LISTING_STAGES = (64, 64, math.inf)


class LogSource(ABC):
    @abstractmethod
    def _listing(self) -> DataFrame:
        """Return the `files` rows with a null `reason`, plus skipped directories with their `reason`."""

    @abstractmethod
    def _list_archives(self, files_df: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _read(self, requested_df: DataFrame, encoding: str | None) -> DataFrame: ...

    def files(self) -> DataFrame:
        """List `file_path` and `modified_at` for every CSV file and ZIP archive without reading contents."""
        return self._listing().where(F.isnull("reason")).drop("reason")

    def members(self) -> DataFrame:
        """List `source_zip`, `internal_path` and `member_bytes` from each archive's central directory.

        An unreadable archive produces one row with a `reason` instead. Nested archives are not opened.
        """
        return self._list_archives(self.files())

    def entries(self) -> DataFrame:
        """List standalone CSV files and archive members as `source_file`, `source_zip` and `modified_at`.

        Members have no modification time. An unreadable archive or a directory symlink is listed as a
        file with a `reason`.
        """
        listing_df = self._listing()
        is_skipped = F.isnotnull("reason")
        files_df = listing_df.where(~is_skipped)
        standalone_df = listing_df.where(is_skipped | ~_is_archive()).withColumnRenamed(
            "file_path", "source_file"
        )
        members_df = self._list_archives(files_df).select(
            F.coalesce("internal_path", "source_zip").alias("source_file"),
            F.when(F.isnull("reason"), F.col("source_zip")).alias("source_zip"),
            "reason",
        )
        return standalone_df.unionByName(members_df, allowMissingColumns=True)

    def read(self, requested_df: DataFrame, encoding: str | None = None) -> DataFrame:
        """Read the `content` of each requested (`source_file`, `source_zip`) as text, or bytes if no encoding is set.

        Decoding is strict and strips a leading byte order mark. A failed file has null content, a
        `stage` of "read" or "decode", and a `reason`.
        """
        return self._read(requested_df.select(*FILE_KEY), _validate_encoding(encoding))

    def read_all(
        self, name_patterns: Sequence[str], encoding: str | None = None
    ) -> DataFrame:
        """Read every log that the catalog would list for `name_patterns`. See `read` for the output."""
        return self.read(accepted(find_logs(self.entries(), name_patterns)), encoding)


class LogFolder(LogSource):
    """A directory tree on a file system accessible to every executor.

    Paths are relative to `root`, so moving the tree does not trigger a full reload; `subfolder`
    narrows the search without changing them. Modification times are converted to `timezone`, the
    plant's time zone, which defaults to the session time zone.

    Listing runs on the executors. Spark's built-in file sources would hold the whole listing in one
    process and skip empty files and names starting with `_` or `.`. A missing directory or any file
    system failure raises an error; only corrupt and missing files are rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | PathLike,
        timezone: str | None = None,
        subfolder: str = "",
    ):
        self.spark = spark
        self.root = SharedPath(spark, str(root)).qualified()
        self.timezone = timezone or spark.conf.get("spark.sql.session.timeZone")
        self.subfolder = subfolder.strip("/")

    def _listing(self) -> DataFrame:
        search_path = f"{self.root}/{self.subfolder}"
        if not SharedPath(self.spark, search_path).is_folder():
            raise FileNotFoundError(f"there is no log folder at {search_path}")
        tree_df = self.spark.range(1, numPartitions=1).select(
            F.lit(self.subfolder).alias("file_path"),
            F.lit("folder").alias("kind"),
            F.lit(None).cast("timestamp_ntz").alias("modified_utc"),
        )
        for stage, max_pending_dirs in enumerate(LISTING_STAGES):
            if stage:
                tree_df = tree_df.repartition(task_count(self.spark), "file_path")
            expand = partial(
                file_tasks.expand_folders, root=self.root, hand_over_at=max_pending_dirs
            )
            tree_df = tree_df.mapInArrow(
                expand,
                from_arrow_schema(
                    file_tasks.FILE_TREE_SCHEMA, prefer_timestamp_ntz=True
                ),
            )
        modified_at = F.convert_timezone(
            F.lit("UTC"), F.lit(self.timezone), "modified_utc"
        )
        is_link = F.col("kind") == "link"
        listing_df = tree_df.withColumns(
            {"modified_at": modified_at, "reason": F.when(is_link, SKIPPED_LINK_REASON)}
        )
        # New files keep arriving, so checkpoint to give all downstream steps the same listing.
        return checkpoint(
            listing_df.where(is_link | _is_log_or_archive()).select(
                "file_path", "modified_at", "reason"
            )
        )

    def _list_archives(self, files_df: DataFrame) -> DataFrame:
        archives_df = (
            files_df.where(_is_archive())
            .select("file_path")
            .repartition(task_count(self.spark), "file_path")
        )
        list_archives = partial(file_tasks.list_folder_archives, root=self.root)
        return archives_df.mapInArrow(
            list_archives, from_arrow_schema(file_tasks.MEMBERS_SCHEMA)
        )

    def _read(self, requested_df: DataFrame, encoding: str | None) -> DataFrame:
        # Range partitioning colocates an archive's members while still splitting a very large archive across tasks.
        sort_cols = ("source_zip", "source_file")
        sorted_df = requested_df.repartitionByRange(
            task_count(self.spark), *sort_cols
        ).sortWithinPartitions(*sort_cols)
        read_logs = partial(
            file_tasks.read_folder_logs, root=self.root, encoding=encoding
        )
        return sorted_df.mapInArrow(
            read_logs, from_arrow_schema(file_tasks.contents_schema(encoding))
        )


class PackedLogs(LogSource):
    """A table of whole files (`schemas.LOG_FILES`), one row per path: the usual way to store many small files."""

    def __init__(self, table: DataFrame):
        self.table = table

    def _listing(self) -> DataFrame:
        return self.table.where(_is_log_or_archive()).selectExpr(
            "file_path", "modified_at", "string(NULL) AS reason"
        )

    def _list_archives(self, files_df: DataFrame) -> DataFrame:
        archives_df = self.table.where(_is_archive()).select("file_path", "file_bytes")
        return archives_df.mapInArrow(
            file_tasks.list_packed_archives,
            from_arrow_schema(file_tasks.MEMBERS_SCHEMA),
        )

    def _read(self, requested_df: DataFrame, encoding: str | None) -> DataFrame:
        # Group to one row per archive so its bytes are transferred once. The member list is smaller than the archive.
        files_df = requested_df.groupBy(
            F.coalesce("source_zip", "source_file").alias("file_path")
        ).agg(
            F.collect_set(
                F.when(F.isnotnull("source_zip"), F.col("source_file"))
            ).alias("members")
        )
        files_df = materialize(files_df, "wanted")
        hour = parse_date_hour(F.col("file_path"))
        # A large file list needs a shuffle join, so pre-filter by file name hour (a set bounded by the date range).
        hours = files_df.agg(F.collect_set(hour)).first()[0]
        candidates_df = self.table.withColumn("hour", hour).where(
            f"hour IN ({', '.join(map(str, hours)) or 'NULL'})"
        )
        packed_df = candidates_df.select("file_path", "file_bytes").join(
            files_df, "file_path"
        )
        return _unpack_logs(packed_df, file_tasks.read_packed_logs, encoding)

    def read_all(
        self, name_patterns: Sequence[str], encoding: str | None = None
    ) -> DataFrame:
        """Read matching logs in a single scan. The filter uses only names, so no join to a listing is needed."""
        path = F.col("file_path")
        is_archive = _is_archive()
        is_match = has_suffix(path, ".csv") & contains_any(
            base_name(path), pattern_list(name_patterns)
        )
        packed_df = self.table.where(is_archive | is_match).select(
            path, "file_bytes", is_archive.alias("is_archive")
        )
        read_logs = partial(
            file_tasks.read_packed_matches, name_patterns=list(name_patterns)
        )
        return _unpack_logs(packed_df, read_logs, _validate_encoding(encoding)).where(
            parse_start_time(F.col("source_file")).isNotNull()
        )

    def unpack(self, root: str | PathLike, timezone: str = "UTC") -> LogFolder:
        """Write the files to a new directory, preserving their modification times.

        The directory must be on a file system mounted on every executor, since object stores do not
        support setting modification times. Any other location raises an error.
        """
        spark = self.table.sparkSession
        folder = LogFolder(spark, root, timezone)
        if not folder.root.startswith("file:"):
            raise ValueError(f"modification times cannot be set in {folder.root}")
        if SharedPath(spark, folder.root).exists():
            raise FileExistsError(folder.root)
        SharedPath(spark, folder.root).make_folder()
        modified_utc = F.convert_timezone(F.lit(timezone), F.lit("UTC"), "modified_at")
        files_df = self.table.select(
            "file_path", "file_bytes", modified_utc.alias("modified_utc")
        )
        write = partial(file_tasks.write_files, root=folder.root)
        files_df.mapInArrow(
            write, from_arrow_schema(file_tasks.WRITE_RESULT_SCHEMA)
        ).agg(F.sum("file_count")).first()
        return folder


def _unpack_logs(
    packed_df: DataFrame, read_logs: Callable, encoding: str | None
) -> DataFrame:
    """Extract log contents, repartitioning decoded text to spread a very large archive across tasks.

    The shuffle is worthwhile because parsing costs far more than extraction.
    """
    schema = from_arrow_schema(file_tasks.contents_schema(encoding))
    contents_df = packed_df.mapInArrow(partial(read_logs, encoding=encoding), schema)
    return contents_df.repartition(*FILE_KEY) if encoding else contents_df


def _validate_encoding(encoding: str | None) -> str | None:
    """Fail here, and not in every task, if there is no such encoding."""
    return None if encoding is None else codecs.lookup(encoding).name


def _is_archive() -> Column:
    return has_suffix(F.col("file_path"), ".zip")


def _is_log_or_archive() -> Column:
    return has_suffix(F.col("file_path"), ".csv") | _is_archive()
