"""Build a catalog of logs and their time ranges from a file listing, without reading the logs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.functions.names import (
    base_name,
    contains_any,
    is_log_name,
    parse_name_fields,
    pattern_list,
    file_set_prefix,
)
from plantlog.schemas import FILE_KEY, MACHINE_KEY, REJECTS

# Loggers rotate to a new file at least this often.
MAX_LOG_DURATION = timedelta(hours=2)

CATALOG_COLUMNS = (
    *MACHINE_KEY,
    "sensor_type",
    "start_time",
    "end_time",
    *FILE_KEY,
    "internal_path",
)

# Following a symlink could list the same logs under a second path, or loop forever.
SKIPPED_LINK_REASON = "a link to a folder is not followed"


def matches_patterns(patterns: Column) -> Column:
    """Check for any case-sensitive literal in a standalone file's name or an archive member's full path."""
    path = F.col("source_file")
    return contains_any(
        F.when(F.isnull("source_zip"), base_name(path)).otherwise(path), patterns
    )


def filter_names(entries: DataFrame, name_patterns: Sequence[str]) -> DataFrame:
    """Keep entries that match a pattern, plus unreadable archives and symlinks, whose contents might match."""
    return entries.filter(_may_match(name_patterns))


def describe_entries(entries: DataFrame) -> DataFrame:
    """Return catalog columns for entries that follow the log naming convention, ignoring other names.

    A log ends after `MAX_LOG_DURATION` or at its modification time, whichever comes first. Unreadable
    archives, symlinks and names with an invalid date are kept, with the failure's `stage` and `reason`.
    """
    return _with_catalog_columns(entries.filter(_may_be_log()))


def find_logs(entries: DataFrame, name_patterns: Sequence[str]) -> DataFrame:
    """Return catalog rows for entries that match a pattern. Split the result with `accepted` and `rejected`."""
    return describe_entries(filter_names(entries, name_patterns))


def classify_entries(entries: DataFrame, name_patterns: Sequence[str]) -> DataFrame:
    """Like `find_logs`, but also return skipped entries, with `ignored` set to "pattern" or "name"."""
    ignore_reason = F.when(~_may_match(name_patterns), "pattern").when(
        ~_may_be_log(), "name"
    )
    return _with_catalog_columns(
        entries.withColumn("ignored", ignore_reason), "ignored"
    )


def accepted(files: DataFrame) -> DataFrame:
    """Return the files that have passed every stage so far."""
    return files.filter(F.isnull("stage")).drop("stage", "reason")


def rejected(files: DataFrame) -> DataFrame:
    return files.filter(F.isnotnull("stage")).select(REJECTS.names)


def with_prefix(df: DataFrame) -> DataFrame:
    """Prepend a `prefix` column that identifies the file set of each row's `source_file`."""
    return df.select(file_set_prefix(F.col("source_file")).alias("prefix"), "*")


def compute_set_bounds(catalog: DataFrame) -> DataFrame:
    return with_prefix(catalog).groupBy("prefix").agg(*_set_bound_aggregates())


def group_file_sets(catalog: DataFrame) -> DataFrame:
    """Return one row per file set: logs with the same machine and start time, regardless of location.

    For reporting only. Ingest uses `compute_set_bounds` and never collects a set's files into one row.
    """
    files = F.sort_array(F.collect_list(F.struct(*FILE_KEY, "sensor_type")))
    file_sets = with_prefix(catalog).groupBy("prefix", *MACHINE_KEY)
    return file_sets.agg(
        *_set_bound_aggregates(), F.count("*").alias("file_count"), files.alias("files")
    )


def _may_match(name_patterns: Sequence[str]) -> Column:
    return F.isnotnull("reason") | matches_patterns(pattern_list(name_patterns))


def _may_be_log() -> Column:
    return F.isnotnull("reason") | is_log_name(F.col("source_file"))


def _with_catalog_columns(entries: DataFrame, *extra_cols: str) -> DataFrame:
    path = F.col("source_file")
    reason = F.col("reason")
    undated = F.isnull("start_time")
    derived_cols = {
        "end_time": F.least(
            F.col("start_time") + F.lit(MAX_LOG_DURATION), "modified_at"
        ),
        "internal_path": F.when(F.isnotnull("source_zip"), path),
        "stage": F.when(reason == SKIPPED_LINK_REASON, "link")
        .when(reason.isNotNull(), "archive")
        .when(undated, "name"),
        "reason": F.coalesce(
            reason, F.when(undated, "the name states an impossible date or time")
        ),
    }
    parsed = entries.withColumns(parse_name_fields(path))
    return parsed.withColumns(derived_cols).select(
        *CATALOG_COLUMNS, "stage", "reason", *extra_cols
    )


def _set_bound_aggregates() -> list[Column]:
    return [F.min("start_time").alias("set_start"), F.max("end_time").alias("set_end")]
