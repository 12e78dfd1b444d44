"""Migrate the tables of a legacy single-node loader, so the files it loaded are not ingested again."""

from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.functions.names import extract_machine_and_date, parse_start_time
from plantlog.plans.updates import append_readings, upsert_ledger
from plantlog.scratch import materialize
from plantlog.sources.store import Store


class ImportResult(NamedTuple):
    added: DataFrame
    rejects: DataFrame


def import_tables(
    store: Store, readings: DataFrame, ledger: DataFrame, log_root: str
) -> ImportResult:
    """Import a legacy loader's long-format readings and ledger into `store`. The import is idempotent.

    `readings` requires `timestamp`, `parameter_id`, `parameter_name`, `unit`, `value`, `source_file` and
    `sensor_type`. Machine and date are parsed from the file name, and files with unparseable names
    are quarantined. `ledger` has the columns of `schemas.LEDGER`.

    `log_root` is the log folder as the legacy loader recorded it, such as `D:\\plant` or `./data`. It is
    stripped from all paths, because ingest identifies files by their path relative to that folder.
    """
    special_files = materialize(
        _find_special_case_files(readings, ledger, log_root), "imported-files"
    )
    batch = (
        readings.join(special_files, "source_file", "left")
        .filter(F.coalesce("is_dated", F.isnotnull("source_file")))
        .withColumns(
            {
                "ts": _to_timestamp_ntz("timestamp"),
                "source_file": _log_path(F.col("is_member"), log_root),
            }
        )
    )
    added = append_readings(
        store.create(),
        batch.withColumns(extract_machine_and_date(F.col("source_file"))),
    )

    undated_files = special_files.filter(~F.col("is_dated")).select(
        _log_path(F.col("is_member"), log_root).alias("source_file"),
        F.lit(None).cast("string").alias("source_zip"),
        F.lit("name").alias("stage"),
        F.lit("the name states no machine and start time").alias("reason"),
    )
    rejects = store.quarantine(undated_files)

    ledger_columns = {
        "mark_no": F.lit(0).cast("long"),
        "source_file": _log_path(F.isnotnull("source_zip"), log_root),
        "source_zip": _strip_log_root(F.col("source_zip"), log_root),
        "start_time": _to_timestamp_ntz("start_time"),
        "end_time": _to_timestamp_ntz("end_time"),
    }
    upsert_ledger(store, ledger.withColumns(ledger_columns))
    return ImportResult(added, rejects)


def _find_special_case_files(
    readings: DataFrame, ledger: DataFrame, log_root: str
) -> DataFrame:
    """Find files with invalid names, and archive members whose path `_strip_log_root` would wrongly change.

    Only the ledger identifies archive members. All other files can be handled from their path alone,
    which avoids shuffling the readings to join them to a full file list.
    """
    members = (
        ledger.filter(F.isnotnull("source_zip"))
        .select("source_file", F.lit(True).alias("is_member"))
        .distinct()
    )
    files = (
        readings.select("source_file").distinct().join(members, "source_file", "left")
    )
    path = _log_path(F.col("is_member"), log_root)
    validated = files.withColumn("is_dated", F.isnotnull(parse_start_time(path)))
    return validated.filter(
        ~F.col("is_dated") | (path != _strip_log_root(F.col("source_file"), log_root))
    )


def _log_path(is_member: Column, log_root: str) -> Column:
    """Make `source_file` relative to `log_root`. Member paths are relative to their archive and stay unchanged."""
    path = F.col("source_file")
    return F.when(is_member, path).otherwise(_strip_log_root(path, log_root))


def _strip_log_root(path: Column, log_root: str) -> Column:
    prefix = PurePosixPath(log_root.replace("\\", "/")).as_posix().rstrip("/") + "/"
    posix_path = F.replace(path, F.lit("\\"), F.lit("/"))
    return F.when(
        posix_path.startswith(prefix), F.substr(posix_path, F.lit(len(prefix) + 1))
    ).otherwise(posix_path)


def _to_timestamp_ntz(column_name: str) -> Column:
    return F.col(column_name).cast("timestamp_ntz")
