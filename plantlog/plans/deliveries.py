"""Jobs that export results as plain Parquet to a new output folder.

Each job writes its result to one subfolder and rejected records to `quarantine`, never overwrites
existing output, and returns the result read back from storage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.operators import batch_extract, selection
from plantlog.operators.catalog import accepted, find_logs, rejected
from plantlog.operators.ledger import get_event_files
from plantlog.operators.novelty import filter_by_source_files
from plantlog.operators.parsing import clean_texts, explode_data_rows, parse_logs
from plantlog.operators.requests import check_event_lists
from plantlog.schemas import FILE_KEY, MACHINE_KEY
from plantlog.scratch import materialize
from plantlog.sources.logs import LogSource
from plantlog.sources.outputs import write_table


def list_archives(source: LogSource, output_dir: str) -> DataFrame:
    """Write the `members` of every archive; quarantine the archives that cannot be opened."""
    members = materialize(source.members(), "members")
    unreadable = members.filter(F.isnotnull("reason")).selectExpr(
        "source_zip AS source_file",
        "CAST(NULL AS STRING) AS source_zip",
        "'archive' AS stage",
        "reason",
    )
    write_table(unreadable, f"{output_dir}/quarantine")
    return write_table(
        members.filter(F.isnull("reason")).drop("reason"), f"{output_dir}/members"
    )


def catalog_logs(
    source: LogSource, name_patterns: Sequence[str], output_dir: str
) -> DataFrame:
    """Write the `catalog`; quarantine unreadable archives and files with an invalid date in their name."""
    return _write_and_quarantine(
        find_logs(source.entries(), name_patterns), output_dir, "catalog"
    )


def transcode_logs(
    source: LogSource, name_patterns: Sequence[str], encoding: str, output_dir: str
) -> DataFrame:
    """Write the cleaned UTF-8 `texts` of the logs; quarantine those that cannot be read or decoded."""
    return _write_and_quarantine(
        clean_texts(source.read_all(name_patterns, encoding)), output_dir, "texts"
    )


def tabulate_logs(
    source: LogSource, name_patterns: Sequence[str], encoding: str, output_dir: str
) -> DataFrame:
    """Write the parsed `logs` and return their data records as string cells; quarantine invalid files entirely."""
    logs = write_table(
        parse_logs(source.read_all(name_patterns, encoding)), f"{output_dir}/logs"
    )
    write_table(rejected(logs), f"{output_dir}/quarantine")
    return explode_data_rows(logs)


def check_folder(
    source: LogSource, name_patterns: Sequence[str], encoding: str, output_dir: str
) -> DataFrame:
    """Quarantine every archive and log that cannot be loaded, whether or not an event needs it."""
    log_files = find_logs(source.entries(), name_patterns)
    parse_results = parse_logs(source.read_all(name_patterns, encoding)).select(
        *FILE_KEY, "stage", "reason"
    )
    rejects = rejected(log_files).unionByName(
        rejected(materialize(parse_results, "verdicts"))
    )
    return write_table(rejects, f"{output_dir}/quarantine")


def validate_event_lists(requests: DataFrame, output_dir: str) -> DataFrame:
    """Write the parsed `windows` of valid event lists, quarantine invalid lists entirely, and return both."""
    entries = check_event_lists(requests)
    valid_entries = write_table(entries.filter("list_ok"), f"{output_dir}/windows")
    return valid_entries.unionByName(
        write_table(entries.filter("NOT list_ok"), f"{output_dir}/quarantine")
    )


def export_event(
    readings: DataFrame, ledger: DataFrame, event: str, output_dir: str
) -> DataFrame:
    """Write all `readings` loaded for an event, partitioned by machine, and their `sensors` metadata."""
    event_readings = selection.with_numeric_value(
        filter_by_source_files(readings, get_event_files(ledger, event))
    ).select(
        *MACHINE_KEY,
        "ts",
        "parameter_id",
        "parameter_name",
        "unit",
        "value",
        "value_numeric",
        "source_file",
    )
    exported = write_table(
        event_readings, f"{output_dir}/readings", folder_by=MACHINE_KEY
    )
    write_table(selection.get_sensor_metadata(exported), f"{output_dir}/sensors")
    return exported


def export_fleet_table(
    readings: DataFrame, sensor_names: Sequence[str], output_dir: str
) -> DataFrame:
    """Write one `wide` table for all machines; quarantine readings with pivot conflicts."""
    wide = selection.pivot_fleet(readings, sensor_names).withColumn(
        "clashes", F.size("clashing")
    )
    wide = write_table(wide, f"{output_dir}/wide")
    cells = wide.filter(F.col("clashes") > 0).select(
        *MACHINE_KEY, "ts", F.explode("clashing").alias("parameter_name")
    )
    conflicts = selection.filter_sensors(readings, sensor_names).join(
        materialize(cells, "cells"), cells.columns, "semi"
    )
    write_table(conflicts, f"{output_dir}/quarantine")
    return wide.drop("clashing")


def deliver_requests(
    requests: DataFrame, readings: DataFrame, ledger: DataFrame, output_dir: str
) -> DataFrame:
    """Write the `wide` result of every extract request; quarantine those that cannot be pivoted.

    The files are sorted by request, so a filter on `request_id` skips nearly all of their rows.
    """
    results = materialize(
        batch_extract.run_extract_requests(requests, readings, ledger), "answers"
    )
    conflicts = write_table(
        batch_extract.find_pivot_conflicts(results), f"{output_dir}/quarantine"
    )
    wide = batch_extract.pivot_results(results, conflicts)
    return write_table(
        wide.sortWithinPartitions("request_id", "ts"), f"{output_dir}/wide"
    )


def _write_and_quarantine(
    files: DataFrame, output_dir: str, table_name: str
) -> DataFrame:
    files = materialize(files, table_name)
    write_table(rejected(files), f"{output_dir}/quarantine")
    return write_table(accepted(files), f"{output_dir}/{table_name}")
