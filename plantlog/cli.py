"""Load plant sensor logs into a store, maintain it, and query it."""

import argparse
import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog import (
    Store,
    build_session,
    compact,
    extract,
    import_tables,
    ingest,
    purge_event,
)
from plantlog.analytics import (
    change_points,
    clocks,
    correlations,
    episodes,
    outliers,
    profiles,
    resampling,
    wear,
)
from plantlog.operators import audits
from plantlog.operators.selection import DEFAULT_LIMIT
from plantlog.queries.registry import discover_jobs

# Reports whose only required input is a store's readings.
REPORTS = {
    report.__name__: report
    for report in (
        audits.clock_audit,
        audits.pivot_conflicts,
        change_points.sensor_segments,
        clocks.repaired_times,
        correlations.sensor_correlations,
        episodes.daily_utilization,
        episodes.logging_sessions,
        episodes.run_state_intervals,
        episodes.sampling_gaps,
        episodes.stuck_sensors,
        outliers.clipped_baselines,
        outliers.rolling_outliers,
        profiles.header_history,
        profiles.sensor_dictionary,
        profiles.sensor_quantiles,
        profiles.value_quality,
        resampling.daily_meter_use,
        resampling.interpolate_missing,
        resampling.resample,
        resampling.time_weighted_averages,
        wear.service_forecast,
    )
}

# Spark's defaults would trim strings, escape quotes with backslashes and truncate timestamps to milliseconds.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plantlog", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    store_args = argparse.ArgumentParser(add_help=False)
    store_args.add_argument("store", help="folder of the store")
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    output_args.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    ingest_parser = add_command("ingest", _ingest, store_args)
    ingest_parser.add_argument("folder", help="root of the log tree")
    ingest_parser.add_argument(
        "--events", type=Path, required=True, help="JSON file with the list of events"
    )
    ingest_parser.add_argument(
        "--patterns",
        nargs="+",
        required=True,
        help="load the files whose name holds one of these",
    )
    ingest_parser.add_argument("--encoding", default="utf-8")
    ingest_parser.add_argument(
        "--timezone", help="the plant's zone, for modification times"
    )
    ingest_parser.add_argument(
        "--timestamp-format",
        help="Spark datetime pattern, for logs that are not year first",
    )
    ingest_parser.add_argument(
        "--reread",
        action="store_true",
        help="also read the logs that the ledger covers",
    )

    extract_parser = add_command("extract", _extract, store_args, output_args)
    extract_parser.add_argument("plant")
    extract_parser.add_argument("machine")
    extract_parser.add_argument("--start")
    extract_parser.add_argument("--end")
    extract_parser.add_argument("--event")
    extract_parser.add_argument("--sensors", nargs="+")
    extract_parser.add_argument(
        "--limit", type=int, default=DEFAULT_LIMIT, help="most readings to take"
    )
    extract_parser.add_argument(
        "--all",
        dest="limit",
        action="store_const",
        const=None,
        help="take every reading",
    )

    add_command("report", _report, store_args, output_args).add_argument(
        "name", choices=sorted(REPORTS)
    )
    add_command("purge", _purge, store_args, output_args).add_argument("event")

    compact_parser = add_command("compact", _compact, store_args)
    compact_parser.add_argument(
        "--min-segments",
        type=int,
        default=2,
        help="leave months with fewer appends alone",
    )

    import_parser = add_command("import", _import, store_args)
    import_parser.add_argument("readings", help="Parquet export of the long table")
    import_parser.add_argument(
        "ledger", help="Parquet export of the table of loaded files"
    )
    import_parser.add_argument(
        "--log-root", required=True, help="the log folder as these tables spell it"
    )

    add_command("jobs", _jobs)
    run_parser = add_command("run", _run, output_args)
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="one of those that `jobs` lists",
    )
    run_parser.add_argument("data_dir", help="folder of Parquet tables")
    return parser


def _ingest(options: argparse.Namespace) -> None:
    """Load the logs that the events still need, and print the totals as JSON."""
    result = ingest(
        build_session(),
        options.folder,
        options.patterns,
        options.encoding,
        options.store,
        json.loads(options.events.read_text("utf-8")),
        timezone=options.timezone,
        timestamp_format=options.timestamp_format,
        reread=options.reread,
    )
    counts = result.counts.drop("prefix")
    totals = (
        counts.agg(*(F.sum(name).alias(name) for name in counts.columns))
        .fillna(0)
        .first()
    )
    print(
        json.dumps(
            {
                **result.scanned.first().asDict(),
                **totals.asDict(),
                "quarantined": result.rejects.count(),
            }
        )
    )


def _extract(options: argparse.Namespace) -> None:
    """Extract one machine's readings as a wide table."""
    spark = build_session()
    filters = (
        options.start,
        options.end,
        options.event,
        options.sensors,
        options.limit,
    )
    result = extract(spark, options.store, options.plant, options.machine, *filters)
    with _case_sensitive(spark):
        for name, df in result._asdict().items():
            _write_or_show(df, options, name)


def _report(options: argparse.Namespace) -> None:
    """Run an audit or analysis over all readings of a store."""
    _write_or_show(REPORTS[options.name](_open_store(options).readings()), options)


def _compact(options: argparse.Namespace) -> None:
    """Compact the small files created by appends."""
    compact(_open_store(options), options.min_segments)


def _purge(options: argparse.Namespace) -> None:
    """Purge an event and any of its readings that no other event needs."""
    _write_or_show(purge_event(_open_store(options), options.event), options)


def _import(options: argparse.Namespace) -> None:
    """Import the tables of a single-node loader, and print the totals as JSON."""
    spark = build_session()
    readings = spark.read.parquet(options.readings)
    ledger = spark.read.parquet(options.ledger)
    added, rejects = import_tables(
        Store(spark, options.store), readings, ledger, options.log_root
    )
    print(json.dumps({"rows_added": added.count(), "quarantined": rejects.count()}))


def _jobs(options: argparse.Namespace) -> None:
    """List the built-in jobs and their descriptions."""
    for name, job in discover_jobs().items():
        print(f"{name:28}{job.__doc__}")


def _run(options: argparse.Namespace) -> None:
    """Run a built-in job over a folder of tables."""
    _write_or_show(
        discover_jobs()[options.job](build_session(), options.data_dir), options
    )


def _open_store(options: argparse.Namespace) -> Store:
    return Store(build_session(), options.store).require()


def _write_or_show(
    df: DataFrame, options: argparse.Namespace, subfolder: str = ""
) -> None:
    if options.output is None:
        df.show(truncate=False)
    else:
        write_options = CSV_OPTIONS if options.format == "csv" else {}
        df.write.save(f"{options.output}/{subfolder}", options.format, **write_options)


@contextmanager
def _case_sensitive(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable case sensitivity so Spark can write sensor columns whose names differ only in case."""
    previous_value = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous_value)
