"""Discovery, parsing and validation of raw logs."""

from pyspark.sql import DataFrame, SparkSession

from plantlog.operators import catalog, ledger, parsing, requests
from plantlog.plans import deliveries, ingest
from plantlog.queries.dataset import ENCODING, NAME_PATTERNS, Dataset
from plantlog.schemas import FILE_KEY, MACHINE_KEY
from plantlog.scratch import materialize


def scan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every CSV file and ZIP archive in the directory tree with its modification time."""
    return Dataset(spark, data_dir).log_folder().files()


def zip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each ZIP archive using only its central directory."""
    data = Dataset(spark, data_dir)
    return deliveries.list_archives(data.logs(), data.new_folder("archives"))


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the standalone and zipped logs in the directory tree, with machine, sensor type and time range."""
    data = Dataset(spark, data_dir)
    return deliveries.catalog_logs(
        data.log_folder(), NAME_PATTERNS, data.new_folder("catalog")
    )


def file_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logs into file sets by machine and start time."""
    return catalog.group_file_sets(Dataset(spark, data_dir).catalog())


def file_event_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each log to the events it overlaps and flag whether the ledger covers each pair."""
    data = Dataset(spark, data_dir)
    pairs = ledger.join_overlapping_events(data.catalog(), data.windows())
    return ledger.with_coverage(pairs, data.ledger()).select(
        *FILE_KEY, "seq", "event", "covered"
    )


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logs that the next ingest would read, with the time bounds of their file sets."""
    data = Dataset(spark, data_dir)
    files = materialize(data.catalog(), "catalog")
    pending = ledger.with_set_bounds(
        ledger.find_files_to_load(files, data.windows(), data.ledger()), files
    )
    return pending.select(
        *FILE_KEY, *MACHINE_KEY, "sensor_type", "prefix", "set_start", "set_end"
    )


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed events of all queued ingest requests with their validation errors."""
    data = Dataset(spark, data_dir)
    return deliveries.validate_event_lists(
        data.table("ingest_requests"), data.new_folder("events")
    )


def plan_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logs that each queued ingest request would find and read."""
    data = Dataset(spark, data_dir)
    all_logs = materialize(
        catalog.accepted(catalog.describe_entries(data.logs().entries())), "catalog"
    )
    return requests.count_request_files(
        data.table("ingest_requests"), all_logs, data.ledger()
    )


def transcode_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode every log to clean UTF-8 text for downstream tools."""
    data = Dataset(spark, data_dir)
    return deliveries.transcode_logs(
        data.logs(), NAME_PATTERNS, ENCODING, data.new_folder("texts")
    )


def parse_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data rows of every log into arrays of strings."""
    data = Dataset(spark, data_dir)
    return deliveries.tabulate_logs(
        data.logs(), NAME_PATTERNS, ENCODING, data.new_folder("rows")
    )


def log_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header columns of every log and flag those that produce readings."""
    return parsing.explode_header_columns(_parsed_logs(Dataset(spark, data_dir)))


def unpivot_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every log to one reading per cell, processing each file independently."""
    return parsing.unpivot_readings(_parsed_logs(Dataset(spark, data_dir)))


def load_file_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all file sets as long-format readings, taking each parameter from one file per set."""
    data = Dataset(spark, data_dir)
    readings, _ = ingest.load_all_sets(data.logs(), NAME_PATTERNS, ENCODING)
    return readings


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archive and log that cannot be loaded, with the stage at which it fails."""
    data = Dataset(spark, data_dir)
    return deliveries.check_folder(
        data.logs(), NAME_PATTERNS, ENCODING, data.new_folder("check")
    )


def _parsed_logs(data: Dataset) -> DataFrame:
    return parsing.parse_logs(data.logs().read_all(NAME_PATTERNS, ENCODING))
