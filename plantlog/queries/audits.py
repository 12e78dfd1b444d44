"""Data quality audits and profiling for the log files, readings and ledger."""

from pyspark.sql import DataFrame, SparkSession

from plantlog.analytics import clocks, identity, profiles
from plantlog.operators import audits
from plantlog.operators.ledger import find_files_to_load
from plantlog.plans.ingest import read_logs
from plantlog.queries.dataset import ENCODING, NAME_PATTERNS, Dataset
from plantlog.scratch import materialize


def store_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file across the catalog, readings and ledger to detect interrupted and missing loads."""
    data = Dataset(spark, data_dir)
    return audits.reconcile(data.catalog(), data.readings(), data.ledger())


def grown_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logs that changed after loading but are skipped because the ledger already covers them."""
    data = Dataset(spark, data_dir)
    catalog = materialize(data.catalog(), "catalog")
    closed_files = audits.closed_files(
        catalog, data.windows(), data.readings(), data.ledger()
    )
    return audits.missed_growth(
        read_logs(data.logs(), closed_files, ENCODING), data.readings()
    )


def endless_rereads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (file, event) pairs that every ingest will reprocess, with the reason."""
    data = Dataset(spark, data_dir)
    catalog = materialize(data.catalog(), "catalog")
    pending = read_logs(
        data.logs(),
        find_files_to_load(catalog, data.windows(), data.ledger()),
        ENCODING,
    )
    return audits.endless_rereads(pending, catalog, data.windows(), data.ledger())


def duplicate_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical logs across directories and archives."""
    contents = Dataset(spark, data_dir).logs().read_all(NAME_PATTERNS)
    return audits.duplicate_files(materialize(audits.fingerprints(contents), "digests"))


def event_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each event window is covered by each machine's logs."""
    data = Dataset(spark, data_dir)
    return audits.event_coverage(data.catalog(), data.windows())


def clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored files whose row timestamps do not match the file name, indicating an incorrect logger clock."""
    return audits.clock_audit(Dataset(spark, data_dir).readings())


def repaired_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings from offset or reset logger clocks with corrected timestamps."""
    return clocks.repaired_times(Dataset(spark, data_dir).readings())


def pivot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pivot cells with multiple readings, which would make an extract fail."""
    return audits.pivot_conflicts(Dataset(spark, data_dir).readings())


def sensor_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fleet's sensor names, IDs and units so users can choose what to extract."""
    return profiles.sensor_dictionary(Dataset(spark, data_dir).readings())


def sensor_header_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of name and unit changes per machine and parameter ID."""
    return profiles.header_history(Dataset(spark, data_dir).readings())


def sensor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs and names that refer to the same physical sensor."""
    return identity.identity_groups(Dataset(spark, data_dir).readings())


def value_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, numeric and non-numeric values at sensor, machine, plant and fleet level."""
    return profiles.value_quality(Dataset(spark, data_dir).readings())


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for each kind of sensor per plant, for setting alarm limits."""
    return profiles.sensor_quantiles(Dataset(spark, data_dir).readings())


def approx_store_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of files and wide rows per plant and month, for sizing extracts."""
    return profiles.store_cardinalities(Dataset(spark, data_dir).readings())


def frequent_error_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's ten most frequent error strings logged in place of a measurement."""
    return profiles.frequent_error_texts(Dataset(spark, data_dir).readings())


def sample_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 random readings per sensor for spot checks."""
    return profiles.sample_per_sensor(Dataset(spark, data_dir).readings())
