"""Ingest jobs and other store updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog.operators import audits, ledger, novelty, ownership
from plantlog.plans import rollup, updates
from plantlog.plans.ingest import IngestRun, ingest, read_logs, store_readings
from plantlog.queries.dataset import ENCODING, NAME_PATTERNS, Dataset
from plantlog.scratch import materialize
from plantlog.sources.store import Store


def run_scheduled_ingest(
    data: Dataset, store: Store, encoding: str = ENCODING
) -> IngestRun:
    """Run one ingest over all logs and events, passing only the store's path as a scheduler would."""
    return ingest(
        data.spark, data.logs(), NAME_PATTERNS, encoding, store.path, data.windows()
    )


def ingest_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a directory tree into a new store and return its readings."""
    data = Dataset(spark, data_dir)
    store = data.empty_store()
    ingest(spark, data.log_folder(), NAME_PATTERNS, ENCODING, store, data.windows())
    return store.readings()


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental ingest and return the appended readings."""
    data = Dataset(spark, data_dir)
    return run_scheduled_ingest(data, data.store()).added


def ingest_ledger_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental ingest and return the updated ledger."""
    data = Dataset(spark, data_dir)
    store = data.store()
    run_scheduled_ingest(data, store)
    return store.ledger()


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental ingest and return its counts per file set."""
    data = Dataset(spark, data_dir)
    return run_scheduled_ingest(data, data.store()).counts


def ingest_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same ingest twice and return each run's totals to show that it is idempotent."""
    data = Dataset(spark, data_dir)
    store = data.store()
    first_totals = _totals(1, run_scheduled_ingest(data, store), store)
    return first_totals.unionByName(
        _totals(2, run_scheduled_ingest(data, store), store)
    )


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an ingest interrupted before its ledger write, and summarize the store per file."""
    data = Dataset(spark, data_dir)
    store = data.store()
    store_readings(data.logs(), NAME_PATTERNS, ENCODING, store, data.windows())
    run_scheduled_ingest(data, store)
    return audits.summarize_files(store.readings(), store.ledger())


def ingest_retry_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ingest, retry the logs still pending as UTF-8, and return the recovered readings."""
    data = Dataset(spark, data_dir)
    store = data.empty_store()
    run_scheduled_ingest(data, store)
    return run_scheduled_ingest(data, store, "utf-8").added


def ingest_reread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ingest that rereads loaded logs to pick up appends and corrections; return the added readings."""
    data = Dataset(spark, data_dir)
    return ingest(
        spark,
        data.logs(),
        NAME_PATTERNS,
        ENCODING,
        data.store(),
        data.windows(),
        reread=True,
    ).added


def ledger_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger marks that the next ingest would write, without modifying the store."""
    data = Dataset(spark, data_dir)
    catalog = materialize(data.catalog(), "catalog")
    logs = read_logs(
        data.logs(),
        ledger.find_files_to_load(catalog, data.windows(), data.ledger()),
        ENCODING,
    )
    return ledger.ledger_marks(logs, catalog, data.windows())


def first_file_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the staged readings so that each parameter comes from one file per file set."""
    return ownership.keep_owned_readings(
        Dataset(spark, data_dir).table("staged_readings")
    )


def corrected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored readings that have a different value in the staged batch."""
    data = Dataset(spark, data_dir)
    return novelty.find_corrected_values(data.table("staged_readings"), data.readings())


def new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged readings that an append would add, without modifying the store."""
    data = Dataset(spark, data_dir)
    return novelty.find_new_readings(data.table("staged_readings"), data.readings())


def append_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged batch to the store and return the added readings."""
    data = Dataset(spark, data_dir)
    return updates.append_readings(data.store(), data.table("staged_readings"))


def upsert_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged marks and return the updated ledger."""
    data = Dataset(spark, data_dir)
    store = data.store()
    updates.upsert_ledger(store, data.table("staged_marks"))
    return store.ledger()


def purge_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the summer campaign and report the removed and remaining row counts per file."""
    return updates.purge_event(Dataset(spark, data_dir).store(), "summer_campaign")


def merge_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store's hourly rollup, merge in the staged batch, and return the changed rows."""
    data = Dataset(spark, data_dir)
    hourly_rollup = rollup.HourlyRollup(spark, data.new_folder("rollup"))
    hourly_rollup.rebuild(data.readings())
    return hourly_rollup.merge(new_readings(spark, data_dir))


def _totals(run_no: int, run: IngestRun, store: Store) -> DataFrame:
    dfs_by_metric = {
        "pending_count": run.logs,
        "rejected_count": run.logs.filter(F.isnotnull("stage")),
        "rows_added": run.added,
        "store_rows": store.readings(),
        "ledger_rows": store.ledger(),
    }
    return audits.count_rows(dfs_by_metric).select(
        F.lit(run_no).alias("run_no"), *dfs_by_metric
    )
