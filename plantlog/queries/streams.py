"""Streaming jobs. Each replays a full table in several batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from plantlog.analytics.profiles import file_inventory
from plantlog.operators.ledger import LEDGER_KEY
from plantlog.queries.dataset import ENCODING, NAME_PATTERNS, Dataset
from plantlog.schemas import LEDGER
from plantlog.streaming import loading, monitors


def stream_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logs to readings as they arrive and return a summary per file."""
    data = Dataset(spark, data_dir)
    job = loading.LogConverter(
        data.windows(), NAME_PATTERNS, ENCODING, data.new_folder("converted")
    )
    job.replay(data.table("log_files"), data.new_folder("stream"))
    return file_inventory(job.readings.read())


def stream_append_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged readings into the store and return the appended rows."""
    data = Dataset(spark, data_dir)
    store = data.store()
    initial_snapshot = store.readings_table.latest()
    loading.ReadingAppender(store).replay(
        data.table("staged_readings"), data.new_folder("stream")
    )
    return store.readings_table.latest().appended_since(initial_snapshot)


def stream_upsert_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged marks into the ledger out of order and return the ledger rows matching their keys."""
    data = Dataset(spark, data_dir)
    store = data.store()
    marks = data.table("staged_marks")
    loading.LedgerUpdater(store).replay(marks, data.new_folder("stream"))
    return store.ledger().join(marks, LEDGER_KEY, "left_semi").select(LEDGER.names)


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per numeric sensor over one-hour windows that slide every 30 minutes."""
    data = Dataset(spark, data_dir)
    job = monitors.WindowStats(spark, data.new_folder("windows"))
    job.replay(data.table("staged_readings"), data.new_folder("stream"))
    return job.read()


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading and the latest valid numeric value for each sensor."""
    data = Dataset(spark, data_dir)
    job = monitors.LatestValues(spark, data.new_folder("board"))
    job.replay(data.table("staged_readings"), data.new_folder("stream"))
    return job.board.read()


def stream_logging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's logging sessions as candidates for new event windows."""
    data = Dataset(spark, data_dir)
    job = monitors.LoggingSessions(spark, data.new_folder("sessions"))
    job.replay(data.table("staged_readings"), data.new_folder("stream"))
    return job.sessions.read()


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming numeric values outside their sensor's historical range in the store."""
    data = Dataset(spark, data_dir)
    job = monitors.RangeAlerts(
        data.readings(), data.windows(), data.new_folder("alerts")
    )
    job.replay(data.table("staged_readings"), data.new_folder("stream"))
    return job.alerts.read()
