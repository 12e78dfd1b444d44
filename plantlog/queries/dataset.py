"""Access to the tables in a data directory, and the settings for reading its logs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plantlog import schemas
from plantlog.operators.catalog import accepted, find_logs
from plantlog.scratch import scratch_path
from plantlog.session import tune
from plantlog.sources.logs import LogFolder, PackedLogs
from plantlog.sources.store import Store

# The sensor types to load (condition, vibration, temperature) and the encoding of their logs.
NAME_PATTERNS = ("Cond", "Vib", "Tmp")
ENCODING = "shift_jis"

TABLES = {
    "log_files": schemas.LOG_FILES,
    "event_windows": schemas.EVENT_WINDOWS,
    "stored_readings": schemas.READINGS,
    "load_ledger": schemas.LEDGER,
    "staged_readings": schemas.READINGS,
    "staged_marks": schemas.MARKS,
    "extract_requests": schemas.EXTRACT_REQUESTS,
    "ingest_requests": schemas.INGEST_REQUESTS,
}


@dataclass(frozen=True)
class Dataset:
    """A directory with one `<name>.parquet` per entry in `TABLES`. Creating an instance tunes the Spark session."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        tune(self.spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def readings(self) -> DataFrame:
        return self.table("stored_readings")

    def ledger(self) -> DataFrame:
        return self.table("load_ledger")

    def windows(self) -> DataFrame:
        return self.table("event_windows")

    def logs(self) -> PackedLogs:
        return PackedLogs(self.table("log_files"))

    def catalog(self) -> DataFrame:
        return accepted(find_logs(self.logs().entries(), NAME_PATTERNS))

    def log_folder(self) -> LogFolder:
        """Unpack the logs into a directory tree. Raises unless the shared directory is on a mounted filesystem."""
        return self.logs().unpack(self.new_folder("tree"))

    def new_folder(self, label: str) -> str:
        return scratch_path(self.spark, label)

    def empty_store(self) -> Store:
        return Store(self.spark, self.new_folder("store"))

    def store(self) -> Store:
        """Create a store initialized with the stored readings and their ledger."""
        return self.empty_store().adopt(
            self.path("stored_readings"), self.path("load_ledger")
        )
