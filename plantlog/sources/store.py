"""The store: a directory of tables for readings, the ledger of loaded files, rejects and purge history."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog.functions.names import parse_start_time
from plantlog.schemas import (
    LEDGER,
    LONG,
    MACHINE_KEY,
    READINGS,
    REJECTS,
    TEXT,
    TIME,
    schema_of,
)
from plantlog.sources.versioned import Layout, VersionedTable

# Ingest and maintenance prune partitions by month. Extracts skip machines by partition pruning in large
# segments, and by Parquet statistics (thanks to the sort order) in small ones. Time filters use both.
READINGS_LAYOUT = Layout(
    READINGS,
    dated_by=lambda: F.col("file_date"),
    sort_by=(*MACHINE_KEY, "ts", "parameter_id"),
    timed_by="ts",
)

# `first_mark` and `window_mark` are the sequence numbers of the streamed marks that set a row's
# archive and window, so that out-of-order marks can still be applied correctly.
LEDGER_LAYOUT = Layout(
    schema_of(LEDGER, first_mark=LONG, window_mark=LONG),
    dated_by=lambda: parse_start_time(F.col("source_file")),
)

QUARANTINE_LAYOUT = Layout(
    schema_of(REJECTS, rejected_at=TIME), dated_by=lambda: F.col("rejected_at")
)

# A purge is keyed by its event and the ledger version it started from.
PURGES_LAYOUT = Layout(
    schema_of(event=TEXT, ledger_version=LONG, source_file=TEXT, readings_removed=LONG)
)


class Store:
    """Handle to a store directory. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.readings_table = VersionedTable(
            spark, f"{self.path}/readings", READINGS_LAYOUT
        )
        self.ledger_table = VersionedTable(spark, f"{self.path}/ledger", LEDGER_LAYOUT)
        self.quarantine_table = VersionedTable(
            spark, f"{self.path}/quarantine", QUARANTINE_LAYOUT
        )
        self.purges_table = VersionedTable(spark, f"{self.path}/purges", PURGES_LAYOUT)

    def create(self) -> "Store":
        """Create the readings and ledger tables if they do not exist."""
        self.readings_table.latest().create()
        self.ledger_table.latest().create()
        return self

    def require(self) -> "Store":
        """Raise if the store does not exist, so a mistyped path is not treated as an empty store."""
        if not self.readings_table.version_file(1).exists():
            raise FileNotFoundError(f"there is no store at {self.path}")
        return self

    def adopt(
        self, readings_path: str | None = None, ledger_path: str | None = None
    ) -> "Store":
        """Initialize the store from existing Parquet tables, which are read in place and never modified."""
        for table, path in (
            (self.readings_table, readings_path),
            (self.ledger_table, ledger_path),
        ):
            if path is not None:
                snapshot = table.latest()
                if snapshot.folders or snapshot.adopted:
                    raise FileExistsError(f"{table.path} already holds rows")
                snapshot.adopt(path)
        return self

    def readings(self) -> DataFrame:
        return self.readings_table.read()

    def ledger(self) -> DataFrame:
        return self.ledger_table.read().select(LEDGER.names)

    def rejects(self) -> DataFrame:
        """Return the quarantined records from all runs, each with its run timestamp."""
        return self.quarantine_table.read()

    def quarantine(self, rejects_df: DataFrame) -> DataFrame:
        """Append `rejects_df` to the quarantine table and return the written rows."""
        timestamped_df = rejects_df.withColumn("rejected_at", F.localtimestamp())
        return (
            self.quarantine_table.latest().append(timestamped_df).select(REJECTS.names)
        )
