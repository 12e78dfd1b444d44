"""Streaming jobs that load raw logs, converted readings and ledger marks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.operators.catalog import accepted, find_logs, rejected
from plantlog.operators.ledger import apply_unordered_marks, find_overlapping_files
from plantlog.operators.parsing import unpivot_readings
from plantlog.plans.ingest import ingest, read_logs
from plantlog.plans.updates import append_readings
from plantlog.schemas import READINGS, REJECTS, TEXT, schema_of
from plantlog.scratch import materialize
from plantlog.sources.logs import PackedLogs
from plantlog.sources.store import LEDGER_LAYOUT, Store
from plantlog.sources.versioned import Layout, StreamBatch, VersionedTable
from plantlog.streaming.runner import StreamJob


class LogIngester(StreamJob):
    """Ingests incoming logs and archives (`schemas.LOG_FILES`) into a store and updates its ledger.

    Each micro-batch runs `ingest` once on the latest version of each file. A redelivered log adds
    only its new rows, so replays are idempotent. If several logs in a set share a parameter,
    the first to arrive takes precedence.
    """

    def __init__(
        self,
        store: Store,
        event_windows: DataFrame,
        name_patterns: Sequence[str],
        encoding: str,
    ):
        self.store = store
        self.windows = event_windows
        self.name_patterns = name_patterns
        self.encoding = encoding

    def apply(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        latest_files = batch_df.groupBy("file_path").agg(
            F.max(F.struct("modified_at", "file_bytes")).alias("copy")
        )
        logs = PackedLogs(
            materialize(latest_files.select("file_path", "copy.*"), "arrivals")
        )
        ingest(
            self.store.spark,
            logs,
            self.name_patterns,
            self.encoding,
            self.store,
            self.windows,
            reread=True,
        )


class LogConverter(StreamJob):
    """Converts incoming logs and archives (`schemas.LOG_FILES`) that overlap an event into readings.

    Readings are appended to a separate table, without deduplication or ledger updates. Each table
    records its last committed batch, so a replayed batch is not written twice.
    """

    def __init__(
        self,
        event_windows: DataFrame,
        name_patterns: Sequence[str],
        encoding: str,
        folder: str,
    ):
        spark = event_windows.sparkSession
        self.windows = event_windows
        self.name_patterns = name_patterns
        self.encoding = encoding
        self.readings = VersionedTable(
            spark, f"{folder}/readings", Layout(schema_of(READINGS, source_zip=TEXT))
        )
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine", Layout(REJECTS))

    def apply(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        source = PackedLogs(batch_df)
        catalog = materialize(
            find_logs(source.entries(), self.name_patterns), "catalog"
        )
        logs = read_logs(
            source,
            find_overlapping_files(accepted(catalog), self.windows),
            self.encoding,
        )
        rejects = rejected(catalog).unionByName(rejected(logs))
        for table, df in (
            (self.readings, unpivot_readings(logs)),
            (self.quarantine, rejects),
        ):
            snapshot = table.latest()
            if not snapshot.has_applied(batch):
                snapshot.append(df, batch)


class ReadingAppender(StreamJob):
    """Appends incoming readings to a store exactly once.

    Readings are deduplicated against the store itself. `dropDuplicates` would need either a
    watermark, which drops late rows, or state as large as the store.
    """

    def __init__(self, store: Store):
        self.store = store

    def apply(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        append_readings(self.store, batch_df)


class LedgerUpdater(StreamJob):
    """Applies incoming marks (`schemas.MARKS`) to a store's ledger as if they had arrived in order.

    A batch upsert between micro-batches sets a new baseline for the months it rewrites: their rows then sort first.
    """

    def __init__(self, store: Store):
        self.store = store

    def apply(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        months = LEDGER_LAYOUT.periods_of(batch_df)
        self.store.ledger_table.latest().rewrite(
            lambda ledger: apply_unordered_marks(ledger, batch_df), months
        )
