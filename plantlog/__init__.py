"""Load plant sensor logs into a Parquet store and query them with PySpark."""

from plantlog.operators.selection import PivotConflictError
from plantlog.plans.extract import Extract, extract
from plantlog.plans.ingest import IngestRun, ingest, load_file_sets
from plantlog.plans.migration import import_tables
from plantlog.plans.updates import append_readings, compact, purge_event, upsert_ledger
from plantlog.session import build_session, tune
from plantlog.sources.events import InvalidEventError
from plantlog.sources.logs import LogFolder, PackedLogs
from plantlog.sources.store import Store
from plantlog.sources.versioned import ConcurrentWriteError

__all__ = [
    "ConcurrentWriteError",
    "Extract",
    "IngestRun",
    "InvalidEventError",
    "LogFolder",
    "PackedLogs",
    "PivotConflictError",
    "Store",
    "append_readings",
    "build_session",
    "compact",
    "extract",
    "import_tables",
    "ingest",
    "load_file_sets",
    "purge_event",
    "tune",
    "upsert_ledger",
]
