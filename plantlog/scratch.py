"""Intermediate results in the shared folder that `spark.checkpoint.dir` names.

Nothing is kept on executors alone, so a job survives the loss of any of them.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from plantlog.session import is_local
from plantlog.sources.filesystem import ScratchFolder

_scope: ContextVar[list[ScratchFolder]] = ContextVar("scratch_scope")


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="plantlog-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared directory."""
    return ScratchFolder(spark, shared_root(spark), label).qualified()


def scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """Return a scratch folder that does not exist yet and is removed when the enclosing `scratch_scope` exits."""
    folder = ScratchFolder(spark, shared_root(spark), label)
    _scope.get([]).append(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage. Best for small results that are read in full."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, label: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back. The table is removed on application exit.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size
    statistics for choosing between broadcast and shuffle joins. `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, label)
    # A row may contain an entire log, so the writer must check the page size starting from the first row.
    rows.write.option("parquet.page.size.row.check.min", 1).options(
        **options or {}
    ).parquet(folder.qualified())
    folder.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(folder.qualified())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove tables materialized inside the block when it exits. Intended for long-running applications."""
    folders = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()
