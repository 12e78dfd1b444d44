"""Spark session configuration, task sizing and serialization of task code."""

import math
import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Performance settings only; they never affect results.
TUNING_CONFIG = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE convert sort-merge joins to shuffled hash joins when partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Readings compress about 30x, so even a small file or shuffle is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # One ingest generates more classes than the default limit of 100; cache them for the next run or batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A fleet has more sensor types than the default 128 groups, after which sketches use sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # A row may hold a whole file, and a Python worker retains the memory of its largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Capturing the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Delete unreferenced checkpoints from the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Number of readings a task can sort or group without spilling. Affects performance only, never results.
ROWS_IN_MEMORY = 600_000


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for sensor logs. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("plantlog").config(
        map={**TUNING_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune(spark: SparkSession) -> None:
    """Apply the runtime-modifiable `TUNING_CONFIG` settings to an existing session, keeping values already set."""
    for key, value in TUNING_CONFIG.items():
        if spark.conf.isModifiable(key) and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def is_local(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine."""
    return spark.sparkContext.master.split("[")[0] in ("local", "local-cluster")


def task_count(spark: SparkSession) -> int:
    """Return the task count for steps dominated by file-open cost, which shuffle sizes do not reflect.

    A cluster may still be scaling up, so its current core count is only a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        cores
        if is_local(spark) or not shuffle_partitions.isdigit()
        else max(cores, int(shuffle_partitions))
    )


def tasks_for_rows(
    spark: SparkSession,
    rows: int,
    fewest_each: int = 20_000,
    most_each: int = 4_000_000,
) -> int:
    """Return the task count for a step that expands to `rows` rows, using all cores within the per-task limits."""
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, rows // fewest_each),
        math.ceil(rows / most_each),
    )


def tasks_to_fit_memory(spark: SparkSession, rows: int) -> int:
    """Return the task count for a step that sorts or groups `rows` readings.

    Spark sizes partitions by compressed bytes, which gives each task more readings than fit in memory.
    """
    return tasks_for_rows(spark, rows, most_each=ROWS_IN_MEMORY)
