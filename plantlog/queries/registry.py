"""Registry of the predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plantlog.queries import audits, extracts, files, loading, models, series, streams

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return every function in this package with the signature (spark, data_dir), in pipeline order."""
    return {
        name: member
        for module in (files, loading, extracts, audits, series, models, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
