"""Helpers for reading a data folder without Spark and for comparing results."""

import math
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from plantlog.queries.dataset import TABLES
from plantlog.queries.sql import with_shared_views
from tests.support.brute_force import Folder, MemoryStore


class Tables:
    def __init__(self, folder: Path):
        self.folder = str(folder)
        self.database = duckdb.connect()
        for name in TABLES:
            self.database.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )

    def rows(self, table_name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()

    def run(self, statement: str) -> list[dict]:
        cursor = self.database.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]

    def select(self, query: str) -> list[dict]:
        return self.run(with_shared_views(query))

    @cached_property
    def logs(self) -> Folder:
        return Folder(self.rows("log_files"))

    @cached_property
    def events(self) -> list[dict]:
        return self.rows("event_windows")

    def store(self) -> MemoryStore:
        return MemoryStore(self.rows("stored_readings"), self.rows("load_ledger"))


def parametrize_job_result(job_name: str):
    """Parametrize a test so that its `result` fixture holds the named job's output for `tables`."""
    return pytest.mark.parametrize("job_name", [job_name])


def make_df(spark, schema, rows) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_rows(result) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal, ignoring order. Extra fields in the expected rows are ignored."""
    actual, expected = collect_rows(actual), [
        row if isinstance(row, dict) else row._asdict()
        for row in collect_rows(expected)
    ]
    if not actual:
        assert not expected
        return
    # Sort by float columns last so that rounding errors cannot change which rows are compared.
    columns = sorted(
        actual[0], key=lambda name: any(isinstance(row[name], float) for row in actual)
    )
    actual_rows, expected_rows = (
        sorted(([row[name] for name in columns] for row in rows), key=repr)
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or _is_close(
            left, right, tolerance
        ), f"{columns}\n   got {left}\nwanted {right}"
    assert len(actual_rows) == len(expected_rows)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
