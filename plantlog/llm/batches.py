"""Helpers for code that runs on Arrow batches inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` bytes of `column`, not counting each slice's last row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        starts = np.flatnonzero(
            np.diff(
                (np.cumsum(lengths, dtype=np.int64) - lengths) // max_bytes, prepend=-1
            )
        )
        for start, end in pairwise([*starts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and the n + 1 offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of `flatten_binary_array`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def python_values(values: pa.Array) -> list:
    """Convert an Arrow array to a Python list. Converting via NumPy is much faster, but cannot preserve numeric nulls."""
    return (
        values.to_pylist()
        if values.null_count
        else values.to_numpy(zero_copy_only=False).tolist()
    )


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges [start, start + length)."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(df: DataFrame, func, schema: str) -> DataFrame:
    """Apply the generator `func(batches)` with `mapInArrow`, converting each yielded list of columns to `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_records(
    df: DataFrame, func, schema: str, rows_per_batch: int = 1024
) -> DataFrame:
    """Like `map_batches`, but `func(records)` consumes and yields tuples. Useful for whole texts or sorted groups."""

    def iter_records(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_batch):
                yield from zip(
                    *map(python_values, batch.slice(start, rows_per_batch).columns)
                )

    def process_partition(batches):
        results = iter(func(iter_records(batches)))
        while chunk := list(islice(results, rows_per_batch)):
            yield list(zip(*chunk))

    return map_batches(df, process_partition, schema)
