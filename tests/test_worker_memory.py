"""Tests that a Python worker buffers only a few megabytes of logs at a time, regardless of task input size."""

import pyarrow as pa
from pyspark.sql import functions as F

from plantlog.sources import file_tasks
from tests.support.builders import make_archive

LOG_BYTES = 1 << 16


def test_input_batch_size_is_bounded_for_packed_files(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    files_df = spark.range(400, numPartitions=1).select(
        F.repeat(F.lit("x"), LOG_BYTES).cast("binary").alias("file_bytes")
    )
    batch_sizes = [
        row.size for row in files_df.mapInArrow(get_batch_sizes, "size long").collect()
    ]
    assert sum(batch_sizes) >= 400 * LOG_BYTES
    assert max(batch_sizes) < 9 << 20


def test_output_batch_size_is_bounded_for_large_archive():
    members = {f"{n}_Vib.csv": str(n % 10) * LOG_BYTES for n in range(100)}
    archive_bytes = make_archive(
        *((name, text.encode()) for name, text in members.items())
    )
    input_batch = pa.record_batch(
        {"file_path": ["a.zip"], "file_bytes": [archive_bytes], "is_archive": [True]}
    )
    batches = list(
        file_tasks.read_packed_matches(iter([input_batch]), ["Vib"], "shift_jis")
    )
    assert max(batch.nbytes for batch in batches) < 2 << 20
    assert {
        log["source_file"]: log["content"]
        for batch in batches
        for log in batch.to_pylist()
    } == members
