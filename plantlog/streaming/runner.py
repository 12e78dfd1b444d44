"""Utilities for starting streaming jobs and replaying a table as a stream."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plantlog.scratch import scratch_scope
from plantlog.sources.filesystem import SharedPath
from plantlog.sources.versioned import StreamBatch


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_batch_bytes: int = 16 << 30,
) -> DataFrame:
    """Stream Parquet files from `folder` and its subfolders in size-limited micro-batches."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )
    # By default Spark ignores files that are a week older than the newest it has seen.
    return reader.option("maxFileAge", "36500d").parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs that update tables one micro-batch at a time."""

    output_mode = "append"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        """Write one micro-batch. Must be idempotent, because the batch is replayed after a failure."""

    def start(
        self, stream_df: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger `interval`, such as "1 minute". If unset, process available input and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_scope():
                self.apply(batch_df, StreamBatch(stream_id or checkpoint, batch_id))

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", checkpoint).start()

    def replay(self, df: DataFrame, folder: str, num_splits: int = 3) -> None:
        """Replay `df` through the job in `num_splits` random splits, restarting the query between them.

        The inbox and the checkpoint are stored in `folder`, which should be a new directory.
        """
        spark = df.sparkSession
        staging = f"{folder}/staging"
        inbox = f"{folder}/inbox"
        df.withColumn("delivery", F.floor(F.rand(0) * num_splits)).write.partitionBy(
            "delivery"
        ).parquet(staging)
        for name in SharedPath(spark, staging).child_names():
            if name.startswith("delivery="):
                SharedPath(spark, f"{staging}/{name}").move_to(
                    SharedPath(spark, f"{inbox}/{name.replace('=', '-')}")
                )
                self.start(
                    read_inbox(spark, inbox, df.schema), f"{folder}/checkpoint"
                ).awaitTermination()
