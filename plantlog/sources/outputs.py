"""Plain Parquet outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, folder_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to a new path and read it back. The `folder_by` partition columns must be non-null strings."""
    if not folder_by:
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    # Rebalance so that a small partition gets one file and a large one is split across tasks.
    df.hint("rebalance", *folder_by).write.partitionBy(*folder_by).parquet(path)
    # The explicit schema stops `007` being inferred as the number 7; empty partition values read back as null.
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(df.columns)
        .fillna("", list(folder_by))
    )
