"""Shared vector search utilities: input filtering and cogrouping query blocks with index shards."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlog.llm.corpus import deduplicate_by_id

COMPONENTS_PER_SHARD = 1 << 21
MIN_ROWS_PER_SHARD = 8192


class Vectors(NamedTuple):
    """Vectors sorted by ascending id."""

    ids: np.ndarray
    matrix: np.ndarray


# Takes a shard and a query block, and yields the ids and scores of each query's top matches.
ShardSearch = Callable[[Vectors, Vectors], Iterator[tuple[np.ndarray, np.ndarray]]]


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate by id and return (vec_id, embedding as doubles) for rows whose components are all finite."""
    vectors = deduplicate_by_id(df, "vec_id").select(
        "vec_id", F.col("embedding").cast("array<double>")
    )
    return vectors.filter(
        F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    )


def as_matrix(embeddings: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert embeddings to a matrix with one row per vector, zero-padding shorter vectors."""
    values = pc.list_flatten(embeddings).to_numpy()
    matrix = np.zeros((len(embeddings), dimensions), values.dtype)
    matrix[
        np.arange(dimensions) < pc.list_value_length(embeddings).to_numpy()[:, None]
    ] = values
    return matrix


class Tiling:
    """Hash-partitions rows into shards and queries into blocks by id, so identical vectors do not cause skew.

    Each (shard, block) tile runs in one task, which holds about `COMPONENTS_PER_SHARD` components per side.
    """

    def __init__(self, rows: DataFrame, queries: DataFrame):
        self._rows, self._queries = rows, queries
        stats = [
            df.agg(F.count("*"), F.max(F.size("embedding"))).first()
            for df in (rows, queries)
        ]
        self.dimensions = max(max_dim or 1 for _, max_dim in stats)
        min_shards, self._blocks = (
            1 + count * self.dimensions // COMPONENTS_PER_SHARD for count, _ in stats
        )
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self._shards = max(
            min_shards, min(parallelism, stats[0][0] // MIN_ROWS_PER_SHARD)
        )

    def best(self, search_fn: ShardSearch, k: int, score_type: str) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for each query's global top `k`, breaking ties by smaller id."""
        dimensions = self.dimensions

        def to_vectors(table: pa.Table) -> Vectors:
            table = table.sort_by("vec_id")
            return Vectors(
                table["vec_id"].to_numpy(), as_matrix(table["embedding"], dimensions)
            )

        def search_tile(rows: pa.Table, queries: pa.Table) -> pa.Table:
            if not rows.num_rows or not queries.num_rows:
                return pa.table({})
            query_block = to_vectors(queries)
            ids, scores = zip(*search_fn(to_vectors(rows), query_block))
            query_ids = np.repeat(query_block.ids, list(map(len, ids)))
            return pa.table(
                {
                    "query_id": query_ids,
                    "vec_id": np.concatenate(ids),
                    "score": np.concatenate(scores),
                }
            )

        rows = _assign_tiles(self._rows, "shard", self._shards, "block", self._blocks)
        queries = _assign_tiles(
            self._queries, "block", self._blocks, "shard", self._shards
        )
        candidates = rows.cogroup(queries).applyInArrow(
            search_tile, f"query_id long, vec_id long, score {score_type}"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def _assign_tiles(
    vectors: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
):
    return vectors.select(
        F.pmod(F.xxhash64("vec_id"), num_buckets).cast("int").alias(bucket_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
        # Re-alias to avoid ambiguous column references, since rows and queries usually come from the same table.
        F.col("vec_id").alias("vec_id"),
        F.col("embedding").alias("embedding"),
    ).groupBy("shard", "block")
