"""Exact top-k inner product search over quantized vectors, using a bit-sliced index."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.llm.bit_slices import BitSlicedIndex
from plantlog.llm.vectors import Tiling, Vectors, filter_finite_vectors

# Inner products fit in 64 bits as long as both vectors' squared norms are below this limit.
SQUARED_LENGTH_LIMIT = 9e18


def top_inner_products(
    rows: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top `k` scores, breaking ties by smaller id.

    Both inputs have columns (vec_id, embedding). Each component x is quantized to floor(scale * x), and the
    score is the integer inner product. The row with the query's own id is excluded; if fewer than `k` rows
    remain, all are returned. A vector is dropped if it is null, has no id, has a null or non-finite component,
    or has a norm so large that its scores might overflow. Rows are deduplicated by id, shorter vectors are
    zero-padded, and other columns are ignored. The result is empty if either input is empty.
    """

    def filter_valid(vectors: DataFrame) -> DataFrame:
        squared_norm = (
            F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x) * scale**2
        )
        return filter_finite_vectors(vectors).filter(
            squared_norm < SQUARED_LENGTH_LIMIT
        )

    def quantize(vectors: Vectors) -> np.ndarray:
        return np.floor(scale * vectors.matrix).astype(np.int64)

    def search_shard(shard: Vectors, query_block: Vectors):
        index = BitSlicedIndex(quantize(shard))
        for query_id, weights in zip(query_block.ids, quantize(query_block)):
            top_indices, scores = index.top(
                weights, k, skipped=np.flatnonzero(shard.ids == query_id)
            )
            yield shard.ids[top_indices], np.array(scores, np.int64)

    return Tiling(filter_valid(rows), filter_valid(queries)).best(
        search_shard, k, "long"
    )
