"""Approximate nearest neighbour search by cosine similarity, with multiprobe LSH and exact reranking.

For unit vectors, maximising cosine similarity minimises Euclidean distance, which p-stable hashes preserve.
Every shard indexes all its rows with the same hashes, so the result does not depend on the sharding.

All functions take rows and queries with columns (vec_id, embedding). Vectors that are null or zero, have a
null or non-finite component, or have a null id are dropped. Duplicate ids count once, shorter vectors are
zero-padded, and other columns are ignored. A query never matches the row with its own id.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.llm.corpus import materialize_table
from plantlog.llm.multiprobe import BucketIndex, HashTables
from plantlog.llm.vectors import Tiling, Vectors, as_matrix, filter_finite_vectors

HASH_COUNTS = (24, 20, 16, 14, 12, 10, 8, 6, 4)
WIDTH_PER_DISTANCE = 2.5


class IndexSettings(NamedTuple):
    """LSH table parameters, the number of probes per query, and the recall measured on the tuning sample."""

    tables: int
    hashes: int
    width: float
    probes: int
    seed: int = 0
    recall: float | None = None


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: IndexSettings | None = None,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate `k` nearest neighbours.

    The score is the exact cosine similarity, and ties go to the smaller id. A query with fewer than `k`
    candidates in a shard falls back to a full scan of that shard, so it has fewer than `k` results only if
    there are no more rows. The result is empty if either input is empty. `settings` defaults to the result
    of `tune_index`.
    """
    rows = _directions(rows)
    queries = _directions(queries)
    tiling = Tiling(rows, queries)
    settings = settings or _tune(rows, queries, tiling.dimensions, k)
    tables = HashTables(
        tiling.dimensions,
        settings.tables,
        settings.hashes,
        settings.width,
        settings.seed,
    )

    def search(shard: Vectors, query_block: Vectors):
        reranker = _Reranker(shard, k)
        index = BucketIndex(tables.keys(_l2_normalize(shard.matrix)))
        for query_id, query, unit_query in zip(
            *query_block, _l2_normalize(query_block.matrix)
        ):
            candidates = index.candidates(tables.probes(unit_query)[: settings.probes])
            has_k_candidates = np.count_nonzero(shard.ids[candidates] != query_id) >= k
            yield reranker.best(
                query_id, query, candidates if has_k_candidates else slice(None)
            )

    return tiling.best(search, k, "double")


def exact_neighbours(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return the exact result that `nearest_neighbours` approximates, using brute-force search."""
    return _brute_force_search(_directions(rows), _directions(queries), k)


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of `ground_truth` neighbours present in `retrieved`, or 1 if `ground_truth` is empty."""
    hits = ground_truth.join(
        retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))).first()[
        0
    ]


def tune_index(
    rows: DataFrame, queries: DataFrame, k: int = 5, **options
) -> IndexSettings:
    """Find the most selective buckets, then the fewest probes, that reach `target` (0.97) recall with `tables` (16).

    Recall is measured on at most `sample_size` (256) queries, sampled using `seed`, against their exact
    neighbours among all rows. Only that sample and its neighbours are collected to the driver.
    """
    rows = _directions(rows)
    queries = _directions(queries)
    return _tune(rows, queries, Tiling(rows, queries).dimensions, k, **options)


def _tune(
    rows: DataFrame,
    queries: DataFrame,
    dimensions: int,
    k: int,
    target: float = 0.97,
    tables: int = 16,
    sample_size: int = 256,
    seed: int = 0,
) -> IndexSettings:
    sample = materialize_table(
        queries.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(sample_size),
        "query-sample",
    )
    ground_truth = materialize_table(
        _brute_force_search(rows, sample, k).select("query_id", "vec_id"),
        "true-neighbours",
    )
    # Safe to broadcast and collect: at most `k` rows per sampled query.
    pairs = (
        rows.join(F.broadcast(ground_truth), "vec_id")
        .join(sample.toDF("query_id", "query"), "query_id")
        .toArrow()
    )
    if not pairs.num_rows:
        return IndexSettings(tables, HASH_COUNTS[0], 1.0, tables, seed)
    query_vectors, neighbour_vectors = (
        _l2_normalize(as_matrix(pairs[name], dimensions))
        for name in ("query", "embedding")
    )
    distance = max(
        float(
            np.quantile(np.linalg.norm(query_vectors - neighbour_vectors, axis=1), 0.9)
        ),
        1e-3,
    )
    for doublings in count():
        width = WIDTH_PER_DISTANCE * distance * 2**doublings
        for hashes in HASH_COUNTS:
            required_probes = _probes_needed(
                HashTables(dimensions, tables, hashes, width, seed),
                query_vectors,
                neighbour_vectors,
            )
            probes = max(tables, np.quantile(required_probes, target, method="higher"))
            if probes < np.inf:
                return IndexSettings(
                    tables,
                    hashes,
                    width,
                    int(probes),
                    seed,
                    float(np.mean(required_probes <= probes)),
                )


def _probes_needed(
    tables: HashTables, query_vectors: np.ndarray, neighbour_vectors: np.ndarray
) -> np.ndarray:
    """Return the number of probes needed for each (query, true neighbour) pair, or infinity if it is never found."""
    unique_queries, query_indices = np.unique(
        query_vectors, axis=0, return_inverse=True
    )
    probe_keys = [tables.probes(query) for query in unique_queries]
    hits = [
        (probe_keys[i] == keys[:, None]).any(axis=0)
        for i, keys in zip(query_indices, tables.keys(neighbour_vectors))
    ]
    return np.array([hit.argmax() + 1 if hit.any() else np.inf for hit in hits])


def _brute_force_search(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    def search(shard: Vectors, query_block: Vectors):
        reranker = _Reranker(shard, k)
        return (
            reranker.best(query_id, query, slice(None))
            for query_id, query in zip(*query_block)
        )

    return Tiling(rows, queries).best(search, k, "double")


def _directions(vectors: DataFrame) -> DataFrame:
    return filter_finite_vectors(vectors).filter(
        F.exists("embedding", lambda component: component != 0)
    )


def _rescale_vectors(matrix: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and avoids overflow or underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=-1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_vectors(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class _Reranker:
    def __init__(self, shard: Vectors, k: int):
        self._ids = shard.ids
        self._matrix = _rescale_vectors(shard.matrix)
        self._k = k
        self._norms = np.linalg.norm(self._matrix, axis=1)

    def best(
        self, query_id: int, query: np.ndarray, rows: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        query = _rescale_vectors(query)
        ids = self._ids[rows]
        # Unlike matmul, einsum rounds identical rows the same way regardless of position, so their scores tie.
        scores = np.einsum("ij,j->i", self._matrix[rows], query) / (
            self._norms[rows] * np.linalg.norm(query)
        )
        ids, scores = ids[ids != query_id], scores[ids != query_id]
        if len(ids) > self._k:
            top_k_mask = scores >= np.partition(scores, -self._k)[-self._k]
            ids, scores = ids[top_k_mask], scores[top_k_mask]
        top_k_indices = np.argsort(-scores, kind="stable")[: self._k]
        return ids[top_k_indices], scores[top_k_indices]
