"""Test inner-product and cosine vector search against brute-force pairwise scoring."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantlog.llm import neighbours, vectors
from plantlog.llm.bit_slices import BitSlicedIndex
from plantlog.llm.multiprobe import BucketIndex, HashTables, perturbation_sets
from plantlog.llm.top_scores import top_inner_products
from tests.llm.support import make_embeddings_df, vector_rows

IS_QUERY = "vec_id % 10 = 0"


def brute_force(
    valid_vectors: dict[int, np.ndarray], score_fn, query_stride: int = 10
) -> list[tuple]:
    expected = []
    for query_id in sorted(
        vec_id for vec_id in valid_vectors if vec_id % query_stride == 0
    ):
        scores = sorted(
            (-score_fn(valid_vectors[query_id], vector), vec_id)
            for vec_id, vector in valid_vectors.items()
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:5], 1)
        ]
    return expected


def cosine(one: np.ndarray, other: np.ndarray) -> float:
    return one @ other / np.linalg.norm(one) / np.linalg.norm(other)


@given(
    st.integers(0, 10**6),
    st.integers(1, 150),
    st.integers(1, 7),
    st.sampled_from([1, 3, 300, 10**9]),
)
@settings(deadline=None)
def test_bit_sliced_top_k_matches_full_sort(seed, num_rows, num_columns, bound):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(-bound, bound, (num_rows, num_columns))
    weights = rng.integers(-bound, bound + 1, num_columns)
    top_rows, scores = BitSlicedIndex(matrix).top(
        weights, 5, skipped=np.array([seed % num_rows])
    )
    ranked = sorted(
        (-score, row)
        for row, score in enumerate((matrix @ weights).tolist())
        if row != seed % num_rows
    )
    assert (
        sorted((-score, row) for row, score in zip(top_rows.tolist(), scores))
        == ranked[:5]
    )


@pytest.mark.parametrize("components_per_shard", [200, vectors.COMPONENTS_PER_SHARD])
def test_inner_products_are_exact_regardless_of_shard_size(
    spark, monkeypatch, components_per_shard
):
    monkeypatch.setattr(vectors, "COMPONENTS_PER_SHARD", components_per_shard)
    rows, valid_vectors = vector_rows(300, 12)
    embeddings_df = make_embeddings_df(spark, [*rows, (1000, [1e30] * 12)])
    expected = brute_force(
        valid_vectors,
        lambda one, other: int(np.floor(256 * one) @ np.floor(256 * other)),
    )
    assert (
        sorted(
            map(
                tuple,
                top_inner_products(
                    embeddings_df, embeddings_df.filter(IS_QUERY)
                ).collect(),
            )
        )
        == expected
    )


def test_perturbations_start_at_query_bucket_and_never_cross_both_slot_boundaries():
    perturbations = perturbation_sets(3, 100)
    assert perturbations[:3].tolist() == [
        [0, 0, 0, 0, 0, 0],
        [1, 0, 0, 0, 0, 0],
        [0, 1, 0, 0, 0, 0],
    ]
    assert sorted(map(tuple, perturbations[:, :3] - perturbations[:, :2:-1])) == list(
        product((-1, 0, 1), repeat=3)
    )


def test_more_probes_improve_recall_with_small_candidate_sets():
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 1, (4000, 32))
    queries = embeddings[:200] + rng.normal(0, 0.35, (200, 32))
    tables = HashTables(32, tables=4, hashes=12, width=7.0, seed=0)
    index = BucketIndex(tables.keys(embeddings))
    candidates_by_probes = {
        num_probes: [
            index.candidates(tables.probes(query)[:num_probes]) for query in queries
        ]
        for num_probes in (4, 40, 400)
    }
    recalls = [
        np.mean([row in candidates for row, candidates in enumerate(candidate_lists)])
        for candidate_lists in candidates_by_probes.values()
    ]
    assert recalls[0] < 0.5 < recalls[1] < 0.9 < recalls[2]
    assert np.mean(list(map(len, candidates_by_probes[400]))) < 0.05 * len(embeddings)


def test_nearest_neighbours_meets_target_recall_with_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(vectors, "COMPONENTS_PER_SHARD", 20_000)
    rows, valid_vectors = vector_rows(1500, 32)
    expected = brute_force(
        {vec_id: vector for vec_id, vector in valid_vectors.items() if vector.any()},
        cosine,
    )
    embeddings_df = make_embeddings_df(spark, rows)
    exact_df = neighbours.exact_neighbours(
        embeddings_df, embeddings_df.filter(IS_QUERY)
    )
    assert sorted(row[:3] for row in exact_df.collect()) == [
        row[:3] for row in expected
    ]

    tuned_settings = neighbours.tune_index(
        embeddings_df, embeddings_df.filter("vec_id % 10 = 1")
    )
    approx_df = neighbours.nearest_neighbours(
        embeddings_df, embeddings_df.filter(IS_QUERY), settings=tuned_settings
    )
    results = sorted(approx_df.collect())
    assert [row[:2] for row in results] == [row[:2] for row in expected]
    assert [row.vec_id for row in results[:5]] == [7, 14, 21, 28, 35]
    assert [row.score for row in results] == pytest.approx(
        [
            cosine(valid_vectors[row.query_id], valid_vectors[row.vec_id])
            for row in results
        ],
        abs=1e-14,
    )
    hits = len({row[:3:2] for row in results} & {row[:3:2] for row in expected})
    assert neighbours.compute_recall(approx_df, exact_df) == pytest.approx(
        hits / len(expected)
    )
    assert hits >= 0.9 * len(expected)


@pytest.mark.parametrize("search", [neighbours.nearest_neighbours, top_inner_products])
@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_handles_fewer_than_k_rows(spark, search, count):
    embeddings_df = make_embeddings_df(
        spark, [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])][:count]
    )
    actual = search(embeddings_df, embeddings_df.filter(IS_QUERY)).collect()
    assert sorted(row[:3] for row in actual) == [(0, i, i) for i in range(1, count)]
