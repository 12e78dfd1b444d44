"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from plantlog.llm import near_duplicates
from plantlog.llm.components import connected_components
from plantlog.llm.minhash import ShingleMatcher, min_required_matches
from plantlog.llm.near_duplicates import cluster_near_duplicates
from tests.llm.support import make_documents_df, edge_case_rows, prose, texts_by_id


def brute_force(texts: dict[int, str]) -> list[tuple[int, int, int]]:
    words = {doc_id: text.encode().lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}
        for doc_id, w in words.items()
        if w
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    while any(cluster_ids[a] != cluster_ids[b] for a, b in edges):
        for a, b in edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    return sorted(
        (doc_id, cluster_ids[doc_id], sum(doc_id in edge for edge in edges))
        for doc_id in texts
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def numbered_words(prefix: str, start: int, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


@pytest.mark.parametrize("block_size", [7, 1000])
def test_clusters_and_link_counts_match_brute_force(spark, block_size):
    base_text = prose(1, 200)
    long_text = prose(2, 30_000)
    texts = [
        *(apply_random_edits(base_text, seed % 7, seed) for seed in range(60)),
        base_text.replace(" ", "\n ").replace("k", "K"),
        *(prose(3, 120) + prose(seed, 60) for seed in range(100, 120)),
        *(
            numbered_words("chain", 8 * step, 104)
            for step in random.Random(1).sample(range(25), 25)
        ),
        # Sharing 80 of 100 shingles meets the similarity threshold exactly; 79 falls below it.
        *(
            numbered_words("on", 0, 104),
            numbered_words("on", 0, 84),
            numbered_words("under", 0, 104),
            numbered_words("under", 0, 83),
        ),
        *(
            "two words",
            "Two words",
            "two words more",
            long_text,
            apply_random_edits(long_text, 50, 0),
        ),
    ]
    rows = [*enumerate(texts), *edge_case_rows(1000)]
    actual = cluster_near_duplicates(
        make_documents_df(spark, rows), block_size=block_size
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force(texts_by_id(rows))


def test_large_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    prune_inputs = []
    original_prune = near_duplicates._prune
    monkeypatch.setattr(
        near_duplicates,
        "_prune",
        lambda df, matcher: prune_inputs.append(df) or original_prune(df, matcher),
    )
    base_text, cluster_size = prose(1, 300), 3000
    rows = [
        *(
            (doc_id, apply_random_edits(base_text, 1, doc_id))
            for doc_id in range(cluster_size)
        ),
        (cluster_size, apply_random_edits(base_text, 14, 0)),
    ]
    actual = cluster_near_duplicates(
        make_documents_df(spark, rows), block_size=50
    ).collect()
    assert sorted(actual) == [
        *((doc_id, 0, cluster_size - 1) for doc_id in range(cluster_size)),
        (cluster_size, cluster_size, 0),
    ]
    # Pairing all blocks would replicate each document to about 50 tiles per band.
    assert (
        prune_inputs[0].count() < ShingleMatcher(5, 0.8, 1e-6, 0).bands * cluster_size
    )


@pytest.mark.parametrize("seen", [32, 128])
def test_pruning_threshold_matches_posterior(seen):
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(matches: int) -> float:
        density = grid**matches * (1 - grid) ** (seen - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = min_required_matches(seen, 0.8, 1e-6)
    assert compute_posterior(min_matches - 1) < 1e-6 <= compute_posterior(min_matches)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    matcher = ShingleMatcher(5, 0.8, 1e-6, 0)

    def count_candidate_pairs(prefix: str, num_words: int) -> int:
        signatures = [
            matcher.signature(numbered_words(prefix, 0, count).encode().split())
            for count in (104, num_words)
        ]
        return sum(
            matcher.likely_pairs(signatures, (0, 1), None, band).shape[1]
            for band in range(matcher.bands)
        )

    assert [count_candidate_pairs(f"w{trial}-", 84) for trial in range(200)] == [
        1
    ] * 200
    assert not any(count_candidate_pairs(f"w{trial}-", 44) for trial in range(200))


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (500, leaf) for leaf in range(200, 260)
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, root long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 260), 500], 200
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
