"""Test the positive-unlabelled quality model's risk gradient, class prior and held-out accuracy."""

import random

import numpy as np
import pytest

from plantlog.llm.quality import fit_quality_model, quality_score
from plantlog.llm.quality_model import fit_model, risk_gradient, extract_text_features
from tests.llm.support import make_documents_df, junk, edge_case_rows, prose


@pytest.mark.parametrize("prior, clipped", [(0.2, False), (0.95, True)])
def test_non_negative_risk_gradient_matches_finite_differences(prior, clipped):
    rng = np.random.default_rng(0)
    positives = rng.normal(1, 1, (50, 3))
    unlabelled = rng.normal(0, 1, (80, 3))
    weights = np.full(3, 0.5)

    def compute_risk(w: np.ndarray) -> float:
        positive_mean, unlabelled_mean = (
            np.mean(1 / (1 + np.exp(-sample @ w))) for sample in (positives, unlabelled)
        )
        assert (unlabelled_mean < prior * positive_mean) == clipped
        return prior * (1 - positive_mean) + max(
            0, unlabelled_mean - prior * positive_mean
        )

    numerical_gradient = [
        (compute_risk(weights + delta) - compute_risk(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(3)
    ]
    assert risk_gradient(weights, positives, unlabelled, prior) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


@pytest.mark.parametrize("good_in_ten", [4, 8])
def test_rejects_low_quality_documents_without_negative_labels(spark, good_in_ten):
    positive_ids = {doc_id for doc_id in range(1500) if doc_id % 10 < good_in_ten}
    rows = [
        (n, (prose if n in positive_ids else junk)(n, 40 + n % 300))
        for n in range(1500)
    ]
    docs_df = make_documents_df(
        spark, [*rows, (1999, prose(1, 100_000)), *edge_case_rows(2000)]
    )
    trusted_ids = random.Random(0).sample(
        sorted(doc_id for doc_id in positive_ids if doc_id < 1000), 30 * good_in_ten
    )
    trusted_df = make_documents_df(
        spark, [(doc_id,) for doc_id in (None, *trusted_ids, trusted_ids[0])]
    )
    model = fit_quality_model(
        docs_df.filter("doc_id IS NULL OR doc_id NOT BETWEEN 1000 AND 1999"),
        trusted_df,
        800,
    )
    assert model.prior == pytest.approx(good_in_ten / 10, abs=0.06)

    scored_rows = docs_df.select("doc_id", quality_score(model)).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) + 7 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[2000] == scores[2001]
    assert (
        np.mean(
            [
                (scores[doc_id] >= 0.7) == (doc_id in positive_ids)
                for doc_id in range(1000, 1500)
            ]
        )
        >= 0.98
    )


def test_classifies_texts_by_vocabulary_alone():
    substitutions = str.maketrans("kritoKRITO", "bxyzqBXYZQ")
    texts = [
        prose(n, 200).translate(substitutions) if n % 4 == 0 else prose(n, 200)
        for n in range(1200)
    ]
    features = np.array([extract_text_features(text.encode()) for text in texts])
    is_positive = np.arange(1200) % 4 > 0
    model = fit_model(features[:500][is_positive[:500]], features[:1000])
    assert np.mean((model.score(features[1000:]) >= 0.7) == is_positive[1000:]) >= 0.98


@pytest.mark.parametrize("rows", [[], [(1, "a text")]])
def test_scores_are_neutral_without_trusted_documents(spark, rows):
    docs_df = make_documents_df(spark, rows)
    model = fit_quality_model(docs_df, make_documents_df(spark, []))
    assert docs_df.select(quality_score(model)).collect() == [(0.5,)] * len(rows)
