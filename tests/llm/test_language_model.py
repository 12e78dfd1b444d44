"""Test the GRU language model's gradients, probabilities and token counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantlog.llm import gru
from plantlog.llm.language_model import (
    SUFFIX_BUCKETS,
    score_documents,
    build_token_blocks,
    train_language_model,
)
from tests.llm.support import make_documents_df, edge_case_rows, prose, texts_by_id


@pytest.fixture(scope="module")
def weights():
    initial = gru.initial_weights(np.ones(gru.NUM_SYMBOLS), 0)
    return initial + np.random.default_rng(1).normal(0, 0.3, len(initial))


def stepwise_log_likelihood(flat_weights: np.ndarray, symbols: list[int]) -> float:
    layers = gru.unpack(flat_weights)
    state = np.zeros(gru.HIDDEN)
    total = 0.0
    for previous, symbol in zip([gru.END_SYMBOL, *symbols], symbols):
        input_proj = (
            layers.inputs @ layers.embedding[:, previous] + layers.bias[:, 0]
        ).reshape(3, -1)
        hidden_proj = (layers.recurrent @ state).reshape(3, -1)
        reset_gate, update_gate = 1 / (
            1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2]))
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_scores = np.exp(layers.classes @ [*state, 1])
        member_scores = np.exp(layers.members @ [*state, 1])
        probabilities = (class_scores / class_scores.sum() / member_scores.sum(axis=1))[
            :, None
        ] * member_scores
        total += math.log(probabilities.ravel()[symbol])
    return total


def test_backpropagation_matches_finite_differences(weights):
    rng = np.random.default_rng(2)
    inputs, targets = rng.integers(1, gru.NUM_SYMBOLS, (2, 6, 4))
    inputs[3, 1] = gru.END_SYMBOL
    window = (
        rng.normal(0, 0.5, (gru.HIDDEN, 4)),
        inputs,
        targets,
        rng.random((6, 4)) < 0.9,
    )
    gradient = gru.window_gradient(weights, *window)[1]
    for layer in range(len(gru.Weights._fields)):
        perturbation = np.zeros_like(weights)
        gru.unpack(perturbation)[layer][:] = rng.normal(
            0, 1e-6, gru.unpack(perturbation)[layer].shape
        )
        f_plus, f_minus = (
            gru.window_gradient(weights + sign * perturbation, *window)[0]
            for sign in (1, -1)
        )
        assert gradient @ perturbation == pytest.approx(
            (f_plus - f_minus) / 2, rel=1e-5
        )


def test_hidden_state_persists_across_whole_document(weights, monkeypatch):
    monkeypatch.setattr(gru, "TOKENS_PER_OUTPUT", 16)
    rng = np.random.default_rng(3)
    sequences = [
        [*rng.integers(1, gru.NUM_SYMBOLS, length).tolist(), gru.END_SYMBOL]
        for length in (5, 0, 300, 40, 40)
    ]
    actual = gru.log_likelihoods(
        weights, np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    assert actual == pytest.approx(
        [stepwise_log_likelihood(weights, sequence) for sequence in sequences]
    )


def test_counts_are_exact_and_model_learns_word_order(spark):
    def make_cyclic_text(start: int, step: int) -> str:
        return " ".join(f"W{(start + step * position) % 23}" for position in range(69))

    rows = [(doc_id, make_cyclic_text(doc_id, 1)) for doc_id in range(300)]
    rows += [
        (300, make_cyclic_text(0, -1)),
        (310, "Unseen\x0bwords\x1cÉ x "),
        (311, prose(1, 20_000)),
        *edge_case_rows(400),
    ]
    blocks = build_token_blocks(
        make_documents_df(spark, rows), training=F.col("doc_id") % 10 != 0
    )
    model = train_language_model(blocks)
    actual = score_documents(blocks, model).collect()

    tokens_by_id = {
        doc_id: [*text.encode().lower().split(), None]
        for doc_id, text in texts_by_id(rows).items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_id.items()
        if doc_id % 10
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert (model.n_tokens, model.n_words) == (counts.total(), len(counts))
    assert sorted(row.doc_id for row in actual) == sorted(tokens_by_id)
    for row in actual:
        tokens = tokens_by_id[row.doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
        )
        assert -math.inf < row.score < 0

    rows_by_id = {row.doc_id: row for row in actual}
    assert all(
        rows_by_id[doc_id].score > rows_by_id[doc_id].base_score / 2
        for doc_id in range(0, 300, 10)
    )
    assert rows_by_id[300].score < 2 * rows_by_id[0].score

    # Word probabilities sum to one within each symbol, counting one unseen word per suffix bucket.
    word_counts = {bytes(word): count for word, count in model.vocabulary.collect()}
    symbols = model.alphabet.symbols(pa.array(list(word_counts)))
    masses = np.bincount(
        symbols, np.array(list(word_counts.values())) + 0.1, gru.NUM_SYMBOLS
    )
    masses[model.alphabet.numbers[-SUFFIX_BUCKETS:]] += 0.1
    assert model.alphabet.masses == pytest.approx(masses)


@pytest.mark.parametrize("rows", [[], [(1, "never learnt")]])
def test_handles_empty_training_set(spark, rows):
    blocks = build_token_blocks(make_documents_df(spark, rows), training=F.lit(False))
    actual = score_documents(blocks, train_language_model(blocks)).collect()
    assert [(row.n_tokens, row.n_known, row.score < 0) for row in actual] == [
        (3, 0, True)
    ] * len(rows)
