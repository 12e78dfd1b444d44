"""Surface and vocabulary text features, and a quality model trained with positive-unlabelled (PU) learning.

The model minimises the non-negative risk of Kiryo et al. (2017). The class prior, the fraction of good
documents among the unlabelled ones, comes from the best-bin estimate of Garg et al. (2021).
"""

import string
import zlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Byte classes whose relative frequencies in a text are used as features.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*@^~",
    b"|\t",
    b"<>[]{}=+/\\_`",
    bytes([*range(9), *range(14, 32), 127]),
)
SURFACE_FEATURE_COUNT = len(BYTE_CLASSES) + 7
WORD_BUCKETS = 256
FEATURE_COUNT = SURFACE_FEATURE_COUNT + WORD_BUCKETS
# Added to denominators so that a few bytes, words or lines cannot produce an extreme ratio.
BYTE_SMOOTHING = 60
WORD_SMOOTHING = 10
LINE_SMOOTHING = 600
MIN_FEATURE_SCALE = 0.01
STEPS, LEARNING_RATE, PENALTY = 400, 0.05, 2e-4
# Extra L2 penalty on the word weights, which are numerous and overfit easily. Divided by the number of examples.
WORD_PENALTY = 0.5

_DEVIATION_SLICE = slice(1, 1 + 4 * SURFACE_FEATURE_COUNT)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in BYTE_CLASSES] for byte in range(256)], float
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_text_features(text: bytes) -> np.ndarray:
    """Return the full text's ratios of byte classes and repeated or unusual words and lines, then hashed word counts."""
    byte_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_MATRIX
    )
    byte_counts[0] = len(text) - byte_counts[0]
    words = text.lower().split()
    lines = text.splitlines()
    word_hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    bigram_hashes = word_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[1:]
    sorted_hashes = np.sort(word_hashes)
    word_stats = [
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        _count_adjacent_duplicates(
            bigram_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[2:]
        ),
        np.diff(
            np.flatnonzero(sorted_hashes[1:] != sorted_hashes[:-1]),
            prepend=-1,
            append=len(words) - 1,
        ).max(),
        np.count_nonzero(word_lengths == 1),
        np.count_nonzero(word_lengths > 24),
    ]
    line_stats = [
        sum(map(len, lines)) - sum(map(len, set(lines))),
        sum(
            len(line)
            for line in lines
            if not line.rstrip().endswith((b".", b"!", b"?", b'"'))
        ),
    ]
    totals = (
        len(text) + BYTE_SMOOTHING,
        len(words) + WORD_SMOOTHING,
        len(text) + LINE_SMOOTHING,
    )
    ratios = [
        np.divide(counts, total)
        for counts, total in zip((byte_counts, word_stats, line_stats), totals)
    ]
    term_frequencies = (
        np.bincount(
            (word_hashes % WORD_BUCKETS).astype(np.intp), minlength=WORD_BUCKETS
        )
        / totals[1]
    )
    return np.concatenate([*ratios, np.sqrt(term_frequencies)], dtype=np.float32)


def _count_adjacent_duplicates(values: np.ndarray) -> int:
    values = np.sort(values)
    return np.count_nonzero(values[1:] == values[:-1])


class QualityModel(NamedTuple):
    """A logistic model over a text's word features and the deviation of its surface features from trusted texts."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def features(self, raw_features: np.ndarray) -> np.ndarray:
        centred = raw_features - self.centre
        deviation = (
            centred[:, :SURFACE_FEATURE_COUNT] / self.spread[:SURFACE_FEATURE_COUNT]
        )
        hinge_features = [
            np.log1p(np.maximum(sign * deviation - margin, 0))
            for sign in (1, -1)
            for margin in (1, 4)
        ]
        return np.hstack(
            [
                np.ones((len(raw_features), 1)),
                *hinge_features,
                centred[:, SURFACE_FEATURE_COUNT:],
            ],
            dtype=np.float32,
        )

    def score(self, raw_features: np.ndarray) -> np.ndarray:
        return _sigmoid((self.features(raw_features) * self.weights).sum(axis=1))


def fit_model(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
) -> QualityModel:
    """Fit a model on the features of trusted and unlabelled texts. If either set is empty, every score is 0.5."""
    model = QualityModel(
        np.zeros(FEATURE_COUNT),
        np.ones(FEATURE_COUNT),
        np.zeros(_DEVIATION_SLICE.stop + WORD_BUCKETS),
        0.5,
    )
    if not len(positives) or not len(unlabelled):
        return model
    low, centre, high = np.quantile(positives, [0.16, 0.5, 0.84], axis=0).astype(
        np.float32
    )
    model = model._replace(
        centre=centre, spread=np.maximum((high - low) / 2, MIN_FEATURE_SCALE)
    )
    positives, unlabelled = model.features(positives), model.features(unlabelled)
    prior = estimate_prior(positives, unlabelled) if prior is None else prior
    weights = _minimize_with_adam(
        lambda weights: risk_gradient(weights, positives, unlabelled, prior),
        PENALTY,
        len(positives),
    )
    return model._replace(weights=weights, prior=prior)


def risk_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of prior * R(positives as good) + max(0, R(unlabelled as bad) - prior * R(positives as bad)).

    R is the mean sigmoid loss. The second term estimates the loss on the negative class, which has no
    labels. It can fall below zero only through overfitting, so it is clamped at zero.
    """
    positive_scores = _sigmoid(positives @ weights)
    unlabelled_scores = _sigmoid(unlabelled @ weights)
    positive_grad = (
        prior * (positive_scores * (1 - positive_scores)) @ positives / len(positives)
    )
    if unlabelled_scores.mean() < prior * positive_scores.mean():
        return -positive_grad
    return (unlabelled_scores * (1 - unlabelled_scores)) @ unlabelled / len(
        unlabelled
    ) - 2 * positive_grad


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior, the fraction of good texts in the unlabelled sample.

    A classifier is trained to separate the two samples. Above a high enough score nearly all texts are
    good, so the prior is the ratio of the unlabelled and positive fractions above it. The threshold with
    the lowest upper confidence bound on that ratio is used. All texts are scored out of fold.
    """
    samples = list(map(np.random.default_rng(0).permutation, (positives, unlabelled)))
    fold_scores = []
    if min(map(len, samples)) < 2:
        return 0.5
    for fold in (0, 1):
        weights = _fit_pu_classifier(*(sample[1 - fold :: 2] for sample in samples))
        fold_scores.append([sample[fold::2, 1:] @ weights[1:] for sample in samples])
    thresholds, unlabelled_scores = (
        np.sort(np.concatenate(folds)) for folds in zip(*fold_scores)
    )
    positives_above = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unlabelled_above = 1 - np.searchsorted(unlabelled_scores, thresholds) / len(
        unlabelled_scores
    )
    confidence_margin = sum(
        np.sqrt(np.log(40) / (2 * len(sample)))
        for sample in (thresholds, unlabelled_scores)
    )
    best_index = np.argmin((unlabelled_above + confidence_margin) / positives_above)
    return float(
        np.clip(unlabelled_above[best_index] / positives_above[best_index], 0.01, 1.0)
    )


def _fit_pu_classifier(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    def compute_gradient(weights):
        positive_errors = _sigmoid(-(positives @ weights))
        unlabelled_errors = _sigmoid(unlabelled @ weights)
        return unlabelled_errors @ unlabelled / len(
            unlabelled
        ) - positive_errors @ positives / len(positives)

    return _minimize_with_adam(compute_gradient, len(positives) ** -0.5, len(positives))


def _minimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], penalty: float, num_examples: int
) -> np.ndarray:
    """Run Adam with an L2 penalty on all weights except the bias.

    Surface deviation weights are constrained to be non-positive, so an anomaly can never raise the score.
    """
    weights, first_moment, second_moment, penalties = np.zeros(
        (4, _DEVIATION_SLICE.stop + WORD_BUCKETS), np.float32
    )
    penalties[_DEVIATION_SLICE], penalties[_DEVIATION_SLICE.stop :] = (
        penalty,
        penalty + WORD_PENALTY / num_examples,
    )
    for step in range(1, STEPS + 1):
        grad = gradient_fn(weights) + penalties * weights
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        weights -= (
            LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        np.minimum(weights[_DEVIATION_SLICE], 0, out=weights[_DEVIATION_SLICE])
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
