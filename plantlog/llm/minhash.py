"""MinHash signatures, Bayesian pruning of candidate pairs (Satuluri and Parthasarathy, 2012) and exact Jaccard."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

NUM_HASHES = 128
HASHES_PER_STEP = 32
SHINGLES_PER_PASS = 2048
PAIRS_PER_PASS = 1 << 14
MATRIX_CELLS = 1 << 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleMatcher:
    """Finds pairs of texts whose `width`-word shingles have a Jaccard similarity of at least `threshold`.

    `tolerance` bounds the probability that a pair at the threshold shares no LSH band. It is also the
    pruning cutoff for a pair's posterior probability of reaching the threshold.
    """

    def __init__(self, width: int, threshold: float, tolerance: float, seed: int):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )
        self.width = width
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        valid_band_sizes = [
            size
            for size in range(1, NUM_HASHES + 1)
            if (1 - threshold**size) ** (NUM_HASHES // size) <= tolerance
        ]
        if not valid_band_sizes:
            raise ValueError(
                f"{NUM_HASHES} hashes cannot find pairs of similarity {threshold} within the tolerance."
            )
        self.band_size = max(valid_band_sizes)
        self.bands = NUM_HASHES // self.band_size
        steps = range(HASHES_PER_STEP, NUM_HASHES + 1, HASHES_PER_STEP)
        self._fewest_matches = {
            n_compared: min_required_matches(n_compared, threshold, tolerance)
            for n_compared in steps
        }
        self._multipliers = (
            np.random.default_rng(seed).integers(
                1 << 32, size=(NUM_HASHES, 1), dtype=np.uint32
            )
            | 1
        )

    def words(self, text: bytes) -> list[bytes]:
        """Lowercase A-Z and split on ASCII whitespace. Non-empty results shorter than one shingle are padded."""
        words = text.lower().split()
        return (
            words + [b""] * (self.width - len(words))
            if 0 < len(words) < self.width
            else words
        )

    def signature(self, words: list[bytes]) -> bytes:
        """Return the MinHash signature: 16 low-order bits from each of the `NUM_HASHES` minimum shingle hashes."""
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingles = np.zeros(len(words) - self.width + 1, np.uint64)
        for offset in range(self.width):
            shingles = (
                shingles + hashes[offset : offset + len(shingles)]
            ) * _HASH_MULTIPLIER
        shingles = (shingles >> 32).astype(np.uint32) | 1
        chunk_starts = range(0, len(shingles), SHINGLES_PER_PASS)
        min_hashes = [
            (self._multipliers * shingles[start : start + SHINGLES_PER_PASS]).min(
                axis=1
            )
            for start in chunk_starts
        ]
        return (np.min(min_hashes, axis=0) >> 1).astype("<u2").tobytes()

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = self.words(text)
        return set(zip(*(words[offset:] for offset in range(self.width))))

    def is_close(self, shingles: set, pivot: set) -> bool:
        """Return whether a text is within half the maximum Jaccard distance of a pivot.

        Any two such texts match, because Jaccard distance satisfies the triangle inequality.
        """
        intersection_size = len(shingles & pivot)
        return 2 * intersection_size >= (1 + self.threshold) * (
            len(shingles) + len(pivot) - intersection_size
        )

    def likely_pairs(
        self,
        signatures: Sequence[bytes],
        cliques: Sequence[int],
        split: int | None,
        band: int,
    ) -> np.ndarray:
        """Return the candidate pairs that first collide in `band` and pass pruning, as two rows of indices.

        Signatures before `split` are paired with the rest; if `split` is None, all pairs are considered.
        Pairs within the same clique are excluded.
        """
        signature_matrix = np.frombuffer(b"".join(signatures), "<u2").reshape(
            -1, NUM_HASHES
        )
        band_keys = _hash_bands(
            signature_matrix[:, : (band + 1) * self.band_size], self.band_size
        )
        left = band_keys[:, :split, None]
        right = band_keys[:, None, split:]
        is_candidate = (left[band] == right[band]) & np.not_equal.outer(
            cliques[:split], cliques[split:]
        )
        bands_per_chunk = max(1, MATRIX_CELLS // max(1, is_candidate.size))
        for start in range(0, band, bands_per_chunk):
            earlier_bands = slice(start, min(start + bands_per_chunk, band))
            is_candidate &= (left[earlier_bands] != right[earlier_bands]).all(axis=0)
        pairs = np.array(is_candidate.nonzero())
        pairs[1] += split or 0
        pairs = pairs[:, pairs[0] < pairs[1]]
        chunk_starts = range(0, pairs.shape[1], PAIRS_PER_PASS)
        filtered_chunks = [
            self._prune(signature_matrix, pairs[:, start : start + PAIRS_PER_PASS])
            for start in chunk_starts
        ]
        return np.hstack(filtered_chunks) if filtered_chunks else pairs

    def _prune(self, signature_matrix: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        matches = np.zeros(pairs.shape[1], np.uint8)
        for n_compared, min_matches in self._fewest_matches.items():
            step_hashes = signature_matrix[:, n_compared - HASHES_PER_STEP : n_compared]
            matches += (step_hashes[pairs[0]] == step_hashes[pairs[1]]).sum(
                axis=1, dtype=np.uint8
            )
            is_candidate = matches >= min_matches
            pairs = pairs[:, is_candidate]
            matches = matches[is_candidate]
        return pairs

    def verified(
        self, texts: Sequence[bytes], split: int | None, pairs: np.ndarray
    ) -> np.ndarray:
        """Return the pairs from `likely_pairs` whose exact Jaccard similarity, on unhashed words, meets the threshold."""
        shingles, text_indices = self._shingle_sets(texts)
        sizes = np.bincount(text_indices, minlength=len(texts))
        is_shared = np.bincount(shingles) > 1
        text_indices = text_indices[is_shared[shingles]]
        columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
        intersection_matrix = np.zeros((len(texts[:split]), len(texts[split:])))
        width = max(1, min(int(is_shared.sum()), MATRIX_CELLS // len(texts)))
        for start in range(0, int(is_shared.sum()), width):
            entries = slice(*np.searchsorted(columns, [start, start + width]))
            incidence = np.zeros((len(texts), width), np.float32)
            incidence[text_indices[entries], columns[entries] - start] = 1
            intersection_matrix += incidence[:split] @ incidence[split:].T
        intersection_sizes = intersection_matrix[
            pairs[0], pairs[1] - (split or 0)
        ].astype(np.int64)
        union_sizes = sizes[pairs].sum(axis=0) - intersection_sizes
        return pairs[
            :,
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator,
        ]

    def _shingle_sets(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (shingle id, text index) entries. Ids are dictionary-encoded, so they cannot collide."""
        words = [self.words(text) for text in texts]
        text_indices = np.repeat(np.arange(len(texts)), list(map(len, words)))
        shingles = word_ids = _dictionary_encode(
            pa.array(chain.from_iterable(words), pa.large_binary())
        )
        for offset in range(1, self.width):
            shingles = _dictionary_encode(
                pa.array(shingles[:-1] * len(word_ids) + word_ids[offset:])
            )
        within_text = text_indices[: len(shingles)] == text_indices[self.width - 1 :]
        entries = np.sort(
            (shingles * len(texts) + text_indices[: len(shingles)])[within_text]
        )
        return np.divmod(entries[np.diff(entries, prepend=-1) > 0], len(texts))


def min_required_matches(n_compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum matches among `n_compared` hashes for which P(similarity >= threshold) is at least `tolerance`.

    With a uniform prior, m matches give the posterior Beta(m + 1, n_compared - m + 1). Its mass above the
    threshold equals the CDF of Binomial(n_compared + 1, threshold) at m.
    """
    trials = n_compared + 1
    probabilities = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return next(
        (
            m
            for m, posterior in enumerate(accumulate(probabilities))
            if posterior >= tolerance
        ),
        n_compared,
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _hash_bands(signature_matrix: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band to a single key. The result has one row per band and one column per signature."""
    coefficients = np.cumprod(np.full(band_size, _HASH_MULTIPLIER))
    return np.ascontiguousarray(
        (
            signature_matrix.reshape(len(signature_matrix), -1, band_size)
            @ coefficients
        ).T
    )
