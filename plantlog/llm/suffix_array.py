"""Sparse enhanced suffix array and LCP interval tree traversal (Abouelhoda, Kurtz and Ohlebusch, 2004).

Only suffixes that start at an anchor are sorted. A window's anchor is its minimizer, the n-gram with the smallest
hash (Roberts et al., 2004). Identical windows have the same anchor at the same offset, so every repeat at least
one window long is found. An anchor's context is the span covered by the windows that selected it.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
POSITION_BITS = 24


class Repeat(NamedTuple):
    """A substring shared by exactly `members`, from `back` bytes before the anchor to `reach` bytes after it."""

    back: int
    reach: int
    members: list[int]


class AnchorFinder:
    """Finds anchors in texts of `window_size` to `longest` bytes. Lengths must be below 2 ** POSITION_BITS."""

    def __init__(self, window_size: int, ngram_size: int, longest: int):
        self._window, self._gram = window_size, ngram_size
        self._powers = np.cumprod(np.full(longest, _HASH_BASE, np.uint64)) * np.uint64(
            _HASH_BASE
        )
        self._inverse_powers = np.cumprod(
            np.full(longest, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._places = np.arange(longest, dtype=np.uint64)

    def find(
        self, text: bytes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram hash, context start, position and context end of each anchor."""
        prefix_sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(text, np.uint8) * self._powers[: len(text)],
            out=prefix_sums[1:],
        )
        ngram_count = len(text) - self._gram + 1
        hashes = (
            prefix_sums[self._gram :] - prefix_sums[:ngram_count]
        ) * self._inverse_powers[:ngram_count]
        position_mask = np.uint64((1 << POSITION_BITS) - 1)
        minimizers = (hashes & ~position_mask) | self._places[:ngram_count]
        n_covered = 1
        ngrams_per_window = self._window - self._gram + 1
        while n_covered < ngrams_per_window:
            step = min(n_covered, ngrams_per_window - n_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered += step
        bounds = np.concatenate(
            [
                [0],
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                [len(minimizers)],
            ]
        )
        positions = (minimizers[bounds[:-1]] & position_mask).astype(np.int64)
        return (
            hashes[positions].view(np.int64),
            bounds[:-1],
            positions,
            bounds[1:] + (self._window - 1),
        )


def common_prefix(one: bytes, other: bytes) -> int:
    """Return the length of the longest common prefix (LCP) of two byte strings."""
    length = min(len(one), len(other))
    difference = int.from_bytes(one[:length]) ^ int.from_bytes(other[:length])
    return length - (difference.bit_length() + 7) // 8


def lcp_intervals(lcp: list[int], min_depth: int) -> Iterator[tuple[int, int, int]]:
    """Yield each node (depth, start, end) of the LCP interval tree in post-order.

    `lcp[i]` is the LCP length of sorted strings i and i + 1. Nodes shallower than `min_depth` are skipped.
    """
    stack = []
    for index, depth in enumerate([*lcp, -1]):
        start = index
        while stack and stack[-1][0] > depth:
            node_depth, start = stack.pop()
            yield node_depth, start, index + 1
        if depth >= min_depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, start))


def maximal_repeats(
    contexts: Sequence[tuple[bytes, int]], min_length: int
) -> Iterator[Repeat]:
    """Yield every maximal repeat of at least `min_length` bytes around the anchors of (text, anchor) pairs.

    Each LCP interval is a right-maximal repeat. If its members differ in the preceding byte, it is also
    left-diverse and therefore maximal. The array omits suffixes between anchors, so members that share
    the preceding byte are extended to the left here, up to each position where they diverge.
    """
    suffixes = [text[anchor:] for text, anchor in contexts]
    order = sorted(range(len(contexts)), key=suffixes.__getitem__)
    suffixes = [suffixes[member] for member in order]
    reversed_prefixes = [
        contexts[member][0][: contexts[member][1]][::-1] for member in order
    ]
    lcp = [common_prefix(*pair) for pair in pairwise(suffixes)]
    for right_length, start, end in lcp_intervals(
        lcp, max(0, min_length - max(map(len, reversed_prefixes)))
    ):
        for left_length, ranks in _left_diverse_sets(
            reversed_prefixes, range(start, end), max(0, min_length - right_length)
        ):
            # A set contained in one child interval extends further right and was already reported for that child.
            if (
                common_prefix(suffixes[min(ranks)], suffixes[max(ranks)])
                == right_length
            ):
                yield Repeat(left_length, right_length, [order[rank] for rank in ranks])


def _left_diverse_sets(
    reversed_prefixes: list[bytes], ranks: range, min_length: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield (length, subset) for `ranks` whose left extensions match for at least `min_length` bytes, then differ or end."""
    ranks = sorted(
        (rank for rank in ranks if len(reversed_prefixes[rank]) >= min_length),
        key=reversed_prefixes.__getitem__,
    )
    lcp = [
        common_prefix(reversed_prefixes[rank], reversed_prefixes[next_rank])
        for rank, next_rank in pairwise(ranks)
    ]
    for left_length, start, end in lcp_intervals(lcp, min_length):
        yield left_length, ranks[start:end]
