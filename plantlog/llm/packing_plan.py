"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best-fit decreasing.

Pieces of equal length are interchangeable, so both steps operate on counts and fill identical
sequences in bulk. Time and memory depend only on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout of (piece length, piece count) `runs`, shared by `sequences` identical sequences."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def fix_dominant_sets(histogram: np.ndarray) -> tuple[list[PackingPattern], np.ndarray]:
    """Return patterns guaranteed to be part of an optimal packing, and the histogram of the remaining pieces.

    `histogram[n]` is the number of pieces of length n, for n up to the capacity. Removing pieces only
    eliminates alternatives, so a dominant set stays dominant and is repeated until its pieces run out.
    """
    histogram, fixed_patterns, previous_count = histogram.copy(), [], -1
    while previous_count < len(fixed_patterns):
        previous_count = len(fixed_patterns)
        for length in np.flatnonzero(histogram)[::-1].tolist():
            while (
                histogram[length]
                and (partners := _find_dominant_partners(histogram, length)) is not None
            ):
                runs = tuple(sorted(Counter([length, *partners]).items(), reverse=True))
                num_sequences = min(
                    int(histogram[piece_length]) // num_pieces
                    for piece_length, num_pieces in runs
                )
                for piece_length, num_pieces in runs:
                    histogram[piece_length] -= num_pieces * num_sequences
                fixed_patterns.append(PackingPattern(runs, num_sequences))
    return fixed_patterns, histogram


def _find_dominant_partners(histogram: np.ndarray, length: int) -> list[int] | None:
    """Return up to two piece lengths that form a dominant set with `length`, or None if dominance cannot be proven.

    A set dominates another if the other can be partitioned into subsets that each fit in place of one of its pieces.
    """
    free_space = len(histogram) - 1 - length
    available_counts = histogram[: free_space + 1].copy()
    if length <= free_space:
        available_counts[length] -= 1
    # The dominance checks need at most three pieces of each length.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available_counts, 3))
    if not len(candidates):
        return []
    longest = int(candidates[-1])
    rest = candidates[:-1]
    if longest == free_space or not _fit_together(candidates, 2, free_space):
        return [longest]
    if _fit_together(candidates, 3, free_space):
        return None
    second_candidates = rest[rest <= free_space - longest]
    if len(second_candidates):
        second = int(second_candidates[-1])
        return (
            None
            if _fit_together(candidates[candidates > second], 2, free_space)
            else [longest, second]
        )
    partner_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, side="right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    max_pair_length = (candidates + candidates[partner_indices])[
        partner_indices >= 0
    ].max()
    return [longest] if max_pair_length <= longest else None


def _fit_together(sorted_lengths: np.ndarray, num_pieces: int, free_space: int) -> bool:
    return (
        len(sorted_lengths) >= num_pieces
        and sorted_lengths[:num_pieces].sum() <= free_space
    )


def best_fit(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack pieces from longest to shortest, each into the fullest sequence with enough free space."""
    capacity = len(histogram) - 1
    patterns_by_space = [(capacity, PackingPattern((), int(histogram.sum())))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, (runs, num_sequences) = patterns_by_space.pop(
                bisect_left(patterns_by_space, (length,))
            )
            # The selected sequence remains the best fit for this length until it runs out of space.
            pieces_per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // pieces_per_sequence)
            insort(
                patterns_by_space,
                (
                    free_space - pieces_per_sequence * length,
                    PackingPattern((*runs, (length, pieces_per_sequence)), num_filled),
                ),
            )
            if num_filled < num_sequences:
                insort(
                    patterns_by_space,
                    (free_space, PackingPattern(runs, num_sequences - num_filled)),
                )
            remaining -= num_filled * pieces_per_sequence
    return [pattern for _, pattern in patterns_by_space if pattern.runs]
