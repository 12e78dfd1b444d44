"""Simple-8b encoding of token ids (Anh and Moffat, 2010), vectorised over blocks.

The top 4 bits of each 64-bit word hold a selector, which specifies how many equal-width ids are packed into
the other 60. An id too large for the chosen escape width is replaced by that width's maximum value and stored
in a separate array, so that rare large ids do not reduce packing density. Each block of `BLOCK_IDS` ids starts
a new word, and per-block offsets allow any range of blocks to be decoded independently.
"""

from typing import NamedTuple

import numpy as np

BLOCK_IDS = 1024
PAYLOAD_BITS = 60
# Ids per word and bits per id, indexed by selector. The first two selectors encode runs of zeros.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)


class EncodedIds(NamedTuple):
    """Encoded token ids. Block b is `words[word_offsets[b]:word_offsets[b + 1]]`; escapes are indexed likewise."""

    escape_width: int
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned 32-bit ids, packing as many as possible into each word."""
    escape_width = _best_escape_width(ids)
    escape_marker = np.uint32((1 << escape_width) - 1)
    escape_positions = np.flatnonzero(ids >= escape_marker)
    values = np.minimum(ids, escape_marker)
    block_bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))

    selectors = _densest_selectors(values)
    starts = _word_starts(selectors, block_bounds)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector, word_indices in _group_payload_words(selectors):
        positions = starts[word_indices]
        payload = words[word_indices]
        for slot in range(COUNTS[selector]):
            payload |= values[positions + slot].astype(np.uint64) << (
                slot * WIDTHS[selector]
            )
        words[word_indices] = payload
    offsets = np.searchsorted(starts, block_bounds), np.searchsorted(
        escape_positions, block_bounds
    )
    return EncodedIds(escape_width, *offsets, words, ids[escape_positions])


def decode(
    encoded: EncodedIds, first_block: int = 0, end_block: int = -1
) -> np.ndarray:
    """Decode the ids from `first_block` (inclusive) to `end_block` (exclusive). Defaults to all blocks."""
    words = encoded.words[
        encoded.word_offsets[first_block] : encoded.word_offsets[end_block]
    ]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    counts = np.array(COUNTS)[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(counts.sum(), "<u4")
    for selector, word_indices in _group_payload_words(selectors):
        positions = starts[word_indices]
        payload = words[word_indices]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector]):
            ids[positions + slot] = (payload >> (slot * width)) & ((1 << width) - 1)
    escapes = encoded.escapes[
        encoded.escape_offsets[first_block] : encoded.escape_offsets[end_block]
    ]
    ids[ids == (1 << encoded.escape_width) - 1] = escapes
    return ids


def _best_escape_width(ids: np.ndarray) -> int:
    def estimate_max_bits(width: int) -> float:
        return len(ids) * 64 / (PAYLOAD_BITS // width) + 32 * np.count_nonzero(
            ids >= (1 << width) - 1
        )

    return min(WIDTHS[2:-1], key=estimate_max_bits)


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector of the densest word that can start at each position without crossing a block boundary."""
    n_blocks = -(-len(values) // BLOCK_IDS)
    sentinel_width = PAYLOAD_BITS + 1
    max_widths = np.full(n_blocks * BLOCK_IDS, sentinel_width, np.uint8)
    max_widths[: len(values)] = np.frexp(values)[1]
    max_widths = max_widths.reshape(n_blocks, BLOCK_IDS)
    selectors = np.full(max_widths.shape, len(COUNTS) - 1, np.uint8)
    # `max_widths` is a sliding maximum whose window grows with the count. If a selector fits, all sparser ones do too.
    for selector in reversed(range(len(COUNTS) - 1)):
        growth = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:, :-growth], max_widths[:, growth:])
        selectors[:, : max_widths.shape[1]] -= max_widths <= WIDTHS[selector]
    return selectors.ravel()


def _word_starts(selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Find the start position of each word by stepping through all blocks at once."""
    counts = np.array(COUNTS)
    is_start = np.zeros(len(selectors), bool)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + counts[selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_start)


def _group_payload_words(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Group word indices by selector, skipping selectors that have no payload."""
    used_selectors = np.flatnonzero(np.bincount(selectors)).tolist()
    return [
        (selector, np.flatnonzero(selectors == selector))
        for selector in used_selectors
        if WIDTHS[selector]
    ]
