"""Bit-sliced index arithmetic and top-k selection (Rinfret, O'Neil and O'Neil, 2001).

A slice is a bitmap with one bit per row, packed into 64-bit words. Slice b of an attribute holds bit b of
its value in every row, so one bitwise operation performs an addition step for 64 rows at once.
"""

import numpy as np


class BitSlicedIndex:
    """Bit-sliced index over the columns of an integer matrix, each stored as offsets from its minimum."""

    def __init__(self, matrix: np.ndarray):
        self._least = matrix.min(axis=0)
        columns = np.ascontiguousarray((matrix - self._least).T)
        self._depth = max(1, int(columns.max()).bit_length())
        self._everyone = _pack_bitmaps(np.ones(len(matrix), bool))
        slices = np.stack(
            [_pack_bitmaps(columns & (1 << bit) > 0) for bit in range(self._depth)]
        )
        # Store complements for negative weights: adding an attribute's complement subtracts it, up to a constant.
        self._slices = np.concatenate([slices, ~slices], axis=1)

    def top(
        self, weights: np.ndarray, k: int, skipped: np.ndarray
    ) -> tuple[np.ndarray, list[int]]:
        """Return the top `k` row indices by inner product and their scores, excluding `skipped`. Ties favour earlier rows."""
        sum_slices = self._weighted_sum(weights)
        eligible = self._everyone.copy()
        for row in skipped.tolist():
            eligible[row // 64] &= ~np.uint64(1 << row % 64)
        top_rows = _top_k_rows(sum_slices, eligible, k)

        offsets = self._least + (weights < 0) * ((1 << self._depth) - 1)
        score_offset = sum(
            weight * offset
            for weight, offset in zip(weights.tolist(), offsets.tolist())
        )
        bits = (
            sum_slices[:, top_rows // 64] >> (top_rows % 64).astype(np.uint64) & 1
        ).astype(bool)
        packed_sums = np.packbits(bits.T, axis=1, bitorder="little")
        return top_rows, [
            int.from_bytes(packed.tobytes(), "little") + score_offset
            for packed in packed_sums
        ]

    def _weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted sum of the attributes by shift-and-add. Return its slices, least significant first."""
        magnitudes = np.abs(weights)
        attributes = np.arange(len(weights)) + len(weights) * (weights < 0)
        attrs_by_shift = [
            attributes[magnitudes >> shift & 1 > 0]
            for shift in range(int(magnitudes.max()).bit_length())
        ]
        sum_slices, carries = [], []
        while carries or len(sum_slices) < self._depth + len(attrs_by_shift):
            bit = len(sum_slices)
            shifts = range(
                max(0, bit - self._depth + 1), min(bit + 1, len(attrs_by_shift))
            )
            addends = [
                self._slices[bit - shift].take(attrs_by_shift[shift], axis=0)
                for shift in shifts
            ]
            sum_slice, carries = _carry_save_add(
                np.concatenate(
                    [np.zeros_like(self._everyone)[None], *addends, *carries]
                )
            )
            sum_slices.append(sum_slice)
        return np.array(sum_slices)


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal weight in place with a carry-save adder tree. Return the sum slice and the carries."""
    carries = []
    while (num_adders := len(bitmaps) // 3) > 0:
        a = bitmaps[:num_adders]
        b = bitmaps[num_adders : 2 * num_adders]
        c = bitmaps[2 * num_adders : 3 * num_adders]
        partial_carry = a & b
        b ^= a
        np.bitwise_and(b, c, out=a)
        a |= partial_carry
        c ^= b
        carries.append(a)
        bitmaps = bitmaps[2 * num_adders :]
    if len(bitmaps) == 1:
        return bitmaps[0], carries
    carry = bitmaps[:1] & bitmaps[1:]
    return bitmaps[0] ^ bitmaps[1], [*carries, carry] if carry.any() else carries


def _top_k_rows(slices: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` eligible rows, scanning from the most significant slice.

    `selected` rows are known to be in the top k; `tied` rows are candidates for the remaining positions.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in slices[::-1]:
        candidates = selected | (tied & bitmap)
        if np.bitwise_count(candidates).sum() > k:
            tied = tied & bitmap
        else:
            selected, tied = candidates, tied & ~bitmap
    return np.concatenate([_bitmap_to_indices(selected), _bitmap_to_indices(tied)])[:k]


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    ).view("<u8")


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )
