"""p-stable LSH tables (Datar et al., 2004) with query-directed probing (Lv et al., 2007).

Each hash quantizes a Gaussian projection into equal-width slots, and a bucket combines one slot from each
of a table's hashes. A neighbour outside the query's bucket most likely lies just across the slot boundaries
nearest to the query, so nearby buckets are probed in ascending order of the sum of squared distances to the
boundaries crossed.
"""

import heapq

import numpy as np

from plantlog.llm.batches import expand_ranges

PROBES_PER_TABLE = 128


class HashTables:
    """A set of `tables` LSH tables, each with `hashes` hash functions of slot width `width`."""

    def __init__(
        self, dimensions: int, tables: int, hashes: int, width: float, seed: int
    ):
        rng = np.random.default_rng(seed)
        self._directions = rng.standard_normal((dimensions, tables * hashes)) / width
        self._shifts = rng.random((tables, hashes))
        # A bucket key is a random linear combination of its slots, so moving to an adjacent slot takes one addition.
        self._strides = rng.integers(-(1 << 62), 1 << 62, (tables, hashes))
        self._origins = rng.integers(-(1 << 62), 1 << 62, tables)
        self._crossings = perturbation_sets(hashes, PROBES_PER_TABLE).T

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projections = (vectors @ self._directions).reshape(
            -1, *self._shifts.shape
        ) + self._shifts
        slots = np.floor(projections)
        return (slots.astype(np.int64) * self._strides).sum(
            axis=2
        ) + self._origins, projections - slots

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return np.vstack(
            [
                self._locate(batch)[0]
                for batch in np.array_split(vectors, 1 + len(vectors) // 2048)
            ]
        )

    def probes(self, query: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe across all tables, most likely first."""
        (base_keys,), (slot_offsets,) = self._locate(query[None])
        distances = np.hstack([slot_offsets, 1 - slot_offsets])
        key_deltas = np.hstack([-self._strides, self._strides])
        boundary_order = np.argsort(distances, axis=1)
        costs = (
            np.take_along_axis(distances, boundary_order, axis=1) ** 2 @ self._crossings
        )
        keys = (
            base_keys[:, None]
            + np.take_along_axis(key_deltas, boundary_order, axis=1) @ self._crossings
        )
        return keys.ravel()[np.argsort(costs.ravel())]


class BucketIndex:
    """An inverted index from bucket key to a shard's row indices, across all tables."""

    def __init__(self, keys: np.ndarray):
        self._count, num_tables = keys.shape
        order = np.argsort(keys.ravel())
        self._rows = order // num_tables
        self._keys, self._starts, self._sizes = np.unique(
            keys.ravel()[order], return_index=True, return_counts=True
        )

    def candidates(self, probe_keys: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct indices of the rows in the probed buckets."""
        bucket_indices = np.minimum(
            np.searchsorted(self._keys, probe_keys), len(self._keys) - 1
        )
        bucket_indices = bucket_indices[self._keys[bucket_indices] == probe_keys]
        is_candidate = np.zeros(self._count, bool)
        is_candidate[
            self._rows[
                expand_ranges(self._starts[bucket_indices], self._sizes[bucket_indices])
            ]
        ] = True
        return np.flatnonzero(is_candidate)


def perturbation_sets(hashes: int, max_sets: int) -> np.ndarray:
    """Return up to `max_sets` perturbation sets with the lowest expected cost.

    Each set is a 0/1 row over a query's slot boundaries, nearest first. Sets are generated from a min-heap
    by shifting the last boundary or appending the next one. Boundaries j and 2 * hashes - 1 - j are the two
    sides of the same slot, so no set may cross both.
    """
    ranks = np.arange(1, hashes + 1)
    near_costs = ranks * (ranks + 1) / (4 * (hashes + 1) * (hashes + 2))
    expected_costs = [
        *near_costs.tolist(),
        *(1 - ranks / (hashes + 1) + near_costs)[::-1].tolist(),
    ]
    selected, heap = [()], [(expected_costs[0], (0,))]
    while heap and len(selected) < max_sets:
        _, boundaries = heapq.heappop(heap)
        if not any(2 * hashes - 1 - boundary in boundaries for boundary in boundaries):
            selected.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < 2 * hashes:
            for successor in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heapq.heappush(
                    heap,
                    (
                        sum(expected_costs[boundary] for boundary in successor),
                        successor,
                    ),
                )
    return np.array(
        [
            [boundary in boundaries for boundary in range(2 * hashes)]
            for boundaries in selected
        ],
        np.int64,
    )
