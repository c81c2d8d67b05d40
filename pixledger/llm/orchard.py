"""Orchard's (1991) nearest-entry codebook search, vectorized over a batch of points.

Each entry has a neighbour list sorted by distance. For each point, the search scans the list of the current best entry
and restarts from the head of another entry's list when that entry is closer. By the triangle inequality, an entry more
than twice the point's distance from the best entry cannot be closer, nor can any later one, so the scan stops there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pixledger.llm.lattice import squared_norms

# Each step scans the first _HEAD entries of a list, or four times as many as it already scanned without improvement.
_HEAD, _GROWTH = 16, 5
_POINT_BATCH_SIZE = 2**15


class NearestResult(NamedTuple):
    """Per-point results: the nearest `entry`, its squared `distance` and the count of entries compared (`measured`)."""

    entry: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


class OrchardIndex:
    """A codebook of integer entries with precomputed neighbour lists. Memory is quadratic in the number of entries."""

    def __init__(self, entries: np.ndarray) -> None:
        self._entries = entries
        self._squares = squared_norms(entries)
        sq_distances = self._squares[:, None] + self._squares - 2 * entries @ entries.T
        neighbour_lists = np.argsort(sq_distances, axis=1, kind="stable")
        # Store each entry's rank in each list, so that any prefix of a list can be selected with one comparison.
        self._places = np.argsort(neighbour_lists, axis=1).astype(np.int16)
        # Check a neighbour only if the point's squared distance is at least a quarter of the neighbour's, rounded up.
        self._worth = -(-np.take_along_axis(sq_distances, neighbour_lists, axis=1) // 4)

        self._widest = int(entries.std(axis=0).argmax())
        self._by_widest = np.argsort(entries[:, self._widest], kind="stable")

    def nearest(self, points: np.ndarray) -> NearestResult:
        """Return the exact nearest entry for each point, breaking ties by lowest index."""
        batch_starts = range(0, max(len(points), 1), _POINT_BATCH_SIZE)
        results = [
            self._search(points[start : start + _POINT_BATCH_SIZE])
            for start in batch_starts
        ]
        return NearestResult(*map(np.concatenate, zip(*results)))

    def _first_guess(self, points: np.ndarray) -> np.ndarray:
        """Return an initial entry for each point that is close to it along the codebook's highest-variance axis."""
        sorted_values = self._entries[self._by_widest, self._widest]
        return self._by_widest.take(
            np.searchsorted(sorted_values, points[:, self._widest]), mode="clip"
        )

    def _reach(self, best: np.ndarray, sq_distance: np.ndarray) -> np.ndarray:
        """Count the entries in each best entry's list that lie within twice the point's distance, by binary search."""
        num_entries = len(self._entries)
        counts = np.zeros(len(best), np.int16)
        for bit in reversed(range(num_entries.bit_length())):
            next_counts = np.minimum(counts + (1 << bit), num_entries)
            counts = np.where(
                self._worth[best, next_counts - 1] <= sq_distance, next_counts, counts
            )
        return counts

    def _search(self, points: np.ndarray) -> NearestResult:
        best = self._first_guess(points)
        sq_norms = squared_norms(points)
        active = np.arange(len(points))
        dtype = _fastest_exact_dtype(
            4 * int(max(sq_norms.max(initial=0), self._squares.max()))
        )
        # The cost is the squared distance minus the point's squared norm, which is the same for all entries.
        # Computing it takes a single inner product.
        best_cost = (squared_norms(points - self._entries[best]) - sq_norms).astype(
            dtype
        )
        points = np.column_stack([points, np.ones_like(sq_norms)]).astype(dtype)
        coefficients = np.column_stack([-2 * self._entries, self._squares]).astype(
            dtype
        )

        num_scanned = np.zeros(len(points), np.int16)
        visited = np.zeros((len(points), len(coefficients)), bool)
        visited[active, best] = True
        while len(active):
            scan_limit = self._reach(
                best[active], sq_norms[active] + best_cost[active].astype(np.int64)
            )
            scan_end = np.minimum(
                np.maximum(_GROWTH * num_scanned[active], _HEAD), scan_limit
            )
            pending = (self._places[best[active]] < scan_end[:, None]) & ~visited[
                active
            ]
            visited[active] |= pending
            num_scanned[active] = scan_end

            pending_by_entry = np.ascontiguousarray(pending.T)
            for entry in np.flatnonzero(pending_by_entry.any(axis=1)):
                point_ids = active.compress(pending_by_entry[entry])
                costs = points.take(point_ids, axis=0) @ coefficients[entry]
                if len(candidates := (costs <= best_cost.take(point_ids)).nonzero()[0]):
                    point_ids = point_ids[candidates]
                    costs = costs[candidates]
                    improved = point_ids[
                        (costs < best_cost[point_ids]) | (entry < best[point_ids])
                    ]
                    best_cost[point_ids], best[improved], num_scanned[improved] = (
                        costs,
                        entry,
                        0,
                    )
            # A point that has reached its scan limit has been compared with every entry that could be nearest.
            active = active[scan_end < scan_limit]
        return NearestResult(
            best,
            sq_norms + best_cost.astype(np.int64),
            np.count_nonzero(visited, axis=1),
        )


def _fastest_exact_dtype(bound: int) -> type:
    """Return the fastest dtype that represents all integers up to `bound` exactly."""
    return np.float32 if bound <= 2**24 else np.float64 if bound <= 2**53 else np.int64
