"""Metric-space similarity join over a bounded number of sets, using Jaccard distance.

Each set is assigned to the Voronoi cell of its nearest pivot. By the triangle inequality, a set within `radius` of a
member of another cell is at most 2 * `radius` further from that cell's pivot than from its own. Replicating the sets
in this window to the other cell guarantees that every similar pair shares at least one cell (Jacox and Samet 2008).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pixledger.llm.arrays import from_binary_array

NUM_PIVOTS = 8

_ROUNDING_TOLERANCE = 1e-9


def assign_voronoi_cells(distances: np.ndarray, radius: float) -> np.ndarray:
    """Return a cell membership mask, given the distances from sets (rows) to pivots (columns).

    Sets are replicated only to cells with a lower index than their own, since a pair needs to share only one cell.
    """
    in_window = (
        distances - distances.min(axis=1, keepdims=True)
        <= 2 * radius + _ROUNDING_TOLERANCE
    )
    return in_window & (
        np.arange(distances.shape[1]) <= distances.argmin(axis=1, keepdims=True)
    )


class SetSpace:
    """Non-empty sets, stored as bitsets over the shingles that occur in at least two of them."""

    def __init__(self, sets: pa.Array, percent: int) -> None:
        shingles, offsets = from_binary_array(sets, np.uint64)
        _, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        # Shingles that occur in only one set map to bit 0, which is never set.
        bit_index = np.where(counts > 1, np.cumsum(counts > 1), 0)
        self.percent = percent
        self.radius = 1 - percent / 100
        self.sizes = np.diff(offsets)
        self._bits = np.empty((len(sets), bit_index.max() // 64 + 1), np.uint64)
        for row, row_bits in enumerate(np.split(bit_index[inverse], offsets[1:-1])):
            mask = np.zeros(64 * self._bits.shape[1], bool)
            mask[row_bits] = row_bits > 0
            self._bits[row] = np.packbits(mask).view(np.uint64)

    def compare(self, rows: np.ndarray, other: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's Jaccard distance to `other` and whether it matches, tested with integer arithmetic."""
        intersection = np.bitwise_count(self._bits[rows] & self._bits[other]).sum(
            axis=1, dtype=np.int64
        )
        union = self.sizes[rows] + self.sizes[other] - intersection
        return 1 - intersection / union, 100 * intersection >= self.percent * union

    def locate(
        self, rows: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two set-by-pivot masks: whether the set is assigned to the pivot's cell, and whether the two match."""
        distances, is_match = map(
            np.column_stack, zip(*(self.compare(rows, pivot) for pivot in pivots))
        )
        return assign_voronoi_cells(distances, self.radius), is_match

    def links(self, every_link: bool) -> Iterator[tuple[int, int]]:
        """Yield all matching pairs, possibly with duplicates, or only a spanning forest if `every_link` is false."""
        components = np.arange(len(self.sizes))
        for cell in self._final_cells(components.copy(), np.random.default_rng(0)):
            for start, row in enumerate(cell[:-1], 1):
                candidates = cell[start:][components[cell[start:]] != components[row]]
                for other in candidates[self.compare(candidates, row)[1]]:
                    if components[other] != components[row]:
                        yield row, other
                        if not every_link:
                            components[components == components[other]] = components[
                                row
                            ]

    def _final_cells(
        self, rows: np.ndarray, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        """Partition recursively while doing so reduces the number of candidate pairs, and yield the leaf cells."""
        pivots = rng.choice(rows, min(NUM_PIVOTS, (len(rows) + 1) // 2), replace=False)
        cells = [
            rows[in_cell]
            for in_cell in self.locate(rows, pivots)[0].T
            if in_cell.sum() > 1
        ]
        if sum(len(cell) ** 2 for cell in cells) < len(rows) ** 2:
            for cell in cells:
                yield from self._final_cells(cell, rng)
        else:
            yield rows
