"""A sparse table for vectorised range minimum queries (RMQ) over a single array."""

from __future__ import annotations

import numpy as np


class SparseTable:
    """Level k stores the minimum of the 2^k values starting at each index, where that window fits in the array."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.levels = np.tile(values, (max(self.size.bit_length(), 1), 1))
        for level in range(1, len(self.levels)):
            prev_level = self.levels[level - 1]
            half_width = 1 << level - 1
            np.minimum(
                prev_level[:-half_width],
                prev_level[half_width:],
                out=self.levels[level, :-half_width],
            )

    def minimum(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range ``[start, stop)``. Ranges must be non-empty."""
        level = np.frexp(stops - starts)[1] - 1
        return np.minimum(
            self.levels[level, starts], self.levels[level, stops - (1 << level)]
        )

    def reach_right(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each start, binary search for the largest stop with all of ``values[start:stop] >= threshold``."""
        stops = starts.astype(np.int64)
        for level in reversed(range(self.size.bit_length())):
            can_extend = (stops + (1 << level) <= self.size) & (
                self.levels[level].take(stops, mode="clip") >= thresholds
            )
            stops[can_extend] += 1 << level
        return stops

    def reach_left(self, stops: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each stop, binary search for the smallest start with all of ``values[start:stop] >= threshold``."""
        starts = stops.astype(np.int64)
        for level in reversed(range(self.size.bit_length())):
            candidate_starts = starts - (1 << level)
            can_extend = (candidate_starts >= 0) & (
                self.levels[level].take(candidate_starts, mode="clip") >= thresholds
            )
            starts[can_extend] -= 1 << level
        return starts
