"""Nearest codebook entries by a geometric near-neighbour access tree (Brin, 1995).

A node picks some of its entries as split points and gives every other entry to the
nearest one.  For each split point and each group it keeps the range of distances
between them.  A query that is d away from a split point, and r from the best entry so
far, can only find a better one in a group whose range meets [d - r, d + r].
"""

from __future__ import annotations

import numpy as np

SPLIT_POINTS = 12
LARGEST_LEAF = 24
#: Distances are square roots of whole numbers; ranges are widened by this share against rounding.
_SLACK = 1e-12
_EXACT = float(1 << 52)


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors, one row per query."""
    largest = max(np.abs(queries).max(initial=0), np.abs(points).max(initial=0))
    if 4.0 * queries.shape[1] * float(largest) ** 2 < _EXACT:  # sums that doubles hold exactly
        a, b = queries.astype(np.float64), points.astype(np.float64)
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((queries - point) ** 2).sum(1) for point in points], axis=1)


class SplitTree:
    """Finds the nearest of a codebook's entries; ties go to the entry that comes first."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None) -> None:
        self.entries = entries
        self.numbers = np.arange(len(entries)) if numbers is None else numbers
        self.groups: list[SplitTree] = []
        if len(entries) <= LARGEST_LEAF:
            return
        splits = [0]
        nearest = squared_distances(entries, entries[:1])[:, 0]
        while len(splits) < SPLIT_POINTS and nearest.max() > 0:
            splits.append(int(nearest.argmax()))  # the entry farthest from the split points so far
            nearest = np.minimum(nearest, squared_distances(entries, entries[splits[-1:]])[:, 0])
        if len(splits) == 1:  # all entries are equal: the first wins every tie
            self.entries, self.numbers = entries[:1], self.numbers[:1]
            return
        between = squared_distances(entries, entries[splits])
        owner = between.argmin(1)
        owner[splits] = -1
        lows, highs = [], []
        for group in range(len(splits)):
            members = owner == group
            if members.any():
                roots = np.sqrt(between[members].astype(np.float64))
                lows.append(roots.min(0) * (1 - _SLACK))
                highs.append(roots.max(0) * (1 + _SLACK))
                self.groups.append(SplitTree(entries[members], self.numbers[members]))
        self.lows, self.highs = np.array(lows), np.array(highs)
        self.entries, self.numbers = entries[splits], self.numbers[splits]

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry number, squared distance) of the entry nearest to each query."""
        numbers = np.full(len(queries), np.iinfo(np.int64).max)
        distances = numbers.copy()
        self._search(queries, np.arange(len(queries)), numbers, distances)
        return numbers, distances

    def _search(self, queries: np.ndarray, rows: np.ndarray, numbers: np.ndarray, distances: np.ndarray) -> None:
        found = squared_distances(queries[rows], self.entries)
        least = found.min(1)
        first = np.where(found == least[:, None], self.numbers, np.iinfo(np.int64).max).min(1)
        better = (least < distances[rows]) | ((least == distances[rows]) & (first < numbers[rows]))
        numbers[rows[better]], distances[rows[better]] = first[better], least[better]
        if not self.groups:
            return
        roots = np.sqrt(found.astype(np.float64))
        gaps = np.stack([np.maximum(low - roots * (1 + _SLACK), roots * (1 - _SLACK) - high).max(1) for low, high in zip(self.lows, self.highs)], 1)
        closest = gaps.argmin(1)  # searched first, so that the others meet a small radius
        for at_first in (True, False):
            for place, group in enumerate(self.groups):
                radius = np.sqrt(distances[rows].astype(np.float64)) * (1 + _SLACK)
                wanted = ((closest == place) == at_first) & (gaps[:, place] <= radius)
                if wanted.any():
                    group._search(queries, rows[wanted], numbers, distances)
