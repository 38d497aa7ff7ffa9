"""Exact nearest-neighbour search with a geometric near-neighbour access tree (Brin, "Near Neighbor Search", 1995).

Each node has a few split points, and every other entry is assigned to the subtree of its nearest split point. The
node stores the range of distances between each split point and each subtree. Given a query point's distance to a
split point, the triangle inequality bounds its distance to every entry in each subtree.

Squared distances are exact integers. The triangle inequality needs their square roots, which are rounded outwards.
A subtree is pruned only if it is strictly farther than the current best entry, so ties are always evaluated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPLIT_POINTS = 4

_MAX_DISTANCE = np.iinfo(np.int64).max


def _squared_distances(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    differences = points - entry
    return np.einsum("ij,ij->i", differences, differences)


def _sqrt_bounds(sq_distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer lower and upper bounds on each square root. The margin far exceeds float64 rounding error."""
    roots = np.sqrt(sq_distances)
    return np.floor(roots * (1 - 1e-12)).astype(np.int64), np.ceil(
        roots * (1 + 1e-12)
    ).astype(np.int64)


@dataclass
class NearestNeighborResult:
    """Each query point's nearest `entry` and `squared_distance`, plus the total number of distances computed."""

    entry: np.ndarray
    squared_distance: np.ndarray
    comparisons: int = 0

    def offer(self, rows: np.ndarray, entry: int, sq_distances: np.ndarray) -> None:
        best = self.squared_distance[rows]
        is_better = (sq_distances < best) | (sq_distances == best) & (
            entry < self.entry[rows]
        )
        self.entry[rows[is_better]], self.squared_distance[rows[is_better]] = (
            entry,
            sq_distances[is_better],
        )
        self.comparisons += len(rows)


@dataclass(frozen=True)
class _Node:
    """`low[i, j]` and `high[i, j]` bound the distances from split point i to split point j and its subtree."""

    splits: list[int]
    subtrees: list[_Node | None]
    low: np.ndarray
    high: np.ndarray


class Gnat:
    """A search tree over the rows of an integer matrix. Squared distances must fit in a signed 64-bit integer."""

    def __init__(self, entries: np.ndarray, split_points: int = SPLIT_POINTS):
        self._entries = entries
        self._split_points = split_points
        # Deduplicate the entries: ties go to the lowest index, so only the first occurrence can be returned.
        self._root = self._build(
            np.sort(np.unique(entries, axis=0, return_index=True)[1])
        )

    def nearest(self, points: np.ndarray) -> NearestNeighborResult:
        """Find the nearest entry for every row of `points` in one batch, breaking ties by lowest entry index."""
        result = NearestNeighborResult(
            np.full(len(points), len(self._entries)),
            np.full(len(points), _MAX_DISTANCE),
        )
        self._search(self._root, points, np.arange(len(points)), result)
        return result

    def _build(self, members: np.ndarray) -> _Node | None:
        if not len(members):
            return None
        points = self._entries[members]
        split_indices = [0]
        sq_distances = [_squared_distances(points, points[0])]
        # Choose the remaining split points by farthest-first traversal to keep the subtrees well separated.
        while len(split_indices) < min(self._split_points, len(members)):
            split_indices.append(int(np.min(sq_distances, axis=0).argmax()))
            sq_distances.append(_squared_distances(points, points[split_indices[-1]]))
        lower, upper = _sqrt_bounds(np.array(sq_distances))
        assignments = np.argmin(sq_distances, axis=0)
        cell_masks = [assignments == split for split in range(len(split_indices))]
        return _Node(
            splits=members[split_indices].tolist(),
            subtrees=[
                self._build(np.setdiff1d(members[mask], members[split_indices]))
                for mask in cell_masks
            ],
            low=np.column_stack([lower[:, mask].min(axis=1) for mask in cell_masks]),
            high=np.column_stack([upper[:, mask].max(axis=1) for mask in cell_masks]),
        )

    def _search(
        self,
        node: _Node | None,
        points: np.ndarray,
        rows: np.ndarray,
        result: NearestNeighborResult,
    ) -> None:
        if node is None or not len(rows):
            return
        lower_bounds = np.zeros((len(rows), len(node.splits)), np.int64)

        def get_unpruned_indices(child: int) -> np.ndarray:
            return np.flatnonzero(
                lower_bounds[:, child] <= _sqrt_bounds(result.squared_distance[rows])[1]
            )

        for child, split in enumerate(node.splits):
            indices = get_unpruned_indices(child)
            sq_distances = _squared_distances(
                points[rows[indices]], self._entries[split]
            )
            result.offer(rows[indices], split, sq_distances)
            lower, upper = _sqrt_bounds(sq_distances[:, None])
            new_bounds = np.maximum(node.low[child] - upper, lower - node.high[child])
            lower_bounds[indices] = np.maximum(lower_bounds[indices], new_bounds)
        for child, subtree in enumerate(node.subtrees):
            self._search(subtree, points, rows[get_unpruned_indices(child)], result)
