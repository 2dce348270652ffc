"""Exact nearest-neighbour search over a codebook with a geometric near-neighbour access tree.

Each node has a few split points and assigns every other entry to the child of the nearest one. It
stores the range of distances from each split point to each child (Brin, "Near neighbor search in
large metric spaces", VLDB 1995). By the triangle inequality, the gap between that range and a
query's distance to the split point is a lower bound on its distance to the child's entries.

Coordinates are integers, so squared distances are exact, and only these are used to rank entries.
Square roots are used only for bounds and are rounded outwards. A child is pruned only if it is
strictly farther than the current best entry, so a tied entry with a lower index is never missed.
"""

from dataclasses import dataclass

import numpy as np

DEGREE = 12
LEAF_ENTRIES = 32

# Exceeds the relative error of converting an integer to a double and taking its square root.
_SQRT_TOLERANCE = 2.0**-50


@dataclass(frozen=True)
class _Node:
    """A tree node. ``splits`` holds sorted entry indices: the split points, or all leaf entries.

    ``low`` and ``high`` bound the distances from each split point (row) to each child (column).
    """

    splits: np.ndarray
    children: tuple["_Node", ...] = ()
    low: np.ndarray | None = None
    high: np.ndarray | None = None


@dataclass
class NearestNeighbors:
    """Each query's nearest entry and squared distance, plus the number of distances computed."""

    index: np.ndarray
    squared: np.ndarray
    comparisons: int = 0


class Gnat:
    """A GNAT index over the rows of an integer matrix, with vectorized batch search."""

    def __init__(
        self,
        entries: np.ndarray,
        degree: int = DEGREE,
        leaf_entries: int = LEAF_ENTRIES,
    ):
        self._entries = entries
        self._degree = degree
        self._leaf_entries = max(leaf_entries, degree)
        # Deduplicate the entries, since only the first occurrence can ever be returned.
        self._root = self._built(
            np.sort(np.unique(entries, axis=0, return_index=True)[1])
        )

    def nearest(self, queries: np.ndarray) -> NearestNeighbors:
        """Find the nearest entry for each query, breaking ties by lowest index."""
        points = _to_float_if_exact(queries, self._entries)
        sentinel = np.full(len(queries), np.iinfo(np.int64).max)
        best = NearestNeighbors(sentinel.copy(), sentinel)
        sq_norms = np.square(points).sum(axis=1)
        self._search(self._root, points, sq_norms, np.arange(len(queries)), best)
        return best

    def _built(self, entry_ids: np.ndarray) -> _Node:
        if len(entry_ids) <= self._leaf_entries:
            return _Node(entry_ids)
        points = self._entries[entry_ids]
        sq_dists = _squared_distances(points, points, np.square(points).sum(axis=1))
        split_indices = [0]
        while len(split_indices) < self._degree:
            split_indices.append(int(sq_dists[split_indices].min(axis=0).argmax()))
        split_indices.sort()

        split_sq_dists = sq_dists[split_indices]
        assignments = split_sq_dists.argmin(axis=0)
        assignments[split_indices] = -1
        groups = [
            np.flatnonzero(assignments == split)
            for split in np.unique(assignments[assignments >= 0])
        ]
        return _Node(
            entry_ids[split_indices],
            tuple(self._built(entry_ids[group]) for group in groups),
            _sqrt_lower_bound(
                np.column_stack(
                    [split_sq_dists[:, group].min(axis=1) for group in groups]
                )
            ),
            _sqrt_upper_bound(
                np.column_stack(
                    [split_sq_dists[:, group].max(axis=1) for group in groups]
                )
            ),
        )

    def _search(
        self,
        node: _Node,
        points: np.ndarray,
        sq_norms: np.ndarray,
        query_ids: np.ndarray,
        best: NearestNeighbors,
    ) -> None:
        splits = self._entries[node.splits].astype(points.dtype)
        sq_dists = _squared_distances(
            splits, points.take(query_ids, axis=0), sq_norms[query_ids]
        )
        best.comparisons += sq_dists.size
        _update_nearest(best, query_ids, node.splits, sq_dists)
        if not node.children:
            return

        lower_bounds = np.zeros((len(node.children), len(query_ids)))
        for low, high, query_low, query_high in zip(
            node.low,
            node.high,
            _sqrt_lower_bound(sq_dists),
            _sqrt_upper_bound(sq_dists),
        ):
            np.maximum(lower_bounds, low[:, None] - query_high, out=lower_bounds)
            np.maximum(lower_bounds, query_low - high[:, None], out=lower_bounds)
        # Each query visits its most promising child first, which tightens the bound for the others.
        first_child = lower_bounds.argmin(axis=0)
        for is_first_visit in (True, False):
            for child_index, child in enumerate(node.children):
                pending = np.flatnonzero((first_child == child_index) == is_first_visit)
                is_pruned = lower_bounds[child_index, pending] > _sqrt_upper_bound(
                    best.squared[query_ids[pending]]
                )
                if len(remaining_ids := query_ids[pending[~is_pruned]]):
                    self._search(child, points, sq_norms, remaining_ids, best)


def _update_nearest(
    best: NearestNeighbors,
    query_ids: np.ndarray,
    entries: np.ndarray,
    sq_dists: np.ndarray,
) -> None:
    min_sq_dists = sq_dists.min(axis=0).astype(np.int64)
    candidates = np.flatnonzero(min_sq_dists <= best.squared[query_ids])
    queries = query_ids[candidates]
    min_sq_dists = min_sq_dists[candidates]
    entry_ids = entries[sq_dists[:, candidates].argmin(axis=0)]
    is_better = (min_sq_dists < best.squared[queries]) | (
        entry_ids < best.index[queries]
    )
    best.index[queries[is_better]], best.squared[queries[is_better]] = (
        entry_ids[is_better],
        min_sq_dists[is_better],
    )


def _to_float_if_exact(queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Cast queries to float64 for faster multiplication if results stay exact, else to int64."""
    max_abs = int(max(np.abs(queries).max(initial=0), np.abs(entries).max(initial=0)))
    return queries.astype(
        float if 4 * max_abs**2 * entries.shape[1] < 2**53 else np.int64
    )


def _squared_distances(
    entries: np.ndarray, points: np.ndarray, sq_norms: np.ndarray
) -> np.ndarray:
    """Return squared distances with shape (entries, points), given the points' squared norms."""
    sq_dists = (-2 * entries) @ points.T
    sq_dists += np.square(entries).sum(axis=1)[:, None]
    sq_dists += sq_norms
    return sq_dists


def _sqrt_lower_bound(sq_dists: np.ndarray) -> np.ndarray:
    return np.floor(np.sqrt(sq_dists) * (1 - _SQRT_TOLERANCE))


def _sqrt_upper_bound(sq_dists: np.ndarray) -> np.ndarray:
    return np.ceil(np.sqrt(sq_dists) * (1 + _SQRT_TOLERANCE))
