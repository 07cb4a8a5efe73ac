"""A kd-tree for incremental nearest-neighbour search over low-dimensional points."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import concat_ranges, run_starts

_LEAF_POINTS = 64
_FIRST_BATCH, _LARGEST_BATCH = 256, 2048


class Splits(NamedTuple):
    """The internal nodes of a complete binary tree. Node ``n`` routes points above its split value to ``2n + 1``."""

    axis: np.ndarray
    value: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "Splits":
        """Split each node at the median of its highest-variance axis."""
        splits = cls(np.zeros(1 << depth, np.int64), np.zeros(1 << depth))
        points_by_node = {1: points}
        for node in range(1, 1 << depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                splits.axis[node] = node_points.var(axis=0).argmax()
                splits.value[node] = np.median(node_points[:, splits.axis[node]])
            is_right = node_points[:, splits.axis[node]] > splits.value[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return splits

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        node = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(len(self.axis).bit_length() - 1):
            node = 2 * node + (points[rows, self.axis[node]] > self.value[node])
        return node - len(self.axis)

    def leaf_boxes(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper corners of each leaf's region."""
        num_leaves = len(self.axis)
        lows = np.full((2 * num_leaves, dimensions), -np.inf)
        highs = np.full((2 * num_leaves, dimensions), np.inf)
        for node in range(1, num_leaves):
            lows[2 * node : 2 * node + 2], highs[2 * node : 2 * node + 2] = (
                lows[node],
                highs[node],
            )
            highs[2 * node, self.axis[node]] = lows[2 * node + 1, self.axis[node]] = (
                self.value[node]
            )
        return lows[num_leaves:], highs[num_leaves:]


def box_distances(point: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Return the squared distance from a point to each bounding box."""
    gaps = np.maximum(np.maximum(lows - point, point - highs), 0)
    return np.einsum("ij,ij->i", gaps, gaps)


class KdTree:
    """A kd-tree with a tight bounding box per leaf. Requires at least one point."""

    def __init__(self, points: np.ndarray):
        leaf_ids = Splits.fit(
            points, ((len(points) - 1) // _LEAF_POINTS).bit_length()
        ).leaf_of(points)
        self._order = np.argsort(leaf_ids, kind="stable")
        self._points, self._starts = points[self._order], run_starts(
            leaf_ids[self._order]
        )
        self._sizes, self._squares = np.diff(self._starts, append=len(points)), (
            self._points**2
        ).sum(axis=1)
        self._boxes = np.minimum.reduceat(
            self._points, self._starts
        ), np.maximum.reduceat(self._points, self._starts)

    def outwards_from(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Yield growing batches of point indices, nearest batch first, each with a squared search radius.

        Every point within that radius is in this batch or an earlier one. Leaves are scanned lazily, in order of
        bounding-box distance.
        """
        bounds = box_distances(query, *self._boxes)
        leaves = np.argsort(bounds)
        bounds = np.append(bounds[leaves], np.inf)
        candidates = np.empty(0, np.int64)
        distances = np.empty(0)
        scanned, batch_size = 0, _FIRST_BATCH
        while scanned < len(leaves) or len(candidates):
            kth = min(batch_size, len(candidates)) - 1
            sq_radius = (
                np.partition(distances, kth)[kth]
                if len(candidates)
                else bounds[scanned]
            )
            if (scan_end := np.searchsorted(bounds, sq_radius, "right")) > scanned:
                new_idx = concat_ranges(
                    self._starts[leaves[scanned:scan_end]],
                    self._sizes[leaves[scanned:scan_end]],
                )
                sq_dists = (
                    self._squares[new_idx]
                    - 2 * (self._points.take(new_idx, axis=0) @ query)
                    + query @ query
                )
                candidates = np.append(candidates, new_idx)
                distances = np.append(distances, sq_dists)
                scanned = scan_end
            else:
                ready = np.flatnonzero(distances <= sq_radius)
                deferred = np.flatnonzero(distances > sq_radius)
                yield self._order[candidates[ready]], sq_radius
                candidates = candidates[deferred]
                distances = distances[deferred]
                batch_size = min(2 * batch_size, _LARGEST_BATCH)
