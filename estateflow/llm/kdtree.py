"""A balanced kd-tree for incremental nearest-neighbour search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Splits(NamedTuple):
    """The split axis and threshold of each internal node of a complete binary tree, in level order."""

    axes: np.ndarray
    cuts: np.ndarray

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for _ in range(len(self.axes).bit_length()):
            nodes = 2 * nodes + 1 + (points[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes - len(self.axes)


def split_points(points: np.ndarray, depth: int) -> tuple[Splits, list[np.ndarray]]:
    """Split the points at the median of the highest-variance axis, recursively for ``depth`` levels.

    Requires at least ``2 ** depth`` points. Returns the splits and the row indices of each leaf.
    """
    axes = []
    thresholds = []
    level = [np.arange(len(points))]
    for _ in range(depth):
        nodes, level = level, []
        for rows in nodes:
            axis = points[rows].var(axis=0).argmax()
            mid = len(rows) // 2
            rows = rows[np.argpartition(points[rows, axis], mid)]
            axes.append(axis)
            thresholds.append(points[rows[mid], axis])
            level += [rows[:mid], rows[mid:]]
    return Splits(np.array(axes, np.int64), np.array(thresholds)), level


def box_distances(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the squared distance from a point to each bounding box, or 0 if the box contains the point."""
    return np.square(np.clip(point, low, high) - point).sum(axis=1)


class KdTree:
    def __init__(self, points: np.ndarray, leaf_size: int = 32) -> None:
        _, leaves = split_points(points, (len(points) // leaf_size).bit_length())
        self._points, self._leaf_size = points, leaf_size
        self._low = np.array([points[rows].min(axis=0) for rows in leaves])
        self._high = np.array([points[rows].max(axis=0) for rows in leaves])
        self._leaves = np.full((len(leaves), max(map(len, leaves))), -1)
        for leaf, rows in zip(self._leaves, leaves):
            leaf[: len(rows)] = rows

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all row indices and their squared distances, nearest first, in batches that double in size.

        Leaves are visited lazily in order of distance, and only while an unvisited leaf could contain a row of the
        next batch.
        """
        lower_bounds = box_distances(point, self._low, self._high)
        queue = np.argsort(lower_bounds)
        n_visited = 0
        batch_size = self._leaf_size
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        while n_visited < len(queue):
            new_rows = self._leaves[queue[n_visited : 4 * n_visited + 4]].ravel()
            new_rows = new_rows[new_rows >= 0]
            n_visited = 4 * n_visited + 4
            deltas = self._points[new_rows] - point
            rows = np.append(rows, new_rows)
            distances = np.append(distances, np.einsum("ij,ij->i", deltas, deltas))
            is_ready = distances < (
                lower_bounds[queue[n_visited]] if n_visited < len(queue) else np.inf
            )
            ready_indices = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            while len(ready_indices):
                yield rows[ready_indices[:batch_size]], distances[
                    ready_indices[:batch_size]
                ]
                ready_indices, batch_size = ready_indices[
                    batch_size:
                ], batch_size + min(batch_size, len(ready_indices))
            rows = rows[~is_ready]
            distances = distances[~is_ready]
