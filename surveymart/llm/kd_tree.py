"""A kd-tree for incremental nearest-neighbour search that visits leaves lazily."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Multiplier applied to the number of leaves visited after each step, and to the batch size after each batch.
_GROWTH_FACTOR = 4


class KdCells:
    """The top levels of a kd-tree, partitioning space into ``2**depth`` numbered cells by median splits of a sample."""

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        self._high = np.full((1, sample.shape[1]), np.inf)
        self._low, groups = -self._high, [sample]
        for _ in range(depth):
            axes = np.zeros(len(groups), np.int64)
            split_values = np.zeros(len(groups))
            child_groups = []
            for cell, points in enumerate(groups):
                if len(points):
                    axes[cell] = points.var(axis=0).argmax()
                    split_values[cell] = np.median(points[:, axes[cell]])
                above_split = points[:, axes[cell]] > split_values[cell]
                child_groups += [points[~above_split], points[above_split]]
            left_children = 2 * np.arange(len(groups))
            groups = child_groups
            self._low, self._high = self._low.repeat(2, axis=0), self._high.repeat(
                2, axis=0
            )
            self._high[left_children, axes] = self._low[left_children + 1, axes] = (
                split_values
            )
            self._levels.append((axes, split_values))

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        cells = np.zeros(len(points), np.int32)
        for axes, split_values in self._levels:
            cells = 2 * cells + (
                points[np.arange(len(points)), axes[cells]] > split_values[cells]
            )
        return cells

    def within(self, target: np.ndarray, squared_radius: float) -> np.ndarray:
        """Return the cells whose minimum squared distance from the target is at most ``squared_radius``."""
        return np.flatnonzero(
            _squared_distance_to_boxes(target, self._low, self._high) <= squared_radius
        ).astype(np.int32)


class KdTree:
    """A kd-tree that splits at the median of the widest axis until each leaf has at most ``leaf_size`` points."""

    def __init__(self, points: np.ndarray, leaf_size: int = 128) -> None:
        leaves, pending = [], [np.arange(len(points))]
        while pending:
            rows = pending.pop()
            if len(rows) <= leaf_size:
                leaves.append(rows)
            else:
                axis = np.ptp(points[rows], axis=0).argmax()
                pending += np.array_split(rows[np.argsort(points[rows, axis])], 2)
        self._low = np.array([points[rows].min(axis=0) for rows in leaves])
        self._high = np.array([points[rows].max(axis=0) for rows in leaves])
        # Pad leaves to equal size with row index -1 so that any number can be read in one vectorized operation.
        width = max(map(len, leaves))
        self._rows = np.array(
            [
                np.pad(rows, (0, width - len(rows)), constant_values=-1)
                for rows in leaves
            ]
        )
        self._coordinates = np.ascontiguousarray(points[self._rows].transpose(0, 2, 1))

    def nearest_first(
        self, target: np.ndarray, batch: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all row indices and squared distances in growing batches, nearest batch first, unsorted within each."""
        leaf_distances = _squared_distance_to_boxes(target, self._low, self._high)
        unvisited = np.argsort(leaf_distances)
        rows = np.empty(0, np.int64)
        distances = leaf_distances[:0]
        step = 2 * _GROWTH_FACTOR
        while len(unvisited):
            current_leaves = unvisited[:step]
            unvisited = unvisited[step:]
            step = step * _GROWTH_FACTOR
            offsets = self._coordinates[current_leaves] - target[:, None]
            new_rows = self._rows[current_leaves]
            rows = np.append(rows, new_rows[new_rows >= 0])
            distances = np.append(
                distances, np.einsum("lap,lap->lp", offsets, offsets)[new_rows >= 0]
            )
            # Yield a point only when no unvisited leaf could contain a closer one.
            n_ready = (
                np.count_nonzero(distances <= leaf_distances[unvisited[0]])
                if len(unvisited)
                else len(rows)
            )
            while n_ready:
                size = min(batch, n_ready)
                order = np.argpartition(distances, size - 1)
                rows, distances = rows[order], distances[order]
                yield rows[:size], distances[:size]
                rows = rows[size:]
                distances = distances[size:]
                n_ready = n_ready - size
                batch = max(batch, size * _GROWTH_FACTOR)


def _squared_distance_to_boxes(
    target: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from the target to each bounding box with corners ``low`` and ``high``."""
    return np.square(np.maximum(np.maximum(low - target, target - high), 0)).sum(axis=1)
