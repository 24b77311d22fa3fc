"""Partition a vector space into cells with roughly equal numbers of points.

The cell is the shuffle key for neighbour searches. Splitting at medians divides dense regions
into many small cells, which prevents skew across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class KDTree:
    """Array-backed k-d tree. A cell's id is its leaf node index; an internal node's children are adjacent."""

    axis: np.ndarray
    cut: np.ndarray
    first_child: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, cell_size: float) -> KDTree:
        """Split at the median of the highest-variance axis until no cell has more than ``cell_size`` points."""
        nodes, queue = [], [np.arange(len(points))]
        for indices in queue:
            split = _split(points[indices]) if len(indices) > cell_size else None
            if split is None:
                nodes.append((0, 0.0, 0))
                continue
            axis, threshold = split
            nodes.append((axis, threshold, len(queue)))
            right_mask = points[indices, axis] > threshold
            queue += [indices[~right_mask], indices[right_mask]]
        return cls(*map(np.array, zip(*nodes)))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        nodes = np.zeros(len(points), dtype=np.int64)
        while len(rows := np.flatnonzero(self.first_child[nodes])):
            parents = nodes[rows]
            nodes[rows] = self.first_child[parents] + (
                points[rows, self.axis[parents]] > self.cut[parents]
            )
        return nodes

    def within(
        self, points: np.ndarray, radii: np.ndarray, norm: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and cell ids for every cell within a point's search radius under the given norm."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        axis_dists = np.zeros_like(points)
        matched_rows = [rows[:0]]
        matched_cells = [nodes[:0]]
        while len(rows):
            is_internal = self.first_child[nodes] > 0
            matched_rows.append(rows[~is_internal])
            matched_cells.append(nodes[~is_internal])
            rows = rows[is_internal]
            nodes = nodes[is_internal]
            axis_dists = axis_dists[is_internal]

            offset = points[rows, self.axis[nodes]] - self.cut[nodes]
            far_axis_dists = axis_dists.copy()
            far_axis_dists[np.arange(len(rows)), self.axis[nodes]] = (
                np.abs(offset) ** norm
            )
            crosses_split = far_axis_dists.sum(axis=1) <= radii[rows] ** norm
            near = self.first_child[nodes] + (offset > 0)
            far = self.first_child[nodes] + (offset <= 0)
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near, far[crosses_split]])
            axis_dists = np.concatenate([axis_dists, far_axis_dists[crosses_split]])
        return np.concatenate(matched_rows), np.concatenate(matched_cells)


def group_by_cell(
    rows: np.ndarray, cells: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group rows by cell id, returning one ``(cell, rows)`` pair per distinct cell."""
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return zip(unique_cells.tolist(), np.split(rows[order], starts[1:]))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _split(points: np.ndarray) -> tuple[int, float] | None:
    """Return an axis and a near-median threshold with points on both sides, or None if all points are identical."""
    # Subtracting one of the points makes the standard deviation along a constant axis exactly zero.
    axis = int((points - points[0]).std(axis=0).argmax())
    values = np.sort(points[:, axis])
    candidates = np.flatnonzero(values[1:] > values[:-1])
    if not len(candidates):
        return None
    split_index = candidates[np.abs(candidates + 1 - len(values) / 2).argmin()]
    midpoint = (values[split_index] + values[split_index + 1]) / 2
    return axis, midpoint if midpoint < values[split_index + 1] else values[split_index]
