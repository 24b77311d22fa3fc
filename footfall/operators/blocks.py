"""Task-local neighbour search: compare query points with the points of one cell, block by block.

A k-d tree partitions each cell into blocks, just as it partitions the whole space into cells,
which avoids quadratic work within a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from footfall.functions.vectors import DECIMALS
from footfall.operators.cells import KDTree, group_by_cell

BLOCK_POINTS = 256
QUERY_BATCH_SIZE = 8192

# Added to the search radius so that distances that tie after rounding are not missed.
DISTANCE_TOLERANCE = 2 * 10.0**-DECIMALS

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_pairs_within_radius(
    vectors: np.ndarray, ids: np.ndarray, cell_rows: np.ndarray, radius: float
) -> Iterator[Matches]:
    """Yield row indices ``a``, higher-id ``cell_rows`` ``b`` and Manhattan distances for pairs within the radius."""
    eligible_rows = np.flatnonzero(ids < ids[cell_rows].max(initial=ids.min()))
    radii = np.full(len(eligible_rows), radius + DISTANCE_TOLERANCE)
    for rows, block in _iter_candidate_blocks(
        vectors[eligible_rows], radii, vectors[cell_rows], 1, BLOCK_POINTS // 2
    ):
        block_rows = cell_rows[block]
        query_rows = eligible_rows[rows][
            ids[eligible_rows[rows]] < ids[block_rows].max()
        ]
        distances = sum(
            np.abs(x[:, None] - y)
            for x, y in zip(vectors[query_rows].T, vectors[block_rows].T)
        )
        a, b = np.nonzero(
            (distances <= radius + DISTANCE_TOLERANCE)
            & (ids[query_rows, None] < ids[block_rows])
        )
        if len(a):
            yield query_rows[a], block_rows[b], distances[a, b]


def neighbour_bounds(points: np.ndarray, k: int) -> np.ndarray:
    """Bound each point's ``k``-th neighbour distance using its own block; infinite if the block is too small."""
    bounds = np.full(len(points), np.inf)
    for _, block in group_by_cell(
        np.arange(len(points)), KDTree.fit(points, _block_size(k)).home(points)
    ):
        if len(block) >= k:
            bounds[block] = _kth_distance(
                *_squared_distances(points[block], points[block]), k
            )
    return bounds


def find_k_nearest(
    queries: np.ndarray,
    bounds: np.ndarray,
    points: np.ndarray,
    k: int,
    radius_factor: float,
) -> Matches:
    """Return query indices, point indices and Euclidean distances for each query's ``k`` nearest within its bound.

    Uses the same blocks as :func:`neighbour_bounds`, so the block that produced a bound is always searched.
    Ties are broken by the lowest point index.
    """
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for rows, block in _iter_candidate_blocks(
        queries, radius_factor * bounds + DISTANCE_TOLERANCE, points, 2, _block_size(k)
    ):
        squared, error = _squared_distances(queries[rows], points[block])
        limit = (
            bounds[rows]
            if len(block) <= k
            else np.minimum(bounds[rows], _kth_distance(squared, error, k))
        )
        a, b = np.nonzero(
            squared <= ((limit + DISTANCE_TOLERANCE) ** 2 + error)[:, None]
        )
        a, b = rows[a], block[b]
        matches.append(
            _keep_nearest(a, b, np.linalg.norm(queries[a] - points[b], axis=1), k)
        )
    return _keep_nearest(*map(np.concatenate, zip(*matches)), k)


def _block_size(k: int) -> int:
    return max(BLOCK_POINTS, 4 * k)


def _iter_candidate_blocks(
    queries: np.ndarray,
    radii: np.ndarray,
    points: np.ndarray,
    norm: int,
    block_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query indices with the point indices of a block, covering every pair within the query's radius."""
    tree = KDTree.fit(points, block_size)
    rows_by_block = dict(group_by_cell(np.arange(len(points)), tree.home(points)))
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        for block, rows in group_by_cell(
            *tree.within(queries[batch], radii[batch], norm)
        ):
            # A block can exceed block_size only if all its vectors are identical.
            for offset in range(0, len(rows_by_block[block]), block_size):
                yield start + rows, rows_by_block[block][offset : offset + block_size]


def _squared_distances(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute pairwise squared distances with one matrix product, plus a rounding error bound per row."""
    a, b = a - b[0], b - b[0]
    a_squared = (a * a).sum(axis=1)
    b_squared = (b * b).sum(axis=1)
    return a @ (-2 * b.T) + b_squared + a_squared[:, None], 1e-13 * (
        a_squared + b_squared.max()
    )


def _kth_distance(squared: np.ndarray, error: np.ndarray, k: int) -> np.ndarray:
    return np.sqrt(np.partition(squared, k - 1, axis=1)[:, k - 1].clip(0) + error)


def _keep_nearest(
    a: np.ndarray, b: np.ndarray, distances: np.ndarray, k: int
) -> Matches:
    """Keep the top ``k`` matches for each ``a``, ordered by rounded distance and then by ``b``."""
    order = np.lexsort((b, np.floor(distances * 10.0**DECIMALS + 0.5), a))
    rank = np.arange(len(order)) - np.searchsorted(a[order], a[order])
    top_k = order[rank < k]
    return a[top_k], b[top_k], distances[top_k]
