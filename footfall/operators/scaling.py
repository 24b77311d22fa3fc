"""NumPy routines for multidimensional scaling (MDS) on a bounded set of landmarks or one batch of rows."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

NORMS = {"manhattan": 1, "euclidean": 2}

MAX_FIT_ITERATIONS = 100
FIT_TOLERANCE = 1e-4
TRANSFORM_ITERATIONS = 12
BATCH_ROWS = 256

# A step can go up to twice as far as the majorization minimum without increasing the loss.
RELAXATION_FACTOR = 1.6


def principal_axes(covariance: np.ndarray) -> np.ndarray:
    """Return the two leading unit eigenvectors as columns, each signed so its largest component is positive."""
    axes = np.linalg.eigh(covariance)[1][:, [-1, -2]]
    return axes * np.sign(axes[np.abs(axes).argmax(axis=0), [0, 1]])


def quantize_vectors(
    vectors: np.ndarray, weights: np.ndarray, max_centroids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce weighted vectors to at most ``max_centroids`` weighted centroids, or to the distinct vectors if they fit.

    The cell with the largest squared error is split repeatedly, so an isolated outlier soon gets its own cell,
    and a tight cluster uses few cells regardless of its size.
    """
    vectors, inverse_indices = np.unique(vectors, axis=0, return_inverse=True)
    weights = np.bincount(inverse_indices, weights)
    if len(vectors) <= max_centroids:
        return vectors, weights

    def build_cell(members: np.ndarray) -> tuple:
        cell_vectors = vectors[members]
        cell_weights = weights[members]
        mean = cell_weights @ cell_vectors / cell_weights.sum()
        errors = cell_weights @ (cell_vectors - mean) ** 2
        above_mean = cell_vectors[:, errors.argmax()] > mean[errors.argmax()]
        return (
            -errors.sum() if 0 < above_mean.sum() < len(above_mean) else 0.0,
            members[0],
            members,
            above_mean,
            mean,
        )

    cells = [build_cell(np.arange(len(vectors)))]
    while len(cells) < max_centroids and cells[0][0] < 0:
        _, _, members, above_mean, _ = heapq.heappop(cells)
        heapq.heappush(cells, build_cell(members[above_mean]))
        heapq.heappush(cells, build_cell(members[~above_mean]))
    return np.array([mean for *_, mean in cells]), np.array(
        [weights[members].sum() for _, _, members, *_ in cells]
    )


@dataclass(frozen=True)
class LandmarkMap:
    """Weighted landmark vectors with fitted 2D positions, used to embed other vectors independently of each other."""

    vectors: np.ndarray
    weights: np.ndarray
    places: np.ndarray
    norm: int

    @classmethod
    def fit(cls, vectors: np.ndarray, weights: np.ndarray, norm: int) -> LandmarkMap:
        """Initialize with PCA and run SMACOF iterations (de Leeuw, 1977), which never increase the loss."""
        weights = weights / weights.sum()
        centred = vectors - weights @ vectors
        positions = centred @ principal_axes((centred.T * weights) @ centred)
        target_distances = _pairwise_distances(vectors, vectors, norm)
        loss = np.inf
        for _ in range(MAX_FIT_ITERATIONS):
            current_distances = _pairwise_distances(positions, positions, 2)
            loss, previous_loss = (
                weights @ (current_distances - target_distances) ** 2 @ weights,
                loss,
            )
            if loss >= (1 - FIT_TOLERANCE) * previous_loss:
                break
            positions = _step(
                positions, positions, weights, target_distances, current_distances
            )
        return cls(vectors, weights, positions, norm)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Embed each vector in 2D, reusing an identical landmark's position or optimizing with the landmarks fixed."""
        embedding = np.empty((len(vectors), 2))
        for start in range(0, len(vectors), BATCH_ROWS):
            target_distances = _pairwise_distances(
                vectors[start : start + BATCH_ROWS], self.vectors, self.norm
            )
            nearest = target_distances.argmin(axis=1)
            unmatched = np.flatnonzero(target_distances.min(axis=1))
            embedding[start : start + BATCH_ROWS] = self.places[nearest]
            if len(unmatched):
                positions = self._first_guess(
                    vectors[start + unmatched], nearest[unmatched]
                )
                target_distances = target_distances[unmatched]
                for _ in range(TRANSFORM_ITERATIONS):
                    positions = _step(
                        positions,
                        self.places,
                        self.weights,
                        target_distances,
                        _pairwise_distances(positions, self.places, 2),
                    )
                embedding[start + unmatched] = positions
        return embedding

    def _first_guess(self, vectors: np.ndarray, nearest: np.ndarray) -> np.ndarray:
        """Return the nearest landmark's position plus a least-squares linear offset. This is exact for planar data."""
        coefficients = np.linalg.lstsq(
            self.vectors - self.weights @ self.vectors, self.places, rcond=1e-9
        )[0]
        return self.places[nearest] + np.einsum(
            "ij,jk->ik", vectors - self.vectors[nearest], coefficients
        )


def _pairwise_distances(a: np.ndarray, b: np.ndarray, norm: int) -> np.ndarray:
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        difference = x[:, None] - y
        total += np.abs(difference) if norm == 1 else difference * difference
    return total if norm == 1 else np.sqrt(total)


def _step(
    positions: np.ndarray,
    anchors: np.ndarray,
    weights: np.ndarray,
    target_distances: np.ndarray,
    current_distances: np.ndarray,
) -> np.ndarray:
    """Apply one over-relaxed SMACOF update, moving each position toward its Guttman transform against the anchors."""
    ratios = np.divide(
        target_distances * weights,
        current_distances,
        out=np.zeros_like(current_distances),
        where=current_distances > 1e-12,
    )
    transformed = (
        weights @ anchors
        + ratios.sum(axis=1)[:, None] * positions
        - np.einsum("ij,kj->ik", ratios, anchors.T.copy())
    )
    return positions + RELAXATION_FACTOR * (transformed - positions)
