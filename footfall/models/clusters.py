"""K-means clustering of rhythm profiles. Results are independent of input partitioning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
)

from footfall.functions.meter import FEET
from footfall.functions.vectors import euclidean, get_rate_columns
from footfall.operators.landmarks import sample_landmarks
from footfall.operators.profiles import with_features
from footfall.scratch import materialize

INIT_SAMPLE_SIZE = 2048
INIT_ATTEMPTS = 6
MAX_ITERATIONS = 100

# Stop iterating once less than this fraction of the profiles would be reassigned.
CONVERGENCE_TOLERANCE = 0.01


def cluster(profiles: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Cluster profiles and return ``doc_id``, ``cluster_id`` and the ``distance`` to the cluster's mean.

    Centroids are initialized from the best of several runs on a bounded weighted sample. Lloyd's algorithm then runs
    on all profiles, with one aggregation per iteration. Clusters are numbered from 1 in order of minimum ``doc_id``.
    """
    profiles = materialize(profiles.select("doc_id", *FEET))
    vectors, weights = sample_landmarks(with_features(profiles), INIT_SAMPLE_SIZE)
    if not len(vectors):
        return profiles.select(
            "doc_id", lit(1).alias("cluster_id"), lit(0.0).alias("distance")
        )
    rng = np.random.default_rng(seed)
    attempts = [
        _run_local_kmeans(vectors, weights, min(k, len(vectors)), rng)
        for _ in range(INIT_ATTEMPTS)
    ]
    centroids = min(attempts, key=lambda attempt: attempt[0])[1]

    means, min_ids, _ = _update_centroids(profiles, centroids, centroids)
    for _ in range(MAX_ITERATIONS):
        next_means, next_min_ids, reassigned_fraction = _update_centroids(
            profiles, means, centroids
        )
        if reassigned_fraction < CONVERGENCE_TOLERANCE or len(next_means) < len(means):
            break
        centroids, means, min_ids = means, next_means, next_min_ids

    cluster_ids = (np.argsort(np.argsort(min_ids)) + 1).tolist()
    cluster_mean = [lit(values)[col("index")] for values in means.T.tolist()]
    return profiles.withColumn("index", _nearest(centroids)).select(
        "doc_id",
        lit(cluster_ids)[col("index")].alias("cluster_id"),
        euclidean(get_rate_columns(), cluster_mean).alias("distance"),
    )


def _nearest(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to each row's rates."""
    squared_distance_exprs = [
        " + ".join(
            f"({foot} - {value!r}D) * ({foot} - {value!r}D)"
            for foot, value in zip(FEET, centroid)
        )
        for centroid in centroids.tolist()
    ]
    distances = array(*map(expr, squared_distance_exprs))
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _update_centroids(
    profiles: DataFrame, centroids: np.ndarray, previous: np.ndarray
) -> tuple[np.ndarray, list[int], float]:
    """Assign profiles to ``centroids`` and recompute the cluster means.

    Return each cluster's mean and minimum ``doc_id``, and the fraction of rows whose assignment differs under the
    ``previous`` centroids.
    """
    cluster_stats = sorted(
        profiles.withColumns(
            {"index": _nearest(centroids), "earlier": _nearest(previous)}
        )
        .groupBy("index")
        .agg(
            array(*map(avg, FEET)),
            F.min("doc_id"),
            count("*"),
            count_if(col("index") != col("earlier")),
        )
        .collect()
    )
    _, means, min_ids, sizes, n_reassigned = zip(*cluster_stats)
    return np.array(means), list(min_ids), sum(n_reassigned) / sum(sizes)


def _run_local_kmeans(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on distinct vectors and return the cost and centroids. No cluster is left empty."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (column[:, None] - values) ** 2
            for column, values in zip(vectors.T, centroids.T)
        )

    centroids, init_weights = vectors[:0], weights
    for _ in range(k):
        centroids = np.vstack(
            [
                centroids,
                vectors[rng.choice(len(vectors), p=init_weights / init_weights.sum())],
            ]
        )
        init_weights = weights * squared_distances(centroids).min(axis=1)
    assignments = squared_distances(centroids).argmin(axis=1)
    for _ in range(MAX_ITERATIONS):
        member_weights = (assignments == np.arange(k)[:, None]) * weights
        means = member_weights @ vectors / member_weights.sum(axis=1)[:, None]
        previous = assignments
        assignments = squared_distances(means).argmin(axis=1)
        if len(np.unique(assignments)) < k:
            break
        centroids = means
        if np.array_equal(previous, assignments):
            break
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids
