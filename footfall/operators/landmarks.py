"""Deterministic, weighted, bounded-size samples of the distinct ``features`` vectors of profiles.

Uses priority sampling (Duffield, Lund and Thorup, 2007), with an importance weight that grows with a vector's
document count and its squared distance from the mean (Bachem, Lucic and Krause, 2018). A heavily duplicated
vector is always sampled, but only once, as is an isolated outlier that would dominate any squared error.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    desc,
    lit,
    log2,
    rint,
    shiftrightunsigned,
    struct,
    try_divide,
    var_pop,
    xxhash64,
)

from footfall.functions.meter import FEET
from footfall.functions.vectors import squared_euclidean, sum_columns
from footfall.operators.cells import as_matrix


def sample_landmarks(
    points: DataFrame, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``sample_size`` vectors and their weights, the estimated number of documents each represents."""
    vectors = (
        points.groupBy("features")
        .count()
        .withColumn("cloud", points.agg(_mean_and_variance()).scalar())
    )
    candidates = (
        _with_priority(vectors)
        .orderBy(*_priority_order())
        .limit(sample_size + 1)
        .toArrow()
    )
    if not len(candidates):
        return np.empty((0, 0)), np.empty(0)
    # The highest excluded priority determines each sampled vector's inclusion probability.
    threshold = (
        candidates["priority"][sample_size].as_py()
        if len(candidates) > sample_size
        else 0.0
    )
    sample = candidates.slice(0, sample_size)
    inverse_probability = np.maximum(threshold / sample["importance"].to_numpy(), 1)
    return (
        as_matrix(sample["features"]),
        sample["count"].to_numpy() * inverse_probability,
    )


def _array_elements(array_col: str) -> list[Column]:
    return [col(array_col)[index] for index in range(len(FEET))]


def _mean_and_variance() -> Column:
    rates = _array_elements("features")
    variance = sum_columns(map(var_pop, rates))
    return struct(
        array(*map(avg, rates)).alias("mean"), variance.alias("variance")
    ).alias("cloud")


def _with_priority(vectors: DataFrame) -> DataFrame:
    outlier_score = try_divide(
        squared_euclidean(_array_elements("features"), _array_elements("cloud.mean")),
        "cloud.variance",
    )
    # Round to a power of two so that floating-point error in the mean does not change the sample.
    factor = F.pow(2, rint(log2(1 + coalesce(outlier_score, lit(0.0)))))
    uniform = (shiftrightunsigned(xxhash64("features"), 11) + 1) / 2.0**53
    weighted_df = vectors.withColumn("importance", col("count") * factor).drop("cloud")
    return weighted_df.withColumn("priority", col("importance") / uniform)


def _priority_order() -> list[Column]:
    return [desc("priority"), asc("features")]
