"""Genre classification from rhythm features."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    exp,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    when,
)

from footfall.functions.meter import (
    BARRIER,
    CLASSICAL_FEET,
    FEET,
    normalize_secondary_stress,
    pattern_rate,
)
from footfall.functions.vectors import sum_columns
from footfall.operators.cells import as_matrix
from footfall.operators.joins import get_broadcast_threshold
from footfall.operators.statistics import covariance_matrix, moment_aggregates
from footfall.scratch import materialize, materialize_with_metrics

TEST_EVERY = 5

# Each genre's covariance is shrunk towards the pooled covariance, weighted as this many pseudo-observations.
POOLED_PRIOR_WEIGHT = 10
VARIANCE_FLOOR = 1e-8
GENRE_BYTES = 512
SCORE_BATCH_SIZE = 1 << 20
PREDICTION_SCHEMA = "STRUCT<surprise: DOUBLE, genre: STRING>"

# Verse is characterized by repeated metrical feet, short lines and blank lines between stanzas.
VERSE_PATTERNS = (*CLASSICAL_FEET.values(), BARRIER, 2 * BARRIER)


def data_split(label_col: str) -> Column:
    """Build the ``data_split`` column: ``unlabelled`` for null labels, ``test`` for every fifth id, else ``train``."""
    is_test = col("doc_id") % TEST_EVERY == 0
    return (
        when(isnull(label_col), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
        .alias("data_split")
    )


@dataclass(frozen=True)
class GenreModel:
    """Quadratic discriminant analysis with one Gaussian over the five rates per genre, for any number of genres.

    ``genres`` holds one row of moments per genre, and ``pooled`` is the pooled covariance matrix.
    """

    genres: DataFrame
    n_bytes: int
    pooled: np.ndarray

    @classmethod
    def fit(cls, profiles: DataFrame) -> GenreModel:
        """Fit the model on profiles labelled with a ``genre``, in a single aggregation."""
        genres = profiles.groupBy("genre").agg(
            count("*").alias("n"), *moment_aggregates()
        )
        n_covariances = len(FEET) * (len(FEET) + 1) // 2
        pooled = [
            F.sum(col("n") * col("covariances")[index]) / F.sum("n")
            for index in range(n_covariances)
        ]
        genres, n_bytes, pooled = materialize_with_metrics(
            genres, F.sum(octet_length("genre") + GENRE_BYTES), array(*pooled)
        )
        return cls(genres, n_bytes or 0, covariance_matrix(pooled))

    def predict(self, profiles: DataFrame) -> DataFrame:
        """Add ``predicted_genre``, the most likely genre for each row's rates, or null if the training set was empty.

        Genres are broadcast in as many blocks as the broadcast threshold requires, with one scoring pass per block.
        """
        spark = profiles.sparkSession
        n_blocks = math.ceil(self.n_bytes / get_broadcast_threshold(spark))
        scored = profiles.withColumn("likeliest", lit(None).cast(PREDICTION_SCHEMA))
        for block in range(n_blocks):
            block_genres = self.genres.filter(
                pmod(F.hash("genre"), lit(n_blocks)) == block
            )
            if genres := sorted(block_genres.collect()):
                previous = materialize(scored) if block else scored
                scored = previous.withColumn(
                    "likeliest", least("likeliest", self._likeliest_of(spark, genres))
                )
        return scored.withColumn("predicted_genre", col("likeliest.genre")).drop(
            "likeliest"
        )

    def _likeliest_of(self, spark: SparkSession, genres: list[Row]) -> Column:
        """Return each row's lowest ``surprise`` (unnormalized negative log posterior) and the matching ``genre``."""
        counts = np.array([row.n for row in genres])
        means = np.array([row.mean for row in genres])
        weight = (counts / (counts + POOLED_PRIOR_WEIGHT))[:, None, None]
        shrunk = (
            weight * np.array([covariance_matrix(row.covariances) for row in genres])
            + (1 - weight) * self.pooled
        )
        whitening = np.linalg.inv(
            np.linalg.cholesky(shrunk + VARIANCE_FLOOR * np.eye(len(FEET)))
        )
        constants = -np.log(counts) - np.log(np.einsum("gii->gi", whitening)).sum(
            axis=1
        )
        model_bc = spark.sparkContext.broadcast(
            (pa.array([row.genre for row in genres]), means, whitening, constants)
        )

        @arrow_udf(PREDICTION_SCHEMA)
        def predict_genre(features: pa.Array) -> pa.Array:
            names, centroids, whitenings, offsets = model_bc.value
            min_scores, best_indices = [], []
            for vectors in np.array_split(
                as_matrix(features), 1 + len(features) * len(names) // SCORE_BATCH_SIZE
            ):
                whitened = np.einsum(
                    "gij,ngj->ngi", whitenings, vectors[:, None] - centroids
                )
                scores = (whitened * whitened).sum(axis=2) / 2 + offsets
                min_scores.append(scores.min(axis=1))
                best_indices.append(scores.argmin(axis=1))
            columns = [
                pa.array(np.concatenate(min_scores)),
                names.take(np.concatenate(best_indices)),
            ]
            return pa.StructArray.from_arrays(columns, ["surprise", "genre"])

        return predict_genre(array(*FEET))


def verse_features(stress: Column | str) -> Column:
    """Return the rates of all classical feet and barriers in a stress string as an array, with 0 in place of nulls."""
    return array(
        *[
            coalesce(
                pattern_rate(normalize_secondary_stress(stress), pattern), lit(0.0)
            )
            for pattern in VERSE_PATTERNS
        ]
    )


@dataclass(frozen=True)
class VerseModel:
    """A linear discriminant on :func:`verse_features`, fitted by ridge regression in a single pass."""

    weights: list[float]
    intercept: float

    @classmethod
    def fit(cls, examples: DataFrame) -> VerseModel:
        """Fit the model on ``features`` and ``is_poetry``. If either class is missing, the score is constant."""
        features = array_to_vector(col("features")).alias("features")
        labelled = examples.select(
            features, col("is_poetry").cast("double").alias("label")
        )
        positive_rate = labelled.agg(avg("label")).first()[0]
        if positive_rate in (None, 0.0, 1.0):
            return cls(
                [0.0] * len(VERSE_PATTERNS),
                0.5 if positive_rate is None else positive_rate,
            )
        fitted = LinearRegression(solver="normal", regParam=0.01).fit(labelled)
        return cls(fitted.coefficients.toArray().tolist(), fitted.intercept)

    def score(self) -> Column:
        """Return the estimated probability that a row is poetry, given its ``features``."""
        linear = sum_columns(
            col("features")[index] * weight for index, weight in enumerate(self.weights)
        )
        # Apply a sigmoid that matches the regression line's value and slope at 0.5.
        return 1 / (1 + exp(-4 * (linear + self.intercept - 0.5)))
