"""Two-dimensional embeddings in which distance reflects difference in rhythm."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    floor,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from footfall.functions.vectors import get_rate_columns, sum_columns
from footfall.operators.cells import as_matrix
from footfall.operators.joins import lookup_join
from footfall.operators.profiles import with_features
from footfall.operators.scaling import (
    NORMS,
    LandmarkMap,
    quantize_vectors,
    principal_axes,
)
from footfall.operators.statistics import covariance_matrix, moment_aggregates
from footfall.scratch import materialize, materialize_with_metrics
from footfall.session import get_shuffle_partitions

DEFAULT_NUM_LANDMARKS = 384
PARCEL_ROWS = 1024
MERGED_AT_ONCE = 128

_LANDMARKS_SCHEMA = "ARRAY<STRUCT<features: ARRAY<DOUBLE>, weight: DOUBLE>>"
_FITTED_LANDMARKS_SCHEMA = (
    "ARRAY<STRUCT<features: ARRAY<DOUBLE>, weight: DOUBLE, place: ARRAY<DOUBLE>>>"
)


@dataclass(frozen=True)
class Projection:
    """Classical MDS of Euclidean distances, equivalent to projecting onto two principal axes (Gower, 1966)."""

    mean: list[float]
    x_axis: list[float]
    y_axis: list[float]

    @classmethod
    def fit(cls, profiles: DataFrame) -> Projection | None:
        """Fit the projection with a single aggregation; return None if there are no profiles."""
        mean, covariances = profiles.agg(*moment_aggregates()).first()
        if mean[0] is None:
            return None
        return cls(mean, *principal_axes(covariance_matrix(covariances)).T.tolist())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the projection as a one-row Parquet table to a path that does not exist yet."""
        columns = [lit(values).alias(name) for name, values in vars(self).items()]
        spark.range(0, 1, 1, 1).select(*columns).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Projection:
        """Load a saved projection."""
        return cls(**spark.read.parquet(path).first().asDict())

    def coordinates(self) -> list[Column]:
        """Return the ``x`` and ``y`` columns for rows with the five rates. Each row is projected independently."""
        centred = [rate - mean for rate, mean in zip(get_rate_columns(), self.mean)]
        return [
            sum_columns(rate * loading for rate, loading in zip(centred, axis)).alias(
                name
            )
            for name, axis in (("x", self.x_axis), ("y", self.y_axis))
        ]


def project(profiles: DataFrame, projection: Projection | None) -> DataFrame:
    """Apply a fitted projection and return ``doc_id, x, y``; the result is empty if ``projection`` is None."""
    if projection is None:
        return profiles.select(
            "doc_id", lit(0.0).alias("x"), lit(0.0).alias("y")
        ).limit(0)
    return profiles.select("doc_id", *projection.coordinates())


def embed(
    profiles: DataFrame,
    metric: str = "euclidean",
    landmarks: int = DEFAULT_NUM_LANDMARKS,
) -> DataFrame:
    """Replace the rates with centred ``x`` and ``y`` coordinates that approximately preserve ``metric`` distances."""
    return _run_landmark_mds(
        profiles.withColumn("map", lit(0)), "map", metric, landmarks
    ).drop("map")


def embed_groups(
    profiles: DataFrame, by: str = "batch_id", landmarks: int = DEFAULT_NUM_LANDMARKS
) -> DataFrame:
    """Embed each group separately by Euclidean distance: ``doc_id``, the group, ``title`` and zero-centred ``x, y``."""
    return _run_landmark_mds(profiles, by, "euclidean", landmarks).select(
        "doc_id", by, "title", "x", "y"
    )


def _run_landmark_mds(
    profiles: DataFrame, by: str, metric: str, landmarks: int
) -> DataFrame:
    """Run landmark MDS (de Silva and Tenenbaum, 2004) on each group, in linear time and without sampling.

    Each group is split into chunks. Each chunk is quantized to weighted centroids, which are tree-aggregated until
    one set of landmarks remains, so every profile contributes to a landmark's position and weight. MDS is fitted on
    the landmarks, and each chunk's profiles are then positioned relative to them. No task processes more than one
    chunk or ``MERGED_AT_ONCE`` summaries at a time.
    """
    if metric not in NORMS:
        raise ValueError(f"unknown metric {metric!r}; use one of {', '.join(NORMS)}")

    @arrow_udf(_LANDMARKS_SCHEMA)
    def quantize(point_sets: pa.Array) -> pa.Array:
        return _numpy_to_structs(
            [
                quantize_vectors(*_structs_to_numpy(points), landmarks)
                for points in point_sets
            ],
            ["features", "weight"],
        )

    @arrow_udf(_FITTED_LANDMARKS_SCHEMA)
    def fit_landmarks(landmark_sets: pa.Array) -> pa.Array:
        models = (
            LandmarkMap.fit(*_structs_to_numpy(summary), NORMS[metric])
            for summary in landmark_sets
        )
        return _numpy_to_structs(
            [(model.vectors, model.weights, model.places) for model in models],
            ["features", "weight", "place"],
        )

    @arrow_udf("ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>")
    def embed_chunks(chunks: pa.Array, fitted_landmarks: pa.Array) -> pa.Array:
        models = (
            LandmarkMap(*_structs_to_numpy(structs), NORMS[metric])
            for structs in fitted_landmarks
        )
        return _numpy_to_structs(
            [
                model.place(as_matrix(chunk.values)).T
                for model, chunk in zip(models, chunks)
            ],
            ["x", "y"],
        )

    unit_weight_points = transform(
        "members.features", lambda features: struct(features, lit(1.0))
    )
    chunks_df = _chunk_groups(with_features(profiles), by).withColumn(
        "summary", quantize(unit_weight_points)
    )
    chunks_df, max_chunk_id = materialize_with_metrics(chunks_df, F.max("part"))
    summaries = chunks_df.drop("members")
    while max_chunk_id:
        merged = flatten(sort_array(collect_list(struct("part", "summary")))["summary"])
        summaries = summaries.groupBy(
            by, floor(col("part") / MERGED_AT_ONCE).alias("merged_part")
        ).agg(merged)
        summaries = summaries.toDF(by, "part", "summary").withColumn(
            "summary", quantize("summary")
        )
        max_chunk_id //= MERGED_AT_ONCE

    n_partitions = get_shuffle_partitions(profiles.sparkSession)
    models_df = summaries.repartition(n_partitions, by).select(
        by, fit_landmarks("summary").alias("fitted")
    )
    joined_df = lookup_join(chunks_df.select(by, "members"), models_df, [by], "inner")
    joined_df = joined_df.withColumn(
        "places", embed_chunks("members.features", "fitted")
    )
    embedded_df = materialize(
        joined_df.select(by, inline(arrays_zip("members", "places")))
    )
    centres = embedded_df.groupBy(by).agg(
        struct(*[avg(f"places.{axis}").alias(axis) for axis in "xy"]).alias("centre")
    )
    centred = [(col("places")[axis] - col("centre")[axis]).alias(axis) for axis in "xy"]
    return lookup_join(embedded_df, centres, [by], "inner").select(
        by, "members.*", *centred
    )


def _chunk_groups(points: DataFrame, by: str) -> DataFrame:
    """Hash each group into chunks numbered by ``part``, each with about ``PARCEL_ROWS`` ``members`` sorted by id."""
    chunk_counts = (
        points.groupBy(by)
        .agg(ceil(count("*") / PARCEL_ROWS).alias("n_parts"))
        .filter(col("n_parts") > 1)
    )
    chunk_id = pmod(xxhash64("doc_id"), coalesce("n_parts", lit(1)))
    member = struct(
        "doc_id", *[name for name in points.columns if name not in (by, "doc_id")]
    )
    chunked_df = lookup_join(points, chunk_counts, [by]).withColumn("part", chunk_id)
    grouped = chunked_df.repartition(
        get_shuffle_partitions(points.sparkSession), by, "part"
    ).groupBy(by, "part")
    return grouped.agg(sort_array(collect_list(member)).alias("members"))


def _structs_to_numpy(structs: pa.ListScalar) -> list[np.ndarray]:
    """Convert a list of structs to one NumPy array per field: a vector, or a matrix for list-typed fields."""
    return [
        as_matrix(field) if field.type.num_fields else field.to_numpy()
        for field in structs.values.flatten()
    ]


def _numpy_to_structs(rows: list, field_names: list[str]) -> pa.Array:
    """Convert rows of NumPy arrays to Arrow lists of structs; the batched inverse of :func:`_structs_to_numpy`."""
    fields = [np.concatenate(arrays) for arrays in zip(*rows)]
    fields = [pa.array(field.tolist() if field.ndim > 1 else field) for field in fields]
    offsets = np.cumsum([0, *(len(row[0]) for row in rows)])
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, field_names)
    )
