"""Queries that embed text profiles in two dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.maps import Projection, embed, embed_groups, project
from footfall.operators.profiles import filter_valid_profiles
from footfall.operators.rhythm import compute_profiles
from footfall.queries import inputs
from footfall.scratch import new_scratch_path
from footfall.sources.catalog import publish
from footfall.sources.datasets import table_path


def similarity_map(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Embed the profiles of a published gold ``table`` in 2D by Euclidean distance, including their titles.

    By default, the profiles in ``data_dir`` are published as ``gold_profiles`` and used as the input.
    """
    if table is None:
        table = "gold_profiles"
        publish(spark, table, table_path(data_dir, table))
    return embed(filter_valid_profiles(spark.table(table)), "euclidean").select(
        "doc_id", "title", "x", "y"
    )


def embed_manhattan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed all profiles in 2D by Manhattan distance."""
    return embed(inputs.read_profiles(spark, data_dir), "manhattan").select(
        "doc_id", "x", "y"
    )


def embed_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed all profiles with classical MDS, projecting them onto the first two principal components."""
    profiles = inputs.read_profiles(spark, data_dir)
    return project(profiles, Projection.fit(profiles))


def place_new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a projection on gold, then apply it to the silver texts without changing existing coordinates."""
    projection = Projection.fit(inputs.read_profiles(spark, data_dir))
    if projection is not None:
        path = new_scratch_path(spark, "map")
        projection.save(spark, path)
        projection = Projection.load(spark, path)
    return project(
        filter_valid_profiles(compute_profiles(inputs.silver(spark, data_dir))),
        projection,
    )


def batch_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a separate 2D embedding for each upload batch, including titles."""
    return embed_groups(inputs.read_profiles(spark, data_dir), "batch_id")
