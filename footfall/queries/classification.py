"""Rhythm clustering and genre classification queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.models.clusters import cluster
from footfall.models.genres import GenreModel, VerseModel, data_split, verse_features
from footfall.operators.profiles import deduplicate_documents, with_genre
from footfall.queries import inputs
from footfall.scratch import materialize


def cluster_profiles(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Assign each text to one of ``k`` rhythm clusters and return its distance to the centroid."""
    return cluster(inputs.read_profiles(spark, data_dir), k)


def genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the five foot rates of 80% of the labelled texts and predict a genre for every text."""
    texts = with_genre(
        inputs.read_profiles(spark, data_dir),
        inputs.read_labels(spark, data_dir),
        default=None,
    )
    texts = texts.select("*", data_split("genre"))
    model = GenreModel.fit(texts.filter(col("data_split") == "train"))
    return model.predict(texts).select(
        "doc_id", "data_split", "genre", "predicted_genre"
    )


def verse_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a poetry classifier on features of the full stress strings and score every silver text."""
    texts = with_genre(
        deduplicate_documents(inputs.silver(spark, data_dir)),
        inputs.read_labels(spark, data_dir),
        None,
    )
    texts = texts.withColumn("is_poetry", col("genre") == "poetry")
    texts = materialize(
        texts.select(
            "doc_id",
            data_split("is_poetry"),
            "is_poetry",
            verse_features("stress").alias("features"),
        )
    )
    model = VerseModel.fit(texts.filter(col("data_split") == "train"))
    return texts.withColumn("score", model.score()).drop("features")
