"""Helpers that load query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.models.predictors import Predictor, from_predictions
from footfall.operators.dictionary import extract_valid_predictions, with_guesses
from footfall.operators.profiles import filter_valid_profiles, with_genre
from footfall.plans.warehouse import DOCUMENT_KEY_FIELDS, Warehouse
from footfall.scratch import new_scratch_path
from footfall.sources.datasets import read_table, table_path
from footfall.sources.dictionary import read_dictionary


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bronze texts, including duplicates."""
    return read_table(spark, data_dir, "bronze_texts")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned texts and stress strings from silver, including duplicates."""
    return read_table(spark, data_dir, "silver_texts")


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gold table, including duplicates and rows with invalid rates."""
    return read_table(spark, data_dir, "gold_profiles")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually curated genre labels."""
    return read_table(spark, data_dir, "genre_labels")


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated gold profiles whose rates are all finite."""
    return filter_valid_profiles(gold(spark, data_dir))


def read_profiles_with_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the profiles joined with their genre, defaulting to ``unlabelled``."""
    return with_genre(read_profiles(spark, data_dir), read_labels(spark, data_dir))


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the supplied stress dictionary."""
    return read_dictionary(spark, table_path(data_dir, "stress_dictionary"))


def guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid predictions from the external predictor's output."""
    return extract_valid_predictions(read_table(spark, data_dir, "predictor_lines"))


def read_dictionary_with_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the supplied dictionary with the external predictions as a fallback."""
    return with_guesses(dictionary(spark, data_dir), guesses(spark, data_dir))


def load_external_predictor(spark: SparkSession, data_dir: str) -> Predictor:
    """Return a predictor that replays the external predictor's recorded output."""
    return from_predictions(guesses(spark, data_dir))


def create_warehouse(
    spark: SparkSession, data_dir: str, key_fields: str = DOCUMENT_KEY_FIELDS
) -> Warehouse:
    """Create a scratch warehouse with a copy of the supplied dictionary and empty silver and gold tables."""
    warehouse = Warehouse.under(spark, new_scratch_path(spark, "warehouse"), key_fields)
    warehouse.dictionary.append(dictionary(spark, data_dir))
    return warehouse
