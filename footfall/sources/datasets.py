"""Read input tables, stored as ``<name>.parquet`` in a data directory, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.meter import FEET

RATE_FIELDS = ", ".join(f"{foot} DOUBLE" for foot in FEET)

SCHEMAS = {
    "uploads": "upload_id BIGINT, file_name STRING, content_type STRING, body STRING, received_at TIMESTAMP",
    "bronze_texts": "doc_id BIGINT, batch_id STRING, file_path STRING, text STRING, stored_at TIMESTAMP",
    "pronunciations": "headword STRING, phonemes ARRAY<STRING>",
    "predictor_lines": "line_id BIGINT, line STRING",
    "silver_texts": "doc_id BIGINT, batch_id STRING, file_path STRING, text STRING, stress STRING",
    "gold_profiles": f"doc_id BIGINT, batch_id STRING, title STRING, {RATE_FIELDS}",
    "genre_labels": "doc_id BIGINT, genre STRING",
    "online_works": "page_id BIGINT, url STRING, html STRING",
    "json_feed": "record_id BIGINT, line STRING",
    "documents": "doc_id BIGINT, source STRING, text STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored, without deduplication."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
