"""Training corpus schemas and helpers for reading, joining and filtering documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from footfall.sources.datasets import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

MAX_ID = (1 << 63) - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Check whether a document is in the 25% holdout split excluded from training. False if ``doc_id`` is null."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_key() -> Column:
    """Build a non-null join key that sorts by ``doc_id`` with nulls last and is shared only by duplicate rows."""
    return struct(
        coalesce("doc_id", lit(MAX_ID)).alias("id"), xxhash64("text").alias("check")
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    return "_" * (max(map(len, df.columns)) + 1)


def join_document_attributes(documents: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join ``attributes``, which must have at most one row per document key in its ``document`` column."""
    join_key = unused_column_name(documents)
    keyed = documents.withColumn(join_key, document_key()).drop(
        *attributes.drop("document").columns
    )
    return keyed.join(
        attributes.withColumnRenamed("document", join_key), join_key, "left"
    ).drop(join_key)


def text_bytes(text: Column | str = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def filter_documents(
    documents: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter documents on the columns added by ``annotate``, returning the original columns unchanged."""
    annotated = annotate(documents.select(struct("*").alias("row"), "text"))
    return annotated.filter(condition).select("row.*")
