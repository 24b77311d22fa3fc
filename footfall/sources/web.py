"""Literature fetched from the web. Page DataFrames have ``page_id``, ``url`` and ``html`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, regexp_count, struct

from footfall.functions.markup import html_to_text


def extract_page_texts(pages_df: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with its extracted ``text`` and add ``n_lines``."""
    n_lines = coalesce(regexp_count("text", lit(r"[^\n]+")), lit(0))
    return (
        pages_df.withColumn("text", html_to_text("html"))
        .drop("html")
        .withColumn("n_lines", n_lines)
    )


def get_latest_fetches(pages_df: DataFrame) -> DataFrame:
    """Return the fetch with the highest ``page_id`` for each URL, even if it returned no HTML."""
    latest = max_by(struct("page_id", "html"), "page_id").alias("latest")
    return (
        pages_df.groupBy("url")
        .agg(latest)
        .select("latest.page_id", "url", "latest.html")
    )


def as_documents(pages_df: DataFrame, batch_id: str) -> DataFrame:
    """Convert the latest fetch of each URL to a document in the given batch, using ``page_id`` as ``doc_id``."""
    return get_latest_fetches(pages_df).select(
        col("page_id").alias("doc_id"),
        lit(batch_id).alias("batch_id"),
        col("url").alias("file_path"),
        html_to_text("html").alias("text"),
    )
