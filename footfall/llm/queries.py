"""Queries that run each corpus operator on a full table in a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lower, lpad, sha2, size

from footfall.llm.corpus import held_out, read_table
from footfall.llm.decontamination import find_contamination
from footfall.llm.exact_dedup import find_exact_duplicates
from footfall.llm.language import fit_languages, identify_languages
from footfall.llm.line_dedup import drop_recurring_lines
from footfall.llm.main_text import extract_main_text
from footfall.llm.packing import tokenize_and_chunk, pack
from footfall.llm.sharding import write_shards
from footfall.llm.simhash import find_near_duplicates
from footfall.llm.suffix_dedup import remove_repeated_substrings
from footfall.llm.toxicity import ToxicityModel, score_toxicity
from footfall.llm.toxicity_training import fit_toxicity
from footfall.scratch import new_scratch_path
from footfall.session import repartition_if_small

TEXT_OWNERS_SQL = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS letters
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY letters ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY letters) AS group_size,
       doc_id = keep_id AS kept,
       sha256(letters) AS text_sha256
FROM bare
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    documents = _read_documents(spark, data_dir)
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "code_bits"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to size-bounded shards and read their shard assignments back from the files."""
    written = write_shards(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "shards")
    )
    return written.select(
        "doc_id", "n_bytes", "shard_id", "shard_prefix", "shard_bytes"
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document chunk in packed sequences of at most 2048 tokens."""
    return pack(tokenize_and_chunk(_read_documents(spark, data_dir)).drop("ids"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return drop_recurring_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_lines", "dropped_lines"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels table, excluding labels of held-out documents."""
    return fit_toxicity(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        size("hits").alias("n_hits"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated substrings of at least 200 bytes, and hash the remaining bytes."""
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate component."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark item, and hash the matching item ids."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    return extract_main_text(repartition_if_small(read_table(spark, data_dir, "pages")))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))
