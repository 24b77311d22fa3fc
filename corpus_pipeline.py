"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``documents``, ``labels``
and ``benchmark``. Every stage except the last preserves the input columns, regardless of their names, and empty input
produces empty output. Nulls in columns other than ``text`` never affect filtering, except that a null ``doc_id`` sorts
last.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, coalesce, col, lit, size, struct, when

from footfall.llm.corpus import filter_documents, read_table
from footfall.llm.decontamination import find_contamination
from footfall.llm.line_dedup import drop_recurring_lines
from footfall.llm.packing import tokenize_and_chunk, pack
from footfall.llm.queries import toxicity_model
from footfall.llm.simhash import drop_near_duplicates
from footfall.llm.staging import materialize
from footfall.llm.toxicity import score_toxicity
from footfall.scratch import new_scratch_path
from footfall.session import repartition_if_small


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    annotate = partial(score_toxicity, model=toxicity_model(spark, sf_dir))
    return filter_documents(
        docs, annotate, (col("predicted") == 0) | (coalesce("text", lit("")) == "")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each recurring line template only in its first document, and recompute ``n_chars``.

    Documents left with only whitespace are dropped. Texts that were already null or blank are kept.
    """
    cleaned = drop_recurring_lines(
        docs.select(struct("*").alias("row"), "doc_id", "text"), keep_first=True
    )
    is_unchanged = size("dropped_lines") == 0
    filtered = cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(char_length("text"))
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    return filtered.select(
        [
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ``doc_id`` in each SimHash group.

    Duplicate rows are grouped together, as are all texts with no words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word window from any benchmark item. Null and empty texts are kept."""
    annotate = partial(
        find_contamination, benchmark=read_table(spark, sf_dir, "benchmark")
    )
    return filter_documents(docs, annotate, col("n_hit") == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and packed position. Null text is treated as empty."""
    return pack(tokenize_and_chunk(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next stage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(
            stage(spark, repartition_if_small(docs), sf_dir), f"{scratch_dir}/{name}"
        )
    return docs
