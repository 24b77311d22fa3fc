"""Vocabulary statistics and dictionary coverage for a corpus.

A token is *unknown* if it is not a line marker and neither its ``raw`` form nor its ``word`` is in the dictionary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    row_number,
    size,
    sort_array,
    try_divide,
    when,
)

from footfall.functions.names import batch_day, batch_month
from footfall.functions.text import strip_edge_apostrophes, is_full_match, tokens_of
from footfall.functions.vectors import sum_columns
from footfall.operators.dictionary import find_conflicts
from footfall.operators.joins import SizedDataFrame, lookup_join
from footfall.operators.ordering import with_running_sums
from footfall.operators.scansion import (
    DOCUMENT_KEY,
    explode_tokens,
    look_up_tokens,
    tokenize,
)
from footfall.scratch import materialize, materialize_with_metrics
from footfall.session import repartition_if_small

# A HyperLogLog sketch with 2**14 registers estimates a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14


def find_unknown_tokens(
    documents: DataFrame, dictionary: DataFrame, key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Return every occurrence of an unknown word, with its ``pos``, ``raw`` and ``word``."""
    tokens = look_up_tokens(documents, dictionary, lambda df: tokenize(df, key))
    return tokens.filter(col("resolved_by") == "unresolved").drop(
        "stress", "resolved_by"
    )


def find_unknown_words(
    documents: DataFrame, dictionary: DataFrame | SizedDataFrame
) -> DataFrame:
    """Return each distinct unknown ``word`` with the earliest ``batch_id`` in which it is unresolved."""
    unknown_tokens = look_up_tokens(
        repartition_if_small(documents), dictionary, _distinct_tokens
    ).filter(col("resolved_by") == "unresolved")
    return unknown_tokens.groupBy("word").agg(F.min("batch_id").alias("batch_id"))


def collect_unknown_words_per_document(
    documents: DataFrame,
    dictionary: DataFrame,
    min_words: int = 1,
    key: Sequence[str] = DOCUMENT_KEY,
) -> DataFrame:
    """Return the sorted, distinct unknown ``words`` and ``n_words`` for documents with at least ``min_words``."""
    return (
        find_unknown_tokens(documents, dictionary, key)
        .groupBy(*key)
        .agg(sort_array(collect_set("word")).alias("words"))
        .withColumn("n_words", size("words"))
        .filter(col("n_words") >= min_words)
    )


def rank_unknown_words(
    documents: DataFrame, dictionary: DataFrame, k: int = 100
) -> DataFrame:
    """Return the ``k`` most frequent unknown words, with their cumulative share of all unknown tokens."""
    usage, n_unknown = materialize_with_metrics(
        _count_word_usage(find_unknown_tokens(documents, dictionary)), F.sum("n_tokens")
    )
    sort_order = [desc("n_tokens"), "word"]
    rank_window = Window.orderBy(*sort_order)
    return (
        usage.orderBy(*sort_order)
        .limit(k)
        .select(
            row_number().over(rank_window).alias("word_rank"),
            "word",
            "n_tokens",
            "n_docs",
            (F.sum("n_tokens").over(rank_window) / n_unknown).alias("cumulative_share"),
        )
    )


def count_conflict_usage(documents: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return words with conflicting stresses and their token and document counts, ``n_tokens`` and ``n_docs``."""
    conflicts = find_conflicts(dictionary)
    raw, word = col("raw"), col("word")
    word_forms = when(raw == word, array(word)).otherwise(array(raw, word))
    occurrences = tokenize(documents).select(
        "doc_id", explode(word_forms).alias("word")
    )
    usage = _count_word_usage(
        lookup_join(occurrences, conflicts.select("word"), ["word"], "inner")
    )
    return conflicts.join(usage, "word", "left").fillna(0, ["n_tokens", "n_docs"])


def compute_coverage(documents: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each batch's token count per resolution rule and the fraction of tokens the dictionary covers."""
    rules = ["exact", "bare", "guess", "unresolved"]
    count_cols = [f"n_{rule}" for rule in rules]
    resolved_by = col("resolved_by")
    batch_counts = (
        look_up_tokens(documents, dictionary)
        .groupBy(
            "batch_id", when(resolved_by == "unresolved", col("word")).alias("missing")
        )
        .agg(
            *[
                count_if(resolved_by == rule).alias(name)
                for rule, name in zip(rules, count_cols)
            ]
        )
        .groupBy("batch_id")
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            count("missing").alias("unresolved_words"),
        )
    )
    coverage = try_divide(
        col("n_exact") + col("n_bare"), sum_columns(map(col, count_cols))
    )
    return (
        documents.groupBy("batch_id")
        .agg(count_distinct("doc_id").alias("n_docs"))
        .join(batch_counts, "batch_id", "left")
        .fillna(0)
        .withColumn("coverage", coverage)
    )


def compute_daily_growth(documents: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the words and unknown words first seen on each batch day, with running totals."""
    resolved_by = col("resolved_by")
    day = batch_day()
    events = ["new_words", "new_unknown"]
    first_seen = (
        look_up_tokens(repartition_if_small(documents), dictionary, _distinct_tokens)
        .filter(resolved_by != "marker")
        .groupBy("word")
        .agg(
            F.min(day).alias("new_words"),
            F.min(when(resolved_by == "unresolved", day)).alias("new_unknown"),
        )
        .unpivot([], events, "event", "batch_day")
        .filter(isnotnull("batch_day"))
    )
    daily_counts = (
        first_seen.unionByName(
            documents.select(lit("document").alias("event"), day.alias("batch_day"))
        )
        .groupBy("batch_day")
        .agg(*[count_if(col("event") == event).alias(event) for event in events])
    )
    return with_running_sums(
        daily_counts,
        [],
        ["batch_day"],
        {"total_words": col("new_words"), "total_unknown": col("new_unknown")},
    )


def estimate_size(documents: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Estimate the number of distinct words and unknown words per batch month, and overall in the ``all`` row.

    Only HyperLogLog sketches are shuffled, and the overall estimate comes from the union of the monthly sketches.
    """
    resolved_by = col("resolved_by")
    monthly = materialize(
        look_up_tokens(
            repartition_if_small(documents).withColumn("batch_month", batch_month()),
            dictionary,
            _tokenize_without_dedup,
        )
        .filter(resolved_by != "marker")
        .groupBy("batch_month")
        .agg(
            hll_sketch_agg("word", SKETCH_BITS).alias("n_words"),
            hll_sketch_agg(
                when(resolved_by == "unresolved", col("word")), SKETCH_BITS
            ).alias("n_unknown"),
        )
    )
    sketch_cols = ["n_words", "n_unknown"]
    overall = monthly.agg(
        lit("all").alias("batch_month"),
        *[hll_union_agg(name).alias(name) for name in sketch_cols],
    )
    estimates = [hll_sketch_estimate(name).alias(name) for name in sketch_cols]
    return monthly.unionByName(overall).select("batch_month", *estimates)


def _tokenize_without_dedup(documents: DataFrame) -> DataFrame:
    """Tokenize without the deduplication shuffle, for queries whose results are unaffected by duplicates."""
    return explode_tokens(documents, tokens_of("text"))


def _distinct_tokens(documents: DataFrame) -> DataFrame:
    """Return distinct tokens with their minimum ``batch_id``, so that only the vocabulary is joined to the dictionary.

    Spark uses hash aggregation for a numeric min but sort aggregation for a string min, so well-formed batch ids
    are compared as numbers. Malformed ids stay in the grouping key and get separate rows.
    """
    is_well_formed = is_full_match("batch_id", "[1-9][0-9]{13}")
    batch_id = col("batch_id")
    with_numeric_ids = documents.select(
        when(is_well_formed, batch_id.try_cast("bigint")).alias("number"),
        when(~is_well_formed, batch_id).alias("batch_id"),
        "text",
    )
    return (
        _tokenize_without_dedup(with_numeric_ids)
        .groupBy("raw", "batch_id")
        .agg(F.min("number").cast("string").alias("least"))
        .select(
            "raw",
            strip_edge_apostrophes(col("raw")).alias("word"),
            coalesce("batch_id", "least").alias("batch_id"),
        )
    )


def _count_word_usage(tokens: DataFrame) -> DataFrame:
    """Return ``n_tokens`` and ``n_docs`` per word, pre-aggregating by document to limit skew from frequent words."""
    per_document = tokens.groupBy("doc_id", "word").count()
    return per_document.groupBy("word").agg(
        F.sum("count").alias("n_tokens"), count("*").alias("n_docs")
    )
