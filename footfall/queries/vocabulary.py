"""Dictionary coverage and unknown (out-of-vocabulary) word queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import vocabulary
from footfall.queries import inputs
from footfall.queries.definitions import TEXT_CTES


def filter_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document and position of each unknown token, so that an editor can review it in context."""
    unknown_tokens = vocabulary.find_unknown_tokens(
        inputs.bronze(spark, data_dir), inputs.dictionary(spark, data_dir)
    )
    return unknown_tokens.select("doc_id", "pos", "word")


UNKNOWN_TOKENS_SQL = f"{TEXT_CTES} SELECT doc_id, pos, word FROM unknowns"


def unknown_sets(spark: SparkSession, data_dir: str, min_words: int = 2) -> DataFrame:
    """Collect each document's distinct unknown words as input for a predictor."""
    return vocabulary.collect_unknown_words_per_document(
        inputs.bronze(spark, data_dir), inputs.dictionary(spark, data_dir), min_words
    )


UNKNOWN_SETS_SQL = f"""{TEXT_CTES}
SELECT doc_id, list_sort(list(DISTINCT word)) AS words, CAST(count(DISTINCT word) AS INT) AS n_words
FROM unknowns GROUP BY doc_id HAVING n_words >= 2
"""


def top_unknown_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent unknown words, which would improve dictionary coverage most if added."""
    return vocabulary.rank_unknown_words(
        inputs.bronze(spark, data_dir), inputs.dictionary(spark, data_dir), k
    )


TOP_UNKNOWN_WORDS_SQL = f"""{TEXT_CTES}
SELECT CAST(row_number() OVER ranked AS INT) AS word_rank, *,
       sum(n_tokens) OVER ranked / sum(n_tokens) OVER () AS cumulative_share
FROM (SELECT word, count(*) AS n_tokens, count(DISTINCT doc_id) AS n_docs FROM unknowns GROUP BY word)
WINDOW ranked AS (ORDER BY n_tokens DESC, word) QUALIFY word_rank <= 100
"""


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dictionary words with conflicting stresses and count the tokens and documents each one affects."""
    return vocabulary.count_conflict_usage(
        inputs.bronze(spark, data_dir), inputs.dictionary(spark, data_dir)
    )


CONFLICTS_SQL = f"""{TEXT_CTES}, disputed AS (
    SELECT word, list_sort(list(DISTINCT stress)) AS stresses
    FROM stress_dictionary WHERE word IS NOT NULL AND stress IS NOT NULL GROUP BY word HAVING len(stresses) > 1
), uses AS (
    SELECT doc_id, pos, word FROM tokens UNION SELECT doc_id, pos, raw FROM tokens
)
SELECT word, stresses, count(doc_id) AS n_tokens, count(DISTINCT doc_id) AS n_docs
FROM disputed LEFT JOIN uses USING (word) GROUP BY word, stresses
"""


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dictionary coverage per batch, with counts of matched, guessed and unresolved tokens."""
    return vocabulary.compute_coverage(
        inputs.bronze(spark, data_dir),
        inputs.read_dictionary_with_guesses(spark, data_dir),
    )


COVERAGE_SQL = f"""{TEXT_CTES}
SELECT batch_id, count(DISTINCT doc_id) AS n_docs,
       count(*) FILTER (resolved_by = 'exact') AS n_exact, count(*) FILTER (resolved_by = 'bare') AS n_bare,
       count(*) FILTER (resolved_by = 'guess') AS n_guess,
       count(*) FILTER (resolved_by = 'unresolved') AS n_unresolved,
       count(DISTINCT word) FILTER (resolved_by = 'unresolved') AS unresolved_words,
       (n_exact + n_bare) / nullif(n_exact + n_bare + n_guess + n_unresolved, 0) AS coverage
FROM docs LEFT JOIN resolved USING (doc_id, batch_id) GROUP BY batch_id
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new words and new unknown words per day, with running totals."""
    return vocabulary.compute_daily_growth(
        inputs.bronze(spark, data_dir), inputs.dictionary(spark, data_dir)
    )


VOCABULARY_GROWTH_SQL = f"""{TEXT_CTES}, firsts AS (
    SELECT min(batch_id[:8]) AS seen,
           min(batch_id[:8]) FILTER (resolved_by IN ('guess', 'unresolved')) AS missed
    FROM resolved WHERE word <> 'nnn' GROUP BY word
)
SELECT batch_day, (SELECT count(*) FROM firsts WHERE seen = batch_day) AS new_words,
       (SELECT count(*) FROM firsts WHERE missed = batch_day) AS new_unknown,
       (SELECT count(*) FROM firsts WHERE seen <= batch_day) AS total_words,
       (SELECT count(*) FROM firsts WHERE missed <= batch_day) AS total_unknown
FROM (SELECT DISTINCT batch_id[:8] AS batch_day FROM docs)
"""


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct and unknown word counts per month and overall, to size the prediction workload."""
    return vocabulary.estimate_size(
        inputs.bronze(spark, data_dir), inputs.dictionary(spark, data_dir)
    )


EXACT_VOCABULARY_SQL = f"""{TEXT_CTES}
SELECT coalesce(month, 'all') AS batch_month, count(DISTINCT word) AS n_words,
       count(DISTINCT word) FILTER (resolved_by IN ('guess', 'unresolved')) AS n_unknown
FROM (SELECT *, batch_id[:6] AS month FROM resolved WHERE word <> 'nnn') GROUP BY ROLLUP (month)
"""
