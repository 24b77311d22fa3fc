"""Analyses of the stress strings stored in the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.meter import CLASSICAL_FEET, Patterns
from footfall.operators import rhythm
from footfall.operators.profiles import deduplicate_documents, with_genre
from footfall.queries import inputs
from footfall.queries.definitions import FOOT_PATTERNS, WAREHOUSE_CTES, build_rates_sql

IAMBIC_RUN = "(0[12]){2,}"


def pattern_rate(
    spark: SparkSession, data_dir: str, pattern: str = IAMBIC_RUN
) -> DataFrame:
    """Compute the match count and rate of a regular expression in each stress string."""
    return deduplicate_documents(
        rhythm.compute_match_rates(inputs.silver(spark, data_dir), pattern)
    )


IAMBIC_RUN_RATES_SQL = f"""{WAREHOUSE_CTES}
SELECT doc_id, len(regexp_extract_all(stress, '{IAMBIC_RUN}')) AS n_matches,
       n_matches / nullif(length(stress), 0) AS rate
FROM silver
"""


def profile_patterns(
    spark: SparkSession, data_dir: str, patterns: Patterns = CLASSICAL_FEET
) -> DataFrame:
    """Compute each document's rate for every pattern, defaulting to all two- and three-syllable feet."""
    return deduplicate_documents(
        rhythm.compute_profiles(inputs.silver(spark, data_dir), patterns)
    )


CLASSICAL_RATES_SQL = f"{WAREHOUSE_CTES} SELECT doc_id, {build_rates_sql('stress', CLASSICAL_FEET)} FROM silver"


def rolling_profile(
    spark: SparkSession, data_dir: str, width: int = 200, step: int = 100
) -> DataFrame:
    """Compute profiles over sliding windows of each document's stress string."""
    return rhythm.compute_rolling_profiles(
        deduplicate_documents(inputs.silver(spark, data_dir)), width, step
    )


ROLLING_RATES_SQL = f"""{WAREHOUSE_CTES}, stretches AS (
    SELECT doc_id, k, substr(stress, 100 * k + 1, 200) AS stretch
    FROM (SELECT doc_id, stress, unnest(range(length(stress) // 100 + 1)) AS k FROM silver WHERE stress <> '')
    WHERE k = 0 OR 100 * (k - 1) + 200 < length(stress)
)
SELECT doc_id, CAST(k AS INT) AS stretch_no, CAST(length(stretch) AS INT) AS n_chars, {build_rates_sql("stretch")}
FROM stretches
"""


def longest_metrical_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the position and length of the longest consecutive run of each foot per document."""
    return rhythm.find_longest_runs(
        deduplicate_documents(inputs.silver(spark, data_dir))
    )


LONGEST_RUNS_SQL = f"""{WAREHOUSE_CTES}, runs AS (
    SELECT *, list_max([length(run) FOR run IN regexp_extract_all(stress, '(' || unit || ')+')])
              // length(unit) AS n_feet
    FROM (SELECT doc_id, stress, unnest({list(FOOT_PATTERNS)}) AS foot, unnest({list(FOOT_PATTERNS.values())}) AS unit
          FROM silver)
)
SELECT doc_id, foot, CAST(n_feet AS INT) AS n_feet, CAST(strpos(stress, repeat(unit, n_feet)) AS INT) AS start_pos
FROM runs WHERE n_feet > 0
"""


def stress_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the density and regularity of stressed syllables in each document."""
    return rhythm.compute_regularity(
        deduplicate_documents(inputs.silver(spark, data_dir))
    )


BEAT_GAPS_SQL = f"""{WAREHOUSE_CTES}, gaps AS (
    SELECT doc_id, length(unnest(regexp_split_to_array(passage, '[12]')[2:-2])) AS gap
    FROM (SELECT doc_id, unnest(regexp_extract_all(stress, '[012]+')) AS passage FROM silver)
), summary AS (
    SELECT doc_id, count(*) AS n, avg(gap) AS mean_gap, stddev_pop(gap) AS gap_deviation FROM gaps GROUP BY doc_id
)
SELECT doc_id, len(regexp_extract_all(stress, '[012]')) AS n_syllables,
       len(regexp_extract_all(stress, '[12]')) AS n_beats, coalesce(n, 0) AS n_gaps, mean_gap, gap_deviation
FROM silver LEFT JOIN summary USING (doc_id)
"""


def stress_ngrams(spark: SparkSession, data_dir: str, size: int = 4) -> DataFrame:
    """Compute the share and lift of each stress n-gram of ``size`` syllables by genre."""
    labelled_df = with_genre(
        deduplicate_documents(inputs.silver(spark, data_dir)),
        inputs.read_labels(spark, data_dir),
    )
    return rhythm.compute_ngram_shares(labelled_df, "genre", size)


GENRE_NGRAMS_SQL = f"""{WAREHOUSE_CTES}, grams AS (
    SELECT doc_id, mark || lead(mark, 1) OVER w || lead(mark, 2) OVER w || lead(mark, 3) OVER w AS gram
    FROM (SELECT doc_id, unnest(string_split(stress, '')) AS mark, unnest(range(length(stress))) AS pos FROM silver)
    WINDOW w AS (PARTITION BY doc_id ORDER BY pos)
), counts AS (
    SELECT coalesce(genre, 'unlabelled') AS genre, gram, count(*) AS n_occurrences, count(DISTINCT doc_id) AS n_docs
    FROM grams LEFT JOIN genre_labels USING (doc_id) WHERE regexp_full_match(gram, '[012]+') GROUP BY 1, 2
)
SELECT *, n_occurrences / sum(n_occurrences) OVER (PARTITION BY genre) AS share,
       share / (sum(n_occurrences) OVER (PARTITION BY gram) / sum(n_occurrences) OVER ()) AS lift
FROM counts
"""


def validate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the silver table for duplicate rows, malformed stress strings and uncleaned text."""
    return rhythm.audit_silver(inputs.silver(spark, data_dir))


SILVER_PROBLEMS_SQL = """
WITH checked AS (
    SELECT doc_id, batch_id, count(*) AS n_copies, count(*) > 1 AS repeated, stress = '' AS empty_stress,
           NOT regexp_full_match(stress, '[0129]*') AS bad_stress,
           NOT regexp_full_match(text, '[a-z'']+( [a-z'']+)*') AS bad_text,
           len(regexp_extract_all(stress, '9'))
               < len([piece FOR piece IN string_split(text, ' ') IF piece = 'nnn']) AS missing_barriers
    FROM silver_texts GROUP BY doc_id, batch_id, text, stress
)
SELECT doc_id, problem, batch_id, n_copies
FROM checked UNPIVOT (failed FOR problem IN (repeated, empty_stress, bad_stress, bad_text, missing_barriers))
WHERE failed
"""
