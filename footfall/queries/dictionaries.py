"""Queries that build, extend, merge and compact the stress dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import dictionary
from footfall.plans import analyze, maintenance
from footfall.queries import inputs
from footfall.queries.definitions import TEXT_CTES, WORD_CTES
from footfall.scratch import new_scratch_path
from footfall.sources.datasets import read_table, table_path


def phonemes_to_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's distinct stress patterns across all its pronunciations in the lexicon."""
    return (
        dictionary.parse_pronunciations(read_table(spark, data_dir, "pronunciations"))
        .select("word", "stress")
        .distinct()
    )


ALL_READINGS_SQL = f"{WORD_CTES} SELECT DISTINCT word, stress FROM readings"


def build_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a dictionary from each word's first pronunciation in the lexicon."""
    entries = dictionary.from_pronunciations(
        read_table(spark, data_dir, "pronunciations")
    )
    return maintenance.store_dictionary(entries, new_scratch_path(spark, "dictionary"))


LEXICON_STRESSES_SQL = f"{WORD_CTES} SELECT * FROM lexicon"


def compact_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the append-only dictionary with one entry per word."""
    source = table_path(data_dir, "stress_dictionary")
    target = new_scratch_path(spark, "dictionary")
    return maintenance.compact_dictionary(spark, source, target).select(
        "word", "stress", "n_rows"
    )


ENTRIES_SQL = f"{WORD_CTES} SELECT * FROM entries"


def parse_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the external predictor's output into words and stress patterns, flagging invalid lines."""
    return dictionary.parse_predictions(read_table(spark, data_dir, "predictor_lines"))


PARSED_PREDICTIONS_SQL = """
SELECT line_id, fields[1] AS word, fields[2] AS stress,
       len(fields) = 2 AND fields[1] <> '' AND regexp_full_match(fields[2], '[012]*') AS valid
FROM (SELECT line_id, string_split(line, ',') AS fields FROM predictor_lines WHERE trim(line, ' ') <> '')
"""


def dictionary_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dictionary merged with all predictions; existing entries take precedence."""
    return dictionary.entries(
        inputs.read_dictionary_with_guesses(spark, data_dir)
    ).select("word", "stress", "origin")


ENTRIES_AND_GUESSES_SQL = f"""{WORD_CTES}
SELECT word, stress, 'stored' AS origin FROM entries
UNION ALL SELECT word, stress, 'guessed' FROM guesses ANTI JOIN entries USING (word)
"""


def dictionary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pronunciation lexicon into a dictionary table and return the action taken for each word."""
    table = inputs.create_warehouse(spark, data_dir).dictionary
    source = dictionary.from_pronunciations(
        read_table(spark, data_dir, "pronunciations")
    )
    diff = maintenance.upsert_dictionary(table, source)
    return (
        dictionary.entries(table.read())
        .select("word", "stress")
        .join(diff.drop("stress"), "word")
    )


MERGED_ENTRIES_SQL = f"""{WORD_CTES}
SELECT word, coalesce(l.stress, e.stress) AS stress, e.stress AS old_stress,
       CASE WHEN e.stress IS NULL THEN 'inserted' WHEN l.stress IS NULL THEN 'kept'
            WHEN e.stress = l.stress THEN 'confirmed' ELSE 'updated' END AS action
FROM entries e FULL JOIN lexicon l USING (word)
"""


def grow_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one prediction per out-of-vocabulary word, tagged with the first batch that contains the word."""
    table = inputs.create_warehouse(spark, data_dir).dictionary
    analyze.grow_dictionary(
        inputs.bronze(spark, data_dir),
        table,
        inputs.load_external_predictor(spark, data_dir),
    )
    return table.guesses()


ADDED_WORDS_SQL = f"""{TEXT_CTES}
SELECT word, stress, min(batch_id) AS batch_id FROM resolved WHERE resolved_by = 'guess' GROUP BY word, stress
"""
