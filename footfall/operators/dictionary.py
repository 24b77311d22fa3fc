"""Build, merge and validate word-to-stress dictionaries.

A dictionary is any DataFrame with the string columns ``word`` and ``stress``. It is append-only,
so a word may have several rows; its *entry* is the minimum non-null stress among them. An optional
``origin`` column marks predicted rows, which are used only for words that have no other entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    trim,
    when,
)

from footfall.functions.meter import SYLLABLES, extract_stress
from footfall.functions.text import strip_edge_apostrophes, is_full_match

STORED = "stored"
GUESSED = "guessed"

# Matches the suffix that numbers alternative pronunciations in a lexicon, as in READ(1).
VARIANT_ENDING = r"\(([0-9]+)\)\z"

# The four apostrophe forms of a word (tis, 'tis, o', 'n'), each with the SQL predicate that matches raw to it.
WRITTEN_FORMS = {
    "plain": "raw = word",
    "opened": "raw = chr(39) || word",
    "closed": "raw = word || chr(39)",
    "quoted": "raw = chr(39) || word || chr(39)",
}


def is_guess(dictionary: DataFrame) -> Column:
    """Return a predicate that is true for dictionary rows that were predicted rather than supplied."""
    return (
        col("origin").eqNullSafe(GUESSED)
        if "origin" in dictionary.columns
        else lit(False)
    )


def filter_valid_entries(dictionary: DataFrame) -> DataFrame:
    """Keep rows with a non-null word and stress. Empty strings are valid for both."""
    return dictionary.filter(col("word").isNotNull() & col("stress").isNotNull())


def with_guesses(dictionary: DataFrame, predictions: DataFrame) -> DataFrame:
    """Append predictions to the dictionary, with ``origin`` set to ``GUESSED``."""
    tagged_df = predictions.select("word", "stress", lit(GUESSED).alias("origin"))
    return dictionary.unionByName(tagged_df, allowMissingColumns=True)


def entries(dictionary: DataFrame) -> DataFrame:
    """Deduplicate to one row per word: ``word, stress, origin, batch_id, n_rows``.

    ``batch_id`` identifies the batch that added a prediction, and ``n_rows`` counts the word's valid rows.
    """
    batch_id = (
        col("batch_id")
        if "batch_id" in dictionary.columns
        else lit(None).cast("string")
    )
    candidate = struct(
        is_guess(dictionary).alias("guessed"), "stress", batch_id.alias("batch_id")
    )
    return (
        filter_valid_entries(dictionary)
        .groupBy("word")
        .agg(F.min(candidate).alias("best"), count("*").alias("n_rows"))
        .select(
            "word",
            "best.stress",
            when(col("best.guessed"), GUESSED).otherwise(STORED).alias("origin"),
            "best.batch_id",
            "n_rows",
        )
    )


def index_by_bare_word(dictionary: DataFrame) -> DataFrame:
    """Key the dictionary by word without edge apostrophes, so a token lookup needs only one join.

    Each row holds the entry for each of the word's ``WRITTEN_FORMS``, and its predicted stress in ``guess``.
    """
    normalized_df = filter_valid_entries(dictionary).select(
        col("word").alias("raw"),
        strip_edge_apostrophes(col("word")).alias("word"),
        "stress",
        is_guess(dictionary).alias("guessed"),
    )
    filters = {
        form: f"{predicate} AND NOT guessed"
        for form, predicate in WRITTEN_FORMS.items()
    }
    filters["guess"] = "raw = word AND guessed"
    return normalized_df.groupBy("word").agg(
        *[
            expr(f"min(stress) FILTER (WHERE {predicate}) AS {name}")
            for name, predicate in filters.items()
        ]
    )


def find_conflicts(dictionary: DataFrame) -> DataFrame:
    """Return ``word, stresses`` for words with more than one distinct stress."""
    return (
        filter_valid_entries(dictionary)
        .groupBy("word")
        .agg(sort_array(collect_set("stress")).alias("stresses"))
        .filter(size("stresses") > 1)
    )


def parse_predictions(lines: DataFrame) -> DataFrame:
    """Split a predictor's ``line`` column into ``word`` and ``stress``, and flag well-formed rows as ``valid``.

    Blank lines are dropped. Values are not trimmed: a line with extra characters is more likely a log
    message than a prediction.
    """
    fields = split("line", ",", 3)
    return (
        lines.filter(trim("line") != "")
        .withColumns(
            {
                "word": get(fields, 0),
                "stress": get(fields, 1),
                "valid": is_full_match("line", f"[^,]+,{SYLLABLES}"),
            }
        )
        .drop("line")
    )


def extract_valid_predictions(lines: DataFrame) -> DataFrame:
    """Return the valid ``word, stress`` rows from a predictor's output; a word may have several."""
    return parse_predictions(lines).filter("valid").select("word", "stress")


def parse_pronunciations(pronunciations: DataFrame) -> DataFrame:
    """Parse a pronunciation lexicon into ``word, variant, phonemes, stress``, dropping rows without phonemes."""
    variant = regexp_extract("headword", VARIANT_ENDING, 1).try_cast("double")
    return pronunciations.filter(size("phonemes") > 0).select(
        lower(regexp_replace("headword", VARIANT_ENDING, "")).alias("word"),
        coalesce(variant, lit(0.0)).alias("variant"),
        "phonemes",
        extract_stress("phonemes").alias("stress"),
    )


def from_pronunciations(pronunciations: DataFrame) -> DataFrame:
    """Build a dictionary from each word's first pronunciation variant: ``word, stress, n_readings``."""
    return (
        parse_pronunciations(pronunciations)
        .groupBy("word", "stress")
        .agg(F.min("variant").alias("variant"))
        .groupBy("word")
        .agg(
            F.min(struct("variant", "stress")).alias("first"),
            count("*").alias("n_readings"),
        )
        .select("word", "first.stress", "n_readings")
    )


def diff_dictionaries(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the outcome of upserting ``source`` into ``target``: ``word, stress, old_stress, action``.

    Both inputs must have one row per word. The action is ``inserted``, ``updated``, ``confirmed`` or ``kept``.
    """
    old, new = col("old_stress"), col("stress")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "confirmed")
        .otherwise("updated")
    )
    return (
        target.select("word", col("stress").alias("old_stress"))
        .join(source.select("word", "stress"), "word", "full")
        .select("word", coalesce(new, old).alias("stress"), old, action.alias("action"))
    )


def confusion_counts(predictions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Compute the confusion matrix of true versus predicted stress for words present in both dictionaries."""
    counts = (
        entries(predictions)
        .select("word", col("stress").alias("guessed_stress"))
        .join(ground_truth.select("word", col("stress").alias("true_stress")), "word")
        .groupBy("true_stress", "guessed_stress")
        .agg(count("*").alias("n_words"))
    )
    totals = counts.groupBy("true_stress").agg(F.sum("n_words").alias("n_true"))
    return counts.join(totals, "true_stress").select(
        "true_stress",
        "guessed_stress",
        "n_words",
        (col("n_words") / col("n_true")).alias("share"),
        (col("true_stress") == col("guessed_stress")).alias("is_correct"),
    )
