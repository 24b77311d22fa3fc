"""Stress prediction for unknown words, and evaluation of the predictions."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, md5, substring

from footfall.functions.text import VOWEL_GROUP
from footfall.models.phonemes import PhonemeModel, clean_pronunciations
from footfall.models.predictors import Predictor, from_function
from footfall.models.stress import StressModel, SuffixModel, cross_validate
from footfall.operators import scansion
from footfall.operators.dictionary import confusion_counts, from_pronunciations
from footfall.operators.vocabulary import find_unknown_words
from footfall.queries import inputs
from footfall.queries.definitions import (
    DEFAULT_STRESS_SQL,
    MANHATTAN_SQL,
    TEXT_CTES,
    WORD_CTES,
    build_rates_sql,
)
from footfall.scratch import new_scratch_path, materialize
from footfall.sources.datasets import read_table


def predict_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a stress model, predict each unknown word, and join the lexicon stress for comparison."""
    path = new_scratch_path(spark, "stress-model")
    StressModel.fit(inputs.dictionary(spark, data_dir)).save(path)
    predictions = StressModel.load(spark, path).predict(
        _read_unknown_words(spark, data_dir)
    )
    lexicon = _read_lexicon(spark, data_dir).select(
        "word", col("stress").alias("lexicon_stress")
    )
    return predictions.select("word", "stress").join(lexicon, "word", "left")


def predict_stress_by_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict stress for unknown words from dictionary words with the same suffix and vowel group count."""
    return SuffixModel.fit(inputs.dictionary(spark, data_dir)).predict(
        _read_unknown_words(spark, data_dir)
    )


SUFFIX_GUESSES_SQL = f"{TEXT_CTES} SELECT * FROM by_suffix"


def stress_first_vowel(word: str) -> list[str]:
    """Return a baseline pronunciation: one vowel per vowel group, the first stressed. Elisions are unsupported."""
    if "'" in word:
        raise ValueError(f"cannot sound out {word!r}")
    return [
        "AH0" if index else "AH1"
        for index, _ in enumerate(re.findall(VOWEL_GROUP, word))
    ]


def predict_custom(
    spark: SparkSession, data_dir: str, predictor: Predictor | None = None
) -> DataFrame:
    """Run a custom predictor once per unknown word; a failure affects only that word."""
    predictor = predictor or from_function(lambda: stress_first_vowel)
    predictions = materialize(predictor(_read_unknown_words(spark, data_dir)))
    return predictions.select("word", "stress", isnull("stress").alias("failed"))


FIRST_VOWEL_GUESSES_SQL = f"""{TEXT_CTES}
SELECT word, CASE WHEN failed THEN NULL WHEN n = 0 THEN '' ELSE '1' || repeat('0', n - 1) END AS stress, failed
FROM (SELECT DISTINCT word, contains(word, '''') AS failed, len(regexp_extract_all(word, '[aeiouy]+')) AS n
      FROM unknowns)
"""


def predict_phonemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a phoneme model on most of the lexicon and predict pronunciations for the 3/16 holdout set."""
    pronunciations = clean_pronunciations(read_table(spark, data_dir, "pronunciations"))
    is_held_out = substring(md5("word"), 1, 1).isin("0", "1", "2")
    return PhonemeModel.fit(pronunciations.filter(~is_held_out)).predict(
        pronunciations.filter(is_held_out).select("word").distinct()
    )


def stress_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the suffix model's accuracy on the dictionary using four-fold cross-validation."""
    return cross_validate(inputs.dictionary(spark, data_dir), SuffixModel, folds=4)


SUFFIX_ACCURACY_SQL = f"""{WORD_CTES}, endings AS (
    SELECT *, right(word, k) AS suffix FROM (SELECT *, unnest([3, 2, 1, 0]) AS k FROM training)
    WHERE length(word) >= k
), votes AS (
    SELECT judged AS fold, n, k, suffix, stress AS guess, count(*) AS votes
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS judged FROM endings) e WHERE judged <> e.fold GROUP BY ALL
), guessed AS (
    SELECT fold, n, stress, coalesce(guess, {DEFAULT_STRESS_SQL}) AS answer
    FROM endings LEFT JOIN votes USING (fold, n, k, suffix)
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY votes IS NULL, k DESC, votes DESC, guess) = 1
)
SELECT CAST(fold AS INT) AS fold, CAST(n AS INT) AS vowel_groups, count(*) AS n_words,
       count(*) FILTER (answer = stress) AS n_correct,
       count(*) FILTER (length(answer) = length(stress)) AS n_same_length, n_correct / n_words AS accuracy
FROM guessed GROUP BY fold, n
"""


def prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the external predictor's stress confusion matrix, using the lexicon as ground truth."""
    return confusion_counts(
        inputs.guesses(spark, data_dir), _read_lexicon(spark, data_dir)
    )


GUESS_CONFUSION_SQL = f"""{WORD_CTES}
SELECT l.stress AS true_stress, g.stress AS guessed_stress, count(*) AS n_words,
       count(*) / sum(count(*)) OVER (PARTITION BY l.stress) AS share, l.stress = g.stress AS is_correct
FROM lexicon l JOIN guesses g USING (word) GROUP BY l.stress, g.stress
"""


def guess_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each profile's sensitivity to guessed stresses, to show which ones a better predictor would change."""
    return scansion.compute_guess_sensitivity(
        inputs.bronze(spark, data_dir),
        inputs.read_dictionary_with_guesses(spark, data_dir),
    )


GUESS_SHIFTS_SQL = f"""{TEXT_CTES}, unaided AS (
    SELECT doc_id, count(*) FILTER (resolved_by = 'guess') AS n_guessed,
           string_agg(if(resolved_by = 'guess', '9', stress), '' ORDER BY pos) AS stress
    FROM resolved GROUP BY doc_id
)
SELECT doc_id, n_guessed, {MANHATTAN_SQL} AS shift
FROM (SELECT doc_id, {build_rates_sql("stress")} FROM scanned) a
JOIN (SELECT doc_id, n_guessed, {build_rates_sql("stress")} FROM unaided) b USING (doc_id)
"""


def _read_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_unknown_words(
        inputs.bronze(spark, data_dir), inputs.dictionary(spark, data_dir)
    ).select("word")


def _read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_pronunciations(read_table(spark, data_dir, "pronunciations"))
