"""Grapheme-to-phoneme (G2P) conversion.

A word alternates between runs of consonant letters and runs of vowel letters, and its phonemes alternate
between consonants and single vowels. When the vowel counts match, the runs align one to one.
This alignment is non-iterative, so the model needs only a few aggregations and joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    trim,
    when,
)

from footfall.functions.meter import extract_stress
from footfall.functions.text import VOWEL_GROUP, count_vowel_groups
from footfall.models.backoff import apply_rules, context, fit_rules
from footfall.models.stress import StressModel
from footfall.operators.dictionary import parse_pronunciations
from footfall.operators.joins import lookup_join
from footfall.scratch import materialize

# Unseen consonant runs fall back to per-letter lookup, keeping these common digraphs together.
GRAPHEME = "[cgpstw]h|ng|ck|."


def clean_pronunciations(pronunciations: DataFrame) -> DataFrame:
    """Remove null phonemes and return the parsed pronunciations that have at least one phoneme."""
    return parse_pronunciations(
        pronunciations.withColumn("phonemes", array_compact("phonemes"))
    )


@dataclass(frozen=True)
class PhonemeModel:
    """G2P model that predicts stress first, since it affects vowel pronunciation, then each letter run's phonemes."""

    stress: StressModel
    sounds: DataFrame

    @classmethod
    def fit(cls, pronunciations: DataFrame) -> PhonemeModel:
        """Fit the model on pronunciations with ``word``, ``phonemes`` and ``stress`` columns."""
        pronunciations = materialize(
            pronunciations.select("word", "phonemes", "stress").distinct()
        )
        phoneme_runs = F.split(
            regexp_replace(array_join("phonemes", " "), r"\S*[012]\S*", "\t$0\t"), "\t"
        )
        examples = (
            _split_letter_runs(pronunciations.withColumn("sounds", phoneme_runs))
            .filter(size("sounds") == col("n_runs"))
            .withColumn("sound", trim(get("sounds", "run_no")))
        )
        stress_rules = fit_rules(
            pronunciations, StressModel.contexts(), "stress"
        ).filter(StressModel.trusted())
        return cls(
            StressModel(stress_rules),
            materialize(fit_rules(examples, _backoff_contexts(), "sound")),
        )

    def predict(self, words: DataFrame) -> DataFrame:
        """Add the predicted ``phonemes`` and ``stress`` for each ``word``. Input rows must be distinct."""
        stressed = self.stress.predict(words).drop("level")
        runs = apply_rules(
            _split_letter_runs(stressed), _backoff_contexts(), self.sounds
        ).withColumnRenamed("answer", "sound")

        graphemes = when(
            isnull("sound"), regexp_extract_all("letters", lit(GRAPHEME), 0)
        )
        fallback_graphemes = posexplode_outer(graphemes).alias("piece_no", "letters")
        segments = runs.select(*words.columns, "run_no", "sound", fallback_graphemes)
        fallback_rules = self.sounds.filter(
            col("level") == len(_backoff_contexts()) - 1
        ).select("context", "answer")
        resolved = lookup_join(
            segments.withColumn("context", _backoff_contexts()[-1]),
            fallback_rules,
            ["context"],
        )

        segment = struct(
            "run_no", "piece_no", coalesce("sound", "answer").alias("sound")
        )
        transcription = array_join(sort_array(collect_list(segment))["sound"], " ")
        return (
            resolved.groupBy(words.columns)
            .agg(regexp_extract_all(transcription, lit(r"\S+"), 0).alias("phonemes"))
            .withColumn("stress", extract_stress("phonemes"))
        )


def _split_letter_runs(words: DataFrame) -> DataFrame:
    """Explode each ``word`` into one row per run of ``letters``, with its adjacent runs and syllable stress (``beat``).

    Even-indexed runs are consonants and may be empty. If a word has more vowel groups than ``stress`` has
    syllables, its final e is assumed to be silent and treated as a consonant.
    """
    silent_e = regexp_replace("word", r"(?<=[^aeiouy])e(?=[^aeiouy]*\z)", "E")
    spelling = when(count_vowel_groups("word") > length("stress"), silent_e).otherwise(
        col("word")
    )
    split = words.withColumn(
        "runs", F.split(regexp_replace(spelling, VOWEL_GROUP, "\t$0\t"), "\t")
    )
    run_no = col("run_no")
    context_cols = {
        "n_runs": size("runs"),
        "before": coalesce(get("runs", run_no - 1), lit("^")),
        "after": coalesce(get("runs", run_no + 1), lit("$")),
        "beat": when(
            run_no % 2 == 1, substr("stress", shiftright(run_no, 1) + 1, lit(1))
        ).otherwise(""),
    }
    exploded = split.select("*", posexplode("runs").alias("run_no", "letters"))
    return exploded.withColumns(context_cols).drop("runs")


def _backoff_contexts() -> list[Column]:
    return [
        context("letters", "beat", "after", "before"),
        context("letters", "beat", "after"),
        context("letters", "beat"),
        context("letters"),
    ]
