"""Predict a word's stress pattern from its spelling, using rules learned from the dictionary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    conv,
    count,
    count_if,
    explode,
    get,
    left,
    lit,
    md5,
    repeat,
    right,
    substring,
    when,
)

from footfall.functions.meter import SYLLABLES
from footfall.functions.text import TOKEN, is_full_match, count_vowel_groups
from footfall.models.backoff import apply_rules, context, fit_rules
from footfall.operators.dictionary import entries, is_guess

SUFFIX_LENGTHS = (3, 2, 1, 0)


def get_training_words(dictionary: DataFrame) -> DataFrame:
    """Return well-formed ``word, stress`` entries, excluding predictions so a model never trains on its own output."""
    labeled_df = entries(dictionary.filter(~is_guess(dictionary))).select(
        "word", "stress"
    )
    return labeled_df.filter(
        is_full_match("word", TOKEN) & is_full_match("stress", SYLLABLES)
    )


def default_stress(word: Column | str) -> Column:
    """Return the fallback pattern: one syllable per vowel group, stressing the third from last or else the first."""
    n = count_vowel_groups(word)
    return concat(repeat(lit("0"), n - 3), left(lit("100"), n))


@dataclass(frozen=True)
class StressModel:
    """Backoff model mapping spelling contexts to stress patterns. Any job can use ``predict`` as its predictor.

    The features are the vowel group count, the prefix and a suffix of up to four letters. Rules for
    the more specific contexts are kept only if several words support them.
    """

    rules: DataFrame

    @staticmethod
    def contexts() -> list[Column]:
        """Return the backoff contexts for the ``word`` column, most specific first."""
        n = count_vowel_groups("word")
        return [
            context(n, substring("word", 1, 2), _suffix(3)),
            *[context(n, _suffix(k)) for k in (4, 3, 2, 1, 0)],
        ]

    @staticmethod
    def trusted() -> Column:
        """Return the predicate that selects which fitted rules to keep."""
        return (col("votes") >= 3) | (col("level") >= 4)

    @classmethod
    def fit(cls, dictionary: DataFrame) -> StressModel:
        """Fit the model on a dictionary's entries, excluding predicted ones."""
        return cls(
            fit_rules(get_training_words(dictionary), cls.contexts(), "stress").filter(
                cls.trusted()
            )
        )

    def save(self, path: str) -> None:
        """Write the rules as Parquet to a path that does not exist yet."""
        self.rules.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StressModel:
        """Load rules saved by the same model class."""
        return cls(
            spark.read.schema(
                "level INT, context STRING, answer STRING, votes BIGINT"
            ).parquet(path)
        )

    def predict(self, words: DataFrame) -> DataFrame:
        """Add a non-null ``stress`` and the matched rule's ``level`` to distinct rows with a ``word`` column."""
        matched_df = apply_rules(words, self.contexts(), self.rules)
        return matched_df.withColumn(
            "stress", coalesce("answer", default_stress("word"))
        ).drop("answer")


class SuffixModel(StressModel):
    """Baseline model: the most common stress among words with the same vowel group count and longest shared suffix."""

    @staticmethod
    def contexts() -> list[Column]:
        """Return contexts combining the vowel group count with suffixes of length 3, 2, 1 and 0."""
        return [
            context(count_vowel_groups("word"), _suffix(length))
            for length in SUFFIX_LENGTHS
        ]

    @staticmethod
    def trusted() -> Column:
        """Keep all rules, including those supported by a single word."""
        return lit(True)

    def predict(self, words: DataFrame) -> DataFrame:
        """Add ``stress`` and the matched ``suffix_length``, which is null when the fallback is used."""
        predictions = super().predict(words)
        return predictions.withColumn(
            "suffix_length", get(lit(list(SUFFIX_LENGTHS)), "level")
        ).drop("level")


def cross_validate(
    dictionary: DataFrame, model: type[StressModel] = SuffixModel, folds: int = 4
) -> DataFrame:
    """Compute a model's accuracy on held-out words, by ``fold`` and ``vowel_groups``.

    The fold is included in every context key, so all folds are fitted and evaluated in one pass.
    """
    if not 2 <= folds <= 16:
        raise ValueError("folds must be between 2 and 16")
    fold = conv(substring(md5("word"), 1, 1), 16, 10).cast("int") % folds
    words = get_training_words(dictionary).withColumn("fold", fold)
    train_df = words.withColumn(
        "fold", explode(array_remove(lit(list(range(folds))), col("fold")))
    )
    contexts = [context("fold", base_context) for base_context in model.contexts()]
    rules = fit_rules(train_df, contexts, "stress").filter(model.trusted())

    prediction = coalesce("answer", default_stress("word"))
    label = col("stress")
    return (
        apply_rules(words, contexts, rules)
        .groupBy("fold", count_vowel_groups("word").alias("vowel_groups"))
        .agg(
            count("*").alias("n_words"),
            count_if(prediction == label).alias("n_correct"),
            count_if(F.length(prediction) == F.length(label)).alias("n_same_length"),
        )
        .withColumn("accuracy", col("n_correct") / col("n_words"))
    )


def _suffix(length: int) -> Column:
    return when(F.length("word") >= length, right("word", lit(length)))
