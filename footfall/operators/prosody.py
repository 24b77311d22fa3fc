"""Infer word stress from a text's meter, and compare its foot rates with those expected from its words alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    length,
    lit,
    min_by,
    size,
    struct,
    substring,
    try_divide,
    when,
)

from footfall.functions.meter import FEET, normalize_secondary_stress, count_matches
from footfall.functions.text import is_full_match
from footfall.functions.vectors import sum_columns
from footfall.operators.scansion import (
    DOCUMENT_KEY,
    wrap_in_brackets,
    to_lines,
    to_silver,
    sanitize_brackets,
    strip_brackets,
)

# Feet that can form a meter. None of them can overlap itself, so every occurrence is counted.
METER_FEET = {name: FEET[name] for name in ("iamb", "trochee", "anapest", "dactyl")}
MIN_METER_LINES = 3


def infer_stress_from_meter(
    documents: DataFrame, dictionary: DataFrame, key_cols: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Infer the stress of unknown words from the surrounding meter: ``word, stress, n_votes, n_agree``.

    Secondary stress is treated as primary. A text's meter is the stress pattern shared by at least three and more
    than half of its fully resolved lines. A line with one unknown token votes for the pattern that would complete
    the meter. The pattern with the most votes is selected, with ties going to the lexicographically smallest.
    """
    token_expr = when(
        col("resolved_by") == "unresolved", wrap_in_brackets("word")
    ).otherwise(normalize_secondary_stress(sanitize_brackets("stress")))
    line_counts = (
        to_lines(documents, dictionary, key_cols, token_expr)
        .groupBy(*key_cols, "stress")
        .agg(count("*").alias("n"))
    )

    doc_window = Window.partitionBy(*key_cols)
    n_resolved = when(is_full_match("stress", "[01]+"), col("n"))
    top_pattern = F.max(struct(n_resolved.alias("n"), "stress")).over(doc_window)
    is_meter = (top_pattern["n"] >= MIN_METER_LINES) & (
        2 * top_pattern["n"] > F.sum(n_resolved).over(doc_window)
    )
    with_meter = line_counts.withColumns(
        {
            "parts": F.split("stress", "[<>]"),
            "meter": when(is_meter, top_pattern["stress"]),
        }
    )

    (prefix, word, suffix), meter = (get("parts", index) for index in range(3)), col(
        "meter"
    )
    gap_length = length(meter) - length(prefix) - length(suffix)
    matches_meter = (
        (size("parts") == 3)
        & (gap_length > 0)
        & meter.startswith(prefix)
        & meter.endswith(suffix)
    )
    inferred_stress = substring(meter, length(prefix) + 1, gap_length)
    votes = (
        with_meter.filter(matches_meter)
        .groupBy(word.alias("word"), inferred_stress.alias("stress"))
        .agg(F.sum("n").alias("n"))
    )
    return votes.groupBy("word").agg(
        min_by("stress", struct(-col("n"), "stress")).alias("stress"),
        F.sum("n").alias("n_votes"),
        F.max("n").alias("n_agree"),
    )


def compute_rhythm_lift(
    documents: DataFrame, dictionary: DataFrame, key_cols: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Compute the observed ``rate``, expected ``chance_rate`` and their ratio ``lift`` per text and ``foot``.

    The chance rate is the exact mean over all permutations of the text's tokens. It is derived from how many tokens
    start and end with each part of the foot, so no sampling is needed. ``lift`` is null if no permutation contains
    the foot.
    """
    token_expr = when(col("stress") != "", wrap_in_brackets("stress"))
    scanned = to_silver(
        documents.select(*key_cols, "text"), dictionary, key_cols, piece=token_expr
    ).filter(col("stress") != "")
    texts = scanned.select(
        *key_cols,
        col("stress").alias("tokens"),
        strip_brackets("stress").alias("stress"),
    )
    count_cols = [
        count_matches("stress", foot).alias(name) for name, foot in METER_FEET.items()
    ]
    foot_counts = texts.select(
        *key_cols, length("stress").alias("length"), *count_cols, "tokens"
    )

    # A text has many tokens but few distinct stress patterns, so evaluate each pattern once. This needs no shuffle.
    doc_cols = [*key_cols, "length", *METER_FEET]
    tokens = foot_counts.select(
        *doc_cols, explode(F.split(btrim("tokens", lit("<>")), "><")).alias("stress")
    )
    stress_counts = tokens.groupBy(*doc_cols, "stress").agg(
        count("*").alias("n_tokens")
    )
    rate_structs = [
        struct(
            lit(name).alias("foot"),
            try_divide(name, "length").alias("rate"),
            (
                _expected_count(col("stress"), col("n_tokens"), foot) / col("length")
            ).alias("chance_rate"),
        )
        for name, foot in METER_FEET.items()
    ]
    rates = (
        stress_counts.groupBy(*doc_cols)
        .agg(array(*rate_structs).alias("feet"))
        .select(*key_cols, inline("feet"))
    )
    return rates.withColumn("lift", try_divide("rate", "chance_rate"))


def _expected_count(stress: Column, n_tokens: Column, foot: str) -> Column:
    """Aggregate a text's stress patterns into the expected count of a foot when its tokens are randomly permuted.

    The foot must have two or three syllables. Two given tokens are consecutive with probability ``1 / n``,
    and three with probability ``1 / (n (n - 1))``.
    """
    n = F.sum(n_tokens)

    def count_tokens(condition: Column) -> Column:
        return F.sum(when(condition, n_tokens).otherwise(0))

    def count_pairs(suffix: str, prefix: str, excluded: str = "") -> Column:
        """Count ordered token pairs where the first ends with ``suffix`` and the second starts with ``prefix``.

        One token with the stress pattern ``excluded`` is left out.
        """
        n_excluded_suffix = int(excluded == suffix)
        n_excluded_prefix = int(excluded == prefix)
        has_suffix = stress.endswith(suffix)
        has_prefix = stress.startswith(prefix)
        n_self_pairs = (
            count_tokens(has_suffix & has_prefix)
            - n_excluded_suffix * n_excluded_prefix
        )
        return (count_tokens(has_suffix) - n_excluded_suffix) * (
            count_tokens(has_prefix) - n_excluded_prefix
        ) - n_self_pairs

    n_within_tokens = F.sum(n_tokens * count_matches(stress, foot))
    expected = (
        n_within_tokens
        + sum_columns(
            count_pairs(foot[:split], foot[split:]) for split in range(1, len(foot))
        )
        / n
    )
    if len(foot) == 2:
        return expected
    first, middle, last = foot
    n_triples = count_tokens(stress == middle).cast("double") * count_pairs(
        first, last, excluded=middle
    )
    return expected + coalesce(try_divide(n_triples, n * (n - 1)), lit(0.0))
