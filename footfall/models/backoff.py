"""Majority-vote backoff classifier used by the stress and phoneme models.

Each example has several contexts, ordered from most to least specific. Fitting stores the most
frequent label for each context; prediction returns the label of the first context with a matching rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, posexplode, struct, when

from footfall.operators.joins import lookup_join


def context(*parts: Column | str) -> Column:
    """Build a composite context key. The key is null, and therefore ignored, if any part is null."""
    return concat(*[concat(part, lit("|")) for part in parts])


def fit_rules(
    examples: DataFrame, contexts: Sequence[Column], label_col: str
) -> DataFrame:
    """Return ``level, context, answer, votes`` for each observed context, breaking ties by the smallest label."""
    label_counts = (
        examples.select(
            col(label_col).alias("answer"),
            posexplode(array(*contexts)).alias("level", "context"),
        )
        .filter(col("context").isNotNull())
        .groupBy("level", "context", "answer")
        .count()
    )
    mode = F.min(struct((-col("count")).alias("minus_votes"), "answer"))
    return label_counts.groupBy("level", "context").agg(
        mode["answer"].alias("answer"), F.max("count").alias("votes")
    )


def apply_rules(
    df: DataFrame, contexts: Sequence[Column], rules: DataFrame
) -> DataFrame:
    """Add the ``answer`` and ``level`` of each row's first matching rule, or nulls. Input rows must be distinct."""
    exploded = df.select("*", posexplode(array(*contexts)).alias("level", "context"))
    joined = lookup_join(exploded, rules.drop("votes"), ["level", "context"])
    first_match = F.min(when(col("answer").isNotNull(), struct("level", "answer")))
    return joined.groupBy(df.columns).agg(
        first_match["answer"].alias("answer"), first_match["level"].alias("level")
    )
