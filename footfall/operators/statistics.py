"""Summary statistics for the five foot rates over groups of profiles. All of them aggregate before shuffling."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    get,
    grouping_id,
    inline,
    lit,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_samp,
    when,
)

from footfall.functions.meter import FEET
from footfall.functions.names import batch_month
from footfall.operators.ordering import with_cumulative_totals
from footfall.operators.profiles import unpivot_rates
from footfall.scratch import materialize

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def summarize_by_group(profiles: DataFrame, group_col: str) -> DataFrame:
    """Return ``n_texts``, ``mean_rate`` and the sample standard ``deviation`` for each group and foot."""
    aggregates = (
        count("*").alias("n_texts"),
        avg("rate").alias("mean_rate"),
        sqrt(_sample_variance(col("rate"))).alias("deviation"),
    )
    return (
        unpivot_rates(profiles, group_col).groupBy(group_col, "foot").agg(*aggregates)
    )


def compare_groups(
    profiles: DataFrame, group_col: str, group_a: str, group_b: str
) -> DataFrame:
    """Compare two groups on each foot, returning the ``difference`` of means, Welch's t and the effect size."""

    def group_stats(foot: str, group: str) -> Column:
        rate = when(col(group_col) == group, col(foot))
        return struct(
            count(rate).alias("n"),
            avg(rate).alias("mean"),
            _sample_variance(rate).alias("var"),
        )

    foot_stats = [
        struct(
            lit(foot).alias("foot"),
            group_stats(foot, group_a).alias("a"),
            group_stats(foot, group_b).alias("b"),
        )
        for foot in FEET
    ]
    a, b = col("a"), col("b")
    difference = a["mean"] - b["mean"]
    standard_error = sqrt(try_divide(a["var"], a["n"]) + try_divide(b["var"], b["n"]))
    return _aggregate_to_rows(profiles, foot_stats).select(
        "foot",
        a["n"].alias(f"n_{group_a}"),
        b["n"].alias(f"n_{group_b}"),
        difference.alias("difference"),
        try_divide(difference, standard_error).alias("t_value"),
        try_divide(difference, sqrt((a["var"] + b["var"]) / 2)).alias("effect_size"),
    )


def compute_foot_correlation(profiles: DataFrame) -> DataFrame:
    """Return the population ``covariance`` and the ``correlation`` for each pair of feet."""

    def pair_stats(a: str, b: str) -> Column:
        both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        covariance = covar_pop(a, b)
        return struct(
            lit(a).alias("foot_a"),
            lit(b).alias("foot_b"),
            count("*").alias("n_texts"),
            when(~both_vary, 0.0).otherwise(covariance).alias("covariance"),
            when(
                both_vary, try_divide(covariance, stddev_pop(a) * stddev_pop(b))
            ).alias("correlation"),
        )

    return _aggregate_to_rows(
        profiles, [pair_stats(a, b) for a, b in combinations(sorted(FEET), 2)]
    )


def rollup_profiles(profiles: DataFrame) -> DataFrame:
    """Return counts and mean rates by ``batch_month`` and ``genre``, by each alone, and as a grand total."""
    grains = lit(["month_genre", "month", "genre", "total"])
    # Pre-aggregate by title so that the cube has fewer rows to expand into its four grains.
    title_totals = profiles.groupBy(
        batch_month().alias("batch_month"), "genre", "title"
    ).agg(count("*").alias("n"), *[F.sum(foot).alias(foot) for foot in FEET])
    return (
        title_totals.cube("batch_month", "genre")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("n").alias("n_texts"),
            count_distinct("title").alias("n_titles"),
            *[(F.sum(foot) / F.sum("n")).alias(foot) for foot in FEET],
        )
        .fillna("all", ["batch_month", "genre"])
        .select("grain", "batch_month", "genre", "n_texts", "n_titles", *FEET)
    )


def estimate_rate_quantiles(
    profiles: DataFrame,
    group_col: str,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Return approximate rate quantiles for each group and foot, in columns such as ``p05``."""
    quantiles = percentile_approx(
        "rate", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    quantile_cols = [
        quantiles[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        unpivot_rates(profiles, group_col)
        .groupBy(group_col, "foot")
        .agg(count("*").alias("n_texts"), *quantile_cols)
    )


def compute_percentile_ranks(profiles: DataFrame) -> DataFrame:
    """Return, for each profile and foot, the exact fraction of profiles with an equal or lower rate."""
    cumulative_counts = with_cumulative_totals(
        unpivot_rates(materialize(profiles.select("doc_id", *FEET)), "doc_id"),
        "foot",
        "rate",
    )
    ranks_by_doc = cumulative_counts.withColumn(
        "share", col("n_at_most") / col("n_all")
    ).groupBy("doc_id")
    return ranks_by_doc.agg(*pivot_by_foot("share")).withColumnsRenamed(
        {foot: f"{foot}_pct" for foot in FEET}
    )


def pivot_by_foot(value_col: str) -> list[Column]:
    """Return aggregate expressions that pivot a document's five rows into one column per foot."""
    return [
        F.max(when(col("foot") == foot, col(value_col))).alias(foot) for foot in FEET
    ]


def moment_aggregates() -> list[Column]:
    """Return aggregate expressions for the rates' ``mean`` and ``covariances``; see :func:`covariance_matrix`."""
    covariances = [covar_pop(a, b) for a, b in combinations_with_replacement(FEET, 2)]
    return [
        array(*map(avg, FEET)).alias("mean"),
        array(*covariances).alias("covariances"),
    ]


def covariance_matrix(covariances: Sequence[float]) -> np.ndarray:
    """Build the symmetric covariance matrix from the upper triangle computed by :func:`moment_aggregates`."""
    matrix = np.zeros((len(FEET), len(FEET)))
    upper_indices = np.triu_indices(len(FEET))
    matrix[upper_indices] = matrix.T[upper_indices] = covariances
    return matrix


def _sample_variance(value: Column) -> Column:
    """Return the sample variance.

    A constant column gives exactly zero, avoiding the floating-point error from merging partial aggregates.
    """
    return when((count(value) > 1) & (F.min(value) == F.max(value)), 0.0).otherwise(
        var_samp(value)
    )


def _aggregate_to_rows(profiles: DataFrame, aggregates: list[Column]) -> DataFrame:
    """Compute the aggregate structs in a single pass and return one row per struct, even for empty input."""
    return profiles.agg(array(*aggregates).alias("rows")).select(inline("rows"))
