"""Distance tables, and statistics of the full distance matrix computed without materializing it."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from footfall.functions.meter import FEET
from footfall.functions.vectors import distance_columns, get_rate_columns
from footfall.operators.joins import TILE_ROWS, lookup_join, tiled_self_join
from footfall.operators.ordering import with_cumulative_totals, with_running_sums
from footfall.operators.profiles import unpivot_rates
from footfall.operators.statistics import pivot_by_foot
from footfall.scratch import materialize_with_metrics
from footfall.session import get_shuffle_partitions

# With this many pairs, an estimated proportion has a standard error below 0.001.
SAMPLED_PAIRS = 400_000


def pairwise_distances_by_group(profiles: DataFrame, by: str = "batch_id") -> DataFrame:
    """Compute pairwise distances within each group: ``id_a < id_b``, the group, ``manhattan`` and ``euclidean``.

    The output is quadratic in the group size; the work is distributed evenly across tasks.
    """
    return tiled_self_join(profiles.select(by, "doc_id", *FEET), by, "doc_id").select(
        col("a.doc_id").alias("id_a"),
        col("b.doc_id").alias("id_b"),
        by,
        *distance_columns(get_rate_columns("a."), get_rate_columns("b.")),
    )


def get_top_profile_per_foot(profiles: DataFrame) -> DataFrame:
    """Return the profile with the highest rate for each ``foot``, breaking ties by lowest ``doc_id``."""
    rates_df = unpivot_rates(
        profiles.select("*", struct("doc_id", *FEET).alias("profile")), "profile"
    )
    top_profile = min_by("profile", struct(-col("rate"), "profile.doc_id")).alias(
        "profile"
    )
    return rates_df.groupBy("foot").agg(top_profile).select("foot", "profile.*")


def compute_reference_distances(
    profiles: DataFrame, references: DataFrame, bundle_rows: int = TILE_ROWS
) -> DataFrame:
    """Compute Manhattan and Euclidean distances from every profile to every reference (``reference_id``).

    References need ``doc_id`` and the five rates; their other columns are passed through. They are collected
    into hash buckets of bounded size, and each profile is joined to every bucket, which is then exploded.
    With several buckets, the join key is also salted so that no single task processes all profiles.
    """
    label_cols = [name for name in references.columns if name not in ("doc_id", *FEET)]
    references, n = materialize_with_metrics(
        references.withColumnRenamed("doc_id", "reference_id"), count("*")
    )
    n_buckets = max(1, math.ceil(n / bundle_rows))
    buckets = references.groupBy(
        pmod(F.hash(*references.columns), n_buckets).alias("bundle")
    ).agg(collect_list(struct("*")).alias("references"))
    n_salts = 1 if n_buckets == 1 else get_shuffle_partitions(profiles.sparkSession)
    salt = pmod(F.hash("doc_id"), n_salts).alias("strip")
    salted_df = profiles.select(
        "doc_id", *FEET, salt, _explode_range(n_buckets).alias("bundle")
    )
    return (
        lookup_join(
            salted_df,
            buckets.withColumn("strip", _explode_range(n_salts)),
            ["bundle", "strip"],
            "inner",
        )
        .select("doc_id", *FEET, explode("references").alias("reference"))
        .select(
            "doc_id",
            *[
                col("reference")[name].alias(name)
                for name in (*label_cols, "reference_id")
            ],
            *distance_columns(get_rate_columns(), get_rate_columns("reference.")),
        )
    )


def summarize_distances(profiles: DataFrame) -> DataFrame:
    """Compute each profile's exact Manhattan ``mean_distance`` and ``max_distance`` to all other profiles.

    Manhattan distance is a sum over feet, so the total follows from running sums of each foot's sorted
    rates. It is also the maximum of the signed sums of differences, so the farthest profile minimizes
    or maximizes one of 16 signed sums of the rates.
    """
    signed_sums = _signed_sums()
    min_max_aggs = array(*map(F.min, signed_sums)), array(*map(F.max, signed_sums))
    profiles, minima, maxima = materialize_with_metrics(
        profiles.select("doc_id", *FEET), *min_max_aggs
    )
    max_diffs = [
        greatest(value - low, high - value)
        for value, low, high in zip(signed_sums, minima, maxima)
    ]

    rate = col("rate")
    n_below = col("n_at_most")
    sum_below = col("sum_at_most")
    distance_below = rate * n_below - sum_below
    distance_above = col("sum_all") - sum_below - rate * (col("n_all") - n_below)
    mean = col("mean")
    return (
        with_cumulative_totals(unpivot_rates(profiles, "doc_id"), "foot", "rate")
        .groupBy("doc_id")
        .agg(
            F.sum(try_divide(distance_below + distance_above, col("n_all") - 1)).alias(
                "mean"
            ),
            *pivot_by_foot("rate"),
        )
        .withColumn("max_distance", when(mean.isNotNull(), greatest(*max_diffs)))
        # Keep the mean within [0, max_distance] despite floating-point error in the sums.
        .select(
            "doc_id",
            least(F.abs(mean), "max_distance").alias("mean_distance"),
            "max_distance",
        )
    )


def estimate_distance_distribution(
    profiles: DataFrame,
    radii_pct: Sequence[int] = range(5, 51, 5),
    n_pairs: int = SAMPLED_PAIRS,
) -> DataFrame:
    """Estimate the ``share`` of pairs within each radius (in hundredths) for each ``metric``.

    Profiles are indexed in hash order, and each is paired with the next few, wrapping around, to reach
    ``n_pairs``. Every profile is sampled equally often, and every pair is equally likely.
    """
    hashed_df = profiles.select(xxhash64("doc_id").alias("lot"), "doc_id", *FEET)
    indexed_df = with_running_sums(hashed_df, [], ["lot", "doc_id"], {"seat": lit(1)})
    indexed_df, n = materialize_with_metrics(
        indexed_df.select("seat", struct(*FEET).alias("a")), count("*")
    )
    # With a single profile, the shifted index then has no match, which avoids a self-pair.
    n = max(n, 2)
    offsets = _explode_range(min(math.ceil(n_pairs / n), n - 1))
    shifted_df = indexed_df.select("seat", col("a").alias("b"), offsets.alias("step"))
    shifted_df = shifted_df.select(
        ((col("seat") + col("step")) % n + 1).alias("seat"), "b"
    )
    distances = shifted_df.join(indexed_df, "seat").select(
        *distance_columns(get_rate_columns("a."), get_rate_columns("b."))
    )
    share_aggs = [
        struct(
            lit(metric).alias("metric"),
            lit(radius).alias("radius_pct"),
            try_divide(count_if(col(metric) <= radius / 100), count("*")).alias(
                "share"
            ),
        )
        for metric in distances.columns
        for radius in radii_pct
    ]
    return distances.agg(array(*share_aggs).alias("shares")).select(inline("shares"))


def _explode_range(n: int) -> Column:
    """Return an expression that generates one row for each integer from 0 to ``n - 1``."""
    return explode(sequence(lit(0), lit(n - 1)))


def _signed_sums() -> list[Column]:
    """Return the sum of the rates for every sign combination, omitting those that only negate another."""
    first, *rest = FEET
    sign_combinations = product("+-", repeat=len(rest))
    return [
        expr(first + "".join(map(str.__add__, signs, rest)))
        for signs in sign_combinations
    ]
