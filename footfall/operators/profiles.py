"""Filter, label and rank gold rows.

*Profiles* are gold rows whose five rates are all finite, deduplicated by ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    greatest,
    lit,
    row_number,
    struct,
    xxhash64,
)

from footfall.functions.meter import FEET
from footfall.functions.vectors import (
    round_distance,
    euclidean,
    is_finite,
    manhattan,
    get_rate_columns,
)
from footfall.operators.ordering import with_running_sums, top_per_group

UNLABELLED = "unlabelled"


def deduplicate_documents(df: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``. Each task drops its own duplicates before the shuffle."""
    return df.dropDuplicates(["doc_id"])


def filter_valid_profiles(gold: DataFrame) -> DataFrame:
    """Keep gold rows whose rates are all finite, deduplicated by ``doc_id``."""
    for rate in get_rate_columns():
        gold = gold.filter(is_finite(rate))
    return deduplicate_documents(gold)


def with_genre(
    df: DataFrame, labels: DataFrame, default: str | None = UNLABELLED
) -> DataFrame:
    """Add each document's ``genre``, filling missing values with ``default``."""
    labelled = df.join(labels.select("doc_id", "genre"), "doc_id", "left")
    return labelled if default is None else labelled.fillna(default, "genre")


def with_features(profiles: DataFrame) -> DataFrame:
    """Pack the five unscaled rates into the array column ``features``."""
    return profiles.withColumn("features", array(*get_rate_columns())).drop(*FEET)


def unpivot_rates(profiles: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot each profile into five rows with ``id_cols``, ``foot`` and ``rate``."""
    return profiles.unpivot(list(id_cols), list(FEET), "foot", "rate")


def get_first_profiles(gold: DataFrame, n: int = 6) -> DataFrame:
    """Return the ``n`` documents with the lowest ids, regardless of rates. Only ids are shuffled to find them."""
    lowest_ids = gold.select("doc_id").distinct().orderBy("doc_id").limit(n)
    return deduplicate_documents(
        gold.filter(col("doc_id") <= lowest_ids.agg(F.max("doc_id")).scalar())
    )


def find_outliers(profiles: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` profiles farthest from the centroid, with their ``outlier_rank`` and ``distance``."""
    centroid = profiles.agg(struct(*[avg(foot).alias(foot) for foot in FEET])).scalar()
    order_cols = [round_distance("distance").desc(), "doc_id"]
    return (
        profiles.withColumn("centre", centroid)
        .select(
            "doc_id",
            "title",
            euclidean(get_rate_columns(), get_rate_columns("centre.")).alias(
                "distance"
            ),
        )
        .orderBy(*order_cols)
        .limit(k)
        .select(
            row_number().over(Window.orderBy(*order_cols)).alias("outlier_rank"), "*"
        )
    )


def get_top_profiles_by_foot(
    profiles: DataFrame, group_col: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` profiles with the highest rate for each group and foot."""
    rates = unpivot_rates(profiles, group_col, "doc_id", "title")
    top_profiles = top_per_group(
        rates, [group_col, "foot"], [desc("rate"), "doc_id"], k, "leader_rank"
    )
    return top_profiles.select(
        group_col, "foot", "leader_rank", "doc_id", "title", "rate"
    )


def stratified_sample(
    profiles: DataFrame, group_col: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` profiles per group; ``weight`` is the number of profiles each one represents.

    Documents are ordered by a hash of their id, so the sample is independent of row order and partitioning.
    """
    order_cols = [xxhash64(lit(seed).cast("bigint"), "doc_id"), "doc_id"]
    sampled = top_per_group(
        profiles.select("doc_id", "title", group_col), [group_col], order_cols, size
    )
    weights = profiles.groupBy(group_col).agg(
        greatest(count("*") / size, lit(1.0)).alias("weight")
    )
    return sampled.join(weights, group_col).select(
        "doc_id", "title", group_col, "weight"
    )


def compute_revision_drift(profiles: DataFrame) -> DataFrame:
    """Compute ``drift``, the Manhattan distance from the previous version, for each revision of a title."""
    versions = with_running_sums(
        profiles,
        ["title"],
        ["batch_id", "doc_id"],
        {"version_no": lit(1)},
        previous=["doc_id", *FEET],
    )
    return versions.filter(col("version_no") > 1).select(
        "doc_id",
        "title",
        col("version_no").cast("int"),
        col("previous.doc_id").alias("previous_id"),
        manhattan(get_rate_columns(), get_rate_columns("previous.")).alias("drift"),
    )
