"""Skew-resistant joins for data in which a single key holds a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from footfall.scratch import materialize, materialize_with_metrics
from footfall.session import get_shuffle_partitions

BROADCAST_SETTING = "spark.footfall.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
SLOT_BYTES = 8
TILE_ROWS = 1024
HOT_KEY_SAMPLE_FRACTION = 0.01

# A hot key is broadcast only if its row is at most this many times the average row size.
HOT_ROW_SIZE_FACTOR = 4


class SizedDataFrame(NamedTuple):
    """A DataFrame that is cheap to re-read, with upper bounds on its total ``estimate_row_bytes`` and row count."""

    rows: DataFrame
    n_bytes: int
    n_rows: int


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of row data to broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size as a fixed slot per column plus the contents of variable-length columns."""
    var_length_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    length_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0)" for name in var_length_cols
    ]
    return expr(" + ".join([f"{SLOT_BYTES * len(df.columns)}L", *length_exprs]))


def materialize_with_size(df: DataFrame) -> SizedDataFrame:
    """Materialize the DataFrame and measure its size in the same pass."""
    df, n_bytes, n_rows = materialize_with_metrics(
        df, F.sum(estimate_row_bytes(df)), count("*")
    )
    return SizedDataFrame(df, n_bytes or 0, n_rows)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    on: Sequence[str],
    how: str = "left",
    sample_fn: Callable[[float], DataFrame] | None = None,
    partition_cols: Sequence[str] = (),
    materialize_fn: Callable[[], DataFrame] | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one row per join key; ``how`` is ``left`` or ``inner``.

    The lookup table is materialized and measured unless already sized. If it fits the broadcast threshold,
    nothing is shuffled. Otherwise the hottest keys, as many as fit the threshold, use a broadcast join, and
    only rows with infrequent keys are shuffled, which avoids skew. This also covers hot keys missing from
    the lookup table, and rows with a null key are never shuffled.

    Key frequencies come from a small sample of ``df``, which ``sample_fn`` may supply more cheaply. They affect
    only a row's join strategy, never its result. If ``df`` is partitioned by ``partition_cols`` (into
    ``n_partitions``, if given), shuffled rows are repartitioned to match, so later grouping shuffles no others.
    Both join branches read ``df``; ``materialize_fn`` may supply a version that is cheap to re-read.
    """
    on = list(on)
    threshold = get_broadcast_threshold(df.sparkSession)
    lookup, n_bytes, n_rows = (
        lookup if isinstance(lookup, SizedDataFrame) else materialize_with_size(lookup)
    )
    if n_bytes <= threshold:
        return df.join(broadcast(lookup), on, how)

    max_row_bytes = HOT_ROW_SIZE_FACTOR * n_bytes // n_rows
    sample_df = (
        sample_fn(HOT_KEY_SAMPLE_FRACTION)
        if sample_fn
        else df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    )
    hot_key_counts = (
        sample_df.groupBy(on)
        .count()
        .orderBy(desc("count"))
        .limit(threshold // max_row_bytes)
    )
    df = materialize_fn() if materialize_fn else df
    matched_col = "_" * (max(map(len, df.columns + lookup.columns)) + 1)
    # Materialize the keys: they are read twice, and tied counts must resolve the same way both times.
    hot_keys = materialize(
        hot_key_counts.select(on).filter(
            estimate_row_bytes(lookup.select(on)) <= max_row_bytes
        )
    )
    hot_matches = lookup.join(broadcast(hot_keys), on, "left_semi").withColumn(
        matched_col, lit(True)
    )
    hot_lookup = hot_keys.join(hot_matches, on, "left").fillna({matched_col: False})
    hot_lookup = materialize(
        hot_lookup.filter(estimate_row_bytes(lookup) <= max_row_bytes)
    )

    has_null_key = reduce(or_, map(isnull, on))
    is_resolved = (
        col(matched_col)
        if how == "inner"
        else col(matched_col).isNotNull() | has_null_key
    )
    hot_df = (
        df.join(broadcast(hot_lookup), on, "left").filter(is_resolved).drop(matched_col)
    )
    cold_df = (
        df.filter(~has_null_key)
        .join(broadcast(hot_lookup.select(on)), on, "left_anti")
        .join(lookup, on, how)
    )
    if partition_cols:
        cold_df = (
            cold_df.repartition(n_partitions, *partition_cols)
            if n_partitions
            else cold_df.repartition(*partition_cols)
        )
    return hot_df.unionByName(cold_df)


def tiled_self_join(
    df: DataFrame, group_col: str, id_col: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return all row pairs within each group: ``group_col`` and structs ``a`` and ``b``, where ``a`` has the lower id.

    Use this only when the pairs themselves are the output. Each group is hashed into buckets of about
    ``tile_rows`` rows, and each pair of buckets (a tile) gets its own join key, so a large group is
    distributed across many tasks and no task holds all of it.
    """
    bucket_counts = df.groupBy(group_col).agg(
        ceil(count("*") / tile_rows).cast("int").alias("strips")
    )
    n_buckets = coalesce("strips", lit(1))
    bucketed_df = lookup_join(
        df, bucket_counts.filter(col("strips") > 1), [group_col]
    ).select(
        group_col,
        struct(*[name for name in df.columns if name != group_col]).alias("row"),
        pmod(F.hash(id_col), n_buckets).alias("strip"),
        n_buckets.alias("strips"),
    )
    bucket = col("strip")
    left_df = bucketed_df.select(
        group_col,
        col("row").alias("one"),
        bucket.alias("low"),
        explode(sequence(bucket, col("strips") - 1)).alias("high"),
    )
    right_df = bucketed_df.select(
        group_col,
        col("row").alias("other"),
        explode(sequence(lit(0), bucket)).alias("low"),
        bucket.alias("high"),
    )
    join_keys = [group_col, "low", "high"]
    n_partitions = get_shuffle_partitions(df.sparkSession)
    pairs = left_df.repartition(n_partitions, *join_keys).join(
        right_df.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )

    left_row, right_row = col("one"), col("other")
    is_ordered = left_row[id_col] < right_row[id_col]
    return pairs.filter(is_ordered | (col("low") != col("high"))).select(
        group_col,
        when(is_ordered, left_row).otherwise(right_row).alias("a"),
        when(is_ordered, right_row).otherwise(left_row).alias("b"),
    )
