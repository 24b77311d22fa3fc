"""Mitigate data skew by salting hot keys across multiple tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
)

from footfall.session import get_shuffle_partitions

PART_ROWS = 128


def find_heavy_keys(
    counts: DataFrame,
    key_cols: Sequence[str],
    weight: Column,
    rows_per_salt: int = PART_ROWS,
) -> DataFrame:
    """Return the top keys by ``weight`` and their salt counts (``n_parts``, from ``n_rows``), with a broadcast hint.

    At most four keys are returned per shuffle partition, so any key cut off is under a quarter of a task's mean load.
    """
    limit = 4 * get_shuffle_partitions(counts.sparkSession)
    heavy_keys = (
        counts.filter(col("n_rows") > rows_per_salt)
        .orderBy(weight.desc(), *key_cols)
        .limit(limit)
    )
    n_salts = least(ceil(col("n_rows") / rows_per_salt), lit(limit)).cast("int")
    return broadcast(heavy_keys.select(*key_cols, n_salts.alias("n_parts")))


def salted_join(df: DataFrame, lookup: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Inner join ``df`` with ``lookup``, salting skewed join keys.

    ``lookup`` must be materialized and have one row per key, with that key's row count in ``df`` as ``n_rows``.
    """
    key_cols = list(key_cols)
    heavy_keys = find_heavy_keys(lookup, key_cols, col("n_rows"))
    n_salts = coalesce("n_parts", lit(1))
    salted = df.join(heavy_keys, key_cols, "left").withColumn(
        "part", pmod(F.hash(*df.columns), n_salts)
    )
    replicated = lookup.join(heavy_keys, key_cols, "left").withColumn(
        "part", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("n_parts")
        .join(replicated.drop("n_parts", "n_rows"), [*key_cols, "part"])
        .drop("part")
    )
