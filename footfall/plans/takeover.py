"""Migrate legacy silver and gold tables that another tool wrote without keys or batch IDs.

Flat silver has ``filename``, ``text`` and ``stress``. Keyless gold has a ``title`` and one rate per metrical foot, in a
column named after the foot's stress pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    nanvl,
    raise_error,
    row_number,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from footfall.functions.meter import FEET
from footfall.operators.joins import lookup_join
from footfall.operators.scansion import to_gold
from footfall.plans.warehouse import Warehouse
from footfall.scratch import materialize

# Maximum number of distinct rows that can collide on a content hash and still get unique keys.
KEYS_PER_HASH = 64

_PROFILE_COLUMNS = ["title", *FEET]


def read_flat_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read a legacy silver table as ``file_path, text, stress``."""
    return spark.read.parquet(path).select(
        col("filename").alias("file_path"), "text", "stress"
    )


def read_keyless_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read legacy gold as ``title`` and rates named by foot, normalizing NaN to null and negative zero to zero."""
    rates = [
        (nanvl(col(f"`{pattern}`"), lit(None)) + 0.0).alias(foot)
        for foot, pattern in FEET.items()
    ]
    return spark.read.parquet(path).select("title", *rates)


def import_legacy_tables(
    warehouse: Warehouse, legacy_silver_path: str, legacy_gold_path: str
) -> DataFrame:
    """Import distinct legacy rows into the warehouse and return each document's ``doc_id`` and ``status``.

    A text is ``matched`` if legacy gold contains the exact profile computed from its stress string, and ``rebuilt``
    otherwise. Its batch ID is its file's parent directory. A profile with no matching text is ``gold_only`` and has a
    null batch ID. Keys are derived from content, so the import is idempotent. The legacy tables are not modified.
    """
    spark = warehouse.silver.spark
    texts = _with_surrogate_keys(read_flat_silver(spark, legacy_silver_path), kind=0)
    texts = materialize(
        texts.withColumn("batch_id", try_element_at(split("file_path", "/"), lit(-2)))
    )
    computed = materialize(
        to_gold(texts).withColumn("profile", struct(*_PROFILE_COLUMNS))
    )
    legacy_gold = _with_surrogate_keys(
        read_keyless_gold(spark, legacy_gold_path), kind=1
    ).withColumn("profile", struct(*_PROFILE_COLUMNS))
    legacy_gold = materialize(
        legacy_gold.withColumn("batch_id", lit(None).cast("string"))
    )
    orphans = legacy_gold.join(
        computed.select("profile").distinct(), "profile", "left_anti"
    )

    warehouse.silver.append_missing(texts)
    warehouse.gold.append_missing(computed.unionByName(orphans))

    compared = lookup_join(
        computed,
        legacy_gold.select("profile", lit("matched").alias("status")),
        ["profile"],
    )
    statuses = compared.select(
        "doc_id", coalesce("status", lit("rebuilt")).alias("status")
    )
    return statuses.union(orphans.select("doc_id", lit("gold_only")))


def _with_surrogate_keys(df: DataFrame, kind: int) -> DataFrame:
    """Deduplicate rows and add a ``doc_id`` built from the content hash, ``kind`` and rank among hash collisions.

    The IDs are negative to avoid colliding with documents numbered from zero.
    """
    content_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    hashed = df.withColumn(
        "hash", content_hash.bitwiseOR(-(1 << 63)).bitwiseAND(-2 * KEYS_PER_HASH)
    )
    rank = row_number().over(Window.partitionBy("hash").orderBy(*df.columns)) - 1
    ranked = hashed.repartition("hash").distinct().withColumn("rank", rank)
    validated_rank = when(col("rank") < KEYS_PER_HASH, col("rank")).otherwise(
        raise_error("too many equal hashes")
    )
    return ranked.select(
        (col("hash") + kind * KEYS_PER_HASH + validated_rank).alias("doc_id"),
        *df.columns,
    )
