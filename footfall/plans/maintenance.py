"""Table maintenance: compaction, corrections and backfills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, max_by, struct, when

from footfall.operators.dictionary import STORED, diff_dictionaries, entries
from footfall.operators.scansion import rescan, to_gold
from footfall.plans.warehouse import DOCUMENT_KEY_FIELDS, GOLD_FIELDS, Warehouse
from footfall.scratch import materialize, materialize_with_metrics
from footfall.sources.dictionary import DictionaryTable, read_dictionary
from footfall.sources.formats import exists, read_rows
from footfall.sources.tables import VersionedTable

VERSION_COLUMNS = ("batch_id", "doc_id")


def store_dictionary(df: DataFrame, target: str) -> DataFrame:
    """Write a new dictionary and read it back, including any extra input columns."""
    if exists(df.sparkSession, target):
        raise FileExistsError(f"{target} exists; a new dictionary needs a new location")
    DictionaryTable(df.sparkSession, target).append(df)
    return read_rows(df.sparkSession, target, df.schema).select(df.columns)


def compact_dictionary(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite a dictionary to a new path with one row per word. Running jobs keep reading the old path."""
    return store_dictionary(entries(read_dictionary(spark, source)), target)


def upsert_dictionary(dictionary: DictionaryTable, source: DataFrame) -> DataFrame:
    """Upsert entries from a trusted ``word, stress`` table and return the action taken for each word.

    Predicted entries are not rewritten, because supplied entries take precedence over them.
    """
    supplied = entries(dictionary.read().filter(col("origin") == STORED))
    diff, n_changes = materialize_with_metrics(
        diff_dictionaries(supplied, source),
        count_if(col("action").isin("inserted", "updated")),
    )
    if n_changes:
        dictionary.replace_supplied(diff)
    return diff


def restore_from_silver(warehouse: Warehouse, silver: DataFrame) -> None:
    """Deduplicate external silver rows by document key, write them, and rebuild their gold rows."""
    stored = warehouse.silver.replace_batches(silver.dropDuplicates(warehouse.key))
    warehouse.gold.replace_batches(to_gold(stored, warehouse.key))


def backfill(warehouse: Warehouse, dictionary: DataFrame) -> DataFrame:
    """Recompute stress strings with a newer dictionary; return the key and ``old_stress`` of changed rows.

    Gold is written first so that a retry still detects the changes until silver has been updated.
    """
    key = warehouse.key
    existing = warehouse.silver.read()
    rescanned = existing.withColumnRenamed("stress", "old_stress").join(
        rescan(existing, dictionary, key), key
    )
    changed = materialize(rescanned.filter(col("stress") != col("old_stress")))
    warehouse.gold.upsert(to_gold(changed, key))
    warehouse.silver.upsert(changed)
    return changed.select(*key, "old_stress")


def open_title_table(
    spark: SparkSession, path: str, counters: Sequence[str] = ()
) -> VersionedTable:
    """Open a gold table of the latest profile per title, with optional monotonically increasing ``counters``."""
    schema = ", ".join(
        [DOCUMENT_KEY_FIELDS, GOLD_FIELDS, *[f"{name} BIGINT" for name in counters]]
    )
    return VersionedTable(
        spark, path, schema, ["title"], version=[*VERSION_COLUMNS, *counters]
    )


def version_order() -> Column:
    """Return the sort key that orders profiles with the same title by version."""
    return struct(*VERSION_COLUMNS)


def upsert_latest(table: VersionedTable, profiles: DataFrame) -> DataFrame:
    """Upsert the latest profile per title; return ``title, action`` for ``inserted`` and ``updated`` rows."""
    latest = profiles.groupBy("title").agg(
        max_by(struct("*"), version_order()).alias("latest")
    )
    existing = table.near(profiles).select("title", version_order().alias("stored"))
    action = when(col("stored").isNull(), "inserted").when(
        version_order() > col("stored"), "updated"
    )
    candidates = (
        latest.select("latest.*")
        .join(existing, "title", "left")
        .withColumn("action", action)
    )
    changes = materialize(candidates.filter(col("action").isNotNull()))
    table.upsert(changes)
    return changes.select("title", "action")
