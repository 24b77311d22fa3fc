"""Maintain the latest profile per title from a stream of gold rows that may be late or duplicated."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import count, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.meter import FEET
from footfall.plans.maintenance import open_title_table, version_order
from footfall.session import override_setting, get_shuffle_partitions
from footfall.sources.datasets import SCHEMAS
from footfall.sources.tables import VersionedTable
from footfall.streaming.inbox import Inbox


def latest_profile_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the target table of :func:`stream_latest_profiles`: one gold row per title, plus ``n_versions``."""
    return open_title_table(spark, path, ["n_versions"])


def stream_latest_profiles(
    inbox: Inbox, table: VersionedTable, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts the titles changed in each micro-batch.

    Spark's state store holds the ids seen and one row per title. The query emits totals rather than increments,
    so replays are idempotent. Use the RocksDB state store provider to keep the state off-heap.
    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run.
    """
    profiles_df = inbox.read(SCHEMAS["gold_profiles"])
    latest = max_by(struct("doc_id", "batch_id", *FEET), version_order())
    latest_profiles_df = (
        profiles_df.mapInArrow(_deduplicate_within_partition, profiles_df.schema)
        .dropDuplicates(["doc_id"])
        .groupBy("title")
        .agg(latest.alias("latest"), count("*").alias("n_versions"))
        .select("title", "latest.*", "n_versions")
    )
    with override_setting(
        inbox.spark,
        "spark.sql.shuffle.partitions",
        state_partitions or get_shuffle_partitions(inbox.spark),
    ):
        return inbox.start(latest_profiles_df, table.upsert, "update")


def _deduplicate_within_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch map-side, since streaming deduplication shuffles all copies of a row to one task."""
    for batch in batches:
        yield batch.take(np.unique(batch["doc_id"].to_numpy(), return_index=True)[1])
