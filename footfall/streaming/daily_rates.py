"""Maintain daily text counts and pooled foot rates, including arbitrarily late data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, rpad, try_divide
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.meter import FEET, count_matches
from footfall.functions.names import batch_day, to_batch_id, to_utc_seconds
from footfall.operators.scansion import to_silver
from footfall.sources.datasets import RATE_FIELDS, SCHEMAS
from footfall.sources.tables import BatchTable, KeyedTable
from footfall.streaming.inbox import Inbox

MATCH_FIELDS = ", ".join(f"{foot} BIGINT" for foot in FEET)
LEDGER_SCHEMA = f"doc_id BIGINT, batch_id STRING, stored_day DATE, stress_length BIGINT, {MATCH_FIELDS}"
DAY_SCHEMA = f"stored_day DATE, n_texts BIGINT, stress_length BIGINT, {RATE_FIELDS}"


@dataclass(frozen=True)
class DailyRates:
    """Daily aggregates, backed by a ledger table of per-text counts with one batch per day.

    The days affected by a micro-batch are recomputed from the ledger rather than incremented, so
    duplicate texts and replayed micro-batches are never double-counted.
    """

    ledger: BatchTable
    days: KeyedTable

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> DailyRates:
        """Open the ledger and daily aggregate tables as subdirectories of ``root``."""
        return cls(
            BatchTable(spark, f"{root}/ledger", LEDGER_SCHEMA, ["doc_id"]),
            KeyedTable(spark, f"{root}/days", DAY_SCHEMA, ["stored_day"]),
        )

    def add(self, texts_df: DataFrame, dictionary_df: DataFrame) -> None:
        """Append new texts' counts to the ledger and recompute the aggregates by UTC date of ``stored_at``."""
        dated_df = texts_df.select(
            "doc_id",
            rpad(batch_day(to_batch_id("stored_at")), 14, "0").alias("batch_id"),
            to_utc_seconds("stored_at").cast("date").alias("stored_day"),
            "text",
        )
        existing_ids_df = self.ledger.near(dated_df).select("doc_id")
        silver_df = to_silver(
            dated_df.dropDuplicates(["doc_id"]).join(
                existing_ids_df, "doc_id", "left_anti"
            ),
            dictionary_df,
        )
        match_counts = {
            name: count_matches("stress", foot) for name, foot in FEET.items()
        }
        self.ledger.append(
            silver_df.withColumns({"stress_length": length("stress"), **match_counts})
        )

        total_length = F.sum("stress_length")
        pooled_rates = [
            try_divide(F.sum(foot), total_length).alias(foot) for foot in FEET
        ]
        grouped_by_day = self.ledger.near(dated_df).groupBy("stored_day")
        self.days.upsert(
            grouped_by_day.agg(
                count("*").alias("n_texts"),
                total_length.alias("stress_length"),
                *pooled_rates,
            )
        )

    def follow(self, inbox: Inbox, dictionary_df: DataFrame) -> StreamingQuery:
        """Start a streaming query that updates the daily aggregates for each micro-batch of texts."""
        return inbox.start(
            inbox.read(SCHEMAS["bronze_texts"]),
            lambda batch_df: self.add(batch_df, dictionary_df),
        )
