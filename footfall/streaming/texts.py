"""Streaming ingestion and analysis, using the same code as the batch jobs."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from footfall.models.predictors import Predictor
from footfall.plans.analyze import (
    analyze_uploads,
    analyze_missing_documents,
    grow_dictionary,
)
from footfall.plans.ingest import ingest
from footfall.plans.warehouse import IntakeZones, Warehouse
from footfall.sources.datasets import SCHEMAS
from footfall.sources.dictionary import DictionaryTable
from footfall.streaming.inbox import Inbox


def ingest_upload_stream(inbox: Inbox, intake: IntakeZones) -> StreamingQuery:
    """Validate, land and extract each incoming upload exactly once."""
    return inbox.start(
        inbox.read(SCHEMAS["uploads"]), lambda batch_df: ingest(batch_df, intake)
    )


def update_dictionary_from_stream(
    inbox: Inbox, dictionary: DictionaryTable, predictor: Predictor
) -> StreamingQuery:
    """Add new words from incoming texts to the dictionary. The table itself holds the state across micro-batches."""
    return inbox.start(
        inbox.read(SCHEMAS["bronze_texts"]),
        lambda batch_df: grow_dictionary(batch_df, dictionary, predictor),
    )


def profile_text_stream(
    inbox: Inbox, warehouse: Warehouse, predictor: Predictor | None = None
) -> StreamingQuery:
    """Write each incoming text to silver and gold exactly once, adding new words to the dictionary."""
    return inbox.start(
        inbox.read(SCHEMAS["bronze_texts"]),
        lambda batch_df: analyze_missing_documents(batch_df, warehouse, predictor),
    )


def profile_upload_stream(
    inbox: Inbox,
    intake: IntakeZones,
    warehouse: Warehouse,
    predictor: Predictor | None = None,
) -> StreamingQuery:
    """Process each incoming upload through to the gold layer, in a warehouse keyed by upload and member."""
    uploads_df = inbox.read(SCHEMAS["uploads"])
    return inbox.start(
        uploads_df,
        lambda batch_df: analyze_uploads(batch_df, intake, warehouse, predictor),
    )
