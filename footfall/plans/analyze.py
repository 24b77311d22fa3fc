"""The main job: analyze documents, extend the dictionary, and write the silver and gold tables.

Documents need the warehouse's key, ``batch_id``, ``file_path`` and ``text``. Dictionary, silver and gold are
written in that order, each derived from the previous one. All three therefore use the same guesses, even
if the predictor is nondeterministic, and a document is fully processed once it is in gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, length, lit

from footfall.models.predictors import Predictor
from footfall.operators.dictionary import GUESSED
from footfall.operators.joins import (
    SizedDataFrame,
    lookup_join,
    materialize_with_size,
    estimate_row_bytes,
)
from footfall.operators.scansion import (
    add_guesses,
    prepare_dictionary,
    to_gold,
    to_silver,
)
from footfall.operators.vocabulary import find_unknown_words
from footfall.plans.ingest import ingest
from footfall.plans.warehouse import IntakeZones, Warehouse
from footfall.scratch import materialize, materialize_with_metrics
from footfall.session import repartition_if_small
from footfall.sources import uploads as upload_source
from footfall.sources import web
from footfall.sources.dictionary import DictionaryTable


def grow_dictionary(
    documents: DataFrame, dictionary: DictionaryTable, predictor: Predictor | None
) -> None:
    """Predict the stress of each unknown word once and append the predictions to the dictionary."""
    if predictor is not None:
        _update_and_prepare_dictionary(dictionary, documents, predictor)


def write_silver(
    documents: DataFrame,
    warehouse: Warehouse,
    predictor: Predictor | None = None,
    line_barriers: bool = True,
) -> DataFrame:
    """Extend the dictionary, overwrite the documents' batches in silver, and return their silver rows."""
    return warehouse.silver.replace_batches(
        _build_silver(documents, warehouse, predictor, line_barriers), documents
    )


def analyze(
    documents: DataFrame,
    warehouse: Warehouse,
    predictor: Predictor | None = None,
    line_barriers: bool = True,
) -> None:
    """Analyze complete batches, overwriting their existing rows in silver and gold."""
    silver = write_silver(documents, warehouse, predictor, line_barriers)
    warehouse.gold.replace_batches(to_gold(silver, warehouse.key), documents)


def analyze_missing_documents(
    documents: DataFrame,
    warehouse: Warehouse,
    predictor: Predictor | None = None,
    line_barriers: bool = True,
) -> None:
    """Incrementally process the documents that are not yet in gold, leaving existing rows unchanged.

    Use this to add a partial batch or to resume a run that stopped between writes. Pending documents are
    identified by key only. Documents already in silver are not reprocessed: their profiles are
    computed from the stored stress strings.
    """
    key = warehouse.key
    silver = warehouse.silver
    gold = warehouse.gold
    if silver.is_new() and gold.is_new():
        analyze(documents, warehouse, predictor, line_barriers)
        return
    input_keys = documents.select(*key, "batch_id")
    silver_extent, gold_extent = input_keys.agg(silver.extent(), gold.extent()).first()
    existing_silver = silver.within(silver_extent)
    pending = (
        input_keys.dropDuplicates(key)
        .join(gold.within(gold_extent).select(key), key, "left_anti")
        .join(existing_silver.select(*key, lit(True).alias("in_silver")), key, "left")
    )
    is_new = isnull("in_silver")
    key_bytes = F.sum(estimate_row_bytes(pending.select(key)))
    pending, n_bytes, n_silver_only, n_new = materialize_with_metrics(
        pending, key_bytes, count_if(~is_new), count_if(is_new)
    )
    if n_silver_only:
        silver_only_keys = SizedDataFrame(
            pending.filter(~is_new).select(key), n_bytes, n_silver_only
        )
        gold.append(
            to_gold(lookup_join(existing_silver, silver_only_keys, key, "inner"), key)
        )
    if n_new:
        new_documents = lookup_join(
            repartition_if_small(documents),
            SizedDataFrame(pending.filter(is_new).select(key), n_bytes, n_new),
            key,
            "inner",
        )
        new_silver, n_new_silver = materialize_with_metrics(
            _build_silver(new_documents, warehouse, predictor, line_barriers),
            count("*"),
        )
        if n_new_silver:
            silver.append(new_silver)
            gold.append(to_gold(new_silver, key))


def analyze_uploads(
    uploads: DataFrame,
    intake: IntakeZones,
    warehouse: Warehouse,
    predictor: Predictor | None = None,
) -> None:
    """Ingest upload requests and process them through to gold. The warehouse must be keyed by upload and member."""
    analyze_missing_documents(
        upload_source.to_documents(ingest(uploads, intake)), warehouse, predictor
    )


def analyze_pages(
    pages: DataFrame,
    batch_id: str,
    warehouse: Warehouse,
    predictor: Predictor | None = None,
) -> None:
    """Analyze the latest fetch of each URL as one batch."""
    analyze(materialize(web.as_documents(pages, batch_id)), warehouse, predictor)


def summarize_batches(warehouse: Warehouse) -> DataFrame:
    """Summarize the silver and gold rows of each batch. Mismatched row counts indicate an incomplete batch."""
    silver = warehouse.silver.read().groupBy("batch_id")
    gold = warehouse.gold.read().groupBy("batch_id")
    return (
        silver.agg(
            count("*").alias("silver_rows"),
            F.sum(length("stress")).alias("stress_length"),
        )
        .join(
            gold.agg(count("*").alias("gold_rows"), avg("iamb").alias("mean_iamb")),
            "batch_id",
            "full",
        )
        .fillna(0, ["silver_rows", "gold_rows", "stress_length"])
        .select("batch_id", "silver_rows", "gold_rows", "stress_length", "mean_iamb")
    )


def _update_and_prepare_dictionary(
    dictionary: DictionaryTable, documents: DataFrame, predictor: Predictor | None
) -> SizedDataFrame:
    """Append the predictor's guesses and return a prepared dictionary that includes them. Reads the table once."""
    prepared = prepare_dictionary(dictionary.read(), documents)
    if predictor is None:
        return prepared
    # Without the checkpoint, Spark could push the filter down and run the predictor a second time.
    predictions = materialize_with_size(
        predictor(find_unknown_words(documents, prepared)).select(
            "word", "stress", "batch_id"
        )
    )
    guesses = predictions.rows.filter(col("stress").isNotNull())
    dictionary.append(
        guesses.select("word", "stress", lit(GUESSED).alias("origin"), "batch_id")
    )
    return add_guesses(prepared, predictions)


def _build_silver(
    documents: DataFrame,
    warehouse: Warehouse,
    predictor: Predictor | None,
    line_barriers: bool,
) -> DataFrame:
    dictionary = _update_and_prepare_dictionary(
        warehouse.dictionary, documents, predictor
    )
    projected = documents.select(*warehouse.key, "batch_id", "file_path", "text")
    return to_silver(projected, dictionary, warehouse.key, line_barriers)
