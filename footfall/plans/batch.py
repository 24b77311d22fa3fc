"""Entry points that analyze a batch's files or a DataFrame of documents, then write and publish the tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, when, xxhash64

from footfall.functions.markup import html_to_text
from footfall.functions.names import object_key
from footfall.models.predictors import Predictor, from_program
from footfall.operators.scansion import to_gold
from footfall.plans.analyze import write_silver
from footfall.plans.warehouse import Warehouse
from footfall.scratch import materialize
from footfall.sources.files import read_documents, read_texts
from footfall.sources.formats import (
    validate_save_mode,
    parse_column_list,
    exists,
    lowercase_keys,
    empty_dataframe,
)
from footfall.sources.tables import PARTITION_BY_BATCH, PARTITION_BY_PERIOD

FILE_FORMATS = ("text", "html")
TABLE_FORMATS = ("csv", "json", "parquet")
TABLE_SCHEMA = "doc_id BIGINT, file_path STRING, text STRING"


def run_batch(
    spark: SparkSession,
    batch_id: str,
    *,
    source: str,
    dictionary: str,
    silver: str,
    gold: str,
    input_format: str = "text",
    reader_options: Mapping[str, str] | None = None,
    layout: str | Sequence[str] = PARTITION_BY_BATCH,
    **job_options: object,
) -> Warehouse:
    """Analyze the files in ``<source>/<batch_id>``. Additional arguments are passed to :func:`run_documents`.

    ``text`` and ``html`` files are one document each; ``csv``, ``json`` and ``parquet`` files contain rows of
    ``doc_id, file_path, text``. The reader option ``wholetext=false`` selects line mode, in which line breaks
    are not barriers. New tables are partitioned by batch by default, so a rerun only rewrites its own batch's files.
    """
    _require_arguments(batch_id=batch_id, source=source, input_format=input_format)
    options = lowercase_keys(reader_options)
    whole_text = str(options.pop("wholetext", True)).lower() == "true"
    # Materialize because the documents are read twice and opening many small files is the bottleneck.
    documents = materialize(read_batch(spark, source, batch_id, input_format, options))
    table_paths = {"dictionary": dictionary, "silver": silver, "gold": gold}
    return run_documents(
        documents, **table_paths, layout=layout, line_barriers=whole_text, **job_options
    )


def run_documents(
    documents: DataFrame,
    *,
    dictionary: str,
    silver: str,
    gold: str,
    predictor: Predictor | Sequence[str] | None = None,
    line_barriers: bool = True,
    output_format: str = "parquet",
    save_mode: str = "append",
    writer_options: Mapping[str, str] | None = None,
    layout: str | Sequence[str] = PARTITION_BY_PERIOD,
    partition_by: str | Sequence[str] = (),
    silver_table: str | None = None,
    gold_table: str | None = None,
    permanent: bool = False,
) -> Warehouse:
    """Analyze complete batches of ``doc_id, batch_id, file_path, text`` and write the dictionary, silver and gold.

    The ``predictor`` for unknown words may be the command line of an external program. Silver is always Parquet, and
    a rerun overwrites its batches there. Gold follows ``save_mode``: ``append`` adds or replaces only these batches,
    ``overwrite`` replaces the whole table, ``ignore`` skips the write if the table has data, and ``error`` raises if
    it does. An empty input is a no-op, so results are preserved after their source files are deleted.

    ``layout`` sets the partition columns of new tables, and ``partition_by`` overrides them for a new gold table.
    After the run, the full tables are registered as ``silver_table`` and ``gold_table``, either for this session
    only or, if ``permanent``, in its catalog.
    """
    _require_arguments(
        dictionary=dictionary, silver=silver, gold=gold, output_format=output_format
    )
    save_mode = validate_save_mode(save_mode)
    warehouse = Warehouse.at(
        documents.sparkSession,
        dictionary,
        silver,
        gold,
        gold_format=output_format,
        gold_options=writer_options,
        partition_by=parse_column_list(layout),
        gold_partition_by=parse_column_list(partition_by),
    )
    gold_is_new = warehouse.gold.is_new() or (
        save_mode != "append" and warehouse.gold.read().isEmpty()
    )
    if save_mode.startswith("error") and not gold_is_new:
        raise FileExistsError(f"{gold} already holds profiles")
    if partition_by and warehouse.gold.layout() != parse_column_list(partition_by):
        raise ValueError(
            f"{gold} is already partitioned by {', '.join(warehouse.gold.layout())}"
        )

    if not documents.isEmpty():
        predictor_fn = (
            predictor
            if predictor is None or callable(predictor)
            else from_program(predictor)
        )
        profiles = to_gold(
            write_silver(documents, warehouse, predictor_fn, line_barriers)
        )
        if save_mode == "overwrite":
            warehouse.gold.overwrite(profiles)
        elif save_mode == "append" or gold_is_new:
            warehouse.gold.replace_batches(profiles, documents)
    for name, table in ((silver_table, warehouse.silver), (gold_table, warehouse.gold)):
        if name:
            table.publish(name, permanent)
    return warehouse


def read_batch(
    spark: SparkSession,
    source: str,
    batch_id: str,
    format: str = "text",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the documents in a batch's directory, or return an empty DataFrame if it does not exist."""
    batch_dir = f"{source}/{batch_id}"
    format = format.lower()
    if format not in FILE_FORMATS + TABLE_FORMATS:
        raise ValueError(
            f"unknown input format {format!r}; use one of {', '.join(FILE_FORMATS + TABLE_FORMATS)}"
        )
    if not exists(spark, batch_dir):
        documents = empty_dataframe(spark, TABLE_SCHEMA)
    elif format in TABLE_FORMATS:
        documents = read_documents(
            spark, batch_dir, format, TABLE_SCHEMA, options=options
        )
    else:
        text = html_to_text("text") if format == "html" else col("text")
        files = read_texts(spark, batch_dir, options)
        # File numbers are only unique within a directory, so nested files use a hash of their path.
        is_top_level = substring_index("path", "/", -2) == object_key(
            lit(batch_id), "file_name"
        )
        doc_id = when(is_top_level, col("doc_id")).otherwise(xxhash64("path"))
        documents = files.select(
            doc_id.alias("doc_id"), col("path").alias("file_path"), text.alias("text")
        )
    return documents.withColumn("batch_id", lit(batch_id))


def _require_arguments(**arguments: str) -> None:
    if missing := [name for name, value in arguments.items() if not value]:
        raise ValueError(f"missing required argument: {', '.join(missing)}")
