"""Variants of the main analysis job, which computes profiles from texts, uploads or web pages."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, desc

from footfall.functions.meter import FEET, rate_columns
from footfall.functions.names import extract_title
from footfall.models.stress import SuffixModel
from footfall.operators.scansion import to_silver
from footfall.plans.analyze import (
    analyze,
    analyze_pages,
    analyze_uploads,
    summarize_batches,
    analyze_missing_documents,
    write_silver,
)
from footfall.plans.batch import run_documents
from footfall.plans.warehouse import FILE_KEY_FIELDS, IntakeZones, Warehouse
from footfall.queries import inputs
from footfall.queries.definitions import TEXT_CTES, build_rates_sql, build_text_ctes
from footfall.scratch import new_scratch_path
from footfall.sources.datasets import read_table

# External predictor that stresses the last vowel group. It skips words with an apostrophe and buffers output until EOF.
LAST_SYLLABLE_PROGRAM = [
    "awk",
    """!/'/ { stress[$0] = ""; for (n = gsub(/[aeiouy]+/, "&"); n > 0; n--) stress[$0] = stress[$0] (n == 1) }
       END { for (word in stress) print word "," stress[word] }""",
]


def analyze_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each text's stress string and five foot rates, and add predicted entries to the dictionary."""
    warehouse = inputs.create_warehouse(spark, data_dir)
    analyze(
        inputs.bronze(spark, data_dir),
        warehouse,
        inputs.load_external_predictor(spark, data_dir),
    )
    return warehouse.read().select("doc_id", "batch_id", "title", "stress", *FEET)


CORPUS_PROFILES_SQL = f"{TEXT_CTES} SELECT doc_id, batch_id, title, stress, {build_rates_sql('stress')} FROM scanned"


def analyze_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with a suffix model trained on the dictionary instead of an external predictor."""
    warehouse = inputs.create_warehouse(spark, data_dir).counting_guesses()
    analyze(
        inputs.bronze(spark, data_dir),
        warehouse,
        SuffixModel.fit(warehouse.dictionary.read()).predict,
    )
    return warehouse.read().select("doc_id", "title", "stress", "n_guessed", *FEET)


MODEL_PROFILES_SQL = f"""{TEXT_CTES}, modelled AS (
    SELECT doc_id, count(m.word) AS n_guessed, string_agg(coalesce(m.stress, r.stress), '' ORDER BY pos) AS stress
    FROM resolved r LEFT JOIN by_suffix m ON m.word = if(resolved_by IN ('guess', 'unresolved'), r.word, NULL)
    GROUP BY doc_id
)
SELECT doc_id, title, m.stress, n_guessed, {build_rates_sql("m.stress")} FROM modelled m JOIN scanned USING (doc_id)
"""


def analyze_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profiles with line breaks treated as spaces, so that prose wrapping does not affect the result."""
    documents = inputs.bronze(spark, data_dir).select(
        "doc_id", extract_title("file_path").alias("title"), "text"
    )
    silver = to_silver(
        documents,
        inputs.read_dictionary_with_guesses(spark, data_dir),
        line_barriers=False,
    )
    return silver.select("doc_id", "title", "stress", *rate_columns("stress"))


UNWRAPPED_PROFILES_SQL = f"{build_text_ctes(line_break=' ')} SELECT doc_id, title, stress, {build_rates_sql('stress')} FROM scanned"


def sink_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's cleaned text and full stress string to silver, and read them back."""
    silver = Warehouse.under(spark, new_scratch_path(spark, "warehouse")).silver
    silver.replace_batches(
        to_silver(
            inputs.bronze(spark, data_dir),
            inputs.read_dictionary_with_guesses(spark, data_dir),
        )
    )
    return silver.read()


SILVER_ROWS_SQL = (
    f"{TEXT_CTES} SELECT doc_id, batch_id, file_path, text, stress FROM scanned"
)


def resume_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the largest batch failing between the silver and gold writes, resume, and return batch totals."""
    warehouse = inputs.create_warehouse(spark, data_dir)
    documents = inputs.bronze(spark, data_dir)
    predictor = inputs.load_external_predictor(spark, data_dir)
    batch_sizes = documents.groupBy("batch_id").agg(
        count_distinct("doc_id").alias("n_docs")
    )
    in_largest_batch = col("batch_id").isin(
        [
            row.batch_id
            for row in batch_sizes.orderBy(desc("n_docs"), "batch_id").take(1)
        ]
    )

    analyze(documents.filter(~in_largest_batch), warehouse, predictor)
    write_silver(documents.filter(in_largest_batch), warehouse, predictor)
    # Pass all documents, so the resumed run has to detect the incomplete batch itself.
    analyze_missing_documents(documents, warehouse, predictor)
    return summarize_batches(warehouse)


BATCH_TOTALS_SQL = f"""{TEXT_CTES}
SELECT batch_id, count(*) AS silver_rows, count(*) AS gold_rows,
       CAST(sum(length(stress)) AS BIGINT) AS stress_length, avg(iamb) AS mean_iamb
FROM (SELECT batch_id, stress, {build_rates_sql("stress")} FROM scanned) GROUP BY batch_id
"""


def run_and_publish(
    spark: SparkSession, data_dir: str, second_run_from: str = "202407"
) -> DataFrame:
    """Run two loads with an external predictor and month-partitioned CSV gold, then read the published tables."""
    warehouse = inputs.create_warehouse(spark, data_dir)
    documents = inputs.bronze(spark, data_dir)
    in_second_run = col("batch_id") >= second_run_from
    for run_df in (documents.filter(~in_second_run), documents.filter(in_second_run)):
        run_documents(
            run_df,
            dictionary=warehouse.dictionary.path,
            silver=warehouse.silver.path,
            gold=warehouse.gold.path,
            predictor=LAST_SYLLABLE_PROGRAM,
            output_format="csv",
            partition_by="batch_month",
            silver_table="published_silver",
            gold_table="published_gold",
        )
    joined = spark.table("published_gold").join(
        spark.table("published_silver").select("doc_id", "stress"), "doc_id"
    )
    return joined.select("doc_id", "batch_id", "batch_month", "title", "stress", *FEET)


LAST_SYLLABLE_PROFILES_SQL = f"""{TEXT_CTES}, piped AS (
    SELECT doc_id, string_agg(CASE WHEN resolved_by NOT IN ('guess', 'unresolved') THEN stress
                                   WHEN contains(word, chr(39)) THEN '9'
                                   ELSE lpad('1', CAST(len(regexp_extract_all(word, '[aeiouy]+')) AS INT), '0')
                              END, '' ORDER BY pos) AS stress
    FROM resolved GROUP BY doc_id
)
SELECT doc_id, batch_id, coalesce(nullif(batch_id[:6], ''), 'unknown') AS batch_month, title, p.stress,
       {build_rates_sql("p.stress")}
FROM piped p JOIN scanned USING (doc_id)
"""


def uploads_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from base64 uploads through landing, bronze and silver to gold."""
    intake = IntakeZones.under(spark, new_scratch_path(spark, "intake"))
    warehouse = inputs.create_warehouse(spark, data_dir, FILE_KEY_FIELDS)
    uploads = read_table(spark, data_dir, "uploads")
    analyze_uploads(
        uploads, intake, warehouse, inputs.load_external_predictor(spark, data_dir)
    )
    return warehouse.gold.read()


def web_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a profile for the latest fetch of each URL, using the run timestamp as the batch ID."""
    warehouse = inputs.create_warehouse(spark, data_dir)
    pages = read_table(spark, data_dir, "online_works")
    batch_id = f"{datetime.now(timezone.utc):%Y%m%d%H%M%S}"
    analyze_pages(
        pages, batch_id, warehouse, inputs.load_external_predictor(spark, data_dir)
    )
    return warehouse.read().select(
        col("file_path").alias("url"), col("doc_id").alias("page_id"), "stress", *FEET
    )
