"""Queries that write, upsert and publish the silver and gold tables."""

from __future__ import annotations

from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnan,
    isnull,
    lit,
    when,
)

from footfall.functions.meter import BARRIER, FEET, count_matches
from footfall.functions.names import batch_month
from footfall.functions.vectors import is_finite
from footfall.operators.profiles import deduplicate_documents, with_genre
from footfall.operators.scansion import to_gold
from footfall.plans.maintenance import (
    backfill,
    restore_from_silver,
    open_title_table,
    upsert_latest,
)
from footfall.plans.warehouse import Warehouse
from footfall.queries import inputs
from footfall.queries.definitions import FOOT_PATTERNS, RATE_COLUMNS_SQL, WAREHOUSE_CTES
from footfall.scratch import new_scratch_path, materialize
from footfall.session import run_concurrently
from footfall.sources.formats import read_rows, write_rows

MONTHLY_DASHBOARD = """
SELECT substring(s.batch_id, 1, 6) AS batch_month, count(*) AS n_texts, count(DISTINCT s.batch_id) AS n_batches,
       sum(s.stress_length) AS stress_length, avg(spondee) AS spondee, avg(dactyl) AS dactyl,
       avg(anapest) AS anapest, avg(trochee) AS trochee, avg(iamb) AS iamb
FROM (SELECT doc_id, batch_id, length(stress) AS stress_length FROM silver) s JOIN gold USING (doc_id)
GROUP BY 1
"""


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold table from stored stress strings, without rereading the source text."""
    gold = _create_empty_warehouse(spark).gold
    gold.replace_batches(deduplicate_documents(to_gold(inputs.silver(spark, data_dir))))
    return gold.read()


REBUILT_GOLD_SQL = f"{WAREHOUSE_CTES} SELECT * FROM recomputed"


def catalog_sql(
    spark: SparkSession, data_dir: str, question: str = MONTHLY_DASHBOARD
) -> DataFrame:
    """Write silver and gold, register them in the catalog under those names, and run a SQL query on them."""
    warehouse = _create_empty_warehouse(spark)
    restore_from_silver(warehouse, inputs.silver(spark, data_dir))
    warehouse.publish()
    return spark.sql(question)


MONTHLY_DASHBOARD_SQL = f"""{WAREHOUSE_CTES}
SELECT batch_id[:6] AS batch_month, count(*) AS n_texts, count(DISTINCT batch_id) AS n_batches,
       CAST(sum(length(stress)) AS BIGINT) AS stress_length, avg(COLUMNS({list(FOOT_PATTERNS)}))
FROM silver JOIN recomputed USING (doc_id, batch_id) GROUP BY 1
"""


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute stress from stored cleaned text with the current dictionary; update changed silver and gold rows."""
    warehouse = _create_empty_warehouse(spark)
    restore_from_silver(warehouse, inputs.silver(spark, data_dir))
    changes = backfill(warehouse, inputs.read_dictionary_with_guesses(spark, data_dir))
    before_df = changes.select(
        "doc_id", count_matches("old_stress", BARRIER).alias("old_barriers")
    )
    after_df = warehouse.read().withColumn(
        "new_barriers", count_matches("stress", BARRIER)
    )
    return after_df.join(before_df, "doc_id").select(
        "doc_id", "stress", "old_barriers", "new_barriers", "iamb"
    )


RESCANNED_SILVER_SQL = f"""{WAREHOUSE_CTES}, pieces AS (
    SELECT doc_id, generate_subscripts(string_split(text, ' '), 1) AS pos, unnest(string_split(text, ' ')) AS word
    FROM silver
), rescanned AS (
    SELECT doc_id, string_agg(CASE word WHEN '' THEN '' WHEN 'nnn' THEN '9'
                              ELSE coalesce(e.stress, g.stress, '9') END, '' ORDER BY pos) AS stress
    FROM pieces LEFT JOIN entries e USING (word) LEFT JOIN guesses g USING (word) GROUP BY doc_id
)
SELECT doc_id, r.stress, len(regexp_extract_all(s.stress, '9')) AS old_barriers,
       len(regexp_extract_all(r.stress, '9')) AS new_barriers,
       len(regexp_extract_all(r.stress, '01')) / nullif(length(r.stress), 0) AS iamb
FROM rescanned r JOIN silver s USING (doc_id) WHERE r.stress <> s.stress
"""


def gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profiles computed from silver into a table that holds each title's latest profile."""
    table = open_title_table(spark, new_scratch_path(spark, "titles"))
    upsert_latest(table, inputs.gold(spark, data_dir))
    changes = upsert_latest(table, to_gold(inputs.silver(spark, data_dir)))
    merged_df = table.read().join(changes, "title", "left").fillna("kept", "action")
    return merged_df.select("title", "doc_id", "batch_id", "action", *FEET)


LATEST_BY_TITLE_SQL = f"""{WAREHOUSE_CTES}
SELECT title, doc_id, batch_id,
       CASE WHEN NOT is_source THEN 'kept' WHEN title IN (SELECT title FROM gold) THEN 'updated'
            ELSE 'inserted' END AS action, {RATE_COLUMNS_SQL}
FROM (SELECT *, false AS is_source FROM gold UNION ALL BY NAME SELECT *, true AS is_source FROM recomputed)
QUALIFY row_number() OVER (PARTITION BY title ORDER BY batch_id DESC, doc_id DESC, is_source) = 1
"""


def sink_gold_modes(
    spark: SparkSession, data_dir: str, second_load_from: str = "202207"
) -> DataFrame:
    """Write gold in two loads for each format and save mode, and summarize the output of each combination."""
    gold = materialize(deduplicate_documents(inputs.gold(spark, data_dir)))
    is_second_load = col("batch_id") >= second_load_from

    def write_and_summarize(out_format: str, save_mode: str) -> DataFrame:
        path = new_scratch_path(spark, f"gold-{out_format}-{save_mode}")
        write_rows(gold.filter(~is_second_load), path, out_format, "error")
        write_rows(gold.filter(is_second_load), path, out_format, save_mode)
        return read_rows(spark, path, gold.schema, out_format).agg(
            lit(out_format).alias("out_format"),
            lit(save_mode).alias("save_mode"),
            count("*").alias("n_rows"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
            count_distinct("title").alias("n_titles"),
            count_if(isnull("iamb")).alias("n_null"),
            count_if(isnan("iamb")).alias("n_nan"),
            F.sum(when(is_finite(col("iamb")), col("iamb"))).alias("iamb_sum"),
        )

    combinations = product(
        ("parquet", "json", "csv"), ("append", "overwrite", "ignore")
    )
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *[partial(write_and_summarize, *pair) for pair in combinations]
        ),
    )


SAVE_MODE_OUTCOMES_SQL = f"""{WAREHOUSE_CTES}
SELECT out_format, save_mode, count(doc_id) AS n_rows, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       count(DISTINCT title) AS n_titles, count(doc_id) FILTER (iamb IS NULL) AS n_null,
       count(*) FILTER (isnan(iamb)) AS n_nan, sum(iamb) FILTER (isfinite(iamb)) AS iamb_sum
FROM (SELECT *, unnest(['append', 'overwrite', 'ignore']) AS save_mode
      FROM (SELECT unnest(['parquet', 'json', 'csv']) AS out_format))
LEFT JOIN (SELECT *, unnest(['append', if(batch_id < '202207', 'ignore', 'overwrite')]) AS save_mode FROM gold)
     USING (save_mode)
GROUP BY out_format, save_mode
"""


def sink_partitioned(
    spark: SparkSession, data_dir: str, partition_by: str = "batch_month,genre"
) -> DataFrame:
    """Write gold as gzip-compressed Parquet, partitioned by month and genre by default, and read it back."""
    gold = with_genre(
        deduplicate_documents(inputs.gold(spark, data_dir)),
        inputs.read_labels(spark, data_dir),
        default="",
    )
    output_df = gold.select(
        "doc_id", batch_month().alias("batch_month"), "genre", "title", *FEET
    )
    # An empty partition value would be read back as null.
    output_df = output_df.replace("", "unknown", ["batch_month", "genre"])
    path = new_scratch_path(spark, "gold")
    write_rows(
        output_df, path, "parquet", "error", partition_by, {"compression": "gzip"}
    )
    return read_rows(spark, path, output_df.schema).select(output_df.columns)


GOLD_BY_MONTH_AND_GENRE_SQL = f"""{WAREHOUSE_CTES}
SELECT doc_id, coalesce(nullif(batch_id[:6], ''), 'unknown') AS batch_month,
       coalesce(nullif(genre, ''), 'unknown') AS genre, title, {RATE_COLUMNS_SQL}
FROM gold LEFT JOIN genre_labels USING (doc_id)
"""


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.under(spark, new_scratch_path(spark, "warehouse"))
