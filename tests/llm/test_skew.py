"""Test that salting spreads a hot key across tasks without changing the join result."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from footfall.llm.skew import find_heavy_keys, salted_join
from tests.support import collect_sorted_rows


def test_salts_only_hot_keys_and_matches_unsalted_join(spark):
    skewed_df = spark.range(3_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    )
    lookup_df = (
        skewed_df.filter("key <> 7")
        .groupBy("key")
        .agg(F.min("id").alias("first"), count("*").alias("n_rows"))
    )
    assert collect_sorted_rows(find_heavy_keys(lookup_df, ["key"], col("n_rows"))) == [
        (-1, 8)
    ]
    assert collect_sorted_rows(
        salted_join(skewed_df, lookup_df, ["key"])
    ) == collect_sorted_rows(skewed_df.join(lookup_df.drop("n_rows"), "key"))
