"""Tests for the operators that handle data skew by spreading hot keys across tasks."""

from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, lit, nullif, repeat, spark_partition_id, when

from footfall.operators.components import connected_components
from footfall.operators.joins import BROADCAST_SETTING, lookup_join, tiled_self_join
from footfall.operators.ordering import with_running_sums, top_per_group
from footfall.queries import inputs
from footfall.scratch import materialize
from footfall.session import override_setting
from tests.support import get_physical_plan, collect_sorted_rows


def make_skewed_df(spark, n_rows):
    """Build a skewed DataFrame in which about half of the rows have key 0."""
    return spark.range(n_rows).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id") % 97)
    )


def count_shuffled_rows(node):
    """Return the total number of shuffle records written by an executed plan."""
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_total = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 600, 0])
def test_lookup_join_matches_plain_join(spark, how, broadcast_bytes):
    df = make_skewed_df(spark, 5000).withColumn("key", nullif("key", lit(5)))
    lookup = spark.range(80).select(
        col("id").alias("key"), repeat(lit("x"), col("id") * 9).alias("value")
    )
    with override_setting(spark, BROADCAST_SETTING, broadcast_bytes):
        assert collect_sorted_rows(
            lookup_join(df, lookup, ["key"], how)
        ) == collect_sorted_rows(df.join(lookup, "key", how))


def test_lookup_join_over_broadcast_limit_keeps_hot_key_spread_across_partitions(spark):
    lookup = spark.range(1000).select(col("id").alias("key"), col("id").alias("value"))
    with override_setting(spark, BROADCAST_SETTING, 1000), override_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        joined = lookup_join(
            make_skewed_df(spark, 40_000).repartition(8), lookup, ["key"]
        )
        partition_sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
        assert "SortMergeJoin" in get_physical_plan(joined)
    assert (
        sum(partition_sizes) == 40_000
        and len([size for size in partition_sizes if size > 1000]) >= 8
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("hot_key", [-1, None])
def test_lookup_join_does_not_shuffle_unmatched_hot_key(spark, how, hot_key):
    df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(hot_key)
    )
    lookup = spark.range(1000).select(col("id").alias("key"), col("id").alias("value"))
    with (
        override_setting(spark, BROADCAST_SETTING, 1000),
        override_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        override_setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        joined = lookup_join(df, lookup, ["key"], how)
        assert set(joined.collect()) == set(df.join(lookup, "key", how).collect())
    assert (
        19_000
        < count_shuffled_rows(joined._jdf.queryExecution().executedPlan())
        <= 20_000 + 1000
    )


def test_lookup_join_detects_hot_keys_without_shuffling_entire_table(
    spark, monkeypatch
):
    shuffled_row_counts = []

    def materialize_spy(input_df):
        input_df.collect()
        shuffled_row_counts.append(
            count_shuffled_rows(input_df._jdf.queryExecution().executedPlan())
        )
        return materialize(input_df)

    monkeypatch.setattr("footfall.operators.joins.materialize", materialize_spy)
    df = make_skewed_df(spark, 5000)
    lookup = spark.range(20_000).select(
        col("id").alias("key"), col("id").alias("value")
    )
    with (
        override_setting(spark, BROADCAST_SETTING, 1000),
        override_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        override_setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        assert collect_sorted_rows(
            lookup_join(df, lookup, ["key"])
        ) == collect_sorted_rows(df.join(lookup, "key", "left"))
    assert 0 < sum(shuffled_row_counts) < 1000


@pytest.mark.parametrize("adaptive", [True, False])
def test_lookup_join_with_table_derived_from_same_dataframe(
    spark, sample_dir, adaptive
):
    profiles = inputs.read_profiles(spark, sample_dir)
    batch_sizes = profiles.groupBy("batch_id").count().filter("count > 1")
    with override_setting(spark, "spark.sql.adaptive.enabled", adaptive):
        assert collect_sorted_rows(
            lookup_join(profiles, batch_sizes, ["batch_id"])
        ) == collect_sorted_rows(profiles.join(batch_sizes, "batch_id", "left"))


def test_tiled_self_join_emits_each_pair_once_and_spreads_large_group_across_partitions(
    spark,
):
    df = make_skewed_df(spark, 400)
    pairs = (
        tiled_self_join(df, "key", "id", tile_rows=16)
        .select("a.id", "b.id", spark_partition_id())
        .collect()
    )
    expected = [
        (a.id, b.id) for a, b in combinations(sorted(df.collect()), 2) if a.key == b.key
    ]
    assert sorted(pair[:2] for pair in pairs) == expected
    partition_ids = [pair[2] for pair in pairs]
    assert max(map(partition_ids.count, set(partition_ids))) < len(pairs) / 3


def test_running_sums_and_lag_values_span_partition_boundaries(spark):
    df = make_skewed_df(spark, 3000)
    result = with_running_sums(
        df, ["key"], ["id"], {"n": lit(1), "total": col("id")}, previous=["id"]
    )
    ids_by_key, expected = {}, []
    for row in sorted(df.collect()):
        ids_by_key.setdefault(row.key, []).append(row.id)
    for ids in ids_by_key.values():
        expected += zip(ids, range(1, len(ids) + 1), accumulate(ids), [None, *ids])
    assert collect_sorted_rows(result, "id", "n", "total", "previous.id") == sorted(
        expected
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top = top_per_group(make_skewed_df(spark, 1000), ["key"], ["id"], 2)
    assert "Partial" in next(
        line
        for line in reversed(get_physical_plan(top).splitlines())
        if "WindowGroupLimit" in line
    )
    assert collect_sorted_rows(top.filter("key = 0"), "id", "rank") == [(0, 1), (2, 2)]


@pytest.mark.parametrize("task_edges", [10_000, 60])
def test_connected_components_of_chain_star_and_pairs(spark, task_edges):
    chain = [(i * 37 % 300, (i + 1) * 37 % 300) for i in range(299)]
    star = [(1100, i) for i in range(1000, 1100)]
    pairs = [(i, i + 1) for i in range(2000, 2040, 2)]
    edges = spark.createDataFrame(
        chain + star + pairs + pairs, "a BIGINT, b BIGINT"
    ).repartition(8)
    labels = dict(connected_components(edges, task_edges).collect())
    components = {}
    for node in sorted({node for edge in chain + star + pairs for node in edge}):
        components.setdefault(labels.get(node, node), []).append(node)
    assert sorted(components.values()) == [
        list(range(300)),
        list(range(1000, 1101)),
        *map(list, pairs),
    ]


def test_top_per_group_uses_two_stage_ranking_for_large_limit(spark):
    top = top_per_group(make_skewed_df(spark, 30_000), ["key"], ["id"], 1_200)
    assert get_physical_plan(top).count("Exchange") == 2
    assert collect_sorted_rows(top.filter("key = 0"), "rank", "id") == list(
        enumerate(
            [i for i in range(30_000) if i % 2 == 0 or i % 97 == 0][:1_200], start=1
        )
    )
