"""Test that scratch data is stored in the shared checkpoint directory and survives executor loss."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from footfall.scratch import new_scratch_path, materialize_with_metrics, get_scratch_dir
from tests.support import collect_sorted_rows


def mock_cluster_session(conf):
    """Return a mock cluster session and a list that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context), checkpoint_dirs


def test_uses_configured_checkpoint_dir_on_cluster():
    session, checkpoint_dirs = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs://shared/work/"}
    )
    assert new_scratch_path(session, "map").startswith("hdfs://shared/work/map-")
    assert checkpoint_dirs == ["hdfs://shared/work/"]


def test_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_cluster_session({})[0])


def test_materialized_rows_are_computed_once_and_survive_lost_shuffle_output(spark):
    random_df = (
        spark.range(100)
        .withColumn("lot", expr("reflect('java.lang.Math', 'random')"))
        .repartition(4)
    )
    materialized_df, row_count, min_value, null_metric = materialize_with_metrics(
        random_df, count("*"), F.min("lot"), F.max(when(col("id") < 0, 1))
    )
    rows_before = collect_sorted_rows(materialized_df, "lot")
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(materialized_df, "lot") == rows_before
    assert (row_count, min_value, null_metric) == (100, rows_before[0][0], None)
