"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json


def get_scratch_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory.

    If neither is set, a local session uses a temporary directory. A cluster session raises
    ``RuntimeError``, because a directory local to one node is not accessible from the others.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="footfall-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    return _realias_columns(df).checkpoint()


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Return the checkpointed DataFrame, followed by the values of small aggregates observed in the same pass.

    The metrics are read from the executed plan. An ``Observation`` would block on a listener event,
    which a busy cluster may drop.
    """
    metrics_struct = struct(
        *[aggregate.alias(str(index)) for index, aggregate in enumerate(aggregates)]
    )
    observed_df = _realias_columns(df).observe(
        "measures", to_json(metrics_struct, {"ignoreNullFields": "false"})
    )
    checkpointed_df = observed_df.checkpoint()
    metrics_json = (
        observed_df._jdf.queryExecution()
        .observedMetrics()
        .apply("measures")
        .getString(0)
    )
    return checkpointed_df, *json.loads(metrics_json).values()


def _realias_columns(df: DataFrame) -> DataFrame:
    """Re-alias the columns: Spark cannot always join a checkpoint to a DataFrame that shares its attribute IDs."""
    get_scratch_dir(df.sparkSession)
    return df.toDF(*df.columns)
