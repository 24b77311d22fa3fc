"""Spark session configuration and parallelism helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Scansion is CPU-intensive per byte, so even small shuffle outputs benefit from multiple partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Let Spark delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Every micro-batch runs the same plans, which generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Java matches repeated alternations such as (01|001)+ recursively, so stack depth grows with match length.
    "spark.driver.defaultJavaOptions": "-Xss256m",
    "spark.executor.defaultJavaOptions": "-Xss256m",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SMALL_INPUT_BYTES_PER_CORE = 4 << 20

Result = TypeVar("Result")


def build_session(
    name: str = "footfall", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``. Other sessions also work."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=merged_settings).getOrCreate()


@contextmanager
def override_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound work whose input is too small for size-based partitioning."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate of the DataFrame's input size. This is a planning hint, not a bound."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, as it may be a single row group. Large inputs are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_input_bytes(df) < cores * SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
