"""Stage intermediate results in the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from footfall.scratch import new_scratch_path
from footfall.session import override_setting

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back. Unlike a checkpoint, the data is compressed."""
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staging_area(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in a staging directory, which is deleted on exit.

    Each step's shuffle files are released as soon as its result is written, so the job needs disk for its largest
    step rather than for all steps combined. Results needed after the block must be materialized elsewhere before exit.
    """
    staging_dir = new_scratch_path(spark, purpose)
    table_ids = count()
    try:
        with override_setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
            yield lambda df: materialize(df, f"{staging_dir}/{next(table_ids)}")
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


def apply_staged_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]], purpose: str
) -> DataFrame:
    """Apply ``steps`` in order, materializing between them so that no task needs the broadcasts of two steps.

    Each staged table replaces the previous one. The last step stays lazy, so a single step writes nothing.
    """
    spark, prev_path = df.sparkSession, None
    for index, step in enumerate(steps):
        if index:
            staging_dir = new_scratch_path(spark, purpose)
            df = materialize(df, staging_dir)
            if prev_path is not None:
                prev_path.getFileSystem(
                    spark._jsparkSession.sessionState().newHadoopConf()
                ).delete(prev_path, True)
            prev_path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
        df = step(df)
    return df
