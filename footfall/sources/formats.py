"""Read and write DataFrames in a caller-specified format so that values round-trip unchanged."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SAVE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists")

# RFC 4180 quoting with a header line. Unlike Spark's defaults, this preserves whitespace and line breaks.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def validate_save_mode(mode: str) -> str:
    """Return the lowercased save mode, raising ValueError for an unknown mode before anything is written."""
    if str(mode).lower() not in SAVE_MODES:
        raise ValueError(
            f"unknown save mode {mode!r}; use one of {', '.join(SAVE_MODES)}"
        )
    return mode.lower()


def parse_column_list(columns: str | Sequence[str]) -> list[str]:
    """Parse column names from a list or a comma-separated string."""
    return [
        name.strip()
        for name in (columns.split(",") if isinstance(columns, str) else columns)
        if name.strip()
    ]


def write_rows(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "append",
    partition_by: str | Sequence[str] = (),
    options: Mapping[str, str] | None = None,
    sort_by: Sequence[str] = (),
) -> None:
    """Write a DataFrame, optionally partitioned by ``partition_by`` (a list or a comma-separated string).

    Partitioned writes are rebalanced first, so small partitions get one file and large ones are split across tasks.
    """
    mode = validate_save_mode(mode)
    partition_by = parse_column_list(partition_by)
    if partition_by:
        df = df.hint("rebalance", *partition_by).sortWithinPartitions(
            *partition_by, *sort_by
        )
    dialect = CSV_DIALECT if format.lower() == "csv" else {}
    writer = (
        df.write.format(format).mode(mode).options(**dialect).options(**(options or {}))
    )
    writer.save(path, partitionBy=partition_by or None)


def read_rows(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read rows with an explicit schema, which also keeps digit-only partition values as strings."""
    return (
        spark.read.format(format)
        .schema(schema)
        .options(**reader_options(format, options))
        .load(path)
    )


def reader_options(
    format: str, options: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the options for reading :func:`write_rows` output in a format, with the caller's overrides applied."""
    # Spark reads any field equal to nullValue as null. With a sentinel that matches no field,
    # only an unquoted empty field is null, and "" stays the empty string.
    dialect = (
        {**CSV_DIALECT, "nullValue": uuid.uuid4().hex}
        if format.lower() == "csv"
        else {}
    )
    return lowercase_keys(dialect) | lowercase_keys(options)


def lowercase_keys(options: Mapping[str, str] | None) -> dict[str, str]:
    """Return a copy of the reader options with lowercase keys, since Spark treats them as case-insensitive."""
    return {key.lower(): value for key, value in (options or {}).items()}


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists, on any file system that Spark can read."""
    hadoop_path, file_system = _get_path_and_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str, limit: int | None = None) -> list[str]:
    """List the names directly under a directory, skipping hidden ones as Spark does. ``limit`` takes an arbitrary subset."""
    hadoop_path, file_system = _get_path_and_filesystem(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = []
    entries = file_system.listStatusIterator(hadoop_path)
    while len(names) != limit and entries.hasNext():
        if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def hidden_files(
    spark: SparkSession,
    path: str,
    should_include: Callable[[str], bool],
    recursive: bool,
) -> Iterator[str]:
    """Yield URIs of files under ``path`` that Spark skips because a file or directory name starts with ``_`` or ``.``."""
    _, file_system = _get_path_and_filesystem(spark, path)

    def glob(pattern: str) -> Sequence:
        return (
            file_system.globStatus(spark._jvm.org.apache.hadoop.fs.Path(pattern)) or []
        )

    level_pattern = path
    while True:
        queue = list(glob(f"{level_pattern}/[_.]*"))
        for status in queue:
            if should_include(status.getPath().getName()):
                if status.isFile():
                    yield status.getPath().toUri().toString()
                else:
                    queue.extend(
                        file_system.listStatus(status.getPath()) if recursive else []
                    )
        level_pattern += "/[^_.]*"
        if not recursive or not glob(f"{level_pattern}/*"):
            return


def copy_files(files_df: DataFrame, target_dir: str) -> None:
    """Copy each URI in ``path`` to its ``file_name`` in a new directory, on the executors. Retries are idempotent.

    Arrow supports fewer file systems than Hadoop. Files that executors cannot copy fall back to :func:`copy_file`.
    """
    spark = files_df.sparkSession
    hadoop_path, file_system = _get_path_and_filesystem(spark, target_dir)
    file_system.mkdirs(hadoop_path)
    target_uri = quote(qualify_path(spark, target_dir), safe=":/@")

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_copied = 0
            try:
                target_fs, root = fs.FileSystem.from_uri(target_uri)
                for row in batch.to_pylist():
                    source_fs, path = fs.FileSystem.from_uri(
                        quote(row["path"], safe=":/@%")
                    )
                    with (
                        source_fs.open_input_stream(path, compression=None) as source,
                        target_fs.open_output_stream(
                            f"{root}/{row['file_name']}", compression=None
                        ) as target,
                    ):
                        shutil.copyfileobj(source, target)
                    n_copied += 1
            except (OSError, pa.ArrowException):
                yield batch[n_copied:]

    for row in (
        files_df.repartition(spark.sparkContext.defaultParallelism)
        .mapInArrow(copy_partition, files_df.schema)
        .collect()
    ):
        copy_file(spark, row.path, f"{target_dir}/{row.file_name}")


def copy_file(spark: SparkSession, uri: str, target: str) -> None:
    """Stream one file through the driver to a path on any file system, overwriting any partial copy."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    hadoop_conf = spark._jsc.hadoopConfiguration()
    source_path, (target_path, target_fs) = hadoop.Path(
        spark._jvm.java.net.URI(uri)
    ), _get_path_and_filesystem(spark, target)
    hadoop.FileUtil.copy(
        source_path.getFileSystem(hadoop_conf),
        source_path,
        target_fs,
        target_path,
        False,
        True,
        hadoop_conf,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path qualified with the scheme and authority of the file system that Spark would use for it."""
    hadoop_path, file_system = _get_path_and_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def partition_dir_name(spark: SparkSession, column: str, value: str | None) -> str:
    """Return the directory name that Spark uses for a partition value."""
    if value and value.isalnum():
        return f"{column}={value}"
    return spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString(
        column, value
    )


def _get_path_and_filesystem(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
