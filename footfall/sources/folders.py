"""Distributed listing and reading of directories with many small files.

Spark's file sources hold every file's status on the driver and launch a task for every few dozen small files.
This module keeps the listing in a DataFrame instead, and each task reads thousands of files.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, suppress
from functools import reduce
from itertools import batched
from math import ceil
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from footfall.scratch import materialize_with_metrics
from footfall.session import get_shuffle_partitions

LISTING_ROWS = 10_000
BATCH_BYTES = 4 << 20
TASK_BYTES = 32 << 20

# Estimated cost of opening a file, in bytes read, used to choose the number of partitions.
FILE_OPEN_COST_BYTES = 4 << 10

# Number of reads a task issues before blocking on any, since a large directory does not fit in cache.
MAX_CONCURRENT_READS = 64

GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")

# Characters Spark escapes in file URIs: whitespace, control characters and most ASCII punctuation, but no Unicode letters.
ESCAPED_IN_URI = re.compile(r"\s|[^A-Za-z0-9_\-!.~'()*,;:$&+=/@\xa0-\U0010ffff]")


class FileListing(NamedTuple):
    """The ``files`` under a ``folder`` (relative ``name`` and ``size``), with totals and a count of excluded files."""

    folder: str
    files: DataFrame
    n_files: int
    n_bytes: int
    n_set_aside: int


def can_list(folder: str) -> bool:
    """Return whether a qualified path is a single directory, not a glob, on a file system that Arrow can access."""
    if GLOB_CHARACTER.search(folder):
        return False
    try:
        file_system, root = fs.FileSystem.from_uri(quote(folder, safe=":/@"))
        return file_system.get_file_info(root).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def list_files(
    spark: SparkSession,
    folder: str,
    should_include: Callable[[str, bool], bool],
    set_aside: Column,
) -> FileListing:
    """Recursively list the non-empty files under a qualified directory, distributing each level across tasks.

    ``should_include`` receives each base name and whether it is a file. Files matching ``set_aside`` are counted
    but excluded from the listing.
    """
    uri = quote(folder, safe=":/@")
    is_mounted = isinstance(fs.FileSystem.from_uri(uri)[0], fs.LocalFileSystem)

    def list_child_names(
        parent_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _, root = fs.FileSystem.from_uri(uri)
        for parent in _iter_names(parent_batches):
            with os.scandir(root + parent) as entries:
                for entry_batch in batched(entries, LISTING_ROWS):
                    yield pa.RecordBatch.from_pydict(
                        {"name": [f"{parent}/{entry.name}" for entry in entry_batch]}
                    )

    def iter_file_info(names: Iterator[str]) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the file info of each name on a mounted file system, or of each name's children on any other."""
        file_system, root = fs.FileSystem.from_uri(uri)
        if is_mounted:
            for name_batch in batched(names, LISTING_ROWS):
                yield from zip(
                    name_batch,
                    file_system.get_file_info([root + name for name in name_batch]),
                )
        else:
            for parent in names:
                for entry in file_system.get_file_info(fs.FileSelector(root + parent)):
                    yield f"{parent}/{entry.base_name}", entry

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"name": name, "is_file": entry.is_file, "size": entry.size or 0}
            for name, entry in iter_file_info(_iter_names(batches))
            if (entry.size or entry.type == fs.FileType.Directory)
            and should_include(entry.base_name, entry.is_file)
        )
        for row_batch in batched(rows, LISTING_ROWS):
            yield pa.RecordBatch.from_pylist(list(row_batch))

    def list_children(parents_df: DataFrame) -> DataFrame:
        # Listing a mounted directory returns only names. Each stat is a separate request, so spread them across all cores.
        parallelism = max(2, spark.sparkContext.defaultParallelism)
        names_df = (
            parents_df.mapInArrow(list_child_names, "name STRING").repartition(
                parallelism, "name"
            )
            if is_mounted
            else parents_df
        )
        return names_df.mapInArrow(
            fetch_metadata, "name STRING, is_file BOOLEAN, size BIGINT"
        )

    is_file = col("is_file")
    is_included = is_file & ~set_aside
    metrics = [
        count_if(is_included),
        F.sum(when(is_included, col("size"))),
        count_if(is_file & set_aside),
    ]
    parents_df = spark.createDataFrame(
        spark.sparkContext.parallelize([("",)], 1), "name STRING"
    )
    level_dfs, totals = [], [0] * len(metrics)
    while True:
        level_df, n_folders, *counts = materialize_with_metrics(
            list_children(parents_df), count_if(~is_file), *metrics
        )
        level_dfs.append(level_df.filter(is_included).select("name", "size"))
        totals = [total + (count or 0) for total, count in zip(totals, counts)]
        if not n_folders:
            return FileListing(
                folder, reduce(DataFrame.unionByName, level_dfs), *totals
            )
        parents_df = (
            level_df.filter(~is_file)
            .select("name")
            .repartition(min(n_folders, get_shuffle_partitions(spark)))
        )


def read_listed_files(listing: FileListing) -> DataFrame:
    """Read each listed file as ``path`` (its URI, formatted as in Spark's file sources) and binary ``content``."""
    path_prefix = _escape_uri_path(listing.folder.rstrip("/"))
    uri = quote(listing.folder, safe=":/@")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        for names in _batch_file_names(batches):
            contents = _read_contents(file_system, [root + name for name in names])
            yield pa.RecordBatch.from_pydict(
                {
                    "path": [path_prefix + _escape_uri_path(name) for name in names],
                    "content": contents,
                }
            )

    parallelism = listing.files.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        1,
        min(parallelism, listing.n_files),
        ceil((listing.n_bytes + FILE_OPEN_COST_BYTES * listing.n_files) / TASK_BYTES),
    )
    return listing.files.repartition(n_partitions).mapInArrow(
        read_partition, "path STRING, content BINARY"
    )


def _iter_names(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (name for batch in batches for name in batch["name"].to_pylist())


def _batch_file_names(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
    """Yield batches of file names, flushing each once its total file size reaches ``BATCH_BYTES``."""
    names, n_bytes = [], 0
    for batch in batches:
        for name, size in zip(batch["name"].to_pylist(), batch["size"].to_pylist()):
            names.append(name)
            n_bytes += size
            if n_bytes >= BATCH_BYTES:
                yield names
                names, n_bytes = [], 0
    if names:
        yield names


def _read_contents(file_system: fs.FileSystem, paths: Sequence[str]) -> list[bytes]:
    """Read each file's bytes concurrently. Mounted file systems use OS prefetching, which costs less CPU than threads."""
    if isinstance(file_system, fs.LocalFileSystem) and hasattr(os, "posix_fadvise"):
        return [
            content
            for path_batch in batched(paths, MAX_CONCURRENT_READS)
            for content in _read_with_prefetch(path_batch)
        ]

    def read_file(path: str) -> bytes:
        with file_system.open_input_file(path) as file:
            return file.read()

    with ThreadPoolExecutor(MAX_CONCURRENT_READS) as pool:
        return list(pool.map(read_file, paths))


def _read_with_prefetch(paths: Sequence[str]) -> list[bytes]:
    with ExitStack() as stack:
        files = [
            stack.enter_context(open(path.encode(), "rb", buffering=0))
            for path in paths
        ]
        # A file system may reject the prefetch hint, in which case files are fetched on demand.
        with suppress(OSError):
            for file in files:
                os.posix_fadvise(file.fileno(), 0, BATCH_BYTES, os.POSIX_FADV_WILLNEED)
        return [file.read() for file in files]


def _escape_uri_path(path: str) -> str:
    return ESCAPED_IN_URI.sub(lambda match: quote(match[0]), path)
