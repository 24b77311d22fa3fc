"""Read texts from directories of files and from CSV, JSON or Parquet tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from fnmatch import fnmatchcase
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    element_at,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    xxhash64,
)

from footfall.functions.names import base_name
from footfall.scratch import new_scratch_path
from footfall.sources.folders import can_list, list_files, read_listed_files
from footfall.sources.formats import (
    copy_files,
    hidden_files,
    lowercase_keys,
    qualify_path,
    read_rows,
)

LINE_ENDING = r"\r\n|\n|\r"
COMPRESSED_FILE_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"

# Hidden metadata to skip: macOS sidecars and folder data, checksums, and job committer and git artifacts.
METADATA_FILE_PATTERN = re.compile(
    r"\._.*|__MACOSX|\.DS_Store|\..*\.crc|_SUCCESS|_temporary|_spark_metadata|\.git"
)

# Suffix that Hadoop adds to a file while a copy is in progress.
IN_PROGRESS_SUFFIX = "._COPYING_"

# Glob patterns with the same semantics in Python and Hadoop.
PLAIN_GLOB = re.compile(r"[^\[\]{}^\\]*")


def read_texts(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read each non-empty file under a directory as one row: ``doc_id, file_name, path, text``.

    A file named ``<number>.txt`` uses that number as its ID; other files use a hash of their URI. Compressed files
    are decompressed. Options are passed to Spark's file sources, except ``encoding``, which decodes the text,
    and ``lineSep``, a separator to replace with line feeds. Names that start with ``_`` or ``.`` are also read,
    unless they match ``METADATA_FILE_PATTERN``.

    Files are listed and read on the executors, regardless of their number. Spark's file sources are slow on many
    small files, so they are only a fallback for compressed and hidden files, glob paths, file systems that Arrow
    cannot access, and options other than those two and a ``pathGlobFilter`` using only ``*`` and ``?`` wildcards.
    """
    options = {
        "recursivefilelookup": "true",
        **lowercase_keys(options),
        "wholetext": "true",
    }
    encoding = options.pop("encoding", None)
    separator = options.pop("linesep", None)
    content = col("content")
    files_df = _read_folder(spark, path, options)
    id_from_name = regexp_extract(
        "file_name", r"\A(0|-?[1-9][0-9]*)\.txt\z", 1
    ).try_cast("bigint")
    text = decode(content, encoding) if encoding else content.cast("string")
    return files_df.select(
        coalesce(id_from_name, xxhash64("path")).alias("doc_id"),
        "file_name",
        "path",
        (replace(text, lit(separator), lit("\n")) if separator else text).alias("text"),
    )


def read_lines(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read each line of each file as ``doc_id, line_no, line``. The ``lineSep`` option overrides the line separator.

    Spark's line reader does not provide line numbers. Splitting whole files provides them without a shuffle.
    """
    options = lowercase_keys(options)
    separator_pattern = (
        re.escape(options.pop("linesep")) if "linesep" in options else LINE_ENDING
    )
    split_lines = split(regexp_replace("text", r"\A\ufeff", ""), separator_pattern)
    files_df = read_texts(spark, path, options).select(
        "doc_id", split_lines.alias("pieces")
    )
    n_lines = size("pieces") - (element_at("pieces", -1) == "").cast("int")
    lines_df = files_df.select(
        "doc_id", posexplode(F.slice("pieces", 1, n_lines)).alias("index", "line")
    )
    return lines_df.select("doc_id", (col("index") + 1).alias("line_no"), "line")


def read_documents(
    spark: SparkSession,
    path: str,
    format: str,
    schema: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table with an explicit schema, renaming its ID and text columns to ``doc_id`` and ``text``."""
    df = read_rows(spark, path, schema, format, options)
    if missing_columns := {id_column, text_column} - set(df.columns):
        raise ValueError(
            f"the schema has no column {', '.join(sorted(missing_columns))}"
        )
    return df.withColumnsRenamed({id_column: "doc_id", text_column: "text"})


def _read_folder(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a directory as ``file_name, path, content``, falling back to Spark's file sources where needed."""
    folder = qualify_path(spark, path)
    pattern = options.get("pathglobfilter", "*")
    recursive = str(options["recursivefilelookup"]).lower() == "true"
    options_supported = options.keys() <= {
        "recursivefilelookup",
        "wholetext",
        "pathglobfilter",
    }
    if not (
        recursive
        and options_supported
        and PLAIN_GLOB.fullmatch(pattern)
        and can_list(folder)
    ):
        return _read_with_spark_sources(spark, path, options, lit(True))

    def should_include(name: str, is_file: bool) -> bool:
        if METADATA_FILE_PATTERN.fullmatch(name) or name.endswith(IN_PROGRESS_SUFFIX):
            return False
        return not is_file or fnmatchcase(name, pattern)

    # Hadoop formats hidden file URIs inconsistently, and the stored IDs are hashes of those exact strings.
    listing = list_files(
        spark,
        folder,
        should_include,
        set_aside=col("name").rlike(f"/[_.]|{COMPRESSED_FILE_PATTERN}"),
    )
    files_df = read_listed_files(listing).withColumn("file_name", base_name("path"))
    if not listing.n_set_aside:
        return files_df
    return files_df.unionByName(
        _read_with_spark_sources(
            spark, path, options, col("file_name").rlike(COMPRESSED_FILE_PATTERN)
        )
    )


def _read_with_spark_sources(
    spark: SparkSession, path: str, options: Mapping[str, str], predicate: Column
) -> DataFrame:
    """Read all hidden files, plus the visible files that match ``predicate``."""
    visible_df = _read_files(spark, path, options).filter(predicate)
    hidden_df = _read_hidden_files(spark, path, options)
    return visible_df if hidden_df is None else visible_df.unionByName(hidden_df)


def _read_files(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> DataFrame:
    """Read files as ``file_name, path, content`` using Spark's file sources."""
    file_name = col("_metadata.file_name")
    uri = col("_metadata.file_path")

    def load_files(format: str, content_column: str, predicate: Column) -> DataFrame:
        df = spark.read.format(format).options(**options).load(path).filter(predicate)
        return df.select(
            file_name,
            uri.alias("path"),
            col(content_column).cast("binary").alias("content"),
        )

    # Only the text source decompresses, but binaryFile opens small files three times as fast.
    is_compressed = file_name.rlike(COMPRESSED_FILE_PATTERN)
    return load_files("binaryFile", "content", ~is_compressed).unionByName(
        load_files("text", "value", is_compressed)
    )


def _read_hidden_files(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> DataFrame | None:
    """Read hidden files from numbered copies in the shared scratch directory, since Spark skips hidden names."""
    recursive = str(options["recursivefilelookup"]).lower() == "true"
    pattern = options.get("pathglobfilter", "*")
    hidden_uris = hidden_files(
        spark, path, lambda name: not METADATA_FILE_PATTERN.fullmatch(name), recursive
    )
    uris = [
        uri
        for uri in hidden_uris
        if fnmatchcase(unquote(uri.rpartition("/")[2]), pattern)
    ]
    if not uris:
        return None
    staging_dir = new_scratch_path(spark, "hidden-files")
    manifest = [
        (".".join([str(index), *re.findall(COMPRESSED_FILE_PATTERN, uri)]), uri)
        for index, uri in enumerate(uris)
    ]
    manifest_df = spark.createDataFrame(manifest, "file_name STRING, path STRING")
    copy_files(manifest_df, staging_dir)
    contents_df = _read_files(spark, staging_dir, {"wholetext": "true"}).drop("path")
    return contents_df.join(manifest_df, "file_name").withColumn(
        "file_name", base_name("path")
    )
