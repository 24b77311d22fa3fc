"""Validate upload requests and extract the files they contain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    unbase64,
    when,
)

from footfall.functions.names import base_name, to_batch_id, is_sidecar, object_key
from footfall.functions.text import decode_utf8, is_full_match
from footfall.sources.archives import chunk_large_members, expand_archives

# The only accepted content types; an exact match is required.
TEXT_CONTENT_TYPE = "text/plain"
ARCHIVE_CONTENT_TYPE = "application/x-gzip"

FILE_KEY = ("upload_id", "member_no")
BAD_ARCHIVE = "bad_archive"


def validate_uploads(uploads_df: DataFrame) -> DataFrame:
    """Deduplicate and validate uploads, adding ``batch_id`` and either decoded ``content`` or a rejection ``reason``.

    Only rejected uploads retain their ``body``, so that they can be fixed and resubmitted.
    """
    rejection_reason = (
        when(coalesce("file_name", lit("")) == "", "no_name")
        .when(col("body").isNull() | ~_is_base64("body"), "bad_body")
        .when(
            ~coalesce("content_type", lit("")).isin(
                TEXT_CONTENT_TYPE, ARCHIVE_CONTENT_TYPE
            ),
            "bad_type",
        )
    )
    is_valid = col("reason").isNull()
    # Duplicates share a reason. Including it in the deduplication key lets filters on it be pushed below the shuffle.
    return (
        uploads_df.withColumns(
            {"batch_id": to_batch_id("received_at"), "reason": rejection_reason}
        )
        .dropDuplicates(["upload_id", "reason"])
        .withColumns(
            {
                "content": when(is_valid, unbase64(_remove_whitespace("body"))),
                "body": when(~is_valid, col("body")),
            }
        )
    )


def extract_archive_members(
    valid_df: DataFrame, with_content: bool = True
) -> DataFrame:
    """Extract regular files from accepted archives, with a ``status`` of ``ok``, ``sidecar`` or ``bad_archive``.

    ``file_name`` becomes the member's base name, and the archive's own name is kept as ``archive_name``.
    """
    archives_df = valid_df.filter(col("content_type") == ARCHIVE_CONTENT_TYPE).select(
        "upload_id",
        "batch_id",
        "received_at",
        col("file_name").alias("archive_name"),
        "content",
    )
    status = (
        when(col("member_no") == 0, BAD_ARCHIVE)
        .when(is_sidecar("file_name"), "sidecar")
        .otherwise("ok")
    )
    members_df = expand_archives(archives_df, with_content)
    return members_df.withColumn("file_name", base_name("member_path")).withColumn(
        "status", status
    )


def extract_archive_chunks(valid_df: DataFrame) -> DataFrame:
    """Split archive members that are too large for one row into numbered binary chunks."""
    archives_df = valid_df.filter(col("content_type") == ARCHIVE_CONTENT_TYPE)
    return chunk_large_members(archives_df.select("upload_id", "batch_id", "content"))


def get_unreadable_archives(members_df: DataFrame) -> DataFrame:
    """Return the unreadable archives in ``members_df``, using the schema of rejected uploads."""
    return members_df.filter(col("status") == BAD_ARCHIVE).select(
        "upload_id",
        "batch_id",
        "received_at",
        col("archive_name").alias("file_name"),
        lit(ARCHIVE_CONTENT_TYPE).alias("content_type"),
        col("status").alias("reason"),
        lit(None).cast("string").alias("body"),
    )


def union_text_files(valid_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Union plain-text uploads (as member 0) with archive members, excluding sidecar files."""
    member_cols = {
        "member_no": lit(0),
        "member_path": col("file_name"),
        "file_name": base_name("file_name"),
    }
    plain_text_df = (
        valid_df.filter(col("content_type") == TEXT_CONTENT_TYPE)
        .select("*", *content_metadata_columns())
        .withColumns(member_cols)
    )
    columns = [
        *FILE_KEY,
        "batch_id",
        "received_at",
        "file_name",
        "member_path",
        "n_bytes",
        "sha256",
        "content",
    ]
    extracted_df = members_df.filter(col("status") == "ok").select(columns)
    return (
        plain_text_df.filter(~is_sidecar("file_name"))
        .select(columns)
        .unionByName(extracted_df)
    )


def to_documents(files_df: DataFrame) -> DataFrame:
    """Convert bronze files to documents, decoding as UTF-8 regardless of extension. Chunked files have null text."""
    return files_df.select(
        *FILE_KEY,
        "batch_id",
        object_key("batch_id", "file_name").alias("file_path"),
        decode_utf8(col("content")).alias("text"),
    )


def content_metadata_columns() -> list[Column]:
    """Return the ``n_bytes`` and ``sha256`` columns computed from ``content``."""
    return [
        octet_length("content").cast("bigint").alias("n_bytes"),
        sha2("content", 256).alias("sha256"),
    ]


def _remove_whitespace(body: Column | str) -> Column:
    return regexp_replace(body, r"[ \t\r\n]", "")


def _is_base64(body: Column | str) -> Column:
    """Validate the base64 format explicitly, because Spark's decoder accepts missing padding."""
    stripped = _remove_whitespace(body)
    return is_full_match(stripped, "[A-Za-z0-9+/]*+={0,2}") & (
        octet_length(stripped) % 4 == 0
    )
