"""Ingestion queries for uploads, feeds and web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from footfall.functions.names import object_key
from footfall.plans.ingest import (
    BronzeObjectStore,
    ingest,
    land_uploads_raw,
    ingest_json_feed,
)
from footfall.plans.warehouse import IntakeZones
from footfall.scratch import new_scratch_path
from footfall.session import repartition_if_small
from footfall.sources.datasets import read_table
from footfall.sources.uploads import (
    FILE_KEY,
    extract_archive_members,
    content_metadata_columns,
    validate_uploads,
)
from footfall.sources.web import extract_page_texts


def land_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid uploads to landing and return each upload's size and checksum, or its rejection reason."""
    intake = IntakeZones.under(spark, new_scratch_path(spark, "intake"))
    land_uploads_raw(read_table(spark, data_dir, "uploads"), intake)
    key = object_key("batch_id", "file_name").alias("object_key")
    landed = intake.landing.read().select(
        "upload_id", "batch_id", key, *content_metadata_columns()
    )
    rejected = intake.quarantine.read().select("upload_id", "batch_id", "reason")
    return rejected.unionByName(landed, allowMissingColumns=True).select(
        "upload_id",
        "batch_id",
        isnull("reason").alias("accepted"),
        "reason",
        "object_key",
        "n_bytes",
        "sha256",
    )


LANDED_UPLOADS_SQL = r"""
WITH unwrapped AS (
    SELECT DISTINCT *, regexp_replace(body, '[ \t\r\n]', '', 'g') AS packed,
           strftime(make_timestamp(epoch_us(received_at)), '%Y%m%d%H%M%S') AS batch_id
    FROM uploads
), screened AS (
    SELECT *, CASE WHEN coalesce(file_name, '') = '' THEN 'no_name'
                   WHEN body IS NULL OR length(packed) % 4 <> 0
                        OR NOT regexp_full_match(packed, '[A-Za-z0-9+/]*={0,2}') THEN 'bad_body'
                   WHEN coalesce(content_type, '') NOT IN ('text/plain', 'application/x-gzip') THEN 'bad_type'
              END AS reason, from_base64(if(reason IS NULL, packed, NULL)) AS content
    FROM unwrapped
)
SELECT upload_id, batch_id, reason IS NULL AS accepted, reason,
       if(reason IS NULL, batch_id || '/' || file_name, NULL) AS object_key,
       octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM screened
"""


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads into bronze, extracting archives and dropping sidecar files, and list the stored files."""
    intake = IntakeZones.under(spark, new_scratch_path(spark, "intake"))
    ingest(read_table(spark, data_dir, "uploads"), intake)
    return intake.bronze.read().select(
        *FILE_KEY, "batch_id", "file_name", "n_bytes", "sha256"
    )


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each uploaded archive, flagging sidecar files and unreadable archives."""
    members = extract_archive_members(
        _read_accepted_uploads(spark, data_dir), with_content=False
    )
    return members.select(*FILE_KEY, "member_path", "file_name", "n_bytes", "status")


def bronze_upsert_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert files by batch and base name (last write wins) and report overwrites."""
    bronze = BronzeObjectStore.under(spark, new_scratch_path(spark, "bronze"))
    bronze.take(_read_accepted_uploads(spark, data_dir))
    return bronze.report()


def scan_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``name`` and ``text`` from each JSON line and quarantine records with missing fields."""
    return ingest_json_feed(
        read_table(spark, data_dir, "json_feed"),
        new_scratch_path(spark, "feed-quarantine"),
    )


def scan_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the readable text of each fetched page, preserving line breaks."""
    return extract_page_texts(
        repartition_if_small(read_table(spark, data_dir, "online_works"))
    )


def _read_accepted_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_uploads(read_table(spark, data_dir, "uploads")).filter(
        isnull("reason")
    )
