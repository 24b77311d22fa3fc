"""Ingest raw uploads and feeds into the landing, bronze and quarantine zones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    struct,
)

from footfall.functions.names import to_batch_id
from footfall.operators.joins import lookup_join
from footfall.plans.warehouse import (
    CHUNK_FIELDS,
    CHUNK_KEY,
    CONTENT_FIELDS,
    FILE_FIELDS,
    IntakeZones,
)
from footfall.scratch import materialize, materialize_with_metrics
from footfall.session import run_concurrently
from footfall.sources.archives import get_max_row_bytes
from footfall.sources.feed import parse_feed
from footfall.sources.tables import BatchTable, KeyedTable
from footfall.sources.uploads import (
    ARCHIVE_CONTENT_TYPE,
    BAD_ARCHIVE,
    FILE_KEY,
    extract_archive_chunks,
    extract_archive_members,
    validate_uploads,
    union_text_files,
    get_unreadable_archives,
)

OBJECT_KEY = ["batch_id", "file_name"]


def land_uploads_raw(uploads: DataFrame, intake: IntakeZones) -> DataFrame:
    """Write the raw bytes of valid uploads to landing, quarantine the rest, and return the landed rows."""
    validated = validate_uploads(uploads)
    keys = _select_upload_keys(uploads)
    is_initial_load = intake.landing.is_new()
    run_concurrently(
        uploads.sparkSession,
        lambda: intake.landing.append_missing(validated.filter(isnull("reason")), keys),
        lambda: intake.quarantine.append_missing(
            validated.filter(isnotnull("reason")), keys
        ),
    )
    return (
        intake.landing.read()
        if is_initial_load
        else _read_zone_by_keys(intake.landing, keys)
    )


def ingest(uploads: DataFrame, intake: IntakeZones) -> DataFrame:
    """Load uploads through landing into bronze, quarantine unreadable archives, and return the bronze rows.

    Each zone is written once, from its upstream zone. Writes skip existing rows, so a rerun is idempotent
    and completes an interrupted run.
    """
    accepted = land_uploads_raw(uploads, intake)
    keys = _select_upload_keys(uploads)
    is_initial_load = intake.bronze.is_new()
    intake.bronze.append_missing(
        union_text_files(accepted, extract_archive_members(accepted)), keys
    )
    files = (
        intake.bronze.read()
        if is_initial_load
        else _read_zone_by_keys(intake.bronze, keys)
    )

    # Only the few archives that produced no files, or a file with null content, are read a second time.
    def quarantine_unreadable() -> None:
        archives = accepted.filter(col("content_type") == ARCHIVE_CONTENT_TYPE).select(
            "upload_id"
        )
        archives_without_files = lookup_join(
            accepted,
            archives.subtract(files.select("upload_id").distinct()),
            ["upload_id"],
            "inner",
        )
        intake.quarantine.append_missing(
            get_unreadable_archives(
                extract_archive_members(archives_without_files, with_content=False)
            ),
            keys,
        )

    run_concurrently(
        uploads.sparkSession,
        quarantine_unreadable,
        lambda: store_chunks(accepted, files, intake.chunks),
    )
    return files


def store_chunks(accepted: DataFrame, files: DataFrame, chunks: BatchTable) -> None:
    """Write the content of files that exceed the row size limit to the chunks table."""
    oversized_keys = files.filter(
        col("n_bytes") > get_max_row_bytes(files.sparkSession)
    ).select("upload_id", "batch_id")
    oversized_keys, n_oversized = materialize_with_metrics(
        oversized_keys.distinct(), count("*")
    )
    if n_oversized:
        chunks.append_missing(
            extract_archive_chunks(
                lookup_join(accepted, oversized_keys, oversized_keys.columns, "inner")
            ),
            oversized_keys,
        )


def summarize_intake(intake: IntakeZones) -> DataFrame:
    """Return ingestion metrics per batch: ``n_landed, n_refused, n_files, n_bytes``."""
    one = lit(1)
    landed = intake.landing.read().select("batch_id", one.alias("n_landed"))
    rejected = (
        intake.quarantine.read()
        .filter(col("reason") != BAD_ARCHIVE)
        .select("batch_id", one.alias("n_refused"))
    )
    files = intake.bronze.read().select(
        "batch_id", one.alias("n_files"), octet_length("content").alias("n_bytes")
    )
    events = landed.unionByName(rejected, allowMissingColumns=True).unionByName(
        files, allowMissingColumns=True
    )
    return (
        events.groupBy("batch_id")
        .agg(*[F.sum(name).alias(name) for name in events.columns[1:]])
        .fillna(0)
    )


@dataclass(frozen=True)
class BronzeObjectStore:
    """A bronze zone with object store semantics: one file per batch and base name, last write wins.

    An audit log records the metadata of every write, so overwrites can be traced.
    """

    objects: BatchTable
    writes: BatchTable
    chunks: BatchTable

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> BronzeObjectStore:
        """Return a store with each table in a subdirectory of ``root``."""
        return cls(
            BatchTable(
                spark, f"{root}/objects", f"{FILE_FIELDS}, {CONTENT_FIELDS}", OBJECT_KEY
            ),
            BatchTable(
                spark, f"{root}/writes", f"{FILE_FIELDS}, sha256 STRING", FILE_KEY
            ),
            BatchTable(spark, f"{root}/chunks", CHUNK_FIELDS, CHUNK_KEY),
        )

    def take(self, accepted: DataFrame) -> None:
        """Extract the files from accepted uploads and upsert them."""
        files = materialize(
            union_text_files(accepted, extract_archive_members(accepted))
        )
        store_chunks(accepted, files, self.chunks)
        self.upsert(files)

    def upsert(self, files: DataFrame) -> None:
        """Upsert the latest file per object key if newer than the stored one. Reads ``files`` three times."""
        self.writes.append_missing(files)
        latest = files.groupBy(OBJECT_KEY).agg(
            max_by(struct("*"), _write_order()).alias("file")
        )
        existing = self.objects.near(files).select(
            *OBJECT_KEY, _write_order().alias("stored")
        )
        candidates = latest.select("file.*").join(existing, OBJECT_KEY, "left")
        self.objects.upsert(
            candidates.filter(col("stored").isNull() | (_write_order() > col("stored")))
        )

    def report(self) -> DataFrame:
        """Return each stored object with the write count and distinct content hash count for its key."""
        history = self.writes.read().groupBy(OBJECT_KEY)
        counts = history.agg(
            count("*").alias("n_writes"), count_distinct("sha256").alias("n_contents")
        )
        return (
            self.objects.read()
            .select(*OBJECT_KEY, *FILE_KEY, "sha256")
            .join(counts, OBJECT_KEY)
        )


def ingest_json_feed(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate JSON lines, quarantine invalid lines verbatim, and return every record with its status."""
    parsed = materialize(parse_feed(lines))
    schema = "record_id BIGINT, status STRING, line STRING"
    quarantine = KeyedTable(lines.sparkSession, quarantine_path, schema, ["record_id"])
    quarantine.append_missing(parsed.filter(col("status") != "ok"))
    return parsed.drop("line")


def _select_upload_keys(uploads: DataFrame) -> DataFrame:
    return uploads.select("upload_id", to_batch_id("received_at").alias("batch_id"))


def _read_zone_by_keys(zone: BatchTable, keys: DataFrame) -> DataFrame:
    """Read a zone's rows for the given upload keys."""
    return lookup_join(
        zone.near(keys), keys.select("upload_id").distinct(), ["upload_id"], "inner"
    )


def _write_order() -> Column:
    return struct("received_at", *FILE_KEY)
