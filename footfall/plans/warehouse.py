"""Table definitions and schemas for the intake zones and the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from footfall.sources.datasets import RATE_FIELDS
from footfall.sources.dictionary import DictionaryTable
from footfall.sources.tables import PARTITION_BY_PERIOD, BatchTable
from footfall.sources.uploads import FILE_KEY

DOCUMENT_KEY_FIELDS = "doc_id BIGINT"
FILE_KEY_FIELDS = "upload_id BIGINT, member_no INT"

UPLOAD_FIELDS = "upload_id BIGINT, batch_id STRING, received_at TIMESTAMP, file_name STRING, content_type STRING"
FILE_FIELDS = (
    f"{FILE_KEY_FIELDS}, batch_id STRING, received_at TIMESTAMP, file_name STRING"
)
CONTENT_FIELDS = "sha256 STRING, content BINARY"
CHUNK_FIELDS = f"{FILE_KEY_FIELDS}, chunk_no INT, batch_id STRING, content BINARY"
CHUNK_KEY = (*FILE_KEY, "chunk_no")
SILVER_FIELDS = "batch_id STRING, file_path STRING, text STRING, stress STRING"
GOLD_FIELDS = f"batch_id STRING, title STRING, {RATE_FIELDS}"


@dataclass(frozen=True)
class IntakeZones:
    """Ingestion tables: landing for raw uploads, bronze for extracted files, quarantine for failures.

    A file that exceeds the row size limit has a null ``content`` in bronze; its bytes are stored in ``chunks``.
    """

    landing: BatchTable
    bronze: BatchTable
    chunks: BatchTable
    quarantine: BatchTable

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = PARTITION_BY_PERIOD,
    ) -> IntakeZones:
        """Return the intake zones, each in a subdirectory of ``root``."""

        def make_zone(name: str, schema: str, key: Sequence[str]) -> BatchTable:
            return BatchTable(
                spark, f"{root}/{name}", schema, key, partition_by=partition_by
            )

        return cls(
            make_zone("landing", f"{UPLOAD_FIELDS}, content BINARY", ["upload_id"]),
            make_zone(
                "bronze",
                f"{FILE_FIELDS}, member_path STRING, n_bytes BIGINT, {CONTENT_FIELDS}",
                FILE_KEY,
            ),
            make_zone("chunks", CHUNK_FIELDS, CHUNK_KEY),
            make_zone(
                "quarantine",
                f"{UPLOAD_FIELDS}, reason STRING, body STRING",
                ["upload_id"],
            ),
        )


@dataclass(frozen=True)
class Warehouse:
    """Analysis output tables: the dictionary for new words, silver for stress strings, gold for profiles."""

    dictionary: DictionaryTable
    silver: BatchTable
    gold: BatchTable

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        dictionary: str,
        silver: str,
        gold: str,
        key_fields: str = DOCUMENT_KEY_FIELDS,
        gold_format: str = "parquet",
        gold_options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = PARTITION_BY_PERIOD,
        gold_partition_by: Sequence[str] = (),
    ) -> Warehouse:
        """Return a warehouse with an explicit path per table; ``key_fields`` is the DDL of the document key.

        ``partition_by`` applies to new silver and gold tables; ``gold_partition_by`` overrides it for gold.
        """
        key = StructType.fromDDL(key_fields).names
        gold_storage = (
            gold_format,
            gold_options or {},
            gold_partition_by or partition_by,
        )
        return cls(
            DictionaryTable(spark, dictionary),
            BatchTable(
                spark,
                silver,
                f"{key_fields}, {SILVER_FIELDS}",
                key,
                partition_by=partition_by,
            ),
            BatchTable(spark, gold, f"{key_fields}, {GOLD_FIELDS}", key, *gold_storage),
        )

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        key_fields: str = DOCUMENT_KEY_FIELDS,
        partition_by: Sequence[str] = PARTITION_BY_PERIOD,
    ) -> Warehouse:
        """Return a warehouse with each table in a subdirectory of ``root``."""
        paths = [f"{root}/{name}" for name in ("dictionary", "silver", "gold")]
        return cls.at(spark, *paths, key_fields, partition_by=partition_by)

    def counting_guesses(self) -> Warehouse:
        """Return a copy whose silver schema includes ``n_guessed``, the count of predicted tokens per text."""
        return replace(
            self,
            silver=replace(
                self.silver, schema=f"{self.silver.schema}, n_guessed BIGINT"
            ),
        )

    @property
    def key(self) -> list[str]:
        """The document key columns."""
        return list(self.silver.key)

    def read(self) -> DataFrame:
        """Join silver and gold, returning the documents present in both."""
        # Imported documents may have a null batch_id; wrapping it in a struct makes the join null-safe.
        silver, gold = (
            table.read().withColumn("batch", struct("batch_id"))
            for table in (self.silver, self.gold)
        )
        return silver.join(gold.drop("batch_id"), [*self.key, "batch"]).drop("batch")

    def publish(
        self,
        silver_name: str = "silver",
        gold_name: str = "gold",
        permanent: bool = False,
    ) -> None:
        """Register silver and gold in the catalog."""
        self.silver.publish(silver_name, permanent)
        self.gold.publish(gold_name, permanent)
