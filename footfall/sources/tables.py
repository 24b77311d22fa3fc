"""Partitioned, file-based tables that are modified only through Spark's own writer.

Inserts are appends. Updates use a dynamic overwrite of only the affected partitions.
A table supports one writer at a time. ``partition_by`` applies only to a new table; an existing table keeps the
partitioning inferred from its directory names, so no job can mix two layouts. A path with other content is rejected.

Partition columns are either table columns or the following derived string columns:

- ``batch_month``, ``batch_day``, ``batch_hour``: the first 6, 8 or 10 characters of the batch id;
- ``batch``: a copy of the full batch id, so that ``batch_id`` also remains in the data files;
- ``bucket_of_N``: one of N hash buckets of the batch id, or of the key in a table without batches.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    flatten,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from footfall.operators.joins import lookup_join
from footfall.scratch import materialize, materialize_with_metrics
from footfall.sources import catalog
from footfall.sources.formats import (
    exists,
    partition_dir_name,
    list_names,
    empty_dataframe,
    read_rows,
    write_rows,
)

# One partition per batch, for jobs that write one batch at a time: a rerun does not touch other batches' files.
PARTITION_BY_BATCH = ("batch_month", "batch")
# Shared partitions for bulk loads of many batches, which would otherwise write one small file per batch.
PARTITION_BY_PERIOD = ("batch_month", "bucket_of_2")
PARTITION_BY_KEY = ("bucket_of_8",)

UNKNOWN = "unknown"
BATCH_PREFIX_LENGTHS = {
    "batch_month": 6,
    "batch_day": 8,
    "batch_hour": 10,
    "batch": 1 << 30,
}
BUCKET_COLUMN_PATTERN = re.compile("bucket_of_([1-9][0-9]*)")


@dataclass(frozen=True)
class KeyedTable:
    """A table with a unique ``key``. Each partition is identified by a JSON array of its partition values."""

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = PARTITION_BY_KEY

    def __post_init__(self) -> None:
        if not self.partition_by or not all(
            map(self._can_partition_by, self.partition_by)
        ):
            raise ValueError(
                f"cannot partition {self.path} by {list(self.partition_by)}"
            )

    def is_new(self) -> bool:
        """Return True if nothing has been written to the table yet."""
        return not self._top_folders()

    def layout(self) -> list[str]:
        """Return the existing partition columns, or ``partition_by`` for a new table."""
        partition_cols = []
        current_dir = self.path
        names = self._top_folders()
        while names and "=" in names[0]:
            partition_cols.append(names[0].partition("=")[0])
            current_dir = f"{current_dir}/{names[0]}"
            names = list_names(self.spark, current_dir, limit=1)
        return partition_cols or list(self.partition_by)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._read_paths([f"{self.path}/{name}" for name in self._top_folders()])

    def extent(self) -> Column:
        """Return an aggregate of the partitions that could contain the input keys, for use with :meth:`within`."""
        return struct(collect_set(self._home()).alias("folders"))

    def within(self, extent: Mapping) -> DataFrame:
        """Read the partitions in ``extent`` without listing files in the others."""
        return self._read_folders(extent["folders"])

    def near(self, df: DataFrame) -> DataFrame:
        """Read the existing rows that could share a key with ``df``, using partition pruning."""
        return (
            self.read()
            if self.is_new()
            else self.within(df.agg(self.extent()).first()[0])
        )

    def create(self) -> None:
        """Initialize a new table with one empty file so that other tools can infer its schema."""
        if self.is_new():
            self._empty(json.dumps([UNKNOWN] * len(self.partition_by)))

    def append(self, df: DataFrame) -> None:
        """Append rows that are known to be new, without checking for existing keys."""
        self._write(df, "append")

    def append_missing(self, df: DataFrame, keys_df: DataFrame | None = None) -> None:
        """Append rows whose key is not in the table. ``keys_df`` is an optional, cheaper input for partition pruning."""
        existing_keys_df = self.near(df if keys_df is None else keys_df).select(
            *self.key
        )
        self.append(df.join(existing_keys_df, list(self.key), "left_anti"))

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key."""
        if self.is_new():
            self.append(df)
            return
        df, partitions = materialize_with_metrics(
            self._conform(df), collect_set(self._home())
        )
        if partitions:
            existing_df = self._read_folders(partitions)
            self._rewrite(
                existing_df,
                existing_df.join(
                    df.select(*self.key), list(self.key), "left_anti"
                ).unionByName(df),
            )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, "overwrite", scope="static")

    def compact(self, *partition_values: str) -> None:
        """Compact small files left by appends, across the table or under the given leading partition values."""
        self._write(self._read_folders([json.dumps(partition_values)]), "overwrite")

    def publish(self, name: str, permanent: bool = False) -> None:
        """Register the table in the catalog, with derived partition columns after the table's own columns."""
        self.create()
        partition_cols = self.layout()
        schema = self._fields()
        derived_cols = [
            column for column in partition_cols if column not in schema.names
        ]
        if (
            self.format.lower() in catalog.SELF_DESCRIBING_FORMATS
            and derived_cols == partition_cols
        ):
            catalog.publish(
                self.spark, name, self.path, self.format, permanent, derived_cols
            )
        else:
            for column in derived_cols:
                schema.add(column, "string")
            catalog.register_with_schema(
                self.spark,
                name,
                self.path,
                schema,
                self.format,
                self.options,
                permanent,
            )

    def _hashed(self) -> Sequence[str]:
        """Return the columns hashed to assign a row to a bucket."""
        return self.key

    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _can_partition_by(self, column: str) -> bool:
        return (
            bool(BUCKET_COLUMN_PATTERN.fullmatch(column))
            or column in BATCH_PREFIX_LENGTHS
            or column in self._fields().names
        )

    def _partition_value(self, column: str) -> Column:
        if bucket_match := BUCKET_COLUMN_PATTERN.fullmatch(column):
            return pmod(xxhash64(*self._hashed()), int(bucket_match[1])).cast("string")
        if column in BATCH_PREFIX_LENGTHS:
            prefix = substring("batch_id", 1, BATCH_PREFIX_LENGTHS[column])
            return when(prefix != "", prefix).otherwise(UNKNOWN)
        return col(column)

    def _folder(self, partition_cols: Iterable[str]) -> Column:
        return to_json(
            array(
                *[
                    self._partition_value(column).cast("string")
                    for column in partition_cols
                ]
            )
        )

    def _home(self) -> Column:
        """Return the longest partition prefix that cannot change when a row is updated."""

        def is_immutable(column: str) -> bool:
            source_col = "batch_id" if column in BATCH_PREFIX_LENGTHS else column
            return (
                bool(BUCKET_COLUMN_PATTERN.fullmatch(column))
                or source_col in self._hashed()
            )

        return self._folder(takewhile(is_immutable, self.layout()))

    def _top_folders(self) -> list[str]:
        names = list_names(self.spark, self.path)
        columns = {name.partition("=")[0] if "=" in name else "" for name in names}
        if len(columns) > 1 or not all(map(self._can_partition_by, columns)):
            raise ValueError(
                f"{self.path} holds files that are not part of such a table"
            )
        return names

    def _paths(self, partitions: Iterable[str]) -> list[str]:
        partition_cols = self.layout()
        specs = (zip(partition_cols, json.loads(partition)) for partition in partitions)
        return [
            "/".join(
                [self.path, *(partition_dir_name(self.spark, *level) for level in spec)]
            )
            for spec in specs
        ]

    def _read_folders(self, partitions: Iterable[str]) -> DataFrame:
        paths = self._paths(partitions)
        return (
            self.read()
            if self.path in paths
            else self._read_paths([p for p in paths if exists(self.spark, p)])
        )

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        df = read_rows(
            self.spark,
            paths,
            self.schema,
            self.format,
            {**self.options, "basePath": self.path},
        )
        # Partition paths do not distinguish empty strings from nulls, and these tables' partition values are never null.
        return df.fillna("", self.layout()).select(self._fields().names)

    def _conform(self, df: DataFrame) -> DataFrame:
        schema = self._fields()
        return df.select(schema.names).to(schema)

    def _sort_order(self) -> list[str]:
        return list(self.key)

    def _write(self, df: DataFrame, mode: str, scope: str = "dynamic") -> None:
        partition_cols = self.layout()
        options = {**self.options, "partitionOverwriteMode": scope}
        output_df = self._conform(df).withColumns(
            {column: self._partition_value(column) for column in partition_cols}
        )
        write_rows(
            output_df,
            self.path,
            self.format,
            mode,
            partition_cols,
            options,
            self._sort_order(),
        )

    def _rewrite(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace whole partitions with ``new_df``, truncating any left without rows, which a dynamic overwrite skips."""
        partition_expr = self._folder(self.layout())
        emptied_partitions = (
            old_df.select(partition_expr)
            .distinct()
            .subtract(new_df.select(partition_expr).distinct())
            .collect()
        )
        self._write(new_df, "overwrite")
        for (partition,) in emptied_partitions:
            self._empty(partition)

    def _empty(self, partition: str) -> None:
        empty_df = empty_dataframe(self.spark, self.schema).drop(*self.layout())
        write_rows(
            empty_df,
            self._paths([partition])[0],
            self.format,
            "overwrite",
            options=self.options,
        )


@dataclass(frozen=True)
class VersionedTable(KeyedTable):
    """An append-only, merge-on-read table for frequently updated rows.

    Reads return the row with the highest ``version`` per key, and :meth:`compact` drops superseded versions.
    """

    version: Sequence[str] = field(kw_only=True)

    def upsert(self, df: DataFrame) -> None:
        """Upsert by appending, without rewriting files. A row older than the current version has no effect."""
        self.append(df)

    def _read_paths(self, paths: list[str]) -> DataFrame:
        latest = max_by(struct("*"), struct(*self.version)).alias("latest")
        return (
            super()._read_paths(paths).groupBy(*self.key).agg(latest).select("latest.*")
        )


@dataclass(frozen=True)
class BatchTable(KeyedTable):
    """A table with a ``batch_id`` column. Files are sorted by batch to enable data skipping on Parquet statistics."""

    partition_by: Sequence[str] = PARTITION_BY_PERIOD

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the rows of a single batch."""
        return self.near(
            self.spark.range(1, numPartitions=1).select(lit(batch_id).alias("batch_id"))
        )

    def extent(self) -> Column:
        """Return an aggregate of the partitions and batch id range covered by the input rows."""
        batch_bounds = [
            F.min("batch_id").alias("first"),
            F.max("batch_id").alias("last"),
        ]
        has_null_batch = bool_or(isnull("batch_id")).alias("unbatched")
        return struct(
            collect_set(self._home()).alias("folders"), *batch_bounds, has_null_batch
        )

    def within(self, extent: Mapping) -> DataFrame:
        """Read the rows in the partitions and batch id range given by ``extent``."""
        in_range = col("batch_id").between(extent["first"], extent["last"])
        return (
            super()
            .within(extent)
            .filter(in_range | isnull("batch_id") if extent["unbatched"] else in_range)
        )

    def replace_batches(
        self, df: DataFrame, source_df: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite the batches present in ``df`` and return its rows with truncated lineage.

        If ``df`` was derived from ``source_df``, the source's batches are replaced, so any with no output is cleared.
        New batches are appended and unchanged batches are skipped; only partitions that contain a changed batch are
        rewritten.
        """
        if self.is_new():
            self.append(df)
            return self.read()
        df = materialize(self._conform(df))
        partition_expr = self._folder(self.layout())
        checksums_df = df.groupBy("batch_id").agg(_checksum_rows(df).alias("wanted"))
        if source_df is not None:
            checksums_df = (
                source_df.select("batch_id")
                .distinct()
                .join(checksums_df, "batch_id", "left")
            )
        existing_batches = self.near(df if source_df is None else source_df).groupBy(
            "batch_id"
        )
        existing_batches = existing_batches.agg(
            _checksum_rows(df).alias("stored"),
            collect_set(partition_expr).alias("folders"),
        )
        changes_df = checksums_df.join(existing_batches, "batch_id", "left").filter(
            ~col("wanted").eqNullSafe(col("stored"))
        )
        changes_df, n_changes, stale_partitions = materialize_with_metrics(
            changes_df, count("*"), flatten(collect_set("folders"))
        )
        if not n_changes:
            return df

        changed_batches_df = changes_df.select("batch_id", lit(True).alias("changed"))
        incoming_df = lookup_join(df, changed_batches_df, ["batch_id"], "inner").drop(
            "changed"
        )
        if stale_partitions:
            old_df = self._read_folders(set(stale_partitions))
            unchanged_df = (
                lookup_join(old_df, changed_batches_df, ["batch_id"])
                .filter(isnull("changed"))
                .drop("changed")
            )
            self._rewrite(
                old_df,
                unchanged_df.unionByName(
                    incoming_df.filter(partition_expr.isin(stale_partitions))
                ),
            )
        self.append(incoming_df.filter(~partition_expr.isin(stale_partitions)))
        return df

    def _hashed(self) -> Sequence[str]:
        return ["batch_id"]

    def _sort_order(self) -> list[str]:
        return ["batch_id", *self.key]


def _checksum_rows(df: DataFrame) -> Column:
    """Return an order-independent checksum aggregate. Hashing ignores nulls, so null flags are hashed as well."""
    row_hash = xxhash64(*df.columns, *[isnull(column) for column in df.columns])
    return struct(
        count("*").alias("n_rows"),
        F.sum(row_hash.cast("decimal(28, 0)")).alias("hashes"),
    )
