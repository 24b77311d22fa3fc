"""Size-bounded sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the rows that share a hash prefix. Its id is a 1 bit followed by that prefix, so the whole corpus is
bucket 1 and bucket ``b`` splits into ``2b`` and ``2b + 1``. A bucket splits only if it exceeds the size limit.
Everything here runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from footfall.llm.corpus import unused_column_name
from footfall.operators.joins import lookup_join
from footfall.scratch import materialize_with_metrics

MAX_SHARD_BYTES = 16 << 20
HASH_BITS = 62
BITS_PER_EXTENSION = 4


def assign_shards(
    documents: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    key: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 text size), ``shard_id``, ``shard_prefix`` (hash prefix bits) and ``shard_bytes``.

    Shards hold at most ``max_bytes`` of text, except that rows with the same ``key`` cannot be separated: an oversized
    text, or a row whose duplicates exceed the limit, gets its own shard. Null text counts as zero bytes, and nulls
    in the key are hashed like values. The result is independent of row order and partitioning, and adding rows only
    ever splits shards. Empty input returns no rows. The new columns overwrite existing columns of the same name.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hash_path = shiftrightunsigned(xxhash64(*key), 64 - HASH_BITS) + (1 << HASH_BITS)
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")

    temp_prefix = unused_column_name(documents)
    slot_col = f"{temp_prefix}slot"
    df = documents
    lookup_cols = []
    for depth, entries in _build_shard_directory(
        documents.select(hash_path.alias("path"), n_bytes.alias("n_bytes")), max_bytes
    ):
        lookup_cols.append(f"{temp_prefix}{depth}")
        df = lookup_join(
            df.withColumn(slot_col, _hash_prefix(hash_path, depth)),
            entries.toDF(slot_col, lookup_cols[-1]),
            [slot_col],
        ).drop(slot_col)

    shard = coalesce(*lookup_cols)
    output_cols = {
        "n_bytes": n_bytes,
        "shard_id": shard["bucket"],
        "shard_prefix": substring(F.bin(shard["bucket"]), 2, HASH_BITS),
        "shard_bytes": shard["n_bytes"],
    }
    return df.withColumns(output_cols).drop(*lookup_cols)


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory, one Parquet file per shard, and read it back."""
    sharded = assign_shards(documents, max_bytes)
    sharded.repartition("shard_id").write.parquet(
        path, partitionBy="shard_id", compression="zstd"
    )
    return documents.sparkSession.read.schema(sharded.schema).parquet(path)


def _build_shard_directory(
    df: DataFrame, max_bytes: int
) -> list[tuple[int, DataFrame]]:
    """Return ``(depth, lookup table)`` pairs mapping each slot (a hash prefix of ``depth`` bits) to its shard.

    The first table's depth is estimated from the corpus size. Slots that are still oversized at that depth are
    extended with more bits in another table, so one skewed slot does not double the whole directory.
    """
    df, n_rows, total_bytes = materialize_with_metrics(df, count("*"), F.sum("n_bytes"))
    min_depth = 0
    depth = min((total_bytes or 0) // max_bytes, n_rows).bit_length() + 1
    tables = []
    while True:
        needs_split = ~col("settled") & (col("depth") == depth)
        buckets, n_to_split = materialize_with_metrics(
            _split_buckets(df, min_depth, depth, max_bytes), count_if(needs_split)
        )
        n_slots = expr(f"shiftleft(1L, {depth} - depth)")
        slots = sequence(col("bucket") * n_slots, (col("bucket") + 1) * n_slots - 1)
        tables.append(
            (
                depth,
                buckets.filter("settled").select(
                    explode(slots), struct("bucket", "n_bytes")
                ),
            )
        )
        if not n_to_split:
            return tables
        df = df.join(
            buckets.filter(needs_split),
            _hash_prefix(col("path"), depth) == col("bucket"),
            "left_semi",
        )
        min_depth = depth + 1
        depth = min(depth + BITS_PER_EXTENSION, HASH_BITS)


def _split_buckets(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets from ``min_depth`` to ``max_depth`` that are the root or whose parent had to split.

    ``settled`` marks leaf buckets, which either fit in ``max_bytes`` or contain a single hash value.
    """
    slots = df.groupBy(_hash_prefix(col("path"), max_depth).alias("slot")).agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.min("path").alias("first"),
        F.max("path").alias("last"),
    )
    buckets = (
        slots.withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .groupBy(
            "depth", expr(f"shiftright(slot, {max_depth} - depth)").alias("bucket")
        )
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )

    def is_leaf(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes <= max_bytes) | (min_hash == max_hash)

    siblings = Window.partitionBy(shiftright("bucket", 1))
    parent_stats = [
        F.sum("n_bytes").over(siblings),
        F.min("first").over(siblings),
        F.max("last").over(siblings),
    ]
    flag_cols = {
        "settled": is_leaf(col("n_bytes"), col("first"), col("last")),
        "reached": ~is_leaf(*parent_stats) | (col("depth") == 0),
    }
    return (
        buckets.withColumns(flag_cols)
        .filter("reached")
        .select("bucket", "depth", "n_bytes", "settled")
    )


def _hash_prefix(hash_path: Column, depth: int) -> Column:
    return shiftright(hash_path, HASH_BITS - depth)
