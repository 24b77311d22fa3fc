"""Exact deduplication using a Patricia trie of full texts, where each terminal node tracks the canonical row.

Texts are partitioned by length and content hash. The hash is used only for partitioning; the trie determines
equality. Within a task, the trie is split into subtrees by a few more hash bits. Spark sorts the task's rows by
subtree, spilling as needed, so each subtree is built, emitted and released before the next is read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    char_length,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    replace,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.corpus import text_bytes
from footfall.llm.patricia import Trie
from footfall.llm.skew import PART_ROWS, find_heavy_keys
from footfall.llm.tasks import iter_slices
from footfall.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
SUBTREES = 256
ROW_OVERHEAD_BYTES = 64

_MEMBER = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_chars": pa.int32(),
        "part": pa.int32(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "kept": pa.bool_(),
        "text_sha256": pa.string(),
        "key": pa.binary(),
    }
)


@dataclass(slots=True)
class _DuplicateGroup:
    """Rows that share a deduplication key. ``owner`` is the smallest sort key, which identifies the canonical row."""

    owner: tuple
    size: int = 0
    members: list[tuple] = field(default_factory=list)


def find_exact_duplicates(
    documents: DataFrame, ignored: str = WHITE_SPACE, part_rows: int = PART_ROWS
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each row, reading only ``doc_id`` and ``text``.

    Texts are duplicates if they are identical after removing the ``ignored`` characters, and ``text_sha256`` is the
    digest of that normalized text. Null, empty and blank texts therefore form one group. Exactly one row per group is
    marked ``kept``, even among identical rows: the one with the longest original text in characters, with ties broken
    by the smallest ``doc_id`` (nulls last).

    Groups large enough to cause skew are salted into parts of at least roughly ``part_rows`` rows, and a second pass
    deduplicates the canonical rows of those parts. Texts are compared in full regardless of length. Empty input
    produces empty output.
    """
    normalized_text = reduce(
        lambda acc, char: replace(acc, lit(char)), ignored, col("text")
    )
    keyed = documents.select(
        col("doc_id").cast("bigint"),
        coalesce(char_length("text"), lit(0)).alias("n_chars"),
        text_bytes(normalized_text).alias("key"),
        lit(1).alias("group_size"),
    )
    members = materialize(
        _group_with_tries(
            _salt_heavy_groups(_with_key_length_and_hash(keyed), part_rows), "part"
        )
    )

    # The number of salted groups is bounded, so their canonical rows are safe to broadcast.
    candidates = _with_key_length_and_hash(members.where(col("key").isNotNull()))
    canonical_rows = _group_with_tries(candidates).where("kept")
    canonical_rows = canonical_rows.select(
        "text_sha256", struct("keep_id", "group_size", "part").alias("winner")
    )
    resolved_group = coalesce("winner", struct("keep_id", "group_size", "part"))
    return members.join(broadcast(canonical_rows), "text_sha256", "left").select(
        "doc_id",
        resolved_group["keep_id"].alias("keep_id"),
        resolved_group["group_size"].alias("group_size"),
        (col("kept") & resolved_group["part"].eqNullSafe(col("part"))).alias("kept"),
        "text_sha256",
    )


def _with_key_length_and_hash(df: DataFrame) -> DataFrame:
    return df.withColumns({"n_bytes": octet_length("key"), "hash": xxhash64("key")})


def _salt_heavy_groups(df: DataFrame, part_rows: int) -> DataFrame:
    """Add the salt column ``part`` for rows in skewed groups; it is null for all other rows."""
    join_keys = ["n_bytes", "hash"]
    counts = df.groupBy(join_keys).agg(count("*").alias("n_rows"))
    estimated_bytes = col("n_rows") * (col("n_bytes") + ROW_OVERHEAD_BYTES)
    joined = df.join(
        find_heavy_keys(counts, join_keys, estimated_bytes, part_rows),
        join_keys,
        "left",
    )
    return joined.withColumn("part", pmod(F.hash("doc_id", "n_chars"), "n_parts"))


def _group_with_tries(df: DataFrame, *salt_columns: str) -> DataFrame:
    """Map each row to the canonical row among its duplicates in the same partition.

    Canonical rows of salted groups retain their ``key`` for the second pass.
    """
    keyed = df.select(
        "doc_id", "n_chars", "part", "group_size", "key", "n_bytes", "hash"
    )
    keyed = keyed.repartition("n_bytes", "hash", *salt_columns).withColumn(
        "subtree", pmod("hash", lit(SUBTREES))
    )
    sorted_rows = keyed.drop("n_bytes", "hash").sortWithinPartitions("subtree")
    return sorted_rows.mapInArrow(_resolve_subtrees, from_arrow_schema(_MEMBER))


def _resolve_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row_slice in iter_slices(batch["key"])
        for row in batch[row_slice].to_pylist()
    )
    members = (
        member
        for _, subtree in groupby(rows, itemgetter("subtree"))
        for member in _resolve_duplicates(subtree)
    )
    for chunk in batched(members, 1024):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(_MEMBER)))


def _resolve_duplicates(rows: Iterable[dict]) -> Iterator[tuple]:
    trie = Trie()
    for row in rows:
        node = trie.insert(row["key"])
        sort_key = (-row["n_chars"], row["doc_id"] is None, row["doc_id"], row["part"])
        group = node.value = node.value or _DuplicateGroup(sort_key)
        group.owner = min(group.owner, sort_key)
        group.size += row["group_size"]
        group.members.append(sort_key)

    for key, group in trie.terminals():
        digest = hashlib.sha256(key).hexdigest()
        keep_id = group.owner[2]
        for sort_key in group.members:
            negated_length, _, doc_id, part = sort_key
            is_canonical = sort_key is group.owner
            second_pass_key = key if is_canonical and part is not None else None
            yield doc_id, -negated_length, part, keep_id, group.size, is_canonical, digest, second_pass_key
