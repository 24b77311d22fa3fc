"""Test sharding by extendible hashing against a reference that splits buckets recursively."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64

from footfall.llm import queries
from footfall.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_ignores_conflicting_columns,
    make_documents_df,
)
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    collect_sorted_rows,
)

ROWS = [(n, "é" * random.Random(n).randint(0, 50)) for n in range(300)] + EDGE_CASE_ROWS


def split(rows, max_bytes, prefix=""):
    total_bytes = sum(size for _, _, size in rows)
    if total_bytes <= max_bytes or len({hash_bits for _, hash_bits, _ in rows}) == 1:
        return [
            (doc_id, size, int("1" + prefix, 2), prefix, total_bytes)
            for doc_id, _, size in rows
        ]
    child_buckets = [
        ([row for row in rows if row[1].startswith(prefix + bit)], prefix + bit)
        for bit in "01"
    ]
    return [
        assignment
        for child_rows, child_prefix in child_buckets
        for assignment in split(child_rows, max_bytes, child_prefix)
    ]


@pytest.mark.parametrize("limit", [1_500, 10**9])
def test_splits_only_oversized_buckets(spark, limit):
    documents_df = make_documents_df(
        spark, [*ROWS, (500, "x" * 2_000_000), *[(501, "repeated" * 50)] * 5]
    )
    hashed_rows = collect_sorted_rows(
        documents_df.select("doc_id", xxhash64("doc_id", "text"), "text")
    )
    rows = [
        (doc_id, format(row_hash % 2**64, "064b"), len((text or "").encode()))
        for doc_id, row_hash, text in hashed_rows
    ]
    sharded_df = assign_shards(documents_df, limit)
    actual = collect_sorted_rows(
        sharded_df, "doc_id", "n_bytes", "shard_id", "shard_prefix", "shard_bytes"
    )
    assert_same_rows(actual, split(rows, limit))
    assert {row[0] for row in actual if row[4] > limit} <= {500, 501}
    assert not any(
        operator in get_physical_plan(sharded_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_writes_all_rows_with_one_file_per_shard(spark, tmp_path):
    written_df = write_shards(
        make_documents_df(spark, ROWS), str(tmp_path / "shards"), 3_000
    )
    assert_same_rows(collect_sorted_rows(written_df, "doc_id", "text"), ROWS)
    shard_sizes = collect_sorted_rows(
        written_df.groupBy("shard_id").agg(F.sum(octet_length("text")))
    )
    assert (
        len(shard_sizes) == len(list_data_files(tmp_path)) > 4
        and max(size for _, size in shard_sizes) <= 3_000
    )


def test_empty_input_and_conflicting_columns(spark, tmp_path):
    assert (
        write_shards(make_documents_df(spark, []), str(tmp_path / "shards")).collect()
        == []
    )
    assert_ignores_conflicting_columns(
        assign_shards, make_documents_df(spark, EDGE_CASE_ROWS)
    )


def test_query_assigns_every_document_to_a_shard(spark, sample_dir):
    assert collect_sorted_rows(queries.shards(spark, sample_dir), "doc_id") == [
        (n,) for n in range(200)
    ]
