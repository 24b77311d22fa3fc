"""Test SimHash fingerprints, the Gray code index and connected components against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, shiftleft
from xxhash import xxh64_intdigest

from footfall.llm import queries
from footfall.llm.gray_index import GrayIndex, gray_rank
from footfall.llm.simhash import drop_near_duplicates, fingerprint, find_near_duplicates
from footfall.operators.joins import BROADCAST_SETTING
from footfall.session import override_setting
from tests.brute_force import table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_ignores_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_simhash_dedup(rows, max_distance=3):
    hashes = [simhash(text) for _, text in rows]
    for (doc_id, _), doc_hash in zip(rows, hashes):
        component = [doc_hash]
        for member in component:
            component += [
                candidate
                for candidate in set(hashes) - set(component)
                if (member ^ candidate).bit_count() <= max_distance
            ]
        member_ids = [
            row[0]
            for row, row_hash in zip(rows, hashes)
            if row_hash in component and row[0] is not None
        ]
        yield doc_id, doc_hash, min(member_ids, default=None)


def make_near_duplicates():
    rng, rows = random.Random(8), []
    for group in range(4):
        words = generate_text(rng, 300).split()
        for revision in range(25):
            words[rng.randrange(len(words))] = generate_text(rng, 1)
            rows.append((1000 - 4 * revision - group, " ".join(words)))
    return rows


@settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 300), st.integers(0, 4))
def test_index_finds_all_pairs_within_hamming_distance_per_bucket(
    seed, n_codes, max_distance
):
    rng = np.random.default_rng(seed)
    codes = np.sort(
        rng.integers(0, 1 << 10, n_codes) << 54 | rng.integers(0, 4, n_codes)
    )
    buckets = np.sort(rng.integers(0, 3, n_codes))
    edge_batches = GrayIndex(codes).links(
        np.searchsorted(buckets, buckets, "right"), max_distance
    )
    within_distance = (
        np.bitwise_count((codes[:, None] ^ codes).view(np.uint64)) <= max_distance
    )
    expected = np.argwhere(
        np.triu(within_distance & (buckets[:, None] == buckets), 1)
    ).tolist()
    assert (
        sorted(pair for batch in edge_batches for pair in np.transpose(batch).tolist())
        == expected
    )


def test_gray_order_changes_one_bit_at_a_time(spark):
    codes = (
        spark.range(64)
        .select(shiftleft("id", 58).alias("code"))
        .orderBy(gray_rank(col("code")))
        .collect()
    )
    assert [row.code >> 58 & 63 for row in codes] == [n ^ n >> 1 for n in range(64)]


@pytest.mark.parametrize(
    ("bucket_rows", "broadcast_bytes"), [(1 << 16, 1 << 20), (8, 2_000)]
)
def test_components_match_reference_across_bucket_sizes(
    spark, bucket_rows, broadcast_bytes
):
    rows = [
        *make_near_duplicates(),
        *EDGE_CASE_ROWS,
        (1, "One"),
        (2, "one"),
        (3, "two words"),
        *[(n, "hot") for n in range(50, 99)],
    ]
    with override_setting(spark, BROADCAST_SETTING, broadcast_bytes):
        actual = collect_sorted_rows(
            find_near_duplicates(
                make_documents_df(spark, rows), bucket_rows=bucket_rows
            )
        )
    assert_same_rows(
        [
            (doc_id, doc_hash % 2**64, component_id)
            for doc_id, doc_hash, component_id in actual
        ],
        list(reference_simhash_dedup(rows)),
    )
    assert (
        len({component_id for _, _, component_id in actual})
        < len({doc_hash for _, doc_hash, _ in actual}) - 20
    )


def test_fingerprint_of_a_very_long_text(spark):
    text = generate_text(random.Random(9), 400_000)
    assert make_documents_df(spark, [(1, text)]).select(fingerprint()).first()[
        0
    ] % 2**64 == simhash(text)


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [(3, "a b c d"), (2, "A  B c d"), (None, "a b c d"), *EDGE_CASE_ROWS]
    expected = [
        row
        for row in set(rows)
        if row[0] not in (3, 9002, 9003) and row != (None, "a b c d")
    ]
    assert_same_rows(
        collect_sorted_rows(drop_near_duplicates(make_documents_df(spark, rows))),
        expected,
    )


def test_empty_input_and_conflicting_columns(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
    assert_ignores_conflicting_columns(
        drop_near_duplicates, make_documents_df(spark, EDGE_CASE_ROWS)
    )


def test_query_matches_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    expected = [
        (doc_id, f"{doc_hash:016x}", component_id)
        for doc_id, doc_hash, component_id in reference_simhash_dedup(rows)
    ]
    assert_same_rows(
        collect_sorted_rows(queries.simhash_components(spark, sample_dir)), expected
    )
