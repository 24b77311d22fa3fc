"""Test exact deduplication against dictionary-based and SQL reference implementations."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.exact_dedup import find_exact_duplicates
from footfall.llm.patricia import Trie
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_ignores_conflicting_columns,
    make_documents_df,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            member[2],
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(key).hexdigest(),
        )
        for key, group in groups.items()
        for rank, member in enumerate(sorted(group))
    ]


@given(st.lists(st.text("ab", max_size=6).map(str.encode)))
def test_trie_matches_dict_and_is_path_compressed(keys):
    trie = Trie()
    for index, key in enumerate(keys):
        trie.insert(key).value = index
    assert sorted(trie.terminals()) == sorted(
        {key: index for index, key in enumerate(keys)}.items()
    )
    queue = list(trie.children.values())
    for node in queue:
        assert node.value is not None or len(node.children) > 1
        queue.extend(node.children.values())


@pytest.mark.parametrize("part_rows", [2, 10_000])
def test_matches_reference_with_and_without_group_splitting(spark, part_rows):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("ab \n ", k=rng.randint(0, 6)))) for n in range(400)
    ]
    rows += [
        (1000 + n, "one hot" + " " * (n % 3) + "text") for n in range(300)
    ] + EDGE_CASE_ROWS * 3
    rows += [
        (2000, "long " * 1_000_000),
        (2001, "long" * 1_000_000),
        (2002, "long" * 1_000_000 + "er"),
    ]
    assert_same_rows(
        collect_sorted_rows(
            find_exact_duplicates(make_documents_df(spark, rows), part_rows=part_rows)
        ),
        reference_exact_dedup(rows),
    )


def test_whitespace_is_significant_when_no_characters_are_ignored(spark):
    result_df = find_exact_duplicates(
        make_documents_df(spark, [(1, "a b"), (2, "ab"), (3, "a b")]), ignored=""
    )
    assert collect_sorted_rows(result_df, "doc_id", "keep_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_empty_input_and_conflicting_columns(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
    assert_ignores_conflicting_columns(
        find_exact_duplicates, make_documents_df(spark, EDGE_CASE_ROWS)
    )


def test_query_matches_reference_sql(spark, larger_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, larger_dir), queries.TEXT_OWNERS_SQL, larger_dir
    )
