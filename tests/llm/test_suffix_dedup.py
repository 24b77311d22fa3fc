"""Test suffix arrays against naive sorting, and substring deduplication against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.difference_cover import build_suffix_array
from footfall.llm.hashing import sliding_minimum, substring_hashes
from footfall.llm.skew import PART_ROWS
from footfall.llm.suffix_dedup import remove_repeated_substrings
from footfall.session import override_setting
from tests.brute_force import table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_ignores_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_suffix_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[start : start + length]
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\x01" * length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), sum(duplicate_mask), [
            run.span() for run in re.finditer(b"\x01+", duplicate_mask)
        ], retained_bytes


@given(st.lists(st.integers(1, 3), max_size=70), st.sampled_from([1, 1 << 40]))
def test_suffix_array_matches_naive_sort(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


@given(st.text("ab", min_size=20, max_size=60).map(str.encode), st.integers(1, 20))
def test_substring_hashes_and_sliding_minimum_depend_only_on_content(data, length):
    substrings = [
        data[start : start + length] for start in range(len(data) - length + 1)
    ]
    hashes = substring_hashes(data, length)
    assert hashes.tolist() == [
        substring_hashes(substring, length)[0] for substring in substrings
    ]
    assert len(set(hashes)) == len(set(substrings))
    assert sliding_minimum(np.frombuffer(data, np.uint8), length).tolist() == list(
        map(min, substrings)
    )


@pytest.mark.parametrize(("length", "block_pieces"), [(24, 1024), (24, 4), (3, 1024)])
def test_matches_reference_regardless_of_anchor_skew(spark, length, block_pieces):
    rng = random.Random(6)
    passages = [generate_text(rng, rng.randint(1, 12)) + "é" for _ in range(12)]
    rows = [
        (
            n,
            " ".join(
                rng.choice([generate_text(rng, 5), rng.choice(passages)])
                for _ in range(4)
            ),
        )
        for n in range(150)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (500, "z" * 25),
        (501, "y" * 24),
        (502, "unit" * 40),
        *[(503, generate_text(rng, 20))] * 3,
    ]
    rows += [
        (504, "ends with the first"),
        (505, " half of a passage"),
        (506, "ends with the first half of a passage"),
    ]
    deduplicated_df = remove_repeated_substrings(
        make_documents_df(spark, rows), length, block_pieces
    )
    actual = collect_sorted_rows(
        deduplicated_df, "doc_id", "n_bytes", "n_removed", "removed", "kept"
    )
    assert_same_rows(actual, list(reference_suffix_dedup(rows, length)))


def test_handles_skew_from_frequently_repeated_passage(spark):
    rng = random.Random(8)
    passage = generate_text(rng, 20)
    rows = [
        (
            n,
            f"{generate_text(rng, 6)} {'' if n % 3 else passage} {generate_text(rng, 6)}",
        )
        for n in range(9 * PART_ROWS)
    ]
    with override_setting(spark, "spark.sql.adaptive.enabled", "false"):
        deduplicated_df = remove_repeated_substrings(
            make_documents_df(spark, rows), 24, PART_ROWS
        )
    actual = collect_sorted_rows(
        deduplicated_df, "doc_id", "n_bytes", "n_removed", "removed", "kept"
    )
    assert_same_rows(actual, list(reference_suffix_dedup(rows, 24)))


def test_text_excludes_partial_utf8_characters(spark):
    deduplicated_df = remove_repeated_substrings(
        make_documents_df(spark, [(1, "1 shared é!"), (2, "2 shared è?")]), 8
    )
    assert collect_sorted_rows(deduplicated_df, "text", "kept") == [
        ("1!", b"1\xa9!"),
        ("2?", b"2\xa8?"),
    ]


def test_very_long_texts(spark):
    long_text = random.Random(7).randbytes(600_000).hex()
    rows = [(1, f"<{long_text}>"), (2, f"[{long_text[1000:]}]"), (3, "x" * 2_000_000)]
    actual = collect_sorted_rows(
        remove_repeated_substrings(make_documents_df(spark, rows)), "doc_id", "text"
    )
    assert actual == [(1, f"<{long_text[:1000]}>"), (2, "[]"), (3, "")]


def test_empty_input_and_conflicting_columns(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []
    assert_ignores_conflicting_columns(
        lambda df: remove_repeated_substrings(df, 8),
        make_documents_df(spark, EDGE_CASE_ROWS),
    )


def test_query_matches_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    reference_rows = reference_suffix_dedup(rows, 200)
    expected = [
        (*fields, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *fields, spans, retained_bytes in reference_rows
    ]
    assert_same_rows(
        collect_sorted_rows(queries.repeated_passages(spark, sample_dir)), expected
    )
