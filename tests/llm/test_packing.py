"""Test encoding against the underlying tokenizer, subset sum against brute force, and the packing round trip."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import queries
from footfall.llm.packing import (
    DEFAULT_TOKENIZER,
    tokenize_and_chunk,
    solve_subset_sum,
    pack,
    plan_bins,
    to_sequences,
)
from footfall.llm.tokens import TextEncoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_ignores_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "\t",
    ".",
    ",",
    "'s",
    "'",
    "a",
    "The",
    "7",
    "é",
    "文",
    "<|endoftext|>",
    "<",
]


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoder(request):
    return TextEncoder(
        Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    )


def assert_contiguous(chunks, capacity):
    end_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )
    return len(end_offsets)


@settings(deadline=None, max_examples=300)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
        "".join
    )
)
def test_segmented_encoding_and_fast_path_match_tokenizer(encoder, text):
    with patch("footfall.llm.tokens.STRETCH_CHARS", 8):
        assert (
            encoder.encode(text).tolist()
            == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_encoding_matches_tokenizer_across_unicode_scripts(encoder):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 97),
        *range(0x1F300, 0x1FB00, 7),
    ]
    for text in (
        f"a{chr(code_point)}1 {chr(code_point)}. {chr(code_point)} s"
        for code_point in code_points
    ):
        assert (
            encoder.encode(text).tolist()
            == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        )


@given(st.lists(st.integers(1, 12), max_size=9), st.integers(0, 40))
def test_subset_sum_is_optimal(lengths, capacity):
    selected = solve_subset_sum(Counter(lengths).items(), capacity)
    sums = [
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    ]
    assert sum(selected) == max(
        total for total in sums if total <= capacity
    ) and Counter(selected) <= Counter(lengths)


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**9)))
def test_bin_plan_assigns_each_chunk_once(counts):
    assigned_counts = Counter()
    for combination, n_bins in plan_bins(counts, 30):
        assert n_bins > 0 and sum(combination.elements()) <= 30
        assigned_counts.update(
            {length: per_bin * n_bins for length, per_bin in combination.items()}
        )
    assert assigned_counts == counts


def test_bin_plan_uses_fewer_bins_than_first_fit_decreasing():
    assert sum(n_bins for _, n_bins in plan_bins({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == 2


def test_packing_round_trip_preserves_document_tokens(spark):
    rng, capacity = random.Random(2), 32
    rows = [
        (n, generate_text(rng, rng.randint(0, 40))) for n in range(120)
    ] + EDGE_CASE_ROWS
    rows += [
        (500, "a" + " a" * 30),
        (501, "a" + " a" * 31),
        (502, "a" + " a" * 62),
        (503, " long" * 50_000),
    ]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, stop in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            chunk_tokens = token_ids[max(stop - capacity, 0) : stop]
            data = struct.pack(f"<{len(chunk_tokens)}I", *chunk_tokens)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    stop - len(chunk_tokens),
                    len(chunk_tokens),
                    zlib.crc32(data),
                    data,
                )
            )

    packed_df = pack(
        tokenize_and_chunk(make_documents_df(spark, rows), capacity=capacity), capacity
    )
    chunks = packed_df.collect()
    assert_same_rows([tuple(chunk)[:6] for chunk in chunks], expected)
    assert (
        assert_contiguous(chunks, capacity)
        <= sum(chunk.length for chunk in chunks) / capacity + 6
    )
    sequences = dict(collect_sorted_rows(to_sequences(packed_df), "sequence_id", "ids"))
    assert all(
        sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)
        for chunk in chunks
    )


def test_empty_input_oversized_chunks_and_conflicting_columns(spark):
    assert pack(tokenize_and_chunk(make_documents_df(spark, []))).collect() == []
    chunks_df = tokenize_and_chunk(make_documents_df(spark, EDGE_CASE_ROWS))
    with pytest.raises(ValueError, match="1 to 4 tokens"):
        pack(chunks_df, 4)
    assert_ignores_conflicting_columns(
        tokenize_and_chunk, make_documents_df(spark, EDGE_CASE_ROWS)
    )
    assert_ignores_conflicting_columns(pack, chunks_df)


def test_query_sequence_count_is_within_one_percent_of_lower_bound(spark, larger_dir):
    chunks = queries.packing_layout(spark, larger_dir).collect()
    assert (
        assert_contiguous(chunks, 2048)
        <= 1.01 * sum(chunk.length for chunk in chunks) / 2048
    )
