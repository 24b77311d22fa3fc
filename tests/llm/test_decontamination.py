"""Test automaton-based decontamination against a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from footfall.llm import queries
from footfall.llm.decontamination import find_contamination
from tests.brute_force import table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_ignores_conflicting_columns,
    assert_single_python_step_no_shuffle,
    make_documents_df,
)
from tests.support import assert_same_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_decontamination(rows, items, window_words):
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - window_words + 1, 1) if words else 0):
            ngram_index[words[start : start + window_words]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matches = [
            (start, n)
            for n in lengths
            for start in range(len(words) - n + 1)
            if words[start : start + n] in ngram_index
        ]
        item_ids = {
            str(item_id)
            for start, n in matches
            for item_id in ngram_index[words[start : start + n]]
            if item_id is not None
        }
        yield doc_id, len(words), len(
            {start + k for start, n in matches for k in range(n)}
        ), sorted(item_ids)


@pytest.mark.parametrize("max_bytes", [1 << 20, 30_000])
def test_matches_reference_with_single_or_multiple_automata(spark, max_bytes):
    rng = random.Random(10)

    def make_text(n_words):
        words = rng.choices(["a", "A", "ab", "b", "É", "é", "7", "c"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(n % 25, make_text(rng.randint(3, 9))) for n in range(30)]
    items += [
        (None, "same row"),
        (100, None),
        (101, "?!"),
        (102, "LINES"),
        (9, "lines"),
    ]
    rows = [(n, make_text(rng.randint(0, 60))) for n in range(80)] + EDGE_CASE_ROWS
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    result_df = find_contamination(
        make_documents_df(spark, rows),
        benchmark_df,
        window_words=4,
        max_automaton_bytes=max_bytes,
    )
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids"),
        list(reference_decontamination(rows, items, 4)),
    )


def test_question_and_answer_spans_index_into_original_text(spark):
    item = ("q1", "what is two plus two?", "It is four")
    benchmark_df = spark.createDataFrame([item], ["item_id", "question", "answer"])
    text = (
        "😀 "
        + "filler " * 500_000
        + "Quiz: WHAT is -- two plus two?! Hm... it is\nfour."
    )
    spans = (
        find_contamination(
            make_documents_df(spark, [(1, text)]), benchmark_df, ["question", "answer"]
        )
        .first()
        .hit_spans
    )
    assert [text[span.start : span.stop] for span in spans] == [
        "WHAT is -- two plus two",
        "it is\nfour",
    ]


def test_empty_inputs_conflicting_columns_and_physical_plan(spark):
    benchmark_df = spark.createDataFrame([(1, "the same")], ITEMS_SCHEMA)
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert find_contamination(documents_df.limit(0), benchmark_df).collect() == []
    assert set(
        collect_sorted_rows(
            find_contamination(documents_df, benchmark_df.limit(0)), "n_hit"
        )
    ) == {(0,)}
    assert_ignores_conflicting_columns(
        lambda df: find_contamination(df, benchmark_df), documents_df
    )
    assert_single_python_step_no_shuffle(find_contamination(documents_df, benchmark_df))


def test_query_matches_reference(spark, larger_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(larger_dir, "documents")]
    items = [(row["item_id"], row["text"]) for row in table(larger_dir, "benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in reference_decontamination(
            rows, items, 10
        )
    ]
    assert_same_rows(
        collect_sorted_rows(queries.benchmark_overlap(spark, larger_dir)), expected
    )
    assert any(row[-1] for row in expected)
