"""Test language identification against a reference PPM coder and on held-out documents."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, count

from footfall.llm import language, queries
from footfall.llm.corpus import read_table
from footfall.llm.language import fit_languages, identify_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_ignores_conflicting_columns,
    assert_single_python_step_no_shuffle,
    make_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows

SYLLABLES = {"aa": "ba ce di fo".split(), "bb": "ba zü xi qo".split()}
EXAMPLES = [
    (generate_text(random.Random(n), 30, SYLLABLES[lang]), lang)
    for lang in SYLLABLES
    for n in range(8)
]
EXAMPLES += [
    ("a", "aa"),
    ("", "aa"),
    (None, "bb"),
    (None, "cc"),
    ("no language", None),
    EXAMPLES[0],
]


@pytest.fixture(scope="module")
def examples(spark):
    return spark.createDataFrame(EXAMPLES, "text STRING, lang STRING").coalesce(2)


@pytest.fixture(scope="module")
def model(examples):
    return fit_languages(examples)


def reference_bits(training_texts, text, max_order):
    counts_by_context = defaultdict(Counter)
    for example in training_texts:
        for pos, byte in enumerate(example):
            for order in range(min(pos, max_order) + 1):
                counts_by_context[example[pos - order : pos]][byte] += 1

    bits = 0
    for pos, byte in enumerate(text):
        excluded = set()
        for order in range(min(pos, max_order), -1, -1):
            if counts := counts_by_context.get(text[pos - order : pos]):
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                bits -= math.log2(counts.get(byte, len(counts)) / total)
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_are_exact_across_blocks(model, monkeypatch):
    monkeypatch.setattr(language, "BLOCK_BYTES", 7)
    texts = [
        text.encode()
        for text in ["", "b", "ba", "bace zü", "", "never seen: 文", EXAMPLES[3][0]]
    ]
    training_texts = {
        lang: [text.encode() for text, label in EXAMPLES if label == lang and text]
        for lang in SYLLABLES
    }
    expected = [
        [
            reference_bits(training_texts[lang], text, model.max_order)
            for lang in SYLLABLES
        ]
        for text in texts
    ]
    assert list(model.trees) == ["aa", "bb"]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize("max_grams", [60, 10_000])
def test_context_probabilities_sum_to_one_across_model_blocks(examples, max_grams):
    blocks = [
        part.trees for part in fit_languages(examples, max_grams=max_grams).parts()
    ]
    assert {lang for trees in blocks for lang in trees} == set(SYLLABLES)
    assert all(
        sum(len(tree.grams) for tree in trees.values()) <= max_grams for trees in blocks
    )
    for lang in SYLLABLES:
        for context in (b"", b"b", b"ace", b" ba", b"???"):
            ngrams = np.array(
                [
                    int.from_bytes(b"\x01" + context + bytes([byte]))
                    for byte in range(256)
                ]
            )
            bits = sum(trees[lang].bits(ngrams) for trees in blocks if lang in trees)
            assert np.exp2(-bits).sum() == pytest.approx(1)


@pytest.mark.parametrize(("max_order", "max_grams"), [(3, 100), (6, 700)])
def test_matches_reference_when_single_language_exceeds_max_grams(
    spark, examples, max_order, max_grams
):
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, "bace zü"), (2, "züxi qo"), (3, EXAMPLES[3][0])]
    )
    predictions_df = identify_languages(
        documents_df, fit_languages(examples, max_order, max_grams)
    )
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "lang_pred",
        "score",
        "code_bits",
    ]
    rows = predictions_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 3
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {9001, 9002, 9003}
    training_texts = {
        lang: [text.encode() for text, label in EXAMPLES if label == lang and text]
        for lang in SYLLABLES
    }
    for row in (row for row in rows if row.lang_pred != "und"):
        bits = {
            lang: reference_bits(training_texts[lang], row.text.encode(), max_order)
            for lang in SYLLABLES
        }
        best_lang = min(bits, key=bits.get)
        assert row.lang_pred == best_lang and row.code_bits == pytest.approx(
            bits[best_lang], rel=1e-9
        )
        assert row.score == pytest.approx(
            1 / sum(2 ** (bits[best_lang] - lang_bits) for lang_bits in bits.values())
        )


def test_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "123 456 !?"), (2, "züxi qo"), (3, "difo ce")]
    actual = collect_sorted_rows(
        identify_languages(make_documents_df(spark, rows), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, _, score in actual)
    undetermined = {doc_id: score for doc_id, lang, score in actual if lang == "und"}
    assert undetermined == dict.fromkeys([1, 9001, 9002, 9003], 0)
    assert [lang for doc_id, lang, _ in actual if doc_id in (2, 3)] == ["bb", "aa"]


def test_very_long_text_is_not_truncated(spark, model):
    text = "difo ce " * 150_000 + "züxi qo " * 400_000
    assert (
        identify_languages(make_documents_df(spark, [(1, text)]), model)
        .select("lang_pred")
        .first()[0]
        == "bb"
    )


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_languages(
        spark.createDataFrame([("abc", "y"), ("abc", "x")], "text STRING, lang STRING")
    )
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, [(1, "cab")]), tied_model),
        "lang_pred",
        "score",
    ) == [("x", 0.5)]


def test_empty_inputs(spark, examples, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "words")]), fit_languages(examples.limit(0))
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score", "code_bits") == [
        ("und", 0, None)
    ]


def test_conflicting_columns_and_physical_plan(spark, model):
    assert_ignores_conflicting_columns(
        lambda df: identify_languages(df, model),
        make_documents_df(spark, EDGE_CASE_ROWS),
    )
    assert_single_python_step_no_shuffle(
        identify_languages(make_documents_df(spark, EDGE_CASE_ROWS), model)
    )


def test_held_out_accuracy(spark, larger_dir):
    held_out_df = queries.language_id(spark, larger_dir).filter("held_out")
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    labeled_df = held_out_df.join(read_table(spark, larger_dir, "documents"), "doc_id")
    n_documents, accuracy = labeled_df.agg(count("*"), avg(is_correct)).first()
    assert 200 < n_documents < 300 and accuracy > 0.97
