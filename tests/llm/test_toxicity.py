"""Tests for toxicity scoring: fuzzy matching against a reference edit distance, context rules and held-out accuracy."""

import random
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.corpus import read_table
from footfall.llm.lexicon import Lexicon, Term
from footfall.llm.toxicity import THRESHOLD, score_toxicity
from footfall.llm.toxicity_training import fit_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_ignores_conflicting_columns,
    assert_single_python_step_no_shuffle,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# All abusive sentences in this file are synthetic test data.
INSULTS = ["nitwit", "blockhead", "clown"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def prefix_edit_distances(term, word):
    """Return the edit distance from the term to every prefix of the word."""
    row = list(range(len(word) + 1))
    for term_char in term:
        prev_row, row = row, [row[0] + 1]
        for i, word_char in enumerate(word):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (term_char != word_char),
                )
            )
    return row


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    rows = [
        (n, f"{generate_text(rng, 20)} the crown {generate_text(rng, 20)}")
        for n in range(100)
    ]
    rows += [
        (100 + n, f"{generate_text(rng, 20)} {INSULTS[n % 3]} {generate_text(rng, 20)}")
        for n in range(30)
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _ in rows]
    labels += [(100, 0), (9001, 1), (9002, 0), (9004, None), (None, 1), (12345, 1)]
    return fit_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows + EDGE_CASE_ROWS)),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


@given(
    st.lists(
        st.tuples(
            st.text("abc", min_size=1, max_size=5), st.integers(0, 2), st.booleans()
        ),
        unique=True,
    ),
    st.lists(st.text("abcd", max_size=7), max_size=8),
)
def test_automata_match_exactly_the_terms_within_max_edit_distance(entries, words):
    terms = [
        Term(spelling, (1.0,) * (max_edits + 1), is_stem)
        for spelling, max_edits, is_stem in entries
    ]
    lexicon = Lexicon(terms)
    for word in words:
        distances = [
            (term, prefix_edit_distances(term.spelling, word)) for term in terms
        ]
        edits = [
            (term, min(row) if term.is_stem else row[-1]) for term, row in distances
        ]
        assert set(lexicon.matches(word)) == {
            (term, n) for term, n in edits if n < len(term.weights)
        }


def test_lexicon_is_learned_from_labels(model):
    assert (
        set(INSULTS) <= {term.spelling for term in model.terms}
        and "crown" in model.harmless
    )


@pytest.mark.parametrize(
    "insult", ["nitwit", "NITWIT", "nitwitt", "n1tw1t", "nit*it", "blokhed", "cloooown"]
)
def test_detects_misspelled_insults(model, insult):
    score, hits = model.score(f"You are a {insult}.")
    assert score >= THRESHOLD and [(hit.start, hit.stop) for hit in hits] == [
        (10, 10 + len(insult))
    ]


@pytest.mark.parametrize(
    "text",
    [
        'The note read "you nitwit" and was torn up.',
        "The note read “you nitwit” and was torn up.",
        "The word 'blockhead' isn't kind.",
        "> you nitwit\nPlease keep it civil.",
        "Here is your crown.",
    ],
)
def test_quoted_insults_and_harmless_near_matches_are_not_flagged(model, text):
    assert model.score(text)[0] < THRESHOLD


def test_apostrophes_are_not_treated_as_quotation_marks(model):
    assert model.score("You're a nitwit and the cats' owner isn't.")[0] >= THRESHOLD


@pytest.mark.parametrize(
    "text",
    [
        "I read what she wrote. You nitwit!",
        "You nitwit! I said so.",
        "A last word\n\nYou are a nitwit",
    ],
)
def test_reported_speech_in_another_sentence_does_not_suppress_detection(model, text):
    assert model.score(text)[0] >= THRESHOLD


def test_scores_edge_case_rows_and_long_text_without_truncation(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "kind " * 600_000 + "nitwit")]
    actual = collect_sorted_rows(
        score_toxicity(make_documents_df(spark, rows), model),
        "doc_id",
        "score",
        "predicted",
        "hits",
    )
    assert len(actual) == len(rows) and all(
        0 <= row[1] <= 1 and row[2] == (row[1] >= THRESHOLD) for row in actual
    )
    assert [(row[0], row[3][0].start) for row in actual if row[3] or row[2]] == [
        (1, 3_000_000)
    ]


def test_seed_terms_work_without_labels(spark):
    seeded_model = fit_toxicity(
        make_documents_df(spark, []),
        spark.createDataFrame([], LABELS_SCHEMA),
        seed_terms=["Nitwit"],
    )
    assert (
        seeded_model.score("you nitwt")[0]
        >= THRESHOLD
        > seeded_model.score("you dear")[0]
    )
    assert score_toxicity(make_documents_df(spark, []), seeded_model).collect() == []


def test_large_lexicon_retains_all_terms_and_harmless_near_matches(spark):
    # Synthetic words: 5,625 found only in toxic texts, 102,400 clean ones with the same prefix, and some without it.
    toxic_words = [
        "zzy" + "".join(letters)
        for letters in product("bcdfghjklmnpqrs", "aeiou", repeat=2)
    ]
    clean_words = [
        "zzy" + "".join(letters)
        for letters in product(*["bcdfghjk", "aeiou"] * 2, "bcdfghjklmnpqrst", "aeio")
    ]
    rows = [
        (n, " ".join([str(n), *(toxic_words if n < 200 else clean_words)]))
        for n in range(202)
    ]
    rows += [(n, f"{n} {' '.join(toxic_words)[::-1]}") for n in range(202, 500)]
    labels = spark.createDataFrame([(n, int(n < 200)) for n, _ in rows], LABELS_SCHEMA)
    large_model = fit_toxicity(make_documents_df(spark, rows), labels)
    assert (
        len(
            set(toxic_words)
            - {term.spelling for term in large_model.terms if term.weights}
        )
        == 0
    )
    assert len(set(clean_words) - large_model.harmless) == 0


def test_training_keeps_near_duplicates_and_drops_exact_duplicates(spark):
    rng = random.Random(6)
    passage = generate_text(rng, 2_000)
    toxic_texts = [f"{passage}\n{generate_text(rng, 10)} nitwit" for _ in range(3)] + [
        f"{generate_text(rng, 20)} blockhead"
    ] * 5
    rows = list(enumerate(toxic_texts + [generate_text(rng, 200) for _ in range(200)]))
    labels = spark.createDataFrame(
        [(n, int(n < len(toxic_texts))) for n, _ in rows], LABELS_SCHEMA
    )
    learned_terms = {
        term.spelling
        for term in fit_toxicity(make_documents_df(spark, rows), labels).terms
    }
    assert learned_terms & set(INSULTS) == {"nitwit"}


def test_scoring_ignores_conflicting_columns_and_does_not_shuffle(spark, model):
    assert_ignores_conflicting_columns(
        lambda df: score_toxicity(df, model),
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "clown")]),
    )
    assert_single_python_step_no_shuffle(
        score_toxicity(make_documents_df(spark, EDGE_CASE_ROWS), model)
    )


def test_held_out_f1_score(spark, larger_dir):
    scores = queries.toxicity_scores(spark, larger_dir).filter("held_out")
    outcomes = collect_sorted_rows(
        scores.join(read_table(spark, larger_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) > 0.8
