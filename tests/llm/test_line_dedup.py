"""Test template-based line deduplication on handwritten cases and against a pure Python reference."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, zip_longest

import pytest

from footfall.llm import queries
from footfall.llm.line_dedup import drop_recurring_lines, find_recurring_lines
from footfall.llm.skew import PART_ROWS
from footfall.operators.joins import BROADCAST_SETTING
from footfall.session import override_setting
from tests.brute_force import table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_ignores_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def line_template(line):
    tokens = re.findall(r"\S+", line, re.ASCII)
    digit_mask = [bool(re.search("[0-9]", token)) for token in tokens]
    return tuple(
        "<*>" if has_digit and not all(digit_mask) else token
        for token, has_digit in zip(tokens, digit_mask)
    )


def word_trigrams(text):
    words = re.split(r"\s+", text.lower(), flags=re.ASCII)
    return set(zip_longest(words, words[1:], words[2:]))


def is_recurring_template(template, documents, min_documents):
    if len(documents) >= min_documents:
        return True
    if len(documents) < 2 or sum(token != "<*>" for token in template) < 6:
        return False
    pairs = combinations([word_trigrams(text) for *_, text in documents], 2)
    return any(
        2 * len(left & right) < max(len(left), len(right)) for left, right in pairs
    )


def reference_line_dedup(rows, min_documents=5, keep_first=False):
    patterns = {
        line_template(line) for _, text in rows for line in (text or "").split("\n")
    } - {()}
    support = Counter(
        (len(pattern), pattern[:2], *field)
        for pattern in patterns
        for field in enumerate(pattern)
    )
    templates = {}
    documents_by_template = defaultdict(set)
    for pattern in patterns:
        counts = [
            support[len(pattern), pattern[:2], *field] for field in enumerate(pattern)
        ]
        baseline_support = sorted(counts, reverse=True)[
            math.ceil(len(pattern) * 7 / 10) - 1
        ]
        templates[pattern] = tuple(
            "<*>" if 2 * n <= baseline_support else token
            for token, n in zip(pattern, counts)
        )
    for doc_id, text in rows:
        for pattern in filter(None, map(line_template, (text or "").split("\n"))):
            documents_by_template[templates[pattern]].add(
                (doc_id is None, doc_id, text)
            )

    recurring = {
        template: group
        for template, group in documents_by_template.items()
        if is_recurring_template(template, group, min_documents)
    }

    results = []
    for doc_id, text in rows:
        lines = text.split("\n") if text else []
        line_groups = [
            recurring.get(templates.get(line_template(line))) for line in lines
        ]
        dropped = [
            index
            for index, group in enumerate(line_groups)
            if group and not (keep_first and min(group)[2] == text)
        ]
        cleaned_text = "\n".join(
            line for index, line in enumerate(lines) if index not in dropped
        )
        results.append((doc_id, text and cleaned_text, len(lines), dropped))
    return results


def test_masks_variable_fields_and_preserves_prose(spark):
    rng = random.Random(3)
    bodies = ["The cat " + generate_text(rng, 8) for _ in range(6)]
    names = "ann bob cy dee eve flo".split()
    rows = [
        (n, f"Page {n} of 60\n{bodies[n]}\n\nPosted  by {names[n]} in the forum\r")
        for n in range(6)
    ]
    documents_df = make_documents_df(spark, rows)
    assert set(
        collect_sorted_rows(
            find_recurring_lines(documents_df), "template", "n_documents"
        )
    ) == {
        ("Page <*> of <*>", 6),
        ("Posted by <*> in the forum", 6),
    }
    cleaned_df = drop_recurring_lines(documents_df)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "dropped_lines") == [
        (n, bodies[n] + "\n", [0, 3]) for n in range(6)
    ]
    assert not any(
        operator in get_physical_plan(cleaned_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize(
    ("keep_first", "broadcast_bytes"), [(False, 1 << 20), (True, 400)]
)
def test_matches_reference(spark, keep_first, broadcast_bytes):
    rng = random.Random(4)

    def make_line():
        return rng.choice([" ", "\t"]).join(
            rng.choices(["a", "a", "b", "c", "x1", "22", "é"], k=rng.randint(0, 6))
        )

    rows = [
        (n, "\n".join(make_line() for _ in range(rng.randint(1, 6))))
        for n in range(150)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *[(700, "only in one repeated row")] * 6,
        (None, "a a"),
        (701, rows[0][1]),
    ]
    with override_setting(spark, BROADCAST_SETTING, broadcast_bytes):
        cleaned_df = drop_recurring_lines(
            make_documents_df(spark, rows), 3, keep_first=keep_first
        )
    assert_same_rows(
        collect_sorted_rows(cleaned_df, "doc_id", "text", "n_lines", "dropped_lines"),
        reference_line_dedup(rows, 3, keep_first),
    )


def test_drops_long_line_shared_by_two_unrelated_documents_but_not_by_duplicates(spark):
    rng = random.Random(6)
    shared_line, first_body, second_body, duplicate_body = (
        generate_text(rng, n_words) for n_words in (60, 100, 100, 80)
    )
    rows = [
        (1, f"{first_body}\n{shared_line}\nThank you"),
        (2, f"{shared_line}\nThank you\n{second_body}"),
    ]
    rows += [
        (3, duplicate_body),
        (4, duplicate_body),
        (5, f"{duplicate_body}\nA second edition"),
    ]
    actual = collect_sorted_rows(
        drop_recurring_lines(make_documents_df(spark, rows)), "doc_id", "dropped_lines"
    )
    assert actual == [(1, [1]), (2, [0]), (3, []), (4, []), (5, [])]


def test_handles_skewed_leaf_with_many_distinct_lines(spark):
    rng = random.Random(5)
    bodies = [
        f"{generate_text(rng, 12)}\n{generate_text(rng, 13)}"
        for _ in range(3 * PART_ROWS)
    ]
    rows = [
        (n, f"{body}\nPosted by {generate_text(rng, 6).replace(' ', '')} in the forum")
        for n, body in enumerate(bodies)
    ]
    with override_setting(spark, "spark.sql.adaptive.enabled", "false"):
        cleaned_df = drop_recurring_lines(make_documents_df(spark, rows))
    assert_same_rows(
        collect_sorted_rows(cleaned_df, "doc_id", "text"), list(enumerate(bodies))
    )


def test_very_long_texts_and_lines(spark):
    long_line = "word " * 100_000
    rows = [(1, "menu\nown\n" * 100_000 + long_line), (2, f"{long_line}\nmenu\nmine")]
    actual = collect_sorted_rows(
        drop_recurring_lines(make_documents_df(spark, rows), 2), "doc_id", "text"
    )
    assert actual == [(1, "\n".join(["own"] * 100_000)), (2, "mine")]


def test_empty_input_and_conflicting_columns(spark):
    assert drop_recurring_lines(make_documents_df(spark, [])).collect() == []
    assert_ignores_conflicting_columns(
        lambda df: drop_recurring_lines(df, 1), make_documents_df(spark, EDGE_CASE_ROWS)
    )


def test_query_matches_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    actual = collect_sorted_rows(queries.line_dedup(spark, sample_dir))
    assert_same_rows(actual, reference_line_dedup(rows))
    assert any(dropped for *_, dropped in actual)
