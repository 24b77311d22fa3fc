"""Tests for report queries on small tables with hand-computed expected values."""

from datetime import datetime, timezone

import pytest

from footfall.queries import reports, rhythm, scansion, vocabulary
from tests import awkward_tables
from tests.support import assert_same_rows, collect_sorted_rows

STORED_AT = datetime(2024, 3, 20, tzinfo=timezone.utc)
WORDS = [("the", "0"), ("cat", "1"), ("happy", "10"), ("upon", "02")]


@pytest.fixture
def folder(spark, tmp_path):
    """Return a factory that writes the given tables to a data directory, leaving all other tables empty."""
    return lambda **tables: awkward_tables.write(
        tmp_path, {**dict.fromkeys(awkward_tables.ROWS_BY_TABLE, []), **tables}
    )


def silver(*stresses):
    return [(i, "b", "a.txt", "word", stress) for i, stress in enumerate(stresses)]


def bronze(*texts):
    return [
        (i, f"2024031{i}000000", "a.txt", text, STORED_AT)
        for i, text in enumerate(texts)
    ]


def test_longest_metrical_runs(spark, folder):
    runs_df = rhythm.longest_metrical_runs(
        spark, folder(silver_texts=silver("911111", "019010190101", "2"))
    )
    assert collect_sorted_rows(runs_df) == [
        (0, "spondee", 2, 2),
        (1, "iamb", 2, 4),
        (1, "trochee", 1, 5),
    ]


def test_stress_regularity_computes_gap_statistics(spark, folder):
    gaps_df = rhythm.stress_regularity(
        spark, folder(silver_texts=silver("0100219101", "1010101", "090"))
    )
    expected = [
        (0, 9, 5, 3, 1.0, (2 / 3) ** 0.5),
        (1, 7, 4, 3, 1.0, 0.0),
        (2, 2, 0, 0, None, None),
    ]
    assert_same_rows(collect_sorted_rows(gaps_df), expected)


def test_stress_ngrams_overlap_and_stop_at_barriers(spark, folder):
    ngrams_df = rhythm.stress_ngrams(
        spark,
        folder(silver_texts=silver("01010", "010190101"), genre_labels=[(0, "poetry")]),
    )
    expected = [
        ("poetry", "0101", 1, 1, 0.5, 2 / 3),
        ("poetry", "1010", 1, 1, 0.5, 2.0),
    ]
    assert_same_rows(
        collect_sorted_rows(ngrams_df),
        [*expected, ("unlabelled", "0101", 2, 1, 1.0, 4 / 3)],
    )


def test_dominant_meter(spark, folder):
    texts = bronze("happy happy happy cat\nblorp", "happy happy\nupon upon", "cat")
    meters_df = scansion.dominant_meter(
        spark, folder(bronze_texts=texts, stress_dictionary=WORDS)
    )
    assert collect_sorted_rows(meters_df) == [
        (0, 2, "trochee", 3, 0.5),
        (1, 2, "iamb", 2, 0.5),
        (2, 1, None, None, 0.0),
    ]


def test_validate_silver_reports_data_quality_issues(spark, folder):
    rows = [
        *silver("01") * 2,
        (1, "b", "a", "A cat", "1.0E+4"),
        (2, "b", "a", "a nnn", ""),
        (3, "b", "a", "nnn", "9"),
    ]
    assert collect_sorted_rows(
        rhythm.validate_silver(spark, folder(silver_texts=rows)),
        "doc_id",
        "problem",
        "n_copies",
    ) == [
        (0, "repeated", 2),
        (1, "bad_stress", 1),
        (1, "bad_text", 1),
        (2, "empty_stress", 1),
        (2, "missing_barriers", 1),
    ]


def test_daily_vocabulary_growth(spark, folder):
    texts = bronze("the blorp\nthe", None, "blorp cat snarf")
    growth_df = vocabulary.vocabulary_growth(
        spark, folder(bronze_texts=texts, stress_dictionary=WORDS)
    )
    assert collect_sorted_rows(growth_df) == [
        ("20240310", 2, 1, 2, 1),
        ("20240311", 0, 0, 2, 1),
        ("20240312", 2, 1, 4, 2),
    ]


def test_tied_rates_have_same_percentile(spark, folder):
    rows = [
        (i, "b", "t", 0.0, 0.0, 0.0, 0.0, iamb)
        for i, iamb in enumerate([0.3, 0.1, 0.2, 0.2, None])
    ]
    percentiles = collect_sorted_rows(
        reports.profile_percentiles(spark, folder(gold_profiles=rows)),
        "doc_id",
        "spondee_pct",
        "iamb_pct",
    )
    assert percentiles == [
        (0, 1.0, 1.0),
        (1, 1.0, 0.25),
        (2, 1.0, 0.75),
        (3, 1.0, 0.75),
    ]
