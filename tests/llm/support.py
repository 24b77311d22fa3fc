"""Small synthetic corpora and helpers for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_physical_plan

# Null and duplicate ids, a duplicate row, and null, empty, blank and non-ASCII texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (None, "A row without an id."),
    (None, "Another row without one, and a longer one at that."),
    (9004, "The same row twice."),
    (9004, "The same row twice."),
    (9005, "One id,"),
    (9005, "two different texts."),
    (-7, "Ünïcödé 文字 😀 and a \x00 byte\r\nin two LINES"),
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """anchor bucket count data document dropped_lines first fingerprint hash hit_spans hits item_ids kept
    key lang_pred leaf n_bytes n_hit n_lines offset owner part path predicted rank removed row score sequence_id
    shard_id _ __ odd.name""".split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING").coalesce(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal value ``mine`` for each conflicting column name."""
    return df.select(
        "*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_ignores_conflicting_columns(
    operator: Callable[[DataFrame], DataFrame], df: DataFrame
) -> None:
    """Assert that extra input columns do not affect the results and that pass-through columns are unchanged."""
    expected_df = operator(df)
    actual_rows = operator(with_conflicting_columns(df)).collect()
    assert sorted(map(repr, expected_df.toArrow().to_pylist())) == sorted(
        repr({name: row.asDict(recursive=True)[name] for name in expected_df.columns})
        for row in actual_rows
    )
    assert {
        value
        for row in actual_rows
        for name, value in row.asDict().items()
        if name not in expected_df.columns
    } <= {"mine"}


def assert_single_python_step_no_shuffle(result_df: DataFrame) -> None:
    """Assert that the physical plan has exactly one ``ArrowEvalPython`` node and no shuffle."""
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: Sequence[str] = "ba ce di fo gu ha je ki lo mu".split(),
) -> str:
    """Generate a text of ``n_words`` synthetic words built from random syllables."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
