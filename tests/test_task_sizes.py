"""Tests that text size per task is bounded regardless of compression ratio. The sample verse is synthetic."""

import pytest
from pyspark.sql.functions import least, lit

from footfall.operators import prosody
from footfall.operators.joins import BROADCAST_SETTING
from footfall.queries import analysis, scansion
from footfall.session import override_setting
from tests import awkward_tables
from tests.conftest import SMALL_DICTIONARY
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    capture_stage_task_counts,
)
from tests.test_joins_and_ordering import count_shuffled_rows

TASK_BYTES_CONFIG_KEY = "spark.footfall.taskTextBytes"
VERSE = (
    "the cat upon the mat upon the sun\n" * 4 + "the cat upon the blorp upon the sun\n"
)
N_TEXTS, N_SHARES = 400, 40


@pytest.fixture(scope="module")
def verse_dir(spark, tmp_path_factory):
    tables = {
        "bronze_texts": [
            (i, "20240101000000", f"b/{i}.txt", VERSE, awkward_tables.NOON)
            for i in range(N_TEXTS)
        ],
        "stress_dictionary": list(SMALL_DICTIONARY.items()),
    }
    return awkward_tables.write(
        tmp_path_factory.mktemp("verse"), awkward_tables.ROWS_BY_TABLE | tables
    )


@pytest.fixture(autouse=True)
def small_shares(spark):
    with override_setting(
        spark, TASK_BYTES_CONFIG_KEY, len(VERSE) * N_TEXTS // N_SHARES
    ):
        yield


def assert_scan_is_split(spark, query, sql, data_dir):
    with capture_stage_task_counts(spark) as task_counts:
        assert_matches_sql(query(spark, data_dir), sql, data_dir)
    assert max(task_counts) >= N_SHARES


def test_find_lines_limits_task_size(spark, verse_dir):
    assert_scan_is_split(
        spark, scansion.find_lines, scansion.PENTAMETER_LINES_SQL, verse_dir
    )


def test_line_scansion_limits_task_size_without_shuffle_after_lookup(spark, verse_dir):
    with override_setting(spark, BROADCAST_SETTING, 250):
        assert_scan_is_split(
            spark, scansion.line_scansion, scansion.SCANNED_LINES_SQL, verse_dir
        )
        plan_after_lookup, _ = get_physical_plan(
            scansion.line_scansion(spark, verse_dir)
        ).split("Union")
    assert "Exchange" not in plan_after_lookup


def test_lines_are_tokenized_once_for_both_branches_of_large_lookup(spark, awkward_dir):
    with override_setting(spark, BROADCAST_SETTING, 250), override_setting(
        spark, TASK_BYTES_CONFIG_KEY, 1 << 20
    ):
        with override_setting(spark, "spark.sql.adaptive.enabled", "false"):
            plan = get_physical_plan(scansion.line_scansion(spark, awkward_dir))
        assert "Union" in plan and plan.count("regexp_extract_all") == 1
        assert_matches_sql(
            scansion.line_scansion(spark, awkward_dir),
            scansion.SCANNED_LINES_SQL,
            awkward_dir,
        )


def test_stress_from_meter_limits_task_size(spark, verse_dir):
    assert_scan_is_split(
        spark, scansion.stress_from_meter, scansion.METER_VOTES_SQL, verse_dir
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 250])
def test_stress_votes_deduplicate_texts_before_shuffle(
    spark, dictionary, broadcast_bytes
):
    n_copies = 20_000
    texts_df = spark.range(n_copies, numPartitions=4).select(
        least("id", lit(2)).alias("doc_id")
    )
    with override_setting(spark, BROADCAST_SETTING, broadcast_bytes), override_setting(
        spark, TASK_BYTES_CONFIG_KEY, 1 << 18
    ):
        with override_setting(spark, "spark.sql.adaptive.enabled", "false"):
            votes_df = prosody.infer_stress_from_meter(
                texts_df.withColumn("text", lit(VERSE)), dictionary
            )
            assert collect_sorted_rows(votes_df) == [("blorp", "1", 3, 3)]
    assert (
        count_shuffled_rows(votes_df._jdf.queryExecution().executedPlan())
        < n_copies / 20
    )


def test_dominant_meter_limits_task_size(spark, verse_dir):
    assert_scan_is_split(
        spark, scansion.dominant_meter, scansion.DOMINANT_METER_SQL, verse_dir
    )


def test_sink_silver_limits_task_size(spark, verse_dir):
    assert_scan_is_split(
        spark, analysis.sink_silver, analysis.SILVER_ROWS_SQL, verse_dir
    )


def test_analyze_by_lines_limits_task_size(spark, verse_dir):
    assert_scan_is_split(
        spark, analysis.analyze_by_lines, analysis.UNWRAPPED_PROFILES_SQL, verse_dir
    )
