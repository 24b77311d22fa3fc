"""Tests that sketches and samples stay within their error bounds and that statistics handle degenerate groups."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import desc

from footfall.functions.meter import FEET
from footfall.operators import statistics
from footfall.operators.profiles import stratified_sample, unpivot_rates
from footfall.queries import inputs, reports, vocabulary
from tests.support import get_data_dir, gold_rows, collect_sorted_rows, run_sql


def test_vocabulary_estimates(spark, data_dir):
    exact = sorted(run_sql(vocabulary.EXACT_VOCABULARY_SQL, data_dir).fetchall())
    estimated = collect_sorted_rows(vocabulary.approx_vocabulary(spark, data_dir))
    assert [row[0] for row in estimated] == [row[0] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[1:] == pytest.approx(exact_row[1:], rel=0.03, abs=1)


def test_approx_quantiles_are_input_values_within_rank_error(spark):
    data_dir = get_data_dir("sf0.1")
    groups = defaultdict(list)
    for genre, foot, rate in unpivot_rates(
        inputs.read_profiles_with_genre(spark, data_dir), "genre"
    ).collect():
        groups[genre, foot].append(rate)
    rows = collect_sorted_rows(reports.approx_rate_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*group, len(rates)) for group, rates in groups.items()
    )
    for genre, foot, n, *estimates in rows:
        for quantile, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), estimates):
            ranks = np.flatnonzero(np.sort(groups[genre, foot]) == estimate) + 1
            assert np.abs(ranks - quantile * n).min() <= 0.002 * n + 1


def test_stratified_sample_is_balanced_representative_and_deterministic(
    spark, larger_dir
):
    profiles = inputs.read_profiles_with_genre(spark, larger_dir)
    population = profiles.toPandas().set_index("doc_id")
    sample = collect_sorted_rows(reports.sample_for_map(spark, larger_dir))
    genre_sizes = Counter(population.genre)
    assert Counter(row[2] for row in sample) == {
        genre: min(size, 100) for genre, size in genre_sizes.items()
    }
    assert sum(row[3] for row in sample) == pytest.approx(len(population))
    population_rates = population.groupby("genre")[list(FEET)]
    sample_rates = population.loc[[row[0] for row in sample]].groupby("genre")[
        list(FEET)
    ]
    assert (
        (sample_rates.mean() - population_rates.mean()).abs()
        <= population_rates.std(ddof=0) / 2
    ).all(axis=None)
    assert (
        collect_sorted_rows(
            stratified_sample(profiles.orderBy(desc("iamb")).repartition(3), "genre")
        )
        == sample
    )
    assert collect_sorted_rows(stratified_sample(profiles, "genre", seed=1)) != sample


def test_constant_rates_have_null_correlation_and_t_value(spark):
    vectors = np.full((21, 5), 0.1)
    vectors[:, 4] = np.arange(21) / 50
    profiles = gold_rows(
        spark, vectors, ["a"] * 10 + ["b"] * 10 + ["alone"]
    ).repartition(4)
    assert set(
        collect_sorted_rows(
            statistics.compute_foot_correlation(profiles), "covariance", "correlation"
        )
    ) == {(0.0, None)}
    multi_row_comparison, single_row_comparison = (
        statistics.compare_groups(profiles, "batch_id", "a", other_group)
        for other_group in ("b", "alone")
    )
    assert collect_sorted_rows(
        multi_row_comparison.where("t_value IS NOT NULL"), "foot"
    ) == [("iamb",)]
    assert set(
        collect_sorted_rows(single_row_comparison, "t_value", "effect_size")
    ) == {(None, None)}
