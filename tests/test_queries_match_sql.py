"""Check each query that has reference SQL against the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.queries import (
    analysis,
    dictionaries,
    ingestion,
    prediction,
    reports,
    rhythm,
    scansion,
    similarity,
    storage,
    vocabulary,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    analysis.analyze_corpus: analysis.CORPUS_PROFILES_SQL,
    analysis.analyze_with_model: analysis.MODEL_PROFILES_SQL,
    analysis.analyze_by_lines: analysis.UNWRAPPED_PROFILES_SQL,
    analysis.sink_silver: analysis.SILVER_ROWS_SQL,
    analysis.resume_batch: analysis.BATCH_TOTALS_SQL,
    analysis.run_and_publish: analysis.LAST_SYLLABLE_PROFILES_SQL,
    ingestion.land_uploads: ingestion.LANDED_UPLOADS_SQL,
    scansion.clean_text: scansion.CLEAN_TEXTS_SQL,
    scansion.tokenize: scansion.TOKENS_SQL,
    scansion.lookup_tokens: scansion.TOKEN_STRESSES_SQL,
    scansion.line_scansion: scansion.SCANNED_LINES_SQL,
    scansion.find_lines: scansion.PENTAMETER_LINES_SQL,
    scansion.dominant_meter: scansion.DOMINANT_METER_SQL,
    scansion.stress_from_meter: scansion.METER_VOTES_SQL,
    dictionaries.phonemes_to_stress: dictionaries.ALL_READINGS_SQL,
    dictionaries.build_dictionary: dictionaries.LEXICON_STRESSES_SQL,
    dictionaries.compact_dictionary: dictionaries.ENTRIES_SQL,
    dictionaries.parse_predictions: dictionaries.PARSED_PREDICTIONS_SQL,
    dictionaries.dictionary_union: dictionaries.ENTRIES_AND_GUESSES_SQL,
    dictionaries.dictionary_upsert: dictionaries.MERGED_ENTRIES_SQL,
    dictionaries.grow_dictionary: dictionaries.ADDED_WORDS_SQL,
    vocabulary.filter_unknown: vocabulary.UNKNOWN_TOKENS_SQL,
    vocabulary.unknown_sets: vocabulary.UNKNOWN_SETS_SQL,
    vocabulary.top_unknown_words: vocabulary.TOP_UNKNOWN_WORDS_SQL,
    vocabulary.dictionary_conflicts: vocabulary.CONFLICTS_SQL,
    vocabulary.dictionary_coverage: vocabulary.COVERAGE_SQL,
    vocabulary.vocabulary_growth: vocabulary.VOCABULARY_GROWTH_SQL,
    prediction.predict_stress_by_suffix: prediction.SUFFIX_GUESSES_SQL,
    prediction.predict_custom: prediction.FIRST_VOWEL_GUESSES_SQL,
    prediction.stress_model_holdout: prediction.SUFFIX_ACCURACY_SQL,
    prediction.prediction_audit: prediction.GUESS_CONFUSION_SQL,
    prediction.guess_sensitivity: prediction.GUESS_SHIFTS_SQL,
    rhythm.pattern_rate: rhythm.IAMBIC_RUN_RATES_SQL,
    rhythm.profile_patterns: rhythm.CLASSICAL_RATES_SQL,
    rhythm.rolling_profile: rhythm.ROLLING_RATES_SQL,
    rhythm.longest_metrical_runs: rhythm.LONGEST_RUNS_SQL,
    rhythm.stress_regularity: rhythm.BEAT_GAPS_SQL,
    rhythm.stress_ngrams: rhythm.GENRE_NGRAMS_SQL,
    rhythm.validate_silver: rhythm.SILVER_PROBLEMS_SQL,
    storage.silver_to_gold: storage.REBUILT_GOLD_SQL,
    storage.catalog_sql: storage.MONTHLY_DASHBOARD_SQL,
    storage.silver_backfill: storage.RESCANNED_SILVER_SQL,
    storage.gold_upsert: storage.LATEST_BY_TITLE_SQL,
    storage.sink_gold_modes: storage.SAVE_MODE_OUTCOMES_SQL,
    storage.sink_partitioned: storage.GOLD_BY_MONTH_AND_GENRE_SQL,
    reports.feature_vectors: reports.FEATURE_VECTORS_SQL,
    reports.limit_profiles: reports.FIRST_PROFILES_SQL,
    reports.profile_outliers: reports.OUTLIERS_SQL,
    reports.profile_by_group: reports.GENRE_MEANS_SQL,
    reports.genre_contrast: reports.FICTION_CONTRAST_SQL,
    reports.foot_leaders: reports.FOOT_LEADERS_SQL,
    reports.foot_correlation: reports.FOOT_CORRELATION_SQL,
    reports.profile_percentiles: reports.PERCENTILES_SQL,
    reports.profile_rollup: reports.ROLLUP_SQL,
    reports.revision_drift: reports.REVISION_DRIFT_SQL,
    similarity.batch_distances: similarity.BATCH_DISTANCES_SQL,
    similarity.distances_to_reference: similarity.REFERENCE_DISTANCES_SQL,
    similarity.corpus_distance_summary: similarity.DISTANCE_SUMMARY_SQL,
    similarity.close_pairs: similarity.CLOSE_PAIRS_SQL,
    similarity.nearest_texts: similarity.NEAREST_TEXTS_SQL,
    similarity.rhythm_families: similarity.FAMILIES_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Yield a future for each selected comparison. They run concurrently because queries on such small tables mostly wait."""

    def compare(query):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(compare, query)
            for query in SQL_BY_QUERY
            if query in selected_queries
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
