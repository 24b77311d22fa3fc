"""Tests that streaming results match batch results despite micro-batch splits, duplicates and crash replays."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from footfall.plans.ingest import ingest, summarize_intake
from footfall.plans.warehouse import FILE_KEY_FIELDS, IntakeZones
from footfall.queries import analysis, dictionaries, inputs
from footfall.sources.datasets import read_table
from footfall.sources.tables import BatchTable
from footfall.streaming.daily_rates import DailyRates
from footfall.streaming.inbox import Inbox
from footfall.streaming.latest_profiles import (
    stream_latest_profiles,
    latest_profile_table,
)
from footfall.streaming.texts import (
    ingest_upload_stream,
    update_dictionary_from_stream,
    profile_text_stream,
    profile_upload_stream,
)
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)


class CrashingInbox(Inbox):
    """Inbox that fails after writing a micro-batch but before the checkpoint commit, forcing a replay."""

    def start(self, stream_df, process_batch, output_mode="append"):
        def process_and_crash(batch_df):
            process_batch(batch_df)
            raise RuntimeError("simulated crash")

        return super().start(stream_df, process_and_crash, output_mode)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"), str(tmp_path / "progress"))


def deliver_with_replay(df, key_col, inbox, start_query):
    """Stream two overlapping, out-of-order micro-batches, crashing on the second and replaying it."""
    df.filter(col(key_col) % 3 != 0).write.parquet(inbox.path)
    start_query(inbox).awaitTermination()
    df.filter(col(key_col) % 3 != 1).write.mode("append").parquet(inbox.path)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        start_query(
            CrashingInbox(inbox.spark, inbox.path, inbox.progress_path)
        ).awaitTermination()
    start_query(inbox).awaitTermination()


def test_uploads_are_ingested_exactly_once(spark, awkward_dir, inbox, tmp_path):
    uploads_df = read_table(spark, awkward_dir, "uploads")
    stream_zones, batch_zones = (
        IntakeZones.under(spark, str(tmp_path / name))
        for name in ("streamed", "at-once")
    )
    deliver_with_replay(
        uploads_df,
        "upload_id",
        inbox,
        lambda source: ingest_upload_stream(source, stream_zones),
    )
    ingest(uploads_df, batch_zones)
    for zone in ("landing", "bronze", "quarantine"):
        assert_same_rows(
            collect_sorted_rows(getattr(stream_zones, zone).read()),
            collect_sorted_rows(getattr(batch_zones, zone).read()),
        )
    file_sizes = [
        len(file["content"]) for file in brute_force.expected_bronze_files(awkward_dir)
    ]
    assert collect_sorted_rows(summarize_intake(stream_zones)) == [
        ("20240315120000", 12, 0, len(file_sizes), sum(file_sizes)),
        ("20241231235959", 0, 12, 0, 0),
    ]


def test_texts_are_profiled_exactly_once(spark, sample_dir, inbox):
    warehouse = inputs.create_warehouse(spark, sample_dir)
    predictor = inputs.load_external_predictor(spark, sample_dir)
    deliver_with_replay(
        inputs.bronze(spark, sample_dir),
        "doc_id",
        inbox,
        lambda source: profile_text_stream(source, warehouse, predictor),
    )
    columns = run_sql(analysis.CORPUS_PROFILES_SQL, sample_dir).columns
    assert_matches_sql(
        warehouse.read().select(columns), analysis.CORPUS_PROFILES_SQL, sample_dir
    )


def test_uploads_are_written_to_gold_exactly_once(spark, awkward_dir, inbox, tmp_path):
    warehouse = inputs.create_warehouse(spark, awkward_dir, FILE_KEY_FIELDS)
    stream_args = (
        IntakeZones.under(spark, str(tmp_path)),
        warehouse,
        inputs.load_external_predictor(spark, awkward_dir),
    )
    deliver_with_replay(
        read_table(spark, awkward_dir, "uploads"),
        "upload_id",
        inbox,
        lambda source: profile_upload_stream(source, *stream_args),
    )
    expected = collect_sorted_rows(analysis.uploads_to_gold(spark, awkward_dir))
    assert_same_rows(collect_sorted_rows(warehouse.gold.read()), expected)
    assert warehouse.silver.read().count() == len(expected) > 0


def test_recovers_from_crash_between_silver_and_gold_writes(
    spark, awkward_dir, inbox, monkeypatch
):
    warehouse = inputs.create_warehouse(spark, awkward_dir)
    original_append = BatchTable.append

    def fail_on_gold(table, df):
        if table is warehouse.gold:
            raise RuntimeError("simulated crash")
        original_append(table, df)

    inputs.bronze(spark, awkward_dir).write.parquet(inbox.path)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(BatchTable, "append", fail_on_gold)
        profile_text_stream(inbox, warehouse).awaitTermination()
    silver_ids = collect_sorted_rows(warehouse.silver.read(), "doc_id")
    assert silver_ids and warehouse.gold.read().isEmpty()
    profile_text_stream(inbox, warehouse).awaitTermination()
    assert (
        collect_sorted_rows(warehouse.silver.read(), "doc_id")
        == collect_sorted_rows(warehouse.gold.read(), "doc_id")
        == silver_ids
    )


def test_words_added_to_dictionary_are_not_predicted_again(spark, sample_dir, inbox):
    dictionary_table = inputs.create_warehouse(spark, sample_dir).dictionary
    predictions = []

    def recording_predictor(words_df):
        predictions_df = inputs.load_external_predictor(spark, sample_dir)(words_df)
        predictions.extend(
            collect_sorted_rows(
                predictions_df.filter("stress IS NOT NULL"), "word", "stress"
            )
        )
        return predictions_df

    texts_df = inputs.bronze(spark, sample_dir)
    deliver_with_replay(
        texts_df,
        "doc_id",
        inbox,
        lambda source: update_dictionary_from_stream(
            source, dictionary_table, recording_predictor
        ),
    )
    expected = sorted(
        row[:2] for row in run_sql(dictionaries.ADDED_WORDS_SQL, sample_dir).fetchall()
    )
    assert (
        collect_sorted_rows(dictionary_table.guesses(), "word", "stress")
        == sorted(predictions)
        == expected
    )


def test_daily_rates_include_late_texts_once(spark, sample_dir, inbox, tmp_path):
    rates = DailyRates.under(spark, str(tmp_path))
    dictionary_df = inputs.read_dictionary_with_guesses(spark, sample_dir)
    deliver_with_replay(
        inputs.bronze(spark, sample_dir),
        "doc_id",
        inbox,
        lambda source: rates.follow(source, dictionary_df),
    )
    scanner = brute_force.StressScanner(sample_dir)
    stress_by_day = {}
    expected = []
    for row in brute_force.table(sample_dir, "bronze_texts"):
        if brute_force.tokens(row["text"] or ""):
            stress_by_day.setdefault(row["stored_at"].date(), {})[row["doc_id"]] = (
                scanner.stress(row["text"])
            )
    for day, stress_by_doc in stress_by_day.items():
        total_length = sum(map(len, stress_by_doc.values()))
        foot_counts = [
            sum(stress.count(foot) for stress in stress_by_doc.values())
            for foot in brute_force.FEET
        ]
        expected.append(
            (
                day,
                len(stress_by_doc),
                total_length,
                *[n / total_length if total_length else None for n in foot_counts],
            )
        )
    assert_same_rows(collect_sorted_rows(rates.days.read()), expected)


def test_older_profile_does_not_overwrite_newer_profile(
    spark, awkward_dir, inbox, tmp_path
):
    table = latest_profile_table(spark, str(tmp_path / "titles"))
    deliver_with_replay(
        inputs.gold(spark, awkward_dir),
        "doc_id",
        inbox,
        lambda source: stream_latest_profiles(source, table),
    )
    versions_by_title = {}
    for row in brute_force.table(awkward_dir, "gold_profiles"):
        versions_by_title.setdefault(row["title"], {})[
            row["batch_id"], row["doc_id"]
        ] = tuple(row.values())
    assert_same_rows(
        collect_sorted_rows(table.read()),
        [
            (*versions[max(versions)], len(versions))
            for versions in versions_by_title.values()
        ],
    )


def test_inbox_with_trigger_interval_polls_for_new_files(spark, tmp_path):
    inbox = Inbox(
        spark, str(tmp_path / "inbox"), str(tmp_path / "progress"), "100 milliseconds"
    )
    processed_rows = []
    spark.range(2).write.parquet(inbox.path)
    query = inbox.start(
        inbox.read("id BIGINT"),
        lambda batch_df: processed_rows.extend(collect_sorted_rows(batch_df)),
    )
    query.processAllAvailable()
    spark.range(2, 4).write.mode("append").parquet(inbox.path)
    query.processAllAvailable()
    query.stop()
    assert sorted(processed_rows) == [(0,), (1,), (2,), (3,)]
