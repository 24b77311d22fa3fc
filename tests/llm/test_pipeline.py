"""Test each pipeline stage on synthetic and edge-case rows, and the pipeline end to end."""

import random

import pytest

import corpus_pipeline
from footfall.llm.corpus import SCHEMAS, read_table
from footfall.llm.staging import staging_area
from footfall.scratch import materialize
from tests.brute_force import table
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_each_stage_removes_only_expected_documents(spark, larger_dir):
    rng = random.Random(11)
    clean_texts = {n: generate_text(rng, 200) for n in range(6)}
    texts_to_drop = {
        # Synthetic toxic content for this test.
        10: generate_text(rng, 30) + " stupid worthless idiot",
        11: "Sent from device 11",
        12: clean_texts[1].upper(),
        13: generate_text(rng, 50) + " " + table(larger_dir, "benchmark")[0]["text"],
    }
    rows = [
        *[(n, f"{text}\nSent from device {n}") for n, text in clean_texts.items()],
        *texts_to_drop.items(),
        *EDGE_CASE_ROWS,
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(
            [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
        )
    )
    documents_df, expected_dtypes = documents_df.coalesce(2), documents_df.dtypes

    expected_ids = [doc_id for doc_id, _ in rows]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[10], [11], [12, 9002, 9003, 9004], [13]]
    ):
        documents_df = materialize(stage(spark, documents_df, larger_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert documents_df.dtypes == expected_dtypes and sorted(
            map(str, expected_ids)
        ) == sorted(str(row.doc_id) for row in documents_df.collect())

    rows_by_id = {row.doc_id: row for row in documents_df.collect()}
    assert rows_by_id[0].text.endswith("device 0") and (
        rows_by_id[1].text,
        rows_by_id[1].n_chars,
    ) == (clean_texts[1], len(clean_texts[1]))
    assert {rows_by_id[1][name] for name in CONFLICTING_COLUMN_NAMES} == {"mine"}
    assert corpus_pipeline.pack_sequences(spark, documents_df, larger_dir).filter(
        "piece = 0"
    ).count() == len(expected_ids)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input(spark, sample_dir, stage):
    assert (
        stage(
            spark, read_table(spark, sample_dir, "documents").limit(0), sample_dir
        ).collect()
        == []
    )


def test_run_packs_most_documents_without_duplicates(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}
    retained_texts = [
        texts[doc_id]
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, sample_dir).filter("piece = 0"), "doc_id"
        )
    ]
    assert (
        0.7 * len(texts) < len(retained_texts) == len(set(retained_texts)) < len(texts)
    )


def test_staging_area_deletes_files_on_exit(spark):
    with staging_area(spark, "test") as write_to_staging:
        staged_df = write_to_staging(spark.range(3))
        result_df = materialize(staged_df)
    assert result_df.count() == 3
    with pytest.raises(Exception, match="does not exist"):
        staged_df.collect()
