"""Tests for the batch entry point, dictionary updates, restarts and the CLI."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, expr, regexp_replace, udf, when

from footfall import cli
from footfall.models.predictors import from_function
from footfall.operators.joins import BROADCAST_SETTING
from footfall.operators.scansion import to_silver
from footfall.plans.analyze import (
    analyze,
    summarize_batches,
    analyze_missing_documents,
    grow_dictionary,
    write_silver,
)
from footfall.plans.batch import run_batch
from footfall.plans.warehouse import Warehouse
from footfall.session import override_setting
from footfall.sources.datasets import read_table, table_path
from footfall.sources.dictionary import DictionaryTable
from tests import brute_force
from tests.support import list_data_files, collect_sorted_rows

FIRST, SECOND = "20240315093000", "20240315093001"


def stub_stress_predictor(words):
    return words.withColumn("stress", when(col("word") != "blorp", "1"))


def make_documents_df(spark, *rows):
    document_rows = [
        (i, batch_id, f"{i}.txt", text) for i, (batch_id, text) in enumerate(rows)
    ]
    return spark.createDataFrame(
        document_rows, "doc_id BIGINT, batch_id STRING, file_path STRING, text STRING"
    ).coalesce(1)


@pytest.fixture
def warehouse(spark, dictionary, tmp_path):
    seeded_warehouse = Warehouse.under(spark, str(tmp_path))
    seeded_warehouse.dictionary.append(dictionary)
    return seeded_warehouse


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Return a helper that writes a batch's input files and runs the batch job on them."""

    def write_and_run_batch(batch_id, files, **options):
        for name, text in files.items():
            path = tmp_path / "bronze" / batch_id / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(text)
        table_paths = {
            name: getattr(warehouse, name).path
            for name in ("dictionary", "silver", "gold")
        }
        return run_batch(
            spark,
            batch_id,
            **{"source": str(tmp_path / "bronze"), **table_paths, **options},
        )

    return write_and_run_batch


def test_rerun_overwrites_only_its_own_batch(run, tmp_path):
    run(FIRST, {"1.txt": "the snarf"}, predictor=stub_stress_predictor)
    run(SECOND, {"2.txt": "happy", "3.txt": "cat"}, predictor=stub_stress_predictor)
    files_before = list_data_files(tmp_path)
    run(FIRST, {}, predictor=stub_stress_predictor)
    assert list_data_files(tmp_path) == files_before
    result = run(SECOND, {"2.txt": "upon", "3.txt": "!"})
    expected = [(1, FIRST, "01", 0.5), (2, SECOND, "01", 0.5)]
    assert (
        collect_sorted_rows(result.read(), "doc_id", "batch_id", "stress", "iamb")
        == expected
    )
    assert result.silver.read().count() == result.gold.read().count() == 2


@pytest.mark.parametrize(
    "output_format, save_mode, titles",
    [("csv", "append", "ab"), ("json", "overwrite", "b"), ("orc", "ignore", "a")],
)
def test_gold_respects_format_and_save_mode_while_silver_always_appends(
    run, output_format, save_mode, titles
):
    run(FIRST, {"a.txt": "the cat"}, output_format=output_format, save_mode=save_mode)
    result = run(
        SECOND, {"b.v2.txt": "happy"}, output_format=output_format, save_mode=save_mode
    )
    assert collect_sorted_rows(result.gold.read(), "title") == [
        (title,) for title in titles
    ]
    assert {path.suffix for path in list_data_files(result.gold.path)} == {
        f".{output_format}"
    }
    assert result.silver.read().count() == 2


@pytest.mark.parametrize(
    "options, content, stress",
    [
        ({}, "the\ncat", "091"),
        ({"reader_options": {"wholeText": "false"}}, "the\ncat", "01"),
        (
            {"reader_options": {"wholeText": "false", "lineSep": "EOL"}},
            "theEOLcat",
            "01",
        ),
        ({"input_format": "html"}, "<nav>hello</nav><p>the<br>cat</p>", "091"),
        ({"input_format": "Csv"}, 'doc_id,file_path,text\n1,a,"the\ncat"\n', "091"),
        (
            {"input_format": "json"},
            '{"doc_id": 1, "file_path": "a", "text": "the\\ncat"}',
            "091",
        ),
    ],
)
def test_input_formats(run, options, content, stress):
    assert collect_sorted_rows(
        run(FIRST, {"a": content}, **options).read(), "title", "stress"
    ) == [("a", stress)]


def test_same_file_name_in_subdirectories_yields_separate_documents(run):
    result = run(
        FIRST, {"1.txt": "cat", "odes/1.txt": "upon", "elegies/1.txt": "happy"}
    )
    assert collect_sorted_rows(result.read(), "stress") == [("01",), ("1",), ("10",)]


def test_empty_batch_produces_no_rows(run):
    assert run(FIRST, {}, predictor=stub_stress_predictor).read().isEmpty()


@pytest.mark.parametrize("save_mode", ["append", "overwrite"])
def test_rerun_preserves_results_when_source_files_are_missing(
    run, tmp_path, save_mode
):
    run(FIRST, {"1.txt": "the cat"})
    assert collect_sorted_rows(
        run(FIRST, {}, source=str(tmp_path / "elsewhere"), save_mode=save_mode).read(),
        "doc_id",
    ) == [(1,)]


@pytest.mark.parametrize(
    "wrong",
    [{"gold": ""}, {"silver": None}, {"save_mode": "merge"}, {"input_format": "pdf"}],
)
def test_invalid_arguments_are_rejected_before_any_write(run, tmp_path, wrong):
    files_before = list_data_files(tmp_path)
    with pytest.raises(ValueError):
        run(FIRST, {"1.txt": "the snarf"}, predictor=stub_stress_predictor, **wrong)
    assert list_data_files(tmp_path) == files_before


def test_output_path_with_unrelated_files_is_not_overwritten(run, tmp_path):
    with pytest.raises(ValueError, match="not part of such a table"):
        run(
            FIRST,
            {"1.txt": "the cat"},
            gold=str(tmp_path / "bronze"),
            save_mode="overwrite",
        )
    assert (tmp_path / "bronze" / FIRST / "1.txt").exists()


@pytest.mark.parametrize("kind", ["function", "udf"])
def test_each_new_word_is_predicted_and_stored_once(spark, warehouse, kind):
    call_count = spark.sparkContext.accumulator(0)
    predictor = {
        "function": from_function(lambda: lambda word: call_count.add(1) or ["AH1"]),
        "udf": lambda words: words.withColumn(
            "stress", udf(lambda word: call_count.add(1) or "1")("word")
        ),
    }[kind]
    documents = make_documents_df(
        spark,
        (SECOND, "the blorp snarf"),
        (FIRST, "'snarf' snarf"),
        (FIRST, "the cat 'tis"),
    )
    for _ in range(2):
        grow_dictionary(documents, warehouse.dictionary, predictor)
        assert collect_sorted_rows(warehouse.dictionary.guesses()) == [
            ("blorp", "1", SECOND),
            ("snarf", "1", FIRST),
        ]
        assert call_count.value == 2


def test_tables_stay_consistent_with_nondeterministic_predictor(spark, warehouse):
    def predict_random_stress(words):
        return words.withColumn("stress", regexp_replace(expr("uuid()"), "[^012]", ""))

    analyze(
        make_documents_df(spark, (FIRST, "snarf the snarf")),
        warehouse,
        predict_random_stress,
    )
    ((prediction,),) = collect_sorted_rows(warehouse.dictionary.guesses(), "stress")
    stress = f"{prediction}0{prediction}"
    assert collect_sorted_rows(warehouse.read(), "stress", "iamb") == [
        (stress, brute_force.compute_rates(stress)[-1])
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 400])
def test_dictionary_is_read_once_for_prediction_and_scansion(
    spark, warehouse, broadcast_bytes
):
    warehouse.dictionary.append(
        spark.createDataFrame([("'twas", "0")], "word STRING, stress STRING")
    )
    documents = make_documents_df(
        spark, (FIRST, "'twas twas the 'snarf' blorp"), (FIRST, "happy snarf")
    )
    with (
        override_setting(spark, BROADCAST_SETTING, broadcast_bytes),
        patch.object(
            DictionaryTable, "read", autospec=True, side_effect=DictionaryTable.read
        ) as read_spy,
    ):
        silver = write_silver(documents, warehouse, stub_stress_predictor)
    assert read_spy.call_count == 1
    recomputed = to_silver(documents, warehouse.dictionary.read())
    assert (
        collect_sorted_rows(silver, "doc_id", "stress")
        == collect_sorted_rows(recomputed, "doc_id", "stress")
        == [(0, "01019"), (1, "101")]
    )


def test_restart_completes_all_batches_without_rewriting_files(
    spark, warehouse, tmp_path
):
    documents = make_documents_df(
        spark,
        (FIRST, "the snarf"),
        (SECOND, "snarf blorp"),
        (SECOND, "!"),
        ("20250101000000", "a zog"),
    )
    analyze(
        documents.filter(col("batch_id") == FIRST), warehouse, stub_stress_predictor
    )
    write_silver(
        documents.filter(col("batch_id") == SECOND), warehouse, stub_stress_predictor
    )
    assert collect_sorted_rows(
        summarize_batches(warehouse), "batch_id", "silver_rows", "gold_rows"
    ) == [(FIRST, 1, 1), (SECOND, 1, 0)]
    files_before = list_data_files(tmp_path)
    analyze_missing_documents(documents, warehouse, stub_stress_predictor)
    assert collect_sorted_rows(warehouse.read(), "doc_id", "stress") == [
        (0, "01"),
        (1, "19"),
        (3, "01"),
    ]
    assert collect_sorted_rows(warehouse.dictionary.guesses(), "word") == [
        ("snarf",),
        ("zog",),
    ]
    assert list_data_files(tmp_path) > files_before


def test_cli_end_to_end_from_lexicon_to_gold(spark, awkward_dir, tmp_path):
    def run_cli(command):
        cli.main(
            [
                *command.format(tmp=tmp_path).split(),
                "--dictionary",
                f"{tmp_path}/dictionary",
            ]
        )

    (tmp_path / FIRST).mkdir()
    (tmp_path / FIRST / "ode.txt").write_text("Hello, yello")
    run_cli(
        f"build-dictionary --pronunciations {table_path(awkward_dir, 'pronunciations')}"
    )
    run_cli("train --model {tmp}/model")
    run_cli(
        f"run-batch {FIRST} --source {{tmp}} --silver {{tmp}}/silver --gold {{tmp}}/gold --model {{tmp}}/model"
    )
    assert collect_sorted_rows(
        Warehouse.under(spark, str(tmp_path)).read(), "title", "stress"
    ) == [("ode", "0101")]

    read_table(spark, awkward_dir, "uploads").write.parquet(f"{tmp_path}/inbox")
    run_cli("follow-uploads --inbox {tmp}/inbox --root {tmp}/zones")
    texts = [
        file["content"].decode(errors="replace")
        for file in brute_force.expected_bronze_files(awkward_dir)
    ]
    assert spark.read.parquet(f"{tmp_path}/zones/gold").count() == len(
        list(filter(brute_force.tokens, texts))
    )

    with pytest.raises(SystemExit):
        run_cli(f"run-batch {FIRST} --source {{tmp}}")


def test_changed_or_emptied_batch_does_not_rewrite_other_batches(
    run, warehouse, tmp_path
):
    run(FIRST, {"1.txt": "the cat"})
    files_before = list_data_files(tmp_path)
    for text in ("happy", "upon", "1234"):
        run(SECOND, {"2.txt": text})
        assert list_data_files(tmp_path) > files_before
    assert (
        collect_sorted_rows(warehouse.silver.read(), "doc_id")
        == collect_sorted_rows(warehouse.gold.read(), "doc_id")
        == [(1,)]
    )


@pytest.mark.parametrize(
    "output_format, partition_by, permanent",
    [
        ("parquet", "batch_month", False),
        ("json", "batch_month,title", False),
        ("csv", "batch_month", True),
    ],
)
def test_each_run_publishes_all_stored_rows(
    spark, run, output_format, partition_by, permanent
):
    catalog_options = {
        "silver_table": f"texts_{output_format}",
        "gold_table": f"rates_{output_format}",
        "permanent": permanent,
    }
    options = {
        "output_format": output_format,
        "partition_by": partition_by,
        "predictor": "sed s/$/,01/",
        **catalog_options,
    }
    query = "SELECT batch_month, title, iamb FROM {gold_table} SEMI JOIN {silver_table} USING (doc_id)"
    query = query.format(**catalog_options)
    run(FIRST, {"007.txt": "snarf"}, **options)
    assert collect_sorted_rows(spark.sql(query)) == [("202403", "007", 0.5)]
    result = run("20240401000000", {"_preface.txt": "hmm"}, **options)
    assert collect_sorted_rows(spark.sql(query)) == [
        ("202403", "007", 0.5),
        ("202404", "_preface", None),
    ]
    assert result.gold.layout() == partition_by.split(",")
    with pytest.raises(ValueError, match="already partitioned"):
        run(FIRST, {}, **{**options, "partition_by": "batch_day"})
