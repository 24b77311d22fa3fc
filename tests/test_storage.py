"""Tests for file readers, formats and tables: round trips, idempotent writes and partition-scoped rewrites."""

import gzip
import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import count_distinct

from footfall.operators.dictionary import entries
from footfall.plans import maintenance
from footfall.plans.takeover import import_legacy_tables
from footfall.plans.warehouse import Warehouse
from footfall.queries import inputs, maps, storage
from footfall.sources.datasets import read_table
from footfall.sources.dictionary import DictionaryTable, read_dictionary
from footfall.sources.files import read_documents, read_lines, read_texts
from footfall.sources.formats import read_rows, write_rows
from footfall.sources.tables import PARTITION_BY_BATCH, BatchTable, KeyedTable
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    collect_sorted_rows,
)

SCHEMA = "doc_id BIGINT, batch_id STRING, stress STRING"
MARCH = "20240315093000"
MARCH_LATER = "20240315093001"
APRIL = "20240401000000"


def make_df(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    batch_table = BatchTable(
        spark, str(tmp_path), SCHEMA, ["doc_id"], partition_by=["batch_month"]
    )
    batch_table.append(
        make_df(
            spark,
            (1, MARCH, "01"),
            (2, MARCH, "001"),
            (3, MARCH_LATER, "1"),
            (4, APRIL, ""),
        )
    )
    return batch_table


def test_replace_batches_rewrites_only_affected_partitions(spark, table):
    april_files = list_data_files(f"{table.path}/batch_month=202404")
    table.replace_batches(make_df(spark, (2, MARCH, "10"), (5, "rush", "0")))
    assert collect_sorted_rows(table.read()) == [
        (2, MARCH, "10"),
        (3, MARCH_LATER, "1"),
        (4, APRIL, ""),
        (5, "rush", "0"),
    ]
    assert (
        april_files
        and list_data_files(f"{table.path}/batch_month=202404") == april_files
    )


def test_replace_batches_skips_unchanged_and_appends_new_batches(spark, table):
    files_before = list_data_files(table.path)
    table.replace_batches(make_df(spark, (2, MARCH, "001"), (1, MARCH, "01")))
    assert list_data_files(table.path) == files_before
    table.replace_batches(make_df(spark, (6, "20240316000000", "0")))
    assert list_data_files(table.path) > files_before and table.read().count() == 5


def test_compaction_merges_files_and_preserves_rows(spark, table):
    table.append(make_df(spark, (5, MARCH, "0"), (6, APRIL, "0")))
    rows_before = collect_sorted_rows(table.read())
    table.compact("202403")
    assert collect_sorted_rows(table.read()) == rows_before
    assert sorted(path.parent.name[-2:] for path in list_data_files(table.path)) == [
        "03",
        "04",
        "04",
    ]


def test_replace_and_upsert_with_empty_input_are_noops(spark, table):
    files_before = list_data_files(table.path)
    table.replace_batches(make_df(spark))
    table.upsert(make_df(spark))
    assert list_data_files(table.path) == files_before


def test_append_rejects_missing_column(spark, table):
    with pytest.raises(AnalysisException):
        table.append(make_df(spark, (9, MARCH, "0")).drop("stress"))


def test_read_batch_uses_partition_pruning_and_predicate_pushdown(table):
    batch_df = table.read_batch(MARCH)
    assert collect_sorted_rows(batch_df, "doc_id") == [(1,), (2,)]
    assert all("202403" in path for path in batch_df.inputFiles())
    assert "GreaterThanOrEqual(batch_id" in get_physical_plan(batch_df)


def test_table_preserves_existing_partition_layout(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path / "batches"), SCHEMA, ["doc_id"])
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, ["doc_id"])
    for target, layout in ((batch_table, ["batch"]), (keyed_table, ["bucket_of_3"])):
        replace(target, partition_by=layout).append(
            make_df(spark, *[(i, MARCH, "0") for i in range(9)])
        )
    for target in (batch_table, keyed_table):
        target.upsert(make_df(spark, (8, MARCH, "1"), (9, APRIL, "1")))
        target.append_missing(make_df(spark, (0, MARCH, "2")))
        assert collect_sorted_rows(target.read(), "doc_id", "stress") == [
            (i, "1" if i > 7 else "0") for i in range(10)
        ]
    assert {path.parent.name.split("=")[0] for path in list_data_files(tmp_path)} == {
        "batch",
        "bucket_of_3",
    }


@pytest.mark.parametrize("format", ["parquet", "orc", "json", "csv"])
@pytest.mark.parametrize("name", ["gold_profiles", "documents"])
def test_values_round_trip_in_every_format(spark, awkward_dir, tmp_path, name, format):
    df = read_table(spark, awkward_dir, name)
    write_rows(df, str(tmp_path), format)
    assert_same_rows(
        collect_sorted_rows(read_rows(spark, str(tmp_path), df.schema, format)),
        collect_sorted_rows(df),
    )


def test_random_strings_round_trip_in_csv_with_custom_columns_and_options(
    spark, tmp_path
):
    rng = random.Random(0)
    values = [
        None,
        *[
            "".join(rng.choices("\"\\;,\r\n \t#é0'\ufeff", k=n % 6))
            for n in range(1500)
        ],
    ]
    rows = list(zip(range(len(values)), reversed(values), values))
    schema = "number BIGINT, source STRING, body STRING"
    options = {"sep": ";"}
    write_rows(
        spark.createDataFrame(rows, schema), str(tmp_path), "csv", options=options
    )
    documents_df = read_documents(
        spark, str(tmp_path), "csv", schema, "number", "body", options
    )
    assert collect_sorted_rows(documents_df, "doc_id", "source", "text") == rows


def test_write_rows_rejects_unknown_save_mode(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown save mode"):
        write_rows(make_df(spark), str(tmp_path), mode="merge")


def test_partition_columns_and_writer_options(spark, tmp_path):
    df = make_df(spark, (1, "2024", "01"), (2, "2024", "01"), (3, "2024", "001"))
    write_rows(
        df,
        str(tmp_path),
        partition_by="batch_id, stress",
        options={"compression": "gzip"},
    )
    files = sorted(list_data_files(tmp_path))
    partition_dirs = [str(path.parent.relative_to(tmp_path)) for path in files]
    assert partition_dirs == ["batch_id=2024/stress=001", "batch_id=2024/stress=01"]
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    } == {"GZIP"}
    assert collect_sorted_rows(
        read_rows(spark, str(tmp_path), SCHEMA)
    ) == collect_sorted_rows(df)


def test_reads_files_whole_or_by_line(spark, tmp_path):
    texts = {1: "\ufeffa\r\n\ufeffb\r\rc\n\n", 2: " é ", 3: " é ", 4: "\n"}
    for doc_id, text in {**texts, 5: ""}.items():
        (tmp_path / f"{doc_id}.txt").write_bytes(text.encode())
    texts_df = read_texts(spark, str(tmp_path))
    assert collect_sorted_rows(texts_df, "doc_id", "text") == list(texts.items())
    assert all(
        path.endswith(f"/{name}")
        for path, name in collect_sorted_rows(texts_df, "path", "file_name")
    )
    lines = [
        (1, n, line) for n, line in enumerate(["a", "\ufeffb", "", "c", ""], start=1)
    ]
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == [
        *lines,
        (2, 1, " é "),
        (3, 1, " é "),
        (4, 1, ""),
    ]


def test_read_texts_decompresses_gzip_files(spark, tmp_path):
    (tmp_path / "ode.txt.gz").write_bytes(gzip.compress(b"the\ncat"))
    (tmp_path / "elegy.txt").write_text("a mat")
    texts_df = read_texts(spark, str(tmp_path))
    assert collect_sorted_rows(texts_df, "file_name", "text") == [
        ("elegy.txt", "a mat"),
        ("ode.txt.gz", "the\ncat"),
    ]


def test_reader_options_and_non_numeric_file_names(spark, tmp_path):
    for name in ("7.txt", "007.txt", "ode.txt", "ode.md"):
        (tmp_path / name).write_bytes("café|a\nb|".encode("latin-1"))
    lines_df = read_lines(
        spark,
        str(tmp_path),
        {"lineSep": "|", "encoding": "ISO-8859-1", "pathGlobFilter": "*.txt"},
    )
    assert collect_sorted_rows(
        lines_df.groupBy("line_no", "line").agg(count_distinct("doc_id"))
    ) == [(1, "café", 3), (2, "a\nb", 3)]


def test_compact_dictionary_reads_legacy_schema_and_is_idempotent(spark, tmp_path):
    legacy_path, compacted_path, recompacted_path = (
        str(tmp_path / name) for name in ("old", "once", "twice")
    )
    rows = [("cat", "1"), ("cat", "1"), ("cat", None), ("upon", "1"), ("upon", "01")]
    spark.createDataFrame(rows, "dictWord STRING, stress STRING").write.parquet(
        legacy_path
    )
    guesses = [("cat", "0", "guessed", MARCH), ("blorp", "1", "guessed", MARCH)]
    DictionaryTable(spark, legacy_path).append(
        spark.createDataFrame(guesses, ["word", "stress", "origin", "batch_id"])
    )
    maintenance.compact_dictionary(spark, legacy_path, compacted_path)
    maintenance.compact_dictionary(spark, compacted_path, recompacted_path)
    expected = [
        guesses[1],
        ("cat", "1", "stored", None),
        ("upon", "01", "stored", None),
    ]
    assert (
        collect_sorted_rows(read_dictionary(spark, compacted_path))
        == collect_sorted_rows(read_dictionary(spark, recompacted_path))
        == expected
    )
    with pytest.raises(FileExistsError):
        maintenance.compact_dictionary(spark, legacy_path, legacy_path)


def test_upsert_dictionary_is_idempotent_and_preserves_unmatched_guesses(
    spark, dictionary, tmp_path
):
    dictionary_table = DictionaryTable(spark, str(tmp_path))
    dictionary_table.append(dictionary)
    guesses = [("blorp", "0", "guessed"), ("snarf", "0", "guessed")]
    dictionary_table.append(
        spark.createDataFrame(guesses, ["word", "stress", "origin"])
    )
    source_df = spark.createDataFrame(
        [("upon", "1"), ("blorp", "1")], ["word", "stress"]
    )
    maintenance.upsert_dictionary(dictionary_table, source_df)
    merged = dict(
        collect_sorted_rows(entries(dictionary_table.read()), "word", "stress")
    )
    assert merged == {
        **dict(dictionary.collect()),
        "upon": "1",
        "blorp": "1",
        "snarf": "0",
    }
    files_before = list_data_files(tmp_path)
    assert set(
        collect_sorted_rows(
            maintenance.upsert_dictionary(dictionary_table, source_df), "action"
        )
    ) == {("kept",), ("confirmed",)}
    assert list_data_files(tmp_path) == files_before


def test_upsert_latest_is_idempotent(spark, awkward_dir, tmp_path):
    title_table = maintenance.open_title_table(spark, str(tmp_path))
    gold_df = inputs.gold(spark, awkward_dir)
    maintenance.upsert_latest(title_table, gold_df)
    files_before = list_data_files(tmp_path)
    assert maintenance.upsert_latest(title_table, gold_df).isEmpty()
    assert list_data_files(tmp_path) == files_before


def test_backfill_preserves_unchanged_rows_and_is_idempotent(
    spark, dictionary, tmp_path
):
    warehouse = Warehouse.under(spark, str(tmp_path))
    rows = [(1, MARCH, "a.txt", "the cat", "01"), (2, MARCH, "b.txt", "upon nnn", "99")]
    maintenance.restore_from_silver(
        warehouse, spark.createDataFrame(rows, warehouse.silver.schema)
    )
    assert collect_sorted_rows(maintenance.backfill(warehouse, dictionary)) == [
        (2, "99")
    ]
    expected = [(1, "the cat", "01", 1 / 2), (2, "upon nnn", "019", 1 / 3)]
    assert (
        collect_sorted_rows(warehouse.read(), "doc_id", "text", "stress", "iamb")
        == expected
    )
    files_before = list_data_files(tmp_path)
    assert maintenance.backfill(warehouse, dictionary).isEmpty()
    assert list_data_files(tmp_path) == files_before


@pytest.mark.parametrize(
    "prefix, permanent", [("session_", False), ("default.shared_", True)]
)
def test_published_tables_include_later_batches(spark, tmp_path, prefix, permanent):
    warehouse = Warehouse.under(spark, str(tmp_path))
    warehouse.publish(f"{prefix}texts", f"{prefix}rates", permanent)
    query = f"SELECT t.batch_id, stress, iamb FROM {prefix}texts t JOIN {prefix}rates USING (doc_id)"
    assert collect_sorted_rows(spark.sql(query)) == []
    for doc_id, batch_id in enumerate([MARCH, APRIL]):
        silver_df = spark.createDataFrame(
            [(doc_id, batch_id, "a", "upon", "01")], warehouse.silver.schema
        )
        maintenance.restore_from_silver(warehouse, silver_df)
    assert collect_sorted_rows(spark.sql(query)) == [
        (MARCH, "01", 0.5),
        (APRIL, "01", 0.5),
    ]


@pytest.mark.parametrize(
    "layout", [PARTITION_BY_BATCH, ["batch_id"], ["batch_month", "stress"]]
)
def test_replace_and_upsert_clear_partitions_with_no_remaining_rows(
    spark, tmp_path, layout
):
    batch_table = BatchTable(
        spark, str(tmp_path), SCHEMA, ["doc_id"], partition_by=layout
    )
    batch_table.append(
        make_df(
            spark, (1, MARCH, "01"), (2, "0/7 =", ""), (3, APRIL, "001"), (4, "", "")
        )
    )
    batch_table.replace_batches(
        make_df(spark, (1, MARCH, "10")),
        make_df(spark, (1, MARCH, ""), (2, "0/7 =", "")),
    )
    batch_table.upsert(make_df(spark, (3, APRIL, "0")))
    assert collect_sorted_rows(batch_table.read()) == [
        (1, MARCH, "10"),
        (3, APRIL, "0"),
        (4, "", ""),
    ]


def test_title_upserts_are_append_only_until_compaction(spark, tmp_path):
    title_table = maintenance.open_title_table(spark, str(tmp_path))

    def upsert_rows(*rows):
        maintenance.upsert_latest(
            title_table,
            spark.createDataFrame(
                [(*row, *[0.0] * 5) for row in rows], title_table.schema
            ),
        )

    upsert_rows((1, MARCH, "ode"), (2, MARCH, "elegy"))
    files_before = list_data_files(tmp_path)
    upsert_rows((3, APRIL, "ode"), (4, MARCH, "sonnet"), (0, MARCH, "elegy"))
    assert list_data_files(tmp_path) > files_before and collect_sorted_rows(
        title_table.read(), "doc_id"
    ) == [(2,), (3,), (4,)]
    title_table.compact()
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "doc_id") == [
        (2,),
        (3,),
        (4,),
    ]


def test_reads_hidden_files_but_skips_sidecar_files(spark, tmp_path):
    text_files = [
        "_pre face.txt",
        ".ode.txt",
        "odes/_1.txt",
        "_drafts/a.txt",
        "plain.txt",
    ]
    for name in [
        *text_files,
        "._plain.txt",
        "_SUCCESS",
        "__MACOSX/b.txt",
        "odes/.DS_Store",
    ]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    (tmp_path / "_packed.txt.gz").write_bytes(gzip.compress(b"_packed.txt.gz"))
    actual = collect_sorted_rows(read_texts(spark, str(tmp_path)), "text", "path")
    assert [text for text, _ in actual] == sorted([*text_files, "_packed.txt.gz"])
    assert all(
        path.endswith(f"{tmp_path}/{text.replace(' ', '%20')}") for text, path in actual
    )


def test_hidden_files_are_copied_on_executors(spark, tmp_path, monkeypatch):
    # Make copy_file a no-op on the driver. Patching __code__ covers every imported alias.
    monkeypatch.setattr(
        "footfall.sources.formats.copy_file.__code__", (lambda *_: None).__code__
    )
    names = sorted(["é 100%.txt", "a+b#c.txt", *[f"{n}.txt" for n in range(20)]])
    (tmp_path / "_drafts").mkdir()
    for name in names:
        (tmp_path / "_drafts" / name).write_text(name)
    assert collect_sorted_rows(read_texts(spark, str(tmp_path)), "text") == [
        (name,) for name in names
    ]


def test_reads_hidden_files_from_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "_ode.txt").write_text("ode")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.drafts.link./in", tmp_path.as_uri()
    )
    assert collect_sorted_rows(
        read_texts(spark, "viewfs://drafts/in"), "file_name", "text"
    ) == [("_ode.txt", "ode")]


def test_similarity_map_does_not_change_dashboard_results(spark, sample_dir):
    rows_before = collect_sorted_rows(storage.catalog_sql(spark, sample_dir))
    maps.similarity_map(spark, sample_dir)
    assert rows_before
    assert_same_rows(
        collect_sorted_rows(spark.sql(storage.MONTHLY_DASHBOARD)), rows_before
    )


def test_legacy_import_of_flat_silver_and_keyless_gold_is_idempotent(spark, tmp_path):
    silver_rows = [("s/7/a.txt", "upon", "01")] * 2 + [
        ("s/7/a.txt", "happy", "10"),
        ("b.txt", "hmm", ""),
    ]
    gold_rows = [
        ("a", 0.0, 0.0, 0.0, -0.0, 0.5),
        ("b", *[float("nan")] * 5),
        ("b", *[None] * 5),
        ("c", *[0.1] * 5),
    ]
    spark.createDataFrame(silver_rows, ["filename", "text", "stress"]).write.parquet(
        f"{tmp_path}/old-silver"
    )
    spark.createDataFrame(
        gold_rows, ["title", "11", "100", "001", "10", "01"]
    ).write.parquet(f"{tmp_path}/old-gold")
    warehouse = Warehouse.under(spark, str(tmp_path))
    files_per_run = []
    for _ in range(2):
        status_df = import_legacy_tables(
            warehouse, f"{tmp_path}/old-silver", f"{tmp_path}/old-gold"
        )
        files_per_run.append(list_data_files(tmp_path))
    assert files_per_run[0] == files_per_run[1] and warehouse.read().count() == 3
    assert collect_sorted_rows(
        warehouse.gold.read().join(status_df, "doc_id"),
        "title",
        "status",
        "batch_id",
        "iamb",
    ) == [
        ("a", "matched", "7", 0.5),
        ("a", "rebuilt", "7", 0.0),
        ("b", "matched", None, None),
        ("c", "gold_only", None, 0.1),
    ]
