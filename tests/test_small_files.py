"""Test that directories with many small files are listed and read by a bounded number of tasks, using synthetic files."""

import gzip
import io
import os
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from footfall.plans.batch import run_batch
from footfall.session import get_shuffle_partitions
from footfall.sources.files import read_lines, read_texts
from footfall.sources.folders import list_files, read_listed_files
from tests.support import collect_sorted_rows, capture_stage_task_counts


def write_small_files(spark, directory):
    doc_ids = range(100 * get_shuffle_partitions(spark))
    directory.mkdir(exist_ok=True)
    for doc_id in doc_ids:
        (directory / f"{doc_id}.txt").write_text("the cat\nsat")
    return doc_ids


def make_read_task_batches(spark, directory, contents):
    """Write the contents to files and return the Arrow batch iterator of an in-process task that reads them all."""
    for doc_id, content in enumerate(contents):
        (directory / f"{doc_id}.txt").write_bytes(content)
    listing = list_files(
        spark, f"file:{directory}", lambda *_: True, set_aside=lit(False)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            type(listing.files),
            "mapInArrow",
            lambda df, func, _: func(df.toArrow().to_batches()),
        )
        return read_listed_files(listing)


def assert_all_read(batches, directory, contents):
    actual = [
        (row["path"], row["content"]) for batch in batches for row in batch.to_pylist()
    ]
    assert sorted(actual) == sorted(
        (f"file:{directory}/{n}.txt", content) for n, content in enumerate(contents)
    )


def test_reading_many_small_files_uses_bounded_task_count(spark, tmp_path):
    doc_ids = write_small_files(spark, tmp_path)
    with capture_stage_task_counts(spark) as task_counts:
        lines = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    assert lines == [
        (doc_id, *line) for doc_id in doc_ids for line in [(1, "the cat"), (2, "sat")]
    ]
    assert max(task_counts) <= get_shuffle_partitions(spark)


@pytest.mark.parametrize("options", [{}, {"pathGlobFilter": "?*.txt"}])
def test_distributed_listing_returns_same_files_and_ids_as_spark_file_sources(
    spark, tmp_path, options
):
    directory = tmp_path / "my odes 100%"
    names = [
        "1.txt",
        "a/b/2.txt",
        "a/_c/3.txt",
        "k=v/4.md",
        "é 語\u3000.txt",
        "a%20+#&;=@!~'(),$^|<\".txt",
    ]
    for name in [*names, "5.txt._COPYING_", "_temporary/6.txt"]:
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(name)
    (directory / "7.txt").touch()
    (directory / "8.txt.gz").write_bytes(gzip.compress(b"packed"))
    (directory / "9.txt").symlink_to(directory / "1.txt")
    distributed_rows = collect_sorted_rows(read_texts(spark, str(directory), options))
    file_source_rows = collect_sorted_rows(
        read_texts(spark, str(directory), {**options, "ignoreMissingFiles": "false"})
    )
    assert distributed_rows == file_source_rows and len(distributed_rows) == (
        6 if options else 8
    )


def test_whole_files_are_read_without_listing_on_driver(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "footfall.sources.files.hidden_files",
        lambda *_: pytest.fail("the folder was listed here"),
    )
    doc_ids = write_small_files(spark, tmp_path)
    texts_df = read_texts(spark, str(tmp_path))
    assert not texts_df.inputFiles()
    assert collect_sorted_rows(texts_df) == [
        (n, f"{n}.txt", f"file:{tmp_path}/{n}.txt", "the cat\nsat") for n in doc_ids
    ]


def test_batch_of_small_files_uses_bounded_task_count_in_every_stage(
    spark, dictionary, tmp_path
):
    doc_ids = write_small_files(spark, tmp_path / "20240101000000")
    table_paths = {
        name: str(tmp_path / name) for name in ("dictionary", "silver", "gold")
    }
    dictionary.write.parquet(table_paths["dictionary"])
    with capture_stage_task_counts(spark) as task_counts:
        warehouse = run_batch(
            spark, "20240101000000", source=str(tmp_path), **table_paths
        )
    assert collect_sorted_rows(warehouse.read(), "doc_id", "stress") == [
        (doc_id, "0191") for doc_id in doc_ids
    ]
    assert max(task_counts) <= get_shuffle_partitions(spark)


def test_single_directory_listing_is_distributed_across_tasks(spark, tmp_path):
    doc_ids = write_small_files(spark, tmp_path)
    (tmp_path / "empty.txt").touch()
    (tmp_path / "broken.txt").symlink_to(tmp_path / "absent.txt")
    listing = list_files(
        spark, f"file:{tmp_path}", lambda *_: True, set_aside=lit(False)
    )
    assert (listing.n_files, listing.n_bytes) == (
        len(doc_ids),
        len("the cat\nsat") * len(doc_ids),
    )
    partition_sizes = [
        n for _, n in listing.files.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(doc_ids) and max(partition_sizes) < 0.6 * len(
        doc_ids
    )


def test_read_task_prefetches_local_files(spark, tmp_path, monkeypatch):
    contents = [b"ode %d" % doc_id for doc_id in range(500)]
    advised_fds = set()
    unread_counts = []

    def mock_fadvise(fd, _offset, _length, advice):
        assert advice == os.POSIX_FADV_WILLNEED
        advised_fds.add(fd)
        unread_counts.append(
            sum(
                os.path.exists(f"/dev/fd/{advised_fd}")
                and not os.lseek(advised_fd, 0, os.SEEK_CUR)
                for advised_fd in advised_fds
            )
        )

    batches = make_read_task_batches(spark, tmp_path, contents)
    monkeypatch.setattr(os, "posix_fadvise", mock_fadvise)
    assert_all_read(batches, tmp_path, contents)
    assert len(unread_counts) == len(contents) and 16 <= max(unread_counts) <= 128


def test_reads_files_when_fadvise_is_unsupported(spark, tmp_path, monkeypatch):
    def raise_unsupported(*_):
        raise OSError("not supported")

    contents = [b"the cat", b"sat"]
    batches = make_read_task_batches(spark, tmp_path, contents)
    monkeypatch.setattr(os, "posix_fadvise", raise_unsupported)
    assert_all_read(batches, tmp_path, contents)


def test_remote_files_are_fetched_concurrently_one_batch_at_a_time(
    spark, tmp_path, monkeypatch
):
    contents = [b"ode %06d" % doc_id for doc_id in range(24)]
    barrier = Barrier(8, timeout=10)
    opened_paths = []

    def open_after_barrier(path):
        barrier.wait()
        opened_paths.append(path)
        return io.BytesIO(Path(path).read_bytes())

    batches = make_read_task_batches(spark, tmp_path, contents)
    mock_fs = SimpleNamespace(open_input_file=open_after_barrier)
    monkeypatch.setattr(
        "pyarrow.fs.FileSystem",
        SimpleNamespace(from_uri=lambda _: (mock_fs, str(tmp_path))),
    )
    monkeypatch.setattr("footfall.sources.folders.BATCH_BYTES", 8 * len(contents[0]))
    first_batch = next(batches)
    assert len(first_batch) == len(opened_paths) == 8
    assert_all_read([first_batch, *batches], tmp_path, contents)
