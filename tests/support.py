"""Shared test helpers."""

from __future__ import annotations

import base64
import gzip
import io
import math
import os
import tarfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from footfall.sources.datasets import SCHEMAS

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "array<string>": "VARCHAR[]",
    "array<double>": "DOUBLE[]",
}


def get_data_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.columns
    assert [DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in df.dtypes] == list(
        map(str, expected.types)
    )
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance and treating NaNs as equal."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_stage_task_counts(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage started inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    task_counts.extend(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


def list_data_files(directory: str | Path) -> set[Path]:
    """List the part files under a directory recursively, to detect whether a run wrote or rewrote any."""
    return set(Path(directory).rglob("part-*"))


def gold_rows(
    spark: SparkSession, vectors: np.ndarray, batch_ids: Sequence[str] | None = None
) -> DataFrame:
    """Build a gold DataFrame from rate vectors, using each vector's row index as its ``doc_id``."""
    batch_ids = ["20240101000000"] * len(vectors) if batch_ids is None else batch_ids
    rows = [
        (i, batch_id, f"title{i % 7}", *vector)
        for i, (batch_id, vector) in enumerate(zip(batch_ids, vectors.tolist()))
    ]
    return spark.createDataFrame(rows, SCHEMAS["gold_profiles"])


def distance_matrix(vectors: np.ndarray, norm: int) -> np.ndarray:
    """Compute all pairwise Minkowski distances of order ``norm`` by brute force."""
    return sum(np.abs(column[:, None] - column) ** norm for column in vectors.T) ** (
        1 / norm
    )


def make_tar(members: Sequence[tuple[str, bytes | None]]) -> bytes:
    """Build an uncompressed tar. ``None`` content creates a directory if the name ends in a slash, else a symlink."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members:
            header = tarfile.TarInfo(name)
            if content is None:
                header.type = tarfile.DIRTYPE if name.endswith("/") else tarfile.SYMTYPE
            header.size = len(content or b"")
            archive.addfile(header, io.BytesIO(content or b""))
    return buffer.getvalue()


def make_tar_gz(members: Sequence[tuple[str, bytes | None]]) -> bytes:
    """Build a tar.gz archive from the given members."""
    return gzip.compress(make_tar(members), mtime=0)


def encode_upload_body(content: bytes) -> str:
    """Base64-encode the content for use as an upload body."""
    return base64.b64encode(content).decode()


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value)
        for value in row
        if isinstance(value, (int, str, bytes)) or value is None
    ]
    return [
        (is_null, type(value).__name__, value) for is_null, value in exact_values
    ], repr(row)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
