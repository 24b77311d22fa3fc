"""Extract uploaded tar.gz archives in parallel, processing each archive independently."""

from __future__ import annotations

import gzip
import hashlib
import io
import tarfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

MEMBER_SCHEMA = pa.schema(
    {
        "member_no": pa.int32(),
        "member_path": pa.string(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "content": pa.binary(),
    }
)
CHUNK_SCHEMA = pa.schema(
    {"member_no": pa.int32(), "chunk_no": pa.int32(), "content": pa.binary()}
)
UNREADABLE_ARCHIVE_ROW = (0, None, None, None, None)

# Maximum file size stored in a single row; the default is close to Spark's limit. Larger files are stored in chunks.
MAX_ROW_BYTES_SETTING = "spark.footfall.maxRowBytes"
DEFAULT_MAX_ROW_BYTES = 2**31 - 2**26
BATCH_BYTES = 16 << 20
BATCH_ROWS = 10_000


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on a corrupt or missing header, which :mod:`tarfile` would otherwise treat as the end of the archive."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except tarfile.EOFHeaderError:
            raise
        except tarfile.HeaderError as error:
            raise tarfile.ReadError(str(error)) from error


def expand_archives(archives_df: DataFrame, with_content: bool = True) -> DataFrame:
    """Expand each archive's ``content`` to one row per regular file: ``member_no, member_path, n_bytes, sha256, content``.

    Files are numbered from 1 in archive order. A file over the row size limit has a size and digest but null content;
    see :func:`chunk_large_members`. Anything other than a valid gzip-compressed tar yields one row with ``member_no`` 0
    and nulls. Nothing is extracted to disk, and each task holds one batch of files in memory at a time.
    """
    extract_members = partial(
        _iter_members,
        with_content=with_content,
        row_bytes=get_max_row_bytes(archives_df.sparkSession),
    )
    return _expand_archives(archives_df, extract_members, MEMBER_SCHEMA)


def chunk_large_members(archives_df: DataFrame) -> DataFrame:
    """Expand each archive's ``content`` to ``member_no, chunk_no, content`` rows for files over the row size limit."""
    return _expand_archives(
        archives_df,
        partial(_iter_chunks, row_bytes=get_max_row_bytes(archives_df.sparkSession)),
        CHUNK_SCHEMA,
    )


def get_max_row_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a file stored in a single row."""
    return int(spark.conf.get(MAX_ROW_BYTES_SETTING, str(DEFAULT_MAX_ROW_BYTES)))


def _expand_archives(
    archives_df: DataFrame,
    extract: Callable[[bytes], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    passthrough_fields = [
        field for field in archives_df.schema if field.name != "content"
    ]

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (
                (row_index, *record)
                for row_index, content in enumerate(batch["content"])
                for record in extract(content.as_py())
            )
            for group in _batch_by_size(records):
                row_indices, *columns = zip(*group)
                output_batch = batch.drop_columns("content").take(pa.array(row_indices))
                for field, values in zip(schema, columns):
                    output_batch = output_batch.append_column(
                        field, pa.array(values, field.type)
                    )
                yield output_batch

    return archives_df.mapInArrow(
        expand_batches, StructType([*passthrough_fields, *from_arrow_schema(schema)])
    )


def _open(content: bytes) -> tarfile.TarFile | None:
    """Open an archive, or return None if invalid. It is fully validated first, so a truncated one yields no files."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(content))
    try:
        archive = tarfile.open(
            fileobj=stream,
            mode="r:",
            tarinfo=_StrictTarInfo,
            encoding="utf-8",
            errors="replace",
        )
        archive.getmembers()
        # Reading to the end makes gzip verify its checksum.
        while stream.read(1 << 16):
            pass
    except (
        tarfile.TarError,
        zlib.error,
        OSError,
        EOFError,
        ValueError,
        OverflowError,
        RecursionError,
    ):
        return None
    return archive


def _enumerate_files(
    archive: tarfile.TarFile | None,
) -> Iterator[tuple[int, tarfile.TarInfo]]:
    return enumerate((member for member in archive or () if member.isfile()), start=1)


def _iter_members(
    content: bytes, with_content: bool, row_bytes: int
) -> Iterator[tuple]:
    if (archive := _open(content)) is None:
        yield UNREADABLE_ARCHIVE_ROW
    for member_no, member in _enumerate_files(archive):
        digest = data = None
        if with_content and member.size <= row_bytes:
            data = archive.extractfile(member).read()
            digest = hashlib.sha256(data).hexdigest()
        elif with_content:
            digest = hashlib.file_digest(
                archive.extractfile(member), "sha256"
            ).hexdigest()
        yield member_no, member.name, member.size, digest, data


def _iter_chunks(content: bytes, row_bytes: int) -> Iterator[tuple[int, int, bytes]]:
    archive = _open(content)
    for member_no, member in _enumerate_files(archive):
        if member.size > row_bytes:
            chunks = iter(
                partial(archive.extractfile(member).read, min(row_bytes, BATCH_BYTES)),
                b"",
            )
            yield from (
                (member_no, chunk_no, chunk) for chunk_no, chunk in enumerate(chunks)
            )


def _batch_by_size(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Batch rows by content size and row count. The last value of each row must be the file content."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[-1] or b"")
        if batch_bytes >= BATCH_BYTES or len(batch) >= BATCH_ROWS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
