"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Documents are split into chunks ("pieces"). Chunks of equal length are interchangeable, so bins for the whole corpus
are planned from a length histogram. The plan's size depends on the capacity, not on the corpus size. Each chunk is
then assigned by its global rank within its length, which avoids leaving half-empty bins in every partition.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from footfall.llm.corpus import text_bytes, unused_column_name
from footfall.llm.staging import materialize
from footfall.llm.tasks import broadcast_model, iter_slices, unflatten
from footfall.llm.tokens import TextEncoder
from footfall.scratch import new_scratch_path
from footfall.session import get_shuffle_partitions

CAPACITY = 2048
END_OF_DOCUMENT = 0
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ROWS_PER_SALT = 64

_RUN_FIELDS = ["first_rank", "n_pieces", "per_bin", "first_bin", "offset"]


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, ids``, where ``ids`` holds little-endian uint32 token ids.
    Only documents longer than ``capacity`` are split, and only their first chunk may be shorter than that. Null or
    empty text yields one chunk containing just ``end_id``. Duplicate rows and rows with a null ``doc_id`` each produce
    their own chunks. Other columns are neither read nor returned.

    The tokenizer is a ``tokenizers`` file on the submitting machine, read from ``TOKENIZER_DIR`` by default.
    """
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    encoder = broadcast_model(documents.sparkSession, TextEncoder(tokenizer_json))

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["data"])
        ):
            encoded = [
                encoder.value.encode(text.decode(errors="replace"))
                for text in rows["data"].to_pylist()
            ]
            sizes = np.array([len(ids) + 1 for ids in encoded])
            ids = np.insert(
                np.concatenate(encoded, dtype="<u4"), np.cumsum(sizes - 1), end_id
            )
            n_chunks = -(-sizes // capacity)
            doc_idx = np.repeat(np.arange(len(rows)), n_chunks)
            chunk_idx = (
                np.arange(len(doc_idx)) - (np.cumsum(n_chunks) - n_chunks)[doc_idx]
            )
            stop = sizes[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
            length = np.minimum(stop, capacity)
            token_bytes = unflatten(ids, np.append(0, np.cumsum(length))).cast(
                pa.binary()
            )
            columns = [
                rows["doc_id"].take(doc_idx),
                chunk_idx.astype(np.int32),
                stop - length,
                length,
                token_bytes,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids"]
            )

    texts = documents.select(col("doc_id").cast("bigint"), text_bytes().alias("data"))
    pieces = texts.mapInArrow(
        chunk_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence; both are zero-based with no gaps.

    Chunks are materialized once to shared storage and shuffled once; drop ``ids`` first if only the layout is needed.
    The order of equal-length chunks depends only on the chunks and the number of shuffle partitions, so task retries
    are deterministic. Duplicate chunks are each assigned a position, and empty input produces no sequences.
    The new columns overwrite existing columns of the same name.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces, new_scratch_path(spark, "pieces"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"every piece must hold 1 to {capacity} tokens")

    temp_prefix = unused_column_name(pieces)
    rank_col = f"{temp_prefix}rank"
    run_col = f"{temp_prefix}run"
    runs = _create_lookup_table(
        spark,
        _iter_placement_runs(plan_bins(counts, capacity)),
        ["length", *_RUN_FIELDS],
    )
    run = col(run_col)
    rank_in_run = col(rank_col) - run["first_rank"]
    join_condition = (
        (col("length") == run["length"])
        & (rank_in_run >= 0)
        & (rank_in_run < run["n_pieces"])
    )
    joined = _rank_within_length(pieces, counts, rank_col).join(
        broadcast(runs.select(struct("*").alias(run_col))), join_condition
    )
    placement_cols = {
        "sequence_id": run["first_bin"]
        + call_function("div", rank_in_run, run["per_bin"]),
        "offset": run["offset"] + rank_in_run % run["per_bin"] * run["length"],
    }
    return joined.withColumns(placement_cols).drop(rank_col, run_col)


def to_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(combination of lengths, number of bins)`` pairs that cover every chunk in ``counts``.

    Each bin takes the longest remaining chunk, which would be hardest to place later, plus the combination that best
    fills the free space. That choice stays optimal until one of its lengths runs out, so those bins are batched.
    """
    remaining = Counter(counts)
    lengths = sorted(counts)
    while lengths:
        longest = lengths[-1]
        free_space = capacity - longest
        candidate_lengths = (
            lengths[index]
            for index in reversed(range(bisect_right(lengths, free_space)))
        )
        available = (
            (length, remaining[length] - (length == longest))
            for length in candidate_lengths
        )
        combination = Counter([longest, *solve_subset_sum(available, free_space)])
        n_bins = min(
            remaining[length] // per_bin for length, per_bin in combination.items()
        )
        for length, per_bin in combination.items():
            remaining[length] -= n_bins * per_bin
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield combination, n_bins


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], max_sum: int
) -> list[int]:
    """Select lengths from ``(length, count)`` pairs with the largest sum up to ``max_sum``, preferring earlier pairs.

    ``sums`` is a bitset: bit ``s`` is set if some subset of the chunks considered so far sums to ``s``.
    """
    sums, mask, steps = 1, (2 << max_sum) - 1, []
    for length, count in length_counts:
        for _ in range(count):
            next_sums = (sums | sums << length) & mask
            if next_sums == sums:
                break
            steps.append((length, sums))
            sums = next_sums
        if sums >> max_sum:
            break

    selected, total = [], sums.bit_length() - 1
    for length, prev_sums in reversed(steps):
        if not prev_sums >> total & 1:
            selected.append(length)
            total -= length
    return selected


def _iter_placement_runs(
    plan: Iterable[tuple[Counter, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, target bins and offset for each length in each combination."""
    next_rank, first_bin = Counter(), 0
    for combination, n_bins in plan:
        offset = 0
        for length, per_bin in combination.items():
            yield length, next_rank[
                length
            ], n_bins * per_bin, per_bin, first_bin, offset
            next_rank[length] += n_bins * per_bin
            offset += length * per_bin
        first_bin += n_bins


def _rank_within_length(
    pieces: DataFrame, counts: Mapping[int, int], rank_col: str
) -> DataFrame:
    """Add a zero-based rank within each length. Frequent lengths are salted to avoid skewed window partitions."""
    salt_col = f"{rank_col}_strip"
    offset_col = f"{rank_col}_before"
    order_cols = ["doc_id", "piece", "ids_crc32"]
    max_salts = 4 * get_shuffle_partitions(pieces.sparkSession)
    salt_counts = (
        (length, min(-(-count // ROWS_PER_SALT), max_salts))
        for length, count in counts.items()
    )
    salted = pieces.join(
        broadcast(
            _create_lookup_table(pieces.sparkSession, salt_counts, ["length", salt_col])
        ),
        "length",
    )
    salted = salted.select(
        pieces["*"], pmod(F.hash(*order_cols), salt_col).alias(salt_col)
    )

    sizes = salted.groupBy("length", salt_col).count()
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy(salt_col)
    ) - col("count")
    with_offsets = salted.join(
        sizes.select("length", salt_col, rank_offset.alias(offset_col)),
        ["length", salt_col],
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", salt_col).orderBy(*order_cols))
        - 1
    )
    return with_offsets.withColumn(rank_col, col(offset_col) + local_rank).to(
        StructType([*pieces.schema]).add(rank_col, "long")
    )


def _create_lookup_table(
    spark: SparkSession, rows: Iterable[tuple[int, ...]], names: list[str]
) -> DataFrame:
    columns = np.array(list(rows), np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(dict(zip(names, columns))))
