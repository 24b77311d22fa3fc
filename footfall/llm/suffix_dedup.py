"""Exact substring deduplication with suffix arrays (Lee et al., 2022), built by the difference-cover algorithm.

A *window* is the first ``length`` bytes of a suffix. Only suffixes with equal windows need to be co-located, so the
suffix array is partitioned by each window's *anchor*: its minimizer, the smallest hash among its fixed-length
substrings (Roberts et al., 2004).

1. Adjacent suffixes usually share an anchor and are shuffled together as one *segment* of text.
2. Anchors are counted. A window with a unique anchor has no duplicate, so its bytes need not be shuffled.
3. Each task sorts the suffixes of its segments, one block of anchors at a time, and compares adjacent prefixes.
4. If an anchor is too frequent for one block, its distinct segments are repartitioned by longer anchors.

Hashes only determine partitioning. Duplicate windows are always confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    inline,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
)

from footfall.llm.corpus import document_key, text_bytes, join_document_attributes
from footfall.llm.difference_cover import find_repeated_prefixes
from footfall.llm.hashing import sliding_minimum, substring_hashes
from footfall.llm.skew import salted_join
from footfall.llm.staging import Materializer, staging_area
from footfall.llm.tasks import (
    map_slices,
    map_texts,
    flatten,
    rebatch_by_key,
    with_struct_fields,
)
from footfall.scratch import materialize, materialize_with_metrics

WINDOW_BYTES = 200
BLOCK_PIECES = 1024

# A substring's offset is packed into the low bits of its hash, so texts are chunked to keep offsets within those bits.
_POSITION_MASK = 0xFFFF
_CHUNK_SIZE = 1 << 15
_SEGMENTS_SCHEMA = (
    "ARRAY<STRUCT<start: INT, n_bytes: INT, anchor: BIGINT, n_anchors: INT>>"
)
_REMAINDER_SCHEMA = "text STRING, kept BINARY, removed ARRAY<STRUCT<start: INT, stop: INT>>, n_bytes BIGINT, n_removed BIGINT"


def remove_repeated_substrings(
    documents: DataFrame, length: int = WINDOW_BYTES, block_pieces: int = BLOCK_PIECES
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs more than once in the input.

    Occurrences may overlap or be in the same text, and all are removed. Adds ``kept`` (the remaining bytes),
    ``removed`` (maximal byte ranges), ``n_bytes`` and ``n_removed``; ``text`` keeps only the characters left intact.
    Null text has zero bytes and becomes empty, and text shorter than ``length`` is unchanged. Duplicate rows count as
    separate occurrences, so their text is removed from every copy. Empty input returns no rows. The new columns
    overwrite existing columns of the same name. A task receives at most ``block_pieces`` segments per anchor,
    regardless of text length or frequency.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = documents.select(document_key().alias("owner"), text_bytes().alias("data"))
    n_choices = min(-(-length * 2 // 3), _CHUNK_SIZE)
    with staging_area(documents.sparkSession, "suffixes") as stage:
        spans = _find_repeated_spans(texts, length, n_choices, block_pieces, stage)
        doc_spans = materialize(_group_spans_by_document(spans, "document"))
    return with_struct_fields(
        join_document_attributes(documents, doc_spans),
        map_texts(_remove_spans, _REMAINDER_SCHEMA, text_bytes(), col("removed")),
    )


def _group_spans_by_document(spans: DataFrame, key_col: str) -> DataFrame:
    """Group by ``owner``, renamed to ``key_col``, and collect the sorted distinct spans as ``removed``."""
    ranges = sort_array(collect_set(struct("start", "stop")))
    return spans.groupBy(col("owner").alias(key_col)).agg(ranges.alias("removed"))


def _find_repeated_spans(
    texts: DataFrame,
    length: int,
    n_choices: int,
    block_pieces: int,
    stage: Materializer,
) -> DataFrame:
    """Return ``owner, start, stop`` spans covering exactly the repeated windows in ``texts`` (``owner, data``).

    Each window's anchor is selected from ``n_choices`` substrings. Fewer choices give longer, rarer anchors.
    """
    segment_array = map_slices(
        partial(_segment_texts, length=length, n_choices=n_choices),
        _SEGMENTS_SCHEMA,
        col("data"),
    )
    segment_ranges = stage(texts.select("owner", segment_array.alias("cuts"))).select(
        "owner", inline("cuts")
    )
    anchor_counts = segment_ranges.groupBy("anchor").agg(
        count("*").alias("n_rows"), F.sum("n_anchors").alias("n_anchors")
    )
    is_skewed = col("n_rows") > block_pieces
    anchor_counts, has_skew = materialize_with_metrics(
        anchor_counts.filter(col("n_anchors") > 1).drop("n_anchors"), F.max(is_skewed)
    )

    candidate_ranges = collect_set(
        struct("start", "n_bytes", "anchor", "crowded")
    ).alias("wanted")
    candidates = salted_join(
        segment_ranges.drop("n_anchors"),
        anchor_counts.withColumn("crowded", is_skewed),
        ["anchor"],
    )
    candidate_texts = (
        candidates.groupBy("owner").agg(candidate_ranges).join(texts, "owner")
    )
    # Bind the text to a lambda variable so Spark does not copy it once per segment.
    segments = stage(
        candidate_texts.select(
            "owner", inline(transform(array("data"), _extract_candidate_segments)[0])
        )
    )

    blocks = (
        segments.filter(~col("crowded"))
        .drop("crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    span_schema = segments.select("owner", "start", col("start").alias("stop")).schema
    spans = blocks.mapInArrow(
        partial(_find_repeats_in_blocks, length=length, block_pieces=block_pieces),
        span_schema,
    )
    if not has_skew:
        return spans
    return spans.unionByName(
        _find_spans_for_skewed_anchors(
            segments.filter("crowded"), length, n_choices, block_pieces, stage
        )
    )


def _extract_candidate_segments(data: Column) -> Column:
    def extract_segment(segment: Column) -> Column:
        fields = [segment[name].alias(name) for name in ("start", "anchor", "crowded")]
        return struct(
            *fields,
            substring(data, segment["start"] + 1, segment["n_bytes"]).alias("data"),
        )

    return transform("wanted", extract_segment)


def _find_spans_for_skewed_anchors(
    segments: DataFrame,
    length: int,
    n_choices: int,
    block_pieces: int,
    stage: Materializer,
) -> DataFrame:
    """Mark duplicate segments as fully repeated; match the rest against all distinct segments using longer anchors."""
    segment_hash = unhex(sha2("data", 256)).alias("kind")
    distinct_segments = stage(
        segments.groupBy("data")
        .agg(count("*").alias("n_rows"))
        .select(segment_hash, "data", "n_rows")
    )
    full_span = array(struct(lit(0).alias("start"), octet_length("data").alias("stop")))
    segment_spans = distinct_segments.filter(col("n_rows") > 1).select(
        "kind", "n_rows", full_span.alias("removed")
    )
    if n_choices > 1:
        texts = distinct_segments.select(col("kind").alias("owner"), "data")
        spans = _find_repeated_spans(
            texts, length, max(n_choices // 4, 1), block_pieces, stage
        )
        singletons = distinct_segments.filter(col("n_rows") == 1).drop("data")
        segment_spans = stage(
            segment_spans.unionByName(
                singletons.join(_group_spans_by_document(spans, "kind"), "kind")
            )
        )

    occurrences = salted_join(
        segments.select("owner", col("start").alias("shift"), segment_hash),
        segment_spans,
        ["kind"],
    )
    relative_spans = occurrences.select("owner", "shift", inline("removed"))
    return relative_spans.select(
        "owner",
        *[(col("shift") + col(bound)).alias(bound) for bound in ("start", "stop")],
    )


def _segment_texts(texts: pa.Array, length: int, n_choices: int) -> pa.Array:
    """Return a list of ``start, n_bytes, anchor, n_anchors`` segments for each text."""
    segment_arrays = [np.empty((4, 0), np.int64)]
    offsets = [0]
    for text in texts.to_pylist():
        text_segments = [
            _segment_chunk(text, start, length, n_choices)
            for start in range(0, len(text) - length + 1, _CHUNK_SIZE)
        ]
        segment_arrays += text_segments
        offsets.append(
            offsets[-1]
            + sum(chunk_segments.shape[1] for chunk_segments in text_segments)
        )
    start, n_bytes, anchor, n_anchors = np.hstack(segment_arrays)
    fields = [
        start.astype(np.int32),
        n_bytes.astype(np.int32),
        anchor,
        n_anchors.astype(np.int32),
    ]
    segments = pa.StructArray.from_arrays(
        fields, ["start", "n_bytes", "anchor", "n_anchors"]
    )
    return pa.ListArray.from_arrays(offsets, segments)


def _segment_chunk(text: bytes, start: int, length: int, n_choices: int) -> np.ndarray:
    """Return the start, size, anchor and anchor occurrence count of each run of same-anchor windows in a chunk.

    An anchor only recurs within a segment in periodic text. Such runs are split every ``n_choices`` windows.
    """
    hashes = substring_hashes(
        text[start : start + _CHUNK_SIZE + length - 1], length - n_choices + 1
    )
    mask = np.uint64(_POSITION_MASK)
    minimizers = sliding_minimum(
        hashes & ~mask | np.arange(len(hashes), dtype=np.uint64), n_choices
    )
    change_points = _find_run_starts(minimizers)
    anchors = hashes[minimizers[change_points] & mask].view(np.int64)
    run_starts = _find_run_starts(anchors, change_points // n_choices)
    bounds = np.append(change_points[run_starts], len(minimizers))
    cum_counts = np.append(run_starts, len(change_points))
    return np.array(
        [
            start + bounds[:-1],
            bounds[1:] - bounds[:-1] + length - 1,
            anchors[run_starts],
            cum_counts[1:] - run_starts,
        ]
    )


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[0] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start.nonzero()[0]


def _find_repeats_in_blocks(
    batches: Iterable[pa.RecordBatch], length: int, block_pieces: int
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of each block's distinct segments and yield a span for each run of repeated windows."""
    for block in rebatch_by_key(batches, "anchor", block_pieces):
        encoded = block["data"].dictionary_encode()
        data, bounds = flatten(encoded.dictionary)
        segment_ids = encoded.indices.to_numpy()
        sizes = np.diff(bounds)
        fits_in_segment = np.arange(len(data)) + length <= np.repeat(bounds[1:], sizes)
        has_duplicates = np.repeat(np.bincount(segment_ids) > 1, sizes)
        is_repeated = find_repeated_prefixes(data, fits_in_segment, length) | (
            has_duplicates & fits_in_segment
        )

        starts = _find_run_starts(is_repeated, np.repeat(np.arange(len(sizes)), sizes))
        starts, stops = (
            starts[is_repeated[starts]],
            np.append(starts[1:], len(data))[is_repeated[starts]] + length - 1,
        )
        runs = pa.ListArray.from_arrays(
            np.searchsorted(starts, bounds), np.arange(len(starts))
        ).take(segment_ids)
        row_idx = runs.value_parent_indices().to_numpy()
        run_idx = runs.flatten().to_numpy()
        shift = (block["start"].to_numpy() - bounds[segment_ids])[row_idx]
        start = (starts[run_idx] + shift).astype(np.int32)
        stop = (stops[run_idx] + shift).astype(np.int32)
        yield pa.record_batch(
            {"owner": block["owner"].take(row_idx), "start": start, "stop": stop}
        )


def _remove_spans(text: bytes, spans: list[dict] | None) -> tuple:
    merged = []
    for span in spans or ():
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    bounds = [
        0,
        *(span[bound] for span in merged for bound in ("start", "stop")),
        len(text),
    ]
    parts = [text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
    remaining = b"".join(parts)
    return (
        "".join(part.decode(errors="ignore") for part in parts),
        remaining,
        merged,
        len(text),
        len(text) - len(remaining),
    )
