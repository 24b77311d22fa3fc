"""Near-duplicate detection by SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints within Hamming distance ``k`` match on at least one of any ``k + 1`` disjoint *bands* of bits. Each
distinct fingerprint is therefore assigned to one *bucket* per band, and a Gray-order index finds the matching pairs
within each bucket. Oversized buckets are split again the same way on the bits that still vary, so no pair is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from footfall.llm.corpus import document_key, text_bytes, unused_column_name
from footfall.llm.gray_index import GrayIndex, gray_rank
from footfall.llm.skew import salted_join
from footfall.llm.staging import Materializer, staging_area
from footfall.llm.tasks import map_texts, rebatch_by_key
from footfall.operators.components import connected_components, spanning_stars
from footfall.operators.joins import lookup_join
from footfall.operators.ordering import top_per_group
from footfall.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
BUCKET_ROWS = 1 << 16
CHUNK_BYTES = 1 << 20
MAX_BUFFERED_EDGES = 1 << 20

_SPACE = re.compile(rb"\s|\Z")


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a signed 64-bit SimHash: each bit is a strict majority vote over the XXH64 hashes of the word shingles.

    Words are split on ASCII whitespace, A to Z is lowercased, and shingles are weighted by frequency.
    Text with fewer than ``shingle_words`` words forms one shingle; null text or text without words returns zero.
    """
    return map_texts(
        partial(_compute_fingerprint, shingle_words=shingle_words),
        "BIGINT",
        text_bytes(text),
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row; other columns are neither read nor returned.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and is null only if all its ids are null. Texts without words are matched
    like any other. Fingerprints are deduplicated before the search, and no task holds more than ``bucket_rows`` rows
    of one bucket. Duplicate rows are treated like any other duplicates, texts are hashed in full regardless of length,
    and empty input returns no rows.
    """
    components = _assign_components(documents, shingle_words, max_distance, bucket_rows)
    return components.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep a single copy of the row with the smallest ``doc_id`` in each component, preserving all columns."""
    key_col = unused_column_name(documents)
    components = _assign_components(documents, shingle_words, max_distance, BUCKET_ROWS)
    canonical_keys = components.filter(col("document") == col("first.document")).select(
        col("document").alias(key_col)
    )
    canonical_docs = documents.withColumn(key_col, document_key()).join(
        canonical_keys, key_col, "left_semi"
    )
    return top_per_group(
        canonical_docs, [key_col], ["doc_id"], 1, rank=f"{key_col}rank"
    ).drop(key_col, f"{key_col}rank")


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return ``document, doc_id, fingerprint`` and ``first``, the key and id of the component's canonical row."""
    fingerprints = documents.select(
        document_key().alias("document"), "doc_id", fingerprint("text", shingle_words)
    )
    fingerprints = materialize(fingerprints.toDF("document", "doc_id", "fingerprint"))
    with staging_area(documents.sparkSession, "fingerprints") as stage:
        first_doc = F.min(struct("document", "doc_id")).alias("first")
        nodes = stage(
            fingerprints.groupBy("fingerprint").agg(
                first_doc, count("*").alias("n_rows")
            )
        )
        buckets = _assign_buckets(
            nodes.select("fingerprint"),
            max_distance,
            max(bucket_rows, 2**max_distance),
            stage,
        )
        ordered = buckets.repartition("bucket").sortWithinPartitions(
            "bucket", gray_rank(col("fingerprint"))
        )
        edges = ordered.mapInArrow(
            partial(_link_buckets, max_distance=max_distance), "a BIGINT, b BIGINT"
        )

        labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
        nodes = nodes.join(labels, "fingerprint", "left")
        nodes = stage(
            nodes.withColumn("component", coalesce("component", "fingerprint"))
        )
        canonical_docs = stage(
            nodes.groupBy("component").agg(
                F.min("first").alias("first"), count("*").alias("n_rows")
            )
        )
        components = materialize(
            salted_join(nodes.drop("first"), canonical_docs, ["component"]).drop(
                "component"
            )
        )
    return salted_join(fingerprints, components, ["fingerprint"])


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int, stage: Materializer
) -> DataFrame:
    """Return ``bucket, fingerprint`` rows so that every pair within ``max_distance`` shares a size-bounded bucket."""
    pending = fingerprints.withColumns(
        {"bucket": lit(0), "bit_sets": lit(_build_band_masks(max_distance + 1))}
    )
    finalized = []
    while True:
        df = pending.select("bucket", "fingerprint", explode("bit_sets").alias("bits"))
        band_value = col("fingerprint").bitwiseAND(col("bits"))
        df = df.select(
            xxhash64("bucket", "bits", band_value).alias("bucket"), "fingerprint"
        )
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        sizes = df.groupBy("bucket").agg(
            count("*").alias("n"), varying_bits.alias("varying")
        )
        band_masks = _split_mask(col("varying"), max_distance + 1).alias("bit_sets")
        oversized, n_oversized = materialize_with_metrics(
            sizes.filter(col("n") > bucket_rows).select("bucket", band_masks),
            count("*"),
        )
        if not n_oversized:
            return reduce(DataFrame.unionByName, finalized, df)
        with_masks = stage(lookup_join(df, oversized, ["bucket"]))
        finalized.append(with_masks.filter(col("bit_sets").isNull()).drop("bit_sets"))
        pending = with_masks.filter(col("bit_sets").isNotNull())


def _build_band_masks(n_bands: int) -> np.ndarray:
    masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _split_mask(mask: Column, n_bands: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``n_bands`` masks."""
    bits = F.filter(lit(_build_band_masks(64)), lambda bit: bit.bitwiseAND(mask) != 0)

    def build_mask(band: int) -> Column:
        band_bits = F.filter(bits, lambda _, index: index % n_bands == band)
        return aggregate(
            band_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_mask, range(n_bands)))


def _link_buckets(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the matching pairs in each bucket, so the full edge list is never shuffled."""
    for batch in rebatch_by_key(batches, "bucket", BUCKET_ROWS):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        edge_buffer = []
        for src, dst in GrayIndex(fingerprints).links(
            np.searchsorted(buckets, buckets, "right"), max_distance
        ):
            edge_buffer.append(
                pa.record_batch({"a": fingerprints[src], "b": fingerprints[dst]})
            )
            if sum(map(len, edge_buffer)) > MAX_BUFFERED_EDGES:
                edge_buffer = [spanning_stars(pa.Table.from_batches(edge_buffer))]
        if edge_buffer:
            yield spanning_stars(pa.Table.from_batches(edge_buffer))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text.lower(), shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles one chunk at a time to avoid splitting a long text into words all at once."""
    words, n_words, start = [], 0, 0
    while start < len(text):
        stop = _SPACE.search(text, start + CHUNK_BYTES).end()
        chunk_words = text[start:stop].split()
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk_words
        yield map(b" ".join, zip(*[words[shift:] for shift in range(shingle_words)]))
        n_words, start = n_words + len(chunk_words), stop
    if 0 < n_words < shingle_words:
        yield [b" ".join(words)]
