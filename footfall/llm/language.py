"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each language has a byte-level context tree. A text is assigned the language whose tree encodes it in the fewest bits.
The trees are not updated during scoring, so a prediction never depends on other texts or on their order.

A *gram* is a byte n-gram (a context plus the next byte) packed into an integer: a leading 1, then its bytes in
base 256.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from footfall.llm.corpus import text_bytes, unused_column_name
from footfall.llm.staging import apply_staged_steps, staging_area
from footfall.llm.tasks import map_slices, flatten, broadcast_model, with_struct_fields
from footfall.scratch import materialize_with_metrics

UNDETERMINED = "und"
MAX_ORDER = 3
MAX_GRAMS = 2_000_000
BLOCK_BYTES = 1 << 20

_EMPTY_GRAM = 1
_CELLS_PER_BLOCK = 64
_LEADING_ONES = 256 ** np.arange(8, dtype=np.int64)
_RESULT = "lang_pred STRING, score DOUBLE, code_bits DOUBLE"


class ContextTree:
    """A PPM context tree for one language, using escape method C with exclusion.

    For a context seen ``n`` times with ``d`` distinct next bytes, each byte has probability ``count / (n + d)``. The
    remaining ``d / (n + d)`` is the probability of escaping to the next shorter context, which excludes those bytes.

    Each context stores its cost in bits as a delta from the next shorter one. A code length is the sum of these
    deltas, so contexts can be partitioned across partial trees whose results sum to that of the full tree.
    """

    def __init__(
        self, grams: np.ndarray, counts: np.ndarray, backoff_probs: np.ndarray
    ) -> None:
        """``grams`` must hold all or none of a context's grams. ``backoff_probs`` are their backoff probabilities."""
        order = np.argsort(grams)
        self.grams = grams[order]
        counts = counts[order]
        backoff_probs = backoff_probs[order]
        self.contexts, context_ids = np.unique(self.grams >> 8, return_inverse=True)
        n_distinct = np.bincount(context_ids)
        totals = np.bincount(context_ids, counts) + n_distinct

        excluded = np.bincount(context_ids, backoff_probs)
        raw_bits = 8 * (self.contexts == _EMPTY_GRAM)
        self.gram_bits = raw_bits[context_ids] - np.log2(
            counts / totals[context_ids] / backoff_probs
        )
        self.escape_bits = raw_bits + np.log2(
            totals / n_distinct * np.maximum(1 - excluded, np.finfo(float).tiny)
        )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return this tree's contribution to the code length of each gram's last byte. Unseen contexts add 0 bits."""
        bits = np.zeros(len(grams))
        context_found, positions = _search_sorted(self.contexts, grams >> 8)
        bits[context_found] = self.escape_bits[positions]
        gram_found, positions = _search_sorted(self.grams, grams)
        bits[gram_found] = self.gram_bits[positions]
        if (has_context := grams >> 8 != _EMPTY_GRAM).any():
            distinct_grams, indices = _dictionary_encode(
                _drop_oldest_byte(grams[has_context])
            )
            bits[has_context] += self.bits(distinct_grams)[indices]
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Materialized n-gram counts for the sorted ``languages``, with the filters that partition them into ``blocks``."""

    languages: Sequence[str]
    counts: DataFrame
    blocks: Sequence[Column]
    max_order: int

    def parts(self) -> list[LanguageModel]:
        """Return one partial model per block. Their code lengths sum to those of the full model."""
        return [
            replace(self, counts=self.counts.filter(block), blocks=[block])
            for block in self.blocks
        ]

    @property
    def trees(self) -> dict[str, ContextTree]:
        """Collect the counts into one tree per language present. Memory use is bounded only for a single part."""
        table, trees = self.counts.toArrow(), {}
        for lang in sorted(table["lang"].unique().to_pylist()):
            lang_counts = table.filter(pc.equal(table["lang"], lang))
            trees[lang] = ContextTree(
                *[
                    lang_counts[name].to_numpy()
                    for name in ("gram", "n", "shorter_chance")
                ]
            )
        return trees

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        return sum(
            _code_lengths(texts, part.trees, self.languages, self.max_order)
            for part in self.parts()
        )


def fit_languages(
    documents: DataFrame, max_order: int = MAX_ORDER, max_grams: int = MAX_GRAMS
) -> LanguageModel:
    """Fit a model by counting the byte n-grams of ``text`` per ``lang``, with contexts of up to ``max_order`` bytes.

    Rows with a null language or no text are ignored, and duplicate rows are each counted. Counts are never pruned.
    Contexts are partitioned into blocks of at most ``max_grams`` entries, collected and broadcast one at a time.
    A context is never split, so its block exceeds the limit if its entries across all languages do.
    """
    if not 0 <= max_order < len(_LEADING_ONES) - 1:
        raise ValueError("max_order must lie between 0 and 6")

    def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for grams, _ in _iter_ngram_blocks(
                    batch["data"].filter(pc.equal(batch["lang"], lang)), max_order
                ):
                    distinct_grams, counts = pc.value_counts(grams).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "gram": distinct_grams,
                            "n": counts,
                        }
                    )

    examples = documents.filter(col("lang").isNotNull()).select(
        "lang", text_bytes().alias("data")
    )
    longest_grams = _sum_counts(
        examples.mapInArrow(count_grams, "lang STRING, gram BIGINT, n BIGINT")
    )
    gram = col("gram")
    suffixes = [
        when(gram >= marker, gram % marker + marker)
        for marker in _LEADING_ONES[1 : max_order + 2].tolist()
    ]
    counts = _sum_counts(
        longest_grams.withColumn("gram", explode(array_compact(array(*suffixes))))
    )

    with staging_area(documents.sparkSession, "grams") as stage:
        counts = _with_backoff_probabilities(stage(counts), max_order)
        counts, n_grams, languages = materialize_with_metrics(
            counts, count("*"), collect_set("lang")
        )
    return LanguageModel(
        sorted(languages),
        counts,
        _build_block_filters(counts, n_grams, max_grams),
        max_order,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` with its ``code_bits`` and ``score``, the posterior probability under a uniform prior.

    Null texts and texts without letters get ``und``, a score of 0 and null bits, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Only ``text`` is read, rows are scored independently
    regardless of length, and there is no shuffle. Empty input gives empty output, and existing columns with the same
    names are overwritten. Each model block takes one pass over the rows; the block count affects results only
    through rounding.
    """
    languages = model.languages
    max_order = model.max_order
    tmp_col = unused_column_name(documents)

    def score_part(part_index: int, part: LanguageModel, df: DataFrame) -> DataFrame:
        trees = broadcast_model(df.sparkSession, part.trees)

        def sum_code_lengths(
            texts: pa.Array, subtotals: pa.Array | None = None
        ) -> np.ndarray:
            lengths = _code_lengths(texts, trees.value, languages, max_order)
            return (
                lengths
                if subtotals is None
                else lengths + subtotals.flatten().to_numpy().reshape(lengths.shape)
            )

        def update_subtotals(texts: pa.Array, *subtotals: pa.Array) -> pa.Array:
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(languages)
            return pa.ListArray.from_arrays(
                offsets, sum_code_lengths(texts, *subtotals).ravel()
            )

        def predict(
            texts: pa.Array, has_letter: pa.Array, *subtotals: pa.Array
        ) -> pa.Array:
            labels = np.array([*languages, UNDETERMINED])
            scorable = has_letter.to_numpy(zero_copy_only=False) & (len(labels) > 1)
            label_ids = np.full(len(texts), -1)
            score = np.zeros(len(texts))
            bits = np.zeros(len(texts))
            if scorable.any():
                lengths = sum_code_lengths(texts, *subtotals)[scorable]
                label_ids[scorable], bits[scorable] = lengths.argmin(
                    axis=1
                ), lengths.min(axis=1)
                score[scorable] = 1 / np.exp2(bits[scorable, None] - lengths).sum(
                    axis=1
                )
            columns = [
                pa.array(labels[label_ids]),
                pa.array(score),
                pa.array(bits, mask=~scorable),
            ]
            return pa.StructArray.from_arrays(
                columns, ["lang_pred", "score", "code_bits"]
            )

        acc_cols = [col(tmp_col)] if part_index else []
        if part_index < len(model.blocks) - 1:
            return df.withColumn(
                tmp_col,
                map_slices(update_subtotals, "ARRAY<DOUBLE>", text_bytes(), *acc_cols),
            )
        has_letter = coalesce(col("text").rlike(r"\p{L}"), lit(False))
        return with_struct_fields(
            df, map_slices(predict, _RESULT, text_bytes(), has_letter, *acc_cols)
        ).drop(tmp_col)

    passes = [
        partial(score_part, part_index, part)
        for part_index, part in enumerate(model.parts())
    ]
    return apply_staged_steps(documents, passes, "languages")


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _with_backoff_probabilities(counts: DataFrame, max_order: int) -> DataFrame:
    """Add the probability of each gram's last byte in the next shorter context. No shuffle key exceeds 256 rows."""
    gram = col("gram")
    context = shiftright("gram", 8)
    total = F.sum(col("n") + 1).over(Window.partitionBy("lang", context))
    backoff_probs = counts.select(
        "lang", gram.alias("shorter"), (col("n") / total).alias("shorter_chance")
    )
    suffixes = [
        when(context >= marker, gram % marker + marker)
        for marker in _LEADING_ONES[max_order::-1].tolist()
    ]
    joined = counts.withColumn("shorter", coalesce(*suffixes)).join(
        backoff_probs, ["lang", "shorter"], "left"
    )
    return joined.drop("shorter").fillna({"shorter_chance": 1 / 256})


def _build_block_filters(
    counts: DataFrame, n_grams: int, max_grams: int
) -> list[Column]:
    """Hash contexts into small buckets, greedily pack adjacent buckets into blocks, and return a filter per block."""
    if n_grams <= max_grams:
        return [lit(True)]
    n_buckets = _CELLS_PER_BLOCK * math.ceil(n_grams / max_grams)
    bucket = pmod(xxhash64(shiftright("gram", 8)), lit(n_buckets))
    block_starts, capacity = [], 0
    for bucket_id, size in sorted(counts.groupBy(bucket).count().collect()):
        if size > capacity:
            block_starts.append(bucket_id)
            capacity = max_grams
        capacity -= size
    return [
        bucket.between(start, stop - 1)
        for start, stop in pairwise([*block_starts, n_buckets])
    ]


def _code_lengths(
    texts: pa.Array,
    trees: Mapping[str, ContextTree],
    languages: Sequence[str],
    max_order: int,
) -> np.ndarray:
    lengths = np.zeros((len(texts), len(languages)))
    for grams, sizes in _iter_ngram_blocks(texts, max_order):
        distinct_grams, indices = _dictionary_encode(grams)
        nonempty_rows = np.flatnonzero(sizes)
        offsets = (np.cumsum(sizes) - sizes)[nonempty_rows]
        for column, lang in enumerate(languages):
            if lang in trees:
                lengths[nonempty_rows, column] += np.add.reduceat(
                    trees[lang].bits(distinct_grams)[indices], offsets
                )
    return lengths


def _iter_ngram_blocks(
    texts: pa.Array, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per block of bytes, the longest gram ending at each byte and the number of grams from each text."""
    data, offsets = flatten(texts)
    for start in range(0, len(data), BLOCK_BYTES):
        stop = min(start + BLOCK_BYTES, len(data))
        block = np.pad(
            data[max(start - max_order, 0) : stop], (max(max_order - start, 0), 0)
        )
        grams = np.ones(stop - start, np.int64)
        for shift in range(max_order + 1):
            grams <<= 8
            grams |= block[shift : shift + len(grams)]
        for order in range(max_order):
            positions = offsets[:-1] + order
            marker = _LEADING_ONES[order + 1]
            positions = (
                positions[
                    (start <= positions) & (positions < np.minimum(offsets[1:], stop))
                ]
                - start
            )
            grams[positions] = grams[positions] % marker + marker
        yield grams, np.diff(np.clip(offsets, start, stop))


def _dictionary_encode(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct grams and each input gram's index into them."""
    encoded = pa.array(grams).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _drop_oldest_byte(grams: np.ndarray) -> np.ndarray:
    """Return each gram without its oldest byte."""
    marker = _LEADING_ONES[np.searchsorted(_LEADING_ONES, grams, "right") - 2]
    return grams % marker + marker


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in ``sorted_values``, and the positions of those matches."""
    positions = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    found = sorted_values[positions] == queries
    return found, positions[found]
