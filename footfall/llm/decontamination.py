"""Benchmark decontamination using an Aho-Corasick automaton built from all windows of all benchmark items.

A *word* is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A *window* is a fixed-size
word n-gram of an item, or the entire item if it is shorter. Each word is encoded as two symbols, so the automaton
has two states per word, matches only on word boundaries, and reports matches as word indices.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import partial
from itertools import repeat

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, octet_length, pmod

from footfall.llm.corpus import text_bytes
from footfall.llm.staging import materialize
from footfall.llm.tasks import map_texts, broadcast_model, with_struct_fields
from footfall.scratch import new_scratch_path, materialize_with_metrics

WINDOW_WORDS = 10
MAX_AUTOMATON_BYTES = 256 << 20
STATE_BYTES = 56

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL_BYTES = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_OOV_WORD = "\x01\x01"
_SPANS = (
    "ARRAY<STRUCT<first_word: BIGINT, n_words: BIGINT, start: BIGINT, stop: BIGINT>>"
)


class BenchmarkAutomaton:
    """Finds all occurrences of all benchmark windows in one pass over a text."""

    def __init__(self, windows: Iterable[tuple[bytes, str | None]]) -> None:
        """Build the automaton from ``(window, item_id)`` pairs, where each window is its space-joined words."""
        item_ids_by_window: dict[bytes, list[str | None]] = {}
        for window, item_id in windows:
            item_ids_by_window.setdefault(window, []).append(item_id)
        self.item_ids = list(item_ids_by_window.values())

        vocabulary = dict.fromkeys(
            word for window in item_ids_by_window for word in window.split()
        )
        base = math.isqrt(len(vocabulary)) + 1
        self.symbols = {
            word: chr(2 + i // base) + chr(2 + base + i % base)
            for i, word in enumerate(vocabulary)
        }
        self.automaton = ahocorasick.Automaton()
        for window_id, words in enumerate(map(bytes.split, item_ids_by_window)):
            self.automaton.add_word(self._spell(words), (window_id, len(words)))
        self.automaton.make_automaton()

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Return the word range of every match and the ids of the matched benchmark items."""
        ranges, window_ids = [], set()
        for end_index, (window_id, n_words) in (
            self.automaton.iter(self._spell(words)) if self.symbols else ()
        ):
            stop = end_index // 2 + 1
            ranges.append((stop - n_words, stop))
            window_ids.add(window_id)
        return ranges, {
            item_id for window_id in window_ids for item_id in self.item_ids[window_id]
        } - {None}

    def _spell(self, words: list[bytes]) -> str:
        return "".join(map(self.symbols.get, words, repeat(_OOV_WORD)))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Iterable[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (the number of words covered by a matched window), ``item_ids`` and ``hit_spans``.

    ``benchmark`` has an ``item_id`` and the text columns in ``fields``, such as a question and an answer. ``item_ids``
    holds the distinct matched ids, sorted as strings; items with a null id count toward hits but are not listed.
    ``hit_spans`` are the maximal runs of matched words, with ``start`` and ``stop`` as character offsets into the
    original text. Null or empty texts and items have no words, and an empty benchmark matches nothing. Each row is
    scanned independently, regardless of length. Empty input produces empty output, and the new columns replace any
    existing columns of the same name.

    Documents are scanned without a shuffle. The automaton size is estimated up front; if it would exceed
    ``max_automaton_bytes``, the benchmark is sharded across several automata that run sequentially and produce the
    same result.
    """
    spark = documents.sparkSession
    size_estimate = F.sum(octet_length("window") + 2 * window_words * STATE_BYTES)
    windows, n_bytes = materialize_with_metrics(
        _build_benchmark_windows(benchmark, fields, window_words), size_estimate
    )
    n_shards = max(1, math.ceil((n_bytes or 0) / max_automaton_bytes))

    result_schema = (
        f"n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, hit_spans {_SPANS}"
    )
    prior_columns = []
    for shard in range(n_shards):
        if shard:
            documents = materialize(documents, new_scratch_path(spark, "scanned"))
            prior_columns = ["item_ids", "hit_spans"]
        shard_table = windows.filter(
            pmod(F.hash("window", "item_id"), lit(n_shards)) == shard
        ).toArrow()
        automaton = broadcast_model(
            spark,
            BenchmarkAutomaton(
                zip(
                    shard_table["window"].to_pylist(),
                    shard_table["item_id"].to_pylist(),
                )
            ),
        )
        scan_result = map_texts(
            partial(_scan_text, automaton),
            result_schema,
            text_bytes(),
            *map(col, prior_columns),
        )
        documents = with_struct_fields(documents, scan_result)
    return documents


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL_BYTES).split()


def _build_benchmark_windows(
    benchmark: DataFrame, fields: Iterable[str], window_words: int
) -> DataFrame:
    def extract_windows(text: bytes) -> list[bytes]:
        words = _split_words(text)
        n_windows = max(len(words) - window_words + 1, 1) if words else 0
        return [
            b" ".join(words[start : start + window_words]) for start in range(n_windows)
        ]

    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    return texts.select(
        explode(map_texts(extract_windows, "ARRAY<BINARY>", text_bytes())).alias(
            "window"
        ),
        "item_id",
    ).distinct()


def _scan_text(
    automaton: Broadcast,
    text: bytes,
    item_ids: Iterable[str] = (),
    spans: Iterable[dict] = (),
) -> tuple:
    """Scan one text and merge its matches with those from previous benchmark shards."""
    words = _split_words(text)
    ranges, matched_ids = automaton.value.scan(words)
    ranges += [
        (span["first_word"], span["first_word"] + span["n_words"]) for span in spans
    ]
    merged_ranges = []
    for start, stop in sorted(ranges):
        if merged_ranges and start <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], stop)
        else:
            merged_ranges.append([start, stop])

    char_offsets = (
        [match.span() for match in _WORD.finditer(text.decode(errors="replace"))]
        if merged_ranges
        else []
    )
    hits = [
        (start, stop - start, char_offsets[start][0], char_offsets[stop - 1][1])
        for start, stop in merged_ranges
    ]
    return (
        len(words),
        sum(stop - start for start, stop in merged_ranges),
        sorted(matched_ids.union(item_ids)),
        hits,
    )
