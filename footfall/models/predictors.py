"""Adapters for using custom stress predictors in jobs.

A *predictor* takes a DataFrame with one row per ``word`` and returns the same rows with a ``stress``
column, which is null where there is no prediction. The built-in stress and phoneme models implement
this interface through their ``predict`` methods.
"""

from __future__ import annotations

import re
import shlex
import subprocess
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from footfall.operators.dictionary import entries
from footfall.session import get_shuffle_partitions

Predictor = Callable[[DataFrame], DataFrame]
Phonemizer = Callable[[str], Iterable[str]]
Predictions = dict[str, str | None]


def from_predictions(predictions: DataFrame) -> Predictor:
    """Create a predictor from precomputed ``word, stress`` rows, using the minimum value for duplicate words."""
    lookup = entries(predictions).select("word", "stress")
    return lambda words: words.join(lookup, "word", "left")


def from_function(load_phonemizer: Callable[[], Phonemizer]) -> Predictor:
    """Create a predictor from a Python function that maps a word to its phonemes.

    ``load_phonemizer`` returns that function. It runs once per non-empty task, so it may load a large model.
    If the function raises on a word, that word gets a null prediction and the others are unaffected.
    """

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phonemizer = None
        try:
            for batch in batches:
                phonemizer = phonemizer or load_phonemizer()
                stresses = [
                    _stress_or_none(phonemizer, word)
                    for word in batch["word"].to_pylist()
                ]
                yield batch.append_column("stress", pa.array(stresses, pa.string()))
        finally:
            if hasattr(phonemizer, "close"):
                phonemizer.close()

    return _make_distributed_predictor(predict_batches)


def from_program(
    command: str | Sequence[str], timeout: float | None = 3600.0
) -> Predictor:
    """Create a predictor from an external program, which must be available on every executor.

    The program is started once per task. It reads one word per line from stdin and writes ``word,answer`` lines to
    stdout at any point, where the answer is stress digits or phonemes. Skipped words get a null prediction, and other
    lines are ignored as log output. If the program fails or exceeds ``timeout`` seconds, its partial results are kept
    and the remaining words are retried in smaller batches, until only the words that cause failures lack a prediction.
    """
    command = shlex.split(command) if isinstance(command, str) else list(command)

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        stresses = _run_program_with_retries(
            command,
            [word for batch in batches for word in batch["word"].to_pylist()],
            timeout,
        )
        for batch in batches:
            yield batch.append_column(
                "stress",
                pa.array(map(stresses.get, batch["word"].to_pylist()), pa.string()),
            )

    return _make_distributed_predictor(predict_batches)


def _make_distributed_predictor(
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> Predictor:
    def predict(words: DataFrame) -> DataFrame:
        repartitioned = words.repartition(
            get_shuffle_partitions(words.sparkSession), "word"
        )
        return repartitioned.mapInArrow(
            func, StructType(list(words.schema)).add("stress", "string")
        )

    return predict


def _run_program_with_retries(
    command: list[str], words: list[str], timeout: float | None
) -> Predictions:
    """Run the program, retrying after each failure until only words that fail in isolation remain.

    A program that streams its output will have failed on the first unprocessed word, so moving that word to the end
    lets one retry process the rest. If that retry returns nothing, any word could be the cause, so the batch is bisected.
    """
    stresses, pending = {}, [words] if words else []
    while pending:
        batch = pending.pop()
        results, succeeded = _run_program(command, batch, timeout)
        stresses |= results
        remaining = [word for word in batch if word not in results]
        if succeeded or (stresses and remaining in ([], batch[-1:])):
            continue
        if len(batch) > 1 and (results or batch is words):
            pending.append(remaining[1:] + remaining[:1])
        elif len(batch) == len(words) and not _run_program(command, [], timeout)[1]:
            raise RuntimeError(f"{shlex.join(command)} fails even without any word")
        elif midpoint := len(remaining) // 2:
            pending += [remaining[midpoint:], remaining[:midpoint]]
    return stresses


def _run_program(
    command: list[str], words: list[str], timeout: float | None
) -> tuple[Predictions, bool]:
    """Run the program once and return the stress of each word it outputs (None if rejected) and a success flag."""
    stdin_bytes = "".join(f"{word}\n" for word in words).encode()
    try:
        process = subprocess.run(
            command,
            input=stdin_bytes,
            stdout=subprocess.PIPE,
            timeout=timeout,
            check=False,
        )
        output, succeeded = process.stdout, process.returncode == 0
    except subprocess.TimeoutExpired as exc:
        output, succeeded = exc.stdout or b"", False
    lines = output.decode(errors="replace").split("\n")
    requested = set(words)
    stresses = {}
    for word, *fields in (
        line.rstrip().split(",") for line in (lines if succeeded else lines[:-1])
    ):
        if word in requested and stresses.get(word) is None:
            stresses[word] = (
                re.sub("[^012]", "", fields[0]) if len(fields) == 1 else None
            )
    return stresses, succeeded


def _stress_or_none(phonemizer: Phonemizer, word: str) -> str | None:
    try:
        return re.sub("[^012]", "", "".join(phonemizer(word)))
    except Exception:
        return None
