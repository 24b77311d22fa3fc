"""Toxicity model training from labelled documents. All counts are aggregated in Spark over the full training set."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    length,
    lit,
    sha2,
    size,
    sqrt,
    try_divide,
    when,
)

from footfall.llm.corpus import text_bytes
from footfall.llm.lexicon import Lexicon, Term
from footfall.llm.staging import staging_area
from footfall.llm.tasks import map_texts, broadcast_model, iter_slices
from footfall.llm.toxicity import (
    PRIOR_CURVE,
    WORD,
    ToxicityModel,
    extract_features,
    normalize_word,
)
from footfall.operators.joins import lookup_join
from footfall.operators.ordering import top_per_group
from footfall.scratch import materialize

MAX_TERM_LETTERS = 40
STEM_LETTERS = range(3, 9)

# Minimum count and fraction of a term's documents that must be toxic. Its weight is based on the Wilson lower bound
# of that fraction at this z-score.
MIN_TOXIC_USES = 3
MIN_TOXIC_RATIO = 0.65
WILSON_Z = 1.0

# Minimum term lengths for matching at edit distances 1 and 2, and the weight multiplier applied per edit.
EDIT_LENGTH_THRESHOLDS = (4, 8)
EDIT_DISCOUNT = 0.8
MIN_WEIGHT = 0.4


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, seed_terms: Iterable[str] = ()
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    The lexicon contains ``seed_terms`` plus all words and stems strongly associated with toxic documents. Fuzzy
    matching of a term is restricted when its near spellings in the training data are not toxic. Null labels are
    ignored, conflicting labels resolve to toxic, and examples are deduplicated by text and label. If either class is
    missing, the model contains only the seed terms. Only the model is collected to the driver, including all terms
    and the full allowlist.
    """
    seeds = [
        Term(normalize_word(word), _edit_weights(word, 1.0)) for word in seed_terms
    ]
    with staging_area(documents.sparkSession, "toxicity") as stage:
        examples = stage(_build_training_examples(documents, labels))
        vocab = examples.mapInArrow(
            _count_words, "word STRING, n_toxic BIGINT, n BIGINT"
        )
        vocab = stage(
            vocab.groupBy("word").agg(
                F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n")
            )
        )
        base_rate = vocab.select(try_divide(F.sum("n_toxic"), F.sum("n"))).first()[0]
        if base_rate in (None, 0, 1):
            return ToxicityModel(seeds)
        terms, allowlist = _calibrate_fuzzy_matches(
            vocab, seeds + _learn_terms(vocab, base_rate), base_rate
        )
        return ToxicityModel(
            terms,
            allowlist,
            _fit_logistic_regression(examples, ToxicityModel(terms, allowlist)),
        )


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``data, toxic`` rows, deduplicated by full text and label."""
    targets = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    labelled = lookup_join(
        documents.select("doc_id", text_bytes().alias("data")),
        targets,
        ["doc_id"],
        "inner",
    )
    deduped = top_per_group(
        labelled.withColumn("digest", sha2("data", 256)),
        ["digest", "toxic"],
        ["doc_id"],
        1,
    )
    return deduped.select("data", "toxic")


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and total document frequency of each normalized word, per batch."""
    for batch in batches:
        n_toxic, n_all, normalized = Counter(), Counter(), {}
        for row in (
            row
            for row_slice in iter_slices(batch["data"])
            for row in batch[row_slice].to_pylist()
        ):
            raw_words = set(WORD.findall(row["data"].decode(errors="replace")))
            normalized.update(
                (word, normalize_word(word))
                for word in raw_words.difference(normalized)
            )
            words = set(map(normalized.__getitem__, raw_words))
            n_all.update(words)
            n_toxic.update(words if row["toxic"] else ())
        words = [word for word in n_all if len(word) <= MAX_TERM_LETTERS]
        counts = [
            pa.array([counter.get(word, 0) for word in words], pa.int64())
            for counter in (n_toxic, n_all)
        ]
        yield pa.record_batch(
            [pa.array(words, pa.string()), *counts], names=["word", "n_toxic", "n"]
        )


def _learn_terms(vocab: DataFrame, base_rate: float) -> list[Term]:
    """Select all words and stems that are predictive of toxicity.

    A stem's counts exclude the toxic uses of its most frequent toxic word, so one word alone cannot qualify it.
    """
    word = col("word")
    stems = array_compact(
        array(*[when(length(word) > n, word.substr(1, n)) for n in STEM_LETTERS])
    )
    adjusted_counts = [
        (F.sum(name) - F.max("n_toxic")).alias(name) for name in ("n_toxic", "n")
    ]
    stemmed = (
        vocab.withColumn("word", explode(stems)).groupBy("word").agg(*adjusted_counts)
    )
    candidates = vocab.withColumn("is_stem", lit(False)).unionByName(
        stemmed.withColumn("is_stem", lit(True))
    )

    lower_bound = _wilson_lower_bound(col("n_toxic"), col("n"))
    is_frequent = col("n_toxic") >= greatest(
        MIN_TOXIC_RATIO * col("n"), lit(MIN_TOXIC_USES)
    )
    weighted = candidates.filter(is_frequent).withColumn(
        "weight", (lower_bound - base_rate) / (1 - base_rate)
    )
    selected = weighted.filter(col("weight") >= 0.5).orderBy(
        desc("weight"), "word", "is_stem"
    )
    return [
        Term(
            row.word,
            (row.weight,) if row.is_stem else _edit_weights(row.word, row.weight),
            row.is_stem,
        )
        for row in selected.collect()
    ]


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    margin = WILSON_Z * sqrt(
        try_divide(successes.cast("double") * (trials - successes), trials)
        + WILSON_Z**2 / 4
    )
    return (successes + WILSON_Z**2 / 2 - margin) / (trials + WILSON_Z**2)


def _edit_weights(word: str, weight: float) -> tuple[float, ...]:
    max_edits = sum(len(word) >= min_length for min_length in EDIT_LENGTH_THRESHOLDS)
    return tuple(weight * EDIT_DISCOUNT**edits for edits in range(max_edits + 1))


def _calibrate_fuzzy_matches(
    vocab: DataFrame, terms: list[Term], base_rate: float
) -> tuple[list[Term], list[str]]:
    """Match the full vocabulary, allowlist the non-toxic matches, and calibrate per-edit weights on the rest."""
    lexicon_bc = broadcast_model(vocab.sparkSession, Lexicon(terms))

    def match_word(word: bytes) -> list[tuple[str, int]]:
        return [
            (term.spelling, edits)
            for term, edits in lexicon_bc.value.matches(word.decode())
        ]

    matches = map_texts(
        match_word, "ARRAY<STRUCT<term: STRING, edits: INT>>", text_bytes("word")
    )
    matched = materialize(
        vocab.withColumn(
            "matches", explode(F.filter(array(matches), lambda m: size(m) > 0))
        )
    )
    is_benign = col("n") - 2 * col("n_toxic") >= 2
    allowlist = matched.filter(is_benign).select("word")

    fuzzy_matches = matched.filter(~is_benign & (array_min("matches.edits") > 0))
    counts_df = (
        fuzzy_matches.select("n_toxic", "n", inline("matches"))
        .groupBy("term", "edits")
        .sum("n_toxic", "n")
    )
    match_counts = {
        (term, edits): (n_toxic, n) for term, edits, n_toxic, n in counts_df.collect()
    }

    def calibrate_weight(term: Term, edits: int) -> float:
        n_toxic, n = match_counts.get((term.spelling, edits), (0, 0))
        excess_toxic = (n_toxic - base_rate * n) / (1 - base_rate)
        return min((excess_toxic + term.weights[edits]) / (n + 1), term.weights[0])

    calibrated = []
    for term in terms:
        weights = (calibrate_weight(term, edits) for edits in range(len(term.weights)))
        calibrated.append(
            replace(
                term,
                weights=tuple(takewhile(lambda weight: weight >= MIN_WEIGHT, weights)),
            )
        )
    return calibrated, [row.word for row in allowlist.collect()]


def _fit_logistic_regression(examples: DataFrame, model: ToxicityModel) -> list[float]:
    """Fit a logistic regression regularized towards ``PRIOR_CURVE``.

    Features are rounded to bound the number of distinct rows collected to the driver.
    """
    model_bc = broadcast_model(examples.sparkSession, model)

    def featurize(text: bytes) -> list[float]:
        return [
            round(value, 1)
            for value in extract_features(
                *model_bc.value.read(text.decode(errors="replace"))
            )
        ]

    featurized = examples.select(
        map_texts(featurize, "ARRAY<DOUBLE>", col("data")).alias("features"), "toxic"
    )
    feature_counts = sorted(
        featurized.groupBy("features").agg(F.sum("toxic"), count("*")).collect()
    )
    x, n_toxic, n = map(np.array, zip(*feature_counts))

    # Böhning's fixed bound on the Hessian guarantees that every step improves the objective.
    coefs = prior = np.array(PRIOR_CURVE)
    step = np.linalg.inv(x.T * n @ x / 4 + np.eye(len(prior)))
    for _ in range(5_000):
        coefs = coefs + step @ (
            x.T @ (n_toxic - n * (0.5 + 0.5 * np.tanh(x @ coefs / 2))) - (coefs - prior)
        )
    return coefs.tolist()
