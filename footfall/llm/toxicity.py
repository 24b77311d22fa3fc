"""Toxicity scoring based on fuzzy lexicon matching and the context of each hit.

Words are matched against the lexicon trie with Levenshtein automata. A hit is down-weighted if its context shows that
it is quoted or reported speech, and up-weighted if it is directed at someone. A logistic regression converts a text's
weighted hits to a probability. ``footfall.llm.toxicity_training`` learns the lexicon and coefficients from labels.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.llm.corpus import text_bytes
from footfall.llm.lexicon import Lexicon, Term
from footfall.llm.tasks import map_texts, broadcast_model, with_struct_fields

THRESHOLD = 0.3
CONTEXT_WORDS = 5
CONTEXT_CHARS = 200
CACHED_WORDS = 400_000

# Weight multipliers for a hit inside quotation marks, near a reporting word, and near a word of direct address.
QUOTED, REPORTED, ADDRESSED = 0.1, 0.3, 2.0

# Cue words for reported speech or mentions, and for direct address, in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    """called calling calls insult phrase quote quoted said says slur term word words wrote
    nannte sagte schrieb wort zitat appelé citation dit mot écrit cita dijo escribió llamó palabra""".split()
)
ADDRESSING_WORDS = frozenset(
    "you your yourself dich dir du euch toi tu vous eres tú usted".split()
)

# Prior intercept and feature coefficients, under which a single unadjusted hit makes a short text toxic.
PRIOR_CURVE = (-4.0, 2.5, 1.5)

HITS = "ARRAY<STRUCT<start: INT, stop: INT, term: STRING, edits: INT, weight: DOUBLE>>"
WORD = re.compile(r"\w++(?:[@$*!]++\w++)*+")

_LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
_STRETCHED = re.compile(r"(.)\1\1+")
_SENTENCE_END = re.compile(r"[.!?…]\s|\n\s*\n")
_QUOTATION = re.compile(
    r"""
    "[^"\n]{0,300}" | “[^”\n]{0,300}” | „[^“\n]{0,300}“ | «[^»\n]{0,300}» | ‘[^’\n]{0,300}’
    | '(?<!\w')(?:[^'\n]|'\b){0,300}'(?!\w) | ^>.*
    """,
    re.VERBOSE | re.MULTILINE,
)


class TermHit(NamedTuple):
    """An exact or fuzzy match of a term, with its character offsets and context-adjusted weight."""

    start: int
    stop: int
    term: str
    edits: int
    weight: float


def normalize_word(word: str) -> str:
    """Lowercase a word, map leetspeak digits and symbols to letters, and cap runs of a character at two."""
    if not word.isalpha() and not word.isdigit():
        word = word.translate(_LOOKALIKES)
    return _STRETCHED.sub(r"\1\1", word.lower())


class _BestMatchCache(dict):
    """Lazily populated cache of each word's best match as ``(weight, term, edits)``, or None if it has no match."""

    def __init__(self, lexicon: Lexicon, allowlist: frozenset[str]) -> None:
        super().__init__()
        self.lexicon, self.harmless = lexicon, allowlist

    def __missing__(self, word: str) -> tuple[float, str, int] | None:
        if len(self) >= CACHED_WORDS:
            self.clear()
        normalized, best = normalize_word(word), None
        if normalized not in self.harmless and (
            matches := self.lexicon.matches(normalized)
        ):
            best = max(
                (term.weights[edits], term.spelling, edits) for term, edits in matches
            )
        self[word] = best
        return best


class ToxicityModel:
    """Lexicon terms, an allowlist of harmless look-alikes, and logistic coefficients for ``extract_features``."""

    def __init__(
        self,
        terms: Iterable[Term],
        allowlist: Iterable[str] = (),
        coefficients: Sequence[float] = PRIOR_CURVE,
    ) -> None:
        self.terms = list(terms)
        self.harmless = frozenset(allowlist)
        self.curve = tuple(coefficients)
        self._best = _BestMatchCache(Lexicon(self.terms), self.harmless)

    def read(self, text: str) -> tuple[list[TermHit], int]:
        """Return all hits in ``text`` and its word count."""
        words = WORD.findall(text)
        matches = list(map(self._best.__getitem__, words))
        if not any(matches):
            return [], len(words)

        quote_offsets = [
            offset
            for quotation in _QUOTATION.finditer(text)
            for offset in quotation.span()
        ]
        hits = []
        for match, token in zip(matches, WORD.finditer(text)):
            if match:
                weight, term, edits = match
                window = context_window(text, *token.span())
                is_quoted = bisect_right(quote_offsets, token.start()) % 2 == 1
                hits.append(
                    TermHit(
                        *token.span(),
                        term,
                        edits,
                        weight * context_factor(window, is_quoted),
                    )
                )
        return hits, len(words)

    def score(self, text: str) -> tuple[float, list[TermHit]]:
        """Return the probability that ``text`` is toxic and the hits that contributed to it."""
        hits, n_words = self.read(text)
        return (
            0.5
            + 0.5
            * math.tanh(math.sumprod(self.curve, extract_features(hits, n_words)) / 2),
            hits,
        )


def context_window(text: str, start: int, stop: int) -> list[str]:
    """Return the nearest words on either side of a span, within the same sentence."""
    before = _SENTENCE_END.split(text[max(start - CONTEXT_CHARS, 0) : start])[-1]
    after = _SENTENCE_END.split(text[stop : stop + CONTEXT_CHARS], maxsplit=1)[0]
    return WORD.findall(before)[-CONTEXT_WORDS:] + WORD.findall(after)[:CONTEXT_WORDS]


def context_factor(window: Iterable[str], is_quoted: bool) -> float:
    """Return a hit's weight multiplier: lower if it is quoted or reported, otherwise higher if directed at someone."""
    words = {word.lower() for word in window}
    mention_factor = (QUOTED if is_quoted else 1.0) * (
        REPORTED if words & REPORTING_WORDS else 1.0
    )
    return (
        ADDRESSED
        if mention_factor == 1 and words & ADDRESSING_WORDS
        else mention_factor
    )


def extract_features(
    hits: Iterable[TermHit], n_words: int
) -> tuple[float, float, float]:
    """Return the intercept term and the log-scaled total weight and density of the hits."""
    total_weight = sum(hit.weight for hit in hits)
    return (
        1.0,
        math.log1p(total_weight),
        math.log1p(100 * total_weight / (n_words + 50)),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1), ``hits`` and ``predicted`` (1 if ``score >= threshold``, else 0).

    Null or empty text gets the same score as text without hits. Only ``text`` is read, and each row is scored
    independently regardless of length, with no shuffle. Empty input yields empty output. Existing columns with the
    same names are overwritten.
    """
    model_bc = broadcast_model(documents.sparkSession, model)
    result_type = f"score DOUBLE, hits {HITS}"
    scored = map_texts(
        lambda text: model_bc.value.score(text.decode(errors="replace")),
        result_type,
        text_bytes(),
    )
    return with_struct_fields(documents, scored).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )
