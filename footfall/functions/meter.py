"""Column expressions for building stress strings and counting metrical feet.

A stress string has one character per syllable: ``0`` for unstressed, ``1`` for primary and ``2`` for
secondary stress. ``9`` is a barrier that marks a line break or a word with unknown stress.
Leading zeros are significant, so a stress string must never be cast to a numeric type.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_divide,
)

BARRIER = "9"
SYLLABLES = "[012]*"

# The five feet in a profile, in the order used by gold columns and feature vectors.
FEET = {
    "spondee": "11",
    "dactyl": "100",
    "anapest": "001",
    "trochee": "10",
    "iamb": "01",
}

# All two- and three-syllable feet.
CLASSICAL_FEET = {
    "pyrrhic": "00",
    "iamb": "01",
    "trochee": "10",
    "spondee": "11",
    "tribrach": "000",
    "anapest": "001",
    "amphibrach": "010",
    "bacchius": "011",
    "dactyl": "100",
    "cretic": "101",
    "antibacchius": "110",
    "molossus": "111",
}

Patterns = Mapping[str, str] | Iterable[str]


def count_matches(stress: Column | str, pattern: str) -> Column:
    """Count non-overlapping regex matches from left to right.

    Digit-only patterns are counted by removing them and comparing lengths, which avoids a regex and a match array.
    """
    if pattern.isascii() and pattern.isdigit():
        removed_bytes = octet_length(stress) - octet_length(
            replace(stress, lit(pattern))
        )
        return (removed_bytes / len(pattern)).cast("bigint")
    return regexp_count(stress, lit(pattern)).cast("bigint")


def pattern_rate(stress: Column | str, pattern: str) -> Column:
    """Return matches per character of the stress string, including barriers, or null if it is empty."""
    return try_divide(count_matches(stress, pattern), length(stress))


def rate_columns(stress: Column | str, patterns: Patterns = FEET) -> list[Column]:
    """Return one rate column per pattern, named after its mapping key or, for a plain list, the pattern itself."""
    patterns_by_name = (
        patterns
        if isinstance(patterns, Mapping)
        else {pattern: pattern for pattern in patterns}
    )
    return [
        pattern_rate(stress, pattern).alias(name)
        for name, pattern in patterns_by_name.items()
    ]


def stress_ngrams(stress: Column | str, size: int) -> Column:
    """Extract all overlapping n-grams of ``size`` syllables that do not cross a barrier."""
    return regexp_extract_all(stress, lit(f"(?=([012]{{{size}}}))"), 1)


def normalize_secondary_stress(stress: Column | str) -> Column:
    """Replace secondary stress with primary stress."""
    return replace(stress, lit("2"), lit("1"))


def extract_stress(phonemes: Column | str) -> Column:
    """Extract the stress digits from the vowels in a phoneme array, such as ``AH0`` or ``OW1``."""
    return regexp_replace(array_join(phonemes, ""), "[^012]", "")
