"""Text normalization and tokenization for dictionary lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    translate,
    when,
)

# Sentinel token for a line break in cleaned text. It is part of the silver format.
LINE_MARKER = "nnn"

# Tokenization patterns. A token is a run of a-z and apostrophes, without a trailing 's.
TOKEN = "[a-z']+"
NOT_TOKEN = "[^a-z']"
POSSESSIVE = "'s(?![a-z])"
EDGE_APOSTROPHE = "'(?:(?<![a-z']')(?=[a-z])|(?<=[a-z]')(?![a-z']))"
MARKER_TOKEN = f"(?<![a-z'])'?{LINE_MARKER}'?(?![a-z'])"
VOWEL_GROUP = "[aeiouy]+"


def mark_lines(text: Column | str) -> Column:
    """Lowercase the text and replace each newline with ``LINE_MARKER``."""
    return lower(replace(text, lit("\n"), lit(f" {LINE_MARKER} ")))


def split_separators(text: Column | str) -> Column:
    """Replace carriage returns, tabs and hyphens with spaces, splitting compound words."""
    return translate(text, "\r\t-", "   ")


def replace_non_token_chars(text: Column | str) -> Column:
    """Replace each non-token character in lowercase text with a space."""
    return regexp_replace(text, NOT_TOKEN, " ")


def drop_possessives(text: Column | str) -> Column:
    """Remove each ``'s`` not followed by a letter from lowercase text, since it adds no syllable."""
    return regexp_replace(text, POSSESSIVE, "")


def clean_text(text: Column | str) -> Column:
    """Apply all cleaning steps and collapse repeated spaces. The result is not trimmed."""
    return regexp_replace(drop_possessives(mark_lines(text)), f"{NOT_TOKEN}+", " ")


def tokenize_normalized(normalized_text: Column | str) -> Column:
    """Tokenize text that is already lowercased and stripped of possessives."""
    return regexp_extract_all(normalized_text, lit(TOKEN), 0)


def tokens_of(text: Column | str, line_barriers: bool = True) -> Column:
    """Tokenize raw text in reading order. If ``line_barriers`` is false, line breaks are treated as spaces."""
    return tokenize_normalized(
        drop_possessives(mark_lines(text) if line_barriers else lower(text))
    )


def split_lines(text: Column | str) -> Column:
    """Normalize raw text and split it on line markers, ready for :func:`tokenize_normalized`."""
    return split(drop_possessives(mark_lines(text)), MARKER_TOKEN)


def strip_edge_apostrophes(token: Column) -> Column:
    """Strip a leading and trailing single quote from a token, or from each of several space-separated tokens."""
    return when(
        token.contains("'"), regexp_replace(token, EDGE_APOSTROPHE, "")
    ).otherwise(token)


def count_vowel_groups(word: Column | str) -> Column:
    """Count groups of consecutive vowels as a rough estimate of the syllable count."""
    return regexp_count(word, lit(VOWEL_GROUP))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the regex matches the entire text."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8. Invalid bytes become U+FFFD, which separates words like any other non-letter."""
    return make_valid_utf8(content.cast("string"))
