"""Extract readable text from HTML, preserving line breaks."""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, btrim, lit, make_valid_utf8, regexp_replace

# Elements whose content is excluded from the extracted text, and tags that start a new line.
RAW_TEXT_ELEMENTS = "script|style"
BOILERPLATE_TAGS = ("head", "nav", "footer")
LINE_BREAKING_TAGS = frozenset("br p div li article h1 h2 h3 h4 h5 h6".split())

# From the HTML standard: elements allowed in <head>, and void elements (no end tag).
HEAD_ELEMENTS = frozenset("base link meta noscript template title".split())
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Possessive quantifiers prevent backtracking and stack overflows on long pages.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = "(?is)" + "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        rf"<({RAW_TEXT_ELEMENTS})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1(?=[\s/>])[^>]*+>|\z)",
        r"<[!?][^>]*+>",
        rf"(</?[a-z][^\s/>]*+){_ATTRIBUTES}(>)",
        r"(<(?:[!?]|/?[a-z])[^>]*+\z)",
    ]
)
_BARE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)>", re.ASCII)
_LONG_NUMBER = re.compile("&#([0-9]{9,})")


def _simplify_markup(page: Column | str) -> Column:
    """Strip comments, scripts, styles, declarations and attributes.

    A single left-to-right pass ensures that tag-like text inside them is never parsed as a tag.
    An unterminated tag or declaration is kept as text and consumed in one match.
    """
    return regexp_replace(page, _MARKUP, "$2$3$4")


def _extract_text(page: str) -> str:
    """Extract non-boilerplate text from simplified HTML, emitting a newline for each line-breaking tag.

    An end tag closes the innermost matching open element and its descendants. An unclosed ``<head>`` ends
    at the first element or text that is not allowed inside it.
    """
    parts = _BARE_TAG.split(page)
    head_is_closed = "</head>" in page.lower().partition("<body>")[0]
    text_parts = parts[:1]
    stack = []
    open_counts = Counter()

    def close_element(tag: str) -> None:
        closed_tag = None
        while open_counts[tag] and closed_tag != tag:
            open_counts[closed_tag := stack.pop()] -= 1

    for slash, tag, text in zip(parts[1::3], map(str.lower, parts[2::3]), parts[3::3]):
        in_unclosed_head = not head_is_closed and stack[-1:] == ["head"]
        if slash:
            close_element(tag)
        else:
            if tag == "body" or (in_unclosed_head and tag not in HEAD_ELEMENTS):
                close_element("head")
            if tag not in VOID_ELEMENTS:
                stack.append(tag)
                open_counts[tag] += 1
        if not head_is_closed and stack[-1:] == ["head"] and text.strip():
            close_element("head")
        if not any(map(open_counts.get, BOILERPLATE_TAGS)):
            text_parts.append("\n" + text if tag in LINE_BREAKING_TAGS else text)
    return decode_references("".join(text_parts))


def decode_references(text: str) -> str:
    """Decode HTML character references once, truncating long numeric ones to stay within Python's int parsing limit."""
    return html.unescape(
        _LONG_NUMBER.sub(lambda match: "&#" + (match[1].lstrip("0")[:8] or "0"), text)
    )


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [page and _extract_text(page) for page in pages.to_pylist()], pa.string()
    )


def html_to_text(page: Column | str) -> Column:
    """Convert HTML to trimmed, non-empty lines joined by newlines. Null input returns null.

    The markup is first reduced to bare tags in the JVM. A Python UDF then tracks nesting and decodes all character
    references.
    """
    simplified = regexp_replace(
        _simplify_markup(make_valid_utf8(page)), r"[\r\n\t]", " "
    )
    decoded = arrow_udf(_extract_text_batch, "string")(simplified)
    normalized = regexp_replace(decoded, r"[ \u00a0]{2,}|\u00a0", " ")
    return btrim(regexp_replace(normalized, " ?\n[ \n]*", "\n"), lit(" \n"))
