"""Parse and validate texts from a JSON Lines feed."""

from __future__ import annotations

import json
import re
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    when,
    xxhash64,
)

from footfall.functions.text import is_full_match

# A valid record is a single JSON object in which each of these fields is a string.
RECORD_FIELDS = ("name", "text")

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
JSON_WHITESPACE = r"[ \t\r\n]*+"

_PARSE_RESULT_FIELDS = ("status", *RECORD_FIELDS)
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|([][{}])')


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding ``status`` (``ok``, ``blank``, ``bad_json`` or ``bad_fields``), ``name`` and ``text``.

    Spark's JSON parser is too lenient in two ways. It coerces numbers to strings, so the fields are
    read as variants and type-checked. It also ignores anything after the first value, so the line is
    wrapped in an array that ends with a sentinel: the line is exactly one value only if the sentinel is
    the second element. The sentinel is the line's own hash, which the line cannot contain.

    The parser also rejects valid JSON with very long numbers or keys, deep nesting or duplicate keys. Only the
    rejected lines are reparsed in Python.
    """
    sentinel = xxhash64("line").cast("string")
    wrapped_json = concat(
        lit('{"values":['), "line", lit(',{"name":"'), sentinel, lit('"}]}')
    )
    fields_ddl = ", ".join(f"{name}: VARIANT" for name in RECORD_FIELDS)
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"}
    parsed = from_json(
        wrapped_json, f"values ARRAY<STRUCT<{fields_ddl}>>, corrupt STRING", options
    )

    record = get("parsed.values", 0)
    next_record = get("parsed.values", 1)
    is_object = (
        col("parsed.corrupt").isNull()
        & col("line").rlike(rf"\A{JSON_WHITESPACE}\{{")
        & (next_record["name"].cast("string") == sentinel)
    )
    field_types = array(*[schema_of_variant(record[name]) for name in RECORD_FIELDS])
    status = (
        when(col("line").isNull() | is_full_match("line", JSON_WHITESPACE), "blank")
        .when(
            is_object
            & (field_types == array_repeat(lit("STRING"), len(RECORD_FIELDS))),
            "ok",
        )
        .when(is_object, "bad_fields")
        .otherwise("bad_json")
    )
    field_values = [
        when(col("status") == "ok", record[name].cast("string")).alias(name)
        for name in RECORD_FIELDS
    ]
    reparse_udf = arrow_udf(
        _reparse_lines, ", ".join(f"{name} STRING" for name in _PARSE_RESULT_FIELDS)
    )
    parse_result = coalesce(
        reparse_udf(when(col("status") == "bad_json", col("line"))),
        struct("status", *field_values),
    )
    parsed_df = lines.withColumn("parsed", parsed).withColumn("status", status)
    return parsed_df.withColumns(
        {name: parse_result[name] for name in _PARSE_RESULT_FIELDS}
    ).drop("parsed")


def _reparse_lines(lines: pa.Array) -> pa.Array:
    results = [
        line and _reparse_line(line.decode(errors="replace"))
        for line in lines.cast(pa.large_binary()).to_pylist()
    ]
    return pa.array(
        results, pa.struct(dict.fromkeys(_PARSE_RESULT_FIELDS, pa.string()))
    )


def _reparse_line(line: str) -> dict[str, str] | None:
    """Return a line's status and fields, or None if it is not a single JSON object. Lone surrogates become ``?``."""
    try:
        record = _parse_top_level(line)
    except (ValueError, RecursionError):
        return None
    if not isinstance(record, dict):
        return None
    if not all(isinstance(record.get(name), str) for name in RECORD_FIELDS):
        return {"status": "bad_fields"}
    return {"status": "ok"} | {
        name: record[name].encode(errors="replace").decode() for name in RECORD_FIELDS
    }


def _parse_top_level(line: str) -> object:
    """Parse a JSON line, validating each nested container and replacing it with null to avoid the recursion limit."""
    decoder = json.JSONDecoder(parse_int=len, parse_float=len, parse_constant=int)
    stack, start = [[]], 0
    for token in _STRING_OR_BRACKET.finditer(line):
        if token[1] in ("[", "{"):
            stack[-1].append(line[start : token.start()])
            stack.append([])
            start = token.start()
        elif token[1] and len(stack) > 2:
            decoder.decode("".join([*stack.pop(), line[start : token.end()]]))
            stack[-1].append(" null ")
            start = token.end()
    return decoder.decode("".join(chain(*stack, [line[start:]])))
