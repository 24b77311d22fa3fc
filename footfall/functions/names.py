"""Column expressions for batch ids, file names and titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    startswith,
    substring,
    substring_index,
    timestamp_add,
    translate,
    unix_seconds,
)


def to_utc_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC ``timestamp_ntz`` truncated to seconds, regardless of the session time zone."""
    return timestamp_add(
        "SECOND", unix_seconds(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def to_batch_id(timestamp: Column | str) -> Column:
    """Format a timestamp as a batch id: ``yyyyMMddHHmmss`` in UTC."""
    return translate(to_utc_seconds(timestamp).cast("string"), "-: ", "")


def batch_month(batch_id: Column | str = "batch_id") -> Column:
    """Return the ``yyyyMM`` prefix of a batch id."""
    return substring(batch_id, 1, 6)


def batch_day(batch_id: Column | str = "batch_id") -> Column:
    """Return the ``yyyyMMdd`` prefix of a batch id."""
    return substring(batch_id, 1, 8)


def object_key(batch_id: Column | str, file_name: Column | str) -> Column:
    """Build a file's object key within a zone: ``<batch_id>/<file_name>``."""
    return concat(batch_id, lit("/"), file_name)


def base_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def extract_title(path: Column | str) -> Column:
    """Return a file's base name up to the first dot. Percent-encoding is not decoded."""
    return substring_index(base_name(path), ".", 1)


def is_sidecar(file_name: Column | str) -> Column:
    """Check whether a base name is one of the ``._`` metadata files that macOS adds to archives."""
    return startswith(file_name, lit("._"))
