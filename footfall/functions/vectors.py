"""Distance metrics for rate vectors represented as lists of columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sqrt

from footfall.functions.meter import FEET

# Decimal places used to compare distances, so that floating-point noise does not break ties.
DECIMALS = 9

Vector = Sequence[Column | float]


def get_rate_columns(prefix: str = "") -> list[Column]:
    """Return the five rate columns, optionally qualified by a struct or alias prefix such as ``"a."``."""
    return [col(prefix + foot) for foot in FEET]


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum the columns from left to right."""
    return reduce(operator.add, terms)


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison is enough."""
    return F.abs(value) < float("inf")


def manhattan(a: Vector, b: Vector) -> Column:
    """Return the Manhattan (L1) distance."""
    return sum_columns(F.abs(x - y) for x, y in zip(a, b, strict=True))


def squared_euclidean(a: Vector, b: Vector) -> Column:
    """Return the squared Euclidean distance."""
    differences = [x - y for x, y in zip(a, b, strict=True)]
    return sum_columns(difference * difference for difference in differences)


def euclidean(a: Vector, b: Vector) -> Column:
    """Return the Euclidean (L2) distance."""
    return sqrt(squared_euclidean(a, b))


def distance_columns(a: Vector, b: Vector) -> list[Column]:
    """Return the ``manhattan`` and ``euclidean`` distance columns."""
    return [manhattan(a, b).alias("manhattan"), euclidean(a, b).alias("euclidean")]


def round_distance(distance: Column | str) -> Column:
    """Round a distance half up to ``DECIMALS`` places, for sorting and radius comparisons."""
    return floor(F.abs(distance) * 10.0**DECIMALS + 0.5) / 10.0**DECIMALS
