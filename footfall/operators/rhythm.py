"""Rhythm metrics for whole stress strings and scanned lines.

The stress string operators expect ``doc_id`` and ``stress`` columns, and never shuffle the strings.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    posexplode,
    position,
    regexp_count,
    regexp_extract_all,
    repeat,
    sqrt,
    struct,
    try_divide,
    when,
)

from footfall.functions.meter import (
    BARRIER,
    FEET,
    Patterns,
    normalize_secondary_stress,
    count_matches,
    stress_ngrams,
    rate_columns,
)
from footfall.functions.text import LINE_MARKER, is_full_match
from footfall.scratch import materialize_with_metrics

# Feet that a whole line can be built from; a line of spondees has no meter.
LINE_FEET = ("anapest", "dactyl", "iamb", "trochee")


def compute_match_rates(silver: DataFrame, pattern: str) -> DataFrame:
    """Count the regex matches in each stress string, returning ``n_matches`` and ``rate``."""
    n_matches = count_matches("stress", pattern)
    return silver.select(
        "doc_id",
        n_matches.alias("n_matches"),
        try_divide(n_matches, F.length("stress")).alias("rate"),
    )


def compute_profiles(silver: DataFrame, patterns: Patterns = FEET) -> DataFrame:
    """Compute one rate column per pattern, counting each pattern independently."""
    return silver.select("doc_id", *rate_columns("stress", patterns))


def compute_rolling_profiles(
    silver: DataFrame, width: int = 200, step: int = 100, patterns: Patterns = FEET
) -> DataFrame:
    """Compute a profile for each sliding window of ``width`` characters, advancing by ``step``.

    Stops at the first window that reaches the end. A regex lookahead extracts all windows in one pass,
    whereas ``substring`` would rescan the string from the start for each one.
    """
    if width < 1 or step < 1:
        raise ValueError("width and step must be at least 1")
    windows = regexp_extract_all(
        "stress", lit(f"(?s)(?=(.{{1,{width}}})).{{1,{step}}}"), 1
    )
    n_windows = 1 + ceil(greatest(F.length("stress") - width, lit(0)) / step).cast(
        "int"
    )
    exploded = silver.select(
        "doc_id",
        posexplode(F.slice(windows, 1, n_windows)).alias("stretch_no", "stretch"),
    )
    return exploded.select(
        "doc_id",
        "stretch_no",
        F.length("stretch").alias("n_chars"),
        *rate_columns("stretch", patterns),
    )


def find_longest_runs(silver: DataFrame) -> DataFrame:
    """Find the longest consecutive run of each foot that occurs, earliest on ties: ``foot, n_feet, start_pos``."""
    # Among repetitions of one foot, the lexicographic maximum is also the longest.
    runs = [
        struct(
            lit(name).alias("foot"),
            lit(len(foot)).alias("syllables"),
            array_max(regexp_extract_all("stress", lit(f"(?:{foot})++"), 0)).alias(
                "run"
            ),
        )
        for name, foot in FEET.items()
    ]
    return (
        silver.select("doc_id", "stress", inline(array(*runs)))
        .filter(col("run").isNotNull())
        .select(
            "doc_id",
            "foot",
            (F.length("run") / col("syllables")).cast("int").alias("n_feet"),
            position("run", "stress").alias("start_pos"),
        )
    )


def compute_regularity(silver: DataFrame) -> DataFrame:
    """Compute beat counts and the mean and standard deviation of the unstressed gaps between beats."""
    # Integer sums are exact, so equal gaps give a standard deviation of exactly zero.
    zero = lit(0).cast("bigint")
    moments = aggregate(
        regexp_extract_all("stress", lit("[12](0*+)(?=[12])"), 1),
        struct(zero.alias("n"), zero.alias("sum"), zero.alias("squares")),
        lambda acc, gap: struct(
            (acc["n"] + 1).alias("n"),
            (acc["sum"] + octet_length(gap)).alias("sum"),
            (
                acc["squares"] + octet_length(gap).cast("bigint") * octet_length(gap)
            ).alias("squares"),
        ),
    )
    n_beats = count_matches("stress", "1") + count_matches("stress", "2")
    stats = silver.select(
        "doc_id",
        (n_beats + count_matches("stress", "0")).alias("n_syllables"),
        n_beats.alias("n_beats"),
        moments.alias("gaps"),
    )
    n, gap_sum, sum_squares = (
        col("gaps")[name].cast("decimal(19, 0)") for name in ("n", "sum", "squares")
    )
    return stats.select(
        "doc_id",
        "n_syllables",
        "n_beats",
        col("gaps.n").alias("n_gaps"),
        try_divide("gaps.sum", "gaps.n").alias("mean_gap"),
        try_divide(sqrt(n * sum_squares - gap_sum * gap_sum), "gaps.n").alias(
            "gap_deviation"
        ),
    )


def compute_ngram_shares(silver: DataFrame, group_col: str, size: int = 4) -> DataFrame:
    """Count each group's stress n-grams of ``size`` syllables, with their ``share`` and ``lift`` over the corpus."""
    n = col("n_occurrences")
    grouped = _count_ngrams(silver, size, group_col).groupBy(group_col, "gram")
    counts = grouped.agg(
        F.sum("count").alias("n_occurrences"), F.count("*").alias("n_docs")
    )
    counts, corpus_total = materialize_with_metrics(counts, F.sum(n))
    # Each group has at most 3**size rows, as does the table of corpus counts.
    corpus_counts = counts.groupBy("gram").agg(F.sum(n).alias("n_overall"))
    return (
        counts.withColumn("share", n / F.sum(n).over(Window.partitionBy(group_col)))
        .join(corpus_counts, "gram")
        .withColumn("lift", col("share") / (col("n_overall") / corpus_total))
        .select(group_col, "gram", "n_occurrences", "n_docs", "share", "lift")
    )


def build_ngram_features(silver: DataFrame, size: int = 3) -> DataFrame:
    """Build ``features`` from the share of each possible n-gram of ``size`` syllables, omitting texts with none."""
    vocabulary = ["".join(digits) for digits in product("012", repeat=size)]
    count = col("count")
    shares = [
        F.sum(when(col("gram") == ngram, count).otherwise(0)) / F.sum(count)
        for ngram in vocabulary
    ]
    return (
        _count_ngrams(silver, size)
        .groupBy("doc_id")
        .agg(array(*shares).alias("features"))
    )


def audit_silver(silver: DataFrame) -> DataFrame:
    """Run data quality checks, returning one row per document and ``problem`` with its row count as ``n_copies``.

    Checks run map-side, so only their results are shuffled.
    """
    n_markers = regexp_count("text", lit(f"(?<![^ ]){LINE_MARKER}(?![^ ])"))
    checks = {
        "empty_stress": col("stress") == "",
        "bad_stress": col("stress").rlike(f"[^012{BARRIER}]"),
        "bad_text": ~is_full_match("text", "[a-z' ]+")
        | concat(lit(" "), "text", lit(" ")).contains("  "),
        "missing_barriers": count_matches("stress", BARRIER) < n_markers,
    }
    check_results = (
        silver.groupBy(
            "doc_id",
            "batch_id",
            *[failed.alias(name) for name, failed in checks.items()],
        )
        .agg(F.count("*").alias("n_copies"))
        .withColumn("repeated", col("n_copies") > 1)
    )
    return (
        check_results.unpivot(
            ["doc_id", "batch_id", "n_copies"],
            ["repeated", *checks],
            "problem",
            "failed",
        )
        .filter("failed")
        .select("doc_id", "problem", "batch_id", "n_copies")
    )


def filter_matching_lines(lines: DataFrame, pattern: str) -> DataFrame:
    """Keep the scanned lines whose whole stress string matches a regular expression."""
    return lines.filter(is_full_match("stress", pattern)).drop("n_unresolved")


def find_dominant_meter(lines: DataFrame) -> DataFrame:
    """Find each document's most frequent regular meter, as ``foot`` and ``n_feet``, and its ``share`` of lines.

    A line is regular if it repeats one foot at least twice, optionally followed by a partial foot.
    """
    length = F.length("stress")

    def match_meter(name: str) -> Column:
        foot = FEET[name]
        n_feet = (length / len(foot)).cast("int")
        is_regular = (n_feet >= 2) & repeat(lit(foot), n_feet + 1).startswith(
            normalize_secondary_stress("stress")
        )
        return when(is_regular, struct(lit(name).alias("foot"), n_feet.alias("n_feet")))

    meter_counts = (
        lines.select("doc_id", coalesce(*map(match_meter, LINE_FEET)).alias("meter"))
        .groupBy("doc_id", "meter.foot", "meter.n_feet")
        .count()
    )
    sort_key = struct((-col("count")).alias("minus_lines"), "foot", "n_feet")
    return (
        meter_counts.groupBy("doc_id")
        .agg(
            F.sum("count").alias("n_lines"),
            F.min(when(col("foot").isNotNull(), sort_key)).alias("best"),
        )
        .select(
            "doc_id",
            "n_lines",
            "best.foot",
            "best.n_feet",
            coalesce(-col("best.minus_lines") / col("n_lines"), lit(0.0)).alias(
                "share"
            ),
        )
    )


def _count_ngrams(silver: DataFrame, size: int, *extra_cols: str) -> DataFrame:
    ngrams = silver.select(
        "doc_id", *extra_cols, explode(stress_ngrams("stress", size)).alias("gram")
    )
    return ngrams.groupBy(ngrams.columns).count()
