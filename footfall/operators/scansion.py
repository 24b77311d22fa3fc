"""Tokenize documents, look up token stresses, and build silver and gold rows.

*Documents* have a ``text`` column and a key, ``doc_id`` by default, and are deduplicated on that key.
Deduplication is the only shuffle: tokens stay in the same partition as their document.
When tokens are re-aggregated, the partition count is derived from the text size so that they fit in task memory,
and duplicates that would overload a partition are dropped before that shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    isnull,
    lit,
    octet_length,
    posexplode,
    rand,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from footfall.functions.meter import BARRIER, FEET, Patterns, pattern_rate, rate_columns
from footfall.functions.names import extract_title
from footfall.functions.text import (
    LINE_MARKER,
    MARKER_TOKEN,
    strip_edge_apostrophes,
    split_lines,
    tokenize_normalized,
    tokens_of,
)
from footfall.functions.vectors import manhattan
from footfall.operators.dictionary import WRITTEN_FORMS, index_by_bare_word, entries
from footfall.operators.joins import (
    SLOT_BYTES,
    SizedDataFrame,
    get_broadcast_threshold,
    lookup_join,
    materialize_with_size,
)
from footfall.session import estimate_input_bytes, repartition_if_small

DOCUMENT_KEY = ("doc_id",)
TOKENS_PER_CHUNK = 4096

# Limit the text per task: Spark sorts tokens to group them, and token rows are about 40x the size of their text.
TASK_TEXT_SETTING = "spark.footfall.taskTextBytes"
DEFAULT_TASK_TEXT_BYTES = 2 << 20

# Approximate number of rows sampled per task's worth of text, weighted by size, to detect heavily duplicated keys.
SAMPLES_PER_TASK = 16

# SQL expression per rule, returning a token's stress or null. The first non-null result is used.
RESOLUTION_RULES = {
    "marker": f"if(word = '{LINE_MARKER}', '{BARRIER}', NULL)",
    "exact": "CASE "
    + " ".join(
        f"WHEN {condition} THEN {form}" for form, condition in WRITTEN_FORMS.items()
    )
    + " END",
    "bare": "plain",
    "guess": "guess",
    "unresolved": f"'{BARRIER}'",
}

Tokenizer = Callable[[DataFrame], DataFrame]
Partitioner = Callable[[DataFrame, int], DataFrame]


def tokenize(
    documents: DataFrame, key: Sequence[str] = DOCUMENT_KEY, line_barriers: bool = True
) -> DataFrame:
    """Return one row per token: 0-based ``pos``, ``raw`` as written and ``word`` without edge apostrophes."""
    return explode_tokens(
        documents.dropDuplicates(list(key)), tokens_of("text", line_barriers)
    )


def explode_tokens(df: DataFrame, tokens: Column) -> DataFrame:
    """Explode ``tokens`` into one row each, replacing the ``text`` column with ``pos``, ``raw`` and ``word``."""
    other_cols = [name for name in df.columns if name != "text"]
    exploded = df.select(*other_cols, posexplode(tokens).alias("pos", "raw"))
    return exploded.withColumn("word", strip_edge_apostrophes(col("raw")))


def prepare_dictionary(dictionary: DataFrame, documents: DataFrame) -> SizedDataFrame:
    """Prune, index and materialize the dictionary for reuse across lookups of these documents' tokens."""

    def tokenizer(df: DataFrame) -> DataFrame:
        return explode_tokens(
            repartition_if_small(df.select("text")), tokens_of("text")
        )

    return materialize_with_size(
        index_by_bare_word(_prune_dictionary(dictionary, documents, tokenizer))
    )


def add_guesses(dictionary: SizedDataFrame, guesses: SizedDataFrame) -> SizedDataFrame:
    """Merge ``word, stress`` guesses into a prepared dictionary. The size is an upper bound, to avoid another pass."""
    bare_guesses = guesses.rows.filter(
        col("word") == strip_edge_apostrophes(col("word"))
    )
    new_entries = bare_guesses.select("word", col("stress").alias("guess")).dropna()
    stress_aggs = [F.min(name).alias(name) for name in (*WRITTEN_FORMS, "guess")]
    merged = (
        dictionary.rows.unionByName(new_entries, allowMissingColumns=True)
        .groupBy("word")
        .agg(*stress_aggs)
    )
    null_slot_bytes = SLOT_BYTES * len(WRITTEN_FORMS) * guesses.n_rows
    return SizedDataFrame(
        merged,
        dictionary.n_bytes + guesses.n_bytes + null_slot_bytes,
        dictionary.n_rows + guesses.n_rows,
    )


def look_up_tokens(
    documents: DataFrame,
    dictionary: DataFrame | SizedDataFrame,
    tokenizer: Tokenizer = tokenize,
    partition_key: Sequence[str] = (),
    partitioner: Partitioner | None = None,
) -> DataFrame:
    """Return the documents' tokens with their ``stress`` and the matching rule, ``resolved_by``.

    The rule is ``marker`` for a line break, ``exact`` for a match on ``raw``, ``bare`` for a match on ``word``,
    ``guess`` or ``unresolved``. Pass the document key as ``partition_key`` if the tokens will be grouped by it.
    ``partitioner`` may then return the same tokens, split by that key into a given number of partitions, in a form
    that is cheap to read twice, as the join to a large dictionary requires.
    To share a dictionary across lookups, pass the result of :func:`prepare_dictionary` for these documents.
    """
    if not isinstance(dictionary, SizedDataFrame):
        dictionary = index_by_bare_word(
            _prune_dictionary(dictionary, documents, tokenizer)
        )
    joined = _join_words(documents, tokenizer, dictionary, partition_key, partitioner)
    when_clauses = " ".join(
        f"WHEN {stress} IS NOT NULL THEN '{rule}'"
        for rule, stress in RESOLUTION_RULES.items()
    )
    return joined.selectExpr(
        "*",
        f"coalesce({', '.join(RESOLUTION_RULES.values())}) AS stress",
        f"CASE {when_clauses} END AS resolved_by",
    ).drop(*WRITTEN_FORMS, "guess")


def to_silver(
    documents: DataFrame,
    dictionary: DataFrame | SizedDataFrame,
    key: Sequence[str] = DOCUMENT_KEY,
    line_barriers: bool = True,
    piece: Column | None = None,
) -> DataFrame:
    """Return each document with its cleaned ``text``, ``stress`` string and guessed token count, ``n_guessed``.

    Other columns pass through. Documents without tokens are dropped. ``piece`` is an optional expression over a
    looked-up token that replaces the token's stress in the string.
    """

    def tokenizer(df: DataFrame) -> DataFrame:
        return _explode_with_header(
            df.dropDuplicates(list(key)), tokens_of("text", line_barriers), key
        )

    def partitioner(df: DataFrame, n_partitions: int) -> DataFrame:
        cleaned = _clean_and_deduplicate(
            df, key, array_join(tokens_of("text", line_barriers), " "), n_partitions
        )
        return _explode_with_header(cleaned, _split_on_spaces(col("text")), key)

    assembled = _assemble_stress(
        look_up_tokens(documents, dictionary, tokenizer, key, partitioner),
        key,
        piece,
        n_guessed="guess",
    )
    return assembled.select(*key, "heading.*", "stress", "n_guessed")


def to_lines(
    documents: DataFrame,
    dictionary: DataFrame,
    key: Sequence[str] = DOCUMENT_KEY,
    piece: Column | None = None,
) -> DataFrame:
    """Return one row per line with tokens: 1-based ``line_no``, ``line_text``, ``stress`` and ``n_unresolved``.

    Lines cannot be recovered from a stored stress string, which encodes unresolved words and line breaks identically.
    """
    line_key = [*key, "index"]

    def tokenizer(df: DataFrame) -> DataFrame:
        lines = df.dropDuplicates(list(key)).select(
            *key, posexplode(split_lines("text")).alias("index", "text")
        )
        return _explode_with_header(lines, tokenize_normalized("text"), line_key)

    def partitioner(df: DataFrame, n_partitions: int) -> DataFrame:
        multiline_text = regexp_replace(
            array_join(tokens_of("text"), " "), f" ?{MARKER_TOKEN} ?", "\n"
        )
        cleaned = _clean_and_deduplicate(
            df.select(*key, "text"), key, multiline_text, n_partitions
        )
        lines = cleaned.select(
            *key, posexplode(split("text", "\n")).alias("index", "text")
        )
        return _explode_with_header(lines, _split_on_spaces(col("text")), line_key)

    tokens = look_up_tokens(documents, dictionary, tokenizer, key, partitioner)
    return _assemble_stress(tokens, line_key, piece, n_unresolved="unresolved").select(
        *key,
        (col("index") + 1).alias("line_no"),
        col("heading.text").alias("line_text"),
        "stress",
        col("n_unresolved").cast("int"),
    )


def sanitize_brackets(piece: Column | str) -> Column:
    """Replace any angle brackets in a stress fragment with barriers."""
    return translate(piece, "<>", 2 * BARRIER)


def wrap_in_brackets(piece: Column | str) -> Column:
    """Wrap a stress fragment in angle brackets so that it can be located in the assembled string."""
    return concat(lit("<"), sanitize_brackets(piece), lit(">"))


def strip_brackets(stress: Column | str) -> Column:
    """Remove angle brackets from a stress string, keeping their contents."""
    return replace(replace(stress, lit("<")), lit(">"))


def compute_guess_sensitivity(
    documents: DataFrame, dictionary: DataFrame, key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Return ``n_guessed`` and ``shift`` for each document.

    ``shift`` is the Manhattan distance between its profile with guesses and with those tokens left unresolved.
    """
    piece = when(col("resolved_by") == "guess", wrap_in_brackets("stress")).otherwise(
        sanitize_brackets("stress")
    )
    silver = to_silver(documents.select(*key, "text"), dictionary, key, piece=piece)
    variants = {
        "aided": strip_brackets("stress"),
        "unaided": regexp_replace("stress", "<[^>]*+>", BARRIER),
    }
    shift = manhattan(
        *[
            [pattern_rate(variant, foot) for foot in FEET.values()]
            for variant in variants
        ]
    )
    return silver.withColumns(variants).select(*key, "n_guessed", shift.alias("shift"))


def rescan(
    silver: DataFrame, dictionary: DataFrame, key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Return each silver row's key and ``stress``, recomputed from its cleaned text with the current dictionary."""

    def tokenizer(df: DataFrame) -> DataFrame:
        words = posexplode(split("text", " ")).alias("pos", "word")
        return df.dropDuplicates(list(key)).select(
            *key, words, lit(None).cast("string").alias("heading")
        )

    words = _join_words(
        silver, tokenizer, entries(dictionary).select("word", "stress"), key
    )
    # Empty tokens add no stress, but are retained so that texts without words still appear in the result.
    stress = coalesce(
        when(col("word") == "", ""),
        expr(RESOLUTION_RULES["marker"]),
        "stress",
        lit(BARRIER),
    )
    return _assemble_stress(words, key, stress).drop("heading")


def to_gold(
    silver: DataFrame, key: Sequence[str] = DOCUMENT_KEY, patterns: Patterns = FEET
) -> DataFrame:
    """Return the profile of each silver row: its key, ``batch_id``, ``title`` and one rate per pattern."""
    title = extract_title("file_path").alias("title")
    return silver.select(*key, "batch_id", title, *rate_columns("stress", patterns))


def _clean_and_deduplicate(
    documents: DataFrame, key: Sequence[str], cleaned_text: Column, n_partitions: int
) -> DataFrame:
    """Replace ``text`` with ``cleaned_text``, then repartition and deduplicate by ``key``.

    Cleaning runs before the shuffle so that both branches of a large lookup join reuse the result.
    """
    return (
        repartition_if_small(documents)
        .withColumn("text", cleaned_text)
        .repartition(n_partitions, *key)
        .dropDuplicates(list(key))
    )


def _split_on_spaces(text: Column) -> Column:
    """Split ``text`` on single spaces, or return null if it is empty."""
    return when(text != "", split(text, " "))


def _total_text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def _plan_text_partitions(
    documents: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the documents with hot keys deduplicated, and a partition count that bounds the text per task.

    The count is a multiple of the core count. Spark would derive it from compressed shuffle bytes, which do not
    reflect the number of tokens. Duplicates always hash to the same partition, so keys with enough duplicates to fill
    one are deduplicated before repartitioning. The sampling that detects them only affects where duplicates are
    dropped, never the result.
    """
    spark = documents.sparkSession
    n_cores = max(2, spark.sparkContext.defaultParallelism)
    bytes_per_task = int(
        spark.conf.get(TASK_TEXT_SETTING, str(DEFAULT_TASK_TEXT_BYTES))
    )
    text_bytes = octet_length("text")
    key_hash = xxhash64(*key)
    is_sampled = rand(0) * bytes_per_task / SAMPLES_PER_TASK < text_bytes
    row_sizes = documents.select(
        text_bytes.alias("size"), when(is_sampled, key_hash).alias("id")
    )
    key_stats = row_sizes.groupBy("id").agg(
        F.sum("size").alias("size"), count("*").alias("draws")
    )
    hot_keys_agg = collect_list(when(col("draws") >= SAMPLES_PER_TASK, col("id")))
    n_bytes, hot_key_hashes = key_stats.agg(F.sum("size"), hot_keys_agg).first()
    if hot_key_hashes:
        is_hot_key = key_hash.isin(hot_key_hashes)
        documents = documents.filter(~is_hot_key).unionByName(
            documents.filter(is_hot_key).dropDuplicates(list(key))
        )
    return documents, n_cores * max(
        1, ceil((n_bytes or 0) / (n_cores * bytes_per_task))
    )


def _prune_dictionary(
    dictionary: DataFrame, documents: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Filter the dictionary to the documents' words, to keep small batches cheap.

    Only applies if the dictionary is too large to broadcast and larger than the documents.
    """
    dictionary_bytes = estimate_input_bytes(dictionary)
    if dictionary_bytes <= get_broadcast_threshold(documents.sparkSession):
        return dictionary
    # Also check the actual text size, because Spark assumes that an input it cannot estimate is huge.
    if dictionary_bytes <= estimate_input_bytes(
        documents
    ) and dictionary_bytes <= _total_text_bytes(documents):
        return dictionary
    word_forms = (
        tokenizer(documents)
        .select(explode(array("raw", "word")).alias("word"))
        .distinct()
    )
    return lookup_join(dictionary, word_forms, ["word"], "inner")


def _join_words(
    documents: DataFrame,
    tokenizer: Tokenizer,
    lookup_table: DataFrame | SizedDataFrame,
    partition_key: Sequence[str],
    partitioner: Partitioner | None = None,
) -> DataFrame:
    """Left join tokens to a lookup table on ``word``. Samples documents, not tokens, to find hot keys cheaply."""

    def sample_tokens(fraction: float) -> DataFrame:
        return tokenizer(documents.sample(fraction, 0))

    if not partition_key:
        return lookup_join(
            tokenizer(documents), lookup_table, ["word"], "left", sample_tokens
        )
    documents, n_partitions = _plan_text_partitions(documents, partition_key)
    tokens = tokenizer(documents.repartition(n_partitions, *partition_key))
    token_factory = partitioner and partial(partitioner, documents, n_partitions)
    return lookup_join(
        tokens,
        lookup_table,
        ["word"],
        "left",
        sample_tokens,
        partition_key,
        token_factory,
        n_partitions,
    )


def _explode_with_header(
    df: DataFrame, tokens: Column, key: Sequence[str]
) -> DataFrame:
    """Explode each text that has tokens into a header row followed by one row per token.

    The header's ``heading`` struct holds the cleaned ``text`` and the passthrough columns, so token rows repeat only
    the key and the text need not be rebuilt from them. The lookup treats the header row as a line marker.
    """
    tokens_with_header = when(
        size("text") > 0, concat(array(array_join("text", " ")), "text")
    )
    passthrough_cols = [name for name in df.columns if name not in (*key, "text")]
    is_header, word = col("pos") == 0, col("word")
    return explode_tokens(df.withColumn("text", tokens), tokens_with_header).select(
        *key,
        "pos",
        *[
            when(is_header, LINE_MARKER).otherwise(col(name)).alias(name)
            for name in ("raw", "word")
        ],
        when(is_header, struct(*passthrough_cols, word.alias("text"))).alias("heading"),
    )


def _assemble_stress(
    tokens: DataFrame, key: Sequence[str], piece: Column | None, **rules_to_count: str
) -> DataFrame:
    """Return one row per key with its ``heading`` and its tokens' ``stress`` (or ``piece``) joined in ``pos`` order.

    ``rules_to_count`` maps an output column to the resolution rule whose tokens it counts. Tokens are concatenated
    in fixed-size chunks first, so the collected token lists stay bounded regardless of document length.
    """

    def concat_fragments(df: DataFrame, *group_cols: Column | str) -> DataFrame:
        sorted_fragments = sort_array(collect_list(struct("pos", "stress")))
        return df.groupBy(*group_cols).agg(
            array_join(sorted_fragments["stress"], "").alias("stress"),
            # Unlike first(), collect_list() does not copy the buffered text for every subsequent row.
            get(collect_list("heading"), 0).alias("heading"),
            *[F.sum(name).alias(name) for name in rules_to_count],
        )

    rule_flags = {
        name: (col("resolved_by") == rule).cast("int")
        for name, rule in rules_to_count.items()
    }
    token_stress = when(isnull("heading"), col("stress") if piece is None else piece)
    fragments = tokens.withColumns({"stress": token_stress, **rule_flags})
    chunks = concat_fragments(
        fragments, *key, expr(f"pos div {TOKENS_PER_CHUNK}").alias("passage")
    )
    return concat_fragments(chunks.withColumnRenamed("passage", "pos"), *key)
