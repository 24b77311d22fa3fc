"""Line deduplication with a fixed-depth template tree, based on the Drain log parser (He, Zhu, Zheng and Lyu, 2017).

Lines are split on whitespace, and tokens containing a digit are masked as variables to give the line's *shape*. Each
line is routed to a leaf by its token count and leading tokens. Within a leaf, tokens that differ between similar lines
are also masked, giving the line's template. Drain processes lines sequentially; this version aggregates counts, so the
result is independent of row order and no leaf has to fit in a single task. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    isnull,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from footfall.llm.corpus import (
    document_key,
    unused_column_name,
    join_document_attributes,
)
from footfall.llm.skew import salted_join
from footfall.llm.staging import Materializer, staging_area
from footfall.operators.joins import lookup_join
from footfall.scratch import materialize

VARIABLE = "<*>"
LEADING_TOKENS = 2
SIMILARITY = 0.7
MIN_DOCUMENTS = 5
# A template with this many constant tokens rarely recurs by chance, so two unrelated documents are enough to flag it.
LONG_TOKENS = 6


def find_recurring_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    leading_tokens: int = LEADING_TOKENS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Return ``document, line_no, template, n_documents, is_first`` for each line with a recurring template.

    A template recurs if it appears in at least ``min_documents`` documents, or if it has at least ``LONG_TOKENS``
    constant tokens and appears in two unrelated documents. Documents are related (exact or near duplicates) if each
    contains at least half of the other's word trigrams.

    Lines are split on line feeds and numbered from 0; blank lines have no template. ``similarity`` is the minimum
    fraction of a line's tokens left unchanged. ``document`` is the row key, so duplicate rows are counted and listed
    once. ``is_first`` flags lines from the template's first document and its exact duplicates.
    """
    with staging_area(documents.sparkSession, "templates") as stage:
        return materialize(
            _find_recurring_lines(
                documents, min_documents, leading_tokens, similarity, stage
            )
        )


def drop_recurring_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    leading_tokens: int = LEADING_TOKENS,
    similarity: float = SIMILARITY,
    keep_first: bool = False,
) -> DataFrame:
    """Remove the lines identified by ``find_recurring_lines`` from ``text``.

    Adds ``dropped_lines`` (the removed line numbers) and ``n_lines`` (the original line count), overwriting existing
    columns with those names.

    ``keep_first`` retains each template in its first document, so heavily duplicated content is not lost entirely.
    Identical texts always give identical output, so downstream deduplication still matches them. All other lines,
    including blank ones, are unchanged. Null text stays null and has no lines, and a text with every line removed
    becomes empty. Duplicate rows count as one document, and empty input gives empty output.
    """
    with staging_area(documents.sparkSession, "templates") as stage:
        recurring = _find_recurring_lines(
            documents, min_documents, leading_tokens, similarity, stage
        )
        lines_to_drop = recurring.filter(~col("is_first")) if keep_first else recurring
        line_numbers = array_sort(collect_list("line_no")).alias("dropped_lines")
        drops = materialize(lines_to_drop.groupBy("document").agg(line_numbers))

    tmp_col = unused_column_name(documents)
    lines = col(tmp_col)
    dropped = col("dropped_lines")
    retained_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), dropped), lambda i: lines[i]
    )
    output_columns = {
        "text": when(dropped.isNull(), col("text")).otherwise(
            array_join(retained_lines, "\n")
        ),
        "dropped_lines": coalesce(dropped, array()),
        "n_lines": when(col("text") != "", size(lines)).otherwise(0),
    }
    return (
        join_document_attributes(documents, drops)
        .withColumn(tmp_col, split("text", "\n"))
        .withColumns(output_columns)
        .drop(tmp_col)
    )


def _find_recurring_lines(
    documents: DataFrame,
    min_documents: int,
    leading_tokens: int,
    similarity: float,
    stage: Materializer,
) -> DataFrame:
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    lines = _assign_lines_to_leaves(documents, leading_tokens)
    # Templates never span leaves, so prune leaves with too few lines to contain a recurring one.
    min_documents_if_long = min(min_documents, 2)
    min_lines = when(col("is_long"), min_documents_if_long).otherwise(min_documents)
    candidate_leaves = (
        lines.groupBy("leaf", "is_long")
        .count()
        .filter(col("count") >= min_lines)
        .select("leaf")
    )
    candidates = stage(
        lookup_join(lines.drop("is_long"), candidate_leaves, ["leaf"], "inner")
    )

    shapes = (
        candidates.filter(col("shape") != "")
        .groupBy("leaf", "shape")
        .agg(count("*").alias("n_rows"))
    )
    templates = stage(
        _mine_templates(shapes, similarity, stage).withColumn(
            "template_id", xxhash64("template")
        )
    )
    parsed = candidates.select(
        "document", "line_no", "leaf", xxhash64("shape").alias("shape_id")
    )
    parsed = stage(
        salted_join(parsed, templates.drop("template"), ["leaf", "shape_id"])
        .drop("shape_id")
        .distinct()
    )

    key_cols = ["leaf", "template_id"]
    by_template = parsed.groupBy(*key_cols, "document").count().groupBy(key_cols)
    stats = by_template.agg(count("*"), F.min("document"), F.sum("count")).toDF(
        *key_cols, "n_documents", "first", "n_rows"
    )
    template_texts = templates.select(*key_cols, "template").distinct()
    shared = stage(
        stats.filter(col("n_documents") >= min_documents_if_long).join(
            template_texts, key_cols
        )
    )
    is_frequent = col("n_documents") >= min_documents
    rare = shared.filter(
        ~is_frequent
        & (size(array_remove(split("template", " "), VARIABLE)) >= LONG_TOKENS)
    )
    reused_keys = _find_templates_in_unrelated_documents(
        salted_join(parsed, rare.select(*key_cols, "n_rows"), key_cols),
        key_cols,
        documents,
        stage,
    )
    recurring_templates = stage(
        shared.filter(is_frequent).unionByName(
            rare.join(reused_keys, key_cols, "left_semi")
        )
    )
    recurring = salted_join(parsed, recurring_templates, key_cols)
    is_first = (col("document.check") == col("first.check")).alias("is_first")
    return recurring.select("document", "line_no", "template", "n_documents", is_first)


def _find_templates_in_unrelated_documents(
    occurrences: DataFrame,
    key_cols: list[str],
    documents: DataFrame,
    stage: Materializer,
) -> DataFrame:
    """Return the ``key_cols`` of templates that appear in two unrelated documents.

    Each input template appears in few documents, so the pairwise comparison stays small.
    """
    checksums = occurrences.groupBy(key_cols).agg(
        collect_set("document.check").alias("checks")
    )
    pairs = checksums.withColumn("one", explode("checks")).withColumn(
        "other", explode("checks")
    )
    pairs = stage(pairs.filter(col("one") < col("other")).drop("checks"))

    lookup_keys = pairs.select(explode(array("one", "other")).alias("check")).distinct()
    texts = lookup_join(
        documents.select(document_key()["check"].alias("check"), "text"),
        lookup_keys,
        ["check"],
        "inner",
    ).distinct()
    words = texts.select(
        "check", explode_outer(array(split(lower("text"), r"\s+"))).alias("words")
    )
    hashes = transform(
        "words",
        lambda word, i: xxhash64(word, get("words", i + 1), get("words", i + 2)),
    )
    trigrams = stage(words.select("check", array_distinct(hashes).alias("triples")))

    doc_pairs = pairs.select("one", "other").distinct()
    doc_pairs = doc_pairs.join(trigrams.toDF("one", "ones"), "one").join(
        trigrams.toDF("other", "others"), "other"
    )
    sizes = size("ones"), size("others")
    min_overlap = greatest(*sizes) / 2
    unrelated = doc_pairs.filter(
        (least(*sizes) < min_overlap)
        | (size(array_intersect("ones", "others")) < min_overlap)
    )
    return pairs.join(unrelated, ["one", "other"], "left_semi").select(key_cols)


def _assign_lines_to_leaves(documents: DataFrame, leading_tokens: int) -> DataFrame:
    """Return ``document, line_no, shape, leaf, is_long`` for each line.

    Exploding single-element arrays prevents Spark from re-evaluating an expression at every reference.
    """
    keyed = documents.select(
        document_key().alias("document"), split("text", "\n").alias("lines")
    )
    lines = keyed.select("document", posexplode("lines").alias("line_no", "line"))
    shapes = lines.select(
        "document",
        "line_no",
        explode_outer(array(_mask_variable_tokens(col("line")))).alias("shape"),
    )
    n_spaces = octet_length("shape") - octet_length(replace("shape", lit(" ")))
    leaf = xxhash64(n_spaces, substring_index("shape", " ", leading_tokens))
    return shapes.withColumn("leaf", explode_outer(array(leaf))).withColumn(
        "is_long", n_spaces + 1 >= LONG_TOKENS
    )


def _mask_variable_tokens(line: Column) -> Column:
    """Collapse whitespace and mask tokens containing a digit, skipping the masking if every token has one."""
    normalized = trim(regexp_replace(line, r"\s+", " "))
    masked = regexp_replace(normalized, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", VARIABLE)
    is_plain = ~line.rlike(r"[0-9\t\x0B\f\r]") & ~line.contains("  ")
    return (
        when(is_plain, trim(line))
        .when(line.rlike(r"(?<!\S)[^\s0-9]++(?!\S)"), masked)
        .otherwise(normalized)
    )


def _mine_templates(
    shapes: DataFrame, similarity: float, stage: Materializer
) -> DataFrame:
    """Return ``leaf, shape_id, n_rows, template`` for each distinct shape.

    A token's support is the number of shapes in the leaf that have it at the same position. The top ``similarity``
    fraction of a shape's tokens by support are constant. Tokens with at most half their minimum support are masked.
    """
    shapes = stage(shapes.withColumn("shape_id", xxhash64("shape")))
    fields = shapes.withColumn("tokens", split("shape", " ")).select(
        "leaf", "shape_id", posexplode("tokens")
    )
    fields = fields.select(
        "shape_id",
        col("pos").alias("place"),
        xxhash64("leaf", "pos", "col").alias("field"),
    )
    shared_fields = stage(
        fields.groupBy("field")
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    field_support = salted_join(
        fields, shared_fields.withColumn("support", col("n_rows")), ["field"]
    )
    by_shape = field_support.repartition("shape_id").groupBy("shape_id")
    shapes = shapes.join(
        by_shape.agg(collect_list(struct("place", "support")).alias("shared")),
        "shape_id",
        "left",
    )

    n_constant = greatest(ceil(F.round(size("tokens") * similarity, 9)), lit(1)).cast(
        "int"
    )
    min_support = try_element_at(sort_array("shared.support", asc=False), n_constant)
    shapes = shapes.withColumn("tokens", split("shape", " ")).withColumn(
        "least", min_support
    )

    positions = sequence(lit(0), size("tokens") - 1)
    constant_positions = F.filter(
        "shared", lambda field: 2 * field["support"] > col("least")
    )["place"]
    constants = transform(
        array_intersect(positions, constant_positions),
        lambda i: _token_struct(i, col("tokens")[i]),
    )
    variables = transform(
        array_except(positions, constant_positions),
        lambda i: _token_struct(i, lit(VARIABLE)),
    )
    generalised = array_join(sort_array(concat(constants, variables))["token"], " ")
    template = when(isnull("least"), col("shape")).otherwise(generalised)
    return shapes.select("leaf", "shape_id", "n_rows", template.alias("template"))


def _token_struct(position: Column, token: Column) -> Column:
    return struct(position.alias("place"), token.alias("token"))
