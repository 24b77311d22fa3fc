"""DuckDB common table expressions (CTEs) shared by the queries' SQL specifications.

They favour readability over performance and do not reuse any of the library's patterns or constants.
"""

RATE_COLUMNS_SQL = "spondee, dactyl, anapest, trochee, iamb"
FOOT_PATTERNS = {
    "spondee": "11",
    "dactyl": "100",
    "anapest": "001",
    "trochee": "10",
    "iamb": "01",
}


def build_rates_sql(stress: str, feet: dict[str, str] = FOOT_PATTERNS) -> str:
    """Build a select list that computes the rate of each foot from a stress expression."""
    return ", ".join(
        f"len(regexp_extract_all({stress}, '{pattern}')) / nullif(length({stress}), 0) AS {name}"
        for name, pattern in feet.items()
    )


# Distances between the rates of two relations aliased as a and b.
MANHATTAN_SQL = (
    "(" + " + ".join(f"abs(a.{foot} - b.{foot})" for foot in FOOT_PATTERNS) + ")"
)
EUCLIDEAN_SQL = (
    "sqrt(" + " + ".join(f"pow(a.{foot} - b.{foot}, 2)" for foot in FOOT_PATTERNS) + ")"
)

TITLE_SQL = "split_part(split_part(file_path, '/', -1), '.', 1)"

WORD_CTES = r"""
WITH RECURSIVE entries AS (
    SELECT word, min(stress) AS stress, count(*) AS n_rows
    FROM stress_dictionary WHERE word IS NOT NULL AND stress IS NOT NULL GROUP BY word
), guesses AS (
    SELECT split_part(line, ',', 1) AS word, min(split_part(line, ',', 2)) AS stress
    FROM predictor_lines WHERE regexp_full_match(line, '[^,]+,[012]*') GROUP BY 1
), readings AS (
    SELECT lower(regexp_replace(headword, '\([0-9]+\)$', '')) AS word,
           coalesce(TRY_CAST(regexp_extract(headword, '\(([0-9]+)\)$', 1) AS DOUBLE), 0) AS variant,
           regexp_replace(coalesce(array_to_string(phonemes, ''), ''), '[^012]', '', 'g') AS stress
    FROM pronunciations WHERE len(phonemes) > 0
), lexicon AS (
    SELECT word, first(stress ORDER BY variant, stress) AS stress, count(DISTINCT stress) AS n_readings
    FROM readings GROUP BY word
), training AS (
    SELECT word, stress, len(regexp_extract_all(word, '[aeiouy]+')) AS n,
           (strpos('0123456789abcdef', md5(word)[1]) - 1) % 4 AS fold
    FROM entries WHERE regexp_full_match(word, '[a-z'']+') AND regexp_full_match(stress, '[012]*')
)"""

DEFAULT_STRESS_SQL = "CASE n WHEN 0 THEN '' WHEN 1 THEN '1' WHEN 2 THEN '10' ELSE repeat('0', n - 3) || '100' END"


def build_text_ctes(line_break: str = " nnn ") -> str:
    """Extend ``WORD_CTES`` with a CTE for each stage of processing bronze texts, from cleaning to scansion."""
    return rf"""{WORD_CTES}, docs AS (
    SELECT DISTINCT * FROM bronze_texts
), cleaned AS (
    -- Unicode lower-cases a dotted capital I to i and a combining dot, which DuckDB leaves out.
    SELECT doc_id, batch_id, regexp_replace(regexp_replace(regexp_replace(
               lower(replace(replace(text, chr(10), '{line_break}'), 'İ', 'i' || chr(775))),
               '[^a-z'']', ' ', 'g'), '''s\b', '', 'g'), ' +', ' ', 'g') AS clean
    FROM docs
), tokens AS (
    SELECT *, regexp_replace(regexp_replace(raw, '^''([a-z])', '\1'), '([a-z])''$', '\1') AS word
    FROM (SELECT doc_id, batch_id, CAST(generate_subscripts(pieces, 1) - 1 AS INT) AS pos, unnest(pieces) AS raw
          FROM (SELECT *, regexp_extract_all(clean, '[^ ]+') AS pieces FROM cleaned))
), resolved AS (
    SELECT t.*,
           CASE WHEN t.word = 'nnn' THEN '9' ELSE coalesce(e.stress, b.stress, g.stress, '9') END AS stress,
           CASE WHEN t.word = 'nnn' THEN 'marker' WHEN e.stress IS NOT NULL THEN 'exact'
                WHEN b.stress IS NOT NULL THEN 'bare' WHEN g.stress IS NOT NULL THEN 'guess'
                ELSE 'unresolved' END AS resolved_by
    FROM tokens t LEFT JOIN entries e ON e.word = t.raw LEFT JOIN entries b ON b.word = t.word
                  LEFT JOIN guesses g ON g.word = t.word
), unknowns AS (
    SELECT * FROM resolved WHERE resolved_by IN ('guess', 'unresolved')
), scanned AS (
    SELECT s.*, batch_id, file_path, stored_at, {TITLE_SQL} AS title
    FROM (SELECT doc_id, string_agg(word, ' ' ORDER BY pos) AS text, string_agg(stress, '' ORDER BY pos) AS stress
          FROM resolved GROUP BY doc_id) s JOIN docs USING (doc_id)
), lines AS (
    SELECT doc_id, CAST(line_no AS INT) AS line_no, string_agg(word, ' ' ORDER BY pos) AS line_text,
           string_agg(stress, '' ORDER BY pos) AS stress,
           CAST(count(*) FILTER (resolved_by = 'unresolved') AS INT) AS n_unresolved
    FROM (SELECT *, 1 + count(*) FILTER (word = 'nnn') OVER (PARTITION BY doc_id ORDER BY pos) AS line_no
          FROM resolved)
    WHERE word <> 'nnn' GROUP BY doc_id, line_no
), suffix_votes AS (
    SELECT n, k, right(word, k) AS suffix, stress, count(*) AS votes
    FROM (SELECT *, unnest([3, 2, 1, 0]) AS k FROM training) WHERE length(word) >= k GROUP BY ALL
), by_suffix AS (
    SELECT word, coalesce(stress, {DEFAULT_STRESS_SQL}) AS stress, if(stress IS NULL, NULL, k) AS suffix_length
    FROM (SELECT *, len(regexp_extract_all(word, '[aeiouy]+')) AS n, right(word, k) AS suffix
          FROM (SELECT word, unnest([3, 2, 1, 0]) AS k FROM (SELECT DISTINCT word FROM unknowns)))
         LEFT JOIN suffix_votes v USING (n, k, suffix)
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY votes IS NULL, k DESC, votes DESC, v.stress) = 1
)"""


TEXT_CTES = build_text_ctes()

WAREHOUSE_CTES = f"""{WORD_CTES}, silver AS (
    SELECT DISTINCT * FROM silver_texts
), recomputed AS (
    SELECT doc_id, batch_id, {TITLE_SQL} AS title, {build_rates_sql("stress")} FROM silver
), gold AS (
    SELECT DISTINCT * FROM gold_profiles
), profiles AS (
    SELECT gold.*, coalesce(genre, 'unlabelled') AS genre FROM gold LEFT JOIN genre_labels USING (doc_id)
    WHERE {" AND ".join(f"isfinite({foot})" for foot in FOOT_PATTERNS)}
), foot_rates AS (
    SELECT * FROM profiles UNPIVOT (rate FOR foot IN ({RATE_COLUMNS_SQL}))
)"""
