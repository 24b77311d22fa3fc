"""Text cleaning, tokenization and line scansion queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions import text
from footfall.operators import prosody, rhythm, scansion
from footfall.operators.profiles import deduplicate_documents
from footfall.queries import inputs
from footfall.queries.definitions import TEXT_CTES

IAMBIC_PENTAMETER = "(0[12]){5}0?"


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each document, mark line breaks, and remove punctuation and possessives."""
    documents = deduplicate_documents(inputs.bronze(spark, data_dir))
    return documents.select("doc_id", text.clean_text("text").alias("clean"))


CLEAN_TEXTS_SQL = f"{TEXT_CTES} SELECT doc_id, clean FROM cleaned"


def cleaning_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after every cleaning step, to debug why a word was split or dropped."""
    return (
        deduplicate_documents(inputs.bronze(spark, data_dir))
        .select("doc_id", text.mark_lines("text").alias("lines_marked"))
        .withColumn("separators_split", text.split_separators("lines_marked"))
        .withColumn("letters_kept", text.replace_non_token_chars("separators_split"))
        .withColumn("possessives_dropped", text.drop_possessives("letters_kept"))
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's tokens with their positions, both raw and with surrounding apostrophes stripped."""
    return scansion.tokenize(inputs.bronze(spark, data_dir).select("doc_id", "text"))


TOKENS_SQL = f"{TEXT_CTES} SELECT doc_id, pos, raw, word FROM tokens"


def lookup_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each token's stress and report its source: dictionary, guess or unresolved."""
    tokens = scansion.look_up_tokens(
        inputs.bronze(spark, data_dir),
        inputs.read_dictionary_with_guesses(spark, data_dir),
    )
    return tokens.select("doc_id", "pos", "word", "stress", "resolved_by")


TOKEN_STRESSES_SQL = (
    f"{TEXT_CTES} SELECT doc_id, pos, word, stress, resolved_by FROM resolved"
)


def line_scansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document line, with its cleaned text and stress string."""
    return scansion.to_lines(
        inputs.bronze(spark, data_dir),
        inputs.read_dictionary_with_guesses(spark, data_dir),
    )


SCANNED_LINES_SQL = f"{TEXT_CTES} SELECT * FROM lines"


def find_lines(
    spark: SparkSession, data_dir: str, pattern: str = IAMBIC_PENTAMETER
) -> DataFrame:
    """Return the verse or prose lines whose stress string fully matches a regular expression."""
    return rhythm.filter_matching_lines(line_scansion(spark, data_dir), pattern)


PENTAMETER_LINES_SQL = f"""{TEXT_CTES}
SELECT doc_id, line_no, line_text, stress FROM lines WHERE regexp_full_match(stress, '{IAMBIC_PENTAMETER}')
"""


def dominant_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's most common regular meter and the share of its lines that match it."""
    return rhythm.find_dominant_meter(line_scansion(spark, data_dir))


DOMINANT_METER_SQL = f"""{TEXT_CTES}, meters(foot, syllables, pattern) AS (
    VALUES ('iamb', 2, '(01){{2,}}0?'), ('trochee', 2, '(10){{2,}}1?'),
           ('anapest', 3, '(001){{2,}}(0|00)?'), ('dactyl', 3, '(100){{2,}}(1|10)?')
), best AS (
    SELECT doc_id, foot, CAST(length(stress) // syllables AS INT) AS n_feet, count(*) AS n
    FROM lines JOIN meters ON regexp_full_match(replace(stress, '2', '1'), pattern) GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, foot, n_feet) = 1
)
SELECT doc_id, n_lines, foot, n_feet, coalesce(n / n_lines, 0) AS share
FROM (SELECT doc_id, count(*) AS n_lines FROM lines GROUP BY doc_id) LEFT JOIN best USING (doc_id)
"""


def stress_from_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each unknown word's stress as the pattern most often implied by its positions in metered verse."""
    return prosody.infer_stress_from_meter(
        inputs.bronze(spark, data_dir), inputs.dictionary(spark, data_dir)
    )


METER_VOTES_SQL = f"""{TEXT_CTES}, beats AS (
    SELECT *, min(pos) FILTER (beat IS NULL) OVER (PARTITION BY doc_id, line_no) AS gap
    FROM (SELECT doc_id, pos, word, if(resolved_by IN ('guess', 'unresolved'), NULL, replace(stress, '2', '1')) AS beat,
                 count(*) FILTER (word = 'nnn') OVER (PARTITION BY doc_id ORDER BY pos) AS line_no
          FROM resolved)
    WHERE word <> 'nnn'
), verses AS (
    SELECT doc_id, count(*) - count(beat) AS n_gaps, min(word) FILTER (beat IS NULL) AS word,
           string_agg(beat, '' ORDER BY pos) AS known,
           string_agg(if(pos < gap, beat, ''), '' ORDER BY pos) AS head,
           string_agg(if(pos > gap, beat, ''), '' ORDER BY pos) AS tail
    FROM beats GROUP BY doc_id, line_no
), meters AS (
    SELECT doc_id, known AS meter FROM verses WHERE n_gaps = 0 AND regexp_full_match(known, '[01]+')
    GROUP BY doc_id, known QUALIFY count(*) >= 3 AND 2 * count(*) > sum(count(*)) OVER (PARTITION BY doc_id)
), votes AS (
    SELECT word, meter[length(head) + 1 : length(meter) - length(tail)] AS piece, count(*) AS n
    FROM verses JOIN meters USING (doc_id)
    WHERE n_gaps = 1 AND length(meter) > length(head || tail) AND starts_with(meter, head) AND ends_with(meter, tail)
    GROUP BY ALL
)
SELECT word, first(piece ORDER BY n DESC, piece) AS stress, CAST(sum(n) AS BIGINT) AS n_votes, max(n) AS n_agree
FROM votes GROUP BY word
"""


def rhythm_against_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document's observed foot rates with those expected from its words in random order."""
    return prosody.compute_rhythm_lift(
        inputs.bronze(spark, data_dir),
        inputs.read_dictionary_with_guesses(spark, data_dir),
    )
