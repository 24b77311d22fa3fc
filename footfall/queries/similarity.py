"""Document distance and nearest-neighbour queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import distances, neighbours
from footfall.operators.profiles import deduplicate_documents, with_features
from footfall.operators.rhythm import build_ngram_features
from footfall.queries import inputs
from footfall.queries.definitions import EUCLIDEAN_SQL, MANHATTAN_SQL, WAREHOUSE_CTES


def batch_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Manhattan and Euclidean distances between the documents in each batch."""
    return distances.pairwise_distances_by_group(
        inputs.read_profiles(spark, data_dir), "batch_id"
    )


BATCH_DISTANCES_SQL = f"""{WAREHOUSE_CTES}
SELECT a.doc_id AS id_a, b.doc_id AS id_b, a.batch_id, {MANHATTAN_SQL} AS manhattan, {EUCLIDEAN_SQL} AS euclidean
FROM profiles a JOIN profiles b ON a.batch_id = b.batch_id AND a.doc_id < b.doc_id
"""


def distances_to_reference(
    spark: SparkSession, data_dir: str, references: DataFrame | None = None
) -> DataFrame:
    """Compute each document's distances to reference profiles, defaulting to the top profile for each foot."""
    profiles = inputs.read_profiles(spark, data_dir)
    if references is None:
        references = distances.get_top_profile_per_foot(profiles)
    return distances.compute_reference_distances(profiles, references)


REFERENCE_DISTANCES_SQL = f"""{WAREHOUSE_CTES}, strongest AS (
    SELECT foot, first(doc_id ORDER BY rate DESC, doc_id) AS doc_id FROM foot_rates GROUP BY foot
)
SELECT a.doc_id, foot, b.doc_id AS reference_id, {MANHATTAN_SQL} AS manhattan, {EUCLIDEAN_SQL} AS euclidean
FROM profiles a, (SELECT * FROM strongest JOIN profiles USING (doc_id)) b
"""


def corpus_distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's mean and maximum Manhattan distance to all others, to show how typical it is."""
    return distances.summarize_distances(inputs.read_profiles(spark, data_dir))


DISTANCE_SUMMARY_SQL = f"""{WAREHOUSE_CTES}
SELECT a.doc_id, avg({MANHATTAN_SQL}) AS mean_distance, max({MANHATTAN_SQL}) AS max_distance
FROM profiles a LEFT JOIN profiles b ON a.doc_id <> b.doc_id GROUP BY a.doc_id
"""


def approx_distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of document pairs within each radius, to help choose a similarity threshold."""
    return distances.estimate_distance_distribution(
        inputs.read_profiles(spark, data_dir)
    )


def close_pairs(spark: SparkSession, data_dir: str, radius: float = 0.002) -> DataFrame:
    """Find all document pairs whose profiles are within Manhattan distance ``radius``."""
    return neighbours.find_close_pairs(
        with_features(inputs.read_profiles(spark, data_dir)), radius
    )


CLOSE_PAIRS_SQL = f"""{WAREHOUSE_CTES}
SELECT a.doc_id AS id_a, b.doc_id AS id_b, {MANHATTAN_SQL} AS distance, a.title = b.title AS same_title
FROM profiles a JOIN profiles b ON a.doc_id < b.doc_id WHERE round(distance, 9) <= 0.002
"""


def nearest_texts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each document's exact ``k`` nearest neighbours by profile distance."""
    return neighbours.find_nearest_neighbours(
        with_features(inputs.read_profiles(spark, data_dir)), k
    )


NEAREST_TEXTS_SQL = f"""{WAREHOUSE_CTES}
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY round(distance, 9), neighbour_id) AS INT)
       AS neighbour_rank, neighbour_id, distance
FROM (SELECT a.doc_id, b.doc_id AS neighbour_id, {EUCLIDEAN_SQL} AS distance
      FROM profiles a JOIN profiles b ON a.doc_id <> b.doc_id)
QUALIFY neighbour_rank <= 5
"""


def approx_nearest_texts(
    spark: SparkSession, data_dir: str, k: int = 5, search_effort: float = 0.5
) -> DataFrame:
    """Find approximate nearest neighbours by stress trigram shares, which are finer-grained than the five feet."""
    return neighbours.find_nearest_neighbours(
        build_ngram_features(deduplicate_documents(inputs.silver(spark, data_dir))),
        k,
        search_effort,
    )


def rhythm_families(
    spark: SparkSession, data_dir: str, radius: float = 0.003
) -> DataFrame:
    """Group documents into connected components of near-identical profiles, such as editions of one work."""
    return neighbours.find_connected_components(
        with_features(inputs.read_profiles(spark, data_dir)), radius
    )


FAMILIES_SQL = f"""{WAREHOUSE_CTES}, links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM profiles a JOIN profiles b ON round({MANHATTAN_SQL}, 9) <= 0.003
), reached AS (
    SELECT doc_id, doc_id AS relative FROM profiles
    UNION SELECT doc_id, other FROM reached JOIN links ON relative = one
)
SELECT doc_id, min(relative) AS family_id, count(*) AS family_size FROM reached GROUP BY doc_id
"""
