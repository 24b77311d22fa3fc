"""Rankings and summaries of the stored profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import profiles, statistics
from footfall.queries import inputs
from footfall.queries.definitions import (
    EUCLIDEAN_SQL,
    FOOT_PATTERNS,
    RATE_COLUMNS_SQL,
    MANHATTAN_SQL,
    WAREHOUSE_CTES,
)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's five foot rates as the feature vector used for distances and maps."""
    return profiles.with_features(inputs.read_profiles(spark, data_dir)).select(
        "doc_id", "title", "features"
    )


FEATURE_VECTORS_SQL = f"{WAREHOUSE_CTES} SELECT doc_id, title, [{RATE_COLUMNS_SQL}] AS features FROM profiles"


def limit_profiles(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Preview the first ``n`` documents in the gold table, ordered by ID."""
    return profiles.get_first_profiles(inputs.gold(spark, data_dir), n).drop("batch_id")


FIRST_PROFILES_SQL = f"{WAREHOUSE_CTES} SELECT doc_id, title, {RATE_COLUMNS_SQL} FROM gold ORDER BY doc_id LIMIT 6"


def profile_outliers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` documents whose profiles are farthest from the corpus mean."""
    return profiles.find_outliers(inputs.read_profiles(spark, data_dir), k)


OUTLIERS_SQL = f"""{WAREHOUSE_CTES}
SELECT CAST(row_number() OVER (ORDER BY round(distance, 9) DESC, doc_id) AS INT) AS outlier_rank, *
FROM (SELECT doc_id, title, {EUCLIDEAN_SQL} AS distance
      FROM profiles a, (SELECT avg(COLUMNS({list(FOOT_PATTERNS)})) FROM profiles) b)
QUALIFY outlier_rank <= 20
"""


def profile_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each foot rate by genre."""
    return statistics.summarize_by_group(
        inputs.read_profiles_with_genre(spark, data_dir), "genre"
    )


GENRE_MEANS_SQL = f"""{WAREHOUSE_CTES}
SELECT genre, foot, count(*) AS n_texts, avg(rate) AS mean_rate, stddev_samp(rate) AS deviation
FROM foot_rates GROUP BY genre, foot
"""


def genre_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each foot rate between fiction and nonfiction, with a t-statistic and effect size."""
    return statistics.compare_groups(
        inputs.read_profiles_with_genre(spark, data_dir),
        "genre",
        "fiction",
        "nonfiction",
    )


FICTION_CONTRAST_SQL = f"""{WAREHOUSE_CTES}, summary AS (
    SELECT genre, foot, count(*) AS n, avg(rate) AS mean, var_samp(rate) AS v FROM foot_rates GROUP BY ALL
)
SELECT foot, coalesce(a.n, 0) AS n_fiction, coalesce(b.n, 0) AS n_nonfiction, a.mean - b.mean AS difference,
       difference / nullif(sqrt(a.v / a.n + b.v / b.n), 0) AS t_value,
       difference / nullif(sqrt((a.v + b.v) / 2), 0) AS effect_size
FROM (SELECT unnest({list(FOOT_PATTERNS)}) AS foot)
LEFT JOIN (SELECT * FROM summary WHERE genre = 'fiction') a USING (foot)
LEFT JOIN (SELECT * FROM summary WHERE genre = 'nonfiction') b USING (foot)
"""


def foot_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents by rate for each genre and foot."""
    return profiles.get_top_profiles_by_foot(
        inputs.read_profiles_with_genre(spark, data_dir), "genre", k
    )


FOOT_LEADERS_SQL = f"""{WAREHOUSE_CTES}
SELECT genre, foot,
       CAST(row_number() OVER (PARTITION BY genre, foot ORDER BY rate DESC, doc_id) AS INT) AS leader_rank,
       doc_id, title, rate
FROM foot_rates QUALIFY leader_rank <= 10
"""


def foot_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise covariance and correlation of foot rates across the corpus."""
    return statistics.compute_foot_correlation(inputs.read_profiles(spark, data_dir))


FOOT_CORRELATION_SQL = f"""{WAREHOUSE_CTES}, feet AS (SELECT unnest({list(FOOT_PATTERNS)}) AS foot)
SELECT x.foot AS foot_a, y.foot AS foot_b, count(a.rate) AS n_texts, covar_pop(a.rate, b.rate) AS covariance,
       if(min(a.rate) < max(a.rate) AND min(b.rate) < max(b.rate), corr(a.rate, b.rate), NULL) AS correlation
FROM feet x JOIN feet y ON x.foot < y.foot
LEFT JOIN foot_rates a ON a.foot = x.foot LEFT JOIN foot_rates b ON b.foot = y.foot AND b.doc_id = a.doc_id
GROUP BY 1, 2
"""


def profile_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corpus-wide percentile rank of each document's foot rates."""
    return statistics.compute_percentile_ranks(inputs.read_profiles(spark, data_dir))


PERCENTILES_SQL = f"""{WAREHOUSE_CTES}
SELECT doc_id, {", ".join(f"cume_dist() OVER (ORDER BY {foot}) AS {foot}_pct" for foot in FOOT_PATTERNS)}
FROM profiles
"""


def profile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate document counts and mean foot rates by month and genre, with all subtotals."""
    return statistics.rollup_profiles(inputs.read_profiles_with_genre(spark, data_dir))


ROLLUP_SQL = f"""{WAREHOUSE_CTES}
SELECT ['month_genre', 'month', 'genre', 'total'][grouping(month, p.genre) + 1] AS grain,
       coalesce(month, 'all') AS batch_month, coalesce(p.genre, 'all') AS genre, count(*) AS n_texts,
       count(DISTINCT title) AS n_titles, avg(COLUMNS({list(FOOT_PATTERNS)}))
FROM (SELECT *, batch_id[:6] AS month FROM profiles) p GROUP BY CUBE (month, p.genre) HAVING n_texts > 0
"""


def revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Manhattan distance between the profiles of consecutive versions of each title."""
    return profiles.compute_revision_drift(inputs.read_profiles(spark, data_dir))


REVISION_DRIFT_SQL = f"""{WAREHOUSE_CTES}, versions AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY title ORDER BY batch_id, doc_id) AS INT) AS version_no
    FROM profiles
)
SELECT a.doc_id, a.title, a.version_no, b.doc_id AS previous_id, {MANHATTAN_SQL} AS drift
FROM versions a JOIN versions b ON a.title = b.title AND a.version_no = b.version_no + 1
"""


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles of each foot rate by genre."""
    return statistics.estimate_rate_quantiles(
        inputs.read_profiles_with_genre(spark, data_dir), "genre"
    )


def sample_for_map(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of profiles for plotting, stratified by genre."""
    return profiles.stratified_sample(
        inputs.read_profiles_with_genre(spark, data_dir), "genre", size, seed
    )
