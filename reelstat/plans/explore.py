"""Distribution and sparsity analyses of the valid ratings.

Each function takes (spark, data_dir) plus optional parameters and returns a
DataFrame; ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import valid_rating_filter
from reelstat.functions.student import t_quantile
from reelstat.operators import explore
from reelstat.plans.sql import ENRICHED_CTE, VALID_CTE
from reelstat.plans.workspace import workspace

# Default activity threshold for "active" movies and users.
MIN_RATINGS = 100


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct users and movies, possible cells and the share filled."""
    return explore.dataset_summary(workspace(spark, data_dir).valid())


DATASET_SUMMARY_SQL = f"""
WITH {VALID_CTE}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT user_id) * count(DISTINCT movie_id) AS n_cells,
       count(*) / (count(DISTINCT user_id) * count(DISTINCT movie_id)) AS density
FROM valid"""


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rating count, sketched distinct users and movies (one pass)."""
    return explore.approx_dataset_summary(workspace(spark, data_dir).valid())


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return explore.ratings_per_movie(ws.valid(), ws.movies)


RATINGS_PER_MOVIE_SQL = f"""
WITH {VALID_CTE}
SELECT v.movie_id, count(*) AS n_ratings, any_value(m.title) AS title
FROM valid v LEFT JOIN movies m ON v.movie_id = m.movie_id GROUP BY v.movie_id"""


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.count_per(workspace(spark, data_dir).valid(), "user_id")


RATINGS_PER_USER_SQL = f"""
WITH {VALID_CTE} SELECT user_id, count(*) AS n_ratings FROM valid GROUP BY user_id"""


def movie_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of log10(ratings per movie)."""
    return explore.log10_count_histogram(workspace(spark, data_dir).valid(), "movie_id")


def user_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of log10(ratings per user)."""
    return explore.log10_count_histogram(workspace(spark, data_dir).valid(), "user_id")


def _histogram_sql(values_sql: str) -> str:
    """30 bins centred on min + k*w, w = (max - min)/29, right-closed."""
    return f"""
WITH {VALID_CTE}, vals AS ({values_sql}),
st AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n FROM vals),
bins AS (SELECT range::INTEGER AS bin FROM range(30)),
binned AS (
  SELECT LEAST(GREATEST(CAST(ceil((v - lo) / ((hi - lo) / 29) - 0.5) AS INTEGER), 0), 29) AS bin,
         count(*) AS n
  FROM vals, st WHERE hi > lo GROUP BY 1)
SELECT b.bin, lo + b.bin * ((hi - lo) / 29) - ((hi - lo) / 29) / 2 AS lower,
       lo + b.bin * ((hi - lo) / 29) + ((hi - lo) / 29) / 2 AS upper,
       coalesce(binned.n, 0) AS n
FROM bins b CROSS JOIN st LEFT JOIN binned ON b.bin = binned.bin WHERE st.hi > st.lo
UNION ALL
SELECT 0, lo, lo, n FROM st WHERE hi = lo"""


MOVIE_COUNT_HISTOGRAM_SQL = _histogram_sql(
    "SELECT log10(count(*)) AS v FROM valid GROUP BY movie_id")
USER_COUNT_HISTOGRAM_SQL = _histogram_sql(
    "SELECT log10(count(*)) AS v FROM valid GROUP BY user_id")


def active_movie_means(spark: SparkSession, data_dir: str, min_n: int = MIN_RATINGS) -> DataFrame:
    """Mean rating of movies with at least ``min_n`` ratings."""
    return explore.group_means(workspace(spark, data_dir).valid(), "movie_id", min_n)


def active_user_means(spark: SparkSession, data_dir: str, min_n: int = MIN_RATINGS) -> DataFrame:
    """Mean rating of users with at least ``min_n`` ratings."""
    return explore.group_means(workspace(spark, data_dir).valid(), "user_id", min_n)


ACTIVE_MOVIE_MEANS_SQL = f"""
WITH {VALID_CTE}
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM valid
GROUP BY movie_id HAVING count(*) >= {MIN_RATINGS}"""

ACTIVE_USER_MEANS_SQL = f"""
WITH {VALID_CTE}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM valid
GROUP BY user_id HAVING count(*) >= {MIN_RATINGS}"""


def movie_mean_histogram(spark: SparkSession, data_dir: str, min_n: int = MIN_RATINGS) -> DataFrame:
    means = active_movie_means(spark, data_dir, min_n)
    return explore.histogram(means, "mean_rating")


def user_mean_histogram(spark: SparkSession, data_dir: str, min_n: int = MIN_RATINGS) -> DataFrame:
    means = active_user_means(spark, data_dir, min_n)
    return explore.histogram(means, "mean_rating")


MOVIE_MEAN_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT avg(rating) AS v FROM valid GROUP BY movie_id HAVING count(*) >= {MIN_RATINGS}")
USER_MEAN_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT avg(rating) AS v FROM valid GROUP BY user_id HAVING count(*) >= {MIN_RATINGS}")


def mean_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per release year with a least-squares trend over the yearly means."""
    return explore.mean_with_trend(workspace(spark, data_dir).enriched(), "release_year")


def mean_by_years_since_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per years-since-release with a least-squares trend."""
    return explore.mean_with_trend(workspace(spark, data_dir).enriched(), "years_since_release")


def _trend_sql(key: str) -> str:
    return f"""
WITH {ENRICHED_CTE},
g AS (SELECT {key} AS k, count(*) AS n_ratings, avg(rating) AS mean_rating
      FROM enriched GROUP BY {key}),
pts AS (SELECT CAST(k AS DOUBLE) AS x, mean_rating AS y FROM g WHERE k IS NOT NULL),
line AS (SELECT count(*) AS m, avg(x) AS xb, avg(y) AS yb,
                sum((x - (SELECT avg(x) FROM pts)) * (x - (SELECT avg(x) FROM pts))) AS sxx,
                sum((x - (SELECT avg(x) FROM pts)) * (y - (SELECT avg(y) FROM pts))) AS sxy
         FROM pts),
coef AS (SELECT m, xb, sxx, sxy / sxx AS b, yb - sxy / sxx * xb AS a FROM line),
rss AS (SELECT sum((y - (a + b * x)) * (y - (a + b * x))) AS rss FROM pts, coef)
SELECT g.k AS {key}, g.n_ratings, g.mean_rating,
       CASE WHEN g.k IS NOT NULL AND m >= 2 THEN a + b * g.k END AS fit,
       CASE WHEN g.k IS NOT NULL AND m >= 3
            THEN sqrt(rss / (m - 2)) * sqrt(1.0 / m + (g.k - xb) * (g.k - xb) / sxx) END AS se_fit
FROM g, coef, rss"""


MEAN_BY_RELEASE_YEAR_SQL = _trend_sql("release_year")
MEAN_BY_YEARS_SINCE_RELEASE_SQL = _trend_sql("years_since_release")


def trend_bands(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """Both trend lines with their confidence bands: trend, x, mean_rating, fit, lower, upper.

    The half-width is Student's t quantile, with two degrees of freedom less
    than the trend has points, times the line's standard error.
    """
    out = None
    for trend, plan in (("release_year", mean_by_release_year), ("years_since_release", mean_by_years_since_release)):
        points = plan(spark, data_dir).where(F.col(trend).isNotNull())
        m = points.count()
        reach = F.col("se_fit") * (t_quantile((1 + confidence) / 2, m - 2) if m > 2 else None)
        band = points.select(F.lit(trend).alias("trend"), F.col(trend).alias("x"), "mean_rating", "fit",
                             (F.col("fit") - reach).cast("double").alias("lower"), (F.col("fit") + reach).cast("double").alias("upper"))
        out = band if out is None else out.union(band)
    return out


def rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact minimum, quartiles and maximum of the valid ratings."""
    return explore.exact_quantiles(workspace(spark, data_dir).valid(), "rating")


RATING_QUARTILES_SQL = f"""
WITH {VALID_CTE}
SELECT unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS p,
       unnest(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0])) AS value
FROM valid"""


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched quantiles of per-movie mean ratings (rank error 1e-4)."""
    means = explore.group_means(workspace(spark, data_dir).valid(), "movie_id", 1)
    return explore.approx_quantiles(means, "mean_rating")


def approx_users_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct raters per movie (valid star values, no de-duplication)."""
    rows = workspace(spark, data_dir).ratings.where(valid_rating_filter("rating"))
    return explore.approx_users_per_movie(rows)


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies missing from the catalogue."""
    ws = workspace(spark, data_dir)
    return explore.orphan_ratings(ws.valid(), ws.movies)


ORPHAN_RATINGS_SQL = f"""
WITH {VALID_CTE}
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM valid WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"""
