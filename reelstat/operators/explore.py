"""Distribution and sparsity profiles of a rating table.

Every operator is one or two aggregates; per-key tables (per movie, per user)
use hash aggregation with map-side partial aggregation, so a hot movie or
a heavy user only adds to one partial counter per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dataset_summary(valid: DataFrame) -> DataFrame:
    """n_ratings, n_users, n_movies, n_cells = users x movies, density.

    One aggregate: Catalyst plans the two distinct counts with an Expand and
    a two-level aggregation, each level partially aggregated map-side.
    """
    counts = valid.agg(F.count(F.lit(1)).alias("n_ratings"),
                       F.countDistinct("user_id").alias("n_users"),
                       F.countDistinct("movie_id").alias("n_movies"))
    cells = F.col("n_users") * F.col("n_movies")
    return counts.select(
        F.col("n_ratings").cast("long"), F.col("n_users").cast("long"),
        F.col("n_movies").cast("long"), cells.cast("long").alias("n_cells"),
        F.when(cells > 0, F.col("n_ratings") / cells).alias("density"))


def approx_dataset_summary(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact n_ratings plus HyperLogLog++ estimates of distinct users/movies.

    ``rsd`` 0.01 is a 1 % standard error, so a 5 % bound holds with
    probability far above 99 %. One pass, mergeable partial sketches.
    """
    return valid.agg(
        F.count(F.lit(1)).cast("long").alias("n_ratings"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_est"),
        F.approx_count_distinct("movie_id", rsd).cast("double").alias("n_movies_est"))


def approx_users_per_movie(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per movie, a HyperLogLog++ estimate of its distinct raters."""
    return (rows.groupBy("movie_id")
            .agg(F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1))
                 .cast("double").alias("users_est")))


def count_per(valid: DataFrame, key: str) -> DataFrame:
    """key, n_ratings."""
    return valid.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("n_ratings"))


def ratings_per_movie(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """movie_id, n_ratings, title (null when not in the catalogue)."""
    titles = movies.select("movie_id", "title")
    return count_per(valid, "movie_id").join(titles, "movie_id", "left")


def group_means(valid: DataFrame, key: str, min_n: int = 1) -> DataFrame:
    """key, n_ratings, mean_rating for groups with at least ``min_n`` rows."""
    return (valid.groupBy(key)
            .agg(F.count(F.lit(1)).cast("long").alias("n_ratings"),
                 F.avg("rating").alias("mean_rating"))
            .where(F.col("n_ratings") >= min_n))


def orphan_ratings(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movies missing from the catalogue, with counts and time span."""
    return (valid.join(movies.select("movie_id"), "movie_id", "left_anti")
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).cast("long").alias("n_ratings"),
                 F.countDistinct("user_id").cast("long").alias("n_users"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def histogram(values: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram with the first and last bins centred on the extremes.

    w = (max - min) / (bins - 1); bin k has centre min + k*w and holds values
    in (centre - w/2, centre + w/2], bin 0 also its lower edge. All bins are
    returned, empty ones with n = 0. When every value is equal there is one
    bin [min, min]. No rows for an empty input.

    The range comes from one aggregate (two scalars on the driver); binning
    is a projection plus a grouped count, and the bin list is joined from a
    ``range`` of ``bins`` rows.
    """
    spark = values.sparkSession
    stats = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi"),
                       F.count(col).alias("n")).first()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    schema = "bin int, lower double, upper double, n bigint"
    if not n:
        return spark.createDataFrame([], schema)
    if lo == hi:
        return spark.createDataFrame([(0, float(lo), float(lo), int(n))], schema)
    w = (hi - lo) / (bins - 1)
    raw = F.ceil((F.col(col) - F.lit(lo)) / F.lit(w) - F.lit(0.5))
    binned = (values.where(F.col(col).isNotNull())
              .select(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    centre = F.lit(lo) + F.col("bin") * F.lit(w)
    return (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
            .join(binned, "bin", "left")
            .select("bin",
                    (centre - F.lit(w / 2)).alias("lower"),
                    (centre + F.lit(w / 2)).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def log10_count_histogram(valid: DataFrame, key: str, bins: int = 30) -> DataFrame:
    """Histogram of log10(ratings per key)."""
    per = count_per(valid, key).select(F.log10(F.col("n_ratings")).alias("v"))
    return histogram(per, "v", bins)


def mean_with_trend(valid: DataFrame, key: str) -> DataFrame:
    """Mean rating per value of ``key`` plus an OLS line through the means.

    Each non-null key value is one unweighted point (x = key, y = mean).
    fit = a + b x; se_fit = s * sqrt(1/m + (x - xbar)^2 / Sxx) with
    s = sqrt(RSS / (m - 2)). Null key: fit and se_fit null; se_fit null when
    m < 3, fit null when m < 2. The per-key table has one row per distinct
    key (years), so the line is fitted on that small table with the
    built-in ``regr_*`` aggregates.
    """
    means = (valid.groupBy(key)
             .agg(F.count(F.lit(1)).cast("long").alias("n_ratings"),
                  F.avg("rating").alias("mean_rating")))
    pts = means.where(F.col(key).isNotNull()).select(
        F.col(key).cast("double").alias("x"), F.col("mean_rating").alias("y"))
    line = pts.agg(
        F.count(F.lit(1)).alias("m"),
        F.avg("x").alias("xbar"),
        F.avg("y").alias("ybar"),
        F.expr("regr_sxx(y, x)").alias("sxx"),
        F.expr("regr_syy(y, x)").alias("syy"),
        F.expr("regr_sxy(y, x)").alias("sxy")).first()
    m = line["m"] or 0
    fit = se_fit = F.lit(None).cast("double")
    if m >= 2 and line["sxx"]:
        b = line["sxy"] / line["sxx"]
        a = line["ybar"] - b * line["xbar"]
        x = F.col(key).cast("double")
        fit = F.lit(a) + F.lit(b) * x
        if m >= 3:
            rss = max(line["syy"] - b * line["sxy"], 0.0)
            s = (rss / (m - 2)) ** 0.5
            se_fit = F.lit(s) * F.sqrt(F.lit(1.0 / m)
                                       + (x - F.lit(line["xbar"])) ** 2 / F.lit(line["sxx"]))
    return means.select(
        F.col(key), "n_ratings", "mean_rating",
        F.when(F.col(key).isNotNull(), fit).alias("fit"),
        F.when(F.col(key).isNotNull(), se_fit).alias("se_fit"))


QUARTILE_PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def exact_quantiles(valid: DataFrame, col: str = "rating", probs=None) -> DataFrame:
    """Exact quantiles with linear interpolation (position 1 + p(n-1)).

    Spark's ``percentile`` keeps a value -> count map per task and merges
    them, so for a column with few distinct values (star ratings) the state
    is tiny at any row count.
    """
    probs = probs or QUARTILE_PROBS
    arr = ", ".join(repr(float(p)) for p in probs)
    q = valid.agg(F.expr(f"percentile({col}, array({arr}))").alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("value").cast("double"))


APPROX_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_quantiles(values: DataFrame, col: str, probs=None,
                     accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles; rank error <= 1/accuracy of the count.

    Returned values are observed values, non-decreasing in p.
    """
    probs = probs or APPROX_PROBS
    arr = F.array(*[F.lit(float(p)) for p in probs])
    q = values.agg(F.percentile_approx(col, arr, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(arr, F.col("i") + 1).alias("p"), F.col("value").cast("double"))
