"""Testing the rating model year by year, as it would have been used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import effects
from reelstat.plans.sql import ENRICHED_CTE
from reelstat.plans.workspace import workspace


def backtest_by_year(spark: SparkSession, data_dir: str, lam: float = 4.0) -> DataFrame:
    """Error per year of the four-effect model fitted on all earlier years, beside the plain mean's.

    Effects that the earlier years lack count 0. Times outside the years 1 to
    9999 have no year and take no part. The loop has one step per calendar
    year; each step brings one row of sums to the driver.
    """
    rows = workspace(spark, data_dir).enriched().where("year is not null")
    sizes = dict(rows.groupBy("year").count().collect())
    new = {key: dict(rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("year").alias("year"))
                     .groupBy("year").count().collect()) for key in ("user_id", "movie_id")}
    years, out, n_train = sorted(sizes), [], 0
    for before, year in zip(years, years[1:]):
        n_train += sizes[before]
        model = effects.fit_effects(rows.where(F.col("year") < year), [lam], 4)
        scored = effects.predictions(model, rows.where(F.col("year") == year), missing_as_zero=True)
        errors = scored.agg(*[F.sqrt(F.avg((F.col("rating") - p) ** 2))
                              for p in (F.col("prediction"), F.lit(model.mu))]).first()
        model.unpersist()
        out.append((year, n_train, sizes[year], new["user_id"].get(year, 0), new["movie_id"].get(year, 0), *errors))
    return spark.createDataFrame(out, "year int, n_train long, n_scored long, n_new_users long, "
                                      "n_new_movies long, rmse double, rmse_mean double")


BACKTEST_BY_YEAR_SQL = f"""
WITH {ENRICHED_CTE},
tested AS (SELECT DISTINCT year AS y FROM enriched WHERE year > (SELECT min(year) FROM enriched)),
past AS (SELECT y, e.* FROM enriched e JOIN tested ON e.year < y),
mean AS (SELECT y, avg(rating) AS mu, count(*) AS n FROM past GROUP BY y),
bi AS (SELECT y, movie_id, sum(rating - mu) / (count(*) + 4.0) AS b_i
       FROM past JOIN mean USING (y) GROUP BY y, movie_id),
r1 AS (SELECT past.*, rating - mu - b_i AS r FROM past JOIN mean USING (y) JOIN bi USING (y, movie_id)),
bu AS (SELECT y, user_id, sum(r) / (count(*) + 4.0) AS b_u FROM r1 GROUP BY y, user_id),
r2 AS (SELECT r1.* EXCLUDE (r), r - b_u AS r FROM r1 JOIN bu USING (y, user_id)),
bt AS (SELECT y, years_since_release AS gap, sum(r) / (count(*) + 4.0) AS b_t FROM r2 GROUP BY ALL),
bg AS (SELECT r2.y, genres, sum(r - b_t) / (count(*) + 4.0) AS b_g
       FROM r2 JOIN bt ON r2.y = bt.y AND years_since_release IS NOT DISTINCT FROM gap GROUP BY ALL),
scored AS (
  SELECT e.*, mu, n, mu + coalesce(b_i, 0) + coalesce(b_u, 0) + coalesce(b_t, 0) + coalesce(b_g, 0) AS prediction
  FROM enriched e JOIN mean ON e.year = mean.y
  LEFT JOIN bi ON bi.y = e.year AND bi.movie_id = e.movie_id
  LEFT JOIN bu ON bu.y = e.year AND bu.user_id = e.user_id
  LEFT JOIN bt ON bt.y = e.year AND gap IS NOT DISTINCT FROM years_since_release
  LEFT JOIN bg ON bg.y = e.year AND bg.genres IS NOT DISTINCT FROM e.genres)
SELECT year, any_value(n) AS n_train, count(*) AS n_scored,
       count(DISTINCT user_id) FILTER (user_id NOT IN (SELECT user_id FROM bu WHERE bu.y = scored.year AND user_id IS NOT NULL)) AS n_new_users,
       count(DISTINCT movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM bi WHERE bi.y = scored.year)) AS n_new_movies,
       sqrt(avg((rating - prediction) ^ 2)) AS rmse, sqrt(avg((rating - mu) ^ 2)) AS rmse_mean
FROM scored GROUP BY year"""
