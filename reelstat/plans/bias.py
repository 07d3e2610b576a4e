"""Bias (additive effect) models: fits, errors, penalty search, predictions.

Training and test rows are those of the work split (seed 755) of the working
set, with genres and years_since_release from the catalogue. Each function
takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.columns import utc_year
from reelstat.operators import effects, enrich, joint, splits
from reelstat.plans.sql import (LAMBDAS_CTE, WORK_SPLIT_CTE, effects_cte,
                                grid_effects_cte, scored_sql)
from reelstat.plans.workspace import workspace
from reelstat.sources.tables import write_table

# Method labels of the results table.
AVERAGE = "The Average"
MOVIE = "Movie Effect Model"
MOVIE_USER = "Movie + User Effects Model"
FOUR = "Movie + User + Time + Genre Effects Model"
REG_MOVIE = "Regularized Movie Effect Model"
REG_FOUR = "Regularized Movie + User + Time + Genre Model"

# Penalty of the regularised movie-effect model.
MOVIE_LAMBDA = 4.0


def fit_effects(spark: SparkSession, data_dir: str, lam: float = 0.0, out_dir: str | None = None) -> DataFrame:
    """Long table of mu and the movie, user, time and genre effects (one lambda), written as ``effects``."""
    return write_table(workspace(spark, data_dir).bias_model(4, [lam]).effect_rows(0), "effects", out_dir)


FIT_EFFECTS_SQL = f"""
WITH {WORK_SPLIT_CTE}, {effects_cte("train", 0.0)}
SELECT 'mean' AS effect, NULL AS key, mu AS value, n FROM e_mu
UNION ALL SELECT 'movie', CAST(movie_id AS VARCHAR), b_i, n FROM e_bi
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), b_u, n FROM e_bu
UNION ALL SELECT 'time', CAST(years_since_release AS VARCHAR), b_t, n FROM e_bt
UNION ALL SELECT 'genre', genres, b_g, n FROM e_bg"""


def joint_effects(spark: SparkSession, data_dir: str, lam: float = MOVIE_LAMBDA, out_dir: str | None = None) -> DataFrame:
    """The effects fitted together, at the minimum of the penalised error, as a table like :func:`fit_effects`.

    Table ``joint_effects_error`` gets their test error beside that of the
    effects fitted in turn; times and genres without an effect count 0 there.
    """
    ws = workspace(spark, data_dir)
    model = joint.fit_joint_effects(ws.train(), lam)
    scores = [effects.score(m, ws.test(), ("time", "genre")).select(F.lit(name).alias("effects"), "lambda", "rmse", "n_test")
              for name, m in (("together", model), ("in turn", ws.bias_model(4, [lam])))]
    write_table(scores[0].union(scores[1]), "joint_effects_error", out_dir)
    return write_table(model.effect_rows(), "joint_effects", out_dir)


def _rmse_row(spark, data_dir, n_effects: int, lam: float, method: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    model = ws.bias_model(n_effects, [lam])
    return (effects.score(model, ws.test())
            .select(F.lit(method).alias("method"), "rmse", "n_test", "n_missing"))


def average_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of predicting every rating by the training mean."""
    return _rmse_row(spark, data_dir, 0, 0.0, AVERAGE)


def movie_effect_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rmse_row(spark, data_dir, 1, 0.0, MOVIE)


def movie_user_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rmse_row(spark, data_dir, 2, 0.0, MOVIE_USER)


def four_effect_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rmse_row(spark, data_dir, 4, 0.0, FOUR)


def regularized_movie_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rmse_row(spark, data_dir, 1, MOVIE_LAMBDA, REG_MOVIE)


def regularized_four_effect_rmse(spark: SparkSession, data_dir: str,
                                 lam: float | None = None) -> DataFrame:
    """Four-effect model with every effect shrunk by lam (default: best of the search)."""
    ws = workspace(spark, data_dir)
    lam = ws.best_lambda() if lam is None else lam
    return _rmse_row(spark, data_dir, 4, lam, REG_FOUR)


def _rmse_sql(n_effects: int, lam: float, method: str) -> str:
    terms = ["b_i", "b_u", "b_t", "b_g"][:n_effects]
    missing = " OR ".join(f"{t} IS NULL" for t in terms) or "FALSE"
    return f"""
WITH {WORK_SPLIT_CTE}, {effects_cte("train", lam)},
scored AS ({scored_sql("test", "e", n_effects)})
SELECT '{method}' AS method,
       CASE WHEN count(*) FILTER (WHERE {missing}) = 0
            THEN sqrt(avg((rating - prediction) ^ 2)) END AS rmse,
       count(*) AS n_test, count(*) FILTER (WHERE {missing}) AS n_missing
FROM scored"""


AVERAGE_RMSE_SQL = _rmse_sql(0, 0.0, AVERAGE)
MOVIE_EFFECT_RMSE_SQL = _rmse_sql(1, 0.0, MOVIE)
MOVIE_USER_RMSE_SQL = _rmse_sql(2, 0.0, MOVIE_USER)
FOUR_EFFECT_RMSE_SQL = _rmse_sql(4, 0.0, FOUR)
REGULARIZED_MOVIE_RMSE_SQL = _rmse_sql(1, MOVIE_LAMBDA, REG_MOVIE)

LAMBDA_SEARCH_SQL = f"""
WITH {WORK_SPLIT_CTE}, {LAMBDAS_CTE}, {grid_effects_cte("train")}
SELECT lam AS lambda, rmse, n_missing, coalesce(lam = (SELECT lam FROM g_pick), FALSE) AS best
FROM g_scores"""

REGULARIZED_FOUR_EFFECT_RMSE_SQL = f"""
WITH {WORK_SPLIT_CTE}, {LAMBDAS_CTE}, {grid_effects_cte("train")}
SELECT '{REG_FOUR}' AS method, rmse, (SELECT count(*) FROM test) AS n_test, n_missing
FROM g_scores WHERE lam = (SELECT lam FROM g_best)"""


def lambda_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the four-effect model for lambda = 0, 0.25, ..., 10; best flagged.

    All 41 fits run side by side: three passes over the training rows and
    one over the test rows in total.
    """
    return workspace(spark, data_dir).lambda_grid()


def final_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit on all work rows with the best lambda; error on the validation set. The effects are written as ``final_effects``."""
    ws = workspace(spark, data_dir)
    model = ws.final_model()
    write_table(model.effect_rows(0), "final_effects", out_dir)
    validation = ws.holdout_rows().where(F.col("part") == "validation")
    return (effects.score(model, validation)
            .select(F.lit(REG_FOUR).alias("method"), "lambda", "rmse",
                    F.col("n_test").alias("n_validation"), "n_missing"))


FINAL_VALIDATION_SQL = f"""
WITH {WORK_SPLIT_CTE}, {LAMBDAS_CTE}, {grid_effects_cte("train")},
work_rows AS (
  SELECT w.*, c.genres,
         CAST(year(make_timestamp(w.ts * 1000000)) AS INTEGER) - c.release_year AS years_since_release
  FROM work w LEFT JOIN catalogue c ON w.movie_id = c.movie_id),
validation AS (
  SELECT h.*, c.genres,
         CAST(year(make_timestamp(h.ts * 1000000)) AS INTEGER) - c.release_year AS years_since_release
  FROM holdout h LEFT JOIN catalogue c ON h.movie_id = c.movie_id WHERE h.part = 'validation'),
f_lam AS (SELECT lam FROM g_best),
f_mu AS (SELECT avg(rating) AS mu FROM work_rows),
f_bi AS (SELECT movie_id, sum(rating - mu) / (count(*) + (SELECT lam FROM f_lam)) AS b_i
         FROM work_rows, f_mu GROUP BY movie_id),
f_bu AS (SELECT t.user_id, sum(t.rating - mu - b_i) / (count(*) + (SELECT lam FROM f_lam)) AS b_u
         FROM work_rows t JOIN f_bi USING (movie_id), f_mu GROUP BY t.user_id),
f_bt AS (SELECT t.years_since_release,
                sum(t.rating - mu - b_i - b_u) / (count(*) + (SELECT lam FROM f_lam)) AS b_t
         FROM work_rows t JOIN f_bi USING (movie_id) JOIN f_bu USING (user_id), f_mu
         GROUP BY t.years_since_release),
f_bg AS (SELECT t.genres,
                sum(t.rating - mu - b_i - b_u - b_t) / (count(*) + (SELECT lam FROM f_lam)) AS b_g
         FROM work_rows t JOIN f_bi USING (movie_id) JOIN f_bu USING (user_id)
         JOIN f_bt bt ON t.years_since_release IS NOT DISTINCT FROM bt.years_since_release, f_mu
         GROUP BY t.genres),
scored AS ({scored_sql("validation", "f", 4)})
SELECT '{REG_FOUR}' AS method, (SELECT lam FROM f_lam) AS lambda,
       CASE WHEN count(*) FILTER (WHERE b_i IS NULL OR b_u IS NULL OR b_t IS NULL OR b_g IS NULL) = 0
            THEN sqrt(avg((rating - prediction) ^ 2)) END AS rmse,
       count(*) AS n_validation,
       count(*) FILTER (WHERE b_i IS NULL OR b_u IS NULL OR b_t IS NULL OR b_g IS NULL) AS n_missing
FROM scored"""


def shrinkage_compare(spark: SparkSession, data_dir: str, lam: float = MOVIE_LAMBDA) -> DataFrame:
    """Raw and shrunken movie effects side by side with each movie's count."""
    model = workspace(spark, data_dir).bias_model(1, [0.0, lam])
    return model.tables["movie"].select(
        "movie_id", F.col("n").cast("long"), F.col("v0").alias("original"),
        F.col("v1").alias("regularized"))


SHRINKAGE_COMPARE_SQL = f"""
WITH {WORK_SPLIT_CTE}, mu AS (SELECT avg(rating) AS mu FROM train)
SELECT movie_id, count(*) AS n, sum(rating - mu) / count(*) AS original,
       sum(rating - mu) / (count(*) + {MOVIE_LAMBDA}) AS regularized
FROM train, mu GROUP BY movie_id"""


def kfold_lambda_search(spark: SparkSession, data_dir: str, k: int = 5,
                        seed: int = 1985, lambdas=None) -> DataFrame:
    """Cross-validated error per lambda over k folds of the training rows.

    For each fold f the 41 penalties are fitted side by side on the other
    folds; fold-f rows whose user or movie is absent there are skipped and
    counted. cv_rmse is the mean of the k fold errors (null if any is null).
    """
    ws = workspace(spark, data_dir)
    lambdas = lambdas or effects.LAMBDA_GRID
    folds = ws._rating_frame(f"folds_{k}_{seed}", lambda: splits.assign_folds(
        ws.train().drop("part"), k, seed))
    rows = effects.cross_validate(folds, k, lambdas, 4, by_user=True)
    out = spark.createDataFrame(rows, "lambda double, cv_rmse double, n_skipped bigint")
    return effects.with_best(out, "cv_rmse")


def bias_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six bias models' test errors, ranked (1 = least error, nulls last)."""
    parts = [average_rmse, movie_effect_rmse, movie_user_rmse, four_effect_rmse,
             regularized_movie_rmse, regularized_four_effect_rmse]
    board = None
    for fn in parts:
        row = fn(spark, data_dir).select("method", "rmse")
        board = row if board is None else board.unionByName(row)
    # six rows: a global window is trivially small
    w = Window.orderBy(F.col("rmse").asc_nulls_last())
    return board.withColumn("rank", F.rank().over(w).cast("int"))


BIAS_LEADERBOARD_SQL = f"""
WITH board AS (
  SELECT method, rmse FROM ({AVERAGE_RMSE_SQL})
  UNION ALL SELECT method, rmse FROM ({MOVIE_EFFECT_RMSE_SQL})
  UNION ALL SELECT method, rmse FROM ({MOVIE_USER_RMSE_SQL})
  UNION ALL SELECT method, rmse FROM ({FOUR_EFFECT_RMSE_SQL})
  UNION ALL SELECT method, rmse FROM ({REGULARIZED_MOVIE_RMSE_SQL})
  UNION ALL SELECT method, rmse FROM ({REGULARIZED_FOUR_EFFECT_RMSE_SQL}))
SELECT method, rmse, CAST(rank() OVER (ORDER BY rmse ASC NULLS LAST) AS INTEGER) AS rank
FROM board"""


def bias_test_predictions(spark: SparkSession, data_dir: str,
                          lam: float | None = None) -> DataFrame:
    """Per test row: the four effects, the prediction and its error."""
    ws = workspace(spark, data_dir)
    lam = ws.best_lambda() if lam is None else lam
    model = ws.bias_model(4, [lam])
    pred = effects.predictions(model, ws.test(), 0)
    return pred.select("user_id", "movie_id", "rating", "b_i", "b_u", "b_t", "b_g",
                       "prediction", (F.col("rating") - F.col("prediction")).alias("error"))


BIAS_TEST_PREDICTIONS_SQL = f"""
WITH {WORK_SPLIT_CTE}, {LAMBDAS_CTE}, {grid_effects_cte("train")},
p AS (
  SELECT r.user_id, r.movie_id, r.rating, bi.b_i, bu.b_u, bt.b_t, bg.b_g,
         mu + bi.b_i + bu.b_u + bt.b_t + bg.b_g AS prediction
  FROM test r CROSS JOIN g_mu CROSS JOIN g_best l
  LEFT JOIN g_bi bi ON r.movie_id = bi.movie_id AND bi.lam = l.lam
  LEFT JOIN g_bu bu ON r.user_id = bu.user_id AND bu.lam = l.lam
  LEFT JOIN g_bt bt ON r.years_since_release IS NOT DISTINCT FROM bt.years_since_release
                   AND bt.lam = l.lam
  LEFT JOIN g_bg bg ON r.genres IS NOT DISTINCT FROM bg.genres AND bg.lam = l.lam)
SELECT *, rating - prediction AS error FROM p"""


def top_residuals(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k training ratings the movie-effect model misses most, with titles."""
    ws = workspace(spark, data_dir)
    model = ws.bias_model(1, [0.0])
    rows = effects.attach_effects(model, ws.train()).select(
        "user_id", "movie_id", "rating",
        (F.col("rating") - (F.lit(model.mu) + F.col("b_i_0"))).alias("residual"))
    order = [F.round(F.abs("residual"), 9).desc(), F.col("user_id"), F.col("movie_id")]
    top = rows.orderBy(*order).limit(k)
    titled = top.join(ws.movies.select("movie_id", "title"), "movie_id", "left")
    w = Window.orderBy(*order)
    return titled.select(F.row_number().over(w).cast("int").alias("rank"), "user_id",
                         "movie_id", "title", "rating", "residual")


TOP_RESIDUALS_SQL = f"""
WITH {WORK_SPLIT_CTE}, {effects_cte("train", 0.0)},
r AS (SELECT t.user_id, t.movie_id, t.rating, t.rating - (mu + b_i) AS residual
      FROM train t JOIN e_bi USING (movie_id), e_mu)
SELECT CAST(row_number() OVER (ORDER BY round(abs(r.residual), 9) DESC, r.user_id, r.movie_id) AS INTEGER) AS rank,
       r.user_id, r.movie_id, m.title, r.rating, r.residual
FROM r LEFT JOIN movies m ON r.movie_id = m.movie_id
ORDER BY round(abs(r.residual), 9) DESC, r.user_id, r.movie_id LIMIT 10"""


def _extremes(spark, data_dir, lam: float, k: int = 10) -> DataFrame:
    ws = workspace(spark, data_dir)
    t = ws.bias_model(1, [lam]).tables["movie"].select(
        "movie_id", F.col("v0").alias("b_i"), F.col("n").cast("long"))
    titles = ws.movies.select("movie_id", "title")
    out = None
    for end, order in (("best", F.round("b_i", 9).desc()), ("worst", F.round("b_i", 9).asc())):
        top = t.orderBy(order, F.col("movie_id")).limit(k)
        w = Window.orderBy(order, F.col("movie_id"))
        ranked = (top.join(titles, "movie_id", "left")
                  .select(F.lit(end).alias("end"), F.row_number().over(w).cast("int").alias("rank"),
                          "movie_id", "title", "b_i", "n"))
        out = ranked if out is None else out.unionByName(ranked)
    return out


def movie_effect_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best and ten worst movies by raw movie effect."""
    return _extremes(spark, data_dir, 0.0)


def regularized_movie_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best and ten worst movies by shrunken movie effect (lambda 4)."""
    return _extremes(spark, data_dir, MOVIE_LAMBDA)


def _extremes_sql(lam: float) -> str:
    return f"""
WITH {WORK_SPLIT_CTE}, {effects_cte("train", lam)},
b AS (SELECT e.movie_id, m.title, e.b_i, e.n FROM e_bi e LEFT JOIN movies m USING (movie_id)),
r AS (SELECT 'best' AS "end", CAST(row_number() OVER (ORDER BY round(b_i, 9) DESC, movie_id) AS INTEGER) AS rank, * FROM b
      UNION ALL
      SELECT 'worst', CAST(row_number() OVER (ORDER BY round(b_i, 9), movie_id) AS INTEGER), * FROM b)
SELECT "end", rank, movie_id, title, b_i, n FROM r WHERE rank <= 10"""


MOVIE_EFFECT_EXTREMES_SQL = _extremes_sql(0.0)
REGULARIZED_MOVIE_EXTREMES_SQL = _extremes_sql(MOVIE_LAMBDA)


def score_requests_bias(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted rating for every score request from the final bias model.

    Effects are looked up by the request's movie, user, time gap (UTC year
    of the request minus the release year) and the movie's genres; a missing
    effect counts 0 and sets ``fallback``. Written as table ``bias_predictions``.
    """
    ws = workspace(spark, data_dir)
    model = ws.final_model()
    return write_table(requests_with_bias(model, ws.table("score_requests"), ws.movies), "bias_predictions", out_dir)


def requests_with_bias(model: effects.EffectModel, requests: DataFrame,
                       movies: DataFrame) -> DataFrame:
    cat = enrich.catalogue_features(movies).select("movie_id", "genres", "release_year")
    rows = (requests.join(cat, "movie_id", "left")
            .withColumn("years_since_release",
                        utc_year(F.unix_seconds("requested_at")) - F.col("release_year")))
    pred = effects.predictions(model, rows, 0, missing_as_zero=True)
    return pred.select("request_id", "prediction", "fallback")


SCORE_REQUESTS_BIAS_SQL = FINAL_VALIDATION_SQL.split("scored AS (")[0] + """
req AS (
  SELECT q.request_id, q.user_id, q.movie_id, c.genres,
         CAST(year(q.requested_at AT TIME ZONE 'UTC') AS INTEGER) - c.release_year AS years_since_release
  FROM score_requests q LEFT JOIN catalogue c ON q.movie_id = c.movie_id)
SELECT q.request_id,
       mu + coalesce(b_i, 0) + coalesce(b_u, 0) + coalesce(b_t, 0) + coalesce(b_g, 0) AS prediction,
       (b_i IS NULL OR b_u IS NULL OR b_t IS NULL OR b_g IS NULL) AS fallback
FROM req q CROSS JOIN f_mu
LEFT JOIN f_bi bi ON q.movie_id = bi.movie_id
LEFT JOIN f_bu bu ON q.user_id = bu.user_id
LEFT JOIN f_bt bt ON q.years_since_release IS NOT DISTINCT FROM bt.years_since_release
LEFT JOIN f_bg bg ON q.genres IS NOT DISTINCT FROM bg.genres"""
