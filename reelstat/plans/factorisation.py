"""Matrix-factorisation analyses: user-split and rating-split evaluations,
tuning, the residual factor model and factor-based scoring of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import effects, factorise, splits
from reelstat.plans import bias
from reelstat.plans.workspace import workspace
from reelstat.sources.tables import write_table

MF_USER = "Matrix Factorization - User Split"
MF_USER_FINAL = "Final Validation - Matrix Factorization - User Split"
MF_RATING = "Matrix Factorization - Rating Split"
MF_RATING_FINAL = "Final Validation - Matrix Factorization - Rating Split"
MF_RESIDUAL = "Movie + User Effects + Factorised Residuals"

# Seeds of the two tuning runs (working-set tuning and final re-tuning).
TUNE_SEED, FINAL_TUNE_SEED = 1985, 1986
TUNE_FOLDS = 3
# Settings of the held-out-user evaluation (no tuning there).
USER_SPLIT_RANK, USER_SPLIT_PENALTY = 10, 0.3
FINAL_ITER = 15


def _user_split_eval(spark, data_dir, share: float, method: str) -> DataFrame:
    from reelstat.plans.splitting import user_split
    rows = user_split(spark, data_dir, train_share=share)
    fit_rows = rows.where(F.col("part") != "unknown")
    hidden = rows.where(F.col("part") == "unknown")
    model = factorise.fit_mf(fit_rows, USER_SPLIT_RANK, USER_SPLIT_PENALTY, FINAL_ITER)
    pred = factorise.predict_mf(model, hidden)
    per_user = (pred.groupBy("user_id")
                .agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("r")))
    return per_user.agg(F.lit(method).alias("method"), F.avg("r").alias("rmse"),
                        F.count(F.lit(1)).cast("long").alias("n_users"))


def mf_user_split_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-user error on ten hidden ratings of held-out users (80 % train users)."""
    return _user_split_eval(spark, data_dir, 0.8, MF_USER)


def mf_user_split_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same with 90 % of users in training."""
    return _user_split_eval(spark, data_dir, 0.9, MF_USER_FINAL)


def user_split_bias_baseline(spark: SparkSession, data_dir: str, share: float = 0.8) -> DataFrame:
    """Movie + user bias model (lambda 0) scored like the held-out-user evaluation."""
    from reelstat.plans.splitting import user_split
    rows = user_split(spark, data_dir, train_share=share)
    model = effects.fit_effects(rows.where(F.col("part") != "unknown"), [0.0], 2)
    pred = effects.predictions(model, rows.where(F.col("part") == "unknown"), 0,
                               missing_as_zero=True)
    per_user = (pred.groupBy("user_id")
                .agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("r")))
    return per_user.agg(F.avg("r").alias("rmse"), F.count(F.lit(1)).alias("n_users"))


def _tuned(spark, data_dir, which: str):
    """(grid, model) tuned and fitted on train ('work_split') or on the work set ('holdout')."""
    ws = workspace(spark, data_dir)

    def build():
        if which == "train":
            rows, seed = ws.train(), TUNE_SEED
        else:
            rows, seed = ws.holdout_rows().where(F.col("part") == "work"), FINAL_TUNE_SEED
        # The baseline is refitted per fold, so no held-out rating shapes its own prediction.
        folds = ws._rating_frame(f"tuning_folds_{which}", lambda: splits.assign_folds(rows.drop("part"), TUNE_FOLDS, seed))
        grid = factorise.cross_validate_mf(folds, TUNE_FOLDS, seed=seed)
        rank, pen = factorise.best_setting(grid)
        model = factorise.fit_mf(rows, rank, pen, FINAL_ITER, seed)
        return grid, model
    return ws.value(("mf", which), build)


def mf_tuning_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error for each (rank, penalty) on the training rows."""
    grid, _ = _tuned(spark, data_dir, "train")
    return spark.createDataFrame(grid, "rank int, penalty double, cv_rmse double")


def kfold_mf_tuning_grid(spark: SparkSession, data_dir: str, k: int = 5,
                         seed: int = TUNE_SEED) -> DataFrame:
    """Cross-validated error of each (rank, penalty) on the training rows, over the
    same hash folds as kfold_assign (fold fixed by user, movie and seed), so the
    factorisation and the bias-model penalty search are tuned on identical folds."""
    ws = workspace(spark, data_dir)
    folds = ws._rating_frame(f"folds_{k}_{seed}", lambda: splits.assign_folds(
        ws.train().drop("part"), k, seed))
    grid = factorise.cross_validate_mf(folds, k, seed=seed)
    return spark.createDataFrame(grid, "rank int, penalty double, cv_rmse double")


def mf_rating_split_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned factorisation fitted on train, scored on test."""
    ws = workspace(spark, data_dir)
    _, model = _tuned(spark, data_dir, "train")
    r = factorise.rmse_of(factorise.predict_mf(model, ws.test()))
    return r.select(F.lit(MF_RATING).alias("method"), F.lit(model.rank).alias("rank"),
                    F.lit(float(model.penalty)).alias("penalty"), "rmse",
                    F.col("n").alias("n_test"))


def mf_final_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-tuned factorisation fitted on the work set, scored on validation. Its vectors are written as ``user_factors`` and ``movie_factors``."""
    ws = workspace(spark, data_dir)
    _, model = _tuned(spark, data_dir, "work")
    write_table(model.user_factors(), "user_factors", out_dir)
    write_table(model.movie_factors(), "movie_factors", out_dir)
    validation = ws.holdout_rows().where(F.col("part") == "validation")
    r = factorise.rmse_of(factorise.predict_mf(model, validation))
    return r.select(F.lit(MF_RATING_FINAL).alias("method"), F.lit(model.rank).alias("rank"),
                    F.lit(float(model.penalty)).alias("penalty"), "rmse",
                    F.col("n").alias("n_validation"))


def final_factorisation(spark: SparkSession, data_dir: str) -> factorise.MfModel:
    """The tuned factorisation refitted on the work set, built once per session."""
    return _tuned(spark, data_dir, "work")[1]


def mf_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """User factor vectors of the final factorisation (the tuned model refitted on the
    work set): user_id, features. With :func:`mf_movie_factors` and the bias tables,
    what a scoring service loads to answer requests without Spark ML."""
    ws = workspace(spark, data_dir)
    _, model = _tuned(spark, data_dir, "work")
    return ws._frame("user_factors", lambda: model.user_factors())


def mf_movie_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie factor vectors of the final factorisation: movie_id, features."""
    ws = workspace(spark, data_dir)
    _, model = _tuned(spark, data_dir, "work")
    return ws._frame("movie_factors", lambda: model.movie_factors())


def residual_factor_model(spark: SparkSession, data_dir: str, rank: int = 10,
                          penalty: float = 0.3) -> DataFrame:
    """Movie + user effects (lambda 0) plus a rank-k factorisation of their residuals."""
    ws = workspace(spark, data_dir)
    base = ws.bias_model(2, [0.0])
    model = factorise.fit_mf(ws.train(), rank, penalty, FINAL_ITER, base=base)
    r = factorise.rmse_of(factorise.predict_mf(model, ws.test()))
    return r.select(F.lit(MF_RESIDUAL).alias("method"), "rmse", F.col("n").alias("n_test"))


def score_requests_mf(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Factorisation prediction where both ids have vectors, else the bias model's; written as table ``predictions``."""
    ws = workspace(spark, data_dir)
    _, model = _tuned(spark, data_dir, "work")
    req = ws.table("score_requests")
    mf = factorise.predict_mf(model, req).select(
        "request_id", F.col("prediction").alias("_mf"), "has_vectors")
    fallback = bias.score_requests_bias(spark, data_dir).select(
        "request_id", F.col("prediction").alias("_bias"))
    j = mf.join(fallback, "request_id")
    prediction = F.when(F.col("has_vectors"), F.col("_mf")).otherwise(F.col("_bias"))
    return write_table(j.select("request_id", prediction.alias("prediction"),
                                F.when(F.col("has_vectors"), F.lit("mf")).otherwise(F.lit("bias")).alias("source")), "predictions", out_dir)
