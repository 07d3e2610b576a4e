"""Sequential additive effect models: mean, movie, user, time, genre.

    prediction = mu + b_i[movie] + b_u[user] + b_t[years_since_release] + b_g[genres]

Each effect is the shrunken mean of what the earlier ones leave:
b = sum(residual) / (n + lambda), n the group's training rows. A null key
(unknown release year, missing genres) is a group of its own and is matched
null-safely when predicting.

Scale notes
-----------
* Many penalties at once: every effect table carries one value column per
  lambda (v0..v{L-1}), so a 41-value grid costs the same number of passes as
  one fit - three passes over the training rows and one over the scored rows.
* mu is one scalar, computed once and injected as a literal.
* Time and genre are fitted together: one pass sums the residuals per year gap
  and per genre string. What the time effects take from a genre follows from
  the counts of (years_since_release, genres).
* Effect tables are persisted and materialised before they are joined, so
  the planner sees their true size. Time and genre tables are always broadcast,
  movie tables up to millions of movies; a large user table falls back to a
  shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.sources.tables import sent_whole, write_table

# (effect name, key column, prediction column) in fitting order.
EFFECTS = [
    ("movie", "movie_id", "b_i"),
    ("user", "user_id", "b_u"),
    ("time", "years_since_release", "b_t"),
    ("genre", "genres", "b_g"),
]

# The penalty grid searched by default: 0 to 10 in steps of 0.25 (41 values).
LAMBDA_GRID = [i * 0.25 for i in range(41)]


def _persisted(df: DataFrame) -> DataFrame:
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


@dataclass
class EffectModel:
    """mu plus one table per fitted effect: key, n, v0..v{L-1} (one per lambda)."""

    mu: float
    n_train: int
    lambdas: list
    n_effects: int
    tables: dict = field(default_factory=dict)

    def value_cols(self) -> list[str]:
        return [f"v{j}" for j in range(len(self.lambdas))]

    def effect_rows(self, j: int = 0) -> DataFrame:
        """Long form for lambda j: effect, key (string), value, n; plus the mean."""
        parts = []
        for name, key, _ in EFFECTS[: self.n_effects]:
            t = self.tables[name]
            parts.append(t.select(F.lit(name).alias("effect"),
                                  F.col(key).cast("string").alias("key"),
                                  F.col(f"v{j}").alias("value"),
                                  F.col("n").cast("long").alias("n")))
        mean = SparkSession.active().createDataFrame(
            [("mean", None, float(self.mu), int(self.n_train))],
            "effect string, key string, value double, n bigint")
        out = mean
        for p in parts:
            out = out.unionByName(p)
        return out

    def unpersist(self) -> None:
        for t in self.tables.values():
            t.unpersist()


def _shrunk(sum_cols: list[str], lambdas: list, n_col: str = "n") -> list:
    return [(F.col(s) / (F.col(n_col) + F.lit(float(lam)))).alias(f"v{j}")
            for j, (s, lam) in enumerate(zip(sum_cols, lambdas))]


def _renamed(table: DataFrame, key: str, prefix: str, L: int, key_alias: str | None = None,
             extra=()):
    cols = [F.col(key).alias(key_alias or key)]
    cols += [F.col(f"v{j}").alias(f"{prefix}{j}") for j in range(L)]
    return table.select(*cols, *extra)


def fit_effects(train: DataFrame, lambdas=(0.0,), n_effects: int = 4,
                mu: float | None = None, by_user: bool = False) -> EffectModel:
    """Fit mu and the first ``n_effects`` effects for every lambda at once.

    ``train`` needs rating plus the key columns of the fitted effects
    (movie_id, user_id, years_since_release, genres). ``by_user`` says that it
    is a table in buckets of users, whose rows need not be moved.
    """
    lambdas = [float(x) for x in lambdas]
    L = len(lambdas)
    stats = train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n")).first()
    mu = float(stats["mu"]) if mu is None and stats["mu"] is not None else (mu or 0.0)
    model = EffectModel(mu=mu, n_train=int(stats["n"]), lambdas=lambdas, n_effects=n_effects)
    if n_effects == 0:
        return model
    m = F.lit(mu)

    # mu travels as a column of the movie table (not a literal), so row-level
    # code is the same for every model of the same shape and compiles once
    movie = (train.groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - m).alias("_s"))
             .select("movie_id", "n", "_s", *_shrunk(["_s"] * L, lambdas), m.alias("_mu")))
    model.tables["movie"] = _persisted(movie)
    if n_effects == 1:
        return model

    # Rows carry the movie's sum and count, from which its effect follows for every penalty.
    # For many penalties they are brought together by user while they are narrow: sums per penalty
    # then arise in one place per user and never travel. A user has one rating per movie, so no user
    # is large. One sum is narrower than a row, so for one penalty the rows stay where they are.
    bi = [F.col("_ms") / (F.col("_mn") + F.lit(lam)) for lam in lambdas]
    mu_col = F.col("_mu")
    groups = ["years_since_release", "genres"][:max(n_effects - 2, 0)]
    t1 = (train.select("user_id", "movie_id", "rating", *groups)
          .join(sent_whole(model.tables["movie"].select("movie_id", F.col("_s").alias("_ms"), F.col("n").alias("_mn"), "_mu")), "movie_id")
          .drop("movie_id"))
    if L > 1 and not by_user:
        t1 = t1.repartition("user_id")
    user = (t1.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 *[F.sum(F.col("rating") - mu_col - bi[j]).alias(f"_s{j}") for j in range(L)])
            .select("user_id", "n", *_shrunk([f"_s{j}" for j in range(L)], lambdas)))
    model.tables["user"] = _persisted(user)
    if n_effects == 2:
        return model

    bu = [F.col(f"bu{j}") for j in range(L)]
    t2 = t1.join(_renamed(model.tables["user"], "user_id", "bu", L), "user_id")
    # one pass: residual sums per time and per genre string; their cells are only counted.
    # Written, since both tables below read these few rows and must not repeat the pass.
    sums = write_table(
        t2.groupingSets([[F.col(g)] for g in groups], *groups)
        .agg(F.grouping_id().alias("_kind"), F.count(F.lit(1)).alias("n"),
             *[F.sum(F.col("rating") - mu_col - bi[j] - bu[j]).alias(f"_r{j}") for j in range(L)]), "residual_sums")
    by_time = F.col("_kind") == (1 if n_effects >= 4 else 0)
    time = sums.where(by_time).select("years_since_release", "n", *_shrunk([f"_r{j}" for j in range(L)], lambdas))
    model.tables["time"] = _persisted(time)
    if n_effects >= 4:
        bt = _renamed(model.tables["time"], "years_since_release", "bt", L, "_tk")
        cells = (train.where("movie_id is not null and user_id is not null")
                 .groupBy(*groups).agg(F.count(F.lit(1)).alias("_c")))
        taken = (cells.join(F.broadcast(bt), cells["years_since_release"].eqNullSafe(bt["_tk"]), "left")
                 .groupBy(F.col("genres").alias("_gk"))
                 .agg(*[F.sum(F.col("_c") * F.col(f"bt{j}")).alias(f"_t{j}") for j in range(L)]))
        g = sums.where(~by_time)
        g = (g.join(taken, g["genres"].eqNullSafe(taken["_gk"]))
             .select("genres", "n", *[(F.col(f"_r{j}") - F.col(f"_t{j}")).alias(f"_g{j}") for j in range(L)])
             .select("genres", "n", *_shrunk([f"_g{j}" for j in range(L)], lambdas)))
        model.tables["genre"] = _persisted(g)
    return model


def attach_effects(model: EffectModel, rows: DataFrame) -> DataFrame:
    """Left join every fitted effect onto ``rows`` (b_i0.., b_u0.., ...).

    Time and genre keys are matched null-safely. Missing effects stay null.
    """
    L = len(model.lambdas)
    out, later = rows, {}
    for name, key, pcol in EFFECTS[: model.n_effects]:
        t = _renamed(model.tables[name], key, f"{pcol}_", L, "_key",
                     extra=["_mu"] if name == "movie" else [])
        if name == "movie" and L > 1:  # two numbers per row instead of one per penalty until all joins are done
            t = model.tables[name].select(F.col(key).alias("_key"), F.col("_s").alias("_ms"), F.col("n").alias("_mn"), "_mu")
            later = {f"{pcol}_{j}": F.col("_ms") / (F.col("_mn") + F.lit(lam)) for j, lam in enumerate(model.lambdas)}
        if name in ("movie", "user"):
            t = t.withColumnRenamed("_key", key)
            out = out.join(sent_whole(t) if name == "movie" else t, key, "left")
        else:  # one row per year gap or genre string: few, so the scored rows stay where they are
            out = (out.join(F.broadcast(t), out[key].eqNullSafe(t["_key"]), "left").drop("_key"))
    return out.withColumns(later).drop("_ms", "_mn") if later else out


def prediction_cols(model: EffectModel, j: int, optional: tuple = ()) -> tuple:
    """(prediction, missing) columns for lambda j after :func:`attach_effects`.

    The effects named in ``optional`` count 0 where they are missing.
    """
    pred = F.col("_mu") if model.n_effects >= 1 else F.lit(model.mu)
    missing = F.lit(False)
    for name, _, pcol in EFFECTS[: model.n_effects]:
        c = F.col(f"{pcol}_{j}")
        c = F.coalesce(c, F.lit(0.0)) if name in optional else c
        pred = pred + c
        missing = missing | c.isNull()
    return pred, missing


def score(model: EffectModel, rows: DataFrame, optional: tuple = ()) -> DataFrame:
    """One row per lambda: lambda, rmse, n_test, n_missing.

    rmse = sqrt(mean squared error); null when any row lacks an effect that is
    not in ``optional`` (those count 0 where missing).
    One aggregate over the scored rows for all lambdas.
    """
    joined = attach_effects(model, rows)
    L = len(model.lambdas)
    _, missing = prediction_cols(model, 0, optional)
    aggs = [F.count(F.lit(1)).alias("n_test"),
            F.count(F.when(missing, True)).alias("n_missing")]
    for j in range(L):
        pred, _ = prediction_cols(model, j, optional)
        aggs.append(F.avg((F.col("rating") - pred) ** 2).alias(f"mse{j}"))
    totals = joined.agg(*aggs)
    items = [F.struct(F.lit(float(lam)).alias("lambda"),
                      F.when((F.col("n_missing") == 0) & (F.col("n_test") > 0),
                             F.sqrt(F.col(f"mse{j}"))).alias("rmse"))
             for j, lam in enumerate(model.lambdas)]
    return (totals.select("n_test", "n_missing", F.explode(F.array(*items)).alias("r"))
            .select("r.lambda", "r.rmse", F.col("n_test").cast("long"),
                    F.col("n_missing").cast("long")))


def predictions(model: EffectModel, rows: DataFrame, j: int = 0,
                missing_as_zero: bool = False) -> DataFrame:
    """Row-level b_i, b_u, b_t, b_g, prediction for lambda j.

    With ``missing_as_zero`` a missing effect counts 0 and column
    ``fallback`` says whether any was missing; otherwise the prediction is
    null when any effect is missing.
    """
    joined = attach_effects(model, rows)
    out = joined
    names = []
    for _, _, pcol in EFFECTS[: model.n_effects]:
        out = out.withColumn(pcol, F.col(f"{pcol}_{j}"))
        names.append(pcol)
    drop = [f"{p}_{k}" for _, _, p in EFFECTS[: model.n_effects] for k in range(len(model.lambdas))]
    out = out.drop(*drop, "_mu")
    if missing_as_zero:
        pred = F.lit(model.mu)
        fb = F.lit(False)
        for p in names:
            pred = pred + F.coalesce(F.col(p), F.lit(0.0))
            fb = fb | F.col(p).isNull()
        return out.withColumn("prediction", pred).withColumn("fallback", fb)
    pred = F.lit(model.mu)
    for p in names:
        pred = pred + F.col(p)
    return out.withColumn("prediction", pred)


def with_best(grid: DataFrame, value: str = "rmse") -> DataFrame:
    """Add ``best``: true on the least non-null value, ties to the smaller lambda.

    A grid has one row per penalty (a few dozen), so it is computed once,
    brought to the driver and returned as a small local DataFrame; this also
    keeps later reads from re-running the fit.
    """
    rows = grid.collect()
    scored = [r for r in rows if r[value] is not None]
    best = min(scored, key=lambda r: (r[value], r["lambda"]))["lambda"] if scored else None
    data = [tuple(r) + (best is not None and r["lambda"] == best,) for r in rows]
    schema = grid.schema.add("best", "boolean")
    return grid.sparkSession.createDataFrame(data, schema)


def cross_validate(rows: DataFrame, k: int, lambdas=None, n_effects: int = 4, by_user: bool = False) -> list:
    """Mean fold error per penalty over the k folds in column ``fold``.

    For each fold f all penalties are fitted side by side on the other
    folds; fold-f rows whose user or movie has no effect there are skipped
    and counted (one flagged join, one count), and a missing time or genre
    effect counts 0. Returns
    [(lambda, cv_rmse, n_skipped)] in penalty order; cv_rmse is the mean of
    the k fold errors, null if any fold's error is null. Only one row per
    (fold, penalty) reaches the driver. ``by_user`` is as in :func:`fit_effects`.
    """
    lambdas = [float(x) for x in (lambdas or LAMBDA_GRID)]
    rmses = {lam: [] for lam in lambdas}
    skipped = 0
    for f in range(k):
        fit_rows = rows.where(F.col("fold") != f)
        held = rows.where(F.col("fold") == f)
        model = fit_effects(fit_rows, lambdas, n_effects, by_user=by_user)
        known = held
        for name, key, _ in EFFECTS[: min(n_effects, 2)]:
            ids = model.tables[name].select(key, F.lit(True).alias(f"_{name}_known"))
            known = known.join(sent_whole(ids) if name == "movie" else ids, key, "left")
        flags = [F.col(f"_{name}_known") for name, _, _ in EFFECTS[: min(n_effects, 2)]]
        seen_flag = F.lit(True)
        for c in flags:
            seen_flag = seen_flag & c.isNotNull()
        known = known.withColumn("_seen", seen_flag).drop(*[f"_{n}_known" for n, _, _ in EFFECTS[:2]])
        known = known.persist(StorageLevel.MEMORY_AND_DISK)
        skipped += known.where(~F.col("_seen")).count()
        for r in score(model, known.where("_seen").drop("_seen"), optional=("time", "genre")).collect():
            rmses[r["lambda"]].append(r["rmse"])
        known.unpersist()
        model.unpersist()
    out = []
    for lam in lambdas:
        rm = rmses[lam]
        cv = None if any(x is None for x in rm) else sum(rm) / len(rm)
        out.append((lam, cv, int(skipped)))
    return out
