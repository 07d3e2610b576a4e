"""Operator laws and hand-built edge rows."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelstat.functions.columns import release_year
from reelstat.operators import cleaning, effects, explore, splits

R = "user_id bigint, movie_id bigint, rating double, ts bigint"


def test_current_ratings_rules_and_idempotence(spark):
    rows = [(1, 10, 4.0, 100), (1, 10, 3.0, 200),   # later ts wins
            (1, 11, 2.0, 50), (1, 11, 4.5, 50),     # same ts: higher rating wins
            (1, 12, 3.3, 300), (1, 12, 1.0, 10),    # off-grid later row is ignored
            (2, 10, None, 5), (2, 10, 5.5, 6),      # no valid row: pair dropped
            (3, 10, 5.0, 0), (3, 10, 5.0, 0)]       # exact repeat
    df = spark.createDataFrame(rows, R)
    got = {(r.user_id, r.movie_id): (r.rating, r.ts) for r in cleaning.current_ratings(df).collect()}
    assert got == {(1, 10): (3.0, 200), (1, 11): (4.5, 50), (1, 12): (1.0, 10), (3, 10): (5.0, 0)}
    once = cleaning.current_ratings(df)
    assert sorted(cleaning.current_ratings(once).collect()) == sorted(once.collect())
    q = {(r.user_id, r.movie_id, r.rating): (r.reason, r.copies)
         for r in cleaning.quarantine_ratings(df).collect()}
    assert q[(1, 10, 4.0)] == ("superseded", 1)
    assert q[(1, 12, 3.3)] == ("bad_rating", 1)
    assert q[(2, 10, None)] == ("null_rating", 1)
    assert (3, 10, 5.0) not in q


def test_release_year_rules(spark):
    titles = ["Heat (1995)", "No year", "A (1950) B (1990)", "X (1999)",
              "Pair (1999/2000)", "Trailing (2001) ", "(1980)", None]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = [r[0] for r in df.select(release_year("title")).collect()]
    assert got == [1995, None, 1950, 1999, None, 2001, None, None]


def test_histogram_edges(spark):
    same = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    assert [tuple(r) for r in explore.histogram(same, "v").collect()] == [(0, 2.0, 2.0, 2)]
    empty = spark.createDataFrame([], "v double")
    assert explore.histogram(empty, "v").count() == 0
    vals = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 29, 29, 14.5]], "v double")
    h = {r.bin: r.n for r in explore.histogram(vals, "v").collect()}
    assert len(h) == 30 and sum(h.values()) == 6 and h[0] == 1 and h[29] == 2
    # 14.5 sits on the upper edge of bin 14 (right-closed)
    assert h[14] == 1 and h[15] == 0


def test_flag_first_k_matches_brute_force(spark):
    # made-up rows: hashes with shared prefixes force the second and third levels
    rng = np.random.default_rng(7)
    prefixes = ["0000aaaa", "0000aaab", "0000ab00", "ffff0000"]
    rows = []
    for i in range(400):
        h = prefixes[i % 4] + "".join(rng.choice(list("0123456789abcdef"), 24))
        rows.append((i % 3, h, int(rng.integers(0, 50)), i))
    rows.append((0, rows[0][1], 1, 9999))  # a tie on the hash, broken by the keys
    df = spark.createDataFrame(rows, "g int, h string, user_id int, movie_id int")
    need = {0: 37, 1: 1, 2: 133}
    got = splits.flag_first_k(df, "g", need, "h", ["user_id", "movie_id"], "f")
    got = {(r.g, r.user_id, r.movie_id): r.f for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["g", "h", "user_id", "movie_id"])
    for g, k in need.items():
        part = pdf[pdf.g == g].sort_values(["h", "user_id", "movie_id"])
        want = set(map(tuple, part.head(k)[["user_id", "movie_id"]].values))
        flagged = {(u, m) for (gg, u, m), f in got.items() if gg == g and f}
        assert flagged == {(int(u), int(m)) for u, m in want}


def test_holdout_guard_returns_unseen_rows(spark):
    rows = [(u, m, float(1 + (u * m) % 5), 1000 + u) for u in range(1, 30) for m in range(1, 8)]
    rows.append((99, 500, 4.0, 5))  # only rating of user 99 and of movie 500
    df = spark.createDataFrame(rows, R)
    out = splits.holdout_split(df, seed=3, p=0.5)
    assert out.count() == len(rows)
    held = out.where("part = 'validation'")
    work = out.where("part = 'work'")
    assert held.join(work.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert held.join(work.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0
    assert out.where("user_id = 99").first().part == "work"
    dropped = splits.holdout_split(df, seed=3, p=0.5, held_label="test", kept_label="train",
                                   unseen="drop")
    assert dropped.count() <= len(rows)


def test_splits_keep_no_copy_of_the_rows(spark):
    df = spark.createDataFrame([(u, m, float(1 + (u * m) % 5), 1000 + u) for u in range(40) for m in range(15)], R)
    for split, most in ((splits.holdout_split, 5), (splits.user_split, 40)):
        held = []
        assert split(df, held=held).count() == 600
        assert held and all(h.count() <= most for h in held)
        for h in held:
            h.unpersist()


def test_fold_balance(spark):
    df = spark.range(20000).select((F.col("id") % 997).alias("user_id"),
                                   (F.col("id") / 997).cast("long").alias("movie_id"))
    counts = [r["count"] for r in splits.assign_folds(df, 5, 11).groupBy("fold").count().collect()]
    assert len(counts) == 5 and all(0.95 * 4000 <= c <= 1.05 * 4000 for c in counts)


def _planted(spark, n_users=60, n_movies=40, seed=5):
    # made-up ratings with movie, user and a rank-1 user x movie interaction
    rng = np.random.default_rng(seed)
    bi, bu = rng.normal(0, 0.5, n_movies), rng.normal(0, 0.4, n_users)
    pu, qi = rng.choice([-1, 1], n_users), rng.choice([-1, 1], n_movies)
    rows = []
    for u in range(n_users):
        for m in rng.choice(n_movies, min(25, n_movies), replace=False):
            r = 3.5 + bi[m] + bu[u] + 0.6 * pu[u] * qi[m] + rng.normal(0, 0.2)
            rows.append((u, int(m) + 5_000_000_000, float(min(5.0, max(0.5, round(r * 2) / 2))),
                         1_000_000 + u))
    return spark.createDataFrame(rows, R)


def test_effects_match_pandas_and_lambda_grid(spark):
    df = _planted(spark).withColumn("years_since_release", (F.col("movie_id") % 3).cast("int")) \
        .withColumn("genres", F.when(F.col("user_id") % 4 == 0, None).otherwise(F.lit("Drama")))
    m = effects.fit_effects(df, [0.0, 2.0], 4)
    pdf = df.toPandas()
    for j, lam in enumerate([0.0, 2.0]):
        mu = pdf.rating.mean()
        r = pdf.rating - mu
        bi = r.groupby(pdf.movie_id).sum() / (pdf.groupby("movie_id").size() + lam)
        r = r - pdf.movie_id.map(bi)
        bu = r.groupby(pdf.user_id).sum() / (pdf.groupby("user_id").size() + lam)
        r = r - pdf.user_id.map(bu)
        bt = r.groupby(pdf.years_since_release).sum() / (pdf.groupby("years_since_release").size() + lam)
        r = r - pdf.years_since_release.map(bt)
        g = pdf.genres.fillna("<null>")
        bg = r.groupby(g).sum() / (g.groupby(g).size() + lam)
        got_bg = {("<null>" if r_.genres is None else r_.genres): r_[f"v{j}"]
                  for r_ in m.tables["genre"].collect()}
        for k, v in bg.items():
            assert math.isclose(got_bg[k], v, abs_tol=1e-9)
        got_bu = {r_.user_id: r_[f"v{j}"] for r_ in m.tables["user"].collect()}
        assert max(abs(got_bu[k] - v) for k, v in bu.items()) < 1e-9
    grid = {r.lambda_: r.rmse for r in effects.score(m, df).withColumnRenamed("lambda", "lambda_").collect()}
    single = effects.score(effects.fit_effects(df, [2.0], 4), df).first().rmse
    assert math.isclose(grid[2.0], single, rel_tol=1e-12)


def test_missing_time_effect_makes_rmse_null(spark):
    train = spark.createDataFrame([(1, 1, 4.0, 0, 1, "A"), (2, 1, 3.0, 0, 1, "A")],
                                  R + ", years_since_release int, genres string")
    test = spark.createDataFrame([(1, 1, 4.0, 0, 7, "A")], R + ", years_since_release int, genres string")
    m = effects.fit_effects(train, [0.0], 4)
    r = effects.score(m, test).first()
    assert r.rmse is None and r.n_missing == 1
    p = effects.predictions(m, test, 0, missing_as_zero=True).first()
    assert p.fallback and p.b_t is None


def test_cross_validated_penalties_equal_fold_by_fold_fits(spark):
    base = _planted(spark, 30, 20, 9)
    # odd rows: two users with a single rating each, so some held-out rows are skipped
    odd = spark.createDataFrame([(900, 5_000_000_000, 4.0, 1), (901, 5_000_000_001, 2.5, 1)], R)
    df = (base.unionByName(odd)
          .withColumn("years_since_release", (F.col("movie_id") % 3).cast("int"))
          .withColumn("genres", F.when(F.col("user_id") % 5 == 0, None).otherwise(F.lit("Drama"))))
    folds = splits.assign_folds(df, 3, 4)
    lambdas = [0.0, 1.5, 4.0]
    got = effects.cross_validate(folds, 3, lambdas, 4)
    pdf = folds.toPandas()
    want_skipped = 0
    for f in range(3):
        fit, held = pdf[pdf.fold != f], pdf[pdf.fold == f]
        want_skipped += int((~(held.user_id.isin(fit.user_id) & held.movie_id.isin(fit.movie_id))).sum())
    assert want_skipped > 0
    for lam, cv, skipped in got:
        per_fold = []
        for f in range(3):
            fit_rows = folds.where(F.col("fold") != f)
            held = folds.where(F.col("fold") == f)
            seen = (held.join(fit_rows.select("user_id").distinct(), "user_id", "left_semi")
                    .join(fit_rows.select("movie_id").distinct(), "movie_id", "left_semi"))
            per_fold.append(effects.score(effects.fit_effects(fit_rows, [lam], 4), seen, ("time", "genre")).first().rmse)
        assert math.isclose(cv, sum(per_fold) / 3, rel_tol=1e-9)
        assert skipped == want_skipped


def test_sums_per_penalty_are_not_shuffled_by_user(spark):
    rows = [(u, m, float((u + m) % 5 + 1), u % 3, f"g{m % 2}") for u in range(20) for m in range(6)]
    train = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, years_since_release int, genres string")
    model = effects.fit_effects(train, effects.LAMBDA_GRID, 2)
    plan = model.tables["user"]._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [b for a, b in zip(plan, plan[1:]) if "Exchange hashpartitioning(user_id" in a]
    assert below and not any("Aggregate" in b for b in below)
    model.unpersist()


def test_sums_for_one_penalty_are_made_before_the_shuffle(spark):
    rows = [(u, m, float((u + m) % 5 + 1)) for u in range(20) for m in range(6)]
    model = effects.fit_effects(spark.createDataFrame(rows, "user_id long, movie_id long, rating double"), [1.0], 2)
    plan = model.tables["user"]._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [b for a, b in zip(plan, plan[1:]) if "Exchange hashpartitioning(user_id" in a]
    assert below and all("Aggregate" in b for b in below)
    model.unpersist()
