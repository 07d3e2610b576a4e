"""Reproducible hold-out splits, folds and samples.

Randomness comes from hashing: a row's place in a random order is the hex md5
of ``'seed|user_id|movie_id'``, so the same seed gives the same split on any
cluster and in any engine.

Stratified split: rows fall into strata by the rating quartiles; in a stratum
of n rows the first ceil(p*n) rows in hash order are the candidates. Ranking a
whole stratum would put each stratum (a quarter of the data) in one task, so
:func:`flag_first_k` only looks for the last row to take: it counts rows per
4-hex-digit hash prefix (65,536 of them), finds the prefix holding the k-th row
and ranks only the rows with this prefix. Every row is then compared with that
one, so the rows themselves are neither moved nor kept between the steps, and
the result is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.columns import hash_hex
from reelstat.operators.explore import exact_quantiles
from reelstat.sources.tables import sent_whole

_DIGITS = 4  # hex digits of a prefix: 65,536 buckets


def _boundaries(counts: DataFrame, group: str, need: dict) -> dict:
    """Per group, the bucket holding the need[g]-th row and the rows below it.

    ``counts`` has (group, p, n) with at most 65,536 rows per group; a running
    sum per group (one small window per group) finds the boundary bucket, and
    only those rows - one per group - reach the driver.
    """
    if not need:
        return {}
    k = F.lit(None).cast("long")
    for g, v in need.items():
        k = F.when(F.col(group) == F.lit(g), F.lit(v)).otherwise(k)
    w = (Window.partitionBy(group).orderBy("p")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hit = (counts.withColumn("_k", k).withColumn("_cum", F.sum("n").over(w))
           .where((F.col("_cum") - F.col("n") < F.col("_k")) & (F.col("_cum") >= F.col("_k")))
           .select(group, "p", (F.col("_cum") - F.col("n")).alias("below")))
    return {r[group]: (r["p"], r["below"]) for r in hit.collect()}


def flag_first_k(df: DataFrame, group: str, need: dict, hash_col: str,
                 tie_cols: list[str], flag: str = "_first") -> DataFrame:
    """Add boolean ``flag``: the row is among the first need[g] of its group.

    Order is (hash_col, *tie_cols) ascending; rows alike in all of these are
    flagged alike. ``need`` maps each group value to k (groups are few: strata),
    or is a function from the group sizes to that map - the sizes then come from
    the prefix histogram, saving a pass over the rows.
    """
    prefix = F.substring(hash_col, 1, _DIGITS)
    counts = df.groupBy(group, prefix.alias("p")).agg(F.count(F.lit(1)).alias("n"))
    if callable(need):
        # at most 65,536 rows per group: cached once, read for the sizes and the boundaries
        counts = counts.persist()
        sizes = {r[group]: r["n"] for r in
                 counts.groupBy(group).agg(F.sum("n").alias("n")).collect()}
        need = need(sizes)
    live = {g: int(k) for g, k in need.items() if int(k) > 0}
    bounds = _boundaries(counts, group, live)
    counts.unpersist()
    key = [hash_col, *tie_cols]
    at_bound, place = F.lit(False), F.lit(None).cast("long")
    for g, (p, below) in bounds.items():
        at_bound = at_bound | ((F.col(group) == F.lit(g)) & (prefix == F.lit(p)))
        place = F.when(F.col(group) == F.lit(g), F.lit(live[g] - below)).otherwise(place)
    ranked = df.where(at_bound).withColumn("_r", F.row_number().over(Window.partitionBy(group).orderBy(*key)))
    last = F.lit(None)
    for r in ranked.where(F.col("_r") == place).select(group, *key).collect() if bounds else []:
        row = F.struct(*[F.lit(r[c]).cast(df.schema[c].dataType).alias(c) for c in key])
        last = F.when(F.col(group) == F.lit(r[group]), row).otherwise(last)
    return df.withColumn(flag, F.coalesce(F.struct(*key) <= last, F.lit(False)) if bounds else F.lit(False))


def rating_strata(df: DataFrame, col: str = "rating") -> tuple[list, F.Column]:
    """Cuts (0.25/0.5/0.75 quantiles, duplicates dropped) and a stratum column.

    Strata: value <= first cut, each further cut, above the last.
    """
    q = exact_quantiles(df, col, [0.25, 0.5, 0.75]).orderBy("p").collect()
    cuts = sorted({r["value"] for r in q if r["value"] is not None})
    stratum = F.lit(len(cuts))
    for i in reversed(range(len(cuts))):
        stratum = F.when(F.col(col) <= F.lit(cuts[i]), F.lit(i)).otherwise(stratum)
    return cuts, stratum


def _measured(df: DataFrame, held: list | None) -> DataFrame:
    """Persist a small table, so that joins know its size, if ``held`` collects what the caller releases later."""
    if held is not None:
        df = df.persist()
        df.count()
        held.append(df)
    return df


def stratified_candidates(df: DataFrame, seed, p: float) -> DataFrame:
    """Add ``_cand``: the first ceil(p*n) rows of each rating stratum in hash order."""
    _, stratum = rating_strata(df)
    keyed = df.withColumn("_stratum", stratum).withColumn("_h", hash_hex(seed, "user_id", "movie_id"))
    flagged = flag_first_k(keyed, "_stratum",
                           lambda sizes: {g: math.ceil(p * n) for g, n in sizes.items()},
                           "_h", ["user_id", "movie_id"], "_cand")
    return flagged.drop("_stratum", "_h")


def _seen_flags(flagged: DataFrame, held: list | None) -> DataFrame:
    """The candidates, marked ``_seen`` when their user and movie both occur among the other rows.

    Few users and movies have no other row, so these are looked up.
    """
    out, seen = flagged.where("_cand"), F.lit(True)
    for key in ("user_id", "movie_id"):
        lost = (flagged.groupBy(key).agg(F.bool_and("_cand").alias(f"_no_{key}")).where(f"_no_{key}"))
        lost = _measured(lost, held)
        out = out.join(sent_whole(lost) if held is not None and key == "movie_id" else lost, key, "left")
        seen = seen & F.col(key).isNotNull() & F.col(f"_no_{key}").isNull()
    return out.withColumn("_seen", seen)


def holdout_split(valid: DataFrame, seed=1, p: float = 0.1,
                  held_label: str = "validation", kept_label: str = "work",
                  unseen: str = "return", held: list | None = None) -> DataFrame:
    """Stratified hold-out with a leakage guard; adds column ``part``.

    unseen='return': a candidate whose user or movie has no other row goes
    back to the kept part. unseen='drop': such candidates are removed.
    When ``held`` is a list, small intermediates are persisted and appended
    to it; the caller unpersists them once the result is written.
    """
    cols = valid.columns
    flagged = stratified_candidates(valid, seed, p)
    checked = _seen_flags(flagged, held)
    if unseen == "return":
        taken = checked.withColumn(
            "part", F.when(F.col("_seen"), F.lit(held_label)).otherwise(F.lit(kept_label)))
    elif unseen == "drop":
        taken = checked.where("_seen").withColumn("part", F.lit(held_label))
    else:
        raise ValueError("unseen must be 'return' or 'drop'")
    kept = flagged.where(~F.col("_cand")).withColumn("part", F.lit(kept_label))
    return kept.select(*cols, "part").unionByName(taken.select(*cols, "part"))


def user_split(valid: DataFrame, train_share: float = 0.8, seed=1,
               hidden: int = 10, min_rows: int = 10, salts: int = 32, held: list | None = None) -> DataFrame:
    """Hold out users; for each, hide ``hidden`` ratings to predict.

    Users with more than ``min_rows`` rows are eligible; the first
    n_e - floor(train_share * n_e) of them in md5('seed|user_id') order are
    held out. A held-out user's first ``hidden`` rows in
    md5('seed|user_id|movie_id') order are 'unknown', the rest 'known'; all
    other rows are 'train'.

    Per-user top-k is done in two stages (top-k within (user, salt), then
    within user over those few candidates), so one user with a third of all
    rows is still spread over ``salts`` tasks. ``held`` is as in :func:`holdout_split`.
    """
    counts = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    eligible = _measured(counts.where(F.col("_n") > min_rows).select("user_id"), held)
    eligible = eligible.withColumn("_g", F.lit(0)).withColumn("_uh", hash_hex(seed, "user_id"))
    n_e = eligible.count()
    k_out = n_e - math.floor(train_share * n_e)
    picked = flag_first_k(eligible, "_g", {0: k_out}, "_uh", ["user_id"], "_out")
    held_users = picked.where("_out").select("user_id")

    rows = valid.join(held_users, "user_id", "left_semi").withColumn(
        "_h", hash_hex(seed, "user_id", "movie_id"))
    salted = rows.withColumn("_s", F.pmod(F.xxhash64("movie_id"), F.lit(salts)))
    w1 = Window.partitionBy("user_id", "_s").orderBy("_h", "movie_id")
    w2 = Window.partitionBy("user_id").orderBy("_h", "movie_id")
    top = (salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= hidden)
           .withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= hidden))
    cutoff = _measured(top.groupBy("user_id").agg(F.max(F.struct("_h", "movie_id")).alias("_cut")), held)
    first = F.struct(hash_hex(seed, "user_id", "movie_id").alias("_h"), "movie_id") <= F.col("_cut")
    part = F.when(F.isnull("_cut"), "train").when(first, "unknown").otherwise("known")
    return valid.join(cutoff, "user_id", "left").select(*valid.columns, part.alias("part"))


def assign_folds(df: DataFrame, k: int = 5, seed=1985) -> DataFrame:
    """Add ``fold`` in 0..k-1 from a 64-bit hash of (seed, user_id, movie_id)."""
    return df.withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(str(seed)), "user_id", "movie_id"), F.lit(k)).cast("int"))


def sample_keys(df: DataFrame, key: str, n: int, seed) -> DataFrame:
    """``n`` distinct keys, uniformly at random and repeatable by seed.

    Keys are ordered by md5('seed|key'); the first n are kept. The plan is a
    distinct followed by a bounded top-n (each task keeps n, then one merge).
    """
    keys = df.select(key).distinct()
    return (keys.orderBy(hash_hex(seed, key), key).limit(n))
