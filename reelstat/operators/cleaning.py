"""Cleaning the rating history: valid stars, one current rating per pair.

A row is valid when its rating is one of the ten star values. Of the valid
rows sharing (user_id, movie_id) the one with the latest ts, then the higher
rating, is the current one.

Plan shape: the winner per pair is the latest ts and the highest rating given
then, packed into two numbers whose maxima are plain hash aggregates with
map-side partial aggregation (no sort, no window). A pair repeated millions of
times collapses map-side before the shuffle, and a hot movie or user does not
matter because the grouping key is the pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import is_valid_rating, valid_rating_filter

# ts * 16 + half-stars (1..10) fits a bigint for times up to this; others are packed as decimals.
_PACK, _NEAR = 16, 1 << 58


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Valid rows, one per (user_id, movie_id): latest ts, then higher rating.

    Columns: user_id, movie_id, rating, ts. Idempotent: running it on its own
    output returns the same rows.
    """
    near = F.col("ts").between(-_NEAR, _NEAR)
    halves = (F.col("rating") * 2).cast("long")

    def unpacked(key: str) -> F.Column:
        halves = F.pmod(key, F.lit(_PACK))
        return F.struct((halves / F.lit(2.0)).cast("double").alias("rating"),
                        F.expr(f"cast(({key} - pmod({key}, {_PACK})) div {_PACK} as bigint)").alias("ts"))

    return (ratings
            .where(valid_rating_filter("rating"))
            .groupBy("user_id", "movie_id")
            .agg(F.max(F.when(near, F.col("ts") * _PACK + halves)).alias("_near"),
                 F.max(F.when(~near, F.col("ts").cast("decimal(19,0)") * _PACK + halves)).alias("_far"))
            .select("user_id", "movie_id",
                    F.when(F.isnull("_near") | F.coalesce(F.col("_far") > 0, F.lit(False)), unpacked("_far"))
                    .otherwise(unpacked("_near")).alias("_kept"))
            .select("user_id", "movie_id", "_kept.rating", "_kept.ts"))


def distinct_rows(ratings: DataFrame) -> DataFrame:
    """Distinct history rows with how often each occurs (``copies``).

    Hash aggregate with partial aggregation, so a row repeated a billion
    times costs one map-side counter, not a hot reducer.
    """
    return (ratings.groupBy("user_id", "movie_id", "rating", "ts")
            .agg(F.count(F.lit(1)).alias("copies")))


def quarantine_ratings(ratings: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Distinct history rows not kept by :func:`current_ratings`, with a reason.

    reason: 'null_rating', 'bad_rating' (not a star value) or 'superseded'
    (another valid row of the pair wins). ``copies`` counts the row's
    occurrences. The kept rows are removed by an anti join on all four
    columns against the current table.
    """
    current = current if current is not None else current_ratings(ratings)
    rows = distinct_rows(ratings)
    dropped = rows.join(current, ["user_id", "movie_id", "rating", "ts"], "left_anti")
    reason = (F.when(F.col("rating").isNull(), "null_rating")
              .when(~is_valid_rating("rating"), "bad_rating")
              .otherwise("superseded"))
    return dropped.select("user_id", "movie_id", "rating", "ts",
                          reason.alias("reason"), "copies")


# Epoch seconds of 1995-01-01 00:00 UTC: earlier ratings predate the service.
TS_1995 = 788_918_400

QUALITY_CHECKS = ["rows", "null_rating", "bad_rating", "repeated_rows",
                  "rerated_pairs", "unknown_movie", "ts_before_1995"]


def quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per defect kind with its count (check, n), all kinds present.

    Everything is computed from the distinct-row table (one scan and one
    shuffle of the history, reused by both branches), joined once to the
    catalogue's ids.
    """
    rows = distinct_rows(ratings)
    known = movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    rows = rows.join(known, "movie_id", "left")
    valid = is_valid_rating("rating")
    totals = rows.agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("rating").isNull(), F.col("copies")).otherwise(0)).alias("null_rating"),
        F.sum(F.when(F.col("rating").isNotNull() & ~valid, F.col("copies")).otherwise(0)).alias("bad_rating"),
        F.sum(F.when(F.col("_known").isNull(), F.col("copies")).otherwise(0)).alias("unknown_movie"),
        F.sum(F.when(F.col("ts") < TS_1995, F.col("copies")).otherwise(0)).alias("ts_before_1995"),
    )
    # the validity test sits inside the aggregate (not a filter, which the
    # optimiser would push below the de-duplication): both branches then share
    # one scan of the history and one exchange
    # (copies >= 1 always; naming it keeps the per-row count in both subtrees)
    rerated = (rows.groupBy("user_id", "movie_id")
               .agg(F.count(F.when(valid & (F.col("copies") >= 1), True)).alias("versions"))
               .agg(F.count(F.when(F.col("versions") > 1, True)).alias("n")))

    def item(name, expr):
        return F.struct(F.lit(name).alias("check"), expr.cast("long").alias("n"))

    counted = totals.select(F.explode(F.array(
        item("rows", F.col("rows")),
        item("null_rating", F.col("null_rating")),
        item("bad_rating", F.col("bad_rating")),
        item("repeated_rows", F.col("rows") - F.col("distinct_rows")),
        item("unknown_movie", F.col("unknown_movie")),
        item("ts_before_1995", F.col("ts_before_1995")),
    )).alias("r")).select("r.check", "r.n")
    both = counted.unionByName(rerated.select(F.lit("rerated_pairs").alias("check"), "n"))
    return both.select("check", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
