"""How tables are laid out and joined, so that ratings are moved as little as possible."""

from pyspark.sql import functions as F

from reelstat.operators import effects, enrich
from reelstat.plans.workspace import workspace


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ratings_stay_where_they_are_when_movies_are_joined(spark):
    ratings = spark.range(50).select((F.col("id") % 7).alias("user_id"), (F.col("id") % 5).alias("movie_id"),
                                     F.lit(4.0).alias("rating"), F.lit(1_000_000_000).cast("long").alias("ts"))
    movies = spark.range(5).select(F.col("id").alias("movie_id"), F.lit("Heat (1995)").alias("title"), F.lit("Drama").alias("genres"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        model = effects.fit_effects(ratings, [0.0], 1)
        for joined in (enrich.enrich(ratings, movies), effects.attach_effects(model, ratings)):
            assert "SortMergeJoin" not in _plan(joined)
            assert joined.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_sums_per_user_need_no_shuffle(spark, tmp_path):
    rows = spark.range(200).select((F.col("id") % 20).alias("user_id"), F.col("id").alias("movie_id"),
                                   F.lit(4.0).alias("rating"), F.lit(1_000_000_000).cast("long").alias("ts"))
    rows.write.parquet(str(tmp_path / "ratings.parquet"))
    valid = workspace(spark, str(tmp_path)).valid()
    per_user = valid.groupBy("user_id").count()
    assert "Exchange" not in _plan(per_user)
    assert sorted(map(tuple, per_user.collect())) == [(u, 10) for u in range(20)]


def test_many_penalties_move_no_ratings(spark, small_dir):
    users = workspace(spark, small_dir).bias_model(2, (0.0, 1.0)).tables["user"]
    assert "hashpartitioning(user_id" not in _plan(users)
    assert users.count() == workspace(spark, small_dir).train().select("user_id").distinct().count()
