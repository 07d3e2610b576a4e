"""Joining ratings to the catalogue and deriving time features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import release_year, utc_year
from reelstat.sources.tables import sent_whole

ENRICHED_COLUMNS = ["user_id", "movie_id", "rating", "ts", "title", "genres",
                    "year", "release_year", "years_since_release"]


def catalogue_features(movies: DataFrame) -> DataFrame:
    """One row per movie: movie_id, title, genres, release_year."""
    return movies.select("movie_id", "title", "genres",
                         release_year("title").alias("release_year"))


def enrich(ratings: DataFrame, movies: DataFrame, keep=()) -> DataFrame:
    """Left join ratings to the catalogue and add year features.

    year = UTC calendar year of ts; release_year from the title;
    years_since_release = year - release_year (negative allowed, null when
    the release year is unknown or the movie is missing). The catalogue
    is one row per movie, so it is sent to the ratings, which stay where they are.
    Columns named in ``keep`` are carried through after the standard ones.
    """
    cat = sent_whole(catalogue_features(movies))
    out = (ratings.join(cat, "movie_id", "left")
           .withColumn("year", utc_year("ts"))
           .withColumn("years_since_release", F.col("year") - F.col("release_year")))
    return out.select(*ENRICHED_COLUMNS, *keep)


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: column_name, data_type, n_rows, n_null - in one pass.

    All counts come from a single aggregate; the one-row result is turned
    into one row per column with ``stack``.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.when(F.col(f"`{f.name}`").isNull(), True)).alias(f"_null{i}"))
    counts = df.agg(*aggs)
    items = [F.struct(F.lit(f.name).alias("column_name"),
                      F.lit(f.dataType.simpleString()).alias("data_type"),
                      F.col("_n").alias("n_rows"),
                      F.col(f"_null{i}").alias("n_null"))
             for i, f in enumerate(fields)]
    return (counts.select(F.explode(F.array(*items)).alias("r"))
            .select("r.column_name", "r.data_type",
                    F.col("r.n_rows").cast("long").alias("n_rows"),
                    F.col("r.n_null").cast("long").alias("n_null")))
