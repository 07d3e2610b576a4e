"""Readers for the classic ``::``-separated text exports.

``ratings.dat``: ``userId::movieId::rating::timestamp`` per line.
``movies.dat``:  ``movieId::title::genres`` per line; the genres field keeps
any later ``::``, so the file is split at the first two separators only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.sources.tables import RATINGS_SCHEMA, load_table, table_path


def read_ratings_dat(spark: SparkSession, path: str) -> DataFrame:
    """Typed ratings from ``::`` text; malformed numbers become null.

    The CSV reader accepts a multi-character separator and, with quoting
    off, keeps quotes as text; PERMISSIVE mode turns bad fields into nulls.
    """
    return (spark.read
            .option("sep", "::")
            .option("quote", "")
            .option("mode", "PERMISSIVE")
            .schema(RATINGS_SCHEMA)
            .csv(path))


def read_movies_dat(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue rows from ``::`` text, split at the first two separators."""
    parts = F.split(F.col("value"), "::", 3)
    return (spark.read.text(path)
            .where(F.size(parts) == 3)
            .select(
                F.expr("try_cast(trim(split(value, '::', 3)[0]) as bigint)").alias("movie_id"),
                parts.getItem(1).alias("title"),
                F.nullif(parts.getItem(2), F.lit("")).alias("genres"))
            .where(F.col("movie_id").isNotNull()))


def import_exports(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write ``ratings.dat`` and ``movies.dat`` in ``folder`` as tables; return them joined.

    ``out_dir`` can then serve as the data folder of every analysis of these
    two tables. The result has one row per rating line, with title and genres
    null where the catalogue lacks the movie.
    """
    read_ratings_dat(spark, os.path.join(folder, "ratings.dat")).write.parquet(table_path(out_dir, "ratings"))
    read_movies_dat(spark, os.path.join(folder, "movies.dat")).write.parquet(table_path(out_dir, "movies"))
    return (load_table(spark, out_dir, "ratings").join(load_table(spark, out_dir, "movies"), "movie_id", "left")
            .select("user_id", "movie_id", "rating", "ts", "title", "genres"))
