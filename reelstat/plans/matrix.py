"""The full rating matrix, stored for products over all ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import tiles
from reelstat.plans.sql import VALID_CTE
from reelstat.plans.workspace import workspace
from reelstat.sources.tables import write_table


def rating_matrix_tiles(spark: SparkSession, data_dir: str, size: int = tiles.TILE, out_dir: str | None = None) -> DataFrame:
    """The user x movie matrix of all current ratings in square tiles.

    Also written: ``matrix_users`` and ``matrix_movies``, the place of every
    user and movie, and ``matrix_user_sums``, the matrix times a column of ones:
    the stars that each user has given in all.
    """
    ratings = workspace(spark, data_dir).valid()
    users, movies = (tiles.places(ratings, key, name, out_dir) for key, name in (("user_id", "matrix_users"), ("movie_id", "matrix_movies")))
    stored = write_table(tiles.matrix_tiles(ratings, users, movies, size), "rating_matrix_tiles", out_dir)
    ones = movies.select("place", F.array(F.lit(1.0)).alias("values"))
    write_table(tiles.times(stored, ones, 1, size=size).select("place", F.col("values")[0].alias("stars")), "matrix_user_sums", out_dir)
    return stored


RATING_MATRIX_TILES_SQL = f"""
WITH {VALID_CTE},
u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS r FROM (SELECT DISTINCT user_id FROM valid)),
m AS (SELECT movie_id, row_number() OVER (ORDER BY movie_id) - 1 AS c FROM (SELECT DISTINCT movie_id FROM valid))
SELECT r // 1024 AS tile_row, c // 1024 AS tile_col,
       list(CAST(r % 1024 AS INTEGER) ORDER BY r, c) AS rows, list(CAST(c % 1024 AS INTEGER) ORDER BY r, c) AS cols,
       list(rating ORDER BY r, c) AS ratings
FROM valid JOIN u USING (user_id) JOIN m USING (movie_id) GROUP BY ALL"""
