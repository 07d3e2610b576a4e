"""The six tables of a rating service, stored as parquet.

``ratings``        rating history (largest, grows with traffic)
``movies``         catalogue (one row per movie_id)
``rating_lines``   raw text lines of newly received ratings
``movie_lines``    raw text lines of catalogue corrections
``score_requests`` requests for a predicted rating
``panel_ratings``  ratings of a standing panel, columns as ``ratings``
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.session import scratch_path

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATING_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

MOVIE_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "movie_lines": MOVIE_LINES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "panel_ratings": RATINGS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet`` (a file or a folder of part files)."""
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its fixed schema (no inference pass over the data).

    Reading with the declared schema keeps the plan identical across files
    and lets Catalyst push filters and column pruning into the parquet scan.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


MOST_MOVIES_SENT = 4_000_000  # some 60 bytes each


def sent_whole(table: DataFrame) -> DataFrame:
    """``table``, one narrow row per movie, marked to be sent to every executor when ratings are joined to it.

    So the ratings stay where they are, and those of a popular movie don't all
    meet in one task. Larger catalogues than ``MOST_MOVIES_SENT`` are left to the planner.
    """
    return F.broadcast(table) if table.count() <= MOST_MOVIES_SENT else table


def write_table(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` of ``out_dir`` and read it back; an existing table is an error.

    Without ``out_dir`` the table gets a new folder in the session's checkpoint folder.
    """
    path = table_path(out_dir or scratch_path(df.sparkSession, name), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
