"""Ingesting raw rating and catalogue lines and upserting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import lines
from reelstat.plans.sql import STARS_SQL
from reelstat.plans.workspace import workspace
from reelstat.sources.tables import write_table


def _parsed_rating_lines(spark, data_dir) -> DataFrame:
    ws = workspace(spark, data_dir)
    return ws._frame("parsed_rating_lines",
                     lambda: lines.parse_rating_lines(ws.table("rating_lines")))


def ingest_rating_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted rating lines as typed events, redeliveries counted once.

    Written as table ``rating_events``, the rejected lines as ``rating_line_rejects``.
    """
    parsed = _parsed_rating_lines(spark, data_dir)
    write_table(lines.rejected_lines(parsed), "rating_line_rejects", out_dir)
    return write_table(lines.accepted_events(parsed), "rating_events", out_dir)


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines that cannot be parsed, with the first failing reason."""
    return lines.rejected_lines(_parsed_rating_lines(spark, data_dir))


def merge_new_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rating history with accepted lines upserted: one row per pair.

    Written as the next state of table ``ratings``. The present one stays as it
    is, so a run that stopped is repeated, and merging the same lines again
    changes nothing.
    """
    events = lines.accepted_events(_parsed_rating_lines(spark, data_dir))
    return write_table(lines.merge_ratings(workspace(spark, data_dir).ratings, events), "ratings", out_dir)


def parse_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted catalogue delta lines as typed rows (repeats kept)."""
    parsed = lines.parse_movie_lines(workspace(spark, data_dir).table("movie_lines"))
    return parsed.where("accepted").select("line_id", "file_name", "movie_id", "title", "genres")


def movie_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue delta lines that cannot be parsed."""
    parsed = lines.parse_movie_lines(workspace(spark, data_dir).table("movie_lines"))
    return parsed.where(~F.col("accepted")).select("line_id", "file_name", "line")


def merge_movie_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current catalogue after applying the deltas, with a changed flag; written as the next state of table ``movies``."""
    return write_table(lines.merge_catalogue(workspace(spark, data_dir).movies, parse_movie_lines(spark, data_dir)), "movies", out_dir)


# Shared SQL: rating lines parsed and classified.
_RATING_LINES_CTE = r"""
t AS (SELECT line_id, file_name, received_at, line,
             regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS txt
      FROM rating_lines),
f AS (SELECT *, string_split(txt, '::') AS parts FROM t),
g AS (SELECT *, len(parts) AS nf,
             regexp_replace(parts[1], '^[ \t]+|[ \t]+$', '', 'g') AS f1,
             regexp_replace(parts[2], '^[ \t]+|[ \t]+$', '', 'g') AS f2,
             regexp_replace(parts[3], '^[ \t]+|[ \t]+$', '', 'g') AS f3,
             regexp_replace(parts[4], '^[ \t]+|[ \t]+$', '', 'g') AS f4,
             regexp_replace(txt, '^[ \t]+|[ \t]+$', '', 'g') = '' AS blank
      FROM f),
c AS (SELECT *,
        CASE WHEN blank THEN 'empty'
             WHEN nf <> 4 THEN 'field_count'
             WHEN NOT (regexp_full_match(f1, '-?[0-9]+') AND regexp_full_match(f2, '-?[0-9]+')
                       AND regexp_full_match(f3, '-?[0-9]+(\.[0-9]+)?')
                       AND regexp_full_match(f4, '-?[0-9]+'))
                  OR TRY_CAST(f1 AS BIGINT) IS NULL OR TRY_CAST(f2 AS BIGINT) IS NULL
                  OR TRY_CAST(f4 AS BIGINT) IS NULL THEN 'bad_number'
             WHEN TRY_CAST(f3 AS DOUBLE) NOT IN """ + STARS_SQL + r""" THEN 'out_of_range'
        END AS reason
      FROM g)"""

INGEST_RATING_LINES_SQL = "WITH " + _RATING_LINES_CTE + r""",
ok AS (SELECT line_id, file_name, received_at, CAST(f1 AS BIGINT) AS user_id,
              CAST(f2 AS BIGINT) AS movie_id, CAST(f3 AS DOUBLE) AS rating, CAST(f4 AS BIGINT) AS ts,
              row_number() OVER (PARTITION BY CAST(f1 AS BIGINT), CAST(f2 AS BIGINT),
                                 CAST(f3 AS DOUBLE), CAST(f4 AS BIGINT)
                                 ORDER BY received_at, line_id) AS rn
       FROM c WHERE reason IS NULL)
SELECT line_id, file_name, received_at, user_id, movie_id, rating, ts FROM ok WHERE rn = 1"""

RATING_LINE_REJECTS_SQL = "WITH " + _RATING_LINES_CTE + """
SELECT line_id, file_name, received_at, line, reason FROM c WHERE reason IS NOT NULL"""

MERGE_NEW_RATINGS_SQL = (INGEST_RATING_LINES_SQL.replace(
    "SELECT line_id, file_name, received_at, user_id, movie_id, rating, ts FROM ok WHERE rn = 1",
    "") + f""",
ev AS (SELECT line_id, received_at, user_id, movie_id, rating, ts FROM ok WHERE rn = 1),
allrows AS (
  SELECT user_id, movie_id, rating, ts, 0 AS src, NULL::TIMESTAMPTZ AS received_at,
         NULL::BIGINT AS line_id FROM ratings WHERE rating IN {STARS_SQL}
  UNION ALL SELECT user_id, movie_id, rating, ts, 1, received_at, line_id FROM ev),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
             ORDER BY ts DESC, src DESC, received_at DESC NULLS LAST, line_id DESC NULLS LAST,
                      rating DESC) AS rn2 FROM allrows)
SELECT user_id, movie_id, rating, ts, CASE WHEN src = 1 THEN 'line' ELSE 'history' END AS source
FROM ranked WHERE rn2 = 1""")

PARSE_MOVIE_LINES_SQL = r"""
WITH t AS (SELECT line_id, file_name,
                  regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS txt
           FROM movie_lines),
p AS (SELECT *, strpos(txt, '::') AS i1 FROM t),
q AS (SELECT *, CASE WHEN i1 > 0 THEN strpos(substr(txt, i1 + 2), '::') ELSE 0 END AS i2 FROM p),
r AS (SELECT line_id, file_name,
             regexp_replace(substr(txt, 1, i1 - 1), '^[ \t]+|[ \t]+$', '', 'g') AS mid,
             substr(txt, i1 + 2, i2 - 1) AS title,
             substr(txt, i1 + 2 + i2 + 1) AS genres
      FROM q WHERE i1 > 0 AND i2 > 0)
SELECT line_id, file_name, CAST(mid AS BIGINT) AS movie_id, title, NULLIF(genres, '') AS genres
FROM r WHERE regexp_full_match(mid, '-?[0-9]+') AND TRY_CAST(mid AS BIGINT) IS NOT NULL"""

MERGE_MOVIE_CATALOGUE_SQL = "WITH d AS (" + PARSE_MOVIE_LINES_SQL.replace("WITH t AS", "WITH t AS", 1) + """),
latest AS (SELECT movie_id, arg_max(title, line_id) AS title, arg_max(genres, line_id) AS genres,
                  max(line_id) AS lid FROM d GROUP BY movie_id),
latest2 AS (SELECT d.movie_id, d.title, d.genres FROM d JOIN latest l
            ON d.movie_id = l.movie_id AND d.line_id = l.lid)
SELECT coalesce(m.movie_id, l.movie_id) AS movie_id,
       CASE WHEN l.movie_id IS NOT NULL THEN l.title ELSE m.title END AS title,
       CASE WHEN l.movie_id IS NOT NULL THEN l.genres ELSE m.genres END AS genres,
       (m.movie_id IS NULL
        OR m.title IS DISTINCT FROM (CASE WHEN l.movie_id IS NOT NULL THEN l.title ELSE m.title END)
        OR m.genres IS DISTINCT FROM (CASE WHEN l.movie_id IS NOT NULL THEN l.genres ELSE m.genres END))
         AS changed
FROM movies m FULL OUTER JOIN latest2 l ON m.movie_id = l.movie_id"""
