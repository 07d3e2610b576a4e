"""Analyses of the rating history itself: cleaning, defects, enrichment.

Every function takes (spark, data_dir) - data_dir holds the parquet tables -
and returns a DataFrame. The ``*_SQL`` constants state the same result in
plain SQL over the tables (registered as views under their names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import cleaning, enrich
from reelstat.plans.sql import ENRICHED_CTE, STARS_SQL, VALID_CTE
from reelstat.plans.workspace import workspace
from reelstat.sources.tables import write_table


def clean_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid star values only, one current rating per (user_id, movie_id).

    With ``out_dir`` the table is written there as ``clean_ratings``, and the
    dropped rows with their reasons as ``ratings_quarantine``.
    """
    valid = workspace(spark, data_dir).valid()
    if out_dir is None:
        return valid
    write_table(ratings_quarantine(spark, data_dir), "ratings_quarantine", out_dir)
    return write_table(valid, "clean_ratings", out_dir)


CLEAN_RATINGS_SQL = f"WITH {VALID_CTE} SELECT * FROM valid"


def ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows dropped by cleaning, once each, with reason and copies."""
    ws = workspace(spark, data_dir)
    return cleaning.quarantine_ratings(ws.ratings, ws.valid())


RATINGS_QUARANTINE_SQL = f"""
WITH {VALID_CTE},
rows AS (SELECT user_id, movie_id, rating, ts, count(*) AS copies
         FROM ratings GROUP BY ALL)
SELECT r.user_id, r.movie_id, r.rating, r.ts,
       CASE WHEN r.rating IS NULL THEN 'null_rating'
            WHEN r.rating NOT IN {STARS_SQL} THEN 'bad_rating'
            ELSE 'superseded' END AS reason,
       r.copies
FROM rows r
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.user_id = r.user_id AND v.movie_id = r.movie_id
                  AND v.rating = r.rating AND v.ts = r.ts)"""


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each defect kind in the history (check, n)."""
    ws = workspace(spark, data_dir)
    return cleaning.quality_report(ws.ratings, ws.movies)


RATINGS_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT user_id, movie_id, rating, ts, count(*) AS copies FROM ratings GROUP BY ALL)
SELECT 'rows' AS "check", (SELECT count(*) FROM ratings) AS n
UNION ALL SELECT 'null_rating', (SELECT count(*) FROM ratings WHERE rating IS NULL)
UNION ALL SELECT 'bad_rating', (SELECT count(*) FROM ratings
                                WHERE rating IS NOT NULL AND rating NOT IN {STARS_SQL})
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM ratings) - (SELECT count(*) FROM d)
UNION ALL SELECT 'rerated_pairs', (SELECT count(*) FROM (
    SELECT user_id, movie_id FROM d WHERE rating IN {STARS_SQL}
    GROUP BY user_id, movie_id HAVING count(*) > 1))
UNION ALL SELECT 'unknown_movie', (SELECT count(*) FROM ratings
                                   WHERE movie_id NOT IN (SELECT movie_id FROM movies))
UNION ALL SELECT 'ts_before_1995', (SELECT count(*) FROM ratings WHERE ts < 788918400)"""


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings with title, genres, year, release_year, years_since_release."""
    return workspace(spark, data_dir).enriched()


ENRICH_RATINGS_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count and null count of every column of the enriched table."""
    return enrich.table_profile(workspace(spark, data_dir).enriched())
