"""Building blocks for the reference SQL written beside each analysis.

The SQL states what an analysis returns in the plainest form (window
functions, row_number, straightforward joins) over the parquet tables
registered as views under their own names; tests run it in DuckDB and compare
it with the Spark plans, which are built differently.
"""

# The ten star values as a SQL list.
STARS_SQL = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

# Current valid ratings: valid stars; per pair the latest ts, then higher rating.
VALID_CTE = f"""
valid AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT user_id, movie_id, rating, ts,
           row_number() OVER (PARTITION BY user_id, movie_id
                              ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings WHERE rating IN {STARS_SQL}) t
  WHERE rn = 1)"""

# Release year: first Unicode white space followed by "(YYYY)".
RELEASE_YEAR_SQL = (
    r"TRY_CAST(NULLIF(regexp_extract(title, '[\s\p{Zs}\x{2028}\x{2029}\x{85}]\(([0-9]{4})\)', 1), '') AS INTEGER)")

ENRICHED_CTE = VALID_CTE + f""",
catalogue AS (
  SELECT movie_id, title, genres, {RELEASE_YEAR_SQL} AS release_year FROM movies),
enriched AS (
  SELECT v.user_id, v.movie_id, v.rating, v.ts, c.title, c.genres,
         CAST(year(make_timestamp(v.ts * 1000000)) AS INTEGER) AS year,
         c.release_year,
         CAST(year(make_timestamp(v.ts * 1000000)) AS INTEGER) - c.release_year AS years_since_release
  FROM valid v LEFT JOIN catalogue c ON v.movie_id = c.movie_id)"""


def stratified_cte(name: str, source: str, seed: int, p: float) -> str:
    """CTE ``name``: rows of ``source`` with _cand (first ceil(p*n) per stratum)."""
    return f"""
{name}_cuts AS (
  SELECT quantile_cont(rating, 0.25) AS c1, quantile_cont(rating, 0.5) AS c2,
         quantile_cont(rating, 0.75) AS c3 FROM {source}),
{name}_cutlist AS (
  SELECT DISTINCT c FROM (SELECT c1 AS c FROM {name}_cuts UNION ALL
                          SELECT c2 FROM {name}_cuts UNION ALL SELECT c3 FROM {name}_cuts)),
{name}_strata AS (
  SELECT s.*, (SELECT count(*) FROM {name}_cutlist WHERE c < s.rating) AS stratum,
         md5('{seed}|' || s.user_id || '|' || s.movie_id) AS h
  FROM {source} s),
{name} AS (
  SELECT user_id, movie_id, rating, ts,
         row_number() OVER (PARTITION BY stratum ORDER BY h, user_id, movie_id)
           <= ceil({p} * count(*) OVER (PARTITION BY stratum)) AS _cand
  FROM {name}_strata)"""


HOLDOUT_CTE = ENRICHED_CTE + "," + stratified_cte("hs", "valid", 1, 0.1) + """,
hs_rest_users AS (SELECT DISTINCT user_id FROM hs WHERE NOT _cand),
hs_rest_movies AS (SELECT DISTINCT movie_id FROM hs WHERE NOT _cand),
holdout AS (
  SELECT user_id, movie_id, rating, ts,
         CASE WHEN _cand AND user_id IN (SELECT user_id FROM hs_rest_users)
                   AND movie_id IN (SELECT movie_id FROM hs_rest_movies)
              THEN 'validation' ELSE 'work' END AS part
  FROM hs),
work AS (SELECT user_id, movie_id, rating, ts FROM holdout WHERE part = 'work')"""

WORK_SPLIT_CTE = HOLDOUT_CTE + "," + stratified_cte("ws", "work", 755, 0.1) + """,
ws_rest_users AS (SELECT DISTINCT user_id FROM ws WHERE NOT _cand),
ws_rest_movies AS (SELECT DISTINCT movie_id FROM ws WHERE NOT _cand),
work_split AS (
  SELECT user_id, movie_id, rating, ts, 'train' AS part FROM ws WHERE NOT _cand
  UNION ALL
  SELECT user_id, movie_id, rating, ts, 'test' AS part FROM ws
  WHERE _cand AND user_id IN (SELECT user_id FROM ws_rest_users)
    AND movie_id IN (SELECT movie_id FROM ws_rest_movies)),
modelling AS (
  SELECT w.*, c.genres,
         CAST(year(make_timestamp(w.ts * 1000000)) AS INTEGER) - c.release_year AS years_since_release
  FROM work_split w LEFT JOIN catalogue c ON w.movie_id = c.movie_id),
train AS (SELECT * FROM modelling WHERE part = 'train'),
test AS (SELECT * FROM modelling WHERE part = 'test')"""


def effects_cte(source: str, lam: float, prefix: str = "e") -> str:
    """CTEs {prefix}_mu, {prefix}_bi, {prefix}_bu, {prefix}_bt, {prefix}_bg fitted on ``source``."""
    p = prefix
    return f"""
{p}_mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM {source}),
{p}_bi AS (
  SELECT movie_id, count(*) AS n, sum(rating - mu) / (count(*) + {lam}) AS b_i
  FROM {source}, {p}_mu GROUP BY movie_id),
{p}_bu AS (
  SELECT t.user_id, count(*) AS n, sum(t.rating - mu - b_i) / (count(*) + {lam}) AS b_u
  FROM {source} t JOIN {p}_bi USING (movie_id), {p}_mu GROUP BY t.user_id),
{p}_bt AS (
  SELECT t.years_since_release, count(*) AS n,
         sum(t.rating - mu - b_i - b_u) / (count(*) + {lam}) AS b_t
  FROM {source} t JOIN {p}_bi USING (movie_id) JOIN {p}_bu USING (user_id), {p}_mu
  GROUP BY t.years_since_release),
{p}_bg AS (
  SELECT t.genres, count(*) AS n,
         sum(t.rating - mu - b_i - b_u - b_t) / (count(*) + {lam}) AS b_g
  FROM {source} t JOIN {p}_bi USING (movie_id) JOIN {p}_bu USING (user_id)
  JOIN {p}_bt bt ON t.years_since_release IS NOT DISTINCT FROM bt.years_since_release, {p}_mu
  GROUP BY t.genres)"""


def scored_sql(rows: str, prefix: str, n_effects: int) -> str:
    """SELECT of rows with b_i..b_g looked up and prediction (null if any missing)."""
    p = prefix
    terms = ["mu", "b_i", "b_u", "b_t", "b_g"][: n_effects + 1]
    return f"""
  SELECT r.*, bi.b_i, bu.b_u, bt.b_t, bg.b_g, {' + '.join(terms)} AS prediction
  FROM {rows} r CROSS JOIN {p}_mu
  LEFT JOIN {p}_bi bi ON r.movie_id = bi.movie_id
  LEFT JOIN {p}_bu bu ON r.user_id = bu.user_id
  LEFT JOIN {p}_bt bt ON r.years_since_release IS NOT DISTINCT FROM bt.years_since_release
  LEFT JOIN {p}_bg bg ON r.genres IS NOT DISTINCT FROM bg.genres"""


# The penalty grid 0, 0.25, ..., 10 as a SQL table.
LAMBDAS_CTE = "lambdas AS (SELECT range * 0.25 AS lam FROM range(41))"


def grid_effects_cte(source: str, prefix: str = "g") -> str:
    """Effects of ``source`` for every lambda of the grid (column lam)."""
    p = prefix
    return f"""
{p}_mu AS (SELECT avg(rating) AS mu FROM {source}),
{p}_bi AS (
  SELECT l.lam, movie_id, sum(rating - mu) / (count(*) + l.lam) AS b_i
  FROM {source}, {p}_mu, lambdas l GROUP BY l.lam, movie_id),
{p}_bu AS (
  SELECT bi.lam, t.user_id, sum(t.rating - mu - b_i) / (count(*) + bi.lam) AS b_u
  FROM {source} t JOIN {p}_bi bi USING (movie_id), {p}_mu GROUP BY bi.lam, t.user_id),
{p}_bt AS (
  SELECT bi.lam, t.years_since_release,
         sum(t.rating - mu - b_i - b_u) / (count(*) + bi.lam) AS b_t
  FROM {source} t JOIN {p}_bi bi USING (movie_id)
  JOIN {p}_bu bu ON bu.user_id = t.user_id AND bu.lam = bi.lam, {p}_mu
  GROUP BY bi.lam, t.years_since_release),
{p}_bg AS (
  SELECT bi.lam, t.genres, sum(t.rating - mu - b_i - b_u - b_t) / (count(*) + bi.lam) AS b_g
  FROM {source} t JOIN {p}_bi bi USING (movie_id)
  JOIN {p}_bu bu ON bu.user_id = t.user_id AND bu.lam = bi.lam
  JOIN {p}_bt bt ON t.years_since_release IS NOT DISTINCT FROM bt.years_since_release
                AND bt.lam = bi.lam, {p}_mu
  GROUP BY bi.lam, t.genres),
{p}_scores AS (
  SELECT l.lam,
         CASE WHEN count(*) FILTER (WHERE b_i IS NULL OR b_u IS NULL OR b_t IS NULL OR b_g IS NULL) = 0
              THEN sqrt(avg((r.rating - (mu + b_i + b_u + b_t + b_g)) ^ 2)) END AS rmse,
         count(*) FILTER (WHERE b_i IS NULL OR b_u IS NULL OR b_t IS NULL OR b_g IS NULL) AS n_missing
  FROM test r CROSS JOIN lambdas l CROSS JOIN {p}_mu
  LEFT JOIN {p}_bi bi ON r.movie_id = bi.movie_id AND bi.lam = l.lam
  LEFT JOIN {p}_bu bu ON r.user_id = bu.user_id AND bu.lam = l.lam
  LEFT JOIN {p}_bt bt ON r.years_since_release IS NOT DISTINCT FROM bt.years_since_release
                     AND bt.lam = l.lam
  LEFT JOIN {p}_bg bg ON r.genres IS NOT DISTINCT FROM bg.genres AND bg.lam = l.lam
  GROUP BY l.lam),
{p}_pick AS (SELECT lam FROM {p}_scores WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1),
{p}_best AS (SELECT coalesce((SELECT lam FROM {p}_pick), 0.0) AS lam)"""
