"""Compare a Spark DataFrame with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["ratings", "movies", "rating_lines", "movie_lines", "score_requests", "panel_ratings"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, digits: int) -> list:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, str) and pd.isna(v)) else v, digits)
                         for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, sql: str, data_dir: str, digits: int = 6) -> tuple[bool, str]:
    """True when both give the same rows (as multisets), floats rounded."""
    got = spark_df.toPandas()
    con = duck(data_dir)
    want = con.execute(sql).df()
    if list(got.columns) != list(want.columns):
        return False, f"columns {list(got.columns)} != {list(want.columns)}"
    g, w = rows_of(got, digits), rows_of(want, digits)
    if len(g) != len(w):
        return False, f"{len(g)} rows != {len(w)} rows"
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, digits)]
    if bad:
        return False, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return True, f"{len(g)} rows equal"


def _close(a, b, digits):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > 2 * 10 ** (-digits) * max(1.0, abs(y)):
                return False
        elif x != y:
            return False
    return True
