"""Joint effects, newcomers' vectors, matrix tiles and trend bands against numpy, SQL and published tables."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import compare
from reelstat.functions.student import t_quantile
from reelstat.operators import tiles
from reelstat.plans import bias, explore, matrix
from reelstat.plans.workspace import workspace


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_joint_effects_are_the_minimum(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    got = bias.joint_effects(spark, data_dir, 4.0, str(tmp_path)).toPandas()
    rows = workspace(spark, data_dir).train().select("rating", "movie_id", "user_id", "years_since_release", "genres").toPandas()
    mean = got[got.effect == "mean"].iloc[0]
    assert mean.n == len(rows) and abs(mean.value - rows.rating.mean()) < 1e-9
    text = lambda x: "null" if x is None or x != x else x if isinstance(x, str) else str(int(x))
    value = {(r.effect, text(r.key)): r.value for r in got.itertuples() if r.effect != "mean"}
    columns = {"movie": "movie_id", "user": "user_id", "time": "years_since_release", "genre": "genres"}
    parts = {e: np.array([value[e, text(x)] for x in rows[c]]) for e, c in columns.items()}
    left = rows.rating.to_numpy() - mean.value - sum(parts.values())
    # At the minimum, every effect is the shrunken mean of what the other three leave.
    for effect, column in columns.items():
        keys = rows[column].map(text)
        own = (left + parts[effect])
        for key, at in keys.groupby(keys).groups.items():
            assert abs(own[np.asarray(at)].sum() / (len(at) + 4.0) - value[effect, key]) < 1e-4
        assert got[got.effect == effect].n.sum() == len(rows)
    errors = {r.effects: r.rmse for r in spark.read.parquet(str(tmp_path / "joint_effects_error.parquet")).collect()}
    assert errors.keys() == {"together", "in turn"} and errors["together"] > 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tiles_equal_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = matrix.rating_matrix_tiles(spark, data_dir)
    as_text = got.select("tile_row", "tile_col", *[F.array_join(F.col(c).cast("array<string>"), ",").alias(c) for c in ("rows", "cols", "ratings")])
    ok, msg = compare(as_text, f"SELECT tile_row, tile_col, array_to_string(rows, ',') AS rows, array_to_string(cols, ',') AS cols, "
                               f"array_to_string(ratings, ',') AS ratings FROM ({matrix.RATING_MATRIX_TILES_SQL})", data_dir)
    assert ok, msg


@pytest.mark.parametrize("turned", [False, True])
def test_products_equal_numpy(spark, turned):
    pick = np.random.default_rng(8)
    cells = np.where(pick.random((50, 23)) < 0.3, pick.integers(1, 11, (50, 23)) / 2, 0)
    cells[4] = 0
    ratings = spark.createDataFrame([(100 + u, 7 * m, float(cells[u, m])) for u, m in zip(*map(np.ndarray.tolist, np.nonzero(cells)))],
                                    "user_id long, movie_id long, rating double")
    cells = cells[cells.any(1)][:, cells.any(0)]
    stored = tiles.matrix_tiles(ratings, tiles.places(ratings, "user_id", "u"), tiles.places(ratings, "movie_id", "m"), size=8)
    whole = cells.T if turned else cells
    dense = pick.standard_normal((whole.shape[1], 3))
    got = tiles.times(stored, spark.createDataFrame(list(enumerate(dense.tolist())), "place long, values array<double>"), 3, turned, size=8).collect()
    assert np.allclose(np.array([r["values"] for r in sorted(got)]), whole @ dense)


def test_t_quantiles_match_published_tables():
    table = {(0.975, 1): 12.7062, (0.975, 2): 4.3027, (0.975, 10): 2.2281, (0.975, 100): 1.9840, (0.95, 5): 2.0150, (0.995, 30): 2.7500,
             (0.9, 1): 3.0777, (0.975, 100_000): 1.9600}
    for (p, freedom), want in table.items():
        assert abs(t_quantile(p, freedom) - want) < 6e-5


def test_trend_bands(spark, small_dir):
    got = explore.trend_bands(spark, small_dir).toPandas()
    for trend, plan in (("release_year", explore.mean_by_release_year), ("years_since_release", explore.mean_by_years_since_release)):
        points = plan(spark, small_dir).toPandas().dropna(subset=[trend]).sort_values(trend)
        mine = got[got.trend == trend].sort_values("x")
        q = t_quantile(0.975, len(points) - 2)
        assert mine.x.tolist() == points[trend].tolist() and math.isclose(q, 2.0, abs_tol=0.3)
        assert np.allclose(mine.lower, points.fit - q * points.se_fit) and np.allclose(mine.upper, points.fit + q * points.se_fit)
