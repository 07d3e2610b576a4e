"""k-means with bounds against the same rounds with every distance computed."""

import hashlib

import numpy as np
import pytest

from reelstat.llm import centroids


def brute(rows, clusters, rounds, steps):
    x = np.floor(np.array([v for _, v in rows], dtype=np.float64) * steps).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), x[i].tolist()))
    centre = x[order[:clusters]].copy()
    for last in [False] * rounds + [True]:
        square = ((x[:, None] - centre[None]) ** 2).sum(2)
        cluster = square.argmin(1)
        for c in range(len(centre)) if not last else ():
            if (cluster == c).any():
                centre[c] = x[cluster == c].sum(0) // (cluster == c).sum()
    return cluster, square.min(1), centre


@pytest.mark.parametrize("spread,rounds", [(0.05, 10), (0.6, 7), (0.0, 3)])
def test_equals_brute_force(spark, spread, rounds):
    pick = np.random.default_rng(4)
    x = pick.standard_normal((6, 5))[pick.integers(0, 6, 900)] + spread * pick.standard_normal((900, 5))
    x[100:300] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5, x[7].tolist()), (None, x[8].tolist())]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 4), (2003, [float("nan")] * 5), (2004, [None] * 5), (2005, [float("inf")] + [0.0] * 4)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    got = centroids.centroid_clusters(table, clusters=6, rounds=rounds, length=5, steps=64).collect()
    cluster, square, centre = brute(rows, 6, rounds, 64)
    key = lambda r: tuple((v is None, v or 0) for v in r)
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in got), key=key) == sorted(
        ((i, int(c), int(d)) for (i, _), c, d in zip(rows, cluster, square)), key=key)
    for r in got:
        assert r.centroid == centre[r.cluster].tolist() and r.inertia == square.sum()
        assert r.cluster_inertia == square[cluster == r.cluster].sum()


def test_bounds_spare_rows(spark):
    pick = np.random.default_rng(1)
    x = np.floor(1000 * (3 * pick.standard_normal((4, 8))[pick.integers(0, 4, 2000)] + 0.3 * pick.standard_normal((2000, 8)))).astype(np.int64)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, v array<bigint>")
    compared = centroids.cluster_vectors(rows, x[:4], 7)[2]
    assert compared[0] == compared[1] == compared[3] == 2000 and max(compared[2], *compared[4:]) < 500


def test_approach_holds_for_every_point():
    pick = np.random.default_rng(0)
    less = 0
    for _ in range(300):
        centre, before, after = pick.standard_normal((3, 4)) * [[3], [3], [1]]
        after, radius = before + after, pick.uniform(0, 3)
        points = pick.standard_normal((500, 4))
        points = centre + radius * points / np.linalg.norm(points, axis=1)[:, None] * pick.uniform(0, 1, (500, 1)) ** 0.1
        nearer = np.linalg.norm(points - before, axis=1) - np.linalg.norm(points - after, axis=1)
        bound, moved = centroids.approach(centre, radius, before, after), np.linalg.norm(after - before)
        assert nearer.max() <= bound + 1e-9 and bound <= moved
        less += bound < 0.9 * moved
    assert less > 100


def test_large_numbers_and_no_rows(spark):
    points = np.array([[3 * 10**8, 1], [3 * 10**8, 0]])
    assert centroids.squared_distances(points, np.array([[0, 0]])).tolist() == [[9 * 10**16 + 1], [9 * 10**16]]
    assert centroids.centroid_clusters(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
