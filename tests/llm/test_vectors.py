"""Vector searches against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.llm import ann, exact_knn

NAN = float("nan")


def table(spark, n=1500, seed=2):
    pick = np.random.default_rng(seed)
    centres = pick.standard_normal((8, 12))
    x = centres[pick.integers(0, 8, n)] + 0.3 * pick.standard_normal((n, 12))
    x[200:700] = x[0]
    x *= pick.choice([0.5, 1.0], (n, 1))
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(x)]
    odd = [(n + 10, None), (n + 20, [NAN] * 12), (n + 30, [None] + [0.0] * 11), (n + 40, [0.0] * 12), (40, rows[40][1])]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)


def brute(rows, every, k, score):
    ids, out = np.array([i for i, _ in rows]), {}
    x = np.array([v for _, v in rows], dtype=np.float64)
    for i, v in enumerate(x):
        if ids[i] % every == 0:
            s = score(v, x)
            order = [j for j in np.lexsort((ids, -s)) if j != i][:k]
            out[int(ids[i])] = [(int(ids[j]), s[j]) for j in order]
    return out


@pytest.mark.parametrize("size", [(8192, 1024), (100, 7)])
def test_exact_equals_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(exact_knn, "BLOCK_ROWS", size[0])
    monkeypatch.setattr(exact_knn, "BLOCK_QUERIES", size[1])
    rows, vectors = table(spark)
    rows.append((1540, [0.0] * 12))
    want = brute(rows, 20, 5, lambda q, x: np.floor(256 * x) @ np.floor(256 * q))
    got = {}
    for r in exact_knn.exact_top_k(vectors, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert got == want


def test_approximate_recall(spark):
    rows, vectors = table(spark)
    want = brute(rows, 20, 20, lambda q, x: (x * q).sum(1))
    got = {}
    for r in ann.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 20, lists=16, probes=6).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == want.keys() and all(len(g) == 20 for g in got.values())
    # Equal scores are equally near.
    hits = sum(score >= want[q][-1][1] - 1e-12 for q, g in got.items() for _, score in g)
    assert hits >= 0.95 * 20 * len(want)


def test_few_and_no_rows(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, -1.0]), (2, [0.5, -1.0])], "vec_id long, embedding array<float>")
    for search in (exact_knn.exact_top_k, ann.nearest_neighbours):
        found = search(rows, F.col("vec_id") == 0, 5).orderBy("rank").collect()
        assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 2)]
        assert search(rows.limit(0), F.col("vec_id") == 0, 5).collect() == []
