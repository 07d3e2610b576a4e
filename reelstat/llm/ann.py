"""Approximate nearest neighbours by inner product, with an adaptive dimension scan.

Rows are filed in lists around trained centres, and a query looks into the
nearest lists only. Within a list, the vectors are rotated at random and
stored in blocks of columns. After each block, a candidate whose partial
distance is already too large, by a test on what the other dimensions must
add, is given up.

Inner products become distances by one more component: with M the largest
norm, x gets sqrt(M^2 - |x|^2) and a query gets 0.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.tables import stored
from reelstat.llm.vectors import best_rows, block_best, matrix, usable

BLOCK_ROWS = 8192
BLOCK_QUERIES = 512
COLUMNS = 16       # dimensions per block of columns
CONFIDENCE = 3.0   # standard errors that a partial distance must be over the bound


def train_centres(sample: np.ndarray, n: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """k-means centres of a bounded sample."""
    pick = np.random.default_rng(seed)
    centres = sample[pick.choice(len(sample), min(n, len(sample)), replace=False)]
    for _ in range(rounds):
        near = ((centres**2).sum(1) - 2 * sample @ centres.T).argmin(1)
        for c in range(len(centres)):
            if (near == c).any():
                centres[c] = sample[near == c].mean(0)
    return centres


def extended(x: np.ndarray, largest: float) -> np.ndarray:
    return np.c_[x, np.sqrt(np.maximum(0.0, largest**2 - (x**2).sum(1)))]


def rotation(size: int, seed: int = 11) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def adaptive_scan(queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Which rows may be among a query's ``k`` nearest: a boolean per query and row.

    The bound is the k-th distance among the first rows. A random rotation
    spreads a distance over all dimensions, so after d of D of them about d/D
    of the square is known, with a relative error of about sqrt(2/d).
    """
    size = rows.shape[1]
    first = rows[:max(64, 4 * k)]
    square = ((queries[:, None, :] - first[None]) ** 2).sum(-1)
    place = min(k, len(first) - 1)
    bound = np.partition(square, place, axis=1)[:, place]
    columns = [np.ascontiguousarray(rows[:, c:c + COLUMNS].T) for c in range(0, size, COLUMNS)]
    near = np.zeros((len(queries), len(rows)), dtype=bool)
    for i, query in enumerate(queries):
        alive, partial = np.arange(len(rows)), np.zeros(len(rows))
        for c, block in enumerate(columns):
            part = query[c * COLUMNS:c * COLUMNS + len(block), None]
            partial = partial + ((block[:, alive] - part) ** 2).sum(0)
            seen = min((c + 1) * COLUMNS, size)
            slack = 1.0 if seen == size else (1 + CONFIDENCE * np.sqrt(2.0 / seen) * np.sqrt(1 - seen / size))
            stay = partial <= bound[i] * seen / size * slack + 1e-9 * (1 + bound[i])
            alive, partial = alive[stay], partial[stay]
        near[i, alive] = True
    return near


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, lists: int = 32, probes: int = 24,
                       sample: int = 20_000) -> DataFrame:
    """query_id, rank, vec_id, score: about the ``k`` largest inner products per query row.

    Every usable row is indexed; only the ``lists`` centres are trained on a
    sample of at most ``sample`` rows. The score is exact on the original
    vectors. A query's own id is no candidate and ties go to the smaller
    vec_id. If the probed lists hold fewer than ``k`` candidates, the query is
    answered from all lists. Vectors that are null, zero or have null or
    non-finite components take no part. An id that occurs several times counts
    once as a candidate.
    """
    spark = vectors.sparkSession
    rows = (vectors.where(usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
            .select("vec_id", F.col("embedding").cast("array<double>").alias("v")))
    drawn = matrix([r.v for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("v").collect()])
    if not len(drawn):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    largest = rows.agg(F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))).first()[0]
    centres = train_centres(extended(drawn, largest), lists)
    shared = spark.sparkContext.broadcast((centres, rotation(centres.shape[1])))
    n_lists, probes = len(centres), min(probes, len(centres))

    def file(batches):
        centres, _ = shared.value
        for b in batches:
            if b.num_rows:
                x = extended(matrix(b.column(1).to_pylist()), largest)
                home = ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)
                yield pa.record_batch([b.column(0), b.column(1), pa.array(home.astype(np.int32))],
                                      names=["vec_id", "v", "list"])

    index = stored(rows.mapInArrow(file, "vec_id long, v array<double>, list int")
                   .withColumn("is_query", F.coalesce(is_query, F.lit(False))), "vector_lists")
    held = np.zeros(n_lists, dtype=np.int64)
    for r in index.groupBy("list").count().collect():
        held[r["list"]] = r["count"]
    n_queries = index.where("is_query").count()
    parts, query_parts = np.maximum(1, -(-held // BLOCK_ROWS)), max(1, -(-n_queries // (4 * BLOCK_QUERIES)))

    def probe(batches):
        """Send each query to every part of its nearest lists, and of more while those hold too few rows."""
        centres, _ = shared.value
        for b in batches:
            if not b.num_rows:
                continue
            x = matrix(b.column(1).to_pylist())
            order = ((centres**2).sum(1) - 2 * np.c_[x, np.zeros(len(x))] @ centres.T).argsort(1, kind="stable")
            before = np.cumsum(held[order], axis=1) - held[order]
            row, place = np.nonzero((np.arange(n_lists) < probes) | (before <= 2 * k))
            to = order[row, place]
            part = np.concatenate([np.arange(parts[t]) for t in to])
            row, to = np.repeat(row, parts[to]), np.repeat(to, parts[to])
            for k0 in range(0, len(row), 1 << 14):
                s = slice(k0, k0 + (1 << 14))
                yield pa.record_batch([b.column(0).take(pa.array(row[s])), b.column(1).take(pa.array(row[s])),
                                       pa.array(to[s].astype(np.int32)), pa.array(part[s])],
                                      names=["vec_id", "v", "list", "part"])

    asked = (index.where("is_query").select("vec_id", "v").mapInArrow(probe, "vec_id long, v array<double>, list int, part long")
             .withColumn("query_part", F.pmod(F.xxhash64("vec_id"), F.lit(query_parts))))
    n_parts = F.element_at(F.array(*[F.lit(int(n)) for n in parts]), F.col("list") + 1)
    stock = index.select("vec_id", "v", "list", F.pmod(F.xxhash64("vec_id", "v"), n_parts).alias("part"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_parts - 1).cast("long"))).alias("query_part"))

    def solve(queries: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if queries.empty or near.empty:
            return pd.DataFrame({"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})
        near = near.sort_values("vec_id", kind="stable")
        ids, x, turn = near["vec_id"].to_numpy(), matrix(near["v"]), shared.value[1]
        turned, out = extended(x, largest) @ turn, []
        for k0 in range(0, len(queries), 64):
            own, q = queries["vec_id"].to_numpy()[k0:k0 + 64], matrix(queries["v"][k0:k0 + 64])
            # One more place for the query itself, which is no candidate.
            alive = adaptive_scan(np.c_[q, np.zeros(len(q))] @ turn, turned, k + 1)
            scores = np.full(alive.shape, -np.inf)
            row, column = np.nonzero(alive)
            scores[row, column] = (q[row] * x[column]).sum(1)  # summed alike for every pair, so equal vectors tie
            found = block_best(own, ids, scores, k)
            real = found[2] > -np.inf
            out.append(pd.DataFrame({c: f[real] for c, f in zip(columns, found)}))
        return pd.concat(out)

    keys = ["list", "part", "query_part"]
    found = asked.groupBy(*keys).cogroup(stock.groupBy(*keys)).applyInPandas(solve, "query_id long, vec_id long, score double")
    return best_rows(found, k)
