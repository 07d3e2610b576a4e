"""Exact top-k search by inner product, as a Voronoi join.

Rows and queries belong to their nearest pivot. For each group of queries a
summary of all rows gives a score that every query of the group reaches k
times. A row is sent only to the groups where it could score as much. There,
blocks of queries meet blocks of rows, so no task's size grows with the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.tables import stored
from reelstat.llm.vectors import best_rows, block_best, matrix, usable

PIVOTS = 64
BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024


def whole_steps(vectors: DataFrame, steps: int) -> DataFrame:
    """vec_id and ``v``: floor(steps * x) of each component. Unusable vectors are left out."""
    return (vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * steps)).alias("v")))


def choose_pivots(rows: DataFrame, n: int) -> np.ndarray:
    """``n`` different vectors, drawn by a hash of their content (a bounded sample)."""
    drawn = rows.select("v").distinct().orderBy(F.xxhash64("v"), "v").limit(n).collect()
    return matrix([r.v for r in drawn])


def nearest(points: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each point's nearest pivot and the distance to it."""
    square = (points**2).sum(1)[:, None] - 2 * points @ pivots.T + (pivots**2).sum(1)
    group = square.argmin(1)
    return group, np.sqrt(((points - pivots[group]) ** 2).sum(1))


def _grouped(rows: DataFrame, pivots) -> DataFrame:
    def run(batches):
        for b in batches:
            if b.num_rows:
                group, distance = nearest(matrix(b.column(1).to_pylist()), pivots.value)
                yield pa.record_batch([b.column(0), b.column(1), pa.array(group.astype(np.int32)), pa.array(distance)],
                                      names=["vec_id", "v", "cell", "distance"])
    return rows.mapInArrow(run, "vec_id long, v array<bigint>, cell int, distance double")


def _floors(rows: DataFrame, pivots, radius: np.ndarray, k: int) -> np.ndarray:
    """Per group of queries, a score that each of its queries reaches with k rows beside its own.

    A query lies within ``radius`` of its pivot p, so a row x scores at least
    p.x - radius * |x|. Each task reports its k + 1 best such floors per group.
    """
    def run(batches):
        best: dict[int, dict[int, float]] = {}
        for b in batches:
            if not b.num_rows:
                continue
            ids, x = np.asarray(b.column(0)), matrix(b.column(1).to_pylist())
            low = x @ pivots.value.T - np.sqrt((x**2).sum(1))[:, None] * radius
            for g in np.flatnonzero(radius >= 0):
                held = best.setdefault(int(g), {})
                for i in np.argsort(-low[:, g], kind="stable")[:4 * (k + 1)]:
                    held[int(ids[i])] = max(held.get(int(ids[i]), -np.inf), float(low[i, g]))
                best[int(g)] = dict(sorted(held.items(), key=lambda e: -e[1])[:k + 1])
        found = [(g, i, s) for g, held in best.items() for i, s in held.items()]
        yield pa.record_batch([pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.int64()),
                               pa.array([f[2] for f in found], pa.float64())], names=["query_id", "vec_id", "score"])

    top = best_rows(rows.mapInArrow(run, "query_id int, vec_id long, score double"), k + 1)
    floors = np.full(len(radius), -np.inf)
    for r in top.where(F.col("rank") == k + 1).collect():
        floors[r.query_id] = r.score
    return floors


def _query_blocks(counts: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first block and the number of blocks of every group of queries.

    Large groups are split. Small ones share a block with groups in the same
    direction, so that a row is sent there once for all of them.
    """
    first, blocks, block, held = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64), 0, 0
    direction = np.linalg.svd(pivots - pivots.mean(0), full_matrices=False)[2][0]
    for g in np.argsort(pivots @ direction, kind="stable"):
        if counts[g]:
            if held and held + counts[g] > BLOCK_QUERIES:
                block, held = block + 1, 0
            first[g], blocks[g] = block, -(-counts[g] // BLOCK_QUERIES)
            held += counts[g]
            if blocks[g] > 1:
                block, held = block + blocks[g], 0
    return first, blocks


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, steps: int = 256) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` best rows for every query row.

    Components become floor(steps * x) and the score is their integer inner
    product. A query's own id is no candidate, ties go to the smaller vec_id,
    and fewer than ``k`` candidates are all returned. Null vectors and vectors
    with null or non-finite components take no part. An id that occurs several
    times counts once as a candidate, with its best score. All vectors have the
    same length, and scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    rows = whole_steps(vectors, steps)
    sample = choose_pivots(rows, PIVOTS)
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = spark.sparkContext.broadcast(sample)
    rows = stored(_grouped(rows, pivots).withColumn("is_query", F.coalesce(is_query, F.lit(False))), "grouped_vectors")
    summary = {r.cell: r for r in rows.where("is_query").groupBy("cell").agg(
        F.count("*").alias("n"), F.max("distance").alias("radius")).collect()}
    radius, counts = np.full(len(sample), -1.0), np.zeros(len(sample), dtype=np.int64)
    for g, r in summary.items():
        radius[g], counts[g] = r.radius * (1 + 1e-9) + 1e-6, r.n
    first, blocks = _query_blocks(counts, sample)
    n_blocks = int((first + blocks).max()) + 1
    floors = _floors(rows.select("vec_id", "v"), pivots, radius, k)
    n_rows = rows.count()
    row_blocks = max(1, -(-n_rows // BLOCK_ROWS))

    def reach(batches):
        for b in batches:
            if not b.num_rows:
                continue
            x = matrix(b.column(1).to_pylist())
            high = x @ pivots.value.T + np.sqrt((x**2).sum(1))[:, None] * radius
            able = (radius >= 0) & (high >= floors - 1e-6 * np.abs(floors) - 1e-6)
            row, group = np.nonzero(able)
            step = np.arange(blocks[group].sum()) - np.repeat(np.cumsum(blocks[group]) - blocks[group], blocks[group])
            target = np.repeat(first[group], blocks[group]) + step
            row, group = np.divmod(np.unique(np.repeat(row, blocks[group]) * n_blocks + target), n_blocks)
            for k0 in range(0, len(row), 1 << 16):
                part = pa.array(row[k0:k0 + (1 << 16)])
                yield pa.record_batch([b.column(0).take(part), b.column(1).take(part),
                                       pa.array(group[k0:k0 + (1 << 16)].astype(np.int64))], names=["vec_id", "v", "target"])

    sent = (rows.select("vec_id", "v").mapInArrow(reach, "vec_id long, v array<bigint>, target long")
            .withColumn("part", F.pmod(F.xxhash64("vec_id", "v"), F.lit(row_blocks))))
    of_cell = [F.element_at(F.array(*[F.lit(int(n)) for n in x]), F.col("cell") + 1) for x in (first, blocks)]
    asked = (rows.where("is_query").select(
        F.col("vec_id"), "v", (of_cell[0] + F.pmod(F.xxhash64("vec_id"), of_cell[1])).alias("target"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long"))).alias("part")))

    def solve(queries: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if queries.empty or near.empty:
            return pd.DataFrame({c: np.empty(0, np.int64) for c in columns})
        near = near.sort_values("vec_id", kind="stable")
        a, b = matrix(queries["v"]), matrix(near["v"])
        largest = np.abs(a).max() * np.abs(b).max() * a.shape[1]
        scores = (a @ b.T).astype(np.int64) if largest < 2**53 else a.astype(np.int64) @ b.astype(np.int64).T
        return pd.DataFrame(dict(zip(columns, block_best(
            queries["vec_id"].to_numpy(), near["vec_id"].to_numpy(), scores, k))))

    found = (asked.groupBy("target", "part").cogroup(sent.groupBy("target", "part"))
             .applyInPandas(solve, "query_id long, vec_id long, score long"))
    return best_rows(found, k)
