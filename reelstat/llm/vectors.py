"""Vectors as arrays, and comparing many queries with many rows in bounded blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column | str) -> Column:
    """True for vectors that are not null or empty and whose components are all finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))), F.lit(False))


def matrix(column) -> np.ndarray:
    """A column of equally long vectors (pandas or Arrow) as a matrix of doubles."""
    rows = [np.asarray(v, dtype=np.float64) for v in column]
    return np.stack(rows) if rows else np.empty((0, 0))


def best_rows(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of (query_id, vec_id, score) per query, ranked from 1, ties to the smaller vec_id.

    An id that occurs several times counts once, with its best score.
    """
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def block_best(query_ids, ids, scores: np.ndarray, k: int):
    """The candidates of one block that can be among the ``k`` best of a query: query_id, vec_id, score.

    ``scores`` has a row per query. Ties go to the smaller id, so ``ids`` must
    be sorted. A query's own id is left out.
    """
    if not scores.size:
        return np.empty(0, np.int64), np.empty(0, np.int64), scores.ravel()[:0]
    # Repeated ids take up places, so as many more are kept.
    keep = k * int(np.unique(ids, return_counts=True)[1].max())
    scores = scores.copy()
    own = ids[None, :] == query_ids[:, None]
    lowest = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
    scores[own] = lowest
    if keep < len(ids):
        bound = np.partition(scores, len(ids) - keep, axis=1)[:, len(ids) - keep]
        above = scores > bound[:, None]
        level = (scores == bound[:, None])
        level &= np.cumsum(level, axis=1) <= keep - above.sum(axis=1)[:, None]
        chosen = (above | level) & ~own
    else:
        chosen = ~own
    q, c = np.nonzero(chosen)
    return query_ids[q], ids[c], scores[q, c]
