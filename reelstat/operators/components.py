"""Leading principal components of a long (user, movie, value) table.

The movies x movies covariance is never built. A pass multiplies it with a few
columns: one aggregate per user, one per movie. The driver holds those columns
for every movie, and the products of all passes span the space in which the
best approximations of the components are found (a block Krylov method). It
stops when these satisfy the eigenvector equation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPARE = 14         # columns multiplied besides the wanted ones
TOLERANCE = 1e-10  # left-over of the eigenvector equation, in parts of the largest variance
MOST_PASSES = 60


@dataclass
class Components:
    movie_ids: np.ndarray
    means: np.ndarray      # of each movie over all users, unrated cells counting 0
    vectors: np.ndarray    # movies x components
    variances: np.ndarray

    def loadings(self, spark: SparkSession) -> DataFrame:
        """movie_id, component, loading."""
        p, k = self.vectors.shape
        table = pd.DataFrame({"movie_id": np.repeat(self.movie_ids, k), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), p),
                              "loading": self.vectors.ravel()})
        return spark.createDataFrame(table, "movie_id long, component int, loading double")

    def scores(self, rows: DataFrame, value: str = "residual") -> DataFrame:
        """user_id, component, score: each user's centred row times the vectors."""
        k = self.vectors.shape[1]
        centre = (self.means @ self.vectors).tolist()
        summed = _per_key(rows, "user_id", _as_table(rows, "movie_id", self.movie_ids, self.vectors), "movie_id", value, k)
        items = [F.struct(F.lit(j + 1).alias("component"), (F.col("s")[j] - centre[j]).alias("score")) for j in range(k)]
        return summed.select("user_id", F.explode(F.array(*items)).alias("x")).select("user_id", "x.component", "x.score")


def _as_table(rows: DataFrame, key: str, ids: np.ndarray, columns: np.ndarray) -> DataFrame:
    return rows.sparkSession.createDataFrame(pd.DataFrame({key: ids, "s": columns.tolist()}), f"{key} long, s array<double>")


def _per_key(rows: DataFrame, by: str, factors: DataFrame, on: str, value: str, width: int) -> DataFrame:
    """``by`` and ``s``: the sum of value times the factors (``on``, s) over each key's rows."""
    sums = [F.sum(F.col(value) * F.col("s")[j]).alias(f"s{j}") for j in range(width)]
    return rows.join(factors, on).groupBy(by).agg(*sums).select(by, F.array(*[f"s{j}" for j in range(width)]).alias("s"))


def leading_components(rows: DataFrame, k: int, value: str = "residual") -> Components | None:
    """The ``k`` directions of largest variance, None without two users.

    ``rows`` has one row per (user_id, movie_id); unrated cells count 0 and the
    divisor is users - 1. The largest entry of each vector is positive.
    """
    n = rows.select("user_id").distinct().count()
    per_movie = rows.groupBy("movie_id").agg(F.sum(value).alias("total")).orderBy("movie_id").toPandas()
    if n < 2 or per_movie.empty:
        return None
    ids, means = per_movie["movie_id"].to_numpy(), per_movie["total"].to_numpy() / n
    p = len(ids)
    k = min(k, p, n)

    def covariance_times(columns: np.ndarray) -> np.ndarray:
        width = columns.shape[1]
        users = _per_key(rows, "user_id", _as_table(rows, "movie_id", ids, columns), "movie_id", value, width)
        found = _per_key(rows, "movie_id", users, "user_id", value, width).toPandas().sort_values("movie_id")
        return (np.stack(found["s"].to_numpy()) - n * np.outer(means, means @ columns)) / (n - 1)

    block = np.random.default_rng(0).standard_normal((p, min(p, k + SPARE)))
    space, products = np.empty((p, 0)), np.empty((p, 0))
    for _ in range(MOST_PASSES):
        for _ in range(2):  # twice, so that rounding leaves nothing of the space so far
            block = block - space @ (space.T @ block)
            left, size, _ = np.linalg.svd(block, full_matrices=False)
            block = left[:, size > 1e-12 * max(size[0], 1e-300)][:, :p - space.shape[1]]
        if block.shape[1]:
            space, block = np.hstack([space, block]), covariance_times(block)
            products = np.hstack([products, block])
        small = space.T @ products
        variance, turn = np.linalg.eigh((small + small.T) / 2)
        variance, turn = variance[::-1][:k], turn[:, ::-1][:, :k]
        left_over = np.linalg.norm(products @ turn - space @ turn * variance, axis=0).max()
        if left_over <= TOLERANCE * max(variance[0], 0.0) or space.shape[1] == p or not block.shape[1]:
            break
    vectors = space @ turn
    top = np.abs(np.round(vectors, 12)).argmax(0)
    return Components(ids, means, vectors * np.where(vectors[top, np.arange(k)] < 0, -1.0, 1.0), np.maximum(variance, 0.0))
