"""Exact k-means on whole-number vectors, with distance bounds that spare most rows the full comparison.

Now and then all rows are compared with all centroids, and each row is stored
with its cluster, its distance to that centroid and its distance to the second
nearest. Later passes read this table and never write to it. A cluster's rows
lie in a sphere, and plane geometry says how much nearer a moved centroid can
have come to any point of that sphere: usually much less than it has moved. So
the lower bounds are loosened by that much only. Rows whose bounds still
separate keep their cluster, and the others are compared exactly. A pass
reports what changed against the stored table as sums per cluster, so only
``clusters`` times the vector length numbers reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.tables import stored
from reelstat.llm.vectors import usable

ANGLES = 4096  # points of the circle on which the largest approach is looked for


def whole_vectors(vectors: DataFrame, length: int, steps: int) -> DataFrame:
    """vec_id and ``v``, floor(steps * x) of each component. Unusable vectors and other lengths are left out."""
    return (vectors.where((F.size("embedding") == length) & usable("embedding"))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * steps)).alias("v")))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centroid; these must fit 64 bits."""
    largest = max(int(np.abs(points).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if 4 * largest**2 * points.shape[1] < 2**53:  # every step is a whole number that doubles hold exactly
        points, centroids = points.astype(np.float64), centroids.astype(np.float64)
        return ((points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)).astype(np.int64)
    return np.stack([((points - c) ** 2).sum(1) for c in centroids], axis=1)


def approach(centre: np.ndarray, radius: float, before: np.ndarray, after: np.ndarray) -> float:
    """At most how much nearer to points of a sphere a centroid has come by moving.

    For a point x that is |x - before| - |x - after|. Only the plane through the
    sphere's centre and the line of movement matters. There, the difference is
    greatest on the circle's edge, unless the circle meets the line beyond
    ``after``, where it equals the whole way. Between two of the points tried it
    can grow by no more than twice the way to the nearer one.
    """
    moved = float(np.linalg.norm(after - before))
    if moved == 0:
        return 0.0
    along = float((centre - before) @ (after - before)) / moved
    aside = max(float(((centre - before) ** 2).sum()) - along**2, 0.0) ** 0.5
    if aside <= radius and along + (radius**2 - aside**2) ** 0.5 >= moved:
        return moved
    angle = np.linspace(0, 2 * np.pi, ANGLES, endpoint=False)
    x, y = along + radius * np.cos(angle), aside + radius * np.sin(angle)
    return min(moved, float((np.hypot(x, y) - np.hypot(x - moved, y)).max()) + 2 * np.pi * radius / ANGLES)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(cluster: np.ndarray, points: np.ndarray, sign: int = 1) -> dict[tuple[int, int], int]:
    """(cluster, component): sum. The component after the last counts rows."""
    found = {}
    for c in np.unique(cluster).tolist():
        rows = points[cluster == c]
        for i, total in enumerate([*rows.sum(0).tolist(), len(rows)]):
            found[c, i] = sign * total
    return found


def _totals(rows: DataFrame, sums) -> dict[tuple[int, int], int]:
    """What ``sums`` (of an Arrow batch) gives over all rows, added up by Spark."""
    def run(batches):
        for b in batches:
            if b.num_rows:
                found = list(sums(b))
                yield pa.record_batch([pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.int32()),
                                       pa.array([f[2] for f in found], pa.int64())], names=["cluster", "item", "total"])

    found = rows.mapInArrow(run, "cluster int, item int, total long").groupBy("cluster", "item").agg(F.sum("total").alias("total"))
    return {(r.cluster, r.item): r.total for r in found.collect()}


@dataclass
class Placed:
    """Rows compared with all centroids: vec_id, v, cluster, distance, own, second (the last two not squared)."""

    rows: DataFrame
    centroids: np.ndarray
    radius: np.ndarray
    totals: dict[tuple[int, int], int]

    def change(self, centroids: np.ndarray) -> tuple[dict[tuple[int, int], int], int]:
        """How the sums per cluster differ with other centroids, and how many rows were compared exactly."""
        k, width = self.centroids.shape
        moved = np.linalg.norm(centroids - self.centroids, axis=1)
        # The second nearest may now be any centroid but the row's own.
        nearer = np.array([max([approach(self.centroids[a], self.radius[a], self.centroids[j], centroids[j])
                                for j in range(k) if j != a], default=0.0) for a in range(k)])

        def sums(b):
            cluster, own, second = (b.column(n).to_numpy() for n in ("cluster", "own", "second"))
            open_ = np.flatnonzero(own + moved[cluster] >= (second - nearer[cluster]) * (1 - 1e-9) - 1e-6)
            yield -1, 0, len(open_)
            if len(open_):
                points, old = _matrix(b.column("v").take(pa.array(open_))), cluster[open_]
                new = squared_distances(points, centroids).argmin(1)
                turned = new != old
                for sign, side in ((-1, old), (1, new)):
                    yield from ((c, i, n) for (c, i), n in _sums(side[turned], points[turned], sign).items())

        found = _totals(self.rows.select("v", "cluster", "own", "second"), sums)
        return found, found.pop((-1, 0), 0)


def place(rows: DataFrame, centroids: np.ndarray) -> Placed:
    """Compare all rows (vec_id, v) with all centroids and store the outcome. Ties go to the smaller number."""
    def run(batches):
        for b in batches:
            if b.num_rows:
                square = squared_distances(_matrix(b.column(1)), centroids)
                cluster = square.argmin(1)
                own = square[np.arange(len(square)), cluster]
                square[np.arange(len(square)), cluster] = np.iinfo(np.int64).max
                yield pa.record_batch([b.column(0), b.column(1), pa.array(cluster.astype(np.int32)), pa.array(own),
                                       pa.array(np.sqrt(own)), pa.array(np.sqrt(square.min(1)))], names=[*names, "cluster", "distance", "own", "second"])

    names = ["vec_id", "v"]
    kind = rows.schema["vec_id"].dataType.simpleString()
    table = stored(rows.select(names).mapInArrow(run, f"vec_id {kind}, v array<bigint>, cluster int, distance long, own double, second double"), "placed")
    radius = np.zeros(len(centroids))
    for r in table.groupBy("cluster").agg(F.max("own").alias("own")).collect():
        radius[r.cluster] = r.own
    totals = _totals(table.select("v", "cluster"), lambda b: (
        (c, i, n) for (c, i), n in _sums(b.column("cluster").to_numpy(), _matrix(b.column("v"))).items()))
    return Placed(table, centroids, radius, totals)


def cluster_vectors(rows: DataFrame, start: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray, list[int]]:
    """The rows with cluster and squared distance, the centroids, and how many rows each round compared exactly.

    A round gives every row to its nearest centroid and moves each centroid to
    the mean of its rows, rounded down; one without rows stays. Rows are placed
    anew in rounds 1, 2, 4, 8 and so on, as centroids move less and less.
    """
    centroids, placed, compared = start, None, []
    for number in range(1, rounds + 1):
        if number & (number - 1) == 0:
            placed = place(rows, centroids)
            totals = placed.totals
            compared.append(sum(n for (_, i), n in totals.items() if i == start.shape[1]))
        else:
            change, exact = placed.change(centroids)
            totals = {key: placed.totals.get(key, 0) + change.get(key, 0) for key in placed.totals.keys() | change.keys()}
            compared.append(exact)
        centroids = centroids.copy()
        for c in range(len(centroids)):
            count = totals.get((c, start.shape[1]), 0)
            if count:
                centroids[c] = [totals[c, i] // count for i in range(start.shape[1])]
    return place(rows, centroids).rows.select("vec_id", "v", "cluster", "distance"), centroids, compared


def first_centroids(rows: DataFrame, n: int, seed: int) -> np.ndarray:
    """The ``n`` vectors with the smallest SHA-256 of ``seed:vec_id``; rows without an id come last, equal ids go by vector."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = rows.orderBy(name.asc_nulls_last(), "v").limit(n).collect()
    return np.array([r.v for r in drawn], dtype=np.int64)


def centroid_clusters(vectors: DataFrame, clusters: int = 8, rounds: int = 10, length: int = 64, steps: int = 1024, seed: int = 3) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid of every usable vector.

    Components become floor(steps * x). ``distance`` is squared, and the
    inertias are its sums over the cluster and over all rows. Vectors that are
    null, of another length, or hold null or non-finite components take no part.
    Repeated ids are rows of their own. With fewer vectors than clusters, each
    starts one. No usable vector, no rows.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, length, steps)
    start = first_centroids(rows, clusters, seed)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not len(start):
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<bigint>")
    found, centroids, _ = cluster_vectors(rows, start, rounds)
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = spark.createDataFrame([(c, inertia.get(c, 0), sum(inertia.values()), centroids[c].tolist()) for c in range(len(centroids))],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<bigint>")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
