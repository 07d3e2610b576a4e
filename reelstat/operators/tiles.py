"""The user x movie rating matrix as sparse square tiles, and its products with tall narrow matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.sources.tables import write_table

TILE = 1024


def places(rows: DataFrame, key: str, name: str, out_dir: str | None = None) -> DataFrame:
    """``key`` and ``place``, the number of smaller keys, for every key that occurs; written as table ``name``.

    A distributed sort is stored, and the sizes of its partitions, one row
    each, give every partition's first place.
    """
    own = F.monotonically_increasing_id()
    ordered = write_table(rows.select(key).distinct().orderBy(key).select(
        key, F.shiftright(own, 33).alias("part"), own.bitwiseAND(F.lit((1 << 33) - 1)).alias("at")), f"{name}_order")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = ordered.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return write_table(ordered.join(first, "part").select(key, (F.col("first") + F.col("at")).alias("place")), name, out_dir)


def matrix_tiles(ratings: DataFrame, users: DataFrame, movies: DataFrame, size: int = TILE) -> DataFrame:
    """tile_row, tile_col and the lists rows, cols and ratings of every tile that holds a rating.

    ``ratings`` has one row per (user_id, movie_id); ``users`` and ``movies``
    give their places. A tile has at most size x size entries, so busy users
    and movies spread over many.
    """
    entries = (ratings.join(users.withColumnRenamed("place", "row"), "user_id").join(movies.withColumnRenamed("place", "col"), "movie_id")
               .groupBy(F.floor(F.col("row") / size).alias("tile_row"), F.floor(F.col("col") / size).alias("tile_col"))
               .agg(F.array_sort(F.collect_list(F.struct((F.col("row") % size).cast("int").alias("row"),
                                                         (F.col("col") % size).cast("int").alias("col"), "rating"))).alias("e")))
    return entries.select("tile_row", "tile_col", F.col("e.row").alias("rows"), F.col("e.col").alias("cols"), F.col("e.rating").alias("ratings"))


def times(tiles: DataFrame, dense: DataFrame, width: int, turned: bool = False, size: int = TILE) -> DataFrame:
    """The stored matrix times a dense one of ``width`` columns: place and values of each row that isn't all zero.

    ``dense`` has a row (place, values) per matrix column; missing ones count 0,
    as cells without a rating do. ``turned`` multiplies the transposed matrix,
    so ``dense`` then has a row per matrix row. Every tile is multiplied where
    it meets its block of ``dense``, and the products are added up by Spark.
    """
    own, other = ("tile_col", "tile_row") if turned else ("tile_row", "tile_col")
    blocks = dense.groupBy(F.floor(F.col("place") / size).alias(other)).agg(
        F.collect_list((F.col("place") % size).cast("int")).alias("at"), F.flatten(F.collect_list("values")).alias("values"))

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                tile, rows, cols, ratings, at, values = (c[k] for c in batch.columns)
                rows, cols, ratings, at, values = (x.values.to_numpy(zero_copy_only=False) for x in (rows, cols, ratings, at, values))
                block = np.zeros((size, width))
                block[at] = values.reshape(-1, width)
                into, cells = (cols, block[rows]) if turned else (rows, block[cols])
                order = np.argsort(into, kind="stable")
                place, first = np.unique(into[order], return_index=True)
                sums = np.add.reduceat((cells * ratings[:, None])[order], first)
                yield pa.record_batch([pa.array(tile.as_py() * size + place.astype(np.int64)), *[pa.array(c) for c in sums.T.copy()]],
                                      names=["place", *[f"v{j}" for j in range(width)]])

    parts = tiles.join(blocks, other).select(own, "rows", "cols", "ratings", "at", "values").mapInArrow(
        run, "place long, " + ", ".join(f"v{j} double" for j in range(width)))
    return (parts.groupBy("place").agg(*[F.sum(f"v{j}").alias(f"v{j}") for j in range(width)])
            .select("place", F.array(*[f"v{j}" for j in range(width)]).alias("values")))
