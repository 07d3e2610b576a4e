"""Shared intermediate tables of one data folder, built once per session.

Most analyses start from the same cleaned history, the same splits and the
same fitted models. A :class:`Workspace` builds each of these once, writes it
as parquet under the session's checkpoint folder and reads it back, then
hands that DataFrame to every analysis that needs it. Writing cuts the
lineage (a lost executor costs a re-read, not a recompute of the whole
chain), and the file sizes let the planner choose broadcast or shuffle
joins from real numbers. Tables of ratings are written in buckets by user, so
that sums per user and joins on users need no shuffle.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import cleaning, effects, enrich, splits
from reelstat.session import scratch_path
from reelstat.sources.tables import MOST_MOVIES_SENT, load_table

_WORKSPACES: dict = {}

# Split parameters: final hold-out (seed 1) and train/test inside the work set (seed 755).
HOLDOUT_SEED, HOLDOUT_P = 1, 0.1
WORK_SEED, WORK_P = 755, 0.1
BUCKET_ROWS = 1_000_000  # ratings in a bucket of users, about
# Catalogue columns that no model reads.
UNUSED = ["title", "year", "release_year"]


def _files(spark: SparkSession, folder: str) -> tuple:
    """Name, size and time of every file in ``folder`` and the table folders in it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(path):
        inner = fs.listStatus(status.getPath()) if status.isDirectory() else [status]
        found += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in inner]
    return tuple(sorted(found))


def workspace(spark: SparkSession, data_dir: str) -> "Workspace":
    """The workspace of a data folder in its present state; changed files start a new one."""
    key, files = (spark.sparkContext.applicationId, str(data_dir)), _files(spark, str(data_dir))
    held = _WORKSPACES.get(key)
    if held is None or held.files != files:
        if held is not None:
            held.release()
        held = _WORKSPACES[key] = Workspace(spark, data_dir)
        held.files = files
    return held


def reset_workspaces() -> None:
    """Drop all memoised tables (and their cached blocks)."""
    for ws in list(_WORKSPACES.values()):
        ws.release()
    _WORKSPACES.clear()


class Workspace:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict = {}
        self._values: dict = {}
        self._root = None
        self._tables: list = []

    # -- memo helpers -------------------------------------------------------
    def _frame(self, name: str, build, write=None) -> DataFrame:
        """Build once, write as parquet, read back. ``build`` may take a list to which
        it appends persisted intermediates; they are released after the write."""
        df = self._frames.get(name)
        if df is None:
            if self._root is None:
                self._root = scratch_path(self.spark, "workspace")
            path = os.path.join(self._root, name)
            held: list = []
            out = build(held) if build.__code__.co_argcount == 1 else build()
            if write:
                df = write(out, path)
            else:
                out.write.mode("overwrite").parquet(path)
                df = self.spark.read.parquet(path)
            for h in held:
                h.unpersist()
            self._frames[name] = df
        return df

    def _rating_frame(self, name: str, build) -> DataFrame:
        """As :meth:`_frame`, for rows that lie in the buckets of :meth:`valid`: they are written in the same buckets."""
        def write(df: DataFrame, path: str) -> DataFrame:
            table = f"{os.path.basename(self._root)}_{name}".replace("-", "_").replace(".", "_")
            (df.write.format("parquet").bucketBy(self._buckets(), "user_id").sortBy("user_id")
             .option("path", path).saveAsTable(table))
            self._tables.append(table)
            return self.spark.table(table)
        return self._frame(name, build, write)

    def _buckets(self) -> int:
        return self.value("buckets", lambda: max(self.spark.sparkContext.defaultParallelism,
                                                 math.ceil(self.ratings.count() / BUCKET_ROWS)))

    def _enriched(self, ratings: DataFrame, keep=()) -> DataFrame:
        """Ratings with catalogue columns, still in their buckets."""
        rows = enrich.enrich(ratings, self.movies, keep=keep)
        moved = self.movies.count() > MOST_MOVIES_SENT
        return rows.repartition(self._buckets(), "user_id") if moved else rows

    def value(self, name: str, build):
        if name not in self._values:
            self._values[name] = build()
        return self._values[name]

    def release(self) -> None:
        for v in self._values.values():
            if isinstance(v, effects.EffectModel):
                v.unpersist()
        for table in self._tables:  # their files stay
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self._tables.clear()
        self._frames.clear()
        self._values.clear()

    # -- raw tables -----------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.data_dir, name)

    @property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @property
    def movies(self) -> DataFrame:
        return self.table("movies")

    # -- cleaned and enriched history ---------------------------------------------
    def valid(self) -> DataFrame:
        """Current valid ratings: user_id, movie_id, rating, ts.

        A user's rows lie together, here and in the tables made from it. So sums
        per user are nearly complete before they are shuffled, and files are small.
        They meet before cleaning, which then needs no shuffle of its own.
        """
        return self._rating_frame("valid", lambda: cleaning.current_ratings(self.ratings.repartition(self._buckets(), "user_id"))
                           .sortWithinPartitions("user_id", "movie_id"))

    def enriched(self) -> DataFrame:
        return self._rating_frame("enriched", lambda: self._enriched(self.valid()))

    # -- splits -------------------------------------------------------------------
    def holdout(self) -> DataFrame:
        """Valid rows with part 'work' or 'validation'."""
        return self._rating_frame("holdout", lambda held: splits.holdout_split(
            self.valid(), seed=HOLDOUT_SEED, p=HOLDOUT_P,
            held_label="validation", kept_label="work", unseen="return", held=held))

    def work_split(self) -> DataFrame:
        """Work rows with part 'train' or 'test' (unseen test rows dropped)."""
        def build(held):
            work = self.holdout().where(F.col("part") == "work").drop("part")
            return splits.holdout_split(work, seed=WORK_SEED, p=WORK_P,
                                        held_label="test", kept_label="train",
                                        unseen="drop", held=held)
        return self._rating_frame("work_split", build)

    def modelling_rows(self) -> DataFrame:
        """work_split rows with genres and years_since_release."""
        return self._rating_frame("modelling_rows", lambda: self._enriched(self.work_split(), keep=["part"]).drop(*UNUSED))

    def holdout_rows(self) -> DataFrame:
        """holdout rows with genres and years_since_release."""
        return self._rating_frame("holdout_rows", lambda: self._enriched(self.holdout(), keep=["part"]).drop(*UNUSED))

    def train(self) -> DataFrame:
        return self.modelling_rows().where(F.col("part") == "train")

    def test(self) -> DataFrame:
        return self.modelling_rows().where(F.col("part") == "test")

    # -- fitted bias models ---------------------------------------------------------
    def bias_model(self, n_effects: int, lambdas=(0.0,)) -> effects.EffectModel:
        key = ("bias", n_effects, tuple(float(x) for x in lambdas))
        return self.value(key, lambda: effects.fit_effects(self.train(), lambdas, n_effects, by_user=True))

    def lambda_grid(self) -> DataFrame:
        """41-row grid: lambda, rmse, n_missing, best (four-effect model)."""
        def build():
            model = self.bias_model(4, effects.LAMBDA_GRID)
            grid = effects.score(model, self.test()).select("lambda", "rmse", "n_missing")
            return effects.with_best(grid)
        return self.value("lambda_grid", build)

    def best_lambda(self) -> float:
        """The searched penalty; 0 when no penalty has an error (every fit lacks an effect)."""
        def build():
            rows = self.lambda_grid().where("best").collect()
            return float(rows[0]["lambda"]) if rows else 0.0
        return self.value("best_lambda", build)

    def final_model(self) -> effects.EffectModel:
        """Four-effect model refitted on all work rows with the best lambda."""
        def build():
            work = self.holdout_rows().where(F.col("part") == "work")
            return effects.fit_effects(work, [self.best_lambda()], 4)
        return self.value("final_model", build)
