"""A Merkle tree over a table: one digest for the whole, one for each source, and proofs for every row.

Each row is a leaf. The leaves of a source, and then the digests of all
sources, are hashed in runs of ``ARITY`` until one digest remains. A row and
the digests beside its way up (its proof) give the root again, so a copy of a
single row can be checked without the rest of the table.

Every level is one pass of lag and lead columns over the runs. A window ends
with its run, so lags beyond a node's slot and leads beyond the run's length
are null and drop out. The columns are a node's siblings, and the first child
of each run hashes the parent. No window holds more than ``ARITY`` rows, however
large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.tables import stored

ARITY = 16


def digest(*parts: Column | str) -> Column:
    """Lower-case hex SHA-256 of the strings, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*fields: Column | str) -> Column:
    """The digest of a row: each field as byte count, colon and value, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``at``, the place in their tree, and ``nodes``, the tree's size.

    One distributed sort numbers all rows. Where each tree starts follows from
    the number of its rows in each sorted partition. Equal rows may lie in any
    order, so a number of their own spreads them over partitions.
    """
    digests = stored(leaves.withColumn("row", F.monotonically_increasing_id()), "digests")  # sorting reads its input twice
    ordered = stored(digests.orderBy("tree", *order, "digest", "row").drop("row")
                     .withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)), "leaves")
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
             .select("tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("rows").over(Window.partitionBy("tree")).alias("nodes")))
    return (ordered.join(parts, ["tree", "part"]).withColumn("at", F.col("place") + F.col("shift"))
            .drop("part", "place", "shift"))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``run`` and the joined digests ``left`` and ``right`` of each node within it."""
    run = Window.partitionBy("tree", "run").orderBy("at")
    return (nodes.withColumn("run", F.floor(F.col("at") / ARITY))
            .withColumns({"left": F.concat_ws("", *[F.lag("digest", k).over(run) for k in range(ARITY - 1, 0, -1)]),
                          "right": F.concat_ws("", *[F.lead("digest", k).over(run) for k in range(1, ARITY)])}))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every level, leaves first; trees that have come to one node stay at their level."""
    levels, most = [leaves], leaves.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        first = _with_siblings(levels[-1].where("nodes > 1")).where(F.col("at") == F.col("run") * ARITY)
        levels.append(stored(first.select("tree", F.col("run").alias("at"), F.ceil(F.col("nodes") / ARITY).alias("nodes"),
                                          digest("digest", "right").alias("digest")), "nodes"))
        most = -(-most // ARITY)
    return levels


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``path``, their siblings level by level, and ``tops``, the last digest of each tree on the way.

    ``above`` has tree, path and tops of whole trees.
    """
    found = None
    for nodes in reversed(levels):
        last = (nodes.where("nodes = 1").join(above, "tree")
                .withColumn("tops", F.concat(F.array("digest"), "tops")))
        if found is not None:
            parents = found.select("tree", F.col("at").alias("run"), "path", "tops")
            inner = (_with_siblings(nodes.where("nodes > 1")).join(parents, ["tree", "run"])
                     .withColumn("path", F.concat(F.array(F.struct("left", "right")), "path")))
            last = last.unionByName(inner.drop("run", "left", "right"))
        found = last
    return found


def prove(leaves: DataFrame, order: list[str], tree: str = "source") -> DataFrame:
    """``leaves`` with ``path``, the digests left and right of their way up, ``subroot`` and ``root``.

    ``leaves`` has ``digest`` and the columns that ``tree`` and ``order`` name;
    further ones stay, so long as none is called tree, row, place, part, shift,
    nodes, at, run, left, right, path, tops, subroot or root. Trees are ordered
    by name, null first. Within one, nulls come first and equal places go by
    digest. Repeated rows are leaves of their own. No leaves, no rows.
    """
    spark = leaves.sparkSession
    names = F.struct(F.isnotnull(tree).alias("named"), F.coalesce(tree, F.lit("")).alias("name"))
    levels = _levels(stored(_numbered(leaves.withColumn("tree", names), order), "numbered"))
    subroots = levels[0].where("nodes = 1").select("tree", "digest")
    for nodes in levels[1:]:
        subroots = subroots.union(nodes.where("nodes = 1").select("tree", "digest"))
    whole = _numbered(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("subtree"), "digest"), ["subtree"])
    summit = spark.range(1).select(F.lit(0).alias("tree"), F.array().cast("array<struct<left:string,right:string>>").alias("path"),
                                   F.array().cast("array<string>").alias("tops"))
    above = stored(_proofs(_levels(stored(whole, "subroots")), summit).select(F.col("subtree").alias("tree"), "path", "tops"), "above")
    return (_proofs(levels, above).withColumns({"subroot": F.element_at("tops", 1), "root": F.element_at("tops", 2)})
            .drop("tree", "at", "nodes", "tops"))


def fold(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf digest gives with the siblings in ``path``."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def siblings_digest(path: Column | str = "path") -> Column:
    """One digest of all siblings, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
