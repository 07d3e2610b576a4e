"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.tables import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """node and root (the smallest node it reaches) for every linked node that isn't a root.

    ``links`` has two columns of comparable ids. Each round turns the links of
    every node to the smallest neighbour, first those to larger neighbours,
    then the rest. The table never grows, and a chain of n nodes takes about
    log n rounds. Each round is stored in the shared folder.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .where("node <> root").distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if found == state:
            return links
        state = found
        # Larger neighbours move to the smallest neighbour (or the node itself).
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        turned = (links.select(F.col("root").alias("node"), F.col("node").alias("larger"))
                  .join(least, "node").select(F.col("larger").alias("node"), F.col("least").alias("root")))
        turned = turned.where("node <> root").distinct()
        # The node and its smaller neighbours move to the smallest of them.
        least = turned.groupBy("node").agg(F.min("root").alias("least"))
        turned = (turned.join(least, "node")
                  .select(F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                                            F.struct(F.col("root").alias("node"),
                                                     F.col("least").alias("root")))).alias("x"))
                  .select("x.*").where("node <> root").distinct())
        links = stored(turned, "links")
