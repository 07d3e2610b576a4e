"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots of equally many words. Golden-ratio points,
mapped through the sources' cumulative weights, give each slot its source, so
every stretch of the schedule is close to the weights. The n-th slot of a
source takes the n-th block of that source's shuffled text, which starts over
when it ends. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.prefix import running_total
from reelstat.llm.tables import stored

SPANS = 4096          # stretches that each source's documents are shuffled into
SLOT_SPAN = 1 << 18   # slots ranked in one task
GOLDEN = 0.6180339887498949


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """source, weight, source_size and target words of every source.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source:
    what is over goes to the others by weight. That fills the sources in the
    order of ``most * size / weight``, up to one common level.
    """
    by_name = Window.orderBy(F.isnull("source"), "source")
    filling = Window.orderBy("ratio", F.isnull("source"), "source")
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (F.row_number().over(by_name) - 1) % len(weights) + 1)))
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    # The common level is the one at the first source that it doesn't fill. Later ones are lower.
    return (sources.withColumn("cap", most * F.col("source_size")).withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("common", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
            .select("source", "weight", "source_size",
                    F.least("cap", F.coalesce(F.col("weight") * F.col("common"), F.col("cap"))).alias("target")))


def schedule(targets: DataFrame, slot_words: int) -> DataFrame:
    """slot, source and turn: the turn-th slot of its source, counted from 0.

    Each source gets exactly the slots that its target needs. Where the
    low-discrepancy points give it one too many, that one is left out; missing
    ones follow at the end (slot null).
    """
    spark = targets.sparkSession
    total = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = Window.orderBy(F.isnull("source"), "source").rowsBetween(Window.unboundedPreceding, 0)
    bounds = (targets.where("target > 0").withColumn("slots", F.ceil(F.col("target") / slot_words))
              .withColumn("upper", F.sum("target").over(upto) / F.sum("target").over(total))
              .withColumn("lower", F.col("upper") - F.col("target") / F.sum("target").over(total)))
    n = bounds.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    # A source covers whole and partial cells of a grid over the weights; each cell names its few sources.
    cells = 4096
    grid = bounds.select("source", "lower", "upper", F.explode(F.sequence(
        F.floor(F.col("lower") * cells), F.floor(F.col("upper") * cells))).alias("cell"))
    slots = (spark.range(n).withColumnRenamed("id", "slot")
             .withColumn("point", (F.col("slot") * GOLDEN + 0.5) % 1.0).withColumn("cell", F.floor(F.col("point") * cells)))
    drawn = (slots.join(grid, "cell").where("point >= lower and point < upper")
             .select("slot", "source", F.floor(F.col("slot") / SLOT_SPAN).alias("span"), F.lit(1).alias("one")))
    ranked = running_total(drawn, ["source"], "span", ["slot"], "one", "turn").select("slot", "source", "turn")
    counts = drawn.groupBy("source").agg(F.count("*").alias("drawn"))
    needed = bounds.select(F.col("source").alias("name"), "slots")
    kept = (ranked.join(needed, F.col("source").eqNullSafe(F.col("name")))
            .where("turn < slots").select("slot", "source", "turn"))
    missing = (needed.join(counts, F.col("source").eqNullSafe(F.col("name")), "left")
               .withColumn("drawn", F.coalesce("drawn", F.lit(0))).where("drawn < slots")
               .select(F.lit(None).cast("long").alias("slot"), F.col("name").alias("source"),
                       F.explode(F.sequence("drawn", F.col("slots") - 1)).alias("turn")))
    return kept.union(missing)


def _sizes(docs: DataFrame, seed: int) -> DataFrame:
    """Number, size and place in the shuffled order of every row."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _shuffle(seed).alias("shuffle"),
                              F.monotonically_increasing_id().alias("row")), "sizes")


def _shuffle(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def fill_slots(sizes: DataFrame, targets: DataFrame, most: float, slot_words: int) -> DataFrame:
    """What every slot of the schedule holds: slot, row, round, first, words.

    A slot takes ``words`` words of the document ``row`` from word ``first``
    on. ``round`` counts how often the source's text has started over before.
    """
    sized = sizes.where("size > 0").withColumn("span", F.pmod(F.col("shuffle"), F.lit(SPANS)))
    placed = running_total(sized, ["source"], "span", ["shuffle", "doc_id", "size", "row"], "size", "start")
    about = targets.select(F.col("source").alias("name"), "source_size", F.round("target").cast("long").alias("words"))
    rounds = F.sequence(F.lit(0), F.lit(max(0, -int(-most // 1) - 1)))
    # Where the document lies in its source's text, each time that text comes round, and the blocks it touches.
    stretches = (placed.join(about, F.col("source").eqNullSafe(F.col("name")))
                 .select("row", "source", "words", "size", "start", "source_size", F.explode(rounds).alias("round"))
                 .select("row", "source", "round", "words", (F.col("start") + F.col("round") * F.col("source_size")).alias("from"), "size")
                 .withColumn("to", F.least(F.col("from") + F.col("size"), "words")).where("from < to")
                 .select("row", "source", "round", "from", "to", F.explode(F.sequence(
                     F.floor(F.col("from") / slot_words), F.floor((F.col("to") - 1) / slot_words))).alias("turn")))
    blocks = schedule(targets, slot_words).select("slot", F.col("source").alias("name"), F.col("turn").alias("block"))
    begin = F.greatest("from", F.col("turn") * slot_words)
    return (stretches.join(blocks, F.col("source").eqNullSafe(F.col("name")) & (F.col("turn") == F.col("block")))
            .select("slot", "row", "round", (begin - F.col("from")).alias("first"),
                    (F.least("to", (F.col("turn") + 1) * slot_words) - begin).alias("words")))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
                slot_words: int = 512, seed: int = 17) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size, source_size, target, taken.

    ``taken`` counts the words that the mix takes from the document, repeats
    included: at most ``ceil(most)`` times its size. Each source's sum is its
    target, rounded. A null text has size 0, a null source is a source of its
    own, and documents without words are never taken. The same rows give the
    same result, in whatever order they come. Other columns are not read.
    """
    sizes = _sizes(docs, seed)
    targets = stored(source_targets(sizes, weights, share, most), "targets")
    taken = fill_slots(sizes, targets, most, slot_words).groupBy("row").agg(F.sum("words").alias("taken"))
    facts = targets.select(F.col("source").alias("name"), "source_size", "target")
    return (sizes.join(taken, "row", "left").join(facts, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
                    slot_words: int = 512, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` as the mix has them: repeated or left out, in the order of the schedule.

    Documents stay whole. Each time the mix takes half of a document's words or
    more, the document comes once, at the first slot that holds part of it. So
    every long stretch of the result is close to the weights. Rows that repeat
    a doc_id and its text come equally often. All columns are kept, whatever
    their names, and documents without words are left out.
    """
    sizes = _sizes(docs, seed)
    targets = stored(source_targets(sizes, weights, share, most), "targets")
    last = F.lit(1 << 62)  # slots that the schedule adds at its end have no number
    turns = (fill_slots(sizes, targets, most, slot_words).groupBy("row", "round")
             .agg(F.sum("words").alias("words"), F.min(F.coalesce("slot", last)).alias("slot"))
             .join(sizes, "row").where(F.col("words") * 2 >= F.col("size"))
             .groupBy("doc_id", "shuffle", "round").agg(F.min("slot").alias("slot")))
    texts = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"),
                        F.col("doc_id").alias("name"), _shuffle(seed).alias("content"))
    return (texts.join(turns, (F.col("content") == F.col("shuffle")) & F.col("name").eqNullSafe(F.col("doc_id")))
            .orderBy("slot", "shuffle").select("document.*"))
