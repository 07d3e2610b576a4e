"""Near-duplicate lines across a corpus: each line stays where it occurs first.

Two lines count as the same if their words are equal, or if both have
``least_words`` words or more and few words inserted, deleted or replaced turn
one into the other: one for every ten words of the shorter line, and at least
one. Any ASCII white space divides words, so indentation and carriage returns
make no difference. A line goes if such a line comes earlier, in the order of
doc_id and line number. Blank lines always stay. All of it is DataFrame
functions.

Equal lines meet in one aggregate. An edit changes two pairs of neighbouring
words at most. So if every line emits its 2k + 1 rarest pairs, k being its
number of edits, near lines have one of them in common. Lines are first
compared with the earliest line of each of their pairs, which settles most
copies, and those still open with all earlier lines that share a pair. 32 bits
per line tell most unrelated lines apart, so few texts are fetched to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.tables import stored

SPACE = " \t\x0b\f\r"  # within a line
SLOTS = 1 << 17  # counters for word pairs, a fixed number whatever the corpus


def _document_lines(docs: DataFrame) -> DataFrame:
    """place and content of every line that isn't blank.

    ``content`` is the words of the line with single blanks between them.
    ``place`` orders lines by document and line number. A document is known by
    doc_id and the hash of its text, so repeated rows are one document.
    """
    evened = F.regexp_replace("text", r"[\t\x0B\f\r][ \t\x0B\f\r]*| [ \t\x0B\f\r]+", " ")
    return (docs.where("text is not null")
            .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split(evened, "\n")).alias("line", "content"))
            .withColumn("content", F.trim("content")).where("content <> ''")
            .select(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "version", "line").alias("place"), "content"))


def edits(n: Column) -> Column:
    """How many words may differ in a line of ``n`` words."""
    return F.greatest(F.lit(1), F.floor(n / 10).cast("int"))


def _word_pairs(words: Column) -> Column:
    """40-bit hashes of all pairs of neighbouring words, each once."""
    return F.array_distinct(F.zip_with(F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words)),
                                       lambda a, b: F.shiftrightunsigned(F.xxhash64(a, b), 24)))


def _parities() -> Column:
    """32 bits for ``words``: bit b says whether the number of words with hash b is odd. An edit changes two bits at most."""
    return F.expr("aggregate(words, 0L, (bits, w) -> bits ^ shiftleft(1L, cast(xxhash64(w) & 31L as int)))")


def _rare_pairs(lines: DataFrame) -> DataFrame:
    """key of the 2k + 1 rarest word pairs of each line, with the line's id, n and bits.

    Any order that is the same for all lines finds all near lines. Rare pairs
    first keeps groups small. Pairs are counted over all lines, in ``SLOTS`` counters.
    """
    slot = F.col("key").bitwiseAND(SLOTS - 1)
    counts = (lines.select(F.explode(_word_pairs(F.col("words"))).alias("key"))
              .groupBy(slot.cast("int").alias("slot")).count())
    levels = bytearray(SLOTS)
    for r in counts.collect():
        levels[r["slot"]] = min(255, int(8 * r["count"].bit_length() + 8 * r["count"] / (1 << r["count"].bit_length())))
    table = F.lit(bytes(levels))
    ranked = F.array_sort(F.transform("pairs", lambda p: F.struct(
        F.substr(table, p.bitwiseAND(SLOTS - 1).cast("int") + 1, F.lit(1)).alias("level"), p.alias("key"))))
    return (lines.select("id", "n", _parities().alias("bits"), _word_pairs(F.col("words")).alias("pairs"))
            .select("id", "n", "bits", F.explode(F.slice(ranked, F.lit(1), 2 * edits(F.col("n")) + 1)).alias("x"))
            .select("id", "n", "bits", "x.key"))


def _coded(content: str, seed: int) -> Column:
    """The line with one character per word, of a million."""
    return F.decode(F.unhex(F.array_join(F.transform(F.split(content, " "), lambda w: F.lpad(
        F.hex(F.xxhash64(F.lit(seed), w).bitwiseAND(0xFFFFF) + 0x10000), 8, "0")), "")), "UTF-32")


def _near(links: DataFrame, lines: DataFrame) -> DataFrame:
    """The ids in ``links`` (id, earlier) whose two lines are near enough."""
    linked = links.select(F.explode(F.array("id", "earlier")).alias("id")).distinct()
    texts = stored(lines.select("id", "content", "n").join(linked, "id", "left_semi"), "linked_lines")
    # Joined by id last: many lines may have the same earlier one, and comparing them is the costly part.
    pairs = (links.join(texts.select(F.col("id").alias("earlier"), F.col("content").alias("other"), F.col("n").alias("m")), "earlier")
             .join(texts, "id")
             .withColumn("most", edits(F.least("n", "m"))))
    for seed in (1, 2):  # two codes, as two words may share one
        pairs = (pairs.withColumn("a", _coded("content", seed)).withColumn("b", _coded("other", seed))
                 .where("levenshtein(a, b, most) >= 0"))
    return pairs.select("id").distinct()


def first_lines(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """place (unnamed, doc_id, version, line) of every line, blank ones aside, that repeats no earlier line."""
    distinct = stored(_document_lines(docs).groupBy("content").agg(F.min("place").alias("place")).orderBy("place")
                      .select(F.monotonically_increasing_id().alias("id"), "place", "content"), "distinct_lines")
    lines = (distinct.withColumn("words", F.split("content", " ")).withColumn("n", F.size("words"))
             .where(F.col("n") >= max(least_words, 5)))  # shorter lines may share no pair
    keys = stored(_rare_pairs(lines), "rare_pairs")
    groups = keys.groupBy("key").agg(F.min(F.struct("id", "n", "bits")).alias("first"), F.count("*").alias("size")).where("size > 1")
    shared = stored(keys.join(groups, "key"), "shared_pairs")
    most = edits(F.least("n", "m"))
    close = (F.abs(F.col("n") - F.col("m")) <= most) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("others"))) <= 2 * most)
    links = (shared.select("id", "n", "bits", F.col("first.id").alias("earlier"), F.col("first.n").alias("m"), F.col("first.bits").alias("others"))
             .where("id > earlier").where(close).select("id", "earlier").distinct())
    settled = stored(_near(stored(links, "first_links"), lines), "near_first")
    rest = shared.where("size > 2").select("key", "id", "n", "bits")
    links = (rest.join(settled, "id", "left_anti")
             .join(rest.select("key", F.col("id").alias("earlier"), F.col("n").alias("m"), F.col("bits").alias("others")), "key")
             .where("id > earlier").where(close).select("id", "earlier").distinct())
    near = settled.union(stored(_near(stored(links, "other_links"), lines), "near_others"))
    return distinct.join(near, "id", "left_anti").select("place")


def drop_repeated_lines(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``dropped_lines``, their number.

    One row per row of ``docs``, all columns kept, whatever their names; only an
    earlier column ``dropped_lines`` is replaced. A null text stays null, and
    a text whose every line occurs earlier becomes empty. Rows that repeat a
    doc_id and its text keep the same lines.
    """
    kept = (first_lines(docs, least_words).groupBy(F.col("place.doc_id").alias("doc"), F.col("place.version").alias("version"))
            .agg(F.collect_set("place.line").alias("first")))
    columns = [c for c in docs.columns if c != "dropped_lines"]
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in columns]).alias("row"))  # so that no name can clash
    found = rows.join(kept, F.col("doc").eqNullSafe(F.col("row.doc_id")) & (F.col("version") == F.xxhash64("row.text")), "left")
    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    blank = F.filter(numbers, lambda i: F.trim(F.element_at("lines", i + 1), F.lit(SPACE)) == "")
    stay = F.array_sort(F.array_union(F.coalesce("first", F.array().cast("array<int>")), blank))
    # Each step is a column of its own, so that a text is split once and not once per line.
    return (found.withColumn("lines", F.split("row.text", "\n")).withColumn("stay", stay)
            .select(*[(F.array_join(F.transform("stay", lambda i: F.element_at("lines", i + 1)), "\n").alias("text")
                       if c == "text" else F.col("row").getField(c).alias(c)) for c in columns],
                    F.coalesce(F.size("lines") - F.size("stay"), F.lit(0)).alias("dropped_lines")))
