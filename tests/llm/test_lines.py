"""Line dedup against a comparison of every line with every earlier one. All texts are made up."""

import random

from pyspark.sql import functions as F

from reelstat.llm.line_dedup import _parities, _rare_pairs, drop_repeated_lines


def near(a, b):
    most = max(1, min(len(a), len(b)) // 10)
    if abs(len(a) - len(b)) > most:
        return False
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1] <= most


def expected(rows, least):
    documents = sorted({(i is None, i or 0, t) for i, t in rows if t is not None})
    seen, out = [], {}
    for unnamed, i, text in documents:
        kept = []
        for line in text.split("\n"):
            words = line.encode().split()
            words = [w.decode() for w in words]
            again = words and any(words == s or min(len(words), len(s)) >= least and near(words, s) for s in seen)
            if words:
                seen.append(words)
            if not again:
                kept.append(line)
        out[None if unnamed else i, text] = "\n".join(kept)
    return sorted(((i, t if t is None else out[i, t]) for i, t in rows), key=str)


def test_equals_brute_force(spark):
    pick = random.Random(5)
    base = [[pick.choice("abcdefgh") * 2 for _ in range(pick.randrange(1, 14))] for _ in range(12)]
    rows = []
    for i in range(60):
        lines = []
        for _ in range(pick.randrange(0, 6)):
            words = list(pick.choice(base))
            for _ in range(pick.randrange(0, 3)):
                k, what = pick.randrange(len(words) + 1), pick.randrange(3)
                words[k:k + (what > 0)] = [pick.choice("xyz")] if what < 2 else []
            lines.append(pick.choice(["  ", " ", "\t"]).join(words))
        rows.append((i, "\n".join(lines)))
    rows += [(70, None), (71, ""), (72, "\n \n"), (3, rows[3][1]), (73, rows[4][1] + "\n" + "long " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = drop_repeated_lines(docs, least_words=6).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == expected(rows, 6)


def test_longer_lines_may_differ_in_more_words(spark):
    pick = random.Random(8)
    base = [[pick.choice("abcdefghijkl") * 2 for _ in range(n)] for n in (5, 9, 19, 20, 21, 30, 45, 200)]
    rows = []
    for i in range(120):
        words = list(pick.choice(base))
        for _ in range(pick.randrange(0, len(words) // 8 + 2)):
            k, what = pick.randrange(len(words)), pick.randrange(3)
            words[k:k + (what > 0)] = [pick.choice("xyz")] if what < 2 else []
        rows.append((i, " ".join(words)))
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == expected(rows, 5)


def test_white_space_makes_no_difference(spark):
    docs = spark.createDataFrame([(1, "one two\r\n\r\nthree\r\n\t\r\nfour"), (2, "  one \t two\n\r\n\x0b\f\nthree\nfive\r")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == {1: "one two\r\n\r\nthree\r\n\t\r\nfour", 2: "\r\n\x0b\f\nfive\r"}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b", "x"), (None, "a b", "y"), (1, "a b\nc", None)],
                                 "doc_id long, text string, line string")
    got = {(r.doc_id, r.text, r.line, r.dropped_lines) for r in drop_repeated_lines(docs).collect()}
    assert got == {(None, "", "x", 1), (None, "", "y", 1), (1, "a b\nc", None, 0)}
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_columns_of_any_name_are_kept(spark):
    docs = spark.createDataFrame([(1, "a b\nc", 5, 6, 7, 8, 9), (2, "a b", 5, 6, 7, 8, 9)],
                                 "doc_id long, text string, first int, version int, lines int, stay int, `dropped.id` int")
    got = drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "dropped_lines"]
    assert sorted(map(tuple, got.collect())) == [(1, "a b\nc", 5, 6, 7, 8, 9, 0), (2, "", 5, 6, 7, 8, 9, 1)]


def test_every_line_counts_for_the_order_of_pairs(spark):
    rows = [(i, f"x{i} y{i} a b p{i} q{i}") for i in range(40)]
    lines = (spark.createDataFrame(rows, "id long, content string").withColumn("words", F.split("content", " "))
             .withColumn("n", F.size("words")).where(F.crc32("content") % 8 != 0))
    common = lines.select(F.shiftrightunsigned(F.xxhash64(F.lit("a"), F.lit("b")), 24)).first()[0]
    assert _rare_pairs(lines).where(F.col("key") == common).count() == 0


def test_an_edit_changes_two_parities_at_most(spark):
    pick = random.Random(3)
    rows = []
    for _ in range(300):
        words = [str(pick.randrange(300)) for _ in range(pick.randrange(5, 30))]
        other, k, what = list(words), pick.randrange(len(words)), pick.randrange(3)
        other[k:k + (what > 0)] = [str(pick.randrange(300))] if what < 2 else []
        rows.append((words, other))
    both = spark.createDataFrame(rows, "words array<string>, other array<string>").withColumn("a", _parities())
    both = both.drop("words").withColumnRenamed("other", "words").withColumn("b", _parities())
    assert both.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 2).count() == 0
