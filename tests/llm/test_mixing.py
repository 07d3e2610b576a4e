"""Source mixing: targets against step-by-step resharing, and what each document gives."""

import random

from pyspark.sql import functions as F

from reelstat.llm.mixing import mix_sources, mixed_documents


def resharing(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full, left = {}, set(), share * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        total = sum(weight[s] for s in open_)
        over = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        for s in over:
            target[s] = most * sizes[s]
            full.add(s)
            left -= target[s]


def test_targets_and_taken(spark):
    pick = random.Random(3)
    rows = [(i, "w " * pick.choice([0, 1, 7, 90, 400, 3000]), pick.choice(["a", "b", "b", "b", "b", "é", "z", "", None, "A"]))
            for i in range(500)] + [(500, None, "only null"), (501, "one", "tiny"), (7, "again and again", "b")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, [3, 1, 2], slot_words=64)
    got = mixed.collect()
    assert len(got) == len(rows)
    sizes, taken, target = {}, {}, {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    want = resharing(sizes, [3, 1, 2], 1.5, 2.0)
    for s in sizes:
        assert abs(target[s] - want[s]) < 1e-6 * max(1, want[s])
        assert abs(taken[s] - target[s]) <= 0.5
    assert {r.source_size == sizes[r.source] for r in got} == {True}
    again = mix_sources(docs.repartition(5, F.rand(1)), [3, 1, 2], slot_words=64).collect()
    assert sorted(again, key=str) == sorted(got, key=str)


def test_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs, [3, 1, 2]).collect() == []
    blank = spark.createDataFrame([(1, " ", "a"), (2, None, None)], "doc_id long, text string, source string")
    assert {(r.doc_id, r.taken) for r in mix_sources(blank, [3, 1, 2]).collect()} == {(1, 0), (2, 0)}


def test_stretches_of_the_mix_are_near_the_weights(spark):
    pick = random.Random(4)
    rows = [(i, "w " * pick.randrange(1, 60), "abbbbc"[i % 6], i, i) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot long, shuffle long")
    taken = {r.source: r.target for r in mix_sources(docs, [3, 1, 2], slot_words=64).collect()}
    mixed = mixed_documents(docs, [3, 1, 2], slot_words=64)
    assert mixed.columns == docs.columns
    got = mixed.collect()
    assert all(r.slot == r.shuffle == r.doc_id for r in got)
    for part in (got[i:i + len(got) // 10] for i in range(0, len(got) - len(got) // 10, len(got) // 10)):
        words = {s: sum(len(r.text.split()) for r in part if r.source == s) for s in taken}
        for s in taken:
            assert abs(words[s] / sum(words.values()) - taken[s] / sum(taken.values())) < 0.05


def test_rows_without_an_id_are_mixed_one_by_one(spark):
    docs = spark.createDataFrame([(None, f"text {i} " * 20, "a") for i in range(200)] + [(1, None, "a"), (2, "", "b")],
                                 "doc_id long, text string, source string")
    got = mixed_documents(docs, [1], slot_words=16).collect()
    assert 290 <= len(got) <= 310 and len({r.text for r in got}) == 200
    assert mixed_documents(docs.limit(0), [1]).collect() == []
