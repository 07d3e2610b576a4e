"""The Merkle manifest against a tree built step by step in Python. All texts are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from reelstat.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row])


def proofs(nodes):
    """The root, and each node's siblings from the bottom up."""
    own = [[i] for i in range(len(nodes))]
    found = [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for member in own[i]:
                    found[member].append(([nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]))
        own = [[m for i in run for m in own[i]] for run in runs]
        nodes = [h(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], found


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 700, "B": 16, "é": 17, "": 1, None: 300, "b": 257}, {f"s{i}": i % 3 + 1 for i in range(40)}])
def test_equals_step_by_step(spark, sizes):
    rows = [(i * 7919 % 10007, s, f"Text {i}" if i % 9 else None) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    if len(rows) > 500:
        rows += [(None, "a", "x"), (None, "a", None), rows[0], (rows[1][0], "a", "Other")]
    trees = {}
    for r in rows:
        trees.setdefault(r[1], []).append(r)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    under = {s: sorted(trees[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in names}
    subtrees = {s: proofs([leaf(r) for r in under[s]]) for s in names}
    root, upper = proofs([subtrees[s][0] for s in names])
    want = sorted((leaf(r), subtrees[s][0], root, h(*[d for left, right in subtrees[s][1][i] + upper[k] for d in left + right]))
                  for k, s in enumerate(names) for i, r in enumerate(under[s]))
    docs = spark.createDataFrame(rows, "id long, source string, text string").repartition(5)
    found = manifest.prove(docs.withColumn("digest", manifest.leaf_digest("id", "source", "text")), ["id"])
    got = found.select("digest", "subroot", "root", manifest.siblings_digest().alias("proof"), manifest.fold("digest").alias("again"),
                       manifest.fold(manifest.leaf_digest("id", "source", F.lit("changed"))).alias("changed")).collect()
    assert sorted((r.digest, r.subroot, r.root, r.proof) for r in got) == want
    assert all(r.again == root and r.changed != root for r in got)


def test_no_rows(spark):
    assert manifest.prove(spark.createDataFrame([], "id long, source string, digest string"), ["id"]).collect() == []
