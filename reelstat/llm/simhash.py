"""SimHash fingerprints of whole texts, and the groups of documents they link.

Fingerprints within ``radius`` differing bits are linked. Equal fingerprints
meet first and count as one. To find the others, the 64 bits are cut into
blocks: two linked fingerprints agree on all but ``radius`` of them, so each
fingerprint is filed under every choice of that many blocks. Whoever shares a
file is compared exactly, with bit planes and carry-save counters. No pair is
lost, whatever the size of a file.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.components import smallest_reachable
from reelstat.llm.tables import stored

MOST_TOGETHER = 1024  # fingerprints compared all with all in one step


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words.

    Words are separated by ASCII white space and A-Z count as a-z. A bit is
    set if more than half of the shingles' XXH64 values (seed 42) have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        texts = map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
    else:
        texts = [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    values = np.array([digest(t, 42) for t in texts], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(values), 8192):
        part = values[k:k + 8192]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(values), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and the fingerprint of every row, as a signed 64-bit number ``bits``."""
    def run(batches):
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits long")


def near_pairs(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (each way, and each with itself) within ``radius`` bits, sorted.

    Bit p of 64 candidates lies in one machine word of plane p. A vertical
    counter per candidate starts so that it overflows at radius + 1, two
    planes are added at a time through a full adder, and a word of candidates
    is given up once all of them have overflowed.
    """
    n = len(values)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-n // 64) * 64), dtype=np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    sides = np.where(bits.T == 1, ~np.uint64(0), np.uint64(0))
    query, word = (x.ravel() for x in np.indices((n, planes.shape[1])))
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    count = [np.full(len(query), ~np.uint64(0) if start >> i & 1 else 0, dtype=np.uint64) for i in range(width)]
    over = np.zeros(len(query), dtype=np.uint64)
    for p in range(0, 64, 2):
        a = planes[p][word] ^ sides[p][query]
        b = planes[p + 1][word] ^ sides[p + 1][query]
        if width:
            half = a ^ b
            carry = (a & b) | (half & count[0])
            count[0] = count[0] ^ half
            for i in range(1, width):
                count[i], carry = count[i] ^ carry, count[i] & carry
        else:
            carry = a | b
        over |= carry
        if p % 8 == 6:
            stay = np.flatnonzero(over != ~np.uint64(0))
            query, word, over = query[stay], word[stay], over[stay]
            count = [c[stay] for c in count]
    near = np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    cell, bit = np.nonzero(near)
    left, right = query[cell], word[cell] * 64 + bit
    real = right < n
    return left[real], right[real]


def _link_block(nodes: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each group within the block to its smallest node."""
    order = np.argsort(nodes, kind="stable")
    nodes, values = nodes[order], values[order]
    left, right = near_pairs(values, radius)
    starts = np.flatnonzero(np.r_[True, left[1:] != left[:-1]])
    root = np.arange(len(nodes))
    while True:
        lower = np.minimum.reduceat(root[right], starts)
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    moved = nodes[root] != nodes
    return nodes[moved], nodes[root][moved]


def _link_files(radius: int):
    """Compares the members of each file; rows come sorted by file, whole files at once."""
    def run(batches):
        held = None

        def link(rows):
            file, node, bits = rows
            same = file[1:] == file[:-1]
            together = np.r_[False, same] | np.r_[same, False]
            file, node, bits = file[together], node[together], bits[together]
            ends = [*np.flatnonzero(np.r_[file[1:] != file[:-1], True]) + 1] if len(file) else []
            start = last = 0
            for end in [*ends, None]:
                if last > start and (end is None or end - start > MOST_TOGETHER):
                    found = _link_block(node[start:last], bits[start:last].view(np.uint64), radius)
                    yield pa.record_batch([pa.array(x) for x in found], names=["node", "other"])
                    start = last
                last = end

        for batch in batches:
            new = [np.asarray(c) for c in batch.columns]
            held = new if held is None else [np.r_[a, b] for a, b in zip(held, new)]
            cut = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
            if cut:
                yield from link([c[:cut] for c in held])
                held = [c[cut:] for c in held]
        if held is not None and len(held[0]):
            yield from link(held)
    return run


def fingerprint_links(nodes: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Links (node, other) that join all fingerprints of ``nodes`` (node, bits, copies) within
    ``radius`` bits into their groups.

    A file of more than MOST_TOGETHER fingerprints is dealt with in parts.
    Those near its most copied fingerprint are linked to it and not compared
    with each other; all others meet every part.
    """
    widths = [64 // blocks + (i < 64 % blocks) for i in range(blocks)]
    masks = []
    for kept in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << widths[i]) - 1) << sum(widths[:i]) for i in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    filed = nodes.select("node", "bits", "copies", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(masks)])).alias("file"))
    large = (filed.groupBy("file").agg(F.count("*").alias("members"),
                                       F.max(F.struct("copies", "node", "bits")).alias("centre"))
             .where(F.col("members") > MOST_TOGETHER))
    large = stored(large, "large_files")
    filed = filed.join(large, "file", "left")
    small = filed.where("members is null").select("file", "node", "bits")
    crowded = filed.where("members is not null").withColumn(
        "near", F.bit_count(F.col("bits").bitwiseXOR(F.col("centre.bits"))) <= radius)
    star = crowded.where("near").select("node", F.col("centre.node").alias("other")).where("node <> other").distinct()
    sizes = crowded.groupBy("file").agg(
        F.ceil(F.count_if("near") * 2 / MOST_TOGETHER).alias("near_parts"),
        F.ceil(F.count_if(~F.col("near")) * 2 / MOST_TOGETHER).alias("far_parts"))
    parts = (crowded.join(sizes.where("far_parts > 0"), "file")
             .withColumn("part", F.pmod(F.xxhash64("node", "file"), F.when(F.col("near"), F.col("near_parts"))
                                        .otherwise(F.col("far_parts")))))
    # A near part meets every far part. A far part meets every near part, itself and every other far part.
    far_parts = F.sequence(F.lit(0).cast("long"), F.col("far_parts") - 1)
    near_parts = F.when(F.col("near_parts") > 0, F.sequence(F.lit(0).cast("long"), F.col("near_parts") - 1)) \
        .otherwise(F.array().cast("array<bigint>"))
    meetings = F.when(F.col("near"), F.transform(far_parts, lambda f: F.xxhash64("file", F.lit("near"), "part", f))) \
        .otherwise(F.concat(
            F.transform(near_parts, lambda n: F.xxhash64("file", F.lit("near"), n, "part")),
            F.transform(far_parts, lambda f: F.xxhash64("file", F.lit("far"), F.least("part", f), F.greatest("part", f)))))
    rows = small.union(parts.select(F.explode(meetings).alias("file"), "node", "bits"))
    found = (rows.repartition("file").sortWithinPartitions("file")
             .mapInArrow(_link_files(radius), "node long, other long"))
    return found.union(star)


def simhash_groups(docs: DataFrame, shingle: int, radius: int, blocks: int | None = None) -> DataFrame:
    """Near-duplicate groups: doc_id, fingerprint (16 hex digits), component_id.

    One row per row of ``docs``; ``doc_id`` is a whole number.
    ``component_id`` is the smallest doc_id that a chain of links reaches.
    Null, empty and blank texts have fingerprint zero and are linked like any
    other. A null doc_id gets its fingerprint and its group's id.
    ``blocks`` sets how selective the files are, never the result; by default
    more blocks are used the more distinct fingerprints there are.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    known = nodes.where("node is not null")
    if blocks is None:
        distinct = known.count()
        blocks = next(b for b in range(radius + 2, 64) if b == radius + 4
                      or distinct < 1000 * 2 ** (64 * (b - radius) // b))
    roots = smallest_reachable(fingerprint_links(known, radius, blocks))
    moved = known.join(roots, "node").select("bits", F.col("root").alias("component_id"))
    groups = nodes.join(moved, "bits", "left").select(
        F.col("bits").alias("group_bits"), F.coalesce("component_id", "node").alias("component_id"))
    return (marked.join(groups, F.col("bits") == F.col("group_bits"))
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
