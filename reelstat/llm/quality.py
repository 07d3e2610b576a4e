"""A quality classifier on random-indexing word vectors.

Every word has a fixed sparse random index vector. A word's own vector is the
sum of the index vectors of its neighbours over the whole corpus, so words
used alike have alike vectors. A document is the mean and the spread of its
words' vectors. A network with one hidden layer turns these into a score, and
a temperature, fitted on labelled rows that the training doesn't see, makes
the score a probability.

Words are hashed to ``WORDS`` places, which bounds the vectors' size for any
corpus. Texts are cut into words and hashed as whole byte arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 14        # places that words are hashed to
SIZE = 32              # length of a word vector
WINDOW = 2             # neighbours on each side
SLICE_BYTES = 1 << 21  # text handled at once
PRIME = 1_099_511_628_211

# Byte classes: 0 white space, 1 letters and every non-ASCII byte, 2 digits, 3 other signs.
_CLASS = np.full(256, 3, dtype=np.uint8)
_CLASS[:33] = 0
_CLASS[48:58] = 2
_CLASS[65:91] = _CLASS[97:123] = _CLASS[128:] = 1


def index_vectors(seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Two places and their signs for every word: a sparse random vector."""
    pick = np.random.default_rng(seed)
    return pick.integers(0, SIZE, (WORDS, 2)), pick.choice([-1.0, 1.0], (WORDS, 2))


def word_places(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts in order, and the number of the text that each is in.

    A word is a run of bytes of one class. Its hash is a difference of running sums.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    ends = np.cumsum([len(t) for t in texts])
    kind = _CLASS[data]
    first = np.r_[True, kind[1:] != kind[:-1]]
    first[ends[ends < len(data)]] = True
    starts = np.flatnonzero(first)
    stops = np.r_[starts[1:], len(data)]
    real = kind[starts] > 0
    starts, stops = starts[real], stops[real]
    # Weights that start again every so often would tie words to their place; one inverse per start undoes that.
    power = np.cumprod(np.full(len(data), PRIME, dtype=np.uint64))
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power)]
    inverse = np.cumprod(np.full(len(data), pow(PRIME, -1, 1 << 64), dtype=np.uint64))
    value = (sums[stops] - sums[starts]) * inverse[starts]
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return (value >> np.uint64(64 - WORDS.bit_length() + 1)).astype(np.int64), np.searchsorted(ends, starts, side="right")


def _slices(column):
    """Texts of an Arrow column as bytes, some megabytes at a time; null counts as empty."""
    part, size = [], 0
    for text in column:
        data = text.as_py() or b""
        part.append(data)
        size += len(data)
        if size >= SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of every word place, gathered from all texts and scaled to length one.

    Each task adds up its own texts and reports the places it has met; Spark
    adds these up place by place.
    """
    def run(batches):
        places, signs = index_vectors()
        total = np.zeros(WORDS * SIZE)
        for b in batches:
            for texts in _slices(b.column(0)):
                word, text = word_places(texts)
                for step in range(1, WINDOW + 1):
                    near = text[step:] == text[:-step]
                    left, right = word[:-step][near], word[step:][near]
                    for own, other in ((left, right), (right, left)):
                        for j in range(2):
                            total += np.bincount(own * SIZE + places[other, j], signs[other, j], WORDS * SIZE)
        total = total.reshape(WORDS, SIZE)
        met = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([pa.array(met), *[pa.array(total[met, i].astype(np.float32)) for i in range(SIZE)]],
                              names=["place", *[f"v{i}" for i in range(SIZE)]])

    schema = "place long, " + ", ".join(f"v{i} float" for i in range(SIZE))
    sums = (docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)
            .groupBy("place").agg(*[F.sum(f"v{i}").alias(f"v{i}") for i in range(SIZE)]))
    vectors = np.zeros((WORDS, SIZE), dtype=np.float32)
    for row in sums.collect():  # one row per word place
        vectors[row[0]] = row[1:]
    return vectors / np.maximum(np.sqrt((vectors**2).sum(1, keepdims=True)), 1e-9)


def pooled(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text; zeros without words."""
    word, text = word_places(texts)
    out = np.zeros((len(texts), 2 * SIZE), dtype=np.float32)
    if len(word):
        starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        count = np.diff(np.r_[starts, len(text)])[:, None]
        own = vectors[word]
        mean = np.add.reduceat(own, starts) / count
        square = np.add.reduceat(own * own, starts) / count
        out[text[starts]] = np.hstack([mean, np.sqrt(np.maximum(square - mean**2, 0))])
    return out


@dataclass
class Network:
    """Two layers and a temperature over standardised inputs."""
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x)[:, 0] / self.temperature, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 1500, seed: int = 3) -> Network:
    """Train on four fifths of the rows by Adam, then fit the temperature on the rest."""
    pick = np.random.default_rng(seed)
    order = pick.permutation(len(x))
    held, used = np.split(order, [len(x) // 5])
    net = Network(x.mean(0), x.std(0) + 1e-3, [pick.standard_normal((x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden),
                                               pick.standard_normal((hidden, 1)) / np.sqrt(hidden), np.zeros(1)])
    inputs = (x - net.centre) / net.scale
    first, second = [[np.zeros_like(p) for p in net.layers] for _ in range(2)]
    for step in range(1, steps + 1):
        rows = pick.choice(used, min(512, len(used)))
        w1, b1, w2, b2 = net.layers
        inner = np.tanh(inputs[rows] @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -30, 30))) - y[rows, None]) / len(rows)
        back = error @ w2.T * (1 - inner**2)
        slopes = [inputs[rows].T @ back + 1e-4 * w1, back.sum(0), inner.T @ error + 1e-4 * w2, error.sum(0)]
        for p, g, m, v in zip(net.layers, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.01 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logit = net.logits(x[held])[:, 0]
        sign = np.where(y[held] == 1, 1, -1)
        choices = np.geomspace(0.25, 8, 61)
        net.temperature = float(choices[np.argmin([np.logaddexp(0, -sign * logit / t).mean() for t in choices])])
    return net


def score_quality(docs: DataFrame, labels: DataFrame, may_learn: Column, sample: int = 20_000) -> DataFrame:
    """doc_id, score (probability of quality 1) and predicted (1 from a half on) per row of ``docs``.

    ``labels`` has doc_id and quality. The network learns from at most
    ``sample`` labelled rows, chosen by a hash, for which ``may_learn`` (over
    doc_id) holds; the word vectors come from all texts. Only the text is an
    input. Null and empty texts get the score of a text without words. Without
    usable labels every score is 0.5 (predicted 1).
    """
    spark = docs.sparkSession
    chosen = (labels.where(may_learn & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    vectors = spark.sparkContext.broadcast(word_vectors(docs))

    def pool(batches):
        for b in batches:
            at = 0
            for texts in _slices(b.column(1)):
                x = pooled(texts, vectors.value)
                yield pa.record_batch([b.column(0).slice(at, len(texts)), pa.array(list(x), pa.list_(pa.float32()))],
                                      names=["quality", "x"])
                at += len(texts)

    known = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
             .select(F.col("quality").cast("int").alias("quality"), "text")
             .mapInArrow(pool, "quality int, x array<float>").collect())
    known.sort(key=lambda r: (r.quality, r.x))  # the same rows train the same network in any order
    net = None
    if known:
        net = train_network(np.array([r.x for r in known], dtype=np.float64), np.array([r.quality for r in known]))
    shared = spark.sparkContext.broadcast(net)

    def score(batches):
        for b in batches:
            at = 0
            for texts in _slices(b.column(1)):
                s = shared.value.score(pooled(texts, vectors.value)) if shared.value else np.full(len(texts), 0.5)
                yield pa.record_batch([b.column(0).slice(at, len(texts)), pa.array(s.astype(np.float64)),
                                       pa.array((s >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"])
                at += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(score, f"doc_id {kind}, score double, predicted int"))
