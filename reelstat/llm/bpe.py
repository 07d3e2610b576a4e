"""Byte-pair encoding and decoding with a published vocabulary.

Every text is cut at blanks and line ends, which no token crosses. Each
distinct piece of text is encoded once per batch of work and remembered, so
the cost of the merging follows the vocabulary and not the corpus.

The merging itself keeps, for every word, a segment tree over its adjacent
symbol pairs. A leaf holds ``(rank of the pair, position)``; the root is their
minimum, which is the leftmost pair of the lowest rank. A merge changes three
leaves, so it costs a logarithmic number of updates. Many words are merged
side by side, one tree per row of an array.
"""

from __future__ import annotations

import gc
import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_PAIR = np.int64(2**62)
CELLS = 1 << 18          # leaves of the trees that are merged side by side
KNOWN_WORDS = 600_000    # remembered pieces of text per Python worker
SIMPLE = re.compile("[\\x00-\u012f\u0131-\u017f]*")  # characters that no Unicode normalisation joins or changes
BATCH_CHARS = 2_000_000  # text that is cut into pieces at once


class PairMerger:
    """Applies a ranked list of merges to words given as lists of symbol ids."""

    def __init__(self, merges: list[tuple[int, int, int]], n_symbols: int):
        """``merges``: left id, right id and merged id, best rank first."""
        table = np.array(merges, dtype=np.int64).reshape(-1, 3)
        keys = table[:, 0] * n_symbols + table[:, 1]
        self.n_symbols = n_symbols
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.merged = table[:, 2]

    def pair_values(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Leaf values of pairs: rank and position, or NO_PAIR where nothing merges."""
        if not len(self.keys):
            return np.full(left.shape, NO_PAIR)
        key = np.where((left < 0) | (right < 0), -1, left * self.n_symbols + right)
        slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[slot] == key, (self.ranks[slot] << 32) | at, NO_PAIR)

    def merge(self, words: list[list[int]]) -> list[list[int]]:
        """The symbols of each word after all merges."""
        out: list[list[int]] = [[] for _ in words]
        levels = defaultdict(list)
        for i, word in enumerate(words):
            levels[max(1, (len(word) - 1).bit_length())].append(i)
        for level, members in levels.items():
            step = max(1, CELLS >> level)
            for k in range(0, len(members), step):
                part = members[k:k + step]
                for i, symbols in zip(part, self._merge_rows([words[i] for i in part], level)):
                    out[i] = symbols
        return out

    def _merge_rows(self, words: list[list[int]], level: int) -> Iterator[list[int]]:
        width, n = 1 << level, len(words)
        # One more column than symbols: it stands for "no neighbour" at either end.
        symbol = np.full((n, width + 1), -1, dtype=np.int64)
        for row, word in zip(symbol, words):
            row[:len(word)] = word
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), NO_PAIR)
        tree[:, width:] = self.pair_values(symbol[:, :-1], symbol[:, 1:], np.arange(width))
        for node in range(width - 1, 0, -1) if width <= 64 else ():
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        if width > 64:
            size = width
            while size > 1:
                half = size // 2
                tree[:, half:size] = np.minimum(tree[:, size:2 * size:2], tree[:, size + 1:2 * size:2])
                size = half

        def set_leaf(rows, leaf, value):
            node = leaf + width
            tree[rows, node] = value
            for _ in range(level):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(rows):
            best = tree[rows, 1]
            left = best & 0xFFFFFFFF
            right = after[rows, left]
            follow = after[rows, right]
            symbol[rows, left] = self.merged[best >> 32]
            symbol[rows, right] = -1
            after[rows, left] = follow
            before[rows, np.minimum(follow, width)] = left
            set_leaf(rows, right, NO_PAIR)
            lead = before[rows, left]
            led = lead >= 0
            set_leaf(rows[led], lead[led], self.pair_values(
                symbol[rows[led], lead[led]], symbol[rows[led], left[led]], lead[led]))
            set_leaf(rows, left, self.pair_values(
                symbol[rows, left], symbol[rows, np.minimum(follow, width)], left))
            rows = rows[tree[rows, 1] < NO_PAIR]
        for row in symbol:
            yield row[row >= 0].tolist()


def token_names(layout: dict) -> dict[int, str]:
    """The token of every id in a tokenizer's JSON file."""
    return {i: t for t, i in layout["model"]["vocab"].items()} | {t["id"]: t["content"] for t in layout["added_tokens"]}


def decoded(names: dict[int, str], ids: Iterable[int]) -> str:
    """The tokens joined by blanks: these vocabularies name no other decoder."""
    return " ".join([names[i] for i in ids])


class Encoder:
    """Encodes texts as the ``tokenizers`` library does with the same JSON file.

    The library's own normaliser and splitter prepare a piece of text; the
    merging is :class:`PairMerger`. ``pieces`` maps a piece of text to its ids
    and its decoded form, both joined by single blanks, and its token count.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        library, layout = Tokenizer.from_str(spec), json.loads(spec)
        self.normalise = library.normalizer.normalize_str if library.normalizer else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.suffix = layout["model"]["end_of_word_suffix"] or ""
        self.vocab = layout["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in layout["added_tokens"]}
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.token = token_names(layout)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in layout["model"]["merges"]]
        self.merger = PairMerger([(self.vocab[a], self.vocab[b], self.vocab[a + b])
                                  for a, b in pairs], max(self.token) + 1)
        # Where normalising is lower-casing alone, the file's own pattern cuts the words.
        self.word = regex.compile(layout["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.spelling = {c: "".join(w for w, _ in ByteLevel(add_prefix_space=False, use_regex=False)
                                    .pre_tokenize_str(chr(c))) for c in range(0x180)}
        self._forget()

    def _forget(self) -> None:
        """Start again with the special tokens alone."""
        self.words = {t: (str(i), t, 1) for t, i in self.special.items()}
        self.pieces: dict[str, tuple[str, str, int]] = {}

    def decode(self, ids: Iterable[int]) -> str:
        return decoded(self.token, ids)

    def _words(self, text: str) -> list[str]:
        """The words of a piece of text, in the vocabulary's spelling of bytes."""
        if SIMPLE.fullmatch(text):
            return [w.translate(self.spelling) for w in self.word(text.lower())]
        return [w for w, _ in self.split(self.normalise(text))]

    def _learn(self, texts: Iterable[str]) -> None:
        """Encode new pieces of text, all their new words side by side."""
        plans, new = [], {}
        for text in texts:
            plan = []
            for part in self.cut_special.split(text) if "<" in text else (text,):
                plan += [part] if part in self.special else self._words(part)
            plans.append((text, plan))
            new.update((w, None) for w in plan if w not in self.words)
        symbols = []
        for word in new:
            letters = [*word[:-1], word[-1] + self.suffix]
            symbols.append([self.vocab[x] for x in letters if x in self.vocab])
        for word, ids in zip(new, self.merger.merge(symbols)):
            self.words[word] = (" ".join(map(str, ids)), self.decode(ids), len(ids))
        for text, plan in plans:
            if len(plan) == 1:
                self.pieces[text] = self.words[plan[0]]
            else:
                found = [self.words[w] for w in plan]
                self.pieces[text] = (" ".join([w[0] for w in found]), " ".join([w[1] for w in found]),
                                     sum([w[2] for w in found]))

    def encode(self, texts: list[str | None]) -> Iterator[list[tuple[str, str, int]]]:
        """For each text the entries of its pieces, in order; null counts as empty."""
        start = 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and (end == start or chars < BATCH_CHARS):
                chars += len(texts[end] or "")
                end += 1
            cut = [(t or "").replace("\n", " ").split(" ") for t in texts[start:end]]
            if len(self.pieces) > KNOWN_WORDS:
                self._forget()
            gc.disable()  # a collection would walk every remembered piece, and none forms a cycle
            try:
                self._learn(set().union(*cut) - self.pieces.keys())
            finally:
                gc.enable()
            known = self.pieces
            for pieces in cut:
                yield [known[p] for p in pieces]
            start = end


_ENCODERS: dict[str, Encoder] = {}


def shared_encoder(spec: str) -> Encoder:
    """One encoder per Python worker, kept from task to task."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(spec)
    return _ENCODERS[key]


def read_spec(tokenizer_file: str) -> str:
    """The tokenizer's JSON text, read where the job is planned and sent to the executors."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every whole text: doc_id, n_tokens, token_ids.

    A null or empty text gives no tokens. Repeated rows are encoded each for
    itself, so the result has one row per row of ``docs``.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))

    def run(batches):
        encoder = shared_encoder(spec.value)
        for batch in batches:
            for i, pieces in enumerate(encoder.encode(batch.column(1).to_pylist())):
                ids = np.array(" ".join(p[0] for p in pieces).split(), dtype=np.int32)
                yield pa.record_batch([batch.column(0).slice(i, 1), pa.array([len(ids)], pa.int64()),
                                       pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()),
                                                                pa.array(ids))],
                                      names=["doc_id", "n_tokens", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, token_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``text``, the decoded text of its column ``token_ids``.

    No tokens give an empty text, and null gives null. Other columns stay as
    they are, but an earlier column ``text`` is replaced. An id that the
    vocabulary lacks is an error. Spark looks the names up itself: Python workers
    for it would take memory beside those that encode.
    """
    token = token_names(json.loads(read_spec(tokenizer_file)))
    names = F.from_json(F.lit(json.dumps([token.get(i) for i in range(max(token) + 1)])), "array<string>")

    def name(i: Column) -> Column:
        unknown = F.concat(F.lit("no token has the id "), F.coalesce(i.cast("string"), F.lit("null")))
        return F.coalesce(F.get(names, i), F.raise_error(unknown))

    return encoded.drop("text").withColumn("text", F.array_join(F.transform("token_ids", name), " "))


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every whole text, decode it again and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    blank) and decoded_sha256 (of the decoded text in UTF-8). Null counts as
    an empty text, which has no tokens and decodes to nothing.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))

    def run(batches):
        encoder, sha = shared_encoder(spec.value), hashlib.sha256
        for batch in batches:
            counts, ids, decoded = [], [], []
            for pieces in encoder.encode(batch.column(1).to_pylist()):
                full = [p for p in pieces if p[2]]
                counts.append(sum([p[2] for p in full]))
                ids.append(sha(" ".join([p[0] for p in full]).encode()).hexdigest())
                decoded.append(sha(" ".join([p[1] for p in full]).encode()).hexdigest())
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()),
                                   pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                                  names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
