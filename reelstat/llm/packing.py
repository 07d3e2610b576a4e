"""Packing documents into training sequences of one length.

A document longer than a sequence is cut into full sequences and a rest. The
rests and the shorter documents are dealt at random into groups of bounded
size. In each group Karmarkar-Karp differencing finds windows of nearly equal
load: it merges the two partial partitions with the widest spread, the fullest
window of one with the emptiest of the other. If a window still exceeds a
sequence, the group gets one window more. Large items alone can't be balanced
well, so every fifth document gives its rest as ever smaller pieces.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.tables import stored

GROUP_PIECES = 2048      # pieces packed together; the padding is about one window in a group
KNOWN_WORDS = 1_500_000  # words remembered per Python worker
SIMPLE = re.compile("[\\x00-\u012f\u0131-\u017f]*")  # characters that no Unicode normalisation joins or changes


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers; a new word is encoded when it is first asked for.

    Made for vocabularies whose tokens cross no blank and whose normaliser
    composes, evens white space and lower-cases.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self.library, layout = Tokenizer.from_str(spec), json.loads(spec)
        self.model = self.library.model
        self.special = re.compile("|".join(re.escape(t["content"]) for t in layout["added_tokens"]) or "(?!)")
        self.atoms = regex.compile(layout["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.spelling = {c: "".join(w for w, _ in ByteLevel(add_prefix_space=False, use_regex=False)
                                    .pre_tokenize_str(chr(c))) for c in range(0x180)}
        self.known: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) + len(self.known) > KNOWN_WORDS:
            self.clear()
            self.known.clear()
        if SIMPLE.fullmatch(word) and not self.special.search(word):
            ids = b"".join([self.known.get(a) or self._atom(a) for a in self.atoms(word.lower())])
        else:
            ids = np.array(self.library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def _atom(self, atom: str) -> bytes:
        ids = self.known[atom] = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(atom.translate(self.spelling))])
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


_WORDS: dict[int, WordIds] = {}


def _shared_words(spec: str) -> WordIds:
    """One word table per Python worker, kept from task to task."""
    key = zlib.crc32(spec.encode())
    if key not in _WORDS:
        _WORDS.clear()
        _WORDS[key] = WordIds(spec)
    return _WORDS[key]


def piece_lengths(tokens: int, capacity: int, fine: bool) -> list[int]:
    """Full sequences and a rest; ``fine`` cuts the rest into a half, a quarter and so on."""
    lengths, rest = [capacity] * (tokens // capacity), tokens % capacity
    while fine and rest > 4:
        lengths.append(rest - rest // 2)
        rest //= 2
    return lengths + [rest] * (rest > 0)


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """doc_id, start, length, doc_tokens and ids of every piece of at most ``capacity`` tokens.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers.
    ``end_id`` closes every document, so a null or empty text gives one piece
    of one token. Repeated rows are cut each for itself.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words, end = _shared_words(spec.value), end_id.to_bytes(4, "little")
        for batch in batches:
            rows, starts, lengths, totals, pieces = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids, start = words.encode(text.as_py()) + end, 0
                for length in piece_lengths(len(ids) // 4, capacity, fine=i % 5 == 0):
                    rows.append(i)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(len(ids) // 4)
                    pieces.append(ids[4 * start:4 * (start + length)])
                    start += length
            yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())),
                                   *[pa.array(x, pa.int64()) for x in (starts, lengths, totals)], pa.array(pieces, pa.binary())],
                                  names=["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def equal_windows(lengths: np.ndarray, n: int) -> np.ndarray:
    """The window of each item, for ``n`` windows of nearly equal load.

    A partial partition is the loads of its n windows, fullest first, and for
    each of them one item that stands for all in it.
    """
    joined = np.arange(len(lengths))
    parts = []
    for i, length in enumerate(lengths.tolist()):
        loads, item = np.zeros(n, np.int64), np.full(n, -1)
        loads[0], item[0] = length, i
        parts.append((-length, i, loads, item))
    heapq.heapify(parts)
    turn = len(lengths)
    while len(parts) > 1:
        _, _, full, items = heapq.heappop(parts)
        _, _, other, others = parts[0]
        loads, others = full + other[::-1], others[::-1]
        both = (items >= 0) & (others >= 0)
        joined[others[both]] = items[both]
        items = np.where(items >= 0, items, others)
        order = np.argsort(-loads, kind="stable")
        loads = loads[order]
        heapq.heapreplace(parts, (int(loads[-1] - loads[0]), turn, loads, items[order]))
        turn += 1
    while (joined != joined[joined]).any():
        joined = joined[joined]
    return joined


def fill_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item, in as few windows as differencing can fill without exceeding ``capacity``."""
    n = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        window = equal_windows(lengths, n)
        if np.bincount(window, weights=lengths).max() <= capacity:
            return window
        n += 1


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence of at most ``capacity`` tokens.

    ``pieces`` has ``length``, from 1 to ``capacity``; other columns stay, so
    long as none is called row, pack or window. Pieces lie in a sequence without
    gaps. A sequence is named for the first row in it, so ids are unique but
    not dense. The order of the pieces in the table decides how they are dealt.
    """
    rows = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    loose = rows.where(F.col("length") < capacity).select("row", "length")
    groups = max(1, -(-loose.count() // GROUP_PIECES))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row", ignore_index=True)
        group["window"] = fill_windows(group["length"].to_numpy(), capacity)
        by_window = group.groupby("window")
        return pd.DataFrame({"row": group["row"], "sequence_id": by_window["row"].transform("min"),
                             "offset": by_window["length"].cumsum() - group["length"]})

    placed = (loose.withColumn("pack", F.pmod(F.xxhash64("row"), F.lit(groups))).groupBy("pack")
              .applyInPandas(run, "row long, sequence_id long, offset long"))
    return (rows.join(placed, "row", "left").withColumns({"sequence_id": F.coalesce("sequence_id", "row"),
                                                          "offset": F.coalesce("offset", F.lit(0).cast("long"))}).drop("row"))
