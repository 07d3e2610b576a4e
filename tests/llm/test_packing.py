"""Packed sequences: every token of the library's encoding in one place, no gaps, little padding. All texts are made up."""

import os
import random

import numpy as np
import pytest

from reelstat.llm import packing


def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_windows_are_nearly_equal():
    pick = np.random.default_rng(3)
    lengths = pick.integers(1, 100, 400)
    loads = np.bincount(packing.equal_windows(lengths, 20), weights=lengths)
    loads = loads[loads > 0]
    assert len(loads) == 20 and loads.sum() == lengths.sum() and np.ptp(loads) <= 2
    assert len(set(packing.fill_windows(np.full(7, 60), 100))) == 7  # two never fit


@pytest.mark.parametrize("group", [2048, 40])
def test_every_token_once(spark, monkeypatch, group):
    from tokenizers import Tokenizer
    monkeypatch.setattr(packing, "GROUP_PIECES", group)
    library, pick = Tokenizer.from_file(word_file()), random.Random(2)
    values = [None, "", " \n", "<|endoftext|>a b", "İstanbul ΣΑΣ Ÿé 漢字 😀👍🏽 ½ it's We'LL\x1cx\x85y", "long Word, " * 3000]
    values += [" ".join(pick.choice(["one", "Two,", "three's", "déjà", "x1y22"]) for _ in range(pick.randrange(200))) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(values), (None, "no id"), (9, values[9])], "doc_id long, text string").repartition(3)
    rows = packing.pack(packing.cut_documents(docs, word_file(), capacity=256, end_id=1), capacity=256).collect()
    want = {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in [*enumerate(values), (None, "no id")]}
    texts, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.doc_tokens == len(want[r.doc_id]) and ids == want[r.doc_id][r.start:r.start + r.length]
        texts.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, ids in want.items():
        covered = sorted(k for start, length in texts[i] for k in range(start, start + length))
        assert covered == sorted([*range(len(ids))] * (2 if i == 9 else 1))
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))] and sum(n for _, n in pieces) <= 256
    tokens = sum(r.length for r in rows)
    assert len(sequences) * 256 < 1.1 * tokens + 256


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.cut_documents(docs, word_file())).collect() == []
