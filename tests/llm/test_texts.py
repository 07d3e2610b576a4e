"""Text operators against the library they match, brute force or held-out rows. All texts are made up."""

import dataclasses
import hashlib
import json
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.llm import bpe, page_text, quality, queries, secrets, simhash, token_counts

ODD_TEXTS = ["", None, "<|endoftext|>a b<|startoftext|> c", "İstanbul ΣΑΣ Ÿé a b c \x1c x\x85y 漢字 😀👍🏽 ２３ ½ it's We'LL 'S",
             "\r\n\t  x", "a" * 5000, "ﬁ ﬂ K Å 각", "̈a ́", "<|endof text|>", "Ɓ Ɩ " + "word" * 99 + "'re 12345 ___"]


def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string").repartition(3)


def test_encoding_equals_the_library(spark):
    from tokenizers import Tokenizer
    library, pick = Tokenizer.from_file(word_file()), random.Random(1)
    ranges = [(32, 127), (0xa0, 0x600), (0x1e00, 0x2fff), (0x3000, 0xd7ff), (0x1f300, 0x1faff), (32, 33), (39, 40)]
    values = ODD_TEXTS + ["".join(chr(pick.randrange(*pick.choice(ranges))) for _ in range(pick.randrange(60))) for _ in range(3000)]
    encoded = {r.doc_id: r for r in bpe.encode_documents(texts(spark, values), word_file()).collect()}
    decoded_texts = {r.doc_id: r.text for r in bpe.decode_documents(
        bpe.encode_documents(texts(spark, values), word_file()), word_file()).collect()}
    digests = {r.doc_id: r for r in bpe.round_trip_digests(texts(spark, values), word_file()).collect()}
    for i, text in enumerate(values):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert encoded[i].token_ids == ids and encoded[i].n_tokens == digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert digests[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
        assert decoded_texts[i] == decoded


def test_decoding_keeps_other_columns(spark):
    encoded = spark.createDataFrame([(1, "old", [], "x"), (2, "old", None, None)],
                                    "doc_id long, text string, token_ids array<int>, note string")
    got = bpe.decode_documents(encoded, word_file())
    assert got.columns == ["doc_id", "token_ids", "note", "text"]
    assert sorted(map(tuple, got.collect())) == [(1, [], "x", ""), (2, None, None, None)]
    assert bpe.decode_documents(encoded.limit(0), word_file()).collect() == []


def test_context_totals(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "SPAN", 10)
    lengths = [0, 0, 3, 3, 9, 10, 25, 25, 25, 101]
    got = token_counts.context_totals(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    assert sorted(r.context_limit for r in got) == sorted(set(lengths))
    for r in got:
        over = [n for n in lengths if n > r.context_limit]
        assert (r.documents, r.documents_over, r.tokens_over) == (lengths.count(r.context_limit), len(over), sum(over))
        assert r.truncated_tokens == sum(min(n, r.context_limit) for n in lengths) and r.total_tokens == sum(lengths)
    counted = token_counts.document_lengths(texts(spark, ["a b", None]), word_file()).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in counted) == [(0, 2), (1, 0)]


def test_token_totals_of_a_table(spark, small_dir):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(word_file())
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("text").collect()
    lengths = [len(library.encode(r.text or "", add_special_tokens=False).ids) for r in docs]
    got = queries.token_totals(spark, small_dir).collect()
    assert {r.context_limit: r.documents for r in got} == Counter(lengths)
    for r in got:
        assert r.truncated_tokens == sum(min(n, r.context_limit) for n in lengths) and r.total_tokens == sum(lengths)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_near_pairs(radius):
    pick = np.random.default_rng(0)
    v = pick.integers(0, 2**63, 200, dtype=np.uint64)
    v[50:150] = v[0] ^ (np.uint64(1) << pick.integers(0, 64, 100).astype(np.uint64)) ^ (np.uint64(1) << pick.integers(0, 64, 100).astype(np.uint64))
    want = np.nonzero(np.bitwise_count(v[:, None] ^ v[None]) <= radius)
    assert all((a == b).all() for a, b in zip(simhash.near_pairs(v, radius), want))


@pytest.mark.parametrize("together", [1024, 8])
def test_simhash_groups_equal_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(simhash, "MOST_TOGETHER", together)
    pick, values = random.Random(4), [None, "", " \n", "One", "one", "a b c", "long " * 20000]
    for _ in range(12):
        base = [pick.choice("abcdefghij") * pick.randrange(1, 4) for _ in range(250)]
        for _ in range(12):
            base[pick.randrange(250)] = "x"
            values.append(" ".join(base))
    got = simhash.simhash_groups(texts(spark, values), 4, 4).collect()
    bits = {r.doc_id: int(r.fingerprint, 16) for r in got}
    group = {i: i for i in bits}
    while True:
        lower = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 4) for i in bits}
        if lower == group:
            break
        group = lower
    assert {r.doc_id: r.component_id for r in got} == group and len(got) == len(values)
    assert bits[0] == bits[1] == bits[2] == 0 and bits[3] == bits[4]
    assert simhash.simhash_groups(texts(spark, ["a"]).limit(0), 4, 4).collect() == []


def expected_spans(text):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    spans += [(m.start(), 3, m.end(), "private_key") for m in re.finditer("-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", text)]
    return sorted(spans)


def test_secrets_and_ledger(spark, tmp_path):
    # Invented strings in the form of credentials.
    values = [None, "", 'xtoken=ab secret=token:abcdefgh API_KEY : "a1b2c3d4" 😀 password="é" passwd=abcdef', "AKIA" * 7 + " deadbeef" * 9 + "0" * 24,
              "token==" + "abcdef0123456789" * 3 + "\ntoken: =abcdef", "-----BEGIN RSA PRIVATE KEY-----", "plain text"]
    values += values
    ledger = str(tmp_path / "ledger")
    for rules in (secrets.BASE_RULES, secrets.RULES, secrets.RULES):
        found = secrets.find_secrets(texts(spark, values), ledger, rules).collect()
        kinds = {r.kind for r in rules}
        assert {r.doc_id: [tuple(f) for f in r.findings] for r in found} == {
            i: [s for s in expected_spans(t or "") if s[3] in kinds] for i, t in enumerate(values)}
    # Each content was read for the base rules, then for the new rule alone, then not at all.
    scans = spark.read.parquet(ledger).groupBy("rules").count().collect()
    assert sorted((len(r.rules), r["count"]) for r in scans) == [(1, 6), (3, 6)]


def test_new_version_of_a_rule_is_scanned_by_its_own_length(spark, tmp_path):
    ledger, docs = str(tmp_path / "ledger"), texts(spark, ["id 0123456789abcdef01 end"])  # invented
    assert [r.findings for r in secrets.find_secrets(docs, ledger, (secrets.HEX,)).collect()] == [[]]
    found = secrets.find_secrets(docs, ledger, (dataclasses.replace(secrets.HEX, least=16, version=2),)).collect()
    assert [[(f.start, f.end) for f in r.findings] for r in found] == [[(3, 21)]]


def test_page_text():
    tree = page_text.train_on_examples()
    page = """<html><head><title>T</title><script>var a="<p>";</script></head><body><nav><a href=/>Home</a></nav>
        <article><h1>A &amp; B</h1><p>One\n two&nbsp;three.<p>Short.</p><div class="ad">Buy now, it is cheap today and only today.</div>
        <p>Cut o"""
    assert page_text.main_text(page, tree) == "A & B\nOne two three.\nShort.\nCut o"
    assert [page_text.main_text(x, tree) for x in (None, "", "<!--", "<![if x]>", "<p")] == [""] * 5
    for example in page_text.EXAMPLE_PAGES:
        blocks, features, keep = page_text.text_blocks(example)
        assert np.mean([page_text.decide(tree, row) for row in features] == keep) > 0.9


def test_page_text_after_unclosed_elements():
    tree = page_text.train_on_examples()
    article = "<article><h1>Snow</h1><p>Snow fell on the pass last night and the road stays closed until noon.</p></article>"
    text = "Snow\nSnow fell on the pass last night and the road stays closed until noon."
    for before in ("<select>" + "<option>Norway" * 300 + "</select>", "<nav><table>" + "<tr><td><a href=/>Home</a><td>Up" * 100 + "</table></nav>",
                   "<aside><dl>" + "<dt>Tide<dd>Rise of the sea" * 100 + "</dl></aside>", "<nav>" + "<div>Menu" * 100 + "</nav></nav></table>"):
        assert page_text.main_text(before + article, tree) == text


def test_quality_on_held_out_rows(spark):
    pick = random.Random(6)
    good = [" ".join(pick.choice(["the", "tree", "stands", "by", "a", "river", "and", "grows"]) for _ in range(40)) for _ in range(300)]
    bad = ["%% ".join(pick.choice(["buy", "now", "win", "cash"]).upper() for _ in range(40)) for _ in range(200)]
    docs = texts(spark, good + bad + [None, "", "river " * 50_000])
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(500)] + [(3, 1), (None, 1), (9999, 0)], "doc_id long, quality int")
    scores = {r.doc_id: r for r in quality.score_quality(docs, labels, F.col("doc_id") % 3 != 1).collect()}
    assert len(scores) == 503 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores.values())
    assert np.mean([scores[i].predicted == (i < 300) for i in range(1, 500, 3)]) > 0.97
    unknown = quality.score_quality(docs.limit(5), labels.limit(0), F.lit(True)).collect()
    assert {(r.score, r.predicted) for r in unknown} == {(0.5, 1)}


def test_decoding_needs_the_names_of_tokens_alone(spark, tmp_path):
    names = tmp_path / "names.json"
    names.write_text('{"model": {"vocab": {"a": 0, "b": 1}}, "added_tokens": [{"id": 2, "content": "<end>"}]}')
    encoded = spark.createDataFrame([(1, [0, 2, 1]), (2, []), (3, None)], "doc_id long, token_ids array<int>")
    assert {r.doc_id: r.text for r in bpe.decode_documents(encoded, str(names)).collect()} == {1: "a <end> b", 2: "", 3: None}


def test_decoding_starts_no_python_workers(spark):
    encoded = spark.createDataFrame([(1, [5, 300]), (2, []), (3, None)], "doc_id long, token_ids array<int>")
    found = bpe.decode_documents(encoded, word_file())
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in found._jdf.queryExecution().executedPlan().toString()
    names = bpe.token_names(json.loads(bpe.read_spec(word_file())))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {1: f"{names[5]} {names[300]}", 2: "", 3: None}
