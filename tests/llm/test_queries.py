"""The digests of the whole-table secret scan, against the spans found by Python."""

import hashlib
import os

from reelstat.llm import queries
from test_texts import expected_spans


def test_document_secrets(spark, small_dir):
    data_dir = os.path.join(os.path.dirname(small_dir), "sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(data_dir, "documents.parquet")).collect()}
    found = queries.document_secrets(spark, data_dir).collect()
    assert len(found) == len(texts) and any(r.n_assign for r in found)
    for r in found:
        spans = expected_spans(texts[r.doc_id])
        base = [s for s in spans if s[3] != "private_key"]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[3] == k for s in spans) for k in ("assign", "access", "hex")]
        joined = [",".join(f"{kind}:{start}:{end}" for start, _, end, kind in x) for x in (base, spans)]
        assert r.base_sha256 == hashlib.sha256(joined[0].encode()).hexdigest() and r.spans == joined[1]
