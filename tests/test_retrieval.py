"""The flagship retrieval job against a brute-force computation, and approximate search laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from docsift.models import HashingEmbedder
from docsift.operators.chunking import sentence_chunks
from docsift.plans.retrieval import top_chunks_per_question


def _brute_top_chunks(tables: str, k: int = 5) -> list[tuple]:
    docs = pd.read_parquet(f"{tables}/documents.parquet")
    bench = pd.read_parquet(f"{tables}/benchmark.parquet")
    emb = HashingEmbedder()
    keys, vecs = [], []
    for doc_id, text in zip(docs.doc_id, docs.text):
        for i, chunk in enumerate(sentence_chunks(text, 500, 50)):
            v = emb.embed_one(chunk).astype(np.float64)
            if v.any():
                keys.append((int(doc_id), i))
                vecs.append(v / np.linalg.norm(v))
    mat = np.asarray(vecs)
    out = []
    for item, text in zip(bench.item_id, bench.text):
        q = emb.embed_one(text).astype(np.float64)
        if not q.any():
            continue
        scores = mat @ (q / np.linalg.norm(q))
        order = sorted(range(len(keys)), key=lambda j: (-round(float(scores[j]), 6), keys[j]))[:k]
        out += [(int(item), r + 1, *keys[j], round(float(scores[j]), 6)) for r, j in enumerate(order)]
    return sorted(out)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_top_chunks_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    got = sorted((r.query_id, r["rank"], r.doc_id, r.chunk_idx, round(r.score, 6))
                 for r in top_chunks_per_question(spark, tables).collect())
    assert got == _brute_top_chunks(tables)
