"""Vector index and search jobs against reference SQL, plus the search operator's edge cases."""

from __future__ import annotations

import numpy as np
import pytest

from docsift.operators.search import search_top_k
from docsift.plans import search as S
from tests.support import assert_same_bag


@pytest.mark.parametrize("job,sql", [
    (S.index_precomputed_vectors, S.INDEX_PRECOMPUTED_VECTORS_SQL),
    (S.quarantine_bad_vectors, S.QUARANTINE_BAD_VECTORS_SQL),
    (S.index_describe, S.INDEX_DESCRIBE_SQL),
    (S.search_by_vector, S.SEARCH_BY_VECTOR_SQL),
    (S.search_filtered, S.SEARCH_FILTERED_SQL),
    (S.hits_to_passages, S.HITS_TO_PASSAGES_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_bag(job(spark, tables), tables, sql, digits=5)


def _brute(queries, index, k, excl=None):
    out = []
    for qid, q in queries:
        scored = []
        for key, v in index:
            if excl and key in excl.get(qid, ()):
                continue
            v = np.asarray(v, float)
            qq = np.asarray(q, float)
            if not v.any() or not qq.any():
                continue
            scored.append((round(float(qq @ v / np.linalg.norm(qq) / np.linalg.norm(v)), 6), key))
        scored.sort(key=lambda t: (-t[0], t[1]))
        out += [(qid, r + 1, key) for r, (_, key) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("strategy", ["broadcast", "blocked"])
def test_search_edge_cases(spark, strategy):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(40, 8)).round(2)
    index = [(i, base[i % 13].tolist()) for i in range(40)]   # repeated vectors: tied scores
    index.append((99, [0.0] * 8))                               # zero vector: never ranked
    index.append((98, None))                                    # no vector
    queries = [(1000 + j, rng.normal(size=8).round(2).tolist()) for j in range(7)]
    queries.append((2000, [0.0] * 8))                           # zero query: no rows
    excl = {1000: [0, 13, 26, 39], 1001: list(range(40))}       # 1001 loses every chunk
    qdf = spark.createDataFrame([(q, v, excl.get(q)) for q, v in queries],
                                "query_id long, query_vector array<float>, exclude_ids array<long>")
    idf = spark.createDataFrame(index, "id long, embedding array<float>").repartition(3)
    got = search_top_k(qdf, idf, k=50, strategy=strategy, exclude="exclude_ids", block_bytes=256)
    rows = sorted((r.query_id, r["rank"], r.id) for r in got.collect())
    f32 = [(q, np.asarray(v, np.float32).tolist()) for q, v in queries]
    i32 = [(i, np.asarray(v, np.float32).tolist()) for i, v in index if v is not None]
    assert rows == _brute(f32, i32, 50, excl)


def test_score_blocks_are_bounded_and_lose_nothing(monkeypatch):
    from docsift.operators import search

    rng = np.random.default_rng(5)
    queries, rows = rng.normal(size=(50, 4)), rng.normal(size=(900, 4))
    monkeypatch.setattr(search, "TILE_QUERIES", 16)
    monkeypatch.setattr(search, "TILE_ROWS", 100)
    sizes, plain = [], search._TopK.scores

    def measured(self, *args):
        s = plain(self, *args)
        sizes.append(s.size)
        return s

    monkeypatch.setattr(search._TopK, "scores", measured)
    banned = {20: np.arange(300)}
    top = search._TopK(np.arange(50), queries, 3, banned)
    q, r, scores = top.hits(rows, np.ones(900, bool), [np.arange(900)])
    assert max(sizes) <= 1600
    exact = queries @ rows.T / np.linalg.norm(queries, axis=1)[:, None] / np.linalg.norm(rows, axis=1)
    assert np.allclose(scores, exact[q, r])
    exact[20, :300] = -2
    for i in range(50):
        assert set(np.argsort(-exact[i])[:3]) <= set(r[q == i])
    assert not (r[q == 20] < 300).any()


@pytest.mark.parametrize("strategy", ["broadcast", "blocked"])
def test_double_vectors_keep_their_precision(spark, strategy):
    # The two vectors differ only beyond single precision.
    near, far = [1.0, 1e-4], [1.0, 1e-4 + 1e-13]
    q = spark.createDataFrame([(1, [1.0, 2.0])], "query_id long, query_vector array<double>")
    rows = spark.createDataFrame([(1, near), (2, far)], "id long, embedding array<double>")
    got = {r.id: r.score for r in search_top_k(q, rows, k=2, strategy=strategy).collect()}
    for key, v in ((1, near), (2, far)):
        assert abs(got[key] - np.dot([1.0, 2.0], v) / np.linalg.norm([1.0, 2.0]) / np.linalg.norm(v)) < 1e-15


def test_a_published_index_is_searched_as_it_is(spark, sf0001, monkeypatch):
    from docsift.sources.tables import read_input

    chunks = read_input(spark, sf0001, "chunk_vectors")
    vectors, texts = S.build_vector_index(spark, chunks), S.build_text_index(spark, chunks)
    expected = [sorted(job(spark, sf0001).collect()) for job in (S.search_by_vector, S.search_by_text)]
    versions = vectors.table.version(), texts.table.version()

    def never(*args, **kwargs):
        raise AssertionError("the index is built again")

    monkeypatch.setattr(S, "build_vector_index", never)
    monkeypatch.setattr(S, "build_text_index", never)
    assert sorted(S.search_by_vector(spark, sf0001, vectors).collect()) == expected[0]
    assert sorted(S.search_by_text(spark, sf0001, texts).collect()) == expected[1]
    vectors.table.refresh()
    texts.table.refresh()
    assert (vectors.table.version(), texts.table.version()) == versions


def test_search_ignores_partitioning(spark, sf001):
    from docsift.plans.search import build_vector_index, split_vector_queries
    from docsift.sources.tables import read_input

    index = build_vector_index(spark, read_input(spark, sf001, "chunk_vectors"))
    queries, _ = split_vector_queries(read_input(spark, sf001, "questions"), index)
    rows = index.read()
    results = []
    for parts in (1, 3, 7):
        hits = search_top_k(queries.repartition(parts), rows.repartition(parts), k=5, key="id")
        results.append(sorted((r.query_id, r["rank"], r.id) for r in hits.collect()))
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("strategy", ["broadcast", "blocked"])
def test_a_large_group_of_copies_stays_exact_and_bounded(spark, strategy):
    from docsift.operators.search import _TopK

    # Made-up index for the test: a third of the rows are copies of one vector.
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).round(3).tolist()) for i in range(300)]
    copy = [0.5, 0.5, 0.5, 0.5, 0.5, 0.5]
    rows += [(1000 + i, copy) for i in range(150)]
    queries = [(1, copy), (2, rng.normal(size=6).round(3).tolist())]
    qdf = spark.createDataFrame(queries, "query_id long, query_vector array<float>")
    idf = spark.createDataFrame(rows, "id long, embedding array<float>").repartition(4)
    got = sorted((r.query_id, r["rank"], r.id) for r in
                 search_top_k(qdf, idf, k=5, strategy=strategy, block_bytes=512).collect())
    f32 = [(q, np.asarray(v, np.float32).tolist()) for q, v in queries]
    i32 = [(i, np.asarray(v, np.float32).tolist()) for i, v in rows]
    assert got == _brute(f32, i32, 5)
    top = _TopK(np.asarray([1]), np.asarray([copy], dtype=float), 5, {})
    mat = np.asarray([copy] * 150, dtype=float)
    r, c = top.candidates(top.scores(mat, np.ones(150, bool), None), [np.arange(150)])
    assert len(r) == 5 and sorted(c.tolist()) == [0, 1, 2, 3, 4]


def test_vectors_are_measured_a_few_at_a_time(monkeypatch):
    import pyarrow as pa

    from docsift.operators import vectors

    sizes, plain = [], vectors._slice_stats
    monkeypatch.setattr(vectors, "_slice_stats", lambda part: sizes.append(len(part)) or plain(part))
    rows = [None if i % 7 == 0 else [float(i), 1.0] if i % 5 else [0.0] for i in range(2500)]
    stats = vectors.list_stats(pa.array(rows, pa.list_(pa.float32())).slice(3)).to_pylist()
    assert max(sizes) <= vectors.ROWS and sum(sizes) == len(stats) == 2497
    for row, got in zip(rows[3:], stats):
        assert got is None if row is None else (got["size"], got["norm"]) == (len(row), np.sqrt(np.dot(row, row)))


def test_query_blocks_keep_their_type_and_the_best_hits():
    import pandas as pd

    from docsift.operators.search import TILE_ROWS, _TopK, vector_rows

    rng = np.random.default_rng(8)
    vectors = pd.Series(list(rng.normal(size=(TILE_ROWS + 5, 3)).astype(np.float32)))
    mat, valid = vector_rows(vectors, 3, np.float32)
    assert mat.dtype == np.float32 and valid.all() and (mat == np.stack(vectors)).all()
    top = _TopK(np.arange(2), mat[:2], 2, {})
    kept = top.best(np.array([1, 0, 1, 1, 1]), np.array([0.1, 0.2, 0.9, 0.5, 0.5]))
    assert sorted(kept) == [1, 2, 3, 4]  # of equal hits all stay; ties are broken later


def test_hits_do_not_depend_on_the_number_of_blocks(spark):
    rng = np.random.default_rng(11)
    rows = [(i, rng.normal(size=4).round(3).tolist()) for i in range(200)]
    queries = [(i, rng.normal(size=4).round(3).tolist()) for i in range(30)]
    q = spark.createDataFrame(queries, "query_id long, query_vector array<float>").repartition(3)
    index = spark.createDataFrame(rows, "id long, embedding array<float>").repartition(5)
    expected = _brute(*[[(i, np.asarray(v, np.float32).tolist()) for i, v in x] for x in (queries, rows)], 5)
    for block_bytes in (1, 320, 1 << 20):  # blocks of 1, 10 and all rows
        some = q.where("query_id < 4") if block_bytes == 1 else q
        got = search_top_k(some, index.where("id < 20") if block_bytes == 1 else index, k=5, strategy="blocked", block_bytes=block_bytes)
        if block_bytes == 1:
            assert got.count() == 20
        else:
            assert sorted((r.query_id, r["rank"], r.id) for r in got.collect()) == expected


def test_scores_are_partitioned_only_for_queries_with_better_rows(monkeypatch):
    from docsift.operators.search import _TopK

    rng = np.random.default_rng(5)
    top = _TopK(np.arange(300), rng.normal(size=(300, 4)), 3, {})
    scores = rng.uniform(0.5, 1, size=(300, 50))
    partitioned, partition = [], np.partition
    monkeypatch.setattr(np, "partition", lambda s, *args, **kw: partitioned.append(len(s)) or partition(s, *args, **kw))
    top.candidates(scores)
    assert np.array_equal(top.floor, np.sort(scores, axis=1)[:, -3]) and sum(partitioned) == 300
    worse = scores - 0.5
    worse[7, :3] = 2.0  # only this query gets three better rows
    rows, cols = top.candidates(worse)
    assert top.floor[7] == 2.0 and sum(partitioned) == 301
    assert {(7, 0), (7, 1), (7, 2)} <= set(zip(rows.tolist(), cols.tolist()))
