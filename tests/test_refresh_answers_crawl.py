"""Refreshed corpora, answered reviews, published indexes, permissions, crawls and retrieval reports.

All files, pages, questions and reviews that the tests build here are made up.
"""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from docsift.functions import ai
from docsift.operators import web as W
from docsift.operators.search import Condition, search_top_k
from docsift.plans import evaluation, prompting, reviews, search, web
from docsift.plans.refresh import ChunkCorpus
from docsift.session import new_work_dir
from docsift.streaming import answers
from tests.support import assert_same_bag, duck


def _pdf(*pages: str) -> bytearray:
    return bytearray(f"%PDF-1.7\n%%Pages: {len(pages)}\n\n".encode() + "\f".join(pages).encode() + b"\n%%EOF\n")


def _folder(spark, files: dict):
    return spark.createDataFrame(list(files.items()), "path string, content binary")


def test_a_refresh_follows_files_that_come_change_and_go(spark):
    first = {"a/1.pdf": _pdf("Old words here."), "a/2.PDF": _pdf("Kept words."), "a/3.pdf": _pdf("Gone."), "b/2.pdf": _pdf("Kept words."),
             "a/4.pdf": _pdf("Soon broken."), "a/n.txt": _pdf("No document.")}
    second = {**first, "a/1.pdf": _pdf("New words here."), "a/4.pdf": bytearray(b"broken"), "a/5.pdf": _pdf("Added. " * 900), "a/6.pdf": bytearray(b"x")}
    del second["a/3.pdf"]
    corpus = ChunkCorpus(spark, new_work_dir(spark, "test-corpus"))
    assert corpus.chunks().count() == 0
    assert corpus.refresh(_folder(spark, first)) == {"new": 5, "changed": 0, "deleted": 0}
    before = {r["pdf_name"]: r["id"] for r in corpus.chunks().collect()}
    assert corpus.refresh(_folder(spark, second)) == {"new": 2, "changed": 2, "deleted": 1}

    rows = corpus.chunks().collect()
    assert {r["pdf_name"] for r in rows} == {"a/1.pdf", "a/2.PDF", "b/2.pdf", "a/5.pdf"}
    now = {r["pdf_name"]: r["id"] for r in rows}
    assert (now["a/2.PDF"], now["b/2.pdf"]) == (before["a/2.PDF"], before["b/2.pdf"])
    assert now["a/1.pdf"] not in before.values() and len({r["id"] for r in rows}) == len(rows)
    assert {r["path"] for r in corpus.failed().collect()} == {"a/4.pdf", "a/6.pdf"}

    fresh = ChunkCorpus(spark, new_work_dir(spark, "test-corpus"))
    fresh.refresh(_folder(spark, second))
    cols = ["pdf_name", "chunk_idx", "content", "embedding"]
    assert sorted(map(tuple, fresh.chunks().select(*cols).collect())) == sorted(map(tuple, corpus.chunks().select(*cols).collect()))
    version = corpus.list.version()
    assert corpus.refresh(_folder(spark, second)) == {"new": 0, "changed": 0, "deleted": 0} and corpus.list.version() == version


def test_reviews_are_annotated_and_answered(spark, odd):
    rows = reviews.answer_reviews(spark, odd).collect()
    _, known = duck(odd, f"SELECT review_id, review FROM ({reviews.DEDUPE_REVIEWS_SQL}) JOIN shoppers USING (customer_id)")
    assert sorted(r["review_id"] for r in rows) == sorted(i for i, _ in known)
    text = dict(known)
    notes: dict = {}
    for r in rows:
        note = (r["annotation_raw"], r["product_name"], r["entity_sentiment"], r["followup"])
        assert notes.setdefault(text[r["review_id"]], note) == note
        assert (r["prompt"] is None) == (text[r["review_id"]] is None) == (r["annotation_raw"] is None)
        assert r["ok"] or not any(c.isalpha() for c in text[r["review_id"]] or "")
        assert (r["response_draft"] is None) == (r["response_prompt"] is None)
        assert r["response_prompt"] is None or r["followup"] == "Y"
    assert {r["followup"] for r in rows} >= {"Y", "N"}


def test_reviews_can_be_annotated_and_answered_in_sql(spark):
    reviews.register_review_functions(spark, "Return JSON.\nReview: {review}", "Write to {firstname} {lastname}, {order_count} orders, on {product_name}: {followup_reason}")
    spark.createDataFrame([(1, "The Solmi tea was stale and cold. It's bad."), (2, "The Solmi tea is great."), (3, None)],
                          "id int, review string").createOrReplaceTempView("said")
    got = {r["id"]: r for r in spark.sql("SELECT id, n.*, generate_response('Ana', 'B', 3, n.product_name, n.followup_reason) AS draft "
                                         "FROM (SELECT id, annotate_review(review) AS n FROM said)").collect()}
    assert tuple(got[1])[1:4] == ("Solmi tea", "NEGATIVE", "Y") and tuple(got[2])[1:4] == ("Solmi tea", "POSITIVE", "N")
    assert "Write to Ana B, 3 orders, on Solmi tea" in got[1]["draft"] and tuple(got[3])[1:] == (None,) * 5


def test_sql_requests_have_a_declared_result_type(spark):
    schema = {"type": "object", "properties": {"n": {"type": "integer", "min": 3, "max": 3}}}
    ai.register_typed(spark, "ask_number", "struct<n:int>", response_schema=schema)
    assert spark.sql("SELECT ask_number('how many?').n + 1 AS n, ask_number(NULL) AS none").first().asDict() == {"n": 4, "none": None}
    fenced = "```json\n" + json.dumps({"n": 5}) + "\n```"
    assert spark.createDataFrame([(fenced,)], "r string").selectExpr("ask_number_parse(r).n AS n").first()["n"] == 5


def test_an_opened_index_stays_as_it_was(spark):
    catalog = new_work_dir(spark, "test-indexes")
    chunks = spark.createDataFrame([(1, "a", "red stone"), (2, "b", "blue river"), (3, "b", "blue river")], "id long, pdf_name string, content string")
    questions = spark.createDataFrame([(1, "Blue, RIVER!", None), (2, "...", None), (3, None, None)], "query_id long, input string, exclude_ids array<long>")
    with pytest.raises(LookupError):
        search.open_index(spark, "notes", catalog)
    search.publish_text_index(spark, "notes", chunks, catalog=catalog)
    opened = search.open_index(spark, "notes", catalog)
    found = search.search_published(spark, "notes", questions, catalog=catalog).collect()
    assert [(r["query_id"], r["rank"], r["id"]) for r in sorted(found)] == [(1, 1, 2), (1, 2, 3)]
    search.publish_text_index(spark, "notes", chunks.where("id = 1"), catalog=catalog)
    assert opened.read().count() == 3 and search.open_index(spark, "notes", catalog).read().count() == 1
    with pytest.raises(ValueError):
        search.search_published(spark, "notes", questions, catalog=catalog, model="text-embedder-1024")


@pytest.mark.parametrize("strategy", ["broadcast", "blocked"])
def test_conditions_apply_before_ranking(spark, strategy):
    rng = np.random.default_rng(4)
    x, q = rng.standard_normal((300, 8)), rng.standard_normal((12, 8))
    level = [None if i % 50 == 0 else i % 7 for i in range(300)]
    lang = [None if i % 40 == 0 else "abc"[i % 3] for i in range(300)]
    may = [None if j == 3 else j % 5 - 1 for j in range(12)]
    langs = [["a", "c"] if j % 2 else ["b"] for j in range(12)]
    index = spark.createDataFrame([(i, v.tolist(), lv, la) for i, (v, lv, la) in enumerate(zip(x, level, lang))],
                                  "id long, embedding array<double>, level int, lang string").repartition(5)
    queries = spark.createDataFrame([(j, v.tolist(), m, la) for j, (v, m, la) in enumerate(zip(q, may, langs))],
                                    "query_id long, query_vector array<double>, may int, langs array<string>")
    got = search_top_k(queries, index, k=4, conditions=[Condition("level", "<=", "may"), Condition("lang", "in", "langs")], strategy=strategy,
                       block_bytes=4000)
    scores = (q / np.linalg.norm(q, axis=1)[:, None]) @ (x / np.linalg.norm(x, axis=1)[:, None]).T
    expected = set()
    for j in range(12):
        seen = [i for i in range(300) if None not in (level[i], may[j], lang[i]) and level[i] <= may[j] and lang[i] in langs[j]]
        expected |= {(j, rank, i) for rank, i in enumerate(sorted(seen, key=lambda i: -scores[j, i])[:4], 1)}
    assert {(r["query_id"], r["rank"], r["id"]) for r in got.collect()} == expected
    texts = search_top_k(queries.withColumn("own", F.element_at("langs", 1)), index, k=1, conditions=[Condition("lang", "==", "own")], strategy=strategy)
    assert all(lang[r["id"]] == langs[r["query_id"]][0] for r in texts.collect()) and texts.count() == 12


def test_a_crawl_visits_every_page_once_and_counts_hops(spark, sf001):
    for tables in (sf001,):
        log = spark.read.parquet(f"{tables}/web_fetches.parquet").toPandas()
        latest = log.sort_values(["fetched_at", "fetch_id"]).groupby("url").last()
        raw = log.sort_values(["fetched_at", "fetch_id"]).drop_duplicates("url", keep="last").set_index("url")
        assert len(latest) == len(raw)
        pages = {u: r for u, r in raw.iterrows() if not u.lower().endswith(".pdf") and r["status"] == 200
                 and str(r["content_type"]).lower().startswith("text/html")}
        entry: dict = {}
        for u, r in pages.items():
            if host := W.url_host(u):
                entry[host] = min(entry.get(host, (r["fetched_at"], r["fetch_id"], u)), (r["fetched_at"], r["fetch_id"], u))

        def domain(url):
            return ".".join((W.url_host(url) or "").split(".")[-2:])

        hops, level, seen, depth = {}, {u for _, _, u in entry.values()}, set(), 0
        while level:
            seen, depth = seen | level, depth + 1
            targets = {t for u in level if u in pages for h in W.anchor_hrefs(bytes(pages[u]["body"]).decode("utf-8", "replace"))
                       if (t := W.resolve_url(u, h)) and W.url_host(t) and domain(t) == domain(u)}
            for t in targets:
                if t.lower().endswith(".pdf"):
                    hops.setdefault(t, depth)
            level = {t for t in targets if not t.lower().endswith(".pdf")} - seen
        assert dict(map(tuple, web.crawl_sites(spark, tables).collect())) == hops and hops


def test_crawls_follow_cycles_to_their_end(spark):
    def page(*links):
        return bytearray("".join(f'<a href="{x}">x</a>' for x in links).encode())

    rows = [(f"http://s.test/{i}", page(f"/{i + 1}", "/0", f"/{i}.pdf")) for i in range(6)] + [("http://s.test/6", None)]
    log = spark.createDataFrame([(n, u, 200 if b else 404, "text/html", b, None) for n, (u, b) in enumerate(rows)],
                                "fetch_id long, url string, status int, content_type string, body binary, error string")
    log = log.withColumn("fetched_at", F.current_timestamp())
    root = new_work_dir(spark, "test-crawl")
    found = web.crawl(spark, W.RecordedTransport(log), spark.createDataFrame([("http://s.test/0",)], "url string"), root)
    assert dict(map(tuple, found.collect())) == {f"http://s.test/{i}.pdf": i + 1 for i in range(6)}
    assert [tuple(r) for r in spark.read.parquet(f"{root}/failures").select("url", "reason").collect()] == [("http://s.test/6", "HTTP 404")]


@pytest.mark.parametrize("base, href, target", [
    ("http://h/a/../b.html", "?x=1", "http://h/a/../b.html?x=1"), ("http://h/a/../b.html", "#t", "http://h/a/../b.html#t"),
    ("http://h/a/b", "../c", "http://h/c"), ("http://h/a", "javascript:/x/../y", "javascript:/x/../y"), ("http://h/a", "mailto:a/../b@c", "mailto:a/../b@c"),
])
def test_links_resolve_by_the_standard(base, href, target):
    assert W.resolve_url(base, href) == target


def test_translations_are_texts_without_the_instruction(spark):
    rows = spark.createDataFrame([("The bread is good.",), (None,)], "t string").select(ai.ai_translate("t", "fr").alias("fr"))
    assert [r["fr"] for r in rows.collect()] == ["Le pain est bon.", None]


def test_documents_that_contain_a_passage(spark, sf001):
    docs, passages = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    assert_same_bag(evaluation.containing(spark, docs, passages), sf001, evaluation.RELEVANT_DOCUMENTS_SQL)
    docs = spark.createDataFrame([(1, "x one two three four five six"), (2, "none two three four fivex"), (3, None), (4, "one  two three four five"), (5, "")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four five"), (2, "two"), (3, None), (4, ""), (5, "ne two three four five")], "item_id long, text string")
    got = sorted(map(tuple, evaluation.containing(spark, docs, items).collect()))
    assert got == [(1, 1), (1, 2), (2, 1), (2, 2), (2, 4), (4, 1), (4, 2), (4, 4), (4, 5), (5, 1), (5, 2)]


def test_recall_and_rank_of_relevant_documents(spark):
    items = spark.createDataFrame([(1,), (2,), (3,)], "query_id long")
    relevant = spark.createDataFrame([(1, 10), (1, 11), (2, 12)], "query_id long, doc_id long")
    hits = spark.createDataFrame([(1, 1, 9), (1, 2, 10), (1, 3, 10), (3, 1, 9)], "query_id long, rank int, doc_id long")
    rated = evaluation.rate(items, relevant, hits)
    assert sorted(map(tuple, rated.collect())) == [(1, 2, 1, 0.5, 0.5), (2, 1, 0, 0.0, 0.0), (3, 0, 0, None, None)]
    assert tuple(evaluation.summary(rated).first()) == (2, 0.25, 0.25)


def test_each_question_is_answered_once(spark):
    work = new_work_dir(spark, "test-answers")
    chunks = spark.createDataFrame([(1, "a", "red stone"), (2, "b", "blue river")], "id long, pdf_name string, content string")
    index = search.publish_text_index(spark, "chunks", chunks, catalog=f"{work}/indexes")
    schema = "query_id long, input string, exclude_ids array<long>"
    template = {"template": "{context} {input}", "system_prompt": None}
    rows = [(1, "red?", None), (2, None, None), (3, "??", None), (4, "red?", None)]

    def run(*arrived):
        questions = spark.createDataFrame(list(arrived), schema)
        questions.write.mode("append").parquet(f"{work}/arrived")
        return {r["query_id"]: r for r in answers.run_answers(spark, f"{work}/arrived", questions.schema, work, f"{work}/check", index, template).collect()}

    first = run(rows[0], rows[1], rows[0])
    second = run(*rows)
    assert sorted(second) == [1, 2, 3, 4] and all(second[i] == first[i] for i in first)
    assert answers.answered(spark, work).count() == 4
    assert second[1]["context"] == second[4]["context"] and second[1]["context"][0]["page_content"] == "red stone"
    assert (second[2]["context"], second[2]["prompt"], second[2]["answer"]) == ([], None, None) and second[3]["context"] == []
    with pytest.raises(ValueError):
        answers.start_answers(spark, work, spark.createDataFrame([], schema).schema, work, f"{work}/other", index, template, model="other-embedder")


def test_chat_replies_come_with_their_error(spark, sf0001):
    assert prompting.chat_complete(spark, sf0001).columns[-1] == "error"
