"""Chunking, corpus and crawl jobs against straightforward Python computations of the same rules."""

from __future__ import annotations

import hashlib
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import pandas as pd
import pytest

from docsift.models import HashingEmbedder
from docsift.operators.chunking import recursive_chunks, sentence_chunks


def _pages(tables: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables}/parsed_docs.parquet")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_chunk_recursive_and_sentences(spark, request, which):
    from docsift.plans import documents as D

    tables = request.getfixturevalue(which)
    docs = _pages(tables)
    want_rec, want_sent = [], []
    for name, pages in zip(docs.filename, docs.pages):
        pages = list(pages) if pages is not None else []
        for p in pages:
            for i, c in enumerate(recursive_chunks(p["text"] or "", 500, 50)):
                want_rec.append((name, p["page_number"], i, c))
        text = "\n".join((p["text"] or "") for p in pages) if pages else None
        for i, c in enumerate(sentence_chunks(text, 500, 50)):
            want_sent.append((name, i, c))
    got_rec = [tuple(r) for r in D.chunk_recursive(spark, tables).collect()]
    got_sent = [tuple(r) for r in D.chunk_sentences(spark, tables).collect()]
    assert sorted(got_rec, key=repr) == sorted(want_rec, key=repr)
    assert sorted(got_sent, key=repr) == sorted(want_sent, key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_chunk_parsed_documents(spark, request, which):
    from docsift.plans import documents as D

    tables = request.getfixturevalue(which)
    docs = _pages(tables)
    counts = docs.filename.value_counts()
    want = []
    for name, n, pages in zip(docs.filename, docs.num_pages, docs.pages):
        if counts[name] > 1:
            continue
        for p in (list(pages) if pages is not None else []):
            for i, c in enumerate(recursive_chunks(p["text"] or "", 500, 50)):
                key = f"{name}|{p['page_number']}|{i}"
                want.append((name, n, p["page_number"], i, c, int(hashlib.md5(key.encode()).hexdigest()[:15], 16)))
    got = [tuple(r) for r in D.chunk_parsed_documents(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_prepare_rag_corpus_and_rerun(spark, sf001):
    from docsift.models import ContainerExtractor, ExtractError
    from docsift.plans import documents as D
    from docsift.session import new_work_dir
    from docsift.sources.tables import read_input

    raw = pd.read_parquet(f"{sf001}/raw_files.parquet")
    emb = HashingEmbedder()
    want = []
    for path, content in zip(raw.path, raw.content):
        if not path.lower().endswith(".pdf"):
            continue
        try:
            _, _, pages = ContainerExtractor().extract(content)
        except ExtractError:
            continue
        for i, c in enumerate(sentence_chunks("\n".join(pages), 500, 50)):
            want.append((path, i, c, tuple(float(x) for x in emb.embed_one(c))))
    root = new_work_dir(spark, "corpus-test")
    files = read_input(spark, sf001, "raw_files")
    first = D.ingest_corpus(spark, files, root)
    again = D.ingest_corpus(spark, files, root)
    for out in (first, again):
        rows = out.collect()
        got = [(r.pdf_name, r.chunk_idx, r.content, tuple(r.embedding)) for r in rows]
        assert sorted(got, key=repr) == sorted(want, key=repr)
        assert len({r.id for r in rows}) == len(rows) and None not in {r.id for r in rows}


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            href = dict(attrs).get("href")
            if href:
                self.found.append(href)


def _domain(url):
    try:
        host = urlsplit(url).hostname
    except ValueError:
        return None
    return ".".join(host.split(".")[-2:]) if host else None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scrape_and_download(spark, request, which):
    from docsift.plans import web as W

    tables = request.getfixturevalue(which)
    log = pd.read_parquet(f"{tables}/web_fetches.parquet")
    pdfs = set()
    for url, status, ctype, body in zip(log.url, log.status, log.content_type, log.body):
        if status != 200 or ctype is None or not ctype.lower().startswith("text/html") or body is None:
            continue
        parser = _Anchors()
        parser.feed(body.decode("utf-8", errors="replace"))
        for href in parser.found:
            target = urljoin(url, href.strip())
            if target.lower().endswith(".pdf") and _domain(target) is not None and _domain(target) == _domain(url):
                pdfs.add(target)
    got = {r.pdf_url: r.file_name for r in W.scrape_pdf_links(spark, tables).collect()}
    assert got == {u: u.rsplit("/", 1)[-1] for u in pdfs}
    latest = log.sort_values(["fetched_at", "fetch_id"]).groupby("url").tail(1).set_index("url")
    for r in W.download_pdf_files(spark, tables).collect():
        row = latest.loc[r.pdf_url] if r.pdf_url in latest.index else None
        ok = row is not None and row.status == 200 and row.content_type is not None \
            and "application/pdf" in row.content_type.lower()
        assert r.ok is bool(ok)
        assert (r.content is not None) is bool(ok)
