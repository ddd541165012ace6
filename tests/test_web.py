"""Link extraction, resolution and filtering on made-up pages with the awkward cases."""

from __future__ import annotations

from docsift.operators.web import anchor_hrefs, resolve_url, url_host

# A made-up page for the test: anchors in every shape the crawler must handle.
PAGE = """<html><head><script>var a = '<a href="/in-script.pdf">x</a>';</script>
<style>a[href="/in-style.pdf"] {}</style></head><body>
<!-- <a href="/in-comment.pdf">hidden</a> -->
<a href="/docs/a.pdf">A</a> <A HREF='/docs/B.PDF'>B</A> <a href=/docs/c.pdf>C</a>
<a href="/docs/d.pdf?v=1">D</a> <a href="../up/e.pdf#page=2">E</a> <a href="//other.example.org/f.pdf">F</a>
<a href="x.pdf?a=1&amp;b=2">G</a> <a>no href</a> <a href="">empty</a> <a href="  /padded.pdf ">P</a>
<a href="mailto:me@example.org">M</a> <a href="javascript:void(0)">J</a> <a href="/docs/a.pdf">again</a>
</body></html>"""


def test_anchor_hrefs():
    assert anchor_hrefs(PAGE) == [
        "/docs/a.pdf", "/docs/B.PDF", "/docs/c.pdf", "/docs/d.pdf?v=1", "../up/e.pdf#page=2",
        "//other.example.org/f.pdf", "x.pdf?a=1&b=2", "  /padded.pdf ", "mailto:me@example.org",
        "javascript:void(0)", "/docs/a.pdf"]
    assert anchor_hrefs(None) == [] and anchor_hrefs("") == []


def test_resolution_and_hosts():
    base = "https://www.example.org/section/page.html?x=1"
    assert resolve_url(base, "../up/e.pdf#page=2") == "https://www.example.org/up/e.pdf#page=2"
    assert resolve_url(base, "//other.example.org/f.pdf") == "https://other.example.org/f.pdf"
    assert resolve_url(base, "  /padded.pdf ") == "https://www.example.org/padded.pdf"
    assert resolve_url(base, "mailto:me@example.org") == "mailto:me@example.org"
    assert resolve_url(base, "x.pdf?a=1&b=2") == "https://www.example.org/section/x.pdf?a=1&b=2"
    assert resolve_url(base, "HTTPS://Other.example.org/a/../b.pdf") == "HTTPS://Other.example.org/b.pdf"
    assert resolve_url(base, "c.pdf#") == "https://www.example.org/section/c.pdf#"
    assert resolve_url(base, "c.pdf?") == "https://www.example.org/section/c.pdf?"
    assert url_host("https://WWW.Example.org:8443/a") == "www.example.org"
    assert url_host("mailto:me@example.org") is None


def test_resolution_follows_the_examples_of_the_standard():
    # Examples of RFC 3986, section 5.4.
    examples = {"g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g",
                "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q#s",
                "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "..": "http://a/b/", "../..": "http://a/",
                "../../../g": "http://a/g", "/./g": "http://a/g", "g.": "http://a/b/c/g.", "..g": "http://a/b/c/..g",
                "./g/.": "http://a/b/c/g/", "g;x=1/../y": "http://a/b/c/y", "g?y/../x": "http://a/b/c/g?y/../x"}
    assert {href: resolve_url("http://a/b/c/d;p?q", href) for href in examples} == examples


def test_crawl_filters(spark):
    from pyspark.sql import functions as F

    from docsift.plans.web import document_links, links, same_domain

    log = spark.createDataFrame(
        [(1, "https://www.example.org/section/page.html", 200, "text/html; charset=utf-8", PAGE.encode(), None),
         (2, "https://www.example.org/section/page.html", 200, "text/html", PAGE.encode(), None),
         (3, "https://www.example.org/broken.html", 500, "text/html", b"<a href='/z.pdf'>", None)],
        "fetch_id long, url string, status int, content_type string, body binary, error string",
    ).withColumn("fetched_at", F.current_timestamp())
    assert links(log).count() == 22                          # both copies of the page, no 500 page
    kept = {r.target for r in same_domain(links(log)).collect()}
    assert "https://other.example.org/f.pdf" in kept            # subdomain of the same domain
    assert not any(t.startswith(("mailto:", "javascript:")) for t in kept)
    pdfs = sorted(r.pdf_url for r in document_links(log).collect())
    assert pdfs == ["https://other.example.org/f.pdf", "https://www.example.org/docs/B.PDF",
                    "https://www.example.org/docs/a.pdf", "https://www.example.org/docs/c.pdf",
                    "https://www.example.org/padded.pdf"]


def test_live_transport_spreads_hosts_before_fetching(spark):
    import contextlib
    import io

    from docsift.operators.web import HttpTransport

    # Made-up URLs for the test; the plan is only built, nothing is fetched.
    urls = spark.createDataFrame([("https://a.example.org/x",), ("https://b.example.org/y",)], "url string")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        HttpTransport(tasks=4, tasks_per_host=2).fetch(urls).explain("simple")
    plan = out.getvalue()
    assert "MapInPandas" in plan
    assert "Exchange hashpartitioning" in plan and ", 4)" in plan
