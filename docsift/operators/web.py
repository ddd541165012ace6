"""Crawling as table operations: fetch pages, extract and resolve links, filter them.

HTML parsing and URL resolution use the Python standard library (``html.parser``,
``urllib.parse``) inside Arrow-batched pandas UDFs; filtering, deduplication and the
visited-set anti-join are built-in Spark operations.

A *transport* turns a table of URLs into a table of responses. :class:`RecordedTransport`
replays a fetch log (the latest logged response per URL, as a join);
:class:`HttpTransport` fetches live, with the URLs spread by host so that each task talks
to few hosts and requests to one host are never all in flight at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

USER_AGENT = "docsift-crawler/0.1 (+https://example.invalid/bot)"

RESPONSE = T.StructType([
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


# --------------------------------------------------------------------------- HTML


class _AnchorParser(HTMLParser):
    """Collects the ``href`` of ``a`` start tags; comments, scripts and styles are skipped."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        for name, value in attrs:
            if name == "href":
                if value:
                    self.hrefs.append(value)
                return


def anchor_hrefs(html: str | None) -> list[str]:
    """Non-empty ``href`` values of the anchors of a page, entities decoded, in document order."""
    if not html:
        return []
    parser = _AnchorParser()
    try:
        parser.feed(html)
        parser.close()
    except Exception:  # the standard parser rarely raises; keep what was found
        pass
    return parser.hrefs


def _hrefs_udf():
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([anchor_hrefs(p) if isinstance(p, str) else [] for p in pages])

    return F.pandas_udf(run, T.ArrayType(T.StringType()))


def hrefs(html: Column) -> Column:
    """All non-empty ``href`` values of a page's anchors; none for a null page."""
    return _hrefs_udf()(html)


def extract_anchors(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """One row per anchor with a non-empty ``href``: ``keep`` columns, ``pos`` and ``href``."""
    exploded = pages.select(*keep, F.posexplode(_hrefs_udf()(F.col(html_col))).alias("pos", "href"))
    return exploded.withColumn("pos", F.col("pos").cast("int"))


# --------------------------------------------------------------------------- URLs


#: Scheme, authority, path, query and fragment of a URL; parts that are missing (not just empty) are None.
_URL_PARTS = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?", re.DOTALL)


def _without_dots(path: str) -> str:
    """A rooted path with its ``.`` and ``..`` segments applied; other paths stay as they are."""
    if not path.startswith("/"):
        return path
    steps, kept = path.split("/")[1:], []
    for step in steps:
        if step == "..":
            del kept[-1:]
        elif step != ".":
            kept.append(step)
    if steps[-1] in (".", ".."):
        kept.append("")
    return "/" + "/".join(kept)


def resolve_url(base: str | None, href: str | None) -> str | None:
    """``href`` (stripped) resolved against ``base`` by section 5.2 of RFC 3986.

    Case is kept, and so are an empty query and an empty fragment.
    """
    if base is None or href is None:
        return None
    scheme, authority, path, query, fragment = _URL_PARTS.fullmatch(href.strip()).groups()
    # Addresses and scripts have no folders; an empty path takes the page's path as it is.
    as_given = (scheme or "").lower() in ("mailto", "javascript") or not (scheme or authority or path)
    if scheme is None:
        scheme, host_part, folder, base_query, _ = _URL_PARTS.fullmatch(base).groups()
        if authority is None:
            authority = host_part
            if not path:
                path, query = folder, base_query if query is None else query
            elif not path.startswith("/"):
                path = (folder[:folder.rfind("/") + 1] or ("/" if authority is not None else "")) + path
    out = "" if scheme is None else f"{scheme}:"
    out += "" if authority is None else f"//{authority}"
    out += (path if as_given else _without_dots(path)) + ("" if query is None else f"?{query}")
    return out + ("" if fragment is None else f"#{fragment}")


def url_host(url: str | None) -> str | None:
    """Lower-cased host without port, or None."""
    if not url:
        return None
    try:
        return urlsplit(url).hostname
    except ValueError:
        return None


def _resolve_udf():
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for bases, hrefs in batches:
            yield pd.Series([resolve_url(b, h) if isinstance(b, str) and isinstance(h, str) else None
                             for b, h in zip(bases, hrefs)], dtype=object)

    return F.pandas_udf(run, T.StringType())


def _host_udf():
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for urls in batches:
            yield pd.Series([url_host(u) if isinstance(u, str) else None for u in urls], dtype=object)

    return F.pandas_udf(run, T.StringType())


def resolve(base: Column, href: Column) -> Column:
    return _resolve_udf()(base, href)


def host(url: Column) -> Column:
    return _host_udf()(url)


def registered_domain(host_col: Column) -> Column:
    """The last two dot-separated labels of a host."""
    return F.substring_index(host_col, ".", -2)


def pdf_link(target: Column) -> Column:
    """True when the lower-cased URL ends with '.pdf' (a query or fragment after it fails)."""
    return F.lower(target).endswith(".pdf")


# --------------------------------------------------------------------------- transports


def by_host(urls: DataFrame, url_col: str, tasks: int | None = None, tasks_per_host: int = 4) -> DataFrame:
    """``urls`` with those of one host together, in at most ``tasks_per_host`` tasks.

    So a host that holds most of the URLs neither stalls one task nor gets every task's
    requests at once.
    """
    n = tasks or urls.sparkSession.sparkContext.defaultParallelism
    h = host(F.col(url_col))
    spread = F.pmod(F.xxhash64(F.col(url_col)), F.lit(tasks_per_host))
    return urls.repartition(n, h, spread).sortWithinPartitions(h)


class RecordedTransport:
    """Replays a fetch log ``(fetch_id, url, fetched_at, status, content_type, body, error)``.

    The latest log entry of each wanted URL is chosen on narrow columns (URL, time, id);
    only the chosen entries' bodies are then read, through a join on ``fetch_id`` that is
    broadcast when the chosen set is bounded, so response bodies are never shuffled to
    pick a winner.
    """

    def __init__(self, log: DataFrame):
        self.log = log

    def fetch(self, urls: DataFrame, url_col: str = "url") -> DataFrame:
        """``urls`` plus a ``response`` struct (null when the URL was never answered)."""
        from docsift.operators.joins import small_side

        urls = by_host(urls, url_col)
        wanted = urls.select(F.col(url_col).alias("url")).distinct()
        narrow = self.log.select("url", "fetched_at", "fetch_id").join(wanted, "url", "left_semi")
        winners = narrow.groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id"))
        bodies = self.log.select("fetch_id", F.struct("status", "content_type", "body", "error").alias("response"))
        chosen = bodies.join(small_side(winners), "fetch_id").select(F.col("url").alias("_url"), "response")
        return urls.join(chosen, urls[url_col] == chosen["_url"], "left").drop("_url")


class HttpTransport:
    """Live HTTP GETs with a user-agent header and a timeout (needs ``requests``)."""

    def __init__(self, timeout: float = 20.0, user_agent: str = USER_AGENT, tasks: int | None = None,
                 tasks_per_host: int = 4):
        self.timeout = timeout
        self.user_agent = user_agent
        self.tasks = tasks
        self.tasks_per_host = tasks_per_host

    def fetch(self, urls: DataFrame, url_col: str = "url") -> DataFrame:
        """Responses for ``urls``, requested host by host (see :func:`by_host`)."""
        timeout, agent = self.timeout, self.user_agent
        out_schema = T.StructType(list(urls.schema.fields) + [T.StructField("response", RESPONSE)])

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            import requests

            session = requests.Session()
            session.headers["User-Agent"] = agent
            for pdf in batches:
                responses = []
                for url in pdf[url_col]:
                    try:
                        r = session.get(url, timeout=timeout)
                        responses.append({"status": r.status_code, "content_type": r.headers.get("Content-Type"),
                                          "body": r.content, "error": None})
                    except requests.RequestException as exc:
                        responses.append({"status": None, "content_type": None, "body": None, "error": str(exc)})
                yield pdf.assign(response=responses)

        return by_host(urls, url_col, self.tasks, self.tasks_per_host).mapInPandas(run, out_schema)


def html_pages(responses: DataFrame) -> DataFrame:
    """Responses that are HTML pages (status 200, content type starting with text/html)."""
    return responses.where((F.col("status") == 200) & F.lower(F.col("content_type")).startswith("text/html"))


def decode_utf8(body: Column) -> Column:
    """The body as text; bytes that are not valid UTF-8 become replacement characters."""
    return F.make_valid_utf8(body.cast("string"))
