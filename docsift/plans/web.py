"""Crawl jobs over a fetch log: pages, links, document links, downloads and a chunk table.

``web_fetches`` stands for the transport: the response to a URL is its latest logged fetch.
:func:`unvisited_urls` lists the frontier of the next hop; :func:`crawl` follows it to any depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.operators import web as W
from docsift.operators.documents import chunk_key, file_name, file_stem, parse_udf
from docsift.plans.documents import page_chunks
from docsift.session import new_work_dir
from docsift.sources.tables import VersionedTable, read_input


def fetched_pages(log: DataFrame) -> DataFrame:
    """HTML pages of the fetch log: ``fetch_id, url, html``."""
    return W.html_pages(log).select("fetch_id", "url", W.decode_utf8(F.col("body")).alias("html"))


def links(log: DataFrame) -> DataFrame:
    """Resolved links of every page: ``fetch_id, url, pos, href, target``."""
    anchors = W.extract_anchors(fetched_pages(log), ["fetch_id", "url"])
    return anchors.withColumn("target", W.resolve(F.col("url"), F.col("href")))


def same_domain(rows: DataFrame) -> DataFrame:
    """Rows whose target stays on the registered domain of its page."""
    page_domain = W.registered_domain(W.host(F.col("url")))
    target_domain = W.registered_domain(W.host(F.col("target")))
    return rows.where(target_domain.isNotNull() & (target_domain == page_domain))


def document_links(log: DataFrame) -> DataFrame:
    """Distinct same-domain links to PDF documents: ``pdf_url, file_name``."""
    found = same_domain(links(log).where(W.pdf_link(F.col("target"))))
    return found.select(F.col("target").alias("pdf_url")).distinct().withColumn(
        "file_name", file_name(F.col("pdf_url")))


def downloads(transport: W.RecordedTransport | W.HttpTransport, wanted: DataFrame) -> DataFrame:
    """One row per wanted document: ``pdf_url, file_name, status, ok, content``."""
    got = transport.fetch(wanted, "pdf_url")
    ok = F.coalesce((F.col("response.status") == 200)
                    & F.lower(F.col("response.content_type")).contains("application/pdf"), F.lit(False))
    return got.select("pdf_url", "file_name", F.col("response.status").alias("status"), ok.alias("ok"),
                      F.when(ok, F.col("response.body")).alias("content"),
                      F.col("response.error").alias("_error"), F.col("response.content_type").alias("_type"))


def download_reason():
    return (F.when(F.col("status").isNull() & F.col("_error").isNull(), "no response")
            .when(F.col("status").isNull(), F.col("_error"))
            .when(F.col("status") != 200, F.concat(F.lit("HTTP "), F.col("status").cast("string")))
            .otherwise(F.concat(F.lit("not a PDF: "), F.coalesce(F.col("_type"), F.lit("no content type")))))


# --------------------------------------------------------------------------- crawling to any depth


def entry_pages(log: DataFrame) -> DataFrame:
    """The page of each host that was fetched first, by the latest response of each URL: ``url``."""
    newest = F.max_by(F.struct("status", "content_type"), F.struct("fetched_at", "fetch_id"))
    latest = log.groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("fetched"), newest.alias("response"))
    pages = W.html_pages(latest.select("url", "fetched", "response.*")).where(~W.pdf_link(F.col("url")))
    by_host = pages.withColumn("host", W.host(F.col("url"))).where(F.col("host").isNotNull())
    return by_host.groupBy("host").agg(F.min_by("url", "fetched").alias("url")).select("url")


def crawl(spark: SparkSession, transport: W.RecordedTransport | W.HttpTransport, seeds: DataFrame, root: str) -> DataFrame:
    """Every PDF link that can be reached from ``seeds`` over links within a domain: ``pdf_url, hops``.

    The crawl goes level by level. A level's pages are fetched together and written below
    ``root``; URLs of earlier levels are removed from the next one, so each is fetched once and
    cycles end. ``hops`` is the least number of links to a document. Pages that could not be
    fetched are listed under ``failures``, with the reason, and the crawl goes on.
    """
    fetched = "url string, status int, content_type string, error string, targets array<string>"
    frontier, level = seeds.select("url").where(F.col("url").isNotNull()).distinct(), 0
    while level == 0 or not frontier.isEmpty():
        level += 1
        got = transport.fetch(frontier, "url").select("url", "response.*")
        is_page = F.coalesce((F.col("status") == 200) & F.lower("content_type").startswith("text/html"), F.lit(False))
        html = F.when(is_page, W.decode_utf8(F.col("body")))
        got.select("url", "status", "content_type", "error", W.hrefs(html).alias("targets")).write.parquet(f"{root}/pages/level={level}")
        pages = spark.read.schema(fetched).parquet(f"{root}/pages/level={level}")
        targets = same_domain(pages.select("url", F.explode("targets").alias("href"))
                              .withColumn("target", W.resolve(F.col("url"), F.col("href")))).select(F.col("target").alias("url")).distinct()
        targets.write.parquet(f"{root}/links/level={level}")
        found = spark.read.schema("url string").parquet(f"{root}/links/level={level}").where(~W.pdf_link(F.col("url")))
        visited = spark.read.schema(f"{fetched}, level int").parquet(f"{root}/pages").select("url")
        frontier = found.join(visited, "url", "left_anti")
    pages = spark.read.schema(f"{fetched}, level int").parquet(f"{root}/pages")
    reason = F.when(F.col("status").isNull(), F.coalesce("error", F.lit("no response"))).otherwise(F.concat(F.lit("HTTP "), F.col("status").cast("string")))
    pages.where(F.col("status").isNull() | (F.col("status") != 200)).select("url", "level", reason.alias("reason")).write.parquet(f"{root}/failures")
    links = spark.read.schema("url string, level int").parquet(f"{root}/links")
    return links.where(W.pdf_link(F.col("url"))).groupBy(F.col("url").alias("pdf_url")).agg(F.min("level").alias("hops"))


# --------------------------------------------------------------------------- registered jobs


def crawl_sites(spark: SparkSession, tables: str) -> DataFrame:
    """All PDF links of each website, found from its entry page over any number of links."""
    log = read_input(spark, tables, "web_fetches")
    return crawl(spark, W.RecordedTransport(log), entry_pages(log), new_work_dir(spark, "site-crawl"))


def fetch_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-document URL fetched once: status, HTML of good responses, error text."""
    log = read_input(spark, tables, "web_fetches")
    urls = log.select("url").where(~F.lower(F.col("url")).endswith(".pdf")).distinct()
    got = W.RecordedTransport(log).fetch(urls, "url")
    status = F.col("response.status")
    out = got.select(
        "url", status.alias("status"),
        F.when(status == 200, W.decode_utf8(F.col("response.body"))).alias("html"),
        F.when(status == 200, F.lit(None).cast("string"))
        .when(status.isNull(), F.col("response.error"))
        .otherwise(F.concat(F.lit("HTTP "), status.cast("string"))).alias("error"))
    root = new_work_dir(spark, "fetched-pages")
    saved = VersionedTable(spark, root).write(out)
    VersionedTable(spark, f"{root}/_failures").write(saved.where(F.col("error").isNotNull()).select("url", "error"))
    return saved


def extract_links(spark: SparkSession, tables: str) -> DataFrame:
    """One row per non-empty anchor of each fetched HTML page, in page order."""
    log = read_input(spark, tables, "web_fetches")
    return W.extract_anchors(fetched_pages(log), ["fetch_id", "url"]).select("fetch_id", "url", "pos", "href")


def resolve_links(spark: SparkSession, tables: str) -> DataFrame:
    """Each extracted link made absolute against its page URL."""
    return links(read_input(spark, tables, "web_fetches")).select("fetch_id", "pos", "href", "target")


def filter_pdf_links(spark: SparkSession, tables: str) -> DataFrame:
    """Resolved links whose URL ends with '.pdf', ignoring case."""
    found = links(read_input(spark, tables, "web_fetches"))
    return found.where(W.pdf_link(F.col("target"))).select("fetch_id", "pos", "href", "target")


def filter_same_domain(spark: SparkSession, tables: str) -> DataFrame:
    """Resolved links that stay on the registered domain of their page."""
    return same_domain(links(read_input(spark, tables, "web_fetches"))).select("fetch_id", "pos", "href", "target")


def unvisited_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct same-domain link targets not fetched yet: the next hop's frontier."""
    log = read_input(spark, tables, "web_fetches")
    targets = same_domain(links(log)).select(F.col("target").alias("url")).distinct()
    return targets.join(log.select("url").distinct(), "url", "left_anti")


def scrape_pdf_links(spark: SparkSession, tables: str) -> DataFrame:
    """Every same-domain PDF link of the fetched pages, deduplicated, saved as the link table."""
    found = document_links(read_input(spark, tables, "web_fetches"))
    return VersionedTable(spark, new_work_dir(spark, "pdf-links")).write(found)


def download_pdf_files(spark: SparkSession, tables: str) -> DataFrame:
    """Each discovered PDF link downloaded; kept only when the response is a PDF."""
    log = read_input(spark, tables, "web_fetches")
    got = downloads(W.RecordedTransport(log), document_links(log))
    root = new_work_dir(spark, "downloads")
    saved = VersionedTable(spark, f"{root}/all").write(got.withColumn("reason", F.when(~F.col("ok"), download_reason())))
    VersionedTable(spark, f"{root}/failed").write(saved.where(~F.col("ok")).select("pdf_url", "status", "reason"))
    return saved.select("pdf_url", "file_name", "status", "ok", "content")


def scrape_to_chunk_table(spark: SparkSession, tables: str) -> DataFrame:
    """Seed pages to PDF links to downloads to parsed pages to page chunks, saved as one table."""
    log = read_input(spark, tables, "web_fetches")
    got = downloads(W.RecordedTransport(log), document_links(log)).where("ok")
    root = new_work_dir(spark, "crawl")
    parsed = VersionedTable(spark, f"{root}/parsed").write(_parse_keyed(got))  # each document is fetched once
    VersionedTable(spark, f"{root}/failed_documents").write(parsed.where(~F.col("ok")).select("pdf_url", "error"))
    chunks = page_chunks(parsed.where("ok"), "pdf_url").withColumn(
        "filename", file_stem(file_name(F.col("pdf_url")))).withColumn(
        "chunk_id", chunk_key("pdf_url", "page_idx", "chunk_idx"))
    cols = ["pdf_url", "filename", "num_pages", "page_idx", "chunk_idx", "text", "chunk_id"]
    return VersionedTable(spark, f"{root}/chunks").write(chunks.select(*cols))


def _parse_keyed(got: DataFrame) -> DataFrame:
    """Parse downloaded bytes, keeping the full URL as the document key."""
    p = got.select("pdf_url", "file_name", parse_udf()(F.col("content")).alias("_p"))
    ok = F.col("_p.error").isNull()
    return p.select("pdf_url", F.when(ok, F.size("_p.pages").cast("bigint")).alias("num_pages"),
                    F.col("_p.pages").alias("pages"), ok.alias("ok"), F.col("_p.error").alias("error"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

FETCH_PAGES_SQL = """
WITH latest AS (
  SELECT * FROM web_fetches
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT url, status, CASE WHEN status = 200 THEN decode(body) END AS html,
       CASE WHEN status = 200 THEN NULL WHEN status IS NULL THEN error
            ELSE 'HTTP ' || CAST(status AS VARCHAR) END AS error
FROM latest WHERE NOT lower(url) LIKE '%.pdf'
"""
