"""Document jobs: parse files, save and reload documents, split pages and documents into chunks.

The parsed-document record is ``filename, title, author, num_pages, pages`` where
``pages`` is an ``array<struct<page_number, text>>`` numbered from 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.models import DEFAULT_EMBEDDER
from docsift.operators import documents as D
from docsift.operators.chunking import chunk_recursive as split_recursive
from docsift.operators.chunking import chunk_sentences as split_sentences
from docsift.operators.embedding import cosine, embed_column, embed_texts
from docsift.operators.joins import small_side
from docsift.session import new_work_dir
from docsift.sources.files import read_json_documents, write_json_documents
from docsift.sources.tables import VersionedTable, read_input

CHUNK_TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("pdf_name", T.StringType()),
    T.StructField("chunk_idx", T.LongType()),
    T.StructField("content", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])


# --------------------------------------------------------------------------- parsing


def parse_files(files: DataFrame, extractor=None) -> DataFrame:
    """Parse the PDF files of a file listing (``path, content``); bad files get ``ok = false``."""
    return D.parse_documents(D.pdf_files(files), "path", "content", extractor)


def parse_pdfs_to_json(spark: SparkSession, tables: str) -> DataFrame:
    """Parse every PDF file; save good records as UTF-8 JSON Lines and record failures."""
    parsed = parse_files(read_input(spark, tables, "raw_files"))
    root = new_work_dir(spark, "parsed-documents")
    table = VersionedTable(spark, f"{root}/all")
    result = table.write(parsed)
    write_json_documents(result.where("ok").select("path", *[f.name for f in D.DOCUMENT_SCHEMA.fields]),
                         f"{root}/json")
    VersionedTable(spark, f"{root}/failures").write(result.where(~F.col("ok")).select("path", "error"))
    return result


def document_text(spark: SparkSession, tables: str) -> DataFrame:
    """Each PDF file as one text (pages joined by newlines), or null with an error."""
    parsed = parse_files(read_input(spark, tables, "raw_files"))
    return parsed.select("path", F.when(F.col("ok"), D.page_texts(F.col("pages"))).alias("text"), "error")


# --------------------------------------------------------------------------- saved documents


def json_document_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed documents saved as JSON Lines and loaded back with the declared schema.

    The same documents are also saved one indented object per file; reading those in
    multi-line mode must give the same rows, which is checked before returning.
    """
    docs = read_input(spark, tables, "parsed_docs")
    root = new_work_dir(spark, "json-documents")
    write_json_documents(docs, f"{root}/lines")
    write_json_documents(docs, f"{root}/files", one_per_file=True)
    lines = read_json_documents(spark, f"{root}/lines")
    files = read_json_documents(spark, f"{root}/files", multi_line=True)
    differing = lines.exceptAll(files).limit(1).count() + files.exceptAll(lines).limit(1).count()
    if differing:
        raise AssertionError("JSON Lines and one-file-per-document copies differ")
    return lines


# --------------------------------------------------------------------------- pages and chunks


def explode_pages(spark: SparkSession, tables: str) -> DataFrame:
    """One row per page of each parsed document; missing text is ''."""
    docs = read_input(spark, tables, "parsed_docs")
    return D.explode_pages(docs, ["filename", "num_pages"])


def chunk_recursive(spark: SparkSession, tables: str) -> DataFrame:
    """Each page split into chunks of at most 500 characters overlapping by up to 50."""
    pages = D.explode_pages(read_input(spark, tables, "parsed_docs"), ["filename"])
    return split_recursive(pages, "text", ["filename", "page_number"], 500, 50)


def chunk_sentences(spark: SparkSession, tables: str) -> DataFrame:
    """Each whole document split into chunks of whole sentences of at most 500 tokens."""
    docs = read_input(spark, tables, "parsed_docs")
    text = docs.select("filename", D.page_texts(F.col("pages")).alias("text"))
    return split_sentences(text, "text", ["filename"], 500, 50)


def page_chunks(docs: DataFrame, doc_key: str, chunk_size: int = 500, chunk_overlap: int = 50) -> DataFrame:
    """``<doc_key>, num_pages, page_idx, chunk_idx, text`` for every page of every document."""
    pages = docs.select(doc_key, "num_pages", F.explode("pages").alias("_page")).select(
        doc_key, "num_pages", F.col("_page.page_number").alias("page_idx"),
        F.coalesce(F.col("_page.text"), F.lit("")).alias("text"))
    return split_recursive(pages, "text", [doc_key, "num_pages", "page_idx"], chunk_size, chunk_overlap)


def unambiguous(docs: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(records whose ``key`` occurs once, the keys that occur more than once)."""
    repeated = docs.groupBy(key).count().where(F.col("count") > 1).select(key)
    return docs.join(small_side(repeated), key, "left_anti"), repeated


def chunk_parsed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Page chunks of every unambiguous parsed document, saved with stable chunk ids."""
    docs, repeated = unambiguous(read_input(spark, tables, "parsed_docs"), "filename")
    root = new_work_dir(spark, "page-chunks")
    VersionedTable(spark, f"{root}/ambiguous_filenames").write(repeated)
    chunks = page_chunks(docs, "filename").withColumn(
        "chunk_id", D.chunk_key("filename", "page_idx", "chunk_idx"))
    return VersionedTable(spark, f"{root}/chunks").write(
        chunks, validate=lambda t: D.assert_unique_ids(t, "chunk_id", ["filename", "page_idx", "chunk_idx"]))


def assign_chunk_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Stable 64-bit chunk ids that any engine can recompute; a collision fails the job."""
    docs, _ = unambiguous(read_input(spark, tables, "parsed_docs"), "filename")
    chunks = page_chunks(docs, "filename").select("filename", "page_idx", "chunk_idx")
    keyed = chunks.withColumn("chunk_id", D.chunk_key("filename", "page_idx", "chunk_idx"))
    return D.with_checked_ids(keyed, "chunk_id", ["filename", "page_idx", "chunk_idx"])


def url_file_names(spark: SparkSession, tables: str) -> DataFrame:
    """File name and stem of every file path."""
    files = read_input(spark, tables, "raw_files").select("path")
    name = D.file_name(F.col("path"))
    return files.select("path", name.alias("file_name"), D.file_stem(name).alias("stem"))


def ai_similarity(spark: SparkSession, tables: str) -> DataFrame:
    """How alike each document's title and first page are (cosine of stand-in vectors)."""
    docs = read_input(spark, tables, "parsed_docs")
    first = F.filter("pages", lambda p: p["page_number"] == 1)
    pairs = docs.select("filename", F.col("title").alias("a"), F.try_element_at(first, F.lit(1))["text"].alias("b"))
    vectors = pairs.select("filename", embed_column("a", DEFAULT_EMBEDDER).alias("va"),
                           embed_column("b", DEFAULT_EMBEDDER).alias("vb"))
    return vectors.select("filename", cosine("va", "vb").alias("similarity"))


# --------------------------------------------------------------------------- corpus ingestion


def corpus_chunks(parsed: DataFrame, model: str = DEFAULT_EMBEDDER) -> DataFrame:
    """Sentence chunks of the parsed documents, embedded: ``pdf_name, chunk_idx, content, embedding``."""
    text = parsed.where("ok").select(F.col("path").alias("pdf_name"), D.page_texts(F.col("pages")).alias("text"))
    chunks = split_sentences(text, "text", ["pdf_name"], 500, 50)
    return embed_texts(chunks, "content", "embedding", model)


def append_new_chunks(table: VersionedTable, chunks: DataFrame) -> DataFrame:
    """Append chunks whose ``(pdf_name, chunk_idx)`` is not yet in the table, with new ids.

    New ids lie above the table's largest id. Re-running with the same files adds nothing.
    """
    existing = table.read(CHUNK_TABLE_SCHEMA)
    fresh = chunks.join(existing.select("pdf_name", "chunk_idx"), ["pdf_name", "chunk_idx"], "left_anti")
    top = existing.agg(F.max("id")).first()[0]
    with_ids = D.next_ids(fresh.withColumn("id", F.lit(None).cast("bigint")), "id", int(top or 0))
    table.append(with_ids.select(*[f.name for f in CHUNK_TABLE_SCHEMA.fields]))
    return table.read(CHUNK_TABLE_SCHEMA)


def ingest_corpus(spark: SparkSession, files: DataFrame, table_root: str, model: str = DEFAULT_EMBEDDER) -> DataFrame:
    """PDF files -> text -> sentence chunks -> embeddings, appended to the typed chunk table."""
    parsed = VersionedTable(spark, new_work_dir(spark, "parsed-files")).write(parse_files(files))
    VersionedTable(spark, f"{table_root}/_failed_files").append(
        parsed.where(~F.col("ok")).select("path", "error"))
    return append_new_chunks(VersionedTable(spark, f"{table_root}/chunks"), corpus_chunks(parsed, model))


def prepare_rag_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Whole ingestion of the PDF files into an embedded chunk table with identity ids."""
    files = read_input(spark, tables, "raw_files")
    return ingest_corpus(spark, files, new_work_dir(spark, "rag-corpus"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

EXPLODE_PAGES_SQL = """
SELECT filename, num_pages, u.p.page_number AS page_number, coalesce(u.p.text, '') AS text
FROM parsed_docs, unnest(pages) AS u(p)
"""

URL_FILE_NAMES_SQL = """
SELECT path, file_name,
       CASE WHEN regexp_matches(file_name, '^.+\\.[^.]*$') THEN regexp_extract(file_name, '^(.+)\\.[^.]*$', 1)
            ELSE file_name END AS stem
FROM (SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM raw_files)
"""
