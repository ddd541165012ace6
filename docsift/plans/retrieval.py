"""Retrieval jobs: chunk a corpus, embed it, and answer whole tables of questions.

Each job takes the session and the folder holding the input tables and returns a lazy
DataFrame; nothing is collected except bounded query blocks chosen by the search operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.models import DEFAULT_EMBEDDER
from docsift.operators.chunking import chunk_sentences
from docsift.operators.embedding import embed_texts
from docsift.operators.search import search_top_k
from docsift.session import new_work_dir
from docsift.sources.tables import VersionedTable, read_input


def nonzero(vec: str) -> F.Column:
    """True for a vector with at least one non-zero element."""
    return F.exists(F.col(vec), lambda x: x != 0)


def top_chunks_for_texts(corpus: DataFrame, questions: DataFrame, *, doc_key: str, text_col: str,
                         question_key: str, question_text: str, k: int = 5,
                         model: str = DEFAULT_EMBEDDER, max_tokens: int = 500, overlap_tokens: int = 50,
                         index_root: str | None = None) -> DataFrame:
    """For each question, the ``k`` most similar sentence chunks of the corpus.

    Chunks are keyed by ``(doc_key, chunk_idx)``; chunks or questions with no terms are
    not ranked. With ``index_root`` the embedded chunks are written there first, so the
    search reads compact vectors and never repeats the chunking and embedding.
    Returns ``query_id, rank, <doc_key>, chunk_idx, score``.
    """
    chunks = chunk_sentences(corpus, text_col, [doc_key], max_tokens, overlap_tokens)
    index = embed_texts(chunks, "content", "embedding", model).where(nonzero("embedding"))
    if index_root is not None:
        index = VersionedTable(corpus.sparkSession, index_root).write(
            index.select(doc_key, "chunk_idx", "embedding"), props={"model": model})
    qv = embed_texts(questions.select(F.col(question_key).alias("query_id"), F.col(question_text).alias("text")),
                     "text", "query_vector", model).where(nonzero("query_vector")).select("query_id", "query_vector")
    if index_root is not None:
        qv = VersionedTable(corpus.sparkSession, f"{index_root}/_query_vectors").write(qv)
    hits = search_top_k(qv, index, k=k, key=[doc_key, "chunk_idx"], vector="embedding")
    return hits.select("query_id", "rank", doc_key, "chunk_idx", "score")


def top_chunks_per_question(spark: SparkSession, tables: str) -> DataFrame:
    """For each benchmark question, the five most relevant sentence chunks of the documents."""
    docs = read_input(spark, tables, "documents").select("doc_id", "text")
    bench = read_input(spark, tables, "benchmark").select("item_id", "text")
    return top_chunks_for_texts(docs, bench, doc_key="doc_id", text_col="text",
                                question_key="item_id", question_text="text", k=5,
                                index_root=new_work_dir(spark, "chunk-vectors"))
