"""Vector index and search jobs over the chunk table.

Two indexes are built from ``chunk_vectors``:

* the *vector index* of the precomputed 1024-dimension embeddings (model
  ``text-embedder-1024``), validated with bad rows quarantined;
* the *text index*, which embeds the chunk text with the configured model on the way.

Each build writes the index as a new version under a fresh work folder (cutting lineage,
so searches read compact vectors instead of recomputing them) together with its
manifest, quarantine and reports. Searches take a whole table of questions at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.models import DEFAULT_EMBEDDER, get_embedder
from docsift.operators import index as ix
from docsift.operators.embedding import embed_column, embed_texts
from docsift.operators.joins import small_side
from docsift.operators.rerank import rerank
from docsift.operators.search import Condition, search_top_k
from docsift.operators.vectors import vector_stats
from docsift.session import new_work_dir, shared_root
from docsift.sources.tables import VersionedTable, read_input

VECTOR_SPEC = ix.IndexSpec(key="id", vector="embedding", dimension=1024, metric="cosine",
                           model="text-embedder-1024")
PAYLOAD = ["pdf_name", "content"]
HIT_COLS = ["query_id", "rank", "id", "pdf_name", "score"]


def text_spec(model: str = DEFAULT_EMBEDDER) -> ix.IndexSpec:
    return ix.IndexSpec(key="id", vector="embedding", dimension=get_embedder(model).dim,
                        metric="cosine", model=model)


# --------------------------------------------------------------------------- building


def publish_split(spark: SparkSession, rows: DataFrame, ok: str, staged: str,
                  good: tuple[VersionedTable, list[str], dict | None],
                  bad: tuple[VersionedTable, list[str], dict | None]) -> None:
    """Write ``rows`` once, partitioned by the boolean column ``ok``, and publish each side.

    The rows are computed a single time (model calls and checks included); the ``ok`` folder
    becomes the current version of the good table and the other folder of the bad table.
    """
    rows.write.partitionBy(ok).parquet(staged)
    # Partition values come back as text ('true' / 'false').
    written = {str(r[0]).lower() for r in spark.read.schema(rows.schema).parquet(staged).select(ok).distinct().collect()}
    for flag, (table, cols, props) in ((True, good), (False, bad)):
        schema = T.StructType([rows.schema[c] for c in cols])
        value = str(flag).lower()
        if value in written:
            table.publish_folder(f"{staged}/{ok}={value}", schema, props)
        else:
            table.write(spark.createDataFrame([], schema), props=props)


def build_vector_index(spark: SparkSession, chunks: DataFrame, root: str | None = None,
                       spec: ix.IndexSpec = VECTOR_SPEC, payload: list[str] = PAYLOAD) -> ix.VectorIndex:
    """Validate precomputed vectors in one pass, then publish the index and its quarantine.

    Every row is checked once and written once, partitioned by whether it is indexable;
    the indexable folder becomes the index version and the rest the quarantine, so the
    vectors are neither validated nor written twice.
    """
    root = root or new_work_dir(spark, "vector-index")
    checked = ix.validate_vectors(chunks, spec.key, spec.vector, spec.dimension)
    rows = checked.select(spec.key, *payload, spec.vector, "norm", "reason", "dimension",
                          F.col("reason").isNull().alias("_indexable"))
    index = ix.VectorIndex(spark, root)
    publish_split(spark, rows, "_indexable", f"{root}/_validated-{uuid.uuid4().hex[:8]}",
                  (index.table, [spec.key, *payload, spec.vector, "norm"], spec.as_props()),
                  (VersionedTable(spark, f"{root}/_quarantine"), [spec.key, "reason", "dimension"], None))
    return index


def build_text_index(spark: SparkSession, chunks: DataFrame, model: str = DEFAULT_EMBEDDER,
                     root: str | None = None) -> ix.VectorIndex:
    """Embed each distinct chunk text once, then publish the index and the rows left out.

    The embedded rows are written once, split by whether they have usable text, so the
    model is never asked twice for the same table.
    """
    root = root or new_work_dir(spark, "text-index")
    spec = text_spec(model)
    embedded = ix.embed_text_rows(chunks, "content", model, "id", ["pdf_name"])
    index = ix.VectorIndex(spark, root)
    publish_split(spark, embedded.withColumn("_usable", F.col("reason").isNull()), "_usable",
                  f"{root}/_embedded-{uuid.uuid4().hex[:8]}",
                  (index.table, ["id", "pdf_name", "content", "embedding", "norm"], spec.as_props()),
                  (VersionedTable(spark, f"{root}/_left_out"), ["id", "reason"], None))
    return index


def quarantine_of(index: ix.VectorIndex) -> DataFrame:
    return VersionedTable(index.spark, f"{index.table.root}/_quarantine").read()


# --------------------------------------------------------------------------- queries


def usable_query(stats: Column, dim: int) -> Column:
    """True for a query vector of ``dim`` finite elements, not all zero (from its statistics)."""
    return (stats.isNotNull() & (stats["size"] == dim) & ~stats["has_null"] & ~stats["non_finite"]
            & ~stats["all_zero"])


def split_vector_queries(questions: DataFrame, index: ix.VectorIndex) -> tuple[DataFrame, DataFrame]:
    """(searchable questions, rejected questions with a reason) for a precomputed-vector index."""
    spec = index.spec
    with_stats = questions.withColumn("_stats", vector_stats("query_vector"))
    ok = (F.col("embed_model") == spec.model) & usable_query(F.col("_stats"), spec.dimension)
    reason = (F.when(F.col("embed_model") != spec.model, "other_model")
              .when(F.col("query_vector").isNull(), "no_vector")
              .otherwise("unusable_vector"))
    marked = with_stats.withColumn("_ok", F.coalesce(ok, F.lit(False))).drop("_stats")
    return (marked.where("_ok").drop("_ok"),
            marked.where(~F.col("_ok")).select("query_id", reason.alias("reason")))


def embed_query_vectors(questions: DataFrame, index: ix.VectorIndex, model: str | None = None,
                        text_col: str = "input") -> DataFrame:
    """``query_id, query_vector`` embedded with the index's model.

    Asking for any other model fails before a single request is made.
    """
    spec = index.spec
    index.check_model(model or spec.model, get_embedder(model or spec.model).dim)
    return questions.select("query_id", embed_column(text_col, spec.model).alias("query_vector"))


def searchable_questions(spark: SparkSession, questions: DataFrame, index: ix.VectorIndex,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """The questions a vector index can answer, checked once and written once.

    Rejected questions (other model, no vector, unusable vector) are written beside them
    with their reason. ``keep`` names further columns to keep. The searchable ones are returned from their written folder, so
    the several jobs of a search read them instead of re-checking every vector.
    """
    spec = index.spec
    with_stats = questions.select("query_id", "embed_model", "query_vector", "exclude_ids", *keep,
                                  vector_stats("query_vector").alias("_stats"))
    ok = F.coalesce((F.col("embed_model") == spec.model) & usable_query(F.col("_stats"), spec.dimension),
                    F.lit(False))
    reason = (F.when(F.col("embed_model") != spec.model, "other_model")
              .when(F.col("query_vector").isNull(), "no_vector")
              .otherwise("unusable_vector"))
    rows = with_stats.select("query_id", "query_vector", "exclude_ids", *keep, ok.alias("_ok"),
                             F.when(~ok, reason).alias("reason"))
    root = new_work_dir(spark, "questions")
    searchable = VersionedTable(spark, f"{root}/searchable")
    publish_split(spark, rows, "_ok", f"{root}/checked",
                  (searchable, ["query_id", "query_vector", "exclude_ids", *keep], None),
                  (VersionedTable(spark, f"{root}/rejected"), ["query_id", "reason"], None))
    return searchable.read()


def vector_search(spark: SparkSession, tables: str, k: int, exclude: str | None = None,
                  index: ix.VectorIndex | None = None) -> DataFrame:
    """Search a published vector ``index``; without one, it is built from the chunk table."""
    index = index or build_vector_index(spark, read_input(spark, tables, "chunk_vectors"))
    good = searchable_questions(spark, read_input(spark, tables, "questions"), index)
    return search_top_k(good, index.read(), k=k, key="id", carry=PAYLOAD, exclude=exclude)


def permitted_search(spark: SparkSession, chunks: DataFrame, questions: DataFrame, folders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most similar chunks per question among those in folders that its caller may read.

    ``folders`` gives each ``folder`` a ``level``; a caller may read all levels up to the question's
    ``may_read`` (null: none). A chunk's folder is its ``pdf_name`` up to the last '/'. The condition is
    part of the ranking, so forbidden chunks neither appear nor take a permitted one's place, and
    files of the index that no caller may read are skipped. Questions that can't be searched are
    reported with their reason beside the searchable ones.
    """
    folder = F.regexp_extract("pdf_name", r"^(?:.*/)?", 0)
    rows = chunks.withColumn("folder", folder).join(small_side(folders), "folder", "left")
    index = build_vector_index(spark, rows, payload=["pdf_name", "level"])
    asked = searchable_questions(spark, questions, index, keep=("may_read",))
    return search_top_k(asked, index.read(), k=k, key="id", carry=["pdf_name"], conditions=[Condition("level", "<=", "may_read")])


# --------------------------------------------------------------------------- published indexes


def index_root(spark: SparkSession, name: str, catalog: str | None = None) -> str:
    """Where the index called ``name`` is kept: in ``catalog``, a folder that all jobs share."""
    if not name or not set(name) <= set("abcdefghijklmnopqrstuvwxyz0123456789_-"):
        raise ValueError(f"an index name has small letters, digits, '_' and '-' only, not {name!r}")
    return f"{(catalog or shared_root(spark) + '/docsift/indexes').rstrip('/')}/{name}"


def publish_text_index(spark: SparkSession, name: str, chunks: DataFrame, model: str = DEFAULT_EMBEDDER,
                       catalog: str | None = None) -> ix.VectorIndex:
    """Build a text index and make it the current version of ``name``.

    Searches that opened an earlier version go on with that one. The version records the model,
    so a name can move to another embedding model.
    """
    return build_text_index(spark, chunks, model, index_root(spark, name, catalog))


def open_index(spark: SparkSession, name: str, catalog: str | None = None) -> ix.VectorIndex:
    """The current version of a published index; what is published later doesn't change it."""
    index = ix.VectorIndex(spark, index_root(spark, name, catalog))
    if not index.exists():
        raise LookupError(f"no index is published as {name!r}")
    return index


def search_published(spark: SparkSession, name: str, questions: DataFrame, k: int = 2, catalog: str | None = None,
                     model: str | None = None) -> DataFrame:
    """The ``k`` most similar chunks per question from the index published as ``name``.

    Only the index and the questions are read. Questions are embedded with the index's own model;
    asking for another ``model`` is an error.
    """
    hits = text_hits(spark, questions, open_index(spark, name, catalog), k, model=model)
    return hits.select("query_id", "rank", "id", *PAYLOAD, "score")


def text_search(spark: SparkSession, tables: str, k: int, model: str = DEFAULT_EMBEDDER,
                exclude: str | None = None, index: ix.VectorIndex | None = None) -> DataFrame:
    """Search a published text ``index``; without one, it is built from the chunk table with ``model``."""
    index = index or build_text_index(spark, read_input(spark, tables, "chunk_vectors"), model)
    return text_hits(spark, read_input(spark, tables, "questions"), index, k, exclude)


def text_hits(spark: SparkSession, questions: DataFrame, index: ix.VectorIndex, k: int, exclude: str | None = None,
              model: str | None = None) -> DataFrame:
    """The ``k`` best rows of a text index for each of ``questions`` (``query_id, input, exclude_ids``)."""
    questions = questions.select("query_id", "input", "exclude_ids")
    qv = (embed_query_vectors(questions, index, model)
          .where(F.exists("query_vector", lambda x: x != 0)).join(questions.select("query_id", "exclude_ids"), "query_id"))
    # Question vectors are model output read twice by the search (size check, then the
    # query block), so they are written once first.
    qv = VersionedTable(spark, new_work_dir(spark, "query-vectors")).write(qv)
    hits = search_top_k(qv, index.read(), k=k, key="id", carry=PAYLOAD, exclude=exclude)
    return hits.join(questions.select("query_id", "input"), "query_id")


# --------------------------------------------------------------------------- registered jobs


def index_precomputed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Vector index over the precomputed 1024-dimension chunk embeddings."""
    index = build_vector_index(spark, read_input(spark, tables, "chunk_vectors"))
    return index.read().select("id", "pdf_name", "content", "embedding", "norm")


def quarantine_bad_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Chunk rows that cannot enter a 1024-dimension cosine index, with the first reason."""
    chunks = read_input(spark, tables, "chunk_vectors")
    root = new_work_dir(spark, "quarantine")
    _good, bad = ix.build_from_vectors(chunks, VECTOR_SPEC, PAYLOAD)
    return VersionedTable(spark, root).write(bad).select("id", "reason", "dimension")


def index_describe(spark: SparkSession, tables: str) -> DataFrame:
    """Configuration and state of the vector index over the chunk table."""
    return ix.describe(read_input(spark, tables, "chunk_vectors"), VECTOR_SPEC)


def index_text_column(spark: SparkSession, tables: str) -> DataFrame:
    """Text index: chunk content embedded with the configured model (64 dimensions offline)."""
    index = build_text_index(spark, read_input(spark, tables, "chunk_vectors"))
    return index.read().select("id", "pdf_name", "content", "embedding", "norm")


def embed_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Every chunk text embedded in requests of at most 150, each distinct text once."""
    chunks = read_input(spark, tables, "chunk_vectors").select("id", "content")
    return embed_texts(chunks, "content", "embedding", DEFAULT_EMBEDDER, distinct_texts=True).select("id", "embedding")


def embed_queries(spark: SparkSession, tables: str, index: ix.VectorIndex | None = None) -> DataFrame:
    """Each question embedded with the model recorded in the text index's manifest."""
    index = index or build_text_index(spark, read_input(spark, tables, "chunk_vectors"))
    questions = read_input(spark, tables, "questions")
    return embed_query_vectors(questions, index)


def search_by_vector(spark: SparkSession, tables: str, index: ix.VectorIndex | None = None) -> DataFrame:
    """Top five chunks per question vector by cosine similarity."""
    return vector_search(spark, tables, 5, index=index).select(*HIT_COLS)


def search_filtered(spark: SparkSession, tables: str, index: ix.VectorIndex | None = None) -> DataFrame:
    """Top five chunks per question after removing the question's excluded chunk ids."""
    return vector_search(spark, tables, 5, exclude="exclude_ids", index=index).select(*HIT_COLS)


def search_by_text(spark: SparkSession, tables: str, index: ix.VectorIndex | None = None) -> DataFrame:
    """Top four chunks per question text, the question embedded by the index's model."""
    return text_search(spark, tables, 4, index=index).select(*HIT_COLS)


def search_by_text_filtered(spark: SparkSession, tables: str, index: ix.VectorIndex | None = None) -> DataFrame:
    """Top four chunks per question text after removing the question's excluded chunk ids."""
    return text_search(spark, tables, 4, exclude="exclude_ids", index=index).select(*HIT_COLS)


def hits_to_passages(spark: SparkSession, tables: str, index: ix.VectorIndex | None = None) -> DataFrame:
    """Vector-search hits reshaped as passages of source file and text."""
    hits = vector_search(spark, tables, 5, index=index)
    return hits.select("query_id", "rank", F.col("pdf_name").alias("file"), F.col("content").alias("text"))


def as_document(text_col: str, meta_cols: list[str]) -> Column:
    """``struct<page_content, metadata map<string,string>>`` from a named text column."""
    pairs = []
    for c in meta_cols:
        pairs += [F.lit(c), F.col(c).cast("string")]
    return F.struct(F.col(text_col).alias("page_content"), F.create_map(*pairs).alias("metadata"))


def hits_to_documents(spark: SparkSession, tables: str, index: ix.VectorIndex | None = None) -> DataFrame:
    """Vector-search hits reshaped as documents with string metadata; the score is kept."""
    hits = vector_search(spark, tables, 5, index=index)
    return hits.select("query_id", "rank", as_document("content", ["id", "pdf_name"]).alias("document"), "score")


def retrieve_documents(spark: SparkSession, tables: str, index: ix.VectorIndex | None = None) -> DataFrame:
    """The single best document of the text index per question."""
    hits = text_search(spark, tables, 1, index=index)
    return hits.select("query_id", as_document("content", ["id", "pdf_name"]).alias("document"), "score")


def rerank_passages(spark: SparkSession, tables: str, index: ix.VectorIndex | None = None) -> DataFrame:
    """Five vector-search candidates per question, rescored by the pair scorer, best three kept."""
    hits = vector_search(spark, tables, 5, index=index)
    questions = read_input(spark, tables, "questions").select("query_id", "input")
    ranked = rerank(hits.join(questions, "query_id"), query_col="input", passage_col="content", k=3)
    return ranked.select("query_id", "rank", "id", "retrieval_rank", "rerank_score")


def reranked_context(spark: SparkSession, tables: str, retrieve: int = 10, keep: int = 2,
                     index: ix.VectorIndex | None = None) -> DataFrame:
    index = index or build_text_index(spark, read_input(spark, tables, "chunk_vectors"))
    return reranked_hits(spark, read_input(spark, tables, "questions"), index, retrieve, keep)


def reranked_hits(spark: SparkSession, questions: DataFrame, index: ix.VectorIndex, retrieve: int = 10,
                  keep: int = 2) -> DataFrame:
    """The ``keep`` best of ``retrieve`` hits per question, by the pair scorer."""
    hits = text_hits(spark, questions, index, retrieve)
    return rerank(hits, query_col="input", passage_col="content", k=keep)


def retrieve_and_rerank(spark: SparkSession, tables: str, index: ix.VectorIndex | None = None) -> DataFrame:
    """Ten text-index hits per question reranked to two, each labelled with its source."""
    ranked = reranked_context(spark, tables, index=index)
    return ranked.select("query_id", "rank", F.col("content").alias("page_content"),
                         F.col("pdf_name").alias("source"), "retrieval_rank", "rerank_score")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

# Rows of chunk_vectors that can enter the 1024-dimension cosine index.
INDEXABLE_CHUNKS_SQL = """
SELECT id, pdf_name, content, embedding FROM chunk_vectors
WHERE id IS NOT NULL
  AND id NOT IN (SELECT id FROM chunk_vectors WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  AND embedding IS NOT NULL AND len(embedding) = 1024
  AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL))
  AND NOT list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x)))
  AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
"""

# Questions whose 1024-dimension vector can be searched.
SEARCHABLE_QUESTIONS_SQL = """
SELECT query_id, input, query_vector, exclude_ids FROM questions
WHERE embed_model = 'text-embedder-1024' AND query_vector IS NOT NULL AND len(query_vector) = 1024
  AND NOT list_bool_or(list_transform(query_vector, lambda x: x IS NULL))
  AND NOT list_bool_or(list_transform(query_vector, lambda x: isnan(x) OR isinf(x)))
  AND list_bool_or(list_transform(query_vector, lambda x: x <> 0))
"""

INDEX_PRECOMPUTED_VECTORS_SQL = f"""
SELECT id, pdf_name, content, embedding,
       sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm
FROM ({INDEXABLE_CHUNKS_SQL})
"""

QUARANTINE_BAD_VECTORS_SQL = """
SELECT id, reason, dimension FROM (
  SELECT id,
    CASE WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'duplicate_id'
         WHEN embedding IS NULL THEN 'null_embedding'
         WHEN len(embedding) <> 1024 THEN 'wrong_dimension'
         WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL)) THEN 'null_element'
         WHEN list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x))) THEN 'non_finite'
         WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'zero_vector'
    END AS reason,
    CAST(len(embedding) AS INTEGER) AS dimension
  FROM chunk_vectors)
WHERE reason IS NOT NULL
"""

INDEX_DESCRIBE_SQL = f"""
SELECT count(*) AS n_rows, count(DISTINCT id) AS n_keys,
       count(*) FILTER (WHERE embedding IS NULL) AS n_null_embeddings,
       CAST(min(len(embedding)) AS INTEGER) AS min_dimension,
       CAST(max(len(embedding)) AS INTEGER) AS max_dimension,
       (SELECT count(*) FROM ({INDEXABLE_CHUNKS_SQL})) AS n_indexable,
       1024 AS dimension, 'cosine' AS metric, 'id' AS key_column
FROM chunk_vectors
"""


def _vector_topk_sql(k: int, exclude: bool) -> str:
    cond = "WHERE NOT coalesce(list_contains(q.exclude_ids, i.id), false)" if exclude else ""
    return f"""
WITH i AS ({INDEXABLE_CHUNKS_SQL}), q AS ({SEARCHABLE_QUESTIONS_SQL}),
scored AS (
  SELECT q.query_id, i.id, i.pdf_name, i.content,
         list_dot_product(q.query_vector::DOUBLE[], i.embedding::DOUBLE[])
           / (sqrt(list_dot_product(q.query_vector::DOUBLE[], q.query_vector::DOUBLE[]))
              * sqrt(list_dot_product(i.embedding::DOUBLE[], i.embedding::DOUBLE[]))) AS score
  FROM q CROSS JOIN i {cond})
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, pdf_name, content, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS rank FROM scored)
WHERE rank <= {k}
"""


SEARCH_BY_VECTOR_SQL = f"SELECT query_id, rank, id, pdf_name, score FROM ({_vector_topk_sql(5, False)})"
SEARCH_FILTERED_SQL = f"SELECT query_id, rank, id, pdf_name, score FROM ({_vector_topk_sql(5, True)})"
HITS_TO_PASSAGES_SQL = f"SELECT query_id, rank, pdf_name AS file, content AS text FROM ({_vector_topk_sql(5, False)})"

# The offline embedder in SQL: hashed, signed term counts over 64 buckets, for a table
# ``{source}`` with columns ``id`` and ``content``.
_HASHED_VECTORS_SQL = """
WITH t AS (SELECT id, lower(unnest(regexp_extract_all(content, '[\\p{{L}}\\p{{N}}]+'))) AS term
           FROM {source} WHERE content IS NOT NULL),
h AS (SELECT id, CAST(CAST('0x' || substr(md5(term), 1, 8) AS UBIGINT) % 64 AS INTEGER) AS b,
             CASE WHEN CAST('0x' || substr(md5(term), 9, 8) AS UBIGINT) % 2 = 0 THEN 1 ELSE -1 END AS s FROM t),
agg AS (SELECT id, b, sum(s) AS v FROM h GROUP BY id, b),
vec AS (SELECT c.id, list(CAST(coalesce(a.v, 0) AS FLOAT) ORDER BY g.b) AS embedding
        FROM (SELECT id FROM {source} WHERE content IS NOT NULL) c CROSS JOIN range(64) g(b)
        LEFT JOIN agg a ON a.id = c.id AND a.b = g.b GROUP BY c.id)
"""

EMBED_CHUNKS_SQL = _HASHED_VECTORS_SQL.format(source="chunk_vectors") + """
SELECT c.id, v.embedding FROM chunk_vectors c LEFT JOIN vec v USING (id)
"""

INDEX_TEXT_COLUMN_SQL = _HASHED_VECTORS_SQL.format(source="chunk_vectors") + """
SELECT c.id, c.pdf_name, c.content, v.embedding,
       sqrt(list_dot_product(v.embedding::DOUBLE[], v.embedding::DOUBLE[])) AS norm
FROM chunk_vectors c JOIN vec v USING (id)
WHERE list_bool_or(list_transform(v.embedding, lambda x: x <> 0))
"""

EMBED_QUERIES_SQL = _HASHED_VECTORS_SQL.format(source="(SELECT query_id AS id, input AS content FROM questions)") + """
SELECT q.query_id, v.embedding AS query_vector FROM questions q LEFT JOIN vec v ON v.id = q.query_id
"""

SEARCH_BY_TEXT_SQL = f"""
WITH i AS ({INDEX_TEXT_COLUMN_SQL}),
q AS (SELECT * FROM ({EMBED_QUERIES_SQL}) WHERE list_bool_or(list_transform(query_vector, lambda x: x <> 0))),
scored AS (SELECT q.query_id, i.id, i.pdf_name,
                  list_dot_product(q.query_vector::DOUBLE[], i.embedding::DOUBLE[])
                    / (sqrt(list_dot_product(q.query_vector::DOUBLE[], q.query_vector::DOUBLE[])) * i.norm) AS score
           FROM q CROSS JOIN i)
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, pdf_name, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS rank FROM scored)
WHERE rank <= 4
"""

# Search hits reshaped as documents with string metadata.
HITS_TO_DOCUMENTS_SQL = f"""
SELECT query_id, rank,
       {{'page_content': content, 'metadata': MAP {{'id': CAST(id AS VARCHAR), 'pdf_name': pdf_name}}}} AS document,
       score
FROM ({_vector_topk_sql(5, False)})
"""

# Term sets of the offline pair scorer, and their Jaccard overlap.
_TERMS_SQL = "list_distinct(list_transform(regexp_extract_all(coalesce({x}, ''), '[\\p{{L}}\\p{{N}}]+'), lambda t: lower(t)))"
_JACCARD_SQL = (f"CASE WHEN len(list_distinct(list_concat({_TERMS_SQL.format(x='q')}, {_TERMS_SQL.format(x='p')}))) = 0 "
                f"THEN 0.0 ELSE len(list_intersect({_TERMS_SQL.format(x='q')}, {_TERMS_SQL.format(x='p')}))::DOUBLE "
                f"/ len(list_distinct(list_concat({_TERMS_SQL.format(x='q')}, {_TERMS_SQL.format(x='p')}))) END")

RERANK_PASSAGES_SQL = f"""
WITH hits AS ({_vector_topk_sql(5, False)}),
s AS (SELECT h.query_id, h.id, h.rank AS retrieval_rank,
             {_JACCARD_SQL.replace('{q}', 'x').replace('coalesce(q,', 'coalesce(qq.input,').replace('coalesce(p,', 'coalesce(h.content,')} AS rerank_score
      FROM hits h JOIN questions qq USING (query_id))
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, CAST(retrieval_rank AS INTEGER) AS retrieval_rank, rerank_score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY rerank_score DESC, retrieval_rank) AS rank FROM s)
WHERE rank <= 3
"""

_TEXT_TOP10_SQL = SEARCH_BY_TEXT_SQL.replace("WHERE rank <= 4", "WHERE rank <= 10").replace(
    "SELECT query_id, CAST(rank AS INTEGER) AS rank, id, pdf_name, score FROM (",
    "SELECT query_id, CAST(rank AS INTEGER) AS rank, id, pdf_name, content, score FROM (").replace(
    "SELECT q.query_id, i.id, i.pdf_name,", "SELECT q.query_id, i.id, i.pdf_name, i.content,")

RETRIEVE_AND_RERANK_SQL = f"""
WITH hits AS ({_TEXT_TOP10_SQL}),
s AS (SELECT h.query_id, h.content AS page_content, h.pdf_name AS source, h.rank AS retrieval_rank,
             {_JACCARD_SQL.replace('coalesce(q,', 'coalesce(qq.input,').replace('coalesce(p,', 'coalesce(h.content,')} AS rerank_score
      FROM hits h JOIN questions qq USING (query_id))
SELECT query_id, CAST(rank AS INTEGER) AS rank, page_content, source, CAST(retrieval_rank AS INTEGER) AS retrieval_rank,
       rerank_score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY rerank_score DESC, retrieval_rank) AS rank FROM s)
WHERE rank <= 2
"""

RETRIEVE_DOCUMENTS_SQL = f"""
SELECT query_id,
       {{'page_content': content, 'metadata': MAP {{'id': CAST(id AS VARCHAR), 'pdf_name': pdf_name}}}} AS document,
       score
FROM ({_TEXT_TOP10_SQL}) WHERE rank = 1
"""

SEARCH_BY_TEXT_FILTERED_SQL = SEARCH_BY_TEXT_SQL.replace(
    "FROM q CROSS JOIN i)",
    "FROM q CROSS JOIN i JOIN questions qe ON qe.query_id = q.query_id "
    "WHERE NOT coalesce(list_contains(qe.exclude_ids, i.id), false))")
