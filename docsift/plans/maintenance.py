"""Keeping the chunk table and its vector index up to date.

* :func:`sync_from_feed` applies a change feed by key (largest commit version wins).
* :func:`sync_vector_index` brings an index in line with its current source by comparing
  row digests, so only changed rows are validated (and, for text indexes, re-embedded).
* :func:`ensure_vector_index` builds, keeps, syncs, rebuilds or refuses, as asked.
* :func:`upsert` appends a batch so that re-running it leaves no duplicates.

New versions are written first and published last; older versions stay on storage until
a retention job removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.operators import index as ix
from docsift.operators.documents import next_ids
from docsift.operators.joins import small_side
from docsift.plans.search import PAYLOAD, VECTOR_SPEC, build_text_index, build_vector_index
from docsift.session import new_work_dir
from docsift.sources.tables import VersionedTable, latest_rows, read_input

CHUNK_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("pdf_name", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])
COLS = [f.name for f in CHUNK_SCHEMA.fields]


# --------------------------------------------------------------------------- change feeds


def change_counts(base: DataFrame, winners: DataFrame, key: str = "id") -> dict:
    """How many winning changes insert, update or delete rows of ``base`` (bounded side only)."""
    known = base.select(key).join(small_side(winners.select(key)), key, "left_semi").withColumn("_known", F.lit(True))
    kinds = winners.join(known, key, "left").select(
        F.when(F.col("change_type") == "delete", F.when(F.col("_known"), "deleted").otherwise("ignored_delete"))
        .when(F.col("_known"), "updated").otherwise("inserted").alias("kind"))
    return {r["kind"]: r["count"] for r in kinds.groupBy("kind").count().collect()}


def sync_from_feed(spark: SparkSession, table: VersionedTable, changes: DataFrame, key: str = "id") -> DataFrame:
    """Apply a change feed to a keyed table and publish the result as a new version.

    Identical change rows count once; per key the largest ``commit_version`` wins; a delete
    of an unknown key does nothing. Changed vectors are validated again and the counts of
    inserted, updated, deleted and invalid rows are recorded with the new version.
    """
    base, parts = table.read(), table.parts()
    winners = ix.latest_changes(changes.select(key, "commit_version", "change_type", *[c for c in COLS if c != key]), key)
    # The feed is read once; the counts, the check and the new version all start from its winners.
    winners = VersionedTable(spark, f"{table.root}/_winners-{uuid.uuid4().hex[:8]}").write(winners)
    base_version = F.col("version") if "version" in base.columns else F.lit(0).cast("bigint")
    synced = ix.apply_changes(base, winners, key=key, payload=[c for c in COLS if c != key],
                              base_version=base_version)
    counts = change_counts(base, winners, key)
    upserts = winners.where(F.col("change_type") != "delete")
    invalid = ix.validate_vectors(upserts.select(*COLS), key).where(F.col("reason").isNotNull()).count()
    top = winners.agg(F.max("commit_version")).first()[0]
    props = {"applied_version": int(top or 0), "counts": {**counts, "invalid_vectors": invalid, "re_embedded": 0}}
    return table.write(synced.select(*COLS, "version"), props=props, read_from=parts)


def start_table(spark: SparkSession, root: str, source: DataFrame, with_version: bool = True) -> VersionedTable:
    """A new versioned table holding ``source`` (version 0 for every row)."""
    table = VersionedTable(spark, root)
    rows = source.select(*COLS)
    if with_version:
        rows = rows.withColumn("version", F.lit(0).cast("bigint"))
    table.write(rows)
    return table


def synced_chunks(spark: SparkSession, tables: str) -> DataFrame:
    table = start_table(spark, new_work_dir(spark, "chunk-sync"), read_input(spark, tables, "chunk_vectors"))
    return sync_from_feed(spark, table, read_input(spark, tables, "index_changes"))


# --------------------------------------------------------------------------- index sync


def sync_vector_index(index: ix.VectorIndex, source: DataFrame) -> DataFrame:
    """Bring ``index`` in line with ``source`` and publish it as a new version.

    Digests of ``(id, payload, vector)`` are compared on narrow rows; unchanged index rows
    are carried over untouched, changed and new source rows are validated, deleted keys
    dropped. The result equals a rebuild from ``source``.
    """
    spec = index.spec
    checked = ix.validate_vectors(source.select(*COLS), spec.key, spec.vector, spec.dimension)
    good = checked.where(F.col("reason").isNull()).select(*COLS)
    current = index.read()
    digest_cols = [c for c in COLS if c != spec.key]
    old = current.select(spec.key, ix.row_digest(current, digest_cols).alias("_old"))
    new = good.select(spec.key, ix.row_digest(good, digest_cols).alias("_new"))
    diff = VersionedTable(index.spark, f"{index.table.root}/_diff-{uuid.uuid4().hex[:8]}").write(
        old.join(new, spec.key, "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new"))))
    touched = small_side(diff.select(spec.key))
    kept = current.join(touched, spec.key, "left_anti")
    fresh = ix.index_rows(good.join(touched, spec.key, "left_semi"), spec, PAYLOAD)
    counts = {r["k"]: r["count"] for r in diff.select(
        F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted")
        .otherwise("updated").alias("k")).groupBy("k").count().collect()}
    rows = kept.select(*COLS, "norm").unionByName(fresh.select(*COLS, "norm"))
    return index.publish(rows, spec, {"counts": counts})


def sync_text_index(index: ix.VectorIndex, source: DataFrame) -> DataFrame:
    """Bring a text index in line with ``source`` (``id, pdf_name, content``), embedding only changed text.

    Rows whose ``(pdf_name, content)`` digest is unchanged are carried over; a metadata-only
    edit keeps its stored embedding; only inserted rows and rows whose text changed are sent
    to the model (each distinct text once). Rows without usable text leave the index. The
    counts, including how many rows were embedded again, are recorded with the new version.
    """
    spec = index.spec
    current = index.read()
    src = source.select("id", "pdf_name", "content")
    old = current.select("id", ix.row_digest(current, ["pdf_name", "content"]).alias("_old"),
                         ix.row_digest(current, ["content"]).alias("_old_text"))
    new = src.select("id", ix.row_digest(src, ["pdf_name", "content"]).alias("_new"),
                     ix.row_digest(src, ["content"]).alias("_new_text"))
    diff = VersionedTable(index.spark, f"{index.table.root}/_diff-{uuid.uuid4().hex[:8]}").write(
        old.join(new, "id", "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new"))))
    touched = small_side(diff.select("id", (F.col("_old_text").eqNullSafe(F.col("_new_text"))).alias("_same_text")))
    kept = current.join(touched, "id", "left_anti")
    changed = src.join(touched, "id")
    reuse = (changed.where("_same_text").join(current.select("id", "embedding", "norm"), "id")
             .select("id", "pdf_name", "content", "embedding", "norm"))
    fresh, _left_out = ix.build_from_text(changed.where(~F.col("_same_text")).drop("_same_text"),
                                          "content", spec.model, spec.dimension, "id", ["pdf_name"])
    fresh = VersionedTable(index.spark, f"{index.table.root}/_embedded-{uuid.uuid4().hex[:8]}").write(
        fresh.select("id", "pdf_name", "content", "embedding", "norm"))
    kinds = diff.select(F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted")
                        .otherwise("updated").alias("k")).groupBy("k").count().collect()
    counts = {r["k"]: r["count"] for r in kinds}
    counts["re_embedded"] = fresh.count()
    rows = kept.select(*COLS, "norm").unionByName(reuse).unionByName(fresh)
    return index.publish(rows, spec, {"counts": counts})


def ensure_vector_index(spark: SparkSession, root: str, source: DataFrame, if_exists: str = "sync",
                        spec: ix.IndexSpec = VECTOR_SPEC) -> DataFrame:
    """Build the index when absent; otherwise keep, sync, rebuild or fail as ``if_exists`` says.

    Existence is one check on the index table. A rebuild writes the new version before the
    old one stops being current.
    """
    if if_exists not in ("sync", "rebuild", "keep", "error"):
        raise ValueError("if_exists is one of sync, rebuild, keep, error")
    index = ix.VectorIndex(spark, root)
    if index.exists() and if_exists == "error":
        raise FileExistsError(f"index {root} already exists")
    if index.exists() and if_exists == "keep":
        return index.read()
    if index.exists() and if_exists == "sync":
        return sync_vector_index(index, source)
    # Absent, or rebuild: the new version is written before it replaces the old one.
    return build_vector_index(spark, source.select(*COLS), root, spec).read()


# --------------------------------------------------------------------------- keyed tables


def upsert(table: VersionedTable, batch: DataFrame, key: str = "id", schema: T.StructType = CHUNK_SCHEMA) -> DataFrame:
    """Add ``batch`` to a table of ``schema`` and return its rows, the newest for each ``key``.

    Rows whose key is already present are replaced by the batch's values; re-running the
    same batch leaves the result unchanged. Within the batch one row per key is kept. Only the
    batch is written, with the time at which it came, and reading picks the newest rows.
    """
    table.append(batch.select(*schema.names, F.lit(time.time_ns()).alias("_written")))
    rows = table.read(T.StructType([*schema.fields, T.StructField("_written", T.LongType())]))
    return latest_rows(rows, key, ["_written"]).select(*schema.names)


def append_with_identity(table: VersionedTable, rows: DataFrame, key: str = "id") -> DataFrame:
    """Append ``rows``; rows with a null ``key`` get new ids above every existing and supplied id.

    Returns the appended rows with their final ids.
    """
    top_existing = table.read().agg(F.max(key)).first()[0]
    top_supplied = rows.agg(F.max(key)).first()[0]
    floor = max(int(top_existing or 0), int(top_supplied or 0))
    return table.append(next_ids(rows, key, floor))


def union_batches(batches: list[DataFrame], columns: list[str]) -> DataFrame:
    """Bag union by column name; a batch lacking any of ``columns`` is refused."""
    for i, b in enumerate(batches):
        missing = [c for c in columns if c not in b.columns]
        if missing:
            raise ValueError(f"batch {i} lacks columns {missing}")
    out = batches[0].select(*columns)
    for b in batches[1:]:
        out = out.unionByName(b.select(*columns), allowMissingColumns=False)
    return out


def add_column_version(table: VersionedTable, name: str, expr) -> DataFrame:
    """Write a new version of ``table`` with an added column; readers switch when it is published."""
    parts = table.parts()
    return table.write(table.read().withColumn(name, expr), read_from=parts)


def adopt_input(spark: SparkSession, root: str, path: str) -> VersionedTable:
    """A versioned table whose first version is an existing Parquet dataset (nothing is copied)."""
    table = VersionedTable(spark, root)
    table.publish_folder(path, spark.read.parquet(path).schema)
    return table


# --------------------------------------------------------------------------- registered jobs


def sync_index_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The chunk table brought up to date with the whole change feed, with the version that set each row."""
    return synced_chunks(spark, tables).select(*COLS, "version")


def sync_text_index_job(spark: SparkSession, tables: str) -> DataFrame:
    """The text index of the chunk table brought up to date with the change feed, re-embedding only changed text."""
    index = build_text_index(spark, read_input(spark, tables, "chunk_vectors"))
    source = synced_chunks(spark, tables).select("id", "pdf_name", "content")
    return sync_text_index(index, source).select(*COLS, "norm")


def table_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Insert, update and delete rows between the chunk table and its synced version."""
    old = read_input(spark, tables, "chunk_vectors").select(*COLS)
    new = synced_chunks(spark, tables).select(*COLS)
    return ix.snapshot_changes(old, new, "id", [c for c in COLS if c != "id"], "content")


def dedupe_chunk_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Chunk rows copied under new ids removed, keeping the first id of each copy set."""
    chunks = read_input(spark, tables, "chunk_vectors").select(*COLS)
    return ix.dedupe_copies(chunks, "id", ["pdf_name", "content", "embedding"]).select(*COLS)


def union_chunk_batches(spark: SparkSession, tables: str) -> DataFrame:
    """The chunk table and the inserted change rows combined by column name, every row kept."""
    first = read_input(spark, tables, "chunk_vectors")
    second = read_input(spark, tables, "index_changes").where(F.col("change_type") == "insert").select(
        "embedding", "content", "pdf_name", "id")
    return union_batches([first, second], COLS)


def append_table_once(spark: SparkSession, tables: str) -> DataFrame:
    """The chunk batch upserted twice into a typed table: each row is there exactly once."""
    table = VersionedTable(spark, new_work_dir(spark, "chunk-table"))
    batch = read_input(spark, tables, "chunk_vectors")
    upsert(table, batch)
    return upsert(table, batch)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

SYNC_INDEX_BATCH_SQL = """
WITH c AS (SELECT DISTINCT * FROM index_changes),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY commit_version DESC) = 1)
SELECT id, pdf_name, content, embedding, CAST(0 AS BIGINT) AS version FROM chunk_vectors
WHERE id NOT IN (SELECT id FROM w)
UNION ALL
SELECT id, pdf_name, content, embedding, commit_version AS version FROM w WHERE change_type <> 'delete'
"""

TABLE_CHANGES_SQL = f"""
WITH n AS ({SYNC_INDEX_BATCH_SQL})
SELECT coalesce(o.id, n.id) AS id,
  CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
  CASE WHEN o.id IS NULL THEN true WHEN n.id IS NULL THEN false
       ELSE o.content IS DISTINCT FROM n.content END AS content_changed
FROM chunk_vectors o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.pdf_name IS DISTINCT FROM n.pdf_name
   OR o.content IS DISTINCT FROM n.content OR o.embedding IS DISTINCT FROM n.embedding
"""

DEDUPE_CHUNK_ROWS_SQL = """
SELECT min(id) AS id, pdf_name, content, embedding FROM chunk_vectors GROUP BY pdf_name, content, embedding
"""

UNION_CHUNK_BATCHES_SQL = """
SELECT id, pdf_name, content, embedding FROM chunk_vectors
UNION ALL
SELECT id, pdf_name, content, embedding FROM index_changes WHERE change_type = 'insert'
"""

APPEND_TABLE_ONCE_SQL = "SELECT id, pdf_name, content, embedding FROM chunk_vectors"
