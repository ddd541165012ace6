"""Keeping a chunk table in step with a document folder whose files come, change and go.

The table lies in parts, one for each refresh, and a list of files says in which part the
chunks of each file are. A refresh reads all files to compare their digests, but parses and
embeds only new and changed ones and writes only their chunks; chunks of changed and deleted
files drop out because the list no longer points at them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.models import DEFAULT_EMBEDDER
from docsift.operators import documents as D
from docsift.operators.joins import small_side
from docsift.plans.documents import CHUNK_TABLE_SCHEMA, corpus_chunks, parse_files
from docsift.sources.tables import VersionedTable

FILE_LIST = "path string, digest string, part string, error string"


class ChunkCorpus:
    """A chunk table under ``root`` that follows a folder of PDF files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.list = VersionedTable(spark, f"{self.root}/files")

    def files(self) -> DataFrame:
        """``path, digest, part, error`` of every file at the last refresh; ``error`` says why one has no text."""
        return self.list.read() if self.list.exists() else self.spark.createDataFrame([], FILE_LIST)

    def failed(self) -> DataFrame:
        """The files that could not be parsed, with the reason."""
        return self.files().where(F.col("error").isNotNull()).select("path", "error")

    def chunks(self) -> DataFrame:
        """The current chunks: ``id, pdf_name, chunk_idx, content, embedding``."""
        if not self.list.exists():
            return self.spark.createDataFrame([], CHUNK_TABLE_SCHEMA)
        schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in CHUNK_TABLE_SCHEMA)}, part string"
        live = small_side(self.files().select(F.col("path").alias("pdf_name"), "part"))
        written = self.spark.read.schema(schema).parquet(f"{self.root}/chunks")
        return written.join(live, ["pdf_name", "part"], "left_semi").select(*CHUNK_TABLE_SCHEMA.names)

    def refresh(self, files: DataFrame, model: str = DEFAULT_EMBEDDER) -> dict:
        """Follow the folder's present ``files`` (``path, content``); returns how many were new, changed and deleted.

        Files are compared by path and SHA-256 of their bytes. Chunks of unchanged files keep
        their ids; new ids lie above all that were ever given. The new file list is published
        last, so readers see the old or the new table, and a refresh that was stopped can be
        repeated. Without any change nothing is written.
        """
        known = self.files()
        now = D.pdf_files(files).select("path", F.sha2("content", 256).alias("digest"))
        before = known.select("path", F.col("digest").alias("before"))
        compared = now.join(before, "path", "full_outer").where(~F.col("digest").eqNullSafe(F.col("before")))
        part = uuid.uuid4().hex[:12]
        changes = VersionedTable(self.spark, f"{self.root}/changes/{part}").write(compared)
        kind = F.when(F.col("before").isNull(), "new").when(F.col("digest").isNull(), "deleted").otherwise("changed")
        counts = {"new": 0, "changed": 0, "deleted": 0} | {r["kind"]: r["count"] for r in changes.groupBy(kind.alias("kind")).count().collect()}
        if self.list.exists() and not any(counts.values()):
            return counts

        touched = changes.where(F.col("digest").isNotNull()).select("path", "digest")
        parsed = VersionedTable(self.spark, f"{self.root}/parsed/{part}").write(
            parse_files(files.join(small_side(touched.select("path")), "path", "left_semi")))
        top = self.list.props().get("top_id", 0)
        fresh = D.next_ids(corpus_chunks(parsed, model).withColumn("id", F.lit(None).cast("bigint")), "id", top)
        target = f"{self.root}/chunks/part={part}"
        fresh.select(*CHUNK_TABLE_SCHEMA.names).write.parquet(target)
        top = self.spark.read.schema(CHUNK_TABLE_SCHEMA).parquet(target).agg(F.max("id")).first()[0] or top

        kept = known.join(small_side(changes.select("path")), "path", "left_anti")
        read = touched.join(parsed.select("path", "error"), "path").select("path", "digest", F.lit(part).alias("part"), "error")
        self.list.write(kept.unionByName(read), props={"top_id": top, "counts": counts})
        return counts
