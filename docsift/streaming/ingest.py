"""Incremental intake of newly arrived PDF files into the chunk table.

The folder is read as a ``binaryFile`` stream; each micro-batch is parsed, split into
sentence chunks, embedded and appended with new identity ids. The stream's checkpoint
records which files were taken in, so a restart reads only new files; the append skips
chunks already present, so a replayed micro-batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docsift.models import DEFAULT_EMBEDDER
from docsift.plans.documents import CHUNK_TABLE_SCHEMA, append_new_chunks, corpus_chunks, parse_files
from docsift.session import new_work_dir
from docsift.sources.files import BINARY_FILE, case_insensitive_glob, path_below
from docsift.sources.tables import VersionedTable


def file_stream(spark: SparkSession, folder: str, ext: str = ".pdf", max_files: int | None = None) -> DataFrame:
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", case_insensitive_glob(ext)))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(folder)


def start_ingest(spark: SparkSession, folder: str, table_root: str, checkpoint: str, *,
                 name_root: str | None = None, model: str = DEFAULT_EMBEDDER,
                 max_files: int | None = None) -> StreamingQuery:
    """Start a triggered run that takes in every available file, then stops.

    ``name_root`` replaces ``folder`` in the stored ``pdf_name`` (the file's logical location,
    e.g. where the folder is mirrored from).
    """
    stream = file_stream(spark, folder, max_files=max_files)
    path = F.col("path")
    if name_root is not None:
        path = F.concat(F.lit(name_root.rstrip("/") + "/"), path_below(F.col("path"), folder))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.select(path.alias("path"), "content")
        # Written once: the failures, the new chunks and their ids all start from the parsed files.
        parsed = VersionedTable(spark, new_work_dir(spark, "parsed-files")).write(parse_files(files))
        VersionedTable(spark, f"{table_root}/_failed_files").append(
            parsed.where(~F.col("ok")).select("path", "error", F.lit(batch_id).alias("batch_id")))
        append_new_chunks(VersionedTable(spark, f"{table_root}/chunks"), corpus_chunks(parsed, model))

    return (stream.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def run_ingest(spark: SparkSession, folder: str, table_root: str, checkpoint: str, **kwargs) -> DataFrame:
    """One triggered run to completion; returns the chunk table afterwards."""
    query = start_ingest(spark, folder, table_root, checkpoint, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return VersionedTable(spark, f"{table_root}/chunks").read(CHUNK_TABLE_SCHEMA)
