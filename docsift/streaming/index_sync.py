"""Triggered index synchronisation from a change-feed stream.

The index is kept as the rows of its source snapshot (version 0) and the changes since. Every
micro-batch adds the winning change of each of its ids, and reading takes the latest row for
each id, unless that is a delete. A change delivered twice, an older change arriving after a
newer one, or a batch replayed after a restart therefore changes nothing, and changes of one id
apply in version order whichever run they arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docsift.operators.index import latest_changes
from docsift.sources.tables import VersionedTable, latest_rows

PAYLOAD = ["pdf_name", "content", "embedding"]
COLUMNS = ["id", "commit_version", "change_type", *PAYLOAD]


def seed_index(spark: SparkSession, root: str, source: DataFrame) -> None:
    """Start the index from a source snapshot (every row at version 0), unless it has rows already."""
    table = VersionedTable(spark, root)
    if not table.exists():
        table.append(source.select("id", F.lit(0).cast("bigint").alias("commit_version"), F.lit("insert").alias("change_type"),
                                   *PAYLOAD))


def apply_batch(spark: SparkSession, root: str, changes: DataFrame) -> None:
    """Add the winning change of each id; the cost is that of the batch, whatever the size of the index."""
    VersionedTable(spark, root).append(latest_changes(changes.select(*COLUMNS)).select(*COLUMNS))


CHANGE_SCHEMA = T.StructType([
    T.StructField("commit_version", T.LongType()),
    T.StructField("commit_ts", T.TimestampNTZType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("pdf_name", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])


def start_sync(spark: SparkSession, feed: str, root: str, checkpoint: str,
               schema: T.StructType = CHANGE_SCHEMA) -> StreamingQuery:
    """A triggered run applying every available change file under ``feed``, then stopping."""
    stream = spark.readStream.schema(schema).parquet(feed)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, root, batch)

    return (stream.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def run_sync(spark: SparkSession, feed: str, root: str, checkpoint: str) -> DataFrame:
    query = start_sync(spark, feed, root, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return synced_index(spark, root)


def changed_rows(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([CHANGE_SCHEMA[c] for c in COLUMNS])
    return VersionedTable(spark, root).read(schema)


def applied_version(spark: SparkSession, root: str) -> int | None:
    """The highest commit version that the index has taken in (0: only its snapshot)."""
    return changed_rows(spark, root).agg(F.max("commit_version")).first()[0]


def synced_index(spark: SparkSession, root: str) -> DataFrame:
    """The index rows after all applied changes: ``id, pdf_name, content, embedding, version``."""
    latest = latest_rows(changed_rows(spark, root), "id", ["commit_version"])
    return latest.where(F.col("change_type") != "delete").select("id", *PAYLOAD, F.col("commit_version").alias("version"))
