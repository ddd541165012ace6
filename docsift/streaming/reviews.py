"""Incremental review annotation as loads arrive.

Reviews are read as a stream; every micro-batch keeps, per review id, only deliveries newer
than the one already annotated, annotates just those (joining the model's replies and the
customers), and adds them to the table. Reading takes the newest delivery of each review, and
leaves it out if its customer is unknown. So the result always equals the batch annotation of
all loads received so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docsift.operators.joins import small_side
from docsift.plans.reviews import ANNOTATED_COLS, annotations, current_reviews
from docsift.session import new_work_dir
from docsift.sources.tables import VersionedTable, latest_rows

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_date", T.DateType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("review", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])


#: Deliveries of one review in the order of their age; the columns after the first only break ties.
AGE = ["loaded_at", "review_date", "customer_id", "review"]


def apply_loads(spark: SparkSession, root: str, loads: DataFrame, replies: DataFrame, shoppers: DataFrame) -> None:
    """Annotate the deliveries of ``loads`` newer than the table's and add them."""
    table = VersionedTable(spark, root)
    latest = current_reviews(loads)
    if table.exists():
        seen = table.read().join(small_side(latest.select("review_id")), "review_id", "left_semi")
        seen = seen.groupBy("review_id").agg(F.max(F.struct(*AGE)).alias("_seen"))
        latest = latest.join(seen, "review_id", "left").where(
            F.col("_seen").isNull() | (F.struct(*AGE) > F.col("_seen"))).drop("_seen")
    # Written once, since the replies are chosen by the new ids before they are joined.
    latest = VersionedTable(spark, new_work_dir(spark, "new-reviews")).write(latest)
    if latest.isEmpty():
        return
    ids = small_side(latest.select("review_id"))
    notes = annotations(replies.join(ids, "review_id", "left_semi")).drop("ok", "reply")
    people = shoppers.select("customer_id", "firstname", "lastname", "order_count")
    rows = (latest.join(notes, "review_id", "left")
            .join(people.withColumn("_known", F.lit(True)), "customer_id", "left")
            .withColumn("known_customer", F.coalesce(F.col("_known"), F.lit(False))))
    table.append(rows.select(*ANNOTATED_COLS, "known_customer"))


def start_annotation(spark: SparkSession, loads_folder: str, root: str, checkpoint: str,
                     replies: DataFrame, shoppers: DataFrame) -> StreamingQuery:
    stream = spark.readStream.schema(REVIEW_SCHEMA).parquet(loads_folder)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_loads(spark, root, batch, replies, shoppers)

    return (stream.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def run_annotation(spark: SparkSession, loads_folder: str, root: str, checkpoint: str,
                   replies: DataFrame, shoppers: DataFrame) -> DataFrame:
    query = start_annotation(spark, loads_folder, root, checkpoint, replies, shoppers)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return annotated_rows(spark, root)


def annotated_rows(spark: SparkSession, root: str) -> DataFrame:
    """The annotated table: the newest delivery of every review with a known customer."""
    latest = latest_rows(VersionedTable(spark, root).read(), "review_id", AGE)
    return latest.where("known_customer").select(*ANNOTATED_COLS)
