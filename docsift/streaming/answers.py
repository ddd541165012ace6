"""Answering questions as they arrive, each one once.

Questions come as Parquet files in a folder. Each triggered run takes what is there, retrieves
passages from a published text index, asks the model and appends the answers. The answer table
itself says which questions are done: a question delivered again, or read again after a
restart, is dropped before anything is retrieved for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docsift.operators.index import VectorIndex
from docsift.operators.joins import small_side
from docsift.plans.prompting import CONTEXT, ask, with_context
from docsift.session import new_work_dir

ANSWERS = f"query_id bigint, input string, context {CONTEXT}, prompt string, answer string"


def answered(spark: SparkSession, root: str) -> DataFrame:
    """All answers so far."""
    return spark.read.schema(ANSWERS).parquet(f"{root.rstrip('/')}/answers")


def start_answers(spark: SparkSession, folder: str, questions: T.StructType, root: str, checkpoint: str, index: VectorIndex,
                  template: dict, model: str | None = None) -> StreamingQuery:
    """Start a triggered run that answers all new questions of ``folder``, then stops.

    ``template`` has the wording (``template``) and ``system_prompt``. ``model`` may name the embedding
    model of the questions; any but the index's own is an error.
    """
    index.check_model(model or index.spec.model)
    target = f"{root.rstrip('/')}/answers"
    spark.createDataFrame([], ANSWERS).write.mode("append").parquet(target)
    stream = spark.readStream.schema(questions).option("recursiveFileLookup", "true").parquet(folder)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        asked = batch.select("query_id", "input", "exclude_ids").dropDuplicates(["query_id"])
        done = answered(spark, root).select("query_id").join(small_side(asked.select("query_id")), "query_id", "left_semi")
        work = new_work_dir(spark, "new-questions")
        asked.join(done, "query_id", "left_anti").write.parquet(work)
        new = spark.read.schema(asked.schema).parquet(work)
        if new.isEmpty():
            return
        rows = ask(with_context(spark, new, index, template["template"]), "prompt", template["system_prompt"], out_col="answer",
                   max_tokens=300)
        rows.select("query_id", "input", "context", "prompt", "answer").write.mode("append").parquet(target)

    return (stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_answers(spark: SparkSession, folder: str, questions: T.StructType, root: str, checkpoint: str, index: VectorIndex,
                template: dict, model: str | None = None) -> DataFrame:
    """One triggered run to completion; returns all answers afterwards."""
    query = start_answers(spark, folder, questions, root, checkpoint, index, template, model)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return answered(spark, root)
