"""How well retrieval finds the documents that hold a known passage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.operators.joins import small_side
from docsift.plans.retrieval import top_chunks_per_question
from docsift.session import new_work_dir
from docsift.sources.tables import VersionedTable, read_input

#: Words in the sequences on which texts and passages meet.
SEQUENCE = 3


def _sequences(text: Column, skip: int) -> Column:
    """Hashes of all runs of ``SEQUENCE`` words, without the first and last ``skip`` words of the text."""
    def runs(words: Column) -> Column:
        last = F.size(words) - SEQUENCE - skip
        hashes = F.transform(F.sequence(F.lit(skip), last), lambda i: F.xxhash64(*[F.get(words, i + n) for n in range(SEQUENCE)]))
        return F.when(last >= skip, F.array_distinct(hashes))

    # As an item of an array, the text is split once and not again for each run.
    return F.element_at(F.transform(F.array(F.split(text, r"\s+")), runs), 1)


def containing(spark: SparkSession, docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", item_col: str = "item_id") -> DataFrame:
    """``(item, doc)`` for each document whose ``text`` contains a passage's whole ``text``, compared exactly.

    All inner words of a passage are whole words wherever it occurs. So documents and passages
    are joined on a word sequence, for each passage the one that the fewest documents have, and
    only those that meet are compared. Passages too short for a sequence are looked for in every
    text. Null texts contain nothing and are contained in nothing.
    """
    items = passages.where(F.col("text").isNotNull()).select(F.col(item_col).alias("item"), F.col("text").alias("passage"))
    items = items.withColumn("keys", _sequences(F.col("passage"), 1))
    texts = docs.where(F.col("text").isNotNull()).select(F.col(id_col).alias("doc"), "text")
    keys = items.select("item", F.explode("keys").alias("key"))
    sought = small_side(keys.select("key").distinct())
    common = (texts.select(F.explode(_sequences(F.col("text"), 0)).alias("key")).join(sought, "key").groupBy("key")
              .agg(F.count(F.lit(1)).alias("n")))
    rarest = keys.join(common, "key", "left").groupBy("item").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "key"))["key"].alias("key"))
    root = new_work_dir(spark, "containment")
    anchors = VersionedTable(spark, f"{root}/anchors").write(rarest.join(items.select("item", "passage"), "item"))
    met = texts.select("doc", "text", F.explode(_sequences(F.col("text"), 0)).alias("key")).join(small_side(anchors), "key")
    short = small_side(items.where(F.col("keys").isNull()).select("item", "passage"))
    found = met.where(F.contains("text", "passage")).select("item", "doc")
    return found.unionByName(texts.join(short, F.contains("text", "passage")).select("item", "doc"))


def rate(items: DataFrame, relevant: DataFrame, hits: DataFrame) -> DataFrame:
    """Recall and reciprocal rank for each of ``items`` (``query_id``): one row each, also without hits.

    ``relevant`` lists ``(query_id, doc_id)``, ``hits`` adds a ``rank``. Both measures are null where
    nothing is relevant.
    """
    relevant = relevant.distinct()
    wanted = relevant.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_relevant"))
    found = hits.join(relevant, ["query_id", "doc_id"]).groupBy("query_id").agg(
        F.countDistinct("doc_id").alias("n_found"), F.min("rank").alias("best"))
    n_relevant, n_found = F.coalesce("n_relevant", F.lit(0)), F.coalesce("n_found", F.lit(0))
    rated = items.select("query_id").join(wanted, "query_id", "left").join(found, "query_id", "left")
    return rated.select("query_id", n_relevant.alias("n_relevant"), n_found.alias("n_found"),
                        F.when(n_relevant > 0, n_found / n_relevant).alias("recall"),
                        F.when(n_relevant > 0, F.coalesce(1 / F.col("best"), F.lit(0.0))).alias("reciprocal_rank"))


def summary(rated: DataFrame) -> DataFrame:
    """Mean recall and mean reciprocal rank over the items that have a relevant document."""
    return rated.where(F.col("n_relevant") > 0).agg(
        F.count(F.lit(1)).alias("n_items"), F.avg("recall").alias("mean_recall"), F.avg("reciprocal_rank").alias("mean_reciprocal_rank"))


def evaluate_retrieval(spark: SparkSession, tables: str) -> DataFrame:
    """For each benchmark passage, how many documents that contain it are found, and how high; means are saved beside."""
    passages = read_input(spark, tables, "benchmark")
    relevant = containing(spark, read_input(spark, tables, "documents"), passages)
    rated = rate(passages.select(F.col("item_id").alias("query_id")),
                 relevant.select(F.col("item").alias("query_id"), F.col("doc").alias("doc_id")), top_chunks_per_question(spark, tables))
    root = new_work_dir(spark, "retrieval-report")
    saved = VersionedTable(spark, f"{root}/items").write(rated)
    VersionedTable(spark, f"{root}/summary").write(summary(saved))
    return saved


# --------------------------------------------------------------------------- reference SQL (DuckDB)

RELEVANT_DOCUMENTS_SQL = """
SELECT b.item_id AS item, d.doc_id AS doc FROM benchmark b JOIN documents d ON contains(d.text, b.text)
"""
