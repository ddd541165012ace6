"""Physical-plan properties that keep the jobs scalable: partial top-k, no pair joins,
one parse per reply, narrow shuffles for copy detection."""

from __future__ import annotations

import contextlib
import io


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("simple")
    return out.getvalue()


def test_flagship_uses_partial_top_k_and_no_pair_join(spark, sf001):
    from docsift.plans.retrieval import top_chunks_for_texts
    from docsift.sources.tables import read_input

    docs = read_input(spark, sf001, "documents").select("doc_id", "text")
    bench = read_input(spark, sf001, "benchmark")
    plan = plan_of(top_chunks_for_texts(docs, bench, doc_key="doc_id", text_col="text",
                                        question_key="item_id", question_text="text"))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan
    for pairwise in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert pairwise not in plan
    assert "MapInArrow" in plan


def test_blocked_search_is_an_equi_cogroup(spark):
    from docsift.operators.search import search_top_k

    q = spark.createDataFrame([(1, [1.0, 0.0])], "query_id long, query_vector array<float>")
    i = spark.createDataFrame([(7, [0.5, 0.5])], "id long, embedding array<float>")
    plan = plan_of(search_top_k(q, i, k=3, strategy="blocked"))
    # Whole blocks meet, read from where they are stored; only the hits made from them are exchanged.
    assert "FlatMapCoGroupsInPandas" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("CartesianProduct") == 1 and "embedding" not in plan and "query_vector" not in plan
    hits, blocks = plan.split("CartesianProduct")
    assert "Exchange hashpartitioning(query_id" in hits and "Exchange" not in blocks


def test_large_question_tables_are_searched_in_blocks(spark):
    from pyspark.sql import functions as F

    from docsift.operators.search import search_top_k

    # 41 MB of vectors: no task should hold all of them.
    ones = F.array_repeat(F.lit(1.0).cast("float"), 64)
    q = spark.range(80_000).select(F.col("id").alias("query_id"), ones.alias("query_vector"))
    hits = search_top_k(q, spark.range(3).select("id", ones.alias("embedding")), k=1)
    assert "CartesianProduct" in plan_of(hits)
    assert hits.count() == 80_000 and hits.where("id != 0 or rank != 1").count() == 0


def test_answers_are_not_broadcast(spark, sf001):
    from pyspark.sql import functions as F

    from docsift.operators.joins import once_per_value
    from docsift.sources.tables import read_input

    # By the size of its file the table looks small, but each row gets a long answer.
    parts = read_input(spark, sf001, "part").select("p_partkey", "p_name")
    answered = once_per_value(parts, "p_name", lambda name: F.repeat(name, 100), "answer")
    assert "BroadcastHashJoin" not in plan_of(answered)
    assert answered.where(F.col("answer") == F.repeat("p_name", 100)).count() == parts.where("p_name IS NOT NULL").count()


def test_reply_is_parsed_once_per_row(spark, sf001):
    from docsift.plans.reviews import annotations
    from docsift.sources.tables import read_input

    plan = plan_of(annotations(read_input(spark, sf001, "model_replies")))
    assert plan.count("from_json") == 1
    assert "EqualTo(task,annotate)" in plan            # the task filter reaches the Parquet scan


def test_copy_detection_shuffles_narrow_rows_only(spark, sf001):
    from docsift.plans.maintenance import dedupe_chunk_rows

    plan = plan_of(dedupe_chunk_rows(spark, sf001))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("embedding" not in line for line in exchanges)


def test_current_reviews_aggregate_partially_before_the_shuffle(spark, sf001):
    from docsift.plans.reviews import current_reviews
    from docsift.sources.tables import read_input

    plan = plan_of(current_reviews(read_input(spark, sf001, "reviews")))
    assert "partial_max" in plan
