"""Review jobs against reference SQL on the sf0.01 and odd tables, plus reply-parsing edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docsift.functions import ai
from docsift.plans import reviews as R
from tests.support import assert_same_bag

CASES = [
    (R.dedupe_reviews, R.DEDUPE_REVIEWS_SQL),
    (R.join_reviews_customers, R.JOIN_REVIEWS_CUSTOMERS_SQL),
    (R.ordered_limit, R.ORDERED_LIMIT_SQL),
    (R.assert_rows, R.ASSERT_ROWS_SQL),
    (R.ai_extract, R.AI_EXTRACT_SQL),
    (R.ai_mask, R.AI_MASK_SQL),
    (R.ai_classify, R.AI_CLASSIFY_SQL),
    (R.ai_predicate, R.AI_PREDICATE_SQL),
    (R.annotate_review, R.ANNOTATE_REVIEW_SQL),
    (R.annotate_reviews, R.ANNOTATE_REVIEWS_SQL),
    (R.review_summary, R.REVIEW_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_bag(job(spark, tables), tables, sql)


# Made-up model replies for the test, covering the dirty shapes replies take.
REPLIES = [
    (1, '{"product_name": "Tea", "entity_sentiment": "negative ", "followup": "y", "followup_reason": "Late"}',
     ("Tea", "NEGATIVE", "Y", "Late"), True),
    (2, '```json\n{"product_name": "Tea", "entity_sentiment": "POSITIVE", "followup": "N"}\n```',
     ("Tea", "POSITIVE", "N", None), True),
    (3, '[{"product_name": "Tea"}]', None, False),
    (4, 'Sure! {"product_name": "Tea"}', None, False),
    (5, '{"product_name": "Tea", "entity_sentiment": "POSITIVE"', None, False),
    (6, '{"product_name": "Tea"} and more', None, False),
    (7, None, None, False),
    (8, '{"product_name": null, "entity_sentiment": "MIXED", "followup": "maybe", "followup_reason": 3}',
     (None, None, None, "3"), True),
]


def test_reply_shapes(spark):
    df = spark.createDataFrame([(i, r) for i, r, _, _ in REPLIES], "reply_id long, reply string")
    got = {r.reply_id: r for r in R.with_annotation(df).collect()}
    for i, _, fields, ok in REPLIES:
        row = got[i]
        assert row.ok is ok, i
        if fields is None:
            assert (row.product_name, row.entity_sentiment, row.followup, row.followup_reason) == (None,) * 4
        else:
            assert (row.product_name, row.entity_sentiment, row.followup, row.followup_reason) == fields, i


@pytest.mark.parametrize("reply,expected", [
    ("TRUE", True), ("true.", True), (" yes", True), ("1", True), ("No", False), ("f", False),
    ("I think it is true", None), ("", None), (None, None), ("maybe", None)])
def test_reply_boolean(spark, reply, expected):
    df = spark.createDataFrame([(reply,)], "reply string")
    assert df.select(ai.reply_boolean("reply")).first()[0] is expected


def test_assert_rows_fails_on_a_broken_condition(spark, odd):
    from docsift.sources.tables import read_input

    reviews = read_input(spark, odd, "reviews")
    with pytest.raises(Exception, match="customer_id"):
        R.checked_rows(reviews, F.col("customer_id").isNotNull(), "customer_id IS NOT NULL failed").collect()


def test_salted_join_equals_plain_join(spark, sf001):
    from docsift.operators.joins import salted_join
    from docsift.sources.tables import read_input

    reviews = read_input(spark, sf001, "reviews")
    shoppers = read_input(spark, sf001, "shoppers")
    salted = salted_join(reviews, shoppers, "customer_id", salt_by=["review_id", "loaded_at"],
                         rows_per_task=20, broadcast_rows=10)
    plain = reviews.join(shoppers, "customer_id")
    assert salted.select(*plain.columns).exceptAll(plain).count() == 0
    assert plain.exceptAll(salted.select(*plain.columns)).count() == 0


def test_sql_functions_registered(spark):
    ai.register(spark)
    row = spark.sql("SELECT ai_extract('mail a.b@x.org or 555-1234') AS e, "
                    "ai_mask('mail a.b@x.org or 555-1234') AS m, "
                    "ask_llm_model(NULL) AS n, ai_classify('text', array('a', 'b')) AS c").first()
    assert row.e == {"email": "a.b@x.org", "phone": "555-1234"}
    assert row.m == "mail [MASKED] or [MASKED]"
    assert row.n is None
    assert row.c in (None, "a", "b")


def test_predicate_function_and_create_mode(spark):
    from docsift.session import new_work_dir
    from docsift.sources.tables import publish_table

    ai.register(spark)
    # Made-up reviews for the test.
    df = spark.createDataFrame([("Delivery took three weeks.",), ("Tasty.",), (None,)], "review string")
    got = [r.p for r in df.select(ai.ai_predicate("review", "Does it mention a delivery problem?").alias("p")).collect()]
    assert got == [True, False, None]
    df.createOrReplaceTempView("made_up_reviews")
    rows = spark.sql("SELECT review FROM made_up_reviews "
                     "WHERE ai_predicate(review, 'Does it mention a delivery problem?')").collect()
    assert [r.review for r in rows] == ["Delivery took three weeks."]
    root = new_work_dir(spark, "create-mode")
    publish_table(spark, "docsift_once", spark.range(2), root, mode="errorifexists")
    with pytest.raises(FileExistsError):
        publish_table(spark, "docsift_once", spark.range(2), root, mode="errorifexists")
