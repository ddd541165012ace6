"""Model-call contracts checked with recording fakes: request sizes, distinct texts, nulls, retries."""

from __future__ import annotations

import json
import os
import threading
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F

from docsift.models import HashingEmbedder, register_chat_model, register_embedder
from docsift.operators.inference import TransientModelError, complete_prompts
from docsift.operators.prompts import chat_messages


@dataclass
class RecordingEmbedder:
    """A fake embedder for the test: logs every request to a file, returns (length, 1, 0, 0)."""

    log_dir: str
    dim: int = 4
    name: str = "recording"

    def open(self):
        return self

    def embed(self, texts):
        with open(os.path.join(self.log_dir, f"{os.getpid()}-{uuid.uuid4().hex}.json"), "w") as f:
            json.dump(texts, f)
        return [np.asarray([len(t), 1, 0, 0], dtype=np.float32) for t in texts]


@dataclass
class FlakyChat:
    """A fake chat model for the test: each request fails once with a transient error, then answers."""

    log_dir: str
    name: str = "flaky"

    def open(self):
        return self

    def complete(self, request):
        prompt = request["messages"][-1]["content"]
        marker = os.path.join(self.log_dir, uuid.uuid5(uuid.NAMESPACE_URL, prompt).hex)
        if not os.path.exists(marker):
            open(marker, "w").close()
            raise TransientModelError("rate limited")
        return "ok: " + prompt


@dataclass
class BrokenChat:
    """A fake chat model for the test that always fails permanently."""

    name: str = "broken"

    def open(self):
        return self

    def complete(self, request):
        raise ValueError("model rejected the request")


def _requests(log_dir):
    out = []
    for name in os.listdir(log_dir):
        with open(os.path.join(log_dir, name)) as f:
            out.append(json.load(f))
    return out


def test_embedding_requests(spark, tmp_path):
    from docsift.operators.embedding import embed_texts

    register_embedder("recording", RecordingEmbedder(str(tmp_path)))
    # Made-up texts for the test: 400 rows, 170 distinct texts, some nulls.
    rows = [(i, None if i % 37 == 0 else f"text {i % 170}") for i in range(400)]
    df = spark.createDataFrame(rows, "id long, t string").repartition(3)
    out = {r.id: r.v for r in embed_texts(df, "t", "v", model="recording", distinct_texts=True).collect()}
    sent = _requests(str(tmp_path))
    assert all(1 <= len(req) <= 150 for req in sent)
    flat = [t for req in sent for t in req]
    assert None not in flat
    assert sorted(flat) == sorted({t for _, t in rows if t is not None})   # each distinct text once
    for i, t in rows:
        assert (out[i] is None) if t is None else (list(out[i]) == [len(t), 1, 0, 0])


def test_chat_retries_and_errors(spark, tmp_path):
    register_chat_model("flaky", FlakyChat(str(tmp_path)))
    register_chat_model("broken", BrokenChat())
    df = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "p string").withColumn(
        "m", chat_messages(F.col("p")))
    flaky = {(r.p, r.reply, r.error) for r in complete_prompts(df, "m", model="flaky").collect()}
    assert flaky == {("a", "ok: a", None), ("b", "ok: b", None), (None, None, None)}
    broken = complete_prompts(df, "m", model="broken").collect()
    assert all(r.reply is None for r in broken)
    assert {r.p for r in broken if r.error} == {"a", "b"}
    assert all(r.error is None for r in broken if r.p is None)


def test_model_functions_retry_and_find_registered_models(spark, tmp_path):
    from docsift.functions import ai

    register_chat_model("flaky-functions", FlakyChat(str(tmp_path)))
    df = spark.createDataFrame([("a",), (None,)], "p string")
    assert [r[0] for r in df.select(ai.ai_query("flaky-functions", "p")).collect()] == ["ok: a", None]
    fixed = df.select(ai.ai_fix_grammar("p", "flaky-functions")).collect()
    assert fixed[0][0].startswith("ok: ") and fixed[1][0] is None


class SlowChat:
    """A made-up model that answers only when several requests are open at the same time."""

    def open(self):
        self.waiting = threading.Barrier(4)
        return self

    def complete(self, request):
        self.waiting.wait(timeout=20)
        return " Positive. " if "sentiment" in request["messages"][0]["content"] else request["messages"][0]["content"]


def test_model_functions_send_several_requests_at_a_time(spark):
    from docsift.functions import ai

    register_chat_model("slow", SlowChat())
    # Made-up texts for the test: four distinct ones, repeated, and nulls.
    texts = [None if i % 5 == 4 else f"text {i % 5}" for i in range(20)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string").coalesce(1)
    asked = {r.i: (r.a, r.b) for r in df.select("i", ai.ai_query("slow", "t").alias("a"),
                                                ai.ai_analyze_sentiment("t", "slow").alias("b")).collect()}
    assert asked == {i: (t, t and "positive") for i, t in enumerate(texts)}


def test_ai_query_chooses_the_model_of_each_row(spark):
    from docsift.functions import ai

    register_chat_model("upper", CaseChat(str.upper))
    register_chat_model("title", CaseChat(str.title))
    df = spark.createDataFrame([("upper", "ab"), ("title", "ab"), (None, "ab"), ("upper", None)], "m string, t string").coalesce(1)
    assert [r[0] for r in df.select(ai.ai_query(F.col("m"), "t")).collect()] == ["AB", "Ab", None, None]


class CaseChat:
    """A made-up model that repeats the request in another case."""

    def __init__(self, change):
        self.change = change

    def open(self):
        return self

    def complete(self, request):
        return self.change(request["messages"][0]["content"])


def test_made_up_customers_follow_the_customer_table(spark, tmp_path):
    from docsift.plans.generation import customer_requests, generate_fake_customers

    # Made-up customers for the test, with a repeated and a null key.
    rows = [(k, f"S{i}", i) for i, k in enumerate([5, 3, 3, None, 9, 1, 7])]
    customers = spark.createDataFrame(rows, "c_custkey long, c_mktsegment string, c_nationkey int")
    asked = customer_requests(customers, 3, str(tmp_path / "numbered")).orderBy("first_id").collect()
    assert [(r.first_id, r.last_id) for r in asked] == [(1, 3), (4, 6), (7, 7)]
    assert "1: buys s3, nation 3; 2: buys s5, nation 5; 3: buys s" in asked[0].prompt
    assert "7: buys s4, nation 4." in asked[2].prompt
    customers.write.parquet(str(tmp_path / "customer.parquet"))
    made = generate_fake_customers(spark, str(tmp_path), per_request=3).collect()
    assert sorted(r.customer_id for r in made) == list(range(1, 8))
    assert all(r.firstname and r.lastname and 0 <= r.order_count < 200 for r in made)


def test_embedder_remembers_a_bounded_number_of_terms():
    embedder = HashingEmbedder()
    text = " ".join(f"term{i}" for i in range(150_000))  # made up for the test
    first = embedder.embed_one(text)
    assert len(embedder._cache) < 100_000
    assert np.array_equal(embedder.embed_one(text), first)
