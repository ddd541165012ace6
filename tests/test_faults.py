"""Odd inputs that must not stop a job or pass a check: made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from docsift.functions.ai import is_one_json_object
from docsift.operators.web import decode_utf8
from docsift.plans.search import index_precomputed_vectors


def test_invalid_bytes_become_replacement_characters(spark):
    pages = spark.createDataFrame([(bytearray(b"ok \xff <a>"),), (None,)], "body binary")
    assert [r[0] for r in pages.select(decode_utf8(F.col("body"))).collect()] == ["ok � <a>", None]


def test_text_after_a_json_object_is_not_one_object(spark):
    replies = ['{"a":"x"}', '{"a":"x"}] trailing', '{"a":"x"} {"b":1}', '[{"a":1}]', None]
    rows = spark.createDataFrame([(r,) for r in replies], "reply string")
    assert [r[0] for r in rows.select(is_one_json_object(F.col("reply"))).collect()] == [True, False, False, False, False]


def test_an_empty_vector_table_gives_an_empty_index(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/chunk_vectors.parquet").limit(0).write.parquet(f"{tmp_path}/chunk_vectors.parquet")
    assert index_precomputed_vectors(spark, str(tmp_path)).count() == 0


def test_a_negative_zero_is_no_change(spark):
    from docsift.operators.index import snapshot_changes

    schema = "id long, content string, embedding array<float>"
    old = spark.createDataFrame([(1, "a", [0.0, 1.0]), (2, "b", [1.0])], schema)
    new = spark.createDataFrame([(1, "a", [-0.0, 1.0]), (2, "b", [2.0])], schema)
    assert [tuple(r) for r in snapshot_changes(old, new).collect()] == [(2, "update", False)]
