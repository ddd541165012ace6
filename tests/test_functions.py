"""Laws of the similarity function and of the parsed-document similarity job."""

from __future__ import annotations

import pytest

from docsift.functions import ai


def test_similarity_laws(spark):
    # Made-up text pairs for the test.
    pairs = [("Fresh bread, great price!", "great PRICE; fresh bread"), ("alpha beta", "gamma delta"),
             ("Same words here.", "Same words here."), (None, "x"), ("...", "words"), ("one two", "two three")]
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select(ai.ai_similarity("a", "b").alias("ab"), ai.ai_similarity("b", "a").alias("ba")).collect()
    for (a, b), r in zip(pairs, rows):
        assert r.ab == pytest.approx(r.ba) if r.ab is not None else r.ba is None
    assert rows[0].ab == pytest.approx(1.0) and rows[2].ab == pytest.approx(1.0)
    assert rows[3].ab is None and rows[4].ab is None
    assert -1.0 <= rows[5].ab <= 1.0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_similarity_job_matches_function(spark, request, which):
    from pyspark.sql import functions as F

    from docsift.plans.documents import ai_similarity
    from docsift.sources.tables import read_input

    tables = request.getfixturevalue(which)
    docs = read_input(spark, tables, "parsed_docs")
    first = F.try_element_at(F.filter("pages", lambda p: p["page_number"] == 1), F.lit(1))["text"]
    want = sorted((r.filename, None if r.s is None else round(r.s, 9)) for r in
                  docs.select("filename", ai.ai_similarity(F.col("title"), first).alias("s")).collect())
    got = sorted((r.filename, None if r.similarity is None else round(r.similarity, 9))
                 for r in ai_similarity(spark, tables).collect())
    assert got == want
