"""Reranking retrieved passages with a pair-scoring model.

The scorer (a cross-encoder in production, :class:`~docsift.models.JaccardScorer` offline)
is opened once per task and scores ``(query, passage)`` pairs in Arrow batches. The
best ``k`` per query are then chosen with a ``row_number`` window, ties going to the
better retrieval rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.models import JaccardScorer

_SCORERS = {"jaccard": JaccardScorer()}


def register_scorer(name: str, backend) -> None:
    """Make a pair scorer (``open()`` and ``score(pairs) -> list[float]``) known by name."""
    _SCORERS[name] = backend


def pair_score_udf(scorer: str = "jaccard", batch_size: int = 256):
    backend = _SCORERS[scorer]

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        model = backend.open()
        for queries, passages in batches:
            pairs = [(q if isinstance(q, str) else None, p if isinstance(p, str) else None)
                     for q, p in zip(queries, passages)]
            scores: list[float] = []
            for i in range(0, len(pairs), batch_size):
                scores.extend(model.score(pairs[i : i + batch_size]))
            yield pd.Series(scores, dtype="float64")

    return F.pandas_udf(run, T.DoubleType()).asNondeterministic()


def pair_score(query: Column, passage: Column, scorer: str = "jaccard") -> Column:
    return pair_score_udf(scorer)(query, passage)


def rerank(hits: DataFrame, *, query_col: str, passage_col: str, k: int, query_id: str = "query_id",
           retrieval_rank: str = "rank", scorer: str = "jaccard") -> DataFrame:
    """Keep the ``k`` best hits per query by pair score; adds ``rerank_score`` and a new ``rank``.

    The input ``rank`` is kept as ``retrieval_rank``.
    """
    scored = (hits.withColumnRenamed(retrieval_rank, "retrieval_rank")
              .withColumn("rerank_score", pair_score(F.col(query_col), F.col(passage_col), scorer)))
    w = Window.partitionBy(query_id).orderBy(F.col("rerank_score").desc(), F.col("retrieval_rank").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))
