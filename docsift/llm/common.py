"""Helpers shared by the corpus operators."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift.session import new_work_dir


def written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a result under the shared checkpoint folder and read it back.

    This cuts the lineage: later steps, and retries after a lost executor, read the files
    instead of computing the rows again.
    """
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A driver-side list of bounded length as a table to broadcast, built without Python tasks."""
    listed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return F.broadcast(spark.range(1).select(F.inline(listed)))


def numbered(df: DataFrame, keys: list[str], order: Column, name: str, rows: int,
             slice_rows: int = 50_000) -> DataFrame:
    """Number the rows of each key from 0 without gaps, however large one key is.

    A key's rows are dealt by ``order`` (a well-mixed 64-bit hash) to slices of about
    ``slice_rows`` rows. Slices are counted, numbered one by one, and shifted by the rows of
    the slices before them. ``df`` is read twice, so it should be cheap or written. Nulls in
    ``keys`` form one key.
    """
    slices = max(1, -(-rows // slice_rows))
    sliced = df.withColumn("_order", order).withColumn("_slice", F.pmod("_order", F.lit(slices)))
    group = [*keys, "_slice"]
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
              .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(group)],
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy(*group).orderBy("_order")
    ranked = sliced.withColumn("_rank", F.row_number().over(within) - 1)
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(group)]
    condition = same[0]
    for more in same[1:]:
        condition = condition & more
    return (ranked.join(starts, condition)
            .withColumn(name, (F.col("_rank") + F.col("_before")).cast("long"))
            .drop("_order", "_slice", "_rank", "_before", *[f"_k{i}" for i in range(len(group))]))
