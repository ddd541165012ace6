"""Join strategies with measured sizes.

* :func:`small_side` marks a side for broadcast only after counting it under a row bound;
  beyond the bound Spark shuffles both sides.
* :func:`salted_join` splits hot keys of a skewed fact side over several tasks: the hot
  keys are found with a partial aggregation, fact rows of a hot key get a deterministic
  salt, and the matching dimension rows are replicated once per salt value.
* :func:`once_per_value` evaluates a costly expression once per distinct value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_ROWS = 1_000_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted; the rows stay on the executors)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it provably has at most ``max_rows`` rows.

    Beyond the bound the plan is returned unchanged and Spark shuffles both sides.
    """
    return F.broadcast(df) if fits(df, max_rows) else df


def hot_keys(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """``key, _n``: every key with more than ``rows_per_task`` rows, and how many tasks should share it."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > rows_per_task).select(
        key, F.ceil(F.col("_rows") / rows_per_task).cast("int").alias("_n"))


def salted_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner", *,
                salt_by: list[str], rows_per_task: int = 1_000_000,
                broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on ``key`` (one copy of the key), safe for hot fact keys.

    A bounded ``dim`` is broadcast and the skew does not matter. Otherwise keys with more
    than ``rows_per_task`` fact rows are spread over ``ceil(rows / rows_per_task)`` salts;
    the salt of a fact row is a hash of its ``salt_by`` columns, so retries repeat it.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    if fits(dim, broadcast_rows):
        return fact.join(F.broadcast(dim), key, how)
    salts = small_side(hot_keys(fact, key, rows_per_task))
    f = (fact.join(salts, key, "left")
         .withColumn("_salt", F.when(F.col("_n").isNull(), F.lit(0))
                     .otherwise(F.pmod(F.xxhash64(*salt_by), F.col("_n")).cast("int")))
         .drop("_n"))
    d = (dim.join(salts, key, "left")
         .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_n"), F.lit(1)) - 1)))
         .drop("_n"))
    return f.join(d, [key, "_salt"], how).drop("_salt")


def once_per_value(df: DataFrame, value: str, compute: Callable[[Column], Column], name: str) -> DataFrame:
    """Add ``compute(value)`` as column ``name``, evaluated once for each distinct value.

    For calls that cost more than a shuffle, such as requests to a model. Rows meet their
    answer under a digest of the value. Rows without a value get null; they match nothing and
    are spread over all tasks. The answers are never broadcast: Spark can't know how long they
    get, and its estimate from the size of the input may be far too small for the driver.
    """
    text = isinstance(df.schema[value].dataType, T.StringType)
    digest = F.sha2(F.col(value) if text else F.to_json(F.struct(value)), 256)
    plain = [f.name for f in df.schema if isinstance(f.dataType, T.AtomicType)]
    nowhere = F.concat(F.lit("none-"), F.xxhash64(*(plain or [F.lit(0)])).cast("string"))
    values = (df.where(F.col(value).isNotNull()).groupBy(digest.alias("_digest"))
              .agg(F.first(value).alias("_value")))
    answers = values.select("_digest", compute(F.col("_value")).alias(name))
    keyed = df.withColumn("_digest", F.when(F.col(value).isNotNull(), digest).otherwise(nowhere))
    return keyed.join(answers.hint("merge"), "_digest", "left").drop("_digest")
