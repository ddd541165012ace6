"""Calling chat models over whole tables.

Requests (ordered ``messages`` plus ``temperature`` and ``max_tokens``) go through an
iterator pandas UDF that opens the backend once per task, answers each distinct request
of an Arrow batch once with several requests in flight, retries transient failures a
bounded number of times and reports a permanent failure in an ``error`` field instead of
failing the job (or raises, when asked). Null requests are never sent. The UDF is marked
nondeterministic so Spark never plans it twice; results that are reused should be written
to a table first.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.models import DEFAULT_CHAT, get_chat_model
from docsift.operators.joins import once_per_value

REPLY = T.StructType([T.StructField("reply", T.StringType()), T.StructField("error", T.StringType())])
#: Requests that one task has open at the same time. Backends must allow calls from several threads.
IN_FLIGHT = 8


class TransientModelError(RuntimeError):
    """A failure worth retrying (rate limit, timeout)."""


def _as_messages(value) -> list[dict] | None:
    if value is None:
        return None
    return [{"role": m["role"], "content": m["content"]} for m in value if m is not None]


def completion_udf(model: str = DEFAULT_CHAT, temperature: float = 0.1, max_tokens: int = 250,
                   retries: int = 2, on_error: str = "column", response_schema: dict | None = None):
    """pandas UDF ``messages -> struct<reply, error>`` for the named chat model."""
    if on_error not in ("column", "raise"):
        raise ValueError("on_error is 'column' or 'raise'")
    backend = get_chat_model(model)
    settings = {"temperature": temperature, "max_tokens": max_tokens}
    if response_schema is not None:
        settings["response_schema"] = response_schema

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        client = backend.open()

        def answer(messages: list[dict]) -> tuple[str | None, str | None]:
            return call_with_retries(client, {"messages": messages, **settings}, retries, on_error)

        with ThreadPoolExecutor(IN_FLIGHT) as pool:
            for column in batches:
                asked = [_as_messages(value) for value in column]
                keys = [None if m is None else json.dumps(m, ensure_ascii=False) for m in asked]
                distinct = {k: m for k, m in zip(keys, asked) if k is not None}
                answers = dict(zip(distinct, pool.map(answer, distinct.values())))
                yield pd.DataFrame([answers.get(k, (None, None)) for k in keys], columns=["reply", "error"], dtype=object)

    return F.pandas_udf(run, REPLY).asNondeterministic()


def call_with_retries(client, request: dict, retries: int = 2, on_error: str = "raise") -> tuple[str | None, str | None]:
    """``(reply, error)`` of one request; a transient failure is tried again after a growing pause."""
    delay = 0.5
    for attempt in range(retries + 1):
        try:
            return client.complete(request), None
        except TransientModelError as exc:
            if attempt == retries:
                if on_error == "raise":
                    raise
                return None, f"transient error after {retries + 1} attempts: {exc}"
            time.sleep(delay)
            delay *= 2
        except Exception as exc:  # a permanent failure of this request
            if on_error == "raise":
                raise
            return None, f"{type(exc).__name__}: {exc}"
    return None, "no attempt made"


def ask_all(pool: ThreadPoolExecutor, client, prompts: list[str | None], max_tokens: int = 256,
            temperature: float = 0.1) -> list[str | None]:
    """The replies to ``prompts`` in order: each distinct prompt is sent once, several at a time; none for null."""
    distinct = list(dict.fromkeys(p for p in prompts if p is not None))

    def ask(prompt: str) -> str | None:
        return call_with_retries(client, {"messages": [{"role": "user", "content": prompt}],
                                          "temperature": temperature, "max_tokens": max_tokens})[0]

    replies = dict(zip(distinct, pool.map(ask, distinct)))
    return [replies.get(p) for p in prompts]


def complete(messages: Column, model: str = DEFAULT_CHAT, temperature: float = 0.1, max_tokens: int = 250,
             retries: int = 2, on_error: str = "column", response_schema: dict | None = None) -> Column:
    """``struct<reply, error>`` answering ``messages`` (null messages give a null reply)."""
    return completion_udf(model, temperature, max_tokens, retries, on_error, response_schema)(messages)


def complete_prompts(df: DataFrame, messages_col: str, out_col: str = "reply", error_col: str | None = "error",
                     model: str = DEFAULT_CHAT, temperature: float = 0.1, max_tokens: int = 250,
                     distinct_requests: bool = True, response_schema: dict | None = None) -> DataFrame:
    """Add the model's reply to each row's ``messages_col`` request.

    With ``distinct_requests`` each distinct request is sent once over the whole table and
    the reply joined back (equal prompts get the same reply).
    """
    def call(messages: Column) -> Column:
        return complete(messages, model, temperature, max_tokens, response_schema=response_schema)

    if distinct_requests:
        out = once_per_value(df, messages_col, call, "_r")
    else:
        out = df.withColumn("_r", call(F.col(messages_col)))
    out = out.withColumn(out_col, F.col("_r.reply"))
    if error_col:
        out = out.withColumn(error_col, F.col("_r.error"))
    return out.drop("_r")
