"""Comparing Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
import numpy as np


def duck(tables_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every ``<name>.parquet`` of the folder as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def canon(value, digits: int = 6):
    """A hashable, order-insensitive-safe rendering of a cell for bag comparison."""
    if value is None:
        return None
    if isinstance(value, float | np.floating):
        if math.isnan(value):
            return "nan"
        return round(float(value), digits) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, bool | np.bool_):
        return bool(value)
    if isinstance(value, int | np.integer):
        return int(value)
    if isinstance(value, bytes | bytearray | memoryview):
        return bytes(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, dict):
        if set(value) == {"key", "value"} and isinstance(value["key"], list):
            value = dict(zip(value["key"], value["value"]))
        return tuple(sorted((str(k), canon(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return canon(value.asDict(recursive=False), digits)
    if isinstance(value, list | tuple | np.ndarray):
        return tuple(canon(v, digits) for v in value)
    return value


def spark_rows(df, digits: int = 6) -> list[tuple]:
    out = []
    for row in df.collect():
        out.append(tuple(canon(v, digits) for v in row))
    return out


def assert_same_bag(df, tables_dir: str, sql: str, digits: int = 6) -> None:
    """Same column names, same rows as a bag (floats rounded to ``digits``)."""
    cols, expected = duck(tables_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = sorted(spark_rows(df, digits), key=repr)
    want = sorted((tuple(canon(v, digits) for v in r) for r in expected), key=repr)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
