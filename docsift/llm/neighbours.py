"""Approximate nearest neighbours with an adaptive scan of rotated dimensions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift.llm.common import small_table, written
from docsift.session import ship_package
from docsift.sources.tables import read_input

#: Rows of a list, and queries that probe it, which one task holds at once.
LIST_ROWS, LIST_QUERIES = 8192, 2048


@dataclass(frozen=True)
class Lists:
    """A random rotation, the centres of the inverted lists, how many of them a query should probe,
    and the dimensions in one column block."""

    rotation: np.ndarray
    centres: np.ndarray
    probes: int
    block: int = 16


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` in double precision, without ids or vectors that are null, zero or not finite.

    If lengths differ, the most frequent length counts (the smaller of equals) and the others are left out.
    """
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def fit_lists(vectors: DataFrame, sample: int = 20_000, k: int = 10, recall: float = 0.98, seed: int = 7) -> Lists | None:
    """Choose the lists by k-means on at most ``sample`` vectors, the same ones in every run.

    There are about as many lists as the square root of the number of vectors, and a list for
    each 20 vectors of the sample at most. The number of probes is the least that finds a share
    ``recall`` of the true ``k`` neighbours of 200 sample vectors within the sample: few if the
    vectors form clusters, many if they don't. Returns None if there are no vectors.
    """
    count = vectors.count()
    chosen = vectors.orderBy(F.xxhash64("id"), "id", "vector").limit(sample).select("vector").toPandas()["vector"]
    if not count:
        return None
    x = np.stack(chosen)
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.standard_normal((x.shape[1], x.shape[1])))
    x = x @ rotation
    size = max(1, min(int(count ** 0.5), len(x) // 20))
    centres = x[rng.permutation(len(x))[:size]]
    for _ in range(10):
        nearest = _distances(x, centres).argmin(axis=1)
        sums, members = np.zeros_like(centres), np.bincount(nearest, minlength=size)
        np.add.at(sums, nearest, x)
        centres = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centres)
    asked = x[:200]
    far = _distances(asked, x)
    far[np.arange(len(asked)), np.arange(len(asked))] = np.inf
    true = np.argsort(far, axis=1)[:, :min(k, len(x) - 1)]
    home = _distances(x, centres).argmin(axis=1)[true]
    place = np.argsort(np.argsort(_distances(asked, centres), axis=1), axis=1)  # of each list, from the nearest
    needed = np.sort(np.take_along_axis(place, home, axis=1), axis=None)
    probes = int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1 if len(needed) else 1
    return Lists(rotation, centres, probes)


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres."""
    return (x * x).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(axis=1)


def build_index(vectors: DataFrame, lists: Lists) -> DataFrame:
    """Every vector with its list and its rotated dimensions in column blocks ``b0``, ``b1``, ..."""
    dims = lists.rotation.shape[0]
    blocks = range(0, dims, lists.block)
    names = [f"b{i}" for i in range(len(blocks))]

    def placed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = np.stack(rows) @ lists.rotation if len(rows) else np.zeros((0, dims))
            out = {"list": _distances(x, lists.centres).argmin(axis=1)}
            out |= {name: list(x[:, at:at + lists.block]) for name, at in zip(names, blocks)}
            yield pd.DataFrame(out)

    schema = ", ".join(["list int", *[f"{n} array<double>" for n in names]])
    return vectors.select("id", "vector", F.pandas_udf(placed, schema)("vector").alias("at")).select("id", "vector", "at.*")


def scan_list(query_id: int, query: np.ndarray, rotated: list[np.ndarray], ids: np.ndarray, vectors: np.ndarray,
              blocks: list[np.ndarray], k: int, caution: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of a list to one query: ids and distances, nearest first.

    A first few rows are measured in full and set the bar. For the others, distances grow
    block by block. After a random rotation a part of the dimensions estimates the whole
    distance with an error that falls with the number of dimensions seen, so a row is given
    up as soon as its estimate is beyond the bar by more than ``caution`` such errors. What
    remains is measured on the original vectors.
    """
    def best(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        far = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
        order = np.lexsort((ids[rows], far))
        near, far = ids[rows][order], far[order]
        _, first = np.unique(near, return_index=True)  # a repeated id counts once, at its nearest vector
        first = np.sort(first)[:k]
        return near[first], far[first]

    others = np.flatnonzero(ids != query_id)
    head, alive = others[:4 * k], others[4 * k:]
    found, far = best(head)
    if len(alive) and len(found) == k:
        bar, dims, seen, part = far[-1], len(query), 0, np.zeros(len(alive))
        for block, q in zip(blocks, rotated):
            part = part + ((block[alive] - q) ** 2).sum(axis=1)
            seen += len(q)
            slack = 1 + (caution / np.sqrt(seen) if seen < dims else 1e-9)
            keep = np.sqrt(part * (dims / seen)) <= bar * slack
            alive, part = alive[keep], part[keep]
    return best(np.concatenate([head, alive])) if len(alive) else (found, far)


def nearest(spark: SparkSession, index: DataFrame, lists: Lists, queries: DataFrame, k: int = 10, caution: float = 2.1) -> DataFrame:
    """For each query row of the index, the ``k`` nearest other ids: ``(query_id, rank, vec_id, score)``.

    A query probes its nearest lists: as many as ``lists`` says, and more until they hold ten
    times ``k`` rows. Long lists and lists that many queries probe are cut into parts of bounded
    size, and every part of one side meets every part of the other. The score is the
    Euclidean distance of the original vectors; ties go to the smaller id.
    """
    sizes = np.zeros(len(lists.centres), np.int64)
    for r in index.groupBy("list").count().collect():  # a row for each list
        sizes[r["list"]] = r["count"]
    names = [c for c in index.columns if c not in ("id", "vector", "list")]

    def probed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            out = []
            for far in _distances(np.stack(rows) @ lists.rotation, lists.centres) if len(rows) else []:
                order = np.argsort(far, kind="stable")
                enough = int(np.searchsorted(np.cumsum(sizes[order]), 10 * k)) + 1
                out.append(order[:max(lists.probes, enough)].tolist())
            yield pd.Series(out)

    asked = written(spark, queries.select("id", "vector", *names, F.explode(F.pandas_udf(probed, "array<int>")("vector")).alias("list")), "probes")
    cuts = [{"list": r["list"], "query_parts": -(-r["count"] // LIST_QUERIES), "row_parts": max(1, -(-int(sizes[r["list"]]) // LIST_ROWS))}
            for r in asked.groupBy("list").count().collect()]

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one part of its own side, copied for every part of the other."""
        parts = small_table(spark, cuts, "list int, query_parts bigint, row_parts bigint")
        return (side.join(parts, "list").withColumn(f"{own}_part", F.pmod(F.xxhash64("id", "vector"), f"{own}_parts"))
                .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)))
                .drop("query_parts", "row_parts"))

    def scan(some: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(some) and len(rows):
            ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"])
            blocks = [np.stack(rows[n]) for n in names]
            for q in some.itertuples():
                near, far = scan_list(q.id, q.vector, [getattr(q, n) for n in names], ids, vectors, blocks, k, caution)
                out.append(pd.DataFrame({"query_id": q.id, "vec_id": near, "score": far}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = ["list", "row_part", "query_part"]
    hits = (dealt(asked, "query", "row").groupBy(*key).cogroup(dealt(index, "row", "query").groupBy(*key))
            .applyInPandas(scan, "query_id long, vec_id long, score double"))
    hits = hits.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def search_embeddings(spark: SparkSession, folder: str, every: int = 100, k: int = 10) -> DataFrame:
    """The 10 nearest neighbours of every hundredth vector among all others."""
    ship_package(spark)
    vectors = usable_vectors(read_input(spark, folder, "embeddings"), "vec_id", "embedding")
    lists = fit_lists(vectors, k=k)
    if lists is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = written(spark, build_index(vectors, lists), "vector-lists")
    return nearest(spark, index, lists, index.where(F.col("id") % every == 0), k)
