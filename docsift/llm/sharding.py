"""Shards of nearly equal size by k-d tree partitioning over document metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.llm.common import numbered, small_table, written
from docsift.sources.tables import read_input

#: Parts into which a search for a median cuts its range in each pass.
BINS = 1024
#: Bits of a place that hold the metadata value; the others order the texts that share it.
VALUE_BITS, ORDER_BITS = 20, 43


def _place(docs: DataFrame, name: str, order: Column) -> Column:
    """Where a document lies along one metadata column: 63 bits, the value before the order.

    Numbers keep their order on a logarithmic scale. Other values only need to lie together,
    so they are placed by a hash. Nulls come first.
    """
    if isinstance(docs.schema[name].dataType, T.NumericType):
        scaled = F.log2(F.greatest(F.col(name).cast("double"), F.lit(0.0)) + 1) * (1 << (VALUE_BITS - 6))
        value = F.least(F.floor(scaled), F.lit((1 << VALUE_BITS) - 1))
    else:
        value = F.pmod(F.xxhash64(name), F.lit((1 << VALUE_BITS) - 1)) + 1
        value = F.when(F.col(name).isNotNull(), value)
    return F.shiftleft(F.coalesce(value, F.lit(0)).cast("long"), ORDER_BITS) + F.pmod(order, F.lit(1 << ORDER_BITS))


def _medians(spark: SparkSession, points: DataFrame, nodes: list[dict], slack: float) -> list[dict]:
    """The cut of each node: places up to it hold the wanted share of the node's bytes.

    Each pass sums the bytes in equal parts of each node's range and goes on in the part
    where the wanted share is reached, until that part is light or holds a single place.
    """
    cuts, open_nodes = [], nodes
    while open_nodes:
        for n in open_nodes:
            n["width"] = (n["high"] - n["low"]) // BINS + 1
        table = small_table(spark, open_nodes, "node int, dim int, low bigint, high bigint, width bigint, before bigint, want bigint")
        here = points.join(table, "node").withColumn("place", F.element_at("places", F.col("dim") + 1))
        parts = (here.where("place between low and high")
                 .groupBy("node", "want", "before", F.expr("(place - low) div width").alias("bin"))
                 .agg(F.sum("size").alias("bytes"), F.min("place").alias("first"), F.max("place").alias("last")))
        upto = Window.partitionBy("node").orderBy("bin")
        reached = (parts.withColumn("sum", F.col("before") + F.sum("bytes").over(upto))
                   .where("sum >= want").groupBy("node").agg(F.min_by(F.struct("sum", "bytes", "first", "last"), "bin").alias("at"))
                   .select("node", "at.*").collect())
        found = {r["node"]: r for r in reached}
        left = []
        for n in open_nodes:
            at = found[n["node"]]
            n |= {"low": at["first"], "high": at["last"], "before": at["sum"] - at["bytes"]}
            if at["first"] < at["last"] and at["bytes"] > slack:
                left.append(n)
            else:  # the last part goes to the side where it leaves the smaller error
                over = at["sum"] - n["want"] <= n["want"] - n["before"]
                cuts.append({**n, "cut": at["last"] if over else at["first"] - 1})
        open_nodes = left
    return cuts


def kd_shards(spark: SparkSession, docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
              id_col: str = "doc_id", text_col: str = "text", dimensions: tuple[str, ...] = ("lang",)) -> DataFrame:
    """Deal documents to shards of nearly equal bytes that lie together in metadata.

    A document weighs the UTF-8 bytes of its text plus 8. Starting from all documents, a
    node that stands for several shards is cut at the weighted median (or at the quantile
    that fits its number of shards) of its widest metadata column, until each leaf is one
    shard. Give the number of ``shards``, or ``target_bytes`` for a shard. The text's size is
    always one of the dimensions.

    Equal texts with equal metadata stay in one shard. Only a text whose copies weigh more
    than a fiftieth of a shard is spread in pieces, since no balance is possible otherwise.

    Returns ``(id, size, text_crc32, shard, slot)``: shards from 0, slots in a shard from 0
    without gaps. Null texts weigh 8 bytes; null ids and metadata are values like any other;
    repeated rows get a slot each. All work is in DataFrame operations: the driver sees one
    row for each tree node and pass.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    sized = docs.select(F.col(id_col).alias("id"), *[F.col(d).alias(f"d{i}") for i, d in enumerate(dimensions)],
                        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 8).cast("long").alias("size"),
                        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
                        F.xxhash64(text_col).alias("digest"))
    rows = written(spark, sized.withColumn("mix", F.xxhash64("id", F.monotonically_increasing_id())), "shard-rows")
    count, total = rows.agg(F.count(F.lit(1)), F.sum("size")).first()
    if not count:
        return rows.select("id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    shards = shards or max(1, -(-total // target_bytes))

    piece = max(1, total // shards // 50)
    heavy = (rows.groupBy("digest").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > piece)
             .select("digest", F.ceil(F.col("bytes") / piece).alias("pieces")))  # at most 50 for each shard
    order = F.xxhash64("digest", F.pmod("mix", F.coalesce("pieces", F.lit(1))))
    dims = [*[f"d{i}" for i in range(len(dimensions))], "size"]
    points = written(spark, rows.join(F.broadcast(heavy), "digest", "left").select(
        "id", "size", "text_crc32", "mix", F.lit(0).alias("node"),
        F.array(*[_place(rows, d, order) for d in dims]).alias("places")), "shard-points")

    wanted, whole = {0: shards}, None
    while any(n > 1 for n in wanted.values()):
        spans = points.groupBy("node").agg(F.sum("size").alias("bytes"), *[
            f(F.col("places")[i]).alias(f"{name}{i}") for i in range(len(dims)) for name, f in (("low", F.min), ("high", F.max))])
        nodes = []
        for r in spans.collect():
            extent = [(r[f"high{i}"] >> ORDER_BITS) - (r[f"low{i}"] >> ORDER_BITS) for i in range(len(dims))]
            whole = whole or [max(1, x) for x in extent]
            if (n := wanted[r["node"]]) > 1:
                dim = max(range(len(dims)), key=lambda i: extent[i] / whole[i])
                nodes.append({"node": r["node"], "dim": dim, "low": r[f"low{dim}"], "high": r[f"high{dim}"],
                              "before": 0, "want": r["bytes"] * (n // 2) // n})
        if not nodes:
            break  # fewer texts than shards
        cuts = _medians(spark, points, nodes, slack=total / shards / 1000)
        for c in cuts:
            n = wanted[c["node"]]
            c["right"] = c["node"] + n // 2
            wanted |= {c["node"]: n // 2, c["right"]: n - n // 2}
        table = small_table(spark, cuts, "node int, dim int, cut bigint, right int")
        points = (points.join(table, "node", "left").withColumn("node", F.when(
            F.element_at("places", F.col("dim") + 1) > F.col("cut"), F.col("right")).otherwise(F.col("node")))
            .drop("dim", "cut", "right"))
    placed = points.select("id", "size", "text_crc32", "mix", F.col("node").alias("shard"))
    return numbered(placed, ["shard"], F.col("mix"), "slot", count).drop("mix")


def balanced_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    dealt = kd_shards(spark, read_input(spark, folder, "documents"), shards=shards)
    return dealt.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"),
                        F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))
