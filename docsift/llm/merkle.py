"""Merkle manifest of a table: one digest that stands for all rows, and a proof for each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift.llm.common import written

#: The digests before and after a node in its run of siblings, from the leaf's level upwards.
#: They are kept as bytes, which move in half the size, and hashed as hexadecimal text.
PROOF = "array<struct<before: binary, after: binary>>"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values, each written as its UTF-8 length, a colon and itself; null is ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def in_order(spark: SparkSession, rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``at``, the place of each row in its tree from 0, and ``n``, the tree's number of rows.

    Rows are sorted by range over the cluster and numbered within each range; a range starts
    after the rows of the same tree in the ranges before it. So one tree may hold most rows.
    """
    ranged = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).select(
        "*", F.spark_partition_id().alias("piece"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place"))
    ranged = written(spark, ranged, "merkle-order")
    parts = ranged.groupBy(tree, "piece").agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
    whole = Window.partitionBy(tree)
    before = whole.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(tree, "piece", F.sum("rows").over(whole).alias("n"),
                          (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return ranged.join(starts, [tree, "piece"]).withColumn("at", F.col("place") + F.col("shift")).drop("piece", "place", "shift")


def _siblings(fan_out: int) -> Column:
    """The places of a node's whole run: its own and its siblings'."""
    if fan_out == 2:
        return F.array(F.col("at"), F.col("at").bitwiseXOR(F.lit(1)))
    first = F.col("at") - F.col("at") % fan_out
    return F.array(*[first + slot for slot in range(fan_out)])


def _joined(run: Column) -> Column:
    return F.aggregate(run, F.lit("").cast("binary"), lambda digests, s: F.concat(digests, s["digest"]))


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _level(nodes: DataFrame, fan_out: int) -> DataFrame:
    """What each node needs of its siblings, and the parent's digest at those in slot 0.

    Every node asks for the places of its run, and an equijoin answers. A run has at most
    ``fan_out`` nodes, so no group grows with the data.
    """
    asked = (nodes.select("tree", "at", "n", F.explode(_siblings(fan_out)).alias("sibling"))
             .where(F.col("sibling") < F.col("n")))
    given = nodes.select("tree", F.col("at").alias("sibling"), F.unhex("digest").alias("digest"))
    runs = (asked.join(given.hint("merge"), ["tree", "sibling"]).groupBy("tree", "at", "n")
            .agg(F.array_sort(F.collect_list(F.struct("sibling", "digest"))).alias("run")))
    return runs.select(
        "tree", "at", "n", _joined(F.filter("run", lambda s: s["sibling"] < F.col("at"))).alias("before"),
        _joined(F.filter("run", lambda s: s["sibling"] > F.col("at"))).alias("after"),
        F.when(F.col("at") % fan_out == 0, F.sha2(_text(_joined(F.col("run"))), 256)).alias("parent"))


def grow(spark: SparkSession, leaves: DataFrame, fan_out: int) -> tuple[DataFrame, DataFrame]:
    """Trees over numbered leaves ``(tree, at, n, digest)``: the leaves with their ``proof``, and ``(tree, root)``.

    Each level is written before the next one reads it. A tree that is down to one node is
    done; the others go on, so their number of levels may differ. Proofs are then put together
    from the top: every level adds its siblings to the proof of the run above it.
    """
    nodes, levels = leaves.select("tree", "at", "n", "digest"), []
    roots = nodes.where("n = 1").select("tree", F.col("digest").alias("root"))
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        level = written(spark, _level(nodes.where("n > 1"), fan_out), "merkle-level")
        levels.append(level)
        nodes = level.where(F.col("parent").isNotNull()).select(
            "tree", F.floor(F.col("at") / fan_out).alias("at"), F.ceil(F.col("n") / fan_out).alias("n"),
            F.col("parent").alias("digest"))
        roots = roots.unionByName(nodes.where("n = 1").select("tree", F.col("digest").alias("root")))
        most = -(-most // fan_out)

    above = None
    for level in reversed(levels):
        rows = level.select("tree", "at", F.array(F.struct("before", "after")).alias("proof"))
        if level is levels[0]:  # only the lowest level has the leaves' other columns; whole proofs then move no more
            rows = leaves.join(rows.hint("merge"), ["tree", "at"], "left")
        above = rows if above is None else _extended(rows, above, fan_out)
    nothing = F.array().cast(PROOF)
    proofs = leaves.withColumn("proof", nothing) if above is None else above
    return proofs.withColumn("proof", F.coalesce("proof", nothing)), roots


def _extended(rows: DataFrame, above: DataFrame, fan_out: int) -> DataFrame:
    """Add the proof of the run's parent to each node's own; nodes without a parent keep theirs."""
    parents = above.select("tree", F.col("at").alias("above"), F.col("proof").alias("rest"))
    return (rows.withColumn("above", F.floor(F.col("at") / fan_out)).join(parents.hint("merge"), ["tree", "above"], "left")
            .withColumn("proof", F.when(F.col("rest").isNull(), F.col("proof")).otherwise(F.concat("proof", "rest")))
            .drop("above", "rest"))


def manifest(spark: SparkSession, docs: DataFrame, fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
             part_col: str = "lang", id_col: str = "doc_id", fan_out: int = 8, carry: Column | None = None) -> DataFrame:
    """One digest for a whole table, one for each part of it, and a proof for every row.

    A row's leaf is the :func:`row_digest` of its ``fields``. The leaves of a part, in order of
    id, form a tree of runs of ``fan_out``; the parts' roots, in order of part, form another one.
    Returns ``(id, part, leaf, subroot, root, proof, carried)``: ``carry`` is any expression over
    the row to keep beside it. With :func:`folded_root` anyone can check a row against the root.

    Null ids and null parts come first and are values like any other. Rows with one id are
    ordered by their leaf; rows that repeat have a leaf each. Columns outside ``fields`` are not
    read. An empty table has an empty manifest. Texts are read once, and no group of rows is
    larger than ``fan_out``, whatever share of the table one part holds. Joins between nodes are
    always shuffled, so the plan is the same for small and large tables.
    """
    carried = (F.lit(None).cast("string") if carry is None else carry).alias("carried")
    part = F.col(part_col)
    tree = F.coalesce(F.concat(F.lit("="), part.cast("string")), F.lit(""))  # null before all others
    leaves = written(spark, docs.select(F.col(id_col).alias("id"), part.alias("part"), tree.alias("tree"),
                                        row_digest(*fields).alias("digest"), F.monotonically_increasing_id().alias("row"),
                                        carried), "merkle-leaves")
    placed = written(spark, in_order(spark, leaves, "tree", ["id", "digest", "row"]).drop("row"), "merkle-leaves")
    proofs, subroots = grow(spark, placed, fan_out)

    subroots = written(spark, subroots, "merkle-parts")
    tops = in_order(spark, subroots.select(F.lit("").alias("all"), F.col("tree").alias("name"), F.col("root").alias("digest")),
                    "all", ["name"]).withColumnRenamed("all", "tree")
    tops = written(spark, tops, "merkle-parts")
    upper, root = grow(spark, tops, fan_out)
    parts = (upper.join(root, "tree")
             .select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("upper")))
    return (proofs.join(parts, "tree")
            .select("id", "part", F.col("digest").alias("leaf"), "subroot", "root",
                    F.concat("proof", "upper").alias("proof"), "carried"))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it is the manifest's only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(
        F.concat(_text(level["before"]), digest, _text(level["after"])), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's level upwards and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: _text(F.concat(level["before"], level["after"]))), ""), 256)
