"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift.llm.common import written
from docsift.llm.components import connected_components
from docsift.session import ship_package
from docsift.sources.tables import read_input

BITS = 64
HASH_SEED = 42


def text_fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """SimHash of UTF-8 text: a bit is 1 if it is set in over half of the shingles' hashes."""
    words = (text or b"").lower().split()  # on bytes: A-Z only, and ASCII white space only
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8", count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text column as a long; null and wordless texts give 0."""
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return F.pandas_udf(prints, "long")(text.cast("binary"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(prints: DataFrame, max_bits: int = 2, blocks: int = 4, crowd: int = 200) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints of distinct column ``print`` within ``max_bits``.

    Fingerprints are cut into ``blocks`` blocks. Two that differ in at most ``max_bits`` bits
    agree in at least ``blocks - max_bits`` of them, so pairs are looked for only among those
    that share such a set of blocks, and kept after counting the differing bits.

    A set of blocks shared by more than ``crowd`` fingerprints would make pairs with the
    square of its size. Its members are linked another way, just as exact: two fingerprints
    within ``max_bits`` have a common neighbour halfway, so each is listed under all values
    within half that distance, and those met under a value are linked to the smallest one.
    There the links may go over a third fingerprint that is near both.
    """
    width = -(-BITS // blocks)
    cuts = [((1 << min(BITS, i + width)) - (1 << i)) for i in range(0, BITS, width)]
    masks = [_signed(sum(kept)) for kept in combinations(cuts, len(cuts) - max_bits)]
    keyed = prints.select("print", F.posexplode(F.array(
        *[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("cut", "key"))
    shared = keyed.groupBy("cut", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")

    members = keyed.join(shared.where(F.col("n") <= crowd), ["cut", "key"]).drop("n")
    other = members.withColumnRenamed("print", "b")
    pairs = (members.withColumnRenamed("print", "a").join(other, ["cut", "key"])
             .where((F.col("a") < F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
             .select("a", "b"))

    far, near = -(-max_bits // 2), max_bits // 2
    flips = [_signed(sum(1 << i for i in at)) for n in range(far + 1) for at in combinations(range(BITS), n)]
    crowded = keyed.join(shared.where(F.col("n") > crowd), ["cut", "key"], "left_semi")
    around = (crowded.select("print").distinct()
              .select("print", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
              .select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("middle"),
                      F.when(F.bit_count("flip") <= near, F.col("print")).alias("close")))
    hubs = around.withColumn("hub", F.min("close").over(Window.partitionBy("middle")))
    starred = hubs.where(F.col("hub") != F.col("print")).select(F.col("hub").alias("a"), F.col("print").alias("b"))
    return pairs.unionByName(starred)


def _row_mark(id_col: str, text_col: str) -> Column:
    """A digest that tells rows apart by id and text."""
    return F.xxhash64(F.col(id_col).isNull(), id_col, F.col(text_col).isNull(), text_col)


def _groups(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int,
            max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The documents as ``(id, mark, print)``, and for each fingerprint ``(print, component, first)``.

    ``component`` is the smallest id of the fingerprint's group, ``first`` the mark of its first row.
    """
    ship_package(spark)
    marked = written(spark, docs.select(F.col(id_col).alias("id"), _row_mark(id_col, text_col).alias("mark"),
                                        fingerprint(F.col(text_col), words_per_shingle).alias("print")), "simhash")
    firsts = marked.groupBy("print").agg(F.min("id").alias("least"), F.min(F.struct(F.col("id").isNull(), "id", "mark")).alias("row"))
    firsts = written(spark, firsts, "simhash-distinct")
    groups = connected_components(spark, near_links(firsts.select("print"), max_bits))
    linked = firsts.join(groups.withColumnRenamed("node", "print"), "print")
    best = linked.groupBy("component").agg(F.min("least").alias("id"), F.min("row").alias("best"))
    renamed = linked.join(best, "component").select("print", "id", "best", F.lit(True).alias("linked"))
    named = firsts.join(renamed, "print", "left")
    return marked, named.select("print", F.when(F.col("linked"), F.col("id")).otherwise(F.col("least")).alias("component"),
                                F.coalesce("best", "row")["mark"].alias("first"))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text", words_per_shingle: int = 3,
                          max_bits: int = 2) -> DataFrame:
    """Each document's fingerprint and the smallest id reachable over near-duplicate links.

    Returns ``(id, print, component)``, one row per input row. Texts are lower-cased in A-Z
    and split at ASCII white space; a text with fewer words than a shingle is one shingle.
    Null, empty and wordless texts have fingerprint 0 and are linked like any other. Copies
    meet under one fingerprint before any link is looked for. A null id never names a
    component, unless all ids of the component are null. Other columns are not read.
    """
    marked, groups = _groups(spark, docs, id_col, text_col, words_per_shingle, max_bits)
    return marked.join(groups, "print").select("id", "print", "component")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text", words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, one without an id last.

    The row is chosen by id and text, so different texts under one id don't stand for each
    other. Of rows that repeat both, one stays.
    """
    _, groups = _groups(spark, docs, id_col, text_col, words_per_shingle, max_bits)
    kept = groups.select(F.col("first").alias("_mark")).distinct()
    marked = docs.withColumn("_mark", _row_mark(id_col, text_col))
    return marked.join(kept, "_mark", "left_semi").dropDuplicates(["_mark"]).drop("_mark")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document (3-word shingles, 2 bits)."""
    groups = near_duplicate_groups(spark, read_input(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))
