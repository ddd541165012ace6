"""How quality filters overlap: what each one removes alone, after others, and in every order."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift.llm.common import small_table, written
from docsift.session import ship_package
from docsift.sources.tables import read_input

#: Too short, repetitive, capitals, symbols, copy of a document with a smaller id.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Characters by which texts are first dealt to tries, and the bytes of different texts one trie should hold.
PREFIX, TRIE_BYTES = 16, 32 << 20
#: Stands for a missing id: later than all others.
NO_ID = (1 << 63) - 1


@dataclass(frozen=True)
class Limits:
    """What a text must keep to: words, distinct words and capitals in percent, and no ``symbols``."""

    words: int = 100
    distinct: int = 80
    capitals: int = 10
    symbols: bytes = b"#$%&*|"


def failed_by_content(text: bytes, n_chars: int, limits: Limits) -> int:
    """The filters that a text fails by itself, one bit each."""
    words = text.split()  # on bytes: ASCII white space only
    return ((len(words) < limits.words)
            | (100 * len(set(words)) < limits.distinct * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, CAPITALS))) > limits.capitals * n_chars) << 2
            | (len(text.translate(None, limits.symbols)) < len(text)) << 3)


@dataclass(slots=True)
class Trie:
    """A compressed trie of texts. Where a text ends, it holds the smallest id that came with it."""

    edge: bytes = b""
    children: dict[int, Trie] = field(default_factory=dict)
    least: tuple[int, int] | None = None

    def insert(self, text: bytes, owner: tuple[int, int]) -> None:
        node, at = self, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Trie(text[at:])
            elif not text.startswith(child.edge, at):
                child = node.children[text[at]] = child.split(_common(child.edge, text, at))
            node, at = child, at + len(child.edge)
        node.least = owner if node.least is None else min(node.least, owner)

    def split(self, length: int) -> Trie:
        """A new node for the first ``length`` bytes of the edge, with this one below it."""
        upper = Trie(self.edge[:length], {self.edge[length]: self})
        self.edge = self.edge[length:]
        return upper

    def owners(self) -> Iterator[tuple[int, int]]:
        """The owner of each text."""
        open_nodes = [self]
        while open_nodes:
            node = open_nodes.pop()
            open_nodes += node.children.values()
            if node.least is not None:
                yield node.least


def _common(edge: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``edge`` the text has from ``at`` on (by bisection, so comparisons stay compiled)."""
    low, high = 1, len(edge)
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if text.startswith(edge[:middle], at) else (low, middle)
    return low


def _dealt(spark: SparkSession, texts: DataFrame, trie_bytes: int) -> tuple[DataFrame, int]:
    """``texts`` with a column ``prefix`` to deal them by, and the number of tries.

    A prefix is longer where more than ``trie_bytes`` of different texts share its beginning, so
    common openings spread over tries while copies of one text stay together.
    """
    rows, length, total = texts.withColumn("prefix", F.left("text", F.lit(PREFIX))), PREFIX, 0
    while True:
        distinct = rows.groupBy("prefix", "mark").agg(F.max(F.octet_length("text")).alias("bytes"))
        weights = written(spark, distinct.groupBy("prefix").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("texts")),
                          "text-prefixes")
        total = total or weights.agg(F.sum("bytes")).first()[0] or 0
        heavy = weights.where((F.col("bytes") > trie_bytes) & (F.col("texts") > 1)).select("prefix", F.lit(True).alias("heavy"))
        if heavy.isEmpty():
            return rows, -(-total // trie_bytes) or 1
        length *= 4  # at most total / trie_bytes prefixes are heavy, so they can be broadcast
        rows = rows.join(F.broadcast(heavy), "prefix", "left").withColumn(
            "prefix", F.when(F.col("heavy"), F.left("text", F.lit(length))).otherwise(F.col("prefix"))).drop("heavy")


def first_owners(spark: SparkSession, texts: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``(id, mark)`` of each different text's first row, by smallest id; ``texts`` has ``id, mark, text``.

    Texts are dealt by range of their prefix, and each range is inserted into one trie. Copies
    in an Arrow batch are combined before the shuffle, so a text that a third of all rows
    repeat moves once for each batch.
    """
    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[bytes, tuple] = {}
            for row in zip(*(batch.column(c).to_pylist() for c in ("text", "id", "mark", "prefix"))):
                if row[0] not in rows or row[1] < rows[row[0]][1]:
                    rows[row[0]] = row
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows.values()), (pa.binary(), pa.int64(), pa.int64(), pa.string()))]
                if rows else [pa.array([], t) for t in (pa.binary(), pa.int64(), pa.int64(), pa.string())],
                names=["text", "id", "mark", "prefix"])

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()
        for batch in batches:
            for text, *owner in zip(*(batch.column(c).to_pylist() for c in ("text", "id", "mark"))):
                trie.insert(text, tuple(owner))
        owners = list(trie.owners())
        for at in range(0, len(owners), 10_000):
            ids, marks = zip(*owners[at:at + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(marks, pa.int64())], names=["id", "mark"])

    dealt, tries = _dealt(spark, texts, trie_bytes)
    rows = dealt.select(F.col("text").cast("binary").alias("text"), "id", "mark", "prefix")
    rows = rows.mapInArrow(once, "text binary, id long, mark long, prefix string")
    return rows.repartitionByRange(tries, "prefix").mapInArrow(least, "id long, mark long")


def failed_filters(spark: SparkSession, docs: DataFrame, limits: Limits = Limits(), part_col: str = "lang",
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which filters each document fails: ``(id, part, fails)``, one bit in ``fails`` for each of ``FILTERS``.

    The last filter removes copies: documents whose whole text one with a smaller id has too.
    Null texts are empty texts, null parts an empty part. Rows without an id come after all
    others. Rows that repeat with their id are judged alike. Other columns are not read.
    """
    ship_package(spark)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("mark"),
                       text.alias("text"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails = [failed_by_content(t, n, limits) for t, n in zip(*(batch.column(c).to_pylist() for c in ("text", "n_chars")))]
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("id", "mark", "part")), pa.array(fails, pa.int32())],
                                             names=["id", "mark", "part", "fails"])

    judged = (rows.select("id", "mark", "part", F.col("text").cast("binary").alias("text"), F.char_length("text").alias("n_chars"))
              .mapInArrow(judge, "id long, mark long, part string, fails int"))
    firsts = first_owners(spark, rows.select("id", "mark", "text")).withColumn("first", F.lit(True))
    return (judged.join(firsts, ["id", "mark"], "left")
            .select(F.nullif("id", F.lit(NO_ID)).alias("id"), "part",
                    F.when(F.col("first"), F.col("fails")).otherwise(F.col("fails") + COPY).alias("fails")))


def interaction_report(spark: SparkSession, failed: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """What each filter removes at each step of every order, for each part of the documents.

    ``failed`` comes from :func:`failed_filters`; ``labels`` has an id, ``quality`` and ``toxic``. An id
    labelled more than once counts as good or toxic if one of its labels says so. The documents
    are counted by part, set of failed filters and label; all orders follow from these counts.
    """
    marks = (labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
             .agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                  F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("bad")))
    counts = (failed.join(marks, "id", "left").groupBy("part", "fails")
              .agg(F.count(F.lit(1)).alias("docs"), F.count(F.when(F.col("good"), 1)).alias("good"), F.count(F.when(F.col("bad"), 1)).alias("bad")))

    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    steps = [{"filter_order": "".join(order), "step": i + 1, "here": bits[name], "before": sum(bits[b] for b in order[:i])}
             for order in permutations(FILTERS) for i, name in enumerate(order)]
    # 80 different steps make up all orders.
    cases = [{"here": here, "before": before} for here, before in sorted({(s["here"], s["before"]) for s in steps})]
    tried = counts.withColumn("case", F.explode(F.from_json(F.lit(json.dumps(cases)), "array<struct<here int, before int>>")))
    fails, here, before = F.col("fails"), F.col("case.here"), F.col("case.before")
    caught, early = fails.bitwiseAND(here) != 0, fails.bitwiseAND(before) != 0

    def total(condition: Column, column: str = "docs") -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast("long")

    sums = tried.groupBy("part", here.alias("here"), before.alias("before")).agg(
        total(~caught & ~early).alias("kept"), total(caught & ~early).alias("removed"), total(caught & early).alias("redundant"),
        total(fails == here).alias("unique_fails"), total(caught & ~early, "good").alias("good_lost"),
        total(caught & ~early, "bad").alias("toxic_lost"))
    orders = sums.join(small_table(spark, steps, "filter_order string, step int, here int, before int"), ["here", "before"])
    return orders.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
                         F.sum("removed").over(Window.partitionBy("part", "here")).alias("shapley"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of five filters over all documents, by language and in all orders."""
    failed = written(spark, failed_filters(spark, read_input(spark, folder, "documents")), "failed-filters")
    return interaction_report(spark, failed, read_input(spark, folder, "labels"))
