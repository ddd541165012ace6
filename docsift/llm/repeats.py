"""Removal of word sequences that an earlier document already has."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift.session import ship_package
from docsift.sources.tables import read_input

#: Bytes of text in one block, the unit that a Python task holds at once (a longer text is a block of its own).
BLOCK_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTE_CODES = np.random.default_rng(20).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64, so that sums of results behave like random ones."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """64-bit hashes of the spans of ``codes``: polynomials in ``base``, taken from running sums."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(base, len(codes)), out=sums[1:])
    back = _powers(pow(base, -1, 1 << 64), len(codes) + 1)
    return _mixed((sums[ends] - sums[starts]) * back[starts])


class _Block:
    """The words of a block's texts, as hashes in one row, with the document of each word."""

    def __init__(self, ids: list, texts: list[bytes | None]):
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0))
        data = np.frombuffer(b" ".join(texts[i] or b"" for i in order) + b" ", np.uint8)
        space = _SPACE[data]
        edges = np.flatnonzero(np.diff(space, prepend=True))  # a word's start, its end, the next start...
        self.starts, self.ends = edges[::2], edges[1::2]
        lengths = np.array([len(texts[i] or b"") + 1 for i in order])
        self.text_starts = np.cumsum(lengths) - lengths
        self.doc = np.searchsorted(self.text_starts, self.starts, "right") - 1
        self.order = np.array(order, np.int64)
        self.known = np.array([ids[i] is not None for i in order], bool)
        self.ids = np.array([ids[i] or 0 for i in order], np.int64)
        self.words = _span_hashes(_BYTE_CODES[data], self.starts, self.ends, _BASE)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window of ``length`` words inside one document with an id."""
        starts = np.arange(max(0, len(self.words) - length + 1))
        inside = (self.doc[starts] == self.doc[starts + length - 1]) & self.known[self.doc[starts]]
        starts = starts[inside]
        return starts, _span_hashes(self.words, starts, starts + length, _STEP)


def _half(length: int) -> int:
    return -(-length // 2)


def _seeds(block: _Block, length: int, half: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``length`` words, its start and the smallest hash among its halves.

    Equal windows have the same smallest half, so one lookup decides for a window whether it
    can be repeated at all.
    """
    starts, _ = block.windows(length)
    at, hashes = block.windows(half)
    by_word = np.zeros(len(block.words) + 1, np.uint64)
    by_word[at] = hashes
    least = by_word[starts]
    for i in range(1, length - half + 1):
        np.minimum(least, by_word[starts + i], out=least)
    return starts, least


def _seen(block: _Block, starts: np.ndarray, hashes: np.ndarray, name: int) -> pa.Table:
    """Each hash of a block once, with the smallest id that has it and how much more the largest is.

    The second number is 0 for most hashes, which keeps the exchanged rows small.
    """
    hashes, at, back = np.unique(hashes, return_index=True, return_inverse=True)
    last = np.zeros(len(hashes), np.int64)
    last[back] = block.ids[block.doc[starts]]  # documents are in order of id: the last one stays
    order = np.argsort(at)  # in order of documents, rows share most bytes with their neighbours and exchange small
    hashes, at, last = hashes[order], at[order], last[order]
    first = block.ids[block.doc[starts[at]]]
    return pa.table({"hash": hashes.view(np.int64), "block": np.full(len(at), name, np.int64),
                     "first": first, "more": last - first})


def _look_up(hashes: np.ndarray, found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are among the answers for this block, and the row of each one's answer."""
    known = found.column("hash").to_numpy().view(np.uint64)
    if not len(known):
        return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
    order = np.argsort(known)
    at = order[np.minimum(np.searchsorted(known, hashes, sorter=order), len(known) - 1)]
    return known[at] == hashes, at


_SEEN = "hash long, block long, first long, more long"


def _read(table: pa.Table) -> tuple[_Block, int]:
    return (_Block(table.column("id").to_pylist(), table.column("text").to_pylist()),
            table.column("block")[0].as_py())


def _shared(seen: DataFrame) -> DataFrame:
    """The hashes of each block that several documents share, with the first one's id.

    ``later`` tells whether the block has a document after that one. A hash comes once from
    each block, so even a passage that all documents share makes no large group.
    """
    over = Window.partitionBy("hash")
    return (seen.withColumn("last", F.col("first") + F.col("more"))
            .withColumn("least", F.min("first").over(over)).withColumn("most", F.max("last").over(over))
            .where("least < most")
            .select("block", "hash", F.col("least").alias("first"), F.expr("last > least").alias("later")))


def remove_repeats(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 13, keep_layout: bool = False) -> DataFrame:
    """Remove words covered by a window of words that also starts in a document with a smaller id.

    Windows are found by doubling: half windows are looked up first, and only those repeated
    in several documents are extended to the whole length and looked up again. The search
    ends when no candidates survive or the length reaches ``window``; longer windows couldn't
    cover further words. Of the half windows inside a window only the one with the smallest
    hash is looked up, which cuts the rows that are exchanged to about a quarter of the words.

    Returns the input's columns but the text as struct ``row``, with ``n_words``, ``n_removed`` and ``kept``:
    the kept words joined by one space or, with ``keep_layout``, the text without the removed
    words and the white space after them. Windows are judged on the input, not on what is
    left. Words are runs without ASCII white space, compared by a 64-bit hash. Null and empty
    texts have no words. A document without an id neither loses words nor takes any from
    others. Rows that repeat an id are judged alike. Ids are integers.
    """
    ship_package(spark)
    if window < 2:
        raise ValueError("a window has two words or more")
    half = _half(window)
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    others = [docs[c] for c in docs.columns if c != text_col]
    texts = docs.select(F.struct(*others).alias("row"), F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("text"))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    # All three passes over the texts read the same shuffle files.
    texts = texts.repartition(max(blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))), "block")

    def look_up_halves(table: pa.Table) -> pa.Table:
        block, name = _read(table)
        return _seen(block, *_seeds(block, window, half), name)

    def look_up_windows(key, table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows or not found.num_rows:
            return _seen(_Block([], []), np.zeros(0, np.int64), np.zeros(0, np.uint64), 0)
        block, name = _read(table)
        alive, _ = _look_up(_seeds(block, window, half)[1], found)
        starts, hashes = block.windows(window)
        return _seen(block, starts[alive], hashes[alive], name)

    def cut(key, table: pa.Table, found: pa.Table) -> pa.Table:
        block, _ = _read(table)
        starts, hashes = block.windows(window)
        shared, at = _look_up(hashes, found)
        starts, at = starts[shared], at[shared]
        starts = starts[found.column("first").to_numpy()[at] < block.ids[block.doc[starts]]]
        covered = np.zeros(len(block.words) + 1, np.int64)
        np.add.at(covered, starts, 1)
        np.add.at(covered, np.minimum(starts + window, len(block.words)), -1)
        gone = np.cumsum(covered)[:-1] > 0
        docs_in = len(block.ids)
        n_words = np.bincount(block.doc, minlength=docs_in)
        n_removed = np.bincount(block.doc[gone], minlength=docs_in)
        first_word = np.cumsum(n_words) - n_words
        source, kept = table.column("text").to_pylist(), [None] * docs_in
        for i, at in enumerate(block.order):
            text, lost = source[at], gone[first_word[i]:first_word[i] + n_words[i]]
            if not n_removed[i]:
                kept[at] = text if keep_layout else b" ".join((text or b"").split())
            elif not keep_layout:
                kept[at] = b" ".join(w for w, x in zip(text.split(), lost) if not x)
            else:
                begins = [m.start() for m in _WORD.finditer(text)] + [len(text)]
                parts = [text[:begins[0]], *(text[a:b] for a, b, x in zip(begins, begins[1:], lost) if not x)]
                kept[at] = b"".join(parts)
        back = np.empty(docs_in, np.int64)
        back[block.order] = np.arange(docs_in)
        return pa.table({"row": table.column("row"), "n_words": n_words[back], "n_removed": n_removed[back],
                         "kept": pa.array(kept, pa.binary())})

    halves = _shared(texts.groupBy("block").applyInArrow(look_up_halves, _SEEN)).select("block", "hash")
    wholes = _shared(texts.groupBy("block").cogroup(halves.groupBy("block")).applyInArrow(look_up_windows, _SEEN))
    wholes = wholes.where("later").drop("later")
    result = f"row {texts.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept binary"
    cleaned = texts.groupBy("block").cogroup(wholes.groupBy("block")).applyInArrow(cut, result)
    return cleaned.withColumn("kept", F.col("kept").cast("string"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words without 13-word windows that an earlier document has."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    cleaned = remove_repeats(spark, docs)
    return cleaned.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
