"""Packing tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm.common import numbered, small_table, written
from docsift.llm.encoding import SPLIT_PATTERN, TextEncoder
from docsift.session import ship_package
from docsift.sources.tables import read_input


def tokenizer_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids from a ``tokenizers`` file of byte-level BPE whose ids are in order of its merges.

    Such files write each byte as one printable character: itself if it is printable, else
    the next character from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(map(to_byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}


@lru_cache(maxsize=1)
def _worker_encoder(shared: Broadcast) -> TextEncoder:
    encoding = tiktoken.Encoding("shared", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
    return TextEncoder(encoding.encode_ordinary)


def token_pieces(spark: SparkSession, docs: DataFrame, ranks: dict[bytes, int], length: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``length`` if there are more.

    Returns ``(id, piece, start, length, ids_crc32)``. What is over a multiple of ``length``
    makes the first piece. Null and empty texts have ``end_id`` alone.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)  # the vocabulary, of fixed size
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _worker_encoder(shared)
        for texts in batches:
            out = []
            for text in texts:
                ids = encoder.packed(text or "") + end
                n = len(ids) // 4
                edges = [0, *range(n % length or length, n + 1, length)]
                out.append([{"start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
                            for a, b in zip(edges, edges[1:])])
            yield pd.Series(out)

    pieces = F.pandas_udf(cut, "array<struct<start: long, length: long, ids_crc32: long>>")(text_col)
    return (docs.select(F.col(id_col).alias("id"), F.posexplode(pieces).alias("piece", "at"))
            .select("id", "piece", "at.*"))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[dict]:
    """Best-fit packing of ``counts[length]`` pieces of each length, longest first.

    Pieces of one length are interchangeable, and so are sequences with the same gap. So a
    superstep takes all pieces of a length at once: they sweep to the next gap that is large
    enough, the first by rank get its sequences, the others go on to the gap after it, and
    new sequences open when no gap is left. Then the gaps are updated for the next length.
    Sequences with one gap are kept as runs of consecutive numbers, so the plan's size
    depends on ``capacity``, not on the number of documents.

    A row says: pieces ``low`` to ``high`` of a length go to the sequences from ``sequence`` on,
    at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            gap = min((g for g in gaps if g >= length), default=0)
            if not gap:
                new = -(-(total - rank) // (capacity // length))
                gaps[capacity], gap, opened = [(opened, new)], capacity, opened + new
            first, run = gaps[gap].pop()
            taken = min(run, total - rank)
            plan.append({"fits": length, "low": rank, "high": rank + taken - 1, "sequence": first, "offset": capacity - gap})
            if taken < run:
                gaps[gap].append((first + taken, run - taken))
            if not gaps[gap]:
                del gaps[gap]
            if gap > length:
                gaps.setdefault(gap - length, []).append((first, taken))
            rank += taken
    return plan


def pack(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    The pieces are counted by length and numbered within each length across the cluster; the
    plan, made from the counts, is broadcast (its size is bounded by ``capacity``).
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    total = sum(counts.values())
    plan = small_table(spark, plan_sequences(counts, capacity),
                       "fits bigint, low bigint, high bigint, sequence bigint, offset bigint")
    ranked = numbered(pieces, ["length"], F.xxhash64("id", "piece", "ids_crc32"), "rank", total)
    return (ranked.join(plan, (F.col("length") == F.col("fits")) & F.col("rank").between(F.col("low"), F.col("high")))
            .withColumn("sequence_id", F.col("sequence") + F.col("rank") - F.col("low"))
            .drop("fits", "low", "high", "sequence", "rank"))


def pack_documents(spark: SparkSession, docs: DataFrame, ranks: dict[bytes, int], length: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole documents into few sequences of at most ``length`` tokens.

    Returns ``(id, piece, start, length, ids_crc32, sequence_id, offset)``, one row per piece.
    Only documents longer than a sequence are cut. Repeated rows are packed each; null ids are
    kept.
    """
    pieces = written(spark, token_pieces(spark, docs, ranks, length, end_id, id_col, text_col), "token-pieces")
    return pack(spark, pieces, length)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens.

    The tokenizer is ``byte_bpe_50k.json`` in ``tokenizer_dir`` (default: the folder in the
    environment variable ``TOKENIZER_DIR``).
    """
    ranks = tokenizer_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = pack_documents(spark, read_input(spark, folder, "documents"), ranks)
    return packed.select(F.col("id").alias("doc_id"), F.col("piece").cast("int").alias("piece"), "start", "length",
                         "ids_crc32", "sequence_id", "offset")
