"""Byte-level BPE encoding of whole texts, and decoding."""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.session import ship_package
from docsift.sources.tables import read_input

#: Splits a text into the pieces that are encoded separately (the pattern of the vocabulary's makers).
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
split_pieces = regex.compile(SPLIT_PATTERN).findall
crowded_space = regex.compile(r"\s ").search
#: Entries that a worker's memory of encoded words and of token pairs may hold.
REMEMBERED = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file: a base64 token and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class PrefixEncoder:
    """BPE by dynamic programming over prefixes.

    The encoding of every prefix of a piece ends in exactly one token: the one that, put
    after the encoding of what stands before it, is not merged or cut otherwise. Whether two
    neighbouring tokens stay as they are depends on these two alone. So one pass that notes
    the last token of each prefix gives the encoding of the piece and of all its prefixes.
    Bytes appended later only add entries, and after an edit only the entries behind it are
    computed again.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self._stays: dict[tuple[bytes, bytes], bool] = {}

    def _merged(self, piece: bytes) -> list[bytes]:
        """The plain encoding, for judging two neighbours: merge the pair of lowest rank until none is left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        never = len(self.ranks)
        ranks = [self.ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < never:
            at = ranks.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            for i in range(max(0, at - 1), min(at + 1, len(ranks))):
                ranks[i] = self.ranks.get(parts[i] + parts[i + 1], never)
        return parts

    def stays(self, left: bytes, right: bytes) -> bool:
        """Whether ``left`` and ``right`` next to each other are encoded as these two tokens."""
        known = self._stays.get((left, right))
        if known is None:
            if len(self._stays) >= REMEMBERED:
                self._stays.clear()
            known = self._stays[left, right] = self._merged(left + right) == ([left, right] if left else [right])
        return known

    def extend(self, piece: bytes, last: list[bytes]) -> list[bytes]:
        """The last token of each prefix of ``piece``, given those of its first ``len(last)`` prefixes."""
        last = [b"", *last]  # entry i is for the first i bytes
        ranks, known = self.ranks, self._stays
        for end in range(len(last), len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = piece[start:end]
                if token in ranks:
                    stays = known.get((last[start], token))
                    if stays or stays is None and self.stays(last[start], token):
                        last.append(token)
                        break
            else:
                raise ValueError(f"no token ends at byte {end}: the vocabulary lacks single bytes")
        return last[1:]

    def text_tokens(self, text: str) -> list[int]:
        """Ids of a text, each piece encoded separately."""
        return [i for piece in split_pieces(text) for i in self.tokens(piece.encode())]

    def tokens(self, piece: bytes, last: list[bytes] | None = None) -> list[int]:
        """Ids of one piece. A piece that is itself a token is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        last, end, ids = last or self.extend(piece, []), len(piece), []
        while end:
            ids.append(self.ranks[last[end - 1]])
            end -= len(last[end - 1])
        return ids[::-1]

    def edit(self, piece: bytes, last: list[bytes], start: int, end: int, new: bytes) -> tuple[bytes, list[bytes]]:
        """Replace bytes ``start`` to ``end``; entries before the edit are kept."""
        piece = piece[:start] + new + piece[end:]
        return piece, self.extend(piece, last[:start])


class TextEncoder(dict):
    """Ids of whole texts, packed as little-endian unsigned 32-bit numbers.

    Texts are cut before each white space, where pieces always end, and the packed ids of
    the parts between are remembered, as most words return.
    """

    def __init__(self, text_ids: Callable[[str], list[int]]):
        super().__init__()
        self._text_ids = text_ids

    def __missing__(self, part: str) -> bytes:
        ids = self._text_ids(part)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(part) <= 40 and len(self) < REMEMBERED:
            self[part] = packed
        return packed

    def packed(self, text: str) -> bytes:
        if crowded_space(text):  # a space after white space belongs to the same piece as that
            return b"".join(map(self.__getitem__, split_pieces(text)))
        first, *others = text.split(" ")
        return self[first] + b"".join([self[" " + word] for word in others])


@lru_cache(maxsize=1)
def _worker_encoder(shared: Broadcast) -> TextEncoder:
    """One encoder for each Python worker, so that later tasks find the words of earlier ones."""
    return TextEncoder(PrefixEncoder(shared.value).text_tokens)


def encoded(spark: SparkSession, text: Column, ranks: dict[bytes, int], check: bool = False) -> Column:
    """Token ids of each text (null counts as empty), with what they decode to if ``check`` is set.

    Returns ``struct<n_tokens, ids, decoded>``, where ``ids`` are packed little-endian 32-bit
    numbers; with ``check`` the last two are their SHA-256 digests instead.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)  # the vocabulary, of fixed size

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _worker_encoder(shared)
        vocabulary = {rank: token for token, rank in shared.value.items()}
        for texts in batches:
            rows = []
            for text in texts:
                ids = encoder.packed(text or "")
                back = decode(ids, vocabulary) if check else None
                rows.append((len(ids) // 4, hashlib.sha256(ids).digest() if check else ids,
                             hashlib.sha256(back).digest() if check else None))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids", "decoded"])

    return F.pandas_udf(encode, "n_tokens long, ids binary, decoded binary")(text)


def decode(ids: bytes, vocabulary: dict[int, bytes]) -> bytes:
    """The bytes of packed ids."""
    return b"".join(map(vocabulary.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(spark: SparkSession, docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text",
                     name: str = "ids") -> DataFrame:
    """Add each text's token ids as packed 32-bit numbers in column ``name`` (replaced if it exists)."""
    return docs.withColumn(name, encoded(spark, F.col(text_col), ranks)["ids"])


def decode_documents(spark: SparkSession, docs: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids",
                     name: str = "text") -> DataFrame:
    """Add the text of packed token ids as column ``name``; null ids give a null text."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([None if ids is None else decode(ids, shared.value) for ids in rows], dtype="object")

    return docs.withColumn(name, F.pandas_udf(decoded, "binary")(ids_col).cast("string"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes decoded from them.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in ``tokenizer_dir`` (default: the folder in
    the environment variable ``TOKENIZER_DIR``).
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_input(spark, folder, "documents").select("doc_id", encoded(spark, F.col("text"), ranks, check=True).alias("t"))
    return docs.select("doc_id", "t.n_tokens", F.lower(F.hex("t.ids")).alias("ids_sha256"),
                       F.lower(F.hex("t.decoded")).alias("decoded_sha256"))
