"""Splitting text into overlapping chunks.

Two splitters, both greedy packers with overlap:

* :func:`recursive_chunks` - character chunks that prefer paragraph, line and word
  boundaries (separators blank line, newline, space, none), sized in code points.
* :func:`sentence_chunks` - whole sentences packed into chunks sized in tokens.

The Spark operators run the splitter in an Arrow UDF that returns
``array<string>`` per row and explode it in the same projection, so the UDF is evaluated
once per row and nothing is shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.operators.batches import in_pieces

RECURSIVE_SEPARATORS = ["\n\n", "\n", " ", ""]

# A sentence ends at a newline, or at '.', '!' or '?' followed by white space.
_SENTENCE_END = re.compile(r"\n|(?<=[.!?])\s+")


def _check_sizes(size: int, overlap: int) -> None:
    if not (0 <= overlap < size):
        raise ValueError(f"need 0 <= chunk_overlap < chunk_size, got {overlap} and {size}")


# --------------------------------------------------------------------------- recursive characters


def _packed(starts: list[int], ends: list[int], size: int, overlap: int) -> Iterator[tuple[int, int]]:
    """Chunks over neighbouring pieces of a text, given where each piece starts and ends.

    A chunk reaches to the last piece that ends within ``size`` of its start. The next one
    starts at the first piece that is within ``overlap`` of that end and from which the
    following piece still fits.
    """
    first = 0
    while True:
        after = bisect_right(ends, starts[first] + size)
        yield starts[first], ends[after - 1]
        if after == len(ends):
            return
        earliest = max(ends[after - 1] - overlap, ends[after] - size)
        first = min(bisect_left(starts, earliest, first), after)


def _chunk_spans(text: str, start: int, end: int, separators: list[str], size: int, overlap: int) -> Iterator[tuple[int, int]]:
    """Cut ``text[start:end]`` at its coarsest separator; pieces over ``size`` are cut at the finer ones."""
    at = next((i for i, s in enumerate(separators) if text.find(s, start, end) >= 0), len(separators) - 1)
    separator, finer = separators[at], separators[at + 1:]
    if separator:
        breaks = [m.span() for m in re.compile(re.escape(separator)).finditer(text, start, end)]
        pieces = zip([start, *(b for _, b in breaks)], [*(a for a, _ in breaks), end])
    else:
        finer, pieces = [], zip(range(start, end), range(start + 1, end + 1))
    for fits, run in groupby(pieces, key=lambda piece: piece[1] - piece[0] <= size):
        if fits:
            yield from _packed(*map(list, zip(*run)), size, overlap)
        else:
            for a, b in run:
                yield from _chunk_spans(text, a, b, finer, size, overlap) if finer else [(a, b)]


def recursive_chunks(text: str | None, chunk_size: int = 500, chunk_overlap: int = 50,
                     separators: list[str] | None = None) -> list[str]:
    """Split ``text`` into trimmed, non-empty chunks of at most ``chunk_size`` code points."""
    _check_sizes(chunk_size, chunk_overlap)
    if not text:
        return []
    spans = _chunk_spans(text, 0, len(text), separators or RECURSIVE_SEPARATORS, chunk_size, chunk_overlap)
    return [chunk for a, b in spans if (chunk := text[a:b].strip())]


# --------------------------------------------------------------------------- sentences


def split_sentences(text: str | None) -> list[str]:
    """Trimmed, non-empty sentences of ``text``."""
    if not text:
        return []
    return [s for s in (p.strip() for p in _SENTENCE_END.split(text)) if s]


def whitespace_tokens(text: str) -> int:
    return len(text.split())


def sentence_chunks(text: str | None, max_tokens: int = 500, overlap_tokens: int = 50,
                    count_tokens: Callable[[str], int] | None = None) -> list[str]:
    """Pack whole sentences into chunks of at most ``max_tokens`` tokens, joined by one space.

    A sentence longer than ``max_tokens`` is cut into runs of ``max_tokens`` words. When the
    next sentence does not fit, the next chunk starts with the longest tail of sentences of
    the closed chunk holding at most ``overlap_tokens`` tokens that leaves room for it.
    """
    _check_sizes(max_tokens, overlap_tokens)
    count = count_tokens or whitespace_tokens
    units: list[tuple[str, int]] = []
    for sentence in split_sentences(text):
        n = count(sentence)
        if n <= max_tokens:
            units.append((sentence, n))
            continue
        words = sentence.split()
        for i in range(0, len(words), max_tokens):
            run = " ".join(words[i : i + max_tokens])
            units.append((run, count(run)))
    chunks: list[str] = []
    current: list[tuple[str, int]] = []
    total = 0
    for unit, n in units:
        if current and total + n > max_tokens:
            chunks.append(" ".join(u for u, _ in current))
            tail: list[tuple[str, int]] = []
            kept = 0
            for u, m in reversed(current):
                if kept + m > overlap_tokens or kept + m + n > max_tokens:
                    break
                tail.append((u, m))
                kept += m
            current, total = tail[::-1], kept
        current.append((unit, n))
        total += n
    if current:
        chunks.append(" ".join(u for u, _ in current))
    return chunks


# --------------------------------------------------------------------------- Spark operators

_CHUNKS = T.ArrayType(T.StringType())


def _chunk_udf(splitter: Callable[[str | None], list[str]]):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_pieces(batches):
            yield pa.array([splitter(t.as_py()) for t in texts], pa.list_(pa.string()))

    return F.arrow_udf(run, _CHUNKS)


def recursive_chunks_column(text: Column | str, chunk_size: int = 500, chunk_overlap: int = 50) -> Column:
    """``array<string>`` of recursive character chunks of ``text``."""
    _check_sizes(chunk_size, chunk_overlap)
    fn = _chunk_udf(lambda t: recursive_chunks(t, chunk_size, chunk_overlap))
    return fn(F.col(text) if isinstance(text, str) else text)


def sentence_chunks_column(text: Column | str, max_tokens: int = 500, overlap_tokens: int = 50) -> Column:
    """``array<string>`` of sentence chunks of ``text``."""
    _check_sizes(max_tokens, overlap_tokens)
    fn = _chunk_udf(lambda t: sentence_chunks(t, max_tokens, overlap_tokens))
    return fn(F.col(text) if isinstance(text, str) else text)


def spread_for_python(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame over the cluster before a costly Python stage.

    Large single-file inputs arrive as one partition; a Python splitter over them would run
    on one core. Only repartitions when there are fewer input partitions than cores.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def explode_chunks(df: DataFrame, chunks: Column, keep: list[str], idx_col: str = "chunk_idx",
                   text_col: str = "content") -> DataFrame:
    """One row per chunk: ``keep`` columns, a 0-based ``idx_col`` and the chunk text.

    The splitter call sits directly inside ``posexplode`` so it is evaluated once per row.
    Rows without chunks vanish.
    """
    exploded = df.select(*keep, F.posexplode(chunks).alias("_pos", "_chunk"))
    return exploded.select(*keep, F.col("_pos").cast("bigint").alias(idx_col), F.col("_chunk").alias(text_col))


def chunk_sentences(df: DataFrame, text_col: str, keep: list[str], max_tokens: int = 500,
                    overlap_tokens: int = 50, idx_col: str = "chunk_idx", out_col: str = "content") -> DataFrame:
    """Sentence chunks of each row's text, one row per chunk, numbered from 0 per row."""
    spread = spread_for_python(df.select(*keep, text_col))
    return explode_chunks(spread, sentence_chunks_column(text_col, max_tokens, overlap_tokens),
                          keep, idx_col, out_col)


def chunk_recursive(df: DataFrame, text_col: str, keep: list[str], chunk_size: int = 500,
                    chunk_overlap: int = 50, idx_col: str = "chunk_idx", out_col: str = "text") -> DataFrame:
    """Recursive character chunks of each row's text, one row per chunk, numbered from 0 per row."""
    spread = spread_for_python(df.select(*keep, text_col))
    return explode_chunks(spread, recursive_chunks_column(text_col, chunk_size, chunk_overlap),
                          keep, idx_col, out_col)
