"""Exact top-k similarity search of a table of query vectors against a vector index.

The index is the large side. It is never shuffled on the fast path: each index partition
is scored against the whole query block with one matrix product (NumPy over Arrow
batches), and only a partial top-k per query leaves the task. A final ``row_number``
window per query (planned by Spark as a partial plus final ``WindowGroupLimit``) picks
the k best. No pair of (query, chunk) is ever emitted as a row unless it is a candidate.

The query block reaches the tasks as a broadcast only when its size has been measured
and fits ``broadcast_limit_bytes``. With larger query sets, queries and index rows are both
written as blocks, and each task reads some blocks of either side: for each pair of them it
computes one block matrix product, and it keeps a running top-k per query. Only these hits are
shuffled, never a vector, so what is shuffled grows with the number of queries alone.

Ranking: cosine similarity in double precision, ordered by the score rounded to 6
decimals descending, then by the tie columns ascending. Local top-k keeps every row
within a small margin of the k-th score, so rounding cannot drop a true member.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.session import new_work_dir

# Candidates within this distance of the local k-th best score are kept, so that ranking by
# the score rounded to 6 decimals can never lose a true top-k member.
_MARGIN = 2e-6
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
#: One block of queries or index rows, counted in double precision.
DEFAULT_BLOCK_BYTES = 16 * 1024 * 1024
#: Queries and index rows that are scored at once: at most 32 MB of scores.
TILE_QUERIES, TILE_ROWS = 1024, 4096
#: Queries whose scores are copied at once to find their k-th best.
PARTITIONED = 128


@dataclass(frozen=True)
class Condition:
    """A metadata condition that every query states with a value of its own.

    A row may be a hit only if ``<column of the index> <test> <column of the queries>`` holds; ``test``
    is ``==``, ``<=`` or ``>=``, or ``in`` with an array of allowed values. A null on either side
    never matches.
    """

    column: str
    test: str
    value: str

    def bound(self, values: DataFrame) -> Column | None:
        """A filter that holds for every row any query may get, for the index scan to skip files by."""
        if self.test == "in":
            return None
        low, high = values.agg(F.min(self.value), F.max(self.value)).first()
        if low is None:
            return F.lit(False)
        return {"<=": F.col(self.column) <= high, ">=": F.col(self.column) >= low,
                "==": F.col(self.column).between(low, high)}[self.test]

    def allowed(self, asked: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """For each query and row whether the condition holds."""
        if self.test == "in":
            return np.stack([np.isin(rows, [] if a is None else list(a)) for a in asked]) & _known(rows)[None, :]
        both = _known(asked)[:, None] & _known(rows)[None, :]
        if rows.dtype == object or asked.dtype == object:  # texts: nulls can't be compared
            filler = next((v for v in [*asked, *rows] if v is not None), "")
            asked, rows = (np.array([filler if v is None else v for v in x], dtype=object) for x in (asked, rows))
        test = {"<=": operator.ge, ">=": operator.le, "==": operator.eq}[self.test]
        return test(asked[:, None], rows[None, :]).astype(bool) & both


def _known(values: np.ndarray) -> np.ndarray:
    return ~pd.isna(pd.Series(values)).to_numpy()


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = TILE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``rows`` at a time, so that matrices made from them stay small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _matrix(column: pa.Array, dim: int, dtype: type = np.float64) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list<float> Arrow column as a matrix, plus a validity mask.

    Rows that are null or not ``dim`` long are invalid (zero rows in the matrix).
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    valid = np.ones(n, dtype=bool)
    if column.null_count:
        valid &= ~np.asarray(column.is_null())
    lengths = np.asarray(column.value_lengths().fill_null(0))
    valid &= lengths == dim
    if valid.all() and n:
        return np.array(column.flatten().fill_null(0.0), dtype=dtype).reshape(n, dim), valid
    mat = np.zeros((n, dim), dtype=dtype)
    for i in np.nonzero(valid)[0]:
        row = column[int(i)].values
        if row.null_count:
            valid[i] = False
            continue
        mat[i] = np.asarray(row, dtype=dtype)
    return mat, valid


def _own_type(vectors: T.DataType) -> type:
    """The type that holds these vectors without loss in the least memory."""
    return np.float32 if isinstance(vectors.elementType, T.FloatType) else np.float64


class _TopK:
    """Running partial top-k of one task for a fixed block of queries.

    The query vectors stay in their own type; only those being scored are in double precision.
    """

    def __init__(self, qids: np.ndarray, qmat: np.ndarray, k: int, excludes: dict[int, np.ndarray],
                 conditions: list[tuple[Condition, np.ndarray]] = ()):
        self.norms = np.concatenate([np.zeros(0), *[np.linalg.norm(qmat[at:at + TILE_QUERIES].astype(float), axis=1)
                                                    for at in range(0, len(qmat), TILE_QUERIES)]])
        self.ok = self.norms > 0
        self.qids = qids
        self.qmat = qmat
        self.k = k
        self.floor = np.full(len(qids), -np.inf)
        self.excludes = excludes
        self.conditions = conditions

    def hits(self, mat: np.ndarray, valid: np.ndarray, ties: list[np.ndarray], metadata: list[np.ndarray] = (),
             queries: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, index row, score) worth keeping, from score blocks of bounded size.

        ``queries`` are the query rows to score, all by default. However many queries and index rows meet in a task, only ``TILE_QUERIES`` by
        ``TILE_ROWS`` scores exist at once (by ``k``, if that is more).
        """
        found = []
        queries = np.arange(len(self.qids)) if queries is None else queries
        step = max(TILE_ROWS, self.k)
        for at in range(0, len(mat), step):
            rows = slice(at, at + step)
            keys = [t[rows] for t in ties]
            for first in range(0, len(queries), TILE_QUERIES):
                asked = queries[first:first + TILE_QUERIES]
                allowed = None
                for (condition, values), column in zip(self.conditions, metadata):
                    holds = condition.allowed(values[asked], column[rows])
                    allowed = holds if allowed is None else allowed & holds
                usable = valid[rows] if allowed is None else valid[rows] & allowed.any(axis=0)
                if not usable.any():
                    continue  # nothing here that any of these queries may get
                s = self.scores(mat[rows], usable, keys[0], asked)
                if allowed is not None:
                    s[~allowed] = -np.inf
                q, r = self.candidates(s, keys, asked)
                found.append((asked[q], r + at, s[q, r]))
        none = np.empty(0, dtype=np.int64)
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (none, none, none.astype(float))

    def best(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Which of several calls' hits are still worth keeping: those near each query's ``k`` best."""
        order = np.lexsort((-scores, rows))
        rows, scores = rows[order], scores[order]
        last = np.minimum(np.searchsorted(rows, rows) + self.k, np.searchsorted(rows, rows, "right")) - 1
        return order[scores >= scores[last] - _MARGIN]

    def scores(self, mat: np.ndarray, valid: np.ndarray, keys: np.ndarray | None, asked: np.ndarray | slice = slice(None)):
        norms = np.linalg.norm(mat, axis=1)
        valid = valid & (norms > 0) & np.isfinite(norms)
        s = (self.qmat[asked] / np.where(self.ok, self.norms, 1.0)[asked][:, None]) @ mat.T
        with np.errstate(divide="ignore", invalid="ignore"):
            s /= np.where(valid, norms, 1.0)[None, :]
        s[:, ~valid] = -np.inf
        s[~self.ok[asked], :] = -np.inf
        if self.excludes and keys is not None:
            for i, qi in enumerate(np.arange(len(self.qids))[asked]):
                if qi in self.excludes:
                    s[i, np.isin(keys, self.excludes[qi])] = -np.inf
        return s

    def candidates(self, s: np.ndarray, tie_keys: list[np.ndarray] | None = None,
                   asked: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """(query row, index row) pairs worth keeping from the score block of the queries ``asked``.

        Rows within a margin of the running k-th score are kept. Rows with exactly equal
        scores (copies of one vector) are cut to the ``k`` with the smallest tie keys per
        query, which is exact because ties are broken by those keys; a group of copies holding
        a large share of the index therefore never floods one query's final ranking.
        """
        n = s.shape[1]
        if n == 0:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        floor = self.floor[asked]
        # The k-th score rises only for queries with k better ones here: few, once the first rows are seen.
        rising = np.nonzero(np.count_nonzero(s > floor[:, None], axis=1) >= self.k)[0]
        for at in range(0, len(rising), PARTITIONED):
            part = rising[at:at + PARTITIONED]
            floor[part] = np.partition(s[part], n - self.k, axis=1)[:, n - self.k]
        self.floor[asked] = floor
        keep = s >= np.maximum(floor - _MARGIN, np.finfo(float).min)[:, None]
        rows, cols = np.nonzero(keep)
        if len(rows) <= self.k or not tie_keys or any(t.dtype == object for t in tie_keys):
            return rows, cols
        vals = s[rows, cols]
        order = np.lexsort([*(t[cols] for t in reversed(tie_keys)), -vals, rows])
        rows, cols, vals = rows[order], cols[order], vals[order]
        starts = np.ones(len(rows), dtype=bool)
        starts[1:] = (rows[1:] != rows[:-1]) | (vals[1:] != vals[:-1])
        first = np.maximum.accumulate(np.where(starts, np.arange(len(rows)), 0))
        within = (np.arange(len(rows)) - first) < self.k
        return rows[within], cols[within]


def _excludes(qids_excl, key_dtype) -> dict[int, np.ndarray]:
    out = {}
    for qi, banned in enumerate(qids_excl):
        if banned is not None and len(banned):
            out[qi] = np.asarray([b for b in banned if b is not None], dtype=key_dtype)
    return out


def _result_schema(index: DataFrame, query_id: str, query_type: T.DataType, carry: list[str]) -> T.StructType:
    fields = [T.StructField(query_id, query_type)]
    for c in carry:
        fields.append(T.StructField(c, index.schema[c].dataType))
    fields.append(T.StructField("score", T.DoubleType()))
    return T.StructType(fields)


def vector_column(vectors: pd.Series, dtype: type = np.float64) -> pa.Array:
    """Vectors of a pandas column as Arrow lists."""
    return pa.array(vectors, type=pa.list_(pa.from_numpy_dtype(dtype)))


def vector_rows(vectors: pd.Series, dim: int, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """:func:`_matrix` of a pandas column, with copies of only ``TILE_ROWS`` vectors at a time."""
    mat, valid = np.zeros((len(vectors), dim), dtype), np.zeros(len(vectors), bool)
    for at in range(0, len(vectors), TILE_ROWS):
        rows = slice(at, at + TILE_ROWS)
        mat[rows], valid[rows] = _matrix(vector_column(vectors.iloc[rows], dtype), dim, dtype)
    return mat, valid


def _emit(qids: pa.Array, rows: np.ndarray, cols: np.ndarray, scores: np.ndarray, batch: pa.RecordBatch,
          carry: list[str], query_id: str) -> pa.RecordBatch:
    arrays = [qids.take(pa.array(rows))]
    taken = batch.select(carry).take(pa.array(cols)) if carry else None
    for c in carry:
        arrays.append(taken.column(c))
    arrays.append(pa.array(scores, type=pa.float64()))
    return pa.RecordBatch.from_arrays(arrays, names=[query_id, *carry, "score"])


def empty_frame(schema: T.StructType) -> pd.DataFrame:
    """A zero-row pandas frame whose column dtypes match ``schema`` (Arrow needs them typed)."""
    dtypes = {T.LongType: "int64", T.IntegerType: "int32", T.DoubleType: "float64", T.FloatType: "float32",
              T.BooleanType: "bool"}
    return pd.DataFrame({f.name: pd.Series([], dtype=dtypes.get(type(f.dataType), object)) for f in schema.fields})


def _rank(candidates: DataFrame, query_id: str, k: int, tie_cols: list[str]) -> DataFrame:
    order = [F.round("score", 6).desc(), *[F.col(c).asc() for c in tie_cols]]
    w = Window.partitionBy(query_id).orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def search_top_k(queries: DataFrame, index: DataFrame, *, k: int, query_id: str = "query_id",
                 query_vector: str = "query_vector", key: str | list[str] = "id",
                 vector: str = "embedding", carry: list[str] | None = None,
                 exclude: str | None = None, conditions: list[Condition] | None = None, strategy: str = "auto",
                 broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT,
                 block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """The ``k`` most similar index rows per query.

    ``queries`` holds ``query_id`` and ``query_vector`` (and, with ``exclude``, an array of
    index keys that query must not receive) and the values of the ``conditions`` on metadata.
    All filters apply before ranking, so a query gets ``k`` rows if it may see that many. ``index``
    holds the key column(s), which name a row, ``vector`` and any ``carry`` columns returned with
    each hit. These are joined to the hits after ranking.
    Rows whose vector is null, of another dimension or all zeros are never ranked.

    Returns ``query_id, rank, <keys>, <carry>, score`` with ``rank`` 1..k.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    keys = [key] if isinstance(key, str) else list(key)
    carry_cols = [c for c in dict.fromkeys(carry or []) if c not in keys]
    if exclude is not None and len(keys) != 1:
        raise ValueError("exclusion lists need a single key column")
    conditions = conditions or []
    lists = [*([exclude] if exclude else []), *[c.value for c in conditions if c.test == "in"]]
    q = queries.select(*dict.fromkeys([query_id, query_vector, *lists, *[c.value for c in conditions]]))
    listed = sum((F.coalesce(F.sum(F.greatest(F.size(c), F.lit(0))), F.lit(0)) for c in lists), F.lit(0))
    stats = q.agg(F.count(F.lit(1)).alias("n"), F.max(F.size(query_vector)).alias("dim"), listed.alias("listed")).first()
    n_queries, dim = int(stats["n"]), int(stats["dim"] or 0)
    schema = _result_schema(index, query_id, queries.schema[query_id].dataType, keys)
    if n_queries == 0 or dim <= 0:
        none = T.StructType([*schema.fields, *[index.schema[c] for c in carry_cols]])
        return _rank(index.sparkSession.createDataFrame([], none), query_id, k, keys).select(
            query_id, "rank", *keys, *carry_cols, "score")
    q_bytes = (n_queries * dim + int(stats["listed"])) * 8
    if strategy == "auto":
        strategy = "broadcast" if q_bytes <= broadcast_limit_bytes else "blocked"
    idx = index.select(*dict.fromkeys([*keys, *[c.column for c in conditions], vector]))
    for bound in [c.bound(q) for c in conditions]:
        idx = idx if bound is None else idx.where(bound)
    if strategy == "broadcast":
        if q_bytes > broadcast_limit_bytes:
            raise ValueError(f"query block of {q_bytes} bytes exceeds broadcast_limit_bytes")
        cands = _broadcast_candidates(q, idx, k, query_id, query_vector, exclude, keys, vector, dim, schema, conditions)
    elif strategy == "blocked":
        cands = _blocked_candidates(q, idx, k, query_id, query_vector, exclude, keys, vector, dim, schema, n_queries,
                                    block_bytes, conditions)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    best = _rank(cands, query_id, k, keys).select(query_id, "rank", *keys, "score")
    if carry_cols:  # texts and other columns are read for the hits alone
        hit_bytes = n_queries * k * 16 * (len(keys) + 3)
        best = (F.broadcast(best) if hit_bytes <= broadcast_limit_bytes else best).join(index.select(*keys, *carry_cols), keys)
    return best.select(query_id, "rank", *keys, *carry_cols, "score")


def _broadcast_candidates(q, idx, k, query_id, query_vector, exclude, keys, vector, dim, schema, conditions):
    spark = idx.sparkSession
    table = q.toArrow()
    qids = np.asarray(table.column(query_id).to_numpy(zero_copy_only=False))
    qmat, qvalid = _matrix(table.column(query_vector), dim, _own_type(q.schema[query_vector].dataType))
    qmat[~qvalid] = 0.0
    excl = table.column(exclude).to_pylist() if exclude else []
    stated = [(c, table.column(c.value).to_pandas().to_numpy()) for c in conditions]
    shared = spark.sparkContext.broadcast((qids, qmat, excl, stated))
    key0 = keys[0]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bq_ids, bq_mat, bq_excl, bq_stated = shared.value
        top: _TopK | None = None
        for batch in in_slices(batches):
            if top is None:
                key_type = batch.column(key0).type.to_pandas_dtype()
                top = _TopK(bq_ids, bq_mat, k, _excludes(bq_excl, key_type), bq_stated)
            mat, valid = _matrix(batch.column(vector), dim)
            ties = [np.asarray(batch.column(k_).to_numpy(zero_copy_only=False)) for k_ in keys]
            rows, cols, scores = top.hits(mat, valid, ties, [batch.column(c.column).to_pandas().to_numpy() for c in conditions])
            if len(rows):
                yield _emit(pa.array(bq_ids), rows, cols, scores, batch, keys, query_id)

    return idx.mapInArrow(score, schema)


def _packed(rows: DataFrame, n_rows: int, block_rows: int, name: str) -> DataFrame:
    """``rows`` written as blocks of at most ``block_rows``, one binary value each: ``<name>, <name>_no``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, block_rows):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as stream:
                stream.write_batch(batch)
            yield pa.RecordBatch.from_pydict({name: pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    spark = rows.sparkSession
    blocks = rows.coalesce(max(1, math.ceil(n_rows / block_rows))).mapInArrow(pack, f"{name} binary")
    folder = new_work_dir(spark, "search-blocks")
    # A file for each block, so that Spark never reads or writes several at once.
    blocks.withColumn(f"{name}_no", F.monotonically_increasing_id()).write.option("maxRecordsPerFile", 1).parquet(folder)
    return spark.read.schema(f"{name} binary, {name}_no long").parquet(folder)


def _unpacked(block: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(block.as_buffer()).read_next_batch()


def _blocked_candidates(q, idx, k, query_id, query_vector, exclude, keys, vector, dim, schema, n_queries, block_bytes,
                        conditions):
    block_rows = max(1, block_bytes // (dim * 8))
    asked = _packed(q, n_queries, block_rows, "asked")
    rows = _packed(idx, idx.count(), block_rows, "rows").drop("rows_no")
    q_type = _own_type(q.schema[query_vector].dataType)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each block of queries: the scores to beat, and the best hits so far.
        floors: dict[int, np.ndarray] = {}
        best: dict[int, tuple[np.ndarray, np.ndarray, pa.Table]] = {}
        for pair in (batch.slice(at, 1) for batch in batches for at in range(batch.num_rows)):
            number = pair.column("asked_no")[0].as_py()
            queries, part = _unpacked(pair.column("asked")[0]), _unpacked(pair.column("rows")[0])
            qmat, qvalid = _matrix(queries.column(query_vector), dim, q_type)
            qmat[~qvalid] = 0.0
            banned = queries.column(exclude).to_pylist() if exclude else []
            top = _TopK(np.arange(len(qmat)), qmat, k, _excludes(banned, part.column(keys[0]).type.to_pandas_dtype()),
                        [(c, queries.column(c.value).to_pandas().to_numpy()) for c in conditions])
            top.floor = floors.setdefault(number, top.floor)
            for tile in in_slices([part]):
                mat, valid = _matrix(tile.column(vector), dim)
                found, cols, scores = top.hits(mat, valid, [tile.column(c).to_numpy(zero_copy_only=False) for c in keys],
                                               [tile.column(c.column).to_pandas().to_numpy() for c in conditions])
                if not len(found):
                    continue
                hits = pa.Table.from_batches([_emit(queries.column(query_id), found, cols, scores, tile, keys, query_id)])
                if number in best:
                    found, scores = np.append(best[number][0], found), np.append(best[number][1], scores)
                    hits = pa.concat_tables([best[number][2], hits])
                kept = top.best(found, scores)
                best[number] = found[kept], scores[kept], hits.take(pa.array(kept)).combine_chunks()
        for _, _, hits in best.values():
            yield from hits.to_batches()

    # Each task reads some blocks of both sides from where they are stored; only hits are exchanged.
    # So many tasks share a block of queries as there are cores, however large the index is.
    pairs = rows.coalesce(idx.sparkSession.sparkContext.defaultParallelism).crossJoin(asked.hint("shuffle_replicate_nl"))
    return pairs.mapInArrow(score, schema)
