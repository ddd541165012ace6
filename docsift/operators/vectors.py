"""Per-row statistics of vector columns, computed in one vectorized Arrow pass.

Spark's higher-order functions over long arrays are interpreted element by element; for
1024-dimension embeddings the checks an index needs (size, null elements, non-finite
elements, all zeros, Euclidean norm) are computed here instead on the Arrow buffers with
NumPy, grouped by vector length so every group is one dense matrix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATS = T.StructType([
    T.StructField("size", T.IntegerType()),
    T.StructField("has_null", T.BooleanType()),
    T.StructField("non_finite", T.BooleanType()),
    T.StructField("all_zero", T.BooleanType()),
    T.StructField("norm", T.DoubleType()),
])

_ARROW_STATS = pa.struct([("size", pa.int32()), ("has_null", pa.bool_()), ("non_finite", pa.bool_()),
                          ("all_zero", pa.bool_()), ("norm", pa.float64())])


#: Vectors that are measured at once; this bounds the memory of a task.
ROWS = 1024


def list_stats(arr: pa.Array) -> pa.Array:
    """Statistics of every row of a ``list<float>`` Arrow array (null rows give a null struct)."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    return pa.concat_arrays([_slice_stats(arr.slice(at, ROWS)) for at in range(0, max(len(arr), 1), ROWS)])


def _slice_stats(arr: pa.Array) -> pa.Array:
    n = len(arr)
    row_null = np.asarray(arr.is_null()) if arr.null_count else np.zeros(n, dtype=bool)
    lengths = np.asarray(arr.value_lengths().fill_null(0), dtype=np.int64)
    offsets = np.asarray(arr.offsets, dtype=np.int64)
    child = arr.values.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets[:n] - offsets[0]
    values = np.asarray(child.fill_null(0.0) if child.null_count else child, dtype=np.float64)
    child_null = np.asarray(child.is_null()) if child.null_count else None
    has_null = np.zeros(n, dtype=bool)
    non_finite = np.zeros(n, dtype=bool)
    all_zero = np.ones(n, dtype=bool)
    norm = np.zeros(n, dtype=np.float64)
    for length in np.unique(lengths[~row_null]):
        if length == 0:
            continue
        rows = np.nonzero((lengths == length) & ~row_null)[0]
        idx = offsets[rows][:, None] + np.arange(length)[None, :]
        mat = values[idx]
        if child_null is not None:
            has_null[rows] = child_null[idx].any(axis=1)
        finite = np.isfinite(mat)
        non_finite[rows] = ~finite.all(axis=1)
        all_zero[rows] = ~(mat != 0).any(axis=1)
        with np.errstate(over="ignore", invalid="ignore"):
            norm[rows] = np.sqrt((mat * mat).sum(axis=1))
    sizes = pa.array(lengths.astype(np.int32), mask=row_null)
    fields = [sizes, pa.array(has_null, mask=row_null), pa.array(non_finite, mask=row_null),
              pa.array(all_zero, mask=row_null), pa.array(norm, mask=row_null)]
    return pa.StructArray.from_arrays(fields, fields=list(_ARROW_STATS), mask=pa.array(row_null))


_stats_udf = F.arrow_udf(list_stats, STATS)


def vector_stats(vec: Column | str) -> Column:
    """``struct<size, has_null, non_finite, all_zero, norm>`` of a vector column (null for null)."""
    return _stats_udf(F.col(vec) if isinstance(vec, str) else vec)
