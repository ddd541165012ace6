"""Embedding text columns with a pluggable model.

The model is opened once per task inside an iterator Arrow UDF and called with requests of
at most ``batch_size`` texts (150 by default, the hosted-endpoint limit), in input order.
Null text gives a null vector without a call. Optionally each distinct text is embedded
only once across the whole table (a shuffle on the text that saves model calls).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.models import DEFAULT_EMBEDDER, get_embedder
from docsift.operators.joins import once_per_value

VECTOR = T.ArrayType(T.FloatType())
MAX_REQUEST = 150


def embedding_udf(model: str = DEFAULT_EMBEDDER, batch_size: int = MAX_REQUEST):
    """An Arrow UDF ``text -> array<float>`` for the named model.

    Within each Arrow batch, texts are deduplicated and sent in requests of at most
    ``batch_size``; a reply of the wrong length or dimension fails the task.
    """
    if not 1 <= batch_size <= MAX_REQUEST:
        raise ValueError(f"batch_size must be within 1..{MAX_REQUEST}")
    backend = get_embedder(model)
    dim = backend.dim

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        client = backend.open()
        for texts in batches:
            coded = texts.dictionary_encode()
            distinct = coded.dictionary
            vectors = np.empty((len(distinct), dim), dtype=np.float32)
            for i in range(0, len(distinct), batch_size):
                request = distinct[i : i + batch_size].to_pylist()
                reply = client.embed(request)
                if len(reply) != len(request):
                    raise RuntimeError(f"model {model} returned {len(reply)} vectors for {len(request)} texts")
                for at, v in enumerate(reply):
                    if len(v) != dim:
                        raise RuntimeError(f"model {model} returned a vector of {len(v)} dimensions, expected {dim}")
                    vectors[i + at] = v
            offsets = np.arange(len(distinct) + 1, dtype=np.int32) * dim
            yield pa.ListArray.from_arrays(offsets, vectors.ravel()).take(coded.indices)

    return F.arrow_udf(run, VECTOR).asNondeterministic()


def embed_column(text: Column | str, model: str = DEFAULT_EMBEDDER, batch_size: int = MAX_REQUEST) -> Column:
    """Column expression embedding ``text`` with ``model``."""
    col = F.col(text) if isinstance(text, str) else text
    return embedding_udf(model, batch_size)(col)


def embed_texts(df: DataFrame, text_col: str, out_col: str = "embedding", model: str = DEFAULT_EMBEDDER,
                batch_size: int = MAX_REQUEST, distinct_texts: bool = False) -> DataFrame:
    """Add ``out_col`` holding the embedding of ``text_col``.

    With ``distinct_texts`` each distinct text is sent to the model once: the distinct texts
    are embedded and joined back (nulls keep a null vector).
    """
    if not distinct_texts:
        return df.withColumn(out_col, embed_column(text_col, model, batch_size))
    return once_per_value(df, text_col, lambda text: embed_column(text, model, batch_size), out_col)


def vector_norm(vec: Column | str) -> Column:
    """Euclidean length of an ``array<float>`` in double precision (null for null)."""
    col = F.col(vec) if isinstance(vec, str) else vec
    return F.sqrt(F.aggregate(col, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine similarity of two equal-length vectors in double precision.

    Null when either side is null, lengths differ, or either vector is all zeros.
    """
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    dot = F.aggregate(F.zip_with(ca, cb, lambda x, y: x.cast("double") * y.cast("double")),
                      F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    denom = vector_norm(ca) * vector_norm(cb)
    return F.when((F.size(ca) == F.size(cb)) & (denom > 0), dot / denom)
