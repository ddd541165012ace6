"""Documents: parsing file bytes, pages, document text, chunk keys and identities.

Parsing runs the injected extractor (see :mod:`docsift.models`) in an Arrow UDF; a file that cannot be read yields ``ok = false`` and an ``error`` instead of failing
the job. Everything after parsing is built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.models import ExtractError, default_extractor
from docsift.operators.batches import in_pieces

PAGE = T.StructType([T.StructField("page_number", T.LongType()), T.StructField("text", T.StringType())])
PAGES = T.ArrayType(PAGE)
PARSED = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("pages", PAGES),
    T.StructField("error", T.StringType()),
])
_ARROW_PARSED = pa.struct([("title", pa.string()), ("author", pa.string()),
                           ("pages", pa.list_(pa.struct([("page_number", pa.int64()), ("text", pa.string())]))),
                           ("error", pa.string())])
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("num_pages", T.LongType()),
    T.StructField("pages", PAGES),
])


# --------------------------------------------------------------------------- names


def file_name(path: Column) -> Column:
    """The part of a path or URL after the last '/'."""
    return F.substring_index(path, "/", -1)


def file_stem(name: Column) -> Column:
    """``name`` without its last extension; a name without '.' or with only a leading one is kept."""
    stripped = F.regexp_extract(name, r"^(.+)\.[^.]*$", 1)
    return F.when(stripped == "", name).otherwise(stripped)


def has_extension(path: Column, ext: str) -> Column:
    """True when ``path`` ends with ``ext``, ignoring case."""
    return F.lower(path).endswith(ext.lower())


# --------------------------------------------------------------------------- parsing


def parse_udf(extractor=None):
    """Arrow UDF ``bytes -> struct<title, author, pages, error>`` using ``extractor``."""
    backend = extractor or default_extractor()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = backend.open()
        for contents in in_pieces(batches):
            parsed = []
            for data in contents:
                try:
                    title, author, texts = reader.extract(data.as_py())
                    pages = [{"page_number": i + 1, "text": t} for i, t in enumerate(texts)]
                    parsed.append({"title": title, "author": author, "pages": pages})
                except ExtractError as exc:
                    parsed.append({"error": str(exc)})
            yield pa.array(parsed, _ARROW_PARSED)

    return F.arrow_udf(run, PARSED)


def parse_documents(files: DataFrame, path_col: str = "path", content_col: str = "content",
                    extractor=None) -> DataFrame:
    """One row per file: ``path, filename, title, author, num_pages, pages, ok, error``.

    ``filename`` is the last path segment without its last extension. Bytes are dropped
    right after parsing so later stages carry only text.
    """
    parsed = files.select(path_col, parse_udf(extractor)(F.col(content_col)).alias("_p"))
    ok = F.col("_p.error").isNull()
    return parsed.select(
        F.col(path_col).alias("path"),
        file_stem(file_name(F.col(path_col))).alias("filename"),
        F.col("_p.title").alias("title"),
        F.col("_p.author").alias("author"),
        F.when(ok, F.size("_p.pages").cast("bigint")).alias("num_pages"),
        F.col("_p.pages").alias("pages"),
        ok.alias("ok"),
        F.col("_p.error").alias("error"),
    )


def pdf_files(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Files whose path ends with '.pdf' in any letter case."""
    return files.where(has_extension(F.col(path_col), ".pdf"))


def page_texts(pages: Column) -> Column:
    """Page texts (null text as '') joined with newlines, in page order."""
    return F.array_join(F.transform(pages, lambda p: F.coalesce(p["text"], F.lit(""))), "\n")


def explode_pages(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per page element, in array order; a null page text becomes ''."""
    exploded = docs.select(*keep, F.explode("pages").alias("_page"))
    return exploded.select(*keep, F.col("_page.page_number").alias("page_number"),
                           F.coalesce(F.col("_page.text"), F.lit("")).alias("text"))


# --------------------------------------------------------------------------- keys


def chunk_key(*parts: Column | str) -> Column:
    """Stable 64-bit key: the first 15 hex digits of MD5 over the parts joined by '|'.

    Any engine can recompute it; 60 bits keep the value non-negative.
    """
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("|"))
        cols.append((F.col(p) if isinstance(p, str) else p).cast("string"))
    return F.conv(F.substring(F.md5(F.concat(*cols)), 1, 15), 16, 10).cast("bigint")


def id_collisions(df: DataFrame, id_col: str, key_cols: list[str]) -> DataFrame:
    """Ids given to more than one distinct key (only the id and key columns are read)."""
    keyed = df.select(id_col, F.struct(*key_cols).alias("_k")).distinct()
    return keyed.groupBy(id_col).count().where(F.col("count") > 1)


def assert_unique_ids(df: DataFrame, id_col: str, key_cols: list[str]) -> None:
    """Raise when two different keys share an id."""
    clash = id_collisions(df, id_col, key_cols).limit(5).collect()
    if clash:
        raise ValueError(f"{id_col} collision for ids {[r[id_col] for r in clash]}")


def with_checked_ids(df: DataFrame, id_col: str, key_cols: list[str]) -> DataFrame:
    """``df`` that fails when read if two different keys share an id.

    The check rides in the same plan: a window per id compares the smallest and largest
    key and raises through ``assert_true`` on a mismatch.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(id_col)
    key = F.struct(*key_cols)
    ok = F.min(key).over(w) == F.max(key).over(w)
    guard = F.assert_true(ok, F.lit(f"{id_col} collision: two keys share an id"))
    # The id is routed through the assertion so the optimizer cannot prune the check.
    return df.withColumn(id_col, F.coalesce(guard.cast(df.schema[id_col].dataType), F.col(id_col)))


def next_ids(df: DataFrame, id_col: str, floor: Column | int) -> DataFrame:
    """Give rows whose ``id_col`` is null a new unique id above ``floor``; keep supplied ids.

    New ids are ``floor + 1 + monotonically_increasing_id()``: unique across partitions
    without a single-partition window (gaps are allowed).
    """
    base = F.lit(floor) if isinstance(floor, int) else floor
    new_id = base + F.lit(1) + F.monotonically_increasing_id()
    return df.withColumn(id_col, F.coalesce(F.col(id_col), new_id))


def numbered(df: DataFrame, order: str, name: str, root: str) -> DataFrame:
    """``df`` with the rows' positions in ``order`` as column ``name``: 1 to the number of rows, without gaps.

    Rows are sorted by ranges and written under ``root`` once; then each partition's positions
    start behind those of the partitions before it. Only one count for each partition is collected.
    """
    placed = (df.repartitionByRange(order).sortWithinPartitions(order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    placed.write.parquet(root)
    placed = df.sparkSession.read.schema(placed.schema).parquet(root)
    before, starts = 0, []
    for r in placed.groupBy("_part").count().orderBy("_part").collect():
        starts += [F.lit(r["_part"]), F.lit(before)]
        before += r["count"]
    start = F.create_map(*starts)[F.col("_part")] if starts else F.lit(0)
    return placed.withColumn(name, (start + F.col("_at") + 1).cast("bigint")).drop("_part", "_at")
