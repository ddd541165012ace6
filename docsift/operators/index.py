"""Vector indexes kept as ordinary tables.

An index is a versioned Parquet table of ``(key, payload..., embedding, norm)`` plus a
manifest (key column, vector column, dimension, metric, embedding model) stored with each
published version. Validation sends rows that cannot be searched to a quarantine with
the first failing reason. Synchronisation applies a change feed by key and publishes a
new version; the manifest entry is written last, so readers never see a partial index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.operators.embedding import embed_texts
from docsift.operators.vectors import vector_stats
from docsift.operators.joins import small_side
from docsift.sources.tables import VersionedTable

def vector_problem(stats: Column, dim: int, duplicated: Column, key: str) -> Column:
    """The first reason a row cannot enter a ``dim``-dimension cosine index, or null.

    ``stats`` is the :func:`~docsift.operators.vectors.vector_stats` struct of the vector.
    """
    return (F.when(F.col(key).isNull(), "null_key")
            .when(duplicated, "duplicate_id")
            .when(stats.isNull(), "null_embedding")
            .when(stats["size"] != dim, "wrong_dimension")
            .when(stats["has_null"], "null_element")
            .when(stats["non_finite"], "non_finite")
            .when(stats["all_zero"], "zero_vector"))


def duplicated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once (a narrow aggregation over the key column only)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") > 1).select(key, F.lit(True).alias("_dup")))


def validate_vectors(df: DataFrame, key: str = "id", vector: str = "embedding", dim: int = 1024) -> DataFrame:
    """``df`` with ``reason`` (first failing reason, null when indexable) and ``dimension``.

    Duplicate keys are found by aggregating the key column alone; the (normally tiny) set
    of duplicated keys is broadcast back when bounded, so the wide rows are not shuffled.
    """
    dups = small_side(duplicated_keys(df, key))
    flagged = df.join(dups, key, "left").withColumn("_stats", vector_stats(vector))
    stats = F.col("_stats")
    return (flagged
            .withColumn("reason", vector_problem(stats, dim, F.coalesce(F.col("_dup"), F.lit(False)), key))
            .withColumn("dimension", stats["size"])
            .withColumn("norm", stats["norm"])
            .drop("_dup", "_stats"))


@dataclass
class IndexSpec:
    """Manifest of a vector index."""

    key: str = "id"
    vector: str = "embedding"
    dimension: int = 1024
    metric: str = "cosine"
    model: str = "text-embedder-1024"

    def as_props(self) -> dict:
        return {"key": self.key, "vector": self.vector, "dimension": self.dimension,
                "metric": self.metric, "model": self.model}

    @classmethod
    def from_props(cls, props: dict) -> "IndexSpec":
        return cls(props["key"], props["vector"], int(props["dimension"]), props["metric"], props["model"])


def index_rows(valid: DataFrame, spec: IndexSpec, payload: list[str]) -> DataFrame:
    """Indexable rows with their double-precision norm."""
    norm = F.col("norm") if "norm" in valid.columns else vector_stats(spec.vector)["norm"]
    return valid.select(spec.key, *payload, spec.vector, norm.alias("norm"))


class VectorIndex:
    """A published vector index: a versioned table plus its manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)
        self.spark = spark

    def exists(self) -> bool:
        return self.table.exists()

    @property
    def spec(self) -> IndexSpec:
        return IndexSpec.from_props(self.table.props())

    def read(self) -> DataFrame:
        return self.table.read()

    def publish(self, rows: DataFrame, spec: IndexSpec, extra: dict | None = None) -> DataFrame:
        return self.table.write(rows, props={**spec.as_props(), **(extra or {})})

    def drop(self) -> None:
        self.table.unpublish()

    def check_model(self, model: str, dimension: int | None = None) -> None:
        """Refuse queries embedded by another model or of another dimension."""
        spec = self.spec
        if model != spec.model:
            raise ValueError(f"index {self.table.root} was embedded with {spec.model!r}, not {model!r}")
        if dimension is not None and dimension != spec.dimension:
            raise ValueError(f"index dimension is {spec.dimension}, not {dimension}")


def build_from_vectors(source: DataFrame, spec: IndexSpec, payload: list[str]) -> tuple[DataFrame, DataFrame]:
    """(index rows, quarantine rows) of precomputed vectors."""
    checked = validate_vectors(source, spec.key, spec.vector, spec.dimension)
    good = index_rows(checked.where(F.col("reason").isNull()), spec, payload)
    bad = checked.where(F.col("reason").isNotNull()).select(spec.key, "reason", "dimension")
    return good, bad


def embed_text_rows(source: DataFrame, text_col: str, model: str, key: str = "id",
                    payload: list[str] | None = None) -> DataFrame:
    """Rows with ``embedding``, ``norm`` and ``reason`` (null when the row can be indexed).

    Each distinct text is embedded once. Rows with null text (``null_text``) or text without
    terms (``no_terms``) get a reason.
    """
    payload = payload or []
    cols = list(dict.fromkeys([key, *payload, text_col]))
    embedded = embed_texts(source.select(*cols), text_col, "embedding", model, distinct_texts=True)
    with_stats = embedded.withColumn("_stats", vector_stats("embedding"))
    reason = (F.when(F.col(text_col).isNull(), "null_text")
              .when(F.col("_stats.all_zero"), "no_terms"))
    return with_stats.select(*cols, "embedding", F.col("_stats.norm").alias("norm"), reason.alias("reason"))


def build_from_text(source: DataFrame, text_col: str, model: str, dim: int, key: str = "id",
                    payload: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(index rows, left-out rows) for a text column embedded on the way.

    Both come from the same lazy plan; write them through one split write (as the text
    index build does) when the model must be asked only once.
    """
    marked = embed_text_rows(source, text_col, model, key, payload)
    cols = [c for c in marked.columns if c != "reason"]
    return marked.where(F.col("reason").isNull()).select(*cols), marked.where(F.col("reason").isNotNull()).select(key, "reason")


def describe(source: DataFrame, spec: IndexSpec) -> DataFrame:
    """One row describing an index over ``source``: counts, dimensions seen, searchable rows."""
    checked = validate_vectors(source, spec.key, spec.vector, spec.dimension)
    v = F.col(spec.vector)
    return checked.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(spec.key).alias("n_keys"),
        F.count(F.when(v.isNull(), 1)).alias("n_null_embeddings"),
        F.min(F.when(v.isNotNull(), F.size(v))).cast("int").alias("min_dimension"),
        F.max(F.when(v.isNotNull(), F.size(v))).cast("int").alias("max_dimension"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_indexable"),
    ).select("*", F.lit(spec.dimension).alias("dimension"), F.lit(spec.metric).alias("metric"),
             F.lit(spec.key).alias("key_column"))


# --------------------------------------------------------------------------- change feeds


def latest_changes(changes: DataFrame, key: str = "id", version: str = "commit_version") -> DataFrame:
    """The winning change per key: identical rows once, then the largest version.

    Uses a partial aggregation (``max`` of a struct led by the version), so a key with
    many changes never gathers its rows in one place.
    """
    cols = [c for c in changes.columns if c not in (key,)]
    packed = F.struct(F.col(version).alias("_v"), *[F.col(c) for c in cols if c != version])
    win = changes.groupBy(key).agg(F.max(packed).alias("_w"))
    return win.select(key, F.col("_w._v").alias(version), *[F.col(f"_w.{c}").alias(c) for c in cols if c != version])


def apply_changes(base: DataFrame, changes: DataFrame, *, key: str = "id", payload: list[str],
                  version: str = "commit_version", change_type: str = "change_type",
                  base_version: Column | None = None) -> DataFrame:
    """Bring ``base`` up to date with a change feed.

    The winner per key is the change with the largest version. A winning insert or update
    sets the payload (an insert of an existing key replaces it); a delete removes the key.
    Untouched rows keep ``base_version`` (0 by default). The base side is only filtered by
    an anti-join against the changed keys, broadcast when that key set is bounded.
    """
    winners = latest_changes(changes.select(key, version, change_type, *payload), key, version)
    changed_keys = small_side(winners.select(key))
    kept = base.join(changed_keys, key, "left_anti").select(
        key, *payload, (base_version if base_version is not None else F.lit(0).cast("bigint")).alias("version"))
    upserts = winners.where(F.col(change_type) != "delete").select(
        key, *payload, F.col(version).cast("bigint").alias("version"))
    return kept.unionByName(upserts)


def row_digest(df: DataFrame, cols: list[str]) -> Column:
    """SHA-256 of a canonical JSON rendering of the columns ``cols`` of ``df`` (nulls included).

    Vectors are compared by value: a negative zero equals zero.
    """
    def plain(c: str) -> Column:
        element = getattr(df.schema[c].dataType, "elementType", None)
        if isinstance(element, (T.FloatType, T.DoubleType)):
            return F.transform(c, lambda x: x + F.lit(0.0).cast(element)).alias(c)
        return F.col(c)

    return F.sha2(F.to_json(F.struct(*map(plain, cols))), 256)


def snapshot_changes(old: DataFrame, new: DataFrame, key: str = "id", payload: list[str] | None = None,
                     text_col: str = "content") -> DataFrame:
    """Change rows turning snapshot ``old`` into ``new``: insert, update or delete per key.

    Only ``(key, row digest, text digest)`` is shuffled, not the rows themselves; digests
    are SHA-256 of a canonical rendering, so equal rows (nulls equal, vectors element by
    element) have equal digests. ``content_changed`` is true when the text must be
    embedded again (inserts and text edits).
    """
    payload = payload or [c for c in new.columns if c != key]

    def digests(df: DataFrame, tag: str) -> DataFrame:
        return df.select(key, row_digest(df, payload).alias(f"{tag}_row"), row_digest(df, [text_col]).alias(f"{tag}_text"))

    joined = digests(old, "o").join(digests(new, "n"), key, "full_outer")
    kind = (F.when(F.col("o_row").isNull(), "insert")
            .when(F.col("n_row").isNull(), "delete")
            .when(F.col("o_row") != F.col("n_row"), "update"))
    content_changed = (F.when(kind == "insert", True).when(kind == "delete", False)
                       .otherwise(F.col("o_text") != F.col("n_text")))
    return (joined.withColumn("change_type", kind).where(F.col("change_type").isNotNull())
            .select(key, "change_type", content_changed.alias("content_changed")))


def dedupe_copies(df: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """One row per set of rows equal in ``compare`` (nulls equal): the one with the smallest key.

    Only ``(key, digest)`` pairs are shuffled to find the copy sets (SHA-256 of a canonical
    rendering of ``compare``); the rows to drop — every copy but the first — are then
    removed by an anti-join that is broadcast when that set is bounded, so the wide rows
    (vectors, text) never move.
    """
    digests = df.select(key, row_digest(df, compare).alias("_d"))
    firsts = digests.groupBy("_d").agg(F.min(key).alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = firsts.where(F.col("_n") > 1).select("_d", "_first")
    drop = (digests.join(small_side(repeated), "_d").where(F.col(key) != F.col("_first")).select(key))
    return df.join(small_side(drop), key, "left_anti").select(key, *compare)
