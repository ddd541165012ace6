"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all documents that the one before kept,
and returns documents with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm import packing, quality, repeats, secrets, simhash
from docsift.llm.common import written
from docsift.sources.tables import read_input


def _with_lengths(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns in order, with ``n_chars`` brought in line with the changed text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the preference model, learned from ``labels``, does not accept."""
    labels = read_input(spark, folder, "labels")
    scored = quality.score_documents(spark, docs, labels, score_name="_quality_score")
    return scored.where(F.col("_quality_score") >= quality.ACCEPTED).drop("_quality_score")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(spark, docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 13 words or more that an earlier document has."""
    cleaned = repeats.remove_repeats(spark, docs, keep_layout=True)
    return _with_lengths(cleaned.select("row.*", F.col("kept").alias("text")), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    return _with_lengths(secrets.redact_secrets(spark, docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    ranks = packing.tokenizer_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack_documents(spark, docs, ranks).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_copies),
    ("substring dedup", cut_repeats),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_input(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
