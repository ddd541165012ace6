"""Synthetic data from a model: ask for batches of records as JSON, type and explode them.

One request per seed row (a product for reviews, a block of customers for their profiles); the reply is
parsed with a declared schema by ``from_json`` and flattened with ``inline``. Replies are
written before they are parsed, so a re-run of the parse never calls the model again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.functions.ai import json_body
from docsift.operators.documents import numbered
from docsift.operators.inference import complete_prompts
from docsift.operators.prompts import chat_messages, render
from docsift.session import new_work_dir
from docsift.sources.tables import VersionedTable, read_input

REVIEW = T.StructType([
    T.StructField("review_date", T.DateType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("review", T.StringType()),
])
CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("firstname", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("order_count", T.IntegerType()),
])

REVIEWS_PROMPT = ("Generate {n} realistic product reviews of {product} written in 2022 as a JSON array. "
                  "Each element has the keys {fields}; review_id runs from {first_id}; "
                  "customer_id is between 1 and {customers}. Reply with JSON only.")
CUSTOMERS_PROMPT = ("Generate {n} customers as a JSON array with the keys {fields}; customer_id runs from "
                    "{first_id} to {last_id}; order_count is an integer under 200. The customers: {customers}. "
                    "Reply with JSON only.")

_REVIEW_WORDS = ["tastes", "great", "arrived", "late", "fresh", "crushed", "would", "buy", "again", "price",
                 "too", "high", "kids", "love", "it", "packaging", "broken", "service", "friendly", "okay"]
_NAME_WORDS = ["Avel", "Brin", "Corra", "Dane", "Elio", "Fenn", "Gale", "Hale", "Iver", "Joss", "Kell", "Lind"]


def field_list(schema: T.StructType) -> str:
    """The schema's field names for the prompt, so the prompt and the parser always agree."""
    return ", ".join(f.name for f in schema.fields)


def _reply_schema(schema: T.StructType, n: int, start: int | None, customers: int | None) -> dict:
    """Shape hint for structured-output backends (the offline stand-in follows it)."""
    props = {}
    for f in schema.fields:
        if f.name in ("review_id",) or (f.name == "customer_id" and customers is None):
            props[f.name] = {"type": "sequence"}
        elif f.name == "customer_id":
            props[f.name] = {"type": "integer", "min": 1, "max": customers}
        elif isinstance(f.dataType, T.DateType):
            props[f.name] = {"type": "date", "year": 2022}
        elif f.name == "order_count":
            props[f.name] = {"type": "integer", "min": 0, "max": 199}
        elif f.name in ("firstname", "lastname"):
            props[f.name] = {"type": "string", "words": _NAME_WORDS, "length": 1}
        else:
            props[f.name] = {"type": "string", "words": _REVIEW_WORDS, "length": 12}
    return {"type": "array", "count": n, "start": start or 1, "items": {"type": "object", "properties": props}}


def generate(spark: SparkSession, seeds: DataFrame, prompt_col: str, schema: T.StructType, reply_shape: dict,
             root: str) -> DataFrame:
    """Send one request per seed row, save the replies, then parse and explode the records.

    Returns the seed columns, ``pos`` (0-based position in the reply) and the record fields.
    Replies that do not parse are saved beside the result with their error.
    """
    asked = complete_prompts(seeds.withColumn("_m", chat_messages(F.col(prompt_col))), "_m", "reply",
                             "error", max_tokens=4000, response_schema=reply_shape)
    replies = VersionedTable(spark, f"{root}/replies").write(asked.drop("_m"))
    parsed = replies.withColumn("_records", F.from_json(json_body(F.col("reply")), T.ArrayType(schema)))
    VersionedTable(spark, f"{root}/unparsed").write(parsed.where(F.col("_records").isNull()).drop("_records"))
    keep = [c for c in seeds.columns]
    exploded = parsed.select(*keep, F.posexplode("_records").alias("pos", "_r"))
    return exploded.select(*keep, "pos", *[F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields])


def generate_fake_reviews(spark: SparkSession, tables: str, per_product: int = 5) -> DataFrame:
    """Synthetic reviews: one request per product of the ``part`` table for ``per_product`` reviews."""
    parts = read_input(spark, tables, "part").select("p_partkey", "p_name")
    customers = read_input(spark, tables, "customer").count()
    seeds = parts.select(
        "p_partkey",
        render(REVIEWS_PROMPT, {
            "n": F.lit(str(per_product)), "product": F.col("p_name"), "fields": F.lit(field_list(REVIEW)),
            "first_id": (F.col("p_partkey") * per_product + 1).cast("string"),
            "customers": F.lit(str(customers))}).alias("prompt"))
    root = new_work_dir(spark, "fake-reviews")
    shape = _reply_schema(REVIEW, per_product, None, customers)
    rows = generate(spark, seeds, "prompt", REVIEW, shape, root)
    # Ids come from each request's own range (product key and position), never from the
    # model, so they cannot collide across requests.
    review_id = F.col("p_partkey") * per_product + F.col("pos") + 1
    return rows.select("review_date", review_id.cast("bigint").alias("review_id"), "customer_id", "review")


def customer_requests(customers: DataFrame, per_request: int, root: str) -> DataFrame:
    """Requests for one made-up profile for each of ``customers``, ``per_request`` of them at a time.

    Customers are numbered from 1 in the order of their keys. Returns ``first_id``, ``last_id``
    and the ``prompt``, which lists the market segment and nation of each customer.
    """
    rows = numbered(customers.select("c_custkey", "c_mktsegment", "c_nationkey"), "c_custkey", "customer_id", root)
    said = F.concat(F.col("customer_id").cast("string"), F.lit(": buys "), F.coalesce(F.lower("c_mktsegment"), F.lit("anything")),
                    F.lit(", nation "), F.coalesce(F.col("c_nationkey").cast("string"), F.lit("unknown")))
    blocks = rows.groupBy(F.floor((F.col("customer_id") - 1) / per_request).alias("block")).agg(
        F.min("customer_id").alias("first_id"), F.max("customer_id").alias("last_id"),
        F.sort_array(F.collect_list(F.struct("customer_id", said.alias("said")))).alias("asked"))
    return blocks.select("first_id", "last_id", render(CUSTOMERS_PROMPT, {
        "n": (F.col("last_id") - F.col("first_id") + 1).cast("string"), "fields": F.lit(field_list(CUSTOMER)),
        "first_id": F.col("first_id").cast("string"), "last_id": F.col("last_id").cast("string"),
        "customers": F.array_join(F.col("asked.said"), "; ")}).alias("prompt"))


def generate_fake_customers(spark: SparkSession, tables: str, per_request: int = 10) -> DataFrame:
    """A made-up profile for each row of ``customer``, with ids from 1 in the order of their keys."""
    root = new_work_dir(spark, "fake-customers")
    seeds = customer_requests(read_input(spark, tables, "customer"), per_request, f"{root}/numbered")
    rows = generate(spark, seeds, "prompt", CUSTOMER, _reply_schema(CUSTOMER, per_request, None, None), root)
    # Ids are the request's range in reply order, so the table holds exactly 1..n.
    in_range = F.col("first_id") + F.col("pos") <= F.col("last_id")
    return rows.where(in_range).select((F.col("first_id") + F.col("pos")).cast("bigint").alias("customer_id"),
                                       "firstname", "lastname", "order_count")
