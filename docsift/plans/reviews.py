"""Review enrichment: deduplicate loads, annotate from model replies, join customers, draft replies.

``reviews`` arrives as loads, with replays and re-deliveries; ``model_replies`` holds the
model's recorded answers per review and task (it stands for the model here); ``shoppers``
are the customers. One customer writes a tenth of all reviews, so the customer join is
salted for hot keys unless the customer table is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.functions import ai
from docsift.operators.inference import complete_prompts
from docsift.operators.joins import salted_join
from docsift.operators.prompts import chat_messages, load_template, match_label, render, strip_ws
from docsift.session import new_work_dir
from docsift.sources.tables import VersionedTable, publish_table, read_input

ANNOTATION = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("entity_sentiment", T.StringType()),
    T.StructField("followup", T.StringType()),
    T.StructField("followup_reason", T.StringType()),
])
REVIEW_COLS = ["review_id", "review_date", "customer_id", "review", "loaded_at"]
ANNOTATED_COLS = ["review_id", "customer_id", "review_date", "review", "loaded_at", "firstname", "lastname",
                  "order_count", "product_name", "entity_sentiment", "followup", "followup_reason"]


# --------------------------------------------------------------------------- building blocks


def current_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id: the delivery with the greatest ``loaded_at``.

    ``max`` of a struct led by ``loaded_at`` is a partial aggregation, so replays are
    combined before the shuffle and a review with many deliveries never gathers in one row set.
    """
    latest = reviews.groupBy("review_id").agg(
        F.max(F.struct("loaded_at", "review_date", "customer_id", "review")).alias("_r"))
    return latest.select("review_id", "_r.review_date", "_r.customer_id", "_r.review", "_r.loaded_at")


def latest_reply(replies: DataFrame, task: str) -> DataFrame:
    """Per review id with replies of ``task``: the non-null reply with the latest request
    (ties to the larger ``reply_id``); null when every reply is null."""
    rows = replies.where(F.col("task") == task)
    order = F.when(F.col("reply").isNotNull(), F.struct("requested_at", "reply_id"))
    return rows.groupBy("review_id").agg(F.max_by("reply", order).alias("reply"))


def distinct_replies(replies: DataFrame, task: str) -> DataFrame:
    """Replies of ``task``, identical rows once, one row per ``reply_id``."""
    return replies.where(F.col("task") == task).dropDuplicates(["reply_id"])


def with_annotation(df: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Add the four annotation fields and ``ok`` parsed from each row's model reply.

    Sentiment and follow-up are trimmed and upper-cased and kept only when they are one of
    the allowed values; the reply is parsed once per row.
    """
    typed = ai.typed_replies(df, reply_col, ANNOTATION, "_parsed", "ok")
    norm = typed.select("*", F.upper(strip_ws(F.col("_parsed.entity_sentiment"))).alias("_s"),
                        F.upper(strip_ws(F.col("_parsed.followup"))).alias("_f"))
    return norm.select(
        *[c for c in df.columns],
        F.col("_parsed.product_name").alias("product_name"),
        F.when(F.col("_s").isin("POSITIVE", "NEUTRAL", "NEGATIVE"), F.col("_s")).alias("entity_sentiment"),
        F.when(F.col("_f").isin("Y", "N"), F.col("_f")).alias("followup"),
        F.col("_parsed.followup_reason").alias("followup_reason"),
        "ok")


def annotations(replies: DataFrame) -> DataFrame:
    """``review_id, product_name, entity_sentiment, followup, followup_reason, ok, reply``."""
    latest = latest_reply(replies, "annotate")
    return with_annotation(latest.select("review_id", "reply")).select(
        "review_id", "product_name", "entity_sentiment", "followup", "followup_reason", "ok", "reply")


def join_customers(reviews: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Inner join on ``customer_id`` (one copy of the key), safe for the heavy customer."""
    return salted_join(reviews, shoppers, "customer_id", "inner", salt_by=["review_id", "loaded_at"])


def annotate(reviews: DataFrame, notes: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The current reviews with their annotations (see :func:`annotations`) and customers."""
    current = current_reviews(reviews)
    joined = current.join(notes.drop("ok", "reply"), "review_id", "left")
    annotated = join_customers(joined, shoppers.select("customer_id", "firstname", "lastname", "order_count"))
    return annotated.select(*ANNOTATED_COLS)


def response_prompt(template: str) -> Column:
    """The reply-request prompt for a row; null when any slot value is null."""
    values = {c: F.col(c) for c in ["firstname", "lastname", "order_count", "product_name", "followup_reason"]}
    values["order_count"] = F.col("order_count").cast("string")
    return render(template, values)


def template(spark: SparkSession, tables: str, name: str) -> dict:
    return load_template(read_input(spark, tables, "prompt_templates"), name)


# --------------------------------------------------------------------------- a live model

#: What an annotation reply must hold. ``keywords`` and ``pattern`` tell the offline model where to look.
ANNOTATION_REPLY = {"type": "object", "properties": {
    "product_name": {"type": "found", "pattern": r"\bThe ((?:\S+ ){0,5}?\S+) (?=(?:is|was|has|costs|arrived|tasted|goes|made|broke)\b)"},
    "entity_sentiment": {"type": "label", "options": {"positive": "POSITIVE", "neutral": "NEUTRAL", "negative": "NEGATIVE"}},
    "followup": {"type": "label", "options": {"positive": "N", "negative": "Y"}},
    "followup_reason": {"type": "opening", "words": 12}}}


def register_review_functions(spark: SparkSession, annotate_wording: str, response_wording: str) -> None:
    """Two SQL functions for reviews, worded by templates.

    ``annotate_review(review)`` returns product, sentiment, follow-up flag and reason as a record;
    ``generate_response(firstname, lastname, order_count, product_name, followup_reason)`` drafts a message.
    """
    ai.register(spark)
    ai.register_typed(spark, "ask_annotation", ANNOTATION.simpleString(), response_schema=ANNOTATION_REPLY)
    ai.register_prompt(spark, "annotate_review", "review STRING", annotate_wording, ANNOTATION.simpleString(), "ask_annotation")
    ai.register_prompt(spark, "generate_response", "firstname STRING, lastname STRING, order_count INT, product_name STRING, "
                       "followup_reason STRING", response_wording, "STRING", "ask_llm_model")


def answer_current_reviews(spark: SparkSession, reviews: DataFrame, shoppers: DataFrame, annotate_wording: str,
                           response_wording: str, root: str) -> DataFrame:
    """Annotate every current review of a known customer, and draft a message where one is needed.

    Equal reviews are sent once and get equal annotations. Annotations are written to
    ``reviews_annotated`` below ``root`` before anything follows from them, replies that can't be
    parsed included (``ok`` is false); the result with its drafts is written to ``reviews_answer``.
    """
    rows = join_customers(current_reviews(reviews), shoppers.select("customer_id", "firstname", "lastname", "order_count"))
    asked = rows.withColumn("prompt", render(annotate_wording, {"review": F.col("review")}))
    replied = complete_prompts(asked.withColumn("_m", F.when(F.col("prompt").isNotNull(), chat_messages(F.col("prompt")))), "_m",
                               "annotation_raw", error_col=None, response_schema=ANNOTATION_REPLY).drop("_m")
    replied = VersionedTable(spark, f"{root}/replies").write(replied)
    annotated = VersionedTable(spark, f"{root}/reviews_annotated").write(with_annotation(replied, "annotation_raw"))
    drafts = annotated.withColumn("response_prompt", F.when(F.col("followup") == "Y", response_prompt(response_wording)))
    drafts = complete_prompts(drafts.withColumn("_m", F.when(F.col("response_prompt").isNotNull(), chat_messages(F.col("response_prompt")))),
                              "_m", "response_draft", error_col=None, max_tokens=300)
    return VersionedTable(spark, f"{root}/reviews_answer").write(drafts.select(
        "review_id", "customer_id", "prompt", "annotation_raw", "product_name", "entity_sentiment", "followup", "followup_reason", "ok",
        "response_prompt", "response_draft"))


# --------------------------------------------------------------------------- registered jobs


def answer_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """All current reviews annotated by the model, with a drafted message where a follow-up is needed."""
    return answer_current_reviews(spark, read_input(spark, tables, "reviews"), read_input(spark, tables, "shoppers"),
                                  template(spark, tables, "annotate_review")["template"],
                                  template(spark, tables, "review_response")["template"], new_work_dir(spark, "answered-reviews"))


def dedupe_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """One current row per review id, dropping replayed loads and superseded deliveries."""
    return current_reviews(read_input(spark, tables, "reviews"))


def annotate_review(spark: SparkSession, tables: str) -> DataFrame:
    """Product, sentiment, follow-up flag and reason of each review from the model's JSON reply."""
    notes = annotations(read_input(spark, tables, "model_replies"))
    return notes.select("review_id", "product_name", "entity_sentiment", "followup", "followup_reason", "ok")


def ai_query_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Annotation replies typed as records; rows that fail keep their raw reply in a side table."""
    replies = distinct_replies(read_input(spark, tables, "model_replies"), "annotate")
    typed = ai.typed_replies(replies.select("reply_id", "review_id", "reply"), "reply", ANNOTATION)
    out = VersionedTable(spark, new_work_dir(spark, "typed-replies")).write(
        typed.select("reply_id", "review_id", "reply", "parsed", "ok"))
    return out.select("reply_id", "review_id", "parsed", "ok")


def ai_classify(spark: SparkSession, tables: str) -> DataFrame:
    """The topic label of each recorded classification reply (null unless it names a label)."""
    replies = distinct_replies(read_input(spark, tables, "model_replies"), "classify")
    labels = ["quality", "delivery", "price", "service"]
    return replies.select("reply_id", "review_id", match_label(F.col("reply"), labels).alias("label"))


def ai_predicate(spark: SparkSession, tables: str) -> DataFrame:
    """Each review's true/false answer from the latest usable predicate reply."""
    latest = latest_reply(read_input(spark, tables, "model_replies"), "predicate")
    return latest.select("review_id", ai.reply_boolean("reply").alias("answer"))


def ai_extract(spark: SparkSession, tables: str) -> DataFrame:
    """E-mail address and phone number found in each current review."""
    current = current_reviews(read_input(spark, tables, "reviews"))
    return current.select("review_id", ai.ai_extract("review", ["email", "phone"]).alias("extracted"))


def ai_mask(spark: SparkSession, tables: str) -> DataFrame:
    """Each current review with e-mail addresses and phone numbers masked."""
    current = current_reviews(read_input(spark, tables, "reviews"))
    return current.select("review_id", ai.ai_mask("review", ["email", "phone"]).alias("masked"))


def annotate_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Annotated current reviews joined to their customers, saved as ``reviews_annotated``."""
    root = new_work_dir(spark, "reviews")
    notes = VersionedTable(spark, f"{root}/parsed_replies").write(annotations(read_input(spark, tables, "model_replies")))
    VersionedTable(spark, f"{root}/unparsed_replies").write(notes.where(~F.col("ok")).select("review_id", "reply"))
    annotated = annotate(read_input(spark, tables, "reviews"), notes, read_input(spark, tables, "shoppers"))
    return publish_table(spark, "reviews_annotated", annotated, root)


def review_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews, follow-ups and distinct customers per product and sentiment."""
    annotated = annotate(read_input(spark, tables, "reviews"), annotations(read_input(spark, tables, "model_replies")),
                         read_input(spark, tables, "shoppers"))
    return annotated.groupBy("product_name", "entity_sentiment").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(F.col("followup") == "Y", 1)).alias("n_followup"),
        F.countDistinct("customer_id").alias("n_customers"))


def followups(spark: SparkSession, tables: str) -> DataFrame:
    annotated = annotate(read_input(spark, tables, "reviews"), annotations(read_input(spark, tables, "model_replies")),
                         read_input(spark, tables, "shoppers"))
    return annotated.where(F.col("followup") == "Y")


def generate_response(spark: SparkSession, tables: str) -> DataFrame:
    """The prompt asking for a kind message to each customer whose review needs a follow-up."""
    wording = template(spark, tables, "review_response")["template"]
    return followups(spark, tables).select("review_id", response_prompt(wording).alias("prompt"))


def draft_review_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Drafted replies for every review needing a follow-up, saved as ``reviews_answer``."""
    wording = template(spark, tables, "review_response")["template"]
    rows = followups(spark, tables).withColumn("prompt", response_prompt(wording))
    drafted = complete_prompts(rows.withColumn("_m", chat_messages(F.col("prompt"))), "_m", "response_draft",
                               error_col=None, max_tokens=300)
    cols = ["review_id", "customer_id", "firstname", "lastname", "order_count", "product_name",
            "followup_reason", "prompt", "response_draft"]
    return publish_table(spark, "reviews_answer", drafted.select(*cols), new_work_dir(spark, "reviews"))


def join_reviews_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Every loaded review paired with its customer (unknown and null customers drop out)."""
    reviews = read_input(spark, tables, "reviews")
    shoppers = read_input(spark, tables, "shoppers")
    joined = join_customers(reviews, shoppers)
    return joined.select("review_id", "customer_id", "review_date", "review", "loaded_at",
                         "firstname", "lastname", "order_count")


def ordered_limit(spark: SparkSession, tables: str) -> DataFrame:
    """The ten current reviews with the smallest ids (a repeatable sample)."""
    current = current_reviews(read_input(spark, tables, "reviews"))
    return current.orderBy("review_id").limit(10).select("review_id", "customer_id", "review")


def checked_rows(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """One row ``n_checked`` when every row satisfies ``condition``; otherwise the job fails."""
    guard = F.assert_true(F.coalesce(condition, F.lit(False)), F.lit(message))
    counted = df.agg(F.count(F.lit(1)).alias("n"), F.max(guard.cast("int")).alias("_g"))
    # n_checked depends on the guard, so the check cannot be pruned away.
    return counted.select((F.col("n") + F.coalesce(F.col("_g").cast("bigint"), F.lit(0))).alias("n_checked"))


def assert_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Fails when a review has a null id; otherwise the number of reviews checked."""
    reviews = read_input(spark, tables, "reviews")
    return checked_rows(reviews, F.col("review_id").isNotNull(), "review_id IS NOT NULL failed")


def replace_table_with_comment(spark: SparkSession, tables: str) -> DataFrame:
    """Replace ``fake_reviews`` with the current reviews and set its comment."""
    current = current_reviews(read_input(spark, tables, "reviews"))
    publish_table(spark, "fake_reviews", current, new_work_dir(spark, "catalog"), comment="Raw Review Data")
    return spark.table("fake_reviews")


# --------------------------------------------------------------------------- prompting over reviews


def sentiment_label(reply: Column) -> Column:
    return match_label(reply, ["positive", "neutral", "negative"])


def prompt_chain(spark: SparkSession, tables: str) -> DataFrame:
    """The annotation prompt rendered per review, sent once per distinct prompt, reply saved."""
    wording = template(spark, tables, "annotate_review")["template"]
    current = current_reviews(read_input(spark, tables, "reviews"))
    rows = current.select("review_id", render(wording, {"review": F.col("review")}).alias("prompt"))
    answered = complete_prompts(rows.withColumn("_m", chat_messages(F.col("prompt"))), "_m", "annotation_raw",
                                error_col=None)
    out = VersionedTable(spark, new_work_dir(spark, "prompt-chain")).write(
        answered.select("review_id", "prompt", "annotation_raw"))
    return out


def _sentiment_job(spark: SparkSession, tables: str, template_name: str, extra: dict[str, Column]) -> DataFrame:
    wording = template(spark, tables, template_name)["template"]
    current = current_reviews(read_input(spark, tables, "reviews"))
    rows = current.select("review_id", render(wording, {"input": F.col("review"), **extra}).alias("prompt"))
    answered = complete_prompts(rows.withColumn("_m", chat_messages(F.col("prompt"))), "_m", "reply", error_col=None)
    saved = VersionedTable(spark, new_work_dir(spark, template_name)).write(answered.select("review_id", "prompt", "reply"))
    return saved.select("review_id", "prompt", "reply", sentiment_label(F.col("reply")).alias("sentiment"))


def prompt_zero_shot(spark: SparkSession, tables: str) -> DataFrame:
    """Sentiment of each review from a bare instruction, normalised to a label."""
    return _sentiment_job(spark, tables, "zero_shot_sentiment", {})


def few_shot_block(examples: DataFrame, task: str = "sentiment") -> str:
    """Labelled examples of ``task`` in id order, as one text block separated by '###'."""
    shown = F.format_string("Text: %s\nSentiment: %s", "text", "label").alias("shown")
    listed = F.array_sort(F.collect_list(F.struct("example_id", shown)))
    return examples.where(F.col("task") == task).agg(
        F.array_join(F.transform(listed, lambda e: e["shown"]), "\n###\n")).first()[0]


def prompt_few_shot(spark: SparkSession, tables: str) -> DataFrame:
    """Sentiment of each review after the labelled examples, normalised to a label."""
    block = few_shot_block(read_input(spark, tables, "shot_examples"))
    return _sentiment_job(spark, tables, "few_shot_sentiment", {"examples": F.lit(block)})


# --------------------------------------------------------------------------- reference SQL (DuckDB)

# One current row per review id.
DEDUPE_REVIEWS_SQL = """
SELECT review_id, review_date, customer_id, review, loaded_at FROM reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
"""

JOIN_REVIEWS_CUSTOMERS_SQL = """
SELECT r.review_id, customer_id, r.review_date, r.review, r.loaded_at, s.firstname, s.lastname, s.order_count
FROM reviews r JOIN shoppers s USING (customer_id)
"""

ORDERED_LIMIT_SQL = f"""
SELECT review_id, customer_id, review FROM ({DEDUPE_REVIEWS_SQL}) ORDER BY review_id LIMIT 10
"""

ASSERT_ROWS_SQL = "SELECT count(*) AS n_checked FROM reviews"

# Phone numbers: three digits, '-', four digits, not adjoined by digits (RE2 has no look-around,
# so the neighbours are matched and kept).
_PHONE_SQL = r"(^|[^0-9])([0-9]{3}-[0-9]{4})([^0-9]|$)"
_EMAIL_SQL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"

AI_EXTRACT_SQL = f"""
SELECT review_id,
  CASE WHEN review IS NOT NULL THEN MAP {{
    'email': nullif(regexp_extract(review, '{_EMAIL_SQL}', 0), ''),
    'phone': nullif(regexp_extract(review, '{_PHONE_SQL}', 2), '')}} END AS extracted
FROM ({DEDUPE_REVIEWS_SQL})
"""

AI_MASK_SQL = f"""
SELECT review_id,
  regexp_replace(regexp_replace(regexp_replace(review, '{_EMAIL_SQL}', '[MASKED]', 'g'),
                 '{_PHONE_SQL}', '\\1[MASKED]\\3', 'g'), '{_PHONE_SQL}', '\\1[MASKED]\\3', 'g') AS masked
FROM ({DEDUPE_REVIEWS_SQL})
"""

# A reply trimmed, lower-cased and stripped of one final '.'.
_NORM_SQL = "regexp_replace(lower(regexp_replace(reply, '^\\s+|\\s+$', '', 'g')), '\\.$', '')"

AI_CLASSIFY_SQL = f"""
SELECT DISTINCT reply_id, review_id,
  CASE WHEN {_NORM_SQL} IN ('quality', 'delivery', 'price', 'service') THEN {_NORM_SQL} END AS label
FROM model_replies WHERE task = 'classify'
"""

# The non-null reply with the latest request per review (ties to the larger reply id).
_LATEST_REPLY_SQL = """
SELECT review_id, max_by(reply, CASE WHEN reply IS NOT NULL THEN
         strftime(requested_at, '%Y-%m-%d %H:%M:%S.%f') || lpad(CAST(reply_id AS VARCHAR), 20, '0') END) AS reply
FROM model_replies WHERE task = '{task}' GROUP BY review_id
"""

AI_PREDICATE_SQL = f"""
SELECT review_id, CASE WHEN {_NORM_SQL} IN ('true', 't', 'yes', 'y', '1') THEN true
                       WHEN {_NORM_SQL} IN ('false', 'f', 'no', 'n', '0') THEN false END AS answer
FROM ({_LATEST_REPLY_SQL.format(task='predicate')})
"""

# Fenced replies lose their first line and a final ``` line; the rest must be one JSON object.
_BODY_SQL = """
regexp_replace(CASE WHEN starts_with(t, '```')
                    THEN regexp_replace(regexp_replace(t, '^[^\\n]*(\\n|$)', ''), '(^|\\n)```$', '')
                    ELSE t END, '^\\s+|\\s+$', '', 'g')
"""

ANNOTATE_REVIEW_SQL = f"""
WITH latest AS ({_LATEST_REPLY_SQL.format(task='annotate')}),
t AS (SELECT review_id, regexp_replace(reply, '^\\s+|\\s+$', '', 'g') AS t FROM latest),
b AS (SELECT review_id, {_BODY_SQL} AS body FROM t),
w AS (SELECT review_id, CASE WHEN json_valid(body) THEN body END AS body FROM b),
v AS (SELECT review_id, body, coalesce(json_type(body) = 'OBJECT', false) AS ok FROM w),
p AS (SELECT review_id, ok, CASE WHEN ok THEN body END AS body FROM v)
SELECT review_id,
  CASE WHEN ok THEN json_extract_string(body, '$.product_name') END AS product_name,
  CASE WHEN ok AND upper(trim(json_extract_string(body, '$.entity_sentiment'))) IN ('POSITIVE', 'NEUTRAL', 'NEGATIVE')
       THEN upper(trim(json_extract_string(body, '$.entity_sentiment'))) END AS entity_sentiment,
  CASE WHEN ok AND upper(trim(json_extract_string(body, '$.followup'))) IN ('Y', 'N')
       THEN upper(trim(json_extract_string(body, '$.followup'))) END AS followup,
  CASE WHEN ok THEN json_extract_string(body, '$.followup_reason') END AS followup_reason,
  ok
FROM p
"""

ANNOTATE_REVIEWS_SQL = f"""
SELECT r.review_id, customer_id, r.review_date, r.review, r.loaded_at, s.firstname, s.lastname, s.order_count,
       a.product_name, a.entity_sentiment, a.followup, a.followup_reason
FROM ({DEDUPE_REVIEWS_SQL}) r
LEFT JOIN ({ANNOTATE_REVIEW_SQL}) a USING (review_id)
JOIN shoppers s USING (customer_id)
"""

REVIEW_SUMMARY_SQL = f"""
SELECT product_name, entity_sentiment, count(*) AS n_reviews,
       count(*) FILTER (WHERE followup = 'Y') AS n_followup, count(DISTINCT customer_id) AS n_customers
FROM ({ANNOTATE_REVIEWS_SQL}) GROUP BY ALL
"""

GENERATE_RESPONSE_SQL = f"""
SELECT a.review_id,
  replace(replace(replace(replace(replace(t.template, '{{firstname}}', a.firstname), '{{lastname}}', a.lastname),
          '{{order_count}}', CAST(a.order_count AS VARCHAR)), '{{product_name}}', a.product_name),
          '{{followup_reason}}', a.followup_reason) AS prompt
FROM ({ANNOTATE_REVIEWS_SQL}) a CROSS JOIN (SELECT template FROM prompt_templates WHERE name = 'review_response') t
WHERE a.followup = 'Y'
"""
