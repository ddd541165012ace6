"""Prompting and retrieval-augmented generation over whole tables of questions.

Templates come from the ``prompt_templates`` table (a small configuration table read under a
row bound) and are rendered in one pass as Spark expressions. Model calls go through the
completion operator; replies that are reused are written to a table first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.functions import ai
from docsift.operators.inference import complete_prompts
from docsift.operators.prompts import abstained, render
from docsift.plans.reviews import current_reviews, template
from docsift.operators.index import VectorIndex
from docsift.plans.search import build_text_index, reranked_context, reranked_hits, vector_search
from docsift.session import new_work_dir
from docsift.sources.tables import VersionedTable, read_input


def request(prompt: Column, system_prompt: str | None) -> Column:
    """The ordered chat request: an optional system message, then the user prompt."""
    user = F.struct(F.lit("user").alias("role"), prompt.alias("content"))
    if system_prompt is None:
        return F.array(user)
    system = F.struct(F.lit("system").alias("role"), F.lit(system_prompt).alias("content"))
    return F.array(system, user)


def ask(df: DataFrame, prompt_col: str, system_prompt: str | None, out_col: str = "reply",
        max_tokens: int = 250, temperature: float = 0.1, keep_messages: bool = False,
        error_col: str | None = None) -> DataFrame:
    """Add the model's reply to each row's prompt (null prompt: null reply, no call).

    With ``error_col`` a permanent failure of a request is reported there (after bounded
    retries) instead of being dropped.
    """
    msgs = request(F.col(prompt_col), system_prompt)
    with_req = df.withColumn("_messages", msgs).withColumn(
        "_send", F.when(F.col(prompt_col).isNotNull(), F.col("_messages")))
    answered = complete_prompts(with_req, "_send", out_col, error_col=error_col, max_tokens=max_tokens,
                                temperature=temperature).drop("_send")
    return answered if keep_messages else answered.drop("_messages")


def saved(spark: SparkSession, purpose: str, df: DataFrame) -> DataFrame:
    """Write model output once before anything reuses it."""
    return VersionedTable(spark, new_work_dir(spark, purpose)).write(df)


# --------------------------------------------------------------------------- templates and chat


def render_prompt(spark: SparkSession, tables: str) -> DataFrame:
    """Every question rendered with every template whose only slot is ``input``."""
    one_slot = F.col("slots") == F.array(F.lit("input"))
    templates = read_input(spark, tables, "prompt_templates").where(one_slot).collect()  # a template is an expression
    questions = read_input(spark, tables, "questions").select("query_id", "input")
    if not templates:
        return questions.select("query_id", F.lit(None).cast("bigint").alias("template_id"),
                                F.lit(None).cast("string").alias("prompt")).limit(0)
    variants = F.array(*[F.struct(F.lit(t["template_id"]).cast("bigint").alias("template_id"),
                                  render(t["template"], {"input": F.col("input")}).alias("prompt"))
                         for t in sorted(templates, key=lambda t: t["template_id"])])
    return questions.select("query_id", F.inline(variants))


def chat_complete(spark: SparkSession, tables: str) -> DataFrame:
    """Each question through the 'abstain' template and its system prompt, at fixed settings."""
    t = template(spark, tables, "abstain")
    questions = read_input(spark, tables, "questions").select("query_id", "input")
    rows = questions.select("query_id", render(t["template"], {"input": F.col("input")}).alias("prompt"))
    answered = ask(rows, "prompt", t["system_prompt"], keep_messages=True, max_tokens=250, temperature=0.1,
                   error_col="error")
    kept = saved(spark, "chat-complete", answered.select(
        "query_id", F.col("_messages").alias("messages"), F.lit(0.1).alias("temperature"),
        F.lit(250).alias("max_tokens"), "reply", "error"))
    return kept.select("query_id", "messages", "temperature", "max_tokens", "reply", "error")


def chat_with_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each conversation's ordered history as the request for the model's next reply."""
    turns = (read_input(spark, tables, "conversations")
             .where(F.col("turn").isNotNull() & F.col("text").isNotNull()
                    & F.col("role").isin("system", "user", "assistant"))
             .select("conv_id", "turn", "role", "text").distinct())
    history = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("_h"))
    messages = F.transform("_h", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("content")))
    rows = history.select("conv_id", messages.alias("messages")).select(
        "conv_id", "messages", F.size("messages").cast("int").alias("n_messages"),
        (F.element_at("messages", -1)["role"] == "user").alias("awaiting_reply"))
    with_req = rows.withColumn("_send", F.when(F.col("awaiting_reply"), F.col("messages")))
    answered = complete_prompts(with_req, "_send", "reply", error_col=None).drop("_send")
    return answered.select("conv_id", "messages", "n_messages", "awaiting_reply", "reply")


def _question_job(spark: SparkSession, tables: str, template_name: str, with_system: bool) -> DataFrame:
    t = template(spark, tables, template_name)
    questions = read_input(spark, tables, "questions").select("query_id", "input")
    rows = questions.select("query_id", render(t["template"], {"input": F.col("input")}).alias("prompt"))
    return saved(spark, template_name, ask(rows, "prompt", t["system_prompt"] if with_system else None))


def prompt_step_by_step(spark: SparkSession, tables: str) -> DataFrame:
    """Each question answered with an instruction to reason step by step."""
    return _question_job(spark, tables, "step_by_step", with_system=False).select("query_id", "prompt", "reply")


def prompt_abstain(spark: SparkSession, tables: str) -> DataFrame:
    """Each question asked with a fixed refusal for uncertainty; refusals are flagged."""
    answered = _question_job(spark, tables, "abstain", with_system=True)
    return answered.select("query_id", "prompt", "reply", abstained(F.col("reply")).alias("abstained"))


def prompt_with_context(spark: SparkSession, tables: str) -> DataFrame:
    """Each question with caller-supplied context (its best vector-search chunk) via a left join."""
    t = template(spark, tables, "with_context")
    hits = vector_search(spark, tables, 1)
    context = hits.select("query_id", F.coalesce(F.col("content"), F.lit("")).alias("context"))
    questions = read_input(spark, tables, "questions").select("query_id", "input")
    rows = questions.join(context, "query_id", "left").select(
        "query_id", F.coalesce(F.col("context"), F.lit("")).alias("context"), "input")
    rows = rows.withColumn("prompt", render(t["template"], {"context": F.col("context"), "input": F.col("input")}))
    return saved(spark, "with-context", ask(rows, "prompt", t["system_prompt"])).select(
        "query_id", "context", "prompt", "reply")


# --------------------------------------------------------------------------- RAG


def assemble_context(spark: SparkSession, tables: str) -> DataFrame:
    """Each question's reranked passages, in rank order, joined into one context text."""
    ranked = reranked_context(spark, tables)
    grouped = ranked.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("content").alias("c"), F.col("pdf_name").alias("s"))))
        .alias("_p"))
    return grouped.select(
        "query_id",
        F.array_join(F.transform("_p", lambda p: p["c"]), "\n\n").alias("context"),
        F.transform("_p", lambda p: p["s"]).alias("sources"),
        F.size("_p").cast("int").alias("n_passages"))


CONTEXT = "array<struct<page_content:string,source:string>>"


def with_context(spark: SparkSession, questions: DataFrame, index: VectorIndex, wording: str) -> DataFrame:
    """``query_id, input, context, prompt``: each question with its two best passages of ten retrieved.

    A null question has an empty context and no prompt; a question without hits an empty context.
    """
    ranked = reranked_hits(spark, questions, index)
    passages = ranked.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("content").alias("page_content"),
                                             F.col("pdf_name").alias("source")))).alias("_p"))
    rows = questions.select("query_id", "input").join(passages, "query_id", "left").select(
        "query_id", "input",
        F.when(F.col("input").isNull() | F.col("_p").isNull(), F.array().cast(CONTEXT))
        .otherwise(F.transform("_p", lambda p: F.struct(p["page_content"].alias("page_content"),
                                                       p["source"].alias("source")))).alias("context"))
    text = F.array_join(F.transform("context", lambda p: p["page_content"]), "\n\n")
    return rows.withColumn("prompt", render(wording, {"context": text, "input": F.col("input")}))


def rag_answer_questions(spark: SparkSession, tables: str, index: VectorIndex | None = None) -> DataFrame:
    """Retrieve ten chunks per question, rerank to two, prompt with them and generate an answer.

    ``index`` is a published text index; without one, it is built from the chunk table.
    """
    t = template(spark, tables, "rag_answer")
    index = index or build_text_index(spark, read_input(spark, tables, "chunk_vectors"))
    rows = with_context(spark, read_input(spark, tables, "questions"), index, t["template"])
    answered = ask(rows, "prompt", t["system_prompt"], out_col="answer", max_tokens=300)
    return saved(spark, "rag-answers", answered.select("query_id", "input", "context", "prompt", "answer"))


# --------------------------------------------------------------------------- model-backed functions


def ai_query(spark: SparkSession, tables: str) -> DataFrame:
    """Each current review sent as a request to the named model endpoint."""
    current = current_reviews(read_input(spark, tables, "reviews"))
    return saved(spark, "ai-query", current.select("review_id", ai.ai_query("stand-in-chat", "review").alias("reply")))


def ai_gen(spark: SparkSession, tables: str) -> DataFrame:
    """Free-form generation for each question."""
    questions = read_input(spark, tables, "questions")
    return saved(spark, "ai-gen", questions.select("query_id", ai.ai_gen("input").alias("generated")))


def ai_fix_grammar(spark: SparkSession, tables: str) -> DataFrame:
    """Each current review with grammar and spelling corrected."""
    current = current_reviews(read_input(spark, tables, "reviews"))
    return saved(spark, "ai-fix-grammar", current.select("review_id", ai.ai_fix_grammar("review").alias("corrected")))


def ai_translate(spark: SparkSession, tables: str) -> DataFrame:
    """Each current review translated into French."""
    current = current_reviews(read_input(spark, tables, "reviews"))
    return saved(spark, "ai-translate", current.select("review_id", F.lit("fr").alias("lang"),
                                                       ai.ai_translate("review", "fr").alias("translated")))


def ai_analyze_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Positive, neutral or negative for each current review."""
    current = current_reviews(read_input(spark, tables, "reviews"))
    return saved(spark, "ai-sentiment", current.select("review_id", ai.ai_analyze_sentiment("review").alias("sentiment")))


def ai_summarize(spark: SparkSession, tables: str) -> DataFrame:
    """A summary of at most 30 words of each parsed document's text."""
    from docsift.operators.documents import page_texts

    docs = read_input(spark, tables, "parsed_docs")
    text = docs.select("filename", page_texts(F.col("pages")).alias("text"))
    return saved(spark, "ai-summarize", text.select("filename", ai.ai_summarize("text", 30).alias("summary")))


def ask_llm_model(spark: SparkSession, tables: str) -> DataFrame:
    """The SQL function that fixes the model, asked about each current review from SQL."""
    ai.register(spark)
    current_reviews(read_input(spark, tables, "reviews")).createOrReplaceTempView("current_reviews")
    answered = spark.sql(
        "SELECT review_id, ask_llm_model(concat('Summarise this review in one sentence: ', review)) AS reply "
        "FROM current_reviews")
    return saved(spark, "ask-llm-model", answered)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

RENDER_PROMPT_SQL = """
SELECT q.query_id, t.template_id, replace(t.template, '{input}', q.input) AS prompt
FROM questions q CROSS JOIN prompt_templates t WHERE t.slots = ['input']
"""


def _assemble_context_sql() -> str:
    from docsift.plans.search import RETRIEVE_AND_RERANK_SQL

    return f"""
SELECT query_id,
       coalesce(string_agg(page_content, '\n\n' ORDER BY rank) FILTER (WHERE page_content IS NOT NULL), '') AS context,
       list(source ORDER BY rank) AS sources, CAST(count(*) AS INTEGER) AS n_passages
FROM ({RETRIEVE_AND_RERANK_SQL}) GROUP BY query_id
"""


ASSEMBLE_CONTEXT_SQL = _assemble_context_sql()
