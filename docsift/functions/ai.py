"""Model-backed scalar functions, as DataFrame ``Column`` functions and as SQL functions.

Each function is a prompt around a model call (or, where the behaviour is fixed by a rule,
a built-in expression). :func:`register` makes them callable from Spark SQL in the
current session, including ``ask_llm_model``, a SQL function that fixes the model.

Reply handling is JVM-side: fenced JSON is unwrapped and checked to be exactly one JSON
object before ``from_json`` types it, labels and booleans are normalised with built-in
string functions, so a bad reply gives null (and ``ok = false``), never a failed job.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.models import DEFAULT_CHAT, DEFAULT_EMBEDDER, chat_models, get_chat_model
from docsift.operators.inference import IN_FLIGHT, ask_all, completion_udf
from docsift.operators.prompts import normalise_reply, strip_ws

SENTIMENTS = ["positive", "neutral", "negative"]

# Entity patterns used by ai_extract and ai_mask: an e-mail address, and a phone number of
# three digits, '-', four digits not adjoined by other digits.
ENTITY_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "phone": r"(?<![0-9])[0-9]{3}-[0-9]{4}(?![0-9])",
}

TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

_PROMPTS = {
    "fix_grammar": "Correct the grammar and spelling of the text. Reply with the corrected text only.\nText: {text}",
    "classify": "Classify the text into exactly one of these labels: {labels}. Reply with the label only.\nText: {text}",
    "translate": "Translate the text into the language with code {lang}. Reply with the translation only.\nText: {text}",
    "sentiment": "Is the sentiment of the text positive, neutral or negative? Reply with one word.\nText: {text}",
    "summarize": "Summarise the text in at most {max_words} words.\nText: {text}",
    "predicate": "Answer true or false only. {question}\nText: {text}",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------- model calls


def _query_udf(max_tokens: int = 256, temperature: float = 0.1):
    known = chat_models()  # workers have no registrations of their own

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        clients: dict[str, object] = {}
        with ThreadPoolExecutor(IN_FLIGHT) as pool:
            for endpoints, requests in batches:
                replies = pd.Series([None] * len(requests), dtype=object)
                asked = [isinstance(e, str) and isinstance(r, str) for e, r in zip(endpoints, requests)]
                for endpoint in endpoints[asked].unique():
                    if endpoint not in known:
                        raise ValueError(f"unknown chat model {endpoint!r}; known: {sorted(known)}")
                    if endpoint not in clients:
                        clients[endpoint] = known[endpoint].open()
                    rows = (asked & (endpoints == endpoint)).to_numpy()
                    replies[rows] = ask_all(pool, clients[endpoint], list(requests[rows]), max_tokens, temperature)
                yield replies

    return F.pandas_udf(run, T.StringType()).asNondeterministic()


def ai_query(endpoint: str | Column, request: Column | str, max_tokens: int = 256) -> Column:
    """The reply of the named model endpoint to each request (null request: no call)."""
    ep = F.lit(endpoint) if isinstance(endpoint, str) else endpoint
    return _query_udf(max_tokens)(ep, _col(request))


def ai_gen(prompt: Column | str, model: str = DEFAULT_CHAT) -> Column:
    """Free-form generation from a prompt with the default model."""
    return ai_query(model, prompt)


def ai_fix_grammar(text: Column | str, model: str = DEFAULT_CHAT) -> Column:
    """Each text with grammar and spelling corrected by the model."""
    return _sql_udf(model, "fix_grammar")(_col(text))


def ai_translate(text: Column | str, lang: str | Column, model: str = DEFAULT_CHAT) -> Column:
    """Each text translated into the language code ``lang``."""
    lang_col = F.lit(lang) if isinstance(lang, str) else lang
    return _sql_udf(model, "translate")(_col(text), lang_col)


def ai_classify(text: Column | str, labels: list[str], model: str = DEFAULT_CHAT) -> Column:
    """One of ``labels`` for each text; null when the model answers anything else.

    The reply is matched after trimming, lower-casing and dropping one final '.'.
    """
    return _sql_udf(model, "classify")(_col(text), F.array(*[F.lit(x) for x in labels]))


def ai_analyze_sentiment(text: Column | str, model: str = DEFAULT_CHAT) -> Column:
    """'positive', 'neutral' or 'negative' (null for any other answer)."""
    return _sql_udf(model, "sentiment")(_col(text))


def ai_summarize(text: Column | str, max_words: int = 50, model: str = DEFAULT_CHAT) -> Column:
    """A summary of at most ``max_words`` words (longer replies are cut to that many words)."""
    return _sql_udf(model, "summarize")(_col(text), F.lit(max_words))


def ai_predicate(text: Column | str, question: str | Column, model: str = DEFAULT_CHAT) -> Column:
    """The model's true/false answer to ``question`` about each text, as a boolean.

    Replies such as ``TRUE``, ``true.``, `` yes`` or ``1`` count as true, their opposites as
    false, anything else as null; usable as a column or in a filter.
    """
    q = F.lit(question) if isinstance(question, str) else question
    return _sql_udf(model, "predicate")(_col(text), q).cast("boolean")


def _similarity_udf(model: str):
    from docsift.models import get_embedder

    backend = get_embedder(model)

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        import numpy as np

        emb = backend.open()
        for left, right in batches:
            out = []
            for a, b in zip(left, right):
                if not isinstance(a, str) or not isinstance(b, str):
                    out.append(None)
                    continue
                va, vb = (np.asarray(v, dtype=np.float64) for v in emb.embed([a, b]))
                den = float(np.linalg.norm(va) * np.linalg.norm(vb))
                out.append(float(va @ vb) / den if den > 0 else None)
            yield pd.Series(out, dtype="float64")

    return F.pandas_udf(run, T.DoubleType()).asNondeterministic()


def ai_similarity(a: Column | str, b: Column | str, model: str = DEFAULT_EMBEDDER) -> Column:
    """Cosine similarity of the embeddings of two strings (null for null or term-less text)."""
    return _similarity_udf(model)(_col(a), _col(b))


# --------------------------------------------------------------------------- rule-based functions


def ai_extract(text: Column | str, labels: list[str] | None = None) -> Column:
    """``map<label, leftmost match or null>`` for entity labels; null text gives a null map."""
    labels = labels or list(ENTITY_PATTERNS)
    t = _col(text)
    pairs = []
    for label in labels:
        pattern = ENTITY_PATTERNS[label]
        pairs += [F.lit(label), F.nullif(F.regexp_extract(t, pattern, 0), F.lit(""))]
    return F.when(t.isNotNull(), F.create_map(*pairs))


def ai_mask(text: Column | str, labels: list[str] | None = None, mask: str = "[MASKED]") -> Column:
    """``text`` with every match of each label's pattern replaced by ``mask``, label by label."""
    out = _col(text)
    for label in labels or list(ENTITY_PATTERNS):
        out = F.regexp_replace(out, ENTITY_PATTERNS[label], mask)
    return out


def reply_boolean(reply: Column | str) -> Column:
    """A yes/no style reply as a boolean: true/t/yes/y/1, false/f/no/n/0, else null."""
    norm = normalise_reply(_col(reply))
    return F.when(norm.isin(*TRUE_WORDS), F.lit(True)).when(norm.isin(*FALSE_WORDS), F.lit(False))


# --------------------------------------------------------------------------- typed replies


def json_body(reply: Column | str) -> Column:
    """The reply trimmed, with a surrounding code fence removed (first line and a final ``` line)."""
    t = strip_ws(_col(reply))
    unfenced = F.regexp_replace(F.regexp_replace(t, r"^[^\n]*(\n|\z)", ""), r"(^|\n)```\z", "")
    return strip_ws(F.when(t.startswith("```"), unfenced).otherwise(t))


def is_one_json_object(body: Column) -> Column:
    """True when ``body`` is exactly one JSON object (no array, prose or trailing text)."""
    one_value = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    no_more = F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull()
    return F.coalesce(body.startswith("{") & F.json_object_keys(body).isNotNull() & one_value & no_more, F.lit(False))


def ai_query_typed(reply: Column | str, schema: T.StructType | str) -> Column:
    """``struct<parsed, ok>``: the reply as the declared record, or null parsed and ok false.

    For use inside larger expressions; :func:`typed_replies` does the same on a DataFrame
    in staged projections, so the reply is cleaned and parsed once per row.
    """
    body = json_body(reply)
    ok = is_one_json_object(body)
    return F.struct(F.when(ok, F.from_json(body, schema)).alias("parsed"), ok.alias("ok"))


def typed_replies(df: DataFrame, reply_col: str, schema: T.StructType, parsed: str = "parsed",
                  ok: str = "ok") -> DataFrame:
    """Add ``parsed`` (the reply as ``schema``, null on failure) and ``ok`` to ``df``.

    Each step is its own projection: the cleaned body, then the validity check, then the
    parse, so none of them is evaluated more than once per row.
    """
    staged = df.withColumn("_trimmed", strip_ws(F.col(reply_col)))
    staged = staged.withColumn("_body", json_body("_trimmed")).drop("_trimmed")
    staged = staged.withColumn(ok, is_one_json_object(F.col("_body")))
    return staged.withColumn(parsed, F.when(F.col(ok), F.from_json(F.col("_body"), schema))).drop("_body")


# --------------------------------------------------------------------------- SQL registration


def _fill(template: str, values: dict[str, str]) -> str:
    """One-pass slot filling in Python (used by the SQL forms)."""
    from docsift.operators.prompts import template_parts

    return "".join(text if kind == "text" else values[text] for kind, text in template_parts(template))


def _norm(reply: str | None) -> str | None:
    if reply is None:
        return None
    out = reply.strip().lower()
    return out[:-1] if out.endswith(".") else out


#: The slot that the second argument of a function fills in its prompt.
_SLOTS = {"classify": "labels", "translate": "lang", "summarize": "max_words", "predicate": "question"}


def _prompt(kind: str, text: str | None, more) -> str | None:
    """The request of one row; none for a null text."""
    if not isinstance(text, str):
        return None
    values = {"text": text}
    if kind == "classify":
        values["labels"] = ", ".join(_labels(more))
    elif kind in _SLOTS:
        values[_SLOTS[kind]] = str(more)
    return _fill(_PROMPTS[kind], values)


def _labels(more) -> list[str]:
    return [] if more is None else [str(x) for x in more]


def _answer(kind: str, reply: str | None, more) -> str | None:
    """What a reply says in the terms of the function; none if it says anything else."""
    if reply is None or kind in ("fix_grammar", "translate"):
        return reply
    if kind == "summarize":
        return " ".join(reply.split()[: int(more)])
    said = _norm(reply)
    if kind == "predicate":
        return "true" if said in TRUE_WORDS else "false" if said in FALSE_WORDS else None
    return said if said in (SENTIMENTS if kind == "sentiment" else [x.lower() for x in _labels(more)]) else None


def _sql_udf(model: str, kind: str):
    """A pandas UDF behind one SQL function: render the prompts, ask the model, read its replies."""
    backend = get_chat_model(model)

    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        client = backend.open()
        with ThreadPoolExecutor(IN_FLIGHT) as pool:
            for columns in batches:
                texts, *rest = (columns,) if isinstance(columns, pd.Series) else columns
                more = list(rest[0]) if rest else [None] * len(texts)
                replies = ask_all(pool, client, [_prompt(kind, t, m) for t, m in zip(texts, more)])
                yield pd.Series([_answer(kind, r, m) for r, m in zip(replies, more)], dtype=object)

    return F.pandas_udf(run, T.StringType()).asNondeterministic()


def sql_text(value: str) -> str:
    """A string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_typed(spark: SparkSession, name: str, result_type: str, model: str = DEFAULT_CHAT,
                   response_schema: dict | None = None) -> None:
    """Make ``name(request)`` a SQL function that asks ``model`` and returns a ``result_type``.

    Replies may be in a code fence; the fields of one that is no JSON object of that type are
    null. ``<name>_reply(request)`` returns the reply as it came, and ``<name>_parse(reply)`` reads one.
    ``response_schema`` is sent with each request, for models that can be held to one.
    """
    spark.udf.register(f"{name}_complete", completion_udf(model, max_tokens=256, on_error="raise", response_schema=response_schema))
    functions = {
        f"{name}_reply(request STRING) RETURNS STRING":
            f"{name}_complete(CASE WHEN request IS NOT NULL THEN array(named_struct('role', 'user', 'content', request)) END).reply",
        f"{name}_parse(reply STRING) RETURNS {result_type}":
            f"from_json(regexp_replace(regexp_replace(trim(reply), '^```[^\n]*\n', ''), '\n?```$', ''), {sql_text(result_type)})",
        f"{name}(request STRING) RETURNS {result_type}": f"{name}_parse({name}_reply(request))",
    }
    for head, body in functions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {head} RETURN {body}")


def register_prompt(spark: SparkSession, name: str, arguments: str, template: str, returns: str, ask: str) -> None:
    """Make a prompt a SQL function: ``name(arguments)`` fills ``template`` and hands it to the function ``ask``.

    Slots of the template are names of arguments. A null argument gives null, without a request.
    """
    from docsift.operators.prompts import template_parts

    filled = ", ".join(sql_text(part) if kind == "text" else f"CAST({part} AS STRING)" for kind, part in template_parts(template))
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({arguments}) RETURNS {returns} RETURN {ask}(concat({filled}))")


def register(spark: SparkSession, default_model: str = DEFAULT_CHAT) -> None:
    """Register the functions for Spark SQL in this session.

    ``ai_query(endpoint, request)``, ``ai_gen(prompt)``, ``ai_fix_grammar(text)``,
    ``ai_translate(text, lang)``, ``ai_classify(text, labels)``,
    ``ai_analyze_sentiment(text)``, ``ai_summarize(text, max_words)``,
    ``ai_similarity(a, b)``, ``ai_extract(text)``, ``ai_mask(text)``,
    ``ai_predicate(text, question)`` and ``ask_llm_model(prompt)``, a SQL function that fixes
    the model.
    """
    spark.udf.register("ai_query", _query_udf())
    spark.udf.register("ai_similarity", _similarity_udf(DEFAULT_EMBEDDER))
    for name, kind in [("ai_fix_grammar", "fix_grammar"), ("ai_translate", "translate"),
                       ("ai_classify", "classify"), ("ai_analyze_sentiment", "sentiment"),
                       ("ai_summarize", "summarize"), ("ai_predicate_reply", "predicate")]:
        spark.udf.register(name, _sql_udf(default_model, kind))
    q = default_model.replace("'", "''")

    def sql_fn(name: str, args: str, body: str, returns: str = "STRING") -> None:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}")

    sql_fn("ask_llm_model", "prompt STRING", f"ai_query('{q}', prompt)")
    sql_fn("ai_predicate", "text STRING, question STRING", "CAST(ai_predicate_reply(text, question) AS BOOLEAN)",
           "BOOLEAN")
    sql_fn("ai_gen", "prompt STRING", f"ai_query('{q}', prompt)")
    email = ENTITY_PATTERNS["email"].replace("\\", "\\\\")
    phone = ENTITY_PATTERNS["phone"].replace("\\", "\\\\")
    sql_fn("ai_extract", "text STRING",
           f"CASE WHEN text IS NOT NULL THEN map('email', nullif(regexp_extract(text, '{email}', 0), ''), "
           f"'phone', nullif(regexp_extract(text, '{phone}', 0), '')) END", "MAP<STRING, STRING>")
    sql_fn("ai_mask", "text STRING",
           f"regexp_replace(regexp_replace(text, '{email}', '[MASKED]'), '{phone}', '[MASKED]')")
