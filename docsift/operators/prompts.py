"""Prompt templates rendered as Spark expressions.

A template such as ``"Question: {input}"`` is split once, on the driver, into literal text
and named slots; rendering is then a single ``concat`` of literals and columns. That is a
one-pass substitution: braces, slot names and ``%`` inside the data are never
interpreted, and a null value makes the whole prompt null (no model call follows).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLOT = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")

MESSAGE = T.StructType([T.StructField("role", T.StringType()), T.StructField("content", T.StringType())])
MESSAGES = T.ArrayType(MESSAGE)


def template_parts(template: str) -> list[tuple[str, str]]:
    """``[("text", literal) | ("slot", name), ...]`` in template order."""
    parts: list[tuple[str, str]] = []
    pos = 0
    for m in SLOT.finditer(template):
        if m.start() > pos:
            parts.append(("text", template[pos:m.start()]))
        parts.append(("slot", m.group(1)))
        pos = m.end()
    if pos < len(template):
        parts.append(("text", template[pos:]))
    return parts


def template_slots(template: str) -> list[str]:
    """Slot names in order of first use."""
    return list(dict.fromkeys(name for kind, name in template_parts(template) if kind == "slot"))


def render(template: str, values: dict[str, Column]) -> Column:
    """The template with every slot replaced by its column, in one pass.

    A slot without a value raises ``ValueError`` when the plan is built, instead of
    leaving the placeholder in the prompt.
    """
    missing = [s for s in template_slots(template) if s not in values]
    if missing:
        raise ValueError(f"template slots without a value: {missing}")
    pieces = [F.lit(text) if kind == "text" else values[text].cast("string") for kind, text in template_parts(template)]
    if not pieces:
        return F.lit("")
    return F.concat(*pieces)


def load_template(templates: DataFrame, name: str) -> dict:
    """The prompt template called ``name``; only that row is read."""
    row = templates.where(F.col("name") == name).first()
    if row is None:
        raise ValueError(f"no prompt template is called {name!r}")
    return row.asDict()


def chat_messages(prompt: Column, system_prompt: str | Column | None = None) -> Column:
    """``array<struct<role, content>>``: an optional system message, then the user prompt.

    Null when the prompt is null, so no request is made for it.
    """
    user = F.struct(F.lit("user").alias("role"), prompt.alias("content"))
    if system_prompt is None:
        msgs = F.array(user)
    else:
        sys_col = F.lit(system_prompt) if isinstance(system_prompt, str) else system_prompt
        system = F.struct(F.lit("system").alias("role"), sys_col.alias("content"))
        msgs = F.when(sys_col.isNull(), F.array(user)).otherwise(F.array(system, user))
    return F.when(prompt.isNotNull(), msgs)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def normalise_reply(col: Column) -> Column:
    """Trimmed, lower-cased reply with one final '.' removed."""
    return F.regexp_replace(F.lower(strip_ws(col)), r"\.$", "")


def match_label(reply: Column, labels: list[str]) -> Column:
    """The label the reply names (case and surrounding space ignored), else null."""
    norm = normalise_reply(reply)
    return F.when(norm.isin(*[label.lower() for label in labels]), norm)


def abstained(reply: Column, refusal: str = "I do not know") -> Column:
    """True when the reply is the fixed refusal (trimmed, one final '.' dropped, any case)."""
    norm = normalise_reply(reply)
    return F.when(reply.isNotNull(), norm == F.lit(refusal.lower()))
