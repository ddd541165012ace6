"""Conversations of many layouts as one training format, with a mask over what the model should learn."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.session import ship_package

#: A turn is written as OPEN, its role, MIDDLE, its text and CLOSE.
OPEN, MIDDLE, CLOSE = "### ", ":\n", "</turn>\n"
#: What texts and roles may not contain as it is, and how it is written there.
ESCAPES = {"\\": "\\\\", "### ": "#\\## ", "</turn>": "<\\/turn>"}
#: The role whose texts are learned, and other names of roles.
LEARNED = "assistant"
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

TURNS = "array<struct<role: string, text: string>>"
FORMATTED = "struct<layout: string, text: string, learned: array<struct<start: int, end: int>>>"


@dataclass(frozen=True)
class Layout:
    """How records with certain fields become turns.

    ``fields`` are the paths of all fields, ``[]`` standing for the items of a list; those in
    ``optional`` may be missing. ``turns`` lists a role and a field for each turn. Records that
    have a list of messages name it instead, with the fields of the role and text in it.
    """

    name: str
    fields: tuple[str, ...]
    optional: tuple[str, ...] = ()
    turns: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None

    def fingerprints(self) -> list[str]:
        """One for each set of fields that such a record can have."""
        chosen = chain.from_iterable(combinations(self.optional, n) for n in range(len(self.optional) + 1))
        return [fingerprint({*self.fields, *more}) for more in chosen]

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.messages is None:
            return [(role, _text(record[field])) for role, field in self.turns if field in record]
        listed, role, text = self.messages
        return [(ROLES.get(m[role], m[role] or ""), _text(m[text])) for m in record[listed]]


#: Layouts of common instruction and conversation data sets.
LAYOUTS = (
    Layout("messages", ("messages[].role", "messages[].content"), messages=("messages", "role", "content")),
    Layout("messages in parts", ("messages[].role", "messages[].content[].type", "messages[].content[].text"),
           messages=("messages", "role", "content")),
    Layout("no messages", ("messages[]",), messages=("messages", "role", "content")),
    Layout("conversations", ("conversations[].from", "conversations[].value"), messages=("conversations", "from", "value")),
    Layout("completion", ("prompt", "completion"), ("system",),
           (("system", "system"), ("user", "prompt"), ("assistant", "completion"))),
    Layout("response", ("prompt", "response"), ("system",),
           (("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("instruction", ("instruction", "output"), ("input",),
           (("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("question", ("question", "answer"), turns=(("user", "question"), ("assistant", "answer"))),
)


def _text(value: str | list | None) -> str:
    """A message's text; one given in parts is joined."""
    return "".join(part["text"] or "" for part in value) if isinstance(value, list) else value or ""


def field_paths(value, path: str = "") -> set[str]:
    """The paths of all fields in a record, with ``[]`` for the items of a list."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value)) or {f"{path}[]"}
    return {path}


def fingerprint(paths: set[str]) -> str:
    """The hash that all records with these fields share, in whatever order they have them."""
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


def escaped(text: str) -> str:
    for control, harmless in ESCAPES.items():
        text = text.replace(control, harmless)
    return text


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def formatted(turns: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The text of a conversation, and the spans of it (in code points) that are to be learned."""
    parts, learned, at = [], [], 0
    for role, text in turns:
        head, body = OPEN + escaped(role).replace(MIDDLE, ":\\\n") + MIDDLE, escaped(text)
        if role == LEARNED:
            learned.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), learned


def format_records(spark: SparkSession, records: DataFrame, record_col: str = "record", name: str = "chat",
                   layouts: tuple[Layout, ...] = LAYOUTS, ignored: tuple[str, ...] = ()) -> DataFrame:
    """Add each JSON record's conversation as ``struct<layout, text, learned>`` in column ``name``.

    The paths of a record's fields are hashed, and the hash selects the layout that says how to
    read it; top-level fields in ``ignored`` (ids, sources) don't count. ``learned`` has the
    spans of the text under the loss mask: all that the assistant says, without marks.
    Markers inside a text are escaped, and :func:`turns_of` gives every turn back unchanged.

    Null texts and roles count as empty; a record without messages gives an empty text. Records
    that are null, no JSON object or of an unknown layout are kept, with a null layout and text.
    An existing column ``name`` is replaced.
    """
    ship_package(spark)
    known = {mark: layout for layout in layouts for mark in layout.fingerprints()}

    def convert(line: str | None) -> dict:
        try:
            record = json.loads(line or "null")
        except ValueError:
            record = None
        if isinstance(record, dict):
            record = {k: v for k, v in record.items() if k not in ignored}
            layout = known.get(fingerprint(field_paths(record)))
            if layout is not None:
                text, learned = formatted(layout.read(record))
                return {"layout": layout.name, "text": text, "learned": learned}
        return {"layout": None, "text": None, "learned": None}

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for lines in batches:
            yield pd.DataFrame([convert(line) for line in lines], columns=["layout", "text", "learned"], dtype="object")

    return records.withColumn(name, F.pandas_udf(run, FORMATTED)(record_col))


def turns_of(text: Column) -> Column:
    """The turns of a formatted conversation, as they were before formatting."""
    def read(chat: str) -> list[dict]:
        turns = [t.removeprefix(OPEN).split(MIDDLE, 1) for t in chat.split(CLOSE)[:-1]]
        return [{"role": unescaped(role), "text": unescaped(said)} for role, said in turns]

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for chats in batches:
            yield pd.Series([None if c is None else read(c) for c in chats], dtype="object")

    return F.pandas_udf(run, TURNS)(text)


def learned_text(chat: Column) -> Column:
    """All text of a formatted conversation that is under the loss mask, unescaped."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for chats in batches:
            yield pd.Series([None if t is None else "".join(unescaped(t[s["start"]:s["end"]]) for s in spans)
                             for t, spans in zip(chats["text"], chats["learned"])], dtype="object")

    return F.pandas_udf(run, "string")(chat)
