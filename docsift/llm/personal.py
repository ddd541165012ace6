"""Personal data in texts: known forms, and identifiers recognised by their surroundings."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm.common import written
from docsift.llm.secrets import listed, of_kinds
from docsift.session import ship_package
from docsift.sources.tables import read_input

#: Kinds of personal data, in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")  # a run of digits that fails once fails from any digit
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_MARKED = re.compile(r"[0-9@]")
#: Digit groups joined by blanks, brackets, dots or hyphens, up to the end of a word.
_GROUPS = re.compile(r"""\+?(?:\([0-9]+\)|[0-9])(?:(?:\x20-\x20|[\x20\xa0]{1,2}|[.-])?(?:\([0-9]+\)|[0-9]))*
                         (?![0-9])(?=["'()\[\]{}<>,.;:!?\#$%&*|]*(?:\s|$))""", re.VERBOSE)
_GROUP = re.compile(r"[^\x20\xa0]*[0-9][^\x20\xa0]*")
#: Digits of the shortest phone number and card number, and of the longest number of any kind.
_PHONE_LEAST, _CARD_LEAST, _MOST = 7, 12, 19


def _emails(text: str) -> Iterator[tuple[int, int, str]]:
    """Addresses from left to right, found from each ``@``: what can stand before it, then its domain."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done, "email"
        at = text.find("@", max(done, at + 1))


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """E-mail and IP addresses, payment card and phone numbers, by start and kind."""
    spans = list(_emails(text))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m[0].split(".")):
                spans.append((m.start(), m.end(), "ip"))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), m.end(), "card"))
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((m.start(), m.end(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _digits(text: str) -> int:
    return sum(c.isdigit() for c in text)


def _numbers(groups: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """The numbers that neighbouring groups (start, end, digits) make up: start, end, start of their run.

    Groups are one number, unless two of them are long enough to be numbers of their own. With
    more digits than any number has, they are several numbers of one shape, or else each its own.
    """
    runs: list[list[tuple[int, int, int]]] = []
    for group in groups:
        last = runs[-1][-1][2] if runs else _CARD_LEAST
        if max(last, group[2]) >= _CARD_LEAST or min(last, group[2]) >= _PHONE_LEAST:
            runs.append([])
        runs[-1].append(group)
    for run in runs:
        shape, size = [n for _, _, n in run], len(run)
        if sum(shape) > _MOST:
            size = next((k for k in range(min(size // 2, _MOST), 0, -1)
                         if len(run) % k == 0 and sum(shape[:k]) <= _MOST and shape == shape[:k] * (len(run) // k)), 1)
        for k in range(0, len(run), size):
            if sum(shape[k:k + size]) >= 5:
                yield run[k][0], run[k + size - 1][1], run[0][0] if size > 1 else run[k][0]


def _other_identifiers(text: str, spans: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, int]]:
    """Words with an ``@`` and numbers of five digits or more that touch none of the spans.

    Returns start and end, without marks around them, and the place before which their patterns
    are. A number written in groups is one identifier.
    """
    passed, reach = 0, 0

    def free(start: int, end: int) -> bool:  # asked from left to right
        nonlocal passed, reach
        while passed < len(spans) and spans[passed][0] < end:
            reach = max(reach, spans[passed][1])
            passed += 1
        return reach <= start

    at, found = 0, _MARKED.search(text)
    while found:
        start = end = found.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        word = text[start:end]
        inner = word.strip("\"'()[]{}<>,.;:!?#$%&*|")
        first = start + word.index(inner)
        run = _GROUPS.match(text, first)
        if word[:first - start].endswith("("):
            bracket = _GROUPS.match(text, first - 1)
            run = bracket if bracket and text.find(")", first) < bracket.end() - 1 else run  # more than "(12345)"
        if run:
            groups: list[tuple[int, int, int]] = []
            for g in _GROUP.finditer(text, run.start(), run.end()):
                if free(g.start(), g.end()):
                    groups.append((g.start(), g.end(), _digits(g[0])))
                else:
                    yield from _numbers(groups)
                    groups = []
            yield from _numbers(groups)
            end = run.end()
        elif ("@" in inner or _digits(inner) >= 5) and free(start, end):
            yield first, first + len(inner), first
        at, found = end, _MARKED.search(text, end)


def _before(text: str, start: int) -> list[str]:
    """The lexical patterns of a place: the word before it, and the two words before it."""
    reach = 80
    while len(words := text[max(0, start - reach):start].split()) < 3 and reach < start:
        reach *= 2  # the first word may be cut
    words = " ".join(words[-2:]).lower().split()
    return [w for w in (" ".join(words[-1:]), " ".join(words) if len(words) == 2 else "") if w]


_SPANS = "array<struct<start: int, end: int, kind: string, form: string, patterns: array<string>>>"


def scanned(text: Column) -> Column:
    """Base spans (with their kind) and other identifiers (kind empty), with form and patterns."""
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for t in texts:
                t = t or ""
                spans = base_spans(t) if _MARKED.search(t) else []
                every = [(a, b, k, a) for a, b, k in spans] + [(a, b, "", lead) for a, b, lead in _other_identifiers(t, spans)]
                out.append([{"start": a, "end": b, "kind": k, "form": t[a:b], "patterns": _before(t, lead)} for a, b, k, lead in every])
            yield pd.Series(out)

    return F.pandas_udf(scan, _SPANS)(text)


def bootstrap(spark: SparkSession, seen: DataFrame, rounds: int = 3, support: float = 5.0, trust: float = 0.9) -> DataFrame:
    """Identifiers that stand where known ones do, as ``(form, kind)``.

    ``seen`` has a row for each occurrence: ``form``, ``kind`` (empty if not known) and
    ``patterns``. Forms and patterns are the two sides of a graph. In each round a pattern is
    as good for a kind as the average score of the forms seen with it, if they add up to
    ``support``; a form that is not known scores as the chance that one of its patterns is
    right. Known forms keep score 1, so identifiers that fail a check, and all other
    numbers, speak against the patterns they are seen with. Forms that reach ``trust`` after
    the last round are returned, with their best kind. Each form counts once per pattern,
    however often it is copied.
    """
    links = written(spark, seen.select("form", "kind", F.explode("patterns").alias("pattern"))
                    .groupBy("form", "pattern").agg(F.max("kind").alias("kind")), "patterns")
    sizes = links.groupBy("pattern").agg(F.count(F.lit(1)).alias("forms"))
    known = links.where("kind <> ''").select("pattern", "kind", F.lit(1.0).alias("score"))
    fresh = links.where("kind = ''").select("form", "pattern")
    scored, found = known, None
    for _ in range(rounds):
        good = (scored.groupBy("pattern", "kind").agg(F.sum("score").alias("total")).where(F.col("total") >= support)
                .join(sizes, "pattern").select("pattern", "kind", (F.col("total") / (F.col("forms") + 1)).alias("trust")))
        found = written(spark, fresh.join(good, "pattern").groupBy("form", "kind")
                        .agg((1 - F.exp(F.sum(F.log1p(-F.col("trust"))))).alias("score")), "found")
        scored = known.unionByName(fresh.join(found, "form").select("pattern", "kind", "score"))
    return (found.where(F.col("score") >= trust).groupBy("form")
            .agg(F.max_by("kind", F.struct("score", "kind")).alias("kind")))


def find_personal_data(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data of every text: ``(id, spans)`` with ``start``, ``end`` and ``kind``.

    Addresses and numbers with a known form are the seeds. The words before them become
    patterns, and identifiers without a known form are added where patterns of high
    confidence say so. Spans are in code points and in order. Null and empty texts have no
    spans; null and repeated ids are kept, one row for each input row.
    """
    ship_package(spark)
    rows = written(spark, docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                      scanned(F.col(text_col)).alias("spans")), "personal-data")
    each = rows.select("row", F.explode("spans").alias("span")).select("row", "span.*")
    new = bootstrap(spark, each.select("form", "kind", "patterns"))
    added = (each.where("kind = ''").drop("kind").join(new, "form")
             .groupBy("row").agg(F.collect_list(F.struct("start", "end", "kind")).alias("added")))
    plain = F.transform(F.filter("spans", lambda s: s["kind"] != ""),
                        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    order = F.transform(F.concat(plain, F.coalesce("added", F.array().cast("array<struct<start:int,end:int,kind:string>>"))),
                        lambda s: F.struct(s["start"].alias("start"), F.array_position(F.lit(list(KINDS)), s["kind"]).alias("rank"),
                                           s["end"].alias("end"), s["kind"].alias("kind")))
    return rows.join(added, "row", "left").select("id", F.array_sort(order).alias("spans"), plain.alias("base"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(spark, read_input(spark, folder, "documents"))
    counts = [F.size(of_kinds("base", k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed(F.col("base"), KINDS), 256).alias("base_sha256"),
                        listed(F.col("spans"), KINDS).alias("spans"))
