"""Secrets in texts: known forms, and tokens that pass for random strings."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from math import erfc, exp, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.session import ship_package
from docsift.sources.tables import read_input

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: "=" belongs to a token only as padding at its end. Otherwise it parts a name from its value.
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")

#: Alphabets of encodings, narrowest first. A token is taken to be in the first that has all its characters.
_ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
              string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
              string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_")
_CODES = [{c: i for i, c in enumerate(a)} for a in _ALPHABETS]
#: Steps of the chance of a random token, for counting candidates and choosing a cut.
STEPS = 100


def _two_sided(z: float) -> float:
    return erfc(abs(z) / sqrt(2))


def randomness(token: str) -> float:
    """The chance that random characters of the token's encoding look less random than it does.

    Three tests are combined by Fisher's method: a chi-squared test that all parts of the
    alphabet are equally frequent, a test of the number of runs in its lower and upper half,
    and one of the correlation between neighbours. Ordinary names and words get nearly 0.
    """
    token = token.rstrip("=")
    codes = next((c for c in _CODES if c.keys() >= set(token)), None)
    n = len(token)
    if codes is None or n < 16:
        return 0.0
    size = len(codes)
    x = np.fromiter(map(codes.__getitem__, token), float, n)
    parts = min(16, max(2, n // 5))
    seen = np.bincount((x * parts // size).astype(int), minlength=parts)
    edges = np.ceil(np.arange(parts + 1) * size / parts)
    expected = n * np.diff(edges) / size
    free = parts - 1
    chi = ((seen - expected) ** 2 / expected).sum()
    uniform = erfc(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / sqrt(2 / (9 * free)) / sqrt(2)) / 2
    high = x >= size / 2
    ones = int(high.sum())
    runs = 1 + int((high[1:] != high[:-1]).sum())
    if 0 < ones < n:
        mean = 1 + 2 * ones * (n - ones) / n
        alternation = _two_sided((runs - mean) / sqrt((mean - 1) * (mean - 2) / (n - 1) + 1e-9))
    else:
        alternation = 2.0 ** (1 - n)
    spread = x - x.mean()
    power = (spread ** 2).sum()
    serial = _two_sided(((spread[1:] * spread[:-1]).sum() / power + 1 / n) * sqrt(n)) if power else 0.0
    half = -sum(log(max(p, 1e-300)) for p in (uniform, alternation, serial))
    return exp(-half) * (1 + half + half * half / 2)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Assigned secrets, access keys and long hexadecimal strings, leftmost first in each kind."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return spans


def _candidates(text: str) -> tuple[list, list]:
    """The base spans of a text, and its other long tokens: start, end, length class, randomness."""
    spans, others = base_spans(text), []
    for m in _TOKEN.finditer(text):
        inside = [(m.start() + h.start(), m.start() + h.end(), "hex") for h in _HEX.finditer(m[0])]
        spans += inside
        if not inside:
            others.append(m)
    others = [(m.start(), m.end(), length_class(m.end() - m.start()), randomness(m[0])) for m in others
              if not any(a < m.end() and m.start() < b for a, b, _ in spans)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))), others


def length_class(length: int) -> int:
    """Candidates are compared with others of similar length: a class for each doubling."""
    return length.bit_length()


def choose_cut(counts: dict[int, int], error: float) -> float:
    """The lowest chance to report, such that at most a share ``error`` of reports is ordinary text.

    ``counts`` has the candidates by step of their chance. Random tokens spread evenly over all
    steps, ordinary ones crowd at the low end. So the upper half tells how many random ones each
    step has, and all that goes beyond that is ordinary text.
    """
    n = np.zeros(STEPS)
    for step, count in counts.items():
        n[min(step, STEPS - 1)] += count
    half = STEPS // 2
    each = n[half:].sum() / half
    for cut in range(1, half):
        even = each * (half - cut)
        if n[cut:half].sum() - even <= error * n[cut:].sum():
            return cut / STEPS
    return 0.5


def random_cuts(docs: DataFrame, text_col: str = "text", error: float = 0.05) -> dict[int, float]:
    """The cut for each length class, from the candidates of all documents.

    One cut is chosen over all lengths together. Longer tokens separate better from ordinary
    text, so a class gets a lower one if its own candidates allow it.
    """
    def steps(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[c * STEPS + min(STEPS - 1, int(p * STEPS)) for _, _, c, p in _candidates(t or "")[1]]
                             for t in texts])

    counted = (docs.select(F.explode(F.pandas_udf(steps, "array<int>")(text_col)).alias("step"))
               .groupBy("step").count().collect())  # a row for each class and step
    classes: dict[int, dict[int, int]] = {}
    for r in counted:
        classes.setdefault(r["step"] // STEPS, {})[r["step"] % STEPS] = r["count"]
    every: Counter[int] = Counter()
    for counts in classes.values():
        every.update(counts)
    shared = choose_cut(every, error)
    return {c: min(shared, choose_cut(counts, error)) for c, counts in classes.items()}


def secret_spans(text: Column, cuts: dict[int, float]) -> Column:
    """All secrets of a text in order, as ``array<struct<start, end, kind>>`` in code points."""
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for t in texts:
                found, others = _candidates(t or "")
                found += [(a, b, "random") for a, b, c, p in others if p >= cuts.get(c, 1.0)]
                out.append([{"start": a, "end": b, "kind": k} for a, b, k in sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))])
            yield pd.Series(out)

    return F.pandas_udf(spans, "array<struct<start: int, end: int, kind: string>>")(text)


def find_secrets(spark: SparkSession, docs: DataFrame, text_col: str = "text", name: str = "secrets",
                 error: float = 0.05) -> DataFrame:
    """Add the secrets of every text as column ``name`` (replaced if it exists).

    Assigned secrets, access keys and hexadecimal strings are found by their form. Any other
    token of 20 characters or more is reported as ``random`` if it passes a battery of
    randomness tests, at a cut that keeps false reports of each length class under ``error``.
    Texts are scanned twice: to choose the cuts over all documents, and to report. Null and
    empty texts have no secrets.
    """
    ship_package(spark)
    return docs.withColumn(name, secret_spans(F.col(text_col), random_cuts(docs, text_col, error)))


def redact_secrets(spark: SparkSession, docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in the text by ``mask``; overlapping secrets become one mask."""
    ship_package(spark)
    cuts = random_cuts(docs, text_col)

    def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([redact(t, cuts, mask) for t in texts], dtype="object")

    return docs.withColumn(text_col, F.pandas_udf(redacted, "string")(text_col))


def redact(text: str | None, cuts: dict[int, float], mask: str) -> str | None:
    if text is None:
        return None
    found, others = _candidates(text)
    found = sorted([(a, b) for a, b, _ in found] + [(a, b) for a, b, c, p in others if p >= cuts.get(c, 1.0)])
    joined: list[list[int]] = []
    for a, b in found:
        if joined and a < joined[-1][1]:
            joined[-1][1] = max(b, joined[-1][1])
        else:
            joined.append([a, b])
    if not joined:
        return text
    between = [text[a[1]:b[0]] for a, b in pairwise([[0, 0], *joined, [len(text), len(text)]])]
    return mask.join(between)


def of_kinds(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans of some kinds as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(of_kinds(spans, *kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(spark, read_input(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.size(of_kinds("secrets", k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("secrets"), KINDS[:3]), 256).alias("base_sha256"),
                        listed(F.col("secrets"), KINDS).alias("spans"))
