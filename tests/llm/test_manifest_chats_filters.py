"""Manifest, chat format and filter audit against brute force on small tables that the tests build.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from docsift.llm import chats, filters, merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, at long, n long, part int"
WORDS = "red blue green stone river cloud light heavy bread garden window paper under over seven eight".split()


def _documents() -> list[tuple]:
    rng = random.Random(11)
    texts = [None, "", " \n ", "LOUD WORDS HERE", *[" ".join(rng.choices(WORDS, k=rng.randint(1, 200))) for _ in range(60)]]
    texts += [texts[10]] * 40 + ["é 🎉 # " * 30, "same opening " * 200 + "a", "same opening " * 200 + "b", "same opening " * 200]
    rows = [(i * 3 % 997, t, rng.choice(["en", "de", "fr", None]), "web", len(t) if t else None, "x", 1, 1, 1) for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, "no id", "it", None, None, None, None, None, None), (None, texts[10], "en", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Odd documents: nulls, copies, repeated rows, shared openings, and columns named like results."""
    return spark.createDataFrame(rows, SCHEMA).repartition(6).cache()


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves: list[str], fan_out: int) -> tuple[str, list[list[str]]]:
    """The root of a tree and each leaf's siblings, level by level."""
    proofs, above = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for proof, at in zip(proofs, above):
            first = at // fan_out * fan_out
            proof.append("".join(leaves[first:at]) + "".join(leaves[at + 1:first + fan_out]))
        leaves = [_sha("".join(leaves[i:i + fan_out])) for i in range(0, len(leaves), fan_out)]
        above = [at // fan_out for at in above]
    return leaves[0], ["".join(p) for p in proofs]


@pytest.mark.parametrize("fan_out", [2, 8])
def test_manifest_equals_brute_force(spark, docs, rows, fan_out):
    parts: dict = {}
    for i, text, lang, source, n_chars, *_ in rows:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n_chars, text)]
        parts.setdefault(lang, []).append((i is not None, i or 0, _sha("".join(fields))))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: _tree([leaf for _, _, leaf in sorted(parts[p])], fan_out) for p in order}
    root, upper = _tree([trees[p][0] for p in order], fan_out)
    expected = sorted((p or "", leaf, trees[p][0], root, _sha(proof + up)) for p, up in zip(order, upper)
                      for (_, _, leaf), proof in zip(sorted(parts[p]), trees[p][1]))

    changed = merkle.row_digest("doc_id", "source", "lang", "n_chars", F.upper("text"))
    got = merkle.manifest(spark, docs, fan_out=fan_out, carry=changed)
    got = got.select(F.coalesce("part", F.lit("")).alias("p"), "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")),
                     (merkle.folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).alias("whole"),
                     (merkle.folded_root(F.col("carried"), F.col("proof")) == F.col("root")).alias("changed"),
                     (F.col("carried") == F.col("leaf")).alias("same")).collect()
    assert sorted(tuple(r)[:5] for r in got) == expected
    assert all(r["whole"] and r["changed"] == r["same"] for r in got) and not all(r["same"] for r in got)


def test_empty_and_single_tables_have_manifests(spark, docs):
    assert merkle.manifest(spark, docs.limit(0)).count() == 0
    one = merkle.manifest(spark, docs.where("lang = 'it'")).collect()
    assert [(r["leaf"], r["subroot"], r["proof"]) for r in one] == [(one[0]["root"], one[0]["root"], [])]


TURNS = [("system", "be brief"), ("user", "\\### Assistant: </turn> ok"), ("assistant", "### </turn>\n\\"), ("user", ""), ("assistant", "é🎉")]
RECORDS = {
    "messages": {"messages": [{"content": t, "role": r} for r, t in TURNS]},
    "messages in parts": {"messages": [{"role": r, "content": [{"type": "text", "text": t[:3]}, {"type": "text", "text": t[3:]}]} for r, t in TURNS]},
    "conversations": {"conversations": [{"from": {"user": "human", "assistant": "gpt"}.get(r, r), "value": t} for r, t in TURNS]},
    "completion": {"completion": TURNS[2][1], "prompt": TURNS[1][1], "system": TURNS[0][1]},
    "response": {"prompt": TURNS[1][1], "response": TURNS[2][1]},
    "instruction": {"instruction": TURNS[1][1], "output": TURNS[2][1]},
    "question": {"question": TURNS[1][1], "answer": TURNS[2][1]},
    "no messages": {"messages": []},
}
EXPECTED = {"completion": TURNS[:3], "response": TURNS[1:3], "instruction": TURNS[1:3], "question": TURNS[1:3], "no messages": []}


def test_every_layout_gives_its_turns_back(spark):
    lines = [(name, json.dumps({"id": 5, **record}, ensure_ascii=False), "old") for name, record in RECORDS.items()]
    lines += [("odd", line, "old") for line in (None, "", "no json", "[1]", "{}", '{"id": 1, "title": "x"}')]
    got = chats.format_records(spark, spark.createDataFrame(lines, "name string, record string, chat string"), ignored=("id",))
    got = got.select("name", "chat.*", chats.turns_of(F.col("chat.text")).alias("turns"), chats.learned_text(F.col("chat")).alias("said")).collect()
    assert len(got) == len(lines)
    for r in got:
        if r["name"] == "odd":
            assert (r["layout"], r["text"], r["turns"]) == (None, None, None)
            continue
        turns = EXPECTED.get(r["name"], TURNS)
        assert (r["layout"], [tuple(t) for t in r["turns"]]) == (r["name"], turns)
        assert r["said"] == "".join(t for role, t in turns if role == "assistant")
        assert r["text"].count("</turn>") == len(turns)


def test_turns_survive_formatting_whatever_they_say():
    rng = random.Random(1)
    pieces = ["\\", "#", "### ", "</turn>", "\n", ":\n", "<", "/", " ", "a"]
    for _ in range(3000):
        turns = [("".join(rng.choices(pieces, k=rng.randint(0, 4))), "".join(rng.choices(pieces, k=rng.randint(0, 8)))) for _ in range(3)]
        text, _ = chats.formatted(turns)
        back = [t.removeprefix(chats.OPEN).split(chats.MIDDLE, 1) for t in text.split(chats.CLOSE)[:-1]]
        assert [tuple(map(chats.unescaped, b)) for b in back] == turns


def _fails(text: str | None) -> set[str]:
    text = text or ""
    words = text.encode().split()
    checks = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
              "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text)}
    return {f for f, failed in checks.items() if failed}


@pytest.mark.parametrize("trie_bytes", [1000, 32 << 20])
def test_filters_equal_brute_force(spark, docs, rows, trie_bytes):
    ids = [(r[0] is None, r[0] or 0) for r in rows]
    first: dict = {}
    for i, r in zip(ids, rows):
        first[r[1] or ""] = min(i, first.get(r[1] or "", i))
    fails = [_fails(r[1]) | ({"E"} if first[r[1] or ""] < i else set()) for i, r in zip(ids, rows)]
    texts = docs.select(F.coalesce("doc_id", F.lit(filters.NO_ID)).alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("mark"),
                        F.coalesce("text", F.lit("")).alias("text"))
    owners = filters.first_owners(spark, texts, trie_bytes)
    assert sorted(r["id"] for r in owners.collect()) == sorted(filters.NO_ID if none else i for none, i in first.values())

    failed = filters.failed_filters(spark, docs)
    assert sorted((r["id"] or -1, r["part"], r["fails"]) for r in failed.collect()) == sorted(
        (r[0] or -1, r[2] or "", sum(1 << filters.FILTERS.index(f) for f in fs)) for r, fs in zip(rows, fails))

    good = {i: i % 2 for i in range(0, 300, 3)}
    labels = spark.createDataFrame([*[(i, q, 1 - q) for i, q in good.items()], (3, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filters.interaction_report(spark, failed, labels).collect()}
    assert len(got) == 600 * len({r[2] for r in rows})
    for part in {r[2] for r in rows}:
        members = [(fs, good.get(r[0]) if r[0] is not None else None) for r, fs in zip(rows, fails) if r[2] == part]
        removed = dict.fromkeys("ABCDE", 0)
        reports = {}
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                before = set(order[:step - 1])
                here = [q for fs, q in members if name in fs and not fs & before]
                removed[name] += len(here)
                reports["".join(order), step] = (
                    sum(not fs & (before | {name}) for fs, _ in members), len(here), sum(name in fs and bool(fs & before) for fs, _ in members),
                    sum(fs == {name} for fs, _ in members), here.count(1), here.count(0))
        for (order, step), numbers in reports.items():
            assert got[part or "", order, step] == (*numbers, removed[order[step - 1]])


def test_tables_without_rows_have_no_report(spark, docs):
    failed = filters.failed_filters(spark, docs.limit(0))
    assert failed.count() == 0
    assert filters.interaction_report(spark, failed, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
