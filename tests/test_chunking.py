"""Chunkers: edge cases, laws (fit, order, coverage, overlap) and the Spark operators."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docsift.operators.chunking import recursive_chunks, sentence_chunks, split_sentences


def _non_ws(s: str) -> str:
    return re.sub(r"\s+", "", s)


# ------------------------------------------------------------------ recursive characters


@pytest.mark.parametrize("text", [None, "", "   ", "\n\n\t  \n"])
def test_recursive_empty_inputs(text):
    assert recursive_chunks(text) == []


def test_recursive_exact_and_one_over():
    assert recursive_chunks("a" * 500) == ["a" * 500]
    two = recursive_chunks("a" * 501)
    assert [len(c) for c in two] == [500, 51]  # no separator: the next chunk repeats 50 chars
    assert two[1] == "a" * 51


def test_recursive_prefers_paragraphs_then_lines_then_words():
    para = ("word " * 60).strip()          # 299 characters
    text = para + "\n\n" + para + "\n\n" + para
    chunks = recursive_chunks(text, 500, 50)
    assert chunks == [para, para, para]    # whole paragraphs; no paragraph fits twice
    lines = "\n".join(["x" * 100] * 7)
    out = recursive_chunks(lines, 500, 50)
    assert all(len(c) <= 500 for c in out) and all(set(c) <= {"x", "\n"} for c in out)


def test_recursive_long_word_and_emoji():
    word = "🙂" * 1200                      # code points, not bytes
    chunks = recursive_chunks("start " + word + " end", 500, 50)
    assert all(len(c) <= 500 for c in chunks)
    assert _non_ws("".join(chunks)).count("🙂") >= 1200


def test_recursive_zero_overlap_partitions_words():
    words = " ".join(f"w{i:03d}" for i in range(400))
    chunks = recursive_chunks(words, 100, 0)
    assert " ".join(chunks) == words


def test_recursive_overlap_carries_tail():
    words = " ".join(f"w{i:03d}" for i in range(200))
    chunks = recursive_chunks(words, 100, 20)
    for a, b in zip(chunks, chunks[1:]):
        first = b.split(" ")[0]
        assert first in a.split(" ")[-4:]          # the next chunk starts inside the last 20 chars
        assert len(a) <= 100


@pytest.mark.parametrize("size,overlap", [(10, 10), (10, 11), (0, 0), (10, -1)])
def test_sizes_are_checked(size, overlap):
    with pytest.raises(ValueError):
        recursive_chunks("abc", size, overlap)
    with pytest.raises(ValueError):
        sentence_chunks("abc", size, overlap)


_text = st.text(alphabet=st.sampled_from(list("ab c\n\t.!?é🙂")), min_size=0, max_size=3000)


@settings(max_examples=150, deadline=None)
@given(_text, st.integers(20, 300), st.integers(0, 19))
def test_recursive_laws(text, size, overlap):
    chunks = recursive_chunks(text, size, overlap)
    assert all(0 < len(c) <= size for c in chunks)
    assert all(c == c.strip() for c in chunks)
    covered = _non_ws("".join(chunks))
    for ch in set(_non_ws(text)):
        assert ch in covered
    assert len(covered) >= len(_non_ws(text))


# ------------------------------------------------------------------ sentences


def test_sentence_split_rules():
    text = "One. Two!\nThree? four.five\n\n  Six"
    assert split_sentences(text) == ["One.", "Two!", "Three?", "four.five", "Six"]


def test_sentence_packing_and_overlap():
    sents = [f"s{i} " + "w " * 9 + "end." for i in range(30)]   # 11 tokens each
    chunks = sentence_chunks(" ".join(sents), 50, 15)
    assert all(len(c.split()) <= 50 for c in chunks)
    # each chunk after the first starts with the last sentence of the previous one (11 <= 15)
    for a, b in zip(chunks, chunks[1:]):
        last = a.rsplit(" s", 1)[-1]
        assert b.startswith("s" + last) or b.startswith(last)


def test_sentence_oversized_sentence_is_cut_on_words():
    long = " ".join(f"t{i}" for i in range(1203))
    chunks = sentence_chunks(long, 500, 50)
    assert [len(c.split()) for c in chunks] == [500, 500, 203]


@pytest.mark.parametrize("text", [None, "", "   \n  "])
def test_sentence_empty(text):
    assert sentence_chunks(text) == []


@settings(max_examples=150, deadline=None)
@given(_text, st.integers(5, 60), st.integers(0, 4))
def test_sentence_laws(text, size, overlap):
    chunks = sentence_chunks(text, size, overlap)
    assert all(0 < len(c.split()) <= size for c in chunks)
    words = set(" ".join(split_sentences(text)).split())
    assert set(" ".join(chunks).split()) == words


# ------------------------------------------------------------------ Spark operators


def test_operators_number_chunks_per_row(spark):
    from docsift.operators.chunking import chunk_recursive, chunk_sentences

    # Made-up rows for the test: a long text, an empty one, a null and one short sentence.
    rows = [(1, "Alpha beta. " * 200), (2, ""), (3, None), (4, "Only one.")]
    df = spark.createDataFrame(rows, "doc long, text string")
    sent = chunk_sentences(df, "text", ["doc"], 50, 5).collect()
    by_doc = {}
    for r in sent:
        by_doc.setdefault(r.doc, []).append(r.chunk_idx)
    assert sorted(by_doc) == [1, 4]
    assert sorted(by_doc[1]) == list(range(len(by_doc[1])))
    expected = sentence_chunks(rows[0][1], 50, 5)
    got = [r.content for r in sorted((r for r in sent if r.doc == 1), key=lambda r: r.chunk_idx)]
    assert got == expected
    rec = chunk_recursive(df, "text", ["doc"], 100, 10).where("doc = 1").orderBy("chunk_idx").collect()
    assert [r.text for r in rec] == recursive_chunks(rows[0][1], 100, 10)
