"""PDF container parsing, document text, chunk keys and saved documents."""

from __future__ import annotations

import hashlib

import pytest

from docsift.models import ContainerExtractor, ExtractError


def _doc(pages: list[str], title: str | None = "T", author: str | None = "A") -> bytes:
    head = ["%PDF-1.7"] + ([f"%%Title: {title}"] if title is not None else []) \
        + ([f"%%Author: {author}"] if author is not None else []) + [f"%%Pages: {len(pages)}"]
    return ("\n".join(head) + "\n\n" + "\f".join(pages) + "\n%%EOF\n").encode("utf-8")


def test_container_reader_cases():
    reader = ContainerExtractor()
    assert reader.extract(_doc(["one", "", "thrée 🙂"])) == ("T", "A", ["one", "", "thrée 🙂"])
    assert reader.extract(_doc(["x"], title=None, author=None)) == ("", "", ["x"])
    assert reader.extract(_doc([])) == ("T", "A", [])
    for bad in [b"", b"<html>sign in</html>", _doc(["x"])[:-3], b"%PDF-1.7\n\n\xc3\x28\n%%EOF\n", None]:
        with pytest.raises(ExtractError):
            reader.extract(bad)


def test_parse_and_text(spark):
    from docsift.plans.documents import parse_files

    # Made-up files for the test, including corrupt ones.
    files = spark.createDataFrame(
        [("file:/x/a.pdf", _doc(["p1", "p2"])), ("file:/x/b.PDF", b"garbage"), ("file:/x/c.txt", _doc(["t"])),
         ("file:/y/a.pdf", _doc([], title=None))], "path string, content binary")
    rows = {r.path: r for r in parse_files(files).collect()}
    assert set(rows) == {"file:/x/a.pdf", "file:/x/b.PDF", "file:/y/a.pdf"}
    a = rows["file:/x/a.pdf"]
    assert (a.filename, a.num_pages, [p.text for p in a.pages], a.ok) == ("a", 2, ["p1", "p2"], True)
    bad = rows["file:/x/b.PDF"]
    assert bad.ok is False and bad.error and bad.pages is None and bad.num_pages is None
    assert rows["file:/y/a.pdf"].num_pages == 0 and rows["file:/y/a.pdf"].title == ""


def test_chunk_key_is_md5_prefix(spark):
    from docsift.operators.documents import chunk_key

    row = spark.createDataFrame([("doc é", 3, 0)], "f string, p long, c long").select(
        chunk_key("f", "p", "c").alias("k")).first()
    assert row.k == int(hashlib.md5("doc é|3|0".encode()).hexdigest()[:15], 16)


def test_chunk_id_collision_fails(spark):
    from pyspark.sql import functions as F

    from docsift.operators.documents import with_checked_ids

    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "k string, id long")
    with pytest.raises(Exception, match="collision"):
        with_checked_ids(df, "id", ["k"]).collect()
    ok = with_checked_ids(df.where(F.col("k") != "b"), "id", ["k"]).count()
    assert ok == 2


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_json_round_trip_keeps_documents(spark, request, which):
    from docsift.plans.documents import json_document_round_trip
    from docsift.sources.tables import read_input

    tables = request.getfixturevalue(which)
    back = json_document_round_trip(spark, tables)
    original = read_input(spark, tables, "parsed_docs")
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_parse_pdfs_to_json_against_python(spark, sf001):
    import pandas as pd

    from docsift.plans.documents import parse_pdfs_to_json

    raw = pd.read_parquet(f"{sf001}/raw_files.parquet")
    got = {r.path: r for r in parse_pdfs_to_json(spark, sf001).collect()}
    for path, content in zip(raw.path, raw.content):
        if not path.lower().endswith(".pdf"):
            assert path not in got
            continue
        row = got[path]
        ok = content.startswith(b"%PDF-") and content.endswith(b"\n%%EOF\n")
        try:
            text = content.decode("utf-8")
        except UnicodeDecodeError:
            ok = False
        assert row.ok is ok, path
        if ok:
            body = text[text.index("\n\n") + 2: len(text) - 7]
            assert [p.text for p in row.pages] == (body.split("\f") if body else [])


def test_publish_table_replaces_any_schema_and_sets_comment(spark):
    from docsift.session import new_work_dir
    from docsift.sources.tables import publish_table, table_comment

    root = new_work_dir(spark, "catalog-test")
    publish_table(spark, "docsift_test_table", spark.range(3).selectExpr("id", "'x' AS other"), root)
    out = publish_table(spark, "docsift_test_table", spark.range(5).selectExpr("CAST(id AS INT) AS n"), root,
                        comment="Raw Review Data")
    assert spark.table("docsift_test_table").columns == ["n"] and out.count() == 5
    assert table_comment(spark, "docsift_test_table") == "Raw Review Data"


def test_texts_are_split_a_few_at_a_time(spark):
    import pandas as pd

    from docsift.operators.batches import PIECE_ROWS, in_pieces
    from docsift.operators.chunking import chunk_sentences

    pieces = list(in_pieces([pd.Series(range(600)), pd.Series(range(600, 610))]))
    assert max(map(len, pieces)) <= PIECE_ROWS and [v for p in pieces for v in p] == list(range(610))
    texts = spark.range(600).selectExpr("id", "concat('Text ', id, '.') AS text").coalesce(1)
    assert {(r["id"], r["content"]) for r in chunk_sentences(texts, "text", ["id"]).collect()} == {(i, f"Text {i}.") for i in range(600)}


def test_pieces_of_arrow_batches_are_views():
    import pyarrow as pa

    from docsift.operators.batches import PIECE_ROWS, in_pieces

    batch = pa.array([f"text {i}" for i in range(600)])
    pieces = list(in_pieces([batch]))
    assert max(map(len, pieces)) <= PIECE_ROWS and pa.concat_arrays(pieces).equals(batch)
    assert {p.buffers()[2].address for p in pieces} == {batch.buffers()[2].address}
