"""Tables that are replaced as a whole or grow by batches: publish-last writes, appends, replays, several writers."""

from __future__ import annotations

import pytest

from docsift.session import new_work_dir
from docsift.sources.tables import VersionedTable, latest_rows


def test_versioned_table_write_append_and_validate(spark):
    t = VersionedTable(spark, new_work_dir(spark, "vt"))
    assert not t.exists()
    t.write(spark.range(3))
    t.append(spark.range(3, 5))
    assert sorted(r.id for r in t.read().collect()) == [0, 1, 2, 3, 4]
    with pytest.raises(ValueError):
        t.write(spark.range(10), validate=lambda df: (_ for _ in ()).throw(ValueError("refused")))
    assert t.read().count() == 5                     # the refused version was never published
    fresh = VersionedTable(spark, t.root)            # another reader sees the same version
    assert fresh.read().count() == 5 and fresh.version() == t.version()
    t.unpublish()
    assert not VersionedTable(spark, t.root).exists()


def test_latest_rows_of_added_batches(spark):
    table = VersionedTable(spark, new_work_dir(spark, "latest"))
    rows = "k long, v long, x string, gone boolean"
    table.append(spark.createDataFrame([(1, 1, "a", False), (2, 1, "b", False), (3, 1, "c", False), (None, 1, "n", False)], rows))
    table.append(spark.createDataFrame([(1, 3, "a3", False), (2, 2, None, True)], rows))
    table.append(spark.createDataFrame([(1, 3, "a3", False)], rows))          # replayed batch
    table.append(spark.createDataFrame([(1, 2, "a2", False)], rows))          # older change, late
    latest = latest_rows(table.read(), "k", ["v"])
    assert latest.columns == ["k", "v", "x", "gone"]
    assert sorted(map(tuple, latest.collect()), key=str) == [
        (1, 3, "a3", False), (2, 2, None, True), (3, 1, "c", False), (None, 1, "n", False)]


def test_two_writers_keep_each_others_rows(spark):
    root = new_work_dir(spark, "writers")
    one, other = VersionedTable(spark, root), VersionedTable(spark, root)
    assert not one.exists() and not other.exists()      # both have seen the table before it had rows
    one.append(spark.range(2))
    other.append(spark.range(2, 4))
    one.append(spark.range(4, 6))
    assert sorted(r.id for r in other.read().collect()) == list(range(6))
    parts = one.parts()
    other.append(spark.range(6, 7))
    with pytest.raises(RuntimeError, match="was changed"):
        one.write(one.read().where("id > 2"), read_from=parts)
    assert sorted(r.id for r in VersionedTable(spark, root).read().collect()) == list(range(7))
    other.write(spark.range(1))
    one.append(spark.range(1, 2))                       # goes to the version that the other has published
    assert sorted(r.id for r in other.read().collect()) == [0, 1]


def test_an_open_table_stays_with_its_version(spark):
    root = new_work_dir(spark, "pinned")
    VersionedTable(spark, root).write(spark.range(3), props={"a": 1})
    reader = VersionedTable(spark, root)
    assert reader.props() == {"a": 1}
    VersionedTable(spark, root).write(spark.range(5), props={"b": 2})
    assert reader.read().count() == 3
    reader.refresh()
    assert reader.read().count() == 5 and reader.props() == {"a": 1, "b": 2}


def test_a_table_without_rows_needs_a_schema(spark):
    table = VersionedTable(spark, new_work_dir(spark, "nothing"))
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read(spark.range(1).schema).count() == 0


def test_upserts_write_only_their_batch(spark):
    from pyspark.sql import types as T

    from docsift.plans.maintenance import upsert

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.StringType())])
    table = VersionedTable(spark, new_work_dir(spark, "upserts"))
    upsert(table, spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], schema), schema=schema)
    before = table.parts()
    changed = spark.createDataFrame([(2, None), (3, "c")], schema)
    upsert(table, changed, schema=schema)
    rows = upsert(table, changed, schema=schema)
    assert sorted(map(tuple, rows.collect())) == [(1, "a"), (2, None), (3, "c")]
    assert table.parts()[:1] == before and len(table.parts()) == 3


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_text_index_sync_equals_rebuild_and_embeds_only_changed_text(spark, request, which):
    from pyspark.sql import functions as F

    from docsift.plans import maintenance as M
    from docsift.plans.search import build_text_index
    from docsift.sources.tables import read_input

    tables = request.getfixturevalue(which)
    chunks = read_input(spark, tables, "chunk_vectors")
    index = build_text_index(spark, chunks)
    source = M.synced_chunks(spark, tables).select("id", "pdf_name", "content")
    synced = M.sync_text_index(index, source).select("id", "pdf_name", "content", "embedding", "norm")
    rebuilt = build_text_index(spark, source).read().select("id", "pdf_name", "content", "embedding", "norm")
    assert synced.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(synced).count() == 0
    old = chunks.select("id", F.col("content").alias("old"))
    changed_text = (source.join(old, "id", "left")
                    .where(~F.col("content").eqNullSafe(F.col("old")) & F.col("content").isNotNull())
                    .where(F.regexp_like(F.col("content"), F.lit(r"[\\p{L}\\p{N}]"))).count())
    assert index.table.props()["counts"]["re_embedded"] == changed_text


def test_feed_applied_twice_changes_nothing(spark, sf001):
    from docsift.plans import maintenance as M
    from docsift.sources.tables import read_input

    table = M.start_table(spark, new_work_dir(spark, "sync-twice"), read_input(spark, sf001, "chunk_vectors"))
    changes = read_input(spark, sf001, "index_changes")
    once = M.sync_from_feed(spark, table, changes)
    once_rows = once.collect()
    twice = M.sync_from_feed(spark, table, changes)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once_rows), key=repr)


def test_appends_rewrite_nothing(spark):
    t = VersionedTable(spark, new_work_dir(spark, "vt-appends"))
    t.write(spark.range(2))
    for start in (2, 4, 6, 8):
        before = t.parts()
        t.append(spark.range(start, start + 2))
        assert t.parts()[:-1] == before
    assert sorted(r.id for r in t.read().collect()) == list(range(10))
