"""Document fingerprints from which the differing paragraphs of two versions can be read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift.llm.common import written
from docsift.sources.tables import read_input

#: A sketch has TABLES tables; every digest is in one cell of each. Fingerprints have WIDTH cells in a table.
TABLES, WIDTH = 3, 8
#: Digests in one part of a text that is compared in parts, and how often a part's tables may double.
PART, DOUBLINGS = 12, 12
#: Paragraphs end with a line or a sentence.
_BREAK = r"(?<=\n)|(?<=[.!?] )"
#: Those of more than LONG characters are cut further, after about one in CUT_WORDS words.
LONG, CUT_WORDS = 200, 8
#: Where words end; scripts without blanks are taken by character.
_WORD_END = r"(?<=[\s\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _cut(paragraph: Column) -> Column:
    """The parts of a long paragraph, which end after words whose hash says so.

    Cuts depend on the words alone, so stretches that two versions share are cut alike. A cut is
    marked by two line ends, which no paragraph has.
    """
    marked = F.transform(F.split(paragraph, _WORD_END), lambda w: F.when(
        (F.pmod(F.xxhash64(w), F.lit(CUT_WORDS)) == 0) & ~F.endswith(w, F.lit("\n")), F.concat(w, F.lit("\n\n"))).otherwise(w))
    return F.split(F.array_join(marked, ""), r"(?<=\n\n)")


def paragraph_digests(text: Column) -> Column:
    """64-bit digests of the different paragraphs of a text; a text without characters has none."""
    whole = F.transform(F.split(text, _BREAK), lambda p: F.when(F.char_length(p) > LONG, _cut(p)).otherwise(F.array(p)))
    pieces = F.filter(F.flatten(whole), lambda p: p != "")
    return F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(p)))


def _placed(digests: Column, width: Column, sign: int = 1) -> Column:
    """Digests with their check and their place in each table, worked out once for all cells."""
    return F.transform(digests, lambda d: F.struct(
        F.lit(sign).alias("n"), d.alias("key"), F.xxhash64(d).alias("check"),
        *[F.pmod(F.shiftright(d, 20 * t), width).alias(f"at{t}") for t in range(TABLES)]))


def _added(cell: Column, items: Column, table: int, place: Column, sign: int = 1) -> Column:
    """A cell of a table after adding (with ``sign`` -1: taking out) the placed ``items`` that belong in it."""
    return F.aggregate(items, cell, lambda sum_, x: F.when(x[f"at{table}"] == place, F.struct(
        (sum_["n"] + x["n"] * sign).alias("n"), sum_["key"].bitwiseXOR(x["key"]).alias("key"),
        sum_["check"].bitwiseXOR(x["check"]).alias("check"))).otherwise(sum_))


def _tables(items: Column, width: Column) -> Column:
    """An invertible Bloom lookup table: for each cell the number of digests, their XOR, and a check XOR.

    It has ``TABLES`` parts ``t0``, ``t1``, ... of ``width`` cells, and every digest is in one cell of each.
    """
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))

    def table(t: int) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), width - 1), lambda place: _added(empty, items, t, place))

    return F.struct(*[table(t).alias(f"t{t}") for t in range(TABLES)])


def _cells(tables: Column) -> Column:
    return F.concat(*[tables[f"t{t}"] for t in range(TABLES)])


def sketch(digests: Column) -> Column:
    """The fingerprint of a set of digests, with ``WIDTH`` cells in a table."""
    width = F.lit(WIDTH).cast("long")
    return _let(_placed(digests, width), lambda items: _tables(items, width))


def _difference(a: Column, b: Column) -> Column:
    """One sketch less another: digests that both have cancel out."""
    return F.struct(*[F.zip_with(a[f"t{t}"], b[f"t{t}"], lambda x, y: F.struct(
        (x["n"] - y["n"]).alias("n"), x["key"].bitwiseXOR(y["key"]).alias("key"),
        x["check"].bitwiseXOR(y["check"]).alias("check"))).alias(f"t{t}") for t in range(TABLES)])


def peel(tables: Column, width: Column) -> Column:
    """Read the digests out of a difference of sketches: ``struct<left, right, done>``.

    A cell with a single digest shows it. Taking it out of its other cells uncovers further
    ones. ``left`` and ``right`` count the digests that only the first or the second sketch
    had; ``done`` tells whether all cells came out empty.
    """
    def single(cells: Column) -> Column:
        pure = F.filter(cells, lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["key"]) == c["check"]))
        return F.array_distinct(pure)

    def taken(state: Column, found: Column) -> Column:
        items = F.transform(found, lambda c: F.struct(
            c["n"].alias("n"), c["key"].alias("key"), c["check"].alias("check"),
            *[F.pmod(F.shiftright(c["key"], 20 * t), width).alias(f"at{t}") for t in range(TABLES)]))
        ones = F.size(F.filter(found, lambda c: c["n"] == 1))

        def without(x: Column, t: int) -> Column:
            return F.transform(state["tables"][f"t{t}"], lambda c, i: _added(c, x, t, i.cast("long"), -1))

        return _let(items, lambda x: F.struct(
            F.struct(*[without(x, t).alias(f"t{t}") for t in range(TABLES)]).alias("tables"),
            (state["left"] + ones).alias("left"), (state["right"] + F.size(found) - ones).alias("right"), F.lit(False).alias("still")))

    def step(state: Column, _: Column) -> Column:
        stopped = F.struct(state["tables"].alias("tables"), state["left"].alias("left"), state["right"].alias("right"),
                           F.lit(True).alias("still"))
        return F.when(state["still"], state).otherwise(_let(single(_cells(state["tables"])), lambda found: F.when(
            F.size(found) == 0, stopped).otherwise(taken(state, found))))

    start = F.struct(tables.alias("tables"), F.lit(0).alias("left"), F.lit(0).alias("right"), F.lit(False).alias("still"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(24)), start, step, lambda s: F.struct(
        s["left"].alias("left"), s["right"].alias("right"),
        (~F.exists(_cells(s["tables"]), lambda c: (c["n"] != 0) | (c["key"] != 0))).alias("done")))


def _compare_part(a: Column, b: Column) -> Column:
    """The difference of two small sets of digests, with tables twice as wide after each failure."""
    def attempt(state: Column, doubling: Column) -> Column:
        width = F.call_function("shiftleft", F.lit(WIDTH).cast("long"), doubling)
        larger = _let(width, lambda w: _let(F.concat(_placed(a, w), _placed(b, w, -1)), lambda items: peel(_tables(items, w), w)))
        return F.when(state["done"], state).otherwise(larger)

    start = F.struct(F.lit(0).alias("left"), F.lit(0).alias("right"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(DOUBLINGS)), start, attempt)


def _compare_in_parts(a: Column, b: Column) -> Column:
    """The difference of two sets of any size, dealt by their digests to parts of about ``PART``.

    Digests are dealt in two steps, so that a text of n paragraphs takes about n * sqrt(n) steps.
    """
    def dealt(digests: Column, bits: int, sides: Column, side: Column) -> Column:
        return F.filter(digests, lambda d: F.pmod(F.shiftright(d, bits), sides) == side)

    def numbers(sides: Column) -> Column:
        return F.sequence(F.lit(0).cast("long"), sides - 1)

    def summed(results: Column) -> Column:
        zero = F.struct(F.lit(0).alias("left"), F.lit(0).alias("right"), F.lit(True).alias("done"))
        return F.aggregate(results, zero, lambda x, y: F.struct((x["left"] + y["left"]).alias("left"), (
            x["right"] + y["right"]).alias("right"), (x["done"] & y["done"]).alias("done")))

    def row(sides: Column, i: Column) -> Column:
        return _let(F.struct(dealt(a, 8, sides, i).alias("a"), dealt(b, 8, sides, i).alias("b")), lambda r: summed(
            F.transform(numbers(sides), lambda j: _let(F.struct(
                dealt(r["a"], 34, sides, j).alias("a"), dealt(r["b"], 34, sides, j).alias("b")),
                lambda part: _compare_part(part["a"], part["b"])))))

    sides = F.ceil(F.sqrt((F.size(a) + F.size(b)) / PART)).cast("long")
    return _let(F.greatest(sides, F.lit(1).cast("long")), lambda s: summed(F.transform(numbers(s), lambda i: row(s, i))))


def likeness(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """The share of paragraphs that two texts have in common, of those of the text with more.

    The fingerprints' difference is peeled first. If it holds too many digests for that, the
    texts are compared again with more cells, and digest by digest if even the largest tables
    can't be read. 1 for texts without any difference, 0 without
    any common paragraph.
    """
    first = peel(_difference(sketch_a, sketch_b), F.lit(WIDTH).cast("long"))
    found = _let(first, lambda r: F.when(r["done"], r).otherwise(_compare_in_parts(a, b)))
    most = F.greatest(F.size(a), F.size(b))
    only_a = _let(found, lambda r: F.when(r["done"], r["left"]).otherwise(F.size(F.array_except(a, b))))
    return F.when(most == 0, F.lit(1.0)).otherwise((F.size(a) - only_a) / most)


def as_text(tables: Column) -> Column:
    """A sketch as hexadecimal text: count, key and check of each cell."""
    return F.lower(F.array_join(F.transform(_cells(tables), lambda c: F.concat_ws(
        ".", F.hex(c["n"]), F.hex(c["key"]), F.hex(c["check"]))), "-"))


def with_next(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text with what is needed of the next document in ascending order of id.

    Returns ``(id, text, n_chars, next_id, head, next)``: ``head`` is the first quarter as many code
    points of the next text as this one has, ``next`` that text's paragraph digests. After the
    last document comes the first. Null ids come first; equal ids are ordered by a hash of the
    text, and rows that repeat both count as one document. Texts are shuffled once.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64(F.col("id").isNull(), "id", "text"))
    n_chars = F.char_length("text").cast("long").alias("n_chars")
    ordered = (texts.select("key", "id", n_chars).distinct().repartitionByRange("id", "key")
               .withColumn("part", F.spark_partition_id()))
    ordered = written(spark, ordered, "document-order")
    parts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    starts = parts.select("part", F.coalesce(F.sum("rows").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"))
    count = ordered.count()
    ranked = ordered.join(F.broadcast(starts), "part").select("key", "n_chars", (
        F.col("start") + F.row_number().over(Window.partitionBy("part").orderBy("id", "key")) - 1).alias("rank"))
    before = ranked.select(F.pmod(F.col("rank") + 1, F.lit(max(1, count))).alias("rank"), F.col("key").alias("before"),
                           F.floor(F.col("n_chars") / 4).cast("int").alias("wanted"))
    links = written(spark, ranked.select("key", "rank").join(before, "rank").select("key", "before", "wanted"), "document-links")

    texts = texts.repartition("key")  # read twice, with the same columns: Spark shuffles them once
    heads = texts.join(links.hint("shuffle_hash"), "key").groupBy(F.col("before").alias("key")).agg(F.first(F.struct(
        F.col("id").alias("next_id"), F.left("text", F.col("wanted")).alias("head"),
        paragraph_digests(F.col("text")).alias("next"))).alias("after"))
    return texts.join(heads.hint("shuffle_hash"), "key").select("id", "text", n_chars, "after.*")


def compare_with_edit(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited version, with their likeness and that to the next text.

    The edited version ends, for its last quarter, with the beginning of the next document.
    Texts with the same paragraphs have the same fingerprint, whatever their order. Null
    texts count as empty. All work is in DataFrame operations.
    """
    rows = with_next(spark, docs, id_col, text_col)
    edited = F.concat(F.left("text", (F.col("n_chars") - F.floor(F.col("n_chars") / 4)).cast("int")), "head")
    digests = (rows.withColumn("edited", edited).select(
        "id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "next_id", "next",
        paragraph_digests(F.col("text")).alias("own"), paragraph_digests(F.col("edited")).alias("new")))

    def compared(x: Column) -> Column:
        return _let(F.struct(sketch(x["own"]).alias("own"), sketch(x["new"]).alias("new"), sketch(x["next"]).alias("next")),
                    lambda s: F.struct(
                        as_text(s["own"]).alias("fingerprint"), as_text(s["new"]).alias("edited_fingerprint"),
                        likeness(x["own"], x["new"], s["own"], s["new"]).alias("near_edited"),
                        likeness(x["own"], x["next"], s["own"], s["next"]).alias("near_next")))

    return (digests.withColumn("x", _let(F.struct("own", "new", "next"), compared))
            .select("id", "n_chars", "edited_sha256", "x.*", "next_id"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and its edited version, with their likeness."""
    return compare_with_edit(spark, read_input(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
