"""Reading input tables, and keeping output tables as Parquet folders.

Every write goes to a folder of its own, so it never touches files that a reader may be
using. A table that is replaced points at its new folder once all rows are written; rows that
are added lie in one folder for each batch, and count once Spark has marked that folder as
complete. Writers that add rows at the same time therefore keep each other's rows. Nothing
here deletes data: earlier folders stay for a retention job.

Tables can also be published in the session catalog under a name, with a comment.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.session import ship_package


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table stored as ``<folder>/<name>.parquet``.

    Jobs start by reading their inputs, so this is also where the package is made
    importable on the Python workers (once per session).
    """
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _new_name() -> str:
    """A folder name of its own; later names sort behind earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _storage(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path: whatever Spark can read works here too."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def _matching(spark: SparkSession, pattern: str) -> list:
    fs, path = _storage(spark, pattern)
    return sorted((found.getPath() for found in fs.globStatus(path) or []), key=lambda p: p.toString())


class VersionedTable:
    """A Parquet table under ``root`` that can be replaced as a whole, and grow by batches.

    An object stays with the version that it saw first, until it writes or is told to
    :meth:`refresh`; batches added to that version are seen at once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pointer: dict | None = None

    def refresh(self) -> None:
        """Turn to the newest version."""
        newest = _matching(self.spark, f"{self.root}/_versions/*.json")[-1:]
        self._pointer = {"name": "first", "folder": None, "schema": None, "props": {}}
        if newest:
            fs, path = _storage(self.spark, newest[0].toString())
            stream = fs.open(path)
            try:
                self._pointer = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()

    def _current(self) -> dict:
        if self._pointer is None:
            self.refresh()
        return self._pointer

    def _point_at(self, folder: str | None, schema: T.StructType | None, props: dict) -> None:
        pointer = {"name": _new_name(), "folder": folder, "schema": schema and schema.jsonValue(), "props": props}
        fs, hidden = _storage(self.spark, f"{self.root}/_versions/.{pointer['name']}.tmp")
        stream = fs.create(hidden)
        stream.write(bytearray(json.dumps(pointer, sort_keys=True).encode("utf-8")))
        stream.close()
        if not fs.rename(hidden, _storage(self.spark, f"{self.root}/_versions/{pointer['name']}.json")[1]):
            raise OSError(f"could not publish a version of {self.root}")
        self._pointer = pointer

    def version(self) -> str:
        """The name of the version that this object reads."""
        return self._current()["name"]

    def props(self) -> dict:
        return dict(self._current()["props"])

    def parts(self) -> list[str]:
        """The folders that hold the table's rows, in the order in which they were written."""
        current = self._current()
        added = _matching(self.spark, f"{self.root}/added-{current['name']}/*/_SUCCESS")
        return ([current["folder"]] if current["folder"] else []) + [p.getParent().toString() for p in added]

    def exists(self) -> bool:
        return bool(self.parts())

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """All rows. A table without any is empty if its ``schema`` is given, and else an error."""
        parts, saved = self.parts(), self._current()["schema"]
        schema = T.StructType.fromJson(saved) if saved else schema
        if not parts:
            if schema is None:
                raise FileNotFoundError(f"table {self.root} has no rows and no schema")
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(*parts)

    def write(self, df: DataFrame, props: dict | None = None, partition_by: Sequence[str] = (), validate=None,
              read_from: Sequence[str] | None = None) -> DataFrame:
        """Replace the table with ``df``; ``props`` are added to those that it has.

        ``validate(written_df)`` may raise to keep the new version from being published. If
        ``df`` was made from the table itself, give its :meth:`parts` as ``read_from``: the
        call then fails, and changes nothing, if others have written in the meantime.
        """
        folder = f"{self.root}/{_new_name()}"
        df.write.partitionBy(*partition_by).parquet(folder)
        written = self.spark.read.schema(df.schema).parquet(folder)
        if validate is not None:
            validate(written)
        if read_from is not None:
            self.refresh()
            if self.parts() != list(read_from):
                raise RuntimeError(f"table {self.root} was changed while its new version was written; try again")
        self._point_at(folder, df.schema, {**self.props(), **(props or {})})
        return written

    def append(self, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` as one batch, and return them; earlier rows are not read or written."""
        self.refresh()
        name = self.version()
        folder = f"{self.root}/added-{name}/{_new_name()}"
        df.write.parquet(folder)
        self.refresh()
        if self.version() != name:
            raise RuntimeError(f"table {self.root} was replaced while rows were added; add them again")
        return self.spark.read.schema(df.schema).parquet(folder)

    def publish_folder(self, path: str, schema: T.StructType, props: dict | None = None) -> DataFrame:
        """Make an already written Parquet folder the current version (nothing is copied)."""
        self._point_at(path, schema, {**self.props(), **(props or {})})
        return self.read()

    def unpublish(self) -> None:
        """Drop the table: later reads find no rows. Files stay."""
        self._point_at(None, None, {})


def latest_rows(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """For each ``key`` the row that is greatest by the columns of ``order`` (then by the others).

    A key with many rows is combined before the shuffle. Repeated rows change nothing, so a
    batch may be added again, and batches may come in any order.
    """
    rest = [c for c in rows.columns if c != key and c not in order]
    best = rows.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_row"))
    return best.select(*[F.col(c) if c == key else F.col("_row")[c].alias(c) for c in rows.columns])


def publish_table(spark: SparkSession, name: str, df: DataFrame, root: str, comment: str | None = None,
                  props: dict | None = None, mode: str = "overwrite") -> DataFrame:
    """Create or replace the catalog table ``name`` with ``df``.

    The rows are written to a new version folder first; then one statement points the name
    at it. So readers see the old table or the new one, never none and never a partial write.
    The name is a view of the current folder; an earlier table of that name is dropped once.
    With ``mode="overwrite"`` an earlier table of any schema is replaced; with
    ``mode="errorifexists"`` an existing table makes the call fail before anything is written.
    """
    if mode not in ("overwrite", "errorifexists"):
        raise ValueError("mode is 'overwrite' or 'errorifexists'")
    if mode == "errorifexists" and spark.catalog.tableExists(name):
        raise FileExistsError(f"table {name} already exists")
    table = VersionedTable(spark, f"{root.rstrip('/')}/{name}")
    written = table.write(df, props=props)
    path = table.parts()[0]
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")
    said = "" if comment is None else " COMMENT '" + comment.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(f"CREATE OR REPLACE VIEW {name}{said} AS SELECT * FROM parquet.`{path}`")
    return written


def table_comment(spark: SparkSession, name: str) -> str | None:
    """The comment of a catalog table, or ``None``."""
    return spark.catalog.getTable(name).description
