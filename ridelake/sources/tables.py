"""Versioned Parquet tables that several jobs may publish to at once.

Parquet folders cannot be merged in place, and overwriting a folder that the
same job reads from destroys its input. Each write therefore goes to a
folder of its own. A small file then names the folders of every table in the
set, and becomes the next version when it takes that version's number, which
only one writer can. The others repeat their work on the winner's version, so no
write is lost, and tables of one set always change together.
A job that stops midway leaves the current version as it is.

On a local disk a number is taken with a hard link, elsewhere with a rename. Stores
whose rename isn't atomic (plain object stores) need a single writer.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridelake.sources.schemas import strictly_typed

_PREFIX = "v="


class Draft:
    """The next version of a table set while a job writes it."""

    def __init__(self, tables: TableSet, folders: dict[str, list[str]], origin: str | None):
        self._set, self.folders, self.origin = tables, dict(folders), origin

    def get(self, name: str) -> DataFrame | None:
        """The table as it stands in the draft, or None."""
        return self._set.read_folders(self.folders[name]) if name in self.folders else None

    def _write(self, name: str, df: DataFrame, schema: str | None) -> str:
        folder = f"data-{uuid.uuid4().hex}-{name}"
        (strictly_typed(df, schema) if schema else df).write.parquet(f"{self._set.root}/{folder}")
        return folder

    def replace(self, name: str, df: DataFrame, schema: str | None = None) -> DataFrame:
        """Write the table anew, with the declared column types if given; returns it as written."""
        self.folders[name] = [self._write(name, df, schema)]
        return self.get(name)

    def append(self, name: str, df: DataFrame, schema: str | None = None) -> DataFrame:
        """Add rows to the table without touching those it has; returns the rows as written."""
        folder = self._write(name, df, schema)
        self.folders[name] = [*self.folders.get(name, []), folder]
        return self._set.read_folders([folder])


class TableSet:
    """Tables below ``root`` that are published together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def read_folders(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in folders])

    def current_version(self) -> int | None:
        fs, jroot = self._fs(self.root)
        if not fs.exists(jroot):
            return None
        names = [st.getPath().getName() for st in fs.listStatus(jroot) if not st.isDirectory()]
        return max((int(n[len(_PREFIX):]) for n in names if n.startswith(_PREFIX)), default=None)

    def _draft(self, version: int | None) -> Draft:
        if version is None:
            return Draft(self, {}, None)
        fs, jpath = self._fs(f"{self.root}/{_PREFIX}{version:06d}")
        stream = fs.open(jpath)
        try:
            return Draft(self, *json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def current(self) -> Draft:
        """The published version, to read from."""
        return self._draft(self.current_version())

    def _claim(self, version: int, draft: Draft) -> bool:
        """Make the draft the set's version, unless another writer has taken the number."""
        fs, taken = self._fs(f"{self.root}/{_PREFIX}{version:06d}")
        _, noted = self._fs(f"{self.root}/{uuid.uuid4().hex}.name")
        stream = fs.create(noted, False)
        stream.write(bytearray(json.dumps([draft.folders, draft.origin]).encode()))
        stream.close()
        if fs.getUri().getScheme() == "file":
            try:
                os.link(noted.toUri().getPath(), taken.toUri().getPath())
                won = True
            except FileExistsError:
                won = False
        else:
            won = not fs.exists(taken) and fs.rename(noted, taken)
        fs.delete(noted, False)
        return won

    def publish(self, build: Callable[[Draft], object]) -> Draft:
        """Publish what ``build`` writes into a draft of the current version.

        If another writer was first, ``build`` runs again on its version. If ``build``
        fails, nothing changes.
        """
        while True:
            base = self.current_version()
            draft = self._draft(base)
            build(draft)
            if self._claim((base or 0) + 1, draft):
                return draft


class VersionedTable(TableSet):
    """A set of one table, optionally with declared column types."""

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        super().__init__(spark, root)
        self.schema = schema

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame:
        rows = self.current().get("rows")
        if rows is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return rows

    def update(self, merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        """Publish ``merge(current table, or None)`` as the next version and return it."""
        return self.publish(lambda draft: draft.replace("rows", merge(draft.get("rows")), self.schema)).get("rows")

    def write(self, df: DataFrame) -> DataFrame:
        """Replace the table by ``df``, whatever it holds; returns the rows written."""
        first = Draft(self, {}, None)
        first.replace("rows", df, self.schema)

        def take_over(draft: Draft) -> None:
            draft.folders = first.folders

        return self.publish(take_over).get("rows")

    def seed(self, df: DataFrame, origin: str = "") -> None:
        """Start the table from ``df``, and start it again when ``origin``, a mark of where ``df`` came from, has changed."""
        current = self.current()
        if current.folders and current.origin == origin:
            return

        def start(draft: Draft) -> None:
            if not draft.folders or draft.origin != origin:
                draft.replace("rows", df, self.schema)
                draft.origin = origin

        self.publish(start)


def files_mark(spark: SparkSession, path: str) -> str:
    """A mark of the files under ``path`` that changes when any of them does."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = fs.listFiles(jpath, True), []
    while found.hasNext():
        st = found.next()
        files.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return hashlib.sha1(json.dumps(sorted(files)).encode()).hexdigest()
