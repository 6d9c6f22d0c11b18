"""Stored layers that are replaced whole, atomically for readers.

A Parquet overwrite in place is not atomic: a failed job leaves the target
empty or half written.  Each table is therefore written as a new immutable
version folder, ``<root>/<table>/version-<token>``; the Hadoop output committer
writes ``_SUCCESS`` only when the whole job committed, and readers always open
the newest version that has it.  A failed or interrupted refresh leaves no
committed version behind, so readers keep seeing the previous complete table,
and a rerun simply writes another version.  Older versions are left in place
for the owner of the folder to remove.

Two tables can be replaced together: the side table's version is named after the
main table's and counts only once that one is committed.  Appended rows lie in
folders of their own beside the version they belong to; rows appended to several
tables at once count together, too.

A table can be declared before its first load, with its columns, types and key.
It can then be read while empty, and rows that don't fit are refused.

Paths go through Hadoop's FileSystem API, so the root may be any URI the
cluster can write (``hdfs://``, ``s3a://``, ``file://``).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow.operators.uniqueness import repeated_row_ids, repeated_values

_VERSION_PREFIX = "version-"
_APPEND_PREFIX = "append-"
_DECLARED_PREFIX = "declared-"
_COMMIT_MARKER = "_SUCCESS"
# What is written to a declared table counts once its keys have been checked.
_CHECK_MARKER = "_CHECKED"


class TableNotFoundError(LookupError):
    """Raised when a table has no committed version."""


class TableContractError(ValueError):
    """Rows don't fit the declaration of their table, which stays as it was."""


def new_token() -> str:
    """Sortable, unique token for a version or a run folder."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class LayerStore:
    """Named tables under one root folder, each replaced whole by publishing a new version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[str]] = {}

    # -- file system helpers -------------------------------------------------

    def _path(self, p: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, path_obj):
        return path_obj.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, p: str) -> bool:
        path = self._path(p)
        return bool(self._fs(path).exists(path))

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- versions ----------------------------------------------------------------

    def _committed(self, name: str, prefix: str, marker: str | None = None) -> list[str]:
        """Complete folders of a table whose name starts with `prefix`, oldest first."""
        folder = self._path(self.table_dir(name))
        fs = self._fs(folder)
        if not fs.exists(folder):
            return []
        marker = marker or self._marker(name)
        found = []
        for status in fs.listStatus(folder):
            child = status.getPath()
            own, _, main = child.getName().partition("@")
            if not (status.isDirectory() and own.startswith(prefix) and self._exists(f"{child.toString()}/{marker}")):
                continue
            if not main or self._main_committed(main, own):
                found.append(child.toString())
        return sorted(found, key=lambda p: p.rsplit("/", 1)[-1])

    def _marker(self, name: str) -> str:
        """The file that shows that a folder of the table is complete."""
        return _CHECK_MARKER if self.declared(name) else _COMMIT_MARKER

    def _main_committed(self, main: str, own: str) -> bool:
        """Whether the main table's part of a write to several tables is complete."""
        version, plus, appended = own.partition("+")
        folder = f"{_APPEND_PREFIX}*{plus}{appended}" if plus else version
        pattern = self._path(f"{self.table_dir(main)}/{folder}/{self._marker(main)}")
        return bool(self._fs(pattern).globStatus(pattern))

    # -- declarations ------------------------------------------------------------

    def declared(self, name: str) -> str | None:
        """The folder of a table's declaration, an empty table."""
        found = self._committed(name, _DECLARED_PREFIX, _COMMIT_MARKER)
        return found[0] if found else None

    def declare(self, name: str, schema: T.StructType, key: str | None = None) -> None:
        """Create a typed, empty table, whose key may not be NULL or repeated, unless the table exists."""
        if self.declared(name) or self.exists(name):
            return
        fields = [T.StructField(f.name, f.dataType, True, {"is_key": f.name == key}) for f in schema]
        empty = self.spark.createDataFrame([], T.StructType(fields))
        empty.coalesce(1).write.parquet(f"{self.table_dir(name)}/{_DECLARED_PREFIX}{new_token()}")

    def declaration(self, name: str) -> T.StructType | None:
        """The declared columns; the key's metadata have `is_key`."""
        path = self.declared(name)
        return self.spark.read.parquet(path).schema if path else None

    def _check_columns(self, df: DataFrame, name: str) -> None:
        declared = self.declaration(name)
        if declared is None:
            return
        wanted, given = ([(f.name, f.dataType.simpleString()) for f in schema] for schema in (declared, df.schema))
        if wanted != given:
            differing = sorted(set(wanted) ^ set(given)) or "the order of columns"
            raise TableContractError(f"rows don't fit the declared table {name!r}: {differing}")

    def _accept(self, name: str, path: str, beside: bool = False) -> None:
        """Let a written folder of a declared table count, or delete it and fail if its keys don't fit.

        `beside` also compares the keys with those of the rows already there; only
        files whose key range overlaps are read for that.
        """
        declared = self.declaration(name)
        if declared is None:
            return
        marker = self._path(f"{path}/{_CHECK_MARKER}")
        key = next((f.name for f in declared if f.metadata.get("is_key")), None)
        if key is None:
            self._fs(marker).create(marker).close()
            return
        keys = self.spark.read.parquet(path).select(key)
        low, high, missing = keys.agg(F.min(key), F.max(key), F.count_if(F.col(key).isNull())).first()
        whole_numbers = isinstance(declared[key].dataType, T.LongType)
        repeated = repeated_row_ids(keys, key) if whole_numbers else repeated_values(keys, key)
        fits = not missing and repeated.isEmpty()
        if fits and beside and low is not None:
            there = self.read(name).select(key).where(F.col(key).between(low, high))
            fits = there.join(keys, key, "left_semi").isEmpty()
        if not fits:
            folder = self._path(path)
            self._fs(folder).delete(folder, True)
            raise TableContractError(f"the key {key!r} of table {name!r} is NULL or repeated in the new rows")
        self._fs(marker).create(marker).close()

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        return self._committed(name, _VERSION_PREFIX)

    def current(self, name: str) -> str | None:
        found = self.versions(name)
        return found[-1] if found else None

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def last_change(self, name: str) -> str:
        """When the table was last declared, replaced or added to, as text that sorts by time."""
        own = self._parts(name)[-1].rsplit("/", 1)[-1].partition("@")[0]
        return own.rpartition("+")[2] if "+" in own else own.partition("-")[2]

    def _parts(self, name: str) -> list[str]:
        """The folders that make up a table: its newest version and one append for each key."""
        path = self.current(name) or self.declared(name)
        if path is None:
            raise TableNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return [path, *self._committed(name, f"{self._append_prefix(path)}+")]

    def _append_prefix(self, version: str) -> str:
        """What the names of appends to a version start with."""
        return _APPEND_PREFIX + version.rsplit("/", 1)[-1].partition("@")[0].partition("-")[2]

    def read(self, name: str) -> DataFrame:
        """The newest committed version of a table, with the rows appended to it."""
        return self.spark.read.parquet(*self._parts(name))

    def publish(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
        side: tuple[str, DataFrame] | None = None,
    ) -> str:
        """Write `df` as the new version of a table; readers switch to it only once it is complete.

        `side` names a second table and its rows, replaced at the same moment.
        """
        self._check_columns(df, name)
        version = f"{_VERSION_PREFIX}{new_token()}"
        path = f"{self.table_dir(name)}/{version}"
        if side is not None:
            self._write_side(side[1], side[0], f"{version}@{name}")
        if sort_within:
            # Range partitioning on (partition columns, sort columns) cuts a hot
            # partition value into several tasks by sort key instead of one.
            df = df.repartitionByRange(*partition_by, *sort_within).sortWithinPartitions(*partition_by, *sort_within)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._written.setdefault(name, []).append(path)
        writer.parquet(path)
        self._accept(name, path)
        return path

    def _write_side(self, df: DataFrame, name: str, folder: str, beside: bool = False) -> None:
        self._check_columns(df, name)
        df.write.parquet(f"{self.table_dir(name)}/{folder}")
        self._accept(name, f"{self.table_dir(name)}/{folder}", beside)

    def discard(self, name: str) -> None:
        """Delete the versions of a table that this object wrote, once nothing reads them any more.

        For tables that only serve a run's later steps; versions that others
        wrote are never touched.
        """
        for path in self._written.pop(name, []):
            folder = self._path(path)
            self._fs(folder).delete(folder, True)

    def max_value(self, name: str, column: str):
        """Largest value of a column in the current version, read from the Parquet footers.

        The DataSource V2 Parquet reader with aggregate pushdown answers MIN/MAX
        from each file's statistics, so this reads no column data however large
        the table is.  Both settings apply to this one query only.
        """
        paths = self._parts(name)
        settings = {
            "spark.sql.parquet.aggregatePushdown": "true",
            "spark.sql.sources.useV1SourceList": ",".join(
                s for s in self.spark.conf.get("spark.sql.sources.useV1SourceList", "").split(",") if s and s != "parquet"
            ),
        }
        previous = {k: self.spark.conf.get(k, None) for k in settings}
        for k, v in settings.items():
            self.spark.conf.set(k, v)
        try:
            return self.spark.read.parquet(*paths).agg(F.max(column)).first()[0]
        finally:
            for k, v in previous.items():
                if v is None:
                    self.spark.conf.unset(k)
                else:
                    self.spark.conf.set(k, v)

    def register_views(self, *names: str) -> list[str]:
        """Expose the current version of each table as a temporary view of the same name."""
        registered = []
        for name in names:
            if self.exists(name):
                self.read(name).createOrReplaceTempView(name)
                registered.append(name)
        return registered

    def append(self, df: DataFrame, name: str, sides: Mapping[str, DataFrame] | None = None) -> None:
        """Add rows to a table without rewriting those already there.

        `sides` are rows for other tables.  All count from the moment at which the
        main table's are complete: after a stop before that, none was added.
        """
        self._check_columns(df, name)
        token = new_token()

        def folder(table: str) -> str:
            return f"{self._append_prefix(self._parts(table)[0])}+{token}"

        for table, rows in (sides or {}).items():
            self._write_side(rows, table, f"{folder(table)}@{name}", beside=True)
        path = f"{self.table_dir(name)}/{folder(name)}"
        df.write.parquet(path)
        self._accept(name, path, beside=True)
