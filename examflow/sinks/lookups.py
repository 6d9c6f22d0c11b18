"""Finding a few rows of a large stored table without reading it whole.

Spark tables have no indexes.  Two small tables written beside the stored one
take their place: the range of row ids that each of its files holds, for pages
and single rows, and a narrow copy of the columns that a lookup returns, kept in
folders by a hash of the value looked up.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examflow.sinks.layers import LayerStore

# Rows of a lookup table that share a folder, and the most folders of one table.
FOLDER_ROWS = 4_000_000
MOST_FOLDERS = 4096


def file_ranges(table: DataFrame, key: str = "id") -> DataFrame:
    """One row per file of a stored table: its path and its smallest and largest key.  Reads the key alone."""
    return table.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(key).alias("low"), F.max(key).alias("high"))


def rows_between(table: DataFrame, ranges: DataFrame, low: int, high: int, key: str = "id") -> DataFrame:
    """The rows with low <= key <= high, from the files that can hold some; no other file is opened.

    `table` is stored without partition folders, and `ranges` are its `file_ranges`.
    """
    files = [r.file for r in ranges.where((F.col("high") >= low) & (F.col("low") <= high)).select("file").collect()]
    held = table.sparkSession.read.schema(table.schema).parquet(*files) if files else table.where(F.lit(False))
    return held.where(F.col(key).between(low, high))


def _folder(value: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(folders)).cast("int")


@dataclass(frozen=True)
class ValueLookup:
    """A stored copy of some columns, to be read by the values of one of them."""

    table: DataFrame
    value: str
    folders: int

    def find(self, wanted: DataFrame) -> DataFrame:
        """The rows whose value is among those of `wanted`, beside the other columns of `wanted`.

        Only folders that can hold a wanted value are read.  NULL finds nothing.
        """
        asked = wanted.where(F.col(self.value).isNotNull())
        # One number for each folder at most.
        folders = [r.folder for r in asked.select(_folder(F.col(self.value), self.folders).alias("folder")).distinct().collect()]
        return self.table.where(F.col("folder").isin(folders)).drop("folder").join(asked, self.value)


def write_value_lookup(store: LayerStore, name: str, rows: DataFrame, value: str, columns: Sequence[str], row_count: int) -> ValueLookup:
    """Store `columns` of `rows` for lookups by `value`; about `row_count` rows decide the number of folders.

    A value that many rows share is spread over several files of its folder.
    """
    folders = min(MOST_FOLDERS, row_count // FOLDER_ROWS + 1)
    copied = rows.where(F.col(value).isNotNull()).select(value, *columns, _folder(F.col(value), folders).alias("folder"))
    path = store.publish(copied, name, partition_by=["folder"], sort_within=[value, *columns[:1]])
    return ValueLookup(store.spark.read.schema(copied.schema).parquet(path), value, folders)
