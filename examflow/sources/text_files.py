"""Large delimited text files, read by many tasks each.

A quoted value may hold line breaks, so a split of a file can begin inside one.
Whether it does follows from the quotes before it: a first pass counts the lines
and quotes of every split, and running sums give each split its first line number
and its state.  Splits are then decoded on their own.  The few records that lie
across splits are put together from their pieces.

Files are read with Spark's text source, so they may lie in any file system.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow.session import ship_package
from examflow.sources.delimited import BATCH_ROWS, MissingHeaderError

_PIECES = "path string, split long, ending boolean, line_number long, piece string"


def _fields(record: str, sep: str) -> list[str]:
    return next(csv.reader([record], delimiter=sep), [])


def _split_records(batches: Iterator[pa.RecordBatch], starts: dict, encoding: str) -> Iterator[tuple]:
    """(path, split, line number, text, state) of each record; the state is 'whole', or 'end' or 'start' of one across splits."""
    at, number, text, first, state = None, 0, [], 0, "whole"
    for batch in batches:
        for path, split, line in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if (path, split) != at:
                if text:
                    yield *at, first, "\n".join(text), state if state == "end" else "start"
                at = (path, split)
                number, inside = starts[at]
                text, first, state = [], number + 1, "end" if inside else "whole"
                open_quote = inside
            number += 1
            line = line.decode(encoding)
            first = first if text else number
            text.append(line)
            open_quote ^= line.count('"') % 2 == 1
            if not open_quote:
                yield *at, first, "\n".join(text), state
                text, state = [], "whole"
    if text:
        yield *at, first, "\n".join(text), state if state == "end" else "start"


def text_file_scan(
    spark: SparkSession, files: Sequence[tuple[str, str]], columns: Sequence[str], encoding: str = "ISO-8859-1", sep: str = ";"
) -> DataFrame:
    """source_archive, line_number and `columns` of headed files, every field as text.

    `files` pairs a path with its source name.  Lines end with LF or CRLF; quotes
    stand around values and are doubled inside them.  A record's number is that of
    its first line, the header's being 1.  Columns are picked by exact header name,
    and one that is missing fails the job.  Empty and missing fields are NULL, surplus
    ones are dropped and blank lines are skipped.
    """
    ship_package(spark)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    sources = {hadoop_path(path).toUri().getPath(): source for path, source in files}
    # One line of bytes a row, in the order of the file within each split.
    read = spark.read.option("lineSep", "\n").text([path for path, _ in files])
    lines = read.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"), "value")

    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    counted = lines.groupBy("path", "split").agg(F.count("*").alias("lines"), F.sum(quotes).alias("quotes"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    running = counted.select("path", "split", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("lines", "quotes")])
    # As many rows as Spark's driver has planned splits.
    starts = {(r.path, r.split): (r.lines, r.quotes % 2 == 1) for r in running.collect()}

    first_lines = lines.where("split = 0").withColumn("place", F.monotonically_increasing_id()).groupBy("path").agg(F.min_by(F.col("value").cast("binary"), "place").alias("line"))
    picks, names = {}, {}
    for r in first_lines.collect():
        names[r.path] = sources[hadoop_path(spark.sparkContext._jvm.java.net.URI(r.path)).toUri().getPath()]
        header = _fields(bytes(r.line).decode(encoding), sep)
        missing = [c for c in columns if c not in header]
        if missing:
            raise MissingHeaderError(f"{names[r.path]}: header lacks {', '.join(missing)}")
        picks[r.path] = [header.index(c) for c in columns]

    schema = T.StructType([T.StructField("source_archive", T.StringType()), T.StructField("line_number", T.LongType()), *[T.StructField(c, T.StringType()) for c in columns]])

    def table(records: Iterator[tuple[str, int, str]]) -> Iterator[pa.RecordBatch]:
        rows: list[list] = []
        for path, number, text in records:
            fields = _fields(text, sep)
            if number > 1 and fields:
                rows.append([names[path], number, *[fields[i] or None if i < len(fields) else None for i in picks[path]]])
            if len(rows) >= BATCH_ROWS:
                yield _batch(rows, schema.names)
                rows = []
        if rows:
            yield _batch(rows, schema.names)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from table((path, number, text) for path, _, number, text, state in _split_records(batches, starts, encoding) if state == "whole")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = [(path, split, state == "start", number, text) for path, split, number, text, state in _split_records(batches, starts, encoding) if state != "whole"]
        if cut:
            yield _batch(cut, ["path", "split", "ending", "line_number", "piece"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from table(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))

    binary = lines.withColumn("value", F.col("value").cast("binary"))
    found = binary.mapInArrow(whole, schema)
    if any(inside for _, inside in starts.values()):
        # A record begins where a split ends inside it and goes on at the start of the next ones.
        upto = Window.partitionBy("path").orderBy("split", "ending")
        placed = binary.mapInArrow(pieces, _PIECES).withColumn("first", F.max(F.when(F.col("ending"), F.col("line_number"))).over(upto))
        in_order = F.sort_array(F.collect_list(F.struct("line_number", "piece")))
        records = placed.groupBy("path", "first").agg(F.array_join(F.transform(in_order, lambda p: p["piece"]), "\n").alias("text"))
        found = found.unionByName(records.select("path", "first", "text").mapInArrow(joined, schema))
    return found


def _batch(rows: Sequence[Sequence], names: list[str]) -> pa.RecordBatch:
    texts = {name: pa.string() for name in names} | {"line_number": pa.int64(), "split": pa.int64(), "ending": pa.bool_()}
    return pa.RecordBatch.from_arrays([pa.array(column, texts[name]) for name, column in zip(names, zip(*rows, strict=True), strict=True)], names)
