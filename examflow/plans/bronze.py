"""Bronze layer: delivered candidate lines stored as text with dense row ids.

The raw lines carry every header column as text plus their ``source_archive``
and ``line_number``.  Bronze keeps the 40 required columns by exact header
name, stores the missing-value tokens as NULL, numbers rows 1..N in load order
(archive, then line) and replaces the stored table whole.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow import spec
from examflow.operators.projection import (
    MissingColumnsError,
    header_positions,
    lowercase_columns,
    missing_to_null,
    select_required,
)
from examflow.operators.row_ids import dense_row_id_in_place, key_counts
from examflow.plans.common import LoadReport, observed_count, run_time, run_time_column
from examflow.sinks.layers import LayerStore
from examflow.sinks.workspace import run_store
from examflow.sources.tables import RAW_LINES, read_table

log = logging.getLogger(__name__)

LINEAGE = ("source_archive", "line_number")
BRONZE_TABLE = "bronze"
ARCHIVES_TABLE = "bronze_archives"
COUNTS_TABLE = "bronze_line_counts"


def required_lines(raw: DataFrame) -> DataFrame:
    """Lineage plus the 40 required columns, lower-cased, missing tokens as NULL."""
    selected = select_required(raw, spec.HEADER_NAMES, keep=LINEAGE)
    renamed = lowercase_columns(selected, spec.HEADER_NAMES)
    return missing_to_null(renamed, spec.COLUMN_NAMES, spec.MISSING_TOKENS)


def number_lines(lines: DataFrame, start: int = 1, id_col: str = "id", counts: DataFrame | None = None) -> DataFrame:
    """Dense ids in ascending order of source_archive, then line_number; `counts` are their stored `key_counts`, if any."""
    return dense_row_id_in_place(lines, ["source_archive"], "line_number", id_col=id_col, start=start, counts=counts)


def bronze_rows(
    raw: DataFrame, run_at: datetime | None = None, lineage: bool = False, start: int = 1, counts: DataFrame | None = None
) -> DataFrame:
    """The Bronze rows for a set of delivered lines (optionally keeping their lineage columns)."""
    numbered = number_lines(required_lines(raw), start=start, counts=counts)
    keep = ["id", *(LINEAGE if lineage else ()), *spec.COLUMN_NAMES]
    return numbered.select(*keep, run_time_column(run_at).alias("ingested_at"))


ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("source_archive", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("last_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)


def archive_ranges(raw: DataFrame, start: int = 1, archives: DataFrame | None = None, lines: str | None = None) -> DataFrame:
    """Per archive its number of lines and the ids that they get from `start` on.

    `archives` (source_archive) adds those without lines; their ids are NULL.
    `lines` names the column that tells how many lines a row of `raw` stands for, by default one.
    """
    counts = raw.groupBy("source_archive").agg((F.sum(lines) if lines else F.count(F.lit(1))).alias("rows"))
    if archives is not None:
        counts = archives.select("source_archive").join(counts, "source_archive", "left").fillna(0, ["rows"])
    # One row for each archive.
    before = F.coalesce(F.sum("rows").over(Window.orderBy("source_archive").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = F.when(F.col("rows") > 0, before + start)
    return counts.select("source_archive", "rows", first.alias("first_id"), (first + F.col("rows") - 1).alias("last_id"))


def _loaded(ranges: DataFrame, loaded_at: datetime) -> DataFrame:
    listed = ranges.withColumn("loaded_at", F.lit(loaded_at))
    return listed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ARCHIVES_SCHEMA])


def write_bronze(store: LayerStore, raw: DataFrame, run_at: datetime | None = None) -> LoadReport:
    """Replace the stored Bronze table with the delivered lines; the old one stays until this commits.

    The table of loaded archives changes with it.  Lines may be costly to read, such as
    those of fetched archives: they are counted once, and ids and archives follow from that.
    """
    run_at = run_at or run_time()
    try:
        store.publish(key_counts(raw, ["source_archive"], "line_number"), COUNTS_TABLE)
        counts = store.read(COUNTS_TABLE)
        read = counts.agg(F.sum("_rows")).first()[0] or 0
        rows, obs = observed_count(bronze_rows(raw, run_at, counts=counts), "bronze_rows")
        store.publish(rows, BRONZE_TABLE, side=(ARCHIVES_TABLE, _loaded(archive_ranges(counts, lines="_rows"), run_at)))
    finally:
        store.discard(COUNTS_TABLE)
    return LoadReport(BRONZE_TABLE, read, int(obs.get["rows"]), 0)


def not_loaded(store: LayerStore, rows: DataFrame) -> DataFrame:
    """Those of `rows` (source_archive, ...) whose archive Bronze doesn't hold yet."""
    loaded = store.read(ARCHIVES_TABLE).select(F.col("source_archive").alias("loaded_archive"))
    return rows.join(loaded, F.col("source_archive").cast("string") == F.col("loaded_archive"), "left_anti")


def append_lines(
    store: LayerStore, raw: DataFrame, run_at: datetime | None = None, archives: DataFrame | None = None, loaded_at: datetime | None = None
) -> LoadReport:
    """Append the lines of archives that Bronze doesn't hold yet, ids continuing after the current maximum.

    `raw` may offer archives that were loaded before, in any company: they are
    left out.  Lines and the list of loaded archives are added together.
    `archives` (source_archive) also lists archives without lines, and
    `loaded_at` is the time noted there, by default that of the rows.
    """
    run_at = run_at or run_time()
    fresh = not_loaded(store, raw)
    listed = None if archives is None else not_loaded(store, archives)
    if (fresh if listed is None else listed).isEmpty():
        return LoadReport(BRONZE_TABLE, 0, 0, 0)
    start = (store.max_value(BRONZE_TABLE, "id") or 0) + 1
    rows, obs = observed_count(bronze_rows(fresh, run_at, start=start), "bronze_append")
    store.append(rows, BRONZE_TABLE, {ARCHIVES_TABLE: _loaded(archive_ranges(fresh, start, listed), loaded_at or run_at)})
    loaded = int(obs.get["rows"])
    return LoadReport(BRONZE_TABLE, loaded, loaded, 0)


def header_report(raw: DataFrame) -> list[tuple[str, str, bool, int | None]]:
    """(column_name, header_name, present, ordinal) for each of the 40 required columns."""
    positions = header_positions(raw, spec.HEADER_NAMES)
    return [(c.name, c.header, positions[c.header] is not None, positions[c.header]) for c in spec.COLUMNS]


HEADER_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("header_name", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("ordinal", T.IntegerType()),
    ]
)


def missing_tokens(raw: DataFrame) -> DataFrame:
    """Per required column and matched token, how many raw values Bronze turns into NULL.

    Each row contributes only the (column, token) pairs it actually holds, and
    the counts are combined on each task before the shuffle.
    """
    selected = select_required(raw, spec.HEADER_NAMES)
    entries = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("column_name"),
                F.col(c.header).alias("token"),
                (F.col(c.header).isNull() | F.col(c.header).isin(*spec.MISSING_TOKENS)).alias("hit"),
            )
            for c in spec.COLUMNS
        ]
    )
    return (
        selected.select(F.inline(F.filter(entries, lambda e: e["hit"])))
        .groupBy("column_name", "token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


# ---------------------------------------------------------------- queries ---


def bronze_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Build the Bronze layer from the delivered lines and return the stored table."""
    store = run_store(spark, "bronze_ingest")
    log.info("bronze load: %s", write_bronze(store, read_table(spark, tables, RAW_LINES)))
    return store.read(BRONZE_TABLE)


def dense_row_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Row ids 1..N of the delivered lines in load order (archive, then line)."""
    lines = read_table(spark, tables, RAW_LINES).select(*LINEAGE)
    return number_lines(lines, id_col="row_id").select("source_archive", "line_number", "row_id")


def bronze_load_by_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivered archive: lines loaded into Bronze and the contiguous id range they received.

    Ids follow archive then line, so each archive's range is the running total
    of the archives before it: one count per archive (combined on each task)
    and an ordered pass over that one-row-per-archive table, without numbering
    the lines themselves.
    """
    return archive_ranges(read_table(spark, tables, RAW_LINES))


def raw_header_check(spark: SparkSession, tables: str) -> DataFrame:
    """Which of the 40 required headers the delivered lines carry, and where; fails if one is absent."""
    raw = read_table(spark, tables, RAW_LINES)
    report = spark.createDataFrame(header_report(raw), HEADER_CHECK_SCHEMA)
    store = run_store(spark, "raw_header_check")
    store.publish(report, "header_check")
    absent = [name for name, _, present, _ in header_report(raw) if not present]
    if absent:
        raise MissingColumnsError([n.upper() for n in absent])
    return store.read("header_check")


def missing_token_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of the raw values that Bronze stores as NULL, per column and token."""
    return missing_tokens(read_table(spark, tables, RAW_LINES))
