"""Silver layer: Bronze typed under the lenient or the strict policy.

Lenient Silver keeps the rows whose values can all be stored, numbers them
1..N by Bronze id and sets the others aside, one reject row per offending
value.  Strict Silver keeps every row or fails the whole job on the first value
that does not cast, naming its column; nothing is published on failure, so
the previous Silver stays readable.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from py4j.protocol import Py4JJavaError

from examflow import spec
from examflow.operators.row_ids import dense_row_id, dense_row_id_in_place
from examflow.plans.bronze import bronze_rows
from examflow.operators.typing import (
    lenient_flagged,
    lenient_kept_ids,
    lenient_rejects,
    lenient_rows,
    lenient_rows_with_rejects,
    policy_disagreements,
    strict_blockers,
    strict_rows,
)
from examflow.plans.common import (
    LoadReport,
    StrictTypingError,
    observed_count,
    run_time,
    run_time_column,
    strict_failure_from,
)
from examflow.sinks.layers import LayerStore
from examflow.sinks.lookups import file_ranges, rows_between
from examflow.sinks.workspace import run_store
from examflow.sources.tables import RAW_LINES, STORED_BRONZE, read_table

log = logging.getLogger(__name__)

SILVER_TABLE = "silver"
REJECTS_TABLE = "silver_rejects"
TYPED_TABLE = "silver_typed"
KEPT_TABLE = "silver_kept_ids"
LOADS_TABLE = "silver_loads"
FILES_TABLE = "silver_files"


def silver_lenient_rows(
    bronze: DataFrame, run_at: datetime | None = None, columns: Sequence[str] | None = None, kept_ids: DataFrame | None = None
) -> DataFrame:
    """Lenient Silver: kept rows typed (all columns or just `columns`), numbered 1..N by Bronze id.

    Numbering reads the ids of the kept rows twice, and each time all values are parsed to find
    them.  `kept_ids`, the stored `lenient_kept_ids` of the same rows, spares that.
    """
    keys = lenient_kept_ids(bronze) if kept_ids is None else kept_ids
    numbered = dense_row_id(lenient_rows(bronze, columns=columns), [], "bronze_id", id_col="id", keys=keys)
    return numbered.select("id", *(spec.COLUMN_NAMES if columns is None else columns), "bronze_id", run_time_column(run_at).alias("transformed_at"))


def strict_silver(bronze: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Strict Silver: every row typed; evaluating a bad value fails the job naming its column."""
    typed = strict_rows(bronze, checked=True, keep=["ingested_at"])
    return typed.select(
        "bronze_id",
        *spec.COLUMN_NAMES,
        F.col("ingested_at").cast(T.TimestampNTZType()).alias("ingested_at"),
        run_time_column(run_at).alias("transformed_at"),
    )


def type_lenient(store: LayerStore, bronze: DataFrame) -> tuple[DataFrame, int]:
    """Every Bronze row typed once and stored: bronze_id, the 40 columns and the row's `rejects`; and their number.

    Typing costs far more than reading its result back, so whatever needs typed
    rows, ids or rejects reads this table.  The load discards it at its end.
    """
    counted, obs = observed_count(bronze, "bronze_rows_read")
    typed = lenient_rows_with_rejects(counted)
    store.publish(typed, TYPED_TABLE)
    return store.read(TYPED_TABLE), int(obs.get["rows"])


def write_silver_lenient(store: LayerStore, bronze: DataFrame, run_at: datetime | None = None) -> LoadReport:
    """Replace lenient Silver and its rejects together; report rows read, loaded and rejected."""
    typed, read = type_lenient(store, bronze)
    kept = typed.where(F.size("rejects") == 0)
    numbered = dense_row_id_in_place(kept, [], "bronze_id", id_col="id")
    silver = numbered.select("id", *spec.COLUMN_NAMES, "bronze_id", run_time_column(run_at or run_time()).alias("transformed_at"))
    rows, obs = observed_count(silver, "silver_rows")
    store.publish(rows, SILVER_TABLE, side=(REJECTS_TABLE, typed.select("bronze_id", F.inline("rejects"))))
    store.discard(TYPED_TABLE)
    loaded = int(obs.get["rows"])
    return LoadReport(SILVER_TABLE, read, loaded, read - loaded)


def append_new_loads(store: LayerStore, bronze: DataFrame, run_at: datetime | None = None) -> LoadReport:
    """Type the Bronze loads (rows of one ingested_at) that `silver_loads` doesn't list and append them to Silver.

    Ids go on after the largest one, in order of Bronze id.  Silver, its rejects
    and the log of loads grow together, so a run that stopped part way has added
    nothing, whatever else has arrived when it is repeated.
    """
    fresh = bronze.join(store.read(LOADS_TABLE), "ingested_at", "left_anti")
    if fresh.isEmpty():
        return LoadReport(SILVER_TABLE, 0, 0, 0)
    typed, read = type_lenient(store, fresh)
    last_id = store.max_value(SILVER_TABLE, "id") or 0
    numbered = dense_row_id_in_place(typed.where(F.size("rejects") == 0), [], "bronze_id", id_col="id", start=last_id + 1)
    silver = numbered.select("id", *spec.COLUMN_NAMES, "bronze_id", run_time_column(run_at or run_time()).alias("transformed_at"))
    rows, obs = observed_count(silver, "silver_append")
    rejects = typed.select("bronze_id", F.inline("rejects"))
    store.append(rows, SILVER_TABLE, {REJECTS_TABLE: rejects, LOADS_TABLE: fresh.select("ingested_at").distinct()})
    store.discard(TYPED_TABLE)
    loaded = int(obs.get["rows"])
    return LoadReport(SILVER_TABLE, read, loaded, read - loaded)


def index_silver_files(store: LayerStore) -> None:
    """Note which ids each file of the stored Silver holds; to be repeated after each load."""
    store.publish(file_ranges(store.read(SILVER_TABLE)), FILES_TABLE)


def stored_page(store: LayerStore, offset: int, limit: int) -> DataFrame:
    """Stored Silver in id order: skip `offset` rows, take the next `limit`, opening only the files that hold them."""
    page = rows_between(store.read(SILVER_TABLE), store.read(FILES_TABLE), offset + 1, offset + limit)
    return page.orderBy("id")


def write_silver_strict(store: LayerStore, bronze: DataFrame, run_at: datetime | None = None) -> LoadReport:
    """Publish strict Silver, or raise StrictTypingError and leave the previous Silver in place."""
    rows, obs = observed_count(strict_silver(bronze, run_at or run_time()), "silver_rows")
    try:
        store.publish(rows, SILVER_TABLE)
    except (Py4JJavaError, PySparkException) as error:
        failure = strict_failure_from(error)
        if failure is None:
            raise
        raise failure from None
    loaded = int(obs.get["rows"])
    return LoadReport(SILVER_TABLE, loaded, loaded, 0)


def chunk_accounting(bronze: DataFrame, chunk_rows: int = spec.LOADER_CHUNK_ROWS) -> DataFrame:
    """Bronze ids with their chunk of `chunk_rows` consecutive ranks and whether the row is rejected."""
    flagged = lenient_flagged(bronze).withColumnRenamed("bronze_id", "id")
    # Ids alone tell the ranks, so no row is moved or sorted for them.
    ranked = dense_row_id_in_place(flagged, [], "id", id_col="rank")
    return ranked.withColumn("chunk_no", F.floor((F.col("rank") - 1) / F.lit(chunk_rows)).cast(T.LongType()))


def dropped_chunks(bronze: DataFrame, chunk_rows: int = spec.LOADER_CHUNK_ROWS) -> DataFrame:
    """Chunks a row-by-row loader that commits every 10,000 rows loses: those holding an unstorable row."""
    return (
        chunk_accounting(bronze, chunk_rows)
        .groupBy("chunk_no")
        .agg(
            F.min("id").alias("first_bronze_id"),
            F.max("id").alias("last_bronze_id"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if("rejected").alias("rejected_rows"),
        )
        .where(F.col("rejected_rows") > 0)
    )


def silver_lenient_chunked_rows(
    bronze: DataFrame, run_at: datetime | None = None, chunk_rows: int = spec.LOADER_CHUNK_ROWS
) -> DataFrame:
    """Lenient Silver as a chunk-committing loader produces it: whole chunks dropped around each reject.

    Kept rows are whole chunks, so a kept row's id is its rank minus the rows
    of the dropped chunks before it.  Ranks, chunk flags and offsets are worked
    out on the narrow (id, rejected) table; the typed rows are joined to their
    new ids once.  The per-chunk table has one row per 10,000 Bronze rows.
    """
    ranked = chunk_accounting(bronze, chunk_rows)
    chunks = ranked.groupBy("chunk_no").agg(F.count(F.lit(1)).alias("size"), F.max(F.col("rejected").cast("int")).alias("dirty"))
    before = Window.orderBy("chunk_no").rowsBetween(Window.unboundedPreceding, -1)
    dropped_before = F.coalesce(F.sum(F.col("size") * F.col("dirty")).over(before), F.lit(0))
    clean_chunks = chunks.select("chunk_no", "dirty", dropped_before.alias("dropped_before")).where(F.col("dirty") == 0)
    new_ids = ranked.join(clean_chunks, "chunk_no").select(
        F.col("id").alias("bronze_id"), (F.col("rank") - F.col("dropped_before")).alias("id")
    )
    typed = lenient_rows(bronze).join(new_ids, "bronze_id")
    return typed.select("id", *spec.COLUMN_NAMES, "bronze_id", run_time_column(run_at).alias("transformed_at"))


# ---------------------------------------------------------------- queries ---


def _bronze(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, STORED_BRONZE)


def silver_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """Lenient Silver of the stored Bronze, published with its rejects; returns the stored table."""
    store = run_store(spark, "silver_lenient")
    log.info("lenient silver load: %s", write_silver_lenient(store, _bronze(spark, tables)))
    return store.read(SILVER_TABLE)


def silver_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Strict Silver of the stored Bronze; fails naming a column on a value that does not cast."""
    store = run_store(spark, "silver_strict")
    log.info("strict silver load: %s", write_silver_strict(store, _bronze(spark, tables)))
    return store.read(SILVER_TABLE)


def silver_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """The stored Bronze values that make the lenient load set their rows aside, with the reason."""
    store = run_store(spark, "silver_rejects")
    store.publish(lenient_rejects(_bronze(spark, tables)), REJECTS_TABLE)
    return store.read(REJECTS_TABLE)


def silver_rejects_from_delivery(spark: SparkSession, tables: str) -> DataFrame:
    """Lenient rejects over a Bronze built fresh from the delivered lines."""
    return lenient_rejects(bronze_rows(read_table(spark, tables, RAW_LINES)))


def silver_reference_chunk_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """The 10,000-row chunks a chunk-committing loader drops, with their id range and reject count."""
    return dropped_chunks(_bronze(spark, tables))


def silver_lenient_chunked(spark: SparkSession, tables: str) -> DataFrame:
    """Lenient Silver as a chunk-committing loader builds it; returns the stored table."""
    store = run_store(spark, "silver_lenient_chunked")
    store.publish(silver_lenient_chunked_rows(_bronze(spark, tables)), SILVER_TABLE)
    return store.read(SILVER_TABLE)


def silver_policy_disagreements(spark: SparkSession, tables: str) -> DataFrame:
    """Where the lenient and strict policies type the same Bronze value differently."""
    return policy_disagreements(_bronze(spark, tables))


def strict_cast_blockers(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivered value that would make strict typing fail, found before running it."""
    return strict_blockers(bronze_rows(read_table(spark, tables, RAW_LINES)))


def silver_failed_refresh_keeps_previous(spark: SparkSession, tables: str) -> DataFrame:
    """Store strict Silver, attempt a refresh from the delivered lines, and read what is stored after."""
    store = run_store(spark, "silver_failed_refresh")
    write_silver_strict(store, _bronze(spark, tables))
    try:
        write_silver_strict(store, bronze_rows(read_table(spark, tables, RAW_LINES)))
    except StrictTypingError as failure:
        log.warning("strict Silver refresh refused, previous Silver kept: %s", failure)
    return store.read(SILVER_TABLE)


def silver_ordered_page(spark: SparkSession, tables: str, offset: int = 100, limit: int = 1000) -> DataFrame:
    """One page of lenient Silver in id order: skip `offset` rows, take the next `limit`.

    Ids are 1..N, so the page is a range of ids.  Only Bronze ids are numbered
    for it; the page's rows alone are typed.
    """
    bronze = _bronze(spark, tables)
    ids = dense_row_id(lenient_kept_ids(bronze), [], "bronze_id", id_col="id").where(F.col("id").between(offset + 1, offset + limit))
    page = bronze.join(ids.select(F.col("bronze_id").alias("id")), "id", "left_semi")
    typed = lenient_rows(page).join(ids, "bronze_id")
    return typed.select("id", *spec.COLUMN_NAMES, "bronze_id", run_time_column(None).alias("transformed_at")).orderBy("id")


def silver_paged_export(spark: SparkSession, tables: str, page_rows: int = spec.LOADER_CHUNK_ROWS) -> DataFrame:
    """Every lenient Silver row once, with the page of `page_rows` rows it belongs to in id order."""
    silver = silver_lenient_rows(_bronze(spark, tables), columns=())
    return silver.select("id", "bronze_id", F.floor((F.col("id") - 1) / F.lit(page_rows)).cast(T.LongType()).alias("page_no"))


def silver_partitioned_store(spark: SparkSession, tables: str) -> DataFrame:
    """Lenient Silver stored partitioned by exam state and sorted by mathematics score, read back."""
    store = run_store(spark, "silver_partitioned")
    bronze = _bronze(spark, tables)
    store.publish(lenient_kept_ids(bronze), KEPT_TABLE)
    silver = silver_lenient_rows(bronze, kept_ids=store.read(KEPT_TABLE))
    path = store.publish(silver, SILVER_TABLE, partition_by=["sg_uf_prova"], sort_within=["nu_nota_mt"])
    store.discard(KEPT_TABLE)
    back = spark.read.schema(spec.SILVER_LENIENT_SCHEMA).parquet(path)
    return back.select(*spec.SILVER_LENIENT_SCHEMA.fieldNames())
