"""Declared layer tables, and refreshes that load only what is new.

A refresh is offered every archive that has landed so far.  It appends the new
ones to Bronze, types the Bronze loads that Silver lacks, and republishes the
reports if Silver has changed since.  Each of these steps takes effect as a
whole and first looks at what is there, so a run that stopped anywhere is
simply run again, also when more archives have landed meanwhile.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow import spec
from examflow.plans import gold
from examflow.plans.bronze import ARCHIVES_SCHEMA, ARCHIVES_TABLE, BRONZE_TABLE, append_lines, not_loaded
from examflow.plans.common import run_time
from examflow.plans.pipelines import LINES_TABLE, REPORT_KEYS, lenient_reports, refresh_lenient_run
from examflow.plans.silver import LOADS_TABLE, REJECTS_TABLE, SILVER_TABLE, append_new_loads
from examflow.sinks.layers import LayerStore
from examflow.sinks.workspace import run_store
from examflow.sources.archives import archive_lines
from examflow.sources.tables import RAW_LINES, read_table

log = logging.getLogger(__name__)

LOADS_SCHEMA = T.StructType([T.StructField("ingested_at", T.TimestampType())])
# Row ids that share a join key when rows are looked up by ranges of ids.
_SPAN = 1 << 15


def layer_schemas(spark: SparkSession) -> dict[str, tuple[T.StructType, str]]:
    """Columns and key of the six layer tables, in the order in which they are loaded."""
    reports = gold.reports_in_one_pass(spark.createDataFrame([], spec.SILVER_LENIENT_SCHEMA))
    layers = {BRONZE_TABLE: (spec.BRONZE_SCHEMA, "id"), SILVER_TABLE: (spec.SILVER_LENIENT_SCHEMA, "id")}
    return layers | {name: (reports[name].schema, key) for name, key in REPORT_KEYS.items()}


def declare_layers(store: LayerStore) -> None:
    """Create the six typed layer tables where missing; from then on they refuse loads that don't fit."""
    for name, (schema, key) in layer_schemas(store.spark).items():
        store.declare(name, schema, key)


def refresh_new_archives(store: LayerStore, archives: DataFrame, loaded_at: datetime | None = None) -> None:
    """Load those of `archives` (source_archive, content) that weren't, and bring Silver and the reports up to date.

    Bronze ids follow source_archive within a run.  `loaded_at` is noted for the
    archives that this run loads.
    """
    declare_layers(store)
    store.declare(ARCHIVES_TABLE, ARCHIVES_SCHEMA, "source_archive")
    store.declare(LOADS_TABLE, LOADS_SCHEMA, "ingested_at")
    store.declare(REJECTS_TABLE, spec.REJECTS_SCHEMA)
    new = not_loaded(store, archives)
    if not new.isEmpty():
        # Each archive is decoded once.
        store.publish(archive_lines(new, spec.HEADER_NAMES), LINES_TABLE)
        log.info("bronze: %s", append_lines(store, store.read(LINES_TABLE), archives=new, loaded_at=loaded_at))
        store.discard(LINES_TABLE)
    log.info("silver: %s", append_new_loads(store, store.read(BRONZE_TABLE)))
    # The essay distribution is published last.
    if store.last_change(SILVER_TABLE) > store.last_change(gold.ESSAY_DISTRIBUTION):
        lenient_reports(store, run_time())


def loaded_archives(store: LayerStore) -> DataFrame:
    """Per loaded archive: when it was, its lines, how many Silver holds and how many it refused, and its Bronze ids."""
    archives = store.read(ARCHIVES_TABLE)
    span = lambda row_id: F.floor(F.col(row_id) / _SPAN)
    spans = archives.where("rows > 0").select("source_archive", "first_id", "last_id", F.explode(F.sequence(span("first_id"), span("last_id"))).alias("span"))
    refused = store.read(REJECTS_TABLE).select("bronze_id").distinct().withColumn("span", span("bronze_id"))
    counts = refused.join(spans, "span").where("bronze_id between first_id and last_id").groupBy("source_archive").agg(F.count(F.lit(1)).alias("refused"))
    rejected = F.coalesce("refused", F.lit(0))
    return archives.join(counts, "source_archive", "left").select(
        "source_archive",
        F.col("loaded_at").alias("run_at"),
        F.col("rows").alias("rows_read"),
        (F.col("rows") - rejected).alias("rows_loaded"),
        rejected.alias("rows_rejected"),
        "first_id",
        "last_id",
    )


# ---------------------------------------------------------------- queries ---


def declared_layer_tables(spark: SparkSession, tables: str, store: LayerStore | None = None) -> DataFrame:
    """The declared columns of the six layer tables, with the tables' rows before and after their first load."""
    store = store or run_store(spark, "declared_layer_tables")
    declare_layers(store)
    names = [BRONZE_TABLE, SILVER_TABLE, *REPORT_KEYS]
    before = {name: store.read(name).count() for name in names}
    refresh_lenient_run(store, read_table(spark, tables, RAW_LINES))
    rows = [
        (name, position, f.name, f.dataType.simpleString(), bool(f.metadata.get("is_key")), before[name], store.read(name).count())
        for name in names
        for position, f in enumerate(store.declaration(name), start=1)
    ]
    schema = "table_name string, position int, column_name string, column_type string, is_key boolean, rows_before long, rows_after long"
    return spark.createDataFrame(rows, schema)
