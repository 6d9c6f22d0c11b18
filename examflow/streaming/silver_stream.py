"""Continuous lenient Silver and a continuously maintained by-state report.

``run_silver_stream`` types Bronze rows as they arrive; each micro-batch writes
its kept rows and its rejects (the side output) into folders named by the
batch id, replaced if the batch is replayed, so a restart from the checkpoint
repeats nothing.  Silver ids are the Bronze ids, unique across the table.

``run_state_report_stream`` keeps the by-state report current with a streaming
aggregation: the state holds one row per state with exact decimal sums and
counts, and each trigger rewrites the report from them, rounding at output.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow import spec
from examflow.operators.projection import exclude_flagged, require_key
from examflow.operators.reports import partial_aggregates, summary_from_partials
from examflow.operators.typing import lenient_rows
from examflow.plans.silver import TYPED_TABLE, type_lenient
from examflow.sinks.layers import LayerStore
from examflow.streaming.landed_files import BATCH_BYTES, landed_files


def _now():
    return F.lit(datetime.now(timezone.utc).replace(tzinfo=None)).cast(T.TimestampType())


class SilverStreamWriter:
    """foreachBatch handler writing kept rows and rejects of one batch, idempotently."""

    def __init__(self, target: str):
        self.target = target.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        at = _now()
        work = LayerStore(batch.sparkSession, f"{self.target}/work")
        typed, _ = type_lenient(work, batch)
        rows = typed.where(F.size("rejects") == 0).select(
            F.col("bronze_id").alias("id"), *spec.COLUMN_NAMES, "bronze_id", at.alias("transformed_at")
        )
        rows.write.mode("overwrite").parquet(f"{self.target}/rows/batch_id={batch_id}")
        rejects = typed.select("bronze_id", F.inline("rejects"))
        rejects.write.mode("overwrite").parquet(f"{self.target}/rejects/batch_id={batch_id}")
        work.discard(TYPED_TABLE)


def run_silver_stream(
    spark: SparkSession, landing: str, bronze_schema: T.StructType, target: str, checkpoint: str, batch_bytes: int = BATCH_BYTES
) -> None:
    """Type every landed Bronze file not yet processed, then stop (restartable from `checkpoint`)."""
    stream = landed_files(spark, landing, bronze_schema, batch_bytes)
    (
        stream.writeStream.foreachBatch(SilverStreamWriter(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_stream_silver(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target.rstrip('/')}/rows").select(*spec.SILVER_LENIENT_SCHEMA.fieldNames())


def read_stream_rejects(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target.rstrip('/')}/rejects").select("bronze_id", "column_name", "raw_value", "reason")


# ------------------------------------------------------------ state report ---


def state_partials(silver_rows: DataFrame) -> DataFrame:
    """Streaming aggregation state of the by-state report: exact sums and counts per state."""
    kept = require_key(exclude_flagged(silver_rows), "sg_uf_prova").withColumnRenamed("sg_uf_prova", "sg_uf")
    return kept.groupBy("sg_uf").agg(*partial_aggregates())


def report_from_partials(partials: DataFrame) -> DataFrame:
    """The by-state report from exact sums and counts, rounded once at output."""
    return summary_from_partials(partials, ["sg_uf"]).withColumn("atualizado_em", _now())


class StateReportWriter:
    """foreachBatch handler publishing the complete by-state report after every trigger."""

    def __init__(self, store: LayerStore, name: str):
        self.store = store
        self.name = name

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store.publish(report_from_partials(batch).repartition(1), self.name)


def run_state_report_stream(
    spark: SparkSession,
    landing: str,
    bronze_schema: T.StructType,
    store: LayerStore,
    name: str,
    checkpoint: str,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Keep the by-state report current over every landed Bronze file, then stop."""
    stream = landed_files(spark, landing, bronze_schema, batch_bytes)
    partials = state_partials(lenient_rows(stream, columns=["in_treineiro", "sg_uf_prova", *spec.SCORE_COLUMNS]))
    (
        partials.writeStream.outputMode("complete")
        .foreachBatch(StateReportWriter(store, name))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
