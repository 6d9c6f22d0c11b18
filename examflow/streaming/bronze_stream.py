"""Continuous Bronze ingest: delivered lines appended as their files land.

Landing files are read by Spark's file stream source, oldest first.  Each
micro-batch is written with ``foreachBatch`` into its own folder named by the
batch id, replaced if the batch is replayed after a failure, together with a
small ledger of its archives and the id range they got.  Together with the query
checkpoint this makes a restart lose and repeat nothing:

* a line (archive and line number) that an earlier batch wrote is not written
  again, so a second delivery of an archive adds nothing, while an archive that
  lands in several files is loaded whole;
* ids continue after the largest id of the earlier batches, so they stay unique.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow import spec
from examflow.plans.bronze import LINEAGE, number_lines, required_lines
from examflow.sinks.layers import LayerStore
from examflow.streaming.landed_files import BATCH_BYTES, landed_files

LINES_TABLE = "lines"
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_archive", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("last_id", T.LongType()),
    ]
)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # no batch written yet


# What later batches read of the rows written so far; the batch id is the folder's name.
WRITTEN_SCHEMA = T.StructType(
    [
        T.StructField("source_archive", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


class BronzeStreamWriter:
    """foreachBatch handler that appends each batch's new lines to Bronze exactly once."""

    def __init__(self, target: str):
        self.target = target.rstrip("/")

    @property
    def rows_path(self) -> str:
        return f"{self.target}/rows"

    @property
    def ledger_path(self) -> str:
        return f"{self.target}/ledger"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = _read_or_empty(spark, self.ledger_path, LEDGER_SCHEMA).where(F.col("batch_id") < batch_id)
        # The ledger has one row per archive, so this one-row aggregate is cheap.
        last_id = ledger.agg(F.max("last_id")).first()[0] or 0
        # A micro-batch can only be read whole, so its lines are stored before their keys are looked at.
        work = LayerStore(spark, f"{self.target}/work")
        work.publish(required_lines(batch).dropDuplicates(list(LINEAGE)), LINES_TABLE)
        lines = work.read(LINES_TABLE)
        # Only archives that are in the ledger can have lines in earlier batches, and only those batches are read.
        again = ledger.join(lines.select("source_archive").distinct(), "source_archive", "left_semi")
        earlier = [r.batch_id for r in again.select("batch_id").distinct().collect()]
        if earlier:
            written = _read_or_empty(spark, self.rows_path, WRITTEN_SCHEMA).where(F.col("batch_id").isin(earlier))
            written_lines = written.join(again, "source_archive", "left_semi").select(*LINEAGE)
            lines = lines.join(written_lines, list(LINEAGE), "left_anti")
        numbered = number_lines(lines, start=last_id + 1).select(
            "id",
            *LINEAGE,
            *spec.COLUMN_NAMES,
            F.lit(datetime.now(timezone.utc).replace(tzinfo=None)).cast(T.TimestampType()).alias("ingested_at"),
        )
        out = f"{self.rows_path}/batch_id={batch_id}"
        numbered.write.mode("overwrite").parquet(out)
        work.discard(LINES_TABLE)
        written = spark.read.parquet(out)
        # The batch id is the folder name, read back as a partition column.
        entries = written.groupBy("source_archive").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        entries.coalesce(1).write.mode("overwrite").parquet(f"{self.ledger_path}/batch_id={batch_id}")


def run_bronze_stream(
    spark: SparkSession,
    landing: str,
    raw_schema: T.StructType,
    target: str,
    checkpoint: str,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Process every landed file not yet processed, then stop (restartable from `checkpoint`)."""
    query = (
        landed_files(spark, landing, raw_schema, batch_bytes)
        .writeStream.foreachBatch(BronzeStreamWriter(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_stream_bronze(spark: SparkSession, target: str) -> DataFrame:
    """The Bronze rows the stream has written so far."""
    rows = spark.read.parquet(f"{target.rstrip('/')}/rows")
    return rows.select("id", *LINEAGE, *spec.COLUMN_NAMES, "ingested_at")
