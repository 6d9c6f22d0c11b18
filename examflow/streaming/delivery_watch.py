"""Watching archive deliveries as their listings land.

A streaming aggregation keyed by archive keeps, in the state store, the first
and last delivery time, the set of delivery times and the best listing row
so far.  "Best" compares (delivered_at, matches the naming rule, -position):
the maximum is the data member of the latest delivery when that delivery has
one, and otherwise a row of the latest delivery that does not match, which
gives NULL.  Each trigger publishes the complete, small per-archive table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow.sinks.layers import LayerStore
from examflow.sources.archives import is_data_member
from examflow.streaming.landed_files import BATCH_BYTES, landed_files


def delivery_summary(listings: DataFrame) -> DataFrame:
    """Per archive: first and last delivery, number of deliveries and the chosen data member."""
    best = F.max(
        F.struct(
            F.col("delivered_at"),
            is_data_member("member_path").alias("matches"),
            (-F.col("position")).alias("neg_position"),
            F.col("member_path"),
        )
    )
    return listings.groupBy("archive_uri").agg(
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.collect_set("delivered_at").alias("_deliveries"),
        best.alias("_best"),
    )


def finish_summary(state: DataFrame) -> DataFrame:
    return state.select(
        "archive_uri",
        F.col("first_delivered_at").cast(T.TimestampType()).alias("first_delivered_at"),
        F.col("last_delivered_at").cast(T.TimestampType()).alias("last_delivered_at"),
        F.size("_deliveries").cast(T.LongType()).alias("deliveries"),
        F.when(F.col("_best.matches"), F.col("_best.member_path")).alias("data_member"),
    )


class DeliveryWriter:
    def __init__(self, store: LayerStore, name: str):
        self.store = store
        self.name = name

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store.publish(finish_summary(batch).repartition(1), self.name)


def run_delivery_watch(
    spark: SparkSession,
    landing: str,
    listing_schema: T.StructType,
    store: LayerStore,
    name: str,
    checkpoint: str,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Fold every landed listing file into the per-archive delivery table, then stop."""
    stream = landed_files(spark, landing, listing_schema, batch_bytes)
    (
        delivery_summary(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(DeliveryWriter(store, name))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
