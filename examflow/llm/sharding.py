"""Shuffling a table into training shards in two passes.

The first pass scatters rows by seeded hashes of their key into buckets small
enough for one task's memory.  The second shuffles each bucket by Fisher-Yates
(Spark's ``shuffle``) and lays the buckets of a shard end to end.  Everything is
built-in Spark functions, and a lost task gives the same order when run again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examflow.llm.columns import column

BUCKET_BYTES = 8 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard whose seeded hash with the key is highest.

    Only the key and the number of shards decide.  One more shard takes rows
    from all others and moves none between them.
    """
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.struct(F.xxhash64(key, k, F.lit(seed)), k.alias("shard")))
    return F.array_max(draws)["shard"]


def shuffle_into_shards(
    df: DataFrame, key: str, size: Column, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Every row of `df` with its shard and its slot there, gapless from 0, in random order.

    `size` gives a row's bytes and sizes the buckets.  Rows with equal keys, null
    included, share a bucket, so keys should be mostly distinct.  Columns of
    `df` named shard or slot are replaced.
    """
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    total = df.agg(F.sum(size.cast("long"))).head()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes / shards))

    own = column(df, key)
    place = [shard_of(own, shards, seed).alias("shard"), F.pmod(F.xxhash64(own, F.lit(seed + 1)), F.lit(buckets)).alias("bucket")]
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.select(*place).groupBy("shard", "bucket").count()
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))

    row = F.struct(F.xxhash64(own, F.lit(seed + 2)).alias("draw"), F.struct(*[column(df, c).alias(c) for c in kept]).alias("row"))
    scattered = df.select(*place, row.alias("entry")).repartition(shards * buckets, "shard", "bucket")
    # Spark draws its random numbers once per partition, row after row: with rows and buckets
    # in a fixed order, a task that runs again shuffles as before.
    bucketed = scattered.groupBy("shard", "bucket").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    shuffled = bucketed.sortWithinPartitions("shard", "bucket").withColumn("entries", F.shuffle("entries", F.lit(seed)))
    placed = shuffled.join(starts, ["shard", "bucket"]).select("shard", "start", F.posexplode("entries").alias("at", "entry"))
    return placed.select("entry.row.*", "shard", (F.col("start") + F.col("at")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard; each file is a run of consecutive slots."""
    sharded.write.partitionBy("shard").parquet(path)
