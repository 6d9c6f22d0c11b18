"""Sharding: every row once, gapless slots, and only the new shard gains rows when shards are added."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from examflow.llm import sharding


def _rows(spark, n):
    return spark.range(n).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 7).alias("text"), F.lit("x").alias("slot"))


def test_every_row_has_one_place(spark):
    out = sharding.shuffle_into_shards(_rows(spark, 3000), "doc_id", F.octet_length("text"), 4, bucket_bytes=1000)
    rows = out.collect()
    assert sorted(r.doc_id for r in rows) == list(range(3000))
    assert all(r.text == f"text {r.doc_id % 7}" for r in rows)
    for shard, count in Counter(r.shard for r in rows).items():
        assert 600 < count < 900
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(count))


def test_order_is_shuffled_and_repeatable(spark):
    df = _rows(spark, 500)
    order = lambda d: [r.doc_id for r in sharding.shuffle_into_shards(d, "doc_id", F.lit(1), 1, bucket_bytes=100).orderBy("slot").collect()]
    first = order(df)
    assert first != sorted(first)
    assert order(df.repartition(7)) == first


def test_one_more_shard_takes_rows_only_into_itself(spark):
    moved = spark.range(5000).select(sharding.shard_of(F.col("id"), 16).alias("a"), sharding.shard_of(F.col("id"), 17).alias("b")).filter("a <> b")
    assert {r.b for r in moved.collect()} == {16}
    assert 150 < moved.count() < 450


def test_odd_rows(spark):
    rows = [(None, None), (None, None), (1, ""), (1, ""), (2, "long " * 100_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = sharding.shuffle_into_shards(df, "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)), 3).collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter(rows)
    assert sharding.shuffle_into_shards(df.filter("false"), "doc_id", F.lit(1), 3).count() == 0


def test_written_shards_hold_every_row(spark, tmp_path):
    out = sharding.shuffle_into_shards(_rows(spark, 200), "doc_id", F.lit(1), 3)
    sharding.write_shards(out, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(tuple, back.select("doc_id", "shard", "slot").collect())) == sorted(map(tuple, out.select("doc_id", "shard", "slot").collect()))
