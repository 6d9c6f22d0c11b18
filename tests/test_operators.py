"""Dense ids, chunk accounting, data tests and table replacement on small built inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from examflow import spec
from examflow.operators.row_ids import dense_row_id
from examflow.plans.silver import dropped_chunks, silver_lenient_chunked_rows, write_silver_strict
from examflow.plans.common import StrictTypingError
from examflow.sinks.layers import LayerStore, TableNotFoundError


def test_dense_ids_match_a_sort_with_a_hot_group(spark):
    # one group holds a third of the rows; sequence values have gaps; buckets are tiny
    rows = [("hot", 3 * i) for i in range(300)] + [(f"g{i % 7}", i) for i in range(600)] + [("", 5), ("a b", 1)]
    df = spark.createDataFrame(rows, "grp string, seq bigint")
    got = {(r.grp, r.seq): r.id for r in dense_row_id(df, ["grp"], "seq", bucket_rows=16).collect()}
    expected = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert got == expected


def test_dense_ids_start_and_empty_input(spark):
    df = spark.createDataFrame([(5,), (2,), (9,)], "seq bigint")
    assert sorted((r.seq, r.id) for r in dense_row_id(df, [], "seq", start=101).collect()) == [(2, 101), (5, 102), (9, 103)]
    assert dense_row_id(df.where("seq < 0"), [], "seq").count() == 0


def _bronze_block(spark, n, bad_id=None):
    """A made-up Bronze block of `n` rows; row `bad_id` holds an age code too large to store."""
    cols = ", ".join(f"{c} string" for c in spec.COLUMN_NAMES)
    df = spark.range(1, n + 1).select(
        "id",
        *[
            (F.when(F.col("id") == F.lit(bad_id), F.lit("40000")).otherwise(F.lit("3")) if c == "tp_faixa_etaria" else F.lit("1")).alias(c)
            for c in spec.COLUMN_NAMES
        ],
        F.lit(None).cast("timestamp_ntz").alias("ingested_at"),
    )
    return df


def test_one_unstorable_row_drops_its_chunk(spark):
    bronze = _bronze_block(spark, 15000, bad_id=10001)
    chunks = dropped_chunks(bronze).collect()
    assert [(c.chunk_no, c.first_bronze_id, c.last_bronze_id, c.rows, c.rejected_rows) for c in chunks] == [(1, 10001, 15000, 5000, 1)]
    kept = silver_lenient_chunked_rows(bronze)
    assert kept.count() == 10000
    assert kept.agg(F.min("id"), F.max("id"), F.max("bronze_id")).first() == (1, 10000, 10000)


def test_failed_refresh_keeps_the_previous_table(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "tables"))
    with pytest.raises(TableNotFoundError):
        store.read("silver")
    good = _bronze_block(spark, 20)
    write_silver_strict(store, good)
    first = sorted(tuple(r) for r in store.read("silver").drop("transformed_at").collect())
    bad = good.withColumn("nu_nota_mt", F.when(F.col("id") == 7, F.lit("abc")).otherwise(F.lit("1")))
    with pytest.raises(StrictTypingError) as failure:
        write_silver_strict(store, bad)
    assert failure.value.column == "nu_nota_mt"
    assert sorted(tuple(r) for r in store.read("silver").drop("transformed_at").collect()) == first
    assert len(store.versions("silver")) == 1


def test_a_lost_middle_chunk_shifts_the_later_ids(spark):
    bronze = _bronze_block(spark, 25000, bad_id=12000)
    kept = {r.bronze_id: r.id for r in silver_lenient_chunked_rows(bronze).select("bronze_id", "id").collect()}
    assert len(kept) == 15000
    assert kept[1] == 1 and kept[10000] == 10000 and 10001 not in kept and 20000 not in kept
    assert kept[20001] == 10001 and kept[25000] == 15000


def test_dense_ids_of_sparse_sequence_values(spark):
    from examflow.operators.row_ids import dense_row_id

    values = [k * 7_000_003 for k in range(500)] + [2**61, 5]
    df = spark.createDataFrame([(v,) for v in values], "seq long")
    got = {r.seq: r.id for r in dense_row_id(df, [], "seq", bucket_rows=10).collect()}
    assert got == {v: i for i, v in enumerate(sorted(values), start=1)}
