"""Ids worked out in place equal those of a sort, and leave every row where it lies."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from examflow.operators.row_ids import dense_row_id, dense_row_id_in_place
from examflow.plans.bronze import bronze_rows
from examflow.plans.silver import chunk_accounting
from examflow.sources.tables import RAW_LINES, STORED_BRONZE, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def _sequences() -> dict[str, list[int]]:
    rng = random.Random(3)
    return {
        "whole": list(range(1, 70_001)),
        "some missing": [k for k in range(100_000) if k not in {5, 40_000, 40_001, 98_303, 98_304}],
        "many missing": [k for k in range(70_000) if rng.random() < 0.4],
        "far apart": [k * 700_000_003 for k in range(40)],
        "negative": [-70_000, -32_769, -32_768, -1, 0, 1, 7],
        "one": [12],
        "": [2**61, 2**61 + 2],
    }


@pytest.mark.parametrize("lookup_bytes", [64 << 20, 0])
def test_ids_equal_those_of_a_sort(spark, lookup_bytes):
    rows = [(name, value) for name, values in _sequences().items() for value in values]
    expected = {row: i for i, row in enumerate(sorted(rows), start=11)}
    random.Random(5).shuffle(rows)
    df = spark.createDataFrame(rows, "grp string, seq long")
    out = dense_row_id_in_place(df, ["grp"], "seq", start=11, lookup_bytes=lookup_bytes)
    assert {(r.grp, r.seq): r.id for r in out.collect()} == expected


def test_without_groups_and_without_rows(spark):
    values = [v for v in range(90_000) if v % 17]
    df = spark.range(90_000).where("id % 17 <> 0").select(F.col("id").alias("seq"), F.lit("x").alias("payload"))
    out = dense_row_id_in_place(df.repartition(5), [], "seq")
    assert out.columns == ["seq", "payload", "id"]
    assert {r.seq: r.id for r in out.collect()} == {v: i for i, v in enumerate(values, start=1)}
    assert dense_row_id_in_place(df.where("seq < 0"), [], "seq").count() == 0


def test_bronze_lines_stay_where_they_are(spark, tiny):
    plan = _plan(bronze_rows(read_table(spark, tiny, RAW_LINES)))
    moved = [part.split("\n\n")[0] for part in plan.split("\n(")[1:] if "Exchange" in part.split("\n")[0]]
    assert moved and not any("NU_NOTA" in part or "nu_nota" in part for part in moved)


def test_rows_are_numbered_in_as_many_tasks_as_the_session_shuffles_to(spark):
    rows = spark.range(50_000).withColumnRenamed("id", "n")
    numbered = dense_row_id(rows, [], "n", bucket_rows=1000)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert tasks > 1 and numbered.rdd.getNumPartitions() == tasks


def test_ranks_of_loader_chunks_move_no_row(spark, small):
    plan = _plan(chunk_accounting(read_table(spark, small, STORED_BRONZE)))
    assert "hashpartitioning(_bucket" not in plan and "hashpartitioning(id" not in plan
