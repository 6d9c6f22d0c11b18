"""Declared tables, and loads that add each archive and each Bronze load once, wherever a run stopped."""

from __future__ import annotations

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from examflow import spec
from examflow.operators.uniqueness import repeated_row_ids, repeated_values
from examflow.plans import bronze, incremental, silver
from examflow.sinks.layers import LayerStore, TableContractError
from examflow.sources.tables import read_table


def _rows(df, *without):
    return sorted((tuple(r) for r in df.drop(*without).collect()), key=repr)


@pytest.fixture
def store(spark, tmp_path):
    return LayerStore(spark, str(tmp_path / "target"))


def _stopping(df, column):
    """The same rows, but writing them fails."""
    return df.withColumn(column, F.when(F.col(column).isNotNull(), F.raise_error(F.lit("stopped"))).otherwise(F.col(column)))


@pytest.fixture(scope="module")
def archives(spark, tiny):
    """Delivered lines as if they came in three archives."""
    raw = read_table(spark, tiny, "exam_microdata").where("line_number % 5 = 0")
    return raw.withColumn("source_archive", F.concat(F.lit("archive-"), F.col("line_number") % 3)).cache()


def test_overlapping_deliveries_are_loaded_once(spark, archives, store):
    some = lambda *numbers: archives.where(F.col("source_archive").isin([f"archive-{n}" for n in numbers]))
    bronze.write_bronze(store, some(0))
    assert bronze.append_lines(store, some(0)).rows_loaded == 0
    assert bronze.append_lines(store, some(0, 1)).rows_loaded == some(1).count() > 0
    assert bronze.append_lines(store, archives).rows_loaded == some(2).count() > 0
    assert _rows(store.read("bronze"), "ingested_at") == _rows(bronze.bronze_rows(archives), "ingested_at")
    ranges = {r.source_archive: (r.rows, r.first_id, r.last_id) for r in store.read(bronze.ARCHIVES_TABLE).collect()}
    assert ranges == {r.source_archive: (r.rows, r.first_id, r.last_id) for r in bronze.archive_ranges(archives).collect()}


def test_a_stopped_silver_load_is_repeated_with_one_more(spark, tiny, store, monkeypatch):
    loads = read_table(spark, tiny, "bronze_loads")
    first, second, third = [r.ingested_at for r in loads.select("ingested_at").distinct().orderBy("ingested_at").limit(3).collect()]
    upto = lambda last: loads.where(F.col("ingested_at") <= F.lit(last))
    silver.write_silver_lenient(store, upto(first))
    store.publish(upto(first).select("ingested_at").distinct(), silver.LOADS_TABLE)
    before = [_rows(store.read(t)) for t in (silver.SILVER_TABLE, silver.REJECTS_TABLE, silver.LOADS_TABLE)]

    append = LayerStore.append
    # Rejects and the log of loads are written, Silver is not.
    monkeypatch.setattr(LayerStore, "append", lambda self, df, name, sides: append(self, _stopping(df, "id"), name, sides))
    with pytest.raises((Py4JJavaError, PySparkException), match="stopped"):
        silver.append_new_loads(store, upto(second))
    monkeypatch.undo()
    assert [_rows(store.read(t)) for t in (silver.SILVER_TABLE, silver.REJECTS_TABLE, silver.LOADS_TABLE)] == before

    silver.append_new_loads(store, upto(third))
    assert silver.append_new_loads(store, upto(third)).rows_read == 0
    assert _rows(store.read(silver.SILVER_TABLE), "id", "transformed_at") == _rows(silver.silver_lenient_rows(upto(third)), "id", "transformed_at")
    ids = [r.id for r in store.read(silver.SILVER_TABLE).select("id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_declared_layers_are_typed_and_empty(spark, store):
    incremental.declare_layers(store)
    for name, (schema, key) in incremental.layer_schemas(spark).items():
        assert store.read(name).count() == 0
        assert [(f.name, f.dataType) for f in store.read(name).schema] == [(f.name, f.dataType) for f in schema]
        assert [f.name for f in store.declaration(name) if f.metadata.get("is_key")] == [key]
    assert [f.name for f in store.read("silver").schema] == ["id", *spec.COLUMN_NAMES, "bronze_id", "transformed_at"]


def test_rows_that_do_not_fit_are_refused(spark, store):
    rows = lambda *ids: spark.createDataFrame([(i, "x") for i in ids], "id long, name string")
    store.declare("own", rows().schema, "id")
    refused = [rows(1).select("name", "id"), rows(1).withColumn("id", F.lit(1)), rows(1).drop("name"), rows(1, None), rows(1, 2, 1)]
    for df in refused:
        with pytest.raises(TableContractError):
            store.publish(df, "own")
        with pytest.raises(TableContractError):
            store.append(df, "own")
    assert store.read("own").count() == 0
    store.append(rows(5), "own")
    store.publish(rows(1, 2), "own")
    store.append(rows(3), "own")
    for df in [*refused, rows(2)]:
        with pytest.raises(TableContractError):
            store.append(df, "own")
    store.declare("own", spark.range(1).schema, "id")
    assert _rows(store.read("own")) == [(1, "x"), (2, "x"), (3, "x")]


def test_refresh_of_declared_layers(spark, tiny, store):
    found = incremental.declared_layer_tables(spark, tiny, store).collect()
    assert {r.table_name: r.rows_before for r in found} == dict.fromkeys(incremental.layer_schemas(spark), 0)
    assert all(r.rows_after == store.read(r.table_name).count() > 0 for r in found if r.position == 1)
    assert ("silver", 25, "nu_nota_cn", "decimal(6,2)", False) in [tuple(r)[:5] for r in found]


def test_repeated_ids_by_bitmaps(spark):
    ids = [*range(-5, 70_000), 3, 3, 40_000, -2, None, None, 2**62]
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(5)
    assert _rows(repeated_row_ids(df, "id")) == _rows(repeated_values(df, "id")) == sorted([(-2, 2), (3, 3), (40_000, 2)], key=repr)
    # No exchange carries a row for each id.
    plan = repeated_row_ids(df, "id")._jdf.queryExecution().executedPlan().toString()
    assert "bitmap_construct_agg" in plan and "BroadcastHashJoin" in plan


def test_archives_loaded_in_runs(spark, tiny, store):
    archives = read_table(spark, tiny, "delivered_archives").select(F.col("archive_id").alias("source_archive"), "content")
    incremental.refresh_new_archives(store, archives.limit(1), datetime(2024, 1, 1, 6))
    report = store.last_change("gold_by_state")
    incremental.refresh_new_archives(store, archives.limit(1), datetime(2024, 1, 1, 12))
    assert store.last_change("gold_by_state") == report
    (loaded,) = incremental.loaded_archives(store).collect()
    assert loaded.run_at == datetime(2024, 1, 1, 6)
    assert loaded.rows_read == store.read("bronze").count() == loaded.last_id
    assert loaded.rows_loaded == store.read("silver").count()
