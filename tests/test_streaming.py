"""The streams: every row once, however it is cut into files, and micro-batches that follow the size of the files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from examflow.sinks.layers import LayerStore
from examflow.sources.tables import read_table
from examflow.streaming import bronze_stream, delivery_watch, silver_stream


def test_archive_in_several_files_is_loaded_whole(spark, small, tmp_path):
    raw = read_table(spark, small, "exam_microdata")
    archive = raw.agg(F.min("source_archive")).first()[0]
    lines = raw.where(F.col("source_archive") == archive)

    def land(df, name):
        df.coalesce(1).write.parquet(str(tmp_path / "landing" / name))

    def run():
        bronze_stream.run_bronze_stream(spark, str(tmp_path / "landing" / "*"), raw.schema, str(tmp_path / "bronze"), str(tmp_path / "checkpoint"))

    land(lines.where("line_number % 3 = 0"), "a")
    land(lines.where("line_number % 3 = 1"), "b")
    run()
    # The rest of the archive, and then all of it once more, land after a restart.
    land(lines.where("line_number % 3 = 2"), "c")
    land(lines, "d")
    run()
    got = bronze_stream.read_stream_bronze(spark, str(tmp_path / "bronze"))
    assert sorted(map(tuple, got.select("source_archive", "line_number").collect())) == sorted(map(tuple, lines.select("source_archive", "line_number").collect()))
    assert got.select("id").distinct().count() == got.count()


@pytest.fixture
def landed(spark, small, tmp_path):
    """(schema, glob) of a table's rows landed in six small files."""

    def land(table):
        rows = read_table(spark, small, table)
        rows.repartition(6).write.parquet(str(tmp_path / "landing" / "a"))
        return rows.schema, str(tmp_path / "landing" / "*")

    return land


def batches(folder):
    return sorted(p.name for p in folder.glob("batch_id=*"))


def test_small_files_of_lines_share_a_batch(spark, landed, tmp_path):
    schema, landing = landed("exam_microdata")
    bronze_stream.run_bronze_stream(spark, landing, schema, str(tmp_path / "bronze"), str(tmp_path / "checkpoint"))
    assert batches(tmp_path / "bronze" / "rows") == ["batch_id=0"]


def test_batches_by_size_give_the_same_lines(spark, small, landed, tmp_path):
    schema, landing = landed("exam_microdata")
    bronze_stream.run_bronze_stream(spark, landing, schema, str(tmp_path / "bronze"), str(tmp_path / "checkpoint"), batch_bytes=1)
    assert len(batches(tmp_path / "bronze" / "rows")) == 6
    got = bronze_stream.read_stream_bronze(spark, str(tmp_path / "bronze"))
    lines = read_table(spark, small, "exam_microdata").select("source_archive", "line_number")
    assert sorted(map(tuple, got.select("source_archive", "line_number").collect())) == sorted(map(tuple, lines.collect()))
    assert got.select("id").distinct().count() == got.count()


def test_small_files_of_bronze_share_a_batch(spark, landed, tmp_path):
    schema, landing = landed("bronze_candidates")
    silver_stream.run_silver_stream(spark, landing, schema, str(tmp_path / "silver"), str(tmp_path / "checkpoint"))
    assert batches(tmp_path / "silver" / "rows") == batches(tmp_path / "silver" / "rejects") == ["batch_id=0"]


def test_small_files_of_bronze_update_the_report_once(spark, landed, tmp_path):
    schema, landing = landed("bronze_candidates")
    store = LayerStore(spark, str(tmp_path / "tables"))
    silver_stream.run_state_report_stream(spark, landing, schema, store, "report", str(tmp_path / "checkpoint"))
    assert len(store.versions("report")) == 1


def test_small_listings_update_the_deliveries_once(spark, landed, tmp_path):
    schema, landing = landed("archive_members")
    store = LayerStore(spark, str(tmp_path / "tables"))
    delivery_watch.run_delivery_watch(spark, landing, schema, store, "deliveries", str(tmp_path / "checkpoint"))
    assert len(store.versions("deliveries")) == 1
