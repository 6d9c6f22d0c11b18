"""Refreshes and the table store: failures fail and keep what was there, repeated runs add nothing."""

from __future__ import annotations

import io
import subprocess
import sys
import tempfile
import zipfile
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from examflow.plans import bronze, silver
from examflow.sinks.layers import LayerStore
from examflow.sources.tables import read_table


def _rows(df, *without):
    return sorted((tuple(r) for r in df.drop(*without).collect()), key=repr)


@pytest.fixture
def store(spark, tmp_path):
    return LayerStore(spark, str(tmp_path / "target"))


@pytest.fixture(scope="module")
def one_bad_value(spark, tiny, tmp_path_factory):
    """The stored Bronze with one made-up exam year that no number can be read from."""
    folder = tmp_path_factory.mktemp("tables")
    stored = read_table(spark, tiny, "bronze_candidates")
    first = stored.agg(F.min("id")).first()[0]
    bad = F.when(F.col("id") == first, F.lit("20x3")).otherwise(F.col("nu_ano"))
    stored.withColumn("nu_ano", bad).write.parquet(str(folder / "bronze_candidates.parquet"))
    return str(folder)


def test_silver_and_rejects_change_together(spark, small, store):
    rows = read_table(spark, small, "bronze_candidates")
    # A made-up value that can't be stored.
    refused = F.when(F.col("id") % 50 == 0, F.lit("99999")).otherwise(F.col("nu_ano"))
    report = silver.write_silver_lenient(store, rows.withColumn("nu_ano", refused))
    rejects, kept = _rows(store.read(silver.REJECTS_TABLE)), _rows(store.read(silver.SILVER_TABLE))
    assert report.rows_rejected == len({r[0] for r in rejects}) > 0
    assert report.rows_read == len(kept) + report.rows_rejected

    # The next load writes its rejects and then stops while it writes Silver.
    stop = F.when(F.col("id") > 0, F.raise_error(F.lit("stopped"))).otherwise(F.col("id"))
    assert not store.exists(silver.TYPED_TABLE)
    with pytest.raises((Py4JJavaError, PySparkException), match="stopped"):
        store.publish(store.read(silver.SILVER_TABLE).withColumn("id", stop), silver.SILVER_TABLE, side=(silver.REJECTS_TABLE, rows.select("id")))
    assert _rows(store.read(silver.REJECTS_TABLE)) == rejects
    assert _rows(store.read(silver.SILVER_TABLE)) == kept


def test_bronze_load_decodes_each_archive_twice(spark, tiny, store, tmp_path):
    decoded = tmp_path / "decoded"
    decoded.mkdir()
    lines = read_table(spark, tiny, "exam_microdata").coalesce(1)

    def decode(batches):
        tempfile.mkstemp(dir=decoded)
        yield from batches

    report = bronze.write_bronze(store, lines.mapInArrow(decode, lines.schema))
    assert report.rows_read == report.rows_loaded == lines.count() > 0
    assert len(list(decoded.iterdir())) == 2


@pytest.mark.parametrize("odd", ["no lines", "lines missing", "lines repeated", "no archive"])
def test_bronze_load_of_odd_lines(spark, tiny, store, odd):
    lines = read_table(spark, tiny, "exam_microdata")
    first = lines.agg(F.min("source_archive")).first()[0]
    lines = {
        "no lines": lines.where("line_number < 0"),
        "lines missing": lines.where("line_number % 7 <> 3"),
        "lines repeated": lines.union(lines.where("line_number % 5 = 0")),
        "no archive": lines.withColumn("source_archive", F.nullif("source_archive", F.lit(first))),
    }[odd]
    report = bronze.write_bronze(store, lines)
    loaded = bronze.bronze_rows(lines)
    assert (report.rows_read, report.rows_loaded) == (lines.count(), loaded.count())
    assert _rows(store.read(bronze.BRONZE_TABLE), "ingested_at") == _rows(loaded, "ingested_at")
    assert _rows(store.read(bronze.ARCHIVES_TABLE), "loaded_at") == _rows(bronze.archive_ranges(lines))


def test_repeated_append_adds_nothing(spark, small, store):
    raw = read_table(spark, small, "exam_microdata").withColumn("source_archive", F.concat("source_archive", F.lit("-"), F.col("line_number") % 2))
    last = raw.agg(F.max("source_archive")).first()[0]
    bronze.write_bronze(store, raw.where(F.col("source_archive") != last))
    added = bronze.append_lines(store, raw.where(F.col("source_archive") == last))
    assert added.rows_loaded == raw.where(F.col("source_archive") == last).count() > 0
    assert bronze.append_lines(store, raw.where(F.col("source_archive") == last)).rows_loaded == 0
    assert _rows(store.read(bronze.BRONZE_TABLE), "ingested_at") == _rows(bronze.bronze_rows(raw), "ingested_at")


def test_views_show_the_stored_tables(spark, store):
    store.publish(spark.range(3), "numbers")
    assert store.register_views("numbers", "absent") == ["numbers"]
    assert spark.sql("SELECT sum(id) FROM numbers").first()[0] == 3


def _archive(lines: str, member: str = "MICRODADOS_2023.csv") -> bytearray:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        archive.writestr("readme.txt", "made up for the test")
        archive.writestr(member, lines.encode("latin-1"))
    return bytearray(content.getvalue())
