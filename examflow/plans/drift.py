"""How far each delivered archive differs from all others, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow import spec
from examflow.plans.bronze import required_lines
from examflow.sinks.layers import LayerStore
from examflow.sinks.workspace import run_store
from examflow.sources.archives import archive_lines
from examflow.sources.tables import DELIVERED_ARCHIVES, read_table

COUNTS_TABLE = "value_counts"


def value_counts(lines: DataFrame) -> DataFrame:
    """How many lines of each archive hold each value of each column, NULL included."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in spec.COLUMN_NAMES])
    return lines.select("source_archive", F.inline(values)).groupBy("source_archive", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def distances(counts: DataFrame, archives: DataFrame) -> DataFrame:
    """Per archive and column: lines, NULLs, and half the summed differences between value shares here and elsewhere.

    0 means equal shares and 1 no value in common.  The distance is NULL for an
    archive without lines, and where no other archive has any.  Values that an
    archive lacks differ by their whole share elsewhere, so what is left of 1
    stands for them and no archive is paired with values it doesn't hold.
    """
    everywhere = counts.groupBy("column_name", "value").agg(F.sum("rows").alias("all_rows"))
    same = F.col("h.column_name").eqNullSafe(F.col("e.column_name")) & F.col("h.value").eqNullSafe(F.col("e.value"))
    held = counts.alias("h").join(everywhere.alias("e"), same).select("h.*", "all_rows")
    # Every column has a value, if only NULL, in each line.
    lines = counts.where(F.col("column_name") == spec.COLUMN_NAMES[0]).groupBy("source_archive").agg(F.sum("rows").alias("lines"))
    total = lines.agg(F.sum("lines")).first()[0] or 0
    elsewhere = F.lit(total) - F.col("lines")
    there = F.try_divide(F.col("all_rows") - F.col("rows"), elsewhere)
    apart = (F.sum(F.abs(F.col("rows") / F.col("lines") - there)) + 1 - F.sum(there)) / 2
    found = held.join(lines, "source_archive").groupBy("source_archive", "column_name").agg(
        F.max("lines").alias("total_linhas"),
        F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("nulos"),
        # Sums of shares may miss 0 or 1 by a rounding error.
        F.least(F.greatest(apart, F.lit(0.0)), F.lit(1.0)).alias("kept_apart"),
        F.max(elsewhere).alias("elsewhere"),
    )
    listed = archives.select("source_archive").distinct().select("source_archive", F.explode(F.array(*map(F.lit, spec.COLUMN_NAMES))).alias("column_name"))
    return listed.join(found, ["source_archive", "column_name"], "left").select(
        "source_archive",
        "column_name",
        F.coalesce("total_linhas", F.lit(0)).alias("total_linhas"),
        F.coalesce("nulos", F.lit(0)).alias("nulos"),
        F.when(F.col("elsewhere") > 0, F.col("kept_apart")).alias("distancia"),
    )


def archive_drift(store: LayerStore, archives: DataFrame) -> DataFrame:
    """The distances of ZIP archives (source_archive, content), each decoded once."""
    store.publish(value_counts(required_lines(archive_lines(archives, spec.HEADER_NAMES))), COUNTS_TABLE)
    return distances(store.read(COUNTS_TABLE), archives)


def delivery_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Which delivered archives hold unusual values, and in which columns, before any is loaded."""
    archives = read_table(spark, tables, DELIVERED_ARCHIVES).withColumnRenamed("archive_id", "source_archive")
    return archive_drift(run_store(spark, "delivery_drift"), archives).withColumnRenamed("source_archive", "archive_id")
