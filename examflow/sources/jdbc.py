"""Relational tables over JDBC: batched replacement and parallel reads by id range.

The caller supplies the URL and connection properties (driver, user, TLS
settings); nothing here opens a connection of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(df: DataFrame, url: str, table: str, properties: dict, batch_rows: int = 1000) -> None:
    """Replace a table's rows (truncating it, keeping its definition) with inserts of `batch_rows` rows."""
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_rows))
        .jdbc(url, table, properties=properties)
    )


def read_by_id_range(
    spark: SparkSession, url: str, table: str, properties: dict, id_col: str = "id", slices: int | None = None
) -> DataFrame:
    """Read a table in parallel slices of its id range; every row is read exactly once.

    The bounds come from one MIN/MAX query; Spark adds open-ended first and
    last slices, so rows outside the bounds are still read.
    """
    bounds = spark.read.jdbc(url, f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}) bounds", properties=properties)
    lo, hi = bounds.select(F.col("lo").cast("long"), F.col("hi").cast("long")).first()
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    parts = slices or spark.sparkContext.defaultParallelism
    return spark.read.jdbc(url, table, column=id_col, lowerBound=lo, upperBound=hi + 1, numPartitions=parts, properties=properties)
