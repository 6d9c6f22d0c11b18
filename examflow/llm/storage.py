"""Intermediate tables, written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examflow.sinks.layers import new_token
from examflow.session import ship_package
from examflow.sinks.workspace import shared_folder

_BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_SPARK_BATCH_ROWS = "10000"
# Texts sent to Python at a time: some megabytes, of which either side holds several copies.
BATCH_ROWS = "1000"


def prepare(spark: SparkSession) -> None:
    """Ship the package to the executors and send texts to Python in small batches, if the session has Spark's default."""
    ship_package(spark)
    if spark.conf.get(_BATCH_ROWS_CONF, _SPARK_BATCH_ROWS) == _SPARK_BATCH_ROWS:
        spark.conf.set(_BATCH_ROWS_CONF, BATCH_ROWS)


def shared_path(spark: SparkSession, name: str) -> str:
    """A path for a new table in the session's shared folder."""
    return f"{shared_folder(spark)}/{name}-{new_token()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once and read back, so later steps never compute it again, even after an executor is lost."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
