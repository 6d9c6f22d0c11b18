"""Reading the stored input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Names of the input tables this library works from.
RAW_LINES = "exam_microdata"
STORED_BRONZE = "bronze_candidates"
ARCHIVE_LISTINGS = "archive_members"
DELIVERED_ARCHIVES = "delivered_archives"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of an input folder, e.g. ``read_table(spark, folder, 'exam_microdata')``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
