"""Finding repeated values, by grouping or, for row ids, by bitmaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value held by more than one row, with its `occurrences`."""
    grouped = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    return grouped.where(F.col("occurrences") > 1)


def repeated_row_ids(df: DataFrame, column: str) -> DataFrame:
    """The same for ids that mostly follow each other, without a shuffled row for each id.

    Every task sends one bitmap for each range of 32,768 ids that it has seen.
    Only ranges with more rows than different ids are looked at value by value.
    """
    ids = df.where(F.col(column).isNotNull()).select(column)
    span = F.bitmap_bucket_number(column).alias("span")
    different = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(column)))
    crowded = ids.groupBy(span).agg(F.count(F.lit(1)).alias("rows"), different.alias("different")).where("rows > different").select("span")
    # At most one number for each 32,768 ids, and none if all is well.
    return repeated_values(ids.withColumn("span", span).join(F.broadcast(crowded), "span", "left_semi"), column)
