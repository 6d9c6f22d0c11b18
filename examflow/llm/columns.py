"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, base: str) -> str:
    """`base`, lengthened until no column of `df` has that name (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def column(df: DataFrame, name: str) -> Column:
    """The column of that exact name, whatever characters it holds."""
    return df["`" + name.replace("`", "``") + "`"]


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))
