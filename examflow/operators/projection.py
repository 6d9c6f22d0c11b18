"""Projections and filters over whole tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when delivered data lacks required columns."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__("required columns missing from the delivered header: " + ", ".join(self.missing))


def quoted(name: str):
    """Column reference by exact name, safe for names with dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def header_positions(df: DataFrame, headers: Sequence[str]) -> dict[str, int | None]:
    """1-based position of each header among the frame's columns (exact, case-sensitive)."""
    positions = {name: i + 1 for i, name in reversed(list(enumerate(df.columns)))}
    return {h: positions.get(h) for h in headers}


def select_required(df: DataFrame, headers: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Keep the required columns by exact header name (plus `keep`); fail if one is missing."""
    present = set(df.columns)
    missing = [h for h in headers if h not in present]
    if missing:
        raise MissingColumnsError(missing)
    return df.select(*[quoted(k) for k in keep], *[quoted(h) for h in headers])


def lowercase_columns(df: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """Rename columns to lower case (all of them, or just `only`)."""
    targets = set(df.columns if only is None else only)
    return df.toDF(*[c.lower() if c in targets else c for c in df.columns])


def missing_to_null(df: DataFrame, columns: Sequence[str], tokens: Sequence[str]) -> DataFrame:
    """Store values exactly equal to a missing-value token as NULL; keep everything else as it is."""
    wanted = set(columns)
    return df.select(
        *[
            F.when(~quoted(c).isin(*tokens), quoted(c)).alias(c) if c in wanted else quoted(c)
            for c in df.columns
        ]
    )


def exclude_flagged(df: DataFrame, flag: str = "in_treineiro") -> DataFrame:
    """Keep rows whose flag is false; a NULL flag is dropped as well."""
    return df.where(F.col(flag) == F.lit(False))


def require_key(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a NULL grouping key."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df
