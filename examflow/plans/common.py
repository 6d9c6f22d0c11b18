"""Shared pieces of the jobs: run times, load reports and failures."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), True), T.StructField("row_count", T.LongType(), True)]
)


def run_time() -> datetime:
    """One time stamp for everything a run writes."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def run_time_column(run_at: datetime | None):
    return F.lit(run_at or run_time()).cast(T.TimestampType())


@dataclass(frozen=True)
class LoadReport:
    """Rows read, loaded and rejected by one table load."""

    table: str
    rows_read: int
    rows_loaded: int
    rows_rejected: int = 0


class StrictTypingError(ValueError):
    """A value does not cast under the strict policy; the load wrote nothing."""

    def __init__(self, column: str | None, detail: str):
        self.column = column
        super().__init__(f"strict typing failed on column {column}: {detail}" if column else detail)


class QualityTestsFailed(RuntimeError):
    """At least one Silver data test failed."""

    def __init__(self, failed: list[tuple[str, str, int]]):
        self.failed = failed
        super().__init__("data tests failed: " + ", ".join(f"{c}({col})={n}" for c, col, n in failed))


_STRICT_MESSAGE = re.compile(r"strict typing failed: column (\w+) cannot hold value '([^']*)'")


def strict_failure_from(error: Exception) -> StrictTypingError | None:
    """The strict typing failure carried by a Spark error, if that is what it is."""
    match = _STRICT_MESSAGE.search(str(error))
    if match is None:
        return None
    return StrictTypingError(match.group(1), f"cannot hold value '{match.group(2)}'")


def observed_count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in while the frame is written, without another pass."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def result_rows(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """(table_name, row_count) rows describing what a pipeline wrote."""
    return spark.createDataFrame(counts, RESULT_SCHEMA)
