"""Reading landed files as a stream, in micro-batches measured by size.

Every micro-batch plans, commits and records its progress anew, whatever it
holds.  A stream that takes a fixed number of files at a time therefore falls
behind once many small files land; by size, its work follows the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Bytes of landed files in one micro-batch, about; a larger file makes a batch of its own.
BATCH_BYTES = 1 << 30


def landed_files(spark: SparkSession, landing: str, schema: T.StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The rows of the Parquet files that land under `landing`, oldest files first."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(landing)
