"""Where jobs keep the tables they write.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach.  Only a local-mode session without that
setting gets a private temporary folder of its own; a cluster session without
it is refused rather than given a machine-local folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from examflow.sinks.layers import LayerStore, new_token


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from spark.checkpoint.dir when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="examflow-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return sc.getCheckpointDir().rstrip("/")


def run_store(spark: SparkSession, job: str) -> LayerStore:
    """A fresh table store for one run of a job, under the shared folder."""
    return LayerStore(spark, f"{shared_folder(spark)}/examflow/{job}/run-{new_token()}")
