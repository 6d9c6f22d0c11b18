"""Building a Spark session suited to the jobs."""

from __future__ import annotations

import logging
import os

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# HotSpot does not JIT-compile methods above 8,000 bytes of bytecode; a whole-stage
# method between that and Spark's default limit (65,535) would run interpreted.
# With the lower limit Spark falls back to per-operator code for such stages.
HUGE_METHOD_CONF = "spark.sql.codegen.hugeMethodLimit"
JIT_METHOD_LIMIT = "8000"
# The typing projections carry 70 to 120 columns; fused into one whole-stage
# method they exceed the JVM's 64 KB method size, and Spark compiles, fails and
# falls back on every query.  Operators wider than this skip whole-stage code
# generation from the start (per-operator code runs as fast here); the widest
# tables themselves (50 raw columns, 43 Silver columns) stay below it.
MAX_FIELDS_CONF = "spark.sql.codegen.maxFields"
WIDE_STAGE_FIELDS = "60"
_SPARK_DEFAULTS = {HUGE_METHOD_CONF: ("65535", JIT_METHOD_LIMIT), MAX_FIELDS_CONF: ("100", WIDE_STAGE_FIELDS)}


def tune_codegen(spark: SparkSession) -> None:
    """Apply the code-generation limits above to a session that still has Spark's defaults."""
    for conf, (default, tuned) in _SPARK_DEFAULTS.items():
        if spark.conf.get(conf, default) == default:
            log.info("setting %s from %s to %s for this session", conf, default, tuned)
            spark.conf.set(conf, tuned)


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "examflow") -> SparkSession:
    """A session with adaptive execution on, UTC time stamps and ANSI casts."""
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(HUGE_METHOD_CONF, JIT_METHOD_LIMIT)
        .config(MAX_FIELDS_CONF, WIDE_STAGE_FIELDS)
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers (once per context).

    Needed before any step that runs Python on executors (the delivery data
    source, archive decoding), like ``--py-files`` on spark-submit.
    """
    sc = spark.sparkContext
    if getattr(sc, "_examflow_shipped", False):
        return
    import shutil
    import tempfile

    import examflow

    package_dir = os.path.dirname(os.path.abspath(examflow.__file__))
    folder = tempfile.mkdtemp(prefix="examflow-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(folder, "examflow"), "zip", root_dir=os.path.dirname(package_dir), base_dir="examflow"
    )
    sc.addPyFile(archive)
    sc._examflow_shipped = True
