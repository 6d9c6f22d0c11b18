"""Delivery bookkeeping, the staging view and approximate profiles of the layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow.operators.projection import exclude_flagged, require_key
from examflow.operators.typing import lenient_rows
from examflow.sources.archives import NoDataMemberError, chosen_members
from examflow.sources.tables import ARCHIVE_LISTINGS, STORED_BRONZE, read_table

STAGING_VIEW = "stg_exam_bronze"


def archive_member_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivered archive, the member holding the candidate data; fails naming an archive without one."""
    listings = read_table(spark, tables, ARCHIVE_LISTINGS)
    chosen = chosen_members(listings)
    missing = [r.archive_uri for r in chosen.where(F.col("member_path").isNull()).select("archive_uri").orderBy("archive_uri").collect()]
    if missing:
        raise NoDataMemberError(missing)
    return chosen


def staging_view(spark: SparkSession, tables: str) -> DataFrame:
    """Register the stored Bronze as a staging view (no rows copied) and query it.

    The view names the table's folder, not the files in it now, so rows that are
    added to Bronze later show through.
    """
    path = f"{tables.rstrip('/')}/{STORED_BRONZE}.parquet".replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {STAGING_VIEW} AS SELECT * FROM parquet.`{path}`")
    return spark.table(STAGING_VIEW)


def approx_score_quantiles_by_state(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Per exam state, quartiles of non-trainee mathematics scores within 1/accuracy of rank.

    ``percentile_approx`` keeps a mergeable sketch per state on every task, so a
    state holding a sixth of all rows never gathers its scores in one place.
    """
    typed = lenient_rows(read_table(spark, tables, STORED_BRONZE), columns=["in_treineiro", "sg_uf_prova", "nu_nota_mt"])
    silver = require_key(exclude_flagged(typed), "sg_uf_prova")
    q = F.percentile_approx("nu_nota_mt", [0.25, 0.5, 0.75], accuracy)
    return (
        silver.groupBy(F.col("sg_uf_prova").alias("sg_uf"))
        .agg(F.count("nu_nota_mt").alias("scores"), q.alias("q"))
        .select("sg_uf", "scores", *[F.col("q")[i].cast("decimal(6,2)").alias(n) for i, n in enumerate(("p25", "p50", "p75"))])
    )


def approx_distinct_registrations_by_state(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Per stored exam state: exact rows and a HyperLogLog++ estimate of distinct registrations."""
    bronze = read_table(spark, tables, STORED_BRONZE)
    registration = F.nullif(F.trim("nu_inscricao"), F.lit(""))
    return bronze.groupBy("sg_uf_prova").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(registration, rsd).cast(T.DoubleType()).alias("distinct_registrations"),
    )


def approx_municipality_heavy_hitters(spark: SparkSession, tables: str, min_share: float = 0.01) -> DataFrame:
    """Exam municipalities holding at least `min_share` of all Bronze rows, with their shares.

    Counting every code is exact and cheap here: counts are combined on each
    task, and the shuffled table has one row per distinct code.  The share's
    window runs over that small per-code table only.
    """
    bronze = read_table(spark, tables, STORED_BRONZE)
    per_code = bronze.groupBy(F.trim("co_municipio_prova").alias("co_municipio_prova")).agg(F.count(F.lit(1)).alias("rows"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy())
    return (
        per_code.select("co_municipio_prova", share.alias("share"))
        .where(F.col("co_municipio_prova").isNotNull() & (F.col("share") >= F.lit(min_share)))
    )
