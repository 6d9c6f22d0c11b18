"""Jobs on single candidates: a release that points to nobody, and estimates of missing mathematics scores."""

from __future__ import annotations

import logging
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators.projection import exclude_flagged
from examflow.operators.typing import lenient_rows
from examflow.plans.silver import silver_lenient_rows
from examflow.sinks.layers import LayerStore
from examflow.sinks.workspace import run_store
from examflow.sources.tables import STORED_BRONZE, read_table

log = logging.getLogger(__name__)

GROUP = ("tp_faixa_etaria", "tp_sexo", "tp_cor_raca", "co_uf_prova")
PLACE = "co_municipio_prova"
RELEASED = ("in_treineiro", "nu_nota_cn", "nu_nota_ch", "nu_nota_lc", "nu_nota_mt", "nu_nota_redacao")

FIRST_DAY = ("nu_nota_ch", "nu_nota_lc", "nu_nota_redacao")
FOLDS = 20


def _with_candidates(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """`rows` and the number of `candidates` with the same values of `keys`; NULLs are equal."""
    # Rows of one candidate are merged first, so that no task holds all numbers of a large group.
    each = rows.groupBy(*keys, "nu_inscricao").agg(F.count(F.lit(1)).alias("rows"))
    people = F.sum(F.when(F.col("nu_inscricao").isNull(), F.col("rows")).otherwise(1))
    counts = each.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(people.alias("candidates"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(counts, same).drop(*[f"_{k}" for k in keys])


def release_rows(store: LayerStore, silver: DataFrame, least: int = 5) -> DataFrame:
    """Rows whose age band, sex, race and exam place are shared by at least `least` candidates.

    Rows that only the municipality gives away lose it, if enough of the others
    left share the rest; what is still too rare is withheld.  Numbers of rows go to the log.
    """
    store.publish(silver.select("nu_inscricao", *GROUP, PLACE, *RELEASED), "candidates")
    store.publish(_with_candidates(store.read("candidates"), (*GROUP, PLACE)), "by_municipality")
    counted = store.read("by_municipality")
    rest = counted.where(F.col("candidates") < least).drop("candidates")
    store.publish(_with_candidates(rest, GROUP), "by_state")
    wider = store.read("by_state")
    whole, coarse = counted.where(F.col("candidates") >= least), wider.where(F.col("candidates") >= least)
    released = (whole.count(), coarse.count())
    log.info("released with municipality %s, without %s, withheld %s", *released, counted.count() - sum(released))
    coarse = coarse.withColumn(PLACE, F.lit(None).cast(silver.schema[PLACE].dataType))
    return whole.unionByName(coarse).select(*GROUP, PLACE, *RELEASED)


def estimate_mathematics(silver: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Every non-trainee with both other first-day scores, with a mathematics score estimated from that day.

    Candidates are dealt into `folds` by registration number, and each fold's
    line is fitted by least squares to the other folds, so nobody's own score
    has a part in their estimate.  Spark adds up exact products of scores; the
    systems solved from them have four unknowns.
    """
    kept = exclude_flagged(silver).where("nu_nota_ch IS NOT NULL AND nu_nota_lc IS NOT NULL")
    dealt = kept.withColumn("fold", F.pmod(F.xxhash64(F.coalesce("nu_inscricao", "id")), F.lit(folds)))
    known = {"one": F.lit(1).cast("decimal(6,2)"), **{c: F.coalesce(c, F.lit(0).cast("decimal(6,2)")) for c in (*FIRST_DAY, "nu_nota_mt")}}
    pairs = list(combinations_with_replacement(known, 2))
    sums = [F.sum(known[a] * known[b]).alias(f"{a}*{b}") for a, b in pairs]
    squares = np.zeros((folds, len(known), len(known)))
    places = {name: i for i, name in enumerate(known)}
    for r in dealt.where("nu_nota_mt IS NOT NULL").groupBy("fold").agg(*sums).collect():
        for a, b in pairs:
            squares[r.fold, places[a], places[b]] = squares[r.fold, places[b], places[a]] = float(r[f"{a}*{b}"])
    lines = []
    for fold in range(folds):
        others = squares[np.arange(folds) != fold].sum(axis=0)
        lines.append(np.linalg.lstsq(others[:-1, :-1], others[:-1, -1], rcond=1e-12)[0].tolist())
    line = F.element_at(F.array(*[F.array(*map(F.lit, weights)) for weights in lines]), F.col("fold").cast("int") + 1)
    estimate = line[0]
    for i, c in enumerate(FIRST_DAY, start=1):
        estimate = estimate + line[i] * known[c].cast("double")
    return dealt.select("id", "nu_nota_mt", estimate.alias("nota_estimada"))


# ---------------------------------------------------------------- queries ---


def anonymous_release(spark: SparkSession, tables: str) -> DataFrame:
    """Candidate records for publication, without numbers, in which five or more candidates share every description."""
    silver = lenient_rows(read_table(spark, tables, STORED_BRONZE), columns=("nu_inscricao", *GROUP, PLACE, *RELEASED))
    return release_rows(run_store(spark, "anonymous_release"), silver)


def expected_math_score(spark: SparkSession, tables: str) -> DataFrame:
    """The mathematics score to expect of each candidate after the first day, also of those who missed the second."""
    columns = ("nu_inscricao", "in_treineiro", "nu_nota_mt", *FIRST_DAY)
    return estimate_mathematics(silver_lenient_rows(read_table(spark, tables, STORED_BRONZE), columns=columns))
