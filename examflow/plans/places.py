"""Exam states: wrong abbreviations, journeys to the exam, and the text behind each state's best results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow import spec
from examflow.functions import measures
from examflow.operators.projection import exclude_flagged
from examflow.operators.typing import any_reason, lenient_rows, lenient_typed
from examflow.plans.silver import SILVER_TABLE, write_silver_lenient
from examflow.sinks.layers import LayerStore
from examflow.sinks.lookups import write_value_lookup
from examflow.sinks.workspace import run_store
from examflow.sources.tables import STORED_BRONZE, read_table

REPAIRED_TABLE = "silver_repaired"


def state_abbreviations(silver: DataFrame) -> DataFrame:
    """For each exam state's code the abbreviation that most of its rows carry; the first in order on a tie."""
    counts = silver.where("co_uf_prova IS NOT NULL AND sg_uf_prova IS NOT NULL").groupBy("co_uf_prova", "sg_uf_prova").count()
    best = F.min(F.struct(-F.col("count"), F.col("sg_uf_prova").alias("right")))
    return counts.groupBy("co_uf_prova").agg(best["right"].alias("sg_uf_corrigida"))


def repair_states(store: LayerStore, silver: DataFrame) -> DataFrame:
    """Store Silver with each exam state's one abbreviation, and return the rows that this changed.

    Rows without a state code, or with a code that no row abbreviates, stay as they are.
    """
    # One row per smallint code: 65,536 at most.
    marked = silver.join(F.broadcast(state_abbreviations(silver)), "co_uf_prova", "left")
    right = F.coalesce("sg_uf_corrigida", "sg_uf_prova")
    store.publish(marked.select(*[right.alias(c) if c == "sg_uf_prova" else F.col(c) for c in silver.columns]), REPAIRED_TABLE)
    changed = marked.where(F.col("sg_uf_corrigida").isNotNull() & ~F.col("sg_uf_prova").eqNullSafe(F.col("sg_uf_corrigida")))
    return changed.select("id", "co_uf_prova", "sg_uf_prova", "sg_uf_corrigida")


def travel_by_state(silver: DataFrame) -> DataFrame:
    """Non-trainees examined outside their school's municipality, per state of the school and of the exam."""
    away = exclude_flagged(silver).where(F.col("co_municipio_esc") != F.col("co_municipio_prova"))
    known = away.where("sg_uf_esc IS NOT NULL AND sg_uf_prova IS NOT NULL")
    return known.groupBy("sg_uf_esc", "sg_uf_prova").agg(F.count(F.lit(1)).alias("total_participantes"), measures.composite_mean().alias("media_geral"))


def best_results(silver: DataFrame, places: int = 10) -> DataFrame:
    """Per exam state and registration number the best mathematics score among the state's first `places`, ties included."""
    kept = exclude_flagged(silver).where("sg_uf_prova IS NOT NULL AND nu_nota_mt IS NOT NULL")
    # Scores have two decimals, so a state has some hundred thousand different ones at most.
    scores = kept.groupBy("sg_uf_prova", "nu_nota_mt").count()
    higher = Window.partitionBy("sg_uf_prova").orderBy(F.desc("nu_nota_mt")).rowsBetween(Window.unboundedPreceding, -1)
    first = scores.withColumn("above", F.coalesce(F.sum("count").over(higher), F.lit(0))).where(F.col("above") < places)
    best = kept.join(first.select("sg_uf_prova", "nu_nota_mt"), ["sg_uf_prova", "nu_nota_mt"])
    return best.groupBy(F.col("sg_uf_prova").alias("sg_uf"), "nu_inscricao").agg(F.max("nu_nota_mt").alias("melhor_nota"))


def rows_behind_best_results(store: LayerStore, bronze: DataFrame) -> DataFrame:
    """Every Bronze row, rejected ones too, of the candidates with a state's best mathematics results.

    Rows are typed once, to a table of the few columns needed; the candidates'
    rows are then found by registration number.
    """
    typed = lenient_typed(bronze.withColumn("texto_nota", F.col("nu_nota_mt")), keep=["texto_nota"])
    columns = ("in_treineiro", "sg_uf_prova", "nu_nota_mt")
    store.publish(typed.select("bronze_id", "texto_nota", "nu_inscricao", *columns, any_reason().alias("rejected")), "scores")
    scores = store.read("scores")
    lookup = write_value_lookup(store, "scores_by_registration", scores, "nu_inscricao", ["bronze_id", "texto_nota"], scores.count())
    found = lookup.find(best_results(scores.where(~F.col("rejected"))))
    return found.select("sg_uf", "bronze_id", "nu_inscricao", "melhor_nota", "texto_nota")


# ---------------------------------------------------------------- queries ---


def exam_state_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows whose exam state was missing or misspelt, with the abbreviation that their state code stands for."""
    store = run_store(spark, "exam_state_repair")
    write_silver_lenient(store, read_table(spark, tables, STORED_BRONZE))
    return repair_states(store, store.read(SILVER_TABLE))


def exam_travel_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """How many candidates sat the exam away from their school's municipality, from which state to which, and how they did."""
    columns = ("in_treineiro", "co_municipio_esc", "co_municipio_prova", "sg_uf_esc", "sg_uf_prova", *spec.SCORE_COLUMNS)
    return travel_by_state(lenient_rows(read_table(spark, tables, STORED_BRONZE), columns=columns))


def top_score_audit(spark: SparkSession, tables: str) -> DataFrame:
    """The delivered score text in all rows of the candidates with each state's ten best mathematics results."""
    return rows_behind_best_results(run_store(spark, "top_score_audit"), read_table(spark, tables, STORED_BRONZE))
