"""Gold reports over typed Silver rows.

Every report keeps non-trainees only (``in_treineiro`` false; NULL dropped),
drops rows whose grouping key is NULL (the essay distribution has no key) and
aggregates in one pass.  Subject means skip NULL scores; the overall mean
counts a missing score as 0 and always divides by five.

The ``*_lenient`` and ``*_strict`` queries type the stored Bronze on the fly:
the typing is a projection that fuses into the aggregation's scan, so a report
never needs Silver to be written first.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow import spec
from examflow.functions import measures
from examflow.operators.projection import exclude_flagged, require_key
from examflow.operators.reports import (
    MATH_AND_ESSAY,
    SUBJECT_MEANS,
    band_histogram,
    dimension_join,
    distinct_dimension,
    grouped_partials,
    histogram_from_partials,
    score_summary,
    slice_for,
    summary_from_partials,
)
from examflow.operators.typing import lenient_rows, strict_rows
from examflow.plans.common import run_time_column
from examflow.plans.silver import silver_lenient_rows
from examflow.sinks.layers import LayerStore
from examflow.sinks.workspace import run_store
from examflow.sources.tables import STORED_BRONZE, read_table

BY_STATE = "gold_by_state"
BY_AGE_BAND = "gold_by_age_band"
BY_SCHOOL_TYPE = "gold_by_school_type"
ESSAY_DISTRIBUTION = "gold_essay_distribution"



def by_state_order() -> tuple:
    """Best overall mean first; the state breaks ties so reruns list states the same way."""
    return (F.desc("media_geral"), F.asc("sg_uf"))


def _stamp(df: DataFrame, run_at: datetime | None) -> DataFrame:
    return df.withColumn("atualizado_em", run_time_column(run_at))


def by_state(silver: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Per exam state: count, five subject means and the overall mean; best overall mean first."""
    kept = require_key(exclude_flagged(silver), "sg_uf_prova")
    report = score_summary(kept.withColumnRenamed("sg_uf_prova", "sg_uf"), ["sg_uf"], SUBJECT_MEANS)
    return _stamp(report, run_at).orderBy(*by_state_order())


def by_age_band(silver: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Per age band, labelled: count, mathematics, essay and overall means."""
    kept = require_key(exclude_flagged(silver), "tp_faixa_etaria")
    report = score_summary(kept, ["tp_faixa_etaria"], MATH_AND_ESSAY)
    labelled = report.select(
        "tp_faixa_etaria",
        measures.age_label().alias("descricao_faixa"),
        "total_participantes",
        "media_matematica",
        "media_redacao",
        "media_geral",
    )
    return _stamp(labelled, run_at).orderBy("tp_faixa_etaria")


def _school_columns(keys: list[str]) -> list:
    return [
        *keys,
        measures.school_label().alias("descricao_escola"),
        "total_participantes",
        "media_matematica",
        "media_redacao",
        "media_geral",
        "perc_nota_acima_700",
    ]


def by_school_type(silver: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Per school type, labelled after aggregating: count, means and share above 700 in mathematics."""
    kept = require_key(exclude_flagged(silver), "tp_escola")
    report = score_summary(kept, ["tp_escola"], MATH_AND_ESSAY, with_share_above=True)
    return _stamp(report.select(*_school_columns(["tp_escola"])), run_at).orderBy("tp_escola")


def essay_distribution(silver: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Non-trainees per essay band with each band's share of all of them."""
    return _stamp(band_histogram(exclude_flagged(silver)), run_at).orderBy("ordem")


def school_type_dimension_rows(silver: DataFrame) -> DataFrame:
    """The labelled school-type codes present among non-trainees."""
    kept = require_key(exclude_flagged(silver), "tp_escola")
    return distinct_dimension(kept, "tp_escola", "descricao_escola", measures.school_label())


def by_school_type_joined(silver: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """The school-type report labelled through the dimension join instead of after aggregating."""
    kept = require_key(exclude_flagged(silver), "tp_escola")
    dim = school_type_dimension_rows(silver)
    joined = dimension_join(kept, dim, "tp_escola")
    report = score_summary(joined, ["tp_escola", "descricao_escola"], MATH_AND_ESSAY, with_share_above=True)
    return _stamp(
        report.select(
            "tp_escola",
            "descricao_escola",
            "total_participantes",
            "media_matematica",
            "media_redacao",
            "media_geral",
            "perc_nota_acima_700",
        ),
        run_at,
    ).orderBy("tp_escola")


def by_exam_municipality(silver: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Per exam municipality: count, mathematics, essay and overall means, share above 700."""
    kept = require_key(exclude_flagged(silver), "co_municipio_prova")
    report = score_summary(kept, ["co_municipio_prova"], MATH_AND_ESSAY, with_share_above=True)
    return _stamp(report, run_at)


def by_state_and_school_type(silver: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Per (exam state, school type), labelled: the school-type report measures."""
    kept = require_key(exclude_flagged(silver), "sg_uf_prova", "tp_escola").withColumnRenamed("sg_uf_prova", "sg_uf")
    report = score_summary(kept, ["sg_uf", "tp_escola"], MATH_AND_ESSAY, with_share_above=True)
    return _stamp(report.select(*_school_columns(["sg_uf", "tp_escola"])), run_at)


def essay_distribution_by_state(silver: DataFrame) -> DataFrame:
    """Per exam state, non-trainees per essay band with each band's share of the state."""
    kept = require_key(exclude_flagged(silver), "sg_uf_prova").withColumnRenamed("sg_uf_prova", "sg_uf")
    return band_histogram(kept, ["sg_uf"])


def threshold_share_by_state(silver: DataFrame) -> DataFrame:
    """Per exam state: non-trainees, how many scored above 700 in mathematics, and their share."""
    kept = require_key(exclude_flagged(silver), "sg_uf_prova").withColumnRenamed("sg_uf_prova", "sg_uf")
    above = F.count_if(F.col("nu_nota_mt") > F.lit(700))
    return kept.groupBy("sg_uf").agg(
        F.count(F.lit(1)).alias("total_participantes"),
        above.alias("acima_700"),
        measures.share_above("nu_nota_mt").alias("perc_nota_acima_700"),
    )


# Subjects with their attendance columns; codes: 0 absent, 1 present, 2 eliminated.
ATTENDANCE = (("cn", "tp_presenca_cn"), ("ch", "tp_presenca_ch"), ("lc", "tp_presenca_lc"), ("mt", "tp_presenca_mt"))
ATTENDANCE_CODES = (("absent", 0), ("present", 1), ("eliminated", 2))


def attendance_by_state(silver: DataFrame) -> DataFrame:
    """Per exam state and subject: non-trainees present, absent, eliminated, and with another or no code.

    Counted in one grouped pass per state (16 conditional counts), then turned
    into one row per subject, so the shuffle carries one row per state per task.
    """
    kept = require_key(exclude_flagged(silver), "sg_uf_prova").withColumnRenamed("sg_uf_prova", "sg_uf")
    aggs = [F.count(F.lit(1)).alias("total")]
    for subject, col in ATTENDANCE:
        aggs += [F.count_if(F.col(col) == F.lit(code)).alias(f"{name}_{subject}") for name, code in ATTENDANCE_CODES]
    counted = kept.groupBy("sg_uf").agg(*aggs)
    per_subject = F.array(
        *[
            F.struct(
                F.lit(subject).alias("subject"),
                *[F.col(f"{name}_{subject}").alias(name) for name, _ in ATTENDANCE_CODES],
                (F.col("total") - sum(F.col(f"{name}_{subject}") for name, _ in ATTENDANCE_CODES)).alias("other"),
                F.col("total").alias("total_participantes"),
            )
            for subject, _ in ATTENDANCE
        ]
    )
    return counted.select("sg_uf", F.inline(per_subject))


def state_policy_diff(lenient_report: DataFrame, strict_report: DataFrame) -> DataFrame:
    """By-state counts and overall means under both policies, side by side (full outer on state)."""
    left = lenient_report.select("sg_uf", F.col("total_participantes").alias("total_lenient"), F.col("media_geral").alias("media_geral_lenient"))
    right = strict_report.select("sg_uf", F.col("total_participantes").alias("total_strict"), F.col("media_geral").alias("media_geral_strict"))
    return left.join(right, "sg_uf", "full_outer").select(
        "sg_uf", "total_lenient", "total_strict", "media_geral_lenient", "media_geral_strict"
    )


ONE_PASS_KEYS = ["sg_uf", "tp_faixa_etaria", "tp_escola", "faixa_nota"]


def report_partials(silver: DataFrame) -> DataFrame:
    """Exact sums and counts of non-trainees per state, age band, school type and essay band, in one pass."""
    kept = exclude_flagged(silver).select(
        F.col("sg_uf_prova").alias("sg_uf"),
        "tp_faixa_etaria",
        "tp_escola",
        measures.essay_band().alias("faixa_nota"),
        *spec.SCORE_COLUMNS,
    )
    return grouped_partials(kept, ONE_PASS_KEYS)


def reports_from_partials(partials: DataFrame, run_at: datetime | None = None, strict: bool = False) -> dict[str, DataFrame]:
    """The by-state, (age band,) school-type and essay reports cut from ``report_partials``."""
    keys = ONE_PASS_KEYS
    state = summary_from_partials(slice_for(partials, keys, "sg_uf"), ["sg_uf"])
    school = summary_from_partials(slice_for(partials, keys, "tp_escola"), ["tp_escola"], MATH_AND_ESSAY, with_share_above=True)
    reports = {
        BY_STATE: _stamp(state, run_at).orderBy(*by_state_order()),
        BY_SCHOOL_TYPE: _stamp(school.select(*_school_columns(["tp_escola"])), run_at).orderBy("tp_escola"),
        ESSAY_DISTRIBUTION: _stamp(histogram_from_partials(slice_for(partials, keys, "faixa_nota"), "faixa_nota"), run_at).orderBy("ordem"),
    }
    if not strict:
        age = summary_from_partials(slice_for(partials, keys, "tp_faixa_etaria"), ["tp_faixa_etaria"], MATH_AND_ESSAY)
        reports[BY_AGE_BAND] = _stamp(
            age.select(
                "tp_faixa_etaria",
                measures.age_label().alias("descricao_faixa"),
                "total_participantes",
                "media_matematica",
                "media_redacao",
                "media_geral",
            ),
            run_at,
        ).orderBy("tp_faixa_etaria")
    return reports


def reports_in_one_pass(silver: DataFrame, run_at: datetime | None = None, strict: bool = False) -> dict[str, DataFrame]:
    """The by-state, (age band,) school-type and essay reports from one scan and one shuffle of Silver."""
    return reports_from_partials(report_partials(silver), run_at, strict)


def publish_report(store: LayerStore, name: str, report: DataFrame, *order) -> DataFrame:
    """Replace a report table whole and return it as stored, in report order."""
    store.publish(report.coalesce(1), name)
    stored = store.read(name)
    return stored.orderBy(*order) if order else stored


# ---------------------------------------------------------------- queries ---


# The typed columns the reports read.
REPORT_COLUMNS = (
    "in_treineiro",
    "sg_uf_prova",
    "tp_faixa_etaria",
    "tp_escola",
    "co_municipio_prova",
    *spec.SCORE_COLUMNS,
    *(col for _, col in ATTENDANCE),
)


def _lenient(spark: SparkSession, tables: str) -> DataFrame:
    return lenient_rows(read_table(spark, tables, STORED_BRONZE), columns=REPORT_COLUMNS)


def _strict(spark: SparkSession, tables: str) -> DataFrame:
    return strict_rows(read_table(spark, tables, STORED_BRONZE), columns=REPORT_COLUMNS)


def gold_by_state_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """By-state report over lenient Silver of the stored Bronze."""
    store = run_store(spark, "gold_by_state_lenient")
    return publish_report(store, BY_STATE, by_state(_lenient(spark, tables)), *by_state_order())


def gold_by_state_strict(spark: SparkSession, tables: str) -> DataFrame:
    """By-state report over strict Silver of the stored Bronze."""
    store = run_store(spark, "gold_by_state_strict")
    return publish_report(store, BY_STATE, by_state(_strict(spark, tables)), *by_state_order())


def gold_by_age_band_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """By-age-band report over lenient Silver of the stored Bronze."""
    store = run_store(spark, "gold_by_age_band_lenient")
    return publish_report(store, BY_AGE_BAND, by_age_band(_lenient(spark, tables)), "tp_faixa_etaria")


def gold_by_school_type_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """By-school-type report over lenient Silver of the stored Bronze."""
    store = run_store(spark, "gold_by_school_type_lenient")
    return publish_report(store, BY_SCHOOL_TYPE, by_school_type(_lenient(spark, tables)), "tp_escola")


def gold_by_school_type_strict(spark: SparkSession, tables: str) -> DataFrame:
    """By-school-type report over strict Silver, labelled through the school-type dimension."""
    store = run_store(spark, "gold_by_school_type_strict")
    return publish_report(store, BY_SCHOOL_TYPE, by_school_type_joined(_strict(spark, tables)), "tp_escola")


def gold_essay_distribution_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """Essay-band distribution over lenient Silver of the stored Bronze."""
    store = run_store(spark, "gold_essay_distribution_lenient")
    return publish_report(store, ESSAY_DISTRIBUTION, essay_distribution(_lenient(spark, tables)), "ordem")


def gold_essay_distribution_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Essay-band distribution over strict Silver of the stored Bronze."""
    store = run_store(spark, "gold_essay_distribution_strict")
    return publish_report(store, ESSAY_DISTRIBUTION, essay_distribution(_strict(spark, tables)), "ordem")


def gold_by_exam_municipality(spark: SparkSession, tables: str) -> DataFrame:
    """By-exam-municipality report over lenient Silver of the stored Bronze."""
    return by_exam_municipality(_lenient(spark, tables))


def gold_by_exam_municipality_strict(spark: SparkSession, tables: str) -> DataFrame:
    """By-exam-municipality report over strict Silver of the stored Bronze."""
    return by_exam_municipality(_strict(spark, tables))


def gold_by_state_and_school_type(spark: SparkSession, tables: str) -> DataFrame:
    """By-(state, school type) report over lenient Silver of the stored Bronze."""
    return by_state_and_school_type(_lenient(spark, tables))


def essay_distribution_by_state_query(spark: SparkSession, tables: str) -> DataFrame:
    """Per-state essay-band distribution over lenient Silver of the stored Bronze."""
    return essay_distribution_by_state(_lenient(spark, tables))


def threshold_share_by_state_query(spark: SparkSession, tables: str) -> DataFrame:
    """Per-state share of non-trainees above 700 in mathematics, over lenient Silver."""
    return threshold_share_by_state(_lenient(spark, tables))


def gold_by_state_policy_diff(spark: SparkSession, tables: str) -> DataFrame:
    """The by-state report under both policies, side by side."""
    return state_policy_diff(by_state(_lenient(spark, tables)), by_state(_strict(spark, tables)))


def attendance_by_state_query(spark: SparkSession, tables: str) -> DataFrame:
    """Per exam state and subject, attendance of non-trainees over lenient Silver of the stored Bronze."""
    return attendance_by_state(_lenient(spark, tables))


def composite_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every lenient Silver row's overall score: the five scores, missing as 0, over five."""
    silver = silver_lenient_rows(read_table(spark, tables, STORED_BRONZE), columns=spec.SCORE_COLUMNS)
    return silver.select("id", measures.composite_score().alias("composite_score"))


def essay_band_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Every lenient Silver row's essay band and the band's order number."""
    silver = silver_lenient_rows(read_table(spark, tables, STORED_BRONZE), columns=spec.SCORE_COLUMNS)
    band = measures.essay_band()
    return silver.select("id", band.alias("faixa_nota"), measures.band_ordinal(band).alias("ordem"))


def school_type_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled school-type codes present among non-trainees in strict Silver."""
    return school_type_dimension_rows(_strict(spark, tables))
