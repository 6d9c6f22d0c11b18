"""Studies of the candidates' results: score spread, ranks, background and single exam questions."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow import spec
from examflow.functions import cleaning, measures
from examflow.operators.projection import exclude_flagged, require_key
from examflow.operators.typing import lenient_rows
from examflow.plans.silver import silver_lenient_rows
from examflow.sources.tables import RAW_LINES, STORED_BRONZE, read_table

SUBJECTS = ("cn", "ch", "lc", "mt", "redacao")
BAND_POINTS = 50
QUESTIONS = 45
BACKGROUND = ("tp_escola", "q001", "q002", "q003", "q004", "q006")


def score_histogram(silver: DataFrame) -> DataFrame:
    """Per subject and 50-point band, the non-trainee scores in it and their share of the subject's."""
    scores = F.array(*[F.struct(F.lit(s).alias("materia"), F.col(f"nu_nota_{s}").alias("nota")) for s in SUBJECTS])
    each = exclude_flagged(silver).select(F.inline(scores)).where(F.col("nota").isNotNull())
    band = (F.floor(F.col("nota") / BAND_POINTS) * BAND_POINTS).cast("int")
    counted = each.groupBy("materia", band.alias("faixa_inicio")).agg(F.count("*").alias("total_participantes"))
    # The window runs over the bands of one subject.
    total = F.sum("total_participantes").over(Window.partitionBy("materia"))
    return counted.withColumn("percentual", measures.safe_percent(F.col("total_participantes"), total))


def income_performance(silver: DataFrame) -> DataFrame:
    """Mean overall score of non-trainees per family-income answer and school type."""
    kept = require_key(exclude_flagged(silver), "q006", "tp_escola")
    grouped = kept.groupBy("q006", "tp_escola").agg(F.count("*").alias("total_participantes"), measures.composite_mean().alias("media_geral"))
    return grouped.select("q006", "tp_escola", measures.school_label().alias("descricao_escola"), "total_participantes", "media_geral")


def score_ranks(silver: DataFrame) -> DataFrame:
    """Rank of every non-trainee by overall score, in the country and in the exam state, with the percentile.

    Ranks belong to scores, of which there are at most a few hundred thousand:
    they are worked out on the number of candidates per score, and the
    candidates then look theirs up.
    """
    kept = exclude_flagged(silver).select("id", F.col("sg_uf_prova").alias("sg_uf"), measures.composite_score().alias("nota_geral"))
    per_score = kept.groupBy("sg_uf", "nota_geral").agg(F.count("*").alias("rows"))
    above = lambda *keys: Window.partitionBy(*keys).orderBy(F.desc("nota_geral")).rowsBetween(Window.unboundedPreceding, -1)
    higher = lambda *keys: F.coalesce(F.sum("rows").over(above(*keys)), F.lit(0))
    national = per_score.groupBy("nota_geral").agg(F.sum("rows").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    national = national.select("nota_geral", (1 + higher()).alias("posicao_nacional"), measures.safe_percent(total - higher() - F.col("rows"), total).alias("percentil"))
    in_state = per_score.where("sg_uf is not null").select("sg_uf", "nota_geral", (1 + higher("sg_uf")).alias("posicao_uf"))
    ranked = kept.join(national, "nota_geral").join(in_state, ["sg_uf", "nota_geral"], "left")
    return ranked.select("id", "sg_uf", "nota_geral", "posicao_nacional", "posicao_uf", "percentil")


def _answer_sheets(raw: DataFrame) -> DataFrame:
    """The mathematics booklet, answers and score of every delivered line of a non-trainee with answers."""
    columns = {c.header: c for c in spec.COLUMNS}
    read = {h: F.when(~F.col(h).isin(*spec.MISSING_TOKENS), F.col(h)) for h in ("CO_PROVA_MT", "TX_RESPOSTAS_MT", "IN_TREINEIRO", "NU_NOTA_MT")}
    lines = raw.select(*[value.alias(h) for h, value in read.items()]).select(
        F.col("CO_PROVA_MT").alias("prova"),
        F.col("TX_RESPOSTAS_MT").alias("respostas"),
        cleaning.lenient_value(columns["IN_TREINEIRO"], "IN_TREINEIRO").alias("in_treineiro"),
        cleaning.lenient_value(columns["NU_NOTA_MT"], "NU_NOTA_MT").alias("nota"),
    )
    return require_key(exclude_flagged(lines), "prova", "respostas")


def answer_options(raw: DataFrame) -> DataFrame:
    """Per mathematics booklet, question and answer: non-trainees who gave it, their share and mean score."""
    kept = _answer_sheets(raw)
    answers = F.transform(F.sequence(F.lit(1), F.length("respostas")), lambda n: F.substring("respostas", n, F.lit(1)))
    each = kept.where(F.length("respostas") > 0).select("prova", "nota", F.posexplode(answers).alias("at", "resposta"))
    counted = each.groupBy("prova", (F.col("at") + 1).alias("questao"), "resposta").agg(
        F.count("*").alias("total_participantes"), measures.exact_mean("nota").alias("media_matematica")
    )
    asked = F.sum("total_participantes").over(Window.partitionBy("prova", "questao"))
    return counted.select("prova", "questao", "resposta", "total_participantes", measures.safe_percent(F.col("total_participantes"), asked).alias("percentual"), "media_matematica")


def booklet_agreement(raw: DataFrame) -> DataFrame:
    """Per mathematics booklet, how many answers equal the one that its best tenth gives most often.

    Blanks agree with nothing, and a question that the best leave blank has no
    expected answer.  Best are all whose score reaches that of the last of the
    best tenth of scored sheets.
    """
    sheets = _answer_sheets(raw)
    # Some hundred thousand scores a booklet at most.
    scores = sheets.where("nota IS NOT NULL").groupBy("prova", "nota").count()
    own = Window.partitionBy("prova")
    reached = F.sum("count").over(own.orderBy(F.desc("nota")).rowsBetween(Window.unboundedPreceding, 0))
    ranked = scores.select("prova", "nota", (10 * reached >= F.sum("count").over(own)).alias("tenth"))
    limits = ranked.where("tenth").groupBy("prova").agg(F.max("nota").alias("limite"))
    judged = sheets.join(limits, "prova", "left").select("prova", "respostas", F.coalesce(F.col("nota") >= F.col("limite"), F.lit(False)).alias("best"))

    answers = F.transform(F.sequence(F.lit(1), F.lit(QUESTIONS)), lambda n: F.substring("respostas", n, F.lit(1)))
    each = judged.select("prova", "best", F.posexplode(answers).alias("questao", "resposta")).where(~F.col("resposta").isin("", "."))
    given = each.groupBy("prova", "questao", "resposta").agg(F.count("*").alias("rows"), F.count_if("best").alias("best_rows"))
    first = F.min(F.struct(-F.col("best_rows"), F.col("resposta"), F.col("rows").alias("agree")))
    expected = given.where("best_rows > 0").groupBy("prova", "questao").agg(first["agree"].alias("agree"))
    agreed = expected.groupBy("prova").agg(F.sum("agree").alias("agree"))
    totals = sheets.groupBy("prova").agg(F.count("*").alias("total_participantes"))
    counted = totals.join(agreed, "prova", "left").withColumn("concordancias", F.coalesce("agree", F.lit(0)))
    share = measures.safe_percent(F.col("concordancias"), QUESTIONS * F.col("total_participantes"))
    return counted.select("prova", "total_participantes", "concordancias", share.alias("percentual_medio"))


def _background_effects(kept: DataFrame) -> dict[tuple[str, str | None], float]:
    """Least-squares effect of every background answer on the score; the constant is shared out among them.

    The normal equations need only how often two answers meet and the scores
    behind each answer, so Spark counts pairs and the driver solves a system of
    one row for each distinct answer.
    """
    answers = F.array(*[F.struct(F.lit(c).alias("question"), F.col(c).cast("string").alias("answer")) for c in BACKGROUND])
    profiles = kept.groupBy(*BACKGROUND).agg(F.count("*").alias("rows"), F.sum("score").alias("score"))
    pairs = profiles.select("rows", "score", answers.alias("answers")).select("rows", "score", "answers", F.explode("answers").alias("a"))
    met = pairs.select("rows", "score", "a", F.explode("answers").alias("b")).groupBy("a", "b").agg(F.sum("rows").alias("rows"), F.sum("score").alias("score"))
    found = met.collect()
    places = {key: i for i, key in enumerate(sorted({tuple(r.a) for r in found}, key=repr))}
    matrix, target = np.zeros((len(places), len(places))), np.zeros(len(places))
    for r in found:
        matrix[places[tuple(r.a)], places[tuple(r.b)]] = r.rows
        if r.a == r.b:
            target[places[tuple(r.a)]] = float(r.score)
    # Indicators of one question add up to the constant; the shortest solution predicts the same.
    effects = np.linalg.lstsq(matrix, target, rcond=1e-10)[0] if places else target
    return {key: float(effects[i]) for key, i in places.items()}


def performance_given_background(silver: DataFrame) -> DataFrame:
    """Per exam state, the mean overall score and the mean that the candidates' background predicts."""
    kept = require_key(exclude_flagged(silver), "sg_uf_prova").withColumn("score", measures.composite_score())
    effects = _background_effects(kept)

    def effect(question: str) -> Column:
        known = {answer: value for (q, answer), value in effects.items() if q == question}
        pairs = [F.lit(x) for answer, value in known.items() if answer is not None for x in (answer, value)]
        by_answer = F.create_map(*pairs)[F.col(question).cast("string")] if pairs else F.lit(None)
        return F.coalesce(F.when(F.col(question).isNull(), F.lit(known.get(None, 0.0))).otherwise(by_answer), F.lit(0.0))

    expected = reduce(lambda a, b: a + b, [effect(q) for q in BACKGROUND])
    return kept.groupBy(F.col("sg_uf_prova").alias("sg_uf")).agg(
        F.count("*").alias("total_participantes"),
        (F.sum("score").cast(T.DoubleType()) / F.count("*")).alias("media_observada"),
        F.avg(expected).alias("media_esperada"),
    )


# ---------------------------------------------------------------- queries ---


def _lenient(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    return lenient_rows(read_table(spark, tables, STORED_BRONZE), columns=("in_treineiro", *spec.SCORE_COLUMNS, *columns))


def score_histogram_by_subject(spark: SparkSession, tables: str) -> DataFrame:
    """How non-trainee scores spread over 50-point bands, per subject."""
    return score_histogram(_lenient(spark, tables))


def questionnaire_income_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Mean overall score per family-income answer and school type."""
    return income_performance(_lenient(spark, tables, "q006", "tp_escola"))


def candidate_score_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """National and state rank of every non-trainee by overall score."""
    silver = silver_lenient_rows(read_table(spark, tables, STORED_BRONZE), columns=("in_treineiro", "sg_uf_prova", *spec.SCORE_COLUMNS))
    return score_ranks(silver)


def answer_option_profile(spark: SparkSession, tables: str) -> DataFrame:
    """How often each answer to each mathematics question was given, and by how good candidates."""
    return answer_options(read_table(spark, tables, RAW_LINES))


def booklet_difficulty(spark: SparkSession, tables: str) -> DataFrame:
    """How hard each mathematics booklet was, by how often candidates agree with its best tenth."""
    return booklet_agreement(read_table(spark, tables, RAW_LINES))


def state_performance_given_background(spark: SparkSession, tables: str) -> DataFrame:
    """Each state's mean score beside the mean expected from its candidates' background."""
    return performance_given_background(_lenient(spark, tables, "sg_uf_prova", *BACKGROUND))
