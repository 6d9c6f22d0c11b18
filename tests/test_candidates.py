"""Anonymous release, estimated scores and booklets against plain recounts."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from examflow.plans import candidates, insights, silver
from examflow.sources.tables import read_table


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(spark, tables):
    return silver.silver_lenient_rows(read_table(spark, tables, "bronze_candidates")).collect()


def _shared(rows, keys):
    """The rows whose values of `keys` five candidates share, and the others."""
    people = defaultdict(set)
    for r in rows:
        people[tuple(r[k] for k in keys)].add(r.nu_inscricao if r.nu_inscricao is not None else ("row", r.id))
    enough = [len(people[tuple(r[k] for k in keys)]) >= 5 for r in rows]
    return [r for r, e in zip(rows, enough, strict=True) if e], [r for r, e in zip(rows, enough, strict=True) if not e]


def test_release(spark, tables, rows):
    columns = (*candidates.GROUP, candidates.PLACE, *candidates.RELEASED)
    whole, rest = _shared(rows, columns[:5])
    coarse, _ = _shared(rest, candidates.GROUP)
    expected = Counter(tuple(r[c] for c in columns) for r in whole)
    expected += Counter(tuple(None if c == candidates.PLACE else r[c] for c in columns) for r in coarse)
    out = candidates.anonymous_release(spark, tables)
    assert out.columns == list(columns)
    assert Counter(map(tuple, out.collect())) == expected


def test_estimates(spark, tables, rows):
    kept = {r.id: r for r in rows if r.in_treineiro is False and r.nu_nota_ch is not None and r.nu_nota_lc is not None}
    out = {r.id: r for r in candidates.expected_math_score(spark, tables).collect()}
    assert {k: r.nu_nota_mt for k, r in out.items()} == {k: r.nu_nota_mt for k, r in kept.items()}
    assert all(np.isfinite(r.nota_estimada) for r in out.values())
    scored = [r for r in kept.values() if r.nu_nota_mt is not None]
    if len(scored) < 200:
        return
    known = np.array([[1, *[float(r[c] or 0) for c in candidates.FIRST_DAY]] for r in scored])
    scores = np.array([float(r.nu_nota_mt) for r in scored])
    fitted = known @ np.linalg.lstsq(known, scores, rcond=None)[0]
    error = lambda guess: np.sqrt(np.mean((guess - scores) ** 2))
    assert error(np.array([out[r.id].nota_estimada for r in scored])) <= 1.05 * error(fitted)


def test_own_score_has_no_part_in_an_estimate(spark):
    df = spark.range(400).select(
        "id",
        F.when(F.col("id") % 50 != 0, F.floor(F.col("id") / 2)).alias("nu_inscricao"),
        F.lit(False).alias("in_treineiro"),
        *[(300 + F.pmod(F.hash("id", F.lit(c)), F.lit(500))).cast("decimal(6,2)").alias(c) for c in ("nu_nota_mt", *candidates.FIRST_DAY)],
    )
    estimate = lambda d: {r.id: r.nota_estimada for r in candidates.estimate_mathematics(d).where("id IN (30, 31, 100)").collect()}
    other = df.withColumn("nu_nota_mt", F.when(F.col("id").isin(30, 31), F.lit(999).cast("decimal(6,2)")).otherwise(F.col("nu_nota_mt")))
    before, after = estimate(df), estimate(other)
    assert (before[30], before[31]) == (after[30], after[31])
    assert estimate(df.withColumn("nu_nota_mt", F.lit(None).cast("decimal(6,2)"))) == {30: 0.0, 31: 0.0, 100: 0.0}


def test_booklets(spark, tables):
    sheets = defaultdict(list)
    for r in insights._answer_sheets(read_table(spark, tables, "exam_microdata")).collect():
        sheets[r.prova].append(r)
    expected = {}
    for booklet, own in sheets.items():
        scores = sorted((r.nota for r in own if r.nota is not None), reverse=True)
        best = [r for r in own if scores and r.nota is not None and r.nota >= scores[-(-len(scores) // 10) - 1]]
        agree = 0
        for i in range(insights.QUESTIONS):
            given = Counter(r.respostas[i : i + 1] for r in best if r.respostas[i : i + 1] not in ("", "."))
            if given:
                right = min(given, key=lambda a: (-given[a], a))
                agree += sum(r.respostas[i : i + 1] == right for r in own)
        share = (Decimal(100 * agree) / (insights.QUESTIONS * len(own))).quantize(Decimal("0.01"), ROUND_HALF_UP)
        expected[booklet] = (len(own), agree, share)
    got = {r.prova: (r.total_participantes, r.concordancias, r.percentual_medio) for r in insights.booklet_difficulty(spark, tables).collect()}
    assert got == expected
