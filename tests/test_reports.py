"""Reports on hand-written Silver rows with known answers, and the exact-rounding case."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from examflow.plans import gold

SCHEMA = (
    "sg_uf_prova string, tp_faixa_etaria smallint, tp_escola smallint, in_treineiro boolean, co_municipio_prova int, "
    "nu_nota_cn decimal(6,2), nu_nota_ch decimal(6,2), nu_nota_lc decimal(6,2), nu_nota_mt decimal(6,2), nu_nota_redacao decimal(6,2)"
)
N = None
# Candidate rows made up for the test: state, age band, school type, trainee,
# municipality, cn, ch, lc, mt, essay -- and what each row exercises.
GOLDEN = [
    ("SP", 3, 2, False, 1, D("500"), D("600"), D("550"), D("700"), D("800")),  # 700 is not above 700
    ("SP", 3, 3, False, 1, D("650.5"), D("700"), D("620"), D("700.01"), D("1000")),  # half-cent tie; top band
    ("SP", 2, 2, False, 1, N, N, N, N, N),  # absentee
    ("RJ", 10, 1, False, 2, N, D("480"), D("510"), N, D("0")),  # partial scores; zero band
    ("RJ", 21, 4, False, 2, D("400"), D("410"), D("420"), D("430"), D("199.99")),  # unknown codes
    ("RJ", 2, 2, True, 2, D("900"), D("900"), D("900"), D("900"), D("980")),  # trainee, left out
    ("BA", 2, 2, N, 3, D("800"), D("800"), D("800"), D("800"), D("960")),  # NULL flag, left out
    (N, 3, 3, False, 3, D("600"), D("600"), D("600"), D("750"), D("200")),  # left out of the by-state report only
    ("BA", N, N, False, 3, D("450"), D("450"), D("450"), D("450"), D("400")),  # left out of age and school reports
    ("BA", 10, 2, False, 3, D("450.01"), D("460"), D("470"), D("480"), D("600")),  # band edge
    ("AC", 1, 1, False, 4, N, N, N, N, N),  # all-NULL group
]


@pytest.fixture(scope="module")
def silver(spark):
    return spark.createDataFrame(GOLDEN, SCHEMA)


def _d(x):
    return None if x is None else D(x)


def test_by_state(silver):
    got = [tuple(r)[:8] for r in gold.by_state(silver).collect()]
    expected = [
        ("BA", 2, "465.00", "450.01", "455.00", "460.00", "500.00", "466.00"),
        ("SP", 3, "700.01", "575.25", "650.00", "585.00", "900.00", "454.70"),
        ("RJ", 2, "430.00", "400.00", "445.00", "465.00", "100.00", "285.00"),
        ("AC", 1, None, None, None, None, None, "0.00"),
    ]
    assert got == [(s, n, *[_d(v) for v in rest]) for s, n, *rest in expected]


def test_by_age_band(silver):
    got = [tuple(r)[:6] for r in gold.by_age_band(silver).collect()]
    expected = [
        (1, "Menor de 17 anos", 1, None, None, "0.00"),
        (2, "17 anos", 1, None, None, "0.00"),
        (3, "18 anos", 3, "716.67", "666.67", "638.03"),
        (10, "25 anos ou mais", 2, "480.00", "300.00", "345.00"),
        (21, "Desconhecida", 1, "430.00", "199.99", "372.00"),
    ]
    assert got == [(c, l, n, _d(a), _d(b), _d(g)) for c, l, n, a, b, g in expected]


@pytest.mark.parametrize("builder", [gold.by_school_type, gold.by_school_type_joined])
def test_by_school_type(silver, builder):
    got = [tuple(r)[:7] for r in builder(silver).collect()]
    expected = [
        (1, "Não respondeu", 2, None, "0.00", "99.00", "0.00"),
        (2, "Pública", 3, "590.00", "700.00", "374.00", "0.00"),
        (3, "Privada", 2, "725.01", "600.00", "642.05", "100.00"),
        (4, "Desconhecido", 1, "430.00", "199.99", "372.00", "0.00"),
    ]
    assert got == [(c, l, n, _d(a), _d(b), _d(g), _d(p)) for c, l, n, a, b, g, p in expected]


def test_essay_distribution(silver):
    got = [tuple(r)[:4] for r in gold.essay_distribution(silver).collect()]
    assert [g[1] for g in got] == list(range(8))
    assert [g[2] for g in got] == [2, 1, 1, 1, 1, 1, 1, 1]
    assert [g[3] for g in got] == [D("22.22")] + [D("11.11")] * 7
    assert got[0][0] == "0 - Ausente/Nulo" and got[7][0] == "7 - Nota 1000"


def test_school_dimension_keeps_every_row_once(silver):
    dim = gold.school_type_dimension_rows(silver)
    assert dim.count() == dim.select("tp_escola").distinct().count() == 4


def test_mean_rounds_exactly_at_the_half_cent(spark):
    # 10,000 scores of 500.01 and 10,001 of 500.00: the true mean 500.0049997... rounds to 500.00
    rows = spark.range(20001).select(
        F.lit("SP").alias("sg_uf_prova"),
        F.lit(False).alias("in_treineiro"),
        *[F.lit(None).cast("decimal(6,2)").alias(c) for c in ("nu_nota_cn", "nu_nota_ch", "nu_nota_lc", "nu_nota_redacao")],
        F.when(F.col("id") < 10000, F.lit(D("500.01"))).otherwise(F.lit(D("500.00"))).cast("decimal(6,2)").alias("nu_nota_mt"),
    )
    report = gold.by_state(rows).collect()[0]
    assert report.media_matematica == D("500.00")
    assert report.media_geral == D("100.00")
    avg_rounded = rows.agg(F.round(F.avg("nu_nota_mt"), 2)).first()[0]
    assert avg_rounded == D("500.01"), "Spark's avg loses the digits that decide this rounding"


def test_threshold_share_and_state_bands(silver):
    share = {r.sg_uf: (r.total_participantes, r.acima_700, r.perc_nota_acima_700) for r in gold.threshold_share_by_state(silver).collect()}
    assert share["SP"] == (3, 1, D("33.33"))
    bands = gold.essay_distribution_by_state(silver).where("sg_uf = 'RJ'").orderBy("ordem").collect()
    assert [(b.ordem, b.total_participantes, b.percentual) for b in bands] == [(1, 1, D("50.00")), (2, 1, D("50.00"))]


def test_empty_input_gives_empty_reports(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for builder in (gold.by_state, gold.by_age_band, gold.by_school_type, gold.essay_distribution):
        assert builder(empty).count() == 0


@pytest.mark.parametrize("strict", [False, True])
def test_one_pass_reports_equal_the_separate_ones(silver, strict):
    together = gold.reports_in_one_pass(silver, strict=strict)
    separate = {
        gold.BY_STATE: gold.by_state(silver),
        gold.BY_SCHOOL_TYPE: gold.by_school_type(silver),
        gold.ESSAY_DISTRIBUTION: gold.essay_distribution(silver),
    }
    if not strict:
        separate[gold.BY_AGE_BAND] = gold.by_age_band(silver)
    assert set(together) == set(separate)
    for name, report in separate.items():
        assert [tuple(r)[:-1] for r in together[name].collect()] == [tuple(r)[:-1] for r in report.collect()], name
