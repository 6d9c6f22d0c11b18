"""Score studies against plain recounts of lenient Silver."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from examflow.plans import gold, insights, silver
from examflow.sources.tables import read_table

CENT = Decimal("0.01")


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def kept(spark, tables):
    rows = silver.silver_lenient_rows(read_table(spark, tables, "bronze_candidates")).where("not in_treineiro").collect()
    return [(r, sum((r[f"nu_nota_{s}"] or Decimal(0) for s in insights.SUBJECTS), Decimal(0)) / 5) for r in rows]


def percent(part, whole):
    return (Decimal(100) * part / whole).quantize(CENT, ROUND_HALF_UP)


def test_histogram(spark, tables, kept):
    bands = Counter((s, int(r[f"nu_nota_{s}"] // 50 * 50)) for r, _ in kept for s in insights.SUBJECTS if r[f"nu_nota_{s}"] is not None)
    total = Counter()
    for (subject, _), n in bands.items():
        total[subject] += n
    got = {(r.materia, r.faixa_inicio): (r.total_participantes, r.percentual) for r in insights.score_histogram_by_subject(spark, tables).collect()}
    assert got == {k: (n, percent(n, total[k[0]])) for k, n in bands.items()}


def test_income(spark, tables, kept):
    groups = defaultdict(list)
    for r, score in kept:
        if r.q006 is not None and r.tp_escola is not None:
            groups[r.q006, r.tp_escola].append(score)
    got = {(r.q006, r.tp_escola): (r.total_participantes, r.media_geral) for r in insights.questionnaire_income_performance(spark, tables).collect()}
    assert got == {k: (len(v), (sum(v) / len(v)).quantize(CENT, ROUND_HALF_UP)) for k, v in groups.items()}


def test_ranks(spark, tables, kept):
    scores = [score for _, score in kept]
    got = {r.id: r for r in insights.candidate_score_ranks(spark, tables).collect()}
    assert len(got) == len(kept)
    for r, score in kept[:: max(1, len(kept) // 200)]:
        assert got[r.id].nota_geral == score
        assert got[r.id].posicao_nacional == 1 + sum(s > score for s in scores)
        state = None if r.sg_uf_prova is None else 1 + sum(s > score for o, s in kept if o.sg_uf_prova == r.sg_uf_prova)
        assert got[r.id].posicao_uf == state
        assert got[r.id].percentil == percent(sum(s < score for s in scores), len(scores))


def test_background(spark, tables, kept):
    rows = [(r, float(score)) for r, score in kept if r.sg_uf_prova is not None]
    answers = sorted({(q, r[q]) for r, _ in rows for q in insights.BACKGROUND}, key=repr)
    place = {a: i + 1 for i, a in enumerate(answers)}
    matrix = np.zeros((len(rows), len(answers) + 1))
    matrix[:, 0] = 1
    for i, (r, _) in enumerate(rows):
        for q in insights.BACKGROUND:
            matrix[i, place[q, r[q]]] = 1
    target = np.array([score for _, score in rows])
    predicted = matrix @ np.linalg.lstsq(matrix, target, rcond=None)[0]
    states = np.array([r.sg_uf_prova for r, _ in rows])
    for r in insights.state_performance_given_background(spark, tables).collect():
        own = states == r.sg_uf
        assert r.total_participantes == own.sum()
        assert r.media_observada == pytest.approx(target[own].mean())
        assert r.media_esperada == pytest.approx(predicted[own].mean(), rel=1e-6)


def test_answers(spark, tables):
    raw = read_table(spark, tables, "exam_microdata").collect()
    missing = {None, "", "NA", "nan", "NULL", "N/A", "#N/A"}
    counted, asked = Counter(), Counter()
    for r in raw:
        if r.CO_PROVA_MT in missing or r.TX_RESPOSTAS_MT in missing or r.IN_TREINEIRO in missing or r.IN_TREINEIRO.strip()[:1] not in tuple("0fFnN"):
            continue
        for i, answer in enumerate(r.TX_RESPOSTAS_MT, start=1):
            counted[r.CO_PROVA_MT, i, answer] += 1
            asked[r.CO_PROVA_MT, i] += 1
    got = {(r.prova, r.questao, r.resposta): (r.total_participantes, r.percentual) for r in insights.answer_option_profile(spark, tables).collect()}
    assert got == {k: (n, percent(n, asked[k[:2]])) for k, n in counted.items()}


def test_page_is_a_range_of_silver(spark, tables):
    whole = silver.silver_lenient_rows(read_table(spark, tables, "bronze_candidates")).drop("transformed_at")
    page = [tuple(r) for r in silver.silver_ordered_page(spark, tables, offset=37, limit=50).drop("transformed_at").collect()]
    assert page == [tuple(r) for r in whole.orderBy("id").offset(37).limit(50).collect()]
    assert gold.composite_scores(spark, tables).count() == whole.count()
