"""Jobs without reference SQL, checked against brute-force computations or exact values."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from examflow import spec
from examflow.operators.projection import MissingColumnsError
from examflow.plans import bronze, profiling, silver
from examflow.plans.silver import silver_lenient_rows
from examflow.sources.tables import read_table
from tests import reference_typing as ref


@pytest.fixture(scope="module")
def bronze_pdf(small):
    return pd.read_parquet(f"{small}/bronze_candidates.parquet")


def _lenient_frame(bronze_pdf):
    out = []
    for raw in bronze_pdf.to_dict("records"):
        values, reasons = ref.lenient_row(raw)
        if not reasons:
            out.append(values)
    return out


def test_quantiles_are_within_one_percent_of_rank(spark, small, bronze_pdf):
    got = {r.sg_uf: r for r in profiling.approx_score_quantiles_by_state(spark, small).collect()}
    scores = defaultdict(list)
    for v in _lenient_frame(bronze_pdf):
        if v["in_treineiro"] is False and v["sg_uf_prova"] is not None:
            scores[v["sg_uf_prova"]].append(v["nu_nota_mt"])
    for state, values in scores.items():
        present = sorted(x for x in values if x is not None)
        assert got[state].scores == len(present)
        for p, q in ((0.25, got[state].p25), (0.5, got[state].p50), (0.75, got[state].p75)):
            if not present:
                assert q is None
                continue
            target = math.ceil(p * len(present))
            ranks = [i + 1 for i, x in enumerate(present) if x == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(present)


def test_distinct_registrations_within_five_percent(spark, small, bronze_pdf):
    got = {r.sg_uf_prova: r for r in profiling.approx_distinct_registrations_by_state(spark, small).collect()}
    groups = defaultdict(set)
    rows = Counter()
    for raw in bronze_pdf.to_dict("records"):
        rows[raw["sg_uf_prova"]] += 1
        reg = raw["nu_inscricao"].strip(" ") if raw["nu_inscricao"] is not None else None
        if reg:
            groups[raw["sg_uf_prova"]].add(reg)
    assert set(got) == set(rows)
    for state, n in rows.items():
        assert got[state].rows == n
        assert abs(got[state].distinct_registrations - len(groups[state])) <= 0.05 * len(groups[state])


def test_heavy_hitters_are_exact(spark, small, bronze_pdf):
    got = {r.co_municipio_prova: r.share for r in profiling.approx_municipality_heavy_hitters(spark, small).collect()}
    codes = Counter(v.strip(" ") for v in bronze_pdf["co_municipio_prova"] if v is not None)
    total = len(bronze_pdf)
    expected = {c: n / total for c, n in codes.items() if n / total >= 0.01}
    assert set(got) == set(expected)
    assert all(abs(got[c] - expected[c]) < 1e-9 for c in got)


def _text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def test_policy_disagreements_match_value_by_value(spark, small, bronze_pdf):
    got = {(r.bronze_id, r.column_name): (r.raw_value, r.lenient_value, r.strict_value) for r in silver.silver_policy_disagreements(spark, small).collect()}
    expected = {}
    for raw in bronze_pdf.to_dict("records"):
        for c in spec.COLUMNS:
            try:
                lenient = _text(ref.lenient(c, raw[c.name]))
            except ref.Reject:
                lenient = "REJECT"
            try:
                strict = _text(ref.strict(c, raw[c.name]))
            except ValueError:
                strict = None
            if lenient != strict:
                expected[(raw["id"], c.name)] = (raw[c.name], lenient, strict)
    assert got == expected


def test_partitioned_store_round_trip(spark, small):
    stored = silver.silver_partitioned_store(spark, small)
    direct = silver_lenient_rows(read_table(spark, small, "bronze_candidates"))
    assert stored.drop("transformed_at").exceptAll(direct.drop("transformed_at")).count() == 0
    assert stored.count() == direct.count()
    assert stored.schema.simpleString() == direct.schema.simpleString()
    state = stored.where(F.col("sg_uf_prova") == "SP")
    assert state.count() == direct.where(F.col("sg_uf_prova") == "SP").count() > 0


def test_header_check_reports_then_fails(spark, small, tmp_path):
    assert all(r.present for r in bronze.raw_header_check(spark, small).collect())
    raw = read_table(spark, small, "exam_microdata").drop("TP_SEXO").withColumnRenamed("Q001", "q001")
    folder = tmp_path / "tables"
    raw.write.parquet(str(folder / "exam_microdata.parquet"))
    with pytest.raises(MissingColumnsError, match="TP_SEXO, Q001"):
        bronze.raw_header_check(spark, str(folder))


def test_failed_strict_refresh_keeps_the_first_load(spark, small):
    kept = silver.silver_failed_refresh_keeps_previous(spark, small)
    first = silver.strict_silver(read_table(spark, small, "bronze_candidates"))
    assert sorted(tuple(r) for r in kept.drop("transformed_at").collect()) == sorted(tuple(r) for r in first.drop("transformed_at").collect())


def test_bronze_matches_a_brute_force_load(spark, small):
    raw = pd.read_parquet(f"{small}/exam_microdata.parquet").sort_values(["source_archive", "line_number"])
    expected = []
    for i, row in enumerate(raw.to_dict("records"), start=1):
        expected.append((i, *[None if row[c.header] is None or row[c.header] in spec.MISSING_TOKENS else row[c.header] for c in spec.COLUMNS]))
    got = sorted(tuple(r) for r in bronze.bronze_ingest(spark, small).drop("ingested_at").collect())
    assert got == expected


def test_attendance_matches_a_brute_force_count(spark, small, bronze_pdf):
    from examflow.plans import gold

    got = {(r.sg_uf, r.subject): (r.absent, r.present, r.eliminated, r.other, r.total_participantes) for r in gold.attendance_by_state_query(spark, small).collect()}
    counts = defaultdict(Counter)
    for v in _lenient_frame(bronze_pdf):
        if v["in_treineiro"] is False and v["sg_uf_prova"] is not None:
            for subject in ("cn", "ch", "lc", "mt"):
                code = v[f"tp_presenca_{subject}"]
                counts[(v["sg_uf_prova"], subject)][{0: "absent", 1: "present", 2: "eliminated"}.get(code, "other")] += 1
    expected = {k: (c["absent"], c["present"], c["eliminated"], c["other"], sum(c.values())) for k, c in counts.items()}
    assert got == expected
