"""Lenient and strict typing: dirty-value cases and a row-by-row comparison on the input tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from examflow import spec
from examflow.operators.typing import (
    lenient_kept_ids,
    lenient_rejects,
    lenient_rows,
    lenient_rows_with_rejects,
    lenient_typed,
    strict_blockers,
    strict_rows,
)
from examflow.plans.bronze import bronze_rows
from examflow.plans.silver import silver_lenient_rows
from examflow.sources.tables import read_table
from tests import reference_typing as ref

# Deliberately dirty values, made up for the test: (column, raw value, lenient
# result, strict result); "reject" sets the row aside, "error" fails the strict job.
DIRTY = [
    ("tp_faixa_etaria", " 7 ", 7, 7),
    ("tp_faixa_etaria", " ", None, None),
    ("tp_faixa_etaria", "3,9", 3, "error"),
    ("tp_faixa_etaria", "-3.9", -3, "error"),
    ("tp_faixa_etaria", "1e3", 1000, "error"),
    ("tp_faixa_etaria", "abc", None, "error"),
    ("tp_faixa_etaria", "1d", None, "error"),
    ("tp_faixa_etaria", "40000", "reject", "error"),
    ("tp_faixa_etaria", "inf", "reject", "error"),
    ("tp_faixa_etaria", "1_000", 1000, "error"),
    ("tp_faixa_etaria", "NAN", None, "error"),
    ("nu_nota_mt", "512,3", Decimal("512.30"), Decimal("512.30")),
    ("nu_nota_mt", "2.675", Decimal("2.68"), Decimal("2.68")),
    ("nu_nota_mt", "-2.675", Decimal("-2.68"), Decimal("-2.68")),
    ("nu_nota_mt", "1.234,5", None, "error"),
    ("nu_nota_mt", " None ", None, "error"),
    ("nu_nota_mt", "9999.995", "reject", "error"),
    ("nu_nota_mt", "9999.994", Decimal("9999.99"), Decimal("9999.99")),
    ("nu_nota_mt", "5O2.3", None, "error"),
    ("nu_nota_mt", "1e400", "reject", "error"),
    ("tp_ano_concluiu", "12", 1, 12),
    ("tp_ano_concluiu", "-1", "reject", -1),
    ("in_treineiro", " 1", True, True),
    ("in_treineiro", "false", False, None),
    ("in_treineiro", "N", False, None),
    ("in_treineiro", "10", True, None),
    ("in_treineiro", "S", "reject", None),
    ("in_treineiro", "2", "reject", None),
    ("tp_sexo", "Masculino", "M", "M"),
    ("tp_sexo", " nan", None, "n"),
    ("sg_uf_prova", "SPX", "SP", "SP"),
    ("sg_uf_prova", "S P", "S ", "S"),
    ("no_municipio_prova", "\tVila\t", "Vila", "\tVila\t"),
    ("q005", "12", "1", "1"),
    ("nu_inscricao", "210000000001", 210000000001, 210000000001),
    ("nu_inscricao", "99999999999999999999", "reject", "error"),
    ("co_municipio_prova", " 3550308 ", 3550308, 3550308),
]


def _bronze(spark, cases):
    """One Bronze row per case: the case's column holds its raw value, the others are NULL."""
    schema = "id bigint, " + ", ".join(f"{c} string" for c in spec.COLUMN_NAMES) + ", ingested_at timestamp_ntz"
    rows = []
    for i, (column, raw, *_rest) in enumerate(cases):
        rows.append((i, *[raw if c == column else None for c in spec.COLUMN_NAMES], None))
    return spark.createDataFrame(rows, schema)


def test_dirty_values(spark):
    bronze = _bronze(spark, DIRTY)
    kept = {r["bronze_id"]: r for r in lenient_rows(bronze).collect()}
    rejects = {r.bronze_id: (r.column_name, r.raw_value) for r in lenient_rejects(bronze).collect()}
    strict = {r["bronze_id"]: r for r in strict_rows(bronze, checked=False).collect()}
    blockers = {r.id: (r.column_name, r.raw_value) for r in strict_blockers(bronze).collect()}
    for i, (column, raw, lenient, strict_expected) in enumerate(DIRTY):
        case = (column, raw)
        if lenient == "reject":
            assert i not in kept and rejects[i] == case, case
        else:
            assert i not in rejects and kept[i][column] == lenient, case
        if strict_expected == "error":
            assert blockers[i] == case, case
        else:
            assert i not in blockers and strict[i][column] == strict_expected, case
        c = spec.BY_NAME[column]
        try:
            expected = ref.lenient(c, raw)
        except ref.Reject:
            expected = "reject"
        assert expected == lenient, case
        try:
            expected_strict = ref.strict(c, raw)
        except ValueError:
            expected_strict = "error"
        assert expected_strict == strict_expected, case


def test_strict_failure_names_the_column(spark):
    bronze = _bronze(spark, [("tp_faixa_etaria", "abc"), ("nu_nota_mt", "9999.995")])
    with pytest.raises(Exception, match="column (tp_faixa_etaria|nu_nota_mt)"):
        strict_rows(bronze).collect()


def _compare_lenient(bronze):
    typed = lenient_typed(bronze, raw=False).collect()
    raws = {r["id"]: r.asDict() for r in bronze.collect()}
    mismatches = []
    for row in typed:
        values, reasons = ref.lenient_row(raws[row["bronze_id"]])
        for c in spec.COLUMNS:
            got = row[c.name]
            why = row[f"_why_{c.name}"] if f"_why_{c.name}" in row else None
            if reasons.get(c.name) != why or (why is None and got != values[c.name]):
                mismatches.append((row["bronze_id"], c.name, raws[row["bronze_id"]][c.name], got, why, values[c.name], reasons.get(c.name)))
    return mismatches


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_lenient_matches_row_by_row_rules(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert _compare_lenient(read_table(spark, tables, "bronze_candidates")) == []


def test_lenient_matches_rules_on_delivered_lines(spark, small):
    assert _compare_lenient(bronze_rows(read_table(spark, small, "exam_microdata"))) == []


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_strict_matches_row_by_row_rules(spark, request, folder):
    tables = request.getfixturevalue(folder)
    bronze = read_table(spark, tables, "bronze_candidates")
    got = {r["bronze_id"]: r.asDict() for r in strict_rows(bronze).collect()}
    for raw in bronze.collect():
        expected = ref.strict_row(raw.asDict(), checked=True)
        assert {k: got[raw["id"]][k] for k in spec.COLUMN_NAMES} == expected


def test_strict_blockers_match_rules_on_delivered_lines(spark, small):
    bronze = bronze_rows(read_table(spark, small, "exam_microdata"))
    got = sorted((r.id, r.column_name) for r in strict_blockers(bronze).collect())
    expected = []
    for raw in bronze.collect():
        for c in spec.COLUMNS:
            try:
                ref.strict(c, raw[c.name])
            except ValueError:
                expected.append((raw["id"], c.name))
    assert got == sorted(expected)
    assert got, "the delivered lines hold values that block strict typing"


def test_rejected_ids_are_exactly_the_missing_rows(spark, small):
    bronze = read_table(spark, small, "bronze_candidates")
    kept = {r.bronze_id for r in lenient_rows(bronze).select("bronze_id").collect()}
    rejected = {r.bronze_id for r in lenient_rejects(bronze).select("bronze_id").collect()}
    all_ids = {r.id for r in bronze.select("id").collect()}
    assert kept.isdisjoint(rejected) and kept | rejected == all_ids


def test_typing_plan_has_no_shuffle(spark, small):
    bronze = spark.read.parquet(f"{small}/bronze_candidates.parquet")
    plan = lenient_rows(bronze)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert strict_rows(bronze).where(F.col("tp_sexo").isNotNull())._jdf.queryExecution().executedPlan().toString().count("Exchange") == 0


def test_single_column_expressions_match_the_table_typing(spark):
    from examflow.functions import cleaning

    bronze = _bronze(spark, DIRTY)
    staged = {r["bronze_id"]: r for r in lenient_typed(bronze).collect()}
    strict = {r["bronze_id"]: r for r in strict_rows(bronze, checked=False).collect()}
    exprs = []
    for column in sorted({case[0] for case in DIRTY}):
        c = spec.BY_NAME[column]
        reason = cleaning.lenient_reason(c)
        failure = cleaning.strict_failure(c)
        exprs += [
            cleaning.lenient_value(c).alias(f"v_{column}"),
            (reason if reason is not None else F.lit(None).cast("string")).alias(f"why_{column}"),
            cleaning.strict_value(c).alias(f"s_{column}"),
            (failure if failure is not None else F.lit(False)).alias(f"bad_{column}"),
        ]
    single = {r["id"]: r for r in bronze.select("id", *exprs).collect()}
    for i, (column, raw, *_rest) in enumerate(DIRTY):
        row = single[i]
        why = staged[i][f"_why_{column}"] if f"_why_{column}" in staged[i] else None
        assert row[f"why_{column}"] == why, (column, raw)
        if why is None:
            assert row[f"v_{column}"] == staged[i][column], (column, raw)
        if not row[f"bad_{column}"]:
            assert row[f"s_{column}"] == strict[i][column], (column, raw)


def _odd_bronze(spark):
    """Made-up rows: plain, all NULL, empty texts, two rejects in one row, and an id that comes twice."""
    plain = {name: "1" for name in spec.COLUMN_NAMES}
    rows = [
        (1, plain),
        (2, dict.fromkeys(plain)),
        (3, dict.fromkeys(plain, "")),
        (5, plain | {"tp_faixa_etaria": "40000", "nu_nota_mt": "inf"}),
        (9, plain),
        (9, plain | {"nu_nota_mt": "9999.995"}),
    ]
    schema = "id bigint, " + ", ".join(f"{name} string" for name in spec.COLUMN_NAMES)
    return spark.createDataFrame([(i, *[row[name] for name in spec.COLUMN_NAMES]) for i, row in rows], schema)


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_reject_entries_are_built_only_for_rows_with_a_reject(spark):
    bronze = _odd_bronze(spark)
    typed = lenient_rows_with_rejects(bronze)
    assert "CASE WHEN" in _optimized(typed.select("rejects")).split("filter(")[0]
    assert sorted((r.bronze_id, len(r.rejects)) for r in typed.collect()) == [(1, 0), (2, 0), (3, 0), (5, 2), (9, 0), (9, 1)]
    entries = typed.select("bronze_id", F.inline("rejects"))
    assert sorted(map(tuple, entries.collect())) == sorted(map(tuple, lenient_rejects(bronze).collect()))


def test_stored_ids_of_kept_rows_spare_typing_again(spark, tmp_path):
    bronze = _odd_bronze(spark)
    lenient_kept_ids(bronze).write.parquet(str(tmp_path / "kept"))
    numbered = silver_lenient_rows(bronze, kept_ids=spark.read.parquet(str(tmp_path / "kept")))
    assert _optimized(numbered).count("Generate inline") == 1
    assert [(r.id, r.bronze_id) for r in numbered.orderBy("id").collect()] == [(1, 1), (2, 2), (3, 3), (4, 9)]
    assert numbered.drop("transformed_at").exceptAll(silver_lenient_rows(bronze).drop("transformed_at")).isEmpty()
