"""Property checks: random text through both typing policies, and invariants of the layers."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from examflow import spec
from examflow.operators.row_ids import dense_row_id
from examflow.operators.typing import lenient_rejects, lenient_typed, strict_blockers, strict_rows
from examflow.plans import gold
from examflow.sources.tables import read_table
from tests import reference_typing as ref

# Random values made up for the test: numbers with padding, words and arbitrary text.
SPACES = [" ", "\t", " ", " ", "\x1c", "　", "\n"]
number_text = st.from_regex(r"\A[+-]?([0-9]{1,6}(_[0-9]{1,3})?)?([.,][0-9]{0,4})?([eE][+-]?[0-9]{1,3})?\Z", fullmatch=True)
words = st.sampled_from(["inf", "-Infinity", "nan", "NaN", "None", "nan ", "1d", "0x1F", "1__0", "_1", "١٢", "abc", "", "S", "t", "Y", "o"])
padded = st.builds(lambda a, v, b: a + v + b, st.sampled_from(["", *SPACES]), st.one_of(number_text, words), st.sampled_from(["", *SPACES]))
values = st.lists(st.one_of(padded, st.text(max_size=6), st.none()), min_size=1, max_size=40)

COLUMNS = [spec.BY_NAME[n] for n in ("tp_faixa_etaria", "nu_inscricao", "co_municipio_prova", "nu_nota_mt", "tp_escola", "in_treineiro", "sg_uf_prova", "q005")]


def _frame(spark, raws):
    schema = "id bigint, " + ", ".join(f"{c} string" for c in spec.COLUMN_NAMES) + ", ingested_at timestamp_ntz"
    rows = []
    for i, raw in enumerate(raws):
        rows.append((i, *[raw if c in {x.name for x in COLUMNS} else None for c in spec.COLUMN_NAMES], None))
    return spark.createDataFrame(rows, schema)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(raws=values)
def test_random_text_follows_both_policies(spark, raws):
    bronze = _frame(spark, raws)
    typed = {r["bronze_id"]: r for r in lenient_typed(bronze).collect()}
    strict = {r["bronze_id"]: r for r in strict_rows(bronze, checked=False).collect()}
    blocked = {(r.id, r.column_name) for r in strict_blockers(bronze).collect()}
    rejected = {(r.bronze_id, r.column_name, r.reason) for r in lenient_rejects(bronze).collect()}
    for i, raw in enumerate(raws):
        for c in COLUMNS:
            try:
                expected, reason = ref.lenient(c, raw), None
            except ref.Reject as r:
                expected, reason = None, r.reason
            got_reason = typed[i][f"_why_{c.name}"] if c.lenient != spec.TEXT else None
            assert got_reason == reason, (c.name, raw)
            assert ((i, c.name, reason) in rejected) == (reason is not None), (c.name, raw)
            if reason is None:
                assert typed[i][c.name] == expected, (c.name, raw)
            try:
                expected_strict, fails = ref.strict(c, raw), False
            except ValueError:
                expected_strict, fails = None, True
            assert ((i, c.name) in blocked) == fails, (c.name, raw)
            if not fails:
                assert strict[i][c.name] == expected_strict, (c.name, raw)


def test_policies_agree_on_clean_input(spark, small):
    # Clean input: every value trimmed, single-digit codes, plain numbers, flags 0/1.
    bronze = read_table(spark, small, "bronze_candidates")
    clean = bronze.select(
        "id",
        *[
            F.when(F.lit(c.lenient == spec.FIRST_CHAR), F.substring(F.trim(c.name), 1, 1))
            .when(F.lit(c.lenient in (spec.NUMBER, spec.SCORE)), F.regexp_replace(F.trim(c.name), ",", "."))
            .otherwise(F.trim(c.name))
            .alias(c.name)
            for c in spec.COLUMNS
        ],
        "ingested_at",
    ).where(F.col("in_treineiro").isin("0", "1"))
    lenient = lenient_typed(clean).select("bronze_id", *spec.COLUMN_NAMES)
    strict = strict_rows(clean, checked=False)
    text_cols = [c.name for c in spec.COLUMNS if c.lenient == spec.TEXT and c.size == 100]
    assert lenient.drop(*text_cols).exceptAll(strict.drop(*text_cols)).count() == 0


def test_band_counts_add_up_to_non_trainees(spark, small):
    silver = lenient_typed(read_table(spark, small, "bronze_candidates")).select(*spec.COLUMN_NAMES)
    bands = gold.essay_distribution(silver).agg(F.sum("total_participantes")).first()[0]
    assert bands == silver.where(F.col("in_treineiro") == F.lit(False)).count()


def test_repartitioning_changes_nothing(spark, small):
    lines = read_table(spark, small, "exam_microdata").select("source_archive", "line_number")
    a = sorted(tuple(r) for r in dense_row_id(lines, ["source_archive"], "line_number").collect())
    b = sorted(tuple(r) for r in dense_row_id(lines.repartition(13), ["source_archive"], "line_number", bucket_rows=500).collect())
    assert a == b
    silver = lenient_typed(read_table(spark, small, "bronze_candidates")).select(*spec.COLUMN_NAMES)
    r1 = sorted(tuple(r)[:8] for r in gold.by_state(silver).collect())
    r2 = sorted(tuple(r)[:8] for r in gold.by_state(silver.repartition(11)).collect())
    assert r1 == r2
