"""State repairs, journeys, best results and lookups against plain recounts of lenient Silver."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from examflow import spec
from examflow.operators.typing import lenient_typed
from examflow.plans import places, silver
from examflow.sinks.layers import LayerStore
from examflow.sinks.lookups import file_ranges, rows_between, write_value_lookup
from examflow.sources.tables import read_table


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(spark, tables):
    return silver.silver_lenient_rows(read_table(spark, tables, "bronze_candidates")).collect()


def test_state_repair(spark, tables, rows):
    counts = defaultdict(Counter)
    for r in rows:
        if r.co_uf_prova is not None and r.sg_uf_prova is not None:
            counts[r.co_uf_prova][r.sg_uf_prova] += 1
    right = {code: min(found, key=lambda s: (-found[s], s)) for code, found in counts.items()}
    expected = sorted((r.id, r.co_uf_prova, r.sg_uf_prova or "", right[r.co_uf_prova]) for r in rows if r.co_uf_prova in right and r.sg_uf_prova != right[r.co_uf_prova])
    out = places.exam_state_repair(spark, tables).collect()
    assert sorted((r.id, r.co_uf_prova, r.sg_uf_prova or "", r.sg_uf_corrigida) for r in out) == expected


def test_repairing_again_changes_nothing(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "tables"))
    data = [(1, 35, "SP", "a"), (2, 35, "SP", None), (3, 35, "sp", "c"), (4, 35, None, "d"), (5, None, "x", "e"), (6, 11, None, "f"), (7, 12, "b", "g"), (8, 12, "B", "h")]
    df = spark.createDataFrame(data, "id long, co_uf_prova smallint, sg_uf_prova string, other string")
    assert sorted(r.id for r in places.repair_states(store, df).collect()) == [3, 4, 7]
    repaired = store.read(places.REPAIRED_TABLE)
    assert repaired.columns == df.columns
    assert [tuple(r) for r in repaired.orderBy("id").select("id", "other").collect()] == [(r[0], r[3]) for r in data]
    assert places.repair_states(LayerStore(spark, str(tmp_path / "again")), repaired).count() == 0


def test_travel(spark, tables, rows):
    groups = defaultdict(list)
    for r in rows:
        known = None not in (r.co_municipio_esc, r.co_municipio_prova, r.sg_uf_esc, r.sg_uf_prova)
        if r.in_treineiro is False and known and r.co_municipio_esc != r.co_municipio_prova:
            groups[r.sg_uf_esc, r.sg_uf_prova].append(sum((r[c] or Decimal(0) for c in spec.SCORE_COLUMNS), Decimal(0)) / 5)
    got = {(r.sg_uf_esc, r.sg_uf_prova): (r.total_participantes, r.media_geral) for r in places.exam_travel_by_state(spark, tables).collect()}
    assert got == {k: (len(v), (sum(v) / len(v)).quantize(Decimal("0.01"), ROUND_HALF_UP)) for k, v in groups.items()}


def test_rows_behind_best_results(spark, tables, rows):
    bronze = read_table(spark, tables, "bronze_candidates")
    delivered = lenient_typed(bronze.withColumn("text", F.col("nu_nota_mt")), keep=["text"]).select("bronze_id", "nu_inscricao", "text").collect()
    by_state, best = defaultdict(list), {}
    for r in rows:
        if r.in_treineiro is False and r.sg_uf_prova is not None and r.nu_nota_mt is not None:
            by_state[r.sg_uf_prova].append(r)
    for state, own in by_state.items():
        scores = sorted((r.nu_nota_mt for r in own), reverse=True)
        for r in own:
            if r.nu_nota_mt >= scores[min(10, len(scores)) - 1] and r.nu_inscricao is not None:
                best[state, r.nu_inscricao] = max(r.nu_nota_mt, best.get((state, r.nu_inscricao), r.nu_nota_mt))
    of_candidate = defaultdict(list)
    for r in delivered:
        of_candidate[r.nu_inscricao].append(r)
    expected = [(state, r.bronze_id, number, score, r.text) for (state, number), score in best.items() for r in of_candidate[number]]
    assert sorted(map(repr, map(tuple, places.top_score_audit(spark, tables).collect()))) == sorted(map(repr, expected))


def test_page_opens_only_its_files(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(1, 1001, numPartitions=10).withColumn("payload", F.col("id") * 2).write.parquet(path)
    table = spark.read.parquet(path)
    page = rows_between(table, file_ranges(table), 195, 204)
    assert sorted(r.payload for r in page.collect()) == [2 * k for k in range(195, 205)]
    assert len(page.inputFiles()) == 2
    assert rows_between(table, file_ranges(table), 2000, 2010).count() == 0


def test_stored_page(spark, tiny, tmp_path):
    store = LayerStore(spark, str(tmp_path / "tables"))
    silver.write_silver_lenient(store, read_table(spark, tiny, "bronze_candidates"))
    silver.index_silver_files(store)
    whole = store.read(silver.SILVER_TABLE).orderBy("id")
    assert silver.stored_page(store, 20, 30).collect() == whole.offset(20).limit(30).collect()


def test_value_lookup_reads_few_folders(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "tables"))
    df = spark.range(3000).select((F.col("id") % 500).alias("number"), "id", F.lit("t").alias("text"))
    df = df.unionByName(spark.createDataFrame([(None, 1, "n")], df.schema))
    lookup = write_value_lookup(store, "by_number", df, "number", ["id", "text"], row_count=200_000_000)
    found = lookup.find(spark.createDataFrame([(7, "a"), (7, "b"), (None, "c"), (900, "d")], "number long, asked string"))
    assert sorted((r.id, r.asked) for r in found.collect()) == sorted((k, a) for k in range(7, 3000, 500) for a in "ab")
    scan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[folder#\d+ IN \(\d+,\d+\)\]", scan)
