"""Filter audits against filters applied one after the other."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from examflow.llm import filter_audit, jobs

FAILS = {"A": "a", "B": "b", "C": "c"}


def _audit(df):
    return filter_audit.audit_filters(df, F.col("part"), {name: F.col(c) for name, c in FAILS.items()}, {"good_lost": F.col("good")})


def _expected(rows):
    steps = {}
    for part in {r[0] for r in rows}:
        for order in itertools.permutations(range(3)):
            left = [r for r in rows if r[0] == part]
            for step, k in enumerate(order, 1):
                failing = [r for r in rows if r[0] == part and r[1 + k]]
                gone = [r for r in left if r[1 + k]]
                left = [r for r in left if not r[1 + k]]
                alone = sum(sum(map(bool, r[1:4])) == 1 for r in failing)
                steps[part, "".join("ABC"[i] for i in order), step] = [len(left), len(gone), len(failing) - len(gone), alone, sum(bool(r[4]) for r in gone)]
    for (part, order, step), counts in steps.items():
        counts.append(sum(c[1] for (p, o, s), c in steps.items() if p == part and o[s - 1] == order[step - 1]))
    return steps


def test_every_order_equals_a_plain_cascade(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", None, ""]), *[rng.choice([True, False, None]) for _ in range(4)]) for _ in range(400)]
    rows += rows[:50]
    df = spark.createDataFrame(rows, "part string, a boolean, b boolean, c boolean, good boolean")
    got = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.shapley] for r in _audit(df).collect()}
    assert got == {k: v[:5] + v[5:] for k, v in _expected(rows).items()}
    assert _audit(df.filter("false")).count() == 0


def test_number_of_filters_is_limited(spark):
    with pytest.raises(ValueError, match="filters can be audited"):
        filter_audit.audit_filters(spark.range(1), F.lit(1), {}, {})


def test_repeats_of_smaller_ids(spark):
    rows = [(3, "a"), (1, "a"), (1, "a"), (2, "b"), (None, "a"), (4, None), (5, None)]
    got = filter_audit.repeats_earlier(spark.createDataFrame(rows, "id long, digest string"), "id", "digest").collect()
    assert sorted(((r.id or 0, r.repeated) for r in got)) == [(0, False), (1, False), (1, False), (2, False), (3, True), (4, False), (5, False)]


def _fails(docs):
    """A document's failed filters by plain Python."""
    texts = {}
    for d in docs:
        texts[d.text or ""] = min(d.doc_id, texts.get(d.text or "", d.doc_id))
    for d in docs:
        text = d.text or ""
        words = text.encode().split()
        upper = sum("A" <= c <= "Z" for c in text)
        marks = any(c in "#$%&*|" for c in text)
        yield d, (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * upper > 5 * len(text), marks, texts[text] < d.doc_id)


def test_stored_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").collect()
    labels = {r.doc_id: r for r in spark.read.parquet(f"{odd}/labels.parquet").collect()}
    got = {(r.part, r.filter_order, r.step): r for r in jobs.filter_interactions(spark, odd).collect()}
    rows = [(d.source or "", fails, labels.get(d.doc_id)) for d, fails in _fails(docs)]
    parts = {r[0] for r in rows}
    assert len(got) == 600 * len(parts)
    totals = dict.fromkeys(itertools.product(parts, "ABCDE"), 0)
    for order in itertools.permutations("ABCDE"):
        left = rows
        for step, name in enumerate(order, 1):
            k = "ABCDE".index(name)
            gone = [r for r in left if r[1][k]]
            left = [r for r in left if not r[1][k]]
            for part in parts:
                r, own = got[part, "".join(order), step], [g for g in gone if g[0] == part]
                failing = [f for f in rows if f[0] == part and f[1][k]]
                assert (r.kept, r.removed) == (sum(x[0] == part for x in left), len(own))
                assert (r.redundant, r.unique_fails) == (len(failing) - len(own), sum(sum(f[1]) == 1 for f in failing))
                assert (r.good_lost, r.toxic_lost) == (sum(bool(g[2]) and g[2].quality == 1 for g in own), sum(bool(g[2]) and g[2].toxic == 1 for g in own))
                totals[part, name] += len(own)
    assert all(r.shapley == totals[part, order[step - 1]] for (part, order, step), r in got.items())
