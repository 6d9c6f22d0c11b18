"""Near-duplicate vectors against a comparison of all pairs, and components against a plain search."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from examflow.llm import embeddings
from examflow.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def _roots(nodes, pairs):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(4)
    pairs = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(150)]
    pairs += [(i, i + 1) for i in range(1000, 1060)] + [(5000 + i, 4999) for i in range(1, 300)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    want = _roots({n for p in pairs for n in p}, pairs)
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    assert got == {n: want[n] for n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _compare(spark, rows):
    got = {r.vec_id: r for r in embeddings.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    usable = [(r[0], np.array(r[1], np.float32).astype(float), r[2]) for r in rows if r[2] is not None and r[1] and None not in r[1]]
    usable = [(i, v / math.sqrt(v @ v), label) for i, v, label in usable if np.isfinite(v).all() and v.any()]
    pairs = [(a[0], b[0]) for k, a in enumerate(usable) for b in usable[:k] if a[2] == b[2] and len(a[1]) == len(b[1]) and a[1] @ b[1] >= 0.98]
    roots = _roots([r[0] for r in rows], pairs)
    assert set(got) == set(roots)
    return got, pairs, roots


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 20)
    rng = np.random.default_rng(8)
    rows = []
    for group in range(60):
        centre = rng.standard_normal(16)
        for _ in range(150 if group == 0 else rng.integers(1, 5)):
            rows.append((len(rows), (centre + 0.08 * rng.standard_normal(16)).tolist(), int(group % 3), "x"))
    got, pairs, roots = _compare(spark, rows)
    assert {i: r.component_id for i, r in got.items()} == roots
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in p for p in pairs) for i in roots}
    assert all(r.kept == (roots[i] == i) for i, r in got.items())


def test_labels_are_never_mixed(spark):
    rng = np.random.default_rng(3)
    rows = [(i, ([1.0] * 8 + 0.01 * rng.standard_normal(8)).tolist(), int(label), "") for i, label in enumerate(rng.choice([-2, -1, 0, 2**31 - 1], 80))]
    got, pairs, roots = _compare(spark, rows)
    assert {i: r.component_id for i, r in got.items()} == roots
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in p for p in pairs) for i in roots}


def test_vectors_that_link_to_a_common_one_only(spark):
    rng = np.random.default_rng(9)
    centre = np.eye(64)[0]
    aside = rng.standard_normal((1500, 64)) * (centre == 0)
    around = 0.984 * centre + math.sqrt(1 - 0.984**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    vectors = [*around, *[centre] * 100]
    got, pairs, roots = _compare(spark, [(i, v.tolist(), 0, "") for i, v in enumerate(vectors)])
    links = np.bincount(np.array(pairs).ravel(), minlength=len(vectors))
    assert set(roots.values()) == {0}
    assert {i: r.component_id for i, r in got.items()} == roots
    assert {i: r.n_links for i, r in got.items()} == dict(enumerate(links))


@pytest.mark.parametrize("bad", [None, [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf], []])
def test_unusable_vectors_link_with_nothing(spark, bad):
    rows = [(1, bad, 0, ""), (2, bad, 0, ""), (3, [1.0, 0.0], 0, ""), (4, [2.0, 0.0], 0, ""), (5, [1.0, 0.0], None, ""), (6, [1.0, 0.0, 0.0], 0, ""), (7, [1e-30, 0.0], 0, "")]
    got, _, _ = _compare(spark, rows)
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == {1: (0, 1), 2: (0, 2), 3: (2, 3), 4: (2, 3), 5: (0, 5), 6: (0, 6), 7: (2, 3)}


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 0, ""), (1, [1.0, 0.0], 0, ""), (2, [1.0, 0.0], 0, "")], SCHEMA)
    assert sorted(map(tuple, embeddings.link_vectors(df).collect())) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert embeddings.link_vectors(df.filter("false")).count() == 0
