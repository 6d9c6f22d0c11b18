"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from examflow.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, angles string"


def _expected(rows, anchor_step):
    usable = {}
    for vec_id, embedding, label, _ in rows:
        if vec_id is not None and label is not None and embedding is not None and None not in embedding and np.isfinite(embedding).all():
            usable[vec_id] = ([math.floor(256 * float(np.float32(x))) for x in embedding], label)
    out = set()
    for anchor, (vector, label) in usable.items():
        if anchor % anchor_step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other, strict=True)), i, own) for i, (other, own) in usable.items() if i != anchor and len(other) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [(s, i) for s, i, own in scored if own != label and 50 * -score <= 100 * -s <= 95 * -score]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fitting[:3], 1)}
    return out


def _mined(spark, rows, anchor_step):
    out = [tuple(r) for r in mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % anchor_step == 0).collect()]
    assert len(out) == len(set(out))
    return set(out)


@pytest.mark.parametrize("spread", [0.02, 0.3, 3.0])
def test_equals_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(mining, "BLOCK_ROWS", 150)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(int(100 * spread))
    centres = rng.standard_normal((12, 8))
    rows = []
    for i in range(900):
        vector = centres[rng.integers(12)] * rng.choice([0.1, 1, 4]) + spread * rng.standard_normal(8)
        rows.append((i, vector.tolist(), int(rng.integers(4)) if i % 3 else 0, "x"))
    rows += [(1000 + i, [1.0] * 8, i % 2, "x") for i in range(60)]
    expected = _expected(rows, 10)
    assert expected
    assert _mined(spark, rows, 10) == expected


def test_odd_vectors(spark):
    """Rows that take no part, zero vectors, other lengths, too few positives and negatives."""
    unit = [1.0, 0.0]
    rows = [(0, unit, 0, ""), (1, unit, 0, ""), (2, [0.6, 0.9], 1, ""), (3, [0.0, 0.0], 0, ""), (4, [0.0, 0.0], 1, ""), (5, [-1.0, 0.0], 0, "")]
    rows += [(None, unit, 1, ""), (6, unit, None, ""), (7, None, 1, ""), (8, [0.7, None], 1, ""), (9, [0.7, math.nan], 1, ""), (10, [math.inf, 0.0], 1, "")]
    rows += [(11, [0.7, 0.0, 0.0], 1, ""), (12, [], 1, ""), (13, [], 0, ""), (14, [0.0, 1.0], 2, ""), (15, [0.7, 0.0], 3, "")]
    assert _mined(spark, rows, 1) == _expected(rows, 1)
    assert _mined(spark, rows + rows[:3], 1) == _expected(rows, 1)
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_windows_leave_rows_out():
    """Bounds from stored angles exclude far rows and never a fitting one."""
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * np.concatenate([rng.standard_normal((300, 4)) * 0.05 + sign * np.eye(4)[0] for sign in (1, -1)]))
    norms = np.linalg.norm(vectors, axis=1)
    angles = np.arccos(vectors @ mining._directions(4) / norms[:, None])
    table = {"vec_id": np.arange(600), "label": np.zeros(600, int), "norm": norms, "vector": [v.tobytes() for v in vectors], "angles": [a.tobytes() for a in angles]}
    rows = mining._Rows(mining.pa.table(table))
    scores = vectors @ vectors[0]
    least = 0.9 * scores[0]
    reached = rows.within(angles[0], norms[0], least, np.inf)
    assert set(np.flatnonzero(scores >= least)) <= set(reached)
    assert len(reached) <= 300
