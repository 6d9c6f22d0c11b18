"""Packing: every item has a place of its own, sequences have no gaps and are few."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from examflow.llm import packing


def _check(places, lengths, capacity):
    """Each sequence is gapless from 0 and within the capacity; gives the number of sequences."""
    ends = defaultdict(list)
    for (sequence, offset), length in zip(places, lengths, strict=True):
        ends[sequence].append((offset, length))
    for parts in ends.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(ends)


def _first_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        for i, gap in enumerate(gaps):
            if gap >= length:
                gaps[i] -= length
                break
        else:
            gaps.append(capacity - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(25))
def test_plan_is_valid_and_tight(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 20, 100])
    lengths = [min(capacity, 1 + int(rng.expovariate(3 / capacity))) for _ in range(rng.randint(1, 800))]
    plan = packing.plan_sequences(np.bincount(lengths, minlength=capacity + 1), capacity)
    seen, numbers = Counter(), []
    for length in lengths:
        numbers.append(seen[length])
        seen[length] += 1
    places = list(zip(*plan.place(np.array(lengths), np.array(numbers)), strict=True))
    assert _check(places, lengths, capacity) <= _first_fit_decreasing(lengths, capacity) + 1


def test_two_items_replace_the_smallest():
    # 6 + 3 leaves 1; the 3 gives way to 2 + 2, which fill the sequence.
    plan = packing.plan_sequences(np.bincount([6, 3, 2, 2], minlength=11), 10)
    assert plan.place(np.array([6, 2, 2, 3]), np.array([0, 0, 1, 0]))[0].tolist() == [0, 0, 0, 1]


def test_rows_keep_their_columns(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ITEMS", 10)
    rows = [(i, None if i % 3 else "x", 1 + i % 9 if i < 300 else 4) for i in range(600)] + [(1, "x", 5)] * 40
    df = spark.createDataFrame(rows, "number long, offset string, size int").withColumnRenamed("offset", "group")
    out = packing.pack(df, "size", 10).collect()
    assert Counter((r.number, r.group, r.size) for r in out) == Counter(rows)
    assert _check([(r.sequence_id, r.offset) for r in out], [r.size for r in out], 10) <= _first_fit_decreasing([r[2] for r in rows], 10) + 1
    assert packing.pack(df.filter("false"), "size", 10).count() == 0


def test_items_of_one_length_are_spread_over_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        # The ids of many full pieces, as long texts give them, don't fit in one task.
        df = spark.range(800).selectExpr("id", "10 as size", "repeat('x', 40) as ids")
        tasks = Counter(r.task for r in packing.pack(df, "size", 10).selectExpr("ids", "spark_partition_id() as task").collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(tasks.values()) == 800
    assert max(tasks.values()) < 200


@pytest.mark.parametrize("length", [0, 11, None])
def test_lengths_that_fit_nowhere_fail(spark, length):
    with pytest.raises(PySparkException, match="not between"):
        packing.pack(spark.createDataFrame([(length,)], "size int"), "size", 10)
