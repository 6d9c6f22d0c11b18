"""Toxicity classifier: accuracy on texts it has not seen, n-grams of long texts, odd inputs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from examflow.llm import toxicity


def _texts(n, seed):
    """Made-up texts; every fourth holds an invented insult with an ending of its own."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "ne", "ti", "ro", "su", "lem"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(5, 80))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = "grumpf" + word()
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    df = spark.createDataFrame(_texts(600, 1), "doc_id long, text string, toxic int")
    return toxicity.fit(df.select("doc_id", "text"), df.select("doc_id", "toxic"))


def test_accuracy_on_new_texts(spark, model):
    df = spark.createDataFrame(_texts(400, 2), "doc_id long, text string, toxic int")
    right = df.withColumn("score", toxicity.score(F.col("text"), model)).filter("(score >= 0.5) = (toxic = 1)").count()
    assert right >= 390


def test_spans_lose_no_ngram(monkeypatch):
    text = "".join(random.Random(1).choice("abc é😀\n") for _ in range(500))
    whole = sorted(np.concatenate(list(toxicity.ngrams(text))))
    monkeypatch.setattr(toxicity, "_SPAN", 37)
    assert sorted(np.concatenate(list(toxicity.ngrams(text)))) == whole
    assert len(whole) == sum(502 - n + 1 for n in toxicity.SIZES)


def test_odd_texts_get_a_score(spark, model):
    df = spark.createDataFrame([(None,), ("",), ("x",), ("grumpfba " * 50_000,)], "text string")
    scores = [r[0] for r in df.select(toxicity.score(F.col("text"), model)).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1]
    assert scores[3] > 0.5


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, None)], [(9, 1)]):
        empty = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r[0] for r in docs.select(toxicity.score(F.col("text"), empty)).collect()] == [0.5, 0.5]


def test_hashes_are_counted_in_small_parts():
    # Made-up texts with more different n-grams than one part may hold.
    digits = "".join(str(n) for n in range(60_000))
    batch = pa.RecordBatch.from_arrays([pa.array([digits, digits, ""]), pa.array([1, 0, 0])], ["text", "toxic"])
    parts = list(toxicity._count(iter([batch])))
    assert len(parts) > 1 and max(p.num_rows for p in parts) <= toxicity._SPAN
    counts = {f: (t, o) for p in parts for f, t, o in zip(*(c.to_pylist() for c in p.columns), strict=True)}
    held = set(np.concatenate(list(toxicity.ngrams(digits))).tolist())
    assert held == {f for f, (t, _) in counts.items() if t == 1}
