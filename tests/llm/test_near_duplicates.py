"""Near-duplicate texts: signatures estimate the similarity, classes equal a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from examflow.llm import near_duplicates as nd


def similarity(a: str | None, b: str | None) -> float:
    def shingles(text):
        words = (text or "").split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    one, other = shingles(a), shingles(b)
    return sum((one & other).values()) / sum((one | other).values()) if one or other else 1.0


def _edited(rng, words, share):
    return [rng.choice("pqrstuvw") * 3 if rng.random() < share else w for w in words]


def test_weight_units_give_the_weighted_similarity():
    rng = random.Random(1)
    for _ in range(200):
        words = [rng.choice("abcdé") for _ in range(rng.randint(0, 60))]
        a, b = " ".join(words), "\n".join(_edited(rng, words, 0.1))
        assert abs(nd.weighted_jaccard(nd.weight_units(a), nd.weight_units(b)) - similarity(a, b)) < 1e-12


def test_signatures_estimate_the_similarity():
    rng = random.Random(2)
    for length in (5, 40, 400, 8000):
        words = [str(rng.randint(0, 10**6)) for _ in range(length)]
        error = []
        for share in (0.0, 0.01, 0.05, 0.2):
            a, b = " ".join(words), " ".join(_edited(rng, words, share))
            error.append(np.mean(nd.signature(nd.weight_units(a)) == nd.signature(nd.weight_units(b))) - similarity(a, b))
        assert np.abs(error).max() < 0.14


def test_classes_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(40):
        words = [str(rng.randint(0, 5000)) for _ in range(rng.randint(3, 300))]
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 1, 2, 8])):
            texts.append(" ".join(_edited(rng, words, rng.choice([0, 0.005, 0.02, 0.2]))))
    texts += [None, "", " \n", "one", "one", " one ", "two"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in nd.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string, class_id string")).collect()}
    want = {i: i for i in range(len(texts))}
    for _ in range(len(texts)):
        before = dict(want)
        for i, a in enumerate(texts):
            for k in range(i):
                if want[i] != want[k] and similarity(a, texts[k]) >= 0.8:
                    want[i] = want[k] = min(want[i], want[k])
        if want == before:
            break
    assert {i: r.class_id for i, r in got.items()} == want
    assert all(r.kept == (want[i] == i) for i, r in got.items())


def test_copies_that_are_close_to_their_original_only(spark, monkeypatch):
    # Several blocks in a group.
    monkeypatch.setattr(nd, "BLOCK", 400, raising=False)
    rng = random.Random(5)
    words = [str(rng.randint(0, 10**6)) for _ in range(300)]
    original = " ".join(words)

    def edited(edits):
        changed = list(words)
        for i in rng.sample(range(300), edits):
            changed[i] = str(rng.randint(0, 10**6))
        return " ".join(changed)

    copies = [t for t in (edited(6) for _ in range(1000)) if similarity(t, original) >= 0.8]
    others = [edited(24) for _ in range(10)]
    assert len(copies) > 900
    assert np.mean([similarity(a, b) >= 0.8 for a, b in zip(copies, copies[1:])]) < 0.5
    assert not any(similarity(a, b) >= 0.8 for a in others for b in [original, *copies])
    texts = copies[:500] + [original] + copies[500:] + others
    got = nd.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: 0 if i <= len(copies) else i for i in range(len(texts))}


def test_repeated_rows_long_texts_and_no_rows(spark):
    long = " ".join(str(i) for i in range(200_000))
    df = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (6, long), (7, long + " end")], "doc_id long, text string")
    assert sorted(map(tuple, nd.near_duplicate_classes(df).collect())) == [(5, 5, True), (5, 5, True), (6, 6, True), (7, 6, False)]
    assert nd.near_duplicate_classes(df.filter("false")).count() == 0
