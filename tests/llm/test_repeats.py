"""Repeated passages: the bytes left equal those of a search for every string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from examflow.llm import repeats

SCHEMA = "doc_id long, text string, kept string"


def search(texts: list[str | None], length: int) -> list[tuple[bytes, int, int]]:
    """What is left of each text, the bytes removed and the removed stretches."""
    data = [(t or "").encode() for t in texts]
    found = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if found[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(d, gone, strict=True) if not g), sum(gone), spans))
    return out


def _check(spark, texts, length):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.remove_repeats(df, length).collect()}
    assert got == dict(enumerate(search(texts, length)))


@pytest.mark.parametrize(("length", "span"), [(8, 1 << 20), (20, 33), (51, 100), (80, 1 << 20)])
def test_same_as_a_search(spark, monkeypatch, length, span):
    monkeypatch.setattr(repeats, "SPAN", span)
    rng = random.Random(length)
    text = lambda n, letters: "".join(rng.choice(letters) for _ in range(n))
    passages = [text(rng.randint(length - 3, 4 * length), "abcdefé") for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = [text(rng.randint(0, 2 * length), rng.choice(["ab", "abcdefgh", "é😀x"]))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            cut = rng.randint(0, len(passage) // 2)
            parts += [passage[cut : cut + rng.randint(0, len(passage))], text(rng.randint(0, length), "abcdefgh")]
        texts.append("".join(parts))
    texts += [None, "", "a" * (length - 1), "a" * 3 * length, "ab" * 2 * length, texts[0], texts[0], texts[1] * 3]
    _check(spark, texts, length)


def test_passage_in_many_long_texts(spark):
    rng = random.Random(7)
    text = lambda n: "".join(rng.choice("abcdefghijklmnop ") for _ in range(n))
    passage = text(700)
    _check(spark, [text(rng.randint(0, 3000)) + passage[rng.randint(0, 250) :] + text(rng.randint(0, 3000)) for _ in range(40)], 400)


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "a" * 30 + "b", None), (1, "a" * 30 + "b", None), (None, "c" * 9, None), (1, "unrelated", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = Counter((r.doc_id, r.text, bytes(r.kept)) for r in repeats.remove_repeats(df, 10).collect())
    assert got == Counter({(1, "a" * 30 + "b", b""): 2, (None, "c" * 9, b"c" * 9): 1, (1, "unrelated", b"unrelated"): 1})
    assert repeats.remove_repeats(df.filter("false"), 10).count() == 0


def test_columns_with_clashing_names(spark):
    df = spark.createDataFrame([(1, "a" * 30, "x", "y", 5)], "doc_id long, text string, cut string, digest string, n_spans int")
    (row,) = repeats.remove_repeats(df, 10).collect()
    assert (row.cut, row.digest, bytes(row.kept), row.n_removed, row.n_spans) == ("x", "y", b"", 30, 1)


def test_half_characters_are_left_out(spark):
    df = spark.createDataFrame([(bytearray("aé".encode()[:2]),), (None,)], "kept binary")
    assert [r[0] for r in df.select(repeats.as_text(df.kept)).collect()] == ["a", None]


@pytest.mark.parametrize(("words", "span"), [(5, 1 << 17), (12, 7), (70, 1 << 17)])
def test_strings_of_words_same_as_a_search(spark, monkeypatch, words, span):
    monkeypatch.setattr(repeats, "WORD_SPAN", span)
    rng = random.Random(words)
    some = lambda n: [rng.choice(["a", "bé", "cdefgh", "😀", "the"]) + str(rng.randrange(40)) for _ in range(n)]
    passages = [some(rng.randint(words - 1, 3 * words)) for _ in range(5)]
    rows = [some(rng.randint(0, words)) + rng.choice(passages)[rng.randint(0, 3) :] + some(rng.randint(0, words)) for _ in range(40)]
    rows += [[], ["a"] * 3 * words, rows[0], some(words - 1)]
    texts = [None, " \n", *(rng.choice([" ", "\n\t"]).join(r) for r in rows)]
    split = [(t or "").split() for t in texts]
    found = Counter(tuple(w[i : i + words]) for w in split for i in range(len(w) - words + 1))
    expected = {}
    for doc_id, w in enumerate(split):
        gone = {k for i in range(len(w) - words + 1) if found[tuple(w[i : i + words])] > 1 for k in range(i, i + words)}
        expected[doc_id] = ([x for k, x in enumerate(w) if k not in gone], sum(k - 1 not in gone for k in gone))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: (bytes(r.kept).decode().split(), r.n_spans) for r in repeats.remove_repeats(df, 10_000, words).collect()}
    assert got == expected
