"""Quality rules: counts equal a plain recount, verdicts don't depend on the order of the rules."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from examflow.llm import quality
from examflow.llm.columns import text_or_empty


def recount(text: str) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    found = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def test_counts_equal_a_plain_recount(spark):
    rng = random.Random(11)
    pieces = ["a", "b", "the", "é", "😀#", "$", "|", "\x85", "\xa0", " ", "\n", "\t", "\x0b", "\r\n"]
    texts = ["".join(rng.choice(pieces) + rng.choice(["", " ", " ", "\n"]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += ["", " \n ", "a b c d e", "a b c d e " * 3000, "x" * 100_000, "same line\n" * 50]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = df.select("doc_id", *[m(F.col("text")).alias(n) for n, m in quality.MEASURES.items()])
    for row in out.collect():
        want = recount(texts[row.doc_id])
        assert {k: row[k] for k in want} == want, texts[row.doc_id]


GOOD = "An ordinary sentence says something new each time, and this one names the river, the bridge and the mill behind it."


@pytest.mark.parametrize(
    ("text", "kept"),
    [(GOOD, True), (None, False), ("", False), ("too short", False), (GOOD.upper(), False), ("buy now " * 50, False), (GOOD.replace(" ", "*** "), False)],
)
def test_verdicts(spark, text, kept):
    df = spark.createDataFrame([(text,)], "text string")
    for rules in (quality.RULES, quality.RULES[::-1]):
        assert df.select(quality.passes(text_or_empty(F.col("text")), rules)).head()[0] is kept


def test_filter_keeps_rows_whole(spark):
    df = spark.createDataFrame([(1, GOOD, "a"), (1, GOOD, "a"), (2, None, None), (3, "x", "b")], "doc_id long, text string, n_words string")
    assert quality.keep_good(df).collect() == df.filter("doc_id = 1").collect()
    assert quality.keep_good(df.filter("false")).columns == df.columns


def test_order_puts_the_rejecting_rule_first(spark):
    df = spark.createDataFrame([(GOOD.upper(),)] * 50, "text string")
    assert quality.order_rules(df)[0].name == "shouting"
