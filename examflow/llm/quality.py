"""Quality rules for documents, tried in the order that rejects most for least work.

A document is kept if it breaks no rule.  On a sample, each rule's running time
and share of rejected documents are measured; the cascade then tries the rules
by rejections per second and stops at the first broken one.  The order never
changes a verdict.  All measures are built-in Spark functions on the whole text.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examflow.llm.columns import column, text_or_empty

WHITE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Documents whose rules are timed to order the cascade.
SAMPLE_ROWS = 2000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def word_chars(text: Column) -> Column:
    return F.length(F.translate(text, WHITE, "")).cast("long")


def symbol_count(text: Column) -> Column:
    return (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE, "")) > 0)
    return _let(lines, lambda own: (F.size(own) - F.size(F.array_distinct(own))).cast("long"))


def _covered(windows: Column) -> Column:
    """Words in windows whose hash occurs twice or more, given all windows' hashes in order."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(own: Column) -> Column:
        twice = lambda x, k: (x["h"] == F.get(own, k - 1)["h"]) | (x["h"] == F.get(own, k + 1)["h"])
        return F.sort_array(F.transform(F.filter(own, lambda x, k: F.coalesce(twice(x, k), F.lit(False))), lambda x: x["i"]))

    def union(starts: Column) -> Column:
        # Each window adds the words up to the next repeated window's start.
        added = F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW))))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)

    return _let(_let(placed, repeated), union)


def repeated_words(text: Column) -> Column:
    """Words that lie in a five-word window found twice or more in the text, the first included.

    Windows are compared by 64-bit hashes within one text.
    """

    def window_hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
        return F.when(F.size(words) >= WINDOW, hashes).otherwise(F.array().cast("array<bigint>"))

    # Most texts repeat no window, which a set of the hashes shows without sorting them.
    windows = _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), window_hashes)
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(_covered(w)))


def upper_case_chars(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long")


MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": word_count,
    "word_chars": word_chars,
    "n_symbols": symbol_count,
    "n_dup_lines": duplicate_lines,
    "n_repeat_words": repeated_words,
    "n_upper": upper_case_chars,
}


@dataclass(frozen=True)
class Rule:
    """`fails` maps the measures it reads to a condition that rejects a document."""

    name: str
    reads: tuple[str, ...]
    fails: Callable[[SimpleNamespace], Column]


FEW_WORDS = Rule("few_words", ("n_words",), lambda m: m.n_words < 10)
REPETITIVE = Rule("repetitive", ("n_words", "n_repeat_words"), lambda m: 100 * m.n_repeat_words > 20 * m.n_words)
RULES = (
    FEW_WORDS,
    REPETITIVE,
    Rule("symbols", ("n_words", "n_symbols"), lambda m: 10 * m.n_symbols > 3 * m.n_words),
    Rule("word_length", ("n_words", "word_chars"), lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 15 * m.n_words)),
    Rule("repeated_lines", ("n_words", "n_dup_lines"), lambda m: 10 * m.n_dup_lines > m.n_words),
    Rule("shouting", ("word_chars", "n_upper"), lambda m: 2 * m.n_upper > m.word_chars),
)


def _fails(rule: Rule, text: Column, known: dict[str, Column]) -> Column:
    return rule.fails(SimpleNamespace(**{name: known[name] if name in known else MEASURES[name](text) for name in rule.reads}))


def order_rules(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second of running time, measured on `sample_rows` documents.

    Rules of equal rank, as on an empty table, keep their given order.
    """
    sample = docs.select(text_or_empty(column(docs, text_col)).alias("text")).limit(sample_rows).cache()
    try:
        sample.count()

        def timed(condition: Column) -> tuple[int, float]:
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(condition)).head()[0]
            return rejected, time.perf_counter() - began

        overhead = min(timed(F.length("text") < 0)[1] for _ in range(2))
        worth = {}
        for rule in rules:
            runs = [timed(_fails(rule, F.col("text"), {})) for _ in range(2)]
            worth[rule.name] = runs[0][0] / max(min(t for _, t in runs) - overhead, 1e-3)
        return sorted(rules, key=lambda rule: -worth[rule.name])
    finally:
        sample.unpersist()


def passes(text: Column, ordered: Sequence[Rule], known: dict[str, Column] | None = None) -> Column:
    """True if no rule fails; later rules are not computed once one has failed.

    `known` holds measures that are columns already.
    """
    verdict = None
    for rule in ordered:
        failed = _fails(rule, text, known or {})
        verdict = F.when(failed, F.lit(False)) if verdict is None else verdict.when(failed, F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def keep_good(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that pass every rule, with all their columns.  A null text has no words."""
    ordered = order_rules(docs, text_col, rules)
    return docs.filter(passes(text_or_empty(column(docs, text_col)), ordered))
