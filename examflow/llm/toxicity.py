"""A linear toxicity classifier over character n-grams weighted by naive Bayes log-count ratios.

Each n-gram counts once per text, scaled by the log ratio of its smoothed rates
in toxic and other texts; a logistic regression over the scaled features learns
from labelled texts.  N-grams are hashed, so no vocabulary is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 22
SIZES = (4, 5, 6)
# Characters hashed, or hashes counted, at a time; memory doesn't grow with the length of a text.
_SPAN = 1 << 17

# Labelled texts that a model learns from, and n-grams that it keeps.
TRAINING_ROWS = 10_000
FEATURES = 1 << 14
_MIN_TEXTS = 5
# Each of these tasks holds a table of all hashes; the sample is small, so few are enough.
_COUNTING_TASKS = 3
_SMOOTHING = 1.0
_PENALTY = 1e-2
_ROUNDS = 300

_MIX = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashes of every n-gram of the text, lower case, with a space before and after it."""
    text = f" {text.lower()} ".replace("\n", " ")
    longest = max(SIZES)
    for start in range(0, len(text), _SPAN):
        codes = np.frombuffer(text[start : start + _SPAN + longest - 1].encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
        for n in SIZES:
            # Each n-gram belongs to the span where it starts.
            count = min(_SPAN, len(codes) - n + 1)
            if count <= 0:
                continue
            mixed = np.full(count, n, np.uint64)
            for k in range(n):
                mixed = (mixed ^ codes[k : k + count]) * _MIX
                mixed ^= mixed >> np.uint64(29)
            yield (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each n-gram the numbers of toxic and other texts that hold it, over one partition."""
    texts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1), strict=True):
            texts[toxic.as_py(), np.unique(np.concatenate([*ngrams(text.as_py()), np.zeros(0, np.int64)]))] += 1
    for start in range(0, 1 << HASH_BITS, _SPAN):
        part = start + np.flatnonzero(texts[:, start : start + _SPAN].any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(texts[1, part]), pa.array(texts[0, part])], ["feature", "toxic", "other"])


@dataclass(frozen=True)
class Classifier:
    """Weights of the hashed n-grams that count, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    _table: list = field(default_factory=list, compare=False, repr=False)

    def __getstate__(self) -> dict:
        return {"features": self.features, "weights": self.weights, "bias": self.bias, "_table": []}

    def held(self, text: str) -> np.ndarray:
        """Places in `features` of the n-grams that the text holds."""
        if not self._table:
            places = np.full(1 << HASH_BITS, -1, np.int32)
            places[self.features] = np.arange(len(self.features), dtype=np.int32)
            self._table.append(places)
        found = [places[places >= 0] for places in (self._table[0][h] for h in ngrams(text))]
        return np.unique(np.concatenate([*found, np.zeros(0, np.int32)]))

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[self.held(text)].sum(), -500, 500))))


def _regression(rows: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Penalised logistic regression on ratio-scaled 0/1 features, by Adam on all rows at once."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    col = np.concatenate([*rows, np.zeros(0, np.int32)])
    theta = np.zeros(len(ratios) + 1)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, _ROUNDS + 1):
        margin = np.bincount(row, (theta[:-1] * ratios)[col], len(rows)) + theta[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic
        slope = np.append(np.bincount(col, error[row], len(ratios)) * ratios, error.sum()) / max(len(rows), 1)
        slope[:-1] += _PENALTY * theta[:-1] / max(len(rows), 1)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return theta[:-1] * ratios, float(theta[-1])


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, features: int = FEATURES) -> Classifier:
    """Learn from documents (doc_id, text) and labels (doc_id, toxic 0 or 1).

    About `training_rows` labelled documents are used, or all if there are fewer,
    chosen by a hash of doc_id.  Rows with a null label are left out.  Without
    labels every text scores one half.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, training_rows / max(labels.count(), 1))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # Bounded by `training_rows`, so it may be sent to every task.
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic").cache()
    try:
        total = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
        if not total:
            return Classifier(np.zeros(0, np.int64), np.zeros(0), 0.0)
        counts = sample.coalesce(_COUNTING_TASKS).mapInArrow(_count, "feature long, toxic int, other int")
        rate = {k: (F.sum(k) + _SMOOTHING) / (total.get(v, 0) + 2 * _SMOOTHING) for k, v in (("toxic", 1), ("other", 0))}
        ratios = counts.groupBy("feature").agg(F.log(rate["toxic"] / rate["other"]).alias("ratio"), F.sum(F.col("toxic") + F.col("other")).alias("texts"))
        best = ratios.filter(F.col("texts") >= _MIN_TEXTS).orderBy(F.abs("ratio").desc(), "feature").limit(features).collect()
        start = Classifier(np.array([r.feature for r in best], np.int64), np.zeros(len(best)), 0.0)

        @F.arrow_udf("array<int>")
        def held(texts: pa.Array) -> pa.Array:
            return pa.array([start.held(t.as_py()) for t in texts], pa.list_(pa.int32()))

        rows = sample.select(held("text").alias("held"), "toxic").collect()
        weights, bias = _regression([np.array(r.held, np.int32) for r in rows], np.array([r.toxic for r in rows]), np.array([r.ratio for r in best]))
        return Classifier(start.features, weights, bias)
    finally:
        sample.unpersist()


def score(text: Column, model: Classifier) -> Column:
    """The probability that each whole text is toxic; a null text scores like an empty one."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py() or "") for t in texts], pa.float64())

    return scored(text)
