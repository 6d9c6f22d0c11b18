"""Hard negatives: for an anchor and a similar row of its label, close rows of other labels.

Scores are exact integer inner products.  Every vector stores its angles to a
few reference directions.  By the triangle inequality, the angles of two vectors
to one direction bound the angle between them, and so, times their norms, their
score.  Rows of a block are sorted by each direction's angle; only the window
whose bounds reach the scores looked for is multiplied out.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow.llm.storage import stored

SCALE = 256
DIRECTIONS = 8
# Rows and anchors that one task compares at a time.
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 2_048
# Neighbours by angle that are scored first, to learn what a good score is.
_SEEDS = 64
# Radians; far above the rounding of stored angles.
_SLACK = 1e-6
# Sums of products stay exact in double precision below this.
_EXACT = 2.0**53


@functools.cache
def _directions(size: int) -> np.ndarray:
    drawn = np.random.default_rng(size).standard_normal((size, DIRECTIONS))
    return drawn / np.linalg.norm(drawn, axis=0)


_MEASURED = T.StructType().add("size", T.IntegerType()).add("vector", T.BinaryType()).add("norm", T.DoubleType()).add("angles", T.BinaryType())


@F.arrow_udf(_MEASURED)
def _measure(embeddings: pa.Array) -> pa.Array:
    """Whole-number vectors with their norms and angles; null unless all components are finite numbers."""

    def measured(embedding: pa.Scalar) -> dict | None:
        if not embedding.is_valid or embedding.values.null_count:
            return None
        vector = np.floor(SCALE * np.asarray(embedding.values, np.float64))
        if not np.isfinite(vector).all():
            return None
        norm = float(np.sqrt(vector @ vector))
        cosines = vector @ _directions(len(vector)) / norm if norm else np.zeros(DIRECTIONS)
        return {"size": len(vector), "vector": vector.tobytes(), "norm": norm, "angles": np.arccos(np.clip(cosines, -1, 1)).tobytes()}

    kind = pa.struct([("size", pa.int32()), ("vector", pa.binary()), ("norm", pa.float64()), ("angles", pa.binary())])
    return pa.array([measured(e) for e in embeddings], kind)


class _Rows:
    """Rows of equal vector length, in order of vec_id."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("vec_id")
        self.ids, self.labels, self.norms = (table[c].to_numpy() for c in ("vec_id", "label", "norm"))
        self.vectors, self.angles = (np.frombuffer(b"".join(table[c].to_pylist())).reshape(len(self.ids), -1) if len(self.ids) else np.zeros((0, 0)) for c in ("vector", "angles"))

    @functools.cached_property
    def by_angle(self) -> tuple[np.ndarray, np.ndarray]:
        """For each direction, the rows in order of their angle to it, and these angles."""
        order = np.argsort(self.angles.T, axis=1)
        return order, np.take_along_axis(self.angles.T, order, axis=1)

    def near(self, angles: np.ndarray) -> np.ndarray:
        """Some rows at about the same angle to the first direction."""
        order, ordered = self.by_angle
        middle = np.searchsorted(ordered[0], angles[0])
        return order[0][max(0, middle - _SEEDS // 2) : middle + _SEEDS // 2]

    def within(self, angles: np.ndarray, norm: float, least: float, most: float) -> np.ndarray:
        """All rows whose score with a vector may lie between `least` and `most`, and others."""
        shortest, longest = self.norms.min() * norm, self.norms.max() * norm
        farthest = np.arccos(min(1, least / longest)) if least > 0 and longest else np.pi
        nearest = np.arccos(min(1, most / shortest)) if most > 0 and shortest else 0.0
        low = np.maximum(angles - farthest, nearest - angles) - _SLACK
        high = np.minimum(angles + farthest, 2 * np.pi - nearest - angles) + _SLACK
        order, ordered = self.by_angle
        windows = [(np.searchsorted(own, a), np.searchsorted(own, b, "right")) for own, a, b in zip(ordered, low, high, strict=True)]
        best = min(range(len(windows)), key=lambda k: windows[k][1] - windows[k][0])
        return np.sort(order[best][slice(*windows[best])])

    def scores(self, rows: np.ndarray, vector: np.ndarray, norm: float) -> np.ndarray:
        if norm * self.norms.max() >= _EXACT:
            raise ValueError("components are too large for exact integer scores")
        return (self.vectors[rows] @ vector).astype(np.int64)


def _first(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` highest scores in order, earlier ones first among equals."""
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")][:count]


def _in_blocks(anchors: DataFrame, rows: DataFrame, keys: list[str]):
    """Anchors and rows with equal keys, grouped so that each block of either meets each block of the other once."""

    def blocks(side: DataFrame, size: int, name: str) -> DataFrame:
        return side.groupBy(*keys).agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    counts = blocks(rows, BLOCK_ROWS, "row_blocks").join(blocks(anchors, BLOCK_ANCHORS, "anchor_blocks"), keys)

    def spread(side: DataFrame, own: str, other: str):
        placed = side.join(counts, keys).withColumn(own, F.pmod(F.xxhash64("vec_id"), f"{own}s").cast("int"))
        paired = placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
        # Columns of their own, as anchors and rows come from one table.
        return paired.select(*[F.col(c).alias(c) for c in paired.columns]).groupBy(*keys, "row_block", "anchor_block")

    return spread(anchors, "anchor_block", "row_block").cogroup(spread(rows, "row_block", "anchor_block"))


def _ranked(found: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    """The best `count` of what all blocks found for each key, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Of `vectors` (vec_id, embedding, label), those with `is_anchor`, a condition on
    vec_id, are anchors.  Components are multiplied by SCALE and rounded down.  An
    anchor's positives are the `positives` other rows of its label with the highest
    scores; for each, the `negatives` highest rows of other labels whose score is
    between `least` and `most` percent of the positive's are returned, ranked from 1.
    Smaller vec_ids come first among equal scores.  Rows without vec_id or label, and
    those with a null vector or a null or non-finite component, take no part; vectors
    of different lengths are never compared.  Of rows with the same vec_id the
    greatest (label, embedding) counts.
    """
    distinct = vectors.filter("vec_id is not null").groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("row"))
    measured = distinct.filter("row.label is not null").select("vec_id", "row.label", _measure("row.embedding").alias("m"))
    rows = stored(measured.filter("m is not null").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "m.*"), "measured-vectors")
    anchors = rows.filter(is_anchor)

    def same_label(own: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and others.num_rows:
            own, others = _Rows(own), _Rows(others)
            for k, anchor in enumerate(own.ids):
                seeds = others.near(own.angles[k])
                known = np.sort(others.scores(seeds[others.ids[seeds] != anchor], own.vectors[k], own.norms[k]))
                enough = known[-positives] if len(known) >= positives else -np.inf
                reached = others.within(own.angles[k], own.norms[k], enough, np.inf)
                reached = reached[others.ids[reached] != anchor]
                scores = others.scores(reached, own.vectors[k], own.norms[k])
                found += [(anchor, others.ids[reached[i]], scores[i]) for i in _first(scores, positives)]
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    def other_labels(own: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and others.num_rows:
            wanted = dict(zip(own["vec_id"].to_pylist(), own["positives"].to_pylist(), strict=True))
            own, others = _Rows(own), _Rows(others)
            for k, anchor in enumerate(own.ids):
                goals = [(p["positive_id"], p["positive_score"]) for p in wanted[anchor] if p["positive_score"] >= 0]
                if not goals:
                    continue
                low, high = min(s for _, s in goals) * least / 100, max(s for _, s in goals) * most / 100
                reached = others.within(own.angles[k], own.norms[k], low, high)
                reached = reached[others.labels[reached] != own.labels[k]]
                scores = others.scores(reached, own.vectors[k], own.norms[k])
                for positive, score in goals:
                    fitting = np.flatnonzero((least * score <= 100 * scores) & (100 * scores <= most * score))
                    best = fitting[_first(scores[fitting], negatives)]
                    found += [(anchor, positive, others.ids[reached[i]], score, scores[i]) for i in best]
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    near = _in_blocks(anchors, rows, ["size", "label"]).applyInArrow(same_label, "anchor_id long, positive_id long, positive_score long")
    best = _ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
    goals = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    aimed = stored(anchors.join(goals, "vec_id"), "anchors")
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    between = _in_blocks(aimed, rows, ["size"]).applyInArrow(other_labels, schema)
    ranked = _ranked(between, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return pa.table([pa.array(c) for c in columns], names)
