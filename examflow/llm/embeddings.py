"""Near-duplicate vectors by sorted projection passes.

Each pass sorts the vectors of a label by a concatenation of random hyperplane
hashes, so close vectors tend to be neighbours, and compares each vector with
the next `window` ones.  Equal vectors take one place.  The passes only gather
groups, by twice the angle that a link allows: vectors that link to a common one
are then in one group even if that one lies in none of their windows.  Links are
found and counted between all vectors of a group, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.llm.components import connected_components
from examflow.llm.storage import stored

PASSES = 8
WINDOW = 64
HASH_BITS = 64
# Vectors of one group that are compared with each other at a time.
BLOCK = 1024


def _units(embeddings: pa.Array) -> list[np.ndarray]:
    """Vectors of length 1 in double precision."""
    values = [np.asarray(e.values, np.float64) for e in embeddings]
    # Scaled first, so that no square overflows or vanishes.
    scaled = [v / np.abs(v).max() for v in values]
    return [v / np.sqrt(v @ v) for v in scaled]


def _usable(embeddings: pa.Array) -> pa.Array:
    """Whether a vector has a direction: not null or zero, and all components finite numbers."""

    def usable(e: pa.Scalar) -> bool:
        if not e.is_valid or e.values.null_count:
            return False
        v = np.asarray(e.values, np.float64)
        return bool(len(v) and np.isfinite(v).all() and v.any())

    return pa.array([usable(e) for e in embeddings], pa.bool_())


def _sort_key(seed: int):
    """Hyperplane hashes of a vector as one integer; its bits in order of significance are the hashes."""

    @F.arrow_udf("long")
    def key(embeddings: pa.Array) -> pa.Array:
        planes: dict[int, np.ndarray] = {}
        keys = []
        for unit in _units(embeddings):
            if len(unit) not in planes:
                planes[len(unit)] = np.random.default_rng([seed, len(unit)]).standard_normal((HASH_BITS, len(unit)))
            keys.append(int.from_bytes(np.packbits(planes[len(unit)] @ unit > 0).tobytes(), "big", signed=True))
        return pa.array(keys, pa.int64())

    return key


def _window_links(similarity: float, window: int):
    """Over vectors in sorted order, links of each vector to the first of its group of neighbours."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, groups, units = np.zeros(0, np.int64), [], []
        for batch in batches:
            ids = np.append(ids[-window:], batch.column(0).to_numpy())
            units = units[-window:] + _units(batch.column(2))
            # Only vectors of the same label and length can be compared.
            groups = groups[-window:] + [(label, len(e)) for label, e in zip(batch.column(1).to_pylist(), batch.column(2), strict=True)]
            numbers = {g: i for i, g in enumerate(groups)}
            group = np.array([numbers[g] for g in groups], np.int64)
            root = np.arange(len(ids))
            pairs = []
            for size in {len(u) for u in units}:
                own = np.array([i for i, u in enumerate(units) if len(u) == size])
                matrix = np.array([units[i] for i in own])
                for step in range(1, min(window, len(own) - 1) + 1):
                    close = np.einsum("ij,ij->i", matrix[:-step], matrix[step:]) >= similarity
                    close &= group[own[:-step]] == group[own[step:]]
                    pairs.append(np.stack([own[:-step][close], own[step:][close]]))
            first, second = np.concatenate([*pairs, np.zeros((2, 0), np.int64)], axis=1).astype(np.int64)
            while True:
                low = np.minimum(root[first], root[second])
                before = root.copy()
                np.minimum.at(root, first, low)
                np.minimum.at(root, second, low)
                root = root[root]
                if (root == before).all():
                    break
            linked = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    return links


def _count_links(similarity: float):
    """Over rows sorted by block pair, the links of each vector within its pair of blocks and one vector that it is joined to."""

    def count(rows: list[tuple], one: int, other: int) -> pa.RecordBatch:
        ids = np.array([r[0] for r in rows], np.int64)
        block, copies = np.array([r[1] for r in rows]), np.array([r[2] for r in rows], np.int64)
        close, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for size in {len(r[3]) for r in rows}:
            own = np.array([i for i, r in enumerate(rows) if len(r[3]) == size])
            matrix = np.array([rows[i][3] for i in own])
            linked = matrix @ matrix.T >= similarity
            np.fill_diagonal(linked, False)
            if one != other:
                linked &= block[own][:, None] != block[own][None, :]
            close[own] = [copies[own[row]].sum() for row in linked]
            waiting = np.ones(len(own), bool)
            for first in range(len(own)):
                reached = [first] if waiting[first] else []
                waiting[first] = False
                while reached:
                    new = np.flatnonzero(linked[reached.pop()] & waiting)
                    waiting[new] = False
                    root[own[new]] = own[first]
                    reached.extend(new)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(close), pa.array(ids[root])], ["vec_id", "n_links", "joined"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key = [], None
        for batch in batches:
            group, one, other, block, ids, copies = (batch.column(i).to_pylist() for i in range(6))
            for i, unit in enumerate(_units(batch.column(6))):
                if (group[i], one[i], other[i]) != key:
                    if held:
                        yield count(held, key[1], key[2])
                    held, key = [], (group[i], one[i], other[i])
                held.append((ids[i], block[i], copies[i], unit))
        if held:
            yield count(held, key[1], key[2])

    return links


def link_vectors(vectors: DataFrame, similarity: float = 0.98, passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """vec_id, n_links, component_id and kept for every vector (vec_id, embedding, label).

    Two vectors link if their labels are equal and not null and their cosine, in
    double precision, is at least `similarity`.  Null or zero vectors, and those
    with a null or non-finite component, link with nothing; nor do vectors of
    different lengths.  Of rows with the same vec_id the greatest (label,
    embedding) counts, and one row is returned.  A component's smallest vec_id
    is its id and is kept.  Passes find a close pair with high probability, not
    certainty; more passes or a wider window miss fewer.
    """
    distinct = vectors.groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.label", "row.embedding")
    usable = F.arrow_udf(_usable, "boolean")
    all_vectors = stored(distinct.withColumn("usable", F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable("embedding")), "vectors")
    # One vector stands for all equal ones.
    equal = all_vectors.filter("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    firsts = stored(equal, "distinct-vectors")
    usable_vectors = firsts.select(F.col("first").alias("vec_id"), "label", "embedding")

    # The cosine of twice the angle.
    loose = 2 * max(similarity, 0) ** 2 - 1
    found = None
    for number in range(passes):
        keyed = usable_vectors.withColumn("key", _sort_key(number)("embedding"))
        # Windows end where a task's range ends; each pass cuts the ranges elsewhere.
        placed = keyed.repartitionByRange("label", "key", "vec_id").sortWithinPartitions("label", "key", "vec_id")
        links = placed.select("vec_id", "label", "embedding").mapInArrow(_window_links(loose, window), "a long, b long")
        found = links if found is None else found.union(links)
    members = stored(connected_components(found).withColumnRenamed("component", "group"), "vector-groups")

    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    paired = placed.select("group", F.col("node").alias("first"), "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    pairs = paired.join(firsts, "first").select(
        "group", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "first", "copies", "embedding"
    )
    key = ["group", "one", "two"]
    counted = stored(pairs.repartition(*key).sortWithinPartitions(*key).mapInArrow(_count_links(similarity), "vec_id long, n_links long, joined long"), "vector-links")
    counts = counted.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n_links").alias("others"))
    components = connected_components(counted.select(F.col("vec_id").alias("a"), F.col("joined").alias("b"))).withColumnRenamed("node", "first")

    linked = firsts.join(counts, "first", "left").join(components, "first", "left").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component")
    )
    own = all_vectors.filter("usable").join(linked, ["label", "embedding"]).select("vec_id", "n_links", "component")
    result = all_vectors.select("vec_id").join(own, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
