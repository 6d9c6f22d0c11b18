"""Near-duplicate documents by DartMinHash signatures over word shingles.

A text is a weighted set: its shingles of five words, weighted by how often they
occur.  Hashed darts fall on every unit of weight at random times; for each
coordinate of the signature the earliest dart counts.  Two signatures agree in a
coordinate with a probability equal to the weighted Jaccard similarity.

Signatures are cut into bands.  In each bucket of texts with an equal band, all
are first compared with a few leaders drawn at random, which joins most classes
in time proportional to the number of texts.  Buckets that still hold texts of
different classes are then compared whole, in blocks: edited copies of one text
can be close to it and not to each other, and it is seldom a leader.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow.llm.components import connected_components
from examflow.llm.hashing import PartHashes, mix
from examflow.llm.storage import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 256
# 25 bands of 5 coordinates find a pair of similarity 0.8 with a probability of 0.9999.
BANDS, BAND_ROWS = 25, 5
LEADERS = 3
# Signature estimates further than this from the threshold (four standard errors) decide alone.
DOUBT = 0.1
# Texts, and bytes of what is compared of them, that one task compares with each other at a time.
BLOCK, BLOCK_BYTES = 1024, 16 << 20
# Shingles that are counted at a time.
_COLUMNS = 4096

_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)]
# The number of darts in a cell of area 1 is Poisson distributed with mean 1.
_POISSON = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)]))
# A text's darts must reach every coordinate: about k ln k + 2k of them do at once, mostly.
_DARTS = int(COORDINATES * (np.log(COORDINATES) + 2))


def weight_units(text: str) -> np.ndarray:
    """A sorted hash for each occurrence of each shingle, the n-th one of a shingle being the same in all texts.

    Words lie between ASCII white space.  A text of fewer than five words has
    one shingle, one without words none.
    """
    parts = PartHashes(text.encode("utf-8", "replace"))
    white = np.concatenate([[True], _WHITE[parts.codes], [True]])
    starts, ends = np.flatnonzero(white[:-1] & ~white[1:]), np.flatnonzero(~white[:-1] & white[1:])
    if not len(starts):
        return np.zeros(0, np.uint64)
    words = parts.parts(starts, ends)
    count = max(1, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(count, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        shingles += words[k : k + count] * _ODD[k]
    shingles = np.sort(mix(shingles))
    place = np.arange(count)
    first = np.maximum.accumulate(np.where(np.append(True, shingles[1:] != shingles[:-1]), place, 0))
    return np.sort(mix(shingles + (place - first).astype(np.uint64) * _ODD[0]))


def signature(units: np.ndarray) -> np.ndarray:
    """The earliest dart in each coordinate, as 16 bits of its hash."""
    earliest = np.full(COORDINATES, np.iinfo(np.uint64).max)
    if not len(units):
        return np.zeros(COORDINATES, np.uint16)
    since, until = 0, -(-_DARTS // len(units))
    while True:
        # One cell for each unit of weight and of time.
        times = np.arange(since, until, dtype=np.uint64)
        cells = mix((units[None, :] + (times * _ODD[1])[:, None]).ravel())
        thrown = np.searchsorted(_POISSON, (cells >> np.uint64(11)) * 2.0**-53)
        cell = np.repeat(np.arange(len(cells)), thrown)
        number = np.arange(len(cell)) - np.repeat(np.cumsum(thrown) - thrown, thrown)
        darts = mix(cells[cell] + (number + 1).astype(np.uint64) * _ODD[2])
        # Time in whole units, its fraction, and the dart's name.
        time = times[cell // len(units)] << np.uint64(48) | (darts >> np.uint64(32)) << np.uint64(16) | darts >> np.uint64(8) & np.uint64(0xFFFF)
        np.minimum.at(earliest, (darts & np.uint64(COORDINATES - 1)).astype(np.int64), time)
        if earliest.max() < np.iinfo(np.uint64).max:
            return earliest.astype(np.uint16)
        since, until = until, 2 * until


def weighted_jaccard(one: np.ndarray, other: np.ndarray) -> float:
    """Similarity of two texts from their weight units; texts without words are equal."""
    common = len(np.intersect1d(one, other, assume_unique=True))
    return common / (len(one) + len(other) - common) if len(one) or len(other) else 1.0


_SKETCH = T.StructType().add("copy", T.BinaryType()).add("signature", T.BinaryType()).add("bands", T.ArrayType(T.LongType()))


@F.arrow_udf(_SKETCH)
def _sketch(texts: pa.Array) -> pa.Array:
    """Of each text: a digest that only copies share, its signature and its bands."""
    rows = []
    for text in texts:
        text = text.as_py() or ""
        units = weight_units(text)
        own = signature(units)
        bands = own[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
        keys = np.arange(1, BANDS + 1, dtype=np.uint64)
        for k in range(BAND_ROWS):
            keys = mix(keys * _ODD[k] + bands[:, k])
        # Equal sets of shingles with equal counts and both sums equal: the same words.
        copy = np.array([units.sum(), mix(units ^ _ODD[4]).sum()], np.uint64)
        rows.append({"copy": copy.tobytes(), "signature": own.tobytes(), "bands": keys.astype(np.int64).tolist()})
    return pa.array(rows, pa.struct([("copy", pa.binary()), ("signature", pa.binary()), ("bands", pa.list_(pa.int64()))]))


@F.arrow_udf(T.DoubleType())
def _agreement(one: pa.Array, other: pa.Array) -> pa.Array:
    """Share of coordinates in which two signatures agree."""
    return pa.array([float(np.mean(np.frombuffer(a.as_py(), np.uint16) == np.frombuffer(b.as_py(), np.uint16))) for a, b in zip(one, other, strict=True)], pa.float64())


@F.arrow_udf(T.DoubleType())
def _exact(one: pa.Array, other: pa.Array) -> pa.Array:
    return pa.array([weighted_jaccard(weight_units(a.as_py() or ""), weight_units(b.as_py() or "")) for a, b in zip(one, other, strict=True)], pa.float64())


@F.arrow_udf(T.BinaryType())
def _units(texts: pa.Array) -> pa.Array:
    return pa.array([weight_units(t.as_py() or "").tobytes() for t in texts], pa.binary())


def _signatures_agree(values: list[bytes], some: np.ndarray, least: float) -> np.ndarray:
    """Whether signatures agree in a share of at least `least`, `some` of them against all."""
    signatures = np.frombuffer(b"".join(values), np.uint16).reshape(len(values), COORDINATES).T.copy()
    equal = np.zeros((len(some), len(values)), np.uint16)
    for coordinate in signatures:
        equal += coordinate[some][:, None] == coordinate
    return equal / COORDINATES >= least


def _texts_similar(values: list[bytes], some: np.ndarray, least: float) -> np.ndarray:
    """Whether the weighted Jaccard similarity is at least `least`, `some` texts against all, from their weight units."""
    sizes = np.array([len(v) // 8 for v in values])
    owner = np.repeat(np.arange(len(values)), sizes)
    _, column, count = np.unique(np.frombuffer(b"".join(values), np.uint64), return_inverse=True, return_counts=True)
    # What only one text has is in no pair.
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(some), len(values)))
    for start in range(0, column[-1] + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        has = np.zeros((len(values), _COLUMNS), np.float32)
        has[owner[part], column[part] - start] = 1
        common += has[some] @ has.T
    return common / np.maximum(sizes[some][:, None] + sizes - common, 1) >= least


def _spanning_links(members: DataFrame, close: Callable[[list[bytes], np.ndarray, float], np.ndarray], least: float) -> DataFrame:
    """Links (a, b) that join what `close` joins within each group of `members` (group, doc_id, class_id, value).

    Every two members of a group that differ in class are compared.  A task takes
    two blocks of a group and returns fewer links than they have members: as many
    as connect the same texts.
    """

    def span(rows: list[tuple]) -> list[tuple]:
        # What is joined is linked to its smallest doc_id, so other groups with the same texts give the same links.
        rows = sorted(rows, key=lambda row: row[0])
        _, classes, sizes = np.unique([r[1] for r in rows], return_inverse=True, return_counts=True)
        # Members of the largest class need no comparison with each other.
        some = np.flatnonzero(classes != sizes.argmax())
        if not len(some):
            return []
        linked = np.zeros((len(rows), len(rows)), bool)
        linked[some] = close([r[2] for r in rows], some, least) & (classes[some][:, None] != classes)
        linked[:, some] |= linked[some].T
        links, waiting = [], np.ones(len(rows), bool)
        for first in range(len(rows)):
            reached = [first] if waiting[first] else []
            waiting[first] = False
            while reached:
                new = np.flatnonzero(linked[reached.pop()] & waiting)
                waiting[new] = False
                reached.extend(new)
                links += [(rows[first][0], rows[other][0]) for other in new]
        return links

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key, kind = [], None, None

        def found() -> pa.RecordBatch:
            links = span(held)
            return pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], kind) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            kind = batch.column(3).type
            for *own, doc_id, class_id, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != key:
                    if held:
                        yield found()
                    held, key = [], own
                held.append((doc_id, class_id, value))
        if held:
            yield found()

    blocks = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum(F.octet_length("value")) / BLOCK_BYTES), F.lit(1)).cast("int")
    placed = members.join(members.groupBy("group").agg(blocks.alias("blocks")), "group").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    key = ["group", "one", "two"]
    pairs = paired.select("group", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "doc_id", "class_id", "value")
    id_type = members.schema["doc_id"].dataType
    return pairs.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, T.StructType().add("a", id_type).add("b", id_type))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, class_id and kept for every document (doc_id, text).

    Texts belong to one class if a chain of links joins them; a link is a
    weighted Jaccard similarity of five-word shingles of at least `similarity`.
    The smallest doc_id is the class's id and is kept.  Null and empty texts and
    texts of white space are copies of each other.  doc_id must not be null;
    rows with equal doc_ids are returned each, in one class.
    """
    texts = docs.select("doc_id", "text")
    sketches = stored(texts.select("doc_id", _sketch("text").alias("s")).select("doc_id", "s.*"), "signatures")
    # From here on, one document stands for all its copies.
    copies = sketches.groupBy("copy").agg(F.min("doc_id").alias("first"))
    firsts = stored(sketches.select("doc_id", "copy").join(copies, "copy").select("doc_id", "first"), "copies")
    distinct = sketches.join(firsts.filter("doc_id = first").select("doc_id").distinct(), "doc_id", "left_semi")

    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    # One random order of the texts for each leader, the same in all buckets: a text that shares
    # many buckets with the same others then meets few leaders, not new ones in each.
    leader = [F.min(F.struct(F.xxhash64("doc_id", F.lit(k)), "doc_id"))["doc_id"] for k in range(LEADERS)]
    leaders = banded.groupBy("band").agg(F.count("*").alias("size"), F.array_distinct(F.array(*leader)).alias("leaders")).filter("size > 1")
    led = banded.join(leaders, "band").select("doc_id", F.explode("leaders").alias("leader")).filter("doc_id <> leader")
    pairs = led.select(F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b")).distinct()

    def beside(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("doc_id").alias(side), F.col(value).alias(f"{value}_{side}")), side)
        return pairs

    signed = beside(pairs, distinct, "signature")
    compared = stored(signed.select("a", "b", _agreement("signature_a", "signature_b").alias("agreement")).filter(F.col("agreement") >= similarity - DOUBT), "pairs")
    sure = F.col("agreement") >= similarity + DOUBT
    read = beside(compared.filter(~sure).select("a", "b"), texts, "text")
    links = stored(compared.filter(sure).select("a", "b").union(read.filter(_exact("text_a", "text_b") >= similarity).select("a", "b")), "leader-links")

    def with_class(table: DataFrame, classes: DataFrame) -> DataFrame:
        named = classes.select(F.col("node").alias("doc_id"), "component")
        return table.join(named, "doc_id", "left").withColumn("class_id", F.coalesce("component", "doc_id")).drop("component")

    # Two texts of a bucket have been compared; of more, those that are no leaders have not.
    classes = stored(connected_components(links), "leader-classes")
    members = with_class(banded, classes)
    open_buckets = members.groupBy("band").agg(F.count("*").alias("size"), F.min("class_id").alias("low"), F.max("class_id").alias("high")).filter("size > 2 and low <> high")
    unsettled = members.join(open_buckets.select("band"), "band").join(distinct.select("doc_id", "signature"), "doc_id")
    likely = _spanning_links(unsettled.select(F.col("band").alias("group"), "doc_id", "class_id", F.col("signature").alias("value")), _signatures_agree, similarity - DOUBT)
    # Signatures only gather the texts that may link; whether they do is read from the texts.
    groups = connected_components(likely).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    units = stored(with_class(groups, classes).join(texts, "doc_id").select("group", "doc_id", "class_id", _units("text").alias("value")), "unsettled")
    links = links.union(_spanning_links(units, _texts_similar, similarity))

    classes = connected_components(links)
    joined = firsts.join(classes.withColumnRenamed("node", "first"), "first", "left")
    class_id = F.coalesce("component", "first")
    return joined.select("doc_id", class_id.alias("class_id"), (F.col("doc_id") == class_id).alias("kept"))
