"""Removing passages that repeat anywhere in a corpus: sampled suffixes, sorted externally, decide for all others.

A byte goes if it lies in a string of `length` bytes that also starts at another
place.  As in induced suffix sorting, a sample of the suffixes that depends only
on the text around them is sorted, and what holds for the sample is carried to
the suffixes between, level by level:

* The anchor of a string is its part (half as long) with the lowest hash.  All
  strings with one anchor form a run; equal strings lie in runs with equal anchors.
* Spark sorts the runs by anchor, on disk where memory is short.  A run whose
  anchor is found nowhere else holds no repeat; one that is found elsewhere as a
  whole holds nothing else.
* The other runs, where a repeated passage begins or ends, are cut into blocks,
  aligned by the anchor.  A block repeats if all its strings together do, and
  can't if what they have in common doesn't; the rest go to the next level, down
  to single strings.

Parts are compared by 64-bit hashes together with their anchor's.

Strings of words are found the same way, with the hash of a word in place of a byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow.llm.columns import free_name
from examflow.llm.hashing import PartHashes, mix
from examflow.llm.storage import stored

LENGTH = 400
# Strings in a block, level by level; short strings have too little in common for blocks.
LEVELS = (16, 1)
# String starts that are hashed at a time; memory doesn't grow with a text's length.
SPAN = 1 << 20
# Words that are hashed at a time, for the same reason.
WORD_SPAN = 1 << 17

_LONG, _INT = T.LongType(), T.IntegerType()
_RUN = T.StructType().add("anchor", _LONG).add("content", _LONG).add("start", _LONG).add("strings", _INT).add("lead", _INT)
_BLOCK = T.StructType().add("block", _INT).add("core", _LONG).add("whole", _LONG)
_CUT = T.StructType().add("kept", T.BinaryType()).add("n_removed", _LONG).add("n_spans", _LONG)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` consecutive values."""
    count, step = len(values) - width + 1, 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:count], values[width - step : width - step + count])


def word_places(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text starts and ends; words are parted by ASCII white space."""
    codes = np.frombuffer(data, np.uint8)
    inside = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def word_hashes(data: bytes) -> np.ndarray:
    starts, ends = word_places(data)
    found = [np.zeros(0, np.uint64)]
    for k in range(0, len(starts), WORD_SPAN):
        first, last = starts[k : k + WORD_SPAN], ends[k : k + WORD_SPAN]
        found.append(PartHashes(data[first[0] : last[-1]]).parts(first - first[0], last - first[0]))
    return np.concatenate(found)


def text_runs(data: bytes | np.ndarray, length: int) -> np.ndarray:
    """Rows (anchor, content, start, strings, lead): the runs of strings of `length` bytes, or words, with one anchor.

    `start` is where the first of them starts, `lead` how far behind it the anchor does.
    """
    part = length // 2
    found = [np.zeros((5, 0), np.int64)]
    for begin in range(0, len(data) - length + 1, SPAN):
        hashes = PartHashes(data[begin : begin + SPAN + length - 1])
        grams = hashes.windows(part)
        places = np.arange(len(grams), dtype=np.uint64)
        # The first of equal hashes is the anchor.
        anchor = (_lowest(grams >> np.uint64(32) << np.uint64(32) | places, length - part + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        end = np.append(start[1:], len(anchor))
        content = hashes.parts(start, end + length - 1)
        found.append(np.array([grams[anchor[start]].view(np.int64), content.view(np.int64), begin + start, end - start, anchor[start] - start]))
    return np.concatenate(found, axis=1)


def _lists(rows: list[np.ndarray], kind: T.StructType) -> pa.Array:
    """One list of structs for each array of columns; a null stands for the smallest integer."""
    offsets = np.cumsum([0, *[r.shape[1] for r in rows]])
    table = np.concatenate([*rows, np.zeros((len(kind), 0), np.int64)], axis=1)
    columns = [pa.array(c, pa.int64(), mask=c == np.iinfo(np.int64).min).cast(pa.int64() if f.dataType == _LONG else pa.int32()) for c, f in zip(table, kind, strict=True)]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, kind.names))


def _runs(length: int, by_word: bool):
    @F.arrow_udf(T.ArrayType(_RUN))
    def runs(texts: pa.Array) -> pa.Array:
        data = ((t.as_py() or "").encode("utf-8", "replace") for t in texts)
        return _lists([text_runs(word_hashes(d) if by_word else d, length) for d in data], _RUN)

    return runs


@F.arrow_udf(T.BinaryType())
def _hashed_words(texts: pa.Array) -> pa.Array:
    """Eight bytes for each word."""
    return pa.array([word_hashes((t.as_py() or "").encode("utf-8", "replace")).tobytes() for t in texts], pa.binary())


def run_blocks(data: bytes | np.ndarray, strings: int, lead: int, anchor: int, length: int, size: int, within: list[int] | None, outer: int) -> np.ndarray:
    """Rows (block, core, whole) of a run's blocks of `size` strings, those inside the blocks `within` of size `outer`.

    String k of a run lies k - lead from the anchor; that distance aligns the blocks.
    """
    block = np.unique((np.arange(strings) - lead) // size)
    if within is not None:
        block = block[np.isin(block * size // outer, within)]
    hashes = PartHashes(data)
    first = block * size + lead
    last = first + size - 1
    salt = mix(np.uint64(anchor & 0xFFFFFFFFFFFFFFFF) + block.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    core = mix(hashes.parts(last, first + length) ^ salt).view(np.int64)
    full = (first >= 0) & (last < strings)
    whole = mix(hashes.parts(np.where(full, first, 0), np.where(full, last + length, 0)) ^ salt).view(np.int64)
    return np.array([block, core, np.where(full, whole, np.iinfo(np.int64).min)])


def _blocks(length: int, size: int, outer: int, by_word: bool):
    @F.arrow_udf(T.ArrayType(_BLOCK))
    def blocks(data: pa.Array, strings: pa.Array, lead: pa.Array, anchor: pa.Array, within: pa.Array) -> pa.Array:
        rows = zip(*(a.to_pylist() for a in (data, strings, lead, anchor, within)), strict=True)
        return _lists([run_blocks(np.frombuffer(d, np.uint64) if by_word else d, n, k, a, length, size, w, outer) for d, n, k, a, w in rows], _BLOCK)

    return blocks


def _repeated_strings(texts: DataFrame, length: int, by_word: bool = False) -> DataFrame:
    """doc_id, digest, and the first and last start of consecutive strings of bytes, or words, that repeat."""
    key = ["doc_id", "digest"]
    runs = texts.select(*key, _runs(length, by_word)("text").alias("runs")).select(*key, F.inline("runs"))
    anchors = runs.groupBy("anchor").count().filter("count > 1")
    runs = stored(runs.join(anchors, "anchor", "left_semi"), "repeated-anchors")

    place = F.struct(*key, "start", "strings", "lead")
    contents = stored(runs.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("at")), "run-contents")
    copied = runs.join(contents.filter("copies > 1"), ["anchor", "content"], "left_semi")
    found = copied.select(*key, F.col("start").alias("first"), (F.col("start") + F.col("strings") - 1).alias("last"))

    # One run for each content, where contents differ behind one anchor and one of them is single.
    mixed = contents.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest")).filter("kinds > 1 and fewest = 1")
    unclear = contents.join(mixed, "anchor", "left_semi").select("at.doc_id", "at.digest", F.struct("anchor", "copies", "at.start", "at.strings", "at.lead").alias("run"))
    in_text = unclear.groupBy(*key).agg(F.collect_list("run").alias("runs"))
    same = F.col("t.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("t.digest") == F.col("r.digest"))
    coded, width = (_hashed_words("text"), 8) if by_word else (F.encode("text", "UTF-8"), 1)
    data = texts.alias("t").join(in_text.alias("r"), same).select("t.doc_id", "t.digest", coded.alias("bytes"), F.explode("runs").alias("run"))
    part = F.substring("bytes", (F.col("run.start") * width + 1).cast("int"), (F.col("run.strings") + length - 1) * width)
    unclear = stored(data.select(*key, "run.*", part.alias("part"), F.monotonically_increasing_id().alias("id")), "unclear-runs")

    opened, outer = unclear.withColumn("within", F.lit(None).cast("array<int>")), 1
    for size in [level for level in LEVELS if 4 * level <= max(length, 4)]:
        hashed = opened.select("id", _blocks(length, size, outer, by_word)("part", "strings", "lead", "anchor", "within").alias("blocks"))
        blocks = stored(hashed.select("id", F.inline("blocks")), "blocks")
        wholes = blocks.filter("whole is not null").groupBy("whole").agg(F.count("*").alias("wholes"), F.min("id").alias("first_id")).filter("wholes > 1")
        compared = blocks.join(wholes, "whole", "left")
        cores = compared.groupBy("core").agg(F.count("*").alias("cores"), F.count_if(F.col("wholes").isNull()).alias("open")).filter("cores > 1")
        shared = compared.join(cores, "core")
        repeated = shared.filter("wholes is not null").join(unclear.filter("copies = 1").select("id", *key, "start", "lead"), "id")
        first = F.col("start") + F.col("lead") + F.col("block") * size
        found = found.union(repeated.select(*key, first.alias("first"), (first + size - 1).alias("last")))
        # Open blocks may still hold strings of a repeated one, for which its first run stands in.
        deeper = shared.filter("open > 0 and (wholes is null or id = first_id)").groupBy("id").agg(F.collect_list("block").alias("within"))
        opened, outer = unclear.join(deeper, "id"), size
    return found.withColumn("by_word", F.lit(by_word))


def _stretches(data: bytes, strings: list[dict], length: int, words: int | None) -> list[tuple[int, int]]:
    """Where the repeated strings of a text start and end, in bytes and in order."""
    found = [(s["first"], s["last"] + length) for s in strings if not s["by_word"]]
    if len(found) < len(strings):
        starts, ends = word_places(data)
        found += [(int(starts[s["first"]]), int(ends[s["last"] + words - 1])) for s in strings if s["by_word"]]
    return sorted(found)


def _without(length: int, words: int | None):
    @F.arrow_udf(_CUT)
    def without(texts: pa.Array, strings: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, strings, strict=True):
            data, kept, at, spans = (text.as_py() or "").encode("utf-8", "replace"), [], 0, 0
            for start, end in _stretches(data, found.as_py() or [], length, words):
                if start > at or not spans:
                    kept.append(data[at:start])
                    spans += 1
                at = max(at, end)
            kept.append(data[at:])
            rest = b"".join(kept)
            rows.append({"kept": rest, "n_removed": len(data) - len(rest), "n_spans": spans})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    return without


def remove_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """Every row of `docs` (doc_id, text, ...) with kept, n_removed and n_spans.

    `kept` holds the bytes of the text that lie in no string of `length` bytes
    found twice or more in the corpus, the same text included.  With `words`,
    strings of that many words go too, however short.  Strings don't cross texts and are judged on the whole input.  `n_spans` counts the removed
    stretches.  A null text is empty; rows may repeat.  Columns of `docs` named
    like the new ones are replaced.
    """
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    texts = docs.select("doc_id", digest.alias("digest"), "text")
    repeated = _repeated_strings(texts, length)
    if words:
        repeated = repeated.union(_repeated_strings(texts, words, by_word=True))
    found = repeated.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("first", "last", "by_word")).alias("strings"))
    names, cut = [f"`{c}`" for c in docs.columns if c.lower() not in _CUT.names], free_name(docs, "cut")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.xxhash64(F.coalesce("d.text", F.lit(""))) == F.col("f.digest"))
    joined = docs.alias("d").join(found.alias("f"), same, "left")
    return joined.select("d.*", _without(length, words)("d.text", "f.strings").alias(cut)).select(*names, f"{cut}.*")


def as_text(kept: Column) -> Column:
    """Kept bytes as text, without the halves of characters that a removed passage cut."""

    @F.arrow_udf("string")
    def text(kept: pa.Array) -> pa.Array:
        return pa.array([k.as_py().decode("utf-8", "ignore") if k.is_valid else None for k in kept], pa.string())

    return text(kept)
