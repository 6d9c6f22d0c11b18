"""Packing items of given lengths into as few sequences as possible: best-two-fit.

A sequence is filled greedily, longest item first.  Then its smallest item gives
way to two unpacked items if these fit the widened gap more tightly.  Only the
length of an item matters, so the plan is made from the number of items of each
length, a table of at most `capacity` rows whatever the size of the data; Spark
then numbers the items of each length and looks up their places in the plan.
Only lengths are grouped for that.  What an item holds, such as its token ids, is
moved once, spread evenly, however many items share a length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examflow.llm.columns import column, free_name
from examflow.llm.storage import stored

# Items of one length that are numbered in one task at most, about.
GROUP_ITEMS = 200_000


def _largest(available: np.ndarray) -> np.ndarray:
    """For each length, the longest available length up to it; 0 if there is none."""
    return np.maximum.accumulate(np.where(available > 0, np.arange(len(available)), 0))


def _fill(left: np.ndarray, capacity: int) -> dict[int, int]:
    """The lengths of one sequence and how often each is used."""
    left, used, gap = left.copy(), {}, capacity
    upto = _largest(left)
    length = capacity + 1
    while length := int(upto[min(gap, length - 1)]):
        used[length] = min(int(left[length]), gap // length)
        left[length] -= used[length]
        gap -= used[length] * length
    if not gap:
        return used

    smallest = min(used)
    room = gap + smallest
    upto = _largest(left)
    first = np.flatnonzero(left[: room + 1])
    second = upto[np.minimum(first, room - first)]
    second = np.where((second == first) & (left[first] < 2), upto[np.maximum(first - 1, 0)], second)
    both = np.where(second > 0, first + second, 0)
    if len(both) and both.max() > smallest:
        used[smallest] -= 1
        for length in (int(first[both.argmax()]), int(second[both.argmax()])):
            used[length] = used.get(length, 0) + 1
    return {length: n for length, n in used.items() if n}


@dataclass(frozen=True)
class Plan:
    """Where the items of each length go: one row for each length in each kind of sequence.

    Items `first`, `first` + 1, ... of a length fill, `per_sequence` at a time,
    the sequences from `sequence` on, starting at `offset`.
    """

    length: np.ndarray
    first: np.ndarray
    per_sequence: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the items with these lengths and numbers among their length."""
        row = np.searchsorted(self.length << 40 | self.first, length << 40 | number, "right") - 1
        at = number - self.first[row]
        return self.sequence[row] + at // self.per_sequence[row], self.offset[row] + at % self.per_sequence[row] * length


def plan_sequences(items: np.ndarray, capacity: int) -> Plan:
    """Plan from `items[n]`, the number of items of length n, for n from 1 to `capacity`.

    A filling is used again as long as enough items of its lengths are left.
    """
    left, rows, sequence = items.astype(np.int64), [], 0
    done = np.zeros_like(left)
    while left.any():
        used = _fill(left, capacity)
        times = min(int(left[length]) // n for length, n in used.items())
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            rows.append((length, done[length], n, sequence, offset))
            done[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return Plan(*np.ascontiguousarray(table.T))


def pack(items: DataFrame, length: str, capacity: int) -> DataFrame:
    """Every row of `items` with its sequence_id and its offset there, gapless from 0.

    Lengths must lie between 1 and `capacity`; any other, or a null, fails the
    job.  Columns of `items` named sequence_id or offset are replaced.
    """
    kept = [c for c in items.columns if c.lower() not in ("sequence_id", "offset")]
    number, group, start = free_name(items, "number"), free_name(items, "group"), free_name(items, "start_number")
    size = free_name(items, "size")
    checked = F.when(column(items, length).between(1, capacity), column(items, length).cast("long"))
    checked = F.coalesce(checked, F.raise_error(F.lit(f"a length is not between 1 and {capacity}")).cast("long"))
    rows = stored(items.select(*[column(items, c) for c in kept], checked.alias(size), F.monotonically_increasing_id().alias(number)), "packing-items")

    counts = np.zeros(capacity + 1, np.int64)
    for row in rows.groupBy(size).count().collect():
        counts[row[0]] = row[1]
    plan = plan_sequences(counts, capacity)

    # A length that many items share is numbered in groups; what the items hold takes no part in that.
    groups = F.greatest(F.lit(1), F.ceil(F.get(F.lit([int(n) for n in counts]), F.col(size).cast("int")) / GROUP_ITEMS))
    lengths = rows.select(size, number, F.pmod(F.xxhash64(number), groups).alias(group))
    before = Window.partitionBy(size).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    starts = lengths.groupBy(size, group).count().select(size, group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(start))
    within = Window.partitionBy(size, group).orderBy(number)
    numbered = lengths.join(starts, [size, group]).withColumn(start, F.col(start) + F.row_number().over(within) - 1)

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        places = plan.place(lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in places], ["sequence_id", "offset"])

    placed = rows.join(numbered.select(number, place(size, start).alias(group)), number)
    return placed.select(*[column(placed, c) for c in kept], column(placed, group)["sequence_id"].alias("sequence_id"), column(placed, group)["offset"].alias("offset"))
