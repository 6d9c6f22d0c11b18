"""What each document filter removes, by itself and in every order of the filters.

The filters that a document fails form a bit mask, so a part of the corpus is
described by its number of documents with each mask.  A walk in Gray-code order
visits every set of filters by switching one of them on or off: each mask keeps
a counter of the active filters that it fails, and its documents leave or come
back when the counter leaves or reaches zero.  The survivors of every set are
stored; what a filter removes at a step of an order is the difference of two sets.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every order is reported, so their number must stay small.
MOST_FILTERS = 7


def survivors(cells: np.ndarray) -> np.ndarray:
    """For each set of filters, what none of them removes; `cells` and the result have a row for each bit mask."""
    masks = np.arange(len(cells))
    failures = np.zeros(len(cells), np.int64)
    states = np.empty_like(cells)
    states[0] = running = cells.sum(axis=0)
    active = 0
    for step in range(1, len(cells)):
        toggled = step & -step
        active ^= toggled
        failing = masks & toggled > 0
        if active & toggled:
            running = running - cells[failing & (failures == 0)].sum(axis=0)
            failures[failing] += 1
        else:
            failures[failing] -= 1
            running = running + cells[failing & (failures == 0)].sum(axis=0)
        states[active] = running
    return states


def _orders(names: list[str], cells: np.ndarray) -> dict[str, np.ndarray]:
    """The report columns, a value for each step of each order; column k + 1 of `cells` is lost kind k."""
    states = survivors(cells)
    orders = np.array(list(itertools.permutations(range(len(names)))))
    alone = 1 << orders
    after = np.cumsum(alone, axis=1)
    lost = states[after - alone] - states[after]
    removed = lost[:, :, 0]
    every = len(cells) - 1
    totals = np.array([removed[orders == k].sum() for k in range(len(names))])
    return {
        "filter_order": np.repeat(["".join(names[k] for k in order) for order in orders], len(names)),
        "step": np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders)),
        "kept": states[after][:, :, 0].ravel(),
        "removed": removed.ravel(),
        "redundant": (states[0] - states[alone])[:, :, 0].ravel() - removed.ravel(),
        "unique_fails": (states[every - alone] - states[every])[:, :, 0].ravel(),
        "shapley": totals[orders].ravel(),
    } | {f"lost_{k}": lost[:, :, k + 1].ravel() for k in range(cells.shape[1] - 1)}


def audit_filters(docs: DataFrame, part: Column, fails: Mapping[str, Column], lost: Mapping[str, Column]) -> DataFrame:
    """One row per part of `docs`, order of the filters and step in it, counting documents.

    `fails` maps the name of each filter to its failure condition, `lost` maps
    result columns to conditions on documents whose removal is to be counted; a
    null condition doesn't hold.  Columns: part, filter_order (the names in a row),
    step (from 1), kept after the step, removed by it, redundant (failing its
    filter, removed earlier), unique_fails (failing no other filter), the columns
    of `lost`, and shapley, all that the filter removes over all orders.  Rows
    count once each, repeated ones too; an empty table has no parts.
    """
    if not 1 <= len(fails) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited, not {len(fails)}")
    names = list(fails)
    bits = [F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(fails.values())]
    kinds = [condition.alias(f"kind_{k}") for k, condition in enumerate(lost.values())]
    masks = docs.select(part.alias("part"), sum(bits[1:], bits[0]).alias("mask"), *kinds)
    counts = [F.count("*").alias("documents"), *[F.count_if(f"kind_{k}").alias(f"lost_{k}") for k in range(len(lost))]]
    # At most 2**filters rows for each part, whatever its size.
    cells = masks.groupBy("part", "mask").agg(*counts)
    part_type = cells.schema["part"].dataType.simpleString()
    n_counts = 1 + len(lost)

    def steps(own: pa.Table) -> pa.Table:
        table = np.zeros((1 << len(names), n_counts), np.int64)
        table[own["mask"].to_numpy()] = np.stack([own[i + 2].to_numpy() for i in range(n_counts)], axis=1)
        columns = _orders(names, table)
        rows = math.factorial(len(names)) * len(names)
        return pa.table({"part": pa.repeat(own["part"][0], rows), **columns})

    counted = ", ".join(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "shapley", *[f"lost_{k}" for k in range(len(lost))]))
    report = cells.groupBy("part").applyInArrow(steps, f"part {part_type}, filter_order string, step int, {counted}")
    return report.withColumnsRenamed({f"lost_{k}": name for k, name in enumerate(lost)})


def repeats_earlier(docs: DataFrame, doc_id: str, digest: str) -> DataFrame:
    """`docs` with a column `repeated`: whether a smaller `doc_id` has the same digest.

    Rows without a digest or an id repeat nothing.  Only digests found twice are
    joined back, and Spark splits the rows of a very frequent one among tasks.
    """
    first = docs.groupBy(digest).agg(F.min(doc_id).alias("first_id"), F.count("*").alias("copies")).filter("copies > 1")
    return docs.join(first.drop("copies"), digest, "left").withColumn("repeated", F.coalesce(F.col(doc_id) > F.col("first_id"), F.lit(False))).drop("first_id")
