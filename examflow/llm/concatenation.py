"""Concatenate and cut: token ids of all texts end to end, cut into sequences of one length.

The first pass stores the ids and, for each text, how many ids stand before it in
its task.  Prefix sums over the tasks' totals then give every text its place in
the whole stream, and the second pass cuts texts where a sequence ends.  No ids
are shuffled, and only the last sequence can be shorter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examflow.llm import word_bpe
from examflow.llm.columns import column, free_name
from examflow.llm.storage import stored

ID_BYTES = 4


def cut_into_sequences(docs: DataFrame, text: str, length: int, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """The pieces of every document, with its columns but for `text`, placed in sequences of `length` ids.

    Each text is encoded by `word_bpe` and followed by `end_id`; a null text is
    empty.  Documents follow each other as they are read.  Each piece has start
    (the document's ids before it), length, piece_ids (packed 32-bit integers),
    document_ids (their number in the document), sequence_id and offset there,
    gapless from 0; columns of `docs` with these names are replaced.
    """
    added = ("start", "length", "piece_ids", "document_ids", "sequence_id", "offset")
    kept = [c for c in docs.columns if c.lower() not in (*added, text.lower())]
    own, task = free_name(docs, "stream"), free_name(docs, "task")
    stream = word_bpe.token_stream(column(docs, text), end_id, tokenizer)
    laid = stored(docs.select(*[column(docs, c) for c in kept], stream.alias(own), F.spark_partition_id().alias(task)), "token-ids")
    ids = F.col(own)["ids"]
    count = (F.octet_length(ids) / ID_BYTES).cast("long")

    # One row for each task of the first pass, of which Spark's driver keeps a record anyway.
    totals = laid.groupBy(task).agg(F.sum(count).alias("total"))
    earlier = Window.orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(task, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("task_start"))
    placed = laid.join(F.broadcast(starts), task)

    first = F.col("task_start") + F.col(own)["ids_before"]
    width = F.lit(length).cast("long")

    def piece(sequence: Column) -> Column:
        start = F.greatest(sequence * width - first, F.lit(0))
        end = F.least((sequence + 1) * width - first, count)
        return F.struct(
            start.alias("start"),
            (end - start).alias("length"),
            F.substring(ids, (start * ID_BYTES + 1).cast("int"), ((end - start) * ID_BYTES).cast("int")).alias("piece_ids"),
            count.alias("document_ids"),
            sequence.alias("sequence_id"),
            (first + start - sequence * width).alias("offset"),
        )

    sequences = F.sequence(F.floor(first / width), F.floor((first + count - 1) / width))
    pieces = placed.select(*[column(placed, c) for c in kept], F.explode(F.transform(sequences, piece)).alias(own))
    return pieces.select(*[column(pieces, c) for c in kept], *[column(pieces, own)[name].alias(name) for name in added])
