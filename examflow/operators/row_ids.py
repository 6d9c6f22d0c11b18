"""Dense row numbering without a global sort in one task.

``row_number()`` over an unpartitioned window would pull every row into a
single task, and ``monotonically_increasing_id`` leaves gaps.  Instead the
rows are cut into buckets of at most ``bucket_rows`` consecutive sequence
values per group; a small table of bucket sizes gives each bucket its offset,
and rows are numbered inside their bucket.  Every window then holds at most
``bucket_rows`` rows however the data is skewed (one archive holding a third
of all lines is cut into many buckets), and the result is deterministic, so a
recomputed task after an executor loss yields the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKET_ROWS = 1 << 18
# Buckets whose sizes are summed up in one task; the next step sees one row for all of them.
SPAN_BUCKETS = 1 << 12


def _bucket(seq: str, bucket_rows: int):
    return F.floor(F.col(seq).cast(T.DecimalType(20, 0)) / F.lit(bucket_rows)).cast(T.LongType())


def dense_row_id(
    df: DataFrame,
    order: Sequence[str],
    seq: str,
    id_col: str = "id",
    start: int = 1,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Number rows start, start+1, ... in ascending order of (*order, seq), without gaps.

    (*order, seq) must identify a row, hold no NULL, and `seq` must be integral.  The single
    ordered pass sees one row per group and `SPAN_BUCKETS` buckets, so it stays small even
    where sequence values lie far apart.

    `keys`, when given, is a cheaper frame with the same (*order, seq) rows as
    `df`, used only to count the buckets.
    """
    counted = (df if keys is None else keys).withColumn("_bucket", _bucket(seq, bucket_rows))
    keys = [*order, "_bucket"]
    # Named, the number of partitions is kept.  Ids compress so well that partitions joined by their
    # size in bytes would put many millions of rows in one task, which sorts them.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.withColumn("_bucket", _bucket(seq, bucket_rows)).repartition(partitions, *keys)
    sizes = counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    # Sparse sequence values make many small buckets: they are summed up span by span, then the spans.
    sizes = sizes.withColumn("_span", F.floor(F.col("_bucket") / F.lit(SPAN_BUCKETS)))
    span = [*order, "_span"]
    spans = sizes.groupBy(*span).agg(F.sum("_rows").alias("_rows"))
    earlier = Window.orderBy(*span).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*span).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.select(*span, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within_span = sizes.select(*span, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    offsets = within_span.join(starts, span).select(*keys, (F.col("_start") + F.col("_before")).cast(T.LongType()).alias("_offset"))
    # The join and the window share the (group, bucket) partitioning: one shuffle of the rows.
    within = Window.partitionBy(*keys).orderBy(F.col(seq).asc())
    numbered = bucketed.join(offsets, keys, "inner").withColumn(
        id_col, F.col("_offset") + F.row_number().over(within).cast(T.LongType()) + F.lit(start - 1)
    )
    return numbered.drop("_bucket", "_offset")


# Sequence values whose presence one bitmap holds, and the bytes of that bitmap.
_BITMAP_BITS = 1 << 15
_BITMAP_BYTES = _BITMAP_BITS // 8
# A row of the lookup tables beside its group's text and its bitmap.
_ENTRY_BYTES = 128
# The lookup tables go to every executor up to this size.
LOOKUP_BYTES = 64 << 20


def _keys(df: DataFrame, order: Sequence[str], seq: str) -> DataFrame:
    """The rows' keys alone, with the bucket of 32,768 and the span of 2^27 consecutive values they lie in."""
    value = F.col(seq).cast(T.LongType())
    return df.select(*order, value.alias("_seq"), F.shiftright(value, 15).alias("_bucket"), F.shiftright(value, 27).alias("_span"))


def key_counts(df: DataFrame, order: Sequence[str], seq: str) -> DataFrame:
    """How many rows (`_rows`) each group has per bucket of sequence values, with the first and the last of these."""
    extent = [F.min("_seq").alias("_first"), F.max("_seq").alias("_last")]
    return _keys(df, order, seq).groupBy(*order, "_span", "_bucket").agg(F.count(F.lit(1)).alias("_rows"), *extent)


def dense_row_id_in_place(
    df: DataFrame,
    order: Sequence[str],
    seq: str,
    id_col: str = "id",
    start: int = 1,
    lookup_bytes: int = LOOKUP_BYTES,
    counts: DataFrame | None = None,
) -> DataFrame:
    """The ids of `dense_row_id`, worked out where the rows lie, so that no row is moved.

    An id follows from the row's sequence value and the values missing before it.
    A range of up to 2^27 values without a gap takes one entry of a lookup table,
    whatever its rows; where values are missing, a bitmap for each 32,768 of them
    tells which are there.  Measuring that table and filling it read the keys
    alone.  If it is larger than `lookup_bytes`, rows are shuffled to their ids.

    The keys are counted when this is called, so `df` should be cheap to read again.
    Where it isn't, pass the stored `key_counts` of the same keys as `counts`: keys are
    then read again only where values are missing.
    """
    value = F.col(seq).cast(T.LongType())
    bucket = F.shiftright(value, 15)
    span = F.shiftright(value, 27)
    group = [*order, "_span"]
    keys = _keys(df, order, seq)

    extent = [F.min("_first").alias("_first"), F.max("_last").alias("_last")]
    gapless = F.col("_last") - F.col("_first") + 1 == F.col("_rows")
    buckets = (key_counts(df, order, seq) if counts is None else counts).withColumn("_gapless", gapless)
    text_bytes = F.octet_length(F.concat_ws("", *[F.col(c).cast("string") for c in order])) if order else F.lit(0)
    entry = (text_bytes + _ENTRY_BYTES).cast("long")
    sizes = F.sum(entry + F.when(F.col("_gapless"), 0).otherwise(_BITMAP_BYTES)).alias("_bytes")
    spans = buckets.groupBy(*group).agg(F.sum("_rows").alias("_rows"), *extent, sizes).withColumn("_whole", gapless)
    needed = spans.agg(F.sum(entry), F.sum(F.when(~F.col("_whole"), F.col("_bytes")))).first()
    if (needed[0] or 0) + (needed[1] or 0) > lookup_bytes:
        return dense_row_id(df, order, seq, id_col, start)

    earlier = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.select(*group, "_whole", F.col("_first").alias("_span_first"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    located = df.withColumn("_span", span).join(F.broadcast(starts), group)
    before = F.col(seq) - F.col("_span_first")
    if needed[1]:
        within = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        broken = buckets.join(F.broadcast(starts.where(~F.col("_whole")).select(*group)), group)
        broken = broken.select(*group, "_bucket", "_gapless", "_first", F.coalesce(F.sum("_rows").over(within), F.lit(0)).alias("_before"))
        # Keys of one bucket meet before their bitmap is built: scattered keys would make a bitmap in every task.
        holed = keys.join(F.broadcast(broken.where(~F.col("_gapless")).select(*group, "_bucket")), [*group, "_bucket"])
        position = F.col("_seq").bitwiseAND(F.lit(_BITMAP_BITS - 1))
        bitmaps = holed.repartition(*group, "_bucket").groupBy(*group, "_bucket").agg(F.bitmap_construct_agg(position).alias("_present"))
        lookup = broken.join(bitmaps, [*group, "_bucket"], "left")
        located = located.withColumn("_bucket", bucket).join(F.broadcast(lookup), [*group, "_bucket"], "left")
        within_bucket = F.when(F.col("_gapless"), F.col(seq) - F.col("_first")).otherwise(_present_before(value))
        before = F.when(F.col("_whole"), before).otherwise(F.col("_before") + within_bucket)
    numbered = located.withColumn(id_col, (F.col("_start") + before + F.lit(start)).cast(T.LongType()))
    return numbered.select(*[c for c in df.columns if c != id_col], id_col)


def _present_before(value: Column) -> Column:
    """How many values of the bitmap `_present` lie before this one."""
    position = value.bitwiseAND(F.lit(_BITMAP_BITS - 1)).cast("int")
    whole_bytes = F.shiftright(position, 3)
    own_byte = F.conv(F.hex(F.substring("_present", whole_bytes + 1, F.lit(1))), 16, 10).cast("int")
    lower_bits = F.element_at(F.array(*[F.lit((1 << k) - 1) for k in range(8)]), position.bitwiseAND(F.lit(7)) + 1)
    return F.bitmap_count(F.substring("_present", F.lit(1), whole_bytes)) + F.bit_count(own_byte.bitwiseAND(lower_bits))
