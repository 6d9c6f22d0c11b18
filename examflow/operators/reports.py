"""Grouped report operators over typed Silver rows.

Every report is one scan, a filter, a partial aggregate on each task, one
shuffle of the partial results and a final aggregate: a key that holds a
third of all rows costs no more than any other, because each task has already
reduced its rows to one partial row per key before the shuffle.  Labels are
attached after aggregation, when only one row per key is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow.functions import measures

SUBJECT_MEANS = (
    ("media_matematica", "nu_nota_mt"),
    ("media_ciencias_natureza", "nu_nota_cn"),
    ("media_ciencias_humanas", "nu_nota_ch"),
    ("media_linguagens", "nu_nota_lc"),
    ("media_redacao", "nu_nota_redacao"),
)
MATH_AND_ESSAY = (("media_matematica", "nu_nota_mt"), ("media_redacao", "nu_nota_redacao"))


def score_summary(
    df: DataFrame,
    keys: Sequence[str],
    means: Sequence[tuple[str, str]] = SUBJECT_MEANS,
    with_share_above: bool = False,
) -> DataFrame:
    """Per group: row count, exact subject means, composite mean and optionally the share above 700."""
    aggs = [F.count(F.lit(1)).alias("total_participantes")]
    aggs += [measures.exact_mean(col).alias(out) for out, col in means]
    aggs.append(measures.composite_mean().alias("media_geral"))
    if with_share_above:
        aggs.append(measures.share_above("nu_nota_mt").alias("perc_nota_acima_700"))
    return df.groupBy(*keys).agg(*aggs)


def band_histogram(df: DataFrame, keys: Sequence[str] = (), score: str = "nu_nota_redacao") -> DataFrame:
    """Rows per essay band (and per key), each band's share of its group's rows.

    The share's window runs over the aggregated rows only: at most eight per group.
    """
    counted = (
        df.groupBy(*keys, measures.essay_band(score).alias("faixa_nota"))
        .agg(F.count(F.lit(1)).alias("total_participantes"))
    )
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return counted.select(
        *keys,
        "faixa_nota",
        measures.band_ordinal("faixa_nota").alias("ordem"),
        "total_participantes",
        measures.safe_percent(F.col("total_participantes"), F.sum("total_participantes").over(whole)).alias("percentual"),
    )


def distinct_dimension(df: DataFrame, key: str, label_col: str, label) -> DataFrame:
    """The observed codes of a key, each labelled once."""
    return df.select(key).distinct().select(key, label.alias(label_col))


def dimension_join(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner many-to-one join of fact rows to a dimension whose size is one row per code.

    The dimension is broadcast: it has one row per distinct code of a short
    integer column, so it never holds more than 65,536 rows.
    """
    return fact.join(F.broadcast(dim), key, "inner")


def with_run_time(df: DataFrame, column: str, run_at) -> DataFrame:
    """Add an audit time column holding one value for the whole run."""
    return df.withColumn(column, F.lit(run_at).cast(T.TimestampType()))


# ---------------------------------------------------------------- one pass ---
#
# The reports differ only in their grouping key, so they can share one scan
# and one shuffle: a grouping-sets aggregate keeps exact sums and counts per
# (report key, value), and each report is derived from its slice.  Dropping a
# report's NULL-key group is the same as filtering NULL keys before grouping.


def partial_aggregates(scores=tuple(col for _, col in SUBJECT_MEANS)) -> list:
    """Aggregates whose results are exact partial sums and counts (streaming state keeps these too)."""
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("nu_nota_mt") > F.lit(700)).alias("_above")]
    for col in scores:
        aggs += [F.sum(F.col(col).cast(T.DecimalType(8, 2))).alias(f"_sum_{col}"), F.count(col).alias(f"_n_{col}")]
    aggs.append(F.sum(measures.zero_filled_total()).alias("_sum_total"))
    return aggs


def grouped_partials(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact partial sums and counts per value of each key, in one aggregation (grouping sets)."""
    return df.groupingSets([[k] for k in keys], *keys).agg(*partial_aggregates(), F.grouping_id().alias("_set"))


def slice_for(partials: DataFrame, keys: Sequence[str], key: str) -> DataFrame:
    """The rows of one key's grouping set, without its NULL-key group."""
    set_id = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k != key)
    return partials.where((F.col("_set") == F.lit(set_id)) & F.col(key).isNotNull())


def summary_from_partials(
    partials: DataFrame, keys: Sequence[str], means: Sequence[tuple[str, str]] = SUBJECT_MEANS, with_share_above: bool = False
) -> DataFrame:
    """score_summary's columns, computed from exact partial sums and counts and rounded once."""
    cols = [*keys, F.col("_rows").alias("total_participantes")]
    for out, col in means:
        mean = F.try_divide(F.col(f"_sum_{col}"), F.col(f"_n_{col}").cast(T.DecimalType(19, 0)))
        cols.append(measures.rounded(mean).alias(out))
    rows = (F.col("_rows") * F.lit(len(SUBJECT_MEANS))).cast(T.DecimalType(19, 0))
    cols.append(measures.rounded(F.col("_sum_total") / rows).alias("media_geral"))
    if with_share_above:
        cols.append(measures.safe_percent(F.col("_above"), F.col("_rows")).alias("perc_nota_acima_700"))
    return partials.select(*cols)


def histogram_from_partials(partials: DataFrame, key: str) -> DataFrame:
    """band_histogram's columns from the band slice of the partials."""
    return partials.select(
        key,
        measures.band_ordinal(key).alias("ordem"),
        F.col("_rows").alias("total_participantes"),
        measures.safe_percent(F.col("_rows"), F.sum("_rows").over(Window.partitionBy())).alias("percentual"),
    )
