"""Column expressions for the report measures.

Means are computed from decimal sums and counts and rounded once at the end,
never with ``avg``: Spark's ``avg`` of a decimal(6,2) column keeps only four
extra digits before the final rounding, which can move a mean that lies just
below a half-cent up by one cent.  Decimal division of a sum by a count keeps
enough digits for the rounding to be exact.
"""

from __future__ import annotations

from pyspark.sql import Column as SparkColumn
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow import spec


def _col(c) -> SparkColumn:
    return F.col(c) if isinstance(c, str) else c


def zero_filled_total(cols=spec.SCORE_COLUMNS) -> SparkColumn:
    """Sum of the scores with each NULL taken as 0 (exact decimal)."""
    total = None
    for c in cols:
        term = F.coalesce(_col(c), F.lit(0).cast(spec.SCORE_TYPE))
        total = term if total is None else total + term
    return total


def composite_score(cols=spec.SCORE_COLUMNS) -> SparkColumn:
    """Row mean of the scores counting NULL as 0; the divisor is always the number of scores."""
    return (zero_filled_total(cols) / F.lit(len(cols))).cast(T.DecimalType(7, 3))


def rounded(c, dtype: T.DecimalType = spec.SCORE_TYPE) -> SparkColumn:
    """Round half away from zero to the type's places and cast to it."""
    return F.round(_col(c), dtype.scale).cast(dtype)


def exact_mean(c) -> SparkColumn:
    """Aggregate: mean of the non-NULL values, exact until rounded to 2 places; NULL if none."""
    col = _col(c)
    # A decimal(18,2) sum over a decimal(19,0) count divides without losing digits.
    total = F.sum(col.cast(T.DecimalType(8, 2)))
    return rounded(F.try_divide(total, F.count(col).cast(T.DecimalType(19, 0))))


def composite_mean(cols=spec.SCORE_COLUMNS) -> SparkColumn:
    """Aggregate: mean of the composite score over all rows of the group, rounded once."""
    rows = (F.count(F.lit(1)) * F.lit(len(cols))).cast(T.DecimalType(19, 0))
    return rounded(F.sum(zero_filled_total(cols)) / rows)


def safe_percent(part, whole) -> SparkColumn:
    """100 x part / whole rounded half away from zero to 2 places; NULL when whole is 0.

    Computed as hundredths of a percent, 10000 x part / whole, in a decimal wide
    enough that the rounding to a whole number is exact for any row count.
    """
    basis_points = (_col(part).cast(T.LongType()) * F.lit(10000)).cast(T.DecimalType(19, 0))
    ratio = F.try_divide(basis_points, _col(whole).cast(T.DecimalType(18, 0)))
    return (F.round(ratio, 0) / F.lit(100)).cast(spec.PERCENT_TYPE)


def share_above(c, threshold: int = spec.TOP_SCORE_THRESHOLD) -> SparkColumn:
    """Aggregate: percentage of the group's rows whose value is strictly above the threshold."""
    return safe_percent(F.count_if(_col(c) > F.lit(threshold)), F.count(F.lit(1)))


def essay_band(c="nu_nota_redacao") -> SparkColumn:
    """Label of the essay-score band; the first matching band wins."""
    col = _col(c)
    expr = F.when(col.isNull(), F.lit(spec.ESSAY_NULL_BAND)).when(col == 0, F.lit(spec.ESSAY_ZERO_BAND))
    for upper, label in spec.ESSAY_BANDS:
        expr = expr.when(col < upper, F.lit(label))
    return expr.otherwise(F.lit(spec.ESSAY_TOP_BAND))


def band_ordinal(label) -> SparkColumn:
    """Sort order of a band, read from the first character of its label."""
    return F.substring(_col(label), 1, 1).cast(T.ShortType())


def case_label(c, mapping: dict[int, str], default: str) -> SparkColumn:
    """Label a code with a simple CASE over the mapping, falling back to the default."""
    col = _col(c)
    expr = None
    for code, label in sorted(mapping.items()):
        expr = (F.when if expr is None else expr.when)(col == code, F.lit(label))
    return expr.otherwise(F.lit(default))


def age_label(c="tp_faixa_etaria") -> SparkColumn:
    return case_label(c, spec.AGE_LABELS, spec.AGE_DEFAULT)


def school_label(c="tp_escola") -> SparkColumn:
    return case_label(c, spec.SCHOOL_LABELS, spec.SCHOOL_DEFAULT)
