"""Typing whole Bronze tables into Silver rows under the two policies.

Each policy is a short stack of projections over Bronze built from the column
specification: clean each value once, parse it once, then derive the stored
value and the reject reason (lenient) or the failure check (strict) from the
parsed value.  Catalyst keeps the stacked projections apart where collapsing
them would repeat a parse.  The generated code for all forty columns is large;
``tune_codegen`` keeps it in methods the JIT compiles.  No shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import SparkContext
from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow import spec
from examflow.functions import cleaning as C
from examflow.session import tune_codegen


def _t(name: str) -> str:
    return f"_t_{name}"


def _d(name: str) -> str:
    return f"_d_{name}"


def _r(name: str) -> str:
    return f"_r_{name}"


def _why(name: str) -> str:
    return f"_why_{name}"


def _raw(name: str) -> str:
    return f"_raw_{name}"


REASON_COLUMNS = tuple(c for c in spec.COLUMNS if c.lenient in (spec.NUMBER, spec.SCORE, spec.FIRST_CHAR))
STRICT_NUMBER_COLUMNS = tuple(c for c in spec.COLUMNS if c.strict in (spec.STRICT_INT, spec.STRICT_DECIMAL))

_BUILT: dict = {}


def _once(key: str, build):
    """Column expressions built once per Spark context and reused for every frame.

    They refer to columns by name only, so the same objects apply to any input;
    building them costs thousands of calls into the JVM.
    """
    context = SparkContext._active_spark_context
    entry = _BUILT.get(key)
    if entry is None or entry[0] is not context:
        entry = (context, build())
        _BUILT[key] = entry
    return entry[1]


def _lenient_clean_columns() -> list[SparkColumn]:
    return [C.lenient_clean(c.name).alias(_t(c.name)) for c in spec.COLUMNS]


def _lenient_parse_columns() -> list[SparkColumn]:
    parsed_cols = []
    for c in spec.COLUMNS:
        t = _t(c.name)
        if c.lenient == spec.NUMBER:
            parsed_cols.append(C.lenient_double(t).alias(_d(c.name)))
        elif c.lenient == spec.SCORE:
            parsed_cols += [C.lenient_double(t).alias(_d(c.name)), C.lenient_decimal(t).alias(_r(c.name))]
        elif c.lenient == spec.TEXT:
            parsed_cols.append(C.text_value(t, c.size).alias(c.name))
        else:
            parsed_cols.append(C.first_char(t).alias(_d(c.name)))
    return parsed_cols


def _lenient_value_columns() -> tuple[list[SparkColumn], list[SparkColumn]]:
    values, reasons = [], []
    for c in spec.COLUMNS:
        if c.lenient == spec.NUMBER:
            values.append(C.number_value(_d(c.name), c.dtype).alias(c.name))
            reasons.append(C.number_reason(_d(c.name), c.dtype).alias(_why(c.name)))
        elif c.lenient == spec.SCORE:
            values.append(C.score_value(_d(c.name), _r(c.name)).alias(c.name))
            reasons.append(C.score_reason(_d(c.name), _r(c.name)).alias(_why(c.name)))
        elif c.lenient == spec.TEXT:
            values.append(F.col(c.name))
        else:
            values.append(C.code_value(_d(c.name), c.dtype).alias(c.name))
            reasons.append(C.code_reason(_d(c.name), c.dtype).alias(_why(c.name)))
    return values, reasons


def lenient_typed(bronze: DataFrame, id_col: str = "id", keep: Sequence[str] = (), raw: bool = False) -> DataFrame:
    """bronze_id, `keep`, the 40 lenient values and one ``_why_<column>`` reject reason per rejectable column.

    With `raw`, the Bronze text of each column is carried along as ``_raw_<column>``.
    """
    tune_codegen(bronze.sparkSession)
    carried = ["bronze_id", *keep, *([_raw(c.name) for c in spec.COLUMNS] if raw else [])]
    cleaned = bronze.select(
        F.col(id_col).alias("bronze_id"),
        *keep,
        *([F.col(c.name).alias(_raw(c.name)) for c in spec.COLUMNS] if raw else []),
        *_once("lenient_clean", _lenient_clean_columns),
    )
    parsed = cleaned.select(*carried, *_once("lenient_parse", _lenient_parse_columns))
    values, reasons = _once("lenient_values", _lenient_value_columns)
    return parsed.select(*carried, *values, *reasons)


def any_reason() -> SparkColumn:
    """True when any rejectable column of a lenient_typed row has a reject reason."""
    return _once("any_reason", lambda: reduce(lambda a, b: a | b, [F.col(_why(c.name)).isNotNull() for c in REASON_COLUMNS]))


def lenient_flagged(bronze: DataFrame, id_col: str = "id") -> DataFrame:
    """bronze_id and whether the lenient load sets the row aside."""
    return lenient_typed(bronze, id_col).select("bronze_id", any_reason().alias("rejected"))


def lenient_kept_ids(bronze: DataFrame, id_col: str = "id") -> DataFrame:
    """bronze_id of the rows the lenient load keeps (only the reject checks are evaluated)."""
    flagged = lenient_flagged(bronze, id_col)
    return flagged.select(F.inline(F.when(~F.col("rejected"), F.array(F.struct("bronze_id")))))


def lenient_rows(
    bronze: DataFrame, id_col: str = "id", keep: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Bronze rows the lenient load keeps, typed: bronze_id, `keep` and the 40 columns (or just `columns`).

    Rows are kept or dropped by a generator (one row or none per input row)
    rather than a filter: Catalyst would push a filter below the stacked
    projections and re-evaluate every parse inside the reject condition.
    Catalyst does not prune unused fields through the generator, so callers
    that read a few columns name them in `columns`; the reject checks always
    cover every column.
    """
    wanted = list(spec.COLUMN_NAMES if columns is None else columns)
    kept = F.when(~any_reason(), F.array(F.struct("bronze_id", *keep, *wanted)))
    return lenient_typed(bronze, id_col, keep).select(F.inline(kept))


def _reject_entries() -> SparkColumn:
    """The values of a lenient_typed row (with raw text) that make the load set it aside."""
    entries = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("column_name"),
                F.col(_raw(c.name)).alias("raw_value"),
                F.col(_why(c.name)).alias("reason"),
            )
            for c in REASON_COLUMNS
        ]
    )
    return F.filter(entries, lambda e: e["reason"].isNotNull())


def lenient_rejects(bronze: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per (bronze_id, column) whose value makes the lenient load set the row aside."""
    return lenient_typed(bronze, id_col, raw=True).select("bronze_id", F.inline(_reject_entries()))


def lenient_rows_with_rejects(bronze: DataFrame, id_col: str = "id", keep: Sequence[str] = ()) -> DataFrame:
    """Every Bronze row typed, with the array `rejects` of its unstorable values; rows to keep have none.

    An entry for each rejectable column is built only for the few rows that have a reject.
    """
    typed = lenient_typed(bronze, id_col, keep, raw=True)
    rejects = F.when(any_reason(), _reject_entries()).otherwise(F.array())
    return typed.select("bronze_id", *keep, *spec.COLUMN_NAMES, rejects.alias("rejects"))


def _strict_parsed(bronze: DataFrame, id_col: str, keep: Sequence[str], raw: bool) -> DataFrame:
    """bronze_id, `keep`, final text/flag values, and trimmed text plus parsed number per number column."""
    tune_codegen(bronze.sparkSession)
    carried = ["bronze_id", *keep, *([_raw(c.name) for c in spec.COLUMNS] if raw else [])]
    texts = bronze.select(
        F.col(id_col).alias("bronze_id"),
        *keep,
        *([F.col(c.name).alias(_raw(c.name)) for c in spec.COLUMNS] if raw else []),
        *_once("strict_texts", _strict_text_columns),
    )
    return texts.select(*carried, *_once("strict_parse", _strict_parse_columns))


def _strict_text_columns() -> list[SparkColumn]:
    return [
        (C.strict_number_text(c) if c in STRICT_NUMBER_COLUMNS else C.strict_text_value(c)).alias(
            _t(c.name) if c in STRICT_NUMBER_COLUMNS else c.name
        )
        for c in spec.COLUMNS
    ]


def _strict_parse_columns() -> list[SparkColumn]:
    return [
        *[F.col(c.name) if c not in STRICT_NUMBER_COLUMNS else F.col(_t(c.name)) for c in spec.COLUMNS],
        *[C.strict_parse(c, _t(c.name)).alias(_d(c.name)) for c in STRICT_NUMBER_COLUMNS],
    ]


def _strict_value_columns() -> list[SparkColumn]:
    return [
        (C.strict_parsed_value(c, _d(c.name)) if c in STRICT_NUMBER_COLUMNS else F.col(c.name)).alias(c.name)
        for c in spec.COLUMNS
    ]


def _first_strict_failure() -> SparkColumn:
    """The message for a row's first value that does not cast, or NULL."""
    return F.coalesce(
        *[C.failure_message(c, C.strict_parsed_failure(c, _t(c.name), _d(c.name)), _t(c.name)) for c in STRICT_NUMBER_COLUMNS]
    )


def strict_rows(
    bronze: DataFrame,
    id_col: str = "id",
    checked: bool = True,
    keep: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Every Bronze row typed by the strict rules: bronze_id, `keep` and the 40 columns (or just `columns`).

    With `checked`, a value that does not cast fails the job with a message
    naming its column, whether or not the caller reads that column: rows come
    out of a generator that needs the check of all columns, which Catalyst
    can't prune.  Otherwise such a value is NULL.
    """
    parsed = _strict_parsed(bronze, id_col, keep, raw=False)
    wanted = ["bronze_id", *keep, *(spec.COLUMN_NAMES if columns is None else columns)]
    values = _once("strict_values", _strict_value_columns)
    if not checked:
        return parsed.select("bronze_id", *keep, *values).select(*wanted)
    typed = parsed.select("bronze_id", *keep, *values, _once("strict_failure", _first_strict_failure).alias("_failure"))
    row = F.when(F.col("_failure").isNull(), F.array(F.struct(*wanted))).otherwise(F.raise_error(F.col("_failure")))
    return typed.select(F.inline(row))


def strict_blockers(bronze: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per (id, column) whose value would make the strict typing fail."""
    parsed = _strict_parsed(bronze, id_col, (), raw=True)
    flags = parsed.select(
        "bronze_id",
        *[_raw(c.name) for c in STRICT_NUMBER_COLUMNS],
        *[C.strict_parsed_failure(c, _t(c.name), _d(c.name)).alias(_why(c.name)) for c in STRICT_NUMBER_COLUMNS],
    )
    entries = F.array(
        *[
            F.struct(F.lit(c.name).alias("column_name"), F.col(_raw(c.name)).alias("raw_value"), F.col(_why(c.name)).alias("bad"))
            for c in STRICT_NUMBER_COLUMNS
        ]
    )
    return flags.select(F.col("bronze_id").alias("id"), F.inline(F.filter(entries, lambda e: e["bad"]))).select(
        "id", "column_name", "raw_value"
    )


def policy_disagreements(bronze: DataFrame, id_col: str = "id") -> DataFrame:
    """Value-by-value differences between the lenient and strict typing of the same Bronze rows.

    Typed values are compared as text; the lenient side reads 'REJECT' where its
    own value makes the lenient load set the row aside.  Strict values assume the
    strict typing succeeds.
    """
    lenient = lenient_typed(bronze, id_col, raw=True)
    lenient_text = lenient.select(
        "bronze_id",
        *[_raw(c.name) for c in spec.COLUMNS],
        *[
            (
                F.when(F.col(_why(c.name)).isNotNull(), F.lit("REJECT")).otherwise(C.as_text(c.name, c.dtype))
                if c in REASON_COLUMNS
                else C.as_text(c.name, c.dtype)
            ).alias(f"_l_{c.name}")
            for c in spec.COLUMNS
        ],
    )
    raw_and_lenient = [*[_raw(c.name) for c in spec.COLUMNS], *[f"_l_{c.name}" for c in spec.COLUMNS]]
    strict = strict_rows(
        lenient_text.select(
            F.col("bronze_id").alias("id"), *[F.col(_raw(c.name)).alias(c.name) for c in spec.COLUMNS], *raw_and_lenient
        ),
        checked=False,
        keep=raw_and_lenient,
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("column_name"),
                F.col(_raw(c.name)).alias("raw_value"),
                F.col(f"_l_{c.name}").alias("lenient_value"),
                C.as_text(c.name, c.dtype).alias("strict_value"),
            )
            for c in spec.COLUMNS
        ]
    )
    return (
        strict.select("bronze_id", F.inline(F.filter(entries, lambda e: ~e["lenient_value"].eqNullSafe(e["strict_value"]))))
    )
