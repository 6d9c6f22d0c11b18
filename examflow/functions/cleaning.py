"""Column expressions that type Bronze text under the two policies.

Every function here returns a ``Column`` built from ``pyspark.sql.functions``,
so the typing of a whole table is one projection that stays inside whole-stage
code generation; nothing runs in Python per row.

Lenient policy: forgiving.  Values are stripped of Unicode whitespace, read as
numbers the way Python's ``float`` reads them, truncated or rounded, and
unreadable text becomes NULL.  A value that reads as a number but cannot be
stored (infinite, or outside the column type) and a code whose first character
does not convert make the row a *reject*; the ``*_reason`` expressions say why.

Strict policy: exact.  Values are trimmed of spaces only and must be plain
integers or decimals; anything else fails the job through ``raise_error`` with
a message that names the column.
"""

from __future__ import annotations

from pyspark.sql import Column as SparkColumn
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow import spec

OUT_OF_RANGE = "out_of_range"
BAD_CODE = "bad_code"

# Largest absolute value a decimal(6,2) score holds.
_SCORE_LIMIT = "9999.99"


def _char_class(chars: str) -> str:
    return "[" + "".join(f"\\x{{{ord(ch):X}}}" for ch in chars) + "]"


# Python's float grammar restricted to ASCII digits: optional sign, digits
# with single underscores between them, optional fraction and exponent, or
# inf / infinity / nan in any case.
_DIGITS = "[0-9](?:_?[0-9])*"
_NUMERIC = f"(?:{_DIGITS}(?:\\.(?:{_DIGITS})?)?|\\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
FLOAT_PATTERN = f"^[+-]?(?:{_NUMERIC}|(?i:inf|infinity|nan))$"

_WS = _char_class(spec.STRICT_NUMBER_SPACE)
STRICT_INT_PATTERN = f"^{_WS}*[+-]?[0-9]+{_WS}*$"
STRICT_DECIMAL_PATTERN = f"^{_WS}*[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+){_WS}*$"


def _col(c) -> SparkColumn:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- lenient ---
#
# The lenient rules are written as three steps so that a table can be typed in
# stacked projections: clean the text once, parse it once, then derive both the
# stored value and the reject reason from the parsed value.


def lenient_clean(c) -> SparkColumn:
    """Strip Unicode whitespace at both ends; '', 'nan', 'NaN', 'None' become NULL."""
    stripped = F.btrim(_col(c), F.lit(spec.LENIENT_STRIP_CHARS))
    return F.when(~stripped.isin(*spec.LENIENT_NULL_WORDS), stripped)


# Characters of plain numeric text.  On this alphabet Python's float grammar and
# the JVM's number parsing accept exactly the same strings, so such text is cast
# directly; anything else (underscores, inf/nan words, stray letters) goes
# through the full grammar check first.
_PLAIN_NUMBER_CHARS = "0123456789.+-eE"


def _is_plain_number(text: SparkColumn) -> SparkColumn:
    return F.translate(text, _PLAIN_NUMBER_CHARS, "") == F.lit("")


# Digit strings up to this length are exact in a double, so reading them as a
# long gives the same number as Python's float, without a floating-point parse.
_EXACT_DIGITS = 15


def _lenient_parse(cleaned, target) -> SparkColumn:
    pointed = F.translate(_col(cleaned), ",", ".")
    digits_only = (F.translate(pointed, "0123456789", "") == F.lit("")) & (F.length(pointed) <= _EXACT_DIGITS)
    return (
        F.when(digits_only, pointed.try_cast("bigint").cast(target))
        .when(_is_plain_number(pointed), pointed.try_cast(target))
        .when(pointed.rlike(FLOAT_PATTERN), F.regexp_replace(pointed, "_", "").try_cast(target))
    )


def lenient_double(cleaned) -> SparkColumn:
    """The cleaned text read as Python's float reads it (comma as point); NULL when unreadable."""
    return _lenient_parse(cleaned, "double")


def lenient_decimal(cleaned) -> SparkColumn:
    """The cleaned text as a decimal rounded half away from zero to 2 places; NULL if unreadable."""
    return _lenient_parse(cleaned, T.DecimalType(38, 2))


def first_char(cleaned) -> SparkColumn:
    return F.substring(_col(cleaned), 1, 1)


def _is_infinite(d: SparkColumn) -> SparkColumn:
    return d.isin(float("inf"), float("-inf"))


def _int_bounds_ok(d: SparkColumn, dtype: T.DataType) -> SparkColumn:
    """Whether truncating the double toward zero lands inside the integer type."""
    lo, hi = spec.INT_RANGES[dtype.simpleString()]
    if isinstance(dtype, T.LongType):
        # -2**63 and 2**63 are exact doubles; every double this large is integral.
        return (d >= F.lit(float(lo))) & (d < F.lit(float(hi) + 1.0))
    return (d > F.lit(float(lo - 1))) & (d < F.lit(float(hi + 1)))


def number_value(d, dtype: T.DataType) -> SparkColumn:
    """Integer value of a parsed number, truncated toward zero; NULL for NaN or unstorable values."""
    d = _col(d)
    storable = ~F.isnan(d) & ~_is_infinite(d) & _int_bounds_ok(d, dtype)
    return F.when(storable, d.try_cast(dtype))


def number_reason(d, dtype: T.DataType) -> SparkColumn:
    """'out_of_range' when a parsed number is infinite or outside the integer type."""
    d = _col(d)
    bad = d.isNotNull() & ~F.isnan(d) & (_is_infinite(d) | ~_int_bounds_ok(d, dtype))
    return F.when(bad, F.lit(OUT_OF_RANGE))


def _score_fits(r: SparkColumn) -> SparkColumn:
    return F.abs(r) <= F.lit(_SCORE_LIMIT).cast(spec.SCORE_TYPE)


def score_value(d, r) -> SparkColumn:
    """decimal(6,2) score from its parsed double (for NaN and infinity) and rounded decimal."""
    d, r = _col(d), _col(r)
    storable = ~F.isnan(d) & ~_is_infinite(d) & _score_fits(r)
    return F.when(storable, r.cast(spec.SCORE_TYPE))


def score_reason(d, r) -> SparkColumn:
    """'out_of_range' when a parsed score is infinite or does not fit decimal(6,2) once rounded."""
    d, r = _col(d), _col(r)
    too_big = r.isNull() | ~_score_fits(r)
    bad = d.isNotNull() & ~F.isnan(d) & (_is_infinite(d) | too_big)
    return F.when(bad, F.lit(OUT_OF_RANGE))


def text_value(cleaned, size: int) -> SparkColumn:
    """Cleaned value cut to its first `size` characters."""
    return F.substring(_col(cleaned), 1, size)


def _is_ascii_digit(ch: SparkColumn) -> SparkColumn:
    # `ch` is one character; any other character sorts outside '0'..'9'.
    return ch.between(F.lit("0"), F.lit("9"))


def code_value(ch, dtype: T.DataType) -> SparkColumn:
    """Type a code from its first character: a digit, or a boolean flag letter."""
    ch = _col(ch)
    if isinstance(dtype, T.BooleanType):
        return F.when(ch.isin(*spec.FLAG_TRUE_CHARS), F.lit(True)).when(ch.isin(*spec.FLAG_FALSE_CHARS), F.lit(False))
    return F.when(_is_ascii_digit(ch), ch.try_cast(dtype))


def code_reason(ch, dtype: T.DataType) -> SparkColumn:
    """'bad_code' when a first character is present but does not convert."""
    ch = _col(ch)
    if isinstance(dtype, T.BooleanType):
        ok = ch.isin(*spec.FLAG_TRUE_CHARS, *spec.FLAG_FALSE_CHARS)
    else:
        ok = _is_ascii_digit(ch)
    return F.when(ch.isNotNull() & ~ok, F.lit(BAD_CODE))


def lenient_value(column: spec.Column, c=None) -> SparkColumn:
    """Lenient Silver value of one Bronze column, as a single expression."""
    cleaned = lenient_clean(c if c is not None else column.name)
    if column.lenient == spec.NUMBER:
        return number_value(lenient_double(cleaned), column.dtype)
    if column.lenient == spec.SCORE:
        return score_value(lenient_double(cleaned), lenient_decimal(cleaned))
    if column.lenient == spec.TEXT:
        return text_value(cleaned, column.size)
    return code_value(first_char(cleaned), column.dtype)


def lenient_reason(column: spec.Column, c=None) -> SparkColumn | None:
    """Why one Bronze value makes the lenient load set its row aside, or None if it never can."""
    cleaned = lenient_clean(c if c is not None else column.name)
    if column.lenient == spec.NUMBER:
        return number_reason(lenient_double(cleaned), column.dtype)
    if column.lenient == spec.SCORE:
        return score_reason(lenient_double(cleaned), lenient_decimal(cleaned))
    if column.lenient == spec.FIRST_CHAR:
        return code_reason(first_char(cleaned), column.dtype)
    return None


# ----------------------------------------------------------------- strict ---
#
# Also in steps: trim once, parse once, then derive the value and the failure.


def blank_to_null(c) -> SparkColumn:
    """Trim spaces (U+0020 only) at both ends; an empty result is NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def strict_number_text(column: spec.Column, c=None) -> SparkColumn:
    """The trimmed text a strict number is read from (comma as point for scores)."""
    src = _col(c if c is not None else column.name)
    if column.strict == spec.STRICT_DECIMAL:
        return F.nullif(F.replace(F.trim(src), F.lit(","), F.lit(".")), F.lit(""))
    return blank_to_null(src)


def strict_parse(column: spec.Column, text) -> SparkColumn:
    """Exact number a strict value reads as (a bigint, or a decimal rounded to 2 places for scores); NULL if malformed."""
    text = _col(text)
    body = F.regexp_replace(text, f"^{_WS}+|{_WS}+$", "")
    if column.strict == spec.STRICT_DECIMAL:
        plain = F.translate(text, "0123456789.", "") == F.lit("")
        pattern, target = STRICT_DECIMAL_PATTERN, T.DecimalType(38, 2)
    else:
        # Every integer column fits a bigint; a longer number fails the cast and the check.
        plain = F.translate(text, "0123456789", "") == F.lit("")
        pattern, target = STRICT_INT_PATTERN, T.LongType()
    # Plain digits (and at most one point, which the cast checks) skip the pattern.
    return F.when(plain, text.try_cast(target)).when(text.rlike(pattern), body.try_cast(target))


def strict_fits(column: spec.Column, parsed) -> SparkColumn:
    parsed = _col(parsed)
    if column.strict == spec.STRICT_DECIMAL:
        return _score_fits(parsed)
    lo, hi = spec.INT_RANGES[column.dtype.simpleString()]
    return parsed.between(F.lit(lo), F.lit(hi))


def strict_parsed_failure(column: spec.Column, text, parsed) -> SparkColumn:
    """True when non-blank text is not a plain number that fits the column."""
    return _col(text).isNotNull() & F.coalesce(~strict_fits(column, parsed), F.lit(True))


def strict_parsed_value(column: spec.Column, parsed) -> SparkColumn:
    return F.when(strict_fits(column, parsed), _col(parsed).cast(column.dtype))


def strict_failure(column: spec.Column, c=None) -> SparkColumn | None:
    """Condition under which the strict typing of this column must fail, or None if it never can."""
    if column.strict not in (spec.STRICT_INT, spec.STRICT_DECIMAL):
        return None
    text = strict_number_text(column, c)
    return strict_parsed_failure(column, text, strict_parse(column, text))


def strict_text_value(column: spec.Column, c=None) -> SparkColumn:
    """Strict value of a text or flag column (these never fail)."""
    src = _col(c if c is not None else column.name)
    if column.strict == spec.STRICT_CHAR:
        return F.rtrim(F.substring(blank_to_null(src), 1, column.size))
    if column.strict == spec.STRICT_TEXT:
        return blank_to_null(src)
    flag = F.trim(src)
    return F.when(flag == "1", F.lit(True)).when(flag == "0", F.lit(False)).cast(T.BooleanType())


def strict_value(column: spec.Column, c=None) -> SparkColumn:
    """Strict Silver value of one Bronze column, NULL where the strict cast would fail."""
    if column.strict in (spec.STRICT_INT, spec.STRICT_DECIMAL):
        return strict_parsed_value(column, strict_parse(column, strict_number_text(column, c)))
    return strict_text_value(column, c)


def failure_message(column: spec.Column, failure, raw) -> SparkColumn:
    """What to report when `failure` holds, naming the column and the raw value; NULL otherwise."""
    message = F.concat(
        F.lit(f"strict typing failed: column {column.name} cannot hold value '"),
        F.coalesce(_col(raw), F.lit("")),
        F.lit("'"),
    )
    return F.when(_col(failure), message)


# -------------------------------------------------------------- rendering ---


def as_text(c, dtype: T.DataType) -> SparkColumn:
    """Typed value rendered as text: plain integers, two-place decimals, 'true'/'false'."""
    col = _col(c)
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    return col.cast("string")
