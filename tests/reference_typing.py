"""Brute-force, row-at-a-time statement of the two typing policies, for tests only.

Each rule is written the plain Python way, value by value, so the Spark
expressions can be checked against it on every row of the input tables.

Lenient: strip with ``str.strip``; '', 'nan', 'NaN', 'None' are missing;
numbers read with ``float`` (ASCII digits only, comma as point), truncated with
``int`` or rounded half away from zero on their decimal text; a value that
reads but cannot be stored, or a first character that does not convert, marks
the row rejected.  Strict: spaces trimmed; plain integers and decimals only,
anything else is a failure.
"""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from examflow import spec

RANGES = {"smallint": (-(2**15), 2**15 - 1), "int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}
REJECT = "REJECT"


class Reject(Exception):
    def __init__(self, reason):
        self.reason = reason


def _clean(v):
    if v is None:
        return None
    s = v.strip()
    return None if s in ("", "nan", "NaN", "None") else s


def _ascii_float_text(s: str) -> bool:
    return all(ch.isascii() for ch in s)


def _to_float(s):
    s = s.replace(",", ".")
    if not _ascii_float_text(s):
        return None, None
    try:
        f = float(s)
    except ValueError:
        return None, None
    return f, s


def lenient(column: spec.Column, raw):
    """Lenient value of one raw Bronze value; raises Reject with the reason."""
    s = _clean(raw)
    if s is None:
        return None
    if column.lenient == spec.TEXT:
        return s[: column.size]
    if column.lenient == spec.FIRST_CHAR:
        ch = s[0]
        if column.dtype.simpleString() == "boolean":
            if ch in "1tTyY":
                return True
            if ch in "0fFnN":
                return False
            raise Reject("bad_code")
        if ch in "0123456789":
            return int(ch)
        raise Reject("bad_code")
    f, text = _to_float(s)
    if f is None or math.isnan(f):
        return None
    if math.isinf(f):
        raise Reject("out_of_range")
    if column.lenient == spec.NUMBER:
        v = int(f)
        lo, hi = RANGES[column.dtype.simpleString()]
        if not lo <= v <= hi:
            raise Reject("out_of_range")
        return v
    try:
        d = Decimal(text.replace("_", "")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        raise Reject("out_of_range")
    if abs(d) > Decimal("9999.99"):
        raise Reject("out_of_range")
    return d


def lenient_row(raw_row: dict):
    """(typed values by column, {column: reason}) of one Bronze row."""
    values, reasons = {}, {}
    for c in spec.COLUMNS:
        try:
            values[c.name] = lenient(c, raw_row.get(c.name))
        except Reject as r:
            values[c.name] = None
            reasons[c.name] = r.reason
    return values, reasons


_INT = re.compile(r"^[ \t\n\r\x0b\x0c]*[+-]?[0-9]+[ \t\n\r\x0b\x0c]*$")
_DEC = re.compile(r"^[ \t\n\r\x0b\x0c]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)[ \t\n\r\x0b\x0c]*$")


def strict(column: spec.Column, raw):
    """Strict value of one raw Bronze value; raises ValueError where the strict cast fails."""
    if raw is None:
        return None
    t = raw.strip(" ")
    if column.strict == spec.STRICT_FLAG:
        return True if t == "1" else False if t == "0" else None
    if t == "":
        return None
    if column.strict == spec.STRICT_TEXT:
        return t
    if column.strict == spec.STRICT_CHAR:
        return t[: column.size].rstrip(" ")
    if column.strict == spec.STRICT_INT:
        if not _INT.match(t):
            raise ValueError(column.name)
        v = int(t.strip(" \t\n\r\x0b\x0c"))
        lo, hi = RANGES[column.dtype.simpleString()]
        if not lo <= v <= hi:
            raise ValueError(column.name)
        return v
    t = t.replace(",", ".")
    if not _DEC.match(t):
        raise ValueError(column.name)
    d = Decimal(t.strip(" \t\n\r\x0b\x0c")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(d) > Decimal("9999.99"):
        raise ValueError(column.name)
    return d


def strict_row(raw_row: dict, checked: bool = False):
    out = {}
    for c in spec.COLUMNS:
        try:
            out[c.name] = strict(c, raw_row.get(c.name))
        except ValueError:
            if checked:
                raise
            out[c.name] = None
    return out
