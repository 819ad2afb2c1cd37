"""Tolerant casts of textual values (report counts, JSON list text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import py_strip


# A JSON array whose elements are all JSON strings. Possessive repeats neither
# backtrack nor recurse, so values of any length can be checked.
_JSON_STR = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_STRING_ARRAY = r"^\[\s*+(?:" + _JSON_STR + r"\s*+(?:,\s*+" + _JSON_STR + r"\s*+)*+)?+\]$"


def to_count(c: Column) -> Column:
    """bigint from integer text or a number with zero fraction ('12.0'); else NULL."""
    s = py_strip(c)
    d = s.try_cast("double")
    integral = F.when(s.rlike(r"^[+-]?\d+$"), s.try_cast("bigint"))
    whole = F.when(~F.isnan(d) & (d == F.floor(d)) & (F.abs(d) < 9.2e18), d.cast("bigint"))
    return F.coalesce(integral, whole)


def to_finite_double(c: Column) -> Column:
    """double when numeric and finite, else NULL."""
    d = py_strip(c).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def list_to_json(c: Column) -> Column:
    """Compact JSON array text (non-ASCII unescaped); NULL stays NULL."""
    return F.to_json(c)


def json_to_list(c: Column) -> Column:
    """JSON text to array<string>; NULL, blank, malformed or non-list gives []."""
    s = py_strip(c)
    parsed = F.when(s.rlike(_STRING_ARRAY), F.from_json(s, "array<string>", {"mode": "PERMISSIVE"}))
    return F.coalesce(parsed, F.array().cast("array<string>"))
