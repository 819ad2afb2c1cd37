"""Date parsing rules for free-form source dates (all results are ISO ``yyyy-MM-dd`` text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import py_strip

# Accepted layouts, tried in this order; each is (shape check, Spark pattern).
_LAYOUTS = [
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{1,2} [A-Za-z]{3} \d{4}$", "d MMM yyyy"),
    (r"^\d{1,2} [A-Za-z]{4,9} \d{4}$", "d MMMM yyyy"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
]
# ISO date-time (extended or basic form); the written date is kept, no zone shift.
_ISO_EXT = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ]\d{2}(?::?\d{2}(?::?\d{2}(?:[.,]\d+)?)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$"
_ISO_BASIC = r"^(\d{4})(\d{2})(\d{2})(?:T\d{2}(?:\d{2}(?:\d{2}(?:[.,]\d+)?)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$"


def _iso_date(s: Column, pattern: str) -> Column:
    ymd = F.concat_ws("-", F.regexp_extract(s, pattern, 1), F.regexp_extract(s, pattern, 2),
                      F.regexp_extract(s, pattern, 3))
    return F.when(s.rlike(pattern), F.try_to_date(ymd, "yyyy-M-d"))


def parse_dates(c: Column) -> Column:
    """First layout that yields a real calendar date wins; blanks, nan/none/null and failures give NULL."""
    s = py_strip(c)
    candidates = [F.when(s.rlike(shape), F.try_to_date(s, fmt)) for shape, fmt in _LAYOUTS]
    candidates += [_iso_date(s, _ISO_EXT), _iso_date(s, _ISO_BASIC)]
    d = F.coalesce(*candidates)
    bad = (s == "") | F.lower(s).isin("nan", "none", "null")
    return F.when(~bad, F.date_format(d, "yyyy-MM-dd"))


def year_to_date(c: Column) -> Column:
    """'YYYY-01-01' for an integer year text in 1900..2100 (after trimming), else NULL."""
    s = py_strip(c)
    y = F.when(s.rlike(r"^[+-]?\d{1,9}$"), s.try_cast("int"))
    return F.when(y.between(1900, 2100), F.concat(F.lpad(y.cast("string"), 4, "0"), F.lit("-01-01")))


def birth_date(birth: Column) -> Column:
    """From the first birth element only: its date text, else an all-digit year + '-01-01'."""
    first = F.try_element_at(birth, F.lit(1))
    d = first.getField("date")
    y = first.getField("year")
    return (F.when(d.isNotNull() & (py_strip(d) != ""), d)
            .when(y.rlike(r"^[0-9]+$"), F.concat(y, F.lit("-01-01"))))


def parse_utc_timestamp(c: Column) -> Column:
    """ISO date-time text in UTC, with or without a trailing 'Z'; failures give NULL."""
    s = F.regexp_replace(py_strip(c), "Z$", "")
    s = F.regexp_replace(s, "T", " ")
    return F.coalesce(F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")),
                      F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS")),
                      F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm")),
                      F.try_to_timestamp(s, F.lit("yyyy-MM-dd")))
