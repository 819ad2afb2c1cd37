"""Text normalisation for list names and screening keys.

Two normalisers exist on purpose:

* ``normalize_text`` folds list values into the canonical form that is hashed and
  stored (trim, NFKD, drop combining marks, upper-case, collapse white space).
* ``match_key`` builds screening keys: upper-case, everything outside A-Z/0-9
  becomes a space, runs collapse, trimmed. Accented letters therefore become
  spaces unless the caller folds accents first (``fold_accents``).

Printable-ASCII values never leave the JVM: only values holding other
characters are sent (Arrow-batched) to the Unicode folding UDF.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python's str.strip()/str.split() white space that Java's (?U)\s does not cover.
_EXTRA_WS = "\\x1c-\\x1f"
_TRIM_RE = f"(?U)^[\\s{_EXTRA_WS}]+|[\\s{_EXTRA_WS}]+$"
_WS_RUN_RE = f"(?U)[\\s{_EXTRA_WS}]+"
_PRINTABLE_ASCII = "^[ -~]*$"

_PY_WS = re.compile(r"\s+")


def _fold_one(value):
    if value is None:
        return None
    s = value.strip()
    s = unicodedata.normalize("NFKD", s)
    s = "".join(ch for ch in s if not unicodedata.combining(ch))
    s = s.upper()
    s = _PY_WS.sub(" ", s)
    return s or None


def _strip_marks(value):
    if value is None:
        return None
    s = unicodedata.normalize("NFKD", value)
    return "".join(ch for ch in s if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def _fold_udf(s: pd.Series) -> pd.Series:
    return s.map(_fold_one, na_action="ignore")


@F.pandas_udf(T.ArrayType(T.StringType()))
def _fold_array_udf(s: pd.Series) -> pd.Series:
    def fold(arr):
        if arr is None:
            return None
        return [_fold_one(v) for v in arr]
    return s.map(fold, na_action="ignore")


@F.pandas_udf(T.StringType())
def _strip_marks_udf(s: pd.Series) -> pd.Series:
    return s.map(_strip_marks, na_action="ignore")


def py_strip(c: Column) -> Column:
    """Trim Unicode white space at both ends, as Python's ``str.strip``."""
    return F.regexp_replace(c, _TRIM_RE, "")


def _ascii_norm(c: Column) -> Column:
    s = F.upper(F.regexp_replace(c, "^ +| +$", ""))
    return F.regexp_replace(s, " +", " ")


def normalize_text(c: Column) -> Column:
    """Canonical list-value normaliser; empty or NULL gives NULL.

    Steps: strip, NFKD, drop combining marks, upper-case, collapse white space
    runs to one space (no second strip). Idempotent.
    """
    ascii_ = c.rlike(_PRINTABLE_ASCII)
    folded = F.when(ascii_, _ascii_norm(c)).otherwise(_fold_udf(F.when(~ascii_, c)))
    return F.nullif(folded, F.lit(""))


def normalize_text_array(c: Column) -> Column:
    """Element-wise ``normalize_text`` of an array column (order kept, NULLs kept)."""
    all_ascii = F.forall(c, lambda x: x.isNull() | x.rlike(_PRINTABLE_ASCII))
    jvm = F.transform(c, lambda x: F.nullif(_ascii_norm(x), F.lit("")))
    return F.when(c.isNull(), F.lit(None)).when(all_ascii, jvm).otherwise(
        _fold_array_udf(F.when(~all_ascii, c)))


def distinct_normalized(c: Column) -> Column:
    """Normalised, non-empty values of an array, distinct in first-seen order; NULL gives []."""
    arr = normalize_text_array(F.coalesce(c, F.array().cast("array<string>")))
    return F.array_distinct(F.filter(arr, lambda x: x.isNotNull()))


def join_name_parts(*parts: Column) -> Column:
    """Normalise each part, drop empty ones, join with one space; none left gives NULL."""
    return F.nullif(F.concat_ws(" ", *[normalize_text(p) for p in parts]), F.lit(""))


def fold_accents(c: Column) -> Column:
    """NFKD with combining marks dropped (no case change, no trimming)."""
    ascii_ = c.rlike(_PRINTABLE_ASCII)
    return F.when(ascii_, c).otherwise(_strip_marks_udf(F.when(~ascii_, c)))


def match_key(c: Column) -> Column:
    """Screening key: upper-case, non A-Z0-9 to spaces, collapse, trim; NULL gives ''."""
    s = F.regexp_replace(F.upper(F.coalesce(c, F.lit(""))), "[^A-Z0-9]+", " ")
    return F.trim(s)


def full_name_key(nombres: Column, apellidos: Column, fold: bool = False) -> Column:
    """Screening key of ``nombres + ' ' + apellidos`` (NULL parts as '')."""
    joined = F.concat(F.coalesce(nombres, F.lit("")), F.lit(" "), F.coalesce(apellidos, F.lit("")))
    return match_key(fold_accents(joined) if fold else joined)


def display_name(nombres: Column, apellidos: Column) -> Column:
    """Trimmed raw parts joined by one space, empty parts dropped."""
    n = F.nullif(py_strip(nombres), F.lit(""))
    a = F.nullif(py_strip(apellidos), F.lit(""))
    return F.concat_ws(" ", n, a)


def first_token(c: Column) -> Column:
    """First white-space-separated token of the trimmed value; NULL if none."""
    return F.nullif(F.regexp_extract(py_strip(c), f"(?U)^[^\\s{_EXTRA_WS}]+", 0), F.lit(""))
