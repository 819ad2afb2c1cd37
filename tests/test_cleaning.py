"""Known answers for the column-cleaning functions, on small frames built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from listwarden.functions.coerce import json_to_list, to_count
from listwarden.functions.dates import parse_dates, year_to_date
from listwarden.functions.similarity import jaro_winkler, levenshtein_score
from listwarden.functions.text import display_name, match_key, normalize_text


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("raw, expected", [
    ("  Iñigo   Muñoz-Peña ", "INIGO MUNOZ-PENA"),
    ("Łódź", "ŁODZ"),
    ("   ", None),
    (None, None),
    ("plain ascii", "PLAIN ASCII"),
    ("tab\tand nbsp", "TAB AND NBSP"),
])
def test_normalize_text(spark, raw, expected):
    assert _one(spark, normalize_text, raw) == expected


def test_normalize_text_is_idempotent(spark):
    once = _one(spark, normalize_text, "  Ñandú   güiro ")
    assert _one(spark, normalize_text, once) == once


@pytest.mark.parametrize("raw, expected", [("ab.123", "AB 123"), ("Mário", "M RIO"), (None, ""), ("  a--b  ", "A B")])
def test_match_key(spark, raw, expected):
    assert _one(spark, match_key, raw) == expected


def test_display_name_drops_empty_parts(spark):
    df = spark.createDataFrame([("  Ana ", None), ("", " Ruiz"), ("Ana", "Ruiz")], "n string, a string")
    got = [r.d for r in df.select(display_name(F.col("n"), F.col("a")).alias("d")).collect()]
    assert got == ["Ana", "Ruiz", "Ana Ruiz"]


@pytest.mark.parametrize("raw, expected", [
    ("2020-1-5", "2020-01-05"), ("05 JAN 2020", "2020-01-05"), ("05/01/2020", "2020-01-05"),
    ("2020-01-05T23:00:00-05:00", "2020-01-05"), ("5 January 2020", "2020-01-05"), ("2020/01/05", "2020-01-05"),
    ("31/02/2020", None), ("2020", None), ("null", None), ("nan", None), ("  ", None), ("junk", None),
])
def test_parse_dates(spark, raw, expected):
    got = _one(spark, parse_dates, raw)
    assert got == expected


@pytest.mark.parametrize("raw, expected", [("2020", "2020-01-01"), (" 2020 ", "2020-01-01"), ("1899", None),
                                           ("2100", "2100-01-01"), ("2020.0", None), ("", None), (None, None)])
def test_year_to_date(spark, raw, expected):
    assert _one(spark, year_to_date, raw) == expected


@pytest.mark.parametrize("raw, expected", [('["A"]', ["A"]), ('{"a":1}', []), ("oops", []), (None, []), ("  ", [])])
def test_json_to_list(spark, raw, expected):
    assert _one(spark, json_to_list, raw) == expected


@pytest.mark.parametrize("raw, expected", [("12", 12), ("12.0", 12), (" 7 ", 7), ("12.5", None), ("nan", None),
                                           ("", None), (None, None)])
def test_to_count(spark, raw, expected):
    assert _one(spark, to_count, raw) == expected


@pytest.mark.parametrize("a, b, expected", [("MARTHA", "MARHTA", 0.961111), ("DIXON", "DICKSONX", 0.813333),
                                            ("ABCDEFGH", "ABWXYZQR", 0.5), ("", "X", 0.0), ("SAME", "SAME", 1.0)])
def test_jaro_winkler_known_answers(a, b, expected):
    assert jaro_winkler(a, b) == pytest.approx(expected, abs=1e-6)
    assert jaro_winkler(b, a) == pytest.approx(expected, abs=1e-6)


def test_levenshtein_score_swap_costs_two(spark):
    df = spark.createDataFrame([("MARIO VEGA", "MARIO VEAG"), ("", "X"), ("MARIO", "MARIO VEGA")], "a string, b string")
    got = [r.s for r in df.select(levenshtein_score(F.col("a"), F.col("b")).alias("s")).collect()]
    assert got == pytest.approx([0.8, 0.0, 0.5])


def _split_by_hand(names):
    """Plain-Python primary/alias split: the rule the Spark projection must follow."""
    kept = []
    for n in names or []:
        tr = (n["translations"] or [None])[0]
        full = tr["full_name"] if tr else None
        if full is not None and full.strip() != "":
            kept.append(((n["is_primary"] or "").strip().lower(), full, tr["last_name"]))
    pos = next((i for i, k in enumerate(kept) if k[0] == "true"), None)
    primary = kept[pos] if pos is not None else None
    aliases = []
    for i, k in enumerate(kept):
        v = _fold(k[1])
        if i != pos and v is not None and v not in aliases:
            aliases.append(v)
    return (primary[1] if primary else None, primary[2] if primary else None, aliases)


def _fold(value):
    import re
    import unicodedata
    s = unicodedata.normalize("NFKD", value.strip())
    s = re.sub(r"\s+", " ", "".join(c for c in s if not unicodedata.combining(c)).upper())
    return s or None


def test_split_primary_alias_matches_hand_rule(spark):
    from listwarden.operators.canonical import split_primary_alias

    def name(primary, full, last=None):
        return {"is_primary": primary, "translations": [{"full_name": full, "last_name": last}]}

    rows = [
        ("d1", "a", [name("true", "Ana Ruiz", "Ruiz"), name("false", "ana  ruiz"), name("false", "Ána Ruíz")]),
        ("d1", "b", [name("false", "Alias One"), name(" TRUE ", "Main Name", "Name"), name("true", "Second")]),
        ("d1", "c", [name("false", "   "), name("false", None), name("false", "Only Alias")]),
        ("d1", "d", [{"is_primary": "true", "translations": []}, name("true", "After Empty")]),
        ("d1", "e", []),
        ("d1", "f", None),
        ("d1", "g", [name(None, "No Flag"), name("false", "No Flag")]),
    ]
    schema = ("snapshot_day string, identity_id string, names array<struct<is_primary:string,"
              "translations:array<struct<full_name:string,last_name:string>>>>")
    got = {r.identity_id: (r.primary_full, r.primary_last, list(r.aliases))
           for r in split_primary_alias(spark.createDataFrame(rows, schema)).collect()}
    for _, ident, names in rows:
        assert got[ident] == _split_by_hand(names), ident
