"""Subjects over several lists against union-find, on made-up records."""

from __future__ import annotations

import random

import pytest

from listwarden.operators import subjects

SCHEMA = "fuente string, origen_id string, nombres string, apellidos string, numero_documento string, fecha_nacimiento string"


def union_find(edges):
    group = {}

    def root(k):
        while group.setdefault(k, k) != k:
            group[k] = group[group[k]]
            k = group[k]
        return k

    for a, b in edges:
        group[root(a)] = root(b)
    members = {}
    for k in list(group):
        members.setdefault(root(k), []).append(k)
    return {k: m for m in members.values() for k in m}


@pytest.mark.parametrize("shape", ["path", "random", "hub"])
def test_groups_equal_union_find(spark, shape):
    rng = random.Random(5)
    if shape == "path":
        order = rng.sample(range(300), 300)
        edges = [(f"n{a:03}", f"k{i}") for i in range(299) for a in order[i:i + 2]]
    elif shape == "hub":
        edges = [(f"n{i:04}", "k") for i in range(3000)] + [("n0005", "j"), ("m", "j"), ("alone", "i")]
    else:
        edges = [(f"n{rng.randrange(400):03}", f"k{rng.randrange(330)}") for _ in range(700)]
    found = {r.node: r.subject for r in subjects.linked_groups(spark.createDataFrame(edges, "node string, key string")).collect()}
    want = {k: min(m for m in members if not m.startswith("key ")) for k, members in union_find([(n, f"key {k}") for n, k in edges]).items()}
    assert {n: found.get(n, n) for n, _ in edges} == {n: want[n] for n, _ in edges}


def test_records_are_linked_by_document_or_name_and_year(spark):
    rows = [("UN", "1", "ANA", "RUIZ", "A-1", None), ("EU", "7", "OTHER", None, "a 1", None), ("EU", "7", "LUIS PAZ", None, None, "1970-01-01"),
            ("UN", "2", "Luis", "Paz", None, "1970-12-31"), ("UN", "3", "LUIS PAZ", None, None, "1971-01-01"), ("UN", "4", "LUIS PAZ", None, "", None),
            ("UN", None, "ANA", None, "A 1", None), ("UN", "5", None, None, None, "1970"), ("UN", "6", "", "", "-", "1970")]
    found = {(r.fuente, r.origen_id): tuple(r)[2:] for r in subjects.link_subjects(spark.createDataFrame(rows * 2, SCHEMA)).collect()}
    one = ("EU:7", 3, 2)
    assert found == {("UN", "1"): one, ("EU", "7"): one, ("UN", "2"): one, **{("UN", k): (f"UN:{k}", 1, 1) for k in "3456"}}


def test_no_records(spark):
    assert subjects.link_subjects(spark.createDataFrame([], SCHEMA)).collect() == []


def test_profiles_hold_every_value_once(spark):
    """Made-up rows of two linked records and one without links, with blanks, NULLs and repeats."""
    schema = SCHEMA + ", aliases array<string>, nacionalidad array<string>, tipo_sancion string, snapshot_day string"
    rows = [("UN", "2", "ANA", "DIAZ", "7", None, ["A", " ", None], ["PE"], "S1", "20260105"),
            ("UN", "2", "ANA", "DIAZ", "7", None, ["A", " ", None], ["PE"], "S1", "20260202"),
            ("EU", "5", None, "ANITA", "7", "1970-01-01", None, None, None, "20260101"),
            ("EU", "6", None, None, None, None, [], [], " ", "20260301"), ("EU", None, "LOST", None, "7", None, [], [], "S", "20260301")]
    got = {r.subject_id: r.asDict() for r in subjects.profile_subjects(spark.createDataFrame(rows + rows[:2], schema)).collect()}
    assert got == {
        "EU:5": {"subject_id": "EU:5", "records": ["EU:5", "UN:2"], "fuentes": ["EU", "UN"], "names": ["A", "ANA DIAZ", "ANITA"],
                 "documents": ["7"], "birth_dates": ["1970-01-01"], "nationalities": ["PE"], "sanctions": ["S1"],
                 "first_day": "20260101", "last_day": "20260202"},
        "EU:6": {"subject_id": "EU:6", "records": ["EU:6"], "fuentes": ["EU"], "names": [], "documents": [], "birth_dates": [],
                 "nationalities": [], "sanctions": [], "first_day": "20260301", "last_day": "20260301"}}
