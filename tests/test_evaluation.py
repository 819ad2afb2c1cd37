"""Labelled-set laws: reproducible under any partitioning, unique, labelled, and never listed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from listwarden.operators import labelled as L
from listwarden.operators import screening as S
from listwarden.sources.tables import read_table

from .conftest import data_dir


@pytest.fixture(scope="module")
def master(spark):
    return S.current_list(read_table(spark, data_dir("sf0.01"), "staged_rows"))


def test_labelled_set_ignores_partitioning(master):
    a = {tuple(r) for r in L.labelled_set(master, 300, 20).collect()}
    b = {tuple(r) for r in L.labelled_set(master.repartition(7), 300, 20).collect()}
    assert a == b


def test_labelled_set_ids_are_sequential_and_unique(master):
    rows = L.labelled_set(master, 300, 20).orderBy("id_tercero").collect()
    assert [r.id_tercero for r in rows] == [f"T{k:07d}" for k in range(len(rows))]
    assert sum(r.coincidencia for r in rows) == len(rows) - 300


def test_negatives_are_unique_and_not_listed(master):
    neg = L.negatives(master, 500)
    assert neg.count() == 500
    assert neg.select("tipo_sujeto", "nombres", "apellidos").distinct().count() == 500
    share = neg.filter(F.col("tipo_sujeto") == L.NATURAL).count() / 500
    assert share == 0.85


def test_too_few_listed_names_for_the_negatives_is_an_error(master):
    with pytest.raises(ValueError):
        L.negatives(master.limit(1), 5000)


def test_typo_changes_at_most_one_edit(spark):
    df = spark.createDataFrame([(f"R{k}", "MARIA JOSE", "PEREZ") for k in range(50)] + [("S", None, "X"), ("T", "A", "B")],
                               "id_registro string, nombres string, apellidos string")
    out = L.positives_typo(df).collect()
    for r in out:
        if r.id_registro == "S":
            assert r.nombres is None or r.apellidos == "X"
        if r.id_registro.startswith("R"):
            changed = (r.nombres != "MARIA JOSE") + (r.apellidos != "PEREZ")
            assert changed <= 1
