"""Screening rules on a small hand-built list and party set (names invented for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from listwarden.operators import screening as S
from listwarden.plans import screening_jobs

from .conftest import data_dir

LIST_ROWS = [
    ("W1", "UN", "MARTA SOLIS", None, ["MARTHA SOLIZ", "LA JEFA"], "AB-123"),
    ("W2", "OFAC", "MARIO", "VEGA", [], "555"),
    ("W3", "OFAC", "NORTE TRADING COMPANY LIMITED", None, ["NTC"], None),
    ("W4", "OFAC", "MARIO", "VEGA", [], "555"),
]
PARTY_ROWS = [
    ("T1", "ZOE RUIZ", None, "ab.123", 1), ("T2", "Mario", "Vega", None, 1), ("T3", "MARIO VEAG", None, "999", 1),
    ("T4", "MARTHA SOLIZA", None, None, 1), ("T5", "LA JEFA", None, None, 1), ("T6", "MARIO", None, None, 1),
    ("T7", "NORA", None, None, 0), ("T8", "MÁRIO VEGA", None, None, 1), ("T9", "MARIA VERA", None, None, 0),
]
EXPECTED = {
    "T1": ("W1", 1.0, "EXACTO_DOCUMENTO", False), "T2": ("W2", 1.0, "EXACTO_NOMBRE", False),
    "T3": ("W2", 0.8, "FUZZY_NOMBRE", False), "T4": ("W1", 0.923077, "ALIAS", False),
    "T5": (None, 0.0, "NO_MATCH", False), "T6": ("W2", 0.5, "FUZZY_NOMBRE", True),
    "T7": ("W3", 0.25, "ALIAS", False), "T8": (None, 0.0, "NO_MATCH", False),
    "T9": ("W2", 0.8, "FUZZY_NOMBRE", False),
}


@pytest.fixture(scope="module")
def keys(spark):
    lst = spark.createDataFrame(LIST_ROWS, "id_registro string, fuente string, nombres string, apellidos string, "
                                           "aliases array<string>, numero_documento string")
    parties = spark.createDataFrame(PARTY_ROWS, "id_tercero string, nombres string, apellidos string, "
                                                "numero_documento string, coincidencia int")
    return S.party_keys(parties), S.list_keys(lst)


def _report(pk, lk, **kw):
    return {r.id_tercero: r for r in S.screening_report(S.screen_winners(pk, lk, **kw)).collect()}


def test_screening_scenario(keys):
    got = _report(*keys)
    assert set(got) == set(EXPECTED)
    for pid, (rid, score, kind, review) in EXPECTED.items():
        r = got[pid]
        assert (r.id_registro, r.tipo_match, r.requiere_revision) == (rid, kind, review), pid
        assert r.score_similitud == pytest.approx(score, abs=1e-6), pid


def test_no_candidate_gives_null_winner_and_empty_list_name(keys):
    r = _report(*keys)["T5"]
    assert r.fuente is None and r.nombre_lista is None and r.nombre_tercero == "LA JEFA"


def test_salting_does_not_change_results(keys):
    base = _report(*keys)
    salted = _report(*keys, pairs_per_task=1)
    assert {k: tuple(v) for k, v in base.items()} == {k: tuple(v) for k, v in salted.items()}


def test_alias_blocks_find_alias_with_other_prefix(keys):
    got = _report(*keys, block_on_aliases=True)
    assert got["T5"].id_registro == "W1" and got["T5"].tipo_match == "EXACTO_NOMBRE"
    base = _report(*keys)
    assert all(got[k].score_similitud >= base[k].score_similitud for k in base)


def test_folded_accents_keep_the_block(keys, spark):
    parties = spark.createDataFrame(PARTY_ROWS, "id_tercero string, nombres string, apellidos string, "
                                                "numero_documento string, coincidencia int")
    lst = spark.createDataFrame(LIST_ROWS, "id_registro string, fuente string, nombres string, apellidos string, "
                                           "aliases array<string>, numero_documento string")
    got = _report(S.party_keys(parties, fold=True), S.list_keys(lst, fold=True))
    assert got["T8"].id_registro == "W2" and got["T8"].tipo_match == "EXACTO_NOMBRE"


def test_cap_keeps_smallest_ids(keys):
    got = _report(*keys, cap=1)
    # Block "MAR" keeps W1 only; Mario Vega now scores against W1's names.
    assert got["T2"].id_registro == "W1"


def test_alias_needs_threshold_option(keys):
    winners = S.screen_winners(*keys)
    strict = {r.id_tercero: r.tipo_match for r in S.screening_report(winners, alias_needs_threshold=True).collect()}
    assert strict["T7"] == "NO_MATCH" and strict["T4"] == "ALIAS"


@pytest.mark.parametrize("pairs_per_task", [S.PAIRS_PER_TASK, 1])
def test_multi_model_winners_match_single_model_runs(keys, pairs_per_task):
    """Both matrix matchers scored in one tile pass give each matcher's own winners, however blocks are tiled."""
    pk, lk = keys
    many = S.multi_model_winners(pk, lk, [S.LEVENSHTEIN, S.JARO_WINKLER, S.PHONETIC], pairs_per_task=pairs_per_task)
    for scorer in (S.LEVENSHTEIN, S.JARO_WINKLER, S.PHONETIC):
        single = {(r.id_tercero, r.id_registro, round(r.score, 9), r.is_alias, r.doc_hit)
                  for r in S.screen_winners(pk, lk, scorer).collect()}
        multi = {(r.id_tercero, r.id_registro, round(r.score, 9), r.is_alias, r.doc_hit)
                 for r in many.filter(F.col("model") == scorer.name).collect()}
        assert single == multi, scorer.name


def test_change_events(spark):
    before = spark.createDataFrame([("A", "R1", "FUZZY_NOMBRE"), ("B", None, "NO_MATCH"), ("C", "R2", "ALIAS"),
                                    ("D", "R3", "NO_MATCH")], "id_tercero string, id_registro string, tipo_match string")
    after = spark.createDataFrame([("A", None, "NO_MATCH"), ("B", "R9", "EXACTO_NOMBRE"), ("C", "R4", "ALIAS"),
                                   ("D", "R3", "NO_MATCH")], "id_tercero string, id_registro string, tipo_match string")
    got = {r.id_tercero: r.event for r in S.change_events(before, after).collect()}
    assert got == {"A": "CLEARED", "B": "LISTED", "C": "CHANGED"}


@pytest.mark.parametrize("scorer", [S.LEVENSHTEIN, S.JARO_WINKLER, S.PHONETIC], ids=lambda s: s.name)
def test_key_level_winners_equal_brute_force_pairs(spark, scorer):
    """Block-unit and equi-join winners equal scoring every pair and keeping the best, on real tables."""
    from listwarden.plans import screening_jobs as SJ

    from .conftest import data_dir

    pk, lk = SJ._inputs(spark, data_dir("sf0.001"))
    hits = S.document_hits(pk, lk)
    fast = S.screen_winners(pk, lk, scorer).filter(~F.col("doc_hit"))
    brute = S.best_per_party(S.scored_variants(pk, lk, hits, scorer))
    got = {r.id_tercero: (r.id_registro, round(r.score, 12), r.is_alias, r.nombre_lista)
           for r in fast.filter(F.col("id_registro").isNotNull()).collect()}
    want = {r.id_tercero: (r.id_registro, round(r.score, 12), r.is_alias, r.nombre_lista) for r in brute.collect()}
    assert got == want and len(got) > 100


def test_reports_reuse_the_stored_winners(spark):
    """However a report is filtered and sorted, its plan reads stored keys and winners, not the landed tables again."""
    report = screening_jobs.screening_report(spark, data_dir("sf0.001"))
    assert report.inputFiles() and not [f for f in report.inputFiles() if "parties.parquet" in f or "staged_rows.parquet" in f]


def test_long_tiles_meet_each_pair_once(spark):
    parties = spark.createDataFrame([("A", f"P{i}") for i in range(90)], "block string, nombre_full string")
    names = spark.createDataFrame([("A", f"N{i}") for i in range(70)], "block string, name_key string")
    for stretch, list_parts in ((1.0, 7), (4.0, 2)):
        p, v = S.salted_units(parties, names, 100, "nombre_full", stretch=stretch)
        pairs = p.join(v, S.TILE_KEYS)
        assert pairs.count() == pairs.select("nombre_full", "name_key").distinct().count() == 90 * 70
        assert v.select("_ls").distinct().count() == list_parts
