"""Screening by shared words, large blocks and frequent keys, on parties and lists made up for the tests."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from listwarden.functions.similarity import levenshtein_similarity_matrix
from listwarden.operators import screening as S

LIST = "id_registro string, fuente string, nombres string, apellidos string, aliases array<string>, numero_documento string"
PARTY = "id_tercero string, nombres string, apellidos string, numero_documento string"
LIST_ROWS = [
    ("R1", "UN", "Carlos Andres", "Rojas Mora", ["El Zurdo", " "], "77"),
    ("R2", "UN", "Rojas", "Carla", None, None),
    ("R3", "OFAC", "Puerto Claro Shipping", None, ["Claro Lines", "PCS"], ""),
    ("R4", "OFAC", "Mora Rojas Carlos Andres", None, [], None),
    ("R5", "OFAC", None, None, ["Zurdo"], None),
]
PARTY_ROWS = [
    ("P1", "Rojas Mora", "Carlos Andres", None), ("P2", "Lines Claro", None, "0"), ("P3", "Zurdo el", None, None),
    ("P4", "Carolina Vega", None, None), ("P5", "Somebody", "Else", "7-7"), ("P6", None, None, None),
    ("P7", "Unrelated", None, None), ("P8", "Claro Linez", None, None), ("P8", "Nobody", None, "77"), ("P9", "Mora", None, None),
]


def _by_hand(parties, records):
    """The best of all candidates of each party row, pair by pair."""
    found = {}
    for pid, name, doc in parties:
        best = []
        for rid, doc_key, names in records:
            if doc and doc == doc_key:
                best.append((0, -1.0, rid, 0))
            shared = set(name.split()) & {w for _, n in names for w in n.split()}
            prefix = any(pos == 0 and n and n[:3] == name[:3] for pos, n in names)
            if name and (shared or prefix):
                for pos, other in names:
                    if other:
                        pairs = [(name, other), (" ".join(sorted(name.split())), " ".join(sorted(other.split())))]
                        best.append((1, -max(float(levenshtein_similarity_matrix([a], [b])[0, 0]) for a, b in pairs), rid, pos))
        found[pid] = min([*best, *([found[pid]] if found.get(pid) else [])], default=None)
    return found


def test_blocks_of_over_5000_records_are_screened_whole(spark):
    letters = "BCDFGHJKLMNPQRSTVWXZ"
    tails = ["".join(t) for t in product(letters, repeat=3)][:6000]
    rows = [(f"R{i:05d}", "UN", f"MAR {t}", None, None, None) for i, t in enumerate(tails)]
    lk = S.list_keys(spark.createDataFrame(rows, LIST))
    pk = S.party_keys(spark.createDataFrame([("A", f"Mar {tails[-1]}", None, None), ("B", f"Mar {tails[-1]}AAAA", None, None)], PARTY))
    assert {r.id_registro for r in S.screen_winners(pk, lk).collect()} == {"R05999"}


def test_rows_of_frequent_keys_are_spread_and_kept(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 900, "0").otherwise(F.col("id").cast("string")).alias("doc"), "id")
    table = spark.createDataFrame([("0", "hot"), ("950", "cold"), ("x", "none")], "doc string, name string")
    got = S.join_spread(rows, table, "doc", "id", rows_per_task=50)
    assert sorted(r.id for r in got.where("name = 'hot'").collect()) == list(range(900))
    assert [r.id for r in got.where("name <> 'hot'").collect()] == [950]
