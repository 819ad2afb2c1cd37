"""Screening against published lists without a master, on rows made up for the tests."""

from __future__ import annotations

from listwarden.operators import screening as S
from listwarden.plans import screening_jobs

ROWS = [  # day, source, origin, name, aliases, document, hash
    ("20260105", "UN", "9", "Carlos Rojas", None, "77", "a"), ("20260202", "UN", "9", "Carlos Rojas", None, None, "b"),
    ("20260202", "UN", "10", "Carlos Rojas", None, None, "c"), ("20260202", "UN", "10", "Carlos Rojas", None, None, "c"),
    ("20260202", "UN", None, "Vega Marta", None, None, "d"), ("20260105", "EU", None, "Puerto Claro", ["Vega Marta"], None, "e"),
    (None, "WB", None, "Linea Sur", None, None, "f"), ("20260105", "UNX", "1", "Carlos Rojas", None, None, "g"),
]
COLUMNS = "snapshot_day string, fuente string, origen_id string, nombres string, aliases array<string>, numero_documento string, hash_contenido string"


def test_all_six_lists_are_screened(spark, sf01, scratch_dir):
    rows = screening_jobs.screen_parties_from_raw_lists(spark, sf01.replace("sf0.01", "sf0.001"), f"{scratch_dir}/used").toPandas()
    used = spark.read.parquet(f"{scratch_dir}/used").toPandas()
    assert len(used) == 6 and (used["n_rows"] > 0).all()
    assert rows["id_tercero"].is_unique and set(rows["fuente"].dropna()) <= set(used["fuente"])
    assert (rows["tipo_match"] != S.NO_MATCH).mean() > 0.2
