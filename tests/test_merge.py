"""Two-run merge scenario under both merge keys, and replay against the stepwise master store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from listwarden.operators import merge as M
from listwarden.schemas import RUN_REPORT

STAGED = ("run_id string, load_seq bigint, id_registro string, fuente string, tipo_sujeto string, nombres string, "
          "apellidos string, aliases array<string>, fecha_nacimiento string, nacionalidad array<string>, "
          "numero_documento string, tipo_sancion string, fecha_sancion string, fecha_vencimiento string, "
          "activo boolean, fecha_ingesta string, origen_id string, hash_contenido string")


def _row(run, seq, rid, fuente, name, origen, h):
    return (run, seq, rid, fuente, "PERSONA_NATURAL", name, None, [], None, [], None, None, None, None, True,
            f"ingest-{run}", origen, h)


@pytest.fixture(scope="module")
def two_runs(spark):
    rows = [
        _row("r1", 1, "UN:a", "UN", "A", "1", "ha"), _row("r1", 2, "UN:b", "UN", "B", "2", "hb"),
        _row("r1", 3, "UN:c", "UN", "C", "3", "hc"), _row("r1", 4, "OFAC:x", "OFAC", "X", "9", "hx"),
        _row("r1", 5, "UN:a", "UN", "A", "1", "ha"),            # staged twice in one run
        _row("r2", 6, "UN:a", "UN", "A", "1", "ha"), _row("r2", 7, "UN:b2", "UN", "B EDITED", "2", "hb2"),
        _row("r2", 8, "UN:d", "UN", "D", "4", "hd"),
    ]
    staged = spark.createDataFrame(rows, STAGED)
    reports = spark.createDataFrame(
        [("r2", None, "2026-02-01T00:00:00Z", None, "SUCCESS", None, None, None, None),
         ("r1", None, "2026-01-01T00:00:00", None, "SUCCESS", None, None, None, None)], RUN_REPORT)
    return staged, reports


def test_stats_with_record_id_key(two_runs):
    staged, reports = two_runs
    stats = {(r.run_id, r.fuente): r for r in M.merge_stats(staged, reports).collect()}
    total = stats[("r2", None)]
    assert (total.seen, total.inserted, total.updated, total.missing) == (3, 2, 0, 2)
    assert ("r2", "OFAC") not in stats
    assert M.replay_master(staged, reports).count() == 6


def test_source_key_updates_in_place(two_runs):
    staged, reports = two_runs
    master = {(r.fuente, r.merge_key): r for r in M.replay_by_source_key(staged, reports).collect()}
    assert len(master) == 5
    b = master[("UN", "2")]
    assert (b.id_registro, b.hash_contenido, b.hash_anterior) == ("UN:b2", "hb2", "hb")
    assert b.first_seen_at < b.updated_at
    changed = M.changed_by_source_key(staged, reports).collect()
    assert [(r.run_id, r.merge_key) for r in changed] == [("r2", "2")]


def test_untouched_source_keeps_its_times(two_runs):
    staged, reports = two_runs
    x = M.replay_master(staged, reports).filter(F.col("id_registro") == "OFAC:x").first()
    assert x.first_seen_at == x.last_seen_at == x.updated_at and x.hash_anterior is None


def test_replay_equals_stepwise_store(two_runs, spark, scratch_dir):
    staged, reports = two_runs
    runs = M.run_order(staged, reports).orderBy("run_rank").collect()
    store = M.MasterStore(spark, scratch_dir + "/store")
    per_run = M.latest_in_run(staged, ["id_registro"])
    for r in runs:
        store.merge(r.run_id, per_run.filter(F.col("run_id") == r.run_id), r.started_at)
    cols = ["id_registro", "hash_contenido", "hash_anterior", "first_seen_at", "last_seen_at", "updated_at",
            "fecha_ingesta"]
    stepwise = {tuple(r) for r in store.current().select(*cols).collect()}
    replay = {tuple(r) for r in M.replay_master(staged, reports).select(*cols).collect()}
    assert stepwise == replay
    # A restart finds both runs merged and resumes after them.
    assert M.MasterStore(spark, scratch_dir + "/store").merged_runs() == {"r1", "r2"}


def test_merging_a_run_twice_changes_only_seen_times(two_runs, spark):
    staged, reports = two_runs
    master = M.replay_master(staged, reports)
    again = M.merge_run(master, M.latest_in_run(staged, ["id_registro"]).filter(F.col("run_id") == "r2"),
                        F.lit("2026-03-01 00:00:00").cast("timestamp"))
    cols = ["id_registro", "hash_contenido", "hash_anterior", "first_seen_at", "updated_at"]
    assert {tuple(r) for r in again.select(*cols).collect()} == {tuple(r) for r in master.select(*cols).collect()}


def test_stored_master_merges_only_new_runs(two_runs, spark, scratch_dir):
    staged, reports = two_runs
    root = scratch_dir + "/stored"
    M.MasterStore(spark, root).catch_up(staged.where("run_id = 'r1'"), reports)
    master = M.MasterStore(spark, root).catch_up(staged, reports)
    assert sorted(map(str, master.collect())) == sorted(map(str, M.replay_master(staged, reports).collect()))
    versions = {r.path for r in spark.read.parquet(f"{root}/log").collect()}
    assert M.MasterStore(spark, root).catch_up(staged, reports).count() == master.count() == 6
    assert {r.path for r in spark.read.parquet(f"{root}/log").collect()} == versions and len(versions) == 2
    stats = spark.read.parquet(f"{root}/stats/*").where("fuente IS NULL").collect()
    assert sorted((r.run_id, r.seen, r.inserted, r.missing) for r in stats) == [("r1", 4, 4, 0), ("r2", 3, 2, 2)]
