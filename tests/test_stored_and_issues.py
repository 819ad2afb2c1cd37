"""Stored metrics and alerts, the issue log, listing periods and late merge bursts, on rows invented for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from listwarden.operators import quality as Q
from listwarden.operators.merge import run_order
from listwarden.plans import consolidation_jobs, monitoring_jobs
from listwarden.schemas import CANONICAL_COLUMNS

from .conftest import data_dir

REPORTS = [("r1", "2026-01-01T00:00:00Z"), ("r2", "2026-01-02T00:00:00"), ("r3", "2026-01-03T00:00:00Z"), ("r0", "junk")]


def _staged(spark, rows):
    """Rows of (run, source, source id, hash, sanction date); all else is filled in."""
    short = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)],
                                  "run_id string, fuente string, origen_id string, hash_contenido string, fecha_sancion string, load_seq long")
    lists = {c: F.array(F.lit("X")) for c in ("aliases", "nacionalidad")}
    values = {"id_registro": F.concat_ws(":", "fuente", "hash_contenido"), "activo": F.lit(True), **lists}
    rest = {c: values.get(c, F.lit("x")) for c in CANONICAL_COLUMNS if c not in short.columns}
    return short.withColumns(rest)


def _at(day):
    return datetime.datetime(2026, 1, day)


def test_warnings_let_a_source_in_and_errors_keep_it_out(spark):
    staged = _staged(spark, [
        ("r1", "UN", "1", "a", None), ("r1", "UN", "1", "b", None), ("r1", "UN", "1", "b", None), ("r1", "UN", "2", "a", None),
        ("r1", "EU", "1", "a", "2027-01-01"), ("r1", None, "1", "a", None), ("r2", "EU", "1", "a", "2026-01-01")])
    strict = Q.issue_log(staged)
    got = {(r.fuente, r.rule): (r.level, r.n_bad, r.sample_seq, r.accepted) for r in strict.collect()}
    assert got == {("UN", Q.RULE_ONE_HASH): ("WARN", 3, 0, True), ("EU", Q.RULE_DATE_NOT_FUTURE): ("ERROR", 1, 4, False),
                   (None, Q.RULE_SOURCE_PRESENT): ("ERROR", 1, 5, False)}
    assert {(r.run_id, r.fuente) for r in Q.rows_let_in(staged, strict).collect()} == {("r1", "UN"), ("r2", "EU")}
    mild = Q.issue_log(staged, {rule: Q.WARN for rule in Q.RULE_LEVELS})
    assert {(r.n_bad, r.accepted) for r in mild.collect()} == {(3, True), (1, True)}
    with pytest.raises(ValueError):
        Q.issue_log(staged, {"no_such_rule": Q.WARN})


def test_issue_log_can_fail_a_load(spark, scratch_dir):
    folder = data_dir("sf0.001")
    issues = consolidation_jobs.quality_issue_log(spark, folder, root=f"{scratch_dir}/a")
    assert spark.read.parquet(f"{scratch_dir}/a/staged").count() > 0
    if issues.where("level = 'ERROR'").count():
        with pytest.raises(ValueError):
            consolidation_jobs.quality_issue_log(spark, folder, root=f"{scratch_dir}/b", hard_fail=True)


def test_alerts_and_metrics_are_stored_once(spark, scratch_dir):
    folder = data_dir("sf0.001")
    first = monitoring_jobs.alert_notices(spark, folder, scratch_dir)
    metrics = monitoring_jobs.run_metrics(spark, folder, f"{scratch_dir}/metrics").count()
    again = monitoring_jobs.alert_notices(spark, folder, scratch_dir)
    plain = monitoring_jobs.monitor_runs(spark, folder)
    assert first.count() == again.count() == plain.count() > 0
    assert monitoring_jobs.run_metrics(spark, folder, f"{scratch_dir}/metrics").count() == metrics
    assert again.where("message IS NULL OR errors IS NULL OR context IS NULL").count() == 0
