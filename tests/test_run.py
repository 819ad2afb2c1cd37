"""One ingestion run: its report must tell real times, counts and errors, and agree with the derived status."""

from __future__ import annotations

from pyspark.sql import functions as F

from listwarden.operators import monitoring
from listwarden.operators.run import RunLog, write_source
from listwarden.plans.ingestion_jobs import ingestion_run
from listwarden.schemas import RUN_REPORT

from .conftest import data_dir


def test_report_tells_times_counts_and_errors(spark, tmp_path):
    root = str(tmp_path / "run")
    outcomes = {r.source_key: r for r in ingestion_run(spark, data_dir("sf0.001"), root=root).collect()}
    report = spark.read.text(f"{root}/report").select(F.from_json("value", RUN_REPORT).alias("r")).select("r.*")
    row = report.first()
    assert {"transform_ofac_sdn", "transform_un", "quality", "staging", "merge"} <= row.durations_sec.keys()
    assert min(row.durations_sec.values()) > 0 and row.finished_at > row.started_at
    failed = {k for k, r in outcomes.items() if r.transform_status != "OK"}
    assert set(row.errors) == failed and all(row.errors[k][0].error for k in failed)
    status = monitoring.run_status(report).first()
    assert status.derived_status == status.reported_status == ("SUCCESS_WITH_ERRORS" if failed else "SUCCESS")
    for key, found in outcomes.items():
        assert int(row.by_source[key].records_out) == found.records_out


def test_a_source_that_fails_leaves_the_others(spark, tmp_path):
    log = RunLog()
    bad = spark.range(3).select(F.raise_error(F.lit("unreadable")).alias("x"))
    assert write_source(bad, "UN", str(tmp_path / "bad"), log) is None
    assert write_source(spark.range(3), "EU", str(tmp_path / "good"), log).count() == 3
    assert log.rows == {"EU": 3} and "unreadable" in log.errors["UN"] and log.seconds.keys() == {"transform_un", "transform_eu"}
