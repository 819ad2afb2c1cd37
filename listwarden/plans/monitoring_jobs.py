"""Monitoring jobs over the run reports (and staged rows for lineage) of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import monitoring as MON
from ..operators.stored import KeyedTable
from ..session import new_work_path
from ..sources.tables import read_table


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_reports")


def scan_run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every run report as typed columns."""
    return MON.scan_run_reports(_reports(spark, folder))


def coerce_values(spark: SparkSession, folder: str) -> DataFrame:
    """Typed per-source counts and rates of every report."""
    return MON.coerce_values(_reports(spark, folder))


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Derived status and transform outcome counts of every run."""
    return MON.run_status(_reports(spark, folder))


def stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Stage seconds per run and stage kind."""
    return MON.stage_durations(_reports(spark, folder))


def run_metrics(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The metrics table stored in ``root`` (a new one if not given) after adding every report's sources."""
    table = KeyedTable(spark, root or new_work_path(spark, "run-metrics"), ["run_id", "source_key"])
    return table.upsert(MON.run_metrics(_reports(spark, folder)))


def alert_notices(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """All alerts with message and context, stored in ``root`` beside the per-source metrics of every run."""
    root = root or new_work_path(spark, "monitoring")
    run_metrics(spark, folder, f"{root}/metrics")
    return KeyedTable(spark, f"{root}/alerts", ["alert_id"]).upsert(MON.alert_notices(_reports(spark, folder)))


def run_report_sink(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """One JSON record per run, also written as JSON lines to ``path`` (a new work folder if not given)."""
    records = MON.run_report_records(_reports(spark, folder))
    records.select("json").write.text(path or new_work_path(spark, "run-reports"))
    return records


def monitor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The full alert set over the run history (eight rules, stable alert ids)."""
    return MON.monitor_alerts(_reports(spark, folder))


def alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts in time order with per-run counts."""
    return MON.alert_feed(_reports(spark, folder))


def alert_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert with up to five staged rows of its source and run."""
    return MON.alert_lineage(_reports(spark, folder), read_table(spark, folder, "staged_rows"))


def _rule(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(_reports(spark, folder))
    job.__name__ = fn.__name__
    job.__doc__ = f"The {fn.__name__} rule over every run report."
    return job


alert_run_not_clean = _rule(MON.alert_run_not_clean)
alert_extract_failed = _rule(MON.alert_extract_failed)
alert_transform_failed = _rule(MON.alert_transform_failed)
alert_zero_records = _rule(MON.alert_zero_records)
alert_quality_errors = _rule(MON.alert_quality_errors)
alert_source_stale = _rule(MON.alert_source_stale)
alert_volume_spike = _rule(MON.alert_volume_spike)
alert_duration_spike = _rule(MON.alert_duration_spike)
