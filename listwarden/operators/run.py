"""One ingestion run: project every source of a snapshot day, gate, stage, merge, report, monitor.

The run is a chain of DataFrame steps with three durable cuts, all written to
new folders under the run's root: the canonical rows (read by the gate, the
staging step and the report), the staging table, and the new master version.
Every per-source figure comes from grouped aggregates over those tables; no row
data passes through the driver. Stage times and row counts are taken while the
tables are written.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.errors import PySparkException
from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..schemas import CANONICAL_COLUMNS, RUN_REPORT
from . import merge as M
from . import monitoring as MON
from . import quality as Q
from .staging import StagingTable, dedupe_per_run

# Source keys of a run report, by canonical ``fuente``.
SOURCE_KEYS = {"OFAC": "OFAC_SDN", "UN": "UN", "PACO_SIRI": "PACO_SIRI", "PACO_FGN": "PACO_FGN"}


class RunLog:
    """Seconds per stage of a run, rows written per source, and the error that ended a source's stage."""

    def __init__(self) -> None:
        self.began, self.seconds = time.monotonic(), {}
        self.rows: dict[str, int] = {}
        self.errors: dict[str, str] = {}

    @contextmanager
    def stage(self, name: str, source_key: str | None = None) -> Iterator[None]:
        """Time a stage. An error of Spark within one source's stage is noted and leaves the other sources to go on."""
        start = time.monotonic()
        try:
            yield
        except (PySparkException, Py4JError) as problem:
            if source_key is None:
                raise
            self.errors[source_key] = str(problem).splitlines()[0][:500]
        finally:
            self.seconds[f"{name}_{source_key.lower()}" if source_key else name] = round(time.monotonic() - start, 4)

    def total(self) -> float:
        return time.monotonic() - self.began


def write_source(rows: DataFrame, source_key: str, path: str, log: RunLog) -> DataFrame | None:
    """Write one source's canonical rows, counting them on the way; None if that failed."""
    with log.stage("transform", source_key):
        seen = Observation(source_key)
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        log.rows[source_key] = seen.get["rows"]
        return rows.sparkSession.read.parquet(path)
    return None


def source_key_of(fuente):
    expr = F.lit(None).cast("string")
    for f, k in SOURCE_KEYS.items():
        expr = F.when(fuente == f, F.lit(k)).otherwise(expr)
    return expr


def expected_sources(spark) -> DataFrame:
    return spark.createDataFrame(list(SOURCE_KEYS.items()), "fuente string, source_key string")


def gate_sources(canon: DataFrame, check_date: str) -> DataFrame:
    """Quality gate per expected source; a source with no rows fails the non-empty rule."""
    spark = canon.sparkSession
    gate = Q.quality_gate(canon, check_date)
    exp = expected_sources(spark)
    return (exp.join(gate.drop("run_id"), "fuente", "left")
               .select("fuente", "source_key",
                       F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("records_out"),
                       F.coalesce(F.col("n_issues"), F.lit(1)).alias("quality_issue_count"),
                       F.coalesce(F.col("n_errors"), F.lit(1)).alias("quality_error_count"),
                       F.coalesce(F.col("n_warnings"), F.lit(0)).alias("quality_warn_count"),
                       F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted")))


def merge_counts(prior: DataFrame | None, staged: DataFrame) -> DataFrame:
    """Per fuente staged in the run: seen, inserted, updated and missing against the prior master."""
    s = staged.select("fuente", "id_registro", F.col("hash_contenido").alias("h"))
    if prior is None:
        return (s.groupBy("fuente").agg(F.count(F.lit(1)).alias("seen"))
                 .select("fuente", "seen", F.col("seen").alias("inserted"), F.lit(0).cast("bigint").alias("updated"),
                         F.lit(0).cast("bigint").alias("missing")))
    p = prior.select("fuente", "id_registro", F.col("hash_contenido").alias("ph"), "activo")
    j = s.join(p.drop("fuente"), "id_registro", "left")
    per = j.groupBy("fuente").agg(F.count(F.lit(1)).alias("seen"),
                                  F.count_if(F.col("ph").isNull()).alias("inserted"),
                                  F.count_if(F.col("ph").isNotNull() & (F.col("ph") != F.col("h"))).alias("updated"))
    missing = (p.filter(F.col("activo")).join(s.select("id_registro"), "id_registro", "left_anti")
                .groupBy("fuente").agg(F.count(F.lit(1)).alias("missing")))
    return (per.join(missing, "fuente", "left")
               .select("fuente", "seen", "inserted", "updated",
                       F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("missing")))


def run_outcomes(gate: DataFrame, staged_counts: DataFrame, counts: DataFrame) -> DataFrame:
    """Per expected source: gate figures, staged rows and merge counts."""
    transform = (F.when(F.col("records_out") == 0, F.lit("FAILED"))
                  .when(~F.col("accepted"), F.lit("FAILED_QUALITY"))
                  .otherwise(F.lit("OK")))
    return (gate.join(staged_counts, "fuente", "left").join(counts, "fuente", "left")
                .select("source_key", "fuente",
                        F.when(F.col("records_out") > 0, F.lit("OK")).otherwise(F.lit("FAILED")).alias("status"),
                        transform.alias("transform_status"), "records_out",
                        F.coalesce(F.col("staging_records"), F.lit(0)).cast("bigint").alias("staging_records"),
                        "quality_issue_count", "quality_error_count", "quality_warn_count",
                        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                          for c in ("inserted", "updated", "missing")]))


def source_errors(log: RunLog) -> Column:
    """What went wrong with a source of the outcomes: its stage and the error; null if nothing did."""
    noted = F.lit(None).cast("string")
    for key, text in log.errors.items():
        noted = F.when(F.col("source_key") == key, F.lit(text)).otherwise(noted)
    quality = F.concat(F.col("quality_error_count").cast("string"), F.lit(" quality errors"))
    return (F.when(F.col("transform_status") == "FAILED", F.struct(F.lit("transform").alias("stage"),
                                                                   F.coalesce(noted, F.lit("no rows")).alias("error")))
             .when(F.col("transform_status") == "FAILED_QUALITY", F.struct(F.lit("quality").alias("stage"), quality.alias("error"))))


def report_row(outcomes: DataFrame, run_id: str, started_at: str, log: RunLog, env: str = "batch") -> DataFrame:
    """The run's audit report in the run-report schema (one row).

    The run counts as started at ``started_at`` and ended as much later as it took.
    """
    finished_at = (datetime.fromisoformat(started_at) + timedelta(seconds=log.total())).strftime("%Y-%m-%dT%H:%M:%SZ")
    seconds = F.create_map(*[F.lit(v) for pair in log.seconds.items() for v in pair])
    fields = ["status", "transform_status", "records_out", "staging_records", "quality_issue_count",
              "quality_error_count", "quality_warn_count"]
    entry = F.struct(F.col("source_key"), F.struct(
        *[F.col(c).cast("string").alias(c) for c in fields],
        *[F.lit(None).cast("string").alias(c) for c in ("avg_match_score", "match_rate", "matches_count")]))
    failed = F.max(F.col("status") == "FAILED")
    agg = outcomes.withColumn("problem", source_errors(log)).agg(
        F.map_from_entries(F.collect_list(entry)).alias("by_source"),
        F.sum("staging_records").alias("seen"), F.sum("inserted").alias("inserted"),
        F.sum("updated").alias("updated"),
        F.map_from_entries(F.collect_list(F.struct("fuente", "staging_records"))).alias("seen_by_source"),
        F.map_from_entries(F.collect_list(F.struct("fuente", "missing"))).alias("missing_by_source"),
        F.map_from_entries(F.collect_list(F.when(F.col("problem").isNotNull(), F.struct("source_key", F.array("problem"))))).alias("errors"),
        F.max(F.col("transform_status") != "OK").alias("any_error"), failed.alias("any_failed"))
    status = F.when(F.col("any_error") | F.col("any_failed"), F.lit("SUCCESS_WITH_ERRORS")).otherwise(F.lit("SUCCESS"))
    row = agg.select(
        F.lit(run_id).alias("run_id"), F.lit(env).alias("env"), F.lit(started_at).alias("started_at"),
        F.lit(finished_at).alias("finished_at"), status.alias("status"),
        seconds.cast("map<string,double>").alias("durations_sec"), "by_source", "errors",
        F.struct(F.lit(run_id).alias("run_id"), F.col("seen").cast("bigint").alias("seen"),
                 F.col("seen_by_source").cast("map<string,bigint>").alias("seen_by_source"),
                 F.col("inserted").cast("bigint").alias("inserted"), F.col("updated").cast("bigint").alias("updated"),
                 F.col("missing_by_source").cast("map<string,bigint>").alias("missing_by_source")).alias("merge_stats"))
    return row.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RUN_REPORT.fields])


def execute(canon: DataFrame, history_staged: DataFrame, history_reports: DataFrame, run_id: str, as_of: str,
            root: str, log: RunLog | None = None) -> DataFrame:
    """Gate, stage, merge, report and monitor one run's canonical rows; return per-source outcomes.

    ``log`` holds what earlier stages took and which sources they lost. ``canon`` holds canonical rows plus ``load_seq``. Writes ``<root>/staging``,
    ``<root>/master`` (a new master version), ``<root>/issues`` and ``<root>/report``.
    """
    spark, log = canon.sparkSession, log or RunLog()
    canon = canon.withColumn("run_id", F.lit(run_id))
    check_date = as_of[:10]
    with log.stage("quality"):
        gate_sources(canon, check_date).write.parquet(f"{root}/gate")
        gate = spark.read.parquet(f"{root}/gate")
        Q.quality_issues(canon, check_date).write.parquet(f"{root}/issues")
    accepted = Q.accepted_rows(canon, gate.filter(F.col("accepted")).select(F.lit(run_id).alias("run_id"), "fuente",
                                                                             "accepted"))
    staged = dedupe_per_run(accepted).select("run_id", *CANONICAL_COLUMNS)
    table = StagingTable(spark, f"{root}/staging", staged.schema)
    with log.stage("staging"):
        table.replace_runs(staged, [run_id])
    staged = table.read().filter(F.col("run_id") == run_id)
    prior = M.replay_master(history_staged, history_reports) if not history_staged.isEmpty() else None
    with log.stage("merge"):
        M.merge_run(prior, staged, F.lit(as_of).cast("timestamp")).write.parquet(f"{root}/master")
    staged_counts = staged.groupBy("fuente").agg(F.count(F.lit(1)).alias("staging_records"))
    outcomes = run_outcomes(gate, staged_counts, merge_counts(prior, staged))
    outcomes.write.parquet(f"{root}/outcomes")
    outcomes = spark.read.parquet(f"{root}/outcomes")
    report = report_row(outcomes, run_id, as_of, log)
    MON.run_report_records(report).select("json").write.text(f"{root}/report")
    everything = history_reports.select(*[F.col(f.name).cast(f.dataType) for f in RUN_REPORT.fields]).unionByName(report)
    alerts = (MON.monitor_alerts(everything).filter(F.col("run_id") == run_id)
                 .groupBy("source_key").agg(F.count(F.lit(1)).alias("alerts")))
    return (outcomes.join(alerts, "source_key", "left")
                    .select(F.lit(run_id).alias("run_id"), *outcomes.columns,
                            F.coalesce(F.col("alerts"), F.lit(0)).cast("bigint").alias("alerts")))
