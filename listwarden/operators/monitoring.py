"""Run analytics: typed run reports, per-source metrics, eight alert rules, the alert feed and lineage.

Reports are read as nested columns (maps of structs); per-source facts are
``explode``d from the ``by_source`` map. The history rules (stale source,
volume spike) are windows per source over the (run, source) metrics table,
whose size is the number of runs times the number of sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.coerce import to_count, to_finite_double
from ..functions.dates import parse_utc_timestamp

COUNT_FIELDS = ["records_out", "staging_records", "quality_issue_count", "quality_error_count",
                "quality_warn_count", "matches_count"]
RATE_FIELDS = ["avg_match_score", "match_rate"]

STALE_HOURS = 48
STALE_THRESHOLD_DAYS = "2"
VOLUME_CHANGE = 0.60
DURATION_BASE_SECONDS = 60.0
DURATION_FACTOR = 2.0
CHANNEL = "console"

ALERT_COLUMNS = ["run_id", "source_key", "alert_type", "severity", "threshold", "value"]

# Source keys of run reports whose staged rows carry another source name.
SOURCE_KEY_TO_FUENTE = {"OFAC_SDN": "OFAC"}


def _sum_map_values(m: Column) -> Column:
    return F.aggregate(F.coalesce(F.map_values(m), F.array().cast("array<double>")),
                       F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))


def scan_run_reports(reports: DataFrame) -> DataFrame:
    """One typed row per report."""
    n_errors = F.aggregate(F.coalesce(F.map_values(F.col("errors")), F.array()),
                           F.lit(0), lambda acc, v: acc + F.coalesce(F.size(v), F.lit(0)))
    return reports.select(
        "run_id", "env",
        parse_utc_timestamp(F.col("started_at")).alias("started_at"),
        parse_utc_timestamp(F.col("finished_at")).alias("finished_at"),
        "status",
        _sum_map_values(F.col("durations_sec")).alias("total_seconds"),
        F.coalesce(F.size(F.col("by_source")), F.lit(0)).cast("int").alias("n_sources"),
        n_errors.cast("int").alias("n_errors"),
        F.col("merge_stats.seen").alias("seen"))


def _sources(reports: DataFrame) -> DataFrame:
    """One row per (run, by_source entry) with the run's status and times."""
    return reports.select(
        "run_id", F.col("status").alias("run_status"),
        parse_utc_timestamp(F.col("started_at")).alias("started_at"),
        parse_utc_timestamp(F.col("finished_at")).alias("finished_at"),
        F.explode(F.col("by_source")).alias("source_key", "s"))


def coerce_values(reports: DataFrame) -> DataFrame:
    """Typed per-source counts and rates of every report."""
    s = _sources(reports)
    return s.select("run_id", "source_key",
                    *[to_count(F.col("s").getField(c)).alias(c) for c in COUNT_FIELDS[:5]],
                    *[to_finite_double(F.col("s").getField(c)).alias(c) for c in RATE_FIELDS],
                    to_count(F.col("s").getField("matches_count")).alias("matches_count"))


def run_metrics(reports: DataFrame) -> DataFrame:
    """Typed metrics per (run, source), with extract and transform outcome and the run's start."""
    s = _sources(reports)
    return s.select("run_id", "source_key",
                    *[to_count(F.col("s").getField(c)).alias(c) for c in COUNT_FIELDS[:5]],
                    F.col("s.status").alias("extract_status"),
                    F.col("s.transform_status").alias("transform_status"),
                    *[to_finite_double(F.col("s").getField(c)).alias(c) for c in RATE_FIELDS],
                    to_count(F.col("s").getField("matches_count")).alias("matches_count"),
                    F.col("started_at").alias("created_at"))


def upsert(existing: DataFrame | None, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Keep one row per key, the incoming row winning over the existing one."""
    if existing is None:
        tagged = incoming.withColumn("_load", F.lit(1))
    else:
        tagged = existing.withColumn("_load", F.lit(0)).unionByName(incoming.withColumn("_load", F.lit(1)))
    w = Window.partitionBy(*key).orderBy(F.col("_load").desc())
    return tagged.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "_load")


def run_status(reports: DataFrame) -> DataFrame:
    """Derived overall status and per-source transform outcome counts of each run."""
    values = F.coalesce(F.map_values(F.col("by_source")), F.array())

    def ts(v: Column) -> Column:
        return v.getField("transform_status")

    def count(pred) -> Column:
        return F.size(F.filter(values, pred)).cast("int")

    any_ok = F.exists(values, lambda v: ts(v) == "OK")
    any_err = F.exists(F.coalesce(F.map_values(F.col("errors")), F.array()), lambda e: F.size(e) > 0)
    derived = (F.when((F.col("status") == "FAILED") | (F.col("merge_stats").isNull() & any_ok), F.lit("FAILED"))
                .when(any_err, F.lit("SUCCESS_WITH_ERRORS"))
                .otherwise(F.lit("SUCCESS")))
    return reports.select("run_id", F.col("status").alias("reported_status"), derived.alias("derived_status"),
                          count(lambda v: ts(v) == "OK").alias("n_ok"),
                          count(lambda v: ts(v).isNull()).alias("n_skipped"),
                          count(lambda v: ts(v) == "FAILED_QUALITY").alias("n_failed_quality"),
                          count(lambda v: ts(v) == "FAILED").alias("n_failed"))


def stage_durations(reports: DataFrame) -> DataFrame:
    """Summed stage seconds per run and stage kind (key up to the first '_')."""
    d = reports.select("run_id", F.explode(F.col("durations_sec")).alias("k", "v"))
    stage = F.substring_index(F.col("k"), "_", 1)
    return (d.groupBy("run_id", stage.alias("stage"))
             .agg(F.round(F.sum("v"), 4).alias("seconds"), F.count(F.lit(1)).cast("int").alias("n")))


def run_report_records(reports: DataFrame) -> DataFrame:
    """One JSON audit record per run, with its source and stage counts."""
    fields = ["run_id", "env", "started_at", "finished_at", "status", "durations_sec", "by_source", "errors",
              "merge_stats"]
    j = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    return reports.select("run_id",
                          F.coalesce(F.size("by_source"), F.lit(0)).cast("int").alias("n_sources"),
                          F.coalesce(F.size("durations_sec"), F.lit(0)).cast("int").alias("n_stages"),
                          j.alias("json"))


# --------------------------------------------------------------------------- alert rules

def _alert(df: DataFrame, source_key: Column, alert_type: str, severity: Column, threshold: Column,
           value: Column) -> DataFrame:
    return df.select("run_id", source_key.cast("string").alias("source_key"), F.lit(alert_type).alias("alert_type"),
                     severity.alias("severity"), threshold.cast("string").alias("threshold"),
                     value.cast("string").alias("value"))


def _null() -> Column:
    return F.lit(None).cast("string")


def alert_run_not_clean(reports: DataFrame) -> DataFrame:
    bad = reports.filter(F.col("status").isin("FAILED", "SUCCESS_WITH_ERRORS"))
    sev = F.when(F.col("status") == "FAILED", F.lit("CRITICAL")).otherwise(F.lit("WARN"))
    return _alert(bad, _null(), "RUN_NOT_CLEAN", sev, _null(), F.col("status"))


def alert_extract_failed(reports: DataFrame) -> DataFrame:
    s = _sources(reports).filter(F.col("s.status") == "FAILED")
    return _alert(s, F.col("source_key"), "SOURCE_EXTRACT_FAILED", F.lit("CRITICAL"), _null(), F.lit("FAILED"))


def alert_transform_failed(reports: DataFrame) -> DataFrame:
    ts = F.col("s.transform_status")
    s = _sources(reports).filter(ts.isin("FAILED", "FAILED_QUALITY"))
    sev = F.when(ts == "FAILED", F.lit("CRITICAL")).otherwise(F.lit("WARN"))
    return _alert(s, F.col("source_key"), "SOURCE_TRANSFORM_FAILED", sev, _null(), ts)


def alert_zero_records(reports: DataFrame) -> DataFrame:
    m = coerce_values(reports).filter((F.col("records_out") == 0) | (F.col("staging_records") == 0))
    return _alert(m, F.col("source_key"), "ZERO_RECORDS", F.lit("WARN"), F.lit("0"), F.lit("0"))


def alert_quality_errors(reports: DataFrame) -> DataFrame:
    m = coerce_values(reports).filter(F.col("quality_error_count") > 0)
    return _alert(m, F.col("source_key"), "QUALITY_ERRORS_PRESENT", F.lit("WARN"), F.lit("0"),
                  F.col("quality_error_count").cast("string"))


def _loaded() -> Column:
    """Whether a run loaded a source successfully, for rows of ``_sources``."""
    return ((F.col("run_status") != "FAILED") & F.col("finished_at").isNotNull()
            & (F.col("s.status") == "OK") & (F.col("s.transform_status") == "OK"))


def successful_loads(reports: DataFrame) -> DataFrame:
    """When each source was loaded successfully, and by which run (the smallest id of several that finished together)."""
    return (_sources(reports).where(_loaded()).groupBy("source_key", F.col("finished_at").alias("last_success"))
            .agg(F.min("run_id").alias("run_id")))


def alert_source_stale(reports: DataFrame, hours: int = STALE_HOURS) -> DataFrame:
    """Sources whose last successful load finished more than ``hours`` before the run started."""
    s = _sources(reports)
    ok = _loaded()
    start_us = F.unix_micros(F.col("started_at"))
    w = Window.partitionBy("source_key").orderBy(start_us).rangeBetween(Window.unboundedPreceding, -1)
    with_last = s.withColumn("last", F.max(F.when(ok, F.col("finished_at"))).over(w))
    gap = F.unix_micros(F.col("started_at")) - F.unix_micros(F.col("last"))
    stale = with_last.filter(F.col("started_at").isNotNull() & F.col("last").isNotNull()
                             & (gap > F.lit(hours * 3600 * 1_000_000)))
    return _alert(stale, F.col("source_key"), "SOURCE_STALE", F.lit("WARN"), F.lit(STALE_THRESHOLD_DAYS),
                  F.date_format(F.col("last"), "yyyy-MM-dd'T'HH:mm:ss'Z'"))


def volume_changes(reports: DataFrame) -> DataFrame:
    """Every source's records_out (``curr``) beside that of its previous eligible run (``prev``), and their ratio."""
    s = _sources(reports).withColumn("curr", to_count(F.col("s.records_out")))
    eligible = (F.col("run_status") != "FAILED") & F.col("finished_at").isNotNull() & F.col("curr").isNotNull()
    start_us = F.unix_micros(F.col("started_at"))
    w = Window.partitionBy("source_key").orderBy(start_us).rangeBetween(Window.unboundedPreceding, -1)
    prev = F.max_by(F.when(eligible, F.col("curr")),
                    F.when(eligible, F.struct(F.col("started_at"), F.col("run_id")))).over(w)
    with_prev = s.withColumn("prev", prev).filter(F.col("started_at").isNotNull())
    return (with_prev.filter(F.col("curr").isNotNull() & (F.col("prev") > 0))
            .withColumn("ratio", F.abs(F.col("curr") - F.col("prev")) / F.col("prev")))


def alert_volume_spike(reports: DataFrame, change: float = VOLUME_CHANGE) -> DataFrame:
    """Sources whose records_out moved by ``change`` or more from the previous eligible run."""
    spikes = volume_changes(reports).filter(F.col("ratio") >= change)
    return _alert(spikes, F.col("source_key"), "RECORDS_CHANGE_SPIKE", F.lit("WARN"), F.lit(str(change)),
                  F.round("ratio", 4).cast("string"))


def alert_duration_spike(reports: DataFrame, base: float = DURATION_BASE_SECONDS,
                         factor: float = DURATION_FACTOR) -> DataFrame:
    limit = base * factor
    total = _sum_map_values(F.col("durations_sec"))
    r = reports.withColumn("_total", total).filter(F.col("_total") > limit)
    return _alert(r, _null(), "RUN_DURATION_SPIKE", F.lit("WARN"), F.lit(str(limit)),
                  F.round(F.col("_total"), 4).cast("string"))


RULES = [alert_run_not_clean, alert_extract_failed, alert_transform_failed, alert_zero_records,
         alert_quality_errors, alert_source_stale, alert_volume_spike, alert_duration_spike]


def alert_id(run_id: Column, source_key: Column, alert_type: Column) -> Column:
    """First 12 hex digits of SHA-256 of run_id|source_key|alert_type (NULL as empty): stable on rerun."""
    parts = [F.coalesce(c, F.lit("")) for c in (run_id, source_key, alert_type)]
    return F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 12)


def monitor_alerts(reports: DataFrame) -> DataFrame:
    """All eight rules over all reports, one row per (run, source, alert type), with stable ids."""
    alerts = None
    for rule in RULES:
        a = rule(reports)
        alerts = a if alerts is None else alerts.unionByName(a)
    alerts = alerts.dropDuplicates(["run_id", "source_key", "alert_type"])
    return alerts.select(alert_id(F.col("run_id"), F.col("source_key"), F.col("alert_type")).alias("alert_id"),
                         "run_id", "source_key", "alert_type", "severity", F.lit(CHANNEL).alias("channel"),
                         "threshold", "value")


def alert_notices(reports: DataFrame) -> DataFrame:
    """Every alert with its message, the source's error texts, and the facts behind it as a JSON object."""
    facts = reports.select("run_id", F.col("errors").alias("_errors"), _sum_map_values(F.col("durations_sec")).alias("seconds"))
    volumes = volume_changes(reports).select("run_id", "source_key", "prev", "curr", "ratio")
    a = monitor_alerts(reports).join(facts, "run_id", "left").join(volumes, ["run_id", "source_key"], "left")
    kind = F.col("alert_type")
    failed = kind.isin("SOURCE_EXTRACT_FAILED", "SOURCE_TRANSFORM_FAILED")
    texts = F.transform(F.try_element_at("_errors", "source_key"), lambda e: e["error"])
    a = a.withColumn("errors", F.coalesce(F.when(failed, texts), F.array().cast("array<string>")))
    messages = {
        "RUN_NOT_CLEAN": ("Pipeline terminó con estado %s", "value"),
        "SOURCE_EXTRACT_FAILED": ("%s falló en extracción", "source_key"),
        "SOURCE_TRANSFORM_FAILED": ("%s falló en transform/quality: %s", "source_key", "value"),
        "ZERO_RECORDS": ("%s produjo 0 registros (records_out/staging_records)", "source_key"),
        "QUALITY_ERRORS_PRESENT": ("%s tiene errores de calidad: %s", "source_key", "value"),
        "SOURCE_STALE": ("%s no se actualiza hace más de 2 días (último: %s)", "source_key", "value"),
        "RECORDS_CHANGE_SPIKE": ("%s cambio abrupto records_out: prev=%d curr=%d (%.1f%%)", "source_key", "prev", "curr",
                                 F.col("ratio") * 100),
        "RUN_DURATION_SPIKE": ("Duración total aproximada alta: %.1fs", "seconds"),
    }
    message = F.coalesce(*[F.when(kind == name, F.format_string(*parts)) for name, parts in messages.items()])
    spike = kind == "RECORDS_CHANGE_SPIKE"
    context = F.to_json(F.struct("threshold", "value", F.when(spike, F.col("prev")).alias("previous"),
                                 F.when(spike, F.col("curr")).alias("current"),
                                 F.when(kind == "RUN_DURATION_SPIKE", F.col("seconds")).alias("seconds")))
    return a.select("alert_id", "run_id", "source_key", "alert_type", "severity", message.alias("message"), "errors",
                    context.alias("context"))


def alert_feed(reports: DataFrame) -> DataFrame:
    """Alerts in time order with a sequence number and the alert count of their run.

    Alerts are numbered within each day in parallel; a small table of counts per
    day gives the number that each day starts from.
    """
    alerts = monitor_alerts(reports)
    times = reports.select("run_id", parse_utc_timestamp(F.col("started_at")).alias("created_at"))
    a = alerts.join(times, "run_id", "left")
    a = a.withColumn("n_run_alerts", F.count(F.lit(1)).over(Window.partitionBy("run_id")))
    order = [F.col("created_at").asc_nulls_first(), F.col("run_id"), F.col("alert_type"),
             F.col("source_key").asc_nulls_first()]
    day = F.coalesce(F.floor(F.unix_seconds("created_at") / 86400), F.lit(-1 << 40))
    a = a.withColumn("_day", day)
    before = F.sum("count").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    starts = a.groupBy("_day").count().select("_day", F.coalesce(before, F.lit(0)).alias("_start"))
    a = a.join(F.broadcast(starts), "_day")
    return a.select((F.col("_start") + F.row_number().over(Window.partitionBy("_day").orderBy(*order))).cast("bigint").alias("seq"),
                    "alert_id", "run_id", "source_key", "alert_type", "severity", "created_at", "n_run_alerts")


def source_key_to_fuente(c: Column) -> Column:
    expr = c
    for k, v in SOURCE_KEY_TO_FUENTE.items():
        expr = F.when(c == k, F.lit(v)).otherwise(expr)
    return expr


def alert_lineage(reports: DataFrame, staged: DataFrame, per_alert: int = 5) -> DataFrame:
    """Each alert with up to ``per_alert`` staged rows of its source from the same run.

    The first rows per (run, source) are a per-group top-k (``row_number`` with
    a limit, planned as a partial ``WindowGroupLimit`` before the shuffle).
    """
    alerts = monitor_alerts(reports).select("alert_id", "run_id", source_key_to_fuente(F.col("source_key")).alias("fuente"))
    w = Window.partitionBy("run_id", "fuente").orderBy("load_seq")
    samples = (staged.select("run_id", "fuente", "load_seq", "id_registro", "nombres")
                     .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= per_alert).drop("_rn"))
    return (alerts.join(samples, ["run_id", "fuente"], "left")
                  .select("alert_id", "run_id", "fuente", "load_seq", "id_registro", "nombres"))
