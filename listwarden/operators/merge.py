"""Incremental consolidation of staged runs into the master watchlist.

Two equivalent forms are provided.

* **Replay** (``replay_master`` and friends): the whole run history folded at
  once. Each record's versions (one per run that staged it) meet in one window
  partition keyed by the record, ordered by run time; the previous version's
  hash comes from ``lag``. A record has at most one version per run, so no
  window partition grows with the data, only with the number of runs.
* **Step** (``merge_run`` / ``MasterStore``): one run merged into the current
  master with a full outer join, written as a new master version. This is the
  operational path: every version goes to a new folder, a small log records
  which runs are merged, and a restart resumes after the last logged run.

Run order is the run's ``started_at`` (UTC, trailing 'Z' optional), ties by
run_id. The runs table holds one row per ingestion run and is broadcast only
below ``RUN_BROADCAST_LIMIT`` rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.dates import parse_utc_timestamp
from ..schemas import CANONICAL_COLUMNS
from ..sources.tables import first_per_key

RUN_BROADCAST_LIMIT = 1_000_000
AUDIT = ["hash_anterior", "first_seen_at", "last_seen_at", "updated_at"]
PAYLOAD = [c for c in CANONICAL_COLUMNS if c != "id_registro"]


def small_side(df: DataFrame, limit: int = RUN_BROADCAST_LIMIT) -> DataFrame:
    """Broadcast hint for a table whose row count is checked to be at most ``limit``."""
    return F.broadcast(df) if df.count() <= limit else df


def run_order(staged: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per staged run: run_id, started_at and run_rank 1.. in time order, runs without a readable start first.

    The rank is a window over the runs table (one row per run, a handful of
    bytes each); it is the only global ordering in the merge.
    """
    runs = staged.select("run_id").distinct()
    times = reports.select("run_id", parse_utc_timestamp(F.col("started_at")).alias("started_at"))
    joined = runs.join(times, "run_id", "left")
    w = Window.orderBy(F.col("started_at").asc_nulls_first(), F.col("run_id"))
    return joined.withColumn("run_rank", F.row_number().over(w))


def latest_in_run(staged: DataFrame, key: list[str]) -> DataFrame:
    """One row per (run_id, key): the largest load_seq."""
    return first_per_key(staged, ["run_id", *key], [F.col("load_seq").desc()])


def source_key(df: DataFrame) -> DataFrame:
    """Add ``merge_key``: origen_id, or id_registro when origen_id is NULL."""
    return df.withColumn("merge_key", F.coalesce(F.col("origen_id"), F.col("id_registro")))


def versions(staged: DataFrame, runs: DataFrame, key: list[str]) -> DataFrame:
    """Per-run versions of each key with the run's time and rank, the previous hash and first rank."""
    v = latest_in_run(staged, key).join(small_side(runs), "run_id")
    w = Window.partitionBy(*key).orderBy("run_rank")
    return (v.withColumn("prev_hash", F.lag("hash_contenido").over(w))
             .withColumn("first_rank", F.min("run_rank").over(Window.partitionBy(*key)))
             .withColumn("changed", F.col("prev_hash").isNotNull()
                         & (F.col("prev_hash") != F.col("hash_contenido"))))


def fold_versions(v: DataFrame, key: list[str], carry: list[str]) -> DataFrame:
    """Fold each key's versions: last version's ``carry`` columns plus the audit columns."""
    last = F.max_by(F.struct(*[F.col(c) for c in carry]), F.col("run_rank"))
    change = F.max_by(F.struct(F.col("prev_hash").alias("h"), F.col("started_at").alias("t")),
                      F.when(F.col("changed"), F.col("run_rank")))
    folded = v.groupBy(*key).agg(
        last.alias("_last"), change.alias("_chg"),
        F.min_by(F.col("started_at"), F.col("run_rank")).alias("first_seen_at"),
        F.max_by(F.col("started_at"), F.col("run_rank")).alias("last_seen_at"))
    return folded.select(
        *key, *[F.col("_last").getField(c).alias(c) for c in carry],
        F.col("_chg").getField("h").alias("hash_anterior"),
        "first_seen_at", "last_seen_at",
        F.coalesce(F.col("_chg").getField("t"), F.col("first_seen_at")).alias("updated_at"))


def replay_master(staged: DataFrame, reports: DataFrame) -> DataFrame:
    """The final master after replaying every staged run in order, keyed by id_registro."""
    v = versions(staged, run_order(staged, reports), ["id_registro"])
    return fold_versions(v, ["id_registro"], PAYLOAD).select(*CANONICAL_COLUMNS, *AUDIT)


def replay_by_source_key(staged: DataFrame, reports: DataFrame) -> DataFrame:
    """The final master keyed by (fuente, merge_key): edited records update in place."""
    v = versions(source_key(staged), run_order(staged, reports), ["fuente", "merge_key"])
    return fold_versions(v, ["fuente", "merge_key"], ["id_registro", "hash_contenido"]).select(
        "fuente", "merge_key", "id_registro", "hash_contenido", *AUDIT)


def inserted_records(staged: DataFrame, reports: DataFrame) -> DataFrame:
    """Per record, the run that first staged it and that run's time."""
    v = versions(staged, run_order(staged, reports), ["id_registro"])
    return (v.filter(F.col("run_rank") == F.col("first_rank"))
             .select("run_id", "id_registro", "fuente", F.col("started_at").alias("inserted_at")))


def touched_records(staged: DataFrame, reports: DataFrame) -> DataFrame:
    """Per record, the last run that staged it, its time and load time, and how many runs staged it."""
    v = latest_in_run(staged, ["id_registro"]).join(small_side(run_order(staged, reports)), "run_id")
    last = F.max_by(F.struct("run_id", "started_at", "fecha_ingesta"), F.col("run_rank"))
    return (v.groupBy("id_registro").agg(last.alias("l"), F.count(F.lit(1)).alias("times_seen"))
             .select("id_registro", F.col("l.run_id").alias("last_run_id"),
                     F.col("l.started_at").alias("last_seen_at"), F.col("l.fecha_ingesta").alias("fecha_ingesta"),
                     "times_seen"))


def changed_by_source_key(staged: DataFrame, reports: DataFrame) -> DataFrame:
    """Per run, the source keys whose staged hash differs from the one held after earlier runs."""
    v = versions(source_key(staged), run_order(staged, reports), ["fuente", "merge_key"])
    return (v.filter(F.col("changed"))
             .select("run_id", "fuente", "merge_key", F.col("prev_hash").alias("hash_anterior"),
                     "hash_contenido", F.col("started_at").alias("updated_at")))


def _per_run_source(v: DataFrame) -> DataFrame:
    """(run, source) counts: seen, inserted, updated, and records already in the master."""
    return (v.groupBy("run_id", "run_rank", "fuente")
             .agg(F.count(F.lit(1)).alias("seen"),
                  F.count_if(F.col("run_rank") == F.col("first_rank")).alias("inserted"),
                  F.count_if(F.col("changed")).alias("updated"),
                  F.count_if(F.col("first_rank") < F.col("run_rank")).alias("seen_old")))


def missing_per_run(v: DataFrame) -> DataFrame:
    """Active master records of each staged source absent from the run.

    master(f, r) = records of f first staged before r, a running sum over the
    small (source, run) table; missing = master(f, r) - records of f staged in
    r that were already in the master.
    """
    per = _per_run_source(v)
    w = Window.partitionBy("fuente").orderBy("run_rank").rowsBetween(Window.unboundedPreceding, -1)
    cum = F.coalesce(F.sum("inserted").over(w), F.lit(0))
    return per.withColumn("missing", (cum - F.col("seen_old")).cast("bigint"))


def merge_missing(staged: DataFrame, reports: DataFrame) -> DataFrame:
    v = versions(staged, run_order(staged, reports), ["id_registro"])
    return missing_per_run(v).select("run_id", "fuente", "missing")


def merge_stats(staged: DataFrame, reports: DataFrame) -> DataFrame:
    """Per run and source, and per run in total (fuente NULL): seen, inserted, updated, missing."""
    runs = run_order(staged, reports)
    v = versions(staged, runs, ["id_registro"])
    per = missing_per_run(v).select("run_id", "fuente", *[F.col(c).cast("bigint").alias(c)
                                                          for c in ("seen", "inserted", "updated", "missing")])
    totals = (runs.select("run_id").join(per, "run_id", "left")
                  .groupBy("run_id")
                  .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                         for c in ("seen", "inserted", "updated", "missing")])
                  .select("run_id", F.lit(None).cast("string").alias("fuente"), "seen", "inserted", "updated",
                          "missing"))
    return per.unionByName(totals)


def stage_snapshot(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged rows, per-run counts): one row per (run, id_registro), largest load_seq winning.

    A run holding a NULL or blank id_registro or hash stages nothing.
    """
    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    counts = staged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_loaded"),
        F.count_if(blank("id_registro") | blank("hash_contenido")).alias("n_invalid"))
    good_runs = counts.filter(F.col("n_invalid") == 0).select("run_id")
    kept = latest_in_run(staged.join(good_runs, "run_id", "left_semi"), ["id_registro"])
    staged_n = kept.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_staged"))
    report = (counts.join(staged_n, "run_id", "left")
                    .select("run_id", "n_loaded", F.coalesce(F.col("n_staged"), F.lit(0)).alias("n_staged"),
                            (F.col("n_invalid") == 0).alias("ok")))
    return kept, report


# --------------------------------------------------------------------------- step form

def merge_run(master: DataFrame | None, run_rows: DataFrame, t: Column) -> DataFrame:
    """Merge one run's staged rows (one per id_registro) into ``master`` at time ``t``.

    Full outer join on id_registro: new keys are inserted; every staged key
    gets last_seen_at ``t`` and the staged fecha_ingesta; a changed hash takes
    the staged payload and moves the old hash to hash_anterior. Nothing is
    deleted or deactivated.
    """
    s = run_rows.select(*CANONICAL_COLUMNS)
    if master is None:
        return s.select(*CANONICAL_COLUMNS, F.lit(None).cast("string").alias("hash_anterior"),
                        t.alias("first_seen_at"), t.alias("last_seen_at"), t.alias("updated_at"))
    m = master.alias("m")
    j = m.join(s.alias("s"), F.col("m.id_registro") == F.col("s.id_registro"), "full_outer")
    in_m, in_s = F.col("m.id_registro").isNotNull(), F.col("s.id_registro").isNotNull()
    changed = in_m & in_s & (F.col("m.hash_contenido") != F.col("s.hash_contenido"))
    take_s = ~in_m | changed
    cols = []
    for c in CANONICAL_COLUMNS:
        if c == "fecha_ingesta":
            cols.append(F.when(in_s, F.col("s." + c)).otherwise(F.col("m." + c)).alias(c))
        else:
            cols.append(F.when(take_s, F.col("s." + c)).otherwise(F.col("m." + c)).alias(c))
    cols += [
        F.when(changed, F.col("m.hash_contenido")).when(~in_m, F.lit(None)).otherwise(
            F.col("m.hash_anterior")).alias("hash_anterior"),
        F.when(in_m, F.col("m.first_seen_at")).otherwise(t).alias("first_seen_at"),
        F.when(in_s, t).otherwise(F.col("m.last_seen_at")).alias("last_seen_at"),
        F.when(take_s, t).otherwise(F.col("m.updated_at")).alias("updated_at"),
    ]
    return j.select(*cols)


class MasterStore:
    """Versioned master table in a folder: every merge writes a new version.

    ``<root>/versions/<n>-<uuid>`` holds master versions; ``<root>/log`` is an
    append-only Parquet table of (seq, run_id, version path). The current master
    is the version of the largest seq. A crash between writing a version and
    logging it leaves an unlogged folder that is never read; the run is merged
    again on restart.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/log")
        except AnalysisException:
            return None

    def merged_runs(self) -> set[str]:
        log = self._log()
        return set() if log is None else {r.run_id for r in log.select("run_id").collect()}

    def current(self) -> DataFrame | None:
        log = self._log()
        if log is None:
            return None
        last = log.orderBy(F.col("seq").desc()).first()
        return self.spark.read.parquet(last.path)

    def catch_up(self, staged: DataFrame, reports: DataFrame) -> DataFrame:
        """Merge all staged runs that aren't merged yet and return the master.

        A new store folds the whole history into its first version in one pass.
        After that each new run gives a version of its own, so a restart goes on after the
        last merged run. ``<root>/stats`` gets the counts of each merged run.
        """
        done = self.merged_runs()
        runs = [r for r in run_order(staged, reports).orderBy("run_rank").collect() if r.run_id not in done]  # one row per run
        if not runs:
            master = self.current()
            return replay_master(staged, reports) if master is None else master
        todo = self.spark.createDataFrame([(r.run_id,) for r in runs], "run_id string")
        stats = merge_stats(staged, reports).join(F.broadcast(todo), "run_id")
        stats.write.parquet(f"{self.root}/stats/{uuid.uuid4().hex}")
        if not done:
            path = f"{self.root}/versions/{len(runs):08d}-{uuid.uuid4().hex[:8]}"
            replay_master(staged, reports).write.parquet(path)
            self._add_to_log([(i + 1, r.run_id, path) for i, r in enumerate(runs)])
            return self.spark.read.parquet(path)
        rows = latest_in_run(staged, ["id_registro"])
        for r in runs:
            master = self.merge(r.run_id, rows.where(F.col("run_id") == r.run_id), r.started_at)
        return master

    def _add_to_log(self, entries: list[tuple[int, str, str]]) -> None:
        log = self.spark.createDataFrame(entries, "seq long, run_id string, path string")
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def merge(self, run_id: str, run_rows: DataFrame, started_at) -> DataFrame:
        """Merge one run (already deduplicated per id_registro) and log the new version."""
        log = self._log()
        seq = 1 if log is None else log.agg(F.max("seq")).first()[0] + 1
        path = f"{self.root}/versions/{seq:08d}-{uuid.uuid4().hex[:8]}"
        t = F.lit(started_at).cast("timestamp")
        merged = merge_run(self.current(), run_rows, t)
        merged.write.parquet(path)
        self._add_to_log([(seq, run_id, path)])
        return self.spark.read.parquet(path)


def _with_last_rank(runs: DataFrame) -> DataFrame:
    return runs.withColumn("last_rank", F.max("run_rank").over(Window.partitionBy()))


def staged_up_to_previous_run(staged: DataFrame, runs: DataFrame) -> DataFrame:
    """Staged rows of every run before the latest one (the list as of the second-to-last run)."""
    earlier = _with_last_rank(runs).filter(F.col("run_rank") < F.col("last_rank")).select("run_id")
    return staged.join(small_side(earlier), "run_id", "left_semi")


def changed_in_last_run(staged: DataFrame, runs: DataFrame) -> DataFrame:
    """id_registro of records the latest run inserted or changed."""
    last = _with_last_rank(runs).filter(F.col("run_rank") == F.col("last_rank"))
    v = versions(staged, runs, ["id_registro"])
    return (v.join(small_side(last.select("run_id")), "run_id", "left_semi")
             .filter((F.col("first_rank") == F.col("run_rank")) | F.col("changed"))
             .select("id_registro"))
