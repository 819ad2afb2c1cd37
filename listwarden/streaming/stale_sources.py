"""Alarms for sources that go without a successful load, from the stream of run reports.

A source may stop appearing in runs, so its alarm can't wait for its next row.
Each batch moves a clock instead, and every load whose time is up by that clock
raises its alarm, whichever source the batch is about. The loads that may still
raise one are the stream's state: a few rows per source, stored with each batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.dates import parse_utc_timestamp
from ..operators.monitoring import STALE_HOURS, successful_loads

LOADS = ["source_key", "last_success", "run_id"]


def _last_clock(spark: SparkSession, root: str, before: int | None = None) -> Row | None:
    """The clock of the last batch, or of the last one before ``before``. A batch writes it after all else."""
    try:
        clocks = spark.read.parquet(f"{root}/clock")
    except AnalysisException:
        return None
    return (clocks if before is None else clocks.where(F.col("batch_id") < before)).orderBy(F.desc("batch_id")).first()


def _waiting(spark: SparkSession, root: str, clock: Row) -> DataFrame:
    return spark.read.parquet(f"{root}/loads/batch_id={clock.batch_id}")


def _due(hours: int) -> Column:
    return F.col("last_success") + F.make_dt_interval(hours=F.lit(hours))


def _not_followed(loads: DataFrame, hours: int) -> DataFrame:
    """Loads without another one of their source by the time that is due."""
    after = F.lead("last_success").over(Window.partitionBy("source_key").orderBy("last_success"))
    return (loads.groupBy("source_key", "last_success").agg(F.min("run_id").alias("run_id"))
            .withColumns({"due_at": _due(hours), "after": after}).where("after IS NULL OR after > due_at")
            .select("source_key", "last_success", "due_at", "run_id"))


def _clock(reports: DataFrame) -> DataFrame:
    """The latest start and the latest time of any kind, in microseconds."""
    start, end = (F.max(F.unix_micros(parse_utc_timestamp(F.col(c)))) for c in ("started_at", "finished_at"))
    return reports.agg(start.alias("started"), F.greatest(start, end).alias("latest"))


def stale_sources(spark: SparkSession, reports: DataFrame, root: str, hours: int = STALE_HOURS) -> DataFrame:
    """Successful loads that no other load of their source followed within ``hours``, once each.

    ``reports`` is a stream in order of start. An alarm is final, and stored in
    ``<root>/alarms``, once a run has started after its time: no later report can bring an
    earlier load. The result also has the alarms due by the latest time in any report.
    Batches of any size give the same result. State and alarms of a batch that is repeated after a
    failure replace those of its first attempt.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        clock, loads = _clock(batch), successful_loads(batch).select(*LOADS)
        last = _last_clock(spark, root, batch_id)
        if last is not None:
            clock = clock.select(F.greatest("started", F.lit(last.started)).alias("started"),
                                 F.greatest("latest", F.lit(last.latest)).alias("latest"))
            loads = loads.unionByName(_waiting(spark, root, last))
        clock = spark.createDataFrame([clock.first()], "started long, latest long")
        started = F.lit(clock.first().started)
        final = F.coalesce(F.unix_micros(_due(hours)) < started, F.lit(False))
        _not_followed(loads, hours).where(final).write.mode("overwrite").parquet(f"{root}/alarms/batch_id={batch_id}")
        loads.where(~final).write.mode("overwrite").parquet(f"{root}/loads/batch_id={batch_id}")
        clock.write.mode("overwrite").parquet(f"{root}/clock/batch_id={batch_id}")

    (reports.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    last = _last_clock(spark, root)
    due = _not_followed(_waiting(spark, root, last), hours).where(F.unix_micros("due_at") < F.lit(last.latest))
    return spark.read.parquet(f"{root}/alarms").select(*due.columns).unionByName(due)
