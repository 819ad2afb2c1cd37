"""Quality, staging and merge jobs over the staged rows and run reports of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import listings as L
from ..operators import merge as M
from ..operators import quality as Q
from ..operators.changes import subject_changes
from ..operators.staging import StagingTable, dedupe_per_run
from ..session import materialize, new_work_path
from ..sources.tables import read_table
from .ingestion_jobs import SNAPSHOT_DAYS


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_rows")


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_reports")


def check_non_empty(spark: SparkSession, folder: str, days: list[str] | None = None) -> DataFrame:
    """Rows per expected source and snapshot day; a source with none that day fails."""
    tables = {"OFAC": read_table(spark, folder, "ofac_entities"),
              "UN": read_table(spark, folder, "un_subjects"),
              "PACO_FGN": read_table(spark, folder, "fgn_rows")}
    return Q.source_day_counts(tables, days or SNAPSHOT_DAYS)


def check_source_present(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without a source per staged run, with the first such row."""
    return Q.source_present(_staged(spark, folder))


def check_aliases_list(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each staged run's alias column holds lists."""
    return Q.list_type_check(_staged(spark, folder), "aliases")


def check_nationality_list(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each staged run's nationality column holds lists."""
    return Q.list_type_check(_staged(spark, folder), "nacionalidad")


def check_date_not_future(spark: SparkSession, folder: str, as_of: str = Q.DEFAULT_CHECK_DATE) -> DataFrame:
    """Staged rows with a sanction date after ``as_of``, per run and source."""
    return Q.date_not_future(_staged(spark, folder), as_of)


def check_one_hash_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Source keys with several content hashes within one staged run."""
    return Q.hashes_per_source_key(_staged(spark, folder))


def quality_gate(spark: SparkSession, folder: str, as_of: str = Q.DEFAULT_CHECK_DATE) -> DataFrame:
    """The seven rules per staged run and source, and whether the source is accepted."""
    return Q.quality_gate(_staged(spark, folder), as_of)


def quality_issues(spark: SparkSession, folder: str, as_of: str = Q.DEFAULT_CHECK_DATE) -> DataFrame:
    """Issue rows (rule, level, message, JSON sample) per staged run and source."""
    return Q.quality_issues(_staged(spark, folder), as_of)


def quality_issue_log(spark: SparkSession, folder: str, levels: dict[str, str] | None = None,
                      as_of: str = Q.DEFAULT_CHECK_DATE, root: str | None = None, hard_fail: bool = False) -> DataFrame:
    """Issues of every staged run and source under the chosen rules; sources let in are staged in ``root``.

    With ``hard_fail`` any issue of level ERROR raises ``ValueError`` before rows are staged.
    """
    root = root or new_work_path(spark, "checked")
    staged = _staged(spark, folder)
    issues = materialize(Q.issue_log(staged, levels, as_of), f"{root}/issues")
    worst = issues.where(F.col("level") == Q.ERROR).first() if hard_fail else None
    if worst:
        raise ValueError(f"{worst.fuente} in {worst.run_id}: {worst.message}")
    dedupe_per_run(Q.rows_let_in(staged, issues)).write.parquet(f"{root}/staged")
    return issues.select("run_id", "fuente", "rule", "level", "n_bad", "sample_seq", "message", "accepted")


def listing_periods(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """When each subject was listed by its source; counts of rows that can't be followed go to ``root``."""
    staged = _staged(spark, folder)
    L.rows_without_key(staged).write.parquet(f"{root or new_work_path(spark, 'listing-periods')}/left-out")
    return L.listing_periods(staged, _reports(spark, folder))


def subject_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each field of a listed subject that a run changed, with the old and new value."""
    return subject_changes(_staged(spark, folder), _reports(spark, folder))


def stage_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows per run and record id, the last load winning."""
    kept, _ = M.stage_snapshot(_staged(spark, folder))
    return kept.select("run_id", "id_registro", "fuente", "hash_contenido", "load_seq")


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded and staged row counts per run."""
    _, report = M.stage_snapshot(_staged(spark, folder))
    return report


def staging_sink(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write every staged run as a replace of that run, then read the staging table back."""
    staged = _staged(spark, folder)
    rows = dedupe_per_run(staged).drop("load_seq")
    table = StagingTable(spark, root or new_work_path(spark, "staging"), rows.schema)
    table.replace_runs(rows)
    return table.read().select("run_id", "id_registro", "fuente", "nombres", "hash_contenido",
                               "fecha_ingesta", "origen_id")


def merge_into_master(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The master after merging every staged run in time order, keyed by id_registro.

    ``root`` is the folder of the stored master: only runs it doesn't hold yet are
    merged. Without one a new master is stored among the intermediate tables.
    """
    store = M.MasterStore(spark, root or new_work_path(spark, "master"))
    return store.catch_up(_staged(spark, folder), _reports(spark, folder))


def merge_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Records new to the master, with the run that inserted them."""
    return M.inserted_records(_staged(spark, folder), _reports(spark, folder))


def merge_touch_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Last run, time and load time of every master record, and how many runs staged it."""
    return M.touched_records(_staged(spark, folder), _reports(spark, folder))


def merge_update_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Changed records per run under the source-key merge key."""
    return M.changed_by_source_key(_staged(spark, folder), _reports(spark, folder))


def merge_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Master records of each staged source absent from the run."""
    return M.merge_missing(_staged(spark, folder), _reports(spark, folder))


def merge_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Seen, inserted, updated and missing per run and source, with a total row per run."""
    return M.merge_stats(_staged(spark, folder), _reports(spark, folder))


def merge_by_source_key(spark: SparkSession, folder: str) -> DataFrame:
    """The master keyed by (fuente, merge_key) after replaying every run."""
    return M.replay_by_source_key(_staged(spark, folder), _reports(spark, folder))


def master_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the master to a new folder and read back the columns screening uses."""
    master = M.replay_master(_staged(spark, folder), _reports(spark, folder))
    target = path or new_work_path(spark, "master")
    master.write.parquet(target)
    return spark.read.parquet(target).select(
        "id_registro", "fuente", "tipo_sujeto", "nombres", "apellidos", "aliases", "numero_documento",
        "fecha_nacimiento", "nacionalidad")
