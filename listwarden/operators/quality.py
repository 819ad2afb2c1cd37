"""Data-quality rules over staged canonical rows, and the per-source gate.

Every rule is one grouped aggregation over the staged rows (partial
aggregation before the shuffle, so a source holding most rows of a run is
combined map-side). Type rules are schema checks and cost no job.
The gate accepts or rejects a whole (run, source): any ERROR rejects it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import py_strip
from ..schemas import CANONICAL_COLUMNS

DEFAULT_CHECK_DATE = "2026-07-01"
ERROR = "ERROR"
WARN = "WARN"

RULE_NON_EMPTY = "non_empty"
RULE_REQUIRED_COLUMNS = "required_columns_present"
RULE_SOURCE_PRESENT = "fuente_not_null"
RULE_ALIASES_LIST = "aliases_is_list"
RULE_NATIONALITY_LIST = "nacionalidad_is_list"
RULE_DATE_NOT_FUTURE = "fecha_sancion_not_future"
RULE_ONE_HASH = "hash_unique_by_fuente_origen_id"

# Rules of the issue log and their usual levels. The first four look at tables, not at single rows.
RULE_LEVELS = {RULE_NON_EMPTY: ERROR, RULE_REQUIRED_COLUMNS: ERROR, RULE_ALIASES_LIST: ERROR,
               RULE_NATIONALITY_LIST: ERROR, RULE_SOURCE_PRESENT: ERROR, RULE_DATE_NOT_FUTURE: ERROR,
               RULE_ONE_HASH: WARN}


def _blank(c: Column) -> Column:
    return c.isNull() | (py_strip(c) == "")


def is_list_column(df: DataFrame, name: str) -> bool:
    """True when the column is an array of strings (schema check only)."""
    if name not in df.columns:
        return False
    dt = df.schema[name].dataType
    return isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StringType)


def list_type_check(staged: DataFrame, column: str) -> DataFrame:
    """Per run: values of ``column`` that are not lists. A list-typed column has none by type."""
    if is_list_column(staged, column):
        bad = F.lit(0).cast("bigint")
        return (staged.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
                      .select("run_id", bad.alias("n_bad"), F.lit(True).alias("passes")))
    n_bad = F.count_if(F.col(column).isNotNull()).cast("bigint")
    return (staged.groupBy("run_id").agg(n_bad.alias("n_bad"))
                  .select("run_id", "n_bad", (F.col("n_bad") == 0).alias("passes")))


def source_present(staged: DataFrame) -> DataFrame:
    """Per run: rows with NULL or blank fuente, and the smallest load_seq among them."""
    bad = _blank(F.col("fuente"))
    return (staged.groupBy("run_id")
                  .agg(F.count_if(bad).cast("bigint").alias("n_bad"),
                       F.min(F.when(bad, F.col("load_seq"))).alias("sample_seq"))
                  .withColumn("failed", F.col("n_bad") > 0))


def _future_date(c: Column, check_date: str) -> Column:
    head = F.substring(c, 1, 10)
    iso = F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
    return F.coalesce(iso > F.to_date(F.lit(check_date)), F.lit(False))


def date_not_future(staged: DataFrame, check_date: str = DEFAULT_CHECK_DATE) -> DataFrame:
    """Per (run, source): rows whose ISO sanction date lies after ``check_date``."""
    return (staged.groupBy("run_id", "fuente")
                  .agg(F.count_if(_future_date(F.col("fecha_sancion"), check_date)).cast("bigint").alias("n_bad"))
                  .withColumn("failed", F.col("n_bad") > 0))


def hashes_per_source_key(staged: DataFrame) -> DataFrame:
    """(run, source, origen_id) groups with two or more distinct content hashes.

    Exact repeats are removed by a distinct on the four columns first (a
    partial aggregation), so the count of distinct hashes is a plain count.
    """
    ok = ~_blank(F.col("origen_id")) & ~_blank(F.col("hash_contenido"))
    pairs = staged.filter(ok).select("run_id", "fuente", "origen_id", "hash_contenido").distinct()
    return (pairs.groupBy("run_id", "fuente", "origen_id")
                 .agg(F.count(F.lit(1)).alias("n_hashes"))
                 .filter(F.col("n_hashes") >= 2))


def source_day_counts(tables: dict[str, DataFrame], days: list[str]) -> DataFrame:
    """Rows per expected (source, snapshot day), zero when a source landed nothing that day."""
    counted = None
    for key, df in tables.items():
        c = (df.groupBy("snapshot_day").agg(F.count(F.lit(1)).alias("n_rows"))
               .select(F.lit(key).alias("source_key"), "snapshot_day", "n_rows"))
        counted = c if counted is None else counted.unionByName(c)
    spark = counted.sparkSession
    expected = spark.createDataFrame([(k, d) for k in tables for d in days], "source_key string, snapshot_day string")
    return (expected.join(counted, ["source_key", "snapshot_day"], "left")
                    .select("source_key", "snapshot_day",
                            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))
                    .withColumn("failed", F.col("n_rows") == 0))


def quality_issues(staged: DataFrame, check_date: str = DEFAULT_CHECK_DATE) -> DataFrame:
    """Issue rows per (run, source): rule, level, message and a JSON sample of the offending rows.

    A sample is one example key per issue (the smallest offending load_seq or
    source key), found by the same partial aggregation; no group is collected.
    """
    schema_missing = [c for c in CANONICAL_COLUMNS if c not in staged.columns]
    aliases_ok = is_list_column(staged, "aliases")
    nat_ok = is_list_column(staged, "nacionalidad")

    future = _future_date(F.col("fecha_sancion"), check_date)
    per_group = (staged.groupBy("run_id", "fuente")
                       .agg(F.count(F.lit(1)).alias("n_rows"),
                            F.count_if(_blank(F.col("fuente"))).alias("n_no_source"),
                            F.min(F.when(_blank(F.col("fuente")), F.col("load_seq"))).alias("s_no_source"),
                            F.count_if(future).alias("n_future"),
                            F.min(F.when(future, F.col("load_seq"))).alias("s_future")))
    multi = (hashes_per_source_key(staged).groupBy("run_id", "fuente")
                                         .agg(F.count(F.lit(1)).alias("n_multi"),
                                              F.min("origen_id").alias("s_multi")))
    g = per_group.join(multi, ["run_id", "fuente"], "left")

    def issue(rule: str, failed: Column, message: Column, sample: Column) -> Column:
        return F.when(failed, F.struct(F.lit(rule).alias("rule"), F.lit(ERROR).alias("level"),
                                       message.alias("message"), sample.alias("sample")))

    no_sample = F.lit(None).cast("string")
    issues = F.array(
        issue(RULE_NON_EMPTY, F.col("n_rows") == 0, F.lit("no rows"), no_sample),
        issue(RULE_REQUIRED_COLUMNS, F.lit(bool(schema_missing)),
              F.lit("missing columns: " + ", ".join(schema_missing)), F.to_json(F.array(*[F.lit(c) for c in schema_missing])) if schema_missing else no_sample),
        issue(RULE_SOURCE_PRESENT, F.col("n_no_source") > 0,
              F.format_string("%d rows without fuente", F.col("n_no_source")),
              F.to_json(F.struct(F.col("s_no_source").alias("load_seq")))),
        issue(RULE_ALIASES_LIST, F.lit(not aliases_ok), F.lit("aliases is not a list column"), no_sample),
        issue(RULE_NATIONALITY_LIST, F.lit(not nat_ok), F.lit("nacionalidad is not a list column"), no_sample),
        issue(RULE_DATE_NOT_FUTURE, F.col("n_future") > 0,
              F.format_string("%d rows with fecha_sancion after %s", F.col("n_future"), F.lit(check_date)),
              F.to_json(F.struct(F.col("s_future").alias("load_seq")))),
        issue(RULE_ONE_HASH, F.coalesce(F.col("n_multi"), F.lit(0)) > 0,
              F.format_string("%d source keys with several hashes", F.coalesce(F.col("n_multi"), F.lit(0))),
              F.to_json(F.struct(F.col("s_multi").alias("origen_id")))),
    )
    return (g.select("run_id", "fuente", "n_rows", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("i"))
             .select("run_id", "fuente", "i.rule", "i.level", "i.message", "i.sample"))


def quality_gate(staged: DataFrame, check_date: str = DEFAULT_CHECK_DATE) -> DataFrame:
    """Per (run, source): row count, issue and error counts, and whether the source is accepted."""
    counts = staged.groupBy("run_id", "fuente").agg(F.count(F.lit(1)).alias("n_rows"))
    issues = (quality_issues(staged, check_date)
              .groupBy("run_id", "fuente")
              .agg(F.count(F.lit(1)).cast("int").alias("n_issues"),
                   F.count_if(F.col("level") == ERROR).cast("int").alias("n_errors"))
              .withColumnsRenamed({"run_id": "_run", "fuente": "_source"}))
    same = F.col("run_id").eqNullSafe(F.col("_run")) & F.col("fuente").eqNullSafe(F.col("_source"))
    return (counts.join(issues, same, "left")
                  .select("run_id", "fuente", "n_rows",
                          F.coalesce(F.col("n_issues"), F.lit(0)).alias("n_issues"),
                          F.coalesce(F.col("n_errors"), F.lit(0)).alias("n_errors"),
                          F.lit(0).alias("n_warnings"))
                  .withColumn("accepted", F.col("n_errors") == 0))


def accepted_rows(staged: DataFrame, gate: DataFrame) -> DataFrame:
    """Staged rows of accepted (run, source) pairs only (a semi join on the small gate table)."""
    ok = gate.filter(F.col("accepted")).select("run_id", "fuente")
    return staged.join(ok, ["run_id", "fuente"], "left_semi")


def issue_log(staged: DataFrame, levels: dict[str, str] | None = None, check_date: str = DEFAULT_CHECK_DATE) -> DataFrame:
    """Issues per run, source and rule, for the rules named in ``levels`` (rule name to ERROR or WARN).

    A source is accepted in a run unless a rule of level ERROR fails there. Its
    rows are counted whole, repeats included; for the hash rule these are the rows
    of every source key with several hashes.
    """
    levels = RULE_LEVELS if levels is None else levels
    unknown = set(levels) - set(RULE_LEVELS) | set(levels.values()) - {ERROR, WARN}
    if unknown:
        raise ValueError(f"unknown rules or levels: {sorted(unknown)}")
    missing = [c for c in CANONICAL_COLUMNS if c not in staged.columns]
    row_rules = {
        RULE_REQUIRED_COLUMNS: F.lit(bool(missing)),
        RULE_ALIASES_LIST: F.lit(not is_list_column(staged, "aliases")),
        RULE_NATIONALITY_LIST: F.lit(not is_list_column(staged, "nacionalidad")),
        RULE_SOURCE_PRESENT: _blank(F.col("fuente")),
        RULE_DATE_NOT_FUTURE: _future_date(F.col("fecha_sancion"), check_date),
    }
    found = [F.struct(F.lit(rule).alias("rule"), F.count_if(bad).alias("n_bad"),
                      F.min(F.when(bad, F.col("load_seq"))).alias("sample_seq"))
             for rule, bad in row_rules.items() if rule in levels]
    issues = (staged.groupBy("run_id", "fuente").agg(F.array(*found).alias("found"))
              .select("run_id", "fuente", F.inline("found"))) if found else None
    if RULE_ONE_HASH in levels:
        keyed = staged.where(~_blank(F.col("origen_id")) & ~_blank(F.col("hash_contenido")))
        several = (keyed.groupBy("run_id", "fuente", "origen_id")
                   .agg(F.count("*").alias("n"), F.min("load_seq").alias("seq"),
                        F.min("hash_contenido").alias("low"), F.max("hash_contenido").alias("high"))
                   .where("low <> high").groupBy("run_id", "fuente")
                   .agg(F.sum("n").alias("n_bad"), F.min("seq").alias("sample_seq"))
                   .select("run_id", "fuente", F.lit(RULE_ONE_HASH).alias("rule"), "n_bad", "sample_seq"))
        issues = several if issues is None else issues.unionByName(several)
    if issues is None:
        raise ValueError("no rule that looks at rows was chosen")
    level = F.element_at(F.create_map(*[F.lit(x) for pair in levels.items() for x in pair]), F.col("rule"))
    rejected = F.max(F.col("level") == ERROR).over(Window.partitionBy("run_id", "fuente"))
    return (issues.where("n_bad > 0").withColumn("level", level)
            .select("run_id", "fuente", "rule", "level", "n_bad", "sample_seq",
                    F.format_string("%d rows break %s", "n_bad", "rule").alias("message"), (~rejected).alias("accepted")))


def rows_let_in(staged: DataFrame, issues: DataFrame) -> DataFrame:
    """The rows of every run and source that ``issues`` doesn't reject."""
    bad = issues.where(~F.col("accepted")).select(F.col("run_id").alias("_run"), F.col("fuente").alias("_source")).distinct()
    return staged.join(bad, (F.col("run_id") == F.col("_run")) & F.col("fuente").eqNullSafe(F.col("_source")), "left_anti")
