"""Ingestion jobs: each list source of a folder of landed tables to canonical rows.

Every job takes ``(spark, folder)`` and returns a lazy DataFrame over all
snapshots present; ``as_of`` is the load time stamped on every row (it never
changes the content hash).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.coerce import json_to_list, list_to_json
from ..functions.dates import birth_date, parse_dates, year_to_date
from ..functions.hashing import content_hash, record_id
from ..functions.text import distinct_normalized
from ..operators import canonical as C
from ..operators import run as R
from ..operators.subjects import link_subjects, profile_subjects
from ..schemas import CANONICAL, CANONICAL_COLUMNS, FGN_COLUMNS
from ..session import materialize, new_work_path
from ..sources import list_xml as X
from ..sources.html_tables import data_rows, xml_census
from ..sources import archives as A
from ..sources.tables import read_table

SNAPSHOT_DAYS = ["20260105", "20260202", "20260302", "20260406", "20260504", "20260601"]


def ingest_ofac_snapshot(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Canonical rows of every US-list entity row of every snapshot."""
    return C.ofac_canonical(read_table(spark, folder, "ofac_entities"),
                            read_table(spark, folder, "ofac_codes"), as_of)


def ingest_un_snapshot(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Canonical rows of every UN individual and entity of every snapshot."""
    return C.un_canonical(read_table(spark, folder, "un_subjects"), as_of)


def ingest_fgn_snapshot(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Canonical rows of the criminal-sanction export (absent columns as NULL)."""
    return C.fgn_canonical(read_table(spark, folder, "fgn_rows"), as_of)


def siri_records(spark: SparkSession, folder: str) -> DataFrame:
    """Good 28-field records of every landed register archive, with named columns."""
    return A.records_as_columns(A.scan_delimited_tolerant(read_table(spark, folder, "siri_archives")))


def ingest_siri_archives(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Canonical rows of every good record of every register archive."""
    return C.siri_canonical(siri_records(spark, folder), as_of)


def siri_archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive: member used, status, good and dropped rows and an error text."""
    return A.archive_parse_report(read_table(spark, folder, "siri_archives"))


def ingest_raw_lists(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF, report: str | None = None) -> DataFrame:
    """Canonical rows of the US and UN list files as published, below ``root/<source>/<snapshot day>/``.

    A file that doesn't parse or has no subjects gives no rows and doesn't touch
    other sources and days. Subjects per file and the reasons of failures are
    written to ``report``, by default a new folder among the intermediate tables.
    """
    parsed = materialize(X.parse_files(spark, root), new_work_path(spark, "parsed-lists"))
    X.document_report(parsed).write.parquet(report or new_work_path(spark, "list-file-report"))
    entities, codes = X.us_tables(parsed)
    return C.ofac_canonical(entities, codes, as_of).unionByName(C.un_canonical(X.un_table(parsed), as_of))


def ingest_eu_snapshot(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF, report: str | None = None) -> DataFrame:
    """Canonical rows of every subject of every European list document.

    Documents that don't parse give no rows. ``report`` (by default a new folder
    among the intermediate tables) gets one table of documents with their
    subjects and errors, and one of snapshot days, FAILED where no document had a subject.
    """
    documents = read_table(spark, folder, "xml_files").select("path", F.lit("EU").alias("source"), "snapshot_day",
                                                              F.encode("xml", "utf-8").alias("content"))
    parsed = materialize(X.parse_documents(documents), new_work_path(spark, "parsed-eu"))
    report = report or new_work_path(spark, "eu-report")
    read = X.document_report(parsed)
    read.write.parquet(f"{report}/documents")
    (read.groupBy("snapshot_day").agg(F.sum(F.when(F.col("error").isNull(), F.col("subjects")).otherwise(0)).alias("subjects"))
     .withColumn("status", F.when(F.col("subjects") > 0, "OK").otherwise("FAILED")).write.parquet(f"{report}/days"))
    return C.eu_canonical(X.eu_table(parsed), as_of)


def ingest_debarred_firms(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Canonical rows of the debarred firms on all crawled pages, each distinct entry once."""
    pages = read_table(spark, folder, "crawl_pages")
    return C.debarred_canonical(pages.select(F.explode(data_rows(F.col("html"))).alias("cells")), as_of)


def link_subjects_across_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One subject id for every record of the UN, European and disciplinary lists, over all snapshots."""
    lists = [ingest_un_snapshot(spark, folder), ingest_siri_archives(spark, folder), ingest_eu_snapshot(spark, folder)]
    parts = [rows.select("fuente", "origen_id", "nombres", "apellidos", "numero_documento", "fecha_nacimiento") for rows in lists]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return link_subjects(materialize(rows.distinct(), new_work_path(spark, "list-records")))


def subject_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every subject of the UN, European and disciplinary lists with all that its records say, over all snapshots."""
    days = read_table(spark, folder, "siri_archives").select("archive_id", "snapshot_day")
    lists = [ingest_un_snapshot(spark, folder), ingest_siri_archives(spark, folder).join(days, "archive_id"), ingest_eu_snapshot(spark, folder)]
    columns = ["fuente", "origen_id", "nombres", "apellidos", "aliases", "numero_documento", "fecha_nacimiento", "nacionalidad",
               "tipo_sancion", "snapshot_day"]
    parts = [rows.select(*columns) for rows in lists]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return profile_subjects(materialize(rows.distinct(), new_work_path(spark, "profile-records")))


def scan_ofac_codes(spark: SparkSession, folder: str) -> DataFrame:
    """One normalised value per snapshot and code of the US list code table."""
    return C.ofac_code_values(read_table(spark, folder, "ofac_codes"))


def split_primary_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Primary name and ordered distinct aliases of every US entity row."""
    return C.split_primary_alias(read_table(spark, folder, "ofac_entities"))


def resolve_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved list, program and type values of every US entity row."""
    return C.resolved_codes_view(read_table(spark, folder, "ofac_entities"),
                                 read_table(spark, folder, "ofac_codes"))


def xml_subject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Individuals, entities and total UN records per snapshot."""
    return C.un_subject_counts(read_table(spark, folder, "un_subjects"))


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and normalised text of every UN name part and alias."""
    return C.un_name_parts(read_table(spark, folder, "un_subjects"))


def join_name_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The joined normalised name of every UN record."""
    return read_table(spark, folder, "un_subjects").select("snapshot_day", "dataid", C.un_name().alias("name"))


def birth_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Birth date of every UN individual, from its first birth element only."""
    s = read_table(spark, folder, "un_subjects")
    return (s.filter(F.col("record_tag") == "INDIVIDUAL")
             .select("snapshot_day", "dataid", birth_date(F.col("birth")).alias("fecha_nacimiento")))


def distinct_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered distinct normalised aliases and nationalities of every UN record."""
    s = read_table(spark, folder, "un_subjects")
    return s.select("snapshot_day", "dataid", distinct_normalized(F.col("aliases")).alias("aliases"),
                    C.un_nationalities(F.col("nationality")).alias("nacionalidad"))


def scan_zip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen member, status, size and line count of every register archive."""
    return A.scan_zip_members(read_table(spark, folder, "siri_archives"))


def scan_delimited_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    """Good 28-field records of every register archive as positional text arrays."""
    return A.scan_delimited_tolerant(read_table(spark, folder, "siri_archives"))


def parse_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """ISO date of the act date of every good register record."""
    r = siri_records(spark, folder)
    return r.select("archive_id", "record_no", F.col("fecha_acto").alias("raw"),
                    parse_dates(F.col("fecha_acto")).alias("iso_date"))


def year_to_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """First-of-year date of the action year of every export row."""
    r = C.with_fgn_columns(read_table(spark, folder, "fgn_rows"))
    return r.select("id", "anio_actuacion", year_to_date(F.col("anio_actuacion")).alias("iso_date"))


def sanction_label(spark: SparkSession, folder: str) -> DataFrame:
    """Sanction description of every export row."""
    return C.fgn_labels(read_table(spark, folder, "fgn_rows"))


def skip_unchanged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archives whose content equals the previous snapshot's archive of the same file name."""
    return A.skip_unchanged_files(read_table(spark, folder, "siri_archives"))


def content_hash_id(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed content hash and id of every staged row, and whether they equal the stored ones."""
    s = read_table(spark, folder, "staged_rows")
    h = content_hash()
    return (s.select("load_seq", "fuente", "id_registro", "hash_contenido", h.alias("hash"))
             .select("load_seq", "hash", record_id(F.col("fuente"), F.col("hash")).alias("id"),
                     ((F.col("hash") == F.col("hash_contenido")) & (F.col("id_registro") == record_id(
                         F.col("fuente"), F.col("hash")))).alias("matches_stored")))


def coerce_json_lists(spark: SparkSession, folder: str) -> DataFrame:
    """List columns written as JSON text and parsed back."""
    s = read_table(spark, folder, "staged_rows")
    s = s.select("load_seq", list_to_json(F.col("aliases")).alias("aliases_json"),
                 list_to_json(F.col("nacionalidad")).alias("nacionalidad_json"))
    return s.select("load_seq", "aliases_json", json_to_list(F.col("aliases_json")).alias("aliases_back"),
                    "nacionalidad_json", json_to_list(F.col("nacionalidad_json")).alias("nacionalidad_back"))


def raw_manifest(spark: SparkSession, folder: str, unconfigured: tuple[str, ...] = ()) -> DataFrame:
    """Landed files and bytes per expected source and snapshot day, FAILED where nothing landed."""
    siri = read_table(spark, folder, "siri_archives").select(
        F.lit("PACO_SIRI").alias("source"), "snapshot_day", F.length("content").cast("bigint").alias("b"))
    eu = read_table(spark, folder, "xml_files").select(
        F.lit("EU").alias("source"), "snapshot_day", F.octet_length("xml").cast("bigint").alias("b"))
    files = siri.unionByName(eu)
    days = files.select("snapshot_day").distinct()
    grid = days.select(F.explode(F.array(F.lit("PACO_SIRI"), F.lit("EU"))).alias("source"), "snapshot_day")
    per = files.groupBy("source", "snapshot_day").agg(F.count(F.lit(1)).alias("n"), F.sum("b").alias("tb"))
    out = grid.join(per, ["source", "snapshot_day"], "left")
    skipped = F.col("source").isin(*unconfigured) if unconfigured else F.lit(False)
    n = F.when(skipped, 0).otherwise(F.coalesce(F.col("n"), F.lit(0))).cast("bigint")
    tb = F.when(skipped, 0).otherwise(F.coalesce(F.col("tb"), F.lit(0))).cast("bigint")
    status = (F.when(skipped, F.lit("SKIPPED"))
               .when(F.coalesce(F.col("n"), F.lit(0)) == 0, F.lit("FAILED"))
               .when(F.coalesce(F.col("tb"), F.lit(0)) == 0, F.lit("FAILED"))
               .otherwise(F.lit("OK")))
    return out.select("source", "snapshot_day", n.alias("n_files"), tb.alias("total_bytes"), status.alias("status"))


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical columns missing when each raw export column is dropped in turn (none expected)."""
    rows = read_table(spark, folder, "fgn_rows")
    found = []
    for dropped in ["", "snapshot_day"] + FGN_COLUMNS:
        variant = rows.drop(dropped) if dropped else rows
        for missing in C.missing_canonical_columns(C.fgn_canonical(variant)):
            found.append((dropped, missing))
    return spark.createDataFrame(found, "dropped string, missing string")



def ingestion_run(spark: SparkSession, folder: str, snapshot_day: str | None = None, as_of: str | None = None,
                  root: str | None = None) -> DataFrame:
    """One full run over a snapshot day (the latest by default): per-source outcome rows.

    Reads the four list sources of that day and the European XML documents,
    projects them to canonical rows, gates each source on the quality rules,
    stages the accepted ones, merges them into a new master version built on
    the staged history, writes the run report and counts the run's alerts. A
    source whose rows can't be read fails alone, and the report says why.
    """
    entities = read_table(spark, folder, "ofac_entities")
    day = snapshot_day or entities.agg(F.max("snapshot_day")).first()[0]
    as_of = as_of or f"{day[:4]}-{day[4:6]}-{day[6:8]}T00:00:00Z"
    run_id = f"ingesta_{day}"
    root = root or new_work_path(spark, f"run-{day}")
    on_day = F.col("snapshot_day") == day
    sources = {
        "OFAC_SDN": C.ofac_canonical(entities.filter(on_day), read_table(spark, folder, "ofac_codes").filter(on_day), as_of),
        "UN": C.un_canonical(read_table(spark, folder, "un_subjects").filter(on_day), as_of),
        "PACO_SIRI": C.siri_canonical(A.records_as_columns(A.scan_delimited_tolerant(
            read_table(spark, folder, "siri_archives").filter(on_day))), as_of),
        "PACO_FGN": C.fgn_canonical(read_table(spark, folder, "fgn_rows").filter(on_day), as_of),
    }
    log = R.RunLog()
    canon = spark.createDataFrame([], CANONICAL)
    for key, rows in sources.items():
        written = R.write_source(rows.select(*CANONICAL_COLUMNS), key, f"{root}/canonical/{key}", log)
        canon = canon.unionByName(written) if written is not None else canon
    canon = canon.withColumn("load_seq", F.monotonically_increasing_id())
    eu = read_table(spark, folder, "xml_files").filter(on_day)
    eu.select("path", xml_census(F.col("xml")).alias("census")).write.parquet(f"{root}/eu_census")
    return R.execute(canon, read_table(spark, folder, "staged_rows"), read_table(spark, folder, "run_reports"),
                     run_id, as_of, root, log)
