"""One subject id for list records that describe the same subject.

Records are linked by what they share: a document key, or a name key with a
birth year. Groups are found over the edges between keys and records; pairs of
records never exist, and the records of a very common key are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import full_name_key, match_key, py_strip
from ..session import materialize, new_work_path
from .screening import join_spread


def _kept(df: DataFrame, name: str) -> DataFrame:
    return materialize(df, new_work_path(df.sparkSession, name))


def record_keys(rows: DataFrame) -> DataFrame:
    """Distinct (record, key) of canonical rows; a record is ``fuente:origen_id``. Empty keys and dates link nothing."""
    document = match_key(F.col("numero_documento"))
    name, year = full_name_key(F.col("nombres"), F.col("apellidos")), F.substring("fecha_nacimiento", 1, 4)
    keys = F.array(F.when(document != "", F.concat(F.lit("d:"), document)),
                   F.when((name != "") & (year != ""), F.concat(F.lit("n:"), year, F.lit(":"), name)))
    return (rows.where("origen_id IS NOT NULL")
            .select(F.concat("fuente", F.lit(":"), "origen_id").alias("node"), F.explode(keys).alias("key"))
            .where("key IS NOT NULL").distinct())


def _roots(parents: DataFrame) -> DataFrame:
    """Follow each node's parent to the last one, doubling the distance each time."""
    while True:
        parents = _kept(parents, "parents")
        inner = parents.where("node <> parent").select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        further = _kept(join_spread(parents, inner, "parent", "node").select("node", F.col("next").alias("parent")), "further")
        if further.isEmpty():
            return parents
        parents = parents.join(further.select("node"), "node", "left_anti").unionByName(further)


def linked_groups(edges: DataFrame) -> DataFrame:
    """``node`` and ``subject``, the smallest node reachable over shared keys, for all nodes that share one.

    ``edges`` has text columns ``node`` and ``key``. Each round gives every node the
    smallest node beside it as parent and merges the trees that arise, which at least halves
    the nodes still to link.
    """
    edges, found = _kept(edges.select("node", "key"), "links"), None
    while True:
        least = edges.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
        least = _kept(least.select("key", "low"), "lows")
        if least.isEmpty():
            break
        edges = join_spread(edges, least, "key", "node")
        parents = _roots(edges.groupBy("node").agg(F.min("low").alias("parent")))
        moved = parents.select("node", F.col("parent").alias("subject"))
        if found is not None:
            later = join_spread(found.withColumnRenamed("node", "first").withColumnRenamed("subject", "node"), moved, "node", "first")
            later = _kept(later.select(F.col("first").alias("node"), "subject"), "moved")
            moved = (found.join(later, "node", "left_anti").unionByName(later)
                     .unionByName(moved.join(found, "node", "left_anti")))
        found = _kept(moved, "subjects")
        edges = _kept(edges.select("node", "key").join(parents, "node").select(F.col("parent").alias("node"), "key").distinct(), "links")
    return found if found is not None else edges.limit(0).select("node", F.col("node").alias("subject"))


def link_subjects(rows: DataFrame) -> DataFrame:
    """One row per record (``fuente``, ``origen_id``) with its subject and the subject's records and sources.

    ``rows`` are canonical rows of any lists and snapshots. Rows without
    ``origen_id`` are left out; repeated rows and their order don't matter. A
    record without links is its own subject.
    """
    records = _kept(rows.where("origen_id IS NOT NULL").select("fuente", "origen_id").distinct()
                    .withColumn("node", F.concat("fuente", F.lit(":"), "origen_id")), "records")
    groups = linked_groups(record_keys(rows))
    placed = _kept(records.join(groups, "node", "left")
                   .select("fuente", "origen_id", F.coalesce("subject", "node").alias("subject_id")), "placed")
    sizes = (placed.groupBy("subject_id", "fuente").count().groupBy("subject_id")
             .agg(F.sum("count").alias("n_records"), F.count("*").alias("n_sources")))
    return (join_spread(placed, sizes, "subject_id", "origen_id")
            .select("fuente", "origen_id", "subject_id", "n_records", "n_sources"))


def profile_subjects(rows: DataFrame) -> DataFrame:
    """One row per subject with every distinct name, document, date, nationality and sanction of its records.

    ``rows`` are canonical rows with their ``snapshot_day``. Lists are sorted, hold no blanks
    and are empty rather than NULL. Values are reduced to distinct ones per record, then per
    subject, before lists are built, so repeated snapshots of a record add nothing.
    """
    def one(kind: str, value: Column) -> list[Column]:
        return [F.struct(F.lit(kind).alias("kind"), value.alias("value"))]

    def each(kind: str, values: Column) -> Column:
        return F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda v: one(kind, v)[0])

    single = (one("names", F.concat_ws(" ", "nombres", "apellidos")) + one("documents", F.col("numero_documento"))
              + one("birth_dates", F.col("fecha_nacimiento")) + one("sanctions", F.col("tipo_sancion")) + one("days", F.col("snapshot_day"))
              + one("records", F.concat("fuente", F.lit(":"), "origen_id")) + one("fuentes", F.col("fuente")))
    found = F.concat(F.array(*single), each("names", F.col("aliases")), each("nationalities", F.col("nacionalidad")))
    rows = rows.where("origen_id IS NOT NULL")
    values = (rows.select(F.concat("fuente", F.lit(":"), "origen_id").alias("node"), F.explode(found).alias("v"))
              .select("node", "v.kind", "v.value").where(py_strip(F.col("value")) != "").distinct())
    placed = link_subjects(rows).select(F.concat("fuente", F.lit(":"), "origen_id").alias("node"), "subject_id")
    distinct = join_spread(values, placed, "node", "value").select("subject_id", "kind", "value").distinct()

    def listed(kind: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.col("value")))).alias(kind)

    day = F.when(F.col("kind") == "days", F.col("value"))
    return distinct.groupBy("subject_id").agg(
        *[listed(k) for k in ("records", "fuentes", "names", "documents", "birth_dates", "nationalities", "sanctions")],
        F.min(day).alias("first_day"), F.max(day).alias("last_day"))
