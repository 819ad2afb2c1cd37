"""Projections of each source list onto the canonical watchlist row.

Every projection is a narrow (map-side) transformation of its source rows: no
shuffle, one output row per input row, all columns built from built-in
expressions (array higher-order functions for the nested US and UN records).
The only lookup is the US list's code table, joined per snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import birth_date, parse_dates, year_to_date
from ..functions.hashing import with_hash_and_id
from ..functions.labels import fgn_label, ofac_label, siri_label, un_label
from ..functions.text import (distinct_normalized, join_name_parts, normalize_text,
                              normalize_text_array, py_strip)
from ..schemas import CANONICAL_COLUMNS, FGN_COLUMNS

NATURAL = "PERSONA_NATURAL"
JURIDICAL = "PERSONA_JURIDICA"
DEFAULT_AS_OF = "2026-07-01T00:00:00Z"

# Above this many code rows the code table is joined by a shuffle instead of a
# broadcast map (a list file carries a few hundred codes; the bound is generous).
CODE_BROADCAST_LIMIT = 200_000

def _empty() -> Column:
    return F.array().cast("array<string>")


def _null(t: str = "string") -> Column:
    return F.lit(None).cast(t)


def _finish(df: DataFrame, keep: list[str]) -> DataFrame:
    """Add hash and id, and order columns as ``keep`` + canonical columns."""
    return with_hash_and_id(df).select(*keep, *CANONICAL_COLUMNS)


# --------------------------------------------------------------------------- US list

def ofac_code_values(codes: DataFrame) -> DataFrame:
    """One normalised value per (snapshot_day, ref_id): blank values dropped, largest seq wins."""
    v = py_strip(F.col("value"))
    best = (codes.filter(v != "")
                 .groupBy("snapshot_day", "ref_id")
                 .agg(F.max_by(F.col("value"), F.col("seq")).alias("value")))
    return best.select("snapshot_day", "ref_id", normalize_text(F.col("value")).alias("value"))


def _with_names_split(df: DataFrame) -> DataFrame:
    """Add ``_pfull``/``_plast`` (raw primary name, NULL when none) and ``_aliases``.

    Names without a first-translation full name are dropped; the primary is the
    first kept name flagged ``true``; aliases are the other kept full names,
    normalised, non-empty and distinct in order. Each step is its own
    projection that refers to the previous one's column, so a row's name array
    is walked a fixed number of times (a nested reference to the primary inside
    the alias filter would re-run the whole pipeline per element).
    """
    firsts = F.transform(F.col("names"), lambda n: F.struct(
        F.lower(py_strip(n.getField("is_primary"))).alias("p"),
        F.try_element_at(n.getField("translations"), F.lit(1)).getField("full_name").alias("full"),
        F.try_element_at(n.getField("translations"), F.lit(1)).getField("last_name").alias("last")))
    kept = F.filter(firsts, lambda x: x.getField("full").isNotNull() & (py_strip(x.getField("full")) != ""))
    staged = (df.withColumn("_kept", kept)
                .withColumn("_ppos", F.coalesce(F.array_position(
                    F.transform(F.col("_kept"), lambda x: x.getField("p")), "true"), F.lit(0)).cast("int"))
                .withColumn("_primary", F.when(F.col("_ppos") > 0, F.element_at(F.col("_kept"), F.col("_ppos"))))
                .withColumn("_others", F.transform(F.filter(F.col("_kept"), lambda x, i: i + 1 != F.col("_ppos")),
                                                   lambda x: x.getField("full"))))
    aliases = F.array_distinct(F.filter(normalize_text_array(F.col("_others")), lambda x: x.isNotNull()))
    return (staged.withColumn("_aliases", F.coalesce(aliases, _empty()))
                  .withColumn("_pfull", F.col("_primary").getField("full"))
                  .withColumn("_plast", F.col("_primary").getField("last"))
                  .drop("_kept", "_ppos", "_primary", "_others"))


def split_primary_alias(entities: DataFrame) -> DataFrame:
    """Primary full and last name (raw) and ordered distinct normalised aliases per entity row."""
    return _with_names_split(entities).select("snapshot_day", "identity_id",
                                              F.col("_pfull").alias("primary_full"),
                                              F.col("_plast").alias("primary_last"),
                                              F.col("_aliases").alias("aliases"))


def _code_lists(refs: Column, code_map: Column) -> Column:
    vals = F.transform(F.coalesce(refs, F.array()), lambda r: F.try_element_at(code_map, r.getField("ref_id")))
    return F.array_distinct(F.filter(vals, lambda v: v.isNotNull()))


def resolve_codes(entities: DataFrame, codes: DataFrame) -> DataFrame:
    """Resolve sanctions_lists, programs and types references to code values, per snapshot.

    The code values of each snapshot are folded into one map (bounded by the
    size of one file's code table, checked against ``CODE_BROADCAST_LIMIT``) and
    broadcast; entities then resolve their references without a shuffle.
    """
    values = ofac_code_values(codes)
    n_codes = values.count()
    if n_codes <= CODE_BROADCAST_LIMIT:
        maps = (values.groupBy("snapshot_day")
                      .agg(F.map_from_entries(F.collect_list(F.struct("ref_id", "value"))).alias("_codes")))
        joined = entities.join(F.broadcast(maps), "snapshot_day", "left")
        m = F.coalesce(F.col("_codes"), F.create_map().cast("map<string,string>"))
        out = joined.select(
            "*",
            _code_lists(F.col("sanctions_lists"), m).alias("lists"),
            _code_lists(F.col("programs"), m).alias("programs_v"),
            _code_lists(F.col("types"), m).alias("types_v"))
        return out.drop("_codes")
    return _resolve_codes_by_join(entities, values)


def _resolve_codes_by_join(entities: DataFrame, values: DataFrame) -> DataFrame:
    """Shuffle form of ``resolve_codes`` for code tables too large to broadcast."""
    keyed = entities.withColumn("_eid", F.xxhash64(F.to_json(F.struct(*entities.columns))))
    refs = None
    for kind, col in (("l", "sanctions_lists"), ("p", "programs"), ("t", "types")):
        part = keyed.select("_eid", "snapshot_day",
                            F.posexplode(F.coalesce(F.col(col), F.array())).alias("pos", "r"))
        part = part.select("_eid", "snapshot_day", F.lit(kind).alias("kind"), "pos",
                           F.col("r.ref_id").alias("ref_id"))
        refs = part if refs is None else refs.unionByName(part)
    resolved = (refs.join(values, ["snapshot_day", "ref_id"])
                    .groupBy("_eid")
                    .agg(F.array_sort(F.collect_list(F.struct("kind", "pos", "value"))).alias("_v")))

    def pick(kind: str) -> Column:
        vals = F.transform(F.filter(F.col("_v"), lambda x: x.getField("kind") == kind),
                           lambda x: x.getField("value"))
        return F.coalesce(F.array_distinct(vals), _empty())

    return (keyed.join(resolved, "_eid", "left")
                 .select(*entities.columns, pick("l").alias("lists"), pick("p").alias("programs_v"),
                         pick("t").alias("types_v")))


def resolved_codes_view(entities: DataFrame, codes: DataFrame) -> DataFrame:
    """Per entity row: resolved lists, programs, types and the first list's raw publication date."""
    r = resolve_codes(entities, codes)
    first = F.try_element_at(F.col("sanctions_lists"), F.lit(1)).getField("date_published")
    return r.select("snapshot_day", "identity_id", "lists", F.col("programs_v").alias("programs"),
                    F.col("types_v").alias("types"), first.alias("date_published"))


def ofac_canonical(entities: DataFrame, codes: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Canonical rows of the US list, one per entity row, keyed by snapshot_day."""
    r = _with_names_split(resolve_codes(entities, codes))
    natural = F.lower(py_strip(F.col("entity_type"))) == "individual"
    first_date = F.try_element_at(F.col("sanctions_lists"), F.lit(1)).getField("date_published")
    df = r.select(
        "snapshot_day",
        F.lit("OFAC").alias("fuente"),
        F.when(natural, F.lit(NATURAL)).otherwise(F.lit(JURIDICAL)).alias("tipo_sujeto"),
        normalize_text(F.col("_pfull")).alias("nombres"),
        F.when(natural, normalize_text(F.col("_plast"))).alias("apellidos"),
        F.col("_aliases").alias("aliases"),
        _null().alias("fecha_nacimiento"),
        _empty().alias("nacionalidad"),
        _null().alias("numero_documento"),
        ofac_label(F.col("lists"), F.col("programs_v"), F.col("types_v")).alias("tipo_sancion"),
        parse_dates(first_date).alias("fecha_sancion"),
        _null().alias("fecha_vencimiento"),
        F.lit(True).alias("activo"),
        F.lit(as_of).alias("fecha_ingesta"),
        normalize_text(F.col("identity_id")).alias("origen_id"))
    return _finish(df, ["snapshot_day"])


# --------------------------------------------------------------------------- UN list

def un_name(df_cols=("first_name", "second_name", "third_name", "fourth_name")) -> Column:
    return join_name_parts(*[F.col(c) for c in df_cols])


def un_nationalities(nationality: Column) -> Column:
    """First value of each nationality element, normalised, non-empty, distinct in order."""
    firsts = F.transform(F.coalesce(nationality, F.array().cast("array<array<string>>")),
                         lambda e: F.try_element_at(e, F.lit(1)))
    return distinct_normalized(firsts)


def un_canonical(subjects: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Canonical rows of the UN list, one per subject row."""
    ind = F.col("record_tag") == "INDIVIDUAL"
    first_doc = F.try_element_at(F.col("documents"), F.lit(1)).getField("number")
    df = subjects.select(
        "snapshot_day",
        F.lit("UN").alias("fuente"),
        F.when(ind, F.lit(NATURAL)).when(F.col("record_tag") == "ENTITY", F.lit(JURIDICAL)).alias("tipo_sujeto"),
        un_name().alias("nombres"),
        _null().alias("apellidos"),
        distinct_normalized(F.col("aliases")).alias("aliases"),
        F.when(ind, birth_date(F.col("birth"))).alias("fecha_nacimiento"),
        F.when(ind, un_nationalities(F.col("nationality"))).otherwise(_empty()).alias("nacionalidad"),
        F.when(ind, normalize_text(first_doc)).alias("numero_documento"),
        un_label(F.try_element_at(F.col("list_type"), F.lit(1)), F.col("un_list_type"),
                 F.col("reference_number")).alias("tipo_sancion"),
        normalize_text(F.col("listed_on")).alias("fecha_sancion"),
        _null().alias("fecha_vencimiento"),
        F.lit(True).alias("activo"),
        F.lit(as_of).alias("fecha_ingesta"),
        F.col("dataid").alias("origen_id"))
    return _finish(df, ["snapshot_day"])


def un_subject_counts(subjects: DataFrame) -> DataFrame:
    """Individuals, entities and all records per snapshot (one partial aggregation)."""
    return (subjects.groupBy("snapshot_day")
                    .agg(F.count_if(F.col("record_tag") == "INDIVIDUAL").alias("individuals"),
                         F.count_if(F.col("record_tag") == "ENTITY").alias("entities"),
                         F.count(F.lit(1)).alias("total")))


def un_name_parts(subjects: DataFrame) -> DataFrame:
    """One row per name part (pos 1..4) and alias (pos 5..) with its raw and normalised text."""
    parts = F.concat(F.array("first_name", "second_name", "third_name", "fourth_name"),
                     F.coalesce(F.col("aliases"), _empty()))
    exploded = subjects.select("snapshot_day", "dataid", F.posexplode(parts).alias("p", "raw"))
    return exploded.select("snapshot_day", "dataid", (F.col("p") + 1).cast("int").alias("pos"), "raw",
                           normalize_text(F.col("raw")).alias("norm"))


# --------------------------------------------------------------------------- European list

def eu_canonical(subjects: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Canonical rows of the European list, one per subject element.

    The first name that isn't blank is the subject's name, the later ones are aliases.
    """
    names = F.filter("names", lambda n: n.isNotNull() & (py_strip(n) != ""))
    year = F.col("birth_year")
    df = subjects.withColumn("_names", names).select(
        "snapshot_day",
        F.lit("EU").alias("fuente"),
        F.when(F.col("person"), F.lit(NATURAL)).otherwise(F.lit(JURIDICAL)).alias("tipo_sujeto"),
        normalize_text(F.try_element_at("_names", F.lit(1))).alias("nombres"),
        _null().alias("apellidos"),
        distinct_normalized(F.filter("_names", lambda n, i: i > 0)).alias("aliases"),
        F.when(year.rlike("^[0-9]{4}$"), F.concat(year, F.lit("-01-01"))).alias("fecha_nacimiento"),
        _empty().alias("nacionalidad"),
        _null().alias("numero_documento"),
        F.concat(F.lit("Designation="), normalize_text(F.col("designation"))).alias("tipo_sancion"),
        _null().alias("fecha_sancion"),
        _null().alias("fecha_vencimiento"),
        F.lit(True).alias("activo"),
        F.lit(as_of).alias("fecha_ingesta"),
        normalize_text(F.col("logical_id")).alias("origen_id"))
    return _finish(df, ["snapshot_day"])


# --------------------------------------------------------------------------- debarred firms

def debarred_canonical(entries: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Canonical rows of debarred firms, one per distinct entry.

    ``entries`` has ``cells``: firm, country, from date, to date, grounds. Other rows and those without
    a firm's name are left out. An entry met on several pages or in another
    case or spacing has the same content hash and comes out once.
    """
    def cell(i: int) -> Column:
        return F.try_element_at("cells", F.lit(i))

    def date(i: int) -> Column:
        return parse_dates(F.regexp_replace(cell(i), r"^\s*(\d{1,2})-([A-Za-z]{3})-(\d{4})\s*$", "$1 $2 $3"))

    df = entries.where(F.size("cells") == 5).select(
        F.lit("WORLDBANK").alias("fuente"),
        F.lit(JURIDICAL).alias("tipo_sujeto"),
        normalize_text(cell(1)).alias("nombres"),
        _null().alias("apellidos"),
        _empty().alias("aliases"),
        _null().alias("fecha_nacimiento"),
        distinct_normalized(F.array(cell(2))).alias("nacionalidad"),
        _null().alias("numero_documento"),
        normalize_text(cell(5)).alias("tipo_sancion"),
        date(3).alias("fecha_sancion"),
        date(4).alias("fecha_vencimiento"),
        F.lit(True).alias("activo"),
        F.lit(as_of).alias("fecha_ingesta"),
        _null().alias("origen_id"))
    return _finish(df.where("nombres IS NOT NULL"), []).dropDuplicates(["id_registro"])


# --------------------------------------------------------------------------- disciplinary register

def siri_canonical(records: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Canonical rows of parsed register records (``records_as_columns`` output)."""
    c = F.col
    df = records.select(
        "archive_id",
        F.lit("PACO_SIRI").alias("fuente"),
        F.lit(NATURAL).alias("tipo_sujeto"),
        join_name_parts(c("nombre_1"), c("nombre_2")).alias("nombres"),
        join_name_parts(c("apellido_1"), c("apellido_2")).alias("apellidos"),
        _empty().alias("aliases"),
        _null().alias("fecha_nacimiento"),
        _empty().alias("nacionalidad"),
        normalize_text(c("num_doc")).alias("numero_documento"),
        siri_label(c("sancion"), c("tipo_proceso"), c("instancia"), c("entidad")).alias("tipo_sancion"),
        parse_dates(c("fecha_acto")).alias("fecha_sancion"),
        _null().alias("fecha_vencimiento"),
        F.lit(True).alias("activo"),
        F.lit(as_of).alias("fecha_ingesta"),
        normalize_text(c("id_fuente")).alias("origen_id"))
    return _finish(df, ["archive_id"])


# --------------------------------------------------------------------------- criminal-sanction export

def with_fgn_columns(rows: DataFrame) -> DataFrame:
    """Every expected export column as text; a column absent from the input is all NULL."""
    present = set(rows.columns)
    cols = [(F.col(c).cast("string") if c in present else _null()).alias(c) for c in FGN_COLUMNS]
    day = F.col("snapshot_day") if "snapshot_day" in present else _null()
    return rows.select(day.alias("snapshot_day"), *cols)


def _cell(name: str) -> Column:
    """A cell with NULL and blank both counting as absent."""
    v = F.col(name)
    return F.when(py_strip(v) != "", v)


def fgn_canonical(rows: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Canonical rows of the export, one per input row; missing columns behave as NULL."""
    r = with_fgn_columns(rows)
    df = r.select(
        "snapshot_day",
        F.lit("PACO_FGN").alias("fuente"),
        F.lit(JURIDICAL).alias("tipo_sujeto"),
        normalize_text(_cell("articulo")).alias("nombres"),
        _null().alias("apellidos"),
        _empty().alias("aliases"),
        _null().alias("fecha_nacimiento"),
        _empty().alias("nacionalidad"),
        _null().alias("numero_documento"),
        fgn_label(_cell("titulo"), _cell("capitulo"), _cell("articulo"), _cell("departamento"),
                  _cell("mpio"), _cell("codigo_dane_municipio")).alias("tipo_sancion"),
        year_to_date(F.col("anio_actuacion")).alias("fecha_sancion"),
        _null().alias("fecha_vencimiento"),
        F.lit(True).alias("activo"),
        F.lit(as_of).alias("fecha_ingesta"),
        F.nullif(py_strip(F.col("id")), F.lit("")).alias("origen_id"))
    return _finish(df, ["snapshot_day"])


def fgn_labels(rows: DataFrame) -> DataFrame:
    """Sanction description of every export row."""
    r = with_fgn_columns(rows)
    return r.select("id", fgn_label(_cell("titulo"), _cell("capitulo"), _cell("articulo"), _cell("departamento"),
                                    _cell("mpio"), _cell("codigo_dane_municipio")).alias("tipo_sancion"))


def missing_canonical_columns(projected: DataFrame) -> list[str]:
    """Canonical columns absent from a projected frame (schema-only, no job runs)."""
    have = set(projected.columns)
    return [c for c in CANONICAL_COLUMNS if c not in have]


def snapshot_row_counts(df: DataFrame, source: str) -> DataFrame:
    """Rows read per snapshot_day of one source (the ingestion report's volume figure)."""
    return df.groupBy("snapshot_day").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(source).alias("source"), "snapshot_day", "n_rows")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise when ``df`` has no row (a snapshot that parsed to nothing is an error)."""
    if df.isEmpty():
        raise ValueError(f"{what}: no rows")
    return df


__all__ = ["ofac_canonical", "un_canonical", "siri_canonical", "fgn_canonical", "ofac_code_values",
           "split_primary_alias", "resolve_codes", "resolved_codes_view", "un_subject_counts",
           "un_name_parts", "fgn_labels", "with_fgn_columns", "missing_canonical_columns",
           "snapshot_row_counts", "require_rows", "eu_canonical", "debarred_canonical"]
