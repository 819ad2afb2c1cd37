"""Declared schemas: raw source tables, the canonical watchlist row, staging and master.

Types are never inferred: ids carry leading zeros and every source date is text.
"""

from __future__ import annotations

from pyspark.sql import types as T

CANONICAL_COLUMNS = [
    "id_registro", "fuente", "tipo_sujeto", "nombres", "apellidos", "aliases", "fecha_nacimiento",
    "nacionalidad", "numero_documento", "tipo_sancion", "fecha_sancion", "fecha_vencimiento",
    "activo", "fecha_ingesta", "origen_id", "hash_contenido",
]

CANONICAL = T.StructType([
    T.StructField("id_registro", T.StringType(), False),
    T.StructField("fuente", T.StringType(), False),
    T.StructField("tipo_sujeto", T.StringType()),
    T.StructField("nombres", T.StringType()),
    T.StructField("apellidos", T.StringType()),
    T.StructField("aliases", T.ArrayType(T.StringType())),
    T.StructField("fecha_nacimiento", T.StringType()),
    T.StructField("nacionalidad", T.ArrayType(T.StringType())),
    T.StructField("numero_documento", T.StringType()),
    T.StructField("tipo_sancion", T.StringType()),
    T.StructField("fecha_sancion", T.StringType()),
    T.StructField("fecha_vencimiento", T.StringType()),
    T.StructField("activo", T.BooleanType(), False),
    T.StructField("fecha_ingesta", T.StringType(), False),
    T.StructField("origen_id", T.StringType()),
    T.StructField("hash_contenido", T.StringType(), False),
])

MASTER_AUDIT_COLUMNS = ["hash_anterior", "first_seen_at", "last_seen_at", "updated_at"]

_S = T.StringType()
_REF = T.ArrayType(T.StructType([T.StructField("ref_id", _S), T.StructField("value", _S)]))

OFAC_ENTITIES = T.StructType([
    T.StructField("snapshot_day", _S), T.StructField("identity_id", _S), T.StructField("entity_type", _S),
    T.StructField("names", T.ArrayType(T.StructType([
        T.StructField("is_primary", _S),
        T.StructField("translations", T.ArrayType(T.StructType([
            T.StructField("full_name", _S), T.StructField("last_name", _S)]))),
    ]))),
    T.StructField("sanctions_lists", T.ArrayType(T.StructType([
        T.StructField("ref_id", _S), T.StructField("date_published", _S), T.StructField("value", _S)]))),
    T.StructField("programs", _REF),
    T.StructField("types", _REF),
])

OFAC_CODES = T.StructType([
    T.StructField("snapshot_day", _S), T.StructField("seq", T.IntegerType()),
    T.StructField("ref_id", _S), T.StructField("value", _S),
])

UN_SUBJECTS = T.StructType([
    T.StructField("snapshot_day", _S), T.StructField("record_tag", _S), T.StructField("dataid", _S),
    T.StructField("first_name", _S), T.StructField("second_name", _S), T.StructField("third_name", _S),
    T.StructField("fourth_name", _S), T.StructField("un_list_type", _S),
    T.StructField("reference_number", _S), T.StructField("listed_on", _S),
    T.StructField("list_type", T.ArrayType(_S)),
    T.StructField("nationality", T.ArrayType(T.ArrayType(_S))),
    T.StructField("aliases", T.ArrayType(_S)),
    T.StructField("birth", T.ArrayType(T.StructType([T.StructField("date", _S), T.StructField("year", _S)]))),
    T.StructField("documents", T.ArrayType(T.StructType([T.StructField("number", _S)]))),
])

FGN_COLUMNS = ["id", "departamento", "mpio", "codigo_dane_municipio", "titulo", "capitulo",
               "articulo", "anio_actuacion"]

# Records of the disciplinary register have this many fields; the canonical row reads those named, by position.
REGISTER_WIDTH = 28
REGISTER_FIELDS = {"id_fuente": 0, "tipo_proceso": 1, "num_doc": 5, "apellido_1": 6, "apellido_2": 7, "nombre_1": 8,
                   "nombre_2": 9, "sancion": 13, "instancia": 17, "fecha_acto": 19, "entidad": 21}

PARTY_COLUMNS = ["id_tercero", "tipo_sujeto", "nombres", "apellidos", "fecha_nacimiento", "nacionalidad",
                 "numero_documento", "tipo_documento", "pais_residencia", "coincidencia"]

BY_SOURCE_FIELDS = ["status", "transform_status", "records_out", "staging_records", "quality_issue_count",
                    "quality_error_count", "quality_warn_count", "avg_match_score", "match_rate",
                    "matches_count"]

RUN_REPORT = T.StructType([
    T.StructField("run_id", _S), T.StructField("env", _S), T.StructField("started_at", _S),
    T.StructField("finished_at", _S), T.StructField("status", _S),
    T.StructField("durations_sec", T.MapType(_S, T.DoubleType())),
    T.StructField("by_source", T.MapType(_S, T.StructType([T.StructField(f, _S) for f in BY_SOURCE_FIELDS]))),
    T.StructField("errors", T.MapType(_S, T.ArrayType(T.StructType([
        T.StructField("stage", _S), T.StructField("error", _S)])))),
    T.StructField("merge_stats", T.StructType([
        T.StructField("run_id", _S), T.StructField("seen", T.LongType()),
        T.StructField("seen_by_source", T.MapType(_S, T.LongType())),
        T.StructField("inserted", T.LongType()), T.StructField("updated", T.LongType()),
        T.StructField("missing_by_source", T.MapType(_S, T.LongType())),
    ])),
])
