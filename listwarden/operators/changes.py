"""What changed in each listed subject from run to run, field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .listings import has_key
from .merge import latest_in_run, run_order, small_side

LIST_FIELDS = ("aliases", "nacionalidad")
COMPARED_FIELDS = ("tipo_sujeto", "nombres", "apellidos", "aliases", "fecha_nacimiento", "nacionalidad", "numero_documento",
                   "tipo_sancion", "fecha_sancion", "fecha_vencimiento", "activo")


def _as_list(field: str) -> Column:
    """A field's value as a list of texts: lists as they are, other values as one text, NULL as NULL."""
    value = F.col(field)
    return value if field in LIST_FIELDS else F.when(value.isNotNull(), F.array(value.cast("string")))


def subject_changes(staged: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per subject (``fuente``, ``origen_id``), run and field that differs from the subject's version before.

    The version before is that of the last earlier run that staged the subject,
    however many runs lie between. Rows without ``origen_id`` are left out; of
    several rows in a run the one loaded last counts. A subject has one version
    per run, so no window grows with the rows of a run.
    """
    rows = latest_in_run(staged.where(has_key()), ["fuente", "origen_id"])
    versions = rows.join(small_side(run_order(staged, reports)), "run_id").select(
        "fuente", "origen_id", "run_id", "run_rank", "started_at", F.struct(*[_as_list(f).alias(f) for f in COMPARED_FIELDS]).alias("new"))
    before = F.lag("new").over(Window.partitionBy("fuente", "origen_id").orderBy("run_rank"))
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col("old")[f].alias("old_value"), F.col("new")[f].alias("new_value"))
                      for f in COMPARED_FIELDS])
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return (versions.withColumn("old", before).where("old IS NOT NULL")
            .select("fuente", "origen_id", "run_id", F.explode(changed).alias("c"), F.col("started_at").alias("changed_at"))
            .select("fuente", "origen_id", "run_id", "c.*", "changed_at"))
