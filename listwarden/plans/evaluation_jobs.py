"""Labelled-set and matcher-evaluation jobs over a folder of landed tables.

The master is the latest staged version of every record. Evaluation jobs screen
the ``parties`` table (whose ``coincidencia`` is the analysts' label) and
measure the matchers on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as EV
from ..operators import labelled as L
from ..operators import matcher_comparison as MC
from ..operators import screening as S
from ..session import saved
from ..sources.tables import read_table
from .screening_jobs import _inputs

MODELS = [S.LEVENSHTEIN, S.JARO_WINKLER, S.PHONETIC]


def _master(spark: SparkSession, folder: str) -> DataFrame:
    return S.current_list(read_table(spark, folder, "staged_rows"))


def sample_rows(spark: SparkSession, folder: str, n: int = L.DEFAULT_PER_CASE, seed: int = L.DEFAULT_SEED) -> DataFrame:
    """Reproducible samples of n master records for each case: any, with a document, with aliases."""
    m = _master(spark, folder)
    out = None
    for case in L.CASES:
        s = L.sample_records(m, case, n, seed).select("sample_case", "id_registro", "draw_rank")
        out = s if out is None else out.unionByName(s)
    return out


def positives_exact(spark: SparkSession, folder: str, n: int = L.DEFAULT_PER_CASE,
                    seed: int = L.DEFAULT_SEED) -> DataFrame:
    """Sampled records as unchanged positive parties."""
    p = L.positives(_master(spark, folder), "exact", n, seed)
    return p.select("id_registro", "tipo_sujeto", "nombres", "apellidos", "fecha_nacimiento", "nacionalidad",
                    "numero_documento", "tipo_documento", "pais_residencia", "coincidencia")


def positives_typo(spark: SparkSession, folder: str, n: int = L.DEFAULT_PER_CASE,
                   seed: int = L.DEFAULT_SEED) -> DataFrame:
    """Positive parties with one character edited in names or surnames."""
    p = L.positives(_master(spark, folder), "typo", n, seed)
    return p.select("id_registro", "tipo_sujeto", "nombres", "apellidos", "numero_documento", "coincidencia")


def positives_partial(spark: SparkSession, folder: str, n: int = L.DEFAULT_PER_CASE,
                      seed: int = L.DEFAULT_SEED) -> DataFrame:
    """Positive parties keeping only the first token of names and surnames."""
    p = L.positives(_master(spark, folder), "partial", n, seed)
    return p.select("id_registro", "nombres", "apellidos", "numero_documento", "coincidencia")


def positives_alias(spark: SparkSession, folder: str, n: int = L.DEFAULT_PER_CASE,
                    seed: int = L.DEFAULT_SEED) -> DataFrame:
    """Positive parties named by one of the record's aliases."""
    p = L.positives(_master(spark, folder), "alias", n, seed)
    return p.select("id_registro", "nombres", "apellidos", "coincidencia")


def positives_document(spark: SparkSession, folder: str, n: int = L.DEFAULT_PER_CASE,
                       seed: int = L.DEFAULT_SEED) -> DataFrame:
    """Positive parties with a document and names cut to first tokens."""
    p = L.positives(_master(spark, folder), "document", n, seed)
    return p.select("id_registro", "nombres", "apellidos", "numero_documento", "tipo_documento", "coincidencia")


def negatives(spark: SparkSession, folder: str, n: int = L.DEFAULT_NEGATIVES, seed: int = L.DEFAULT_SEED) -> DataFrame:
    """n invented parties, unique by type and name and absent from the master, label 0."""
    return L.negatives(_master(spark, folder), n, seed)


def build_labelled_set(spark: SparkSession, folder: str, n_negatives: int = L.DEFAULT_NEGATIVES,
                       per_case: int = L.DEFAULT_PER_CASE, seed: int = L.DEFAULT_SEED) -> DataFrame:
    """Negatives plus five kinds of positives with sequential ids T0000000 onward."""
    return L.labelled_set(_master(spark, folder), n_negatives, per_case, seed)


def labelled_set_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct parties, missing and placeholder documents per subject type and label."""
    return L.profile(read_table(spark, folder, "parties"))


def _winners(spark: SparkSession, folder: str, scorer: S.Scorer = S.LEVENSHTEIN) -> DataFrame:
    pk, lk = _inputs(spark, folder)
    return S.screen_winners(pk, lk, scorer)


def threshold_metrics(spark: SparkSession, folder: str, threshold: float = EV.DEFAULT_THRESHOLD) -> DataFrame:
    """Confusion counts and metrics of the default matcher at one threshold."""
    m = EV.sweep(_winners(spark, folder), [threshold])
    return m.select("threshold", *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
                    "accuracy", "precision", "recall", "f1", "positives", "predicted_positive")


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """The default matcher's metrics at every sweep threshold, from one screening pass."""
    return EV.sweep(_winners(spark, folder)).select(
        "threshold", "accuracy", "precision", "recall", "f1", "positives", "predicted_positive")


def evaluate_matchers(spark: SparkSession, folder: str) -> DataFrame:
    """Levenshtein, Jaro-Winkler and phonetic matchers at every sweep threshold, best recall, precision and F1 first."""
    pk, lk = _inputs(spark, folder)
    winners = S.multi_model_winners(pk, lk, MODELS)
    return EV.sweep(winners, group=["model"]).select(
        "model", "threshold", "accuracy", "precision", "recall", "f1", "positives", "predicted_positive").orderBy(
        F.desc("recall"), F.desc("precision"), F.desc("f1"), "model", "threshold")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """The three matchers' sweeps stacked and ranked by recall, precision and F1."""
    ranked = EV.rank_models(evaluate_matchers(spark, folder))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "model", "threshold", "recall", "precision", "f1")


def compare_matchers_with_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Every metric of the three matchers with its interval, and its lead over Levenshtein at the same threshold."""
    pk, lk = _inputs(spark, folder)
    return MC.metric_intervals(S.multi_model_winners(pk, lk, MODELS), [m.name for m in MODELS])


def best_match_per_matcher(spark: SparkSession, folder: str) -> DataFrame:
    """The list record that each of the three matchers picks for every party without a document hit."""
    pk = saved(S.party_keys(read_table(spark, folder, "parties")), "party-keys")
    return MC.best_matches(pk, saved(S.list_keys(_master(spark, folder)), "list-keys"), MODELS)


def calibrate_threshold_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Error rates and review volume of the default matcher for every (match, review) threshold pair."""
    return EV.calibrate(_winners(spark, folder))

