"""Screening jobs over a folder of landed tables (``parties`` and ``staged_rows``).

Each job takes ``(spark, folder)`` and returns a lazy DataFrame. The list is the
latest staged version of every record; parties are deduplicated on
``id_tercero`` keeping their first row in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dated_screening as D
from ..operators import merge as M
from ..operators import screening as S
from ..operators import word_screening as W
from ..operators.listings import latest_snapshots, rows_in_force
from ..operators.stored import KeyedTable
from ..operators.vector_neighbours import nearest_same_label
from ..session import materialize, new_work_path, saved
from ..sources.tables import read_ordered, read_table
from . import ingestion_jobs as I


def _party_keys(spark: SparkSession, folder: str, fold: bool = False) -> DataFrame:
    """Stored keys of every distinct party."""
    return saved(S.party_keys(S.distinct_parties(read_ordered(spark, folder, "parties")), fold), "party-keys")


def _list_keys(records: DataFrame, fold: bool = False) -> DataFrame:
    """Stored keys of the current version of every list record."""
    return saved(S.list_keys(S.current_list(records), fold), "list-keys")


def _inputs(spark: SparkSession, folder: str, fold: bool = False) -> tuple[DataFrame, DataFrame]:
    return _party_keys(spark, folder, fold), _list_keys(read_table(spark, folder, "staged_rows"), fold)


def screen_parties(spark: SparkSession, folder: str) -> DataFrame:
    """One classified report row per distinct party (document, then blocked Levenshtein)."""
    pk, lk = _inputs(spark, folder)
    return S.screening_report(S.screen_winners(pk, lk)).select(*S.REPORT_COLUMNS)


def screen_with_alias_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Screening where aliases are block keys too, so an alias with another prefix is found."""
    pk, lk = _inputs(spark, folder)
    rep = S.screening_report(S.screen_winners(pk, lk, block_on_aliases=True))
    return rep.select("id_tercero", "id_registro", "fuente", "tipo_match", "score_similitud",
                      "requiere_revision")


def screen_with_folded_accents(spark: SparkSession, folder: str) -> DataFrame:
    """Screening with accents folded (NFKD, marks dropped) on both sides before key building."""
    pk, lk = _inputs(spark, folder, fold=True)
    rep = S.screening_report(S.screen_winners(pk, lk, fold=True))
    return rep.select("id_tercero", "id_registro", "fuente", "tipo_match", "score_similitud",
                      "requiere_revision")


def match_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Screening keys of every party row (repeats kept)."""
    parties = read_table(spark, folder, "parties")
    return S.party_keys(parties).select("id_tercero", "nombre_full", "doc_norm",
                                        F.col("nombre_tercero").alias("display"))


def match_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Document hits of every distinct party: the smallest list id with the same document key."""
    pk, lk = _inputs(spark, folder)
    return S.document_hits(pk, lk).select("id_tercero", "id_registro", "fuente", "score")


def block_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate (party, record) pairs of the prefix blocks."""
    pk, lk = _inputs(spark, folder)
    return S.block_candidates(pk, lk, S.document_hits(pk, lk))


def capped_block_report(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks with over 5,000 list records: how many a screen capped there would miss, and the parties affected."""
    pk, lk = _inputs(spark, folder)
    parties_b = S.unmatched_parties(pk, S.document_hits(pk, lk))
    return S.capped_block_report(S.record_blocks(lk), parties_b)


def expand_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Matchable names of every current list record."""
    lk = S.list_keys(S.current_list(read_table(spark, folder, "staged_rows")))
    return S.name_variants(lk)


def _pair_scores(spark: SparkSession, folder: str, scorer: S.Scorer) -> DataFrame:
    pk, lk = _inputs(spark, folder)
    scores = S.scored_variants(pk, lk, S.document_hits(pk, lk), scorer)
    return scores.select("id_tercero", "id_registro", "pos", "score")


def score_levenshtein(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised Levenshtein similarity of every blocked party-variant pair."""
    return _pair_scores(spark, folder, S.LEVENSHTEIN)


def score_jaro_winkler(spark: SparkSession, folder: str) -> DataFrame:
    """Jaro-Winkler similarity of every blocked party-variant pair."""
    return _pair_scores(spark, folder, S.JARO_WINKLER)


def score_phonetic(spark: SparkSession, folder: str) -> DataFrame:
    """Double Metaphone agreement of every blocked party-variant pair."""
    return _pair_scores(spark, folder, S.PHONETIC)


def classify_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match type of each party's winner."""
    return screen_parties(spark, folder).select("id_tercero", "tipo_match",
                                                F.col("score_similitud").alias("score"))


def review_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Review flag of each party's winner (no document hit and 0.50 <= score < 0.65)."""
    return screen_parties(spark, folder).select("id_tercero", F.col("score_similitud").alias("score"),
                                                "requiere_revision")


def screening_report(spark: SparkSession, folder: str) -> DataFrame:
    """The top 20 matched report rows, review cases first, then by score."""
    return S.top_report(screen_parties(spark, folder), 20)


def public_screening_export(spark: SparkSession, folder: str) -> DataFrame:
    """Matched parties with list source and match type only: no scores, list ids or names."""
    rep = screen_parties(spark, folder)
    return (rep.filter(F.col("tipo_match") != S.NO_MATCH)
               .select("id_tercero", "fuente", "tipo_match", "requiere_revision"))



def scan_party_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every party row as all-text columns, NULL turned into '' (no trimming or case change)."""
    return S.party_strings(read_table(spark, folder, "parties"))


def parties_csv_sink(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write parties as headed UTF-8 CSV in the fixed column order, then read the files back."""
    target = path or new_work_path(spark, "parties-csv")
    S.write_parties_csv(read_table(spark, folder, "parties"), target)
    back = S.read_parties_csv(spark, target)
    return back.select("id_tercero", "nombres", "apellidos", "numero_documento", "coincidencia")


def score_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine similarity of every name vector to the mean vector of its label."""
    return S.centroid_scores(read_table(spark, folder, "embeddings"))


def nearest_name_vectors(spark: SparkSession, folder: str, exact: bool = False) -> DataFrame:
    """The most similar other vector with the same label for every name vector."""
    return nearest_same_label(read_table(spark, folder, "embeddings"), exact)


def _list_before_last_run(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(list before the latest staged run, the records it inserted or changed, all staged rows)."""
    staged = read_table(spark, folder, "staged_rows")
    runs = saved(M.run_order(staged, read_table(spark, folder, "run_reports")), "staged-runs")
    before = M.staged_up_to_previous_run(staged, runs)
    delta_ids = M.changed_in_last_run(staged, runs)
    return before, delta_ids, staged


def rescreen_changed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parties whose winner changes once the latest run's new or changed records are screened.

    Parties are screened only against the records the latest staged run inserted
    or changed; each party's previous winner (against the list before that run)
    is then compared with the delta winner, and the better one is kept.
    """
    before_rows, delta_ids, staged = _list_before_last_run(spark, folder)
    pk = _party_keys(spark, folder)
    delta = _list_keys(staged).join(delta_ids, "id_registro", "left_semi")
    previous = S.screen_winners(pk, _list_keys(before_rows))
    rescreened = S.screen_winners(pk, saved(delta, "changed-records"))
    return S.winner_changes(previous, rescreened)


def listing_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """LISTED, CLEARED and CHANGED events between screenings before and after the latest staged run."""
    before_rows, _, staged = _list_before_last_run(spark, folder)
    pk = _party_keys(spark, folder)
    a = S.screening_report(S.screen_winners(pk, _list_keys(before_rows)))
    b = S.screening_report(S.screen_winners(pk, _list_keys(staged)))
    return S.change_events(a, b)


def screen_parties_by_token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Screening against all records that share any name word with a party, whatever the order of the words."""
    pk = saved(S.party_keys(read_table(spark, folder, "parties")), "party-keys")
    return W.screen_by_words(pk, _list_keys(read_table(spark, folder, "staged_rows")))


def rescreen_new_parties(spark: SparkSession, folder: str, earlier: DataFrame | None = None) -> DataFrame:
    """The screening report with only the parties loaded or edited since the latest staged run screened again.

    ``earlier`` is the stored report of the previous call. Without one, the parties
    are first screened against the list before the latest run and that report is
    stored. The updated report is stored too and read back.
    """
    staged, reports = read_table(spark, folder, "staged_rows"), read_table(spark, folder, "run_reports")
    runs = saved(M.run_order(staged, reports), "staged-runs")
    pk = saved(S.party_keys(read_table(spark, folder, "parties")), "party-keys")
    if earlier is None:
        before = _list_keys(M.staged_up_to_previous_run(staged, runs))
        earlier = materialize(W.screen_by_words(pk, before), new_work_path(spark, "screening-report"))
    last = runs.agg(F.max("started_at").alias("last_start"))
    changed = (read_table(spark, folder, "party_changes").join(F.broadcast(last), F.col("changed_at") >= F.col("last_start"))
               .select("id_tercero"))
    updated = W.rescreen_changed_parties(pk, changed, earlier.drop("rescreened"), _list_keys(staged))
    return materialize(updated, new_work_path(spark, "screening-report"))


def _dated_lists(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Keys of all list editions, the staged runs and the editions in force after each; the last two are small and stored."""
    staged = read_table(spark, folder, "staged_rows")
    runs = materialize(D.staged_runs(staged, read_table(spark, folder, "run_reports")), new_work_path(spark, "staged-runs"))
    return D.edition_keys(staged, runs), runs, materialize(D.editions_in_force(staged, runs), new_work_path(spark, "editions"))


def screen_parties_as_of_change(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each party was listed when it was last loaded or edited, by the lists as they stood then."""
    pk = S.party_keys(read_table(spark, folder, "parties"))
    return D.screen_as_of_change(pk, read_table(spark, folder, "party_changes"), *_dated_lists(spark, folder))


def match_metrics_by_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Matches per run and source, stored in ``root`` (a new table if not given).

    Runs with stored metrics keep them, unless a new run started before them and so changed
    their lists. A second call over the same runs screens nothing and adds nothing.
    """
    table = KeyedTable(spark, root or new_work_path(spark, "match-metrics"), ["run_id", "fuente"])
    lk, runs, in_force = _dated_lists(spark, folder)
    known = table.read()
    if known is not None:
        first = runs.join(known, "run_id", "left_anti").agg(F.min("run_rank")).first()[0]
        if first is None:
            return known
        in_force = in_force.where(F.col("run_rank") >= first)
    return table.upsert(D.match_metrics(S.party_keys(read_table(spark, folder, "parties")), lk, runs, in_force))


def screen_parties_from_raw_lists(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Every party against all six lists as last published, from the raw inputs to the report.

    A source's latest snapshot with any row counts, so that an empty or broken download
    leaves the one before in force. ``report`` (by default a new folder among the
    intermediate tables) gets the snapshot day used per source and its rows.
    """
    days = read_table(spark, folder, "siri_archives").select("archive_id", "snapshot_day").distinct()
    sources = [I.ingest_ofac_snapshot(spark, folder), I.ingest_un_snapshot(spark, folder), I.ingest_fgn_snapshot(spark, folder),
               I.ingest_eu_snapshot(spark, folder), I.ingest_siri_archives(spark, folder).join(days, "archive_id"),
               I.ingest_debarred_firms(spark, folder).withColumn("snapshot_day", F.lit(None).cast("string"))]
    columns = ["snapshot_day", "fuente", "origen_id", "nombres", "apellidos", "aliases", "numero_documento", "hash_contenido"]
    path = new_work_path(spark, "raw-list-rows")
    for rows in sources:
        rows.select(*columns).write.mode("append").parquet(path)
    rows = spark.read.parquet(path)
    latest = materialize(latest_snapshots(rows), report or new_work_path(spark, "snapshots-used"))
    pk = saved(S.party_keys(read_table(spark, folder, "parties")), "party-keys")
    return W.screen_by_source_record(pk, rows_in_force(rows, latest))
