"""Party screening against the master watchlist.

A party is screened in two steps:

1. **Document hit.** Equal non-empty normalised documents win outright with
   score 1.0; among several list records the smallest ``id_registro`` wins.
2. **Blocked fuzzy name and alias.** Parties without a document hit are paired
   with list records whose primary name key shares the first three characters
   (the block). Each candidate offers its primary name and each non-blank alias; the best
   score wins, ties going to the smaller ``id_registro``, then primary before
   alias, then the earlier alias.

Scale notes. A party's fuzzy winner depends only on its name key, so the
screen scores distinct party name keys against the distinct name keys of each
block (one representative variant per key) and joins winners back to parties
by name key; parties sharing a name are scored once. Party name prefixes are
skewed (one block may hold a large share of all parties). The block join is
therefore tiled: each block is cut into a grid of party salts by list salts so
that every tile holds about ``pairs_per_task`` pairs (the per-block count table
has at most 37^3 rows, since keys hold only A-Z, 0-9 and space, so it is
broadcast). Party rows are copied once per list salt and list rows once per
party salt, which grows with the square root of a block's pairs. Matrix scorers
reduce each tile to one winner per party name, and those to one per name key,
so only winners cross the final shuffle. No pair is dropped and no party is
sampled.

What several steps read (document hits, distinct names, winners) is stored once in the
work folder. Callers do the same with the party and list keys that they pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.similarity import (best_jaro_winkler, best_levenshtein, cosine_score, jaro_winkler_score, levenshtein_score,
                                    metaphone_code, phonetic_score_from_codes)
from ..functions.text import display_name, fold_accents, match_key, py_strip
from ..schemas import PARTY_COLUMNS
from ..session import saved
from ..sources.tables import first_per_key, latest_per_key, ROW_ORDER

LARGE_BLOCK = 5000
DEFAULT_LOW = 0.50
DEFAULT_HIGH = 0.65
EXACT_NAME = 0.9999
PAIRS_PER_TASK = 250_000
# Finding the best names of a tile scores few of its pairs, so its tiles are larger. The more
# list names a party name meets at once, the fewer it is scored with, so these tiles are also long.
PAIRS_PER_TILE = 16_000_000
LONG_TILE = 4.0
BLOCK_LEN = 3

# Match types, in the order the classification rules are tried.
EXACTO_DOCUMENTO = "EXACTO_DOCUMENTO"
EXACTO_NOMBRE = "EXACTO_NOMBRE"
ALIAS = "ALIAS"
FUZZY_NOMBRE = "FUZZY_NOMBRE"
NO_MATCH = "NO_MATCH"

REPORT_COLUMNS = ["id_tercero", "id_registro", "fuente", "tipo_match", "score_similitud",
                  "nombre_tercero", "nombre_lista", "requiere_revision"]


@dataclass(frozen=True)
class Scorer:
    """A name matcher: an optional per-name feature and a pair score over features.

    ``feature`` runs once per party and once per list variant, before the join,
    so expensive encodings (a phonetic code) are never recomputed per pair.
    ``best``, when given, finds for each of many party names the first of many
    list names with the highest score, and that score (as ``score`` gives it);
    screening then takes whole block units in a task instead of materialising pairs.
    """
    name: str
    score: Callable[[Column, Column], Column]
    feature: Callable[[Column], Column] | None = None
    best: Callable[[list[str], list[str]], tuple[np.ndarray, np.ndarray]] | None = None


LEVENSHTEIN = Scorer("levenshtein", levenshtein_score, best=best_levenshtein)
JARO_WINKLER = Scorer("jaro_winkler", jaro_winkler_score, best=best_jaro_winkler)
PHONETIC = Scorer("phonetic", phonetic_score_from_codes, metaphone_code)
SCORERS = {s.name: s for s in (LEVENSHTEIN, JARO_WINKLER, PHONETIC)}


def _key(c: Column, fold: bool) -> Column:
    return match_key(fold_accents(c) if fold else c)


def _full_key(nombres: Column, apellidos: Column, fold: bool) -> Column:
    joined = F.concat(F.coalesce(nombres, F.lit("")), F.lit(" "), F.coalesce(apellidos, F.lit("")))
    return _key(joined, fold)


def block_of(key: Column) -> Column:
    """Block key: the first three characters of a name key (all of it if shorter)."""
    return F.substring(key, 1, BLOCK_LEN)


def current_list(staged: DataFrame) -> DataFrame:
    """The list to screen against: latest staged version of each ``id_registro``."""
    cols = ["id_registro", "fuente", "tipo_sujeto", "nombres", "apellidos", "aliases",
            "numero_documento", "fecha_nacimiento", "nacionalidad", "load_seq"]
    return latest_per_key(staged.select(*cols), ["id_registro"])


def distinct_parties(parties: DataFrame) -> DataFrame:
    """One row per ``id_tercero``: its first row in file order (needs ``_row_order``)."""
    if ROW_ORDER in parties.columns:
        return first_per_key(parties, ["id_tercero"], [F.col(ROW_ORDER)]).drop(ROW_ORDER)
    return first_per_key(parties, ["id_tercero"], [F.col("id_tercero")])


def party_keys(parties: DataFrame, fold: bool = False) -> DataFrame:
    """Screening keys of parties: ``nombre_full``, ``doc_norm`` and the display name."""
    extra = [c for c in ("coincidencia",) if c in parties.columns]
    return parties.select(
        "id_tercero",
        _full_key(F.col("nombres"), F.col("apellidos"), fold).alias("nombre_full"),
        _key(F.col("numero_documento"), fold).alias("doc_norm"),
        display_name(F.col("nombres"), F.col("apellidos")).alias("nombre_tercero"),
        *extra)


def list_keys(records: DataFrame, fold: bool = False) -> DataFrame:
    """Screening keys of list records: primary name key, document key, display name, aliases."""
    return records.select(
        "id_registro", "fuente",
        _full_key(F.col("nombres"), F.col("apellidos"), fold).alias("name_key"),
        _key(F.col("numero_documento"), fold).alias("doc_norm"),
        display_name(F.col("nombres"), F.col("apellidos")).alias("nombre_lista"),
        F.coalesce(F.col("aliases"), F.array().cast("array<string>")).alias("aliases"))


def name_variants(lk: DataFrame, fold: bool = False) -> DataFrame:
    """Matchable names of each record: pos 0 the primary key, pos 1.. each non-blank alias.

    ``pos`` counts the aliases array from 1, so skipped blank aliases leave gaps.
    ``raw`` is the display text reported when the variant wins.
    """
    alias = F.posexplode_outer(F.col("aliases"))
    aliases = (lk.select("id_registro", alias.alias("p", "a"))
                 .filter(F.col("a").isNotNull())
                 .select("id_registro", (F.col("p") + 1).alias("pos"),
                         _key(F.col("a"), fold).alias("name_key"), py_strip(F.col("a")).alias("raw"))
                 .filter(F.col("name_key") != ""))
    primary = lk.select("id_registro", F.lit(0).alias("pos"), "name_key", F.col("nombre_lista").alias("raw"))
    return (primary.unionByName(aliases)
                   .withColumn("is_alias", F.col("pos") > 0)
                   .select("id_registro", "pos", "is_alias", "name_key", "raw"))


def join_spread(rows: DataFrame, table: DataFrame, key: str, spread_by: str, rows_per_task: int = 100_000) -> DataFrame:
    """Inner join of ``rows`` to ``table`` (one row per ``key``), with the rows of frequent keys dealt over tasks.

    Keys with more than ``rows_per_task`` rows are counted first. They are fewer
    than the number of such task loads, so their table is broadcast. Their rows
    get a part number by a hash of ``spread_by``, and ``table`` a copy per part.
    """
    sizes = rows.groupBy(key).count().filter(F.col("count") > rows_per_task)
    parts = F.broadcast(sizes.select(key, F.ceil(F.col("count") / F.lit(rows_per_task)).cast("int").alias("_parts")))
    n = F.coalesce(F.col("_parts"), F.lit(1))
    dealt = rows.join(parts, key, "left").withColumn("_part", F.pmod(F.xxhash64(spread_by), n).cast("int"))
    copied = table.join(parts, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), n - 1)))
    return dealt.drop("_parts").join(copied.drop("_parts"), [key, "_part"]).drop("_part")


def document_hits(pk: DataFrame, lk: DataFrame) -> DataFrame:
    """Per party with a non-empty document key equal to a list record's: smallest id_registro wins.

    The list is first reduced to one row per document key (partial aggregation),
    so the join is many-to-one; the parties of a document that very many share
    (the placeholder ``0``) are spread over tasks.
    """
    by_doc = (lk.filter(F.col("doc_norm") != "")
                .groupBy("doc_norm")
                .agg(F.min(F.struct("id_registro", "fuente", "nombre_lista")).alias("w"))
                .select("doc_norm", "w.id_registro", "w.fuente", "w.nombre_lista"))
    with_doc = pk.filter(F.col("doc_norm") != "").select("id_tercero", "doc_norm")
    return (join_spread(with_doc, by_doc, "doc_norm", "id_tercero")
              .select("id_tercero", "id_registro", "fuente", "nombre_lista",
                      F.lit(1.0).alias("score")))


def record_blocks(lk: DataFrame, variants: DataFrame | None = None) -> DataFrame:
    """(id_registro, block) pairs: the primary key's block, or every variant's block when given."""
    if variants is None:
        return lk.select("id_registro", block_of(F.col("name_key")).alias("block"))
    return (variants.filter(F.col("name_key") != "")
                    .select("id_registro", block_of(F.col("name_key")).alias("block"))
                    .distinct())


def cap_blocks(blocks: DataFrame, cap: int | None = None) -> DataFrame:
    """All records of each block, or its first ``cap`` by id_registro where a caller asks for a limit."""
    if cap is None:
        return blocks
    w = Window.partitionBy("block").orderBy("id_registro")
    return (blocks.withColumn("_rank", F.row_number().over(w))
                  .filter(F.col("_rank") <= cap).drop("_rank"))


def capped_block_report(blocks: DataFrame, parties_by_block: DataFrame,
                        cap: int = LARGE_BLOCK) -> DataFrame:
    """Blocks with over ``cap`` list records: all records, those that a screen capped there would miss, and parties."""
    sizes = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("n_records"))
    party_n = parties_by_block.groupBy("block").agg(F.countDistinct("id_tercero").alias("n_parties"))
    return (sizes.filter(F.col("n_records") > cap)
                 .join(party_n, "block", "left")
                 .select("block", "n_records", (F.col("n_records") - cap).alias("n_dropped"),
                         F.coalesce(F.col("n_parties"), F.lit(0)).cast("bigint").alias("n_parties")))


def unmatched_parties(pk: DataFrame, doc_hits: DataFrame) -> DataFrame:
    """Parties without a document hit and with a non-empty name key, with their block."""
    return (pk.filter(F.col("nombre_full") != "")
              .join(doc_hits.select("id_tercero"), "id_tercero", "left_anti")
              .withColumn("block", block_of(F.col("nombre_full"))))


TILE_KEYS = ["block", "_ps", "_ls"]


def salted_units(parties_b: DataFrame, list_b: DataFrame, pairs_per_task: int = PAIRS_PER_TASK,
                 party_col: str = "id_tercero", few_blocks: bool = True, stretch: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Both sides of the block join cut into tiles, partitioned on (block, _ps, _ls).

    ``parties_b`` and ``list_b`` both carry ``block``. A block is cut into a grid
    of ``ceil(parties / side)`` party salts by ``ceil(list rows / side)`` list
    salts, ``side = sqrt(pairs_per_task)`` (with ``stretch``, a tile holds up to that
    many times more list rows and fewer parties): a party row picks its party salt by
    a hash of ``party_col`` and is copied to every list salt of its block; a list
    row picks its list salt by a hash of the whole row and is copied to every
    party salt. Each (party salt, list salt) tile then yields about
    ``pairs_per_task`` pairs however skewed the block is, every pair falls in
    exactly one tile, and copies grow with the square root of a block's pairs
    rather than with its list size squared. With prefix blocks the count table is
    bounded by the key alphabet (37^3 rows) and is broadcast; without
    ``few_blocks`` its measured size decides how it is joined.

    Both sides are hash-repartitioned on the tile into an explicit count: the
    session's shuffle partitions, and at least four per core so that tiles that
    hash together even out over the cores. The inputs are small in bytes while
    the join output is large, so a size-based coalescing of these shuffles would
    put the whole pair stream into very few tasks; an explicit partition count
    keeps it spread.
    """
    session = parties_b.sparkSession
    n_parts = max(int(session.conf.get("spark.sql.shuffle.partitions")),
                  4 * session.sparkContext.defaultParallelism)
    square = float(max(1, int(math.sqrt(pairs_per_task))))
    side = square * stretch
    p_n = parties_b.groupBy("block").agg(F.count(F.lit(1)).alias("_p"))
    l_n = list_b.groupBy("block").agg(F.count(F.lit(1)).alias("_l"))
    grid = p_n.join(l_n, "block").select(
        "block", F.ceil(F.col("_p") * F.greatest(F.least("_l", F.lit(side)) / F.lit(square * square), F.lit(1 / side))).cast("int").alias("_np"),
        F.ceil(F.col("_l") / F.lit(side)).cast("int").alias("_nl"))
    grid = F.broadcast(grid) if few_blocks else grid
    p = (parties_b.join(grid, "block")
                  .withColumn("_ps", F.pmod(F.xxhash64(party_col), F.col("_np")).cast("int"))
                  .withColumn("_ls", F.explode(F.sequence(F.lit(0), F.col("_nl") - 1)))
                  .drop("_np", "_nl")
                  .repartition(n_parts, *TILE_KEYS))
    row_hash = F.xxhash64(*[F.col(c) for c in list_b.columns])
    lst = (list_b.join(grid, "block")
                 .withColumn("_ls", F.pmod(row_hash, F.col("_nl")).cast("int"))
                 .withColumn("_ps", F.explode(F.sequence(F.lit(0), F.col("_np") - 1)))
                 .drop("_np", "_nl")
                 .repartition(n_parts, *TILE_KEYS))
    return p, lst


def salted_pairs(parties_b: DataFrame, list_b: DataFrame, pairs_per_task: int = PAIRS_PER_TASK,
                 party_col: str = "id_tercero") -> DataFrame:
    """Equi-join parties and list rows on block, heavy blocks cut into tiles (see ``salted_units``)."""
    p, lst = salted_units(parties_b, list_b, pairs_per_task, party_col)
    return p.join(lst, TILE_KEYS).drop("_ps", "_ls")


def block_candidates(pk: DataFrame, lk: DataFrame, doc_hits: DataFrame, cap: int | None = None,
                     block_on_aliases: bool = False, fold: bool = False,
                     pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """(id_tercero, id_registro, block) for every party without a document hit and its block."""
    variants = name_variants(lk, fold) if block_on_aliases else None
    capped = cap_blocks(record_blocks(lk, variants), cap)
    parties_b = unmatched_parties(pk, doc_hits).select("id_tercero", "block")
    return salted_pairs(parties_b, capped, pairs_per_task).select("id_tercero", "id_registro", "block")


def scored_variants(pk: DataFrame, lk: DataFrame, doc_hits: DataFrame, scorer: Scorer = LEVENSHTEIN,
                    cap: int | None = None, block_on_aliases: bool = False, fold: bool = False,
                    pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Score of every (party, candidate record, variant) pair.

    Variants are expanded on the list side before the join, and any
    per-name feature is computed there once per name, never per pair.
    """
    variants = name_variants(lk, fold)
    capped = cap_blocks(record_blocks(lk, variants if block_on_aliases else None), cap)
    list_b = capped.join(variants, "id_registro").join(lk.select("id_registro", "fuente"), "id_registro")
    parties_b = unmatched_parties(pk, doc_hits).select("id_tercero", "nombre_full", "block")
    if scorer.feature is not None:
        list_b = list_b.withColumn("_feat", scorer.feature(F.col("name_key")))
        parties_b = parties_b.withColumn("_pfeat", scorer.feature(F.col("nombre_full")))
        a, b = F.col("_pfeat"), F.col("_feat")
    else:
        a, b = F.col("nombre_full"), F.col("name_key")
    pairs = salted_pairs(parties_b, list_b, pairs_per_task)
    if block_on_aliases:
        # A record reaches a party once per shared block; score each variant once.
        pairs = pairs.dropDuplicates(["id_tercero", "id_registro", "pos"])
    return pairs.select("id_tercero", "id_registro", "fuente", "pos", "is_alias", "raw",
                        scorer.score(a, b).alias("score"))


def best_per_party(scores: DataFrame) -> DataFrame:
    """Winner per party: highest score, then smaller id_registro, then lower variant position."""
    order = F.struct((-F.col("score")).alias("neg"), "id_registro", "pos", "fuente", "is_alias", "raw")
    return (scores.groupBy("id_tercero").agg(F.min(order).alias("w"))
                  .select("id_tercero", "w.id_registro", "w.fuente", (-F.col("w.neg")).alias("score"),
                          "w.is_alias", F.col("w.raw").alias("nombre_lista")))


def block_name_keys(lk: DataFrame, cap: int | None = None, block_on_aliases: bool = False,
                    fold: bool = False) -> DataFrame:
    """Distinct matchable names per block, each with the variant that represents it.

    Columns: block, name_key, id_registro, pos, fuente, is_alias, raw. Variants
    of one block that share a name key score alike against any party, so only
    the one a tie would pick (smallest id_registro, then position) is kept. The
    reduction is a partial aggregation, so duplicates collapse before the shuffle.
    """
    variants = name_variants(lk, fold)
    capped = cap_blocks(record_blocks(lk, variants if block_on_aliases else None), cap)
    rows = (capped.join(variants, "id_registro")
                  .join(lk.select("id_registro", "fuente"), "id_registro")
                  .filter(F.col("name_key") != ""))
    rep = F.min(F.struct("id_registro", "pos", "fuente", "is_alias", "raw")).alias("r")
    return (rows.groupBy("block", "name_key").agg(rep)
                .select("block", "name_key", "r.id_registro", "r.pos", "r.fuente", "r.is_alias", "r.raw"))


def party_name_keys(pk: DataFrame, doc_hits: DataFrame) -> DataFrame:
    """Distinct (block, nombre_full) of the parties that go to fuzzy matching."""
    return unmatched_parties(pk, doc_hits).select("block", "nombre_full").distinct()


def scored_name_keys(party_names: DataFrame, list_names: DataFrame, scorers: list[Scorer],
                     pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Every (party name key, list name key) pair of a block, scored by each of ``scorers``.

    Columns: nombre_full, id_registro, pos, fuente, is_alias, raw and
    ``score_<name>`` per scorer. Per-name features are computed once per
    distinct name on either side, never per pair.
    """
    p, v, scores = party_names, list_names, []
    for s in scorers:
        if s.feature is not None:
            v = v.withColumn(f"_f_{s.name}", s.feature(F.col("name_key")))
            p = p.withColumn(f"_p_{s.name}", s.feature(F.col("nombre_full")))
            scores.append(s.score(F.col(f"_p_{s.name}"), F.col(f"_f_{s.name}")).alias(f"score_{s.name}"))
        else:
            scores.append(s.score(F.col("nombre_full"), F.col("name_key")).alias(f"score_{s.name}"))
    pairs = salted_pairs(p, v, pairs_per_task, party_col="nombre_full")
    return pairs.select("nombre_full", "id_registro", "pos", "fuente", "is_alias", "raw", *scores)


def _winner_struct(score: Column) -> Column:
    return F.struct((-score).alias("neg"), "id_registro", "pos", "fuente", "is_alias", "raw")


def _winner_fields(w: Column, doc_hit: bool = False) -> list[Column]:
    return [w.getField("id_registro").alias("id_registro"), w.getField("fuente").alias("fuente"),
            (-w.getField("neg")).alias("score"), w.getField("is_alias").alias("is_alias"),
            F.lit(doc_hit).alias("doc_hit"), w.getField("raw").alias("nombre_lista")]


_WINNER_SCHEMA = ("nombre_full string, id_registro string, pos int, fuente string, is_alias boolean, "
                  "raw string, score double")


def _unit_winners(find: Callable[[list[str], list[str]], tuple[np.ndarray, np.ndarray]]):
    """applyInPandas function: best list name per party name of one tile.

    List names are sorted by (id_registro, pos) so that the first of the highest
    scores is the tie-break winner.
    """
    def best(parties: pd.DataFrame, names: pd.DataFrame) -> pd.DataFrame:
        if parties.empty or names.empty:
            text = np.array([], dtype=object)
            return pd.DataFrame({"nombre_full": text, "id_registro": text, "pos": np.array([], dtype=np.int32),
                                 "fuente": text, "is_alias": np.array([], dtype=bool), "raw": text,
                                 "score": np.array([], dtype=np.float64)})
        names = names.sort_values(["id_registro", "pos"], kind="stable").reset_index(drop=True)
        keys = parties["nombre_full"].tolist()
        at, score = find(keys, names["name_key"].tolist())

        def pick(col: str, dtype=object) -> np.ndarray:
            return names[col].to_numpy(dtype=dtype)[at]

        return pd.DataFrame({"nombre_full": np.asarray(keys, dtype=object), "id_registro": pick("id_registro"),
                             "pos": pick("pos", np.int32), "fuente": pick("fuente"),
                             "is_alias": pick("is_alias", bool), "raw": pick("raw"),
                             "score": score})
    return best


def matrix_key_winners(party_names: DataFrame, list_names: DataFrame, scorer: Scorer,
                       pairs_per_task: int = PAIRS_PER_TILE, few_blocks: bool = True) -> DataFrame:
    """Winner per party name key for a matrix scorer, tile by tile, without materialising pairs.

    The tiles of ``salted_units`` are co-grouped; each tile returns only the best
    list name of each party name. Pairs whose shared letters rule out a better
    score are never scored. A party name meets its block's list salts
    in separate tiles, so the tile winners are reduced once more per party name
    (highest score, then smaller id_registro, then position), one small row per
    tile. Columns as ``_WINNER_SCHEMA``.
    """
    p, v = salted_units(party_names, list_names, pairs_per_task, "nombre_full", few_blocks, LONG_TILE)
    per_tile = (p.groupBy(*TILE_KEYS).cogroup(v.groupBy(*TILE_KEYS))
                 .applyInPandas(_unit_winners(scorer.best), _WINNER_SCHEMA))
    return (per_tile.groupBy("nombre_full").agg(F.min(_winner_struct(F.col("score"))).alias("w"))
                    .select("nombre_full", "w.id_registro", "w.pos", "w.fuente", "w.is_alias", "w.raw",
                            (-F.col("w.neg")).alias("score")))


def _unit_winners_by_model(models: list[tuple[str, Callable[[list[str], list[str]], tuple[np.ndarray, np.ndarray]]]]):
    """applyInPandas function: ``_unit_winners`` of one tile for several matrix scorers, with a model column."""
    per_model = [(name, _unit_winners(find)) for name, find in models]

    def best(parties: pd.DataFrame, names: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([fn(parties, names).assign(model=name) for name, fn in per_model], ignore_index=True)
    return best


def matrix_key_winners_by_model(party_names: DataFrame, list_names: DataFrame, scorers: list[Scorer],
                                pairs_per_task: int = PAIRS_PER_TILE) -> DataFrame:
    """``matrix_key_winners`` for several matrix scorers from one tile shuffle and one Python pass.

    Each tile is scored by every matcher in the same task; one aggregation per
    party name keeps each matcher's winner. Columns: nombre_full, then a
    ``w_<name>`` winner struct per scorer.
    """
    p, v = salted_units(party_names, list_names, pairs_per_task, party_col="nombre_full", stretch=LONG_TILE)
    per_tile = (p.groupBy(*TILE_KEYS).cogroup(v.groupBy(*TILE_KEYS))
                 .applyInPandas(_unit_winners_by_model([(s.name, s.best) for s in scorers]),
                                _WINNER_SCHEMA + ", model string"))
    return per_tile.groupBy("nombre_full").agg(*[
        F.min(F.when(F.col("model") == s.name, _winner_struct(F.col("score")))).alias(f"w_{s.name}")
        for s in scorers])


def phonetic_key_winners(party_names: DataFrame, list_names: DataFrame) -> DataFrame:
    """Phonetic winner per party name key by equi-join, with no pair enumeration.

    The phonetic score is 1 for equal non-empty codes, else 0. So a party name
    whose code occurs among its block's names wins the smallest (id_registro,
    pos) of those with score 1; any other party name with candidates wins the
    block's smallest (id_registro, pos) with score 0.
    """
    rep = F.min(F.struct("id_registro", "pos", "fuente", "is_alias", "raw")).alias("r")
    names = list_names.withColumn("code", metaphone_code(F.col("name_key")))
    same = (names.filter(F.length("code") > 0).groupBy("block", "code").agg(rep)
                 .select("block", "code", F.col("r").alias("hit")))
    first = names.groupBy("block").agg(rep).select("block", F.col("r").alias("first"))
    p = party_names.withColumn("code", metaphone_code(F.col("nombre_full")))
    j = p.join(same, ["block", "code"], "left").join(first, "block")
    w = F.coalesce(F.col("hit"), F.col("first"))
    return j.select("nombre_full", w.getField("id_registro").alias("id_registro"), w.getField("pos").alias("pos"),
                    w.getField("fuente").alias("fuente"), w.getField("is_alias").alias("is_alias"),
                    w.getField("raw").alias("raw"),
                    F.when(F.col("hit").isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)).alias("score"))


def fuzzy_key_winners(pk: DataFrame, lk: DataFrame, doc_hits: DataFrame, scorers: list[Scorer],
                      cap: int | None = None, block_on_aliases: bool = False, fold: bool = False,
                      pairs_per_task: int = PAIRS_PER_TILE) -> DataFrame:
    """Best candidate per party name key and matcher: columns nombre_full, then ``w_<name>`` structs.

    A party's fuzzy winner depends only on its name key (the key fixes its block
    and the block fixes the candidates), so scoring runs on distinct name keys on
    both sides, and parties that share a name share the result. For the matrix
    scorers (Levenshtein, Jaro-Winkler) only equal names score 1, so a join finds
    those; the rest is scored by whole block units in a task, in one pass over the
    same tiles when more than one scorer is asked for; the phonetic
    matcher needs only an equi-join; any other matcher scores the salted pairs
    and keeps the best.
    """
    party_names = saved(party_name_keys(pk, doc_hits), "party-names")
    list_names = saved(block_name_keys(lk, cap, block_on_aliases, fold), "list-names")
    tables = []
    matrix = [s for s in scorers if s.best is not None]
    equal = party_names.join(list_names.withColumnRenamed("name_key", "nombre_full"), ["block", "nombre_full"])
    unequal = party_names.join(list_names.select("block", F.col("name_key").alias("nombre_full")),
                               ["block", "nombre_full"], "left_anti")

    def with_equal(won: DataFrame, found: list[Scorer]) -> DataFrame:
        return won.unionByName(equal.select("nombre_full", *[_winner_struct(F.lit(1.0)).alias(f"w_{s.name}") for s in found]))

    if len(matrix) > 1:
        tables.append(with_equal(matrix_key_winners_by_model(unequal, list_names, matrix, pairs_per_task), matrix))
    for s in scorers:
        if s.best is not None:
            if len(matrix) > 1:
                continue
            won = matrix_key_winners(unequal, list_names, s, pairs_per_task)
            tables.append(with_equal(won.select("nombre_full", _winner_struct(F.col("score")).alias(f"w_{s.name}")), [s]))
            continue
        if s is PHONETIC:
            won = phonetic_key_winners(party_names, list_names)
        else:
            pairs = scored_name_keys(party_names, list_names, [s], min(pairs_per_task, PAIRS_PER_TASK))
            won = (pairs.groupBy("nombre_full")
                        .agg(F.min(_winner_struct(F.col(f"score_{s.name}"))).alias("w"))
                        .select("nombre_full", "w.id_registro", "w.pos", "w.fuente", "w.is_alias", "w.raw",
                                (-F.col("w.neg")).alias("score")))
        tables.append(won.select("nombre_full", _winner_struct(F.col("score")).alias(f"w_{s.name}")))
    out = tables[0]
    for t in tables[1:]:
        out = out.join(t, "nombre_full")
    return saved(out.select("nombre_full", *[f"w_{s.name}" for s in scorers]), "name-winners")


def classify(doc_hit: Column, score: Column, is_alias: Column, alias_needs_threshold: bool = False,
             threshold: float = DEFAULT_LOW) -> Column:
    """Match type: the first rule that applies, in the documented order."""
    alias_rule = is_alias & (score >= threshold) if alias_needs_threshold else is_alias
    return (F.when(doc_hit, F.lit(EXACTO_DOCUMENTO))
             .when(score >= EXACT_NAME, F.lit(EXACTO_NOMBRE))
             .when(alias_rule, F.lit(ALIAS))
             .when(score >= threshold, F.lit(FUZZY_NOMBRE))
             .otherwise(F.lit(NO_MATCH)))


def review_flag(doc_hit: Column, score: Column, low: float = DEFAULT_LOW,
                high: float = DEFAULT_HIGH) -> Column:
    """Manual review band: no document hit and ``low <= score < high``."""
    return (~doc_hit) & (score >= low) & (score < high)


def screen_winners(pk: DataFrame, lk: DataFrame, scorer: Scorer = LEVENSHTEIN, cap: int | None = None,
                   block_on_aliases: bool = False, fold: bool = False,
                   pairs_per_task: int = PAIRS_PER_TILE) -> DataFrame:
    """One row per party: document hit, else best fuzzy candidate, else an empty result.

    Columns: id_tercero, id_registro, fuente, score, is_alias, doc_hit, nombre_lista,
    plus the party's nombre_tercero (and coincidencia when present).
    """
    hits = saved(document_hits(pk, lk), "document-hits")
    by_key = fuzzy_key_winners(pk, lk, hits, [scorer], cap, block_on_aliases, fold, pairs_per_task)
    fuzzy = (join_spread(unmatched_parties(pk, hits).select("id_tercero", "nombre_full"), by_key, "nombre_full", "id_tercero")
             .select("id_tercero", *_winner_fields(F.col(f"w_{scorer.name}"))))
    winners = (hits.select("id_tercero", "id_registro", "fuente", "score", F.lit(False).alias("is_alias"),
                           F.lit(True).alias("doc_hit"), "nombre_lista")
                   .unionByName(fuzzy))
    extra = [c for c in ("coincidencia",) if c in pk.columns]
    return (pk.select("id_tercero", "nombre_tercero", *extra)
              .join(winners, "id_tercero", "left")
              .select("id_tercero", "id_registro", "fuente",
                      F.coalesce(F.col("score"), F.lit(0.0)).alias("score"),
                      F.coalesce(F.col("is_alias"), F.lit(False)).alias("is_alias"),
                      F.coalesce(F.col("doc_hit"), F.lit(False)).alias("doc_hit"),
                      "nombre_lista", "nombre_tercero", *extra))


def screening_report(winners: DataFrame, low: float = DEFAULT_LOW, high: float = DEFAULT_HIGH,
                     alias_needs_threshold: bool = False) -> DataFrame:
    """Classified report: one row per party with match type and review flag."""
    doc, score, alias = F.col("doc_hit"), F.col("score"), F.col("is_alias")
    return winners.select(
        "id_tercero", "id_registro", "fuente",
        classify(doc, score, alias, alias_needs_threshold, low).alias("tipo_match"),
        score.alias("score_similitud"), "nombre_tercero", "nombre_lista",
        review_flag(doc, score, low, high).alias("requiere_revision"))


def top_report(report: DataFrame, n: int = 20, matches_only: bool = True) -> DataFrame:
    """The first ``n`` report rows: review cases first, then by score, then party id.

    A top-k report: Spark plans it as ``TakeOrderedAndProject`` (per-partition top
    ``n``, then a merge of those), never a global sort of all parties.
    """
    rows = report.filter(F.col("tipo_match") != NO_MATCH) if matches_only else report
    top = rows.orderBy(F.col("requiere_revision").desc(), F.col("score_similitud").desc(),
                       F.col("id_tercero").asc()).limit(n)
    w = Window.orderBy(F.col("requiere_revision").desc(), F.col("score_similitud").desc(),
                       F.col("id_tercero").asc())
    return top.select(F.row_number().over(w).alias("rank"), *REPORT_COLUMNS)



def multi_model_winners(pk: DataFrame, lk: DataFrame, scorers: list[Scorer], cap: int | None = None,
                        pairs_per_task: int = PAIRS_PER_TILE) -> DataFrame:
    """``screen_winners`` for several matchers at once, with a ``model`` column.

    The block join and the scoring run once, on distinct name keys; one
    aggregation reduces the pairs to a winner per name key and matcher, so the
    pair stream is shuffled once (after partial aggregation) whatever the
    number of matchers.
    """
    hits = saved(document_hits(pk, lk), "document-hits")
    by_key = fuzzy_key_winners(pk, lk, hits, scorers, cap, pairs_per_task=pairs_per_task)
    fuzzy = (join_spread(unmatched_parties(pk, hits).select("id_tercero", "nombre_full"), by_key, "nombre_full", "id_tercero")
             .select("id_tercero", F.explode(F.array(*[
                 F.struct(F.lit(s.name).alias("model"), F.col(f"w_{s.name}").alias("w")) for s in scorers])).alias("m"))
             .select("id_tercero", F.col("m.model").alias("model"), *_winner_fields(F.col("m.w"))))
    models = F.array(*[F.lit(s.name) for s in scorers])
    doc = hits.select("id_tercero", F.explode(models).alias("model"), "id_registro", "fuente", "score",
                      F.lit(False).alias("is_alias"), F.lit(True).alias("doc_hit"), "nombre_lista")
    winners = doc.unionByName(fuzzy)
    extra = [c for c in ("coincidencia",) if c in pk.columns]
    base = pk.select("id_tercero", "nombre_tercero", *extra, F.explode(models).alias("model"))
    return (base.join(winners, ["id_tercero", "model"], "left")
                .select("model", "id_tercero", "id_registro", "fuente",
                        F.coalesce(F.col("score"), F.lit(0.0)).alias("score"),
                        F.coalesce(F.col("is_alias"), F.lit(False)).alias("is_alias"),
                        F.coalesce(F.col("doc_hit"), F.lit(False)).alias("doc_hit"),
                        "nombre_lista", "nombre_tercero", *extra))


def party_strings(parties: DataFrame) -> DataFrame:
    """All party columns as text (``coincidencia`` as decimal digits), NULL as ''."""
    return parties.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in PARTY_COLUMNS])


CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_parties_csv(parties: DataFrame, path: str) -> None:
    """Headed UTF-8 CSV in the fixed party column order; quotes doubled inside quoted values."""
    out = parties.select(*[F.col(c).cast("string").alias(c) for c in PARTY_COLUMNS])
    out.write.options(**CSV_OPTIONS).csv(path)


def read_parties_csv(spark, path: str) -> DataFrame:
    """Read party CSV back with every column as text (no inference), NULL as ''."""
    schema = ", ".join(f"{c} string" for c in PARTY_COLUMNS)
    df = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
               .schema(schema).csv(path))
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in PARTY_COLUMNS])


def centroid_scores(vectors: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """Cosine similarity of each vector to its label's mean vector.

    The mean is built from per-(label, position) partial sums, so no label's
    vectors are ever gathered in one place; the label table it yields holds one
    row per label with a vector of the embedding's dimension.
    """
    v = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                       F.col(vec_col).cast("array<double>").alias("vec"))
    parts = (v.select("label", F.posexplode("vec").alias("pos", "x"))
              .groupBy("label", "pos").agg(F.avg("x").alias("m")))
    centroids = (parts.groupBy("label")
                      .agg(F.array_sort(F.collect_list(F.struct("pos", "m"))).alias("c"))
                      .select("label", F.transform("c", lambda e: e.getField("m")).alias("centroid")))
    return (v.join(centroids, "label", "left")
             .select("vec_id", "label", cosine_score(F.col("vec"), F.col("centroid")).alias("score")))


def _winner_order() -> Column:
    """Ordering struct for winners: document hits first, then score, then smaller id."""
    return F.struct((~F.col("doc_hit")).alias("nd"), (-F.col("score")).alias("neg"), "id_registro", "fuente",
                    "score", "is_alias", "doc_hit", "nombre_lista")


def winner_changes(previous: DataFrame, rescreened: DataFrame, low: float = DEFAULT_LOW,
                   high: float = DEFAULT_HIGH) -> DataFrame:
    """Parties whose winner changes when delta winners compete with the previous ones.

    Both inputs are ``screen_winners`` outputs. The delta winner replaces the
    previous one when it has a document hit the previous lacks, a higher score,
    or an equal score and a smaller id.
    """
    prev = previous.select("id_tercero", "nombre_tercero", _winner_order().alias("p"))
    new = rescreened.filter(F.col("id_registro").isNotNull()).select("id_tercero", _winner_order().alias("d"))
    both = prev.join(new, "id_tercero", "left")
    after = F.when(F.col("d").isNotNull() & (F.col("d") < F.col("p")), F.col("d")).otherwise(F.col("p"))
    out = both.select("id_tercero", F.col("p").alias("p"), after.alias("a"))
    changed = out.filter(~F.col("p.id_registro").eqNullSafe(F.col("a.id_registro")))
    return changed.select(
        "id_tercero", F.col("p.id_registro").alias("before_id"), F.col("a.id_registro").alias("after_id"),
        F.col("p.score").alias("before_score"), F.col("a.score").alias("after_score"),
        F.col("a.fuente").alias("fuente"),
        classify(F.col("a.doc_hit"), F.col("a.score"), F.col("a.is_alias"), threshold=low).alias("tipo_match"),
        review_flag(F.col("a.doc_hit"), F.col("a.score"), low, high).alias("requiere_revision"))


LISTED, CLEARED, CHANGED = "LISTED", "CLEARED", "CHANGED"


def change_events(before: DataFrame, after: DataFrame) -> DataFrame:
    """LISTED / CLEARED / CHANGED per party between two classified screening reports."""
    a = before.select("id_tercero", F.col("id_registro").alias("before_id"),
                      (F.col("tipo_match") != NO_MATCH).alias("was"))
    b = after.select("id_tercero", F.col("id_registro").alias("after_id"),
                     (F.col("tipo_match") != NO_MATCH).alias("now"))
    j = a.join(b, "id_tercero", "full_outer")
    was, now = F.coalesce(F.col("was"), F.lit(False)), F.coalesce(F.col("now"), F.lit(False))
    event = (F.when(~was & now, F.lit(LISTED))
              .when(was & ~now, F.lit(CLEARED))
              .when(~F.col("before_id").eqNullSafe(F.col("after_id")), F.lit(CHANGED)))
    return (j.select("id_tercero", event.alias("event"), "before_id", "after_id")
             .filter(F.col("event").isNotNull()))
