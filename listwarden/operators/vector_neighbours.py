"""The most similar other vector with the same label, through an index of cells.

Every label's vectors are dealt into cells around pivots, vectors of the table that
a hash picks. A vector is compared with those in the cells nearest to it. How many cells
that takes depends on the data, so it is measured first: for a sample of vectors the true
neighbour is found among all rows, and as many cells are searched as reach the
wanted share of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, new_work_path
from .screening import TILE_KEYS, salted_units

CELL_ROWS = 5000     # aimed-at vectors in a cell
MAX_PIVOTS = 4096    # about as many pivots in all, whatever the size of the table
SAMPLE = 400         # vectors whose true neighbour is looked up to measure the index
REACHED = 0.97       # share of those neighbours that the searched cells must hold
PAIRS_PER_TILE = 4_000_000


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``space`` (label and length) and the vector at length 1, for vectors that can be compared."""
    x = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & (F.size(x) > 0) & F.forall(
        x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, e: s + e * e))
    return (vectors.where(usable).select("vec_id", F.concat_ws("/", "label", F.size(x)).alias("space"), x.alias("x"))
            .withColumn("norm", norm).where("norm > 0")
            .select("vec_id", "space", F.transform("x", lambda e: e / F.col("norm")).alias("x")))


def _by_space(rows: pd.DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of each space."""
    return {s: (g["vec_id"].to_numpy(), np.stack(g["x"].to_list())) for s, g in rows.groupby("space")}


def _nearest_cells(x: np.ndarray, pivots: np.ndarray, n: int) -> np.ndarray:
    return np.argsort(-(x @ pivots.T), axis=1, kind="stable")[:, :n]


def _in_cells(units: DataFrame, pivots: dict, n: int) -> DataFrame:
    """Each vector once for each of its ``n`` nearest cells."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, rows in batch.groupby("space"):
                cells = [[0]] * len(rows)
                if space in pivots:
                    cells = _nearest_cells(np.stack(rows["x"].to_list()), pivots[space][1], n).tolist()
                yield rows.assign(cell=cells)[["vec_id", "space", "x", "cell"]]

    placed = units.mapInPandas(place, "vec_id long, space string, x array<double>, cell array<int>")
    return (placed.select("vec_id", "space", "x", F.explode("cell").alias("cell"))
            .select("vec_id", "x", F.concat_ws("/", "space", "cell").alias("block")))


def _cells_to_search(units: DataFrame, pivots: dict) -> int:
    """How many cells hold the true neighbours of the wanted share of a sample."""
    sample = _by_space(units.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(SAMPLE).toPandas())

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, (ids, x) in _by_space(batch).items():
                if space in sample and space in pivots:
                    asked, y = sample[space]
                    score = np.where(asked[:, None] == ids, -2.0, y @ x.T)
                    at = score.argmax(axis=1)
                    home = _nearest_cells(x[at], pivots[space][1], 1)[:, 0]
                    order = _nearest_cells(y, pivots[space][1], len(pivots[space][1]))
                    yield pd.DataFrame({"vec_id": asked, "score": score.max(axis=1), "place": (order == home[:, None]).argmax(axis=1) + 1})

    places = (units.mapInPandas(best, "vec_id long, score double, place long").groupBy("vec_id")
              .agg(F.max_by("place", "score").alias("place")))
    return max(1, int(places.agg(F.percentile("place", REACHED)).first()[0] or 1) + 1)


def _best_in_tile(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """The best other vector for each vector asked about; equal scores go to the smaller id."""
    if asked.empty or others.empty:
        return pd.DataFrame({"vec_id": [], "neighbour_id": [], "score": []}).astype({"vec_id": "int64", "neighbour_id": "int64"})
    others = others.sort_values("vec_id")
    ids, found = others["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
    score = np.round(np.stack(asked["x"].to_list()) @ np.stack(others["x"].to_list()).T, 12)
    score[found[:, None] == ids] = -2.0
    at = score.argmax(axis=1)
    best = pd.DataFrame({"vec_id": found, "neighbour_id": ids[at], "score": score[np.arange(len(at)), at]})
    return best[best["score"] >= -1.5]


def nearest_same_label(vectors: DataFrame, exact: bool = False, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Per ``vec_id`` another vector of the same label and length with the highest cosine, and that cosine.

    Vectors that are NULL, empty, zero or hold NULL or non-finite elements, and those without a
    label or a partner, get NULL. A few vectors may get a less similar neighbour, as many
    as ``REACHED`` lets pass; ``exact`` compares every vector with all of its label.
    Cells are cut into tiles of bounded size, so a common label is spread over tasks.
    """
    units = materialize(unit_vectors(vectors), new_work_path(vectors.sparkSession, "unit-vectors"))
    pivots = {}
    if not exact:
        every = max(cell_rows, math.ceil(units.count() / MAX_PIVOTS))
        pivots = _by_space(units.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).toPandas())
        pivots = {space: found for space, found in pivots.items() if len(found[0]) > 1}
    searched = _cells_to_search(units, pivots) if pivots else 1
    asked, others = salted_units(_in_cells(units, pivots, searched), _in_cells(units, pivots, 1), PAIRS_PER_TILE, "vec_id", few_blocks=False)
    best = (asked.groupBy(*TILE_KEYS).cogroup(others.groupBy(*TILE_KEYS))
            .applyInPandas(_best_in_tile, "vec_id long, neighbour_id long, score double")
            .groupBy("vec_id").agg(F.min(F.struct((-F.col("score")).alias("neg"), "neighbour_id")).alias("b")))
    return (vectors.select("vec_id").distinct().join(best, "vec_id", "left")
            .select("vec_id", "b.neighbour_id", (-F.col("b.neg")).alias("score")))
