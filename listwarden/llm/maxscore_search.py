"""Exact top-k search by inner product with MaxScore.

Each vector component is a term, and its column in a shard is the term's posting
list. The largest product a term can add in a shard bounds its share of a score.
Terms whose bounds together can't lift a row over the current k-th score are
non-essential: they are read only for rows that the essential terms leave
competitive. Shards return their k best rows per query, which are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def quantised(vector: str, scale: int = 256):
    """``floor(scale * x)`` of every component, or null if the vector or a component is null or not finite."""
    fine = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int,
             rows_at_once: int = 4096, queries_at_once: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The k best rows of one shard per query, as (query positions, row ids, scores); a query's own id takes no part.

    Rows are read by ascending id, so that a later row with an equal score never
    replaces an earlier one.
    """
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    high, low = rows.max(0), rows.min(0)
    for a in range(0, len(queries), queries_at_once):
        q, own = queries[a:a + queries_at_once], query_ids[a:a + queries_at_once]
        bound = np.maximum(q * high, q * low)
        terms = np.argsort(-np.abs(bound).max(0))
        sorted_q, left = q[:, terms], np.cumsum(bound[:, terms][:, ::-1], axis=1)[:, ::-1]
        best = np.full((len(q), k), -np.inf)
        best_ids = np.full((len(q), k), np.iinfo(np.int64).max)
        for b in range(0, len(rows), rows_at_once):
            part, part_ids = rows[b:b + rows_at_once][:, terms], ids[b:b + rows_at_once]
            floor = best[:, -1]
            useful = (left > floor[:, None]).any(0)
            essential = int(np.flatnonzero(useful)[-1]) + 1 if useful.any() else 0
            if not essential:
                continue
            scores = (sorted_q[:, :essential] @ part[:, :essential].T).astype(np.float64)
            rest = left[:, essential] if essential < left.shape[1] else np.zeros(len(q))
            open_rows = (scores + rest[:, None] > floor[:, None]) & (own[:, None] != part_ids[None, :])
            if essential < left.shape[1]:
                at_q, at_row = np.nonzero(open_rows)
                scores[at_q, at_row] += np.einsum("ij,ij->i", sorted_q[at_q, essential:], part[at_row, essential:])
            scores[~open_rows] = -np.inf
            for i in np.flatnonzero((scores > floor[:, None]).any(1)):
                found = np.flatnonzero(scores[i] > floor[i])
                if len(found) > k:
                    found = found[np.argsort(-scores[i, found], kind="stable")[:k]]
                values, names = np.append(best[i], scores[i, found]), np.append(best_ids[i], part_ids[found])
                first = np.lexsort((names, -values))[:k]
                best[i], best_ids[i] = values[first], names[first]
        at, column = np.nonzero(best > -np.inf)
        yield a + at, best_ids[at, column], best[at, column].astype(np.int64)


def search(rows: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5,
           rows_per_shard: int = 50_000, queries_per_block: int = 20_000) -> DataFrame:
    """The ``k`` rows with the largest integer inner products per row of ``queries``, ties to the smaller key.

    Components count as ``floor(256 * x)``. Vectors that are null or hold a null
    or non-finite component take no part; missing components of shorter vectors
    count as zero; a query never finds its own key. Rows that share a key count
    once, with the smallest of their vectors. Each block of queries meets
    each shard of rows in one task, and both have bounded sizes, so a growing
    table adds tasks and not memory. Returns query_id, rank (from 1), the key and
    score.
    """
    def usable(table: DataFrame) -> DataFrame:
        found = table.select(F.col(key).cast("long").alias("id"), quantised(vector).alias("v")).where("id IS NOT NULL AND v IS NOT NULL")
        return found.groupBy("id").agg(F.min("v").alias("v"))

    shards, blocks = rows.count() // rows_per_shard + 1, queries.count() // queries_per_block + 1
    left = (usable(queries).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    right = (usable(rows).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def matrix(values: pd.Series, width: int, kind: type) -> np.ndarray:
        if all(len(v) == width for v in values):
            return np.stack(values.to_list()).astype(kind)
        out = np.zeros((len(values), width), kind)
        for i, v in enumerate(values):
            out[i, :len(v)] = v
        return out

    def score(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(asked) and len(found) and (width := max(found["v"].map(len).max(), asked["v"].map(len).max())):
            q, r = matrix(asked["v"], width, np.float64), matrix(found["v"], width, np.float64)
            if np.abs(q).max() * np.abs(r).max() * width < 2 ** 24:  # float32 adds whole numbers exactly up to here
                q, r = q.astype(np.float32), r.astype(np.float32)
            names = asked["id"].to_numpy()
            parts = [pd.DataFrame({"query_id": names[at], "id": ids, "score": scores})
                     for at, ids, scores in top_rows(q, names, r, found["id"].to_numpy(), k)]
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    best = (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
            .applyInPandas(score, "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
