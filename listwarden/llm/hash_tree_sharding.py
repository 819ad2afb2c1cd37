"""Placement of rows on shards by a weighted hash tree of regions, racks and shards.

At each level every child draws a number from the row's key and the child's name,
scaled by the child's weight; the best draw wins. A child whose weight stays the
same draws the same numbers, so a change of weights moves rows only into or out
of the subtrees it concerns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, where it stands, and its share of the rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int = 8, racks: int = 2, per_rack: int = 2) -> list[Shard]:
    """Equal shards, filled rack by rack and region by region."""
    return [Shard(n, f"region-{n // (racks * per_rack)}", f"rack-{n // per_rack}") for n in range(shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own, so that rows only move into that shard."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(number, f"new-region-{number}", f"new-rack-{number}", weight)]


def _winner(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    """The result of the child with the best draw: the least exponential waiting time at its weight's rate."""
    draws = []
    for name, weight, result in children:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(weight)).alias("wait"), result.alias("place")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["place"]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number of a key. Only the key and the tree decide; shards without weight get no rows."""
    def descend(part: list[Shard], levels: tuple[str, ...], path: str) -> list[tuple[str, float, Column]]:
        names = dict.fromkeys(getattr(s, levels[0]) for s in part)
        children = []
        for name in names:
            below = [s for s in part if getattr(s, levels[0]) == name]
            inner = (F.lit(name) if len(levels) == 1
                     else _winner(key, descend(below, levels[1:], f"{path}/{name}")))
            children.append((f"{path}/{name}", sum(s.weight for s in below), inner.cast("int")))
        return children

    return _winner(key, descend([s for s in tree if s.weight > 0], ("region", "rack", "number"), ""))


def numbered(rows: DataFrame, group: str, order: list[str], number: str, rows_per_task: int = 10_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large a group is.

    Rows are dealt into buckets by a hash of the ``order`` columns. Each bucket
    is numbered alone and starts where the ones before it end.
    """
    buckets = rows.count() // rows_per_task + 1
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_part")).count()
              .withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (dealt.join(starts, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_part")))
            .withColumn(number, F.col("_start") + F.row_number().over(inside) - 1)
            .drop("_bucket", "_group", "_part", "_start"))


def assign_shards(docs: DataFrame, tree: list[Shard], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: key, size, text checksum, shard, its slot there, and the shard after adding one more.

    The size is the text's UTF-8 bytes plus one; null texts have none. Rows with
    the same key go to the same shard and get slots of their own; null keys count
    as one key.
    """
    name = F.coalesce(F.col(key).cast("string"), F.lit(""))
    placed = docs.select(
        key, (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(name, tree).alias("shard"), shard_of(name, with_new_region(tree)).alias("grown_shard"))
    slots = numbered(placed, "shard", [key, "text_crc32", "size"], "slot")
    return slots.select(key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
