"""A manifest that proves which rows a dataset held: a hash tree over all rows, with a proof for each.

The digests of a level stand side by side in one hex string per aligned block of
the tree. Substrings of fixed width hash to the parents; the substrings beside a
node are its siblings. The blocks' roots are the nodes of the next, much smaller
tree, until one root is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listwarden.llm.tables import saved, small_side

DIGEST = 64  # hex characters of a SHA-256 digest
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """The digest of a row's values: each as its UTF-8 length, a colon and the value, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def in_order(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``_place`` (from 0, without gaps) and ``_total`` to the rows of each group, sorted by ``order``.

    Rows are sorted over all tasks by range, so a group may hold any share of
    them. A row's place is its position in its task plus the group's rows in the
    tasks before.
    """
    ranged = saved(rows.repartitionByRange(F.col(group).asc(), *[F.col(c).asc() for c in order])
                   .sortWithinPartitions(group, *order).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_at", 33)
    runs = ranged.groupBy(F.col(group).alias("_run_group"), part.alias("_run_part")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("_run_group").orderBy("_run_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = saved(runs.select("*", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                             F.sum("_rows").over(Window.partitionBy("_run_group")).alias("_total")), "runs")
    return (ranged.join(small_side(runs), (F.col(group) == F.col("_run_group")) & (part == F.col("_run_part")))
            .withColumn("_place", F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_at", "_run_group", "_run_part", "_first", "_rows", "_before"))


def _levels(arity: int, height: int) -> Column:
    """All levels of a block, from ``_level`` up to its root, each as one string of digests."""
    run = arity * DIGEST
    steps = " + ".join(f"int(_total > {arity ** h})" for h in range(height))
    parents = (f"array_join(transform(sequence(0, int((length(level) - 1) div {run})), "
               f"i -> sha2(substring(level, i * {run} + 1, {run}), 256)), '')")
    return F.expr(f"""aggregate(filter(sequence(1, {height}), h -> h <= {steps}), array(_level),
                      (levels, h) -> concat(levels, transform(slice(levels, -1, 1), level -> {parents})))""")


def _siblings(arity: int, width: int) -> str:
    """SQL for the digests left and right of ``node`` in its run, per level below the block's root."""
    at = f"int((node._place % {width}) div bigint(power({arity}, height)))"
    return f"""transform(slice(_levels, 1, size(_levels) - 1), (level, height) -> struct(
        substring(level, ({at} - {at} % {arity}) * {DIGEST} + 1, {at} % {arity} * {DIGEST}) AS left,
        substring(level, ({at} + 1) * {DIGEST} + 1, ({arity} - 1 - {at} % {arity}) * {DIGEST}) AS right))"""


def hash_tree(nodes: DataFrame, keep: list[str], arity: int = 2, height: int = 8) -> DataFrame:
    """The root and the siblings of every node of each group's tree.

    ``nodes`` has ``_group``, ``_place``, ``_total`` and ``_digest``. While a group
    has several nodes, each run of ``arity`` consecutive ones (the last may be
    shorter) becomes their digest. Returns ``_group``, ``_place``, ``keep``,
    ``_root`` and ``_path``, an array of (left, right) from the bottom up. A block holds
    ``arity ** height`` nodes, so no task or row depends on a group's size.
    """
    width = arity ** height
    block = F.expr(f"_place div {width}")
    blocks = (nodes.groupBy("_group", block.alias("_block"))
              .agg(F.array_sort(F.collect_list(F.struct("_place", "_digest", *keep))).alias("_nodes"), F.first("_total").alias("_total"))
              .withColumn("_level", F.array_join("_nodes._digest", ""))
              .select("_group", "_block", "_nodes", "_total", _levels(arity, height).alias("_levels")))
    blocks = saved(blocks, "hash-blocks")
    tops = blocks.select("_group", F.col("_block").alias("_place"), F.element_at("_levels", -1).alias("_digest"),
                         F.expr(f"(_total + {width - 1}) div {width}").alias("_total"))
    if tops.where("_total > 1").limit(1).count():
        above = (hash_tree(tops, [], arity, height)
                 .select(F.col("_group").alias("_above"), F.col("_place").alias("_block"), F.col("_path").alias("_upper"), "_root"))
        blocks = blocks.join(above, (F.col("_group") == F.col("_above")) & (blocks["_block"] == above["_block"])).drop("_block", "_above")
    else:
        blocks = blocks.select("*", F.array().cast("array<struct<left string, right string>>").alias("_upper"),
                               F.element_at("_levels", -1).alias("_root"))
    each = F.expr(f"transform(_nodes, node -> struct(node, concat({_siblings(arity, width)}, _upper) AS _path))")
    return (blocks.select("_group", "_root", F.explode(each).alias("_row"))
            .select("_group", "_row.node._place", *[f"_row.node.{c}" for c in keep], "_root", "_row._path"))


def proof_digest(path: Column | str) -> Column:
    """One digest over all siblings of a path, from the bottom up and left to right."""
    path = F.col(path) if isinstance(path, str) else path
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(digest: Column | str, path: Column | str) -> Column:
    """The root that a row's digest and its siblings lead to; any other row leads to another root."""
    digest, path = (F.col(c) if isinstance(c, str) else c for c in (digest, path))
    return F.aggregate(path, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def build_manifest(rows: DataFrame, fields: Sequence[str] = FIELDS, key: str = "doc_id", group: str = "lang",
                   keep: dict[str, Column] | None = None, arity: int = 2) -> DataFrame:
    """Per row of ``rows``: ``key``, the ``keep`` columns, ``leaf``, ``subroot``, ``root`` and ``path``.

    Rows with one value of ``group`` form a tree in order of ``key``; the trees'
    roots, ordered by that value (null first), form the tree that ends in ``root``.
    ``keep`` names columns to compute from each row and carry along. Nulls count
    as values of their own; repeated rows are leaves of their own, and rows that share a
    key are ordered by their digests. An empty table gives an empty manifest;
    columns that are not among ``fields`` don't matter.
    """
    keep = keep or {}
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null before the empty text
    leaves = rows.select(name.alias("_group"), F.col(key).alias("_key"), row_digest([F.col(f) for f in fields]).alias("_digest"),
                         F.monotonically_increasing_id().alias("_row"),
                         *[value.alias(f"_keep{i}") for i, value in enumerate(keep.values())])
    carried = ["_key", *[f"_keep{i}" for i in range(len(keep))]]
    ordered = in_order(saved(leaves, "leaves"), "_group", ["_key", "_digest", "_row"])
    trees = hash_tree(ordered.withColumn("_leaf", F.col("_digest")), [*carried, "_leaf"], arity)
    trees = saved(trees, "row-paths")
    roots = trees.where("_place = 0").select(F.lit("").alias("_all"), F.col("_group").alias("_name"), F.col("_root").alias("_digest"))
    whole = (hash_tree(in_order(roots, "_all", ["_name"]).withColumnRenamed("_all", "_group"), ["_name"], arity)
             .select("_name", F.col("_path").alias("_upper"), F.col("_root").alias("root")))
    return trees.join(small_side(saved(whole, "group-roots")), F.col("_group") == F.col("_name")).select(
        F.col("_key").alias(key), *[F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)], F.col("_leaf").alias("leaf"),
        F.col("_root").alias("subroot"), "root", F.concat("_path", "_upper").alias("path"))
