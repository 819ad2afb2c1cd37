"""Groups of documents whose sets of word shingles are similar, by a size-aware heavy-light join.

All sets follow one order: shingles by hash, those found frequent last. Two sets
with a Jaccard similarity of at least t share k shingles among the first
``n - ceil(t n) + k`` of each. Small sets therefore list every pair of shingles
from their first ones and meet where a pair is equal. Large sets list the
shingles alone; the inverted lists are scanned and common entries counted. The
size that divides the two is the one with the least total cost.

Copies fall together first, by a digest of the set. Sets with an equal sketch are
then compared with the most typical of their number, which joins most near copies
into groups without pairing them all. The join only looks for links between
different groups. Short lists do so by pairs of entries. The sets that meet in
long lists are compared block by block inside tasks, which return no more links
than join groups. Every link between groups is still found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listwarden.llm.components import connected_components
from listwarden.llm.tables import BROADCAST_ROWS, look_up, saved, small_side

_RNG = np.random.default_rng(20)
_BYTES = _RNG.integers(0, 2 ** 64, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTES = _BYTES[_LOWER]
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BYTES[_SPACE] = 0
_ODD = _RNG.integers(0, 2 ** 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = np.cumprod(np.full(4096, _ODD[0]))
SKETCHES = 6
LONG_LIST = 64
PASSES = 2
ROWS_PER_PASS = 50_000
BATCH = 2_000


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text of fewer words has its whole sequence as one shingle; without words the
    set is empty.
    """
    global _POWERS
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    gap = _SPACE[data]
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]])) if len(data) else np.zeros(0, np.int64)
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = np.diff(starts, append=len(data))
    while len(_POWERS) < sizes.max():
        _POWERS = np.concatenate([_POWERS, _POWERS * _POWERS[-1]])
    place = np.arange(len(data) - starts[0]) - np.repeat(starts - starts[0], sizes)
    hashed = mixed(np.add.reduceat(_BYTES[data[starts[0]:]] * _POWERS[place], starts - starts[0]))
    width = min(words, len(hashed))
    total = np.full(len(hashed) - width + 1, width, np.uint64)
    for k in range(width):
        total += hashed[k:len(hashed) - width + 1 + k] * _ODD[1 + k % 62]
    return np.unique(mixed(total))


def sketches(shingles: np.ndarray) -> list[int]:
    """Keys that similar sets likely share: each joins the least elements under three random orders."""
    lows = np.array([mixed(shingles * odd).min() for odd in _ODD[-3 * SKETCHES:]])
    return mixed(lows[::3] * _ODD[1] + lows[1::3] * _ODD[2] + lows[2::3] + np.arange(SKETCHES, dtype=np.uint64)).view(np.int64).tolist()


def digest(shingles: np.ndarray) -> int:
    """A 64-bit name for a set."""
    return int((mixed(shingles * _ODD[2]).sum() ^ np.uint64(len(shingles))).astype(np.int64))


def described(docs: DataFrame, words: int) -> DataFrame:
    """Per row of (``_key``, ``_text``): the key, ``n`` shingles and the set's digest ``id``.

    The first row of a digest in a batch also has the set's sketches, the share
    of its shingles that recur in the batch (``typical``), and the batch's first
    row lists the recurring shingles themselves.
    """
    kind = docs.schema["_key"].dataType.simpleString()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b[k:k + BATCH].reset_index(drop=True) for b in batches for k in range(0, len(b), BATCH)):
            found = [shingle_set(t, words) for t in batch["_text"]]
            ids = [digest(f) for f in found]
            first = {name: i for i, name in reversed(list(enumerate(ids))) if len(found[i])}
            values, times = np.unique(np.concatenate([*(found[i] for i in first.values()), np.zeros(0, np.uint64)]), return_counts=True)
            common = values[times > 2]
            out = pd.DataFrame({"_key": batch["_key"], "n": [len(f) for f in found], "id": ids})
            new = [first.get(name) == i for i, name in enumerate(ids)]
            out["sketches"] = [sketches(f) if is_new else None for f, is_new in zip(found, new)]
            out["typical"] = [float(_among(f, common).mean()) if is_new else 0.0 for f, is_new in zip(found, new)]
            out["recurring"] = [common.view(np.int64)] + [None] * (len(out) - 1) if len(out) else []
            yield out

    return docs.mapInPandas(read, f"_key {kind}, n long, id long, sketches array<long>, typical double, recurring array<long>")


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values are in a sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def sets_of(docs: DataFrame, firsts: DataFrame, nodes: DataFrame, words: int, most_keys: int = BROADCAST_ROWS) -> DataFrame:
    """``id`` and ``shingles`` of the digests in ``nodes``, read again from one document of each.

    The documents are found by broadcast keys, ``most_keys`` or so at a time, so that no text is ever shuffled.
    """
    @F.pandas_udf("array<long>")
    def read(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingle_set(t, words).view(np.int64))

    keys = saved(firsts.join(small_side(nodes), "id", "left_semi").select("id", F.col("least_key").alias("_key")), "jaccard-keys")
    shares = 1 + keys.count() // most_keys
    chosen = [keys.where(F.pmod(F.xxhash64("id"), F.lit(shares)) == k) for k in range(shares)]
    return reduce(DataFrame.union, [saved(docs.join(F.broadcast(c), "_key").select("id", read("_text").alias("shingles")).dropDuplicates(["id"]),
                                          "jaccard-sets") for c in chosen])


def nodes_of(pairs: DataFrame) -> DataFrame:
    return saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "jaccard-nodes")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of digests whose sets reach the similarity."""
    left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b"))


def frequent_shingles(table: DataFrame, most: int) -> np.ndarray:
    """Up to ``most`` shingles, those that recur in the most batches.

    They only come last in the order of shingles, so a missed one costs time, not results.
    """
    rows = (table.select(F.explode("recurring").alias("shingle")).groupBy("shingle").count()
            .orderBy(F.desc("count"), "shingle").limit(most).select("shingle").toPandas())
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def first_ones(n: np.ndarray | int, percent: int, shared: np.ndarray | int) -> np.ndarray | int:
    """How many first shingles of a set of n hold ``shared`` common ones with any similar set."""
    return n - -(-percent * n // 100) + shared


def to_share(n: np.ndarray | int) -> np.ndarray | int:
    """Entries of inverted lists that two similar large sets must have in common."""
    return 1 + n // 16


def dividing_size(counts: dict[int, int], percent: int, scan_cost: float = 4.0, largest: int = 200) -> int:
    """The set size up to which pairs of shingles cost less than scanning inverted lists."""
    sizes = np.arange(largest + 1)
    rows = np.array([counts.get(int(n), 0) for n in sizes])
    first = first_ones(sizes, percent, 2)
    pairs = np.cumsum(rows * first * (first - 1) / 2)
    scans = rows * first_ones(sizes, percent, to_share(sizes)) * scan_cost
    after = [scans[-(-percent * n // 100):].sum() for n in sizes]
    return int(np.argmin(pairs + after))


def postings(docs: DataFrame, words: int, percent: int, limit: int, frequent: np.ndarray, share: int = 0, shares: int = 1) -> DataFrame:
    """(entry, id, n, need): pairs of first shingles of small sets, single first shingles of large ones.

    Only one of ``shares`` equal shares of all entries is listed, always with all sets that hold them.
    """
    def entries(found: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        n, late = len(found), _among(found, frequent)
        ordered = np.concatenate([found[~late], found[late]])
        if n <= limit:
            first = np.sort(ordered[:first_ones(n, percent, 2)])
            a, b = np.triu_indices(len(first), 1)
            yield 1, mixed(first[a] * _ODD[3] + first[b])
        if 100 * n >= percent * limit:
            yield to_share(n), ordered[:first_ones(n, percent, to_share(n))]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for k in range(0, len(batch), 500):
                out = []
                for found in (shingle_set(t, words) for t in batch["_text"].iloc[k:k + 500]):
                    if len(found) > 3 and (name := digest(found)) not in seen:
                        seen.add(name)
                        out += [(name, len(found), need, keys[keys % np.uint64(shares) == share]) for need, keys in entries(found)]
                if out:
                    sizes = [len(keys) for *_, keys in out]
                    yield pd.DataFrame({"entry": np.concatenate([keys for *_, keys in out]).view(np.int64),
                                        **{c: np.repeat([o[i] for o in out], sizes) for i, c in enumerate(("id", "n", "need"))}})

    return docs.select("_text").mapInPandas(write, "entry long, id long, n int, need int")


def several(table: DataFrame, column: str) -> DataFrame:
    """The postings of entries that hold more than one value of ``column``."""
    entry = Window.partitionBy("entry")
    return (table.withColumns({"_low": F.min(column).over(entry), "_high": F.max(column).over(entry)})
            .where("_low < _high").drop("_low", "_high"))


def links_in_long_lists(entries: DataFrame, sets_for: Callable[[DataFrame], DataFrame], percent: int,
                        rows_per_block: int = 2_000) -> DataFrame:
    """Links (a, b) between sets of different parts that meet in long lists.

    Sets connected by such lists form a cluster. Those outside its largest part
    are compared with all of its sets, block against block. A task joins parts as
    it finds links, and returns only the links that joined some.
    """
    members = saved(entries.select("id", "part").distinct(), "jaccard-members")
    leads = entries.groupBy("entry").agg(F.min("id").alias("b"))
    edges = entries.join(leads, "entry").select(F.col("id").alias("a"), "b").where("a <> b").distinct()
    clusters = connected_components(edges).withColumnRenamed("node", "id")
    placed = saved(members.join(clusters, "id", "left").select("id", "part", F.coalesce("component", "id").alias("cluster")), "jaccard-clusters")
    parts = placed.groupBy("cluster", "part").count()
    mains = saved(parts.groupBy("cluster").agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.sum("count").alias("rows"),
                                               F.max("count").alias("most")).where("rows > most"), "jaccard-mains")
    blocks = {side: F.ceil(F.col(rows) / rows_per_block).cast("int") for side, rows in (("asked", "others"), ("found", "rows"))}
    rows = (placed.join(mains.withColumn("others", F.col("rows") - F.col("most")), "cluster")
            .join(sets_for(saved(placed.select("id"), "jaccard-nodes")), "id"))

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("id"), blocks[own]).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), blocks[other] - 1)))
                .select(*(F.col(c).alias(c) for c in ("cluster", "asked", "found", "id", "part", "shingles"))))

    def compare(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        links, above = [], {}

        def root(part: int) -> int:
            while above.get(part, part) != part:
                part = above[part]
            return part

        if len(asked) and len(found):
            sizes = found["shingles"].map(len).to_numpy()
            shingles, owner = np.concatenate(found["shingles"].to_list()), np.repeat(np.arange(len(found)), sizes)
            order = np.argsort(shingles, kind="stable")
            shingles, owner = shingles[order], owner[order]
            ids, parts_found = found["id"].to_numpy(), found["part"].to_numpy()
            for name, part, own in zip(asked["id"], asked["part"], asked["shingles"]):
                low, high = np.searchsorted(shingles, own), np.searchsorted(shingles, own, "right")
                places = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
                both = np.bincount(owner[places], minlength=len(found))
                for i in np.flatnonzero((100 * both >= percent * (len(own) + sizes - both)) & (parts_found != part)):
                    x, y = root(part), root(parts_found[i])
                    if x != y:
                        above[x] = y
                        links.append((name, ids[i]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    keys = ("cluster", "asked", "found")
    return (dealt(rows.where("part <> main"), "asked", "found").groupBy(*keys)
            .cogroup(dealt(rows, "found", "asked").groupBy(*keys)).applyInPandas(compare, "a long, b long"))


def pairs_in_short_lists(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets of different parts that share as many entries as similar sets must."""
    one, other = (entries.select("entry", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "need", "part"))) for side in "ab")
    return (one.join(other, "entry").where("part_a < part_b")
            .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            .groupBy(F.col("id_a").alias("a"), F.col("id_b").alias("b"), F.least("need_a", "need_b").alias("need"))
            .count().where("count >= need").select("a", "b").distinct())


def shared_entries(listed: DataFrame, groups: DataFrame) -> DataFrame:
    """The postings of entries that sets of different groups hold, with the group (``part``) and whether the list is ``long``."""
    listed = listed.repartition("entry").distinct()  # the windows over entries need this partitioning too
    shared = several(listed, "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    shared = several(shared.withColumn("part", F.coalesce("component", "id")).drop("component"), "part")
    return shared.withColumn("long", F.count("*").over(Window.partitionBy("entry")) > LONG_LIST)


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
                  most_frequent: int = 500_000, rows_per_pass: int = ROWS_PER_PASS) -> DataFrame:
    """Every document with its number of shingles and its group: the smallest key reachable over similar documents.

    Two documents are linked when ``100 * common >= percent * all`` shingles.
    Documents without words are linked with nothing; so are rows without a key,
    which are left out. Repeated rows give repeated results.

    Most entries of the inverted lists belong to one set only and are dropped once
    they are sorted. With over ``rows_per_pass`` documents that is done in up to
    two passes over the texts, each for a share of the entries, so that the disk
    never holds all of them.
    """
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    table = saved(described(docs, words), "jaccard-documents")
    classes = saved(table.where("n > 0").groupBy("id").agg(F.min("_key").alias("least_key"), F.count("*").alias("rows")), "jaccard-classes")

    def sets_for(nodes: DataFrame) -> DataFrame:
        return sets_of(docs, classes, nodes, words)

    keyed = saved(table.where("n > 3").select("id", "typical", F.explode("sketches").alias("sketch"))
                  .groupBy("id", "sketch").agg(F.max("typical").alias("typical")), "jaccard-sketches")
    leads = saved(keyed.groupBy("sketch").agg(F.max(F.struct("typical", "id")).alias("lead"), F.count("*").alias("members"))
                  .where("members > 1"), "jaccard-leads")
    near = (look_up(keyed.drop("typical"), leads, "sketch", "lead", "members", keyed.count()).where("id <> lead.id")
            .groupBy(F.col("id").alias("a")).agg(F.max("lead").alias("lead")).select("a", F.col("lead.id").alias("b")))
    near = saved(near, "jaccard-near")
    links = saved(similar(near, sets_for(nodes_of(near)), percent), "jaccard-links")
    groups = saved(connected_components(links, rounds=2), "jaccard-groups")

    sizes = {r["n"]: r["count"] for r in table.where("n <= 200 AND sketches IS NOT NULL").groupBy("n").count().collect()}
    limit, frequent = dividing_size(sizes, percent), frequent_shingles(table, most_frequent)
    passes = min(PASSES, 1 + table.count() // rows_per_pass)
    shared = reduce(DataFrame.union, [saved(shared_entries(postings(docs, words, percent, limit, frequent, k, passes), groups), "jaccard-entries")
                                      for k in range(passes)])
    pairs = saved(pairs_in_short_lists(shared.where("NOT long"), percent), "jaccard-pairs")
    more = similar(pairs, sets_for(nodes_of(pairs)), percent).union(links_in_long_lists(shared.where("long"), sets_for, percent))

    groups = saved(connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)), "jaccard-groups")
    placed = classes.join(groups, classes["id"] == groups["node"], "left").withColumn("component", F.coalesce("component", "id"))
    leasts = (placed.join(groups.select("component").distinct(), "component", "left_semi")
              .groupBy("component").agg(F.min("least_key").alias("group_key")))
    keys = saved(placed.join(leasts, "component", "left")
                 .select("id", "rows", F.coalesce("group_key", "least_key").alias("component_id")), "jaccard-keys")
    found = look_up(table.select("_key", "n", "id"), keys, "id", "component_id", "rows", table.count())
    return found.select(F.col("_key").alias(key), F.col("n").alias("n_shingles"),
                        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("_key")).alias("component_id"))
