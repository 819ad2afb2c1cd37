"""Benchmark items in documents, even when their numbers, names or units were changed.

Texts become templates: numbers, capitalised words and units of measure turn into
typed placeholders. Windows of template words are joined by hash between items and
documents, for copies in lower or upper case also with the items' names kept. An item counts as leaked when a document holds most of its windows and
each of its original values meets one and the same value there. Both are checked for
each place where the item may stand, so that similar sentences and further variants
of the item in the same document don't blur an exact copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwarden.llm.tables import saved, small_side

UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr hours minutes seconds days weeks months years "
         "percent dollars euros pounds cents usd eur gbp k c f w kw kwh v a hz mhz ghz kb mb gb tb").split()
NUMBER, NAME, UNIT = "\u0001", "\u0002", "\u0003"


def _clean(text: Column) -> Column:
    return F.concat(F.lit(" "), F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}\s]+", ""), F.lit(" "))


def _split(text: Column) -> Column:
    return F.filter(F.split(text, r"[\s ]+"), lambda w: w != "")


def plain_words(text: Column) -> Column:
    """A text's words without punctuation, as written; null texts have none. A unit behind a number is a word of its own."""
    return _split(F.regexp_replace(_clean(text), r"(?<=[\s ])(\p{N}+)(?=\p{L})", "$1 "))


def template_words(text: Column, names: bool = True) -> Column:
    """The same words as a template: one placeholder for each number, unit after a number and, with ``names``, capitalised word."""
    numbers = F.regexp_replace(_clean(text), r"(?<=[\s ])\p{N}+[\s ]?(?=[\s\p{L}\p{N} ])", f"{NUMBER} ")
    words = F.regexp_replace(numbers, rf"(?i)(?<={NUMBER}\s)(?:{'|'.join(UNITS)})(?=[\s ])", UNIT)
    if names:
        words = F.regexp_replace(words, r"(?<=[\s ])\p{Lu}\p{Ll}+(?=[\s ])", NAME)
    return _split(F.lower(words))


def windows(words: str, size: int, *more: str) -> Column:
    """One struct per run of ``size`` words: its hash and place, the run itself, and the same run of every further word column."""
    def at(i: Column) -> Column:
        return F.struct(F.xxhash64(F.slice(words, i, size)).alias("hash"), i.alias("at"), F.slice(words, i, size).alias("template"),
                        *(F.slice(c, i, size).alias(c) for c in more))

    return F.when(F.size(words) >= size, F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), at)).otherwise(F.array())


def hashes(words: str, size: int) -> Column:
    """The hashes alone."""
    return F.when(F.size(words) >= size, F.transform(F.sequence(F.lit(1), F.size(words) - size + 1),
                                                     lambda i: F.xxhash64(F.slice(words, i, size)))).otherwise(F.array())


def worded(rows: DataFrame, text: str, *keep: str) -> DataFrame:
    """``keep`` and the word columns of a text: ``raw``, ``open`` (a template without names) and ``lower``."""
    return (rows.select(*keep, template_words(F.col(text)).alias("open"), plain_words(F.col(text)).alias("raw"), F.col(text).alias("_text"))
            .select(*keep, "raw", "open", F.transform("raw", lambda w: F.lower(w)).alias("lower"), "_text"))


def placed(matches: DataFrame) -> DataFrame:
    """For each place where an item may stand in a document, every window of the item with its nearest match.

    A place is the distance (``shift``) between a window's positions in document
    and item. Words added or left out move the rest of a copy, so matches up to
    the item's length (``reach``) away belong to the place too.
    """
    zone = F.floor(F.col("shift") / F.col("reach"))
    places = matches.select("doc", "item", F.col("shift").alias("place"), zone.alias("zone")).distinct()
    around = matches.withColumn("zone", F.explode(F.array(zone - 1, zone, zone + 1))).join(places, ["doc", "item", "zone"])
    away = F.abs(F.col("shift") - F.col("place"))
    return (around.where(away <= F.col("reach")).groupBy("doc", "item", "place", "at", "hash")
            .agg(F.min(F.struct(away.alias("away"), "shift", "slots")).alias("nearest"))
            .select("doc", "item", "place", "hash", "nearest.slots"))


def shares(matches: DataFrame, totals: DataFrame, *by: str) -> DataFrame:
    """``covered`` and ``consistent`` of the matches of each document and item, and of each value of ``by``."""
    keys = ["doc", "item", *by]
    covered = (matches.groupBy(keys).agg(F.size(F.collect_set("hash")).alias("found")).join(totals, "item")
               .select(*keys, (F.col("found") / F.col("windows")).alias("covered")))
    values = matches.select(*keys, F.explode("slots").alias("s")).groupBy(*keys, "s.was", "s.now").count()
    steady = (values.groupBy(*keys, "was").agg(F.max("count").alias("most"), F.sum("count").alias("all"))
              .groupBy(keys).agg((F.sum("most") / F.sum("all")).alias("consistent")))
    return covered.join(steady, keys, "left").select("doc", "item", "covered", F.coalesce("consistent", F.lit(1.0)).alias("consistent"))


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", size: int = 5, coverage: float = 0.8, consistency: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item it contains, with both shares.

    ``covered`` is the share of the item's distinct windows found in the
    document; ``consistent`` the share of replaced values that meet the value
    which most often stands in their place. Both describe the place that fits
    best, or the whole document where the item's parts are scattered. Each item is
    searched with its names open and with its names in lower case, which finds copies in
    lower or upper case, as no word there looks like a name; the better result counts. Windows of placeholders alone say nothing
    and don't count. An item of two words to ``size`` - 1 is one window of its own words, in any
    capitals. Items of one word, null or empty texts and rows without a key match nothing. Repeated rows
    give one pair.
    """
    literal = F.exists("template", lambda w: ~w.isin(NUMBER, NAME, UNIT))
    asked_words = (worded(items.where(F.col(item_key).isNotNull()), item_text, item_key)
                   .withColumn("named", template_words(F.col("_text"), names=False)))
    short = saved(asked_words.where(F.size("raw").between(2, size - 1)), "short-items")
    lengths = sorted(r[0] for r in short.select(F.size("raw")).distinct().collect())  # at most size - 2 numbers

    def item_windows(rows: DataFrame, words: str, length: int) -> DataFrame:
        return rows.select(F.struct(F.col(item_key).alias("id"), F.lit(words).alias("form")).alias("item"), F.size(words).alias("reach"),
                           F.explode(windows(words, length, "raw")).alias("w")).select("item", "reach", "w.*")

    asked = item_windows(asked_words, "open", size).unionByName(item_windows(asked_words, "named", size))
    for length in lengths:
        asked = asked.unionByName(item_windows(short.where(F.size("raw") == length), "lower", length))
    asked = saved(asked.withColumnRenamed("raw", "item_raw").where(literal), "leak-items")
    distinct = small_side(saved(asked.select("item", "hash").distinct(), "leak-windows"))
    totals = distinct.groupBy("item").agg(F.count("*").alias("windows"))

    forms = [("open", size), *(("lower", n) for n in lengths)]
    named = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("doc_text"))
    seen = (worded(named, "doc_text", "doc")
            .select("doc", F.explode(F.concat(*(hashes(*f) for f in forms))).alias("hash")))
    found = (seen.join(distinct, "hash").distinct().groupBy("doc", "item").count().join(totals, "item")
             .select("doc", "item", (F.col("count") / F.col("windows")).alias("covered")).where(F.col("covered") >= coverage))
    found = saved(found, "leak-candidates")

    suspects = named.join(small_side(saved(found.select("doc").distinct(), "leak-documents")), "doc", "left_semi")
    texts = (worded(suspects, "doc_text", "doc").select("doc", F.explode(F.concat(*(windows(*f, "raw") for f in forms))).alias("w"))
             .select("doc", "w.hash", "w.template", F.col("w.at").alias("doc_at"), F.col("w.raw").alias("doc_raw")))
    slots = F.transform(F.filter(F.arrays_zip("template", "item_raw", "doc_raw"), lambda s: s["template"].isin(NUMBER, NAME, UNIT)),
                        lambda s: F.struct(s["item_raw"].alias("was"), s["doc_raw"].alias("now")))
    matches = saved(texts.join(small_side(asked.drop("template")), "hash").join(small_side(found), ["doc", "item"], "left_semi")
                    .select("doc", "item", "hash", "at", "reach", (F.col("doc_at") - F.col("at")).alias("shift"), slots.alias("slots")),
                    "leak-matches")
    fits = (shares(matches, totals).unionByName(shares(placed(matches), totals, "place"))
            .where((F.col("covered") >= coverage) & (F.col("consistent") >= consistency)))
    return (fits.groupBy("doc", "item.id").agg(F.max(F.struct("consistent", "covered")).alias("best"))
            .select(F.col("doc").alias(key), F.col("id").alias(item_key), "best.covered", "best.consistent"))
