"""Labelled party sets derived from the master watchlist.

A labelled set mixes invented parties that are not on the list (label 0) with
positives made from sampled list records (label 1): unchanged, with a one
character typo, cut to first tokens, under an alias, and with a document but a
weakened name. Every random choice is a hash of (seed, case, record or draw id),
so the set is the same under any partitioning and on every rerun.

Samples are top-n selections by a hash order (``orderBy(...).limit(n)``), which
Spark plans as a per-partition top-n followed by a merge of those; the master
is never sorted or gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import first_token, match_key, py_strip
from ..schemas import PARTY_COLUMNS

NATURAL = "PERSONA_NATURAL"
JURIDICAL = "PERSONA_JURIDICA"
DEFAULT_SEED = 42
DEFAULT_PER_CASE = 160
DEFAULT_NEGATIVES = 9200
INDIVIDUAL_SHARE = 0.85
CASES = ("any", "doc", "alias")
POSITIVE_KINDS = ("exact", "typo", "partial", "alias", "document")


# --------------------------------------------------------------------------- seeded randomness

def _h(*parts: Column | str | int) -> Column:
    """A non-negative 63-bit hash of the given parts (strings and ints taken literally)."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.xxhash64(*cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def uniform(*parts: Column | str | int) -> Column:
    """A uniform draw in [0, 1) determined by the parts."""
    return (_h(*parts) % F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)


def randint(lo: int, hi: int, *parts: Column | str | int) -> Column:
    """A uniform integer in [lo, hi] determined by the parts."""
    return (F.lit(lo) + _h(*parts) % F.lit(hi - lo + 1)).cast("bigint")


# Countries of residence for listed subjects without a nationality.
RESIDENCES = ["COLOMBIA", "ECUADOR", "MEXICO", "PANAMA", "PERU", "SPAIN", "UNITED STATES", "VENEZUELA"]


def choice(values: list[str], *parts: Column | str | int) -> Column:
    """One of ``values`` chosen by the parts."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (_h(*parts) % F.lit(len(values))).cast("int") + 1)


# --------------------------------------------------------------------------- samples

def _md5_order(seed: int, tag: str, id_col: Column) -> Column:
    return F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(tag), id_col))


def _non_blank_aliases(aliases: Column) -> Column:
    return F.filter(F.coalesce(aliases, F.array().cast("array<string>")),
                    lambda a: a.isNotNull() & (py_strip(a) != ""))


def eligible(master: DataFrame, case: str) -> DataFrame:
    """Records eligible for a sample case: any, with a document, or with a non-blank alias."""
    if case == "any":
        return master
    if case == "doc":
        return master.filter(F.col("numero_documento").isNotNull() & (F.trim(F.col("numero_documento")) != ""))
    if case == "alias":
        return master.filter(F.size(_non_blank_aliases(F.col("aliases"))) > 0)
    raise ValueError(f"unknown sample case {case!r}")


def sample_records(master: DataFrame, case: str = "any", n: int = DEFAULT_PER_CASE,
                   seed: int = DEFAULT_SEED, tag: str | None = None) -> DataFrame:
    """The first ``n`` eligible records by md5(seed|tag|id_registro), then id_registro.

    Adds ``sample_case`` and ``draw_rank`` (1..n). ``tag`` defaults to the case;
    independent draws of the same case use different tags.
    """
    order = _md5_order(seed, tag or case, F.col("id_registro"))
    top = (eligible(master, case).withColumn("_o", order)
           .orderBy("_o", "id_registro").limit(n))
    w = Window.orderBy("_o", "id_registro")
    return (top.withColumn("draw_rank", F.row_number().over(w))
               .withColumn("sample_case", F.lit(case)).drop("_o"))


# --------------------------------------------------------------------------- positives

def document_type(numero: Column, tipo_sujeto: Column) -> Column:
    """NULL without a number; NIT for organisations; PASAPORTE if it holds a letter; else CC."""
    return (F.when(numero.isNull() | (numero == ""), F.lit(None).cast("string"))
             .when(tipo_sujeto == JURIDICAL, F.lit("NIT"))
             .when(numero.rlike(r"\p{L}"), F.lit("PASAPORTE"))
             .otherwise(F.lit("CC")))


def as_party(sample: DataFrame, kind: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A sampled record as an unchanged positive party (label 1).

    Nationality is the first listed one (NULL when there is none). So is the
    residence; without a nationality it is one of ``RESIDENCES``, chosen by the record's id.
    """
    nat = F.try_element_at(F.col("nacionalidad"), F.lit(1))
    nat = F.when(py_strip(nat) != "", nat)
    return sample.select(
        "id_registro", "draw_rank", F.lit(kind).alias("case"),
        "tipo_sujeto", "nombres", "apellidos", "fecha_nacimiento", nat.alias("nacionalidad"),
        "numero_documento", document_type(F.col("numero_documento"), F.col("tipo_sujeto")).alias("tipo_documento"),
        F.coalesce(nat, choice(RESIDENCES, seed, "residence", F.col("id_registro"))).alias("pais_residencia"), F.lit(1).alias("coincidencia"), "aliases")


def one_char_typo(s: Column, *parts: Column | str | int) -> Column:
    """The trimmed text as mistyped on a keyboard: one character left out or struck twice.

    NULL, empty and one-character values stay as they are.
    """
    text = py_strip(s)
    at = (_h(*parts, "at") % F.greatest(F.length(text), F.lit(1))).cast("int") + 1
    before, struck, after = F.substr(text, F.lit(1), at - 1), F.substr(text, at, F.lit(1)), F.substr(text, at + 1)
    times = F.when(uniform(*parts, "twice") < 0.5, 2).otherwise(0)
    return F.when(F.length(text) > 1, F.concat(before, F.repeat(struck, times), after)).otherwise(s)


def positives_typo(parties: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A typo in names (70 percent of parties) or in surnames (30 percent)."""
    key = F.col("id_registro")
    on_names = uniform(seed, "typo-field", key) < F.lit(0.7)
    return (parties
            .withColumn("nombres", F.when(on_names, one_char_typo(F.col("nombres"), seed, "typo-n", key))
                        .otherwise(F.col("nombres")))
            .withColumn("apellidos", F.when(~on_names, one_char_typo(F.col("apellidos"), seed, "typo-a", key))
                        .otherwise(F.col("apellidos"))))


def positives_partial(parties: DataFrame) -> DataFrame:
    """First token of names and of surnames."""
    return (parties.withColumn("nombres", first_token(F.col("nombres")))
                   .withColumn("apellidos", first_token(F.col("apellidos"))))


def alias_pick(aliases: Column, id_col: Column, seed: int = DEFAULT_SEED) -> Column:
    """The non-blank alias at pmod(h, k) + 1, h the first 8 hex digits of md5(seed|id)."""
    ok = _non_blank_aliases(aliases)
    h = F.conv(F.substring(F.md5(F.concat_ws("|", F.lit(str(seed)), id_col)), 1, 8), 16, 10).cast("bigint")
    return F.try_element_at(ok, (F.pmod(h, F.size(ok)) + 1).cast("int"))


def positives_alias(parties: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """An alias of the record as names; surnames kept."""
    pick = alias_pick(F.col("aliases"), F.col("id_registro"), seed)
    return parties.withColumn("nombres", F.coalesce(pick, F.col("nombres")))


def positives(master: DataFrame, kind: str, n: int = DEFAULT_PER_CASE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Positive parties of one kind: exact, typo, partial, alias or document.

    exact and partial share the ``any`` sample; typo draws its own ``any`` sample.
    """
    if kind == "exact":
        return as_party(sample_records(master, "any", n, seed), kind, seed)
    if kind == "partial":
        return positives_partial(as_party(sample_records(master, "any", n, seed), kind, seed))
    if kind == "typo":
        return positives_typo(as_party(sample_records(master, "any", n, seed, tag="typo"), kind, seed), seed)
    if kind == "alias":
        return positives_alias(as_party(sample_records(master, "alias", n, seed), kind, seed), seed)
    if kind == "document":
        return positives_partial(as_party(sample_records(master, "doc", n, seed), kind, seed))
    raise ValueError(f"unknown positive kind {kind!r}")


# --------------------------------------------------------------------------- negatives

def list_words(values: DataFrame, most: int) -> list[str]:
    """Up to ``most`` distinct upper-case words of a one-column table, those with the smallest hashes."""
    words = values.select(F.explode(F.split(F.upper(F.col(values.columns[0])), r"[^\p{L}]+")).alias("word"))
    chosen = words.where(F.length("word") > 2).distinct().orderBy(F.xxhash64("word"), "word").limit(most)
    return [r["word"] for r in chosen.collect()]


def negatives(master: DataFrame, n: int = DEFAULT_NEGATIVES, seed: int = DEFAULT_SEED, vocabulary: int = 300) -> DataFrame:
    """``n`` invented parties, unique by type and name, none of them listed, label 0.

    Names recombine up to ``vocabulary`` words each of the listed names and
    surnames, so they look like listed ones. Exactly 85 percent (rounded) are
    individuals, the others companies. Names with a listed record's screening key
    are left out. Raises ValueError if the words don't give ``n`` parties.
    Columns: the party columns plus ``draw``.
    """
    given, family = (list_words(master.select(c), vocabulary) for c in ("nombres", "apellidos"))
    places = list_words(master.select(F.explode("nacionalidad")), vocabulary) or ["UNKNOWN"]
    family = family or given
    if n and not given:
        raise ValueError("the list holds no names to make parties from")
    people = round(n * INDIVIDUAL_SHARE)
    listed = master.select(match_key(F.concat_ws(" ", "nombres", "apellidos")).alias("_mk")).distinct()

    draw = F.col("draw")
    nothing = F.lit(None).cast("string")

    def drawn(kind: str, wanted: int, first: int) -> DataFrame:
        person = kind == NATURAL
        words = [choice(family if k > 1 else given, seed, kind, k, draw) for k in range(4)]
        born = F.date_add(F.lit("1950-01-01").cast("date"), (_h(seed, "born", draw) % F.lit(20_000)).cast("int"))
        place = choice(places, seed, kind, "place", draw)
        rows = master.sparkSession.range(first, first + 2 * wanted + 100).withColumnRenamed("id", "draw").select(
            "draw", F.lit(kind).alias("tipo_sujeto"),
            (F.concat_ws(" ", *words[:2]) if person else F.concat_ws(" ", *words[1:], F.lit("SA"))).alias("nombres"),
            (F.concat_ws(" ", *words[2:]) if person else nothing).alias("apellidos"),
            (born.cast("string") if person else nothing).alias("fecha_nacimiento"),
            (place if person else nothing).alias("nacionalidad"),
            randint(10 ** 9, 10 ** 10 - 1, seed, kind, "document", draw).cast("string").alias("numero_documento"),
            F.lit("CC" if person else "NIT").alias("tipo_documento"), place.alias("pais_residencia"))
        unique = rows.groupBy(rows["nombres"], rows["apellidos"]).agg(F.min(F.struct(*rows.columns)).alias("r")).select("r.*")
        free = unique.withColumn("_mk", match_key(F.concat_ws(" ", "nombres", "apellidos"))).join(listed, "_mk", "left_anti")
        return free.drop("_mk").orderBy("draw").limit(wanted)

    kept = drawn(NATURAL, people, 0).unionByName(drawn(JURIDICAL, n - people, 4 * n + 1000))
    if (made := kept.count()) < n:
        raise ValueError(f"only {made} of {n} parties can be made from the listed names")
    return kept.select("draw", *[c for c in PARTY_COLUMNS if c not in ("id_tercero", "coincidencia")],
                       F.lit(0).alias("coincidencia"))


# --------------------------------------------------------------------------- the set

def labelled_set(master: DataFrame, n_negatives: int = DEFAULT_NEGATIVES, per_case: int = DEFAULT_PER_CASE,
                 seed: int = DEFAULT_SEED, id_offset: int = 0) -> DataFrame:
    """Negatives, then exact, typo, partial, alias and document positives, with ids T0000000 on.

    Ids follow (block, rank in block); every block is bounded by its parameter, so
    the numbering window runs over at most ``n_negatives + 5 * per_case`` rows.
    """
    neg = negatives(master, n_negatives, seed).select(
        F.lit(0).alias("_block"), F.col("draw").alias("_rank"), F.lit(None).cast("string").alias("id_registro"),
        F.lit("negative").alias("case"), *[c for c in PARTY_COLUMNS if c != "id_tercero"])
    parts = [neg]
    for b, kind in enumerate(POSITIVE_KINDS, start=1):
        p = positives(master, kind, per_case, seed)
        parts.append(p.select(F.lit(b).alias("_block"), F.col("draw_rank").cast("bigint").alias("_rank"),
                              "id_registro", "case", *[c for c in PARTY_COLUMNS if c != "id_tercero"]))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    w = Window.orderBy("_block", "_rank")
    ids = F.format_string("T%07d", F.lit(id_offset) + F.row_number().over(w) - 1)
    return allp.select(ids.alias("id_tercero"), *[c for c in PARTY_COLUMNS if c != "id_tercero"],
                       "case", "id_registro")


def profile(parties: DataFrame) -> DataFrame:
    """Rows, distinct parties, missing and placeholder documents per subject type and label."""
    doc = F.trim(F.col("numero_documento"))
    return (parties.groupBy("tipo_sujeto", "coincidencia")
                   .agg(F.count(F.lit(1)).alias("n_rows"),
                        F.countDistinct("id_tercero").alias("n_parties"),
                        F.count_if(doc.isNull() | (doc == "")).alias("n_no_doc"),
                        F.count_if(doc == "0").alias("n_hot_doc")))
