"""The dataset manifest against a plain recursive hash tree, and its proofs against changed rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from listwarden.llm.merkle_manifest import FIELDS, build_manifest, folded, proof_digest, row_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = {**dict(zip(("doc_id", "text", "lang", "source", "n_chars"), row))}
    return digest(*["-" if values[f] is None else f"{len(str(values[f]).encode())}:{values[f]}" for f in FIELDS])


def plain_tree(nodes, arity):
    """The root, and per node its siblings from the bottom up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(places):
            first = p - p % arity
            paths[i] += nodes[first:p] + nodes[p + 1:first + arity]
            places[i] = p // arity
        nodes = [digest(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], paths


def plain_manifest(rows, arity):
    langs = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        langs.setdefault(row[2], []).append(row)
    names = sorted(langs, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf(r) for r in langs[g]], arity) for g in names]
    root, above = plain_tree([t[0] for t in trees], arity)
    return sorted((str(r[0]), leaf(r), tree[0], root, digest(*path, *up))
                  for g, tree, up in zip(names, trees, above) for r, path in zip(langs[g], tree[1]))


@pytest.fixture(scope="module")
def rows(odd_texts):
    texts = [*odd_texts, *(f"text {i}" for i in range(700))]  # over two blocks of the tree in one language
    made = [(i * 37 % 10_007, t, "en", "a", len(t or "")) for i, t in enumerate(texts)]
    return made + [(None, None, None, None, None), (None, "x", "en", None, 1), (5, "ß", "", "é", None), (6, "one", "zz", "a", 3),
                   (7, "two", "é", "a", 3), (7, "two", "é", "a", 3), (8, "three", "é", "a", 5)]


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_equals_plain_tree(spark, rows, arity):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("root", F.lit("other")).withColumn("_total", F.lit(1))
    found = build_manifest(docs, arity=arity).select("doc_id", "leaf", "subroot", "root", proof_digest("path")).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == plain_manifest(rows, arity)


def test_only_unchanged_rows_lead_to_the_root(spark, rows):
    changed = [F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")) if f == "text" else F.col(f)
               for f in FIELDS]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = build_manifest(docs, keep={"claimed": row_digest(changed)}).select(
        "doc_id", "leaf", "claimed", "root", folded("leaf", "path").alias("own"), folded("claimed", "path").alias("other")).collect()
    assert all(r.own == r.root for r in found)
    assert all((r.other == r.root) == (r.claimed == r.leaf) for r in found)
    assert sum(r.claimed != r.leaf for r in found) > 300


def test_empty_table_and_single_row(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
    one = (3, "a", "en", "b", 1)
    row = build_manifest(spark.createDataFrame([one], SCHEMA)).first()
    assert (row.leaf, row.subroot, row.root, row.path) == (leaf(one), leaf(one), leaf(one), [])
