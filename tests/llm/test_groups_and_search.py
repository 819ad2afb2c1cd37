"""The similarity join, components, leak search and top-k search against brute force over small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from listwarden.llm.components import connected_components
from listwarden.llm import jaccard_join
from listwarden.llm.jaccard_join import dividing_size, first_ones, group_similar, postings, sets_of, shingle_set, to_share
from listwarden.llm.maxscore_search import search
from listwarden.llm.template_decontamination import find_leaks

from .conftest import WORDS, prose


def brute_groups(rows):
    sets = {}
    for key, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {k: (len(sets[k]), root(k)) for k in keys}


def edited(text, seed, share):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) if rng.random() < share else w for w in text.split(" "))


def test_groups_equal_brute_force(spark, odd_texts):
    texts = list(odd_texts)
    for seed in range(40):
        base = prose(seed + 10, random.Random(seed).choice([4, 5, 8, 9, 10, 14, 25, 60, 200, 400]))
        texts += [base, base.upper()] + [edited(base, seed * 9 + k, 0.03) for k in range(3)]
        texts += [" ".join(base.split(" ")[1:]), base + " end", prose(999, 60) + " " + base]
    family = prose(5000, 150)
    texts += [edited(family, k, 0.015) for k in range(120)]  # many near copies of one text
    rows = [(i * 3 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("id", F.lit("other"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in group_similar(docs).collect()}
    assert got == brute_groups(rows)


def test_groups_of_an_empty_table(spark):
    assert group_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_entries_are_listed_in_shares_that_add_up(spark):
    texts = [" ".join(f"w{(i * k) % 23}" for k in range(9 + i % 7)) for i in range(12)]
    docs = spark.createDataFrame([(t,) for t in texts], "_text string")
    none = np.zeros(0, np.uint64)
    whole = sorted(postings(docs, 5, 80, 6, none).collect())
    shares = [postings(docs, 5, 80, 6, none, k, 3).collect() for k in range(3)]
    assert all(shares) and sorted(sum(shares, [])) == whole


def test_sets_are_read_without_shuffling_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a b c d e f{i}") for i in range(40)], "_key long, _text string")
    firsts = docs.select((F.col("_key") + 100).alias("id"), F.col("_key").alias("least_key"))
    plans, store = [], jaccard_join.saved

    def noted(table, name):
        plans.append((name, table._jdf.queryExecution().executedPlan().toString()))
        return store(table, name)

    monkeypatch.setattr(jaccard_join, "saved", noted)
    found = sets_of(docs, firsts, firsts.select("id"), 5, most_keys=10).collect()
    assert {r["id"]: r["shingles"] for r in found} == {i + 100: shingle_set(f"a b c d e f{i}").view(np.int64).tolist() for i in range(40)}
    reads = [plan for name, plan in plans if name == "jaccard-sets"]
    assert len(reads) > 1 and all("BroadcastHashJoin" in plan for plan in reads)


def test_prefix_lengths_hold_the_promised_common_ones():
    rng = random.Random(3)
    for _ in range(2000):
        n = rng.randint(4, 300)
        a = set(rng.sample(range(10_000), n))
        b = set(rng.sample(sorted(a), rng.randint(-(-4 * n // 5), n))) | {20_000 + i for i in range(rng.randint(0, n // 5))}
        if len(a & b) / len(a | b) < 0.8:
            continue
        for need in {2, min(to_share(len(a)), to_share(len(b)))}:
            heads = [set(sorted(s, key=hash)[:first_ones(len(s), 80, need)]) for s in (a, b)]
            assert len(heads[0] & heads[1]) >= need


def test_dividing_size_is_the_cheapest():
    assert dividing_size({10: 100}, 80) >= 10
    assert dividing_size({150: 100}, 80) < 150


def test_shingles_keep_ascii_rules():
    assert set(shingle_set("A b\tc\x0bd  E f")) == set(shingle_set("a b c d e f"))
    assert len(shingle_set("a b c d e f")) == 2 and len(shingle_set("a b")) == 1
    assert set(shingle_set("É b c d e")) != set(shingle_set("é b c d e"))


@pytest.mark.parametrize("shape", ["path", "star", "random"])
def test_components_equal_union_find(spark, shape):
    rng = random.Random(1)
    edges = {"path": [(i, i + 1) for i in range(60)], "star": [(i, 50) for i in range(100)],
             "random": [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]}[shape]
    group = {n: n for e in edges for n in e}
    for _ in range(len(group)):
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {n: got.get(n, n) for n in group} == group


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 12)) / 3
    vectors[::4] = vectors[1]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(500, None), (550, [0.1] * 11 + [None]), (600, [float("nan")] * 12), (650, [float("inf")] * 12), (700, [0.5, 0.5]), (750, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    got = {}
    for r in search(table, table.where("vec_id % 50 = 0"), rows_per_shard=90, queries_per_block=3).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    whole = {i: np.zeros(12, np.int64) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    for i in whole:
        v = np.floor(256 * np.array(dict(rows)[i], np.float32).astype(float)).astype(np.int64)
        whole[i][:len(v)] = v
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert got.pop(q) == {k + 1: (i, -s) for k, (s, i) in enumerate(best)}
    assert not got


def test_search_in_few_rows_and_none(spark):
    table = spark.createDataFrame([(50, [1.0]), (51, [0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in search(table, table.where("vec_id = 50")).collect()] == [(50, 1, 51, 256 * 128)]
    assert search(table.limit(0), table.limit(0)).count() == 0


def test_leaks_survive_other_numbers_and_names(spark, odd_texts):
    # Made-up benchmark questions and documents that hold them, changed or not.
    item = "If Anna buys 12 kg of apples and gives 5 kg to Boris how many apples does Anna still have at home"
    changed = item.replace("Anna", "Clara").replace("12", "47").replace("5 kg", "9 lb").replace("Boris", "David")
    mixed = "If Clara buys 12 kg of apples and gives 5 kg to Boris how many apples does Emma still have at home"
    docs = [(1, f"{prose(1, 50)} {item} {prose(2, 50)}"), (2, f"{prose(3, 50)} {changed}? {prose(4, 50)}"),
            (3, prose(5, 300)), (4, " ".join(item.split()[:8]) + prose(6, 50)), (None, item), (2, changed)]
    docs += [(100 + i, t) for i, t in enumerate(odd_texts)]
    items = [(7, item), (8, None), (9, ""), (10, "never"), (11, "Anna Boris 12 Clara 13"), (7, item)]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item", F.lit("x")).withColumn("template", F.lit("y"))
    items = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in find_leaks(docs, items).collect()) == [(1, 7), (2, 7)]
    alone = spark.createDataFrame([(1, mixed)], "doc_id long, text string")
    assert find_leaks(alone, items, consistency=0.95).count() == 0
    assert find_leaks(docs.limit(0), items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_beside_similar_sentences_and_variants(spark):
    # Made-up benchmark questions and documents that hold them.
    alike = "Tom has 5 apples. Ann has 3 apples. Bob has 7 apples. How many apples do the three friends have together when they meet at noon"
    item = "If Anna buys 12 kg of apples and gives 5 kg to Boris how many apples does Anna still have at home"
    variant = item.replace("Anna", "Clara").replace("12", "47").replace("5 kg", "9 lb").replace("Boris", "David")
    mixed = "If Clara buys 12 kg of apples and gives 5 kg to Boris how many apples does Emma still have at home"
    docs = [(1, f"{prose(1, 50)} {alike} {prose(2, 50)}"), (2, f"{item}. {prose(3, 9)} {variant}"), (3, f"{variant} {item} {variant}"),
            (4, alike.replace("friends have", "old friends have")), (5, item.replace(" how", f" {prose(4, 200)} how")), (6, mixed)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(7, alike), (8, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["consistent"] for r in find_leaks(docs, items, coverage=0.7, consistency=0.95).collect()}
    assert found == {(1, 7): 1.0, (2, 8): 1.0, (3, 8): 1.0, (4, 7): 1.0, (5, 8): 1.0}


def test_leaks_in_other_capitals_with_attached_units_and_of_few_words(spark, odd_texts):
    # Made-up benchmark questions and documents that hold them.
    item = "If Anna buys 12kg of apples and gives 5 kg to Boris how many apples does Anna still have at home"
    docs = [(1, f"{prose(1, 40)} {item.lower()} {prose(2, 40)}"), (2, f"{prose(1, 40)} {item.upper()}"), (3, item.replace("12kg", "47kg")),
            (4, item.replace("12kg", "12 kg")), (5, f"{prose(3, 40)} who wrote faust? {prose(4, 40)}"), (6, "Who wrote Hamlet? Who read Faust?"),
            (7, item.lower().replace("anna", "clara").replace("apples", "pears").replace("how many", "which of the"))]
    docs += [(100 + i, t) for i, t in enumerate(odd_texts)] + [(200 + i, prose(200 + i, 400)) for i in range(20)]
    items = [(7, item), (8, "Who wrote Faust?"), (9, "Define entropy")]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("raw", F.lit("x"))
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 7), (2, 7), (3, 7), (4, 7), (5, 8)]


def test_repeated_rows_are_searched_once(spark):
    rows = [(i, [float(i % 7), 1.0, float(i)]) for i in range(60)] * 2 + [(5, [0.0, 0.0, 0.0])]
    rows = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search(rows, rows.where("vec_id = 50")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 59), (2, 58), (3, 57), (4, 56), (5, 55)]
