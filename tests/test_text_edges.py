"""Control characters in hashed payloads, long JSON lists, and staged rows without a source."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from listwarden.functions.coerce import json_to_list
from listwarden.operators.quality import quality_gate
from listwarden.sources.tables import read_table

from .conftest import data_dir


def test_json_lists_of_any_length(spark):
    long = ["x" * 1_000_000, 'q"\\' * 5_000]
    texts = [json.dumps(long), json.dumps(["a"] * 50_000), "[]", None, " ", "[1]", '["a",', '{"a": "b"}', '["a", null]']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r["v"] for r in rows.orderBy("i").select(json_to_list(F.col("t")).alias("v")).collect()]
    assert got == [long, ["a"] * 50_000] + [[]] * 7


def test_rows_without_a_source_are_rejected(spark):
    staged = read_table(spark, data_dir("sf0.001"), "staged_rows").limit(20).withColumn("fuente", F.lit(None).cast("string"))
    assert {r["accepted"] for r in quality_gate(staged).collect()} == {False}
