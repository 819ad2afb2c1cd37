"""Stored steps: same rows back, no shuffle files left, session settings untouched."""

from listwarden.session import WRITE_CONF, materialize, new_work_path


def _shuffle_files(spark) -> int:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).getName().startswith("shuffle_") for i in range(files.size()))


def test_a_stored_step_removes_its_shuffle_files_and_restores_settings(spark):
    before, known = _shuffle_files(spark), {k: spark.conf.get(k, None) for k in WRITE_CONF}
    counts = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count().repartition(3, "k")
    back = materialize(counts, new_work_path(spark, "counts"))
    assert sorted(r["count"] for r in back.collect()) == [142] * 1 + [143] * 6
    assert _shuffle_files(spark) <= before
    assert {k: spark.conf.get(k, None) for k in WRITE_CONF} == known
