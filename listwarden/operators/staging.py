"""The staging table: canonical rows per ingestion run, replaceable one run at a time.

Layout: ``<root>/data/run_id=<run>/gen=<generation>/`` holds the rows of one
write of one run, and ``<root>/generations`` is an append-only log of
(run_id, gen). A run's current rows are those of its latest logged generation,
so replacing a run never touches other runs, a replacement with no rows leaves
the run empty, and nothing is ever deleted in place (old generations can be
vacuumed offline). Many runs are replaced by one write, partitioned by run.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


class StagingTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        """``schema`` is the row schema including ``run_id`` (a string)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _new_gen(self) -> str:
        return f"g{time.time_ns():020d}{uuid.uuid4().hex[:8]}"

    def replace_runs(self, rows: DataFrame, run_ids: list[str] | None = None) -> None:
        """Replace every run present in ``rows`` (and every run in ``run_ids``, even with no rows)."""
        gen = self._new_gen()
        data = rows.select(*[f.name for f in self.schema.fields]).withColumn("gen", F.lit(gen))
        data.write.mode("append").partitionBy("run_id", "gen").parquet(f"{self.root}/data")
        present = rows.select("run_id").distinct()
        if run_ids:
            present = present.unionByName(
                self.spark.createDataFrame([(r,) for r in run_ids], "run_id string")).distinct()
        present.withColumn("gen", F.lit(gen)).write.mode("append").parquet(f"{self.root}/generations")

    def read(self) -> DataFrame:
        """Current rows of every run (latest generation per run)."""
        full = T.StructType(list(self.schema.fields) + [T.StructField("gen", T.StringType())])
        try:
            gens = self.spark.read.parquet(f"{self.root}/generations")
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)
        latest = gens.groupBy("run_id").agg(F.max("gen").alias("gen"))
        try:
            data = (self.spark.read.schema(full).option("basePath", f"{self.root}/data")
                        .parquet(f"{self.root}/data"))
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)
        # One row per run: the generation table is tiny next to the rows.
        return data.join(F.broadcast(latest), ["run_id", "gen"], "left_semi").drop("gen")


def dedupe_per_run(staged: DataFrame) -> DataFrame:
    """One row per (run_id, id_registro): the largest load_seq."""
    w = Window.partitionBy("run_id", "id_registro").orderBy(F.col("load_seq").desc())
    return staged.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
