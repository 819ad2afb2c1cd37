"""Readers for the landed tables, with declared schemas and a stable row order.

Several rules speak of "the first row" of a table (for example a party loaded
twice keeps its first row). Row order is taken from the file itself
(file path, then row index inside the file), which Parquet exposes through the
hidden ``_metadata`` column; it does not depend on how the scan is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROW_ORDER = "_row_order"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_ordered(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with an extra ``_row_order`` struct (file path, row index) for file order."""
    df = spark.read.parquet(table_path(folder, name))
    order = F.struct(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    return df.select("*", order.alias(ROW_ORDER))


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order``.

    Written as ``row_number() == 1`` so Spark plans a partial ``WindowGroupLimit``
    before the shuffle; a key repeated many times never reaches one task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


def latest_per_key(df: DataFrame, keys: list[str], seq: str = "load_seq") -> DataFrame:
    """Keep the row with the largest ``seq`` per key."""
    return first_per_key(df, keys, [F.col(seq).desc()])
