"""Helpers shared by the text operators: bounded samples, size-checked broadcasts, joins on hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwarden.session import saved

BROADCAST_ROWS = 1_000_000


def sample_ids(table: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` values of ``key``, those with the smallest hashes: the same ones in every run."""
    return (table.select(key).where(F.col(key).isNotNull()).distinct()
            .orderBy(F.xxhash64(key), key).limit(rows))


def small_side(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table for broadcast if it holds at most ``rows`` rows; else leave the join to shuffle."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def look_up(rows: DataFrame, table: DataFrame, key: str, value: str, size: str, total: int) -> DataFrame:
    """Left-join ``value`` of ``table`` (one row per ``key``) to ``rows``, however often one key occurs.

    ``size`` counts the rows of each key. Keys with over a thousandth of all
    ``total`` rows number fewer than a thousand, so they are broadcast; the rows
    of every other key go through an ordinary join. ``rows`` needs no free names
    but ``value`` and those that begin with ``_hot``.
    """
    hot = table.where(F.col(size) * 1000 > total).select(F.col(key).alias("_hot_key"), F.col(value).alias("_hot_value"),
                                                         F.lit(True).alias("_hot"))
    cold = table.where(F.col(size) * 1000 <= total).select(F.col(key).alias("_hot_other"), F.col(value))
    first = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
    rest = first.where(F.col("_hot").isNull()).join(cold, F.col(key) == F.col("_hot_other"), "left")
    done = first.where(F.col("_hot")).withColumn(value, F.col("_hot_value"))
    return done.select(*rows.columns, value).unionByName(rest.select(*rows.columns, value))


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
