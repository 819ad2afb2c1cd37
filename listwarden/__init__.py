"""listwarden: sanctions-watchlist consolidation and party screening on Apache Spark.

Every public operator takes DataFrames (or a SparkSession and a folder of Parquet
tables) and returns a lazy DataFrame; nothing row-level is collected to the driver.
"""

__version__ = "0.1.0"
