"""Keyed tables maintained by streaming jobs.

A keyed table is a folder of Parquet files that only ever grows: a micro-batch appends
its own rows, and readers take, for every key, the rows with the greatest version (all
rows of that version, so a key can own several rows).  Nothing stored is rewritten, so a
crash cannot lose rows, and a micro-batch that is written again after a restart changes
nothing: readers see its repeated rows once.  To shrink a long-lived table, write what
``read_keyed`` returns to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: list[str], version: str) -> DataFrame:
    """Rows whose version is the greatest among rows of the same key (ties all kept)."""
    newest_first = Window.partitionBy(*key).orderBy(F.col(version).desc())
    return df.withColumn("_rank", F.rank().over(newest_first)).where("_rank = 1").drop("_rank")


def append_latest(batch: DataFrame, path: str, key: list[str], version: str) -> None:
    """Add the newest rows of each key in ``batch`` to the keyed table at ``path``."""
    latest_rows(batch, key, version).write.mode("append").parquet(path)


def read_keyed(spark: SparkSession, path: str, key: list[str], version: str) -> DataFrame:
    """The newest rows of every key of the keyed table at ``path``."""
    return latest_rows(spark.read.parquet(path), key, version).distinct()
