"""Shared steps of the jobs: reading the topic once per record, writing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybus.session import new_run_dir
from tallybus.sources.tables import read_table
from tallybus.sources.topics import distinct_records


def topic_records(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """The message topic's ``seq`` and ``cols`` (all when none), one row per record."""
    return distinct_records(read_table(spark, base_dir, "topic_messages"), *cols)


def write_table(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return a scan of what was written.

    Without ``folder`` the table goes to a fresh folder under the session's
    working folder; an existing ``folder`` is refused, never overwritten.  Reading the written files back cuts the lineage, so
    downstream stages and retries start from durable files.
    """
    spark = df.sparkSession
    target = folder or new_run_dir(spark, label)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
