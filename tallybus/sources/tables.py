"""Reading the landed tables.

Every table is one Parquet dataset ``<base_dir>/<name>.parquet``.  Scans are
plain ``spark.read.parquet`` so Catalyst prunes columns and pushes filters into
the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table."""
    return spark.read.parquet(table_path(base_dir, name))
