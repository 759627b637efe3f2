"""Folder checks through Hadoop's FileSystem, so they work on any storage Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder``, with those above it, unless it exists."""
    path, fs = hadoop_fs(spark, folder)
    fs.mkdirs(path)


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder`` (empty when it does not exist)."""
    path, fs = hadoop_fs(spark, folder)
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
