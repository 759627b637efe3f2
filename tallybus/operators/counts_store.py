"""A stored word-counts table that accepts increments exactly once per batch.

The store is a series of versions.  A merge writes the new full snapshot to a
fresh folder under ``data/`` and then commits it by writing the marker
``commits/v=<k>``, which records the increment's batch id and the folder.
Readers use the newest marker, so a merge that stopped half-way is invisible
and is simply redone into another folder; merging a batch id that is already
committed changes nothing.  Nothing is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybus.sources.files import subfolders

COUNTS_SCHEMA = "word string, count bigint"


def _committed(spark: SparkSession, root: str) -> list[tuple[int, int, str]]:
    """(version, batch_id, folder) of every committed version, oldest first."""
    versions = sorted(int(n[2:]) for n in subfolders(spark, f"{root}/commits") if n.startswith("v="))
    if not versions:
        return []
    rows = spark.read.parquet(f"{root}/commits").select("v", "batch_id", "path").collect()
    return sorted((int(r["v"]), int(r["batch_id"]), r["path"]) for r in rows)


def current(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed counts."""
    commits = _committed(spark, root)
    if not commits:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.parquet(commits[-1][2]).select("word", "count")


def merge_increment(spark: SparkSession, root: str, increment: DataFrame, batch_id: int) -> bool:
    """Upsert ``increment`` (word, count) into the store; False if already merged.

    Stored words gain the increment's count (a negative one takes words out),
    new words are inserted, and other words stay as they are.  Words left with
    no occurrence go.  The increment is combined with the snapshot by
    a full outer join on ``word``.
    """
    commits = _committed(spark, root)
    if batch_id in {b for _, b, _ in commits}:
        return False
    base = current(spark, root).alias("s")
    inc = increment.groupBy("word").agg(F.sum("count").alias("count")).alias("i")
    merged = base.join(inc, F.col("s.word") == F.col("i.word"), "full_outer").select(
        F.coalesce(F.col("s.word"), F.col("i.word")).alias("word"),
        (F.coalesce(F.col("s.count"), F.lit(0)) + F.coalesce(F.col("i.count"), F.lit(0))).cast("bigint").alias("count"),
    ).where("count != 0")
    version = (commits[-1][0] + 1) if commits else 0
    path = f"{root}/data/{version}-{uuid.uuid4().hex}"
    merged.write.mode("errorifexists").parquet(path)
    marker = spark.createDataFrame([(batch_id, path)], "batch_id bigint, path string")
    marker.write.mode("errorifexists").parquet(f"{root}/commits/v={version}")
    return True
