"""A latest-value-per-key table maintained from a stream.

The stream keeps, per key, the record with the highest seq seen so far (the
maximum of ``struct(seq, value, appended_at)``, a streaming aggregate in update
mode).  Each micro-batch's changed keys are merged into the target table:
keys whose winner has a null value are deleted, the others are upserted.

Without a table format that supports MERGE, the target is a series of
snapshots.  Each batch writes the previous snapshot minus the changed keys
plus the live winners to a fresh folder, then commits it by writing the marker
``commits/v=<batch_id>`` that names the folder.  A replayed batch that is
already committed does nothing; one that stopped before its marker writes a
new folder.  Nothing is overwritten, and readers take the newest marker.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybus.sources.files import subfolders

TABLE_SCHEMA = "key string, value string, seq bigint, appended_at timestamp"


def latest_per_key_updates(records: DataFrame) -> DataFrame:
    """Streaming winners per non-null key: ``key, __w`` (highest-seq record)."""
    return (
        records.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max(F.struct("seq", "value", "appended_at")).alias("__w"))
    )


def _versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(name[2:]) for name in subfolders(spark, f"{root}/commits") if name.startswith("v="))


def _snapshot_path(spark: SparkSession, root: str, version: int) -> str:
    return spark.read.parquet(f"{root}/commits/v={version}").collect()[0]["path"]


def merge_latest(root: str):
    """A foreachBatch function merging winners into the snapshot series at ``root``."""

    def merge(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        versions = _versions(spark, root)
        if batch_id in versions:
            return
        earlier = [v for v in versions if v < batch_id]
        winners = updates.select(
            "key", F.col("__w.value").alias("value"), F.col("__w.seq").alias("seq"), F.col("__w.appended_at").alias("appended_at")
        )
        live = winners.where(F.col("value").isNotNull())
        if earlier:
            prev = spark.read.parquet(_snapshot_path(spark, root, earlier[-1]))
            table = prev.join(winners.select("key"), "key", "left_anti").unionByName(live)
        else:
            table = live
        path = f"{root}/snapshots/{batch_id}-{uuid.uuid4().hex}"
        table.write.mode("errorifexists").parquet(path)
        spark.createDataFrame([(path,)], "path string").write.mode("errorifexists").parquet(f"{root}/commits/v={batch_id}")

    return merge


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed snapshot of the table (empty before the first batch)."""
    versions = _versions(spark, root)
    if not versions:
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.parquet(_snapshot_path(spark, root, versions[-1])).select("key", "value", "seq", "appended_at")
