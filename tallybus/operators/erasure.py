"""Erasing what deleted keys have sent, from a topic and from the word counts made of it.

A record with a key and a null value asks for the deletion of all that the key
sent before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybus.operators.counts_store import merge_increment
from tallybus.operators.words import word_counts
from tallybus.sources.files import exists


def with_erased(records: DataFrame) -> DataFrame:
    """Records (each once) with ``erased``: whether their key was deleted later.  Keys are compared exactly."""
    asked = records.where(F.col("key").isNotNull() & F.col("value").isNull())
    latest = asked.groupBy(F.col("key").alias("_deleted")).agg(F.max("seq").alias("_until"))
    joined = records.join(latest, F.col("key") == F.col("_deleted"), "left")
    return joined.withColumn("erased", F.coalesce(F.col("seq") < F.col("_until"), F.lit(False))).drop("_deleted", "_until")


def erase_deleted_keys(records: DataFrame, store: str, folder: str, batch_id: int) -> DataFrame:
    """Take the words of erased records out of a counts store, and write the topic without them.

    ``records`` has each record of the topic once.  The new topic goes to
    ``folder`` and is returned.  After a stop, run this again with the same
    arguments: ``batch_id`` names the erasure in the store, which takes no word
    out twice.
    """
    spark, marked = records.sparkSession, with_erased(records)
    gone = word_counts(marked.where("erased").select("value"))
    merge_increment(spark, store, gone.withColumn("count", -F.col("count")), batch_id)
    if not exists(spark, f"{folder}/_SUCCESS"):
        marked.where("NOT erased").drop("erased").write.mode("append").parquet(folder)
    return spark.read.parquet(folder)
