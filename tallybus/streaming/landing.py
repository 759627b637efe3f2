"""Landing a topic as a broker delivers it: bytes without record numbers become message rows in log order.

A broker numbers records only within a partition.  Every micro-batch gets the
next free range of ``seq`` and spreads it over its partitions, so that numbers
rise with the offset in each of them and from batch to batch.  The range is
saved before the batch is written; a repeated batch so keeps its numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybus.sources.files import exists, subfolders
from tallybus.sources.kafka import from_broker
from tallybus.streaming.core import batch_writer, read_batches

LANDED = "seq bigint, partition int, offset bigint, key string, value string, appended_at timestamp"


def _first_number(batch: DataFrame, folder: str, batch_id: int) -> int:
    """The first ``seq`` of a micro-batch: what its earlier attempt saved, or the next free one."""
    spark, saved = batch.sparkSession, f"{folder}/numbers/batch_id={batch_id}"
    if not exists(spark, f"{saved}/_SUCCESS"):
        earlier = [int(name.partition("=")[2]) for name in subfolders(spark, f"{folder}/numbers")]
        before = f"{folder}/numbers/batch_id={max((n for n in earlier if n < batch_id), default=-1)}"
        first = spark.read.parquet(before).first()["next"] if exists(spark, before) else 0
        ends = batch.groupBy("partition").agg((F.max("offset") - F.min("offset") + 1).alias("length"))
        length, partitions = ends.agg(F.max("length"), F.max("partition") + 1).first()
        row = (first, first + (length or 0) * (partitions or 0))
        spark.createDataFrame([row], "first bigint, next bigint").coalesce(1).write.mode("append").parquet(saved)
    return spark.read.parquet(saved).first()["first"]


def number_records(batch: DataFrame, first: int) -> DataFrame:
    """Add ``seq``, from ``first`` on: different for every (partition, offset), and rising with the offset in a partition."""
    starts = batch.groupBy(F.col("partition").alias("_of")).agg(F.min("offset").alias("_start"))  # a row per partition
    partitions = batch.agg(F.max("partition") + 1).scalar()
    seq = F.lit(first) + (F.col("offset") - F.col("_start")) * partitions + F.col("partition")
    # Joined by a shuffle, all records of a partition would go to one task.
    return batch.join(F.broadcast(starts), F.col("partition") == F.col("_of")).withColumn("seq", seq.cast("bigint")).drop("_of", "_start")


def start_landing(records: DataFrame, folder: str, every: str | None = None) -> StreamingQuery:
    """Append a broker's records to the message topic in ``folder``, each (partition, offset) once.

    ``records`` is a stream with the columns of Spark's Kafka source: ``key``
    and ``value`` as bytes, ``partition``, ``offset`` and ``timestamp``.  Runs
    until stopped with a trigger ``every`` so often, or without one until all
    that is available has landed.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        if exists(batch.sparkSession, f"{folder}/topic/batch_id={batch_id}/_SUCCESS"):
            return
        batch.persist()
        numbered = number_records(batch, _first_number(batch, folder, batch_id))
        batch_writer(f"{folder}/topic")(numbered, batch_id)
        batch.unpersist()

    writer = from_broker(records).dropDuplicates(["partition", "offset"]).writeStream.foreachBatch(land)
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    return writer.trigger(**({"processingTime": every} if every else {"availableNow": True})).start()


def landed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message rows landed in ``folder`` so far."""
    return read_batches(spark, f"{folder}/topic", spark.createDataFrame([], LANDED).schema)
