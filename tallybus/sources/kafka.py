"""Topics on a Kafka cluster instead of Parquet folders.

Kafka carries keys and values as bytes.  Strings are written as UTF-8 and read
back with ``make_valid_utf8``, since a bare cast keeps invalid bytes.  The
Spark Kafka connector must be on the classpath (``spark-sql-kafka``); without
it these functions fail when the query starts.  The payload helpers are
connector-free and tested; the reader and writer are not exercised here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def to_payload(text: Column) -> Column:
    """A string as UTF-8 bytes (null stays null)."""
    return F.encode(text, "UTF-8")


def from_payload(raw: Column) -> Column:
    """UTF-8 bytes as a string, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def from_broker(records: DataFrame) -> DataFrame:
    """Records as Spark's Kafka source gives them, as ``partition, offset, key, value, appended_at`` rows."""
    text = [from_payload(F.col(c)).alias(c) for c in ("key", "value")]
    return records.select("partition", "offset", *text, F.col("timestamp").alias("appended_at"))


def to_broker(messages: DataFrame) -> DataFrame:
    """Message rows in the form that ``from_broker`` reads: bytes, and the append time as ``timestamp``."""
    raw = [to_payload(F.col(c)).alias(c) for c in ("key", "value")]
    return messages.select(*raw, "partition", "offset", F.col("appended_at").alias("timestamp"))


def read_topic(
    spark: SparkSession, servers: str, topic: str, starting: str = "earliest", streaming: bool = True
) -> DataFrame:
    """A Kafka topic as ``partition, offset, key, value, appended_at`` rows."""
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return from_broker(raw)


def kafka_rows(messages: DataFrame) -> DataFrame:
    """``key, value`` string columns as the byte columns Kafka's sink expects."""
    return messages.select(to_payload(F.col("key")).alias("key"), to_payload(F.col("value")).alias("value"))


def write_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Append messages to a Kafka topic (a stream needs ``checkpoint``)."""
    rows = kafka_rows(messages)
    if messages.isStreaming:
        return (
            rows.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    rows.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
