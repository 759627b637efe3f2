"""Publish-request jobs: ingest messages and envelopes, quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybus.operators import envelopes as E
from tallybus.operators import requests as Q
from tallybus.operators import words as W
from tallybus.session import new_run_dir
from tallybus.sources.tables import read_table
from tallybus.sources.topics import publish


def publish_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "publish_requests")


def classify_and_land(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Parse every request once and write the result split into accepted and rejected.

    The table is partitioned by ``accepted`` (true/false); the false side is
    the quarantine, each row with its reason.  Returns a scan of the table.
    """
    target = folder or new_run_dir(spark, "requests-classified")
    classified = Q.classify_requests(publish_requests(spark, base_dir))
    classified.withColumn("accepted", F.col("reason").isNull()).write.mode("errorifexists").partitionBy("accepted").parquet(target)
    return spark.read.parquet(target)


def ingest_publish_requests(spark: SparkSession, base_dir: str, topic_folder: str | None = None) -> DataFrame:
    """Append accepted plain requests to the message topic; return what it holds.

    The topic never stores a request twice, so a rerun appends nothing new.
    """
    classified = classify_and_land(spark, base_dir)
    folder = topic_folder or new_run_dir(spark, "message-topic")
    publish(Q.accepted_messages(classified), folder, id_col="request_id")
    return spark.read.parquet(folder).select("request_id", "received_at", "key", "value")


def publish_request_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine: every request that cannot become a message or envelope."""
    return Q.rejected_requests(classify_and_land(spark, base_dir))


def published_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish accepted plain requests to the topic, then count the topic's words."""
    topic = ingest_publish_requests(spark, base_dir)
    return W.word_counts(topic.select(F.col("request_id").alias("seq"), "value"))


def ingest_enveloped_requests(
    spark: SparkSession, base_dir: str, topic_folder: str | None = None, schema_id: int = 1
) -> DataFrame:
    """Wrap accepted envelope requests and append their frames to the envelope topic.

    Each envelope gets a random UUID and the request's arrival time.  The
    topic keeps the first envelope written for a request, so reruns and
    readers always see the same UUID.
    """
    E.check_envelope_schema(read_table(spark, base_dir, "schema_versions"), schema_id)
    classified = classify_and_land(spark, base_dir)
    accepted = Q.accepted_messages(classified, Q.ENVELOPE_ENDPOINT)

    def wrap(requests_df: DataFrame) -> DataFrame:
        envs = E.envelopes(requests_df.withColumn("__ts", F.unix_millis("received_at")), ts_col="__ts")
        return E.encode_envelopes(envs, schema_id).select("request_id", "key", "uuid", "content", "timestamp", "frame")

    folder = topic_folder or new_run_dir(spark, "envelope-topic")
    # UUIDs are drawn while writing, after the dedupe and the anti-join shuffles.
    publish(accepted, folder, id_col="request_id", prepare=wrap)
    return spark.read.parquet(folder).select("request_id", "key", "uuid", "content", "timestamp", "frame")
