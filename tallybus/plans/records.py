"""Topic hygiene jobs: deduplication, compaction, skew and lateness reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybus.operators import records as R
from tallybus.operators.partitioning import repartition_records
from tallybus.operators.positions import consumer_lag
from tallybus.operators.search import search_messages
from tallybus.plans.common import topic_records, write_table
from tallybus.session import new_run_dir
from tallybus.sources.tables import read_table
from tallybus.sources.topics import distinct_records, publish, scan_topic

TOPIC_COLUMNS = ["seq", "partition", "offset", "key", "value", "created_at", "appended_at"]


def dedupe_landed_records(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write the topic with each record once and return the written table."""
    return write_table(topic_records(spark, base_dir, *TOPIC_COLUMNS), "deduped-topic", folder)


def compact_latest_per_key(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write the latest value per key (null values delete) and return it."""
    return write_table(R.latest_per_key(topic_records(spark, base_dir, "key", "value", "appended_at")), "compacted-topic", folder)


def message_counts_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per producer key with each key's share."""
    return R.key_counts(topic_records(spark, base_dir, "key"))


def partition_offset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, extra copies, append times."""
    return R.partition_summary(read_table(spark, base_dir, "topic_messages"))


def key_partition_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys that live in more than one topic partition."""
    return R.key_partition_violations(topic_records(spark, base_dir, "key", "partition"))


def late_records_report(spark: SparkSession, base_dir: str, max_delay_ms: int = 3_600_000) -> DataFrame:
    """Records appended more than ``max_delay_ms`` after they were produced."""
    return R.late_records(topic_records(spark, base_dir, "key", "created_at", "appended_at"), max_delay_ms)


def producer_retry_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records the producer sent more than once under new sequence numbers."""
    return R.producer_retries(topic_records(spark, base_dir, "key", "value", "created_at")).select("key", "value", "created_at", "first_seq", "copies")


def approx_append_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate append-lag percentiles per topic partition."""
    return R.append_lag_quantiles(topic_records(spark, base_dir, "partition", "created_at", "appended_at"))


def sample_messages(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of topic records."""
    return R.sample_records(topic_records(spark, base_dir, "key", "value"), fraction, seed).select("seq", "key", "value")


def compaction_savings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records a compaction to the latest value per key would remove."""
    raw = read_table(spark, base_dir, "topic_messages").select(
        "seq", "partition", "key", F.col("value").isNull().alias("tombstone")
    )
    return R.compaction_savings(distinct_records(raw))


#: The landed table of each topic that subscriber groups name.
TOPIC_TABLES = {"messages": "topic_messages", "envelopes": "envelope_frames"}


def repartition_topic(spark: SparkSession, base_dir: str, partitions: int = 16, folder: str | None = None) -> DataFrame:
    """Write the topic with another number of partitions, each key's records together and in order."""
    return write_table(repartition_records(topic_records(spark, base_dir, *TOPIC_COLUMNS), partitions), "repartitioned-topic", folder)


def find_messages(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each text looked up, the ``k`` newest messages that hold all its words."""
    return search_messages(topic_records(spark, base_dir, "key", "value"), read_table(spark, base_dir, "count_probes"), k)


def consumer_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far every subscriber group lies behind the end of its topic, per partition."""
    topics = {"messages": "topic_messages", "envelopes": "envelope_frames"}
    records = [
        distinct_records(read_table(spark, base_dir, table), "partition", "offset", "appended_at").withColumn("topic", F.lit(topic))
        for topic, table in topics.items()
    ]
    groups, commits = read_table(spark, base_dir, "consumer_groups"), read_table(spark, base_dir, "offset_commits")
    return consumer_lag(records[0].unionByName(records[1]), groups, commits)


def subscriber_backlog(spark: SparkSession, base_dir: str, topic: str = "messages") -> DataFrame:
    """Per subscriber group of ``topic`` and topic partition: records owed on subscribing."""
    if topic not in TOPIC_TABLES:
        raise ValueError(f"unknown topic {topic!r}; known: {sorted(TOPIC_TABLES)}")
    landed = read_table(spark, base_dir, TOPIC_TABLES[topic])
    records = distinct_records(landed, "partition", "offset", "appended_at")
    return R.subscriber_backlog(records, read_table(spark, base_dir, "consumer_groups"), topic)


# Reference SQL (DuckDB dialect) stating the same results; the tests compare.

DEDUPE_LANDED_RECORDS_SQL = """
SELECT DISTINCT seq, "partition", "offset", key, value, created_at, appended_at FROM topic_messages"""

COMPACT_LATEST_PER_KEY_SQL = """
WITH rec AS (SELECT DISTINCT seq, key, value, appended_at FROM topic_messages WHERE key IS NOT NULL),
win AS (SELECT key, arg_max_null(value, seq) AS value, max(seq) AS seq, arg_max(appended_at, seq) AS appended_at
        FROM rec GROUP BY key)
SELECT key, value, seq, appended_at FROM win WHERE value IS NOT NULL"""

MESSAGE_COUNTS_BY_KEY_SQL = """
WITH rec AS (SELECT DISTINCT seq, key FROM topic_messages)
SELECT key, count(*)::BIGINT AS records, count(*) / (SELECT count(*) FROM rec) AS share FROM rec GROUP BY key"""

PARTITION_OFFSET_SUMMARY_SQL = """
SELECT "partition", count(DISTINCT seq)::BIGINT AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       (count(*) - count(DISTINCT seq))::BIGINT AS redelivered_rows,
       min(appended_at) AS first_appended, max(appended_at) AS last_appended
FROM topic_messages GROUP BY "partition\""""

KEY_PARTITION_VIOLATIONS_SQL = """
WITH rec AS (SELECT DISTINCT seq, key, "partition" FROM topic_messages WHERE key IS NOT NULL)
SELECT key, count(DISTINCT "partition")::BIGINT AS partitions, count(*)::BIGINT AS records
FROM rec GROUP BY key HAVING count(DISTINCT "partition") >= 2"""

LATE_RECORDS_REPORT_SQL = """
WITH rec AS (SELECT DISTINCT seq, key, created_at, appended_at FROM topic_messages)
SELECT seq, key, created_at, appended_at, ((epoch_us(appended_at) - epoch_us(created_at)) // 1000)::BIGINT AS delay_ms
FROM rec WHERE epoch_us(appended_at) - epoch_us(created_at) > 3600000000"""

PRODUCER_RETRY_GROUPS_SQL = """
WITH rec AS (SELECT DISTINCT seq, key, value, created_at FROM topic_messages)
SELECT key, value, created_at, min(seq) AS first_seq, count(*)::BIGINT AS copies
FROM rec GROUP BY key, value, created_at HAVING count(*) >= 2"""


def publish_roundtrip(spark: SparkSession, base_dir: str, topic_folder: str | None = None) -> DataFrame:
    """Append every record to a topic folder, then read the whole folder back.

    The folder never holds a seq twice; a folder owned by a streaming writer
    is refused.
    """
    folder = topic_folder or new_run_dir(spark, "published-topic")
    publish(topic_records(spark, base_dir, "key", "value"), folder)
    return scan_topic(spark, folder).select("seq", "key", "value")


PUBLISH_ROUNDTRIP_SQL = """
SELECT DISTINCT seq, key, value FROM topic_messages"""

SUBSCRIBER_BACKLOG_SQL = """
WITH r AS (SELECT DISTINCT seq, partition, "offset", appended_at FROM topic_messages),
g AS (SELECT group_name, start, joined_at FROM consumer_groups WHERE topic = 'messages')
SELECT group_name, partition, count(*)::BIGINT AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       min(appended_at) AS first_appended_at, max(appended_at) AS last_appended_at
FROM g JOIN r ON g.start = 'earliest' OR (g.start = 'latest' AND r.appended_at > g.joined_at)
GROUP BY group_name, partition"""

COMPACTION_SAVINGS_SQL = """
WITH rec AS (SELECT DISTINCT seq, partition, key, value IS NULL AS tombstone FROM topic_messages),
pk AS (SELECT partition, key, count(*) AS n, arg_max(tombstone, seq) AS last_tombstone FROM rec GROUP BY partition, key)
SELECT partition, sum(n)::BIGINT AS records, coalesce(sum(n) FILTER (WHERE key IS NULL), 0)::BIGINT AS null_key_records,
       count(key)::BIGINT AS keys, count(*) FILTER (WHERE key IS NOT NULL AND NOT last_tombstone)::BIGINT AS live_keys,
       (sum(n) - count(*) FILTER (WHERE key IS NOT NULL AND NOT last_tombstone))::BIGINT AS removable
FROM pk GROUP BY partition"""

CONSUMER_LAG_REPORT_SQL = """
WITH rec AS (
  SELECT DISTINCT 'messages' AS topic, seq, partition, "offset", appended_at FROM topic_messages
  UNION ALL SELECT DISTINCT 'envelopes', seq, partition, "offset", appended_at FROM envelope_frames),
pos AS (SELECT group_name, partition, arg_max(delivered_offset, commit_id) AS delivered FROM offset_commits GROUP BY ALL),
each AS (
  SELECT g.group_name, r.partition, p.delivered, r."offset", r.appended_at,
         CASE WHEN p.delivered IS NOT NULL THEN r."offset" > p.delivered
              WHEN g.start = 'latest' THEN r.appended_at > g.joined_at
              ELSE TRUE END AS owed
  FROM rec r JOIN consumer_groups g ON g.topic = r.topic
  LEFT JOIN pos p ON p.group_name = g.group_name AND p.partition = r.partition),
lag AS (
  SELECT group_name, partition, any_value(delivered) AS delivered_offset, max("offset") AS end_offset,
         count(*) FILTER (WHERE owed) AS lag_records,
         max({'o': "offset", 'at': epoch_us(appended_at)}) AS last,
         max({'o': "offset", 'at': epoch_us(appended_at)}) FILTER (WHERE NOT owed) AS reached
  FROM each GROUP BY group_name, partition)
SELECT group_name, partition, delivered_offset, end_offset, lag_records,
       floor((last.at - reached.at) / 1000)::BIGINT AS lag_ms
FROM lag"""
