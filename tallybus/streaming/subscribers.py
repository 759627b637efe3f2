"""Subscriber groups and pass-through streams over a topic.

Each subscriber group is its own streaming query with its own checkpoint and
sink, so groups advance independently and one group's stop or failure never
holds back another.  A group that starts at ``latest`` saves its starting
position (its join time) in its folder at first subscription and reads it back
on every restart, so history is never replayed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybus.operators.positions import is_owed, last_positions
from tallybus.sources.files import exists
from tallybus.streaming.core import batch_writer, read_batches, run_until_caught_up

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("subscriber", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def saved_start(spark: SparkSession, group_folder: str, joined_at: dt.datetime) -> dt.datetime:
    """The group's starting position: saved on first subscription, then reused."""
    marker = f"{group_folder}/start"
    if not exists(spark, marker):
        spark.createDataFrame([(joined_at,)], "start timestamp").write.mode("errorifexists").parquet(marker)
    return spark.read.parquet(marker).collect()[0]["start"]


def since_joining(records: DataFrame, group_folder: str, group: tuple[str, str, dt.datetime]) -> DataFrame:
    """All records for a group that starts at ``earliest``; for ``latest``, those appended after it joined."""
    _, start, joined_at = group
    return records if start != "latest" else records.where(F.col("appended_at") > F.lit(saved_start(records.sparkSession, group_folder, joined_at)))


def since_last_commit(commits: DataFrame):
    """Records after a group's last committed positions, for groups that another system has served so far.

    The positions are saved when a group is first taken over and then reused,
    so later commits, or their loss, don't move it: from there on, its own
    checkpoint knows how far it has read.
    """

    def owed(records: DataFrame, group_folder: str, group: tuple[str, str, dt.datetime]) -> DataFrame:
        name, start, joined_at = group
        spark, saved = records.sparkSession, f"{group_folder}/positions"
        if not exists(spark, f"{saved}/_SUCCESS"):
            positions = last_positions(commits.where(F.col("group_name") == name))
            positions.select("partition", "delivered_offset").coalesce(1).write.mode("append").parquet(saved)
        positions = spark.read.parquet(saved)  # a row for each partition of the topic at most
        joined = records.join(positions, "partition", "left")
        return joined.where(is_owed(F.col("delivered_offset"), F.lit(start), F.lit(joined_at)))

    return owed


def start_delivery(records: DataFrame, group: str, group_folder: str, id_col: str = "seq", copies: bool = True):
    """Start delivering a stream of records to one group; returns the query.

    Records come filtered: copies share their position and append time, so
    older ones stay out of the state that recognises copies.  A stream without
    ``copies`` needs neither that state nor a shuffle.
    """
    out = (records.dropDuplicates([id_col]) if copies else records).select(F.lit(group).alias("subscriber"), id_col, "key", "value")
    return (
        out.writeStream.queryName(f"deliver-{group}")
        .option("checkpointLocation", f"{group_folder}/checkpoint")
        .foreachBatch(batch_writer(f"{group_folder}/sink"))
        .trigger(availableNow=True)
        .start()
    )


def delivered(spark: SparkSession, group_folder: str) -> DataFrame:
    return read_batches(spark, f"{group_folder}/sink", DELIVERY_SCHEMA)


def serve_groups(
    spark: SparkSession, topic_stream, groups: list[tuple[str, str, dt.datetime]], root: str, owed=since_joining, copies: bool = True
) -> tuple[DataFrame, dict[str, str]]:
    """Serve each (name, start, joined_at) group with its own concurrent stream.

    ``topic_stream()`` builds a fresh stream of the topic per group, and
    ``owed`` selects what the group is to receive of it; ``copies`` says
    whether the topic may hold a record more than once.  All
    groups' queries are started before any is awaited, so they run side by
    side; a group that fails is recorded in the returned errors while the
    others carry on.  Returns what the served groups received and the errors.
    """
    errors: dict[str, str] = {}
    running = []
    for group in groups:
        name, folder = group[0], f"{root}/{group[0]}"
        try:
            running.append((name, folder, start_delivery(owed(topic_stream(), folder, group), name, folder, copies=copies)))
        except Exception as exc:  # one group's failure must not stop the others
            errors[name] = str(exc)
    served = []
    for name, folder, query in running:
        try:
            run_until_caught_up(query)
            served.append(folder)
        except Exception as exc:
            errors[name] = str(exc)
    result = spark.createDataFrame([], DELIVERY_SCHEMA)
    for folder in served:
        result = result.unionByName(delivered(spark, folder))
    return result, errors


def message_log(records: DataFrame) -> DataFrame:
    """One log line per record; a null key or value prints as ``null``."""
    return records.select(
        "seq", F.format_string("Stream received message Key: %s Value: %s", F.col("key"), F.col("value")).alias("line")
    )


def peek_metrics() -> list:
    """Per-batch metrics of a message stream: records, null keys and values, empties, characters."""
    return [
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.col("value") == "", 1)).alias("empty_values"),
        F.coalesce(F.sum(F.char_length("value")), F.lit(0)).alias("total_chars"),
    ]
