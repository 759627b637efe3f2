"""Read positions of subscriber groups: where each goes on in a topic, and how much lies ahead of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_positions(commits: DataFrame) -> DataFrame:
    """``group_name``, ``partition`` and ``delivered_offset`` of each group's latest commit in each partition.

    The highest ``commit_id`` decides, even if an earlier commit reached
    further: a group that was set back reads those records again.
    """
    latest = F.max_by("delivered_offset", "commit_id").alias("delivered_offset")
    return commits.groupBy("group_name", "partition").agg(latest)


def is_owed(delivered: Column, start: Column, joined_at: Column) -> Column:
    """Whether a record (``offset``, ``appended_at``) still has to reach a group.

    Those after the delivered offset do.  Without a commit in the partition, a
    group with start ``latest`` gets what was appended after it joined, and any
    other group everything.
    """
    uncommitted = F.when(start == "latest", F.col("appended_at") > joined_at).otherwise(True)
    return F.when(delivered.isNotNull(), F.col("offset") > delivered).otherwise(F.coalesce(uncommitted, F.lit(False)))


def _behind(records: DataFrame, marks: DataFrame, at: Column, width: int) -> DataFrame:
    """For each mark (``group_name``, ``topic``, ``partition``, ``mark``): records beyond it, and the last one up to it.

    Records are first summed up in blocks of ``width`` along ``at``.  A mark
    takes whole blocks on either side of it, and only the block that it falls
    into is looked at record by record, so groups never multiply the records.
    """
    place = ["topic", "partition"]
    block = lambda value: F.floor(value / width)
    placed = records.select(*place, at.alias("at"), F.struct("offset", "appended_at").alias("record")).withColumn("block", block(F.col("at")))
    blocks = placed.groupBy(*place, "block").agg(F.count("*").alias("n"), F.max("record").alias("record"))
    marked = marks.select("group_name", *place, "mark", block(F.col("mark")).alias("own"))
    whole = marked.join(blocks, place).where("block != own").select(
        "group_name", *place, F.when(F.col("block") > F.col("own"), F.col("n")).alias("n"), F.when(F.col("block") < F.col("own"), F.col("record")).alias("record")
    )
    split = marked.withColumnRenamed("own", "block").join(placed, [*place, "block"]).select(
        "group_name", *place, F.when(F.col("at") > F.col("mark"), 1).cast("long").alias("n"), F.when(F.col("at") <= F.col("mark"), F.col("record")).alias("record")
    )
    return whole.unionByName(split).groupBy("group_name", *place).agg(F.sum("n").alias("ahead"), F.max("record").alias("reached"))


def consumer_lag(records: DataFrame, groups: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each group lies behind the end of each partition of its topic.

    ``records`` has each record once: ``topic``, ``partition``, ``offset`` and
    ``appended_at``.  Returns ``group_name``, ``partition``,
    ``delivered_offset`` (null without a commit), ``end_offset``,
    ``lag_records`` and ``lag_ms``: the append time between the last record not
    owed and the last of all, null if all are owed.
    """
    last = F.max(F.struct("offset", "appended_at")).alias("last")
    ends = records.groupBy("topic", "partition").agg(F.count("*").alias("records"), last)
    places = groups.join(ends, "topic").join(last_positions(commits), ["group_name", "partition"], "left")
    committed = F.col("delivered_offset").isNotNull()
    by_offset = places.where(committed).withColumn("mark", F.col("delivered_offset"))
    by_time = places.where(~committed & (F.col("start") == "latest")).withColumn("mark", F.unix_micros("joined_at"))
    behind = _behind(records, by_offset, F.col("offset"), 1 << 16).unionByName(
        _behind(records, by_time, F.unix_micros("appended_at"), 600_000_000)
    )
    marked = committed | (F.col("start") == "latest")
    lag = F.when(marked, F.coalesce("ahead", F.lit(0))).otherwise(F.col("records"))
    micros = F.unix_micros("last.appended_at") - F.unix_micros("reached.appended_at")
    return places.join(behind, ["group_name", "topic", "partition"], "left").select(
        "group_name",
        "partition",
        "delivered_offset",
        F.col("last.offset").alias("end_offset"),
        lag.alias("lag_records"),
        F.floor(micros / 1000).cast("long").alias("lag_ms"),
    )
