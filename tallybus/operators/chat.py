"""Chat-log operators: channel messages, activity, replays and nick identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybus.functions.times import epoch_millis, utc_date
from tallybus.operators.graph import connected_components

#: Columns of a captured chat line, in landed order.
CHAT_COLUMNS = ["line_id", "received_at", "sent_at", "server", "command", "channel", "nick", "login", "host", "text"]
#: Columns that identify a line's content; two captures agreeing on all of
#: them (with a known send time) are the same line seen twice.
CONTENT_COLUMNS = ["server", "command", "channel", "nick", "login", "host", "text", "sent_at"]


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space (space, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def channel_messages(lines: DataFrame) -> DataFrame:
    """PRIVMSG lines with a channel, channel lower-cased; replays stay."""
    return lines.where((F.col("command") == "PRIVMSG") & F.col("channel").isNotNull()).withColumn(
        "channel", F.lower("channel")
    )


def channel_activity(lines: DataFrame) -> DataFrame:
    """Per (channel, UTC day): lines, messages, distinct nicks, joins, leaves."""
    cmd = F.col("command")
    return (
        lines.where(F.col("channel").isNotNull())
        .select(
            F.lower("channel").alias("channel"),
            utc_date(F.col("received_at")).alias("day"),
            cmd,
            F.lower("nick").alias("nick"),
        )
        .groupBy("channel", "day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(cmd == "PRIVMSG", 1)).alias("messages"),
            F.countDistinct("nick").alias("distinct_nicks"),
            F.count(F.when(cmd == "JOIN", 1)).alias("joins"),
            F.count(F.when(cmd.isin("PART", "KICK"), 1)).alias("leaves"),
        )
    )


def without_replays(lines: DataFrame) -> DataFrame:
    """Drop lines captured again after a reconnect, keeping the first capture.

    Lines with a send time group on their content; each group keeps the line
    with the smallest id.  All other columns are grouping keys, so the kept
    row is rebuilt from the group, its smallest ``line_id`` and that line's
    ``received_at`` without joining back.  Both are fixed-width aggregates
    (``min`` and ``min_by``), so the plan is a hash aggregate, not a sort.
    Lines without a send time are always kept.
    """
    timed = lines.where(F.col("sent_at").isNotNull())
    kept = timed.groupBy(*CONTENT_COLUMNS).agg(
        F.min("line_id").alias("line_id"), F.min_by("received_at", "line_id").alias("received_at")
    )
    untimed = lines.where(F.col("sent_at").isNull())
    return kept.select(*CHAT_COLUMNS).unionByName(untimed.select(*CHAT_COLUMNS))


def chat_records(
    lines: DataFrame,
    channels: list[str],
    id_cols: list[str],
    value_fields: list[tuple[str, Column]],
) -> DataFrame:
    """Lines of the chosen channels as schemaless JSON ``key`` and ``value``.

    ``lines`` needs a ``channel`` column; channel names match ignoring case and
    are written lower-cased.  ``value_fields`` are (name, column) pairs, in the
    order written.  Null fields are written as JSON null, not dropped.
    """
    wanted = [c.lower() for c in channels]
    kept = lines.withColumn("channel", F.lower("channel")).where(F.col("channel").isin(wanted))
    opts = {"ignoreNullFields": "false"}
    return kept.select(
        *id_cols,
        F.to_json(F.struct(F.col("channel").alias("channel")), opts).alias("key"),
        F.to_json(F.struct(*[c.alias(n) for n, c in value_fields]), opts).alias("value"),
    )


def irc_chat_records(lines: DataFrame, channels: list[str]) -> DataFrame:
    """Channel messages of captured lines as chat-topic JSON records."""
    msgs = lines.where(F.col("command") == "PRIVMSG")
    return chat_records(
        msgs,
        channels,
        ["line_id"],
        [
            ("channel", F.col("channel")),
            ("nick", F.col("nick")),
            ("login", F.col("login")),
            ("host", F.col("host")),
            ("message", F.col("text")),
            ("created_at", epoch_millis(F.coalesce(F.col("sent_at"), F.col("received_at")))),
        ],
    )


#: Why a captured line is not landed by a channel ingest, in the order tested.
CHAT_REJECT_REASONS = ("no_channel", "not_a_message")


def chat_rejects(lines: DataFrame, channels: list[str]) -> DataFrame:
    """Captured lines a channel ingest receives but does not land, with a reason.

    A subscription to ``channels`` also receives lines that name no channel
    (server notices, quits, renames): those are ``no_channel``.  Lines of a
    chosen channel (ignoring case) that are not PRIVMSG (joins, parts, kicks,
    notices) are ``not_a_message``.  Lines of other channels are not received
    at all and are left out.  Together with ``irc_chat_records`` this splits
    every received line exactly once.  One narrow pass, no shuffle.
    """
    wanted = [c.lower() for c in channels]
    channel = F.lower(F.col("channel"))
    reason = F.when(F.col("channel").isNull(), F.lit(CHAT_REJECT_REASONS[0])).when(
        channel.isin(wanted) & ((F.col("command") != "PRIVMSG") | F.col("command").isNull()),
        F.lit(CHAT_REJECT_REASONS[1]),
    )
    return lines.select("line_id", "command", channel.alias("channel"), "nick", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def nick_identities(lines: DataFrame) -> DataFrame:
    """Group nicks linked by renames; identity is the group's smallest nick.

    Every NICK line links its sender's nick with the new nick (its text), both
    lower-cased and trimmed.  Groups are the connected components of those
    links, found by distributed label propagation.
    """
    renames = lines.where((F.col("command") == "NICK") & F.col("nick").isNotNull() & F.col("text").isNotNull())
    edges = renames.select(
        F.lower(trim_space(F.col("nick"))).alias("a"), F.lower(trim_space(F.col("text"))).alias("b")
    ).where((F.col("a") != "") & (F.col("b") != ""))
    comps = connected_components(edges)
    sizes = comps.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "label").select(
        F.col("node").alias("nick"), F.col("label").alias("identity"), F.col("group_size").cast("bigint")
    )
