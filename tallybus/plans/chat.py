"""Chat jobs over captured chat lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybus.operators import chat as C
from tallybus.operators import words as W
from tallybus.session import new_run_dir
from tallybus.sources.tables import read_table
from tallybus.sources.topics import publish

DEFAULT_CHANNELS = ("#dataeng",)


def chat_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "chat_lines")


def chat_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per chat channel (channel names folded to lower case)."""
    msgs = C.channel_messages(chat_lines(spark, base_dir)).select("channel", "text")
    return W.word_counts_by(msgs.withColumnRenamed("text", "value"), "channel")


def chat_top_words_by_channel(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Each channel's ``k`` most frequent words, ranked."""
    counts = chat_word_counts(spark, base_dir)
    return W.top_words_per_group(counts, "channel", k)


def chat_channel_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily lines, messages, speakers, joins and departures per channel."""
    return C.channel_activity(chat_lines(spark, base_dir))


def dedupe_chat_replays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chat lines without the copies captured again after reconnects."""
    return C.without_replays(chat_lines(spark, base_dir))


def nick_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nicks grouped into identities by following rename chains."""
    return C.nick_identities(chat_lines(spark, base_dir))


def chat_ingest(
    spark: SparkSession, base_dir: str, channels: tuple[str, ...] = DEFAULT_CHANNELS, topic_folder: str | None = None
) -> DataFrame:
    """Append the chosen channels' messages to a chat topic as JSON records.

    Records are appended to ``topic_folder`` (a fresh folder when not given),
    never storing a line twice, and the topic is read back.
    """
    records = C.irc_chat_records(chat_lines(spark, base_dir), list(channels))
    folder = topic_folder or new_run_dir(spark, "chat-topic")
    publish(records, folder, id_col="line_id")
    return spark.read.parquet(folder).select("line_id", "key", "value")


def chat_ingest_rejects(spark: SparkSession, base_dir: str, channels: tuple[str, ...] = DEFAULT_CHANNELS) -> DataFrame:
    """Lines an ingest of ``channels`` receives but does not land, and why."""
    return C.chat_rejects(chat_lines(spark, base_dir), list(channels))


# Reference SQL (DuckDB dialect) stating the same results; the tests compare.

_CHAT_TOKENS_CTE = """
msg AS (SELECT lower(channel) AS channel, text AS value FROM chat_lines
        WHERE command = 'PRIVMSG' AND channel IS NOT NULL),
low AS (SELECT *, lower(replace(value, 'İ', 'i' || chr(775))) AS lv FROM msg),
tok AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL
                 WHEN value = '' THEN ['']
                 WHEN NOT regexp_matches(lv, '[a-zA-Z0-9_]') THEN []::VARCHAR[]
                 ELSE list_filter(regexp_split_to_array(lv, '[^a-zA-Z0-9_]+'), lambda w, i: w <> '' OR i = 1)
            END AS t
  FROM low)"""

CHAT_WORD_COUNTS_SQL = "WITH" + _CHAT_TOKENS_CTE + """
SELECT channel, word, count(*)::BIGINT AS count FROM (SELECT channel, unnest(t) AS word FROM tok) GROUP BY channel, word"""

CHAT_TOP_WORDS_BY_CHANNEL_SQL = "WITH" + _CHAT_TOKENS_CTE + """,
counts AS (SELECT channel, word, count(*)::BIGINT AS count FROM (SELECT channel, unnest(t) AS word FROM tok)
           GROUP BY channel, word),
ranked AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY count DESC, word) AS rank FROM counts)
SELECT channel, rank::INTEGER AS rank, word, count FROM ranked WHERE rank <= 10"""

CHAT_CHANNEL_ACTIVITY_SQL = """
SELECT lower(channel) AS channel, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE command = 'PRIVMSG')::BIGINT AS messages,
       count(DISTINCT lower(nick))::BIGINT AS distinct_nicks,
       count(*) FILTER (WHERE command = 'JOIN')::BIGINT AS joins,
       count(*) FILTER (WHERE command IN ('PART', 'KICK'))::BIGINT AS leaves
FROM chat_lines WHERE channel IS NOT NULL GROUP BY 1, 2"""

DEDUPE_CHAT_REPLAYS_SQL = """
SELECT line_id, received_at, sent_at, server, command, channel, nick, login, host, text FROM (
  SELECT *, row_number() OVER (PARTITION BY server, command, channel, nick, login, host, text, sent_at
                               ORDER BY line_id) AS rn
  FROM chat_lines WHERE sent_at IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT line_id, received_at, sent_at, server, command, channel, nick, login, host, text
FROM chat_lines WHERE sent_at IS NULL"""

CHAT_INGEST_REJECTS_SQL = """
SELECT line_id, command, lower(replace(channel, 'İ', 'i' || chr(775))) AS channel, nick,
       CASE WHEN channel IS NULL THEN 'no_channel' ELSE 'not_a_message' END AS reason
FROM chat_lines
WHERE channel IS NULL
   OR (lower(replace(channel, 'İ', 'i' || chr(775))) = '#dataeng' AND command IS DISTINCT FROM 'PRIVMSG')"""
