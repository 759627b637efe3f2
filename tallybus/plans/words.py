"""Word jobs over the message topic: tokens, counts, rankings and lookups.

Each job takes the session and the folder holding the landed tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybus.operators import words as W
from tallybus.plans.common import topic_records
from tallybus.sources.tables import read_table


def lowercase_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record with its value lower-cased (full Unicode mapping)."""
    return topic_records(spark, base_dir, "key", "value").select("seq", "key", F.lower("value").alias("value"))


def split_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token: seq, pos, original key, word."""
    return W.split_words(topic_records(spark, base_dir, "key", "value"))


def rekey_by_word(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token rows keyed by the token itself, ready for grouping by word."""
    return W.rekey_by_word(topic_records(spark, base_dir, "value"))


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time count of every word over all records."""
    return W.word_counts(topic_records(spark, base_dir, "value"))


def top_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words with their counts."""
    return W.top_words(W.word_counts(topic_records(spark, base_dir, "value")), k)


def top_words_json(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The top-``k`` list rendered as one JSON array, as a caller receives it."""
    top = W.top_words(W.word_counts(topic_records(spark, base_dir, "value")), k)
    ordered = F.array_sort(
        F.collect_list(F.struct(F.col("count"), F.col("word"))),
        lambda a, b: F.when(a["count"] > b["count"], -1)
        .when(a["count"] < b["count"], 1)
        .when(a["word"] < b["word"], -1)
        .when(a["word"] > b["word"], 1)
        .otherwise(0),
    )
    as_objects = F.transform(ordered, lambda s: F.struct(s["word"].alias("word"), s["count"].alias("count")))
    return top.agg(F.to_json(F.coalesce(as_objects, F.array())).alias("body"))


def top_words_as_of(
    spark: SparkSession, base_dir: str, as_of: dt.datetime = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc), k: int = 10
) -> DataFrame:
    """The top ``k`` as the counts stood at ``as_of`` (broker append time)."""
    records = topic_records(spark, base_dir, "value", "appended_at").where(F.col("appended_at") <= F.lit(as_of))
    return W.top_words(W.word_counts(records), k)


def lookup_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each probe's exact count, 0 when the word never occurred."""
    probes = read_table(spark, base_dir, "count_probes").select("probe_id", "word")
    counts = W.word_counts(topic_records(spark, base_dir, "value"))
    return W.lookup_counts(probes, counts).select("probe_id", "word", "count")


def word_counts_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per producer key; null keys form one group."""
    return W.word_counts_by(topic_records(spark, base_dir, "key", "value"), "key")


def top_words_per_key(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Each key's ``k`` most frequent words, ranked."""
    counts = W.word_counts_by(topic_records(spark, base_dir, "key", "value"), "key")
    return W.top_words_per_group(counts, "key", k)


def distinct_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, records without tokens, tokens and distinct words of the topic."""
    return W.vocabulary_totals(topic_records(spark, base_dir, "value"))


def message_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record: tokens, distinct words and characters."""
    return W.message_profile(topic_records(spark, base_dir, "key", "value"))


def empty_token_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose tokens include the empty word."""
    return W.empty_word_records(topic_records(spark, base_dir, "key", "value"))


def running_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token occurrence with its word's running count in log order."""
    return W.running_counts(topic_records(spark, base_dir, "value"))


def word_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word: where it first occurred, when that record landed, and its count."""
    return W.first_seen(topic_records(spark, base_dir, "value", "appended_at"))


def windowed_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly word counts by producer time."""
    return W.windowed_counts(topic_records(spark, base_dir, "value", "created_at"), "created_at")


def hourly_top_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of every UTC hour of producer time, ranked.

    Late records count in the hour they were created.  Ranks break ties by
    word; a busy hour is ranked in hash buckets first, like any hot group.
    """
    counts = W.windowed_counts(topic_records(spark, base_dir, "value", "created_at"), "created_at")
    return W.top_words_per_group(counts, "window_start", k)


# Reference SQL (DuckDB dialect) stating the same results over the landed tables.
# Tests run it against the tables and compare with the jobs above.  DuckDB's
# lower() maps 'İ' to a plain 'i', so it is rewritten to Unicode's full mapping
# ('i' + U+0307) first; everything else lower-cases alike.

_TOKENS_CTE = """
rec AS (SELECT DISTINCT seq, {cols} FROM topic_messages),
low AS (SELECT *, lower(replace(value, 'İ', 'i' || chr(775))) AS lv FROM rec),
tok AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL
                 WHEN value = '' THEN ['']
                 WHEN NOT regexp_matches(lv, '[a-zA-Z0-9_]') THEN []::VARCHAR[]
                 ELSE list_filter(regexp_split_to_array(lv, '[^a-zA-Z0-9_]+'), lambda w, i: w <> '' OR i = 1)
            END AS t
  FROM low)"""

WORD_COUNTS_SQL = "WITH" + _TOKENS_CTE.format(cols="value") + """
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(t) AS word FROM tok) GROUP BY word"""

TOP_WORDS_SQL = "WITH" + _TOKENS_CTE.format(cols="value") + """
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(t) AS word FROM tok)
GROUP BY word ORDER BY count DESC, word LIMIT 10"""

TOP_WORDS_AS_OF_SQL = "WITH" + _TOKENS_CTE.format(cols="value, appended_at") + """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(t) AS word FROM tok WHERE appended_at <= TIMESTAMPTZ '2026-03-16 00:00:00+00')
GROUP BY word ORDER BY count DESC, word LIMIT 10"""

SPLIT_WORDS_SQL = "WITH" + _TOKENS_CTE.format(cols="key, value") + """
SELECT seq, unnest(range(len(t)))::BIGINT AS pos, key, unnest(t) AS word FROM tok WHERE len(t) > 0"""

REKEY_BY_WORD_SQL = "WITH" + _TOKENS_CTE.format(cols="value") + """
SELECT seq, pos, word AS key, word AS value FROM (
  SELECT seq, unnest(range(len(t)))::BIGINT AS pos, unnest(t) AS word FROM tok WHERE len(t) > 0)"""

LOWERCASE_MESSAGES_SQL = """
SELECT DISTINCT seq, key, lower(replace(value, 'İ', 'i' || chr(775))) AS value FROM topic_messages"""

LOOKUP_WORD_COUNTS_SQL = "WITH" + _TOKENS_CTE.format(cols="value") + """,
counts AS (SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(t) AS word FROM tok) GROUP BY word)
SELECT p.probe_id, p.word, coalesce(c.count, 0)::BIGINT AS count
FROM count_probes p LEFT JOIN counts c ON p.word = c.word"""

FIND_MESSAGES_SQL = "WITH" + _TOKENS_CTE.format(cols="key, value") + """,
asked AS (
  SELECT probe_id, list_filter(regexp_split_to_array(lower(replace(word, 'İ', 'i' || chr(775))), '[^a-zA-Z0-9_]+'), lambda w: w <> '') AS words
  FROM count_probes),
hits AS (
  SELECT probe_id, row_number() OVER (PARTITION BY probe_id ORDER BY seq DESC) AS rank, seq, key
  FROM asked JOIN tok ON len(words) > 0 AND list_has_all(t, words))
SELECT probe_id, rank::INT AS rank, seq, key FROM hits WHERE rank <= 10"""

ERASED_WORD_COUNTS_SQL = "WITH" + _TOKENS_CTE.format(cols="key, value") + """,
deleted AS (SELECT key, max(seq) AS until FROM rec WHERE key IS NOT NULL AND value IS NULL GROUP BY key)
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(t) AS word FROM tok LEFT JOIN deleted USING (key) WHERE until IS NULL OR seq >= until)
GROUP BY word"""

LIVE_COUNT_LOOKUPS_SQL = "WITH" + _TOKENS_CTE.format(cols="value, appended_at") + """
SELECT p.probe_id, p.word, count(t.word)::BIGINT AS count
FROM count_probes p
LEFT JOIN (SELECT unnest(t) AS word, appended_at FROM tok) t ON t.word = p.word AND t.appended_at <= p.asked_at
GROUP BY p.probe_id, p.word"""

WORD_COUNTS_BY_KEY_SQL = "WITH" + _TOKENS_CTE.format(cols="key, value") + """
SELECT key, word, count(*)::BIGINT AS count FROM (SELECT key, unnest(t) AS word FROM tok) GROUP BY key, word"""

TOP_WORDS_PER_KEY_SQL = "WITH" + _TOKENS_CTE.format(cols="key, value") + """,
counts AS (SELECT key, word, count(*)::BIGINT AS count FROM (SELECT key, unnest(t) AS word FROM tok) GROUP BY key, word),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY count DESC, word) AS rank FROM counts)
SELECT key, rank::INTEGER AS rank, word, count FROM ranked WHERE rank <= 10"""

DISTINCT_WORD_COUNT_SQL = "WITH" + _TOKENS_CTE.format(cols="value") + """
SELECT count(*)::BIGINT AS records,
       count(*) FILTER (WHERE coalesce(len(t), 0) = 0)::BIGINT AS records_without_tokens,
       coalesce(sum(len(t)), 0)::BIGINT AS tokens,
       (SELECT count(DISTINCT w) FROM (SELECT unnest(t) AS w FROM tok))::BIGINT AS words
FROM tok"""

MESSAGE_TOKEN_COUNTS_SQL = "WITH" + _TOKENS_CTE.format(cols="key, value") + """
SELECT seq, key, coalesce(len(t), 0)::BIGINT AS tokens, coalesce(len(list_distinct(t)), 0)::BIGINT AS distinct_words,
       length(value)::BIGINT AS chars FROM tok"""

EMPTY_TOKEN_MESSAGES_SQL = "WITH" + _TOKENS_CTE.format(cols="key, value") + """
SELECT seq, key, value FROM tok WHERE list_contains(t, '')"""

RUNNING_WORD_COUNTS_SQL = "WITH" + _TOKENS_CTE.format(cols="value") + """,
occ AS (SELECT seq, unnest(range(len(t)))::BIGINT AS pos, unnest(t) AS word FROM tok WHERE len(t) > 0)
SELECT word, seq, pos, row_number() OVER (PARTITION BY word ORDER BY seq, pos)::BIGINT AS count FROM occ"""

WORD_FIRST_SEEN_SQL = "WITH" + _TOKENS_CTE.format(cols="value, appended_at") + """,
occ AS (SELECT seq, appended_at, unnest(range(len(t)))::BIGINT AS pos, unnest(t) AS word FROM tok WHERE len(t) > 0)
SELECT word, arg_min(seq, (seq, pos)) AS first_seq, arg_min(pos, (seq, pos)) AS first_pos,
       arg_min(appended_at, (seq, pos)) AS first_appended, count(*)::BIGINT AS count
FROM occ GROUP BY word"""

WINDOWED_WORD_COUNTS_SQL = "WITH" + _TOKENS_CTE.format(cols="value, created_at") + """
SELECT window_start, word, count(*)::BIGINT AS count FROM (
  SELECT to_timestamp((epoch_us(created_at) // 3600000000) * 3600) AS window_start, unnest(t) AS word FROM tok)
GROUP BY window_start, word"""

HOURLY_TOP_WORDS_SQL = "WITH" + _TOKENS_CTE.format(cols="value, created_at") + """,
counts AS (SELECT window_start, word, count(*)::BIGINT AS count FROM (
             SELECT to_timestamp((epoch_us(created_at) // 3600000000) * 3600) AS window_start, unnest(t) AS word FROM tok)
           GROUP BY window_start, word),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS rank FROM counts)
SELECT window_start, rank::INTEGER AS rank, word, count FROM ranked WHERE rank <= 10"""

TOP_WORDS_JSON_SQL = "WITH" + _TOKENS_CTE.format(cols="value") + """,
top AS (SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(t) AS word FROM tok)
        GROUP BY word ORDER BY count DESC, word LIMIT 10)
SELECT coalesce(to_json(list({'word': word, 'count': count} ORDER BY count DESC, word)), '[]')::VARCHAR AS body FROM top"""

WORD_STREAM_SQL = "WITH" + _TOKENS_CTE.format(cols="key, value") + """
SELECT seq, unnest(range(len(t)))::BIGINT AS pos, key, unnest(t) AS value FROM tok WHERE len(t) > 0"""
