"""Streaming jobs over the landed tables read as streams.

Every job reads its table as a stream from the earliest file, runs with an
``availableNow`` trigger until it has caught up, and returns a batch DataFrame
of its result (its sink or its live state).  Checkpoints, sinks and
quarantines go to a fresh folder under the session's working folder unless a
``run_folder`` is given; running again on the same ``run_folder`` resumes from
the checkpoint and processes only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybus.operators import chat as CH
from tallybus.operators import envelopes as E
from tallybus.operators import requests as Q
from tallybus.operators.words import count_ranges, lookup_counts, number_occurrences, split_words, top_words
from tallybus.plans.common import write_table
from tallybus.session import new_run_dir
from tallybus.sources.files import make_folder
from tallybus.sources.tables import read_table
from tallybus.streaming import counts as C
from tallybus.streaming import subscribers as S
from tallybus.streaming.compaction import latest_per_key_updates, merge_latest, snapshot
from tallybus.streaming.core import batch_writer, read_batches, run_until_caught_up, state_table, table_stream
from tallybus.streaming.live import LiveWordCounts, read_word_log, start_word_log

#: consumer_groups is a small fixed table; it is read to the driver only up to this size.
MAX_GROUPS = 10_000


def _root(spark: SparkSession, run_folder: str | None, label: str) -> str:
    return run_folder or new_run_dir(spark, label)


def _topic(spark: SparkSession, base_dir: str, *cols: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = table_stream(spark, base_dir, "topic_messages", max_files_per_trigger)
    return C.distinct_stream(stream.select("seq", *cols))


def _file_sink(df: DataFrame, root: str, name: str, mode: str = "append") -> None:
    query = (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint")
        .option("path", f"{root}/sink")
        .option("compression", "zstd")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


# ---------------------------------------------------------------------------
# Word counts kept in state


def word_count_stream(spark: SparkSession, base_dir: str, run_folder: str | None = None) -> DataFrame:
    """Start (or resume) the all-time word-count stream and return its live counts."""
    root = _root(spark, run_folder, "word-count-stream")
    updates = C.word_count_updates(_topic(spark, base_dir, "value"))
    C.run_count_stream(updates, f"{root}/checkpoint", f"{root}/changelog", "word_counts")
    return C.current_counts(spark, f"{root}/checkpoint")


CHANGELOG_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("count", T.LongType()), T.StructField("batch_id", T.LongType())]
)


def word_count_changelog(
    spark: SparkSession, base_dir: str, run_folder: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """The word-count stream's updates as a table: ``word, batch, count``.

    Each micro-batch emits, for every word it touched, the count after the
    batch (update mode); the stream's foreachBatch sink keeps them per batch.
    A word's latest row holds its all-time count, and its rows rise strictly
    from batch to batch.  ``files_per_trigger`` bounds how many landed files
    one micro-batch takes.
    """
    root = _root(spark, run_folder, "word-count-changelog")
    updates = C.word_count_updates(_topic(spark, base_dir, "value", max_files_per_trigger=files_per_trigger))
    C.run_count_stream(updates, f"{root}/checkpoint", f"{root}/changelog", "word_count_changelog")
    log = read_batches(spark, f"{root}/changelog", CHANGELOG_SCHEMA)
    return log.select("word", F.col("batch_id").alias("batch"), "count")


def scan_count_state(spark: SparkSession, base_dir: str, run_folder: str | None = None) -> DataFrame:
    """Bring the word-count stream up to date, then read its state as a table."""
    root = _root(spark, run_folder, "word-count-stream")
    word_count_stream(spark, base_dir, root)
    return C.current_counts(spark, f"{root}/checkpoint")


def stream_top_words(spark: SparkSession, base_dir: str, run_folder: str | None = None, k: int = 10) -> DataFrame:
    """The top ``k`` words answered from the live count state."""
    return top_words(word_count_stream(spark, base_dir, run_folder), k)


def stream_word_counts_by_key(spark: SparkSession, base_dir: str, run_folder: str | None = None) -> DataFrame:
    """Running word counts per producer key, kept in state."""
    root = _root(spark, run_folder, "word-counts-by-key")
    updates = C.word_count_updates(_topic(spark, base_dir, "key", "value"), "key")
    C.run_count_stream(updates, f"{root}/checkpoint", f"{root}/changelog", "word_counts_by_key")
    return C.current_counts(spark, f"{root}/checkpoint", "key")


def stream_chat_word_counts(spark: SparkSession, base_dir: str, run_folder: str | None = None) -> DataFrame:
    """Running per-channel word counts over captured chat lines."""
    root = _root(spark, run_folder, "chat-word-counts")
    lines = CH.channel_messages(table_stream(spark, base_dir, "chat_lines"))
    updates = C.word_count_updates(lines.select("channel", F.col("text").alias("value")), "channel")
    C.run_count_stream(updates, f"{root}/checkpoint", f"{root}/changelog", "chat_word_counts")
    return C.current_counts(spark, f"{root}/checkpoint", "channel")


def stream_windowed_word_counts(spark: SparkSession, base_dir: str, run_folder: str | None = None) -> DataFrame:
    """Hourly producer-time word counts; late records update their past hour.

    A run folder whose ``checkpoint`` keeps windows with start and end is left
    as it is; the topic is then counted anew beside it.
    """
    root = _root(spark, run_folder, "windowed-word-counts")
    updates = C.windowed_count_updates(_topic(spark, base_dir, "value", "created_at"))
    C.run_count_stream(updates, f"{root}/starts-checkpoint", f"{root}/starts-changelog", "windowed_word_counts")
    return C.current_counts(spark, f"{root}/starts-checkpoint", "window_start")


def stream_running_word_counts(spark: SparkSession, base_dir: str, run_folder: str | None = None) -> DataFrame:
    """Every word occurrence with its word's running count, whatever order the records arrive in.

    One stream appends the words of new records to a log, and a second one
    counts them per word and range of record numbers in checkpointed state.  A
    record that arrives after higher numbers so raises the counts of all later
    occurrences, and no task ever holds all occurrences of a word.
    """
    root = _root(spark, run_folder, "running-word-counts")
    run_until_caught_up(start_word_log(_topic(spark, base_dir, "value", "appended_at"), root))
    query = (
        count_ranges(read_word_log(spark, root, stream=True))
        .writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", f"{root}/ranges-checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return number_occurrences(read_word_log(spark, root).select("word", "seq", "pos"), state_table(spark, f"{root}/ranges-checkpoint", ["word", "range"]))


def live_count_lookups(spark: SparkSession, base_dir: str, run_folder: str | None = None) -> DataFrame:
    """Answer each lookup with the word's count as it stood when asked, while the counts stay up."""
    with LiveWordCounts(spark, _root(spark, run_folder, "live-counts")).start(_topic(spark, base_dir, "value", "appended_at")) as live:
        live.catch_up()
        probes = read_table(spark, base_dir, "count_probes").select("probe_id", "word", "asked_at")
        return write_table(live.as_of(probes).select("probe_id", "word", "count"), "live-lookups")


def stream_lookup_probes(spark: SparkSession, base_dir: str, run_folder: str | None = None) -> DataFrame:
    """Answer probes arriving as a stream from the live word counts.

    The word-count stream is brought up to date first; each micro-batch of
    probes is then joined with the counts as they stand.
    """
    root = _root(spark, run_folder, "lookup-probes")
    word_count_stream(spark, base_dir, f"{root}/counts")
    counts_ckpt = f"{root}/counts/checkpoint"

    def answer(probes: DataFrame, batch_id: int) -> None:
        live = C.current_counts(probes.sparkSession, counts_ckpt)
        answers = lookup_counts(probes.select("probe_id", "asked_at", "word"), live)
        batch_writer(f"{root}/answers")(answers, batch_id)

    probes = table_stream(spark, base_dir, "count_probes")
    query = (
        probes.writeStream.queryName("lookup_probes")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(answer)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.parquet(f"{root}/answers").select("probe_id", "asked_at", "word", "count")


# ---------------------------------------------------------------------------
# Record streams


def stream_dedupe_records(spark: SparkSession, base_dir: str, run_folder: str | None = None) -> DataFrame:
    """Each topic record passes once; seen seqs are kept in checkpointed state."""
    root = _root(spark, run_folder, "dedupe-records")
    cols = ["partition", "offset", "key", "value", "created_at", "appended_at"]
    _file_sink(_topic(spark, base_dir, *cols), root, "dedupe_records")
    return spark.read.parquet(f"{root}/sink").select("seq", *cols)


def word_stream(spark: SparkSession, base_dir: str, run_folder: str | None = None) -> DataFrame:
    """Each message's words, keyed by the message's key, appended to a word topic."""
    root = _root(spark, run_folder, "word-topic")
    words = split_words(_topic(spark, base_dir, "key", "value")).select("seq", "pos", "key", F.col("word").alias("value"))
    _file_sink(words, root, "word_stream")
    return spark.read.parquet(f"{root}/sink").select("seq", "pos", "key", "value")


def message_log_stream(spark: SparkSession, base_dir: str, run_folder: str | None = None) -> DataFrame:
    """Log a line per record to a text log and pass the records on unchanged."""
    root = _root(spark, run_folder, "message-log")
    records = _topic(spark, base_dir, "key", "value")

    def log_and_pass(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        lines = S.message_log(batch)
        batch_writer(f"{root}/log", fmt="text")(lines.select("line"), batch_id)
        batch_writer(f"{root}/lines")(lines, batch_id)
        batch_writer(f"{root}/records")(batch, batch_id)
        batch.unpersist()

    query = (
        records.writeStream.queryName("message_log")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(log_and_pass)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.parquet(f"{root}/lines").select("seq", "line")


def peek_message_metrics(spark: SparkSession, base_dir: str, run_folder: str | None = None) -> DataFrame:
    """Pass records through while reporting per-micro-batch counts; return the totals.

    The metrics are attached with ``observe`` (visible in each progress
    report) and also written per micro-batch, so the totals are a sum over
    batches however the input was split.
    """
    root = _root(spark, run_folder, "peek-metrics")
    records = _topic(spark, base_dir, "key", "value").observe("peek", *S.peek_metrics())

    def pass_and_measure(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # computed once, so that the observed metrics count once
        batch_writer(f"{root}/records")(batch, batch_id)
        batch_writer(f"{root}/metrics")(batch.agg(*S.peek_metrics()), batch_id)
        batch.unpersist()

    query = (
        records.writeStream.queryName("peek_messages")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(pass_and_measure)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    metrics = spark.read.parquet(f"{root}/metrics")
    names = ["records", "null_keys", "null_values", "empty_values", "total_chars"]
    return metrics.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def stream_compact_latest_per_key(spark: SparkSession, base_dir: str, run_folder: str | None = None) -> DataFrame:
    """Keep the latest-value-per-key table up to date as the topic streams."""
    root = _root(spark, run_folder, "compacted-stream")
    stream = table_stream(spark, base_dir, "topic_messages").select("seq", "key", "value", "appended_at")
    query = (
        latest_per_key_updates(stream)
        .writeStream.queryName("compact_latest_per_key")
        .outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(merge_latest(f"{root}/table"))
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return snapshot(spark, f"{root}/table")


# ---------------------------------------------------------------------------
# Subscribers


def _groups(spark: SparkSession, base_dir: str, topic: str, start: str | None = None) -> list[tuple]:
    groups = read_table(spark, base_dir, "consumer_groups").where(F.col("topic") == topic)
    if start:
        groups = groups.where(F.col("start") == start)
    rows = groups.select("group_name", "start", "joined_at").limit(MAX_GROUPS + 1).collect()
    if len(rows) > MAX_GROUPS:
        raise ValueError("too many consumer groups to start one stream each")
    return [tuple(r) for r in rows]


def fanout_subscribers(spark: SparkSession, base_dir: str, run_folder: str | None = None) -> DataFrame:
    """Deliver every message to each group that reads from the earliest record.

    All of them receive the same, so copies are dropped once, on the way into
    a log that every group's stream reads.
    """
    root = _root(spark, run_folder, "fanout")
    groups = _groups(spark, base_dir, "messages", "earliest")
    messages = _topic(spark, base_dir, "key", "value")
    make_folder(spark, f"{root}/messages/sink")  # stays empty for a topic without files
    _file_sink(messages, f"{root}/messages", "fanout_messages")
    log = lambda: spark.readStream.schema(messages.schema).parquet(f"{root}/messages/sink")
    result, errors = S.serve_groups(spark, log, groups, f"{root}/groups", copies=False)
    if errors:
        raise RuntimeError(f"groups failed: {errors}")
    return result


def subscribe_latest(spark: SparkSession, base_dir: str, run_folder: str | None = None) -> DataFrame:
    """Deliver to each late-joining group only what was appended after it joined."""
    root = _root(spark, run_folder, "latest")
    groups = _groups(spark, base_dir, "messages", "latest")
    result, errors = S.serve_groups(spark, lambda: table_stream(spark, base_dir, "topic_messages"), groups, root)
    if errors:
        raise RuntimeError(f"groups failed: {errors}")
    return result


def take_over_subscribers(spark: SparkSession, base_dir: str, run_folder: str | None = None) -> DataFrame:
    """Go on serving the message topic's groups, each right after the position it last committed."""
    root = _root(spark, run_folder, "taken-over")
    owed = S.since_last_commit(read_table(spark, base_dir, "offset_commits"))
    groups = _groups(spark, base_dir, "messages")
    result, errors = S.serve_groups(spark, lambda: table_stream(spark, base_dir, "topic_messages"), groups, root, owed)
    if errors:
        raise RuntimeError(f"groups failed: {errors}")
    return result


def stream_consume_envelopes(spark: SparkSession, base_dir: str, run_folder: str | None = None) -> DataFrame:
    """Decode envelopes appended after each late-joining envelope group joined.

    Each group runs its own concurrent stream; rejected frames go to the
    group's quarantine with their reason.  A failing group is reported after
    the others have been served.
    """
    root = _root(spark, run_folder, "envelope-subscribers")
    reg = read_table(spark, base_dir, "schema_versions")
    running, errors = [], {}
    for name, _start, joined_at in _groups(spark, base_dir, "envelopes", "latest"):
        folder = f"{root}/{name}"
        try:
            begin = S.saved_start(spark, folder, joined_at)
            frames = table_stream(spark, base_dir, "envelope_frames").select("seq", "key", "frame", "appended_at")
            fresh = frames.where(F.col("appended_at") > F.lit(begin)).dropDuplicates(["seq"])

            def route(batch: DataFrame, batch_id: int, group=name, folder=folder) -> None:
                classified = E.classify_frames(batch, reg).persist()
                accepted = E.accepted_envelopes(classified).select(
                    F.lit(group).alias("subscriber"), "seq", "key", "uuid", "content", "timestamp"
                )
                batch_writer(f"{folder}/sink")(accepted, batch_id)
                batch_writer(f"{folder}/quarantine")(E.rejected_frames(classified), batch_id)
                classified.unpersist()

            query = (
                fresh.writeStream.queryName(f"envelopes-{name}")
                .option("checkpointLocation", f"{folder}/checkpoint")
                .foreachBatch(route)
                .trigger(availableNow=True)
                .start()
            )
            running.append((name, folder, query))
        except Exception as exc:  # one group's failure must not stop the others
            errors[name] = str(exc)
    sinks = []
    for name, folder, query in running:
        try:
            run_until_caught_up(query)
            sinks.append(f"{folder}/sink")
        except Exception as exc:
            errors[name] = str(exc)
    if errors:
        raise RuntimeError(f"groups failed: {errors}")
    schema = "subscriber string, seq bigint, key string, uuid string, content string, timestamp bigint"
    out = spark.createDataFrame([], schema)
    for sink in sinks:
        out = out.unionByName(read_batches(spark, sink, out.schema))
    return out


# ---------------------------------------------------------------------------
# Ingest streams


def stream_chat_ingest(
    spark: SparkSession, base_dir: str, run_folder: str | None = None, channels: tuple[str, ...] = ("#dataeng",)
) -> DataFrame:
    """Land chosen chat channels in the JSON chat topic as lines are captured."""
    root = _root(spark, run_folder, "chat-topic-stream")
    records = CH.irc_chat_records(table_stream(spark, base_dir, "chat_lines"), list(channels))
    _file_sink(records, root, "chat_ingest")
    return spark.read.parquet(f"{root}/sink").select("line_id", "key", "value")


def stream_ingest_requests(spark: SparkSession, base_dir: str, run_folder: str | None = None) -> DataFrame:
    """Plain-message ingest over requests arriving as a stream.

    Each micro-batch's accepted messages are appended to the topic and its
    rejects to the quarantine, both idempotently per batch.
    """
    root = _root(spark, run_folder, "ingest-stream")

    def route(batch: DataFrame, batch_id: int) -> None:
        classified = Q.classify_requests(batch).persist()
        batch_writer(f"{root}/topic")(Q.accepted_messages(classified), batch_id)
        batch_writer(f"{root}/quarantine")(Q.rejected_requests(classified), batch_id)
        classified.unpersist()

    query = (
        table_stream(spark, base_dir, "publish_requests")
        .writeStream.queryName("ingest_requests")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(route)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    schema = "request_id bigint, received_at timestamp, key string, value string"
    return read_batches(spark, f"{root}/topic", spark.createDataFrame([], schema).schema)


def stream_publish_endpoints(spark: SparkSession, base_dir: str, run_folder: str | None = None, schema_id: int = 1) -> DataFrame:
    """Serve both publish endpoints: messages and envelopes go to their topics, all other requests to the quarantine.

    Each micro-batch is first written as routed, which settles the random ids
    of its envelopes.  The two topics and the quarantine are filled from that
    copy, so a batch that is repeated after a stop gives each of them the same.
    """
    root = _root(spark, run_folder, "publish-endpoints")
    E.check_envelope_schema(read_table(spark, base_dir, "schema_versions"), schema_id)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch_writer(f"{root}/routed")(Q.routed_requests(Q.classify_requests(batch), schema_id), batch_id)
        routed = batch.sparkSession.read.parquet(f"{root}/routed/batch_id={batch_id}")
        to = lambda destination, *cols: routed.where(F.col("destination") == destination).select("request_id", *cols)
        batch_writer(f"{root}/messages")(to("messages", "received_at", "key", "value"), batch_id)
        batch_writer(f"{root}/envelopes")(to("envelopes", "received_at", "key", "frame"), batch_id)
        batch_writer(f"{root}/quarantine")(to("rejects", "endpoint", "reason", "body"), batch_id)

    query = (
        table_stream(spark, base_dir, "publish_requests")
        .writeStream.queryName("publish_endpoints")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(route)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    schema = "request_id bigint, destination string, key string, value string, frame binary"
    return read_batches(spark, f"{root}/routed", spark.createDataFrame([], schema).schema)


# Reference SQL (DuckDB dialect) stating the same results; the tests compare.

MESSAGE_LOG_STREAM_SQL = """
SELECT DISTINCT seq, 'Stream received message Key: ' || coalesce(key, 'null') || ' Value: ' || coalesce(value, 'null') AS line
FROM topic_messages"""

PEEK_MESSAGE_METRICS_SQL = """
WITH rec AS (SELECT DISTINCT seq, key, value FROM topic_messages)
SELECT count(*)::BIGINT AS records, count(*) FILTER (WHERE key IS NULL)::BIGINT AS null_keys,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values,
       count(*) FILTER (WHERE value = '')::BIGINT AS empty_values,
       coalesce(sum(length(value)), 0)::BIGINT AS total_chars
FROM rec"""

FANOUT_SUBSCRIBERS_SQL = """
WITH rec AS (SELECT DISTINCT seq, key, value FROM topic_messages)
SELECT g.group_name AS subscriber, r.seq, r.key, r.value
FROM consumer_groups g JOIN rec r ON TRUE
WHERE g.topic = 'messages' AND g.start = 'earliest'"""

SUBSCRIBE_LATEST_SQL = """
WITH rec AS (SELECT DISTINCT seq, key, value, appended_at FROM topic_messages)
SELECT g.group_name AS subscriber, r.seq, r.key, r.value
FROM consumer_groups g JOIN rec r ON r.appended_at > g.joined_at
WHERE g.topic = 'messages' AND g.start = 'latest'"""

TAKE_OVER_SUBSCRIBERS_SQL = """
WITH rec AS (SELECT DISTINCT seq, partition, "offset", key, value, appended_at FROM topic_messages),
pos AS (SELECT group_name, partition, arg_max(delivered_offset, commit_id) AS delivered FROM offset_commits GROUP BY ALL)
SELECT g.group_name AS subscriber, r.seq, r.key, r.value
FROM rec r JOIN consumer_groups g ON g.topic = 'messages'
LEFT JOIN pos p ON p.group_name = g.group_name AND p.partition = r.partition
WHERE CASE WHEN p.delivered IS NOT NULL THEN r."offset" > p.delivered
           WHEN g.start = 'latest' THEN r.appended_at > g.joined_at
           ELSE TRUE END"""
