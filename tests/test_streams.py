"""Streams equal their batch answers, across micro-batches and restarts."""

import datetime as dt
from pathlib import Path

import pytest

from compare import assert_same, duck
from tallybus.plans import chat as PC
from tallybus.plans import records as PR
from tallybus.plans import streams as S
from tallybus.plans import words as PW
from tallybus.sources.files import subfolders
from tallybus.streaming.core import state_table

SQL_STREAMS = [
    ("word_count_stream", PW.WORD_COUNTS_SQL),
    ("stream_word_counts_by_key", PW.WORD_COUNTS_BY_KEY_SQL),
    ("stream_chat_word_counts", PC.CHAT_WORD_COUNTS_SQL),
    ("stream_windowed_word_counts", PW.WINDOWED_WORD_COUNTS_SQL),
    ("stream_running_word_counts", PW.RUNNING_WORD_COUNTS_SQL),
    ("stream_dedupe_records", PR.DEDUPE_LANDED_RECORDS_SQL),
    ("word_stream", PW.WORD_STREAM_SQL),
    ("message_log_stream", S.MESSAGE_LOG_STREAM_SQL),
    ("peek_message_metrics", S.PEEK_MESSAGE_METRICS_SQL),
    ("stream_compact_latest_per_key", PR.COMPACT_LATEST_PER_KEY_SQL),
    ("fanout_subscribers", S.FANOUT_SUBSCRIBERS_SQL),
    ("subscribe_latest", S.SUBSCRIBE_LATEST_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_STREAMS, ids=[s[0] for s in SQL_STREAMS])
def test_stream_matches_reference_sql(spark, odd, name, sql):
    assert_same(getattr(S, name)(spark, odd), duck(sql, odd))


def test_stream_top_words_and_state_scan(spark, odd, scratch):
    top = S.stream_top_words(spark, odd, scratch)
    assert [tuple(r) for r in top.collect()] == [tuple(r) for r in PW.top_words(spark, odd).collect()]
    first = sorted(tuple(r) for r in S.scan_count_state(spark, odd, scratch).collect())
    second = sorted(tuple(r) for r in S.scan_count_state(spark, odd, scratch).collect())
    assert first == second


def test_stream_ingest_matches_batch(spark, odd):
    from tallybus.plans import requests as PQ

    assert_same(S.stream_ingest_requests(spark, odd), PQ.ingest_publish_requests(spark, odd).toPandas())
    assert_same(S.stream_chat_ingest(spark, odd), PC.chat_ingest(spark, odd).toPandas())


# ---------------------------------------------------------------------------
# Restarts on a small topic built here

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _topic_rows(items):
    rows = []
    for seq, key, value, minutes in items:
        at = T0 + dt.timedelta(minutes=minutes)
        rows.append((seq, 0, seq, key, value, at - dt.timedelta(seconds=5), at))
    return rows


SCHEMA = "seq bigint, partition int, offset bigint, key string, value string, created_at timestamp, appended_at timestamp"


def _append(spark, tables, items):
    spark.createDataFrame(_topic_rows(items), SCHEMA).write.mode("append").parquet(f"{tables}/topic_messages.parquet")


SLICE_1 = [(1, "u1", "a b a", 0), (2, "u2", " lead", 1), (3, None, "?!", 2)]
SLICE_2 = [(2, "u2", " lead", 1), (5, "u1", "B c", 5), (4, "u3", "a", 4), (6, "u2", None, 6)]


def test_word_count_stream_resumes(spark, scratch):
    tables, root = f"{scratch}/tables", f"{scratch}/stream"
    _append(spark, tables, SLICE_1)
    got = {r["word"]: r["count"] for r in S.word_count_stream(spark, tables, root).collect()}
    assert got == {"a": 2, "b": 1, "": 1, "lead": 1}
    _append(spark, tables, SLICE_2)
    got = {r["word"]: r["count"] for r in S.word_count_stream(spark, tables, root).collect()}
    assert got == {"a": 3, "b": 2, "": 1, "lead": 1, "c": 1}
    batches = set(subfolders(spark, f"{root}/changelog"))
    again = {r["word"]: r["count"] for r in S.word_count_stream(spark, tables, root).collect()}
    assert again == got and set(subfolders(spark, f"{root}/changelog")) == batches


def test_word_count_changelog_laws(spark, scratch):
    tables, root = f"{scratch}/tables", f"{scratch}/changelog"
    _append(spark, tables, SLICE_1)
    S.word_count_changelog(spark, tables, root)
    _append(spark, tables, SLICE_2)
    log = sorted(tuple(r) for r in S.word_count_changelog(spark, tables, root).collect())
    first = min(b for _, b, _ in log)
    assert [r for r in log if r[1] == first] == sorted([("a", first, 2), ("b", first, 1), ("", first, 1),
                                                         ("lead", first, 1)])
    later = sorted((w, c) for w, b, c in log if b != first)
    assert later == [("a", 3), ("b", 2), ("c", 1)]
    latest = {}
    for word, batch, count in sorted(log, key=lambda r: r[1]):
        assert count > latest.get(word, 0)
        latest[word] = count
    assert latest == {r["word"]: r["count"] for r in S.word_count_stream(spark, tables, f"{scratch}/fresh").collect()}


def test_running_counts_carry_across_restarts(spark, scratch):
    tables, root = f"{scratch}/tables", f"{scratch}/running"
    _append(spark, tables, SLICE_1)
    S.stream_running_word_counts(spark, tables, root)
    _append(spark, tables, [i for i in SLICE_2 if i[0] > 3])
    got = sorted(tuple(r) for r in S.stream_running_word_counts(spark, tables, root).collect())
    assert got == sorted(
        [("a", 1, 0, 1), ("b", 1, 1, 1), ("a", 1, 2, 2), ("", 2, 0, 1), ("lead", 2, 1, 1),
         ("a", 4, 0, 3), ("b", 5, 0, 2), ("c", 5, 1, 1)]
    )


def test_windowed_counts_keep_only_the_start_of_an_hour(spark, scratch):
    tables, root = f"{scratch}/tables", f"{scratch}/windowed"
    _append(spark, tables, [(1, "u1", "a b a", 0), (2, "u2", "a", 70)])
    S.stream_windowed_word_counts(spark, tables, root)
    _append(spark, tables, [(1, "u1", "a b a", 0), (3, None, "A", 1), (4, "u1", None, 2)])
    undated = [(5, 0, 5, "u1", "a", None, T0)]
    spark.createDataFrame(undated, SCHEMA).write.mode("append").parquet(f"{tables}/topic_messages.parquet")
    got = sorted(tuple(r) for r in S.stream_windowed_word_counts(spark, tables, root).collect())
    hour = lambda h: dt.datetime(2026, 3, 1, h)
    # Minute 0 was created 5 seconds earlier, in the hour before.
    assert got == [(hour(11), "a", 2), (hour(11), "b", 1), (hour(12), "a", 1), (hour(13), "a", 1)]
    state = state_table(spark, f"{root}/starts-checkpoint", ["window_start", "word"])
    assert state.schema["window_start"].dataType.typeName() == "timestamp"


def test_dedupe_stream_drops_late_copies(spark, scratch):
    tables, root = f"{scratch}/tables", f"{scratch}/dedupe"
    _append(spark, tables, SLICE_1)
    S.stream_dedupe_records(spark, tables, root)
    _append(spark, tables, SLICE_2)
    seqs = sorted(r["seq"] for r in S.stream_dedupe_records(spark, tables, root).collect())
    assert seqs == [1, 2, 3, 4, 5, 6]


def test_compaction_stream_orders_by_seq_and_deletes(spark, scratch):
    tables, root = f"{scratch}/tables", f"{scratch}/compact"
    _append(spark, tables, [(10, "k1", "new", 0), (11, "k2", "x", 0), (12, "k3", "", 0)])
    S.stream_compact_latest_per_key(spark, tables, root)
    _append(spark, tables, [(3, "k1", "old", 1), (13, "k2", None, 1), (14, "k4", "y", 1)])
    got = sorted((r["key"], r["value"], r["seq"]) for r in S.stream_compact_latest_per_key(spark, tables, root).collect())
    assert got == [("k1", "new", 10), ("k3", "", 12), ("k4", "y", 14)]


def test_latest_subscriber_never_replays(spark, scratch):
    tables, root = f"{scratch}/tables", f"{scratch}/latest"
    spark.createDataFrame(
        [("tail", "messages", "latest", T0 + dt.timedelta(minutes=3), 1), ("all", "messages", "earliest", T0, 1)],
        "group_name string, topic string, start string, joined_at timestamp, threads int",
    ).write.parquet(f"{tables}/consumer_groups.parquet")
    _append(spark, tables, SLICE_1)
    first = sorted(r["seq"] for r in S.subscribe_latest(spark, tables, root).collect())
    assert first == []
    _append(spark, tables, SLICE_2)
    got = sorted(r["seq"] for r in S.subscribe_latest(spark, tables, root).collect())
    assert got == [4, 5, 6]
    everyone = sorted((r["subscriber"], r["seq"]) for r in S.fanout_subscribers(spark, tables, f"{scratch}/fan").collect())
    assert everyone == [("all", s) for s in range(1, 7)]


def test_failed_group_does_not_stop_the_others(spark, scratch):
    from tallybus.streaming.core import table_stream
    from tallybus.streaming.subscribers import serve_groups

    tables = f"{scratch}/tables"
    _append(spark, tables, SLICE_1)
    calls = []

    def topic():
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("broker unreachable")  # made-up failure for the test
        return table_stream(spark, tables, "topic_messages")

    groups = [("a", "earliest", T0), ("b", "earliest", T0), ("c", "earliest", T0)]
    result, errors = serve_groups(spark, topic, groups, f"{scratch}/groups")
    assert set(errors) == {"b"}
    assert sorted((r["subscriber"], r["seq"]) for r in result.collect()) == [
        (g, s) for g in ("a", "c") for s in (1, 2, 3)
    ]


def test_stream_lookup_probes_match_batch_lookups(spark, odd):
    got = S.stream_lookup_probes(spark, odd).select("probe_id", "word", "count")
    want = PW.lookup_word_counts(spark, odd)
    assert_same(got, want.toPandas())


def test_stream_ingest_quarantine_matches_batch(spark, sf001, scratch):
    from tallybus.plans import requests as PQ

    S.stream_ingest_requests(spark, sf001, scratch)
    quarantine = spark.read.parquet(f"{scratch}/quarantine").select("request_id", "endpoint", "reason", "body")
    assert_same(quarantine, PQ.publish_request_rejects(spark, sf001).toPandas())


def test_groups_share_one_memory_of_copies(spark, scratch):
    """Copies are recognised once for all groups, not in a state of each."""
    tables, root = f"{scratch}/tables", f"{scratch}/fan"
    spark.createDataFrame(
        [(name, "messages", "earliest", T0, 1) for name in ("a", "b")],
        "group_name string, topic string, start string, joined_at timestamp, threads int",
    ).write.parquet(f"{tables}/consumer_groups.parquet")
    _append(spark, tables, SLICE_1)
    S.fanout_subscribers(spark, tables, root)
    _append(spark, tables, SLICE_1)
    _append(spark, tables, SLICE_2)
    got = sorted((r["subscriber"], r["seq"]) for r in S.fanout_subscribers(spark, tables, root).collect())
    assert got == [(group, seq) for group in "ab" for seq in range(1, 7)]
    assert len([*Path(root.removeprefix("file:")).rglob("checkpoint/state")]) == 1
