"""Counts that stay up while messages arrive, lookups of earlier counts, and running counts of late records."""

import datetime as dt
import random

from compare import assert_same, duck
from tallybus.operators.lookups import counts_as_of, times_to_sort
from tallybus.plans import streams as S
from tallybus.plans import words as PW
from tallybus.streaming.live import LiveWordCounts

T0 = dt.datetime(2026, 3, 1, 12)
MESSAGES = "seq bigint, partition int, offset bigint, key string, value string, created_at timestamp, appended_at timestamp"


def append(spark, tables, *messages):
    """Land messages given as (seq, minute, value)."""
    rows = [(seq, 0, seq, "u1", value, T0, T0 + dt.timedelta(minutes=minute)) for seq, minute, value in messages]
    spark.createDataFrame(rows, MESSAGES).write.mode("append").parquet(f"{tables}/topic_messages.parquet")


def topic(spark, tables):
    return S._topic(spark, tables, "value", "appended_at")


def test_counts_rise_while_the_stream_is_up(spark, scratch):
    tables = f"{scratch}/tables"
    append(spark, tables, (1, 0, "red blue red"), (2, 1, "blue green"))
    with LiveWordCounts(spark, f"{scratch}/live", k=2).start(topic(spark, tables), every="0 seconds") as live:
        live.catch_up()
        assert live.count_of("red") == 2 and live.count_of("Red") == 0 and live.top() == [("blue", 2), ("red", 2)]
        append(spark, tables, (3, 9, "green Green, green!"), (2, 1, "blue green"))
        live.catch_up()
        assert all(query.isActive for query in live.queries)
        assert live.count_of("green") == 4 and live.top() == [("green", 4), ("blue", 2)]
        probes = spark.createDataFrame([(k, "green", T0 + dt.timedelta(minutes=m)) for k, m in enumerate((0, 1, 8, 9))], "id int, word string, asked_at timestamp")
        assert [r["count"] for r in live.as_of(probes).orderBy("id").collect()] == [0, 1, 1, 4]
    append(spark, tables, (4, 5, "red red red"))
    with LiveWordCounts(spark, f"{scratch}/live", k=2).start(topic(spark, tables), every="0 seconds") as live:
        live.catch_up()
        assert live.top() == [("red", 5), ("green", 4)] == [tuple(r) for r in PW.W.top_words(live.counts(), 2).collect()]


def test_lookups_equal_reference_sql(spark, odd):
    found = S.live_count_lookups(spark, odd)
    assert_same(found, duck(PW.LIVE_COUNT_LOOKUPS_SQL, odd))


def test_lookups_of_a_word_spread_over_tasks(spark):
    """Half of all occurrences and probes are of one word; counts go on from task to task."""
    rng = random.Random(8)
    words = ["hot"] * 40 + ["", "a", "z"] + [f"w{k}" for k in range(20)]
    times = [T0 + dt.timedelta(seconds=rng.randrange(3000)) for _ in range(3000)]
    occurrences = [(rng.choice(words), at) for at in times]
    probes = [(k, rng.choice([*words, None, "never"]), T0 + dt.timedelta(seconds=rng.randrange(-5, 3005)), 7) for k in range(500)]
    found = counts_as_of(
        spark.createDataFrame(probes, "id int, word string, asked_at timestamp, count int"),
        spark.createDataFrame(occurrences, "word string, appended_at timestamp").repartition(5),
    )
    expected = {k: sum(w == word and at <= asked for w, at in occurrences) for k, word, asked, _ in probes}
    assert {r["id"]: r["count"] for r in found.collect()} == expected


def test_lookups_without_probes_or_occurrences(spark):
    probes = spark.createDataFrame([(1, "a", T0)], "id int, word string, asked_at timestamp")
    nothing = spark.createDataFrame([], "word string, appended_at timestamp")
    assert [r["count"] for r in counts_as_of(probes, nothing).collect()] == [0]
    assert counts_as_of(probes.limit(0), nothing).collect() == []


def test_late_records_raise_the_counts_of_later_occurrences(spark, scratch):
    tables, folder = f"{scratch}/tables", f"{scratch}/running"
    append(spark, tables, (200_000, 0, "b a"), (5, 1, "a a"))
    S.stream_running_word_counts(spark, tables, folder)
    append(spark, tables, (70_000, 2, "a c a"), (5, 1, "a a"))
    found = S.stream_running_word_counts(spark, tables, folder)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", 5, 0, 1), ("a", 5, 1, 2), ("a", 70_000, 0, 3), ("a", 70_000, 2, 4), ("a", 200_000, 1, 5), ("b", 200_000, 0, 1), ("c", 70_000, 1, 1)
    ]


def test_counts_move_to_another_number_of_partitions(spark, scratch):
    old, new = f"{scratch}/old", f"{scratch}/new"
    append(spark, old, *[(k, 0, f"word{k % 7} all") for k in range(1, 40)], (70_000, 0, "far all"))
    before = {tuple(r) for r in S.word_count_stream(spark, old, f"{scratch}/first").collect()}
    live = LiveWordCounts(spark, f"{scratch}/second", k=1)
    for _ in range(2):
        live.take_over(f"{scratch}/first/checkpoint", partitions=3)
        assert {tuple(r) for r in live.counts().collect()} == before
    state = spark.read.format("state-metadata").load(f"{scratch}/second/counts-checkpoint")
    assert {r["numPartitions"] for r in state.collect()} == {3}
    append(spark, new, (39, 0, "word4 all"), (70_000, 0, "far all"), (40, 1, "all new"), (0, 1, "all"), (32_768, 1, "all"), (32_769, 1, "all"))
    for extra in ([], [(41, 2, "all"), (1, 0, "word1 all"), (40, 1, "all new")]):
        if extra:
            append(spark, new, *extra)
        with live.start(topic(spark, new), every="0 seconds"):
            live.catch_up()
            assert live.top() == [("all", 44 + bool(extra))] and live.count_of("word4") == 6 and live.count_of("new") == 1


def test_hours_without_probes_are_counted_before_sorting(spark):
    """Three days of a word asked about at the edges of an hour: only that hour's times are kept apart."""
    hour = dt.timedelta(hours=1)
    times = [T0 + k * dt.timedelta(minutes=10) for k in range(3 * 24 * 6)]
    asked = [T0 + 5 * hour, T0 + 6 * hour - dt.timedelta(microseconds=1), None]
    probes = spark.createDataFrame([*enumerate(["w"] * 3)], "id int, word string").join(
        spark.createDataFrame([*enumerate(asked)], "id int, asked_at timestamp"), "id"
    )
    occurrences = spark.createDataFrame([("w", at) for at in times], "word string, appended_at timestamp")
    assert times_to_sort(occurrences, probes).count() == 3 * 24 - 1 + 6
    found = {r["id"]: r["count"] for r in counts_as_of(probes, occurrences).collect()}
    assert found == {k: sum(at <= to for at in times) if to else 0 for k, to in enumerate(asked)}
