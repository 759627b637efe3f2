"""Topic hygiene jobs against their reference SQL."""

import pytest

from compare import assert_same, duck
from tallybus.plans import records as P

JOBS = [
    ("dedupe_landed_records", P.DEDUPE_LANDED_RECORDS_SQL),
    ("compact_latest_per_key", P.COMPACT_LATEST_PER_KEY_SQL),
    ("message_counts_by_key", P.MESSAGE_COUNTS_BY_KEY_SQL),
    ("partition_offset_summary", P.PARTITION_OFFSET_SUMMARY_SQL),
    ("key_partition_violations", P.KEY_PARTITION_VIOLATIONS_SQL),
    ("late_records_report", P.LATE_RECORDS_REPORT_SQL),
    ("producer_retry_groups", P.PRODUCER_RETRY_GROUPS_SQL),
    ("subscriber_backlog", P.SUBSCRIBER_BACKLOG_SQL),
    ("compaction_savings", P.COMPACTION_SAVINGS_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, data, name, sql):
    base = request.getfixturevalue(data)
    assert_same(getattr(P, name)(spark, base), duck(sql, base))


def test_key_partition_violations_found(spark):
    from tallybus.operators.records import key_partition_violations

    rows = [(1, "u1", 0), (2, "u1", 1), (3, "u2", 2), (4, None, 0), (5, None, 3), (6, "u1", 1)]
    df = spark.createDataFrame(rows, "seq bigint, key string, partition int")
    assert [tuple(r) for r in key_partition_violations(df).collect()] == [("u1", 2, 3)]


def test_late_records_boundary(spark):
    import datetime as dt

    from tallybus.operators.records import late_records

    t = dt.datetime(2026, 3, 1)
    rows = [
        (1, "a", t, t + dt.timedelta(hours=1)),
        (2, "a", t, t + dt.timedelta(hours=1, microseconds=1)),
        (3, "a", t + dt.timedelta(minutes=5), t),
        (4, "a", t, t + dt.timedelta(hours=2, microseconds=999)),
    ]
    df = spark.createDataFrame(rows, "seq bigint, key string, created_at timestamp, appended_at timestamp")
    got = {r["seq"]: r["delay_ms"] for r in late_records(df).collect()}
    assert got == {2: 3_600_000, 4: 7_200_000}


def test_subscriber_backlog_brute_force(spark):
    import datetime as dt

    from tallybus.operators.records import subscriber_backlog

    t0 = dt.datetime(2026, 3, 1)
    # Made-up records: a null append time, two records at one group's join time, two partitions.
    recs = [
        (1, 0, 0, t0),
        (2, 0, 1, t0 + dt.timedelta(hours=1)),
        (3, 1, 0, t0 + dt.timedelta(hours=1)),
        (4, 1, 1, None),
        (5, 0, 2, t0 + dt.timedelta(hours=3)),
        (6, 1, 2, t0 + dt.timedelta(hours=5)),
    ]
    groups = [
        ("all", "messages", "earliest", t0 + dt.timedelta(hours=9)),
        ("tail", "messages", "latest", t0 + dt.timedelta(hours=1)),
        ("late", "messages", "latest", t0 + dt.timedelta(hours=4)),
        ("gone", "messages", "latest", t0 + dt.timedelta(hours=9)),
        ("unset", "messages", "latest", None),
        ("other", "envelopes", "earliest", t0),
    ]
    rdf = spark.createDataFrame(recs, "seq bigint, partition int, offset bigint, appended_at timestamp")
    gdf = spark.createDataFrame(groups, "group_name string, topic string, start string, joined_at timestamp")
    got = {(r["group_name"], r["partition"]): (r["records"], r["first_offset"], r["last_offset"])
           for r in subscriber_backlog(rdf, gdf).collect()}
    want = {}
    for name, topic, start, joined in groups:
        if topic != "messages":
            continue
        for seq, part, off, at in recs:
            owed = start == "earliest" or (joined is not None and at is not None and at > joined)
            if owed:
                n, lo, hi = want.get((name, part), (0, off, off))
                want[(name, part)] = (n + 1, min(lo, off), max(hi, off))
    assert got == want


def _backlog_by_hand(recs, groups):
    want = {}
    for name, topic, start, joined in groups:
        if topic != "messages":
            continue
        for _, part, off, at in set(recs):
            if start == "earliest" or (start == "latest" and joined is not None and at is not None and at > joined):
                n, lo, hi = want.get((name, part), (0, off, off))
                want[(name, part)] = (n + 1, min(lo, off), max(hi, off))
    return want


def test_subscriber_backlog_random(spark):
    import datetime as dt

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tallybus.operators.records import subscriber_backlog

    t0 = dt.datetime(2026, 3, 1)
    minute = st.one_of(st.none(), st.integers(0, 20).map(lambda m: t0 + dt.timedelta(minutes=m)))
    record = st.tuples(st.integers(0, 2), st.integers(0, 50), minute)
    group = st.tuples(st.sampled_from(["messages", "envelopes"]), st.sampled_from(["earliest", "latest"]), minute)

    @settings(max_examples=5, deadline=None)
    @given(st.lists(record, min_size=1, max_size=60), st.lists(group, min_size=1, max_size=6))
    def check(raw_recs, raw_groups):
        # One seq per (partition, offset); some records land twice as exact copies.
        by_id = {}
        for part, off, at in raw_recs:
            by_id.setdefault((part, off), at)
        recs = [(i, p, o, at) for i, ((p, o), at) in enumerate(sorted(by_id.items()))]
        landed = recs + recs[::3]
        groups = [(f"g{i}", topic, start, at) for i, (topic, start, at) in enumerate(raw_groups)]
        rdf = spark.createDataFrame(landed, "seq bigint, partition int, offset bigint, appended_at timestamp").distinct()
        gdf = spark.createDataFrame(groups, "group_name string, topic string, start string, joined_at timestamp")
        got = {(r["group_name"], r["partition"]): (r["records"], r["first_offset"], r["last_offset"])
               for r in subscriber_backlog(rdf, gdf).collect()}
        assert got == _backlog_by_hand(recs, groups)

    check()


def test_compaction_savings_by_hand(spark):
    from tallybus.operators.records import compaction_savings

    # Made-up records (seq, partition, key, value): a key deleted last, one deleted then set again,
    # a hot key, keyless records, and an exact landed copy.
    rows = [
        (1, 0, "a", "x"), (2, 0, "a", None),
        (3, 0, "b", None), (4, 0, "b", "y"),
        (5, 0, None, "z"), (6, 0, None, None),
        (7, 1, "h", "1"), (8, 1, "h", "2"), (9, 1, "h", "3"), (10, 1, "c", "v"),
        (10, 1, "c", "v"),
    ]
    df = spark.createDataFrame(rows, "seq bigint, partition int, key string, value string")
    recs = df.select("seq", "partition", "key", df["value"].isNull().alias("tombstone")).distinct()
    got = {r["partition"]: tuple(r)[1:] for r in compaction_savings(recs).collect()}
    # records, null_key_records, keys, live_keys, removable
    assert got == {0: (6, 2, 2, 1, 5), 1: (4, 0, 2, 2, 2)}


def test_subscriber_backlog_of_envelope_topic(spark, sf001):
    want = duck(
        """WITH r AS (SELECT DISTINCT seq, partition, "offset", appended_at FROM envelope_frames),
           g AS (SELECT group_name, start, joined_at FROM consumer_groups WHERE topic = 'envelopes')
           SELECT group_name, partition, count(*)::BIGINT AS records, min("offset") AS first_offset,
                  max("offset") AS last_offset, min(appended_at) AS first_appended_at,
                  max(appended_at) AS last_appended_at
           FROM g JOIN r ON g.start = 'earliest' OR (g.start = 'latest' AND r.appended_at > g.joined_at)
           GROUP BY group_name, partition""",
        sf001,
    )
    assert_same(P.subscriber_backlog(spark, sf001, topic="envelopes"), want)
    with pytest.raises(ValueError, match="unknown topic"):
        P.subscriber_backlog(spark, sf001, topic="nope")
