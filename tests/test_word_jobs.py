"""Word jobs against their reference SQL on the landed tables."""

import pytest

from compare import assert_same, duck
from tallybus.plans import words as P

JOBS = [
    ("word_counts", P.WORD_COUNTS_SQL, False),
    ("top_words", P.TOP_WORDS_SQL, True),
    ("top_words_as_of", P.TOP_WORDS_AS_OF_SQL, True),
    ("split_words", P.SPLIT_WORDS_SQL, False),
    ("rekey_by_word", P.REKEY_BY_WORD_SQL, False),
    ("lowercase_messages", P.LOWERCASE_MESSAGES_SQL, False),
    ("lookup_word_counts", P.LOOKUP_WORD_COUNTS_SQL, False),
    ("word_counts_by_key", P.WORD_COUNTS_BY_KEY_SQL, False),
    ("top_words_per_key", P.TOP_WORDS_PER_KEY_SQL, False),
    ("distinct_word_count", P.DISTINCT_WORD_COUNT_SQL, False),
    ("message_token_counts", P.MESSAGE_TOKEN_COUNTS_SQL, False),
    ("empty_token_messages", P.EMPTY_TOKEN_MESSAGES_SQL, False),
    ("running_word_counts", P.RUNNING_WORD_COUNTS_SQL, False),
    ("word_first_seen", P.WORD_FIRST_SEEN_SQL, False),
    ("windowed_word_counts", P.WINDOWED_WORD_COUNTS_SQL, False),
    ("top_words_json", P.TOP_WORDS_JSON_SQL, False),
    ("hourly_top_words", P.HOURLY_TOP_WORDS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, data, name, sql, ordered):
    base = request.getfixturevalue(data)
    got = getattr(P, name)(spark, base)
    want = duck(sql, base)
    if name == "top_words_json":
        import json

        assert json.loads(got.collect()[0]["body"]) == json.loads(want["body"][0])
        return
    assert_same(got, want, ordered=ordered)


def test_small_topic_top_words(spark):
    from tallybus.operators.words import lookup_counts, top_words, word_counts

    rows = [
        (0, "u1", "Spark reads streams"),
        (1, "u2", "spark counts words, Spark counts!"),
        (2, "u1", " streams of words"),
        (3, None, "words"),
        (4, "u3", "?!"),
        (5, "u3", ""),
        (6, "u2", None),
    ]
    df = spark.createDataFrame(rows, "seq bigint, key string, value string")
    counts = word_counts(df)
    top = [tuple(r) for r in top_words(counts).collect()]
    assert top == [("spark", 3), ("words", 3), ("", 2), ("counts", 2), ("streams", 2), ("of", 1), ("reads", 1)]
    probes = spark.createDataFrame([(1, "spark"), (2, "Spark"), (3, "missing"), (4, None)], "probe_id bigint, word string")
    got = {r["probe_id"]: r["count"] for r in lookup_counts(probes, counts).collect()}
    assert got == {1: 3, 2: 0, 3: 0, 4: 0}


def test_vocabulary_totals_edge_rows(spark):
    from tallybus.operators.words import vocabulary_totals

    schema = "seq bigint, value string"
    empty = vocabulary_totals(spark.createDataFrame([], schema)).collect()[0]
    assert tuple(empty) == (0, 0, 0, 0)
    rows = [(1, None), (2, "?!"), (3, ""), (4, " a a"), (5, "b")]
    got = vocabulary_totals(spark.createDataFrame(rows, schema)).collect()[0]
    # '' gives the empty word once; ' a a' gives '', 'a', 'a'; 'b' gives 'b'.
    assert tuple(got) == (5, 2, 5, 3)


def test_running_counts_go_on_from_range_to_range(spark):
    from tallybus.operators.words import running_counts

    rows = [(-3, "b a"), (0, "a a"), (1, None), (2, ""), (3, "?!"), (4, " a"), (9, "b"), (1 << 40, "a b"), (5, "A")]
    df = spark.createDataFrame(rows, "seq bigint, value string")
    want = [
        ("", 2, 0, 1), ("", 4, 0, 2),
        ("a", -3, 1, 1), ("a", 0, 0, 2), ("a", 0, 1, 3), ("a", 4, 1, 4), ("a", 5, 0, 5), ("a", 1 << 40, 0, 6),
        ("b", -3, 0, 1), ("b", 9, 0, 2), ("b", 1 << 40, 1, 3),
    ]
    for width in (1, 4, 1 << 12):
        got = running_counts(df, width)
        assert got.columns == ["word", "seq", "pos", "count"]
        assert sorted(tuple(r) for r in got.collect()) == want
