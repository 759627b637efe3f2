"""Property tests: the tokenizer against a plain reading of its rule, and counting laws."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallybus.functions.text import with_tokens
from tallybus.operators import words as W
from tallybus.plans.common import topic_records

SEPARATORS = re.compile(r"[^a-zA-Z0-9_]+")


def reference_tokens(text):
    """Split at separator runs; drop trailing empty pieces unless nothing matched."""
    if text is None:
        return None
    low = text.lower()
    parts = SEPARATORS.split(low)
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


# Letters whose lower case is the same in Python and in Java's root locale.
ALPHABET = st.sampled_from(list("aZz09_ .,'-\t\n!?éÉñ日本😀\x01"))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), min_size=1, max_size=300))
def test_tokens_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = {r["i"]: r["tokens"] for r in with_tokens(df).select("i", "tokens").collect()}
    for i, t in enumerate(texts):
        assert got[i] == reference_tokens(t), repr(t)


def test_counts_sum_to_tokens_and_ignore_case(spark, odd):
    records = topic_records(spark, odd, "value")
    counts = W.word_counts(records)
    total = W.vocabulary_totals(records).collect()[0]["tokens"]
    assert counts.agg(F.sum("count")).collect()[0][0] == total
    assert counts.where("count < 1").count() == 0
    lowered = W.word_counts(records.withColumn("value", F.lower("value")))
    assert counts.exceptAll(lowered).count() == 0 and lowered.exceptAll(counts).count() == 0


def test_last_running_count_is_the_word_count(spark, odd):
    records = topic_records(spark, odd, "value")
    last = W.running_counts(records).groupBy("word").agg(F.max("count").alias("count"), F.count(F.lit(1)).alias("n"))
    counts = W.word_counts(records)
    assert last.where("count != n").count() == 0
    assert last.select("word", "count").exceptAll(counts).count() == 0


def test_counts_by_key_sum_to_counts(spark, odd):
    records = topic_records(spark, odd, "key", "value")
    by_key = W.word_counts_by(records, "key").groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))
    counts = W.word_counts(records)
    assert by_key.exceptAll(counts).count() == 0 and counts.exceptAll(by_key).count() == 0
