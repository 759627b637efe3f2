"""Approximate jobs over the message topic: vocabulary size, heavy hitters, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybus.operators import sketches as S
from tallybus.operators.words import words_only
from tallybus.plans.common import topic_records
from tallybus.sources.tables import read_table


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated vocabulary size of the topic (within 2%); copies of a record add no word."""
    return S.approx_distinct(words_only(read_table(spark, base_dir, "topic_messages").select("value")))


def approx_top_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Heavy-hitter words from one bounded-memory pass."""
    return S.heavy_hitters(words_only(topic_records(spark, base_dir, "value")), k)


def approx_lookup_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count probes answered from a Count-Min sketch of the topic's words."""
    sketch = S.count_min_sketch(words_only(topic_records(spark, base_dir, "value")))
    probes = read_table(spark, base_dir, "count_probes").select("probe_id", "word")
    return S.sketch_lookup(probes, sketch)
