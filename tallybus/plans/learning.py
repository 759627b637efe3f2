"""Learning jobs over the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybus.operators import learning as L
from tallybus.plans.common import topic_records


def word_vectors(spark: SparkSession, base_dir: str, min_count: int = 5) -> DataFrame:
    """A vector for every word seen at least ``min_count`` times."""
    vectors, _model = L.word_vectors(topic_records(spark, base_dir, "value"), min_count=min_count)
    return vectors


def message_clusters(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Each record's topic cluster from k-means over its words."""
    assigned, _model = L.message_clusters(topic_records(spark, base_dir, "value"), k=k)
    return assigned
