"""Approximate answers from compact, mergeable summaries.

Every summary is built with a partial aggregate, so each task holds a bounded
sketch and only sketches are shuffled, never the words themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(words: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct ``word`` values (HyperLogLog++).

    A relative standard deviation of 0.5% keeps the estimate within 2% of the
    true count with overwhelming probability.
    """
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("words_estimate"))


def heavy_hitters(words: DataFrame, k: int = 10, max_items_tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent words with estimated counts (frequent-items sketch).

    ``approx_top_k`` keeps at most ``max_items_tracked`` counters per task and
    merges the sketches; the count error is a few times N / ``max_items_tracked``
    (about 0.03% of all tokens at the default).
    """
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})").alias("__top"))
    return top.select(F.explode("__top").alias("__t")).select(
        F.col("__t.item").alias("word"), F.col("__t.count").cast("double").alias("estimate")
    )


def count_min_sketch(words: DataFrame, epsilon: float = 0.001, delta: float = 0.001) -> DataFrame:
    """A Count-Min sketch of ``word`` as rows ``row, bucket, count``.

    Width ``ceil(e / epsilon)`` (rounded up to a power of two) and depth
    ``ceil(ln(1 / delta))`` bound any estimate's excess over the true count by
    ``epsilon`` times the number of words with probability ``1 - delta``.  The
    sketch has at most ``depth * width`` rows whatever the input size.
    """
    width = 1 << math.ceil(math.log2(math.e / epsilon))
    depth = math.ceil(math.log(1 / delta))
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.col("word"), F.lit(i)), F.lit(width)).alias("bucket"))
            for i in range(depth)
        ]
    )
    sketch = words.select(F.explode(cells).alias("c")).groupBy("c.row", "c.bucket").agg(F.count(F.lit(1)).alias("count"))
    return sketch.withColumn("width", F.lit(width)).withColumn("depth", F.lit(depth))


def sketch_lookup(probes: DataFrame, sketch: DataFrame, epsilon: float = 0.001, delta: float = 0.001) -> DataFrame:
    """Estimate each probe's count from a Count-Min sketch (never below the truth).

    The sketch has a proven size bound (``depth * width`` rows), so it is
    broadcast to the probes.  A null probe gets 0.
    """
    width = 1 << math.ceil(math.log2(math.e / epsilon))
    depth = math.ceil(math.log(1 / delta))
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.col("word"), F.lit(i)), F.lit(width)).alias("bucket"))
            for i in range(depth)
        ]
    )
    probe_cells = probes.select("probe_id", F.explode(cells).alias("c")).select("probe_id", "c.row", "c.bucket")
    hits = probe_cells.join(F.broadcast(sketch.select("row", "bucket", "count")), ["row", "bucket"], "left")
    est = hits.groupBy("probe_id").agg(F.min(F.coalesce(F.col("count"), F.lit(0))).alias("__est"))
    return probes.join(est, "probe_id", "left").select(
        "probe_id",
        "word",
        F.when(F.col("word").isNull(), F.lit(0.0)).otherwise(F.coalesce(F.col("__est"), F.lit(0)).cast("double")).alias("estimate"),
    )
