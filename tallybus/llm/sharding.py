"""Shards that keep almost all of their rows when shards are added or removed.

Every row draws a waiting time for each shard from a hash of its key and the
shard's number, scaled by the shard's weight, and goes to the shard with the
shortest.  A shard thus receives rows in proportion to its weight, and a new
one takes over only the rows for which it is now the quickest; no row moves
between the shards that were there before.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybus.session import work_dir


def shard_of(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a record key, of the shards with the given weights.

    The key's text decides, so the same id goes to the same shard whatever
    integer type holds it.  Null is a key like any other.  Shards of weight 0
    receive nothing, and at least one must weigh more.
    """
    if any(not 0 <= w < float("inf") for w in weights.values()) or not any(weights.values()):
        raise ValueError("weights must be finite and not negative, and one of them above 0")

    def draw(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
        waiting = -F.log((bits.cast("double") + 0.5) * 2.0**-53) / float(weight)
        return F.struct(waiting.alias("waiting"), F.lit(shard).alias("shard"))

    draws = [draw(s, w) for s, w in sorted(weights.items()) if w]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_rows(rows: DataFrame, group: str) -> DataFrame:
    """Add ``slot``, which numbers the rows of each value of the integer column ``group`` from 0 without gaps.

    Every task numbers its own rows, and the counts of the tasks before it are
    added afterwards.  So rows are never gathered by group, however large one
    is.  The numbered rows are checkpointed, as a task that ran again could
    receive its rows in another order.
    """
    work_dir(rows.sparkSession)  # makes sure a checkpoint folder is set
    kept = [c for c in rows.columns if c != "slot"]

    def count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, so_far = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            groups = batch.column(group).to_numpy(zero_copy_only=False)
            nth = np.empty(len(groups), np.int64)
            for value in np.unique(groups).tolist():
                at = np.flatnonzero(groups == value)
                nth[at] = np.arange(len(at)) + so_far[value]
                so_far[value] += len(at)
            columns = dict(zip(kept, batch.columns))
            yield pa.RecordBatch.from_pydict(columns | {"_task": pa.array(np.full(len(nth), task)), "_nth": pa.array(nth)})

    schema = rows.select(*kept).schema.add("_task", "long").add("_nth", "long")
    numbered = rows.select(*kept).mapInArrow(count_up, schema).checkpoint()
    counts = numbered.groupBy(group, "_task").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(group, "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    return numbered.join(first, [group, "_task"]).select(*kept, (F.col("_first") + F.col("_nth")).alias("slot"))


def shard_rows(rows: DataFrame, key: str, weights: Mapping[int, float]) -> DataFrame:
    """Put every row into a shard by its ``key``, and number the rows of each shard.

    Returns all columns with ``shard`` and ``slot``, which replace columns of
    these names.  Rows with equal keys, null included, share a shard; repeated
    rows each have a slot of their own.  An empty table stays empty.
    """
    return number_rows(rows.withColumn("shard", shard_of(F.col(key), weights)), "shard")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write sharded rows as Parquet, a sub-folder for each shard; each file holds a run of its slots, in order."""
    rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    rows.write.mode("errorifexists").partitionBy("shard").parquet(folder)
