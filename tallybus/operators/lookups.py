"""Looking up how often a word had occurred at a given time.

Probes and the occurrences of their words are merged in time order, and each
probe gets the number of occurrences before it.  The merged rows are sorted over
all tasks by word and time, so a very frequent word is spread over as many tasks
as it needs; what the tasks before have counted of it is added afterwards.
Occurrences in an hour in which nobody asks about their word are counted before
they are sorted, as their order within that hour changes no answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybus.functions.shipping import ship_with_tasks
from tallybus.session import work_dir

ship_with_tasks(__name__)


def _count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Probes with the occurrences of their word in this task so far; last, a row with the total of the task's last word."""
    task, last, total, asked = TaskContext.get().partitionId(), object(), 0, None

    def rows(words: pa.Array, probes: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        tasks = pa.array(np.full(len(words), task), pa.int64())
        return pa.RecordBatch.from_arrays([words, tasks, probes, pa.array(counts, pa.int64())], ["word", "task", "probe", "n"])

    for batch in batches:
        if not batch.num_rows:
            continue
        words, asked, n = batch.column("word"), batch.column("probe"), batch.column("n").to_numpy()
        codes = words.dictionary_encode(null_encoding="encode").indices.to_numpy()
        first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
        sums = np.cumsum(n)
        before = sums[first] - n[first]
        if words[0].as_py() == last:
            before[0] -= total
        counts = sums - np.repeat(before, np.diff(np.r_[first, len(n)]))
        probes = asked.is_valid()
        yield rows(words.filter(probes), asked.filter(probes), counts[probes.to_numpy(zero_copy_only=False)])
        last, total = words[-1].as_py(), int(counts[-1])
    if asked is not None:
        yield rows(pa.array([last], pa.string()), pa.nulls(1, asked.type), np.array([total]))


def times_to_sort(occurrences: DataFrame, probes: DataFrame) -> DataFrame:
    """``word, at, n``: how often each word asked about occurred at a time, or in an hour without probes of it."""
    hour = lambda at: F.floor(F.unix_micros(at) / F.lit(3_600_000_000)).cast("int")
    asked = probes.groupBy("word").agg(F.collect_set(hour("asked_at")).alias("hours"))
    start = F.timestamp_micros(hour("appended_at") * F.lit(3_600_000_000).cast("long"))
    at = F.when(F.array_contains("hours", hour("appended_at")), F.col("appended_at")).otherwise(start)
    return occurrences.join(asked, "word").groupBy("word", at.alias("at")).agg(F.count("*").alias("n"))


def counts_as_of(probes: DataFrame, occurrences: DataFrame) -> DataFrame:
    """How often each probe's ``word`` had occurred by its ``asked_at``.

    ``occurrences`` has a row for each, with ``word`` and ``appended_at``; those
    at exactly the probe's time count.  Words are compared as given.  Returns all
    columns of ``probes`` with ``count``, which is 0 for a null word and for one
    that had not occurred yet.
    """
    work_dir(probes.sparkSession)  # makes sure a checkpoint folder is set
    probes = probes.drop("count")
    asked = probes.select("word", F.col("asked_at").alias("at"), F.lit(0).cast("long").alias("n"), F.struct("*").alias("probe"))
    risen = times_to_sort(occurrences, probes).withColumn("probe", F.lit(None).cast(asked.schema["probe"].dataType))
    order = ["word", "at", "asks"]
    merged = risen.unionByName(asked).withColumn("asks", F.col("probe").isNotNull()).repartitionByRange(*order).sortWithinPartitions(*order)
    schema = asked.drop("at", "n").schema
    counted = merged.mapInArrow(_count_up, f"word string, task long, probe {schema['probe'].dataType.simpleString()}, n long").checkpoint()
    # Sorted by word, only the last word of a task can go on in the next one.
    of_task = counted.groupBy("word", "task").agg(F.sum(F.when(F.col("probe").isNull(), F.col("n"))).alias("ended"))
    earlier = Window.partitionBy("word").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = of_task.withColumn("carried", F.sum("ended").over(earlier)).where("carried > 0").drop("ended")
    total = F.col("n") + F.coalesce("carried", F.lit(0))
    found = counted.where("probe IS NOT NULL").join(carried, ["word", "task"], "left")
    return found.select("probe.*", total.alias("count"))
