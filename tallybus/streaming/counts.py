"""Word-count streams with checkpointed state.

Counts are streaming aggregations in update mode.  Their state lives in the
checkpoint (RocksDB when the session is configured for it), never expires, and
survives restarts; a restarted query continues from its last committed
micro-batch.  Each micro-batch's changed counts are also appended to a
changelog folder, and the live counts can be read at any time with
``current_counts`` (a read-only scan of the state).

Landing copies of a record are dropped by a streaming ``dropDuplicates`` on
``seq`` whose state remembers every seq seen, so a copy arriving in a later
micro-batch, or after a restart, is still dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybus.operators.words import words_only
from tallybus.streaming.core import batch_writer, run_until_caught_up, state_table


def distinct_stream(records: DataFrame, id_col: str = "seq") -> DataFrame:
    """Drop records whose id was already seen, in this or any earlier micro-batch."""
    return records.dropDuplicates([id_col])


def word_count_updates(records: DataFrame, *group_cols: str) -> DataFrame:
    """Streaming counts per (``group_cols``, word) of deduplicated records."""
    return (
        words_only(records.select(*group_cols, "value"), keep=group_cols)
        .groupBy(*group_cols, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def windowed_count_updates(records: DataFrame, time_col: str = "created_at", width: str = "1 hour") -> DataFrame:
    """Streaming counts per (``window_start`` of ``time_col``, word), windows never closed.

    A window is kept by its start only: state and shuffle hold a row for every
    word of every window, and the end would make each of them longer.
    """
    starts = records.select(F.window(time_col, width).start.alias("window_start"), "value")
    return word_count_updates(starts, "window_start")


def start_count_stream(
    updates: DataFrame, checkpoint: str, changelog: str, name: str, available_now: bool = True
):
    """Start a counting stream: update mode, changelog sink, named query."""
    writer = (
        updates.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(changelog))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_count_stream(updates: DataFrame, checkpoint: str, changelog: str, name: str):
    """Process everything available, then stop; returns the finished query."""
    return run_until_caught_up(start_count_stream(updates, checkpoint, changelog, name))


def current_counts(spark, checkpoint: str, *group_cols: str) -> DataFrame:
    """The live counts kept under ``checkpoint``: ``group_cols, word, count``."""
    return state_table(spark, checkpoint, [*group_cols, "word"])
