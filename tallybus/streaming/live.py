"""Word counts that stay up while messages arrive, and can be asked at any time.

One stream appends the words of every new message to a word log.  A second one
reads that log and keeps each word's count in checkpointed state.  Questions
about now are answered from the state, and questions about an earlier time from
the log.  Both streams resume from their checkpoints when started again on the
same folder.  Counts that another stream has kept so far can be taken over,
for instance to spread them over more partitions than it was started with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybus.operators.lookups import counts_as_of
from tallybus.operators.words import split_words, top_words
from tallybus.sources.files import exists, make_folder
from tallybus.streaming.core import run_until_caught_up, state_table

WORD_LOG = "seq bigint, pos bigint, appended_at timestamp, word string"


def start_word_log(messages: DataFrame, folder: str, every: str | None = None) -> StreamingQuery:
    """Append the words of a message stream (each record once) to the log in ``folder``.

    Runs until stopped with a trigger ``every`` so often, or without one until
    all that is available has been read.
    """
    words = split_words(messages.select("seq", "appended_at", "value"), keep=("seq", "appended_at"))
    make_folder(messages.sparkSession, f"{folder}/words")  # its readers may start before the first word arrives
    writer = words.select("seq", "pos", "appended_at", "word").writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", f"{folder}/words").option("checkpointLocation", f"{folder}/log-checkpoint")
    return writer.trigger(**({"processingTime": every} if every else {"availableNow": True})).start()


def read_word_log(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """The word log in ``folder``: ``seq``, ``pos``, ``appended_at`` and ``word`` of every word so far."""
    if not stream and not exists(spark, f"{folder}/words/_spark_metadata"):
        return spark.createDataFrame([], WORD_LOG)
    reader = spark.readStream if stream else spark.read
    return reader.schema(WORD_LOG).parquet(f"{folder}/words")


class LiveWordCounts:
    """Counts of the words of a message stream, kept in ``folder``.

        with LiveWordCounts(spark, folder).start(messages) as live:
            live.count_of("error"), live.top()

    Answers lag behind the newest messages by a micro-batch or two;
    ``catch_up`` waits for all that has arrived.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = 10):
        self.spark, self.folder, self.k = spark, folder, k
        self.queries: list[StreamingQuery] = []
        self._top: dict[str, int] = {}

    def take_over(self, checkpoint: str, partitions: int) -> None:
        """Start from the counts of a stopped ``word_count_stream``, with state in another number of ``partitions``.

        Afterwards, ``start`` with what that stream has not read yet; records
        that it has counted are recognised when they arrive again.  Repeating
        this after a stop changes nothing.  ``as_of`` knows only words that
        arrived since.
        """
        if self._has_counts():
            return
        if not exists(self.spark, f"{self.folder}/moved/_SUCCESS"):
            state_table(self.spark, checkpoint, ["word"]).write.mode("append").parquet(f"{self.folder}/moved")
        if not exists(self.spark, f"{self.folder}/seen/_SUCCESS"):
            seen = state_table(self.spark, checkpoint, ["seq"])
            bits = F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("bits")
            seen.groupBy(F.bitmap_bucket_number("seq").alias("bucket")).agg(bits).write.mode("append").parquet(f"{self.folder}/seen")
        before = self.spark.conf.get("spark.sql.shuffle.partitions")
        self.spark.conf.set("spark.sql.shuffle.partitions", partitions)  # fixed for good by a stream's first start
        try:
            run_until_caught_up(self._start_counts(availableNow=True))
        finally:
            self.spark.conf.set("spark.sql.shuffle.partitions", before)

    def start(self, messages: DataFrame, every: str = "1 second") -> LiveWordCounts:
        """Start or resume counting; ``messages`` has ``seq``, ``value`` and ``appended_at``, each record once."""
        if self._has_counts():
            self._top = {r["word"]: r["count"] for r in top_words(self.counts(), self.k).collect()}
        self.queries = [start_word_log(self._unseen(messages), self.folder, every), self._start_counts(processingTime=every)]
        return self

    def _has_counts(self) -> bool:
        return exists(self.spark, f"{self.folder}/counts-checkpoint/commits/0")

    def _start_counts(self, **trigger) -> StreamingQuery:
        for name in ("moved", "words"):
            make_folder(self.spark, f"{self.folder}/{name}")  # either may stay empty
        moved = self.spark.readStream.schema("word string, count bigint").parquet(f"{self.folder}/moved")
        words = read_word_log(self.spark, self.folder, stream=True).select("word", F.lit(1).cast("bigint").alias("count"))
        counts = moved.unionByName(words).groupBy("word").agg(F.sum("count").alias("count"))
        writer = counts.writeStream.outputMode("update").option("checkpointLocation", f"{self.folder}/counts-checkpoint")
        return writer.foreachBatch(self._raise).trigger(**trigger).start()

    def _unseen(self, messages: DataFrame) -> DataFrame:
        """Messages that the stream taken over has not counted; it left one bit for each number."""
        if not exists(self.spark, f"{self.folder}/seen/_SUCCESS"):
            return messages
        seen = self.spark.read.parquet(f"{self.folder}/seen")
        joined = messages.withColumn("bucket", F.bitmap_bucket_number("seq")).join(seen, "bucket", "left")
        place = F.bitmap_bit_position("seq")
        byte = F.conv(F.hex(F.substring("bits", (place / 8 + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        counted = F.getbit(byte, (place % 8).cast("int")) == 1
        return joined.where(~F.coalesce(counted, F.lit(False))).drop("bucket", "bits")

    def _raise(self, changed: DataFrame, batch_id: int) -> None:
        """Renew the top words; counts never fall, so none comes from outside the old top and the changed words."""
        risen = {r["word"]: r["count"] for r in top_words(changed, self.k).collect()}
        ranked = sorted((self._top | risen).items(), key=lambda x: (-x[1], x[0].encode()))
        self._top = dict(ranked[: self.k])

    def catch_up(self) -> None:
        """Wait until everything that has arrived is counted."""
        for query in self.queries:
            query.processAllAvailable()

    def counts(self) -> DataFrame:
        """The current counts: ``word``, ``count``."""
        return state_table(self.spark, f"{self.folder}/counts-checkpoint", ["word"]).toDF("word", "count")

    def count_of(self, word: str) -> int:
        """The current count of one word, compared as given; 0 if it never occurred."""
        return self.counts().where(F.col("word") == word).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]

    def top(self) -> list[tuple[str, int]]:
        """The current ``k`` most frequent words with their counts, without reading the others."""
        return [*self._top.items()]

    def as_of(self, probes: DataFrame) -> DataFrame:
        """``probes`` (``word``, ``asked_at``) with each word's ``count`` at that time."""
        return counts_as_of(probes, read_word_log(self.spark, self.folder))

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def __enter__(self) -> LiveWordCounts:
        return self

    def __exit__(self, *error) -> None:
        self.stop()
