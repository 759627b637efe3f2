"""Searching messages for all words of a query, newest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybus.functions.text import with_tokens
from tallybus.session import work_dir

#: The newest parts of the records that are searched before all older ones.
PARTS = (1 / 64, 1 / 8)


def _distinct_words(texts: DataFrame) -> DataFrame:
    """``texts`` with ``words``: the distinct words of ``value`` in order, without the empty one."""
    words = F.array_sort(F.array_distinct(F.array_remove("tokens", "")))
    return with_tokens(texts).withColumn("words", words).drop("tokens", "value")


def _among(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``column`` is one of the values ``wanted``, and few others, without moving any rows.

    Tasks look at one bit for each possible value of a hash: 2 MB, however many values are wanted.
    """
    bit = lambda df: F.pmod(F.xxhash64(df[column]), F.lit(1 << 24))
    bits = wanted.select(F.shiftright(bit(wanted), 6).alias("_group"), (bit(wanted) % 64).cast("int").alias("_bit"))
    bits = bits.groupBy("_group").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    held = F.getbit("_bits", (bit(rows) % 64).cast("int")) == 1
    return rows.join(F.broadcast(bits), (F.shiftright(bit(rows), 6) == F.col("_group")) & held, "left_semi")


def _places(records: DataFrame, words: DataFrame) -> DataFrame:
    """``seq``, ``key`` and ``word`` of each record and each of its distinct words that is among ``words``, and of few others."""
    exploded = _distinct_words(records.select("seq", "key", "value")).select("seq", "key", F.explode_outer("words").alias("word"))
    return _among(exploded, "word", words)


def _holding_all(records: DataFrame, wanted: DataFrame) -> DataFrame:
    """``words``, ``seq`` and ``key`` of each record that holds all ``words`` of a search, found by its rarest ``word``."""
    likely = _places(records, wanted).join(wanted, "word").select("words", "word", "seq", "key").checkpoint()
    several = likely.where("words != word").drop("word")
    held = _distinct_words(_among(records.select("seq", "value"), "seq", several)).withColumnRenamed("words", "held")
    whole = several.join(held, "seq").where(F.size(F.array_except(F.split("words", " "), "held")) == 0).drop("held")
    return likely.where("words = word").drop("word").unionByName(whole)


def search_messages(records: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest records that hold all words of each search.

    ``records`` has ``seq``, ``key`` and ``value``, each record once;
    ``searches`` has ``probe_id`` and the text searched for in ``word``.
    Searches for the same words are done once.  The newest records are searched
    first, and older ones only for what has fewer than ``k`` matches so far, so
    that frequent words don't bring up all their records.  Each search looks
    only at the records that hold its rarest word.

    Returns ``probe_id``, ``rank`` (from 1), ``seq`` and ``key``.  A search
    without words or matches has no rows.
    """
    work_dir(records.sparkSession)  # makes sure a checkpoint folder is set
    asked = _distinct_words(searches.select("probe_id", F.col("word").alias("value"))).withColumn("words", F.array_join("words", " "))
    first, last = records.agg(F.min("seq"), F.max("seq")).first()
    edges = [(last or 0) - int(((last or 0) - (first or 0)) * share) for share in PARTS]
    each_word = asked.select("words").distinct().withColumn("word", F.explode_outer(F.split("words", " "))).where("word != ''")
    frequent = _places(records.where(F.col("seq") >= edges[0]), each_word).groupBy("word").agg(F.count("*").alias("n"))
    rarest = F.min_by("word", F.coalesce("n", F.lit(0))).alias("word")
    wanted = each_word.join(frequent, "word", "left").groupBy("words").agg(rarest).checkpoint()

    newest = F.row_number().over(Window.partitionBy("words").orderBy(F.desc("seq")))
    found = None
    for low, high in zip([*edges, first], [None, *edges]):
        part = records.where(F.col("seq") >= low) if low is not None else records
        part = part.where(F.col("seq") < high) if high is not None else part
        matches = _holding_all(part, wanted).withColumn("rank", newest).where(F.col("rank") <= k).drop("rank").checkpoint()
        found = found.unionByName(matches) if found else matches
        wanted = wanted.join(found.groupBy("words").count().where(F.col("count") >= k), "words", "left_anti")
    ranked = found.withColumn("rank", newest).where(F.col("rank") <= k)
    return asked.join(ranked, "words").select("probe_id", "rank", "seq", "key")
