"""Word operators over message records.

Input is a DataFrame of records with at least ``seq`` and ``value`` (and
``key`` where the operator keeps it), already one row per record.  Token rows
come from ``posexplode_outer``/``explode_outer`` followed by a null filter: a
plain ``explode`` lets Catalyst infer a "tokens not empty" filter and copy the
whole token expression into it, which would split every text several times.

Every operator is a declarative plan: tokens are built with JVM expressions and
counting is a hash aggregate with a map-side partial step, so a frequent word
or a hot key is pre-aggregated inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybus.functions.text import has_empty_word, with_tokens
from tallybus.functions.times import utc_hour_start


def split_words(records: DataFrame, keep: tuple[str, ...] = ("seq", "key")) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    tokens = with_tokens(records.select(*keep, "value"))
    return (
        tokens.select(*keep, F.posexplode_outer("tokens").alias("pos", "word"))
        .where(F.col("word").isNotNull())
        .select(*keep[:1], F.col("pos").cast("bigint").alias("pos"), *keep[1:], "word")
    )


def words_only(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Token rows without positions: the cheapest form for counting."""
    tokens = with_tokens(records.select(*keep, "value"))
    return _explode_words(tokens, keep)


def _explode_words(tokens: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    # explode_outer plus a null filter: a plain explode makes Catalyst infer a
    # "tokens not empty" filter and copy the whole token expression into it.
    return tokens.select(*keep, F.explode_outer("tokens").alias("word")).where(F.col("word").isNotNull())


def rekey_by_word(records: DataFrame) -> DataFrame:
    """Token rows re-keyed by the token: ``seq, pos, key = word, value = word``."""
    return split_words(records, keep=("seq",)).select(
        "seq", "pos", F.col("word").alias("key"), F.col("word").alias("value")
    )


def word_counts(records: DataFrame) -> DataFrame:
    """All-time count per word: ``word, count``."""
    return words_only(records).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_counts_by(records: DataFrame, *group_cols: str) -> DataFrame:
    """Count per (``group_cols``, word).  Null group values form one group."""
    return (
        words_only(records, keep=group_cols)
        .groupBy(*group_cols, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, count descending then word ascending.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps
    its own top ``k`` and only those reach the final merge, so there is no
    global sort.  Strings compare by UTF-8 bytes, which is code-point order.
    """
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k).select("word", "count")


def top_words_per_group(counts: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of every group, ranked 1..k.

    ``row_number() <= k`` over the group plans as a group limit in two steps:
    a partial limit inside every task before the shuffle (each task sends at
    most ``k`` rows per group) and a final one after it.  A hot group that owns
    a large part of the vocabulary therefore reaches its ranking task as at
    most ``k`` rows per upstream task, never as its whole vocabulary.
    """
    order = [F.col("count").desc(), F.col("word").asc()]
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy(group_col).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(group_col, F.col("rank").cast("int").alias("rank"), "word", "count")


def lookup_counts(probes: DataFrame, counts: DataFrame, word_col: str = "word") -> DataFrame:
    """Attach the exact count of each probe's word, 0 when never counted.

    The probe is compared as given (no trimming or case folding); a null probe
    matches nothing.  The counts are first cut down to the probed words with a
    semi-join (which Spark broadcasts when the distinct probe words are small),
    so a small probe set never shuffles the whole vocabulary; the probes then
    join the few surviving counts.
    """
    wanted = probes.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull()).distinct()
    hits = counts.join(wanted, "word", "left_semi")
    found = hits.select(F.col("word").alias("__w"), F.col("count").alias("__c"))
    joined = probes.join(found, probes[word_col] == found["__w"], "left")
    return joined.withColumn("count", F.coalesce(F.col("__c"), F.lit(0)).cast("bigint")).drop("__w", "__c")


def count_ranges(rows: DataFrame, width: int = 1 << 16, by: str = "word") -> DataFrame:
    """How often each word (or other value of ``by``) occurs in each range of ``width`` record numbers."""
    return _with_range(rows, width).select(by, "range").groupBy(by, "range").agg(F.count(F.lit(1)).alias("count"))


def _with_range(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` with the ``range`` of record numbers that each lies in; rows that have it keep it."""
    if "range" in rows.columns:
        return rows
    # Exact floor division in long arithmetic; coalesce makes the key non-null,
    # so no null filter is inferred on one branch of a join only and both
    # branches can share the exchange that removes copies.
    number = F.expr(f"(seq - pmod(seq, {int(width)})) div {int(width)}")
    return rows.withColumn("range", F.coalesce(number, F.lit(0).cast("bigint")))


def number_occurrences(
    rows: DataFrame, ranges: DataFrame, width: int = 1 << 16, by: str = "word", order: tuple[str, ...] = ("seq", "pos")
) -> DataFrame:
    """Every row with ``count``, its number in ``order`` among those of the same word (or other value of ``by``).

    A frequent word has as many occurrences as the log has sentences, so one
    window over the word would put them all in one task.  Instead, ``ranges``
    (from ``count_ranges``) tells how often the word occurs in each range of
    record numbers, a window over those few rows gives the count before each
    range, and occurrences are numbered inside their range only.

    Rows that come with a ``range`` must be partitioned by it; they are then
    numbered where they are.
    """
    earlier = Window.partitionBy(by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select(by, "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    if "range" in rows.columns:
        return _number_in_place(rows, before, by, order)
    inside = F.row_number().over(Window.partitionBy(by, "range").orderBy(*order))
    numbered = _with_range(rows, width).join(before, [by, "range"])
    return numbered.select(*rows.columns, (inside + F.col("before")).cast("bigint").alias("count"))


def _number_in_place(rows: DataFrame, before: DataFrame, by: str, order: tuple[str, ...]) -> DataFrame:
    # A join on two columns would shuffle rows that are partitioned by one of
    # them; a union of two such tables stays partitioned (from Spark 4.1 on,
    # before it they are shuffled).  The count before a range sorts ahead of
    # the word's rows there, and the sum starts from it.
    inside = Window.partitionBy(by, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    led = rows.unionByName(before.repartition("range"), allowMissingColumns=True)
    numbered = led.withColumn("count", F.sum(F.coalesce("before", F.lit(1))).over(inside))
    return numbered.where(F.col("before").isNull()).select(*rows.columns, "count")


def running_counts(records: DataFrame, width: int = 1 << 12) -> DataFrame:
    """Every token occurrence with its word's running count in (seq, pos) order.

    Whole texts are gathered by range and split there: a text is much smaller
    than the rows of its words.  Ranges are narrow so that they spread evenly
    over the tasks.  Texts are put in order first, as their words are then
    sorted with far fewer comparisons.
    """
    gathered = _with_range(records.select("seq", "value"), width).repartition("range").sortWithinPartitions("seq")
    occurrences = split_words(gathered, keep=("seq", "range"))
    return number_occurrences(occurrences, count_ranges(occurrences)).select("word", "seq", "pos", "count")


def first_seen(records: DataFrame) -> DataFrame:
    """Per word: first (seq, pos), that record's append time, and total count.

    ``min`` over a struct compares field by field, so it finds the smallest
    (seq, pos) in one partial-aggregated pass.
    """
    occ = split_words(records.select("seq", "value", "appended_at"), keep=("seq", "appended_at"))
    agg = occ.groupBy("word").agg(
        F.min(F.struct("seq", "pos", "appended_at")).alias("__first"),
        F.count(F.lit(1)).alias("count"),
    )
    return agg.select(
        "word",
        F.col("__first.seq").alias("first_seq"),
        F.col("__first.pos").alias("first_pos"),
        F.col("__first.appended_at").alias("first_appended"),
        "count",
    )


def windowed_counts(records: DataFrame, time_col: str = "created_at") -> DataFrame:
    """Word counts per UTC hour of ``time_col``; late records join their hour."""
    hourly = records.select(utc_hour_start(F.col(time_col)).alias("window_start"), "value")
    return word_counts_by(hourly, "window_start")


def message_profile(records: DataFrame) -> DataFrame:
    """Per record: token count, distinct words and length in code points."""
    tokens = with_tokens(records.select("seq", "key", "value"))
    return tokens.select(
        "seq",
        "key",
        F.coalesce(F.size("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.size(F.array_distinct("tokens")), F.lit(0)).cast("bigint").alias("distinct_words"),
        F.char_length("value").cast("bigint").alias("chars"),
    )


def vocabulary_totals(records: DataFrame) -> DataFrame:
    """One row: records, records without tokens, tokens and distinct words.

    One pass: ``posexplode_outer`` yields a row per token, or a single row with
    a null word for a record without tokens.  Grouping by word then gives every
    total at once (a record is counted by its token at position 0, or by its
    null row), and a global fold over the per-word rows finishes the job, so
    the records are deduplicated and tokenized once.
    """
    tokens = with_tokens(records.select("value"))
    occ = tokens.select(F.posexplode_outer("tokens").alias("pos", "word"))
    per_word = occ.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("pos") == 0, 1)).alias("firsts")
    )
    missing = F.col("word").isNull()
    return per_word.agg(
        F.coalesce(F.sum(F.when(missing, F.col("n")).otherwise(F.col("firsts"))), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum(F.when(missing, F.col("n")).otherwise(0)), F.lit(0)).cast("bigint").alias("records_without_tokens"),
        F.coalesce(F.sum(F.when(missing, 0).otherwise(F.col("n"))), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.when(~missing, 1)).cast("bigint").alias("words"),
    )


def empty_word_records(records: DataFrame) -> DataFrame:
    """Records whose tokens include the empty word: ``seq, key, value``."""
    return records.where(has_empty_word(F.col("value"))).select("seq", "key", "value")
