"""Record-level operators over the landed message topic.

All take the raw dump (copies included) or distinct records as documented and
return declarative plans.  Totals used as denominators come from scalar
subqueries (``DataFrame.scalar()``), which Spark evaluates once and inlines,
rather than from a join or a single-partition window.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybus.functions.times import fractional_millis_between, millis_between


def latest_per_key(records: DataFrame) -> DataFrame:
    """The changelog table: per non-null key, the record with the highest seq.

    A winning record with a null value is a deletion and leaves no row.  The
    maximum of ``struct(seq, ...)`` picks the winner in one partial-aggregated
    pass, so a hot key is reduced inside every task before the shuffle.
    """
    winners = (
        records.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max(F.struct("seq", "value", "appended_at")).alias("__w"))
    )
    return winners.where(F.col("__w.value").isNotNull()).select(
        "key", F.col("__w.value").alias("value"), F.col("__w.seq").alias("seq"), F.col("__w.appended_at").alias("appended_at")
    )


def key_counts(records: DataFrame) -> DataFrame:
    """Records per key (null keys as one row) and each key's share of all."""
    grouped = records.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    # The total is summed from the grouped rows; the scalar subquery repeats the
    # group-by's plan, so Spark reuses its exchange instead of re-reading the topic.
    total = grouped.agg(F.sum("records")).scalar()
    return grouped.withColumn("share", F.col("records").cast("double") / total)


def partition_summary(rows: DataFrame) -> DataFrame:
    """Per topic partition of the raw dump: distinct records, offsets, copies, times."""
    per_seq = rows.groupBy("partition", "seq").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.min("offset").alias("__min_off"),
        F.max("offset").alias("__max_off"),
        F.min("appended_at").alias("__first"),
        F.max("appended_at").alias("__last"),
    )
    return per_seq.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("__min_off").alias("min_offset"),
        F.max("__max_off").alias("max_offset"),
        (F.sum("__rows") - F.count(F.lit(1))).alias("redelivered_rows"),
        F.min("__first").alias("first_appended"),
        F.max("__last").alias("last_appended"),
    )


def key_partition_violations(records: DataFrame) -> DataFrame:
    """Keys found in more than one topic partition, with partition and record counts."""
    per_part = (
        records.where(F.col("key").isNotNull())
        .groupBy("key", "partition")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    return (
        per_part.groupBy("key")
        .agg(F.count(F.lit(1)).alias("partitions"), F.sum("__n").alias("records"))
        .where(F.col("partitions") >= 2)
        .select("key", "partitions", F.col("records").cast("bigint"))
    )


def late_records(records: DataFrame, max_delay_ms: int = 3_600_000) -> DataFrame:
    """Records appended more than ``max_delay_ms`` after their producer time."""
    delayed = records.select(
        "seq", "key", "created_at", "appended_at", millis_between(F.col("created_at"), F.col("appended_at")).alias("delay_ms")
    )
    # Compare in microseconds so a delay a fraction of a millisecond over the
    # limit still counts as late.
    over = (F.unix_micros("appended_at") - F.unix_micros("created_at")) > F.lit(max_delay_ms * 1000)
    return delayed.where(over)


def producer_retries(records: DataFrame) -> DataFrame:
    """Groups of records with equal key, value and producer time (nulls equal)."""
    return (
        records.groupBy("key", "value", "created_at")
        .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def append_lag_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of append lag (ms) per partition.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    cost is one small summary per partition value, whatever the record count.
    A relative accuracy of 1/``accuracy`` bounds the rank error well inside 1%.
    """
    lag = records.select("partition", fractional_millis_between(F.col("created_at"), F.col("appended_at")).alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return lag.groupBy("partition").agg(F.count(F.lit(1)).alias("records"), q.alias("__q")).select(
        "partition",
        "records",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p95"),
        F.col("__q")[2].alias("p99"),
    )


def sample_records(records: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample: each record kept independently with ``fraction``.

    The decision hashes the record's ``seq`` with the seed, so it does not
    depend on partitioning or task retries: the same seed and input always give
    the same rows.
    """
    u = (F.pmod(F.xxhash64(F.col("seq"), F.lit(seed)), F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
    return records.where(u < F.lit(fraction))


def subscriber_backlog(records: DataFrame, groups: DataFrame, topic: str = "messages", max_groups: int = 10_000) -> DataFrame:
    """Per subscriber group and topic partition: the records it is owed on subscribing.

    ``records`` holds one row per record with ``partition``, ``offset`` and
    ``appended_at``; ``groups`` holds ``group_name, topic, start, joined_at``.
    A group starting at ``earliest`` is owed every record, one starting at
    ``latest`` only records appended strictly after it joined; a latest group
    without a join time is owed nothing.  One row per (group, partition) owed
    at least one record: count, offset range and append-time range.

    Joining every record to every group would multiply the topic by the group
    count.  Instead the distinct join times (at most one per group, and the
    groups are counted) cut each partition into time slices; records are
    counted per (partition, slice) in one partially aggregated pass, and only
    that small slice table meets the groups, each group taking the slices
    after its join.
    """
    spark = records.sparkSession
    subs = groups.where(F.col("topic") == topic).select("group_name", "start", "joined_at")
    if subs.limit(max_groups + 1).count() > max_groups:
        raise ValueError(f"more than {max_groups} subscriber groups to report at once")
    bounds = [
        r["b"]
        for r in subs.where((F.col("start") == "latest") & F.col("joined_at").isNotNull())
        .select(F.unix_micros("joined_at").alias("b"))
        .distinct()
        .orderBy("b")
        .collect()
    ]
    # A record's slice is the number of join times strictly before its append
    # time: a binary search over the sorted join times (Bucketizer), run as
    # ``micros - 1`` against splits that include their lower bound.  Times
    # below 2**53 microseconds (year 2255) are exact as doubles.
    micros = F.coalesce((F.unix_micros("appended_at") - 1).cast("double"), F.lit(float("-inf")))
    stamped = records.select("partition", "offset", "appended_at", micros.alias("__m"))
    if bounds:
        splits = [float("-inf"), *[float(b) for b in bounds], float("inf")]
        stamped = Bucketizer(splits=splits, inputCol="__m", outputCol="__slice").transform(stamped)
        stamped = stamped.withColumn("slice", F.col("__slice").cast("int"))
    else:
        stamped = stamped.withColumn("slice", F.lit(0))
    slices = stamped.groupBy("partition", "slice").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("offset").alias("lo"),
        F.max("offset").alias("hi"),
        F.min("appended_at").alias("first_at"),
        F.max("appended_at").alias("last_at"),
    )
    # A latest group joined at the j-th join time (1-based) is owed slices j and later.
    cut_index = spark.createDataFrame([(b, j) for j, b in enumerate(bounds, start=1)], "b bigint, j int")
    latest = (
        subs.where((F.col("start") == "latest") & F.col("joined_at").isNotNull())
        .withColumn("b", F.unix_micros("joined_at"))
        .join(F.broadcast(cut_index), "b")
        .select("group_name", F.col("j").alias("from_slice"))
    )
    earliest = subs.where(F.col("start") == "earliest").select("group_name", F.lit(0).alias("from_slice"))
    owed_from = earliest.unionByName(latest)
    # Both sides are small: groups are counted above, slices number partitions x (join times + 1).
    owed = F.broadcast(owed_from).join(slices, F.col("slice") >= F.col("from_slice"))
    return owed.groupBy("group_name", "partition").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.min("lo").alias("first_offset"),
        F.max("hi").alias("last_offset"),
        F.min("first_at").alias("first_appended_at"),
        F.max("last_at").alias("last_appended_at"),
    )


def compaction_savings(records: DataFrame) -> DataFrame:
    """Per topic partition: what compacting it to the latest value per key would remove.

    ``records`` holds one row per record with ``seq``, ``partition``, ``key``
    and ``tombstone`` (the value is null).  Compaction keeps, per non-null key
    of a partition, the record with the highest seq, and drops it too when its
    value is null; records without a key are dropped.  One row per partition:
    records, null_key_records, keys, live_keys (keys that survive) and
    removable (records minus live keys).

    The per-(partition, key) step uses ``max_by`` on a boolean, a fixed-width
    buffer, so it stays a hash aggregate with a map-side partial step and a hot
    key is reduced inside every task before the shuffle.
    """
    per_key = records.groupBy("partition", "key").agg(
        F.count(F.lit(1)).alias("n"), F.max_by("tombstone", "seq").alias("last_tombstone")
    )
    keyed = F.col("key").isNotNull()
    live = keyed & ~F.col("last_tombstone")
    agg = per_key.groupBy("partition").agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).alias("null_key_records"),
        F.count(F.when(keyed, 1)).alias("keys"),
        F.count(F.when(live, 1)).alias("live_keys"),
    )
    return agg.select(
        "partition",
        F.col("records").cast("bigint").alias("records"),
        F.col("null_key_records").cast("bigint").alias("null_key_records"),
        F.col("keys").cast("bigint").alias("keys"),
        F.col("live_keys").cast("bigint").alias("live_keys"),
        (F.col("records") - F.col("live_keys")).cast("bigint").alias("removable"),
    )
