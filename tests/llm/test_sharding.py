"""Shards by rendezvous hashing."""

from collections import Counter

from pyspark.sql import functions as F

from tallybus.llm.sharding import shard_of, shard_rows, write_shards


def shards(rows, weights):
    return {r["id"]: r["shard"] for r in rows.select("id", shard_of(F.col("id"), weights).alias("shard")).collect()}


def test_only_the_new_shard_takes_rows(spark):
    rows = spark.range(20_000)
    before, after = shards(rows, dict.fromkeys(range(5), 1)), shards(rows, dict.fromkeys(range(6), 1))
    moved = [k for k in before if before[k] != after[k]]
    assert {after[k] for k in moved} == {5} and 3000 < len(moved) < 3700
    assert before == shards(rows.select(F.col("id").cast("int")), dict.fromkeys(range(5), 1))


def test_weights_set_the_share(spark):
    found = Counter(shards(spark.range(20_000), {0: 1, 3: 2.5, 7: 0, 9: 0.5}).values())
    assert set(found) == {0, 3, 9}
    assert abs(found[3] / 20_000 - 0.625) < 0.02 and abs(found[9] / 20_000 - 0.125) < 0.02


def test_slots_have_no_gaps_and_columns_stay(spark, scratch):
    """A third of the rows share one key, and another key is null."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 101 > 0, F.col("id").cast("string"))
    rows = spark.range(5000).repartition(7).select(key.alias("key"), F.lit("x").alias("slot"), F.col("id").alias("value"))
    sharded = shard_rows(rows, "key", dict.fromkeys(range(4), 1))
    found = sharded.collect()
    assert sorted(r["value"] for r in found) == list(range(5000)) and len({r["shard"] for r in found if r["key"] is None}) == 1
    for shard in range(4):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    write_shards(sharded, scratch)
    assert spark.read.parquet(scratch).select("value", "shard", "slot").exceptAll(sharded.select("value", "shard", "slot")).count() == 0


def test_empty_table(spark):
    assert shard_rows(spark.createDataFrame([], "key string"), "key", {0: 1}).collect() == []
