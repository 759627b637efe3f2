"""The stored counts table takes each increment batch exactly once."""

from tallybus.operators import counts_store


def test_merge_once_per_batch(spark, scratch):
    store = f"{scratch}/store"
    first = spark.createDataFrame([("a", 2), ("b", 1)], "word string, count bigint")
    second = spark.createDataFrame([("a", 1), ("c", 5)], "word string, count bigint")
    assert counts_store.merge_increment(spark, store, first, 0)
    assert counts_store.merge_increment(spark, store, second, 1)
    assert not counts_store.merge_increment(spark, store, second, 1)
    got = {r["word"]: r["count"] for r in counts_store.current(spark, store).collect()}
    assert got == {"a": 3, "b": 1, "c": 5}


def test_uncommitted_snapshot_is_invisible(spark, scratch):
    store = f"{scratch}/store"
    counts_store.merge_increment(spark, store, spark.createDataFrame([("a", 1)], "word string, count bigint"), 0)
    # A merge that stopped after writing its data but before its marker.
    spark.createDataFrame([("a", 99)], "word string, count bigint").write.parquet(f"{store}/data/1-stopped")
    assert [tuple(r) for r in counts_store.current(spark, store).collect()] == [("a", 1)]
    counts_store.merge_increment(spark, store, spark.createDataFrame([("a", 1)], "word string, count bigint"), 1)
    assert [tuple(r) for r in counts_store.current(spark, store).collect()] == [("a", 2)]
