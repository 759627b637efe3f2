"""A topic landed from a broker's records over several runs."""

import datetime as dt

from tallybus.sources.kafka import to_broker
from tallybus.streaming.core import run_until_caught_up
from tallybus.streaming.landing import landed_messages, number_records, start_landing

T0 = dt.datetime(2026, 3, 1, 12)


def test_numbers_rise_with_offsets_and_runs(spark, scratch):
    def deliver(*records):
        rows = [(p, o, key, value, T0) for p, o, key, value in records]
        messages = spark.createDataFrame(rows, "partition int, offset bigint, key string, value string, appended_at timestamp")
        to_broker(messages).repartition(3).write.mode("append").parquet(f"{scratch}/records")

    def land():
        stream = spark.readStream.schema(spark.read.parquet(f"{scratch}/records").schema).parquet(f"{scratch}/records")
        run_until_caught_up(start_landing(stream, f"{scratch}/landed"))
        return {(r["partition"], r["offset"]): r for r in landed_messages(spark, f"{scratch}/landed").collect()}

    deliver((0, 5, None, " Ä\n"), (0, 9, "k", ""), (0, 7, "k", None), (3, 10**12, "", "日本"), (0, 5, None, " Ä\n"))
    first = land()
    assert {place: (r["key"], r["value"]) for place, r in first.items()} == {
        (0, 5): (None, " Ä\n"), (0, 9): ("k", ""), (0, 7): ("k", None), (3, 10**12): ("", "日本")
    }
    deliver((0, 10, "k", "new"), (0, 9, "k", ""), (1, 0, "x", "first of its partition"))
    second = land()
    assert len(second) == 6 and all(second[place] == row for place, row in first.items()) and land() == second
    numbers = {place: row["seq"] for place, row in second.items()}
    assert len(set(numbers.values())) == 6 and numbers[0, 5] < numbers[0, 7] < numbers[0, 9] < numbers[0, 10]
    assert min(numbers[0, 10], numbers[1, 0]) > max(row["seq"] for row in first.values())
    assert max(numbers.values()) < 10**6


def test_numbering_keeps_partitions_spread_over_tasks(spark):
    """However large a topic partition is, its records don't meet in one task."""
    batch = spark.range(20).selectExpr("0 AS partition", "id AS offset")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        numbered = number_records(batch, 100)
        assert sorted(r["seq"] for r in numbered.collect()) == [*range(100, 120)]
        assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
