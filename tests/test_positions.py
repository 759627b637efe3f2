"""Subscriber groups taken over at their committed positions, and how far each lies behind."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from tallybus.plans import records as PR
from tallybus.plans import streams as S
from tallybus.sources.files import subfolders

T0 = dt.datetime(2026, 3, 1, 12)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_results_equal_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    lag, taken = PR.consumer_lag_report(spark, folder), S.take_over_subscribers(spark, folder)
    assert_same(lag, duck(PR.CONSUMER_LAG_REPORT_SQL, folder))
    assert_same(taken, duck(S.TAKE_OVER_SUBSCRIBERS_SQL, folder))
    places = spark.read.parquet(f"{folder}/topic_messages.parquet").select("seq", "partition").distinct()
    received = taken.join(places, "seq").groupBy(F.col("subscriber").alias("group_name"), "partition").agg(F.count("*").alias("lag_records"))
    owed = lag.where("lag_records > 0").join(spark.read.parquet(f"{folder}/consumer_groups.parquet").where("topic = 'messages'"), "group_name", "left_semi")
    assert_same(received, owed.toPandas(), ["group_name", "partition", "lag_records"])


def land(spark, tables, offsets):
    rows = [(2 * o + p, p, o, "u1", f"{p}/{o}", T0, T0 + dt.timedelta(minutes=o)) for p, o in offsets]
    schema = "seq bigint, partition int, offset bigint, key string, value string, created_at timestamp, appended_at timestamp"
    spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{tables}/topic_messages.parquet")


def test_groups_go_on_where_they_were_set_back_to(spark, scratch):
    tables, folder = f"{scratch}/tables", f"{scratch}/taken"
    groups = [("back", "messages", "earliest", T0, 1), ("tail", "messages", "latest", T0 + dt.timedelta(minutes=2), 1), ("other", "elsewhere", "earliest", T0, 1)]
    spark.createDataFrame(groups, "group_name string, topic string, start string, joined_at timestamp, threads int").write.parquet(f"{tables}/consumer_groups.parquet")
    commits = [(1, "back", 0, 3, T0), (2, "back", 0, 1, T0), (3, "tail", 1, 9, T0)]  # the first group was set back from 3 to 1
    commit_log = f"{tables}/offset_commits.parquet"
    schema = "commit_id bigint, group_name string, partition int, delivered_offset bigint, committed_at timestamp"
    spark.createDataFrame(commits, schema).write.parquet(commit_log)
    land(spark, tables, [(p, o) for p in (0, 1) for o in range(4)] + [(0, 3)])

    def received():
        found = {}
        for r in S.take_over_subscribers(spark, tables, folder).collect():
            found.setdefault(r["subscriber"], []).append(r["value"])
        return {name: sorted(values) for name, values in found.items()}

    first = received()
    assert first == {"back": ["0/2", "0/3", "1/0", "1/1", "1/2", "1/3"], "tail": ["0/3"]}
    spark.createDataFrame([(9, "back", 0, 0, T0)], schema).write.mode("append").parquet(commit_log)
    land(spark, tables, [(0, 3), (0, 4), (1, 10)])
    again = received()
    assert again == {"back": sorted([*first["back"], "0/4", "1/10"]), "tail": ["0/3", "0/4", "1/10"]}
    batches = {name: subfolders(spark, f"{folder}/{name}/sink") for name in again}
    assert received() == again and batches == {name: subfolders(spark, f"{folder}/{name}/sink") for name in again}
