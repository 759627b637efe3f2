"""Both publish endpoints as one stream.  The requests here are made up for the test."""

import datetime as dt
import uuid

from pyspark.sql import functions as F
from tallybus.plans import streams as S
from tallybus.sources.files import subfolders

T0 = dt.datetime(2026, 3, 1, 12, 0, 0, 123_900)


def test_a_repeated_batch_keeps_its_ids(spark, odd, scratch):
    """The stream stops after the routed copy of a batch, before it notes the batch as done."""
    tables = f"{scratch}/tables"
    spark.read.parquet(f"{odd}/schema_versions.parquet").write.parquet(f"{tables}/schema_versions.parquet")
    schema = "request_id bigint, received_at timestamp, endpoint string, content_type string, client string, body string"

    def send(*requests):
        rows = [(k, T0, f"/publish{end}", "application/json", "c", body) for k, end, body in requests]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{tables}/publish_requests.parquet")

    send((1, "-with-schema", '{"value": "a"}'), (2, "", ' \t{"key": 7, "value": null}\r\n'), (3, "", ' {"value": "x"}'), (4, "-with-schema", "{}"))
    first = {r["request_id"]: tuple(r) for r in S.stream_publish_endpoints(spark, tables, f"{scratch}/run").collect()}
    assert [first[k][1] for k in (1, 2, 3, 4)] == ["envelopes", "messages", "rejects", "rejects"] and first[2][2:] == ("7", None, None)
    copy = f"{scratch}/again"
    spark.read.parquet(f"{scratch}/run/routed/batch_id=0").write.parquet(f"{copy}/routed/batch_id=0")
    assert {r["request_id"]: tuple(r) for r in S.stream_publish_endpoints(spark, tables, copy).collect()} == first
    frames = spark.read.parquet(f"{copy}/envelopes").select("frame").collect()
    assert [r["frame"] for r in frames] == [first[1][4]]
    send((5, "", '{"key": "k", "value": "later"}'))
    later = S.stream_publish_endpoints(spark, tables, copy)
    assert {r["request_id"]: tuple(r) for r in later.collect()} == first | {5: (5, "messages", "k", "later", None)}
    assert len(subfolders(spark, f"{copy}/messages")) == 2
