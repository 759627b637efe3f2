"""UTF-8 payload bytes round trip; invalid bytes become replacement characters."""

from pyspark.sql import functions as F

from tallybus.sources.kafka import from_payload, kafka_rows, to_payload


def test_payload_round_trip(spark):
    texts = ["plain", "", "é日本😀", "tab\tnew\nline", None]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    back = [r[0] for r in df.select(from_payload(to_payload(F.col("value")))).collect()]
    assert back == texts


def test_invalid_bytes_are_replaced(spark):
    # made-up corrupted payloads
    df = spark.createDataFrame([(bytearray(b"a\x80b"),), (bytearray(b"\xe2\x82"),)], "raw binary")
    assert [r[0] for r in df.select(from_payload(F.col("raw"))).collect()] == ["a�b", "�"]


def test_kafka_rows_are_bytes(spark):
    df = spark.createDataFrame([("k", "v")], "key string, value string")
    assert [f.dataType.simpleString() for f in kafka_rows(df).schema.fields] == ["binary", "binary"]
