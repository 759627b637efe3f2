"""Publish-request validation on hand-written bodies and on the landed table."""

import pytest
from pyspark.sql import functions as F

from tallybus.functions.jsonbody import parse_body
from tallybus.operators import requests as Q

# Bodies below are made up for the test.
BODIES = [
    ('{"key": "u1", "value": "hi"}', ("ok", "u1", "hi")),
    ('  {"value": "hi", "key": "u1"}\n', ("ok", "u1", "hi")),
    ('{\n  "key": "u1",\n  "value": "a\\u00e9\\n"\n}', ("ok", "u1", "aé\n")),
    ('{"key": 12, "value": 1.50}', ("ok", "12", "1.50")),
    ('{"key": -0, "value": 1e5}', ("ok", "-0", "1e5")),
    ('{"key": true, "value": false}', ("ok", "true", "false")),
    ('{"value": "x"}', ("ok", None, "x")),
    ('{"key": null, "value": null}', ("ok", None, None)),
    ('{"key": "a", "value": "x", "trace": {"id": 1}}', ("ok", "a", "x")),
    ('{"key": "a", "value": "x", "value": "y"}', ("ok", "a", "y")),
    ('{"key": "a", "value": {"x": 1}}', ("bad_field", None, None)),
    ('{"key": ["a"], "value": "x"}', ("bad_field", None, None)),
    ('{"key": "a", "value": "x"', ("not_json", None, None)),
    ('{"key": "a"} trailing', ("not_json", None, None)),
    ('{"key": "a"}{"key": "b"}', ("not_json", None, None)),
    ("", ("not_json", None, None)),
    ("   ", ("not_json", None, None)),
    (None, ("not_json", None, None)),
    ('{"value": NaN}', ("not_json", None, None)),
    ("null", ("not_object", None, None)),
    ('[{"key": "a"}]', ("not_object", None, None)),
    ('"text"', ("not_object", None, None)),
    ("42", ("not_object", None, None)),
    ('{"value": "\\ud83d\\ude00"}', ("ok", None, "😀")),
]


@pytest.mark.parametrize("body,expected", BODIES)
def test_parse_body(body, expected):
    assert parse_body(body) == expected


def test_classify_reasons_in_order(spark):
    rows = [
        (1, "/publish", "application/json", '{"key": "k", "value": "v"}'),
        (2, "/publish", "Application/JSON; charset=UTF-8", '{"key": "k", "value": "v"}'),
        (3, "/publish", None, '{"key": "k", "value": "v"}'),
        (4, "/publish", "text/plain", "not json"),
        (5, "/publish", "application/json", "not json"),
        (6, "/publish", "application/json", "[1]"),
        (7, "/publish", "application/json", '{"value": [1]}'),
        (8, "/publish", "application/json", '{"key": "k"}'),
        (9, "/publish-with-schema", "application/json", '{"key": "k"}'),
        (10, "/publish-with-schema", " application/json ", '{"key": "k", "value": ""}'),
        (11, "/publish", "application/jsonx", '{"key": "k", "value": "v"}'),
    ]
    df = spark.createDataFrame(
        [(i, e, c, b) for i, e, c, b in rows], "request_id bigint, endpoint string, content_type string, body string"
    )
    got = {r["request_id"]: r["reason"] for r in Q.classify_requests(df).collect()}
    assert got == {1: None, 2: None, 3: "media_type", 4: "media_type", 5: "not_json", 6: "not_object",
                   7: "bad_field", 8: None, 9: "null_content", 10: None, 11: "media_type"}


def test_ingest_rerun_appends_nothing(spark, sf001, scratch):
    from tallybus.plans import requests as P

    first = P.ingest_publish_requests(spark, sf001, topic_folder=scratch).count()
    second = P.ingest_publish_requests(spark, sf001, topic_folder=scratch).count()
    assert first == second


def test_envelope_rerun_keeps_uuids(spark, sf001, scratch):
    from tallybus.plans import requests as P

    first = {r["request_id"]: r["uuid"] for r in P.ingest_enveloped_requests(spark, sf001, topic_folder=scratch).collect()}
    again = {r["request_id"]: r["uuid"] for r in P.ingest_enveloped_requests(spark, sf001, topic_folder=scratch).collect()}
    assert first == again and len(first) > 0
