"""Publish-request operators: validate requests and turn them into messages.

A request is checked in this order, the first failure being its reason:

``media_type``    Content-Type is missing or its media type (before any ``;``,
                  trimmed, any case) is not application/json;
``not_json``      the body is missing or not exactly one JSON value;
``not_object``    the body is JSON but not an object;
``bad_field``     field ``key`` or ``value`` holds an object or array;
``null_content``  an envelope request (``/publish-with-schema``) without a
                  value, since an envelope's content cannot be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybus.functions.avro import envelope_frame
from tallybus.functions.jsonbody import OK, parse_bodies_udf

PLAIN_ENDPOINT = "/publish"
ENVELOPE_ENDPOINT = "/publish-with-schema"


def media_type(content_type) -> F.Column:
    """The media type of a Content-Type header: before ``;``, trimmed, lower case."""
    return F.lower(F.regexp_replace(F.substring_index(content_type, ";", 1), r"^\s+|\s+$", ""))


def classify_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``reason`` (null when accepted) and the parsed ``key``, ``value``."""
    parsed = requests.withColumn("__p", parse_bodies_udf(F.col("body")))
    media_ok = F.col("content_type").isNotNull() & (media_type(F.col("content_type")) == "application/json")
    status = F.col("__p.status")
    reason = (
        F.when(~media_ok, F.lit("media_type"))
        .when(status != F.lit(OK), status)
        .when((F.col("endpoint") == ENVELOPE_ENDPOINT) & F.col("__p.value").isNull(), F.lit("null_content"))
    )
    return parsed.select(
        *requests.columns,
        reason.alias("reason"),
        F.col("__p.key").alias("key"),
        F.col("__p.value").alias("value"),
    )


def routed_requests(classified: DataFrame, schema_id: int = 1) -> DataFrame:
    """Where each request to a publish endpoint goes, with the message or envelope to append there.

    ``destination`` is ``messages``, ``envelopes`` or ``rejects``; the latter
    have no key and value, but a ``reason`` and the ``body`` as sent.  ``frame``
    holds the encoded envelope, with the arrival time and a random id that
    differs on every evaluation: write the rows once and read them from there.
    """
    accepted, enveloped = F.col("reason").isNull(), F.col("endpoint") == ENVELOPE_ENDPOINT
    destination = F.when(~accepted, "rejects").when(enveloped, "envelopes").otherwise("messages")
    known = classified.where(F.col("endpoint").isin(PLAIN_ENDPOINT, ENVELOPE_ENDPOINT)).withColumn("destination", destination)
    frame = envelope_frame(F.expr("uuid()"), F.col("value"), F.unix_millis("received_at"), schema_id)
    fields = [F.when(accepted, F.col(c)).alias(c) for c in ("key", "value")]
    framed = F.when(F.col("destination") == "envelopes", frame).alias("frame")
    rejected = F.when(~accepted, F.col("body")).alias("body")
    return known.select("request_id", "received_at", "endpoint", "destination", *fields, framed, "reason", rejected)


def accepted_messages(classified: DataFrame, endpoint: str = PLAIN_ENDPOINT) -> DataFrame:
    """Accepted requests of ``endpoint`` as messages."""
    return classified.where(F.col("reason").isNull() & (F.col("endpoint") == endpoint)).select(
        "request_id", "received_at", "key", "value"
    )


def rejected_requests(classified: DataFrame) -> DataFrame:
    """Rejected requests with their reason and the body as sent."""
    return classified.where(F.col("reason").isNotNull()).select("request_id", "endpoint", "reason", "body")
