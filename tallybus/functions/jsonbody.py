"""Strict parsing of publish-request bodies into a message's key and value.

A body is accepted when it is exactly one JSON object; around it, only JSON's own
white space may stand (space, tab, line feed and carriage return).  ``key`` and ``value`` come from the fields of those names:
absent or null gives null, a string gives its unescaped text, a number or a
boolean gives its JSON text as written, an object or array rejects the body.
A field given twice keeps its last value.

Spark's JSON readers are lenient on exactly these points (they accept trailing
text, re-render numbers and reject duplicate fields), so bodies are parsed by
Python's standard ``json`` module inside an Arrow-batched pandas function.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybus.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

#: Parse outcomes, in the order a request is checked after its media type.
NOT_JSON, NOT_OBJECT, BAD_FIELD, OK = "not_json", "not_object", "bad_field", "ok"

PARSED_TYPE = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


class _Written(str):
    """A JSON number kept exactly as it was written."""


def _no_constants(name: str):
    raise ValueError(f"{name} is not JSON")


def _text(v):
    if v is None:
        return None
    if v is True:
        return "true"
    if v is False:
        return "false"
    s = str(v)
    try:
        s.encode("utf-8")
    except UnicodeEncodeError:
        # A lone surrogate escape has no UTF-8 form; the JVM writes '?' for it.
        s = s.encode("utf-8", errors="replace").decode("utf-8")
    return s


def parse_body(body: str | None) -> tuple[str, str | None, str | None]:
    """(status, key, value) of one request body."""
    if body is None:
        return NOT_JSON, None, None
    try:
        obj = json.loads(body, parse_int=_Written, parse_float=_Written, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return NOT_JSON, None, None
    if not isinstance(obj, dict):
        return NOT_OBJECT, None, None
    key, value = obj.get("key"), obj.get("value")
    if isinstance(key, (dict, list)) or isinstance(value, (dict, list)):
        return BAD_FIELD, None, None
    return OK, _text(key), _text(value)


def parse_bodies(bodies: pd.Series) -> pd.DataFrame:
    parsed = [parse_body(b) for b in bodies]
    return pd.DataFrame(parsed, columns=["status", "key", "value"], dtype="object")


parse_bodies_udf = F.pandas_udf(parse_bodies, PARSED_TYPE)
