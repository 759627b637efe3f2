"""Token rules on hand-written texts, including the awkward ones."""

import pytest
from pyspark.sql import functions as F

from tallybus.functions.text import has_empty_word, with_tokens

CASES = [
    ("Two Ferries left at Dawn", ["two", "ferries", "left", "at", "dawn"]),
    ("Hello, hello!", ["hello", "hello"]),
    (" lead", ["", "lead"]),
    ("...a...b...", ["", "a", "b"]),
    ("", [""]),
    ("?!", []),
    ("don't", ["don", "t"]),
    ("snake_case x-1 3.14", ["snake_case", "x", "1", "3", "14"]),
    ("a\tb\nc\n", ["a", "b", "c"]),
    ("Café naïve", ["caf", "na", "ve"]),
    ("Été", ["", "t"]),
    ("日本語", []),
    ("a😀b", ["a", "b"]),
    ("İx", ["i", "x"]),
    ("\x03colour", ["", "colour"]),
    ("  ", []),
    ("x", ["x"]),
    (None, None),
]


@pytest.fixture(scope="module")
def tokens(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, value string")
    rows = with_tokens(df).select("i", "tokens", has_empty_word(F.col("value")).alias("empty")).collect()
    return {r["i"]: (r["tokens"], r["empty"]) for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_token_rules(tokens, i):
    text, expected = CASES[i]
    got, empty = tokens[i]
    assert got == expected, text
    if text is not None:
        assert bool(empty) == ("" in expected)
