"""Word tokens of message text.

A message's words are its lower-cased text split at every run of characters
other than ASCII letters, digits and ``_``, with trailing empty pieces dropped.
That is how the classic ``String.split("\\W+")`` behaves:

* a leading separator gives one empty token first (the empty word counts),
* text made only of separators gives no tokens,
* the empty text gives exactly one empty token,
* a null text gives no tokens (null token array).

Lower-casing uses Spark's ``lower``, which applies the full Unicode mapping
without a locale, so ``'İ'`` becomes ``'i'`` followed by U+0307 and only the
``i`` survives as a word character.

Spark's own ``split`` keeps trailing empty pieces, so the tokens are built in
two projections: split once, then trim the one possible trailing empty piece.
Keeping the split in its own projection lets Catalyst evaluate it once per row
(the optimizer will not inline a non-trivial expression that is used several
times), and everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One run of characters that are not ASCII word characters.  Spark regexes are
#: Java regexes, where ``\W`` without the UNICODE_CHARACTER_CLASS flag is exactly
#: ``[^a-zA-Z0-9_]``; the built-in class also matches several times faster than
#: the spelled-out one.
SEPARATOR_RUN = r"\W+"
#: One ASCII word character (Java ``\w`` is ``[a-zA-Z0-9_]``).
WORD_CHAR = r"\w"


def _trim_trailing_empty(parts: Column, text: Column) -> Column:
    last_empty = F.element_at(parts, -1) == F.lit("")
    size = F.size(parts)
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == F.lit(""), F.array(F.lit("")))
        # Text that is one separator run splits into exactly two empty pieces.
        .when(last_empty & (size == 2) & (F.element_at(parts, 1) == F.lit("")), F.array().cast("array<string>"))
        .when(last_empty, F.slice(parts, 1, size - 1))
        .otherwise(parts)
    )


def with_tokens(df: DataFrame, text_col: str = "value", tokens_col: str = "tokens") -> DataFrame:
    """Add ``tokens_col`` (array<string>) holding the words of ``text_col``."""
    parts = f"__parts_{tokens_col}"
    return (
        df.withColumn(parts, F.split(F.lower(F.col(text_col)), SEPARATOR_RUN, -1))
        .withColumn(tokens_col, _trim_trailing_empty(F.col(parts), F.col(text_col)))
        .drop(parts)
    )


def has_empty_word(text: Column) -> Column:
    """True when the tokens of ``text`` include the empty word.

    That is the empty text, or lower-cased text that starts with a separator
    and still holds at least one word character.
    """
    low = F.lower(text)
    return (text == F.lit("")) | (
        low.rlike(r"^\W") & low.rlike(WORD_CHAR)
    )
