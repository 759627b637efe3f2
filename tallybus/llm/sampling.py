"""Bounded samples of labelled texts in which rare languages keep their rows."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps in which a language's share of sampled rows is expressed.
_STEPS = 1 << 40


def sample_by_language(docs: DataFrame, per_language: int, min_documents: int, or_all: bool = False) -> tuple[DataFrame, list[str]]:
    """About ``per_language`` rows (``text``, ``lang``) of each language, or all it has; and the languages in order.

    Rows without a text or language don't count.  Languages with fewer than
    ``min_documents`` rows in all of ``docs`` are left out; with ``or_all``
    only where others have more.  Rows are chosen by a hash of ``doc_id`` and
    ``text``, so any run picks the same ones.
    """
    labelled = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(x for x, n in sizes.items() if n >= min_documents) or (sorted(sizes) if or_all else [])
    if not languages:
        return labelled.select("text", "lang").where(F.lit(False)), []
    limits = chain.from_iterable((F.lit(x), F.lit(min(_STEPS, per_language * _STEPS // sizes[x]))) for x in languages)
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(_STEPS)) < F.create_map(*limits)[F.col("lang")]
    return labelled.where(chosen).select("text", "lang"), languages
