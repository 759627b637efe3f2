"""Language identification by words, with shorter and shorter letter groups for unknown words.

A known word scores by its log frequency in each language.  For an unknown word
the model looks up its groups of five letters, and while it knows none of them,
goes on to groups of four, three, two and one.  The log scores of a text's
words add up, and the language with the greatest sum wins.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybus.llm.sampling import sample_by_language
from tallybus.llm.words import Remembered, Words, once_per_worker, slices

LONGEST = 5


@dataclass(frozen=True)
class LanguageModel:
    """``rows[item]`` is the row of ``scores`` (log frequency per language) of a word or letter group."""

    languages: list[str]
    rows: dict[str, int]
    scores: np.ndarray


def groups(word: str, size: int) -> list[str]:
    """Groups of ``size`` characters of a word marked at both ends, each with its size in front."""
    marked = f" {word} " if size > 1 else word
    return [f"{size}{marked[i : i + size]}" for i in range(len(marked) - size + 1)]


def fit_language_model(
    docs: DataFrame, max_documents: int = 3_000, max_items: int = 150_000, min_documents: int = 5
) -> LanguageModel:
    """Learn from the rows of ``docs`` (``text``, ``lang``) in which neither is null.

    This is a fit on a bounded sample: about ``max_documents`` rows of each
    language, or all it has.  ``max_items`` words and as many letter groups are
    kept, which bounds what is sent to every task: those with the greatest
    share of any language's text.  Languages with fewer than ``min_documents``
    rows in the whole table are left out where others have more.  Without
    usable rows the model knows no language.
    """
    sample, languages = sample_by_language(docs, max_documents, min_documents, or_all=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 20):  # letter groups take far more room than the text
            words = Words(pc.utf8_lower(batch.column("text")))
            vocabulary = words.vocabulary.to_pylist()
            lettered = pc.match_substring_regex(words.vocabulary, r"\p{L}").to_numpy(zero_copy_only=False)
            languages = batch.column("lang").dictionary_encode()
            of_word = languages.indices.to_numpy()[words.rows()]
            for code, language in enumerate(languages.dictionary.to_pylist()):
                times = np.bincount(words.codes[of_word == code], minlength=len(vocabulary)) * lettered
                found: dict[str, int] = {}
                for k in np.flatnonzero(times):
                    word, n = vocabulary[k], int(times[k])
                    found["0" + word] = n
                    for size in range(1, LONGEST + 1):
                        for group in groups(word, size):
                            found[group] = found.get(group, 0) + n
                yield pa.RecordBatch.from_pydict(
                    {"lang": [language] * len(found), "item": list(found), "n": pa.array(found.values(), pa.int64())}
                )

    counts = sample.mapInArrow(count, "lang string, item string, n long").groupBy("lang", "item").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("size", F.substring("item", 1, 1)).persist()
    try:
        totals = {(r["lang"], r["size"]): r["t"] for r in counts.groupBy("lang", "size").agg(F.sum("n").alias("t")).collect()}
        per = [F.coalesce(F.sum(F.when(F.col("lang") == x, F.col("n"))), F.lit(0)).alias(f"n{k}") for k, x in enumerate(languages)]
        text = [max(1, totals.get((x, "0"), 0)) for x in languages]
        share = F.array_max(F.array(F.lit(0.0), *(F.col(f"n{k}") / n for k, n in enumerate(text))))
        items = counts.groupBy("item", "size").agg(F.sum("n").alias("all"), *per).where("all > 1")
        order = Window.partitionBy(F.col("size") == "0").orderBy(share.desc(), "item")
        kept = items.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max_items).toPandas()
    finally:
        counts.unpersist()
    scores = np.full((len(kept), len(languages)), 0.1)
    most = max(totals.values(), default=1)
    for k, language in enumerate(languages):
        total = kept["size"].map({size: t for (x, size), t in totals.items() if x == language}).fillna(0) + 1
        # What a language lacks has the same small share in each, or languages with little text would win.
        scores[:, k] = np.log(kept[f"n{k}"] / total + 0.1 / most)
    return LanguageModel(languages, {item: k for k, item in enumerate(kept["item"])}, scores.astype(np.float32))


def word_scores(model: LanguageModel, words: list[str]) -> np.ndarray:
    """Log scores of lower-cased words, one row each; zeros where not even a single character is known."""
    rows, known = model.rows, []
    sizes = np.zeros(len(words), np.int64)
    for k, word in enumerate(words):
        row = rows.get("0" + word)
        if row is not None:
            known.append(row)
            sizes[k] = 1
            continue
        for size in range(min(LONGEST, len(word) + 2), 0, -1):
            found = [rows[group] for group in groups(word, size) if group in rows]
            if found:
                known += found
                sizes[k] = len(found)
                break
    total = np.vstack([np.zeros(len(model.languages)), np.cumsum(model.scores[known], axis=0, dtype=np.float64)])
    ends = np.cumsum(sizes)
    return (total[ends] - total[ends - sizes]) / np.maximum(1, sizes)[:, None]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every row of ``docs`` from ``text`` alone.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the winner's share (0 to
    1) of the likelihood over all languages.  Without a letter in the text, and
    for a null text, the prediction is ``und`` with score 0; so it is for all
    texts when the model knows no language.  Ties go to the first language in
    alphabetical order.
    """
    predict = predictor(docs, model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, names, scores in predict(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": scores})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")


def keep_recognised(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that have a language with a score above ``least``."""
    predict, text = predictor(docs, model), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, names, scores in predict(batches, text):
            yield batch.filter(pa.array((names != "und") & (scores > least)))

    return docs.mapInArrow(keep, docs.schema)


def predictor(docs: DataFrame, model: LanguageModel) -> Callable:
    """A function for tasks over ``docs``: runs of rows, each with the languages and scores of its texts."""
    # Plain values, as a class could be unpickled only where this package is installed.
    spread = docs.sparkSession.sparkContext.broadcast((model.languages, model.rows, model.scores))
    key = f"languages {uuid.uuid4().hex}"

    def predict(batches: Iterator[pa.RecordBatch], text: int | str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        model = LanguageModel(*spread.value)
        known_words = once_per_worker(key, lambda: Remembered(lambda words: [word_scores(model, words)], most=200_000))
        for batch in slices(batches, text):
            words = Words(pc.utf8_lower(batch.column(text)))
            lettered = pc.match_substring_regex(words.vocabulary, r"\p{L}").to_numpy(zero_copy_only=False)
            each = np.zeros((len(words.vocabulary), max(1, len(model.languages))))
            if model.languages:
                each[lettered] = known_words(words.vocabulary.filter(pa.array(lettered)).to_pylist())[0]
            total = np.column_stack([words.sums(column[words.codes]) for column in each.T])
            best = total.argmax(1)
            share = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
            known = (words.sums(lettered[words.codes].astype(np.int64)) > 0) & bool(model.languages)
            names = np.array([*model.languages, "und"], object)
            yield batch, names[np.where(known, best, len(names) - 1)], np.where(known, share, 0.0)

    return predict
