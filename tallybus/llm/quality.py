"""Quality rules: word and line statistics, and distance from what each language usually looks like.

The rules compare two histograms of a document with the references of every
known language: characters by class, and the language's most common words.
The measure is the Jensen-Shannon distance (0 for equal histograms, 1 for
disjoint ones).  A document is as far away as its nearest language.  Short
documents have noisy histograms, so each comparison has a minimum length
below which it gives no verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybus.llm.words import Words, covered, slices

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

#: Lower case, upper case, digits, symbols, other ASCII, beyond ASCII.
CLASSES = 6


@dataclass(frozen=True)
class Limits:
    """Greatest distances of a kept document, and how long it must be for each to count.

    A histogram of n items strays from its source by about 1/sqrt(n), so the
    ``noise`` terms, divided by that root, are added to the distances.
    """

    class_distance: float = 0.2
    class_noise: float = 2.0
    class_min_chars: int = 200
    word_distance: float = 0.22
    word_noise: float = 2.2
    word_min_words: int = 50


@dataclass(frozen=True)
class References:
    """Per language (rows): shares of the character classes, and of each common word plus all other words."""

    languages: list[str]
    classes: np.ndarray
    vocabulary: list[str]
    words: np.ndarray


def _class_of_byte() -> np.ndarray:
    table = np.full(256, 4)
    table[ord("a") : ord("z") + 1] = 0
    table[ord("A") : ord("Z") + 1] = 1
    table[ord("0") : ord("9") + 1] = 2
    table[[ord(c) for c in SYMBOLS]] = 3
    table[0xC0:] = 5  # the first byte of a longer character
    table[0x80:0xC0] = CLASSES  # its other bytes count nothing
    return table


def characters(vocabulary: pa.Array) -> np.ndarray:
    """Characters of each class in each word."""
    joined = pc.binary_length(vocabulary).to_numpy().astype(np.int64)
    ends = np.cumsum(joined)
    data = np.frombuffer("".join(vocabulary.to_pylist()).encode(), np.uint8)
    kinds = _class_of_byte()[data]
    found = np.zeros((len(vocabulary), CLASSES), np.int64)
    for kind in range(CLASSES):
        total = np.concatenate([[0], np.cumsum(kinds == kind)])
        found[:, kind] = total[ends] - total[ends - joined]
    return found


def fit_references(docs: DataFrame, common_words: int = 60, min_documents: int = 20) -> References:
    """Learn each language's histograms from the ``text`` and ``lang`` of all labelled rows.

    Languages with fewer than ``min_documents`` rows are left out.  Without any
    language, no document is far away.
    """
    labelled = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = labelled.groupBy("lang").count().where(F.col("count") >= min_documents)
    languages = sorted(r["lang"] for r in sizes.collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            languages = batch.column("lang").dictionary_encode()
            of_word = languages.indices.to_numpy()[words.rows()]
            classes = characters(words.vocabulary)
            for code, language in enumerate(languages.dictionary.to_pylist()):
                times = np.bincount(words.codes[of_word == code], minlength=len(words.vocabulary))
                used = np.flatnonzero(times)
                items = [f"w{w}" for w in words.vocabulary.take(pa.array(used)).to_pylist()]
                items += [f"c{k}" for k in range(CLASSES)]
                number = np.concatenate([times[used], times @ classes])
                yield pa.RecordBatch.from_pydict({"lang": [language] * len(items), "item": items, "n": number})

    known = labelled.where(F.col("lang").isin(languages))
    counts = known.mapInArrow(count, "lang string, item string, n long").groupBy("lang", "item").agg(F.sum("n").alias("n"))
    word = F.col("item").startswith("w")
    order = Window.partitionBy("lang", "word").orderBy(F.desc("n"), "item")
    counts = counts.withColumn("word", word).persist(StorageLevel.DISK_ONLY)
    totals = {(r["lang"], r["word"]): r["n"] for r in counts.groupBy("lang", "word").agg(F.sum("n").alias("n")).collect()}
    rows = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max(CLASSES, common_words)).toPandas()
    rows = rows[~rows["word"] | (rows["place"] <= common_words)]
    counts.unpersist()
    vocabulary = sorted({i[1:] for i in rows["item"] if i[0] == "w"})
    share = {(r.lang, r.item): r.n / totals[r.lang, r.word] for r in rows.itertuples()}
    words = np.array([[share.get((x, f"w{w}"), 0.0) for w in vocabulary] for x in languages]).reshape(len(languages), len(vocabulary))
    amount = {(r.lang, r.item): r.n for r in rows.itertuples()}
    classes = np.array([[amount.get((x, f"c{k}"), 0) for k in range(CLASSES)] for x in languages], float).reshape(-1, CLASSES)
    return References(
        languages,
        classes / np.maximum(1, classes.sum(1, keepdims=True)),
        vocabulary,
        np.hstack([words, 1 - words.sum(1, keepdims=True)]),
    )


def distance(found: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) between each row of ``found`` counts and one reference histogram."""
    p = found / np.maximum(1, found.sum(1, keepdims=True))
    q = np.broadcast_to(reference, p.shape)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.clip(terms.sum(1) / 2, 0, 1))


def nearest(found: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Each row's distance from the nearest reference; 0 without references."""
    if not len(references):
        return np.zeros(len(found))
    return np.min([distance(found, r) for r in references], axis=0)


def measure(texts: pa.Array, references: References, limits: Limits) -> dict[str, np.ndarray]:
    """The statistics and verdicts of a run of texts, one array per column of ``quality_rules``."""
    words = Words(texts)
    n, rows = words.counts, words.rows()
    classes = characters(words.vocabulary)
    by_class = np.column_stack([words.sums(classes[words.codes, k]) for k in range(CLASSES)])

    starts, hashed = words.windows(8)
    with np.errstate(over="ignore"):
        hashed = hashed + rows[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    again = starts[pd.Series(hashed).duplicated(keep=False).to_numpy()]
    repeated = words.sums(covered(again, 8, len(words.codes)).astype(np.int64))

    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    coded = lines.flatten().dictionary_encode()
    worded = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    line, row = coded.indices.to_numpy(), np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy())
    row, line = row[worded[line]], line[worded[line]].astype(np.int64)
    twice = pd.Series(row * max(1, len(worded)) + line).duplicated().to_numpy()
    duplicates = np.bincount(row[twice], minlength=len(texts))

    place = pc.index_in(words.vocabulary, pa.array(references.vocabulary, pa.string()))
    place = pc.fill_null(place, len(references.vocabulary)).to_numpy()
    width = len(references.vocabulary) + 1
    common = np.bincount(rows * width + place[words.codes], minlength=len(texts) * width).reshape(-1, width)

    characters_found = by_class.sum(1)
    class_distance, word_distance = nearest(by_class, references.classes), nearest(common, references.words)
    failed = (n < 20) | (100 * repeated > 30 * n)
    class_limit = limits.class_distance + limits.class_noise / np.sqrt(np.maximum(1, characters_found))
    word_limit = limits.word_distance + limits.word_noise / np.sqrt(np.maximum(1, n))
    odd_classes = (characters_found >= limits.class_min_chars) & (class_distance > class_limit)
    odd_words = (n >= limits.word_min_words) & (word_distance > word_limit)
    return {
        "n_words": n,
        "word_chars": characters_found,
        "n_symbols": by_class[:, 3],
        "n_dup_lines": duplicates,
        "n_repeat_words": repeated,
        "base_failed": failed,
        "kept": ~(failed | odd_classes | odd_words),
        "class_distance": class_distance,
        "word_distance": word_distance,
    }


COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, class_distance double, word_distance double"
)


def quality_rules(docs: DataFrame, references: References, limits: Limits = Limits()) -> DataFrame:
    """Judge every row of ``docs`` by ``doc_id`` and ``text``; other columns are not read.

    Returns ``doc_id`` and:

    * ``n_words``, ``word_chars`` (characters in words), ``n_symbols``;
    * ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words in an 8-word window that the text holds at least twice;
    * ``base_failed``: under 20 words, or over 30% of the words in repeated windows;
    * ``class_distance``, ``word_distance``: distance from the nearest language;
    * ``kept``: not failed, and near enough to a language wherever the text is long enough to tell.

    A null or empty text has zeros and fails.  Repeated rows are judged one by one.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = measure(batch.column("text"), references, limits)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **{k: pa.array(v) for k, v in found.items()}})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, {COLUMNS}")


def keep_good(docs: DataFrame, references: References, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``quality_rules`` keeps."""
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield batch.filter(pa.array(measure(batch.column(text), references, limits)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
