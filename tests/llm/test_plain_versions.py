"""Whole results of document operators against plain Python versions, on rows made up for the tests."""

import random
import re
from collections import Counter

import pytest

from tallybus.llm import neardup, passages, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Random words with passages that many texts share, lines that repeat, copies, and odd texts."""
    rng = random.Random(8)
    words = lambda n: " ".join(rng.choice(["sun", "Moon", "star#", "a|b", "naïve", "x"]) + str(rng.randrange(40)) for _ in range(n))
    shared = [words(n) for n in (49, 50, 51, 90)]
    found = [f"{words(rng.randrange(30))}{rng.choice([' ', chr(10), chr(9) * 2])}{rng.choice(shared)}\n{words(rng.randrange(60))}" for _ in range(60)]
    found += [found[5], found[5].upper(), "same line here\n" * 9, "one two", "", " \n\t ", None, " ", "go " * 300, shared[3] * 3]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(5)


def test_repeated_passages(docs, texts):
    split = {k: WORD.findall(t or "") for k, t in texts.items()}
    first = {}
    for k, words in split.items():
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), k)
    expected = {}
    for k, words in split.items():
        gone = {j for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < k for j in range(i, i + 50)}
        expected[k] = len(words), len(gone), [w for j, w in enumerate(words) if j not in gone]
    assert sum(gone > 0 for _, gone, _ in expected.values()) > 20
    found = passages.remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], WORD.findall(r["text"] or "")) for r in found} == expected


def test_counts_of_the_quality_rules(docs, texts):
    expected = {}
    for k, text in texts.items():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = len({j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)})
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        expected[k] = len(words), sum(map(len, words)), symbols, len(lines) - len({*lines}), repeated, failed
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = quality.quality_rules(docs, quality.fit_references(docs.selectExpr("*", "'en' AS lang"))).collect()
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in found} == expected
    assert not any(r["kept"] and r["base_failed"] for r in found)


def test_near_duplicate_groups(docs, texts):
    sets = {}
    for k, text in texts.items():
        words = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = WORD.findall(words)
        sets[k] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = neardup.near_duplicates(docs, shingle=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}


def test_references_count_every_labelled_text(spark):
    # Made up for the test: one language with more texts than a sample would hold, each word in one text only.
    table = spark.range(6000).selectExpr("id AS doc_id", "concat('w', id, ' the') AS text", "'en' AS lang")
    found = quality.fit_references(table)
    shares = dict(zip(found.vocabulary, found.words[0]))
    assert shares["the"] == 0.5 and {x for w, x in shares.items() if w != "the"} == {1 / 12000}
