"""Periodic runs against a search that tries every period."""

import random

import numpy as np

from tallybus.llm.periods import collapse_runs, find_runs, lyndon_lengths


def every_run(words, copies=4, least=6):
    found = []
    for p in range(1, len(words) // copies + 1):
        start = 0
        while start + p < len(words):
            end = start + p
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            smaller = any(all(words[k] == words[k + q] for k in range(start, end - q)) for q in range(1, p))
            if end - start >= max(least, copies * p) and not smaller:
                found.append((start, end - start, p))
            start = end - p + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(rng):
    words = []
    for _ in range(rng.randint(1, 4)):
        block = [rng.choice("abc") for _ in range(rng.randint(1, 5))]
        words += block * rng.randint(1, 7) + block[: rng.randint(0, 3)] + rng.choices(["x", "y"], k=rng.randint(0, 2))
    return words


def test_longest_lyndon_words():
    rng = random.Random(3)
    for _ in range(500):
        codes = np.unique([rng.randrange(3) for _ in range(rng.randint(1, 12))], return_inverse=True)[1].tolist()
        ends = range(1, len(codes) + 1)
        lyndon = [[j - i for j in ends if j > i and all(codes[i:j] < codes[k:j] for k in range(i + 1, j))] for i in range(len(codes))]
        assert lyndon_lengths(codes) == [max(x) for x in lyndon]


def test_runs_equal_brute_force():
    rng = random.Random(4)
    for _ in range(1000):
        words = repetitive(rng)
        assert find_runs(np.unique(words, return_inverse=True)[1]) == every_run(words), words


def test_documents_are_collapsed(spark):
    rng = random.Random(5)
    texts = [" ".join(repetitive(rng) + [f"w{k}" for k in range(rng.randint(0, 9))] + repetitive(rng)) for _ in range(300)]
    texts += [None, "", " \n ", "no no  no\nno no no no", "word " * 30_000, texts[0]]
    docs = spark.createDataFrame([(k, 5, t) for k, t in enumerate(texts)], "doc_id long, runs long, text string").repartition(3)
    found = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = every_run(words) if len(words) < 1000 else [(0, 30_000, 1)]
        dropped = {i for start, length, p in runs for i in range(start + p, start + length)}
        assert found[k]["n_words"] == len(words) and [tuple(r) for r in found[k]["runs"]] == runs
        assert (found[k]["text"] or "").split() == [w for i, w in enumerate(words) if i not in dropped]
    assert found[300]["text"] is None and found[303]["text"] == "no "
    assert collapse_runs(docs.limit(0)).count() == 0
