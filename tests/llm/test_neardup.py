"""Near-duplicate groups against a comparison of all pairs."""

import math
import random

import numpy as np
import pytest

from tallybus.llm import neardup
from tallybus.llm.neardup import near_duplicates


@pytest.mark.parametrize("small", [neardup.SMALL, 12])  # the second one makes nodes branch on and be cut into blocks
def test_versions_of_one_text_are_grouped_as_by_all_pairs(spark, small):
    # Texts made up for the test: versions of one text with more and more words replaced, copies, and odd rows.
    rng = random.Random(4)
    base = [f"w{k}" for k in range(120)]
    texts = [" ".join(rng.choice("xyz") if rng.random() < k / 1500 else w for w in base) for k in range(60)]
    texts += [texts[3], texts[3].upper(), "one two", "one two", "", None]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs, small=small).collect()}
    assert found == {k: (len(sets[k]), group[k], group[k] == k) for k in range(len(texts))}


def test_shared_shingles_are_counted_exactly():
    rng = np.random.default_rng(1)
    sets = [set(rng.choice(400, size, replace=False).tolist()) | set(range(1000, 1000 + size % 7)) for size in rng.integers(1, 200, 90)]
    rows = np.repeat(np.arange(90), [len(s) for s in sets])
    shared = neardup.shared_shingles(rows, np.array([x for s in sets for x in s]), 90)
    assert all(shared[a, b] == len(sets[a] & sets[b]) for b in range(90) for a in range(b))


def test_number_of_trees_follows_the_wanted_recall():
    assert neardup.trees_needed(0.8, depth=1, recall=0.99) == math.ceil(math.log(0.01) / math.log(1 - 0.84))
    assert neardup.trees_needed(0.8, depth=8, recall=0.99) < neardup.trees_needed(0.8, depth=8, recall=0.9999)
