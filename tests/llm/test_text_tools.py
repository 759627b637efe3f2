"""Token counts, packing plans and sampled segmentations against plain versions of their rules."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from tallybus.llm import packing, segmentation, tokens, words

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]

# Texts made up for the test: no spaces, only spaces, other scripts, mixed.
ODD_TEXTS = ["", "a" * 900, " " * 700, "x  y\n\n z " * 90, "日本語" * 200, "It's here, isn't it? " * 60, "über Straße. " * 70]


def encoder(name):
    return tokens.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", FILES)
def test_spliced_chunks_count_as_the_whole_text(name):
    e = encoder(name)
    for text in ODD_TEXTS:
        for chunk, overlap in ((100, 8), (400, 32)):
            assert tokens.count_in_chunks(text, e.starts, chunk, overlap) == len(e.ids([text])[0])


def best_fit_decreasing(sizes, capacity):
    room = []
    for size in sorted(sizes, reverse=True):
        fitting = [k for k in range(len(room)) if room[k] >= size]
        if fitting:
            room[min(fitting, key=room.__getitem__)] -= size
        else:
            room.append(capacity - size)
    return sorted(room)


def test_plan_equals_best_fit_piece_by_piece():
    for seed in range(80):
        r = random.Random(seed)
        capacity = r.choice([5, 12, 40, 100])
        sizes = [r.randint(1, capacity if r.random() < 0.7 else max(1, capacity // 5)) for _ in range(r.randint(0, 120))]
        counts = Counter(sizes)
        plan = packing.plan_sequences(dict(counts), capacity)
        size = np.array([s for s in counts for _ in range(counts[s])], np.int64)
        rank = np.array([k for s in counts for k in range(counts[s])], np.int64)
        filled = {}
        for s, sequence, offset in zip(size, *plan.place(size, rank)):
            filled.setdefault(sequence, []).append((offset, s))
        for parts in filled.values():
            end = 0
            for offset, s in sorted(parts):
                assert offset == end
                end += s
        assert sorted(capacity - sum(s for _, s in x) for x in filled.values()) == best_fit_decreasing(sizes, capacity)


def test_segmentations_are_distinct_whole_and_fairly_drawn():
    library = encoder("piece_bpe_32k.model").library
    pieces = segmentation.Pieces(library, {i: 40_000 - i for i in range(300, 32_000)})
    for text in ["hello  there", "naïve \U0001f600 café", " xylophone"]:
        drawn = segmentation.sample(text, pieces, 5, random.Random(1))
        assert len({tuple(ids) for ids, _, _ in drawn}) == 5
        assert all(library.decode(ids) == text for ids, _, _ in drawn)
        assert drawn == segmentation.sample(text, pieces, 5, random.Random(1))
    assert segmentation.sample("", pieces, 3, random.Random(1)) == [([], 0.0, 1.0)]
    # The first one drawn follows the paths' probabilities.
    first, chance = Counter(), {}
    for seed in range(4000):
        ids, log_prob, inclusion = segmentation.sample("the", pieces, 1, random.Random(seed))[0]
        assert 0 < inclusion <= 1
        first[tuple(ids)] += 1
        chance[tuple(ids)] = math.exp(log_prob)
    for ids, n in first.most_common(3):
        assert abs(n / 4000 - chance[ids]) < 0.04


def test_a_worker_gives_freed_memory_back():
    def used() -> int:
        with open("/proc/self/statm") as sizes:
            return int(sizes.read().split()[1]) * 4096

    # Blocks too small to be returned one by one, with one left at the end that holds all others in place.
    blocks = [bytes(2000) for _ in range(50_000)]
    last = blocks.pop()
    del blocks
    before = used()
    words.free_unused()
    assert before - used() > 50_000_000 and last
