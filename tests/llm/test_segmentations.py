"""Sampled segmentations of whole documents, and the way back to their texts."""

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from tallybus.llm import queries, segmentation, tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_every_document_decodes_to_its_text(spark, tmp_path):
    # Texts made up for the test, one of them long.
    texts = {1: "hello  there", 2: "The cat looks at naïve birds. " * 4000 + "End", 3: "", 4: None}
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.sampled_segmentations(spark, str(tmp_path)).collect()}
    assert {k: r["decoded"] for k, r in found.items()} == {1: [texts[1]] * 3, 2: [texts[2]] * 3, 3: [""], 4: []}
    assert len({tuple(x["ids"]) for x in found[2]["samples"]}) == 3


def test_drawing_one_by_one_follows_the_same_distribution():
    pieces = segmentation.Pieces(tokens.Encoder(MODEL).library, {i: 40_000 - i for i in range(300, 32_000)})
    word = "▁the"
    total = pieces.lattice(word)[1][0]
    one = lambda seed: segmentation.draw_one_by_one([pieces.chances(word)], total, 2, random.Random(seed))
    search = lambda seed: segmentation.sample("the", pieces, 2, random.Random(seed))
    for place in (0, 1):
        drawn, searched = (Counter(tuple(f(seed)[place][0]) for seed in range(4000)) for f in (one, search))
        assert all(abs(drawn[x] - searched[x]) < 200 for x in drawn | searched)
    means = [sum(f(seed)[0][2] for seed in range(4000)) / 4000 for f in (one, search)]
    assert math.isclose(*means, abs_tol=0.03)


def test_words_drawn_together_follow_the_same_distribution():
    pieces = segmentation.Pieces(tokens.Encoder(MODEL).library, {i: 40_000 - i for i in range(300, 32_000)})
    words = [" the", " naïve", "  \U0001f9a9x", "ing.\n"]  # one has a character without a piece
    lattices = segmentation.Lattices(pa.array(words), segmentation.Trie(pieces))
    for code, word in enumerate(words):
        lattice = pieces.lattice(word.replace(" ", segmentation.SPACE))
        assert math.isclose(lattices.onward[lattices.roots[code]], lattice[1][0], abs_tol=1e-9)
        ways, sizes = lattices.draw(np.full(20_000, code), np.arange(20_000, dtype=np.uint64))
        scores = segmentation.sums(lattices.score[ways], sizes) - lattice[1][0]
        for score, times in Counter(np.round(scores, 9).tolist()).most_common(2):
            paths = {tuple(ways[end - n : end]) for end, n, s in zip(np.cumsum(sizes), sizes, scores) if round(float(s), 9) == score}
            assert math.isclose(times / 20_000, len(paths) * math.exp(score), abs_tol=0.02)


def test_pieces_are_counted_as_in_whole_texts(spark):
    texts = ["hello  there", " The cat\nlooks at naïve birds. ", "", None, "the cat the cat"]  # made up for the test
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    whole = tokens.Encoder(MODEL).ids([t for t in texts if t])
    assert segmentation.piece_counts(table, tokens.share_file(table, MODEL)) == Counter(i for ids in whole for i in ids)


def test_lattices_take_little_more_memory_to_make_than_to_keep():
    trie = segmentation.Trie(segmentation.Pieces(tokens.Encoder(MODEL).library, {i: 40_000 - i for i in range(300, 32_000)}))
    words = pa.array([f" {start}{end}{k}" for start in ("counter", "inter", "under") for end in ("standing", "national") for k in range(3000)])
    tracemalloc.start()
    lattices = segmentation.Lattices(words, trie)
    kept, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(lattices.roots) == len(words)
    assert most < 2.1 * kept
