"""Language-model scores against a plain count of all pairs."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallybus.llm import scoring


def test_rare_words_have_successors_of_their_own(spark):
    # Texts made up for the test: 3,000 words, each always followed by the same one.
    rng = random.Random(2)
    texts = []
    for _ in range(3000):
        pairs = rng.sample(range(1500), 20)
        texts.append(" ".join(f"a{k} b{k}" for k in pairs))
    texts += [" ".join(f"a{k} b{k}" for k in range(0, 1500, 30)), " ".join(f"a{k} b{k + 1}" for k in range(0, 1500, 30))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r for r in scoring.score_texts(docs, F.col("doc_id") < 3000).collect()}
    usual, unusual = found[3000], found[3001]
    assert len(found) == 3002 and usual["n_known"] == usual["n_tokens"] == unusual["n_known"] == 101
    assert usual["train_tokens"] == 3000 * 41
    assert abs(usual["base_score"] - unusual["base_score"]) < 5
    # After a word, its one successor is all but certain: only the 50 first words and the end cost anything.
    assert usual["score"] > 0.6 * usual["base_score"] and unusual["score"] < usual["score"] - 50


def test_pair_counts_are_those_of_all_training_texts(spark):
    texts = ["a b a b c", "b a", "", None, "c c a b"] * 9
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    blocks = scoring.as_blocks(docs, F.lit(True)).localCheckpoint()
    rows = {r["block"]: r for r in blocks.collect()}
    counts = scoring.count_keys(blocks, 3).toPandas()
    expected = Counter()
    for text in texts:
        words = ["", *(text or "").split(), ""]
        expected.update(zip(words, words[1:]))
    assert counts["n_distinct"].sum() == 4
    names = {int(h): w for w, h in zip("abc", scoring.hashes(pa.array(["a", "b", "c"])))}
    for number, row in rows.items():
        block = scoring.Block(row["sizes"], row["words"], row["codes"], 3)
        table = pa.Table.from_pandas(counts[counts["block"] == number])
        known = [names[int(h)] for h in np.frombuffer(row["words"], "uint64")] + [""]
        pairs = block.answers(table, "total")[1]
        assert all(n == expected[known[a], known[b]] for a, b, n in zip(block.before, block.after, pairs))


def test_weights_follow_the_better_estimate():
    held = pd.DataFrame({"bucket": [3, 3], "own": [0.5, 0.0], "overall": [0.01, 0.01], "n": [90, 10]})
    weights = scoring.learn_weights(held, 0.001)
    assert weights[3][0] > 0.85 and list(weights[9]) == list(weights[3]) and math.isclose(weights.sum(), 65)


def test_large_rows_are_saved_in_small_groups(spark, tmp_path):
    rows = spark.range(40).selectExpr("id", "transform(sequence(1, 250000), x -> xxhash64(x, id)) AS numbers").coalesce(1)
    assert scoring.save(rows, f"{tmp_path}/rows").count() == 40
    (file,) = (tmp_path / "rows").glob("*.parquet")
    found = pq.ParquetFile(file).metadata
    assert max(found.row_group(k).total_byte_size for k in range(found.num_row_groups)) < 2 * scoring.ROW_GROUP_BYTES
