"""Nearest neighbours against a comparison with every vector, on vectors made up for the test."""

import math

import numpy as np
import pyarrow as pa

from tallybus.llm import vectors


def test_odd_vectors_take_no_part_and_ties_go_to_the_smaller_id(spark):
    drawn = np.random.default_rng(3).integers(-2, 3, (150, 4)).astype(float).tolist()  # few values, so many ties and copies
    rows = dict(enumerate([*drawn, None, [0.0] * 4, [math.nan, 1.0, 1.0, 1.0], [math.inf, 1.0, 1.0, 1.0], [None, 1.0, 1.0, 1.0]]))
    table = spark.createDataFrame([*rows.items()], "vec_id long, embedding array<float>").repartition(3)
    usable = {k: v for k, v in rows.items() if k < 150 and any(v)}
    asked = [k for k in rows if k % 10 == 0 or k >= 150]
    expected = {}
    for query in set(asked) & set(usable):
        near = sorted((math.dist(usable[query], v), k) for k, v in usable.items() if k != query)[:10]
        expected |= {(query, rank): (k, round(d, 9)) for rank, (d, k) in enumerate(near, 1)}
    found = vectors.nearest_neighbours(table, table.where(table["vec_id"].isin(asked))).collect()
    assert {(r["query_id"], r["rank"]): (r["vec_id"], round(r["score"], 9)) for r in found} == expected
    assert len(found) == len(expected)


def test_rows_for_many_lists_come_in_small_batches():
    drawn = np.random.default_rng(5).normal(size=(900, 4))
    batch = pa.RecordBatch.from_pydict({"query": np.arange(900), "embedding": drawn.tolist()})
    found = [*vectors.with_lists(iter([batch]), drawn[:300], 200)]
    assert max(part.num_rows for part in found) <= vectors.BLOCK
    pairs = {(q, x) for part in found for q, x in zip(part["query"].to_pylist(), part["list"].to_pylist())}
    assert len(pairs) == sum(part.num_rows for part in found) == 900 * 200
    assert all((q, q) in pairs for q in range(300))
