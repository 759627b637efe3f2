"""Approximate jobs checked against exact answers within their stated error."""

import pytest

from tallybus.plans import approx as A
from tallybus.plans import records as R
from tallybus.plans import words as P


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_approx_distinct_within_two_percent(spark, request, data):
    base = request.getfixturevalue(data)
    exact = P.distinct_word_count(spark, base).collect()[0]["words"]
    est = A.approx_distinct_words(spark, base).collect()[0]["words_estimate"]
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_approx_top_words_bounds(spark, request, data):
    base = request.getfixturevalue(data)
    counts = {r["word"]: r["count"] for r in P.word_counts(spark, base).collect()}
    n = sum(counts.values())
    tol = 0.001 * n
    tenth = sorted(counts.values(), reverse=True)[9]
    got = {r["word"]: r["estimate"] for r in A.approx_top_words(spark, base).collect()}
    assert len(got) == 10
    for w, est in got.items():
        assert abs(est - counts[w]) <= tol
        assert counts[w] >= tenth - tol
    for w, c in counts.items():
        if c > tenth + tol:
            assert w in got


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_approx_lookup_never_under_and_bounded(spark, request, data):
    base = request.getfixturevalue(data)
    exact = {r["probe_id"]: r["count"] for r in P.lookup_word_counts(spark, base).collect()}
    n = P.distinct_word_count(spark, base).collect()[0]["tokens"]
    rows = A.approx_lookup_word_counts(spark, base).collect()
    assert len(rows) == len(exact)
    over = 0
    by_word = {}
    for r in rows:
        assert r["estimate"] >= exact[r["probe_id"]]
        if r["estimate"] - exact[r["probe_id"]] > 0.001 * n:
            over += 1
        by_word.setdefault(r["word"], set()).add(r["estimate"])
    assert over <= 0.01 * len(rows)
    assert all(len(v) == 1 for v in by_word.values())


def test_lag_quantiles_rank_error(spark, sf001):
    from compare import duck

    lags = duck("""SELECT DISTINCT seq, "partition", (epoch_us(appended_at) - epoch_us(created_at)) / 1000.0 AS lag
                   FROM topic_messages""", sf001)
    got = {r["partition"]: r for r in R.approx_append_lag_quantiles(spark, sf001).collect()}
    for part, grp in lags.groupby("partition"):
        vals = sorted(grp["lag"])
        n = len(vals)
        assert got[part]["records"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = vals[max(0, int((q - 0.01) * n) - 1)]
            hi = vals[min(n - 1, int((q + 0.01) * n))]
            assert lo <= got[part][col] <= hi


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = R.sample_messages(spark, sf001)
    b = R.sample_messages(spark, sf001)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    seqs = [r[0] for r in rows_a]
    assert len(seqs) == len(set(seqs))
    total = P.distinct_word_count(spark, sf001).collect()[0]["records"]
    assert abs(len(seqs) - 0.01 * total) <= 4 * (0.01 * 0.99 * total) ** 0.5
