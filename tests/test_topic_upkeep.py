"""Repartitioning, searching and erasing in the message topic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from tallybus.operators import counts_store, erasure, search
from tallybus.operators import words as W
from tallybus.operators.partitioning import key_hashes
from tallybus.operators.search import search_messages
from tallybus.plans import records as PR
from tallybus.plans import words as PW


def murmur2(data: bytes) -> int:
    """The hash of one key, byte by byte."""
    cut, h = 2**32 - 1, 0x9747B28C ^ len(data)
    while len(data) >= 4:
        k = int.from_bytes(data[:4], "little") * 0x5BD1E995 & cut
        h, data = (h * 0x5BD1E995 ^ (k ^ k >> 24) * 0x5BD1E995) & cut, data[4:]
    if data:
        h = (h ^ int.from_bytes(data, "little")) * 0x5BD1E995 & cut
    h = (h ^ h >> 13) * 0x5BD1E995 & cut
    return (h ^ h >> 15) & 2**31 - 1


def test_key_hashes():
    keys = ["21", "", "a", "abc", "abcd", "u1234567", "é日本", None, "x" * 1001]
    found = key_hashes(pa.array(keys)).to_pylist()
    assert found[0] == 1173551340 and found == [None if k is None else murmur2(k.encode()) for k in keys]
    assert key_hashes(pa.array([], pa.string())).to_pylist() == [] and key_hashes(pa.array([None], pa.string())).to_pylist() == [None]


@pytest.mark.parametrize("partitions", [16, 3])
def test_repartitioned_topic(spark, odd, partitions):
    found = PR.repartition_topic(spark, odd, partitions)
    kept = ["seq", "key", "value", "created_at", "appended_at"]
    assert_same(found.select(*kept), duck(f"SELECT DISTINCT {', '.join(kept)} FROM topic_messages", odd))
    rows = found.select("partition", "offset", "seq", "key").toPandas().sort_values("seq")
    assert all(list(part["offset"]) == list(range(len(part))) for _, part in rows.groupby("partition"))
    keyed = rows.dropna(subset="key")
    assert all(keyed["partition"] == [murmur2(k.encode()) % partitions for k in keyed["key"]]) and rows["partition"].between(0, partitions - 1).all()


def test_search_equals_reference_sql(spark, odd):
    assert_same(PR.find_messages(spark, odd), duck(PW.FIND_MESSAGES_SQL, odd))


def test_search_needs_all_words(spark):
    records = spark.createDataFrame([(k, f"k{k}", f"red {'blue' if k % 3 else 'green'} {k}") for k in range(30)] + [(99, None, None)], "seq long, key string, value string")
    texts = ["Blue RED red", " red,blue ", "green blue", "red never", "", None, "?!", "7 red"]
    searches = spark.createDataFrame([*enumerate(texts)], "probe_id int, word string")
    found = {}
    for r in search_messages(records, searches, k=2).orderBy("probe_id", "rank").collect():
        found.setdefault(r["probe_id"], []).append((r["rank"], r["seq"], r["key"]))
    assert found == {0: [(1, 29, "k29"), (2, 28, "k28")], 1: [(1, 29, "k29"), (2, 28, "k28")], 7: [(1, 7, "k7")]}


def test_old_records_are_searched_only_for_rare_words(spark, monkeypatch):
    texts = {n: " ".join(["all", *["even"] * (n % 2 == 0), *["hundreds"] * (n % 100 == 0), *["early"] * (n < 7)]) for n in range(1000)}
    asked = ["all", "even all", "hundreds", "early", "hundreds even", "early even", "early hundreds", "none"]
    looked_for, whole = [], search._holding_all

    def holding_all(records, wanted):
        looked_for.append({r["words"] for r in wanted.collect()})
        return whole(records, wanted)

    monkeypatch.setattr(search, "_holding_all", holding_all)
    records = spark.createDataFrame([(n, None, text) for n, text in texts.items()], "seq long, key string, value string")
    found = search_messages(records, spark.createDataFrame([*enumerate(asked)], "probe_id int, word string"), k=5).collect()
    newest = {n: sorted((s for s in texts if set(words.split()) <= set(texts[s].split())), reverse=True)[:5] for n, words in enumerate(asked)}
    assert sorted((r["probe_id"], r["rank"], r["seq"]) for r in found) == [(n, k, s) for n in newest for k, s in enumerate(newest[n], 1)]
    assert "all" in looked_for[0] and "all even" in looked_for[0]
    assert looked_for[-1] == {"hundreds", "early", "even hundreds", "early even", "early hundreds", "none"}


def test_erasure_of_deleted_keys(spark, odd, scratch):
    records = PR.topic_records(spark, odd, *PR.TOPIC_COLUMNS)
    store = f"{scratch}/counts"
    counts_store.merge_increment(spark, store, W.word_counts(records), 0)
    for _ in range(2):
        left = erasure.erase_deleted_keys(records, store, f"{scratch}/topic", 1)
        assert_same(counts_store.current(spark, store), duck(PW.ERASED_WORD_COUNTS_SQL, odd))
    assert_same(W.word_counts(left), duck(PW.ERASED_WORD_COUNTS_SQL, odd))
    assert 0 < left.count() < records.count()
    assert erasure.with_erased(left).where("erased").count() == 0
    assert left.where(F.col("key").isNull()).count() == records.where(F.col("key").isNull()).count()
