"""Word vectors, message clusters, and publishing to a topic folder."""

import pytest

from compare import assert_same, duck
from tallybus.plans import learning as L
from tallybus.plans import records as R
from tallybus.plans import words as W


def test_word_vectors_cover_frequent_words(spark, sf001):
    vectors = L.word_vectors(spark, sf001, min_count=5).collect()
    counts = {r["word"]: r["count"] for r in W.word_counts(spark, sf001).collect()}
    assert {r["word"] for r in vectors} == {w for w, c in counts.items() if c >= 5}
    assert {len(r["vector"]) for r in vectors} == {50}


def test_message_clusters_assign_every_record_once(spark, sf001):
    from pyspark.ml.stat import Summarizer

    from tallybus.operators import learning
    from tallybus.plans.common import topic_records

    records = topic_records(spark, sf001, "value")
    assigned, model = learning.message_clusters(records, k=8)
    rows = assigned.collect()
    assert len(rows) == records.count() == len({r["seq"] for r in rows})
    assert {r["cluster"] for r in rows} <= set(range(8))
    again, _ = learning.message_clusters(records, k=8)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in rows)
    assert len({r["cluster"] for r in rows}) == 8
    # Eight centres never fit worse than the single centre (the mean).
    feats = model.summary.predictions.select("features")
    stats = feats.select(Summarizer.metrics("mean", "normL2", "count").summary(feats.features).alias("s")).collect()[0]["s"]
    total = sum(v * v for v in stats["normL2"]) - stats["count"] * sum(m * m for m in stats["mean"])
    assert model.summary.trainingCost < total


def test_message_clusters_recover_topics(spark):
    import random

    from tallybus.operators import learning

    # Messages made up for the test: three topics with disjoint vocabularies.
    topics = [["spark", "shuffle", "stage", "task", "executor"], ["coffee", "milk", "sugar", "cup", "bean"],
              ["goal", "match", "team", "score", "referee"]]
    rng = random.Random(3)
    rows = []
    for seq in range(300):
        words = topics[seq % 3]
        rows.append((seq, " ".join(rng.choice(words) for _ in range(8)).capitalize() + "!"))
    df = spark.createDataFrame(rows, "seq bigint, value string")
    assigned, _ = learning.message_clusters(df, k=3, seed=11)
    by_topic = {}
    for r in assigned.collect():
        by_topic.setdefault(r["seq"] % 3, set()).add(r["cluster"])
    assert all(len(c) == 1 for c in by_topic.values())
    assert len(set().union(*by_topic.values())) == 3


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_publish_roundtrip_is_exact(spark, request, data, scratch):
    base = request.getfixturevalue(data)
    got = R.publish_roundtrip(spark, base, scratch)
    assert_same(got, duck(R.PUBLISH_ROUNDTRIP_SQL, base))
    again = R.publish_roundtrip(spark, base, scratch)
    assert again.count() == got.count()


def test_publish_refuses_stream_owned_folder(spark, scratch):
    from tallybus.sources.topics import publish

    df = spark.createDataFrame([(1, "k", "v")], "seq bigint, key string, value string")
    df.write.parquet(f"{scratch}/src")
    stream = spark.readStream.schema(df.schema).parquet(f"{scratch}/src")
    q = (stream.writeStream.format("parquet").option("path", f"{scratch}/owned")
         .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    with pytest.raises(ValueError):
        publish(df, f"{scratch}/owned")


def test_clustering_reads_its_records_once(spark):
    from tallybus.operators import learning

    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    records = spark.range(40).selectExpr("id AS seq", "concat('word', id % 4, ' other', id % 3) AS value")
    assigned, _ = learning.message_clusters(records.mapInArrow(count, records.schema), k=2)
    assert assigned.count() == 40 == read.value
