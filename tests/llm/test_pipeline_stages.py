"""All stages of the corpus pipeline on odd rows made up for the test."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents_and_columns(spark, scratch):
    common = "the river ran past old mills and quiet farms while we walked to a small town by noon".split()
    prose = [" ".join(random.Random(k).choices(common, k=120)) + "." for k in range(30)]
    rows = [(k, text, "en", f"s{k}", 7) for k, text in enumerate(prose)]
    rows += [(100, prose[0], "en", "copy", 7), (101, None, None, None, None), (102, "", None, "x", 1), (103, "too short", "en", "x", 1)]
    rows += [(104, "again " * 400, "en", "x", 1), (105, "12 34 " * 30, None, "x", 1), (0, None, "en", "same id as a clean one", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, scratch)
        assert after.columns == docs.columns, name
        after.write.parquet(f"{scratch}/{name.replace(' ', '-')}")
        kept = spark.read.parquet(f"{scratch}/{name.replace(' ', '-')}")
    found = kept.orderBy("doc_id").collect()
    assert [r["doc_id"] for r in found] == list(range(30)) and all(r["text"] for r in found)
    packed = corpus_pipeline.run(spark, scratch)
    assert sorted(r["doc_id"] for r in packed.where(F.col("piece") == 0).collect()) == list(range(30))
    assert corpus_pipeline.STAGES[0][1](spark, docs.limit(0), scratch).count() == 0
