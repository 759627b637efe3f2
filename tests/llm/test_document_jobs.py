"""Every document operator on odd rows and on an empty table."""

import os

from pyspark.sql import functions as F

from tallybus.llm import language, neardup, packing, passages, quality, scoring, tokens, vectors
from tallybus.llm.extraction import extract_main_text

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_odd_documents(odd_documents):
    docs = odd_documents
    judged = by_id(quality.quality_rules(docs, quality.fit_references(docs, min_documents=1)))
    assert len(judged) == 10 and judged[4]["base_failed"] and judged[4]["n_words"] == 0
    assert judged[10]["n_repeat_words"] == 9000 and not judged[10]["kept"]

    found = by_id(language.identify_languages(docs, language.fit_language_model(docs, min_documents=1)))
    assert [found[k]["lang_pred"] for k in (1, 4, 5, 6, 7, 9)] == ["en", "und", "und", "und", "de", "und"]

    groups = by_id(neardup.near_duplicates(docs))
    assert [groups[k]["component_id"] for k in range(1, 11)] == [1, 1, 1, 4, 5, 6, 7, 7, 9, 10]

    rest = by_id(passages.remove_repeated_passages(docs))
    assert [rest[k]["n_removed"] for k in range(1, 11)] == [0, 129, 129, 0, 0, 0, 0, 0, 0, 0]
    assert rest[3]["text"] == "new start " and rest[2]["text"] == "" and rest[4]["text"] is None
    assert rest[1]["label"] == 8

    n = by_id(tokens.count_tokens(docs, TOKENIZER, words_apart=True))
    assert n[10]["n_tokens"] == 9000 and n[10]["over_limit"] and n[4]["n_tokens"] == 0

    packed = packing.pack(packing.cut_documents(docs, TOKENIZER)).collect()
    assert sum(r["length"] for r in packed) == sum(r["n_tokens"] for r in n.values()) + 10

    scored = by_id(scoring.score_texts(docs, F.col("doc_id") < 9))
    assert scored[4]["n_tokens"] == 1 and scored[10]["n_known"] == 1 and all(r["score"] < 0 for r in scored.values())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert quality.quality_rules(docs, quality.fit_references(docs)).count() == 0
    assert language.identify_languages(docs, language.fit_language_model(docs)).count() == 0
    assert neardup.near_duplicates(docs).count() == 0
    assert passages.remove_repeated_passages(docs).count() == 0
    assert packing.pack(packing.cut_documents(docs, TOKENIZER)).count() == 0
    assert scoring.score_texts(docs, F.lit(True)).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert extract_main_text(pages).count() == 0
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vectors.nearest_neighbours(empty, empty).count() == 0
