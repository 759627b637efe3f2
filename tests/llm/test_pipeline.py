"""The packed sequences can be read from the pipeline's last table."""

import os

import corpus_pipeline
from tallybus.llm.tokens import Encoder


def test_packed_sequences_hold_token_ids(spark):
    texts = {1: "The cat sat on the mat. " * 700, 2: "A short text."}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = corpus_pipeline.packed_sequences(spark, docs, "").orderBy("doc_id", "piece").collect()
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, text in texts.items():
        assert [i for r in found if r["doc_id"] == doc_id for i in r["ids"]] == [*encoder.ids([text])[0], 0]
