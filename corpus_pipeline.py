"""Documents to training sequences: filter, deduplicate and pack, each stage written before the next one reads it.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/out/sequences")

A stage takes the session, the documents its predecessor kept, and the folder
of tables, and returns the documents it keeps, with their columns.  The last
one returns where every piece of every document lies in the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybus.llm import language, neardup, packing, passages, quality
from tallybus.session import new_run_dir
from tallybus.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs, quality.fit_references(docs))


def language_identification(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a recognisable language: no letter, or no language likelier than all others together."""
    return language.keep_recognised(docs, language.fit_language_model(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return docs.join(neardup.near_duplicates(docs).where("kept").select("doc_id").distinct(), "doc_id", "left_semi")


def repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; documents that are nothing else go."""
    kept = passages.remove_repeated_passages(docs).where("n_words > n_removed")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the tokens of all documents, with their ids, into sequences of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.cut_documents(docs, tokenizer, with_ids=True))


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_identification),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; each result is a Parquet table in the working folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
