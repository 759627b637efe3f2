"""Jobs over the tables of one folder: each reads a whole table and returns its operator's result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybus.llm import extraction, language, neardup, packing, passages, quality, scoring, segmentation, sharding, tokens, vectors
from tallybus.sources.tables import read_table


def _fold(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents, 0 to 4, that a row belongs to."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Word and line statistics of every document, and whether the quality rules keep it."""
    docs = read_table(spark, tables, "documents")
    return quality.quality_rules(docs, quality.fit_references(docs))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, predicted by a model that never saw the held-out fifth (fold 0)."""
    docs = read_table(spark, tables, "documents")
    model = language.fit_language_model(docs.where(_fold() != 0))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", (_fold() == 0).alias("held_out"), "lang_pred", "score")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """The number of tokens of every document, for a tokenizer that drops white space."""
    docs = read_table(spark, tables, "documents")
    return tokens.count_tokens(docs, tokenizer or _tokenizer(), words_apart=True)


def packed_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens, packed into as few sequences of 2048 as best fit finds."""
    docs = read_table(spark, tables, "documents")
    return packing.pack(packing.cut_documents(docs, tokenizer or _tokenizer()))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles, directly or through others."""
    return neardup.near_duplicates(read_table(spark, tables, "documents"), shingle=4)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts and a digest of every document after removing passages found in earlier ones."""
    kept = passages.remove_repeated_passages(read_table(spark, tables, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    embeddings = read_table(spark, tables, "embeddings")
    return vectors.nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_main_text(read_table(spark, tables, "pages"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The log probability of every document under a language model that never saw the held-out fifth (fold 1)."""
    docs = read_table(spark, tables, "documents")
    found = scoring.score_texts(docs, _fold() != 1)
    return found.select("doc_id", (_fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def sampled_segmentations(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """Three sampled segmentations of every whole document, for training on varied subwords, and the texts they decode to."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    drawn = segmentation.sample_segmentations(read_table(spark, tables, "documents"), ["doc_id"], model)
    return segmentation.decode_segmentations(drawn, model)


def sharded_documents(spark: SparkSession, tables: str, shards: int = 16) -> DataFrame:
    """The shard of every document and its place there, and the shard it would have if there were one more."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    docs = read_table(spark, tables, "documents").select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shard_rows(docs, "doc_id", dict.fromkeys(range(shards), 1))
    grown = sharding.shard_of(F.col("doc_id"), dict.fromkeys(range(shards + 1), 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))
