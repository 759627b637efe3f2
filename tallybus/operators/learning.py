"""Learned views of the message topic: word vectors and message clusters.

Both are Spark ML pipelines over the token arrays of distinct records, so the
passes over the data run as distributed jobs.  Only the fitted model (one
vector per frequent word, or ``k`` cluster centres) lives on the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybus.functions.text import with_tokens
from tallybus.session import work_dir


def _token_arrays(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    tokens = with_tokens(records.select(*keep, "value"))
    return tokens.select(*keep, F.coalesce(F.col("tokens"), F.array().cast("array<string>")).alias("tokens"))


def word_vectors(
    records: DataFrame, vector_size: int = 50, min_count: int = 5, window: int = 5, seed: int = 7, partitions: int | None = None
):
    """Fit skip-gram vectors for every word seen at least ``min_count`` times.

    Returns ``(vectors, model)``: ``vectors`` has ``word`` and ``vector``
    (array<double>); ``model.findSynonyms(word, n)`` answers similarity
    queries over the vocabulary.
    """
    sentences = _token_arrays(records).where(F.size("tokens") > 0)
    parts = partitions or sentences.sparkSession.sparkContext.defaultParallelism
    model = Word2Vec(
        vectorSize=vector_size, minCount=min_count, windowSize=window, seed=seed,
        numPartitions=parts, inputCol="tokens", outputCol="features",
    ).fit(sentences)
    vectors = model.getVectors().select("word", vector_to_array("vector").alias("vector"))
    return vectors, model


def message_clusters(records: DataFrame, k: int = 8, features: int = 1 << 12, max_iter: int = 20, seed: int = 7):
    """Cluster records by word content: hashed TF-IDF, unit length, bisecting k-means.

    Splitting one cluster at a time needs two good centres at once rather than
    ``k``, so clear topics are found from any start.
    Returns ``(assignments, model)`` with one ``seq, cluster`` row per record.
    """
    docs = _token_arrays(records, keep=("seq",))
    work_dir(records.sparkSession)  # makes sure a checkpoint folder is set
    # Weighting, clustering and assigning each read these again.
    tf = HashingTF(numFeatures=features, inputCol="tokens", outputCol="tf").transform(docs).select("seq", "tf").checkpoint()
    idf = IDF(inputCol="tf", outputCol="tfidf").fit(tf)
    unit = Normalizer(inputCol="tfidf", outputCol="features").transform(idf.transform(tf))
    model = BisectingKMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="cluster").fit(unit)
    assigned = model.transform(unit).select("seq", F.col("cluster").cast("int").alias("cluster"))
    return assigned, model
