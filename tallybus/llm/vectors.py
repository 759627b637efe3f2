"""Approximate nearest neighbours: inverted lists, scanned a few dimensions at a time.

Every vector belongs to the list of its nearest centre, and a query looks only
into the lists of the centres nearest to it.  There the vectors are rotated at
random, so that any few of their dimensions are a fair sample of the whole.
Blocks of dimensions are added up one after the other, and a candidate is given
up as soon as its partial distance shows, by a hypothesis test, that it is
unlikely to come among the nearest.  Distances of what remains are then
computed exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a list that one task scans at a time, and queries it scans them for.
BLOCK = 4096
#: Dimensions added between two tests, and the strictness of the test (greater gives up fewer candidates).
STEP = 16
STRICT = 2.1


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that take part: finite, not zero, and of the most common length."""
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    )
    lengths = good.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return good.where(F.size("embedding") == (lengths["length"] if lengths else 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def fit_centres(vectors: DataFrame, rows: int, max_sample: int = 10_000) -> np.ndarray:
    """Centres by k-means on a bounded sample of about ``max_sample`` vectors; their number grows with the root of ``rows``."""
    part = int(min(1.0, max_sample / max(1, rows)) * 1_000_000)
    sample = matrix(vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < part).select("embedding").toArrow()["embedding"])
    sample = np.unique(sample, axis=0)
    number = max(1, min(len(sample), int(rows**0.5 / 2)))
    centres = sample[np.random.default_rng(7).permutation(len(sample))[:number]]
    for _ in range(8):
        nearest = distances(sample, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        n = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(n > 0, sums / np.maximum(1, n), centres)
    return centres


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices."""
    return (left**2).sum(1)[:, None] - 2 * left @ right.T + (right**2).sum(1)


def with_lists(batches: Iterator[pa.RecordBatch], centres: np.ndarray, lists: int) -> Iterator[pa.RecordBatch]:
    """Every row once for each of the ``lists`` centres nearest to its ``embedding``, in batches of about ``BLOCK`` rows."""
    step = max(1, BLOCK // lists)
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            near = np.argsort(distances(matrix(part.column("embedding")), centres), axis=1)[:, :lists]
            row = pa.array(np.repeat(np.arange(len(near)), near.shape[1]))
            columns = {c: part.column(c).take(row) for c in part.schema.names}
            yield pa.RecordBatch.from_pydict(columns | {"list": pa.array(near.ravel(), pa.int32())})


def scan(query: np.ndarray, columns: np.ndarray, k: int) -> np.ndarray:
    """Positions in ``columns`` (rotated vectors, one row per dimension) that may be among the ``k`` nearest."""
    dimensions, n = columns.shape
    start = min(n, 4 * k)
    exact = ((columns[:, :start] - query[:, None]) ** 2).sum(0)
    limit = np.partition(exact, min(k, start) - 1)[min(k, start) - 1]
    alive = np.arange(start, n)
    partial = np.zeros(len(alive))
    for low in range(0, dimensions, STEP):
        high = min(dimensions, low + STEP)
        partial = partial + ((columns[low:high, alive] - query[low:high, None]) ** 2).sum(0)
        strict = (1 + STRICT / high**0.5) ** 2 if high < dimensions else 1 + 1e-9
        stay = partial * (dimensions / high) <= limit * strict
        alive, partial = alive[stay], partial[stay]
    return np.r_[np.arange(start), alive]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, probes: float = 0.65) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, apart from the query's own ``vec_id``.

    Both have ``vec_id`` and ``embedding``.  ``probes`` is the share of the
    lists that a query looks into, 8 lists at least.  Vectors that are null,
    zero, of another length or not finite take no part.  Equal vectors are
    searched once: of each only the ``k + 1`` smallest ids can be in a result.

    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id),
    ``vec_id`` and ``score``, the Euclidean distance.
    """
    spark = vectors.sparkSession
    vectors = usable(vectors)
    queries = usable(queries)
    rows = vectors.count()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    result = f"query long, vec_id {kind}, score double"
    if not rows:
        return queries.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    centres = fit_centres(vectors, rows)
    dimensions = centres.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(11).normal(size=(dimensions, dimensions)))[0]
    shared = spark.sparkContext.broadcast((centres, rotation))
    number = min(len(centres), max(8, int(probes * len(centres))))

    def listed(batches: Iterator[pa.RecordBatch], lists: int) -> Iterator[pa.RecordBatch]:
        return with_lists(batches, shared.value[0], lists)

    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    candidates = vectors.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")
    candidates = candidates.mapInArrow(lambda x: listed(x, 1), f"vec_id {kind}, embedding array<double>, list int")
    asked = queries.groupBy("embedding").agg(F.min(F.xxhash64("vec_id")).alias("query"))
    probing = asked.mapInArrow(lambda x: listed(x, number), "embedding array<double>, query long, list int")

    # Long lists are cut into blocks of vectors, and each block meets the list's queries in blocks.
    candidate_blocks = candidates.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    query_blocks = probing.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    blocks = candidate_blocks.join(query_blocks, "list")
    block, part = F.pmod(F.xxhash64("vec_id"), F.col("blocks")), F.pmod(F.col("query"), F.col("parts"))
    left = candidates.join(blocks, "list").withColumn("block", block.cast("int"))
    left = left.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    right = probing.join(blocks, "list").withColumn("part", part.cast("int"))
    right = right.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def search(found: pa.Table, asking: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query": [], "vec_id": [], "score": []}
        if found.num_rows and asking.num_rows:
            originals, ids = matrix(found["embedding"]), found["vec_id"].to_numpy()
            rotation = shared.value[1]
            columns = np.ascontiguousarray((originals @ rotation).T)
            for query, vector in zip(asking["query"].to_pylist(), matrix(asking["embedding"])):
                near = scan(vector @ rotation, columns, k + 1)
                exact = np.sqrt(((originals[near] - vector) ** 2).sum(1))
                best = np.lexsort((ids[near], exact))[: k + 1]
                out["query"] += [query] * len(best)
                out["vec_id"] += ids[near][best].tolist()
                out["score"] += exact[best].tolist()
        return pa.table(out, schema=pa.schema([("query", pa.int64()), ("vec_id", found.schema.field("vec_id").type), ("score", pa.float64())]))

    keys = ["list", "block", "part"]
    left, right = left.select(*keys, "vec_id", "embedding"), right.select(*keys, "query", "embedding")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, result)
    nearest = Window.partitionBy("query").orderBy("score", "vec_id")
    found = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1).drop("place")
    own = queries.select(F.col("vec_id").alias("query_id"), "embedding").join(asked, "embedding").select("query_id", "query")
    each = own.join(found, "query").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
