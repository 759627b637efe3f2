"""Packing documents into training sequences of one length, by best-fit decreasing.

Best-fit decreasing takes the longest piece first and puts it into the fullest
sequence that still has room.  Pieces of one length are interchangeable, so
the plan needs only how many there are of each length: at most one number per
possible length, however many documents there are.  A segment tree over the
remaining capacities finds the fullest fitting sequence.  Spark then numbers
the pieces of each length, and each looks up its place in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybus.llm.tokens import folded, share_file, vocabulary_encoder
from tallybus.llm.words import Words, slices
from tallybus.session import work_dir


class Capacities:
    """Which remaining capacities some open sequence has; a segment tree over 0 to ``most``."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.used = bytearray(2 * self.leaves)

    def put(self, capacity: int, used: bool) -> None:
        node = capacity + self.leaves
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, size: int) -> int | None:
        """The smallest capacity in use that is at least ``size``."""
        node = size + self.leaves
        if self.used[node]:
            return size
        while node > 1:
            if node % 2 == 0 and self.used[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.used[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


@dataclass(frozen=True)
class Plan:
    """Runs of equal pieces: from ``rank`` on, ``each`` to a sequence, starting at ``sequence`` and ``offset`` there."""

    size: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray

    def place(self, sizes: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given the number of each among those of its size."""
        step = int(max(self.rank.max(initial=0), ranks.max(initial=0))) + 1
        run = np.searchsorted(self.size * step + self.rank, sizes * step + ranks, "right") - 1
        later, within = np.divmod(ranks - self.rank[run], self.each[run])
        return self.sequence[run] + later, self.offset[run] + within * sizes


def plan_sequences(pieces: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing for ``pieces`` (number of pieces by size, 1 to ``capacity``)."""
    tree = Capacities(capacity)
    waiting: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # runs of sequences by remaining capacity
    runs: list[tuple[int, int, int, int, int]] = []
    opened = 0

    def put(room: int, first: int, number: int) -> None:
        if number:
            waiting[room].append((first, number))
            tree.put(room, True)

    for size in sorted(pieces, reverse=True):
        rank, left = 0, pieces[size]
        while left:
            room = tree.tightest(size)
            if room is None:
                room, needed = capacity, -(-left // (capacity // size))
                put(room, opened, needed)
                opened += needed
            first, number = waiting[room].pop()
            tree.put(room, bool(waiting[room]))
            # The sequence just used has become the fullest with room, so it takes all that fits.
            for each, sequences in ((room // size, min(number, left // (room // size))), (left % (room // size), 1)):
                if each and sequences and number and left >= each * sequences:
                    runs.append((size, rank, first, each, capacity - room))
                    put(room - each * size, first, sequences)
                    first, number = first + sequences, number - sequences
                    rank, left = rank + each * sequences, left - each * sequences
                if left >= room // size:
                    break
            put(room, first, number)
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return Plan(*columns)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, with_ids: bool = False) -> DataFrame:
    """Encode ``text`` and cut only what is longer than ``capacity`` tokens.

    The tokenizer file must be one that ``VocabularyEncoder`` can serve.  Each document ends with the token ``end``; a
    null or empty text is that token alone.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers) and, with ``with_ids``, the ``ids`` themselves.
    """
    name = share_file(docs, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_vocabulary = vocabulary_encoder(name)
        for batch in slices(batches, size=(4 if with_ids else 10) << 20):
            words = Words(folded(batch.column("text")))
            sizes, packed = encode_vocabulary(words.vocabulary)
            flat = np.frombuffer(packed, "<u4")
            size = sizes[words.codes]
            before = np.cumsum(size) - size
            source = np.repeat((np.cumsum(sizes) - sizes)[words.codes] - before, size) + np.arange(size.sum())
            n = words.sums(size)
            ids = np.full(len(source) + len(n), end, "<u4")
            ids[np.arange(len(source)) + np.repeat(np.arange(len(n)), n)] = flat[source]
            n = n + 1
            pieces = -(-n // capacity)
            row = np.repeat(np.arange(len(n)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, n[row] - start)
            low = (np.cumsum(n) - n)[row] + start
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(row)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(low, low + length)], pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(np.r_[low, len(ids)], pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each row of ``pieces`` (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and its ``offset`` there.

    Lengths are from 1 to ``capacity``.  Sequences are filled from offset 0
    without gaps.  Repeated rows are packed each for itself; no rows give no
    sequences.  All other columns are kept.
    """
    spark = pieces.sparkSession
    work_dir(spark)  # makes sure a checkpoint folder is set
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    # Plain arrays, as a class could be unpickled only where this package is installed.
    plan = spark.sparkContext.broadcast(tuple(vars(plan_sequences(counts, capacity)).values()))

    # Number the pieces of each length in shares, so that a frequent length is not one task's work.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    order = Window.partitionBy("length", "_share").orderBy("doc_id", "piece", "ids_crc32")
    numbered = numbered.withColumn("_rank", F.row_number().over(order) - 1)
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = numbered.groupBy("length", "_share").agg(F.count("*").alias("_n"))
    firsts = firsts.select("length", "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = Plan(*plan.value).place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = numbered.join(firsts, ["length", "_share"]).withColumn("_place", place("length", F.col("_rank") + F.col("_first")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
