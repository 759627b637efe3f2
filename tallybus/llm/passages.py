"""Removing passages that repeat an earlier document, with a count-min prefilter.

The unit is a window of consecutive words.  Grouping every window of a large
corpus exactly would move far more data than the corpus holds, although few
windows repeat.  So a first pass counts in a sketch: every task notes the hashes
it has seen, and the merged sketch can overestimate a count but never
underestimate it.  A second pass groups exactly only the windows that the
sketch estimates to occur more than once.

To keep the sketch small, it counts not each window but its anchor, the run of
half as many words in it with the smallest hash.  Neighbouring windows mostly
share their anchor, and equal windows always have equal ones, so an anchor
occurs at least as often as each of its windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import StructType

from tallybus.llm.words import Words, slices

#: The sketch has this many counters, in blocks; each counts none, one or more, and 16 MB of bits are sent to every task.
COUNTERS = 1 << 27
BLOCK = 1 << 20


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchored_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows, and the position in the sketch of each one's anchor."""
    part = size // 2
    starts, _ = words.windows(size) if len(words.codes) >= size else (np.zeros(0, np.int64), None)
    if not len(starts):
        return starts, np.zeros(0, np.int64)
    at = np.arange(len(words.codes) - part + 1)
    least = lowest(words.runs(at, at + part), size - part + 1)
    return starts, (least[starts] % np.uint64(COUNTERS)).astype(np.int64)


def repeated_anchors(docs: DataFrame, size: int) -> dict[int, bytes]:
    """The merged sketch: per block of counters, a bit for each that has counted more than one."""

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=8 << 20):
            starts, anchors = anchored_windows(Words(batch.column("text")), size)
            # Neighbours with one anchor are one occurrence; a gap between texts separates occurrences.
            new = np.r_[True, (np.diff(anchors) != 0) | (np.diff(starts) != 1)][: len(anchors)]
            counters, times = np.unique(anchors[new], return_counts=True)
            blocks = counters // BLOCK
            edges = np.searchsorted(blocks, np.arange(COUNTERS // BLOCK + 1))
            packed = ((counters % BLOCK) * 2 + (times > 1)).astype("<u4")
            used = np.flatnonzero(np.diff(edges))
            rows = [packed[edges[b] : edges[b + 1]].tobytes() for b in used]
            yield pa.RecordBatch.from_pydict({"block": pa.array(used, pa.int32()), "seen": pa.array(rows, pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        more: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, seen in zip(batch.column("block").to_pylist(), batch.column("seen").to_pylist()):
                counters, several = np.divmod(np.frombuffer(seen, "<u4"), 2)
                if block not in once:
                    once[block], more[block] = np.zeros(BLOCK, bool), np.zeros(BLOCK, bool)
                more[block][counters] |= once[block][counters] | several.astype(bool)
                once[block][counters] = True
        for block, bits in more.items():
            if bits.any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "bits": [np.packbits(bits).tobytes()]})

    noted = docs.select("doc_id", "text").mapInArrow(note, "block int, seen binary")
    merged = noted.repartition("block").mapInArrow(merge, "block int, bits binary")
    return {r["block"]: bytes(r["bits"]) for r in merged.collect()}


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``start`` and ``n``: ``n`` windows from the word ``start`` on, each also found in a smaller ``doc_id``.

    Copies of a window within one run of texts are settled there, and only the
    first goes on, so a passage found in very many documents stays light.
    """
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, size))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = np.zeros(COUNTERS // 8, np.uint8)
        for block, bits in sketch.value.items():
            repeated[block * BLOCK // 8 : (block + 1) * BLOCK // 8] = np.frombuffer(bits, np.uint8)
        for batch in slices(batches):
            words = Words(batch.column("text"))
            starts, anchors = anchored_windows(words, size)
            starts = starts[(repeated[anchors >> 3] >> (7 - (anchors & 7)).astype(np.uint8)) & 1 == 1]
            hashed = words.runs(starts, starts + size).view(np.int64)
            row = words.rows()[starts]
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            code, known = pd.factorize(hashed)
            rank = np.unique(ids, return_inverse=True)[1][row]
            first = np.full(len(known), len(ids))
            np.minimum.at(first, code, rank)
            settled = rank > first[code]
            # Settled neighbours travel as one row, with a hash that nothing else has to meet.
            joined = np.r_[False, settled[1:] & settled[:-1] & (np.diff(starts) == 1)][: len(starts)]
            heads = np.flatnonzero(~joined)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(row[heads])),
                    "start": pa.array((starts - words.bounds[row])[heads], pa.int32()),
                    "n": pa.array(np.diff(np.r_[heads, len(starts)]), pa.int32()),
                    "hash": pa.array(np.where(settled, hashed + starts, hashed)[heads]),
                    "settled": pa.array(settled[heads]),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start int, n int, hash long, settled boolean"
    found = docs.select("doc_id", "text").mapInArrow(candidates, schema)
    smallest = F.min("doc_id").over(Window.partitionBy("hash", "settled"))
    return found.withColumn("smallest", smallest).where("settled OR doc_id > smallest").select("doc_id", "start", "n")


def without(text: str, removed: np.ndarray) -> str:
    """The text without the marked words and the white space after each."""
    spans = [m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)] + [len(text)]
    edges = np.flatnonzero(np.diff(np.r_[True, removed, True]))
    return text[: spans[0]] + "".join(text[spans[a] : spans[b]] for a, b in edges.reshape(-1, 2))


def remove_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove each word of ``text`` that lies in a window of ``size`` words also found in a smaller ``doc_id``.

    Windows are judged on the input, not on what is left.  Rows with equal
    ``doc_id`` don't remove each other's words.  Windows are compared by 64-bit
    hashes.

    Returns all columns of ``docs`` with the shortened ``text`` (line breaks
    between kept words stay), and ``n_words`` and ``n_removed``, which replace
    columns of these names.  A null text stays null and has no words.
    """
    found = repeated_windows(docs, size)
    spans = found.groupBy("doc_id").agg(F.collect_list("start").alias("_starts"), F.collect_list("n").alias("_sizes"))
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    joined = docs.select(*kept).join(spans.withColumnRenamed("doc_id", "_doc"), F.col("doc_id") == F.col("_doc"), "left").drop("_doc")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            starts, sizes = batch.column("_starts"), batch.column("_sizes")
            row = pc.list_parent_indices(starts).to_numpy()
            low = words.bounds[row] + starts.flatten().to_numpy()
            high = low + sizes.flatten().to_numpy() + size - 1
            n = len(words.codes)
            steps = np.bincount(low, minlength=n + 1) - np.bincount(high, minlength=n + 1)
            removed = np.cumsum(steps[:n]) > 0
            n_removed = words.sums(removed.astype(np.int64))
            texts = batch.column("text").to_pylist()
            for k in np.flatnonzero(n_removed):
                texts[k] = without(texts[k], removed[words.bounds[k] : words.bounds[k + 1]])
            columns = {c: batch.column(c) for c in kept} | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_pydict(columns | {"n_words": pa.array(words.counts), "n_removed": pa.array(n_removed)})

    schema = StructType([docs.schema[c] for c in kept]).add("n_words", "long").add("n_removed", "long")
    return joined.mapInArrow(shorten, schema)
