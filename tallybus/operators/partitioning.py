"""Dealing a topic's records to partitions as producers do, and numbering them there."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybus.functions.shipping import ship_with_tasks
from tallybus.operators.words import count_ranges, number_occurrences

ship_with_tasks(__name__)

#: Seed and factor of the 32-bit MurmurHash2 by which producers choose a key's partition.
SEED, FACTOR = np.uint32(0x9747B28C), np.uint32(0x5BD1E995)


def key_hashes(keys: pa.Array) -> pa.Array:
    """MurmurHash2 of each key's UTF-8 bytes, its highest bit cleared; null for a null key.  Works on all keys at once."""
    raw = [(key or "").encode() for key in keys.to_pylist()]
    size = np.array([len(x) for x in raw], np.int64)
    data = np.frombuffer(b"".join(raw) + bytes(4), np.uint8).astype(np.uint32)
    start = np.cumsum(size) - size
    with np.errstate(over="ignore"):
        found = SEED ^ size.astype(np.uint32)
        for place in range(0, int(size.max(initial=0)) // 4 * 4, 4):
            rows = np.flatnonzero(size >= place + 4)
            at = start[rows] + place
            block = (data[at] | data[at + 1] << 8 | data[at + 2] << 16 | data[at + 3] << 24) * FACTOR
            found[rows] = found[rows] * FACTOR ^ (block ^ block >> 24) * FACTOR
        rows = np.flatnonzero(size % 4)
        at, left = (start + size // 4 * 4)[rows], (size % 4)[rows]
        rest = data[at] | np.where(left > 1, data[at + 1] << 8, 0) | np.where(left > 2, data[at + 2] << 16, 0)
        found[rows] = (found[rows] ^ rest.astype(np.uint32)) * FACTOR
        found = (found ^ found >> 13) * FACTOR
        found = (found ^ found >> 15) & np.uint32(0x7FFFFFFF)
    return pa.array(found.astype(np.int32), mask=keys.is_null().to_numpy(zero_copy_only=False))


key_hashes_udf = F.arrow_udf(key_hashes, T.IntegerType())


def repartition_records(records: DataFrame, partitions: int) -> DataFrame:
    """Records (each once) with the ``partition`` and ``offset`` they get in a topic of ``partitions`` partitions.

    A key's records stay together, where producers will send its next ones;
    records without a key are spread by number.  Offsets run from 0 without
    gaps, in the order of ``seq``.
    """
    place = F.coalesce(key_hashes_udf("key"), F.pmod("seq", F.lit(partitions)).cast("int")) % partitions
    placed = records.withColumn("partition", place)
    numbered = number_occurrences(placed, count_ranges(placed, by="partition"), by="partition", order=("seq",))
    return numbered.withColumn("offset", F.col("count") - 1).select(*records.columns)
