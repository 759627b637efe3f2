"""Words of many whole texts at once, as Arrow and NumPy arrays.

A word is a run of characters other than the space and the ASCII controls from
tab to carriage return.  Functions here run inside Spark tasks on runs of rows;
everything that needs rows of other tasks is left to Spark.
"""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

#: Text handled at a time; working arrays take about ten times as much.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def slices(batches: Iterable[pa.RecordBatch], column: int | str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text; a longer text stands alone.

    Reading them frees what earlier jobs have kept in this worker.
    """
    free_unused()
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            limit = ends[start] - lengths[start] + size
            stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits can serve as a hash."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every task."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False).astype(object), categorize=False)


class Words:
    """The words of a run of texts: ``vocabulary[codes]``, text i holding ``codes[bounds[i]:bounds[i + 1]]``.

    Null texts have no words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "")
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        coded = split.flatten().dictionary_encode()
        self.vocabulary = coded.dictionary
        self.codes = coded.indices.to_numpy()
        self.bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64)])
        empty = pc.index(self.vocabulary, "").as_py()
        if empty >= 0:  # left by white space at the ends of a text
            real = self.codes != empty
            self.bounds = np.concatenate([[0], np.cumsum(real)])[self.bounds]
            self.codes = self.codes[real] - (self.codes[real] > empty)
            self.vocabulary = self.vocabulary.filter(pc.not_equal(self.vocabulary, ""))

    @property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def sums(self, each: np.ndarray) -> np.ndarray:
        """Per text, the sum of one value per word occurrence."""
        total = np.concatenate([[0], np.cumsum(each)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``size`` words inside one text."""
        left = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.codes))
        starts = np.flatnonzero(left >= size)
        return starts, self.runs(starts, starts + size)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each word sequence ``starts[i]:ends[i]``, equal for equal sequences of one length."""
        n = len(self.codes)
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE, np.uint64)])
            shifts = np.cumprod(np.r_[np.uint64(1), np.full(n, _INVERSE, np.uint64)])
            prefix = np.zeros(n + 1, np.uint64)
            np.cumsum(hashes(self.vocabulary)[self.codes] * powers[:n], out=prefix[1:])
            return mix((prefix[ends] - prefix[starts]) * shifts[starts])


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window of ``size`` that begins at one of the distinct ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    steps[starts] += 1
    np.subtract.at(steps, starts + size, 1)
    return np.cumsum(steps[:n]) > 0


def _kept() -> dict[str, tuple]:
    """What this Python worker keeps between tasks, each with the task that last asked for it.

    Functions arrive pickled with each task, so their own globals don't last.
    """
    return sys.modules.setdefault("tallybus_worker_state", types.ModuleType("tallybus_worker_state")).__dict__.setdefault("kept", {})


def _task() -> int | None:
    context = TaskContext.get()
    return context and context.taskAttemptId()


def once_per_worker(key: str, make: Callable):
    """What ``make`` returns, kept for later tasks of the same Python worker, until one that doesn't ask for it."""
    kept = _kept()
    found = kept[key][1] if key in kept else make()
    kept[key] = _task(), found
    return found


def free_unused() -> None:
    """Drop what other tasks have kept in this worker and the current one has not asked for.

    Freed memory goes back to the system, as the executor's other processes need it.
    """
    kept, task = _kept(), _task()
    for key in [key for key, (last, _) in kept.items() if last != task]:
        del kept[key]
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc keeps freed memory and has this
        trim(0)


class Remembered:
    """Results for distinct words, computed once and kept up to ``most`` words.

    ``compute`` takes a list of words and returns arrays with a row for each.
    """

    def __init__(self, compute: Callable[[list[str]], list[np.ndarray]], most: int = 600_000):
        self.compute, self.most = compute, most
        self.rows: dict[str, int] = {}
        self.results: list[np.ndarray] = []

    def __call__(self, words: list[str]) -> list[np.ndarray]:
        at = np.fromiter(map(self.rows.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(at < 0)
        if len(self.rows) + len(missing) > self.most:
            self.rows, self.results, missing = {}, [], np.arange(len(words))
        if len(missing) or not self.results:
            new = [*dict.fromkeys(words[k] for k in missing)]
            found = self.compute(new)
            self.results = [np.concatenate(x) for x in zip(self.results, found)] if self.results else found
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            at[missing] = [self.rows[words[k]] for k in missing]
        return [x[at] for x in self.results]
