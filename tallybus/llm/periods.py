"""Periodic runs of words: stretches that repeat the same few words over and over.

Every run is made of copies of a Lyndon word, a sequence smaller than all its
own proper suffixes, and under one of two opposite orders of the words that
Lyndon word is also the longest one starting at its place.  So the longest
Lyndon word at every place, under both orders, names all candidates, and
comparing the text with itself one period further on gives each run's ends.

The lengths of the longest Lyndon words come from the first phase of a
suffix sorter that groups suffixes: groups are taken from the largest down, and
each suffix in the current group lengthens the nearest smaller suffix to its
left by the group's own Lyndon word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from tallybus.llm.passages import without
from tallybus.llm.words import Words, slices

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def lyndon_lengths(codes: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place.

    ``codes`` are ranks: each number from 0 to the largest occurs.
    """
    if not codes:
        return []
    n, top = len(codes), max(codes)
    group = [-1, *codes]  # places count from 1; place 0 stands for the text's edge
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for place, code in enumerate(codes, 1):
        members[code].append(place)
    length = [1] * (top + 1)  # of the Lyndon word that a group's suffixes begin with
    above, below = list(range(1, top + 2)), list(range(-1, top))
    smaller = list(range(n + 1))  # leads to the nearest place, from here leftwards, that no group so far has held
    found = [0] * (n + 1)
    current = top
    while current >= 0:
        here = [place for place in members[current] if group[place] == current]
        for place in here:
            smaller[place] = place - 1
            found[place] = length[current]
        copies: dict[int, int] = {}
        for place in here:
            left = place - 1
            while smaller[left] != left:
                smaller[left] = left = smaller[smaller[left]]
            if left:
                copies[left] = copies.get(left, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for place, times in copies.items():
            moved.setdefault((times, group[place]), []).append(place)
        for times, old in sorted(moved, reverse=True):  # each new group lies just above the old one
            new = len(length)
            members.append(moved[times, old])
            for place in members[new]:
                group[place] = new
            length.append(length[old] + times * length[current])
            above.append(above[old])
            below.append(old)
            below[above[old]] = new
            above[old] = new
        current = below[current]
    return found[1:]


def same_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values two arrays share, reading twice as far each time."""
    done, step, n = 0, 16, min(len(a), len(b))
    while done < n:
        differ = a[done : min(done + step, n)] != b[done : min(done + step, n)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = min(done + step, n), step * 2
    return n


def find_runs(codes: np.ndarray, copies: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """Start, length and period of every run with ``copies`` periods (3 or more) and ``least`` words or more."""
    _, ranks = np.unique(codes, return_inverse=True)
    runs = set()
    for order in (ranks, ranks.max(initial=0) - ranks):
        period = np.array(lyndon_lengths(order.tolist()), np.int64)
        places = np.arange(len(period))
        # A run of c periods holds c - 1 whole copies of its Lyndon word, each the longest where it starts.
        for copy in range(1, copies - 1):
            places = places[places + copy * period[places] < len(period)]
            next_one = places + copy * period[places]
            places = places[(period[next_one] == period[places]) & (ranks[next_one] == ranks[places])]
        known: dict[int, int] = {}
        for place, p in zip(places.tolist(), period[places].tolist()):
            if place + p <= known.get(p, 0):
                continue  # inside the last run of this period
            end = place + p + same_ahead(ranks[place:], ranks[place + p :])
            if end - place < (copies - 1) * p:
                continue
            start = place - same_ahead(ranks[:place][::-1], ranks[: place + p][::-1])
            known[p] = end
            if end - start >= max(least, copies * p):
                runs.add((start, end - start, p))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repetitive_stretches(words: Words, copies: int, least: int) -> Iterator[tuple[int, int]]:
    """Stretches in which every word occurs ``copies`` times or more: all runs lie inside them.

    A word that is too rare in its stretch belongs to no run, so stretches are
    cut there until none has such a word.
    """
    place, part = np.arange(len(words.codes)), words.rows()
    while len(place):
        _, word, times = np.unique(part * len(words.vocabulary) + words.codes[place], return_inverse=True, return_counts=True)
        often = times[word] >= copies
        place, part = place[often], part[often]
        part = np.cumsum(np.r_[True, (np.diff(place) != 1) | (np.diff(part) != 0)][: len(place)]) - 1
        long = np.bincount(part)[part] >= least if len(part) else np.zeros(0, bool)
        if often.all() and long.all():
            break
        place, part = place[long], part[long]
    edges = np.flatnonzero(np.r_[True, np.diff(part) != 0, True]) if len(place) else []
    for a, b in zip(edges, edges[1:]):
        yield int(place[a]), int(place[b - 1]) + 1


def collapse_runs(docs: DataFrame, copies: int = 4, least: int = 6) -> DataFrame:
    """Cut periodic runs of words in ``text`` down to their first period.

    A run is a stretch of words that repeats with its smallest period, goes on
    for at least ``copies`` periods (3 or more) and ``least`` words, and can't
    be extended.  Every row is handled by itself, with its whole text.

    Returns all columns with the shortened ``text``, ``n_words`` (before) and
    ``runs`` (start, length and period of each, counted in words from 0, by
    start and period), which replace columns of these names.  A null text stays
    null and has no words; white space after kept words stays as it is.
    """
    if copies < 3:
        raise ValueError("runs of fewer than 3 periods are not looked for")
    kept = [c for c in docs.columns if c not in ("n_words", "runs")]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column(kept.index("text")))
            runs, removed = [], np.zeros(len(words.codes), bool)
            for start, end in repetitive_stretches(words, copies, least):
                for first, length, period in find_runs(words.codes[start:end], copies, least):
                    runs.append((start + first, length, period))
                    removed[start + first + period : start + first + length] = True
            start, length, period = np.array(runs, np.int64).reshape(-1, 3).T
            row = np.searchsorted(words.bounds, start, "right") - 1
            fields = [pa.array(start - words.bounds[row]), pa.array(length), pa.array(period)]
            offsets = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            texts = batch.column(kept.index("text"))
            if len(runs):
                changed = texts.to_pylist()
                for k in np.unique(row):
                    changed[k] = without(changed[k], removed[words.bounds[k] : words.bounds[k + 1]])
                texts = pa.array(changed, pa.string())
            columns = dict(zip(kept, batch.columns)) | {"text": texts, "n_words": pa.array(words.counts)}
            found = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_pydict(columns | {"runs": found})

    schema = StructType([docs.schema[c] for c in kept]).add("n_words", "long").add("runs", DataType.fromDDL(RUNS))
    return docs.select(*kept).mapInArrow(collapse, schema)
