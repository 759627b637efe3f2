"""Sampled subword segmentations without replacement, for subword regularisation.

All ways to cut a text into pieces of a sentencepiece vocabulary form a lattice.
Adding Gumbel noise to every path's log probability and taking the ``k`` best
draws ``k`` distinct segmentations.  The noise is drawn from the top down: the
best of all paths first, then, for each next piece, the best of the paths
through it, given the best overall.  That value is an exact bound, so an A-star
search over partial paths finds the winners in order without listing the rest.

In longer texts two independent draws are hardly ever the same.  There, paths
are drawn independently and repeated ones dropped, which gives the same
distribution in time and memory that grow with the text only.  All words of a
run of texts are drawn at once, piece by piece, from lattices in flat arrays.
"""

from __future__ import annotations

import heapq
import math
import random
import re
import uuid
from bisect import bisect
from collections.abc import Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tallybus.llm.tokens import Encoder, share_file
from tallybus.llm.words import hashes, mix, once_per_worker, slices

#: Word lattices a worker keeps.
KEPT = 2_000

#: Paths are drawn one by one where two draws agree with less than this log probability.
RARELY_EQUAL = math.log(1e-3)

#: The vocabulary's sign for a space.
SPACE = "▁"

#: Text whose samples are drawn at a time.
DRAWN_BYTES = 1 << 18

#: The samples of one text.
SAMPLES = pa.list_(pa.struct([("ids", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("inclusion", pa.float64())]))

#: From each position: where a piece ends, its ids, and its log probability; and the log of the sum over all ways on.
Lattice = tuple[list[list[tuple[int, tuple[int, ...], float]]], list[float]]


def log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


class Pieces:
    """Pieces of a vocabulary with log probabilities; characters without a piece are spelled in bytes."""

    def __init__(self, library, counts: dict[int, int]):
        total = sum(counts.values()) + 0.5 * library.get_piece_size()
        usable = [i for i in range(library.get_piece_size()) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.scores = {library.id_to_piece(i): (i, math.log((counts.get(i, 0) + 0.5) / total)) for i in usable}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.rare = math.log(0.5 / total)
        self.longest = max(map(len, self.scores))
        self.lattices: dict[str, Lattice] = {}
        self.choices: dict[str, tuple[list[tuple[list[float], list[tuple[int, tuple[int, ...], float]]]], float]] = {}

    def lattice(self, word: str) -> Lattice:
        """The lattice of a word; pieces never reach across words."""
        if word not in self.lattices:
            if len(self.lattices) >= KEPT:
                self.lattices.clear()
            ways: list = [[] for _ in word]
            onward = [0.0] * (len(word) + 1)
            for start in range(len(word) - 1, -1, -1):
                for end in range(start + 1, min(len(word), start + self.longest) + 1):
                    if found := self.scores.get(word[start:end]):
                        ways[start].append((end, (found[0],), found[1]))
                if word[start] not in self.scores:
                    spelled = tuple(self.bytes[b] for b in word[start].encode())
                    ways[start].append((start + 1, spelled, self.rare * len(spelled)))
                onward[start] = log_sum([score + onward[end] for end, _, score in ways[start]])
            self.lattices[word] = ways, onward
        return self.lattices[word]


    def chances(self, word: str) -> tuple[list[tuple[list[float], list[tuple[int, tuple[int, ...], float]]]], float]:
        """From each position, the ways on with their cumulated chances; and the log probability that two draws agree."""
        if word not in self.choices:
            if len(self.choices) >= KEPT:
                self.choices.clear()
            ways, onward = self.lattice(word)
            choices, equal = [], [1.0] * (len(word) + 1)
            for start in range(len(word) - 1, -1, -1):
                each = [math.exp(score + onward[end] - onward[start]) for end, _, score in ways[start]]
                equal[start] = sum(p * p * equal[end] for p, (end, _, _) in zip(each, ways[start]))
                choices.append(([*accumulate(each)], ways[start]))
            self.choices[word] = choices[::-1], math.log(max(equal[0], 1e-300))
        return self.choices[word]


class Trie:
    """The pieces of a vocabulary by their characters, for looking up all pieces of many words at once."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        nodes, steps = {"": 0}, []
        for piece in pieces.scores:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(nodes)
                    steps.append((nodes[piece[: end - 1]] << 21 | ord(piece[end - 1]), nodes[piece[:end]]))
        self.keys, self.nodes = np.array(sorted(steps), np.int64).T.copy()
        self.ids, self.scores = np.full(len(nodes), -1), np.zeros(len(nodes))
        for piece, (number, score) in pieces.scores.items():
            self.ids[nodes[piece]], self.scores[nodes[piece]] = number, score
        self.begins = np.zeros(0x110000, np.int64)
        self.begins[self.keys[self.keys < 1 << 21]] = self.nodes[self.keys < 1 << 21]
        #: Pairs of bytes that some piece or character holds; between any others a text can be cut.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for piece in pieces.scores:
            data = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8)
            self.joined[data[:-1], data[1:]] = True

    def find(self, characters: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1 on, where pieces of that length start, and their nodes."""
        nodes = self.begins[characters[starts]]
        starts, nodes = starts[nodes > 0], nodes[nodes > 0]
        found = []
        while len(starts):
            whole = self.ids[nodes] >= 0
            found.append((starts[whole], nodes[whole]))
            keys = nodes << 21 | characters[starts + len(found)]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[at] == keys
            starts, nodes = starts[known], self.nodes[at[known]]
        return found


class Lattices:
    """The lattices of distinct words in flat arrays, their positions ordered by the characters left.

    From position ``p`` the ways on are ``first[p]`` to ``first[p + 1]``, longest
    first, each with its ``chance``, ``score``, the position ``to`` which it leads,
    and ``ids``; a negative id stands for a character spelled in bytes.
    """

    def __init__(self, words: pa.Array, trie: Trie):
        self.bytes = trie.pieces.bytes
        # A character that no piece holds marks the end of each word.
        joined = "".join(f"{word}\U0010ffff" for word in words.to_pylist()).replace(" ", SPACE)
        characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = pc.utf8_length(words).to_numpy().astype(np.int64) + 1
        ends = np.cumsum(sizes) - 1
        left = np.repeat(ends, sizes) - np.arange(len(characters))
        order = np.argsort(left.astype(np.int16) if len(left) and left.max() < 1 << 15 else left, kind="stable")
        position = np.empty(len(order), np.int64)
        position[order] = np.arange(len(order))
        self.roots, self.n_ends = position[ends - sizes + 1], len(words)

        starts = np.flatnonzero(left > 0)
        found = trie.find(characters, starts)
        alone = np.zeros(len(characters), bool)
        alone[found[0][0] if found else []] = True
        spelled = starts[~alone[starts]]

        ways = np.zeros(len(characters), np.int64)
        for at, _ in [(spelled, None), *found]:
            ways[at] += 1
        self.first = np.concatenate([[0], np.cumsum(ways[order])])
        free = self.first[position]
        self.to, self.ids, self.score = (np.empty(self.first[-1], x) for x in (np.int64, np.int64, np.float64))

        def add(at: np.ndarray, size: int, ids: np.ndarray, score: np.ndarray) -> None:
            place = free[at]
            self.to[place], self.ids[place], self.score[place] = position[at + size], ids, score
            free[at] += 1

        while found:  # each length is dropped once its ways are listed
            size, (at, nodes) = len(found), found.pop()
            add(at, size, trie.ids[nodes], trie.scores[nodes])
        symbols = characters[spelled]
        n_bytes = 1 + (symbols >= 0x80) + (symbols >= 0x800) + (symbols >= 0x10000)
        add(spelled, 1, -1 - symbols, trie.pieces.rare * n_bytes)

        self.onward, equal = np.zeros(len(characters)), np.ones(len(characters))
        self.chance = np.empty(len(self.to))
        bounds = np.cumsum(np.bincount(left))
        for low, high in zip(bounds, bounds[1:]):
            if low == high:
                continue
            here = slice(self.first[low], self.first[high])
            firsts, n = self.first[low:high] - here.start, np.diff(self.first[low : high + 1])
            value = self.score[here] + self.onward[self.to[here]]
            top = np.maximum.reduceat(value, firsts)
            part = np.exp(value - np.repeat(top, n))
            total = np.add.reduceat(part, firsts)
            self.onward[low:high] = top + np.log(total)
            self.chance[here] = part / np.repeat(total, n)
            equal[low:high] = np.add.reduceat(self.chance[here] ** 2 * equal[self.to[here]], firsts)
        #: Per word, the log probability that two draws agree.
        self.equal = np.log(np.maximum(equal[self.roots], 1e-300))

    def draw(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One path through each of ``words``, by its own seed: the ways taken, all in turn, and how many each word has."""
        at, which, taken = self.roots[words], np.arange(len(words)), []
        while len(which):
            with np.errstate(over="ignore"):
                seeds = seeds + np.uint64(0x9E3779B97F4A7C15)
                rest = (mix(mix(seeds)) >> np.uint64(11)) * 2.0**-53
            way, last = self.first[at], self.first[at + 1] - 1
            on = np.flatnonzero((rest >= self.chance[way]) & (way < last))
            while len(on):
                rest[on] -= self.chance[way[on]]
                way[on] += 1
                on = on[(rest[on] >= self.chance[way[on]]) & (way[on] < last[on])]
            taken.append((which, way))
            at = self.to[way]
            more = at >= self.n_ends
            at, which, seeds = at[more], which[more], seeds[more]
        n = np.zeros(len(words), np.int64)
        for which, _ in taken:
            n[which] += 1
        free, ways = np.cumsum(n) - n, np.empty(n.sum(), np.int64)
        for step, (which, way) in enumerate(taken):
            ways[free[which] + step] = way
        return ways, n


def split_words(texts: pa.Array, joined: np.ndarray | None = None) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of non-empty texts, each with the spaces before it, and how many each text has.

    With ``joined``, texts are cut between all pairs of bytes that it doesn't hold.
    """
    texts = pc.binary_join_element_wise(" ", pc.replace_substring(texts, SPACE, " "), "")
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    if joined is None:
        joined = np.ones((256, 256), bool)
        joined[:, ord(" ")] = np.arange(256) == ord(" ")
    begins = np.r_[True, ~joined[data[:-1], data[1:]]]
    firsts = np.cumsum(sizes) - sizes
    begins[firsts] = True
    offsets = np.r_[np.flatnonzero(begins), len(data)].astype(np.int32)
    words = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
    return words.dictionary_encode(), np.add.reduceat(begins.astype(np.int64), firsts)


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; no run is empty."""
    return np.add.reduceat(values, np.cumsum(sizes) - sizes)


def sample_long(
    codes: np.ndarray, n_words: np.ndarray, lattices: Lattices, keys: pa.Array, k: int, seed: int
) -> tuple[np.ndarray, pa.Array, dict[int, list]]:
    """Samples of those of many non-empty texts in which two draws are hardly ever the same.

    ``codes`` are the words of all texts as numbers in ``lattices``, ``n_words``
    how many each text has.  Returns which texts these are, their samples, and
    by text the draws of those where one came twice after all; these are not
    among the samples.
    """
    long = sums(lattices.equal[codes], n_words) < RARELY_EQUAL
    codes, n_words = codes[np.repeat(long, n_words)], n_words[long]
    if not len(n_words):
        return long, pa.array([], SAMPLES), {}

    # Each text's words k times in a row; a word's seed comes from its text's key, its draw and its place.
    draws = np.repeat(n_words, k)
    inside = np.arange(draws.sum()) - np.repeat(np.cumsum(draws) - draws, draws)
    codes = codes[np.repeat(np.repeat(np.cumsum(n_words) - n_words, k), draws) + inside]
    with np.errstate(over="ignore"):
        own = mix(hashes(keys.filter(pa.array(long))) + np.uint64(seed % (1 << 64)))
        own = mix(np.repeat(own, k) + np.tile(np.arange(1, k + 1, dtype=np.uint64), len(n_words)))
        ways, n = lattices.draw(codes, mix(np.repeat(own, draws) + inside.astype(np.uint64)))
    total = sums(lattices.onward[lattices.roots[codes]], draws)
    sizes = sums(n, draws)
    log_prob = np.minimum(sums(lattices.score[ways], sizes) - total, 0.0)

    ids = lattices.ids[ways]
    if len(spelled := np.flatnonzero(ids < 0)):
        parts = [[lattices.bytes[b] for b in chr(-1 - x).encode()] for x in ids[spelled].tolist()]
        length = np.ones(len(ids), np.int64)
        length[spelled] = [*map(len, parts)]
        ids, sizes = np.repeat(ids, length), sums(length, sizes)
        ids[ids < 0] = [i for part in parts for i in part]
    ends = np.cumsum(sizes)

    # The samples are the paths that arrive before the next one would, each at the rate of its probability.
    chance = np.exp(log_prob).reshape(-1, k)
    left = np.maximum(1 - np.c_[np.zeros(len(chance)), np.cumsum(chance, 1)], 1e-300)
    with np.errstate(over="ignore"):
        waits = mix(mix(own[::k, None] + np.arange(1 << 32, (1 << 32) + k + 1, dtype=np.uint64)))
    time = (-np.log(((waits >> np.uint64(11)) + 1.0) * 2.0**-53) / left).sum(1)
    inclusion = -np.expm1(-chance * time[:, None])

    again = {}
    by_text, text = sizes.reshape(-1, k), np.flatnonzero(long)
    for row in np.flatnonzero((np.diff(np.sort(by_text, 1), axis=1) == 0).any(1)):
        paths = [ids[ends[d] - sizes[d] : ends[d]].tolist() for d in range(row * k, row * k + k)]
        if len({*map(tuple, paths)}) < k:
            again[int(text[row])] = [*zip(paths, log_prob[row * k : row * k + k].tolist())]
    listed = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids, pa.int32()))
    each = pa.StructArray.from_arrays([listed, pa.array(log_prob), pa.array(inclusion.ravel())], fields=[*SAMPLES.value_type])
    samples = pa.ListArray.from_arrays(pa.array(np.arange(0, len(each) + 1, k), pa.int32()), each)
    kept = ~np.isin(text, [*again])
    long[[*again]] = False
    return long, samples if kept.all() else samples.filter(pa.array(kept)), again


def draw_one_by_one(
    chances: list, total: float, k: int, draw: random.Random, drawn: list[tuple[list[int], float]] | None = None
) -> list[tuple[list[int], float, float]]:
    """``k`` distinct paths in the order drawn, as ``sample`` returns them; ``total`` is the log sum over all paths.

    The first ones may have been ``drawn`` before, with their log probabilities.
    """
    found: dict[tuple[int, ...], float] = {}
    before = iter(drawn or ())
    # Paths arrive at random times, each at the rate of its probability; the samples are those before the next arrival.
    time, left = draw.expovariate(1.0), 1.0
    while len(found) < k:
        ids, score = next(before, ([], -total))
        for choices, _ in chances if not ids else ():
            at = 0
            while at < len(choices):
                sums, ways = choices[at]
                at, part, s = ways[min(bisect(sums, draw.random() * sums[-1]), len(ways) - 1)] if len(ways) > 1 else ways[0]
                ids += part
                score += s
        if (path := tuple(ids)) not in found:
            found[path] = score
            left -= math.exp(score)
            time += draw.expovariate(left)
    return [([*ids], p, -math.expm1(-math.exp(p) * time)) for ids, p in found.items()]


def gumbels_below(top: float, means: list[float], draw: random.Random) -> list[float]:
    """Gumbel variables with the given locations, on condition that the greatest equals ``top``."""
    free = [mean - math.log(-math.log(draw.random() or 1e-300)) for mean in means]
    highest = max(free)
    found = []
    for value in free:
        if value == highest:
            found.append(top)
            continue
        v = top - value + math.log1p(-math.exp(value - highest))
        found.append(top - max(0.0, v) - math.log1p(math.exp(-abs(v))))
    return found


def sample(
    text: str, pieces: Pieces, k: int, draw: random.Random, drawn: list[tuple[list[int], float]] | None = None
) -> list[tuple[list[int], float, float]]:
    """Up to ``k`` distinct segmentations: ids, log probability, and the probability to be among the samples."""
    words = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + text.replace(" ", SPACE)) if text else []
    lattices = [pieces.lattice(w) for w in words]
    after = [0.0]
    for _, onward in reversed(lattices):
        after.append(after[-1] + onward[0])
    after.reverse()
    chances = [pieces.chances(w) for w in words]
    if sum(equal for _, equal in chances) < RARELY_EQUAL:
        return draw_one_by_one(chances, after[0], k, draw, drawn)
    order = count()
    # Partial paths by their noisy bound: word and position reached, log probability so far, and the pieces, last first.
    waiting = [(math.log(-math.log(draw.random() or 1e-300)) - after[0], next(order), 0, 0, 0.0, None)]
    found = []
    while waiting and len(found) <= k:
        bound, _, word, at, score, path = heapq.heappop(waiting)
        if word == len(words):
            ids: list[tuple[int, ...]] = []
            while path:
                path, last = path
                ids.append(last)
            found.append(([i for part in reversed(ids) for i in part], score - after[0], -bound))
            continue
        ways, onward = lattices[word]
        steps = ways[at]
        means = [score + s + onward[end] + after[word + 1] for end, _, s in steps]
        for (end, part, s), noisy in zip(steps, [-bound] if len(steps) == 1 else gumbels_below(-bound, means, draw)):
            place = (word + 1, 0) if end == len(words[word]) else (word, end)
            heapq.heappush(waiting, (-noisy, next(order), *place, score + s, (path, part)))
    # The first one left out sets the bar that a path had to pass; where none is left out, all are certain.
    bar = found[k][2] if len(found) > k else None
    return [(ids, p, 1.0 if bar is None else -math.expm1(-math.exp(p + after[0] - bar))) for ids, p, _ in found[:k]]


def piece_counts(texts: DataFrame, name: str) -> dict[int, int]:
    """How often each piece stands in the library's own segmentation of all texts."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").filter(pc.greater(pc.binary_length(batch.column("text")), 0))
            if len(texts):
                found = split_words(texts)[0]
                yield pa.RecordBatch.from_pydict({"word": found.dictionary, "n": np.bincount(found.indices.to_numpy())})

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(f"encoder {name}", lambda: Encoder(SparkFiles.get(name)))
        for batch in slices(batches, "word"):
            # The library itself puts a space before what it encodes, if there is anything.
            found = [ids or [encoder.library.piece_to_id(SPACE)] for ids in encoder.ids([word[1:] for word in batch.column("word").to_pylist()])]
            times = np.repeat(batch.column("n").to_numpy(), [*map(len, found)])
            ids, place = np.unique(np.fromiter((i for x in found for i in x), np.int32, len(times)), return_inverse=True)
            n = np.zeros(len(ids), np.int64)
            np.add.at(n, place, times)
            yield pa.RecordBatch.from_pydict({"id": ids, "n": n})

    # No piece reaches across words, so each distinct word is encoded once.
    found = texts.select("text").mapInArrow(words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = found.mapInArrow(tally, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return {r["id"]: r["n"] for r in counted.collect()}


def sample_segmentations(texts: DataFrame, keys: list[str], model: str, k: int = 3, seed: int = 0) -> DataFrame:
    """Draw ``k`` distinct segmentations of every row's whole ``text``, seeded by its ``keys`` and ``seed``.

    ``model`` is a sentencepiece file; piece probabilities are learned from
    ``texts``.  Returns the keys and ``samples``, in the order drawn: ``ids``,
    ``log_prob``, and ``inclusion``, the probability to be among the samples.
    Texts with fewer segmentations have all of them.  A null text has none, an
    empty one a single empty one.  Rows with equal keys and texts draw the same.
    """
    name = share_file(texts, model)
    counts = texts.sparkSession.sparkContext.broadcast(piece_counts(texts, name))
    key = F.concat_ws("|", *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in keys))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(f"encoder {name}", lambda: Encoder(SparkFiles.get(name)))
        trie = once_per_worker(f"trie {fitted}", lambda: Trie(Pieces(encoder.library, counts.value)))
        for batch in slices(batches, size=1 << 20):
            filled = pc.fill_null(pc.not_equal(batch.column("text"), ""), False)
            short = [(row, None) for row in batch.filter(pc.invert(filled)).to_pylist()]
            batch = batch.filter(filled)
            if batch.num_rows:
                words, n_words = split_words(batch.column("text"), trie.joined)
                lattices, codes = Lattices(words.dictionary, trie), words.indices.to_numpy()
                ends = np.r_[0, np.cumsum(n_words)]
                row = 0
                for run in slices([batch], size=DRAWN_BYTES):
                    stop = row + run.num_rows
                    long, samples, again = sample_long(codes[ends[row] : ends[stop]], n_words[row:stop], lattices, run.column("_key"), k, seed)
                    yield with_samples(run.filter(pa.array(long)), samples)
                    short += [(run.slice(at, 1).to_pylist()[0], again.get(at)) for at in np.flatnonzero(~long).tolist()]
                    row = stop
                del words, lattices, codes  # before those of the next texts are made
            found = []
            for row, drawn in short:
                text = row["text"]
                drawn = [] if text is None else sample(text, trie.pieces, k, random.Random(f"{seed}|{row['_key']}"), drawn)
                found.append([dict(zip(("ids", "log_prob", "inclusion"), x)) for x in drawn])
            if found:
                yield with_samples(pa.RecordBatch.from_pylist([row for row, _ in short], batch.schema), pa.array(found, SAMPLES))

    def with_samples(batch: pa.RecordBatch, samples: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({c: batch.column(c) for c in keys} | {"samples": samples})

    fitted = uuid.uuid4().hex
    named = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in keys)
    schema = f"{named}, samples array<struct<ids: array<int>, log_prob: double, inclusion: double>>"
    return texts.select(*keys, "text", key.alias("_key")).mapInArrow(draw, schema)


class Surfaces:
    """The texts of a vocabulary's pieces, for decoding many lists of ids at once."""

    def __init__(self, library):
        self.library, self.size = library, library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(self.size)]
        texts = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        # The second half holds the pieces at the start of a text, which lose the space put before it.
        self.texts = pa.array(texts + [x.removeprefix(b" ") for x in texts], pa.binary())
        self.special = np.array([library.is_control(i) or library.is_unknown(i) for i in range(self.size)])
        self.opens = np.array([p.startswith(SPACE) for p in pieces])
        space = library.piece_to_id(SPACE)
        self.plain = library.decode([space, space]) == " "  # else the library drops more than that one space

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids, as the library decodes it."""
        ids = lists.flatten().to_numpy().astype(np.int64)
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64)
        firsts = np.r_[0, ends[:-1]][np.diff(ends, prepend=0) > 0]
        if self.plain and self.opens[ids[firsts]].all() and not self.special[ids].any():
            ids[firsts] += self.size
            joined = self.texts.take(pa.array(ids))
            offsets = np.frombuffer(joined.buffers()[1], np.int32)[np.r_[0, ends]] if len(ids) else np.zeros(len(lists) + 1, np.int32)
            found = pa.StringArray.from_buffers(len(lists), pa.py_buffer(offsets), joined.buffers()[2] or pa.py_buffer(b""))
            try:
                found.validate(full=True)
                return found
            except pa.ArrowInvalid:
                pass  # bytes that are no text, which the library replaces
        return pa.array([self.library.decode(x) for x in lists.to_pylist()], pa.string())


def decode_segmentations(drawn: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text that the ids of each of the ``samples`` stand for, to the other columns."""
    name = share_file(drawn, model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(f"encoder {name}", lambda: Encoder(SparkFiles.get(name)))
        surfaces = once_per_worker(f"surfaces {name}", lambda: Surfaces(encoder.library))
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                samples = part.column("samples")
                sizes = pc.fill_null(pc.list_value_length(samples), 0).to_numpy(zero_copy_only=False)
                texts = surfaces.decode(samples.flatten().field("ids") if sizes.any() else pa.array([], pa.list_(pa.int32())))
                texts = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), texts)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    return drawn.mapInArrow(decode, StructType([*drawn.schema.fields, StructField("decoded", ArrayType(StringType()))]))
