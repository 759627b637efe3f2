"""Scoring texts with an n-gram language model, by deleted interpolation.

The probability of a token mixes maximum-likelihood estimates: given the token
before it, by itself, and uniform.  How much each counts depends on how often
the context was seen; the weights of each such bucket of contexts are learned
by expectation-maximisation on training texts whose counts were held out.

Every word is a context and a successor of its own.  Texts are handled in
blocks.  A block asks for the counts of the words and pairs that it holds, and
the questions are dealt out by hash, so no task needs the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybus.llm.words import Words, hashes, mix, slices
from tallybus.session import new_run_dir

#: Text per block; each block asks for its distinct words and pairs once.
BLOCK_BYTES = 12 << 20

#: Tokens of the corpus for each part that the counts are dealt into.
PART_TOKENS = 1_000_000

#: Held-out pairs whose estimates differ by less than a step of 1 / STEPS of a doubling share a row of statistics.
STEPS = 8


#: Saved rows that a task holds at a time when it writes or reads them.
ROW_GROUP_BYTES = 16 << 20


def save(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows that may be large, and read them back.

    By default a writer looks at the size of what it holds only every hundred
    rows, and a reader loads as much at once.
    """
    each_row = {f"parquet.{unit}.size.row.check.{end}": 1 for unit in ("page", "block") for end in ("min", "max")}
    rows.write.options(compression="zstd", **{"parquet.block.size": ROW_GROUP_BYTES}, **each_row).parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def as_blocks(docs: DataFrame, training: Column) -> DataFrame:
    """Runs of texts, one row each, as numbers: their distinct words' hashes, and each text's words as positions there.

    ``learn`` says what a block serves for: 0 nothing, 1 counts, 2 held-out counts for the weights.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    held = F.pmod(F.xxhash64("doc_id", "text"), F.lit(10)) == 0
    learn = F.when(~F.coalesce(training, F.lit(False)), 0).when(held, 2).otherwise(1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            use = batch.column("learn").to_numpy()
            for learn in np.unique(use):
                for texts in slices([batch.filter(pa.array(use == learn))], size=BLOCK_BYTES):
                    words = Words(texts.column("text"), lower=True)
                    columns = {
                        "learn": int(learn),
                        "ids": texts.column("doc_id").to_pylist(),
                        "n_tokens": len(words.codes) + texts.num_rows,
                        "sizes": words.counts.astype(np.int64).tobytes(),
                        "words": hashes(words.vocabulary).tobytes(),
                        "codes": words.codes.astype(np.int32).tobytes(),
                    }
                    yield pa.RecordBatch.from_pydict({name: pa.array([value], schema.field(name).type) for name, value in columns.items()}, schema)

    id_type = pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64()
    numbers = [("sizes", pa.binary()), ("words", pa.binary()), ("codes", pa.binary())]
    schema = pa.schema([("learn", pa.int32()), ("ids", pa.list_(id_type)), ("n_tokens", pa.int64()), *numbers])
    named = f"learn int, ids array<{kind}>, n_tokens long, sizes binary, words binary, codes binary"
    rows = docs.select("doc_id", "text", learn.cast("int").alias("learn")).mapInArrow(cut, named)
    return rows.withColumn("block", F.monotonically_increasing_id())


def sequence(codes: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    """The texts' tokens in turn, each text followed by ``end``."""
    out = np.full(len(codes) + len(sizes), end, np.int64)
    out[np.arange(len(codes)) + np.repeat(np.arange(len(sizes)), sizes)] = codes
    return out


class Block:
    """The tokens of a block, its distinct pairs of neighbours, and the part that counts each word and pair.

    The last word stands for the end of a text, which also comes before the first token.
    """

    def __init__(self, sizes: bytes, words: bytes, codes: bytes, parts: int):
        self.sizes = np.frombuffer(sizes, np.int64)
        known = np.r_[np.frombuffer(words, np.uint64), hashes(pa.array([""]))]
        self.n_words, end = len(known), len(known) - 1
        self.tokens = sequence(np.frombuffer(codes, np.int32), self.sizes, end)
        self.pair, pairs = pd.factorize(np.r_[end, self.tokens[:-1]] * self.n_words + self.tokens)
        self.before, self.after = np.divmod(pairs, self.n_words)
        # Odd keys are words, even ones pairs.
        one = np.uint64(1)
        self.keys = np.r_[mix(known) | one, mix(mix(known[self.before]) + known[self.after]) & ~one]
        part = (self.keys >> one) % np.uint64(parts)
        self.order = np.argsort(part.astype(np.uint16 if parts < 1 << 16 else np.int64), kind="stable")
        self.part = part[self.order].astype(np.int64)

    def times(self) -> np.ndarray:
        """How often each key stands in the block."""
        return np.r_[np.bincount(self.tokens, minlength=self.n_words), np.bincount(self.pair, minlength=len(self.before))]

    def answers(self, found: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
        """The counts of words and of pairs, from the rows that the parts returned."""
        counts = np.empty(len(self.keys), np.int64)
        counts[self.order] = np.frombuffer(b"".join(found.sort_by("part")[column].to_pylist()), np.int64)
        return counts[: self.n_words], counts[self.n_words :]


def count_keys(blocks: DataFrame, parts: int) -> DataFrame:
    """For each block and part, the counts of the block's keys in all training texts.

    ``total`` has them over all those texts, ``fit`` without the held-out ones
    (for held-out blocks only).  The ``n_distinct`` of all rows add up to the
    number of distinct tokens in training.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                block = Block(row["sizes"], row["words"], row["codes"], parts)
                keys, times = block.keys[block.order], block.times()[block.order].astype(np.int32)
                starts = np.flatnonzero(np.r_[True, block.part[1:] != block.part[:-1]])
                runs = [slice(a, b) for a, b in zip(starts, np.r_[starts[1:], len(keys)])]
                columns = {
                    "block": [row["block"]] * len(runs),
                    "learn": pa.array([row["learn"]] * len(runs), pa.int32()),
                    "part": block.part[starts],
                    "keys": [keys[r].tobytes() for r in runs],
                    "times": [times[r].tobytes() for r in runs],
                }
                yield pa.RecordBatch.from_pydict(columns)

    def add_up(asked: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, np.uint64) for x in asked["keys"].to_pylist()]
        sizes, learn = [len(x) for x in keys], asked["learn"].to_numpy()
        place, distinct = pd.factorize(np.concatenate(keys))
        times, use = np.concatenate([np.frombuffer(x, np.int32) for x in asked["times"].to_pylist()]), np.repeat(learn, sizes)
        fit, held = (np.bincount(place[use == x], times[use == x], len(distinct)).astype(np.int64) for x in (1, 2))
        total, ends = fit + held, np.cumsum(sizes)
        places = [place[b - n : b] for b, n in zip(ends, sizes)]
        new = int(np.sum((total > 0) & (distinct % np.uint64(2) == 1)))
        return pa.table(
            {
                "block": asked["block"],
                "learn": asked["learn"],
                "part": asked["part"],
                "total": pa.array([total[p].tobytes() for p in places], pa.binary()),
                "fit": pa.array([fit[p].tobytes() if x == 2 else b"" for p, x in zip(places, learn)], pa.binary()),
                "n_distinct": pa.array([new] + [0] * (len(places) - 1), pa.int64()),
            }
        )

    asked = blocks.select("block", "learn", "sizes", "words", "codes").mapInArrow(ask, "block long, learn int, part long, keys binary, times binary")
    return asked.groupBy("part").applyInArrow(add_up, "block long, learn int, part long, total binary, fit binary, n_distinct long")


def bucket(seen: np.ndarray) -> np.ndarray:
    """The bucket of contexts seen so often: 0 for none, then one for each doubling."""
    return np.frexp(seen)[1]


def held_out_statistics(blocks: DataFrame, counts: DataFrame, parts: int, fit_tokens: int) -> pd.DataFrame:
    """Held-out pairs by ``bucket`` of their context and by their estimates ``own`` and ``overall``, with their number ``n``.

    Pairs with almost equal estimates share a row, with the geometric means, so
    the rows grow with the logarithm of the corpus only.
    """

    def collect(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        block = Block(row["sizes"], row["words"], row["codes"], parts)
        words, pairs = block.answers(right, "fit")
        seen = words[block.before]
        with np.errstate(divide="ignore"):
            own = np.where(pairs > 0, np.log2(pairs / np.maximum(1, seen)), 1)  # 1 stands for none
            overall = np.where(words > 0, np.log2(words / max(1, fit_tokens)), 1)[block.after]
        n = np.bincount(block.pair)
        cells = pd.DataFrame({"bucket": bucket(seen), "a": np.rint(own * STEPS), "b": np.rint(overall * STEPS), "n": n, "own": own * n, "overall": overall * n})
        return pa.Table.from_pandas(cells.groupby(["bucket", "a", "b"], as_index=False).sum().astype({"bucket": "int64", "n": "int64"}), preserve_index=False)

    schema = "bucket long, a double, b double, n long, own double, overall double"
    left, right = (x.where("learn = 2").groupBy("block") for x in (blocks.select("block", "learn", "sizes", "words", "codes"), counts))
    sums = left.cogroup(right).applyInArrow(collect, schema).groupBy("bucket", "a", "b")
    found = sums.agg(*(F.sum(c).alias(c) for c in ("n", "own", "overall"))).toPandas().sort_values(["bucket", "a", "b"])
    for column, cell in (("own", "a"), ("overall", "b")):
        found[column] = np.where(found[cell] > 0, 0.0, np.exp2(found[column] / found["n"]))
    return found[["bucket", "own", "overall", "n"]]


def learn_weights(held: pd.DataFrame, uniform: float, rounds: int = 100) -> np.ndarray:
    """Per bucket of contexts, the weights of their own, the overall and the uniform estimate.

    A bucket without held-out pairs has the weights of the one below.
    """
    weights = np.zeros((65, 3))
    weights[0] = 0, 0.5, 0.5  # an unseen context has no estimate of its own
    for b in range(65):
        rows = held[held["bucket"] == b]
        if b and not len(rows):
            weights[b] = weights[b - 1]
            continue
        n = rows["n"].to_numpy()
        parts = np.column_stack([rows["own"], rows["overall"], np.full(len(rows), uniform)])
        if b:
            weights[b] = 1 / 3
        for _ in range(rounds if len(n) else 0):
            shares = parts * weights[b]
            weights[b] = (n[:, None] * shares / shares.sum(1, keepdims=True)).sum(0) / n.sum()
    return weights


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score the ``text`` of every row, with a model learned from the rows for which ``training`` is true.

    Tokens are words with ASCII letters in lower case, and one end per text; a
    null or empty text is its end alone.  Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (add-half unigram) and ``score``, both log10 probabilities of the text.
    Without training rows all tokens are unknown.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    folder = new_run_dir(spark, "scoring")
    blocks = save(as_blocks(docs, training), f"{folder}/blocks")
    tokens = {r["learn"]: r["n"] for r in blocks.groupBy("learn").agg(F.sum("n_tokens").alias("n")).collect()}
    parts = 1 + sum(tokens.values()) // PART_TOKENS
    count_keys(blocks, parts).write.option("compression", "zstd").parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    all_tokens = tokens.get(1, 0) + tokens.get(2, 0)
    kinds = 1 + (counts.agg(F.sum("n_distinct")).first()[0] or 0)  # one for all unknown words
    weights = learn_weights(held_out_statistics(blocks, counts, parts, tokens.get(1, 0)), 1 / kinds)
    if not all_tokens:
        weights[:] = 0, 0, 1

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.select(["sizes", "words", "codes"]).to_pylist()[0]
        block = Block(row["sizes"], row["words"], row["codes"], parts)
        words, pairs = block.answers(right, "total")
        seen = words[block.before]
        mixed = weights[bucket(seen)]
        overall = words[block.after] / max(1, all_tokens)
        model = np.log10(mixed[:, 0] * pairs / np.maximum(1, seen) + mixed[:, 1] * overall + mixed[:, 2] / kinds)
        base = np.log10((words + 0.5) / (all_tokens + 0.5 * kinds))
        firsts = np.cumsum(block.sizes + 1) - block.sizes - 1
        return pa.table(
            {
                "doc_id": left["ids"].combine_chunks().flatten(),
                "n_tokens": block.sizes + 1,
                "n_known": np.add.reduceat((words > 0)[block.tokens].astype(np.int64), firsts),
                "train_tokens": np.full(len(firsts), all_tokens, np.int64),
                "base_score": np.add.reduceat(base[block.tokens], firsts),
                "score": np.add.reduceat(model[block.pair], firsts),
            }
        )

    schema = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    asked = blocks.select("block", "ids", "sizes", "words", "codes").groupBy("block")
    return asked.cogroup(counts.select("block", "part", "total").groupBy("block")).applyInArrow(score, schema)
