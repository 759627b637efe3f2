"""Near-duplicate documents, by a chosen-path set similarity join.

Each document is the set of its word shingles.  In every one of several
independent trees a document walks from the root along its minwise shingles:
two documents take the same branch with a probability equal to the Jaccard
similarity of their sets.  At some nodes, picked by a hash of the node, it also
follows a second branch, so that similar pairs don't die out on long paths.
Nodes with few documents are compared exhaustively; larger ones branch on.

Copies would keep large nodes together forever.  Therefore equal sets are
merged first.  On every level each document of a large node is then compared
with the likeliest of the first members of its nodes, and from there on only
documents of different groups are compared.  A node with one large group and
few other documents doesn't branch on: its group is dealt out to several tasks,
each of which gets all the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybus.llm.words import Words, mix, slices
from tallybus.operators.graph import connected_components, smallest_connected
from tallybus.session import work_dir

#: Minwise functions; each tree takes them in an order of its own.
FUNCTIONS = 64
#: Documents compared in one task; one with many shingles counts as one for each started ``LOAD``.
SMALL = 4000
LOAD = 1000
#: Text whose shingles are taken at a time.
SHINGLED_BYTES = 1 << 20
#: Levels after which nodes of any size are compared, in blocks.
DEPTH = 8
#: The share of pairs just similar enough that at least one tree must lead to a common node on the last level.
RECALL = 0.998
#: Pairs whose minwise shingles agree less often are not looked at further.  At similarity 0.8, agreement in under
#: 0.5 of 64 functions has a probability of about one in a hundred million.
AGREEMENT = 0.5


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as 64-bit hashes, and where each text's begin (with the end of the last).

    A text with fewer words than ``size`` is one shingle, without words none.
    """
    words = Words(texts, lower=True)
    starts = np.arange(len(words.codes))
    text_end = np.repeat(words.bounds[1:], words.counts)
    text_start = np.repeat(words.bounds[:-1], words.counts)
    begins = (starts + size <= text_end) | (starts == text_start)
    starts = starts[begins]
    ends = np.minimum(starts + size, text_end[begins])
    row = words.rows()[begins]
    with np.errstate(over="ignore"):
        hashed = mix(words.runs(starts, ends) + (ends - starts).astype(np.uint64))
        twice = pd.Series(hashed + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).duplicated().to_numpy()
    row, hashed = row[~twice], hashed[~twice]
    return hashed, np.searchsorted(row, np.arange(len(texts) + 1))


def describe(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, the number of shingles, two hashes of the whole set, and its minwise shingles (none for no set).

    ``sketch`` has the lowest byte of each minwise shingle, which is enough to estimate how similar two sets are.
    """
    multipliers = np.random.default_rng(5).integers(0, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def minwise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SHINGLED_BYTES):
            hashed, bounds = shingles(batch.column("text"), size)
            n = np.diff(bounds)
            some = np.flatnonzero(n)
            least = np.zeros((len(some), FUNCTIONS), np.int32)
            sums = np.zeros((2, len(n)), np.uint64)
            if len(some):
                with np.errstate(over="ignore"):
                    for k, by in enumerate(multipliers):
                        lowest = np.minimum.reduceat(hashed * by, bounds[some])
                        least[:, k] = (mix(lowest) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    sums[0, some] = np.add.reduceat(hashed, bounds[some])
                    sums[1, some] = np.add.reduceat(mix(hashed), bounds[some])
            offsets = np.r_[0, np.cumsum(n > 0)] * FUNCTIONS
            sketches = least.astype(np.uint8).tobytes()
            signature = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(least.ravel()))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array(n, pa.int64()),
                    "set_a": pa.array(sums[0].view(np.int64)),
                    "set_b": pa.array(sums[1].view(np.int64)),
                    "signature": signature,
                    "sketch": pa.array([sketches[a:b] for a, b in zip(offsets, offsets[1:])], pa.binary()),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, set_a long, set_b long, signature array<int>, sketch binary"
    return docs.select("doc_id", "text").mapInArrow(minwise, schema)


class IdFilter:
    """Lets through all rows with a wanted ``doc_id`` and few others, without moving texts between machines.

    It holds a bit for each possible value of a hash, 8 MB at most however many ids there are.
    """

    BITS = 1 << 26

    def __init__(self, ids: DataFrame):
        place = F.pmod(F.xxhash64("doc_id"), F.lit(self.BITS))
        bits = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        self.buckets = ids.sparkSession.sparkContext.broadcast({r["bucket"]: bytes(r["bits"]) for r in bits.collect()})

    def hashed(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the columns that ``rows`` looks at."""
        place = F.pmod(F.xxhash64("doc_id"), F.lit(self.BITS))
        return docs.withColumns({"_bucket": F.bitmap_bucket_number(place), "_bit": F.bitmap_bit_position(place)})

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = self.buckets.value
        for batch in batches:
            places = zip(batch.column("_bucket").to_pylist(), batch.column("_bit").to_pylist())
            yield batch.filter(pa.array([b in buckets and bool(buckets[b][k >> 3] >> (k & 7) & 1) for b, k in places], pa.bool_()))


def agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The share of minwise shingles that the sketches in each row of two matrices have in common."""
    return (left == right).mean(1) if len(left) else np.zeros(0)


def sketch_matrix(sketches: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, FUNCTIONS)


def likeliest(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """For each ``b`` the ``a`` whose sketch is most like its own, if that is likely enough."""

    @F.pandas_udf("double")
    def agree(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(agreement(sketch_matrix(left), sketch_matrix(right)))

    both = pairs.distinct().join(sketches.toDF("a", "left"), "a").join(sketches.toDF("b", "right"), "b")
    rated = both.select("a", "b", agree("left", "right").alias("agreement")).where(F.col("agreement") >= AGREEMENT)
    return rated.groupBy("b").agg(F.max_by("a", "agreement").alias("a")).select("a", "b")


def whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``node``, in tables that cut no node in two."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        node = batch.column("node").to_numpy()
        if rest and rest[-1].column("node")[-1].as_py() != node[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        if cut := int(np.searchsorted(node, node[-1])):
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)


def alike(sketch: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Which documents have a sketch like that of one with another label."""
    found, columns = np.zeros(len(label), bool), np.ascontiguousarray(sketch.T)
    for low in range(0, len(label), 256):
        rows = slice(low, low + 256)
        equal = np.zeros((len(label[rows]), len(label)), np.uint8)
        for column in columns:
            equal += column[rows, None] == column
        found[rows] = ((equal >= AGREEMENT * FUNCTIONS) & (label[rows, None] != label)).any(1)
    return found


def promising(nodes: DataFrame) -> DataFrame:
    """The rows whose ``sketch`` is like that of a document of another group (``label``) in the same node."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_nodes(batches):
            node, label = table["node"].to_numpy(), table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
            sketch = sketch_matrix(table["sketch"].to_pylist())
            edges = np.flatnonzero(np.r_[True, np.diff(node) != 0, True])
            sizes, found = np.diff(edges), np.zeros(len(node), bool)
            for k in np.flatnonzero(sizes > 50):
                inside = slice(edges[k], edges[k + 1])
                found[inside] = alike(sketch[inside], label[inside])
            # The many small nodes are compared together, each row with the next one, the next but one, and so on.
            same, step = np.flatnonzero(np.repeat(sizes <= 50, sizes)), 1
            while len(same := same[same + step < len(node)]) and len(same := same[node[same] == node[same + step]]):
                left = same[label[same] != label[same + step]]
                left = left[agreement(sketch[left], sketch[left + step]) >= AGREEMENT]
                found[left] = found[left + step] = True
                step += 1
            yield from table.select(["node", "doc_id"]).filter(pa.array(found)).to_batches()

    kind = nodes.schema["doc_id"].dataType.simpleString()
    together = nodes.select("node", "doc_id", "label", "sketch").repartition("node").sortWithinPartitions("node")
    return together.mapInArrow(compare, f"node long, doc_id {kind}")


def shared_shingles(row: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    """How many shingles each two of ``n`` sets have in common, given the set and value of every shingle.

    Only places above the diagonal are right.
    """
    _, code, times = np.unique(shingle, return_inverse=True, return_counts=True)
    shared = np.zeros((n, n), np.float32)
    # Shingles of many sets are multiplied as columns of a matrix; of the others, the pairs of their sets are counted.
    often = times > max(8, n // 16)
    rare = np.flatnonzero((times[code] > 1) & ~often[code])
    rare = rare[np.lexsort((row[rare], code[rare]))]
    row_of, code_of = row[rare], code[rare]
    same, step = np.arange(len(rare)), 1
    while len(same := same[same + step < len(rare)]) and len(same := same[code_of[same] == code_of[same + step]]):
        np.add.at(shared.reshape(-1), row_of[same] * n + row_of[same + step], np.float32(1))
        step += 1
    column = np.cumsum(often) - 1
    dense = np.flatnonzero(often[code])
    dense = dense[np.argsort(column[code[dense]], kind="stable")]
    row_of, code_of = row[dense], column[code[dense]]
    width = max(1, (4 << 20) // n)
    for low in range(0, int(often.sum()), width):
        a, b = np.searchsorted(code_of, [low, low + width])
        block = np.zeros((n, int(code_of[b - 1]) + 1 - low), np.float32)
        block[row_of[a:b], code_of[a:b] - low] = 1
        shared += block @ block.T
    return shared


def similar_pairs(shared: np.ndarray, n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of sets of ``n`` shingles, ``shared`` in common, that are at least ``percent`` similar."""
    found = []
    for low in range(0, len(n), 500):
        rows = slice(low, low + 500)
        # With s in common: 100 s >= percent (n + m - s)
        enough = (100 + percent) * shared[rows] >= np.float32(percent) * (n[rows, None] + n).astype(np.float32)
        a, b = np.nonzero(np.triu(enough, low + 1))
        found.append((a + low, b))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and all shingles (``found``) of the documents in ``ids``, and of few others."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    wanted = IdFilter(ids)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(wanted.rows(batches), size=SHINGLED_BYTES):
            hashed, bounds = shingles(batch.column("text"), size)
            found = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashed.view(np.int64)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "found": found})

    return wanted.hashed(docs.select("doc_id", "text")).mapInArrow(sets, f"doc_id {kind}, found array<long>").dropDuplicates(["doc_id"])


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are at least ``percent`` similar."""
    likely = pairs.checkpoint()
    # Both joins read the same shuffled sets.
    full = full_sets(docs, likely.select(F.explode(F.array("a", "b")).alias("doc_id")), size)
    both = likely.join(full.toDF("a", "left"), "a").join(full.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b")


def links_in_nodes(nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the full sets of all documents of each node; ``a, b`` for each document and the first that links connect it with.

    Links are followed inside the task, so that a node gives no more rows than it has documents.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_nodes(batches):
            node = table["node"].to_numpy()
            edges = np.flatnonzero(np.r_[True, np.diff(node) != 0, True])
            for low, high in zip(edges, edges[1:]):
                sets = table["found"].slice(low, high - low).combine_chunks()
                n = pc.list_value_length(sets).to_numpy()
                shared = shared_shingles(np.repeat(np.arange(len(n)), n), sets.flatten().to_numpy(), len(n))
                root = smallest_connected(*similar_pairs(shared, n, percent), len(n))
                moved = np.flatnonzero(root != np.arange(len(n)))
                if len(moved):
                    ids = table["doc_id"].slice(low, high - low).combine_chunks()
                    yield pa.RecordBatch.from_pydict({"a": ids.take(pa.array(root[moved])), "b": ids.take(pa.array(moved))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    together = nodes.join(full_sets(docs, nodes.select("doc_id"), size), "doc_id").select("node", "doc_id", "found")
    return together.repartition("node").sortWithinPartitions("node").mapInArrow(compare, f"a {kind}, b {kind}")


def branches(nodes: DataFrame, level: int, similarity: float) -> DataFrame:
    """One level down: each document follows its next minwise shingle, and at some nodes a second one."""
    step = F.pmod(F.xxhash64("tree", F.lit(level)), F.lit(FUNCTIONS)).cast("int")
    second = F.pmod(F.xxhash64("node", F.lit(level)), F.lit(1000)) < int(1000 * (1 / similarity - 1))
    ways = F.when(second, F.array(F.lit(0), F.lit(FUNCTIONS // 2 + 1))).otherwise(F.array(F.lit(0)))
    down = nodes.withColumn("way", F.explode(ways))
    function = (step + F.col("way")) % FUNCTIONS
    return down.withColumn("node", F.xxhash64("tree", "node", function, F.element_at("signature", function + 1))).drop("way")


def trees_needed(similarity: float, depth: int = DEPTH, recall: float = RECALL) -> int:
    """How many trees it takes until pairs of this similarity share a node of level ``depth`` with probability ``recall``."""
    second, together = 1 / similarity - 1, 1.0
    for _ in range(depth):
        one = similarity * together
        together = (1 - second) * one + second * (1 - (1 - one) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def with_first(nodes: DataFrame) -> DataFrame:
    """Drop documents that are alone in their node, and give the others the ``first`` one there and its group, ``of``."""
    first = F.min(F.struct(F.col("doc_id").alias("first"), F.col("label").alias("of")))
    shared = nodes.groupBy("node").agg(first.alias("found"), F.count("*").alias("n")).where("n > 1")
    return nodes.join(shared.select("node", "found.*"), "node")


def followed(links: DataFrame) -> DataFrame:
    """``doc_id, label``: the document that two links in a row lead to, each to the smallest ``a`` that ``b`` is linked with.

    That finds most groups without repeated shuffles; one found in parts only costs comparisons.
    """
    up = links.groupBy("b").agg(F.min("a").alias("a"))
    return up.join(up.toDF("a", "top"), "a", "left").select(F.col("b").alias("doc_id"), F.coalesce("top", "a").alias("label"))


def with_groups(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Give each row the ``label`` of its group, and drop nodes that hold a single group.

    ``load`` becomes that of the whole node, ``others`` that of all groups but the largest, whose label is ``largest``.
    """
    nodes = nodes.drop("label").join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    groups = nodes.groupBy("node", "label").agg(F.sum("load").alias("load"))
    sizes = groups.groupBy("node").agg(F.sum("load").alias("total"), F.max(F.struct("load", "label")).alias("top"), F.count("*").alias("n"))
    sizes = sizes.where("n > 1").select("node", "total", (F.col("total") - F.col("top.load")).alias("others"), F.col("top.label").alias("largest"))
    return nodes.join(sizes, "node")


def in_blocks(nodes: DataFrame, small: int) -> DataFrame:
    """Deal nodes too large for one task out to several, so that documents of different groups still meet.

    The largest group and the other documents are each cut into blocks.  Every
    block of the others meets every block, those of the largest group don't
    meet each other.
    """
    whole = F.col("total") <= small
    blocks = lambda load: F.ceil(2 * load / small)
    others = F.when(whole, 1).otherwise(blocks(F.col("others")))
    every = F.when(whole, 1).otherwise(others + blocks(F.col("total") - F.col("others")))
    in_largest = ~whole & (F.col("label") == F.col("largest"))
    own = F.when(in_largest, others + F.pmod(F.xxhash64("doc_id"), every - others)).otherwise(F.pmod(F.xxhash64("doc_id"), others))
    met = F.explode(F.sequence(F.lit(0).cast("long"), F.when(in_largest, others).otherwise(every).cast("long") - 1))
    dealt = nodes.select("node", "doc_id", "label", own.alias("own"), met.alias("met"))
    return dealt.select(F.xxhash64("node", F.least("own", "met"), F.greatest("own", "met")).alias("node"), "doc_id", "label")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, small: int = SMALL) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) that chains of near-duplicates connect.

    Two documents are near-duplicates when their sets of ``shingle``-word
    shingles, with ASCII letters in lower case, have a Jaccard similarity of
    ``percent`` or more, confirmed on the full sets.  A document of fewer words
    is a single shingle; one without words, or a null text, is linked to none.
    Nodes of up to ``small`` documents are compared in one task.  Of rows that
    repeat a ``doc_id`` with other texts, one text stands for all in comparisons.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` of the group) and ``kept`` (whether that is the row's own).
    """
    spark = docs.sparkSession
    work_dir(spark)  # makes sure a checkpoint folder is set
    described = describe(docs, shingle).checkpoint()
    filled = described.where("n_shingles > 0")
    equal = ["n_shingles", "set_a", "set_b"]
    classes = filled.groupBy(equal).agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("sketch").alias("sketch"))
    classes = classes.checkpoint()
    signatures, sketches = classes.select("doc_id", "signature"), classes.select("doc_id", "sketch")

    trees = trees_needed(percent / 100)
    roots = classes.select("doc_id", F.ceil(F.col("n_shingles") / LOAD).alias("load"), F.col("doc_id").alias("label"), "signature")
    roots = roots.withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(trees)))).withColumn("node", F.col("tree").cast("long"))
    nodes = with_first(branches(roots, 0, percent / 100).drop("signature")).checkpoint()
    links, likely = None, []
    for level in range(1, DEPTH + 1):
        pairs = nodes.where("label != of").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
        new = confirmed(likeliest(pairs, sketches), docs, shingle, percent)
        links = (links.unionByName(new) if links else new).checkpoint()
        nodes = with_groups(nodes.drop("first", "of"), followed(links)).checkpoint()
        ready = F.lit(level == DEPTH) | (F.least("total", "others") <= small)
        likely.append(promising(in_blocks(nodes.where(ready), small).join(sketches, "doc_id")).checkpoint())
        nodes = nodes.where(~ready).select("doc_id", "tree", "node", "load", "label")
        if nodes.isEmpty():
            break
        nodes = with_first(branches(nodes.join(signatures, "doc_id"), level, percent / 100).drop("signature")).checkpoint()
    for more in likely[1:]:
        likely[0] = likely[0].unionByName(more)
    links = links.unionByName(links_in_nodes(likely[0], docs, shingle, percent))

    labels = connected_components(links)
    classes = classes.join(labels, classes["doc_id"] == labels["node"], "left")
    classes = classes.select(*equal, F.coalesce("label", "doc_id").alias("component_id"))
    every = described.drop("signature", "sketch").join(classes, equal, "left")
    component = F.coalesce("component_id", "doc_id")
    return every.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
