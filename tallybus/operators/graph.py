"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybus.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` (any orderable type); an edge from a
    node to itself makes the node known without linking it.  Every task first
    replaces its share of the links by links to the smallest node that they
    connect.  While that doesn't settle the graph, each round rewires it in two
    steps: every node's larger neighbours, then its smaller ones, are linked to
    the smallest node around it.  Long chains shrink quickly whatever their
    order, and the rounds end when each component is a star around its smallest
    node.  Each round is checkpointed to the session's checkpoint folder, so
    recovery after a lost executor stays one round long.  Returns ``node,
    label``; nulls are ignored.
    """
    work_dir(edges.sparkSession)  # makes sure a checkpoint folder is set
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b").checkpoint()
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = _contract(edges.toDF("high", "low")).checkpoint()
    while not _settled(links):
        links = _contract(_link_smaller(_link_larger(links))).checkpoint()
    return nodes.join(links, nodes["node"] == links["high"], "left").select("node", F.coalesce("low", "node").alias("label"))


def smallest_connected(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of the nodes 0 to ``n - 1``, the smallest that the links from ``a[i]`` to ``b[i]`` connect it with."""
    root = np.arange(n)
    while (apart := root[a] != root[b]).any():
        x, y = root[a[apart]], root[b[apart]]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract(links: DataFrame) -> DataFrame:
    """Link each node to the smallest one that the links of its partition connect it with."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, None) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        coded = pa.chunked_array([*table["high"].chunks, *table["low"].chunks]).combine_chunks().dictionary_encode()
        order = pc.array_sort_indices(coded.dictionary)
        names, rank = coded.dictionary.take(order), np.empty(len(order), np.int64)
        rank[order.to_numpy()] = np.arange(len(order))
        a, b = rank[coded.indices.to_numpy()].reshape(2, -1)
        root = smallest_connected(a, b, len(order))
        moved = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_pydict({"high": names.take(pa.array(moved)), "low": names.take(pa.array(root[moved]))})

    kind = links.schema["high"].dataType.simpleString()
    return links.mapInArrow(contract, f"high {kind}, low {kind}").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node at most, and that one has none."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(links.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    each = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return each.where("up > 1 OR up = 1 AND down = 1").count() == 0


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest among the node and its neighbours."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("smallest"))
    larger = links.select(F.col("low").alias("high"), F.col("high").alias("larger"))
    return larger.join(smallest, "high").select(F.col("larger").alias("high"), F.col("smallest").alias("low")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    smallest = links.groupBy("high").agg(F.min("low").alias("smallest"))
    moved = links.join(smallest, "high").where("low != smallest").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
    return moved.unionByName(smallest.withColumnRenamed("smallest", "low")).distinct()
