"""Connected components of a distributed edge list: union-find in every partition, stars between them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import stored

# Edges that one union-find holds before it emits its forest and starts afresh.
FOREST_EDGES = 500_000


def _forest(batches):
    """Replace the edges of a partition by one edge from every node to the least node it is joined with."""
    parent: dict = {}

    def root(node):
        top = node
        while parent.get(top, top) != top:
            top = parent[top]
        while node != top:
            parent[node], node = top, parent.get(node, node)
        return top

    def emit():
        nodes = [n for n in parent if root(n) != n]
        if nodes:
            yield pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array([parent[n] for n in nodes], kind)],
                                             ["a", "b"])

    kind, held = None, 0
    for batch in batches:
        kind = batch.schema.field(0).type
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ra, rb = root(a), root(b)
            if ra != rb:
                low, high = min(ra, rb), max(ra, rb)
                parent[high] = low
                parent.setdefault(low, low)
        held += len(batch)
        if held >= FOREST_EDGES:
            yield from emit()
            parent.clear()
            held = 0
    if kind is not None:
        yield from emit()


def components(edges: DataFrame, job: str) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots; the root is a component's least node.

    Union-find shrinks each partition to a forest. While forests of different
    partitions still overlap, every node's larger neighbours, then its smaller
    ones, are tied to the least neighbour. Only joins and minima cross partitions.
    """
    def unite(pairs):
        return stored(pairs.mapInArrow(_forest, pairs.schema), job)

    edges = unite(edges.select("a", "b").filter("a <> b"))
    while True:
        settled = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"), F.min("b").alias("b"))
        inner = edges.select(F.col("b").alias("a")).distinct()
        if settled.filter("n > 1").isEmpty() and edges.join(inner, "a", "left_semi").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        edges = unite(smaller.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
