"""Connected components over links that are spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requeue.llm.tables import joined_evenly, keep


class UnionFind:
    """Groups of the nodes linked so far; the smallest node of a group is its root."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, node: int) -> int:
        parent = self.parent
        root = node
        while (up := parent.get(root, root)) != root:
            root = up
        while node != root:
            parent[node], node = root, parent.get(node, node)
        return root

    def union(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)

    def stars(self) -> list[tuple[int, int]]:
        """(node, root) for each node that isn't a root."""
        return [(node, root) for node in list(self.parent) if (root := self.find(node)) != node]


def _forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """At most one link per node in place of all links that a task has read."""
    groups = UnionFind()
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            groups.union(a, b)
    stars = groups.stars()
    yield pa.RecordBatch.from_arrays(
        [pa.array([s[i] for s in stars], pa.int64()) for i in (0, 1)], names=["a", "b"]
    )


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    ``links`` holds two columns of node numbers, in either direction; links with a null or
    of a node to itself are ignored.  Each task first reduces its links to a forest.  Then
    every node's neighbours are pointed at the smallest one (the larger neighbours, then the
    smaller ones) until nothing changes, so that each group ends as a star around its
    smallest node.  No task needs more than its share of a large group.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns[:2])
    links = links.select(a.alias("a"), b.alias("b")).where("a != b")
    links, before = keep(links.mapInArrow(_forest, "a long, b long")), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count("*").alias("degree"))
        larger = joined_evenly(both.where("b > a"), lowest, "a", state[0]).select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("degree"))
        smaller = joined_evenly(larger, lowest, "a", state[0]).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = keep(smaller.where("a != b").distinct())
