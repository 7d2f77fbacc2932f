"""From links between rows to groups: local spanning forests and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.tables import ensure_checkpoint_dir


class Forest:
    """Union-find that passes on only links that join two trees.

    It forgets its nodes at ``limit`` of them, which keeps memory bounded and at
    worst lets a few redundant links through.
    """

    def __init__(self, limit: int = 1_000_000):
        self.parent: dict[int, int] = {}
        self.limit = limit

    def _root(self, x: int) -> int:
        parent = self.parent
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def joins(self, a: int, b: int) -> bool:
        """Whether the link a-b connects two trees; they are one afterwards."""
        if len(self.parent) > self.limit:
            self.parent.clear()
        a, b = self._root(a), self._root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected among rows 0..n-1 of one group.

    ``linked(i, others)`` says which of ``others`` link with row i.  Every row is
    compared only with rows that no walk has reached yet, so a dense group costs
    a few comparisons a row, and n-1 links at most come out instead of all pairs.
    """
    left = np.arange(n)
    while len(left):
        stack, left = [int(left[0])], left[1:]
        while stack and len(left):
            i = stack.pop()
            hit = linked(i, left)
            for j in left[hit].tolist():
                yield i, j
                stack.append(j)
            left = left[~hit]


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of the links ``a``, ``b``.

    Returns ``node`` and ``component``, one row per node that has a link to
    another.  Rounds of large-star and small-star steps turn each component into a
    star around its smallest node.  Each round aggregates with map-side combining
    and joins on keys that are unique on one side, so adaptive execution can split
    a hub's links over tasks; a checkpoint ends each round's lineage.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    edges = (
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ).checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.union(low).distinct().checkpoint()
