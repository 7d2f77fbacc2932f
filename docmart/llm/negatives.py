"""Hard negatives for contrastive training, found through a multiway hyperplane tree.

An anchor's hard negatives are rows of other labels that score nearly as high as one of its
positives.  The vectors lie in a tree: each node has several split points, and a vector
belongs to the nearest of them.  Every split point also stores the range of its distances
to the rows of each sibling subtree.  A window of scores is an annulus around the anchor, and
a subtree whose range cannot meet that annulus is left out.  What remains is searched exactly.

One more coordinate gives all indexed vectors the same length, so that inner products and
distances order them alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.tables import ensure_checkpoint_dir

# The tree's split points come from at most this many vectors; all vectors are indexed.
SAMPLE = 8192
FANOUT = 16
# Rows that a leaf should hold, and that a task meets at once; fuller leaves are met block by block.
LEAF = 4096
BLOCK = 8192
LONGS = (-(2**63), 2**63 - 1)
ROW = "leaf long, id long, label string, vector array<long>"


@dataclass
class Node:
    """Split points, their added coordinate, and per child a node (>= 0) or a leaf (~leaf)."""

    points: np.ndarray
    extra: np.ndarray
    children: list[int]
    low: np.ndarray
    high: np.ndarray


@dataclass
class Tree:
    """One tree per vector length; ``radius`` is the length that all indexed vectors share."""

    radius: float
    nodes: list[Node] = field(default_factory=list)
    roots: dict[int, int] = field(default_factory=dict)
    leaves: int = 0

    def _extra(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.radius**2 - np.einsum("ij,ij->i", rows, rows), 0))

    def grow(self, rows: np.ndarray, share: float, leaf: int, fanout: int) -> int:
        """A subtree for sampled ``rows`` that stand for ``share`` times as many."""
        if len(rows) * share > leaf and len(rows) > 2 * fanout:
            extra = self._extra(rows)
            # Of the first few rows, each next split point is the one furthest from those chosen.
            some = np.column_stack((rows, extra))[: 3 * fanout]
            chosen, gap = [0], np.linalg.norm(some - some[0], axis=1)
            while len(chosen) < fanout and gap.max() > 0:
                chosen.append(int(gap.argmax()))
                gap = np.minimum(gap, np.linalg.norm(some - some[chosen[-1]], axis=1))
            if len(chosen) > 1:
                k = len(chosen)
                node = Node(rows[chosen], extra[chosen], [], np.full((k, k), np.inf), np.full((k, k), -np.inf))
                at = len(self.nodes)
                self.nodes.append(node)
                own = self.distances(node, rows).argmin(axis=1)
                node.children = [self.grow(rows[own == c], share, leaf, fanout) for c in range(k)]
                return at
        self.leaves += 1
        return ~(self.leaves - 1)

    def distances(self, node: Node, rows: np.ndarray) -> np.ndarray:
        inner = rows @ node.points.T + np.outer(self._extra(rows), node.extra)
        return np.sqrt(np.maximum(2 * self.radius**2 - 2 * inner, 0))

    def place(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each node met: its number, the rows there, their distances and their children."""
        todo = [(self.roots.get(rows.shape[1], -1), np.arange(len(rows)))]
        while todo:
            at, own = todo.pop()
            if at >= 0 and len(own):
                gaps = self.distances(self.nodes[at], rows[own])
                child = gaps.argmin(axis=1)
                yield at, own, gaps, child
                todo += [(c, own[child == i]) for i, c in enumerate(self.nodes[at].children)]

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """Each row's leaf; lengths that the sample lacked have one leaf each, below 0."""
        root = self.roots.get(rows.shape[1])
        leaf = np.full(len(rows), -1 - rows.shape[1] if root is None else ~root)
        for at, own, _, child in self.place(rows):
            leaf[own] = ~np.array(self.nodes[at].children)[child]
        return leaf

    def reach(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that may hold vectors scoring ``low`` to ``high`` with a row, and those rows."""
        root = self.roots.get(rows.shape[1])
        if root is None:
            yield -1 - rows.shape[1], np.arange(len(rows))
            return
        square = np.einsum("ij,ij->i", rows, rows) + self.radius**2
        slack = 1e-6 * (self.radius + 1)
        near = np.sqrt(np.maximum(square - 2 * high, 0)) - slack
        far = np.where(low > LONGS[0], np.sqrt(np.maximum(square - 2 * low, 0)) + slack, np.inf)
        todo = [(root, np.flatnonzero(low <= high))]
        while todo:
            at, own = todo.pop()
            if not len(own):
                continue
            if at < 0:
                yield ~at, own
                continue
            node = self.nodes[at]
            gaps = np.sqrt(np.maximum(square[own, None] - 2 * rows[own] @ node.points.T, 0))
            alive = np.ones((len(own), len(node.children)), bool)
            for i in range(len(node.children)):
                gap = gaps[:, i]
                least, most = np.maximum(gap - far[own], near[own] - gap), gap + far[own]
                alive &= (node.high[i] >= least[:, None]) & (node.low[i] <= most[:, None])
            todo += [(c, own[alive[:, i]]) for i, c in enumerate(node.children)]


def _by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and matrix of the vectors of each length."""
    length = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for width in np.unique(length):
        at = np.flatnonzero(length == width)
        yield at, vectors.take(pa.array(at)).flatten().to_numpy().astype(np.float64).reshape(len(at), width)


def fit(nodes: DataFrame, sample: int = SAMPLE, leaf: int = LEAF, fanout: int = FANOUT) -> Tree:
    """Split points from a sample by hash; distance ranges from all rows.

    The driver holds the sample and the ranges, whose number depends on the sample alone.
    """
    total, square = nodes.agg(F.count("*"), F.max("square")).first()
    tree = Tree(float(np.sqrt(square or 0)) * (1 + 1e-12))
    rows = nodes.orderBy(F.xxhash64("id", F.lit("split")), "id").limit(sample).select("vector").collect()
    by_length: dict[int, list] = {}
    for r in rows:
        by_length.setdefault(len(r.vector), []).append(r.vector)
    for width, own in by_length.items():
        tree.roots[width] = tree.grow(np.array(own, np.float64), total / len(rows), leaf, fanout)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = [np.full_like(n.low, np.inf) for n in tree.nodes]
        high = [np.full_like(n.high, -np.inf) for n in tree.nodes]
        for batch in batches:
            for _, matrix in _by_length(batch.column(0)):
                for at, _, gaps, child in tree.place(matrix):
                    for c in np.unique(child):
                        low[at][:, c] = np.minimum(low[at][:, c], gaps[child == c].min(axis=0))
                        high[at][:, c] = np.maximum(high[at][:, c], gaps[child == c].max(axis=0))
        for at, (a, b) in enumerate(zip(low, high, strict=True)):
            i, c = np.nonzero(a <= b)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), at)), pa.array(i), pa.array(c), pa.array(a[i, c]), pa.array(b[i, c])],
                ["node", "point", "child", "low", "high"],
            )

    found = nodes.select("vector").mapInArrow(ranges, "node long, point long, child long, low double, high double")
    for r in found.groupBy("node", "point", "child").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
        tree.nodes[r.node].low[r.point, r.child] = r.low
        tree.nodes[r.node].high[r.point, r.child] = r.high
    return tree


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` highest scores, ties by smaller id."""
    at = np.arange(len(scores))
    if len(scores) > most:
        at = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return at[np.lexsort((ids[at], -scores[at]))][:most]


def _scan(placed: DataFrame, asked: DataFrame, same: bool, most: int) -> DataFrame:
    """``anchor``, ``no``, ``id``, ``score``: per leaf and window the best rows of the same or of other labels.

    ``asked`` has a row per anchor and leaf with the windows ``low`` to ``high``.
    """
    none = F.lit(None).cast("array<long>")
    rows = placed.select("leaf", "block", F.lit(False).alias("ask"), "id", "label", "vector", none.alias("low"), none.alias("high"))
    both = rows.unionByName(asked.withColumn("ask", F.lit(True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, block = None, [], None
        for batch in batches:
            leaf, part, ask = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            edges = np.flatnonzero((np.diff(leaf) != 0) | (np.diff(part) != 0) | (np.diff(ask.astype(int)) != 0)) + 1
            for a, b in zip([0, *edges], [*edges, len(leaf)], strict=True):
                if a == b:
                    continue
                if (leaf[a], part[a]) != key:
                    key, held, block = (leaf[a], part[a]), [], None
                if not ask[a]:
                    held.append(batch.slice(a, b - a))
                elif held:
                    block = block or _block(pa.Table.from_batches(held))
                    for at in range(a, b, 256):
                        yield _answer(block, batch.slice(at, min(256, b - at)), same, most)

    return (
        both.repartition("leaf", "block")
        .sortWithinPartitions("leaf", "block", "ask")
        .mapInArrow(run, "anchor long, no int, id long, score long")
    )


def _block(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[str, int]]:
    labels: dict[str, int] = {}
    codes = np.array([labels.setdefault(x, len(labels)) for x in rows["label"].to_pylist()])
    vectors = rows["vector"].combine_chunks()
    matrix = vectors.flatten().to_numpy().reshape(len(codes), -1)
    return rows["id"].to_numpy(), codes, matrix, labels


def _answer(block: tuple, asked: pa.RecordBatch, same: bool, most: int) -> pa.RecordBatch:
    ids, codes, matrix, labels = block
    anchors = asked.column("vector").flatten().to_numpy().reshape(asked.num_rows, -1)
    peak = float(np.abs(matrix).max(initial=0)) * float(np.abs(anchors).max(initial=0)) * matrix.shape[1]
    # Sums below 2**53 are exact in floating point, which is much faster than whole numbers.
    kind = np.float64 if peak < 2**53 else np.int64
    scores = (anchors.astype(kind) @ matrix.astype(kind).T).astype(np.int64)
    found: list[tuple[np.ndarray, ...]] = []
    for n, (anchor, label, low, high) in enumerate(
        zip(*(asked.column(c).to_pylist() for c in ("id", "label", "low", "high")), strict=True)
    ):
        fit_ = np.flatnonzero(((codes == labels.get(label, -1)) == same) & (ids != anchor))
        own = scores[n, fit_]
        for no, (a, b) in enumerate(zip(low, high, strict=True)):
            at = np.flatnonzero((own >= a) & (own <= b))
            at = at[_best(own[at], ids[fit_[at]], most)]
            found.append((np.full(len(at), anchor), np.full(len(at), no, np.int32), ids[fit_[at]], own[at]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["anchor", "no", "id", "score"])


def _search(tree: Tree, placed: DataFrame, blocks: dict[int, int], anchors: DataFrame, same: bool, most: int) -> DataFrame:
    """The best ``most`` rows for each window of each anchor, as ``anchor``, ``no``, ``id``, ``score``, ``rank``.

    The anchor's own leaf is searched first.  Where it fills a window, only better rows matter
    elsewhere, so the annulus shrinks before the tree is walked.
    """
    schema = "leaf long, block int, id long, label string, vector array<long>, low array<long>, high array<long>"

    def ask(home: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own_leaf = batch.column("leaf").to_numpy()
                for at, matrix in _by_length(batch.column("vector")):
                    if home:
                        met = [(int(x), np.flatnonzero(own_leaf[at] == x)) for x in np.unique(own_leaf[at])]
                    else:
                        low = np.array([min(x, default=1) for x in batch.column("low").take(pa.array(at)).to_pylist()], float)
                        high = np.array([max(x, default=0) for x in batch.column("high").take(pa.array(at)).to_pylist()], float)
                        met = [(leaf, own[own_leaf[at[own]] != leaf]) for leaf, own in tree.reach(matrix, low, high)]
                    for leaf, own in met:
                        rows = batch.take(pa.array(at[own]))
                        for block in range(blocks.get(leaf, 1) if len(own) else 0):
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(own), leaf)), pa.array(np.full(len(own), block, np.int32)), *rows.columns[1:]],
                                ["leaf", "block", *rows.schema.names[1:]],
                            )

        return run

    order = Window.partitionBy("anchor", "no").orderBy(F.desc("score"), "id")
    anchors = anchors.select("leaf", "id", "label", "vector", "low", "high")
    near = _scan(placed, anchors.mapInArrow(ask(True), schema), same, most)
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).checkpoint()
    full = near.where(F.col("rank") == most).groupBy(F.col("anchor").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct("no", "score"))).alias("least")
    )
    tighter = F.transform("low", lambda x, i: F.greatest(x, F.try_element_at("least", i)))
    rest = anchors.join(full, "id", "left").withColumn("low", F.when(F.col("least").isNull(), F.col("low")).otherwise(tighter))
    rest = rest.select("leaf", "id", "label", "vector", "low", "high")
    far = _scan(placed, rest.mapInArrow(ask(False), schema), same, most)
    return near.drop("rank").union(far).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    low: int = 80,
    high: int = 100,
    scale: int = 256,
    sample: int = SAMPLE,
    leaf: int = LEAF,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``anchors`` is a condition on ``vec_id``.  Components are scaled and rounded down to whole
    numbers, and the score of two rows is the inner product of those.  An anchor's positives are
    the rows of its label with the highest scores.  For each, the negatives are the highest rows of
    other labels from ``low`` to ``high`` percent of the positive's score.  Ties go to the smaller id.

    Rows with a null id, label, vector or component, or a non-finite one, take no part, nor do empty
    vectors and those whose scores would not fit 64 bits.  Rows that share an id count once, with the
    smallest label.  Vectors of different lengths never meet.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    sized = F.transform("embedding", lambda x: x.cast("double") * scale)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = rows.select("vec_id", "label", sized.alias("sized"))
    rows = rows.withColumn("square", F.aggregate("sized", F.lit(0.0), lambda s, x: s + (F.abs(x) + 1) * (F.abs(x) + 1)))
    nodes = (
        rows.where(F.col("square") < 2.0**62)
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min(F.struct("label", F.transform("sized", lambda x: F.floor(x)).alias("vector"), "square")).alias("row"))
        .select("id", F.col("row.label").cast("string").alias("label"), "row.vector", "row.square")
        .checkpoint()
    )
    tree = fit(nodes, sample, leaf)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows, np.int64)
            for at, matrix in _by_length(batch.column("vector")):
                found[at] = tree.leaf_of(matrix)
            yield pa.RecordBatch.from_arrays([pa.array(found), *batch.columns], ["leaf", *batch.schema.names])

    placed = nodes.select("id", "label", "vector").mapInArrow(place, ROW).checkpoint()
    fuller = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(F.broadcast(fuller), "leaf").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    blocks = {r.leaf: r.blocks for r in fuller.where("blocks > 1").collect()}
    chosen = placed.withColumn("vec_id", F.col("id")).where(anchors)

    everything = [F.array(F.lit(x).cast("long")).alias(name) for x, name in zip(LONGS, ("low", "high"), strict=True)]
    best = _search(tree, placed, blocks, chosen.select("*", *everything), True, positives)
    best = best.select("anchor", (F.col("rank") - 1).cast("int").alias("no"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    best = best.checkpoint()
    score = F.col("positive_score").cast("decimal(20,0)")
    window = F.struct(
        "no",
        F.ceil(score * F.lit(Decimal(low) / 100)).cast("long").alias("low"),
        F.floor(score * F.lit(Decimal(high) / 100)).cast("long").alias("high"),
    )
    windows = best.groupBy("anchor").agg(F.array_sort(F.collect_list(window)).alias("w"))
    asked = chosen.join(windows, F.col("id") == F.col("anchor")).select("*", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    found = _search(tree, placed, blocks, asked, False, negatives)
    return found.join(best, ["anchor", "no"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
