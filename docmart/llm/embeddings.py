"""Near-duplicate vectors through a pivot-permutation index.

A sample of vectors serves as pivots.  Every vector is described by its nearest
pivots; similar vectors see the same pivots near them.  Each pivot has an inverted
list of the vectors it describes.  Within a list, vectors that share enough pivots
are candidates, and their cosine is then computed in double precision.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm.links import Forest, connected_components
from docmart.tables import ensure_checkpoint_dir, read_table

# One pivot for so many different vectors, so that inverted lists keep their length as a table grows.
PER_PIVOT = 16
# The index is fitted on a sample of twice as many vectors as it has pivots; all vectors are indexed.
FEWEST_PIVOTS, MOST_PIVOTS = 256, 16384
NEAREST = 12
SHARED = 2
# Vectors of an inverted list that meet in one task at once; longer lists are met block by block.
BLOCK = 8192
ROWS = 256
# Lists for vectors whose length has too few pivots; every two of the same length meet there.
PLAIN_LISTS = 64


def unit(vector: np.ndarray) -> np.ndarray:
    """The vector at length 1; dividing by its largest component first keeps squares in range."""
    v = np.array(vector, np.float64)
    v /= np.abs(v).max()
    return v / np.linalg.norm(v)


def choose_pivots(nodes: DataFrame, pivots: int) -> list[np.ndarray]:
    """Pivots as unit vectors, one matrix for each length of vector, from a sample by hash.

    Of sampled vectors closer than 0.8 to each other one stays.  A large group of similar
    vectors then gives one pivot instead of many whose order would say little.
    """
    sample = nodes.orderBy(F.xxhash64("id", F.lit("pivot")), "id").limit(2 * max(pivots, FEWEST_PIVOTS))
    kept: dict[int, np.ndarray] = {}
    size: dict[int, int] = defaultdict(int)
    for v in sample.select("vector").toArrow()["vector"]:
        if sum(size.values()) == pivots:
            break
        x = unit(v.values.to_numpy(zero_copy_only=False))
        n = size[len(x)]
        own = kept.setdefault(len(x), np.empty((16, len(x))))
        if n and (own[:n] @ x).max() >= 0.8:
            continue
        if n == len(own):
            own = kept[len(x)] = np.concatenate([own, np.empty_like(own)])
        own[n] = x
        size[len(x)] += 1
    return [own[: size[width]] for width, own in sorted(kept.items())]


def _describe(nodes: DataFrame, pivots: list[np.ndarray], nearest: int, shared: int) -> DataFrame:
    """``id``, ``copies``, the unit ``vector`` (64-bit floats as bytes) and its nearest ``pivots``, ordered.

    Vectors of a length with fewer than ``shared`` pivots all go to one list behind those of the pivots.
    """

    total = sum(len(p) for p in pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.cumsum([0, *(len(p) for p in pivots)])
        by_width = {p.shape[1]: (int(at), p) for at, p in zip(first, pivots, strict=False)}
        for b in batches:
            units = [unit(v.values.to_numpy(zero_copy_only=False)) for v in b.column(2)]
            near: list = [None] * len(units)
            width = np.array([len(x) for x in units])
            for w in np.unique(width).tolist():
                rows = np.flatnonzero(width == w)
                at, own = by_width.get(w, (0, ()))
                if len(own) < shared:
                    for i in rows:
                        near[i] = [total + w % PLAIN_LISTS]
                    continue
                for part in np.array_split(rows, -(-len(rows) // ROWS)):
                    far = -(np.array([units[i] for i in part]) @ own.T)
                    best = np.argpartition(far, min(nearest, len(own)) - 1, axis=1)[:, :nearest]
                    order = np.argsort(np.take_along_axis(far, best, 1), axis=1, kind="stable")
                    for i, ranked in zip(part, np.take_along_axis(best, order, 1) + at, strict=True):
                        near[i] = ranked
            yield pa.RecordBatch.from_arrays(
                [
                    b.column(0),
                    b.column(1),
                    pa.array([x.tobytes() for x in units], pa.binary()),
                    pa.array(near, pa.list_(pa.int32())),
                ],
                ["id", "copies", "unit", "near"],
            )

    return nodes.select("id", "copies", "vector").mapInArrow(
        run, "id long, copies long, unit binary, near array<int>"
    )


def _meet(
    ids: tuple[np.ndarray, np.ndarray],
    units: tuple[np.ndarray, np.ndarray],
    near: tuple[np.ndarray, np.ndarray],
    own: int,
    shared: int,
    least: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked positions of two blocks of a pivot's list, a few rows of the first at a time.

    ``near`` has a bit for each pivot of a vector, bit ``own`` for that of the list.  A pair that meets in several lists
    is counted in that of its first shared pivot only.
    """
    same = ids[0] is ids[1]
    word, bit = divmod(own, 64)
    for at in range(0, len(ids[0]), ROWS):
        rows = slice(at, at + ROWS)
        count = np.zeros((len(ids[0][rows]), len(ids[1])), np.uint8)
        first = np.ones_like(count, bool)
        for w in range(near[0].shape[1]):
            common = near[0][rows, w, None] & near[1][None, :, w]
            count += np.bitwise_count(common)
            if w < word:
                first &= common == 0
            elif w == word:
                first &= (common & np.uint64((1 << bit) - 1)) == 0
        candidates = first & (count >= shared)
        if same:
            candidates &= np.arange(at, at + len(count))[:, None] < np.arange(len(ids[1]))[None, :]
        if candidates.any():
            a, b = np.nonzero(candidates & (units[0][rows] @ units[1].T >= least))
            if len(a):
                yield a + at, b


def _links(described: DataFrame, split: dict[int, int], pivots: int, shared: int, least: float) -> DataFrame:
    """For each task's share: ``a`` with the copies it links to in ``n``, and links ``a``-``b`` that connect groups."""

    def blocks(pivot: int, own: int) -> list[tuple[int, int]]:
        return [(min(own, b), max(own, b)) for b in range(split.get(pivot, 1))]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column(0).to_pylist()
            row, key, own = [], [], []
            for i, near in enumerate(b.column(3).to_pylist()):
                for p in near:
                    block = (ids[i] * 0x9E3779B97F4A7C15 >> 32 & 0xFFFFFFFF) % split.get(p, 1)
                    for x, y in blocks(p, block):
                        row.append(i)
                        key.append(p << 40 | x << 20 | y)
                        own.append(block)
            for at in range(0, len(row), 8192):
                part = b.take(pa.array(row[at : at + 8192], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[at : at + 8192], pa.int64()), pa.array(own[at : at + 8192], pa.int32()), *part.columns],
                    ["key", "block", "id", "copies", "unit", "near"],
                )

    def bucket(key: int, rows: pa.Table, forest: Forest) -> Iterator[pa.RecordBatch]:
        pivot, x, y = key >> 40, key >> 20 & 0xFFFFF, key & 0xFFFFF
        need = shared if pivot < pivots else 1
        block = rows["block"].to_numpy()
        # A bit for each pivot that several vectors of this list have, in the order of the pivots.
        described = rows["near"].combine_chunks()
        row = np.repeat(np.arange(len(block)), described.value_lengths().to_numpy())
        seen, bit, times = np.unique(described.flatten().to_numpy(), return_inverse=True, return_counts=True)
        common = (times > 1) | (seen == pivot)
        row, bit = row[common[bit]], (np.cumsum(common) - 1)[bit[common[bit]]]
        own_bit = int(common[: np.searchsorted(seen, pivot)].sum())
        near = np.zeros((len(block), -(-int(common.sum()) // 64)), np.uint64)
        np.bitwise_or.at(near, (row, bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64))
        ids, copies, raw = rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["unit"].to_pylist()
        width = np.array([len(u) for u in raw])
        for w in np.unique(width):
            side = [np.flatnonzero((block == z) & (width == w)) for z in (x, y)]
            units = [np.frombuffer(b"".join(raw[i] for i in s), np.float64).reshape(len(s), -1) for s in side]
            if x == y:
                side[1], units[1] = side[0], units[0]
            who = [ids[s] for s in side]
            if x == y:
                who[1] = who[0]
            n = [np.zeros(len(s), np.int64) for s in side]
            links = []
            for a, b in _meet(tuple(who), tuple(units), (near[side[0]], near[side[1]]), own_bit, need, least):
                np.add.at(n[0], a, copies[side[1]][b])
                np.add.at(n[1], b, copies[side[0]][a])
                links += [p for p in zip(who[0][a].tolist(), who[1][b].tolist(), strict=True) if forest.joins(*p)]
            for own, count in zip(who, n, strict=True):
                at = np.flatnonzero(count)
                if len(at):
                    none = pa.nulls(len(at), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(own[at]), none, pa.array(count[at])], ["a", "b", "n"])
            if links:
                a, b = np.array(links, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.zeros_like(a))], ["a", "b", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest()
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for key in np.unique(keys).tolist():
                if key != last and held:
                    yield from bucket(last, pa.Table.from_batches(held), forest)
                    held = []
                at = np.flatnonzero(keys == key)
                held.append(batch.slice(int(at[0]), len(at)))
                last = key
        if held:
            yield from bucket(last, pa.Table.from_batches(held), forest)

    rows = described.mapInArrow(
        spread, "key long, block int, id long, copies long, unit binary, near array<int>"
    )
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long, n long")


def near_duplicate_vectors(
    vectors: DataFrame,
    least: float = 0.9,
    pivots: int | None = None,
    nearest: int = NEAREST,
    shared: int = SHARED,
    block: int = BLOCK,
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept``, one row per vector.

    Vectors link when their cosine is at least ``least``.  A vector that is null,
    empty, zero, or holds a null or non-finite component links with nothing, and so
    do vectors of different lengths.  Equal vectors enter the index once and count
    with all their copies.  Repeated rows count as copies.

    The number of ``pivots`` follows that of different vectors if it is not given.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    all_rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("vector"))
    all_rows = all_rows.withColumn("same", F.sha2(F.array_join(F.transform("vector", lambda x: x.cast("string")), ","), 256))
    all_rows = all_rows.select("vec_id", "same", "vector")
    nodes = (
        all_rows.where("vector is not null and vec_id is not null")
        .groupBy("same")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .checkpoint()
    )
    if pivots is None:
        pivots = min(MOST_PIVOTS, max(FEWEST_PIVOTS, nodes.count() // PER_PIVOT))
    points = choose_pivots(nodes, pivots)
    described = _describe(nodes, points, nearest, shared).checkpoint()
    lists = described.select(F.explode("near").alias("pivot")).groupBy("pivot").count().where(F.col("count") > block)
    split = {r["pivot"]: r["count"] // block + 1 for r in lists.collect()}
    found = _links(described, split, sum(len(p) for p in points), shared, least).checkpoint()
    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    known = (
        nodes.select("same", "id", "copies")
        .join(counts, F.col("id") == F.col("a"), "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select("same", F.coalesce("component", "id").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    )
    joined = all_rows.drop("vector").join(known, "same", "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
