"""Mixing sources to target weights along a low-discrepancy schedule.

The mix is a line of slots, each a block of equal word count.  Slot k takes the
point frac(k * golden ratio) and maps it through the sources' cumulative shares, so
every stretch of the line holds the sources in nearly their target proportions.
The n-th slot of a source takes the n-th block of that source's shuffled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm.running import with_running_totals
from docmart.tables import ensure_checkpoint_dir, read_table

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 1024
CHUNK = 1 << 16
MAX_REPEATS = 2


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words between ASCII white space."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            size = pa.array([len(t.as_py().split()) if t.is_valid else 0 for t in b.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), size], ["doc_id", "source", "size"])

    text = F.col("text").cast("binary")
    return docs.select("doc_id", "source", text).mapInArrow(count, "doc_id long, source string, size long")


def source_targets(sizes: list[int], weights: tuple[int, ...], budget: float, cap: float) -> list[float]:
    """Share ``budget`` times all words by the repeating ``weights``.

    No source gets more than ``cap`` times its own words; what exceeds that is shared
    again by weight among the others until no source is above.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets = [0.0] * len(sizes)
    left, open_ = budget * sum(sizes), set(range(len(sizes)))
    while open_:
        total = sum(weight[i] for i in open_)
        over = {i for i in open_ if left * weight[i] / total >= cap * sizes[i]}
        if not over:
            for i in open_:
                targets[i] = left * weight[i] / total
            break
        for i in over:
            targets[i] = float(cap * sizes[i])
        left -= sum(targets[i] for i in over)
        open_ -= over
    return targets


def schedule(spark: SparkSession, need: list[int]) -> DataFrame:
    """``slot``, ``source_no`` and ``turn``: who fills each slot, ``need[s]`` turns for source s.

    Slots are drawn in chunks; each chunk's count per source, summed over the chunks
    before it, numbers the turns without gathering a source's slots in one task.
    Draws beyond a source's need are left out, and turns that the points have not
    reached by the end follow after the last slot.
    """
    slots, sources = sum(need), len(need)
    if not slots:
        return spark.createDataFrame([], "slot long, source_no int, turn long")
    bounds = np.cumsum(need) / slots

    def draw(chunk: int) -> np.ndarray:
        k = np.arange(chunk * CHUNK, min(slots, (chunk + 1) * CHUNK))
        return np.minimum(np.searchsorted(bounds, k * GOLDEN % 1.0, side="right"), sources - 1)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for chunk in b.column(0).to_pylist():
                n = np.bincount(draw(chunk), minlength=sources)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(sources, chunk)), pa.array(np.arange(sources), pa.int32()), pa.array(n)],
                    ["chunk", "source_no", "n"],
                )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for chunk, before in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                who = draw(chunk)
                turn = np.empty(len(who), np.int64)
                for row in before:
                    own = np.flatnonzero(who == row["source_no"])
                    turn[own] = row["before"] + np.arange(len(own))
                keep = turn < np.array(need)[who]
                slot = chunk * CHUNK + np.flatnonzero(keep)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slot), pa.array(who[keep], pa.int32()), pa.array(turn[keep])],
                    ["slot", "source_no", "turn"],
                )

    chunks = spark.range((slots + CHUNK - 1) // CHUNK)
    counts = chunks.mapInArrow(tally, "chunk long, source_no int, n long")
    earlier = F.expr("coalesce(sum(n) over (partition by source_no order by chunk rows between unbounded preceding and 1 preceding), 0)")
    before = counts.withColumn("before", earlier).groupBy("chunk").agg(F.collect_list(F.struct("source_no", "before")))
    drawn = before.mapInArrow(place, "slot long, source_no int, turn long")
    reached = {r[0]: r[1] for r in counts.groupBy("source_no").agg(F.sum("n")).collect()}
    late = [(s, reached.get(s, 0), n) for s, n in enumerate(need) if reached.get(s, 0) < n]
    if not late:
        return drawn
    columns = [pa.array(c, t) for c, t in zip(zip(*late), (pa.int32(), pa.int64(), pa.int64()))]
    rest = spark.createDataFrame(pa.table(columns, ["source_no", "a", "b"])).select(
        "source_no", F.explode(F.sequence("a", F.col("b") - 1)).alias("turn")
    )
    return drawn.unionByName(rest.withColumn("slot", F.lit(slots) + F.col("turn") * sources + F.col("source_no")))


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    budget: float = 1.5,
    block_words: int = BLOCK_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """The mix and the documents it draws from.

    The first table has a row for each piece of a document in a slot: ``slot``,
    ``doc_id``, ``pass`` (0, or 1 for a repeat), ``first_word`` and ``words``.  The
    second has ``doc_id``, ``size``, ``source_size`` and ``target`` for every row.

    Sources are ordered by code point with null last; ``weights`` repeat over them.
    No document is used more than twice.  Shuffling goes by a hash of ``doc_id``, so
    reruns agree.  Documents without words are never taken; repeated rows count
    each.  Only totals per source come to the driver.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sized = word_counts(docs).withColumn("mixed", F.xxhash64("doc_id", F.lit("mix")))
    lined = with_running_totals(sized, [F.col("source").asc_nulls_last(), "mixed", "doc_id"], "size").checkpoint()
    totals = lined.groupBy("source").agg(F.sum("size").alias("size"), F.min("start").alias("begin")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    targets = source_targets(sizes, weights, budget, MAX_REPEATS)
    takes = [min(round(t), MAX_REPEATS * s) for t, s in zip(targets, sizes, strict=True)]
    # An Arrow table needs no Python workers to read it, as a list of rows would.
    plan = spark.createDataFrame(
        pa.table(
            {
                "source_no": pa.array(range(len(totals)), pa.int32()),
                "source": pa.array([r["source"] for r in totals], pa.string()),
                "source_size": pa.array(sizes, pa.int64()),
                "begin": pa.array([r["begin"] for r in totals], pa.int64()),
                "target": pa.array(targets, pa.float64()),
                "take": pa.array(takes, pa.int64()),
            }
        )
    )
    rows = lined.join(F.broadcast(plan), lined["source"].eqNullSafe(plan["source"])).drop("source")
    start = F.col("start") - F.col("begin") + F.col("pass") * F.col("source_size")
    used = (
        rows.where("size > 0")
        .withColumn("pass", F.explode(F.array(*map(F.lit, range(MAX_REPEATS)))))
        .withColumn("a", start)
        .withColumn("b", F.least(F.col("a") + F.col("size"), "take"))
        .where("a < b")
    )
    pieces = used.withColumn(
        "turn", F.explode(F.expr(f"sequence(a div {block_words}, (b - 1) div {block_words})"))
    ).select(
        "source_no",
        "turn",
        "doc_id",
        "row_no",
        "pass",
        (F.greatest("a", F.col("turn") * block_words) - F.col("a")).alias("first_word"),
        (F.least("b", (F.col("turn") + 1) * block_words) - F.greatest("a", F.col("turn") * block_words)).alias("words"),
    )
    slots = schedule(spark, [-(-t // block_words) for t in takes])
    # Slots grow with the words, though a plan takes them for few, so they are never broadcast.
    return slots.hint("merge").join(pieces, ["source_no", "turn"]), rows


def words_taken(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` (its source's) and ``taken``, a row for each document."""
    mixed, rows = mix(docs)
    taken = mixed.groupBy("row_no").agg(F.sum("words").alias("taken"))
    return rows.join(taken, "row_no", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return words_taken(read_table(spark, folder, "documents"))
