"""Near-duplicate documents by SimHash, matched through fuzzy Golay-code keys.

A fingerprint is cut into segments of 23, 23 and 18 bits (the last one padded).
The binary Golay code of length 23 is perfect: every word lies within 3 bits of
exactly one codeword.  A segment's keys are the codewords within 4 bits of it (one
to six), and then any two segments that differ in at most 2 bits share a key: the
codeword of a word half-way between them lies within 4 bits of both.  When two
fingerprints differ in at most 4 bits, two of their three segments differ in at
most 2 bits each.  So joining on a key for each of two segments finds every such
pair, and the bit distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm.links import Forest, connected_components, spanning_links
from docmart.tables import ensure_checkpoint_dir, read_table

# Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY = 0b110001110101
MAX_BITS = 4
SEGMENTS = ((0, 23), (23, 23), (46, 18))
# Fingerprints of one bucket that a task holds at once; larger buckets are split.
BLOCK = 100_000
SMALL = 16


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of the words' shingles; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    first = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(first[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.fromiter(map(xxh64_intdigest, (joined[a:b] for a, b in spans), repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint's 64 bits as a long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter(
                (fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)), np.uint64, batch.num_rows
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fp long")


def error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """For each of the 2,048 syndromes, the up to six error patterns of at most 4 bits, and their number."""
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            found[int(_syndrome(np.array([word]))[0])].append(word)
    table = np.zeros((2048, 6), np.int64)
    for s, words in enumerate(found):
        table[s, : len(words)] = words
    return table, np.array([len(x) for x in found])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word on division by the generator."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY << (bit - 11)), rest)
    return rest


def segment_keys(words: np.ndarray, patterns: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Indices (the leading 12 bits) of the codewords within 4 bits of each word, and how many there are."""
    table, count = patterns
    s = _syndrome(words)
    return (words[:, None] ^ table[s]) >> 11, count[s]


def bucket_keys(fps: np.ndarray, patterns: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All keys of each fingerprint as (row, key): one codeword index for each of two segments."""
    words = [(fps >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    parts = [segment_keys(w, patterns) for w in words]
    rows, keys = [], []
    for pair, (i, j) in enumerate(combinations(range(3), 2)):
        (a, na), (b, nb) = parts[i], parts[j]
        for x in range(6):
            for y in range(6):
                row = np.flatnonzero((na > x) & (nb > y))
                rows.append(row)
                keys.append(pair << 24 | a[row, x] << 12 | b[row, y])
    return np.concatenate(rows), np.concatenate(keys)


def _bucket_rows(nodes: DataFrame, split: dict[int, int]) -> DataFrame:
    """One row per fingerprint and key; a key in ``split`` is cut into that many blocks, met pair by pair."""
    patterns = error_patterns()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                batch = whole.slice(at, 4096)
                ids = batch.column(0).to_numpy()
                fps = batch.column(1).to_numpy().view(np.uint64)
                row, key = bucket_keys(fps, patterns)
                if split:
                    hot = np.isin(key, np.fromiter(split, np.int64))
                    more = [
                        (r, k | min(own, b) << 27 | max(own, b) << 45)
                        for r, k in zip(row[hot].tolist(), key[hot].tolist(), strict=True)
                        for own in [int(fps[r] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % split[k]]
                        for b in range(split[k])
                    ]
                    row, key = row[~hot], key[~hot]
                    if more:
                        extra = np.array(more, np.int64)
                        row, key = np.concatenate((row, extra[:, 0])), np.concatenate((key, extra[:, 1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(ids[row]), pa.array(fps[row].view(np.int64))], ["key", "id", "fp"]
                )

    return nodes.select("id", "fp").mapInArrow(run, "key long, id long, fp long")


def _crowded(nodes: DataFrame, block: int) -> dict[int, int]:
    """Keys estimated to hold more than ``block`` fingerprints, with the number of blocks to cut them into.

    The estimate only plans the work: any split gives the same links.
    """
    n = nodes.count()
    if n <= block:
        return {}
    share = min(1.0, 200_000 / n)
    counts = _bucket_rows(nodes.sample(share, seed=7), {}).groupBy("key").count()
    return {r["key"]: int(r["count"] / share / block) + 1 for r in counts.where(F.col("count") / share > block).collect()}


def _links(rows: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints of a bucket within ``max_bits`` bits."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """Sorted rows in runs that never cut a bucket in two."""
        rest: list[np.ndarray] | None = None
        for batch in batches:
            cols = [batch.column(i).to_numpy() for i in range(3)]
            cols = cols if rest is None else [np.concatenate(x) for x in zip(rest, cols, strict=True)]
            if not len(cols[0]):
                continue
            cut = int(np.searchsorted(cols[0], cols[0][-1]))
            rest = [c[cut:] for c in cols]
            if cut:
                yield tuple(c[:cut] for c in cols)
        if rest is not None:
            yield tuple(rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest()
        for key, ids, fps in groups(batches):
            fps = fps.view(np.uint64)
            found: list[tuple[int, int]] = []
            first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            sizes = np.diff(np.concatenate((first, [len(key)])))
            small = np.repeat(sizes <= SMALL, sizes)
            for lag in range(1, SMALL):
                i = np.flatnonzero((key[lag:] == key[:-lag]) & small[lag:])
                if not len(i):
                    break
                i = i[np.bitwise_count(fps[i] ^ fps[i + lag]) <= max_bits]
                found += zip(ids[i].tolist(), ids[i + lag].tolist(), strict=True)
            for at, n in zip(first[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist(), strict=True):
                own, who = fps[at : at + n], ids[at : at + n].tolist()
                near = lambda i, others, own=own: np.bitwise_count(own[others] ^ own[i]) <= max_bits
                found += [(who[i], who[j]) for i, j in spanning_links(n, near)]
            found = [x for x in found if forest.joins(*x)]
            if found:
                pairs = np.array(found, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` (smallest reachable ``doc_id``) of every document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits (4
    at most, which is what the keys guarantee).  A null or empty text has no words
    and the fingerprint 0, linked like any other.  Repeated rows share a
    fingerprint and so a component.  A row without ``doc_id`` names no component
    and gets that of its fingerprint.  An empty table gives an empty result.

    Equal fingerprints are merged before the search, so large groups of copies
    cost one entry.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys find pairs within {MAX_BITS} bits only")
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    nodes = marked.groupBy("fp").agg(F.min("doc_id").alias("id")).where("id is not null")
    # Each small row becomes dozens of keys, so the rows go to all tasks, not to the few that their size asks for.
    nodes = nodes.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id").checkpoint()
    links = _links(_bucket_rows(nodes, _crowded(nodes, block)), max_bits)
    groups = nodes.join(connected_components(links), F.col("id") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(groups, "fp", "left").select("doc_id", "fp", "component_id")


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
