"""Exact duplicates: whole texts inserted into compressed radix tries.

Rows with the same length and content hash meet in one partition, where a
Patricia trie over the full bytes decides which texts are equal.  The node that
ends a text owns it: it keeps the smallest id and the number of copies.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from hashlib import sha256
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.tables import read_table

TRIE_BYTES = 48 << 20
BATCH_BYTES = 8 << 20

Entry = tuple[bytes, int | None, int]


class Node:
    """A compressed edge and what hangs below it."""

    __slots__ = ("copies", "label", "next", "owner")

    def __init__(self, label: bytes, owner: int | None = None, copies: int = 0):
        self.label, self.owner, self.copies = label, owner, copies
        self.next: dict[int, Node] = {}


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


def smaller(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


class Trie:
    """Patricia trie from byte strings to (smallest id, copies), within a memory budget.

    Above ``budget`` bytes the largest subtree below the root moves to a temporary
    file of the task, and later strings of that subtree go straight there.
    ``entries`` reads each such file back into a trie of its own, which begins where
    the file's strings first differ.  A string that is alone in its trie stays there,
    however long it is.  All strings added have to start with ``prefix``.
    """

    def __init__(self, budget: int = TRIE_BYTES, prefix: bytes = b""):
        self.budget, self.prefix, self.depth = budget, prefix, len(prefix)
        self.root = Node(b"")
        self.held: dict[int, int] = {}
        self.spilled: dict[int, BinaryIO] = {}

    def add(self, key: bytes, owner: int | None, copies: int = 1) -> None:
        branch = key[self.depth] if len(key) > self.depth else -1
        if branch in self.spilled:
            pickle.dump((key, owner, copies), self.spilled[branch])
            return
        node, at = self.root, self.depth
        while at < len(key):
            child = node.next.get(key[at])
            if child is None:
                child = node.next[key[at]] = Node(key[at:])
                self.held[branch] = self.held.get(branch, 0) + len(key) - at + 200
                node = child
                break
            if not key.startswith(child.label, at):
                n = _shared(child.label, key[at : at + len(child.label)])
                fork = node.next[key[at]] = Node(child.label[:n])
                child.label = child.label[n:]
                fork.next[child.label[0]] = child
                child = fork
            node, at = child, at + len(child.label)
        node.owner = smaller(node.owner, owner)
        node.copies += copies
        if self.full():
            self._spill()

    def full(self) -> bool:
        if sum(self.held.values()) <= self.budget:
            return False
        return len(self.root.next) > 1 or any(child.next for child in self.root.next.values())

    def _spill(self) -> None:
        branch = max(self.held, key=self.held.get)
        del self.held[branch]
        self.spilled[branch] = out = tempfile.TemporaryFile()
        for entry in self._walk(self.root.next.pop(branch), self.prefix):
            pickle.dump(entry, out)

    def _walk(self, top: Node, prefix: bytes) -> Iterator[Entry]:
        stack = [(top, prefix)]
        while stack:
            node, prefix = stack.pop()
            text = prefix + node.label
            if node.copies:
                yield text, node.owner, node.copies
            stack += [(child, text) for child in node.next.values()]

    def entries(self) -> Iterator[Entry]:
        """Every distinct string with its owner and copies."""
        yield from self._walk(self.root, self.prefix)
        self.root = Node(b"")
        waiting = list(self.spilled.values())
        while waiting:
            file = waiting.pop()
            below = Trie(self.budget, _common_prefix(key for key, _, _ in _read(file)))
            for entry in _read(file):
                below.add(*entry)
            file.close()
            yield from below._walk(below.root, below.prefix)
            waiting += below.spilled.values()


def _read(file: BinaryIO) -> Iterator[Entry]:
    """The entries of a spilled subtree, from the start."""
    file.seek(0)
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _common_prefix(keys: Iterator[bytes]) -> bytes:
    common = next(keys)
    for key in keys:
        if not key.startswith(common):
            common = common[: _shared(common, key)]
    return common


def squeezed(text: Column | str) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[0]) + 64
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the copies that lie in one input partition, so a huge group sends one text per task."""

    def merged() -> Iterator[Entry]:
        trie = Trie(budget=1 << 62)
        room = TRIE_BYTES
        for batch in batches:
            for key, owner in zip(batch.column(0), batch.column(1), strict=True):
                trie.add(key.as_py(), owner.as_py())
            if sum(trie.held.values()) > room:
                yield from trie.entries()
                trie = Trie(budget=1 << 62)
        yield from trie.entries()

    yield from _batches(merged(), ["key", "owner", "copies"], [pa.binary(), pa.int64(), pa.int64()])


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Final owner of every distinct text of a partition."""

    def owners() -> Iterator[tuple]:
        trie = Trie()
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                trie.add(*(x.as_py() for x in row))
        for key, owner, copies in trie.entries():
            yield sha256(memoryview(key)[8:]).digest(), owner, copies

    yield from _batches(owners(), ["sha", "keep_id", "group_size"], [pa.binary(), pa.int64(), pa.int64()])


def text_owners(docs: DataFrame) -> DataFrame:
    """``sha`` (of the squeezed text), ``keep_id`` and ``group_size``: one row per distinct text."""
    text = docs.select(squeezed("text").alias("t"), "doc_id")
    keyed = text.select(F.concat(F.unhex(F.lpad(F.hex(F.xxhash64("t")), 16, "0")), F.col("t").cast("binary")), "doc_id")
    merged = keyed.mapInArrow(_combine, "key binary, owner long, copies long")
    met = merged.repartition(F.length("key"), F.substring("key", 1, 8))
    return met.mapInArrow(_own, "sha binary, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after each run of ASCII white space became one
    space; a null text counts as empty.  Of equal texts the smallest ``doc_id``
    stays.  Rows that repeat a ``doc_id`` with its text share one verdict, and rows
    without a ``doc_id`` stay only if no copy has one.  Very long texts are compared
    whole.  An empty table gives an empty result.
    """
    marked = docs.select("doc_id", F.unhex(F.sha2(squeezed("text"), 256)).alias("sha"))
    return marked.join(text_owners(docs), "sha").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents and the one that stays of each group."""
    return exact_duplicates(read_table(spark, folder, "documents"))
