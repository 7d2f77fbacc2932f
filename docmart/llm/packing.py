"""Packing tokenised documents into fixed-length sequences.

Documents are cut only where they exceed a sequence.  Pieces are placed best-fit
first, then a local search exchanges pieces between sequences that are not full,
always increasing the sum of squared fills, until sequences run empty.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from docmart.tables import ensure_checkpoint_dir, read_table

CAPACITY = 4096
END = 1
# Pieces that one task packs together.  Each group leaves about one sequence part-filled.
GROUP = 40_000
BATCH_BYTES = 8 << 20


class WordEncoder:
    """Token ids of texts, tokenising each distinct word once.

    Valid for a vocabulary whose tokens never span white space and which lower-cases
    text, as the tests check for whole documents.  ``encode`` returns little-endian
    unsigned 32-bit ids.  Words of lower-case letters go straight to the BPE model,
    others through the whole tokenizer.

    Once more than ``words`` words are known, they become the older ones and replace
    those before them.  A word that is met again returns from there, so rare words go
    and frequent ones stay, at most about twice ``words`` in all.
    """

    def __init__(self, path: str, words: int = 250_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = words
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        # Byte-level models write each byte as a printable character: itself, or the next one from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}

    def _ids(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            spelled = word.decode("latin-1").translate(self.letters)
            return np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], "<u4").tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, word: bytes) -> bytes:
        if word in self.older:
            ids = self.older[word]
        # A full stop or comma after a letter or digit is always a token of its own.
        elif len(word) > 1 and word[-1:] in b".," and word[-2:-1].isalnum():
            ids = (self.known.get(word[:-1]) or self._learn(word[:-1])) + (
                self.known.get(word[-1:]) or self._learn(word[-1:])
            )
        else:
            ids = self._ids(word)
        self.known[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self.known) > self.words:
            self.known, self.older = {}, self.known
        known, learn = self.known, self._learn
        words = text.lower()
        if any(token in words for token in self.special):
            # Special tokens count as such only as they are written.
            return b"".join([known.get(w) or learn(w) for w in text.split()])
        return b"".join([known.get(w) or learn(w) for w in words.split()])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps the words it has learned from one task to the next."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id``, ``piece``, ``start`` and ``ids`` (little-endian unsigned 32-bit) of every document.

    A document's ids end with the id 1; one longer than ``capacity`` is cut into
    pieces of that length.  A null text counts as empty and gives just the end id.
    ``tokenizer`` is the path of a vocabulary file that every executor can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = np.array([END], "<u4").tobytes()
        names = ["doc_id", "piece", "start", "ids"]
        rows: list[tuple] = []
        size = 0

        def out() -> pa.RecordBatch:
            types = (pa.int64(), pa.int32(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), capacity * 4)):
                    rows.append((doc, piece, at // 4, ids[at : at + capacity * 4]))
                size += len(ids)
                if size > BATCH_BYTES:
                    yield out()
                    rows, size = [], 0
        if rows:
            yield out()

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, piece int, start long, ids binary"
    )


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Pieces by sequence: largest first, each into the fullest sequence it fits."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set when some sequence has room for exactly r more tokens
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        by_room[room - size].append(b)
        rooms |= 1 << (room - size)
    return bins


def offers(own: list[int], sizes: np.ndarray) -> dict[int, tuple[int, ...]]:
    """By total size, one piece or two of ``own``; pieces of equal size are alike, so one of each size will do."""
    by_size: dict[int, list[int]] = defaultdict(list)
    for i in own:
        by_size[int(sizes[i])].append(i)
    found = {a + b: (by_size[a][0], by_size[b][0]) for a, b in combinations(by_size, 2)}
    found |= {2 * a: tuple(alike[:2]) for a, alike in by_size.items() if len(alike) > 1}
    return found | {a: (alike[0],) for a, alike in by_size.items()}


def local_search(bins: list[list[int]], sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty as many part-filled sequences as exchanges can.

    The emptiest sequence gives.  It moves one or two pieces, or trades them for a smaller
    one, with the part-filled sequence that gains most without overflowing.  The taker was
    at least as full, so every exchange raises the sum of squared fills and the search ends.
    A giver that runs out of exchanges stays as it is, and the next emptiest one gives.  The
    search is over when all have given, or when no fewer sequences could hold the pieces.
    """
    fill = np.array([sizes[b].sum() for b in bins], np.int64)
    part = np.flatnonzero(fill < capacity)
    rank = part[np.argsort(fill[part], kind="stable")]
    home = np.full(len(sizes), -1)
    for b in part:
        home[bins[b]] = b
    pieces = np.flatnonzero(home >= 0)
    # What a taker can give back: nothing, or one of its pieces.
    back = np.concatenate([np.full(len(part), -1), pieces])
    returned = np.concatenate([np.zeros(len(part), np.int64), sizes[pieces]])
    spare = len(bins) - -(-int(sizes.sum()) // capacity)
    for giver in rank.tolist():
        room = capacity - fill
        room[fill < fill[giver]] = 0
        room[giver] = 0
        # Nothing can empty a sequence that holds more than all others can take.
        if not spare or fill[giver] > room[part].sum():
            break
        while bins[giver]:
            groups = offers(bins[giver], sizes)
            totals = np.array(sorted(groups))
            at = np.concatenate([part, home[pieces]])
            # The largest offer that fits each taker once it has given back its piece.
            fits = np.searchsorted(totals, returned + room[at], side="right") - 1
            gain = np.where((fits >= 0) & (room[at] > 0), totals[fits] - returned, 0)
            k = int(gain.argmax())
            if gain[k] <= 0:
                break
            group, taker = groups[int(totals[fits[k]])], int(at[k])
            bins[giver] = [i for i in bins[giver] if i not in group]
            bins[taker] += group
            home[list(group)] = taker
            if back[k] >= 0:
                bins[taker].remove(int(back[k]))
                bins[giver].append(int(back[k]))
                home[back[k]] = giver
            fill[giver] -= gain[k]
            fill[taker] += gain[k]
            room[taker] -= gain[k]
        spare -= not bins[giver]
    return [b for b in bins if b]


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``.

    Rows are dealt at random into groups of about ``group``, each packed by one task.
    Other columns, which should be narrow, travel along.  Repeated rows are packed
    each for itself.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    stored = pieces.checkpoint()
    groups = max(1, -(-stored.count() // group))
    dealt = stored.withColumn("group__", F.pmod(F.xxhash64(*stored.columns, F.monotonically_increasing_id()), F.lit(groups)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.RecordBatch]] = defaultdict(list)
        last = None

        def packed(key: int) -> pa.RecordBatch:
            rows = pa.Table.from_batches(held.pop(key)).combine_chunks()
            sizes = rows["length"].to_numpy().astype(np.int64)
            where, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int32)
            for n, b in enumerate(local_search(best_fit(sizes, capacity), sizes, capacity)):
                where[b] = key << 32 | n
                offset[b] = np.cumsum(sizes[b]) - sizes[b]
            rows = rows.drop_columns("group__")
            return rows.append_column("sequence_id", pa.array(where)).append_column("offset", pa.array(offset))

        for batch in batches:
            keys = batch.column("group__").to_numpy()
            for key in np.unique(keys).tolist():  # sorted, so a new key ends the one before
                if last is not None and key != last:
                    yield from packed(last).to_batches()
                at = np.flatnonzero(keys == key)
                held[key].append(batch.slice(int(at[0]), len(at)))
                last = key
        if last is not None:
            yield from packed(last).to_batches()

    schema = StructType(stored.schema.fields).add("sequence_id", LongType()).add("offset", IntegerType())
    return dealt.repartition(groups, "group__").sortWithinPartitions("group__").mapInArrow(run, schema)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.  The ids themselves stay behind: ``token_pieces``
    gives them, to be joined by ``doc_id`` and ``piece`` when sequences are written.
    """
    pieces = token_pieces(docs, tokenizer, capacity).select(
        "doc_id",
        "piece",
        "start",
        (F.length("ids") / 4).cast("int").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
    )
    return assign_sequences(pieces, capacity)


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    return pack(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
