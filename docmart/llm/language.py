"""The language of a text by rank-order profiles of its n-grams.

A language's profile lists its most frequent letter sequences of one to three characters,
in order of frequency.  A document gets the same kind of list from its whole text.  The
out-of-place distance sums how far each of its n-grams stands from its place in a profile;
the language with the smallest distance is the document's.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.tables import read_table

# N-grams in a profile, and in the list of a document.
PROFILE = 1000
UNKNOWN = "und"
# Characters of a text that are taken apart at once.
PIECE = 1_000_000
SPACE = 32
BITS = 21  # enough for any code point; three of them fit a 64-bit key


@cache
def _kinds() -> np.ndarray:
    """For each code point 2 for a letter, 1 for a combining mark, else 0."""
    kind = {"L": 2, "M": 1}
    return np.array([kind.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.uint8)


def ngrams(text: str, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of the n-grams of a whole text, most frequent first; ties by key.

    Words are lower-cased runs of letters and marks with a space on either side, and no n-gram
    spans two words.  Texts without a letter have none.
    """
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters, before = False, [SPACE]
    for at in range(0, len(text), PIECE):
        raw = text[at : at + PIECE].lower().encode("utf-32-le", "surrogatepass")
        chars = np.frombuffer(raw, np.uint32).astype(np.int64)
        kind = _kinds()[chars]
        letters = letters or bool((kind == 2).any())
        chars[kind == 0] = SPACE
        # The last two characters are repeated, as n-grams reach over the edge of a piece.
        known = len(before)
        chars = np.concatenate((before, chars, [SPACE] if at + PIECE >= len(text) else []))
        chars = chars.astype(np.int64)
        fresh = np.arange(len(chars)) >= known
        keep = (chars != SPACE) | np.roll(chars != SPACE, 1)
        keep[0] = True
        chars, fresh = chars[keep], fresh[keep]
        word = chars != SPACE
        two = chars[:-1] | chars[1:] << BITS
        three = two[:-1] | chars[2:] << 2 * BITS
        found = np.concatenate((chars[word & fresh], two[fresh[1:]], three[(word[1:-1]) & fresh[2:]]))
        new, n = np.unique(found, return_counts=True)
        if len(keys):
            new, where = np.unique(np.concatenate((keys, new)), return_inverse=True)
            n = np.bincount(where, np.concatenate((counts, n))).astype(np.int64)
        keys, counts, before = new, n, chars[-2:]
    if not letters:
        return keys[:0], counts[:0]
    order = np.lexsort((keys, -counts))[:most]
    return keys[order], counts[order]


@dataclass
class Profiles:
    """Each language's place for every n-gram that any profile holds."""

    langs: list[str]
    keys: np.ndarray
    places: np.ndarray  # a row per key, a column per language
    size: int = PROFILE

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and by what share the next one is further away."""
        own, _ = ngrams(text or "", self.size)
        if not len(own) or not self.langs:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.keys, own), len(self.keys) - 1)
        known = self.keys[at] == own
        moved = np.abs(self.places[at[known]] - np.flatnonzero(known)[:, None]).sum(axis=0)
        distance = moved + self.size * int((~known).sum())
        order = np.argsort(distance, kind="stable")
        best = float(distance[order[0]])
        other = float(distance[order[1]]) if len(order) > 1 else float(self.size * len(own))
        return self.langs[order[0]], (other - best) / other if other else 0.0


def fit(docs: DataFrame, size: int = PROFILE) -> Profiles:
    """Profiles of every ``lang`` from all ``docs`` that have one and a text with letters.

    Counts are summed per task before they are shuffled.  Only the profiles, ``size`` rows
    per language, come to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        total = 0

        def merged() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
                n = np.bincount(where, np.concatenate([c for _, c in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(n)], ["lang", "gram", "n"]
                )

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = ngrams(text.as_py())
                held.setdefault(lang, []).append(found)
                total += len(found[0])
                if total > 5_000_000:
                    yield from merged()
                    held, total = {}, 0
        yield from merged()

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.withColumn("place", place).where(F.col("place") <= size).select("lang", "gram", "place").collect()
    langs = sorted({r.lang for r in rows})
    keys = np.unique(np.array([r.gram for r in rows], np.int64))
    places = np.full((len(keys), len(langs)), size, np.int64)
    column = {lang: i for i, lang in enumerate(langs)}
    if rows:
        at = np.searchsorted(keys, [r.gram for r in rows])
        places[at, [column[r.lang] for r in rows]] = [r.place - 1 for r in rows]
    return Profiles(langs, keys, places, size)


def predictor(profiles: Profiles) -> Column:
    """A column function from a text to a struct of ``lang`` and ``score``.

    The score is 0 where two languages are equally near and approaches 1 as the next
    one falls behind.  Null texts and texts without a letter are ``und`` with score 0.
    """

    @F.arrow_udf("lang string, score double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [profiles.predict(text.as_py()) for text in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["lang", "score"],
            )

    return run


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the ``lang`` values outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    profiles = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predictor(profiles)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
