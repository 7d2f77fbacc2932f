"""Toxic documents by their maximum-scoring passages.

Every word has a score: the log-odds of its use in toxic against clean documents,
under a Dirichlet prior from both classes' rates.  Words without evidence of toxicity
cost a little, so a document's running sum falls except over toxic passages.  One
linear scan finds all its maximal segments.  The Karlin-Altschul law for the extreme
scores of random sequences turns each segment's score and the document's length into
an expected number of such segments by chance, and a logistic curve over the summed
evidence gives the final score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.tables import ensure_checkpoint_dir, read_table

# At most so many labelled documents fit the model, and so many words and word
# beginnings are kept in it.
SAMPLE = 20_000
FEATURES = 200_000
# Rates of use are weighed as if this share of the documents were toxic, whatever the labels
# hold, and the prior counts for this part of them.  A word's odds then depend on its two rates only.
TOXIC_SHARE = 0.1
PRIOR = 1 / 6
# A word counts as toxic from this significance (the root of its likelihood ratio) and this log-odds on.
MIN_Z = 4.0
MIN_ODDS = 3.0
DRIFT = 0.05
# Words added to every document's length, so that one odd word in a short text proves little.
SPREAD = 200
STEMS = range(4, 8)
THRESHOLD = 0.3
WORD = re.compile(r"\w+")


def features(word: str) -> list[str]:
    """The word itself and its beginnings, which catch inflected and compound forms."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


@dataclass
class ToxicityModel:
    """Word scores, the extreme-value constants and the final logistic curve."""

    scores: dict[str, float]
    decay: float = 1.0
    rate: float = 1.0
    drift: float = DRIFT
    slope: float = 1.0
    bias: float = -3.0

    def word_score(self, word: str) -> float:
        return max((self.scores.get(f, 0.0) for f in features(word)), default=0.0)

    def evidence(self, marks: np.ndarray, length: int) -> float:
        """Summed significance, in nats, of a document's maximal segments."""
        total = 0.0
        for _, _, score in segments(marks, self.drift):
            chance = self.rate * (length + SPREAD) * np.exp(-self.decay * score)
            total += max(0.0, -np.log(max(chance, 1e-300)))
        return total

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-(self.bias + self.slope * np.log1p(evidence)))))


def segments(marks: np.ndarray, drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, end, score) in linear time.

    ``marks`` has a row for each word that scores above zero: its position and
    score; every other word scores ``-drift``.  Segments follow Ruzzo and Tompa:
    a new one merges with earlier ones as long as that raises the score.  Each keeps
    the place of the last one before it that starts from a lower sum, so that no
    later search passes over the same segments again.
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, last lower one
    total, last = 0.0, 0
    for at, score in marks.tolist():
        at = int(at)
        total -= drift * (at - last)
        start, end, left, right = at, at + 1, total, total + score
        total, last = right, at + 1
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= left:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= right:
                break
            start, _, left, _, before = found[lower]
            del found[lower:]
            lower = before
        found.append((start, end, left, right, lower))
    return [(a, b, right - left) for a, b, left, right, _ in found]


def _marks(text: str, scores: dict[str, float], model: ToxicityModel) -> tuple[np.ndarray, int]:
    words = WORD.findall(text.lower())
    got = scores.get
    values = [got(w) for w in words]
    for i, v in enumerate(values):
        if v is None:
            values[i] = scores[words[i]] = model.word_score(words[i])
    line = np.array(values, np.float64)
    at = np.flatnonzero(line)
    return np.column_stack((at, line[at])), len(words)


def _word_tables(sample: DataFrame) -> DataFrame:
    """``feature``, ``toxic`` and ``docs``: how many sampled documents of each class use it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = set(WORD.findall((text.as_py() or "").lower()))
                counts[toxic].update({f for w in words for f in features(w)} | {""})
        for toxic, found in enumerate(counts):
            items = list(found.items())
            for i in range(0, len(items), 100_000):
                names, n = zip(*items[i : i + 100_000], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array([toxic] * len(n), pa.int32()), pa.array(n, pa.int64())],
                    ["feature", "toxic", "docs"],
                )

    return sample.select("text", "toxic").mapInArrow(run, "feature string, toxic int, docs long")


def _extremes(sample: DataFrame, model: ToxicityModel) -> list:
    """Each sampled document's label, length and maximal segments' best score and evidence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            rows = []
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                marks, length = _marks(text.as_py() or "", known, model)
                rows.append((toxic, length, len(marks), model.evidence(marks, length)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*rows, strict=True)], ["toxic", "length", "hits", "evidence"]
            ) if rows else batch.slice(0, 0).select([])

    return sample.select("text", F.col("toxic").cast("long")).mapInArrow(
        run, "toxic long, length long, hits long, evidence double"
    ).collect()


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, features_kept: int = FEATURES) -> ToxicityModel:
    """Learn from at most ``sample`` documents with a ``toxic`` label of 0 or 1.

    Documents are chosen by a hash of their id.  With labels of one class only, no
    word counts as toxic.  Null labels, and labels without a document, are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = (
        labels.where("toxic in (0, 1)")
        .select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id", "toxic")
        .limit(sample)
    )
    known = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["id"]).select("text", "toxic").checkpoint()
    counts = _word_tables(known).groupBy("feature").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("docs")).otherwise(0)).alias("y1"),
        F.sum(F.when(F.col("toxic") == 0, F.col("docs")).otherwise(0)).alias("y0"),
    ).checkpoint()
    n = counts.where("feature = ''").first()
    if n is None or not n.y1 or not n.y0:
        return ToxicityModel({})
    toxic, clean = TOXIC_SHARE * F.col("y1") / n.y1, (1 - TOXIC_SHARE) * F.col("y0") / n.y0
    prior = PRIOR * (toxic + clean)

    def odds(rate: Column, total: float) -> Column:
        return F.log((rate + prior) / (total + PRIOR - rate - prior + 1e-4))

    def term(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    # The likelihood ratio of the word's use against the class, from the counts themselves.
    cells = [F.col("y1"), F.col("y0"), n.y1 - F.col("y1"), n.y0 - F.col("y0")]
    sums = [F.col("y1") + F.col("y0"), n.y1 + n.y0 - F.col("y1") - F.col("y0"), F.lit(n.y1), F.lit(n.y0)]
    ratio = 2 * (sum(map(term, cells)) - sum(map(term, sums)) + term(F.lit(n.y1 + n.y0)))
    delta, z = odds(toxic, TOXIC_SHARE) - odds(clean, 1 - TOXIC_SHARE), F.sqrt(F.greatest(ratio, F.lit(0.0)))
    best = counts.where("feature <> ''").select("feature", delta.alias("d"), z.alias("z")).where((F.col("z") > MIN_Z) & (F.col("d") > MIN_ODDS))
    top = best.orderBy(F.desc("z"), "feature").limit(features_kept).collect()
    model = ToxicityModel({r.feature: r.d for r in top})

    # Chance law from the clean documents: the rate of scoring words there, and their scores.
    clean = [r for r in _extremes(known, model) if not r.toxic]
    rate = (sum(r.hits for r in clean) + 1) / (sum(r.length for r in clean) + 1)
    typical = float(np.mean([r.d for r in top])) if top else 1.0
    # Scores must fall over clean text, or its running sum would have no extremes.
    model.drift = max(DRIFT, 2 * rate * typical)
    low, high = 1e-6, 20.0
    for _ in range(60):  # the decay solves E[exp(decay * score)] = 1 over clean words
        mid = (low + high) / 2
        if rate * np.exp(mid * typical) + (1 - rate) * np.exp(-mid * model.drift) > 1:
            high = mid
        else:
            low = mid
    model.decay, model.rate = low, rate
    scored = _extremes(known, model)
    x = np.log1p([r.evidence for r in scored])
    y = np.array([r.toxic for r in scored], float)
    weights = np.zeros(2)
    design = np.column_stack((np.ones_like(x), x))
    for _ in range(50):  # Newton steps with a light penalty, so separable classes stay finite
        p = 1 / (1 + np.exp(-design @ weights))
        grad = design.T @ (y - p) - 0.1 * weights
        weights += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), grad)
    model.bias, model.slope = map(float, weights)
    return model


def scorer(model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A column function that gives a text's score; null and empty texts get the lowest one."""

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        for batch in batches:
            values = []
            for text in batch:
                marks, length = _marks(text.as_py() or "", known, model)
                values.append(model.probability(model.evidence(marks, length)))
                if len(known) > 1_000_000:
                    known.clear()
            yield pa.array(values, pa.float64())

    return run


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out quarter."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", scorer(model)("text").alias("score")).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
