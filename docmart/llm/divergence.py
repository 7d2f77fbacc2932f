"""How the vocabulary of each source differs from the other sources of its language.

Texts repeat across a corpus, so equal texts of a language are collapsed first: each is
taken apart once, and its counts are weighed by how often every source holds it.  Word
rates are whole numbers, so results do not depend on the order of summation.  The distance
of two sources is evaluated sparsely: words that a source lacks all have the same small
rate there, so only words that both sources hold are met one by one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.tables import ensure_checkpoint_dir, read_table

# A language keeps the words found in at least so many of its documents.
LEAST_DOCS = 30
# Added to every count, so that unseen words have a rate too.
SMOOTHING = 5
# Rates are parts of a thousand million.
UNIT = 1_000_000_000
TOP_TERMS = 50
# ASCII letters, lower-cased before, and all bytes of other characters.
TERM = re.compile(rb"[a-z\x80-\xff]+")
GAP = re.compile(rb"[^a-z\x80-\xff]")
PIECE = 8 << 20


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text in pieces that end between words."""
    at = 0
    while at < len(text):
        cut = GAP.search(text, at + PIECE)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def _count_terms(texts: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``docs`` and ``n`` from distinct texts and their sources."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs: dict[tuple, Counter] = defaultdict(Counter)
        uses: dict[tuple, Counter] = defaultdict(Counter)

        def summed() -> Iterator[pa.RecordBatch]:
            for (lang, source), n in uses.items():
                terms, own = list(n), docs[lang, source]
                for at in range(0, len(terms), 50_000):
                    part = terms[at : at + 50_000]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([lang] * len(part), pa.string()),
                            pa.array([source] * len(part), pa.string()),
                            pa.array(part, pa.binary()),
                            pa.array([own[t] for t in part], pa.int64()),
                            pa.array([n[t] for t in part], pa.int64()),
                        ],
                        ["lang", "source", "term", "docs", "n"],
                    )

        for batch in batches:
            for lang, text, sources in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                found: Counter = Counter()
                for piece in _pieces(text.as_py().lower()):
                    found.update(TERM.findall(piece))
                for s in sources:
                    key, copies = (lang, s["source"]), s["copies"]
                    if copies == 1:
                        docs[key].update(found.keys())
                        uses[key].update(found)
                    else:
                        docs[key].update(dict.fromkeys(found, copies))
                        uses[key].update({t: n * copies for t, n in found.items()})
            if sum(map(len, uses.values())) > 1_000_000:
                yield from summed()
                docs.clear()
                uses.clear()
        yield from summed()

    return texts.mapInArrow(run, "lang string, source string, term binary, docs long, n long")


def _shared(postings: DataFrame) -> DataFrame:
    """For sources ``a`` and ``b``: what the words that both hold change in their distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list] = defaultdict(list)
            for lang, held in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                by_lang[lang].append(held)
            for lang, terms in by_lang.items():
                unseen = {h["source"]: h["unseen"] for held in terms for h in held}
                names = list(unseen)
                place, z = {s: i for i, s in enumerate(names)}, np.array(list(unseen.values()), np.int64)
                step = max(1, 1_000_000 // len(names))
                for at in range(0, len(terms), step):
                    rate = np.full((len(terms[at : at + step]), len(names)), -1, np.int64)
                    for row, held in zip(rate, terms[at : at + step], strict=True):
                        row[[place[h["source"]] for h in held]] = [h["rate"] for h in held]
                    for i, name in enumerate(names):
                        both = rate[rate[:, i] >= 0]
                        own = both[:, i, None]
                        change = np.abs(own - both) - np.abs(own - z) - np.abs(both - z[i]) + np.abs(z[i] - z)
                        value = np.where(both >= 0, change, 0).sum(axis=0)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(names)), pa.array([name] * len(names)), pa.array(names), pa.array(value)],
                            ["lang", "a", "b", "value"],
                        )

    by_term = postings.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "rate", "unseen")).alias("held"))
    return by_term.select("lang", "held").mapInArrow(run, "lang string, a string, b string, value long")


def source_divergence(
    docs: DataFrame, least_docs: int = LEAST_DOCS, smoothing: int = SMOOTHING, top_terms: int = TOP_TERMS
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    Part ``pair`` has the source's distance to each other source of the language, summed over
    the language's kept words; part ``term`` has the words it overuses most against the
    whole language.  Null languages, sources and texts count as empty ones.  A source without
    kept words still has its pairs, and a language without any gives distances of 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    rows = rows.withColumn("same", F.sha2("text", 256))
    copies = rows.groupBy("lang", "same", "source").agg(F.count("*").alias("copies"))
    copies = copies.groupBy("lang", "same").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    texts = rows.groupBy("lang", "same").agg(F.first("text").alias("text"))
    distinct = texts.join(copies, ["lang", "same"]).select("lang", F.col("text").cast("binary").alias("text"), "sources")
    # Most terms are rare.  One shuffle by term serves both sums, and only kept terms are stored.
    kept = (
        _count_terms(distinct)
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("all_n"), F.collect_list(F.struct("source", "n")).alias("held"))
        .where(F.col("docs") >= least_docs)
        .select("lang", F.col("term").cast("string").alias("term"), "all_n", F.inline("held"))
        .checkpoint()
    )
    vocabulary = kept.groupBy("lang", "term").agg(F.first("all_n").alias("all_n"))
    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("words"), F.sum("all_n").alias("all_size"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))

    def rate(count: Column, size: Column) -> Column:
        scaled = (count + smoothing).cast("decimal(38,0)") * F.lit(UNIT)
        return F.call_function("div", scaled, (size + smoothing * F.col("words")).cast("decimal(38,0)")) + 1

    groups = (
        rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
        .na.fill(0, ["size", "words", "all_size"])
        .withColumn("unseen", F.when(F.col("words") > 0, rate(F.lit(0), F.col("size"))).otherwise(F.lit(0)))
        .checkpoint()
    )
    postings = (
        kept.join(groups, ["lang", "source"])
        .select(
            "lang", "source", "term", "unseen",
            rate(F.col("n"), F.col("size")).alias("rate"), rate(F.col("all_n"), F.col("all_size")).alias("lang_rate"),
        )
        .checkpoint()
    )

    # Distances start as if every word were unseen in both; then come the words of one, then those of both.
    a = groups.select("lang", F.col("source").alias("a"), F.col("unseen").alias("za"), "words")
    b = groups.select("lang", F.col("source").alias("b"), F.col("unseen").alias("zb"))
    apart = F.abs(F.col("za") - F.col("zb"))
    start = a.join(b, "lang").select("lang", "a", "b", (F.col("words") * apart).alias("value"))
    levels = postings.groupBy("lang", F.col("source").alias("a"), F.col("unseen").alias("za"), "rate").count()
    one = levels.join(b, "lang").select("lang", "a", "b", (F.col("count") * (F.abs(F.col("rate") - F.col("zb")) - apart)).alias("value"))
    other = one.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value")
    pairs = (
        start.union(one).union(other).union(_shared(postings))
        .where("a <> b")
        .groupBy("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"))
        .agg(F.sum("value").alias("value"))
    )
    over = postings.where("rate > lang_rate").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("rate") - F.col("lang_rate")).alias("value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(over.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of every source from the others of its language over all documents."""
    return source_divergence(read_table(spark, folder, "documents"))
