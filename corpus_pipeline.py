"""From raw documents to packed training sequences, stage by stage.

Every stage works on all rows that the stage before it left, and its result is
written as Parquet before the next one reads it, so a lost executor never costs more
than the current stage.  Rows without a ``doc_id`` can't be told apart by the
filtering stages: they stay when any of them does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm import exact, mixing, packing, simhash, toxicity
from docmart.tables import read_table, run_folder


def _matching(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is in the one column of ``ids``, without sorting their texts."""
    ids = ids.toDF("id__").distinct().hint("shuffle_hash")
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["id__"]), "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold, by a model of all labelled documents."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.scorer(model)("text") < toxicity.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _matching(docs, exact.exact_duplicates(docs).where("kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts with near-equal fingerprints."""
    groups = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    return _matching(docs, groups.where("doc_id <=> component_id").select("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once, or twice.

    Only whole texts go on, so the last document that a source gives is not cut.
    """
    taken = mixing.words_taken(docs).groupBy(F.col("doc_id").alias("id__"))
    times = taken.agg(F.ceil(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("times__"))
    times = times.where("times__ > 0").hint("shuffle_hash")
    joined = docs.join(times, docs["doc_id"].eqNullSafe(times["id__"]))
    return joined.withColumn("copy__", F.explode(F.sequence(F.lit(1), "times__"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of at most 4,096 tokens."""
    return packing.pack(docs, packing.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; results lie below the shared folder."""
    docs = read_table(spark, folder, "documents")
    root = run_folder(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{n}")
        docs = spark.read.parquet(f"{root}/{n}")
    return docs
