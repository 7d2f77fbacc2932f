"""Contiguous shards of near-equal byte size, cut from global prefix sums."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm.running import with_running_totals
from docmart.tables import read_table


def shard_by_bytes(docs: DataFrame, shards: int = 8, slack: float = 0.005) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard).

    Documents are lined up by a hash of their text, then by ``doc_id``, so equal
    texts are neighbours and every shard is a mix of the whole corpus.  The line is
    cut where the running byte count passes equal targets.  A cut that falls inside
    a group of equal texts moves to the nearer end of the group if that costs at
    most ``slack`` of a shard; larger groups are cut, or one shard would have to
    take them whole.

    ``size`` is the text's UTF-8 bytes plus 1; a null text has size 1 and the
    checksum of an empty one.  Repeated rows each get a slot of their own.  With
    fewer documents than shards, some shards stay empty.
    """
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_key"),
    )
    placed = with_running_totals(rows, ["text_key", "doc_id"], "size")
    total = placed.agg(F.max(F.col("start") + F.col("size"))).first()[0] or 0
    cuts = [total * i / shards for i in range(1, shards)]
    end = F.col("start") + F.col("size")
    inside = reduce(lambda a, b: a | b, ((F.col("start") < c) & (end > c) for c in cuts), F.lit(False))
    # At most one row per cut comes to the driver, then one group for each.
    keys = [r[0] for r in placed.where(inside).select("text_key").distinct().collect()]
    groups = placed.where(F.col("text_key").isin(keys)).groupBy("text_key")
    edges = [e for g in groups.agg(F.min("start"), F.max(end)).collect() for e in g[1:]]
    cuts = [
        min([e for e in edges if abs(e - c) <= slack * total / shards], key=lambda e: abs(e - c), default=c)
        for c in cuts
    ]
    shard = reduce(lambda a, b: a + b, ((F.col("start") >= c).cast("int") for c in cuts), F.lit(0))
    placed = placed.withColumn("shard", shard)
    first = {r[0]: r[1] for r in placed.groupBy("shard").agg(F.min("row_no")).collect()}
    begin = reduce(lambda e, s: e.when(F.col("shard") == s, first[s]), first, F.when(F.lit(False), 0))
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("row_no") - begin).alias("slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal byte size."""
    return shard_by_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
