"""Surrogate ids: unique, above the stored maximum, across batches and replays."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docmart.model import BRIDGES
from docmart.operators.keys import largest_id, with_surrogate_ids
from docmart.plans.load import load_bridge, staged
from docmart.sources.storage import Warehouse


def test_dense_ids_after_start(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "v")
    out = with_surrogate_ids(df, 41).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(42, 1042))
    assert sorted(r.v for r in out) == list(range(1000))


def test_batches_and_replays_keep_the_laws(spark, small, scratch):
    spec = BRIDGES["entity_tag"]
    rows = staged(spark, small).withColumn("_half", F.pmod(F.xxhash64("row_id"), F.lit(2)))
    first, second = rows.where("_half = 0").drop("_half"), rows.where("_half = 1").drop("_half")
    warehouse = Warehouse(spark, scratch, small)
    stored_max = largest_id(warehouse.snapshot("entity_tag"))
    load_bridge(first, spec, warehouse, 0)
    load_bridge(second, spec, warehouse, 1)
    load_bridge(first, spec, warehouse, 0)
    added = warehouse.appended("entity_tag")
    ids = [r.id for r in added.select("id").collect()]
    assert len(ids) == len(set(ids)) and None not in ids and min(ids) > stored_max
    whole = load_bridge_pairs(spark, small)
    got = sorted((r.entity_id, r.tag_id) for r in added.select("entity_id", "tag_id").collect())
    assert got == whole
    table_ids = [r.id for r in warehouse.table("entity_tag").select("id").collect()]
    assert len(table_ids) == len(set(table_ids))


def load_bridge_pairs(spark, base):
    from docmart.operators.shred import bridge_rows

    rows = bridge_rows(staged(spark, base), BRIDGES["entity_tag"]).collect()
    return sorted((r.entity_id, r.tag_id) for r in rows)


@settings(max_examples=15, deadline=None)
@given(st.integers(0, 400), st.integers(1, 9), st.integers(0, 10**12))
def test_ids_are_dense_for_any_partitioning(spark, rows, partitions, start):
    df = spark.range(0, rows, numPartitions=partitions)
    ids = sorted(r.id for r in with_surrogate_ids(df.withColumnRenamed("id", "v"), start).collect())
    assert ids == list(range(start + 1, start + rows + 1))
