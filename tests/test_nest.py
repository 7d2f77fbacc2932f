"""Nesting a bridge into documents keeps every pair and bounds each document."""

from __future__ import annotations

from pyspark.sql import functions as F

from docmart.operators.nest import nest_children


def test_copies_of_one_child_fill_bounded_parts(spark):
    # Made-up bridge: parent 1 has 2500 copies of one child, parent 3 has none.
    parents = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, name string")
    children = spark.range(2500).select(F.lit(1).cast("bigint").alias("p"), F.lit(7).cast("bigint").alias("c"))
    children = children.unionByName(spark.createDataFrame([(2, 8)], "p bigint, c bigint"))
    docs = nest_children(parents, children, "p", "c", "members", F.struct(F.col("c").alias("id"))).collect()
    sizes = sorted((r.id, len(r.members)) for r in docs)
    assert sum(n for i, n in sizes if i == 1) == 2500
    assert max(n for i, n in sizes if i == 1) <= 2 * 1000
    assert (2, 1) in sizes and (3, 0) in sizes
