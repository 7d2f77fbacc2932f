"""Bridge reports deal rows out by key, so that no task groups a whole input file."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from docmart.operators import profiles, quality


def test_rows_are_dealt_out_before_they_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(quality, "GROUPED_ROWS", 100)
    bridge = spark.range(2000).selectExpr("id", "id % 500 AS entity_id", "id % 5 AS tag_id").repartition(1)
    clean = quality.deduplicated(bridge, "entity_tag", "tag_id", False)
    rows = clean.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.id, r.entity_id, r.other_id) for r in rows) == [(i, i, i % 5) for i in range(500)]
    assert max(Counter(r.task for r in rows).values()) < 100
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange")


def test_sketches_of_many_keys_are_spread_over_tasks(spark):
    # One key with 3,000 members, each twice, and 400 keys with one member; a null key counts as one.
    rows = spark.range(6000).selectExpr("0L AS tag_id", "id % 3000 AS entity_id")
    rows = rows.union(spark.range(1, 401).selectExpr("id", "id")).union(spark.sql("SELECT CAST(NULL AS BIGINT), 7L")).repartition(1)
    spread = profiles.approx_distinct_members(rows, "tag_id", "entity_id", sketches=40)
    got = {r.tag_id: (r.approx_entities, r.task) for r in spread.withColumn("task", F.spark_partition_id()).collect()}
    whole = rows.groupBy("tag_id").agg(F.approx_count_distinct("entity_id", 0.02)).collect()
    assert {k: n for k, (n, _) in got.items()} == {r[0]: r[1] for r in whole}
    assert max(Counter(task for _, task in got.values()).values()) < 100
