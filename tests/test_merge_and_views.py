"""Keyed dimension merge rules, and views that always show current data."""

from __future__ import annotations

import datetime as dt

from docmart.plans.load import current_names, latest_dimension_changes, merge_latest
from docmart.plans.warehouse import publish_views

SCHEMA = "data string, stage string, filename string, amnd_user string, amnd_date timestamp, action string, is_update boolean, row_id string"


def changes(spark, rows):
    # Made-up change records: (document, action, day, row_id).
    t0 = dt.datetime(2026, 3, 1)
    data = [(d, "stg_tag", "f", "u", t0 + dt.timedelta(days=day), a, False, r) for d, a, day, r in rows]
    return latest_dimension_changes(spark.createDataFrame(data, SCHEMA))


def test_latest_name_delete_wins_and_rerun_is_stable(spark):
    first = changes(
        spark,
        [
            ('{"id": 1, "name": "old"}', "INSERT", 0, "a"),
            ('{"id": 1, "name": "new"}', "INSERT", 1, "b"),
            ('{"id": 2, "name": "kept"}', "INSERT", 1, "c"),
            ('{"id": 2, "name": "kept"}', "DELETE", 1, "a"),
            ('{"id": 3, "name": "x"}', "INSERT", 2, "a"),
            ('{"id": 3, "name": "y"}', "INSERT", 2, "b"),
        ],
    )
    state = merge_latest(None, first)
    names = {(r.id, r.name) for r in current_names(state).collect()}
    assert names == {(1, "new"), (3, "y")}
    again = merge_latest(state, first)
    assert sorted(map(str, again.collect())) == sorted(map(str, state.collect()))
    late = changes(spark, [('{"id": 2, "name": "stale"}', "INSERT", 0, "z")])
    assert {(r.id, r.name) for r in current_names(merge_latest(state, late)).collect()} == names


def test_mart_view_sees_appended_rows(spark, scratch):
    spark.createDataFrame([(1, "t1"), (2, "t2")], "id bigint, name string").write.parquet(f"{scratch}/dim_tag")
    spark.createDataFrame([(1, 10, 1)], "id bigint, entity_id bigint, tag_id bigint").write.parquet(f"{scratch}/entity_tag")
    publish_views(spark, scratch, {"dim_tag": f"{scratch}/dim_tag", "entity_tag": f"{scratch}/entity_tag"}, {})
    assert [tuple(r)[:2] for r in spark.table("data_marts.tag_gaps").collect()] == [("t1", 1)]
    spark.createDataFrame([(2, 11, 2), (3, 12, 2)], "id bigint, entity_id bigint, tag_id bigint").write.mode(
        "append"
    ).parquet(f"{scratch}/entity_tag")
    assert [tuple(r)[:2] for r in spark.table("data_marts.tag_gaps").collect()] == [("t1", 1), ("t2", 2)]
