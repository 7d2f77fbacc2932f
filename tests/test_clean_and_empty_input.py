"""Loads over input that gives some tables no rows, and documents with trailing text."""

from __future__ import annotations

import json

import pytest

from docmart.plans import load

# Made-up staged documents.
FAMILY = {"id": 1, "name": "f", "cohort": {"id": 2}, "varieties": [{"entity": {"id": 7}}, {"entity": {"id": "8"}}]}
TAG = {"id": 4, "name": "t", "learned_by": [{"id": 7}, {"id": 8}]}


def staged(spark, scratch, *rows):
    """A folder with the given (stage, document text) rows as inserts."""
    data = [(text, stage, "f.json", "u", "INSERT", False, str(n)) for n, (stage, text) in enumerate(rows)]
    df = spark.createDataFrame(
        data, "data string, stage string, filename string, amnd_user string, action string, is_update boolean, row_id string"
    )
    df.selectExpr("*", "timestamp'2026-03-02' as amnd_date").write.parquet(f"{scratch}/staged_docs.parquet")
    return scratch


@pytest.mark.parametrize("rows", [(), (("stg_family", json.dumps(FAMILY)),)])
def test_tables_without_rows_are_empty(spark, scratch, rows):
    folder = staged(spark, scratch, *rows)
    assert load.not_null_quarantine(spark, folder).count() == 0
    assert load.load_dimension_tables(spark, folder).columns == ["dimension", "id", "name"]
    assert load.load_tag_bridge(spark, folder).columns == ["id", "entity_id", "tag_id"]
    pairs = {(r.entity_id, r.cohort_id) for r in load.load_cohort_bridge(spark, folder).collect()}
    assert pairs == ({(7, 2), (8, 2)} if rows else set())


def test_bridge_and_dimension_rows_of_hand_written_documents(spark, scratch):
    bad = json.dumps(TAG | {"id": 5}) + " trailing"
    folder = staged(spark, scratch, ("stg_tag", json.dumps(TAG)), ("stg_tag", bad))
    bridge = load.load_tag_bridge(spark, folder).collect()
    assert sorted((r.entity_id, r.tag_id) for r in bridge) == [(7, 4), (8, 4)]
    assert len({r.id for r in bridge}) == 2
    assert [tuple(r) for r in load.load_dimension_tables(spark, folder).collect()] == [("tag", 4, "t")]
    assert [r.reason for r in load.not_null_quarantine(spark, folder).collect()] == ["null_id"]
