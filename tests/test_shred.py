"""Bridge shredding edge cases and the required-column guard."""

from __future__ import annotations

import pytest

from docmart.model import BRIDGES
from docmart.operators.shred import bridge_rows, require_not_null
from docmart.plans.load import accepted_dimension_rows, quarantined_rows

SCHEMA = "data string, stage string, filename string, amnd_user string, amnd_date timestamp, action string, is_update boolean, row_id string"


def staged_rows(spark, docs):
    # Made-up staging rows; the timestamp and user are placeholders.
    return spark.createDataFrame(
        [(d, stage, "f.json", "u", None, action, False, str(i)) for i, (d, stage, action) in enumerate(docs)], SCHEMA
    )


def pairs(df):
    return sorted(tuple(r) for r in df.collect())


def test_tag_bridge_edge_cases(spark):
    df = staged_rows(
        spark,
        [
            ('{"id": 1, "learned_by": [{"id": 10}, {"id": "11"}, {"id": 10}, {"id": null}, {"id": "x"}]}', "stg_tag", "INSERT"),
            ('{"id": 2, "learned_by": []}', "stg_tag", "INSERT"),
            ('{"id": 3}', "stg_tag", "INSERT"),
            ('{"id": null, "learned_by": [{"id": 12}]}', "stg_tag", "INSERT"),
            ('{"id": 4, "learned_by": [{"id": 13}]}', "stg_tag", "DELETE"),
            ('{"id": 5, "learned_by": [{"id": 14}]}', "stg_entity", "INSERT"),
            ('{"id": 1, "learned_by": [{"id": 10}]}', "stg_tag", "INSERT"),
        ],
    )
    assert pairs(bridge_rows(df, BRIDGES["entity_tag"])) == [(10, 1), (10, 1), (10, 1), (11, 1)]


def test_nested_and_inherited_keys(spark):
    df = staged_rows(
        spark,
        [
            ('{"id": 7, "members": [{"entity": {"id": 1}}, {"entity": null}, {"other": 1}]}', "stg_category", "INSERT"),
            ('{"id": 9, "cohort": {"id": "3"}, "varieties": [{"entity": {"id": 5}}, {"entity": {"id": 6}}]}', "stg_family", "INSERT"),
            ('{"id": 9, "cohort": null, "varieties": [{"entity": {"id": 8}}]}', "stg_family", "INSERT"),
            ('{"id": 4, "stats": [{"amount": 50, "metric": {"id": 1}}, {"amount": "7", "metric": {"id": 2}}, {"amount": null, "metric": {"id": 3}}]}', "stg_entity", "INSERT"),
        ],
    )
    assert pairs(bridge_rows(df, BRIDGES["entity_category"])) == [(1, 7)]
    assert pairs(bridge_rows(df, BRIDGES["entity_cohort"])) == [(5, 3), (6, 3)]
    assert pairs(bridge_rows(df, BRIDGES["entity_metric"])) == [(4, 1, 50), (4, 2, 7)]


def test_guard_and_quarantine(spark):
    df = staged_rows(
        spark,
        [
            ('{"id": 1, "name": "a"}', "stg_metric", "INSERT"),
            ('{"id": null, "name": "b"}', "stg_metric", "INSERT"),
            ('{"id": 2, "name": null}', "stg_cohort", "INSERT"),
            ('{"id": 3, "name": "c"}', "stg_family", "INSERT"),
        ],
    )
    assert pairs(accepted_dimension_rows(df)) == [("metric", 1, "a")]
    assert sorted((r.row_id, r.reason) for r in quarantined_rows(df).collect()) == [("1", "null_id"), ("2", "null_name")]
    with pytest.raises(Exception, match="NULL in required column"):
        require_not_null(spark.createDataFrame([(1, None)], "id bigint, name string"), ["id", "name"]).collect()
