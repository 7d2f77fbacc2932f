"""Physical plans: no Python in the hot path, pruned scans, pushed filters, partial aggregates."""

from __future__ import annotations

import re

import pytest

from docmart.plans import crawl, load, marts, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    marts.mart_category_gaps, marts.mart_tag_gaps, marts.mart_metric_totals, marts.mart_dense_matrix,
    load.staged_id_name_extract, load.family_variety_summary, load.staged_new_entities,
    reports.entity_profile, reports.tag_coverage_by_cohort, reports.orphan_bridge_keys,
    reports.approx_tag_distinct_members, reports.approx_metric_amount_quantiles,
    crawl.fetch_detail_documents, crawl.slim_entity_documents, crawl.collection_count_check,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf(spark, small, job):
    text = plan(job(spark, small))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(marts.mart_metric_totals(spark, small))
    assert "ReadSchema: struct<entity_id:bigint,amount:bigint>" in text
    assert "ReadSchema: struct<id:bigint,name:string>" in text


def test_insert_filter_reaches_the_scan(spark, small):
    text = plan(load.staged_insert_filter(spark, small))
    assert "PushedFilters: [IsNotNull(action), EqualTo(action,INSERT)]" in text


def test_bridge_is_counted_before_the_join(spark, small):
    text = plan(marts.mart_tag_gaps(spark, small))
    assert "partial_count" in text


@pytest.mark.parametrize("job", [marts.mart_category_gaps, marts.mart_tag_gaps], ids=["category", "tag"])
def test_gap_window_runs_over_count_levels_only(spark, small, job):
    df = job(spark, small)
    df.collect()
    text = plan(df)
    assert "windowspecdefinition(entity_count" in text
    window_input = text.split("Window [", 1)[1].split("== Initial Plan ==", 1)[0]
    assert re.search(r"Aggregate\(keys?=\[entity_count", window_input)
