"""Crawl jobs over hand-written responses of both response tables."""

from __future__ import annotations

import json

import pytest

from docmart.plans import crawl, pipeline

HOST = "https://catalog.example.net/api/v2"


@pytest.fixture()
def folder(spark, scratch):
    """Made-up responses: one entity, tag, category, cohort, metric and family, some fetched twice."""

    def url(collection, n):
        return f"{HOST}/{collection}/{n}/"

    def entities(*ids):
        return [{"entity": {"name": "e", "url": url("entity", i)}} for i in ids]

    details = [
        ("entity", 1, {"stats": [{"amount": 45, "metric": {"url": url("metric", 1)}}], "order": 3}),
        ("tag", 4, {"learned_by": [{"url": url("entity", i)} for i in (1, 2, 2)]}),
        ("tag", 4, {"learned_by": [{"url": url("entity", i)} for i in (1, 3)]}),
        ("category", 5, {"members": entities(1)}),
        ("category", 5, {"members": entities(1, 9)}),
        ("cohort", 6, {}),
        ("metric", 1, {}),
        ("entity-family", 7, {"cohort": {"url": url("cohort", 6)}, "varieties": entities(1)}),
        ("tag", 8, {"learned_by": []}),  # never listed
    ]
    rows = [
        (n, url(c, i), c, "detail", 200, json.dumps({"id": i, "name": f"{c} {i}"} | rest))
        for n, (c, i, rest) in enumerate(details)
    ]
    rows.append((50, url("category", 5), "category", "detail", 200, rows[4][5] + "] junk"))
    for c, i in {(c, i) for c, i, _ in details} - {("tag", 8)}:
        page = {"count": 1, "next": None, "previous": None, "results": [{"name": f"{c} {i}", "url": url(c, i)}]}
        rows.append((len(rows) + 100, f"{HOST}/{c}/?offset=0", c, "list", 200, json.dumps(page)))
    df = spark.createDataFrame(
        rows, "request_id long, url string, collection string, kind string, status int, body string"
    ).selectExpr("*", "timestamp_seconds(request_id) as fetched_at", "1 as attempt")
    second = "collection in ('category', 'metric', 'cohort')"
    df.where(f"not {second}").write.parquet(f"{scratch}/api_responses.parquet")
    df.where(second).write.parquet(f"{scratch}/catalog_responses.parquet")
    return scratch


def test_only_listed_documents_land(spark, folder):
    got = {(r.collection, r.id): r for r in crawl.catalog_crawl_to_landing(spark, folder).collect()}
    assert set(got) == {("entity", 1), ("tag", 4), ("category", 5), ("cohort", 6), ("metric", 1), ("entity-family", 7)}
    assert [x.id for x in got["tag", 4].learned_by] == [1, 3] and got["tag", 4].members is None
    assert got["entity", 1].stats[0].metric.id == 1 and got["entity-family", 7].cohort.id == 6


def test_category_documents(spark, folder):
    got = {r.collection: r.members for r in crawl.category_documents_crawl(spark, folder).collect()}
    assert [m.entity.id for m in got.pop("category")] == [1, 9]
    assert got == {"metric": None, "cohort": None}


def test_link_changes_between_the_last_two_fetches(spark, folder):
    got = {(r.collection, r.entity_id, r.change) for r in crawl.recrawl_link_changes(spark, folder).collect()}
    assert got == {("tag", 3, "added"), ("tag", 2, "removed"), ("category", 9, "added")}


def test_all_four_marts_from_one_crawl(spark, folder):
    got = {tuple(r) for r in pipeline.warehouse_from_crawl(spark, folder).collect()}
    assert got == {
        ("category_gaps", "category 5", "", 2, None, None),
        ("tag_gaps", "tag 4", "", 2, None, None),
        ("metric_totals", "entity 1", "", 45, None, None),
        ("dense_matrix", "category 5", "cohort 6", 1, None, None),
    }
    views = {name: spark.table(f"data_marts.{name}").first()[-1 if name == "dense_matrix" else 1] for name in ("category_gaps", "tag_gaps", "metric_totals", "dense_matrix")}
    assert views == {"category_gaps": 2, "tag_gaps": 2, "metric_totals": 45, "dense_matrix": 1}
