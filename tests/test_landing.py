"""Routing, validation and first-arrival selection of landing files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from docmart.sources import landing

# Made-up landing paths covering each routing rule.
ROUTED = {
    "s3://b/crawl=1/entity.json": "stg_entity",
    "s3://b/crawl=1/entity-family.json": "stg_family",
    "s3://b/crawl=1/subcategory.json": "stg_category",
    "s3://b/crawl=1/category.json": "stg_category",
    "s3://b/crawl=1/tag.json": "stg_tag",
    "s3://b/crawl=1/metric.json": "stg_metric",
    "s3://b/crawl=1/cohort.json": "stg_cohort",
    "s3://b/crawl=1/tag.json.tmp": None,
    "s3://b/crawl=1/entity.json.part": None,
    "s3://b/crawl=1/tag-extra.json": None,
    "s3://b/crawl=1/README.txt": None,
    "s3://b/crawl=1/Entity.json": None,
    "s3://b/x/collection=tag/part-00000-c000.tag.json": "stg_tag",
}


def test_routes(spark):
    df = spark.createDataFrame([(p,) for p in ROUTED], "path string")
    assert dict(df.select("path", landing.route(F.col("path"))).collect()) == ROUTED


def test_bad_files_and_first_arrival(spark):
    t0 = dt.datetime(2026, 3, 1)
    rows = [
        ("s3://b/a/tag.json", '[{"id": 1, "learned_by": []}]', t0),
        ("s3://b/a/tag.json", '[{"id": 2, "learned_by": []}]', t0 + dt.timedelta(days=1)),
        ("s3://b/a/metric.json", '{"id": 7, "name": "aim"}', t0),
        ("s3://b/a/cohort.json", '[{"id": 1}', t0),
        ("s3://b/a/category.json", "[]", t0),
        ("s3://b/a/README.txt", "notes", t0),
    ]
    df = spark.createDataFrame(rows, "path string, body string, modified_at timestamp")
    bad = {r.path: r.reason for r in landing.bad_files(df).collect()}
    assert bad == {"s3://b/a/metric.json": "not_array", "s3://b/a/cohort.json": "invalid_json"}
    staged = landing.staging_rows(landing.first_arrivals(df).select("path", "body")).collect()
    assert [(r.stage, r.filename, r.data) for r in staged] == [
        ("stg_tag", "s3://b/a/tag.json", '{"id":1,"learned_by":[]}')
    ]
    over = landing.overwritten_paths(df).collect()
    assert [(r.path, r.arrivals, r.changed) for r in over] == [("s3://b/a/tag.json", 2, True)]
