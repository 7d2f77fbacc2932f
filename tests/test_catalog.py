"""Which recorded detail responses count as usable documents, and which listing pages count."""

from __future__ import annotations

import datetime as dt

from docmart.sources import catalog

SCHEMA = "request_id bigint, url string, collection string, kind string, status int, body string, fetched_at timestamp, attempt int"


def responses(spark, rows):
    # Made-up responses, including deliberately broken bodies.
    t0 = dt.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(i, u, "tag", k, s, b, t0 + dt.timedelta(minutes=i), 1) for i, (u, k, s, b) in enumerate(rows)], SCHEMA
    )


def test_good_detail_bodies(spark):
    rows = [
        ("u1", "detail", 200, ' {"id": 1, "name": "a"} '),
        ("u2", "detail", 200, '{"id": 2, "name": "b"} {"id": 3}'),
        ("u3", "detail", 200, '{"id": 4, "name": "c"}, {"id": 5, "name": "d"}'),
        ("u4", "detail", 200, '{"id": "6", "name": "e"}'),
        ("u5", "detail", 200, '{"id": 7, "name": 8}'),
        ("u6", "detail", 200, "null"),
        ("u7", "detail", 200, '[{"id": 9, "name": "f"}]'),
        ("u8", "detail", 503, '{"id": 10, "name": "g"}'),
        ("u9", "detail", 200, None),
    ]
    good = {r.url for r in catalog.detail_responses(responses(spark, rows)).where("good").collect()}
    assert good == {"u1"}
    failed = {r.url: r.reason for r in catalog.failed_urls(responses(spark, rows)).collect()}
    assert failed["u8"] == "http_error" and failed["u2"] == "invalid_body" and "u1" not in failed


def test_listing_pages_need_one_object(spark):
    rows = [
        ("p1", "list", 200, '{"count": 2, "next": null, "results": [{"name": "x", "url": "https://h/v2/tag/1/"}]}'),
        ("p2", "list", 200, '{"count": 2, "next": null, "results": {"name": "y"}}'),
        ("p3", "list", 200, '{"count": 2, "results": []} trailing'),
        ("p4", "list", 500, None),
    ]
    df = responses(spark, rows)
    assert {r.url for r in catalog.listing_pages(df).collect()} == {"p1"}
    assert {r.url for r in catalog.listing_pages(df, with_results=False).collect()} == {"p1", "p2"}
    assert [(r.url, r.name, r.id) for r in catalog.manifest(df).collect()] == [("https://h/v2/tag/1/", "x", 1)]
