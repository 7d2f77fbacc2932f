"""Slim documents equal a plain-Python projection of the same detail bodies."""

from __future__ import annotations

import json

import pytest

from docmart.plans import crawl
from docmart.sources import catalog


def url_id(url):
    parts = url.split("/") if url is not None else []
    piece = parts[-2] if len(parts) >= 2 else ""
    return int(piece) if piece.isascii() and piece.isdigit() else None


def project(doc, collection):
    out = {"id": doc["id"], "name": doc["name"]}
    if collection == "entity":
        stats = doc.get("stats")
        out["stats"] = None if stats is None else [
            {"amount": s.get("amount"), "metric": None if s.get("metric") is None else {"id": url_id(s["metric"].get("url"))}}
            for s in stats
        ]
    elif collection == "tag":
        items = doc.get("learned_by")
        out["learned_by"] = None if items is None else [{"id": url_id(i.get("url"))} for i in items]
    else:
        cohort = doc.get("cohort")
        out["cohort"] = None if cohort is None else {"id": url_id(cohort.get("url"))}
        items = doc.get("varieties")
        out["varieties"] = None if items is None else [
            {"entity": None if v.get("entity") is None else {"id": url_id(v["entity"].get("url"))}} for v in items
        ]
    return out


def as_plain(row):
    return json.loads(json.dumps(row.asDict(recursive=True)))


@pytest.mark.parametrize("collection", ["entity", "tag", "entity-family"])
def test_slim_matches_python(spark, small, collection):
    docs = catalog.latest_good_documents(crawl.responses(spark, small))
    bodies = [r.body for r in docs.where(docs.collection == collection).select("body").collect()]
    expected = sorted((json.dumps(project(json.loads(b), collection), sort_keys=True) for b in bodies))
    got = crawl.slim_documents(docs, collection).collect()
    assert sorted(json.dumps(as_plain(r), sort_keys=True) for r in got) == expected
