"""The whole pipeline gives the tag gaps of the crawled tag documents."""

from __future__ import annotations

import json
from collections import Counter

from docmart.plans import crawl
from docmart.plans.pipeline import pipeline_end_to_end
from docmart.sources import catalog


def segment_id(url):
    pieces = (url or "").split("/")
    piece = pieces[-2] if len(pieces) >= 2 else ""
    return int(piece) if piece.isascii() and piece.isdigit() else None


def test_pipeline_counts_learners_of_crawled_tags(spark, small):
    docs = catalog.latest_good_documents(crawl.responses(spark, small)).where("collection = 'tag'")
    counts = Counter()
    for row in docs.select("body").collect():
        doc = json.loads(row.body)
        learners = [i for i in doc.get("learned_by") or [] if segment_id(i.get("url")) is not None]
        if learners:
            counts[doc["name"]] += len(learners)
    got = {r.tag_name: r.entity_count for r in pipeline_end_to_end(spark, small).collect()}
    assert got == dict(counts)
