"""The audit of all layers against plain Python over the small tables."""

from __future__ import annotations

import json
import re

import pytest

from docmart.model import STAGE_DIMENSION
from docmart.plans.crawl import crawl_log
from docmart.plans.drift import LAYERS, compare_names, crawl_to_storage_audit
from docmart.plans.ingest import ingest_landing_files
from docmart.tables import DIMENSIONS, read_table


def parsed(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def whole(value):
    if isinstance(value, str) and re.fullmatch("[0-9]+", value):
        return int(value)
    return value if isinstance(value, int) and not isinstance(value, bool) else None


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_audit_equals_plain_python(spark, tables, request):
    base = request.getfixturevalue(tables)
    held = {layer: set() for layer in LAYERS}
    for r in crawl_log(spark, base).where("status = 200").collect():
        doc = parsed(r.body)
        if r.kind == "list":
            ids = [re.search("(?:^|/)([0-9]+)/*$", item["url"] or "") for item in doc.get("results") or []]
            held["listed"] |= {(r.collection, int(m[1])) for m in ids if m}
        elif isinstance(doc.get("id"), int) and isinstance(doc.get("name"), str):
            held["fetched"].add((r.collection, doc["id"]))
    names = STAGE_DIMENSION | {"stg_family": "entity-family"}
    staged = read_table(spark, base, "staged_docs").where("action = 'INSERT'")
    for layer, rows in (("landed", ingest_landing_files(spark, base)), ("staged", staged)):
        held[layer] = {(names[r.stage], whole(parsed(r.data).get("id"))) for r in rows.select("stage", "data").collect()}
    held["stored"] = {(d, r.id) for d in DIMENSIONS for r in read_table(spark, base, f"dim_{d}").collect()}
    want = set()
    for key in set().union(*held.values()):
        layers = LAYERS[:-1] if key[0] == "entity-family" else LAYERS
        has = [key in held[layer] for layer in layers]
        if key[1] is not None and False in has[has.index(True) :]:
            lost = layers[has.index(False, has.index(True))]
            want.add((*key, *has, *[None] * (5 - len(has)), lost))
    rows = crawl_to_storage_audit(spark, base).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_names_are_compared_exactly_and_as_sets(spark):
    schema = "collection string, id bigint, name string"
    listed = [("tag", 1, "a"), ("tag", 1, "a"), ("tag", 2, "é"), ("tag", 3, None), ("tag", 4, "b "), ("tag", 5, "x")]
    stored = [("tag", 1, "a"), ("tag", 2, "e"), ("tag", 4, "b"), ("tag", 4, "b "), ("cohort", 5, "x"), ("tag", 5, "x")]
    got = compare_names(spark.createDataFrame(listed, schema), spark.createDataFrame(stored, schema)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("cohort", 5, "gone", [], ["x"]),
        ("tag", 2, "renamed", ["é"], ["e"]),
        ("tag", 3, "new", [], []),
        ("tag", 4, "renamed", ["b "], ["b", "b "]),
    ]
