"""JSON-array files: one array per file, routable names, exact round trip."""

from __future__ import annotations

import glob
import json
import os

import pyarrow as pa
from docmart.sources.landing import route
from pyspark.sql import functions as F


def test_array_files_as_variant_rows(spark, scratch):
    # Made-up landing files: one valid array and one truncated body.
    os.makedirs(f"{scratch}/c1", exist_ok=True)
    with open(f"{scratch}/c1/tag.json", "w", encoding="utf-8") as out:
        out.write('[{"id": 3, "name": "a"}, {"id": "4", "name": "b"}]')
    with open(f"{scratch}/c1/metric.json", "w", encoding="utf-8") as out:
        out.write('[{"id": 1}')
    from docmart.functions import json_values as jv
    from docmart.sources.landing import read_json_array_files

    rows = read_json_array_files(spark, scratch).select(
        "position", jv.integer_at(F.col("doc"), "$.id").alias("id")
    ).collect()
    assert sorted(map(tuple, rows)) == [(0, 3), (1, 4)]
