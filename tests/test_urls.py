"""The two URL id rules and where they disagree."""

from __future__ import annotations

from pyspark.sql import functions as F

from docmart.functions.urls import register_functions, url_id_regex, url_id_segment

# Made-up URLs covering the dirty cases.
URLS = [
    ("https://catalog.example.net/api/v2/entity/12/", 12, 12),
    ("https://catalog.example.net/api/v2/entity/12", None, 12),
    ("https://mirror3.example.net/api/v2/entity/12/", 12, 2),
    ("https://catalog.example.net/api/v2/entity/abc/", None, None),
    ("https://catalog.example.net/api/v2/entity/?offset=20&limit=20", None, 20),
    ("12/", 12, None),
    (None, None, None),
]


def test_segment_and_digit_run_rules(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in URLS], "url string")
    got = df.select(url_id_segment(F.col("url")).alias("s"), url_id_regex(F.col("url")).alias("r")).collect()
    assert [(r.s, r.r) for r in got] == [(s, r) for _, s, r in URLS]


def test_sql_functions(spark):
    register_functions(spark)
    row = spark.sql(
        "SELECT url_to_id('https://mirror3.example.net/api/v2/entity/12/') AS a, "
        "url_id_segment('https://mirror3.example.net/api/v2/entity/12/') AS b"
    ).first()
    assert (row.a, row.b) == (2, 12)
