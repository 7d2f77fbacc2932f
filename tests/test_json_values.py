"""Cast rules for integer and text fields, and the one-JSON-array body check."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from docmart.functions import json_values as jv


def test_integer_and_text_rules(spark):
    # Made-up documents covering each cast rule.
    docs = [
        ('{"id": 12, "name": "a"}', 12, "a"),
        ('{"id": "12", "name": " padded "}', 12, " padded "),
        ('{"id": -5, "name": "neg"}', -5, "neg"),
        ('{"id": "-5", "name": 3}', None, None),
        ('{"id": 1.5, "name": null}', None, None),
        ('{"id": true, "name": ["x"]}', None, None),
        ('{"id": " 12", "name": "x"}', None, "x"),
        ('{"Id": 7, "Name": "x"}', None, None),
        ('{"id": 99999999999999999999}', None, None),
        ('{"id": null}', None, None),
        ("not json", None, None),
        ('[{"id": 1}]', None, None),
        ('{"id": 5.0, "name": "x"}', None, "x"),
        ('{"id": 1, "name": "a"} trailing', None, None),
        ('{"id": 1, "name": "a"}] junk', None, None),
        ('{"id": 1, "name": "a"}{"id": 2}', None, None),
    ]
    df = spark.createDataFrame([(d,) for d, _, _ in docs], "data string")
    doc = jv.document(F.col("data"), ["id", "name"])
    got = df.select(jv.as_integer(doc["id"]).alias("id"), jv.as_text(doc["name"]).alias("name")).collect()
    assert [(r.id, r.name) for r in got] == [(i, n) for _, i, n in docs]


def test_array_body_status(spark):
    bodies = {
        "[]": "ok",
        '  [{"id": 1}]\n': "ok",
        '\n[\n {\n  "id": 1\n }\n]\n': "ok",
        '{"id": 1}': "not_array",
        '"text"': "not_array",
        '[{"id": 1},': "invalid_json",
        '[{"id": 1}][{"id": 2}]': "invalid_json",
        '[1]\n[2]': "invalid_json",
        "[1], [2]": "invalid_json",
        "crawl notes": "invalid_json",
        "": "invalid_json",
        '[{"id": 1}]] junk {': "invalid_json",
        '{"id": 1}]': "invalid_json",
    }
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = dict(df.select("body", jv.array_body_status(F.col("body")).alias("s")).collect())
    assert got == bodies


def test_array_elements_keep_key_order_and_scalars(spark):
    body = '[ {"b": 1, "a": {"z": 2, "y": "é"}}, "text", 3, null, [1, 2] ]'
    df = spark.createDataFrame([(body,)], "body string")
    elements = df.select(F.posexplode(jv.array_elements(F.col("body")))).collect()
    texts = [r.col for r in elements]
    assert [r.pos for r in elements] == [0, 1, 2, 3, 4]
    assert texts[0] == '{"b":1,"a":{"z":2,"y":"é"}}'
    assert [json.loads(t) for t in texts] == json.loads(body)
