"""Comparison helpers: run reference SQL in DuckDB and compare bags of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normalise(value.asDict())
    return value


def bag(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def duck(folder: str, sql: str):
    """Columns and rows of ``sql`` with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, folder: str, sql: str) -> None:
    cols, expected = duck(folder, sql)
    assert df.columns == cols
    got = bag(tuple(r) for r in df.collect())
    want = bag(expected)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
