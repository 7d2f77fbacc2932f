"""The level-based gaps equal the plain global window, ties and a NULL key included."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from docmart.operators.gaps import neighbor_gaps


def plain_window(df):
    w = Window.orderBy(F.col("n"), F.col("k").asc_nulls_first())
    return df.select(
        "k", "n", (F.col("n") - F.lag("n").over(w)).alias("p"), (F.lead("n").over(w) - F.col("n")).alias("q")
    )


@settings(max_examples=25, deadline=None)
@given(
    st.dictionaries(st.text(alphabet="abcxyz", min_size=1, max_size=3), st.integers(0, 6), min_size=1, max_size=30),
    st.booleans(),
    st.integers(0, 6),
)
def test_gaps_equal_window(spark, counts, with_null, null_count):
    rows = [(k, n) for k, n in counts.items()]
    if with_null:
        rows.append((None, null_count))
    df = spark.createDataFrame(rows, "k string, n bigint")
    got = neighbor_gaps(df, "n", "k", "p", "q").select("k", "n", "p", "q").collect()
    want = plain_window(df).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
