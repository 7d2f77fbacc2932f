"""Both ways of zero-filling the dense matrix give the same cells."""

from __future__ import annotations

import pytest

from docmart.operators import marts
from docmart.tables import dimension, read_table


@pytest.mark.parametrize("which", ["small", "odd"])
def test_union_fill_equals_join_fill(spark, request, which):
    base = request.getfixturevalue(which)
    args = (
        dimension(spark, base, "category"),
        read_table(spark, base, "entity_category"),
        dimension(spark, base, "entity"),
        read_table(spark, base, "entity_cohort"),
        dimension(spark, base, "cohort"),
    )
    assert marts.dense_matrix_by_union(*args).collect() == marts.dense_matrix(*args).collect()


def test_union_distinct_drops_repeats(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    assert sorted(map(tuple, marts.union_distinct(a, b).collect())) == [(1, "x"), (2, "y")]
