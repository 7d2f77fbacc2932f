"""Gap to the neighbouring value in a global ascending order, without a global window.

``value - lag(value) over (order by value)`` sorts every row into one
partition.  Here only the distinct values are windowed: rows are grouped by
value, keeping the first and last key of each tie, and ``lag``/``lead`` run
over those levels.  With non-negative counts summing to ``N`` there are at
most about ``sqrt(2N)`` distinct levels, so the single-partition window sees
a few thousand rows where the plain form would see every name.

The levels are joined back on the value.  Spark's adaptive execution sees
the materialised level table and broadcasts it when it is under the
broadcast threshold; when it is not, it falls back to a shuffle join and
splits hot values (count 1 is typically shared by many names) with its skew
handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def neighbor_gaps(
    rows: DataFrame,
    value: str,
    key: str,
    previous: str = "difference_with_previous",
    following: str = "difference_with_next",
) -> DataFrame:
    """Add the gaps to the previous and next row in ``(value, key)`` ascending order.

    ``previous`` is ``value`` minus the previous row's (NULL on the first row)
    and ``following`` is the next row's ``value`` minus this one (NULL on the
    last row).  ``key`` must be unique (one NULL at most), so the order is total;
    a NULL key sorts first.
    """
    # A NULL key sorts first, as in Spark's ascending order, so a tie that
    # holds one starts with it; eqNullSafe below lets it match.
    levels = rows.groupBy(value).agg(
        F.when(F.count(F.lit(1)) > F.count(key), F.lit(None)).otherwise(F.min(key)).alias("_first_key"),
        F.max(key).alias("_last_key"),
    )
    in_order = Window.orderBy(value)
    levels = levels.select(
        F.col(value),
        "_first_key",
        "_last_key",
        (F.col(value) - F.lag(value).over(in_order)).alias("_gap_previous"),
        (F.lead(value).over(in_order) - F.col(value)).alias("_gap_next"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        rows.join(levels, value, "inner")
        .withColumn(
            previous,
            F.when(F.col(key).eqNullSafe(F.col("_first_key")), F.col("_gap_previous")).otherwise(zero),
        )
        .withColumn(
            following,
            F.when(F.col(key).eqNullSafe(F.col("_last_key")), F.col("_gap_next")).otherwise(zero),
        )
        .drop("_first_key", "_last_key", "_gap_previous", "_gap_next")
    )
