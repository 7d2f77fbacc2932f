"""Mart jobs over a folder of storage tables.

Each function takes ``(spark, base)`` where ``base`` holds ``dim_*`` and
bridge tables as ``<base>/<table>.parquet``, and returns the mart as a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.operators import marts
from docmart.tables import dimension, read_table


def mart_category_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Members per category name, empty categories included, with neighbour gaps."""
    return marts.category_gaps(
        dimension(spark, base, "category"), read_table(spark, base, "entity_category")
    )


def mart_tag_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Members per learned tag name with neighbour gaps."""
    return marts.tag_gaps(dimension(spark, base, "tag"), read_table(spark, base, "entity_tag"))


def mart_metric_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total measured amount per entity name, highest first."""
    return marts.metric_totals(
        read_table(spark, base, "entity_metric"), dimension(spark, base, "entity")
    )


def mart_dense_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Entity count for every category and cohort name pair, zero-filled."""
    return marts.dense_matrix(
        dimension(spark, base, "category"),
        read_table(spark, base, "entity_category"),
        dimension(spark, base, "entity"),
        read_table(spark, base, "entity_cohort"),
        dimension(spark, base, "cohort"),
    )


def top10_category_gaps(spark: SparkSession, base: str) -> DataFrame:
    """First ten rows of the category gaps mart; gaps are those of the full mart."""
    return marts.top_k(
        mart_category_gaps(spark, base), [F.col("entity_count"), F.col("name")], 10
    )


def top10_tag_gaps(spark: SparkSession, base: str) -> DataFrame:
    """First ten rows of the tag gaps mart; gaps are those of the full mart."""
    return marts.top_k(mart_tag_gaps(spark, base), [F.col("entity_count"), F.col("tag_name")], 10)


def top10_metric_totals(spark: SparkSession, base: str) -> DataFrame:
    """The ten entity names with the highest total, ties settled by name."""
    return marts.top_k(
        mart_metric_totals(spark, base), [F.col("metric_sum").desc(), F.col("name").asc()], 10
    )


def top10_dense_matrix(spark: SparkSession, base: str) -> DataFrame:
    """First ten cells of the zero-filled matrix in name order."""
    return marts.top_k(mart_dense_matrix(spark, base), [F.col("category"), F.col("cohort")], 10)


# Reference SQL for each mart, over tables registered under their own names.
# Ties in the gap order are broken by name, so the result is fully determined.
CATEGORY_GAPS_SQL = """
WITH counts AS (
    SELECT d.name, CAST(count(b.category_id) AS BIGINT) AS entity_count
    FROM dim_category d LEFT JOIN entity_category b ON b.category_id = d.id
    GROUP BY d.name
)
SELECT name, entity_count,
       entity_count - lag(entity_count) OVER (ORDER BY entity_count, name NULLS FIRST) AS difference_with_previous,
       lead(entity_count) OVER (ORDER BY entity_count, name NULLS FIRST) - entity_count AS difference_with_next
FROM counts
ORDER BY entity_count, name NULLS FIRST
"""

TAG_GAPS_SQL = """
WITH counts AS (
    SELECT d.name AS tag_name, CAST(count(*) AS BIGINT) AS entity_count
    FROM entity_tag b JOIN dim_tag d ON b.tag_id = d.id
    GROUP BY d.name
)
SELECT tag_name, entity_count,
       entity_count - lag(entity_count) OVER (ORDER BY entity_count, tag_name NULLS FIRST) AS difference_with_previous,
       lead(entity_count) OVER (ORDER BY entity_count, tag_name NULLS FIRST) - entity_count AS difference_with_next
FROM counts
ORDER BY entity_count, tag_name NULLS FIRST
"""

METRIC_TOTALS_SQL = """
SELECT d.name, CAST(sum(m.amount) AS BIGINT) AS metric_sum
FROM entity_metric m JOIN dim_entity d ON m.entity_id = d.id
GROUP BY d.name
ORDER BY metric_sum DESC, name NULLS FIRST
"""

DENSE_MATRIX_SQL = """
WITH counts AS (
    SELECT t.name AS category, g.name AS cohort, count(*) AS n
    FROM dim_category t
    JOIN entity_category a ON a.category_id = t.id
    JOIN dim_entity e ON e.id = a.entity_id
    JOIN entity_cohort b ON b.entity_id = e.id
    JOIN dim_cohort g ON g.id = b.cohort_id
    GROUP BY t.name, g.name
),
grid AS (
    SELECT c.name AS category, h.name AS cohort
    FROM (SELECT DISTINCT name FROM dim_category) c
    CROSS JOIN (SELECT DISTINCT name FROM dim_cohort) h
)
SELECT grid.category, grid.cohort, CAST(coalesce(counts.n, 0) AS BIGINT) AS entity_count
FROM grid LEFT JOIN counts ON grid.category = counts.category AND grid.cohort = counts.cohort
ORDER BY grid.category NULLS FIRST, grid.cohort NULLS FIRST
"""

TOP10_CATEGORY_GAPS_SQL = CATEGORY_GAPS_SQL + "LIMIT 10\n"
TOP10_TAG_GAPS_SQL = TAG_GAPS_SQL + "LIMIT 10\n"
TOP10_METRIC_TOTALS_SQL = METRIC_TOTALS_SQL + "LIMIT 10\n"
TOP10_DENSE_MATRIX_SQL = DENSE_MATRIX_SQL + "LIMIT 10\n"
