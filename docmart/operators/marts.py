"""The four analytical marts over id-name dimensions and bridge tables.

All marts group by dimension *name*, so two ids that share a name merge, and
they count join rows, so repeated dimension or bridge rows add up.  Each
bridge is aggregated per key before it meets a dimension (eager
aggregation): the shuffle then moves one partial count per key and map task
instead of every bridge row, and a hot key such as a tag learned by a tenth
of all entities is combined map-side instead of landing in one task.
Dimensions are joined to these per-key counts; Spark broadcasts the small
fixed ones from their file statistics and shuffles the ones that grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.operators.gaps import neighbor_gaps


def _pairs_per_key(bridge: DataFrame, key: str, out: str) -> DataFrame:
    return bridge.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def member_counts(
    bridge: DataFrame, dim: DataFrame, bridge_key: str, keep_empty: bool, out: str = "entity_count"
) -> DataFrame:
    """Bridge rows per dimension name: ``(name, <out>)``.

    Every dimension row is paired with every bridge row whose ``bridge_key``
    equals its ``id``.  With ``keep_empty`` a dimension name without any
    pair appears with 0 (the outer join of the category mart); without it,
    such names are dropped (the inner join of the tag mart).
    """
    per_key = _pairs_per_key(bridge, bridge_key, "_pairs")
    joined = dim.select("id", "name").join(
        per_key, F.col("id") == F.col(bridge_key), "left" if keep_empty else "inner"
    )
    return joined.groupBy("name").agg(
        F.sum(F.coalesce(F.col("_pairs"), F.lit(0).cast("bigint"))).alias(out)
    )


def gaps_mart(
    bridge: DataFrame, dim: DataFrame, bridge_key: str, keep_empty: bool, name_column: str
) -> DataFrame:
    """Member counts per name with the gaps to the neighbouring counts, in ascending order."""
    counts = member_counts(bridge, dim, bridge_key, keep_empty).withColumnRenamed(
        "name", name_column
    )
    return (
        neighbor_gaps(counts, "entity_count", name_column)
        .select(name_column, "entity_count", "difference_with_previous", "difference_with_next")
        .orderBy("entity_count", name_column)
    )


def category_gaps(dim_category: DataFrame, entity_category: DataFrame) -> DataFrame:
    """Members per category name, empty categories included, with neighbour gaps."""
    return gaps_mart(entity_category, dim_category, "category_id", True, "name")


def tag_gaps(dim_tag: DataFrame, entity_tag: DataFrame) -> DataFrame:
    """Members per learned tag name, with neighbour gaps."""
    return gaps_mart(entity_tag, dim_tag, "tag_id", False, "tag_name")


def metric_totals(entity_metric: DataFrame, dim_entity: DataFrame) -> DataFrame:
    """Total amount per entity name over all metrics, highest first.

    Orphan entity ids drop out in the inner join; a repeated dimension row
    doubles its entity's total.
    """
    per_entity = (
        entity_metric.where(F.col("entity_id").isNotNull())
        .groupBy("entity_id")
        .agg(F.sum("amount").alias("_total"))
    )
    return (
        dim_entity.select("id", "name")
        .join(per_entity, F.col("id") == F.col("entity_id"), "inner")
        .groupBy("name")
        .agg(F.sum("_total").alias("metric_sum"))
        .orderBy(F.col("metric_sum").desc(), F.col("name").asc())
    )


def _named_links(bridge: DataFrame, key: str, dim: DataFrame, label: str) -> DataFrame:
    """``(entity_id, <label>, <label>_links)``: bridge rows per entity and dimension name."""
    return (
        bridge.select("entity_id", key)
        .join(dim.select(F.col("id"), F.col("name").alias(label)), F.col(key) == F.col("id"))
        .groupBy("entity_id", label)
        .agg(F.count(F.lit(1)).alias(f"{label}_links"))
    )


def chain_counts(
    dim_category: DataFrame,
    entity_category: DataFrame,
    dim_entity: DataFrame,
    entity_cohort: DataFrame,
    dim_cohort: DataFrame,
) -> DataFrame:
    """Chains category - bridge - entity - bridge - cohort per name pair that has any.

    The count of chains for an entity factorises into (category links) x
    (cohort links) x (dimension rows of the entity), so both bridges are
    reduced to one row per entity and name before the entity-level join.
    """
    categories = _named_links(entity_category, "category_id", dim_category, "category")
    cohorts = _named_links(entity_cohort, "cohort_id", dim_cohort, "cohort")
    entity_rows = dim_entity.groupBy(F.col("id").alias("entity_id")).agg(
        F.count(F.lit(1)).alias("entity_rows")
    )
    chains: Column = F.col("category_links") * F.col("cohort_links") * F.col("entity_rows")
    return (
        categories.join(cohorts, "entity_id")
        .join(entity_rows, "entity_id")
        .groupBy("category", "cohort")
        .agg(F.sum(chains).alias("entity_count"))
    )


def name_grid(dim_category: DataFrame, dim_cohort: DataFrame) -> DataFrame:
    """Every pair of a distinct category name and a distinct cohort name.

    The grid *is* the zero-filled mart's set of rows; both name sets come
    from the small, fixed dimensions.
    """
    return (
        dim_category.select(F.col("name").alias("category"))
        .distinct()
        .crossJoin(dim_cohort.select(F.col("name").alias("cohort")).distinct())
    )


def dense_matrix(
    dim_category: DataFrame,
    entity_category: DataFrame,
    dim_entity: DataFrame,
    entity_cohort: DataFrame,
    dim_cohort: DataFrame,
) -> DataFrame:
    """Entity chains for every category and cohort name pair, zero-filled by a left join."""
    counts = chain_counts(dim_category, entity_category, dim_entity, entity_cohort, dim_cohort)
    return (
        name_grid(dim_category, dim_cohort)
        .join(counts, ["category", "cohort"], "left")
        .select(
            "category",
            "cohort",
            F.coalesce(F.col("entity_count"), F.lit(0).cast("bigint")).alias("entity_count"),
        )
        .orderBy("category", "cohort")
    )


def top_k(df: DataFrame, order: list[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as one bounded top-k per partition."""
    return df.orderBy(*order).limit(k)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` or ``b`` once each (SQL ``UNION``); ``unionByName`` alone keeps duplicates."""
    return a.unionByName(b).distinct()


def dense_matrix_by_union(
    dim_category: DataFrame,
    entity_category: DataFrame,
    dim_entity: DataFrame,
    entity_cohort: DataFrame,
    dim_cohort: DataFrame,
) -> DataFrame:
    """The dense matrix zero-filled the other way: real counts UNION a zero grid, then ``max``.

    Equal to :func:`dense_matrix` because counts are never negative; kept for
    SQL users who write the fill this way, and to check the join form against.
    """
    real = chain_counts(dim_category, entity_category, dim_entity, entity_cohort, dim_cohort)
    grid = name_grid(dim_category, dim_cohort).withColumn("entity_count", F.lit(0).cast("bigint"))
    return (
        union_distinct(real, grid)
        .groupBy("category", "cohort")
        .agg(F.max("entity_count").alias("entity_count"))
        .orderBy("category", "cohort")
    )
