"""Entity-level profiles and coverage built from the storage tables.

Each report first reduces every bridge to distinct key pairs (a shuffle on
the pair, so a hot tag is spread over all of its entities), then joins on
``entity_id``, where fan-out is bounded by the few categories and cohorts an
entity has.  Sketch-based reports (HyperLogLog distinct counts, quantile
summaries) never gather the values of a key: each task keeps a small sketch of
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that one task counts with sketches: at 3.4 KB each, they take some 70 MB.
SKETCHES = 10_000


def _empty_names():
    return F.array().cast("array<string>")


def _entity_names(bridge: DataFrame, key: str, dim: DataFrame, label: str) -> DataFrame:
    """Distinct ``(entity_id, <label>)`` through a bridge and a dimension's names."""
    return (
        bridge.select("entity_id", key)
        .distinct()
        .join(dim.select(F.col("id").alias(key), F.col("name").alias(label)).distinct(), key)
        .select("entity_id", label)
        .distinct()
    )


def entity_profile(
    dim_entity: DataFrame,
    entity_category: DataFrame,
    dim_category: DataFrame,
    entity_cohort: DataFrame,
    dim_cohort: DataFrame,
    entity_tag: DataFrame,
    entity_metric: DataFrame,
) -> DataFrame:
    """One row per stored entity id: name, categories, cohorts, tag count and metric total."""
    entities = dim_entity.groupBy("id").agg(F.min("name").alias("name"))
    categories = (
        _entity_names(entity_category, "category_id", dim_category, "category")
        .groupBy("entity_id")
        .agg(F.array_sort(F.collect_list("category")).alias("categories"))
    )
    cohorts = (
        _entity_names(entity_cohort, "cohort_id", dim_cohort, "cohort")
        .groupBy("entity_id")
        .agg(F.array_sort(F.collect_list("cohort")).alias("cohorts"))
    )
    tags = (
        entity_tag.select("entity_id", "tag_id")
        .distinct()
        .groupBy("entity_id")
        .agg(F.count(F.lit(1)).alias("tags"))
    )
    totals = (
        entity_metric.select("entity_id", "metric_id", "amount")
        .distinct()
        .groupBy("entity_id")
        .agg(F.sum("amount").alias("metric_total"))
    )
    out = entities
    for part in (categories, cohorts, tags, totals):
        out = out.join(part, out["id"] == part["entity_id"], "left").drop("entity_id")
    return out.select(
        "id",
        "name",
        F.coalesce("categories", _empty_names()).alias("categories"),
        F.coalesce("cohorts", _empty_names()).alias("cohorts"),
        F.coalesce("tags", F.lit(0).cast("bigint")).alias("tags"),
        "metric_total",
    )


def tag_coverage_by_cohort(
    entity_tag: DataFrame, dim_tag: DataFrame, entity_cohort: DataFrame, dim_cohort: DataFrame
) -> DataFrame:
    """Distinct entities per (tag name, cohort name)."""
    tags = _entity_names(entity_tag, "tag_id", dim_tag, "tag_name")
    cohorts = _entity_names(entity_cohort, "cohort_id", dim_cohort, "cohort")
    return (
        tags.join(cohorts, "entity_id")
        .groupBy("tag_name", "cohort")
        .agg(F.count(F.lit(1)).alias("entities"))
    )


def category_metric_average(
    entity_category: DataFrame, dim_category: DataFrame, entity_metric: DataFrame, dim_metric: DataFrame
) -> DataFrame:
    """Mean amount per (category name, metric name) over distinct measurements."""
    in_category = _entity_names(entity_category, "category_id", dim_category, "category")
    measured = (
        entity_metric.select("entity_id", "metric_id", "amount")
        .distinct()
        .join(dim_metric.select(F.col("id").alias("metric_id"), F.col("name").alias("metric")).distinct(), "metric_id")
        .select("entity_id", "metric", "amount")
        .distinct()
    )
    return (
        in_category.join(measured, "entity_id")
        .groupBy("category", "metric")
        .agg(F.avg("amount").alias("avg_amount"), F.count(F.lit(1)).alias("measurements"))
    )


def approx_distinct_members(
    bridge: DataFrame, key: str, member: str, rsd: float = 0.02, sketches: int = SKETCHES
) -> DataFrame:
    """HyperLogLog++ estimate of distinct members per key (relative std. error ``rsd``).

    Most keys have fewer rows than a sketch has bytes, so rows are dealt out by key first and
    a task keeps about ``sketches`` sketches, however many keys there are.  Keys with more rows
    than an average task are few; they are counted where their rows lie, and only their
    sketches are shuffled.
    """
    estimate = F.approx_count_distinct(member, rsd).cast("bigint").alias("approx_entities")
    sizes = bridge.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = sizes.agg(F.count(F.lit(1)).alias("keys"), F.sum("rows").alias("rows")).first()
    parts = total["keys"] // sketches + 1
    large = []
    if parts > 1:
        large = [r[0] for r in sizes.where(F.col(key).isNotNull() & (F.col("rows") > total["rows"] / parts)).collect()]
    is_large = F.coalesce(F.col(key).isin(large), F.lit(False))
    found = bridge.where(~is_large).repartition(parts, key).groupBy(key).agg(estimate)
    return found.union(bridge.where(is_large).groupBy(key).agg(estimate)) if large else found


def approx_quantiles(df: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate median and 90th percentile per key.

    ``percentile_approx`` keeps a Greenwald-Khanna summary with rank error
    ``1 / accuracy`` and returns values that occur in the data.
    """
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(key, "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"))
    )


def heavy_hitters(bridge: DataFrame, key: str, total_rows: int, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of ``total_rows``, with their row counts.

    The counts are exact: one partial count per key and task is shuffled,
    which is as cheap as a sketch and leaves no estimation error.
    """
    counts = bridge.groupBy(key).agg(F.count(F.lit(1)).alias("approx_rows"))
    threshold = share * total_rows
    return counts.where(F.col("approx_rows") >= F.lit(threshold)).select(
        key, "approx_rows", (F.col("approx_rows") / F.lit(float(total_rows))).alias("share")
    )
