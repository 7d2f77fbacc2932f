"""Storage reports: orphans, duplicates, name conflicts, profiles and sketches.

Each function takes ``(spark, base)``, the folder of storage tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.model import BRIDGE_DIMENSION, BRIDGES
from docmart.operators import profiles, quality
from docmart.tables import DIMENSIONS, dimension, read_table, run_folder


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_bridge_keys(spark: SparkSession, base: str) -> DataFrame:
    """Bridge rows pointing at an entity or second key missing from its dimension."""
    entity_ids = dimension(spark, base, "entity")
    return _union(
        [
            quality.orphan_keys(
                read_table(spark, base, table),
                table,
                BRIDGES[table].other_key,
                entity_ids,
                dimension(spark, base, BRIDGE_DIMENSION[table]),
            )
            for table in BRIDGES
        ]
    )


def duplicate_bridge_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Key pairs stored more than once in a bridge."""
    return _union(
        [
            quality.duplicate_pairs(read_table(spark, base, t), t, BRIDGES[t].other_key)
            for t in BRIDGES
        ]
    )


def dedupe_bridge_rows(spark: SparkSession, base: str) -> DataFrame:
    """Write each bridge with every distinct row once (smallest id) as new tables."""
    folder = run_folder(spark, "clean-bridges")
    clean = _union(
        [
            quality.deduplicated(
                read_table(spark, base, t), t, BRIDGES[t].other_key, t == "entity_metric"
            )
            for t in BRIDGES
        ]
    )
    clean.write.mode("overwrite").partitionBy("bridge").parquet(folder)
    return spark.read.parquet(folder).select("bridge", "id", "entity_id", "other_id", "amount")


def dimension_name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Ids with several names and names with several ids, per dimension."""
    return _union([quality.name_conflicts(dimension(spark, base, d), d) for d in DIMENSIONS])


def entity_profile(spark: SparkSession, base: str) -> DataFrame:
    """One wide row per stored entity."""
    return profiles.entity_profile(
        dimension(spark, base, "entity"),
        read_table(spark, base, "entity_category"),
        dimension(spark, base, "category"),
        read_table(spark, base, "entity_cohort"),
        dimension(spark, base, "cohort"),
        read_table(spark, base, "entity_tag"),
        read_table(spark, base, "entity_metric"),
    )


def tag_coverage_by_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Distinct entities per learned tag name and cohort name."""
    return profiles.tag_coverage_by_cohort(
        read_table(spark, base, "entity_tag"),
        dimension(spark, base, "tag"),
        read_table(spark, base, "entity_cohort"),
        dimension(spark, base, "cohort"),
    )


def category_metric_average(spark: SparkSession, base: str) -> DataFrame:
    """Average measured amount per category name and metric name."""
    return profiles.category_metric_average(
        read_table(spark, base, "entity_category"),
        dimension(spark, base, "category"),
        read_table(spark, base, "entity_metric"),
        dimension(spark, base, "metric"),
    )


def approx_tag_distinct_members(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct entities per tag."""
    return profiles.approx_distinct_members(read_table(spark, base, "entity_tag"), "tag_id", "entity_id")


def approx_metric_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of the amount per metric."""
    return profiles.approx_quantiles(read_table(spark, base, "entity_metric"), "metric_id", "amount")


def heavy_hitter_tags(spark: SparkSession, base: str) -> DataFrame:
    """Tags holding at least one percent of all entity-tag rows."""
    bridge = read_table(spark, base, "entity_tag")
    total = bridge.count()
    if total == 0:
        return bridge.select(
            "tag_id", F.lit(0).cast("bigint").alias("approx_rows"), F.lit(0.0).alias("share")
        ).limit(0)
    return profiles.heavy_hitters(bridge, "tag_id", total)


# Reference SQL for the storage reports.
_BRIDGES_SQL = """
bridges AS (
    SELECT 'entity_tag' AS bridge, id, entity_id, tag_id AS other_id, CAST(NULL AS BIGINT) AS amount FROM entity_tag
    UNION ALL SELECT 'entity_category', id, entity_id, category_id, NULL FROM entity_category
    UNION ALL SELECT 'entity_cohort', id, entity_id, cohort_id, NULL FROM entity_cohort
    UNION ALL SELECT 'entity_metric', id, entity_id, metric_id, amount FROM entity_metric
)"""

ORPHAN_KEYS_SQL = f"""
WITH {_BRIDGES_SQL},
others AS (
    SELECT 'entity_tag' AS bridge, id FROM dim_tag
    UNION ALL SELECT 'entity_category', id FROM dim_category
    UNION ALL SELECT 'entity_cohort', id FROM dim_cohort
    UNION ALL SELECT 'entity_metric', id FROM dim_metric
),
flagged AS (
    SELECT b.bridge, b.id, b.entity_id, b.other_id,
           NOT EXISTS (SELECT 1 FROM dim_entity e WHERE e.id = b.entity_id) AS no_entity,
           NOT EXISTS (SELECT 1 FROM others o WHERE o.bridge = b.bridge AND o.id = b.other_id) AS no_other
    FROM bridges b
)
SELECT bridge, id, entity_id, other_id,
       CASE WHEN no_entity AND no_other THEN 'both' WHEN no_entity THEN 'entity' ELSE 'other' END AS missing
FROM flagged WHERE no_entity OR no_other
"""

DUPLICATE_PAIRS_SQL = f"""
WITH {_BRIDGES_SQL}
SELECT bridge, entity_id, other_id, CAST(count(*) AS BIGINT) AS copies, list_sort(array_agg(id)) AS ids
FROM bridges GROUP BY bridge, entity_id, other_id HAVING count(*) > 1
"""

DEDUPED_BRIDGES_SQL = f"""
WITH {_BRIDGES_SQL}
SELECT bridge, min(id) AS id, entity_id, other_id, amount
FROM bridges GROUP BY bridge, entity_id, other_id, amount
"""

_DIMS_SQL = """
dims AS (
    SELECT DISTINCT 'entity' AS dimension, id, name FROM dim_entity
    UNION ALL SELECT DISTINCT 'tag', id, name FROM dim_tag
    UNION ALL SELECT DISTINCT 'category', id, name FROM dim_category
    UNION ALL SELECT DISTINCT 'cohort', id, name FROM dim_cohort
    UNION ALL SELECT DISTINCT 'metric', id, name FROM dim_metric
)"""

NAME_CONFLICTS_SQL = f"""
WITH {_DIMS_SQL}
SELECT dimension, 'id_names' AS kind, CAST(id AS VARCHAR) AS value, list_sort(array_agg(name)) AS variants
FROM dims GROUP BY dimension, id HAVING count(*) > 1
UNION ALL
SELECT dimension, 'name_ids', name, list_transform(list_sort(array_agg(id)), lambda x: CAST(x AS VARCHAR))
FROM dims GROUP BY dimension, name HAVING count(*) > 1
"""

ENTITY_PROFILE_SQL = """
WITH ents AS (SELECT id, min(name) AS name FROM dim_entity GROUP BY id),
cats AS (
    SELECT a.entity_id, list_sort(array_agg(DISTINCT c.name)) AS categories
    FROM entity_category a JOIN dim_category c ON c.id = a.category_id GROUP BY a.entity_id
),
cohs AS (
    SELECT b.entity_id, list_sort(array_agg(DISTINCT g.name)) AS cohorts
    FROM entity_cohort b JOIN dim_cohort g ON g.id = b.cohort_id GROUP BY b.entity_id
),
tg AS (SELECT entity_id, count(DISTINCT tag_id) AS tags FROM entity_tag GROUP BY entity_id),
mt AS (
    SELECT entity_id, sum(amount) AS metric_total
    FROM (SELECT DISTINCT entity_id, metric_id, amount FROM entity_metric) GROUP BY entity_id
)
SELECT e.id, e.name, coalesce(cats.categories, []::VARCHAR[]) AS categories,
       coalesce(cohs.cohorts, []::VARCHAR[]) AS cohorts,
       CAST(coalesce(tg.tags, 0) AS BIGINT) AS tags, CAST(mt.metric_total AS BIGINT) AS metric_total
FROM ents e
LEFT JOIN cats ON cats.entity_id = e.id
LEFT JOIN cohs ON cohs.entity_id = e.id
LEFT JOIN tg ON tg.entity_id = e.id
LEFT JOIN mt ON mt.entity_id = e.id
"""

TAG_COVERAGE_SQL = """
SELECT t.name AS tag_name, g.name AS cohort, CAST(count(DISTINCT a.entity_id) AS BIGINT) AS entities
FROM entity_tag a JOIN dim_tag t ON t.id = a.tag_id
JOIN entity_cohort b ON b.entity_id = a.entity_id JOIN dim_cohort g ON g.id = b.cohort_id
GROUP BY t.name, g.name
"""

CATEGORY_METRIC_AVERAGE_SQL = """
WITH in_cat AS (
    SELECT DISTINCT a.entity_id, c.name AS category
    FROM entity_category a JOIN dim_category c ON c.id = a.category_id
),
measured AS (
    SELECT DISTINCT m.entity_id, d.name AS metric, m.amount
    FROM entity_metric m JOIN dim_metric d ON d.id = m.metric_id
)
SELECT category, metric, avg(amount) AS avg_amount, CAST(count(*) AS BIGINT) AS measurements
FROM in_cat JOIN measured USING (entity_id)
GROUP BY category, metric
"""

HEAVY_HITTERS_SQL = """
WITH counts AS (SELECT tag_id, count(*) AS c FROM entity_tag GROUP BY tag_id),
total AS (SELECT count(*) AS n FROM entity_tag)
SELECT tag_id, CAST(c AS BIGINT) AS approx_rows, c / n AS share
FROM counts, total WHERE c >= 0.01 * n
"""
