"""Whole-warehouse jobs: publish the three layers as views, and refresh storage and marts.

Layers are databases: ``staging`` (the change feed), ``storage`` (dimensions
and bridges) and ``data_marts``.  Storage views read Parquet paths and mart
views are SQL over storage views; both are stored as SQL text and resolved
on every query, so selecting from a mart view lists the current files and
always shows current data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.model import BRIDGES
from docmart.operators import marts
from docmart.plans.load import load_bridge, load_dimensions
from docmart.sources.storage import Warehouse
from docmart.tables import BRIDGE_TABLES, DIMENSIONS, read_table, run_folder

LAYERS = ("staging", "storage", "data_marts")

# The gap marts in SQL: bridge rows are counted per key before the join, and
# the gaps are taken over the distinct counts, not over every name.
_GAPS_VIEW_SQL = """
WITH per_key AS (SELECT {key} AS k, count(*) AS n FROM storage.{bridge} GROUP BY {key}),
counts AS (
    SELECT d.name AS {label}, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS entity_count
    FROM storage.{dim} d {join} per_key p ON p.k = d.id
    GROUP BY d.name
),
levels AS (
    SELECT entity_count,
           CASE WHEN count(*) > count({label}) THEN NULL ELSE min({label}) END AS first_key,
           max({label}) AS last_key
    FROM counts GROUP BY entity_count
),
gaps AS (
    SELECT *, entity_count - lag(entity_count) OVER (ORDER BY entity_count) AS gap_previous,
           lead(entity_count) OVER (ORDER BY entity_count) - entity_count AS gap_next
    FROM levels
)
SELECT c.{label}, c.entity_count,
       CASE WHEN c.{label} <=> g.first_key THEN g.gap_previous ELSE 0 END AS difference_with_previous,
       CASE WHEN c.{label} <=> g.last_key THEN g.gap_next ELSE 0 END AS difference_with_next
FROM counts c JOIN gaps g ON c.entity_count = g.entity_count
ORDER BY c.entity_count, c.{label}
"""

MART_VIEWS_SQL: dict[str, str] = {
    "category_gaps": _GAPS_VIEW_SQL.format(
        key="category_id", bridge="entity_category", label="name", dim="dim_category", join="LEFT JOIN"
    ),
    "tag_gaps": _GAPS_VIEW_SQL.format(
        key="tag_id", bridge="entity_tag", label="tag_name", dim="dim_tag", join="JOIN"
    ),
    "metric_totals": """
WITH per_entity AS (SELECT entity_id, sum(amount) AS total FROM storage.entity_metric GROUP BY entity_id)
SELECT d.name, sum(p.total) AS metric_sum
FROM storage.dim_entity d JOIN per_entity p ON p.entity_id = d.id
GROUP BY d.name
ORDER BY metric_sum DESC, d.name
""",
    "dense_matrix": """
WITH cat AS (
    SELECT a.entity_id, t.name AS category, count(*) AS n1
    FROM storage.entity_category a JOIN storage.dim_category t ON t.id = a.category_id
    GROUP BY a.entity_id, t.name
),
coh AS (
    SELECT b.entity_id, g.name AS cohort, count(*) AS n2
    FROM storage.entity_cohort b JOIN storage.dim_cohort g ON g.id = b.cohort_id
    GROUP BY b.entity_id, g.name
),
ent AS (SELECT id, count(*) AS n3 FROM storage.dim_entity GROUP BY id),
counts AS (
    SELECT category, cohort, sum(n1 * n2 * n3) AS entity_count
    FROM cat JOIN coh ON cat.entity_id = coh.entity_id JOIN ent ON ent.id = cat.entity_id
    GROUP BY category, cohort
),
grid AS (
    SELECT c.name AS category, h.name AS cohort
    FROM (SELECT DISTINCT name FROM storage.dim_category) c
    CROSS JOIN (SELECT DISTINCT name FROM storage.dim_cohort) h
)
SELECT grid.category, grid.cohort, coalesce(counts.entity_count, CAST(0 AS BIGINT)) AS entity_count
FROM grid LEFT JOIN counts ON grid.category = counts.category AND grid.cohort = counts.cohort
ORDER BY grid.category, grid.cohort
""",
}


# Storage views each mart reads; a mart is only published when all of them are.
MART_INPUTS: dict[str, tuple[str, ...]] = {
    "category_gaps": ("dim_category", "entity_category"),
    "tag_gaps": ("dim_tag", "entity_tag"),
    "metric_totals": ("dim_entity", "entity_metric"),
    "dense_matrix": ("dim_category", "entity_category", "dim_entity", "entity_cohort", "dim_cohort"),
}


def _quote(path: str) -> str:
    return path.replace("`", "``")


def publish_views(
    spark: SparkSession, root: str, storage: dict[str, str], staging: dict[str, str]
) -> None:
    """Create the three layer databases and their views.

    ``storage`` and ``staging`` map view names to Parquet paths; the marts are
    defined over the storage views; a mart whose inputs are not all given is
    not published.
    """
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root}/{layer}.db'")
    for layer, tables in (("staging", staging), ("storage", storage)):
        for name, path in tables.items():
            spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT * FROM parquet.`{_quote(path)}`")
    for name, sql in MART_VIEWS_SQL.items():
        if all(table in storage for table in MART_INPUTS[name]):
            spark.sql(f"CREATE OR REPLACE VIEW data_marts.{name} AS {sql}")


def publish_layered_views(spark: SparkSession, base: str) -> DataFrame:
    """Publish the tables under ``base`` as staging, storage and mart views; select the tag mart."""
    root = run_folder(spark, "views")
    storage = {f"dim_{d}": f"{base}/dim_{d}.parquet" for d in DIMENSIONS}
    storage.update({b: f"{base}/{b}.parquet" for b in BRIDGE_TABLES})
    staging = {"staged_docs": f"{base}/staged_docs.parquet"}
    publish_views(spark, root, storage, staging)
    return spark.table("data_marts.tag_gaps")


def refresh(staged: DataFrame, warehouse: Warehouse, batch_id: int) -> None:
    """Load staged insert records into the warehouse's five dimensions and four bridges."""
    load_dimensions(staged, warehouse, batch_id)
    for spec in BRIDGES.values():
        load_bridge(staged, spec, warehouse, batch_id)


def compute_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The four marts over the warehouse's current tables."""
    t = {name: warehouse.table(name) for name in [f"dim_{d}" for d in DIMENSIONS] + list(BRIDGE_TABLES)}
    return {
        "category_gaps": marts.category_gaps(t["dim_category"], t["entity_category"]),
        "tag_gaps": marts.tag_gaps(t["dim_tag"], t["entity_tag"]),
        "metric_totals": marts.metric_totals(t["entity_metric"], t["dim_entity"]),
        "dense_matrix": marts.dense_matrix(
            t["dim_category"], t["entity_category"], t["dim_entity"], t["entity_cohort"], t["dim_cohort"]
        ),
    }


def refresh_storage_and_marts(spark: SparkSession, base: str) -> DataFrame:
    """Load the staged changes on top of the stored tables, rebuild the marts, report their sizes.

    Storage is the snapshot under ``base`` plus the appended batch; each mart
    is written as a table of the ``data_marts`` layer.
    """
    root = run_folder(spark, "refresh")
    warehouse = Warehouse(spark, f"{root}/storage", base)
    refresh(read_table(spark, base, "staged_docs"), warehouse, 0)
    reports = []
    for name, mart in compute_marts(warehouse).items():
        mart.write.mode("overwrite").parquet(f"{root}/data_marts/{name}")
        written = spark.read.parquet(f"{root}/data_marts/{name}")
        reports.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("mart"), "rows"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
