"""Ingestion jobs: landing-file arrivals into six staging tables with lineage.

Each function takes ``(spark, base)`` with ``<base>/landing_files.parquet``,
one row per file arrival (``path, body, size_bytes, modified_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.model import STAGES
from docmart.sources import landing
from docmart.sources.storage import Warehouse
from docmart.tables import read_table, run_folder


def arrivals(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landing_files")


def route_landing_files(spark: SparkSession, base: str) -> DataFrame:
    """The staging table each distinct landing path feeds, NULL when none."""
    paths = arrivals(spark, base).select("path").distinct()
    return paths.select("path", landing.route(F.col("path")).alias("stage"))


def landing_array_elements(spark: SparkSession, base: str) -> DataFrame:
    """One row per array element of every arrival with a valid body."""
    files = arrivals(spark, base).select("path", "modified_at", "body")
    return landing.array_elements(files).select(
        "path", "modified_at", F.col("position").cast("int").alias("position"), "element"
    )


def quarantine_bad_landing_files(spark: SparkSession, base: str) -> DataFrame:
    """Routed arrivals whose body is not one JSON array."""
    files = arrivals(spark, base).select("path", "modified_at", "body")
    return landing.bad_files(files).select("path", "modified_at", "stage", "reason")


def ingest_files(files: DataFrame, warehouse: Warehouse, batch_id: int, source_prefix=None) -> None:
    """Append the staging rows of ``files`` (``path, body``) and quarantine their bad ones."""
    rows = landing.staging_rows(files, source_prefix).withColumnRenamed("stage", "table")
    warehouse.append(rows, None, batch_id)
    bad = landing.bad_files(files.select("path", "body"))
    warehouse.append(bad, "landing_quarantine", batch_id)


def staging_tables(warehouse: Warehouse) -> DataFrame:
    """All six staging tables as one DataFrame with a ``stage`` column."""
    parts = []
    for stage in STAGES:
        table = warehouse.appended(stage)
        if table is not None:
            parts.append(table.select(F.lit(stage).alias("stage"), "filename", "data", "amnd_user", "amnd_date"))
    if not parts:
        spark = warehouse.spark
        return spark.createDataFrame(
            [], "stage STRING, filename STRING, data STRING, amnd_user STRING, amnd_date TIMESTAMP"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_landing_files(spark: SparkSession, base: str) -> DataFrame:
    """Load each path's first arrival into its staging table; return the staging rows."""
    warehouse = Warehouse(spark, run_folder(spark, "staging"))
    ingest_files(landing.first_arrivals(arrivals(spark, base)), warehouse, 0)
    return staging_tables(warehouse)


def ignored_file_overwrites(spark: SparkSession, base: str) -> DataFrame:
    """Paths overwritten after their first load, whose new content ingestion skips."""
    return landing.overwritten_paths(arrivals(spark, base))


# Reference SQL (DuckDB) for the landing reports.
_ROUTE_SQL = (
    "CASE WHEN regexp_full_match(path, '.*entity-family[.]json') THEN 'stg_family' "
    "WHEN regexp_full_match(path, '.*entity[.]json') THEN 'stg_entity' "
    "WHEN regexp_full_match(path, '.*category[.]json') THEN 'stg_category' "
    "WHEN regexp_full_match(path, '.*tag[.]json') THEN 'stg_tag' "
    "WHEN regexp_full_match(path, '.*metric[.]json') THEN 'stg_metric' "
    "WHEN regexp_full_match(path, '.*cohort[.]json') THEN 'stg_cohort' END"
)

ROUTES_SQL = f"SELECT path, {_ROUTE_SQL} AS stage FROM (SELECT DISTINCT path FROM landing_files)\n"

ARRAY_ELEMENTS_SQL = """
WITH valid AS (
    SELECT path, modified_at, body FROM landing_files
    WHERE json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
),
positions AS (
    SELECT path, modified_at, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position FROM valid
)
SELECT path, modified_at, CAST(position AS INTEGER) AS position,
       CAST(json_extract(body, '$[' || position || ']') AS VARCHAR) AS element
FROM positions
"""

BAD_FILES_SQL = f"""
WITH routed AS (SELECT path, modified_at, body, {_ROUTE_SQL} AS stage FROM landing_files)
SELECT path, modified_at, stage,
       CASE WHEN json_valid(body) THEN 'not_array' ELSE 'invalid_json' END AS reason
FROM routed
WHERE stage IS NOT NULL
  AND NOT coalesce(json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)
"""

OVERWRITES_SQL = """
WITH first AS (
    SELECT path, arg_min(body, modified_at) AS first_body FROM landing_files GROUP BY path
)
SELECT f.path, CAST(count(*) AS BIGINT) AS arrivals, min(l.modified_at) AS loaded_at,
       max(l.modified_at) AS last_at, bool_or(l.body <> f.first_body) AS changed
FROM landing_files l JOIN first f ON l.path = f.path
GROUP BY f.path HAVING count(*) > 1
"""
