"""How the catalog, the crawl and the warehouse have come apart.

``catalog_storage_drift`` compares the names that the catalog lists now with the stored
ones.  ``crawl_to_storage_audit`` follows every resource through the layers and
tells where it got lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.model import SLIM_SPECS, STAGE_DIMENSION
from docmart.operators import shred
from docmart.plans.crawl import crawl_log, responses
from docmart.plans.ingest import arrivals
from docmart.plans.load import staged
from docmart.sources import catalog, landing
from docmart.tables import DIMENSIONS, dimension

LAYERS = ("listed", "fetched", "landed", "staged", "stored")
# The collection whose documents feed each staging table.
STAGE_COLLECTION = STAGE_DIMENSION | {"stg_family": "entity-family"}


def listed_id(url: Column) -> Column:
    """The last non-empty ``/`` segment of a resource URL as BIGINT, NULL unless all ASCII digits."""
    return F.nullif(F.regexp_extract(url, r"(?:^|/)([0-9]+)/*\z", 1), F.lit("")).try_cast("bigint")


def latest_pages(recorded: DataFrame) -> DataFrame:
    """Of each listing page that is one JSON object, the response fetched last."""
    pages = catalog.listing_pages(recorded, with_results=False)
    newest = pages.groupBy("collection", "url").agg(
        F.max_by("request_id", F.struct("fetched_at", "request_id")).alias("request_id")
    )
    return pages.join(newest, ["collection", "url", "request_id"], "left_semi")


def name_sets(rows: DataFrame, label: str) -> DataFrame:
    """The distinct non-null names of each ``(collection, id)``, sorted by code point."""
    distinct = rows.select("collection", "id", "name").distinct()
    return distinct.groupBy("collection", "id").agg(F.array_sort(F.collect_list("name")).alias(label))


def compare_names(listed: DataFrame, stored: DataFrame) -> DataFrame:
    """``(collection, id)`` that only one side has, or that the two sides name differently.

    Both hold ``collection``, ``id`` and ``name``.  The sides are reduced to one row per id before
    they meet, so repeated rows cost nothing in the join.
    """
    both = name_sets(listed, "listed_names").join(name_sets(stored, "stored_names"), ["collection", "id"], "full")
    none = F.expr("cast(array() as array<string>)")
    status = (
        F.when(F.col("stored_names").isNull(), "new")
        .when(F.col("listed_names").isNull(), "gone")
        .when(F.col("listed_names") != F.col("stored_names"), "renamed")
    )
    return both.withColumn("status", status).where("status is not null").select(
        "collection",
        "id",
        "status",
        F.coalesce("listed_names", none).alias("listed_names"),
        F.coalesce("stored_names", none).alias("stored_names"),
    )


def stored_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """All dimension rows with their ``collection``."""
    tables = [dimension(spark, base, d).select(F.lit(d).alias("collection"), "id", "name") for d in DIMENSIONS]
    return reduce(DataFrame.unionByName, tables)


def catalog_storage_drift(spark: SparkSession, base: str) -> DataFrame:
    """New, gone and renamed resources: the catalog's latest listing against the stored dimensions."""
    pages = latest_pages(responses(spark, base).where(F.col("collection").isin(*DIMENSIONS)))
    items = pages.select("collection", F.explode("page.results").alias("item"))
    listed = items.select("collection", listed_id(F.col("item.url")).alias("id"), "item.name").where("id is not null")
    return compare_names(listed, stored_dimensions(spark, base))


def _staged_ids(rows: DataFrame, layer: str) -> DataFrame:
    """Ids of staging rows (``stage, data``) by the collection that feeds their stage."""
    names = F.create_map(*[F.lit(x) for pair in STAGE_COLLECTION.items() for x in pair])
    return rows.select(names[F.col("stage")].alias("collection"), shred.document_id(F.col("data")).alias("id"), F.lit(layer).alias("layer"))


def crawl_to_storage_audit(spark: SparkSession, base: str) -> DataFrame:
    """Resources that some layer holds and a later one lacks, with the layer that lost them first.

    Families have no dimension: for them ``stored`` is NULL and loses nothing.
    """
    log = crawl_log(spark, base).where(F.col("collection").isin(*SLIM_SPECS))
    items = catalog.listing_pages(log, with_results=False).select("collection", F.explode("page.results.url").alias("url"))
    files = landing.staging_rows(landing.first_arrivals(arrivals(spark, base)))
    held = [
        items.select("collection", listed_id(F.col("url")).alias("id"), F.lit("listed").alias("layer")),
        catalog.detail_responses(log).where("good").select("collection", F.col("doc_id").alias("id"), F.lit("fetched").alias("layer")),
        _staged_ids(files, "landed"),
        _staged_ids(shred.inserts_only(staged(spark, base)), "staged"),
        stored_dimensions(spark, base).select("collection", "id", F.lit("stored").alias("layer")),
    ]
    rows = reduce(DataFrame.unionByName, held).where("collection is not null and id is not null")
    has = rows.groupBy("collection", "id").agg(*[F.max(F.col("layer") == layer).alias(layer) for layer in LAYERS])
    has = has.withColumn("stored", F.when(F.col("collection") != "entity-family", F.col("stored")))
    # The first layer that lacks the resource although one before it has it.
    lost, before = F.lit(None).cast("string"), F.lit(False)
    for layer in LAYERS:
        lost = F.coalesce(lost, F.when(before & (F.col(layer) == F.lit(False)), F.lit(layer)))
        before = before | F.col(layer)
    return has.withColumn("lost_at", lost).where("lost_at is not null")


# Reference SQL (DuckDB) for the comparison of names.
_STORED_SQL = " UNION ALL ".join(f"SELECT '{d}' AS collection, id, name FROM dim_{d}" for d in DIMENSIONS)

STORAGE_DRIFT_SQL = f"""
WITH pages AS (
    SELECT collection, body, row_number() OVER (PARTITION BY collection, url ORDER BY fetched_at DESC, request_id DESC) AS n
    FROM api_responses
    WHERE kind = 'list' AND status = 200 AND collection IN ('entity', 'tag', 'category', 'metric', 'cohort')
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
items AS (
    SELECT collection, unnest(from_json(json_extract(body, '$.results'), '[{{"name":"VARCHAR","url":"VARCHAR"}}]')) AS item
    FROM pages WHERE n = 1 AND json_type(body, '$.results') = 'ARRAY'
),
listed AS (
    SELECT collection, CAST(regexp_extract(rtrim(item.url, '/'), '(^|/)([0-9]+)$', 2) AS BIGINT) AS id,
           coalesce(list_sort(list(DISTINCT item.name) FILTER (item.name IS NOT NULL)), []) AS listed_names
    FROM items WHERE regexp_matches(rtrim(item.url, '/'), '(^|/)[0-9]+$') GROUP BY ALL
),
stored AS (
    SELECT collection, id, list_sort(list(DISTINCT name)) AS stored_names FROM ({_STORED_SQL}) GROUP BY ALL
)
SELECT collection, id,
       CASE WHEN stored_names IS NULL THEN 'new' WHEN listed_names IS NULL THEN 'gone' ELSE 'renamed' END AS status,
       coalesce(listed_names, []) AS listed_names, coalesce(stored_names, []) AS stored_names
FROM listed FULL JOIN stored USING (collection, id)
WHERE listed_names IS DISTINCT FROM stored_names
"""
