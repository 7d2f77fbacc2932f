"""The whole pipeline in one run: crawl responses to marts.

Recorded (or freshly fetched and persisted) responses are reduced to the
latest usable document per URL, slimmed and landed as JSON-array files; the
landing folder is ingested into staging with lineage; staging is shredded
into storage; the marts are computed over storage.  Every hand-off is a
written table or folder, as between separately scheduled jobs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.model import SLIM_SPECS
from docmart.operators import marts
from docmart.plans.crawl import crawl_log, land_documents, responses
from docmart.plans.ingest import ingest_files, staging_tables
from docmart.plans.warehouse import compute_marts, publish_views, refresh
from docmart.sources import catalog
from docmart.sources.json_files import current_folders, write_json_arrays
from docmart.sources.landing import read_landing_folder
from docmart.sources.storage import Warehouse
from docmart.tables import child_folders, run_folder


def as_change_feed(staging: DataFrame) -> DataFrame:
    """Staging rows as insert records of a change feed, with a ``row_id`` per row."""
    return staging.select(
        "data",
        "stage",
        "filename",
        "amnd_user",
        "amnd_date",
        F.lit("INSERT").alias("action"),
        F.lit(False).alias("is_update"),
        F.sha2(F.concat_ws("\n", "filename", "data"), 256).alias("row_id"),
    )


def table_paths(warehouse: Warehouse) -> dict[str, str]:
    """The tables that ``warehouse`` has written, by name."""
    folders = child_folders(warehouse.spark, warehouse.root, "table=")
    return {f.split("=", 1)[1]: f"{warehouse.root}/{f}" for f in folders if not f.endswith("__id_marks")}


def run_pipeline(documents: DataFrame, root: str) -> Warehouse:
    """Land, ingest and load fetched ``documents``; return the storage warehouse."""
    spark = documents.sparkSession
    land_documents(documents, f"{root}/landing", tuple(SLIM_SPECS))
    staging = Warehouse(spark, f"{root}/staging")
    ingest_files(read_landing_folder(spark, current_folders(f"{root}/landing")), staging, 0)
    storage = Warehouse(spark, f"{root}/storage")
    refresh(as_change_feed(staging_tables(staging)), storage, 0)
    return storage


def pipeline_end_to_end(spark: SparkSession, base: str) -> DataFrame:
    """Crawl responses under ``base`` to the tag gaps mart, through files, staging and storage."""
    storage = run_pipeline(catalog.latest_good_documents(responses(spark, base)), run_folder(spark, "pipeline"))
    return marts.tag_gaps(storage.table("dim_tag"), storage.table("entity_tag"))


def warehouse_from_crawl(spark: SparkSession, base: str) -> DataFrame:
    """Listing pages to the rows of all four marts, by way of files, staging and fresh storage.

    The layers are published as views, so the marts stay there to be queried by name.
    """
    recorded, root = crawl_log(spark, base), run_folder(spark, "warehouse")
    write_json_arrays(catalog.manifest(recorded).select("collection", "name", "url"), f"{root}/manifest")
    storage = run_pipeline(catalog.listed_documents(recorded), root)
    publish_views(spark, root, table_paths(storage), table_paths(Warehouse(spark, f"{root}/staging")))
    none = F.lit(None).cast("bigint")
    gaps = (F.col("difference_with_previous"), F.col("difference_with_next"))
    shapes = {
        "category_gaps": ("name", F.lit(""), "entity_count", gaps),
        "tag_gaps": ("tag_name", F.lit(""), "entity_count", gaps),
        "metric_totals": ("name", F.lit(""), "metric_sum", (none, none)),
        "dense_matrix": ("category", F.col("cohort"), "entity_count", (none, none)),
    }
    rows = []
    for mart, table in compute_marts(storage).items():
        name, cohort, value, (before, after) = shapes[mart]
        rows.append(
            table.select(
                F.lit(mart).alias("mart"),
                F.col(name).alias("name"),
                cohort.alias("cohort"),
                F.col(value).cast("bigint").alias("value"),
                before.alias("difference_with_previous"),
                after.alias("difference_with_next"),
            )
        )
    return reduce(DataFrame.unionByName, rows)
