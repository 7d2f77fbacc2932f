"""Recorded responses of a catalog crawl: listing pages, manifests and detail documents.

A crawl is stored as one row per HTTP request (``api_responses``): the
requested ``url``, its ``collection``, ``kind`` (``list`` or ``detail``),
``status``, ``body``, ``fetched_at`` and ``request_id``.  Responses are
persisted before anything parses them, so a task retry re-reads rows instead
of repeating requests, and failed requests stay visible as rows.

Listing bodies are read with a declared schema; detail bodies are validated
as one JSON object with an integer ``id`` and a string ``name``.  Choosing
"the latest response" is a ``max_by`` aggregate over ``(fetched_at,
request_id)``: a partial aggregate, so a URL fetched many times is reduced
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmart.functions import json_values as jv
from docmart.functions.urls import url_id_segment

LISTING_SCHEMA = (
    "count BIGINT, next STRING, previous STRING, results ARRAY<STRUCT<name: STRING, url: STRING>>"
)


def listing_pages(responses: DataFrame, with_results: bool = True) -> DataFrame:
    """Successful listing responses whose body is one JSON object (with a results array).

    Adds ``page`` (the parsed body with :data:`LISTING_SCHEMA`).
    """
    ok = (F.col("kind") == F.lit("list")) & (F.col("status") == F.lit(200)) & jv.is_one_object(F.col("body"))
    if with_results:
        ok = ok & F.from_json(F.col("body"), "results ARRAY<VARIANT>")["results"].isNotNull()
    return responses.where(ok).withColumn("page", F.from_json(F.col("body"), LISTING_SCHEMA))


def manifest(responses: DataFrame) -> DataFrame:
    """``(collection, url, name, id)``: every resource listed by a good listing page.

    A URL listed on several pages (or a page fetched twice) appears once; its
    name comes from the latest-fetched page that lists it.
    """
    listed = listing_pages(responses).select(
        "collection", "fetched_at", "request_id", F.explode("page.results").alias("item")
    )
    return (
        listed.where(F.col("item.url").isNotNull())
        .groupBy("collection", F.col("item.url").alias("url"))
        .agg(F.max_by(F.col("item.name"), F.struct("fetched_at", "request_id")).alias("name"))
        .select("collection", "url", "name", url_id_segment(F.col("url")).alias("id"))
    )


def collection_counts(responses: DataFrame) -> DataFrame:
    """Advertised size, distinct listed URLs and distinct pages per collection."""
    pages = listing_pages(responses, with_results=False)
    advertised = pages.groupBy("collection").agg(
        F.max("page.count").alias("advertised_count"),
        F.count_distinct("url").alias("pages"),
    )
    listed = (
        pages.select("collection", F.explode("page.results.url").alias("item_url"))
        .where(F.col("item_url").isNotNull())
        .distinct()
        .groupBy("collection")
        .agg(F.count(F.lit(1)).alias("listed"))
    )
    return advertised.join(listed, "collection", "left").select(
        "collection",
        "advertised_count",
        F.coalesce("listed", F.lit(0).cast("bigint")).alias("listed"),
        F.col("pages").cast("bigint").alias("pages"),
    )


def detail_responses(responses: DataFrame) -> DataFrame:
    """Detail rows with ``good`` (usable document), ``doc_id`` and ``doc_name`` added."""
    doc = jv.document(F.col("body"), ["id", "name"])
    return (
        responses.where(F.col("kind") == F.lit("detail"))
        .withColumn("_doc", F.when(F.col("status") == F.lit(200), doc))
        .withColumn("doc_id", jv.json_integer(F.col("_doc.id")))
        .withColumn("doc_name", jv.as_text(F.col("_doc.name")))
        .withColumn("good", F.col("doc_id").isNotNull() & F.col("doc_name").isNotNull())
        .drop("_doc")
    )


def latest_good_documents(responses: DataFrame) -> DataFrame:
    """Per URL with a usable response, the latest one: ``(url, collection, id, name, fetched_at, body)``.

    The latest response is chosen on small columns; its body joins them afterwards, so that no
    body is aggregated.
    """
    good = detail_responses(responses).where(F.col("good"))
    latest = good.groupBy("url").agg(
        F.max_by(
            F.struct("request_id", "collection", F.col("doc_id").alias("id"), F.col("doc_name").alias("name"), "fetched_at"),
            F.struct("fetched_at", "request_id"),
        ).alias("pick")
    )
    bodies = responses.where("kind = 'detail' and status = 200").select("url", "request_id", "body")
    return (
        latest.select("url", "pick.*")
        .join(bodies, ["url", "request_id"])
        .select("url", "collection", "id", "name", "fetched_at", "body")
    )


def listed_documents(responses: DataFrame) -> DataFrame:
    """The latest usable document of every resource that a good listing page names."""
    listed = manifest(responses).select("collection", "url")
    return latest_good_documents(responses).join(listed, ["collection", "url"], "left_semi")


def link_changes(responses: DataFrame, links: dict[str, str]) -> DataFrame:
    """``(collection, url, entity_id, change)``: links that the latest fetch added or removed.

    ``links`` maps a collection to the path of its linked entities' URLs.  The latest
    usable document of each URL is compared with the one just before it; documents
    fetched once give no rows.  Bodies are reduced to ids before anything is grouped.
    """
    good = detail_responses(responses.where(F.col("collection").isin(list(links)))).where("good")
    ids = None
    for collection, path in links.items():
        array, _, rest = path.partition(".")
        field = "url STRING" if rest == "url" else "entity STRUCT<url: STRING>"
        urls = F.from_json("body", f"{array} ARRAY<STRUCT<{field}>>")[array][rest.split(".")[0]]
        urls = urls if rest == "url" else F.transform(urls, lambda e: e["url"])
        found = F.array_distinct(F.array_compact(F.transform(urls, url_id_segment)))
        ids = F.when(F.col("collection") == collection, found) if ids is None else ids.when(F.col("collection") == collection, found)
    fetched = good.select("collection", "url", "fetched_at", "request_id", F.coalesce(ids, F.expr("cast(array() as array<bigint>)")).alias("ids"))
    order = Window.partitionBy("collection", "url").orderBy(F.desc("fetched_at"), F.desc("request_id"))
    pairs = (
        fetched.withColumn("_rank", F.row_number().over(order))
        .withColumn("_before", F.lead("ids").over(order))
        .where((F.col("_rank") == 1) & F.col("_before").isNotNull())
    )
    changes = [
        pairs.select("collection", "url", F.explode(F.array_except(a, b)).alias("entity_id"), F.lit(change).alias("change"))
        for a, b, change in (("ids", "_before", "added"), ("_before", "ids", "removed"))
    ]
    return changes[0].unionByName(changes[1])


def failed_urls(responses: DataFrame) -> DataFrame:
    """Detail URLs that never gave a usable document, with attempts and the last failure."""
    details = detail_responses(responses)
    per_url = details.groupBy("url").agg(
        F.max(F.col("good").cast("int")).alias("_any_good"),
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("status", "collection"), F.struct("fetched_at", "request_id")).alias("last"),
    )
    return per_url.where(F.col("_any_good") == 0).select(
        "url",
        F.col("last.collection").alias("collection"),
        "attempts",
        F.col("last.status").alias("last_status"),
        F.when(F.col("last.status") == 200, F.lit("invalid_body")).otherwise(F.lit("http_error")).alias("reason"),
    )


def pending_resources(responses: DataFrame) -> DataFrame:
    """Manifest rows without a usable detail document, and whether each was tried."""
    per_url = detail_responses(responses).groupBy("url").agg(
        F.max(F.col("good").cast("int")).alias("_any_good")
    )
    listed = manifest(responses)
    return (
        listed.join(per_url, "url", "left")
        .where(F.coalesce(F.col("_any_good"), F.lit(0)) == 0)
        .select("collection", "url", "name", F.col("_any_good").isNotNull().alias("tried"))
    )
