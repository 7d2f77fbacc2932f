"""Crawl jobs over the recorded responses of a catalog crawl (``api_responses``).

Each function takes ``(spark, base)`` with ``<base>/api_responses.parquet``.
The recorded responses act as the crawl's transport: fetching a manifest URL
is an equi-join with the stored detail responses, so the same code runs on
a finished crawl, a resumed one, or responses fetched live by
:mod:`docmart.sources.rest` and persisted first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions.urls import url_id_regex, url_id_segment
from docmart.model import SLIM_SPECS
from docmart.operators.slim import slim
from docmart.sources import catalog
from docmart.sources.json_files import document_json, read_json_arrays, write_json_arrays, write_json_texts
from docmart.tables import job_folder, read_table

LANDED_COLLECTIONS = ("entity", "tag", "entity-family")
PENDING_COLUMNS = "url STRING, name STRING, tried BOOLEAN"


def responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_responses")


def crawl_listing_manifest(spark: SparkSession, base: str) -> DataFrame:
    """The manifest of listed resources, also written as JSON-array files per collection."""
    listed = catalog.manifest(responses(spark, base))
    write_json_arrays(listed.select("collection", "name", "url"), job_folder(spark, "manifest", base), tuple(SLIM_SPECS))
    return listed


def collection_count_check(spark: SparkSession, base: str) -> DataFrame:
    """Advertised size next to distinct listed resources and pages, per collection."""
    return catalog.collection_counts(responses(spark, base))


def fetch_detail_documents(spark: SparkSession, base: str) -> DataFrame:
    """The latest usable detail document per requested URL."""
    return catalog.latest_good_documents(responses(spark, base))


def detail_fetch_errors(spark: SparkSession, base: str) -> DataFrame:
    """Detail URLs that never yielded a usable document."""
    return catalog.failed_urls(responses(spark, base))


def resume_pending_fetches(spark: SparkSession, base: str) -> DataFrame:
    """Manifest resources still without a usable document, written where the fetch resumes."""
    root = job_folder(spark, "pending", base)
    write_json_arrays(catalog.pending_resources(responses(spark, base)), root, tuple(SLIM_SPECS))
    return read_json_arrays(spark, root, PENDING_COLUMNS).select("collection", "url", "name", "tried")


def _detail_urls(spark: SparkSession, base: str) -> DataFrame:
    return responses(spark, base).where(F.col("kind") == "detail").select("url").distinct()


def url_id_segment_job(spark: SparkSession, base: str) -> DataFrame:
    """Integer key of every requested detail URL by the segment rule."""
    return _detail_urls(spark, base).select("url", url_id_segment(F.col("url")).alias("id"))


def url_id_regex_job(spark: SparkSession, base: str) -> DataFrame:
    """Integer key of every requested detail URL by the digit-run rule."""
    return _detail_urls(spark, base).select("url", url_id_regex(F.col("url")).alias("id"))


def url_id_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """URLs where the two id rules disagree (NULL against a value counts)."""
    urls = responses(spark, base).select("url").distinct()
    ids = urls.select(
        "url",
        url_id_segment(F.col("url")).alias("segment_id"),
        url_id_regex(F.col("url")).alias("regex_id"),
    )
    return ids.where(~F.col("segment_id").eqNullSafe(F.col("regex_id")))


def slim_documents(documents: DataFrame, collection: str) -> DataFrame:
    """Slim the latest good documents of one collection."""
    return slim(documents.where(F.col("collection") == collection), SLIM_SPECS[collection])


def slim_entity_documents(spark: SparkSession, base: str) -> DataFrame:
    """Entity documents cut down to id, name and stats with metric ids."""
    return slim_documents(catalog.latest_good_documents(responses(spark, base)), "entity")


def slim_tag_documents(spark: SparkSession, base: str) -> DataFrame:
    """Tag documents cut down to id, name and learner entity ids."""
    return slim_documents(catalog.latest_good_documents(responses(spark, base)), "tag")


def slim_family_documents(spark: SparkSession, base: str) -> DataFrame:
    """Family documents cut down to id, name, cohort id and variety entity ids."""
    return slim_documents(catalog.latest_good_documents(responses(spark, base)), "entity-family")


def land_documents(documents: DataFrame, root: str, collections: tuple[str, ...]) -> None:
    """Slim each collection's documents and land them all as JSON-array files in one write.

    The collections have different shapes, so each is serialised to JSON text
    first; the union then shares one scan of ``documents`` (Spark reuses the
    identical exchange of every branch) and one write.
    """
    parts = []
    for collection in collections:
        docs = slim_documents(documents, collection)
        parts.append(docs.select(F.lit(collection).alias("collection"), document_json(docs.columns).alias("doc")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    write_json_texts(rows, root, collections)


def landed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents per collection, counted by reading the landed files back."""
    return (
        read_json_arrays(spark, root, "id BIGINT")
        .groupBy("collection")
        .agg(F.count(F.lit(1)).alias("documents"))
    )


def land_slim_json_arrays(spark: SparkSession, base: str) -> DataFrame:
    """Land the slim entity, tag and family documents and report what was written."""
    root = job_folder(spark, "landing", base)
    land_documents(catalog.latest_good_documents(responses(spark, base)), root, LANDED_COLLECTIONS)
    return landed_counts(spark, root)


def manifest_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the manifest as JSON-array files and read it back with a declared schema."""
    root = job_folder(spark, "manifest-roundtrip", base)
    write_json_arrays(catalog.manifest(responses(spark, base)).select("collection", "name", "url"), root, tuple(SLIM_SPECS))
    return read_json_arrays(spark, root, "name STRING, url STRING").select("collection", "name", "url")


def crawl_log(spark: SparkSession, base: str) -> DataFrame:
    """All recorded responses: both response tables hold parts of one crawl."""
    return responses(spark, base).unionByName(read_table(spark, base, "catalog_responses"))


SLIM_COLUMNS = (
    "id BIGINT, name STRING, stats ARRAY<STRUCT<amount: BIGINT, metric: STRUCT<id: BIGINT>>>, "
    "learned_by ARRAY<STRUCT<id: BIGINT>>, members ARRAY<STRUCT<entity: STRUCT<id: BIGINT>>>, "
    "cohort STRUCT<id: BIGINT>, varieties ARRAY<STRUCT<entity: STRUCT<id: BIGINT>>>"
)


def catalog_crawl_to_landing(spark: SparkSession, base: str) -> DataFrame:
    """Whole crawl: list, fetch, slim and land every listed document; return what was landed.

    The recorded detail responses are the fetch results.  The manifest is saved next
    to the landed files, and listed resources without a usable document go to the
    pending list that the next run resumes from.
    """
    recorded = crawl_log(spark, base)
    root, collections = job_folder(spark, "crawl", base), tuple(SLIM_SPECS)
    write_json_arrays(catalog.manifest(recorded).select("collection", "name", "url"), f"{root}/manifest", collections)
    land_documents(catalog.listed_documents(recorded), f"{root}/landing", collections)
    write_json_arrays(catalog.pending_resources(recorded), f"{root}/pending", collections)
    landed = read_json_arrays(spark, f"{root}/landing", SLIM_COLUMNS)
    return landed.select("collection", *[c for c in landed.columns if c != "collection"])


def category_documents_crawl(spark: SparkSession, base: str) -> DataFrame:
    """Slim and land the category, metric and cohort documents; return what was landed."""
    documents = catalog.latest_good_documents(read_table(spark, base, "catalog_responses"))
    root = job_folder(spark, "category-landing", base)
    land_documents(documents, root, ("category", "metric", "cohort"))
    return read_json_arrays(spark, root, SLIM_COLUMNS).select("collection", "id", "name", "members")


def recrawl_link_changes(spark: SparkSession, base: str) -> DataFrame:
    """Entity links that the latest fetch of a document added or removed."""
    links = {"tag": "learned_by.url", "category": "members.entity.url", "entity-family": "varieties.entity.url"}
    return catalog.link_changes(crawl_log(spark, base), links)


# Reference SQL (DuckDB) over the recorded responses.
_PAGES_SQL = """
pages AS (
    SELECT collection, url, fetched_at, request_id, body FROM api_responses
    WHERE kind = 'list' AND status = 200 AND json_valid(body)
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
)"""

_MANIFEST_SQL = f"""
{_PAGES_SQL},
items AS (
    SELECT collection, fetched_at, request_id,
           unnest(from_json(json_extract(body, '$.results'), '[{{"name":"VARCHAR","url":"VARCHAR"}}]')) AS item
    FROM pages WHERE json_type(body, '$.results') = 'ARRAY'
),
ranked AS (
    SELECT collection, item.url AS url, item.name AS name,
           row_number() OVER (PARTITION BY collection, item.url ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM items WHERE item.url IS NOT NULL
),
manifest AS (
    SELECT collection, url, name,
           CASE WHEN regexp_full_match(string_split(url, '/')[-2], '[0-9]+')
                THEN TRY_CAST(string_split(url, '/')[-2] AS BIGINT) END AS id
    FROM ranked WHERE rn = 1
)"""

_GOOD_SQL = """
details AS (
    SELECT *, coalesce(status = 200 AND json_valid(body) AND CASE WHEN json_valid(body) THEN
               json_type(body) = 'OBJECT' AND json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) IS NOT NULL
               AND json_type(body, '$.name') = 'VARCHAR' END, false) AS good
    FROM api_responses WHERE kind = 'detail'
)"""

MANIFEST_SQL = f"WITH {_MANIFEST_SQL}\nSELECT collection, url, name, id FROM manifest\n"

COLLECTION_COUNTS_SQL = f"""
WITH {_PAGES_SQL},
adv AS (
    SELECT collection, max(TRY_CAST(json_extract_string(body, '$.count') AS BIGINT)) AS advertised_count,
           count(DISTINCT url) AS pages
    FROM pages GROUP BY collection
),
urls AS (
    SELECT collection, unnest(json_extract_string(body, '$.results[*].url')) AS u
    FROM pages WHERE json_type(body, '$.results') = 'ARRAY'
),
lst AS (SELECT collection, count(DISTINCT u) AS listed FROM urls WHERE u IS NOT NULL GROUP BY collection)
SELECT adv.collection, adv.advertised_count, CAST(coalesce(lst.listed, 0) AS BIGINT) AS listed,
       CAST(adv.pages AS BIGINT) AS pages
FROM adv LEFT JOIN lst ON adv.collection = lst.collection
"""

_LATEST_SQL = f"""
{_GOOD_SQL},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM details WHERE good
),
latest AS (
    SELECT url, collection, CAST(json_extract_string(body, '$.id') AS BIGINT) AS id,
           json_extract_string(body, '$.name') AS name, fetched_at, body
    FROM ranked WHERE rn = 1
)"""

DETAIL_DOCUMENTS_SQL = f"WITH {_LATEST_SQL}\nSELECT url, collection, id, name, fetched_at, body FROM latest\n"

DETAIL_ERRORS_SQL = f"""
WITH {_GOOD_SQL},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, request_id DESC) AS rn,
           count(*) OVER (PARTITION BY url) AS attempts,
           bool_or(good) OVER (PARTITION BY url) AS any_good
    FROM details
)
SELECT url, collection, CAST(attempts AS BIGINT) AS attempts, status AS last_status,
       CASE WHEN status = 200 THEN 'invalid_body' ELSE 'http_error' END AS reason
FROM ranked WHERE rn = 1 AND NOT any_good
"""

PENDING_SQL = f"""
WITH {_MANIFEST_SQL}, {_GOOD_SQL},
per_url AS (SELECT url, bool_or(good) AS any_good FROM details GROUP BY url)
SELECT m.collection, m.url, m.name, per_url.url IS NOT NULL AS tried
FROM manifest m LEFT JOIN per_url ON per_url.url = m.url
WHERE NOT coalesce(per_url.any_good, false)
"""

URL_ID_SEGMENT_SQL = """
SELECT url, CASE WHEN regexp_full_match(string_split(url, '/')[-2], '[0-9]+')
                 THEN TRY_CAST(string_split(url, '/')[-2] AS BIGINT) END AS id
FROM (SELECT DISTINCT url FROM api_responses WHERE kind = 'detail')
"""

URL_ID_REGEX_SQL = """
SELECT url, TRY_CAST(regexp_extract_all(url, '[0-9]+')[2] AS BIGINT) AS id
FROM (SELECT DISTINCT url FROM api_responses WHERE kind = 'detail')
"""

URL_ID_DISAGREEMENTS_SQL = """
WITH ids AS (
    SELECT url,
           CASE WHEN regexp_full_match(string_split(url, '/')[-2], '[0-9]+')
                THEN TRY_CAST(string_split(url, '/')[-2] AS BIGINT) END AS segment_id,
           TRY_CAST(regexp_extract_all(url, '[0-9]+')[2] AS BIGINT) AS regex_id
    FROM (SELECT DISTINCT url FROM api_responses)
)
SELECT url, segment_id, regex_id FROM ids WHERE segment_id IS DISTINCT FROM regex_id
"""

LANDED_COUNTS_SQL = f"""
WITH {_LATEST_SQL}
SELECT collection, CAST(count(*) AS BIGINT) AS documents FROM latest
WHERE collection IN ('entity', 'tag', 'entity-family') GROUP BY collection
"""

MANIFEST_ROUNDTRIP_SQL = f"WITH {_MANIFEST_SQL}\nSELECT collection, name, url FROM manifest\n"
