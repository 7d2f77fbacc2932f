"""Every job that has reference SQL gives the same bag of rows as DuckDB running it."""

from __future__ import annotations

import pytest

from docmart.plans import crawl, drift, ingest, load, marts, reports, warehouse
from helpers import assert_same

CASES = [
    (marts.mart_category_gaps, marts.CATEGORY_GAPS_SQL),
    (marts.mart_tag_gaps, marts.TAG_GAPS_SQL),
    (marts.mart_metric_totals, marts.METRIC_TOTALS_SQL),
    (marts.mart_dense_matrix, marts.DENSE_MATRIX_SQL),
    (marts.top10_category_gaps, marts.TOP10_CATEGORY_GAPS_SQL),
    (marts.top10_tag_gaps, marts.TOP10_TAG_GAPS_SQL),
    (marts.top10_metric_totals, marts.TOP10_METRIC_TOTALS_SQL),
    (marts.top10_dense_matrix, marts.TOP10_DENSE_MATRIX_SQL),
    (load.staged_id_name_extract, load.STAGED_ID_NAME_SQL),
    (load.staged_insert_filter, load.STAGED_INSERTS_SQL),
    (load.not_null_quarantine, load.NOT_NULL_QUARANTINE_SQL),
    (load.load_dimension_tables, load.DIMENSION_ROWS_SQL),
    (load.merge_dimension_latest, load.LATEST_DIMENSION_SQL),
    (load.staged_new_entities, load.NEW_ENTITIES_SQL),
    (load.staging_file_lineage, load.FILE_LINEAGE_SQL),
    (load.duplicate_staged_rows, load.DUPLICATE_STAGED_SQL),
    (load.family_variety_summary, load.FAMILY_VARIETY_SQL),
    (reports.orphan_bridge_keys, reports.ORPHAN_KEYS_SQL),
    (reports.duplicate_bridge_pairs, reports.DUPLICATE_PAIRS_SQL),
    (reports.dedupe_bridge_rows, reports.DEDUPED_BRIDGES_SQL),
    (reports.dimension_name_conflicts, reports.NAME_CONFLICTS_SQL),
    (reports.entity_profile, reports.ENTITY_PROFILE_SQL),
    (reports.tag_coverage_by_cohort, reports.TAG_COVERAGE_SQL),
    (reports.category_metric_average, reports.CATEGORY_METRIC_AVERAGE_SQL),
    (reports.heavy_hitter_tags, reports.HEAVY_HITTERS_SQL),
    (crawl.crawl_listing_manifest, crawl.MANIFEST_SQL),
    (crawl.collection_count_check, crawl.COLLECTION_COUNTS_SQL),
    (crawl.fetch_detail_documents, crawl.DETAIL_DOCUMENTS_SQL),
    (crawl.detail_fetch_errors, crawl.DETAIL_ERRORS_SQL),
    (crawl.resume_pending_fetches, crawl.PENDING_SQL),
    (crawl.url_id_segment_job, crawl.URL_ID_SEGMENT_SQL),
    (crawl.url_id_regex_job, crawl.URL_ID_REGEX_SQL),
    (crawl.url_id_disagreements, crawl.URL_ID_DISAGREEMENTS_SQL),
    (crawl.land_slim_json_arrays, crawl.LANDED_COUNTS_SQL),
    (crawl.manifest_roundtrip, crawl.MANIFEST_ROUNDTRIP_SQL),
    (ingest.route_landing_files, ingest.ROUTES_SQL),
    (ingest.landing_array_elements, ingest.ARRAY_ELEMENTS_SQL),
    (ingest.quarantine_bad_landing_files, ingest.BAD_FILES_SQL),
    (ingest.ignored_file_overwrites, ingest.OVERWRITES_SQL),
    (drift.catalog_storage_drift, drift.STORAGE_DRIFT_SQL),
    (warehouse.publish_layered_views, marts.TAG_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, job, sql):
    assert_same(job(spark, small), small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
