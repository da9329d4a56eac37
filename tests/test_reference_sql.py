"""Queries over the raw tables compared with their reference SQL, run by DuckDB."""

from __future__ import annotations

import pytest

from conftest import data_dir
from helpers import duck_rows, rows_of
from pagelake.plans import api, pages
from pagelake.streaming import jobs as streams

PAIRS = {
    "scan_ok_pages": (pages.scan_ok_pages, pages.SCAN_OK_PAGES_SQL, ["crawl_pages"]),
    "fetch_status_by_host": (pages.fetch_status_by_host, pages.FETCH_STATUS_BY_HOST_SQL, ["crawl_pages"]),
    "page_store_ingest": (pages.page_store_ingest, pages.PAGE_STORE_INGEST_SQL, ["crawl_pages"]),
    "page_snapshot_upsert": (pages.page_snapshot_upsert, pages.PAGE_SNAPSHOT_SQL, ["crawl_pages"]),
    "stream_page_snapshot": (streams.stream_page_snapshot, pages.CURRENT_FETCH_PER_URL_SQL, ["crawl_pages"]),
    "stream_fetch_status_hourly": (streams.stream_fetch_status_hourly, pages.FETCH_STATUS_HOURLY_SQL, ["crawl_pages"]),
    "api_response_routing": (api.api_response_routing, api.API_RESPONSE_ROUTING_SQL, ["api_responses"]),
    "api_records_export": (api.api_records_export, api.API_RECORDS_SQL, ["api_responses"]),
    "stream_api_records": (streams.stream_api_records, api.STREAMED_API_RECORDS_SQL, ["api_responses"]),
    "dedup_api_titles": (api.dedup_api_titles, api.FIRST_RECORD_PER_TITLE_SQL, ["api_responses"]),
    "scan_api_records": (api.scan_api_records, api.API_RECORD_FIELDS_SQL, ["api_responses"]),
    "api_field_profile": (api.api_field_profile, api.API_FIELD_PROFILE_SQL, ["api_responses"]),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, scale, name):
    fn, sql, tables = PAIRS[name]
    d = data_dir(scale)
    got = fn(spark, d)
    assert rows_of(got) == duck_rows(sql, d, tables, got.columns)
