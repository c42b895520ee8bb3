"""Jobs that build URL lists for the fetcher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators.fetching import (
    find_pending_urls,
    build_listing_urls,
    build_lookup_urls,
)
from balancete.plans.inputs import read_landed_documents, read_resolved_requests
from balancete.sites import DEFAULT_SITES, Sites
from balancete.sources.tables import (
    COMPANIES,
    FETCH_BACKLOG,
    FETCH_REQUESTS,
    LISTING_PAGES,
)
from balancete.sources.warehouse import Warehouse


def fetch_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Write the seed URLs for a crawl: listing pages, filing indexes, company details and ticker pages."""
    warehouse = Warehouse(spark, source, output)
    lookup_urls = build_lookup_urls(
        read_resolved_requests(warehouse), warehouse.read(COMPANIES), sites
    )
    warehouse.replace(
        FETCH_REQUESTS,
        lookup_urls.unionByName(
            build_listing_urls(warehouse.read(LISTING_PAGES), sites)
        ),
    )
    return warehouse.read(FETCH_REQUESTS)


def fetch_backlog(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Write the pending URLs needed to resume an interrupted or partially failed crawl."""
    warehouse = Warehouse(spark, source, output)
    pending_urls = find_pending_urls(
        read_resolved_requests(warehouse),
        warehouse.read(COMPANIES),
        read_landed_documents(warehouse, sites),
    )
    warehouse.replace(FETCH_BACKLOG, pending_urls)
    return warehouse.read(FETCH_BACKLOG)
