"""Inputs shared by several queries and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from balancete.operators.companies import resolve_issuers
from balancete.operators.filings import LandingZone
from balancete.operators.listing import parse_catalogue_csv, read_listing_pages
from balancete.operators.store import get_keyed_lines, filter_by_companies
from balancete.operators.trailing import trailing_indicators
from balancete.sites import DEFAULT_SITES, Sites
from balancete.sources.exchange import read_csv
from balancete.sources.scratch import materialize
from balancete.sources.tables import (
    API_RESPONSES,
    CATALOGUE,
    FILING_RESPONSES,
    INGEST_REQUESTS,
    LINES,
    LISTING_PAGES,
    REPORTS,
)
from balancete.sources.warehouse import BucketFilter, Warehouse


def read_store(
    warehouse: Warehouse, companies: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read reports and lines for joining. Given ``companies``, read only their reports and their buckets' lines."""
    if companies is None:
        return warehouse.read(REPORTS), warehouse.read(LINES)
    bucket_filter = BucketFilter(companies.select("id_empresa"))
    # Materializing gives Spark an accurate size, so it can broadcast a small set of reports and avoid shuffling lines.
    reports = materialize(
        filter_by_companies(
            warehouse.read_around(REPORTS, bucket_filter), bucket_filter.values
        ),
        "reports",
    )
    return reports, warehouse.read_around(LINES, bucket_filter)


def read_stored_lines(
    warehouse: Warehouse, companies: DataFrame | None = None
) -> DataFrame:
    """Read the stored lines with their fact keys, optionally filtered by company."""
    return get_keyed_lines(*read_store(warehouse, companies))


def compute_current_indicators(warehouse: Warehouse) -> DataFrame:
    """Compute the TTM indicators from the current contents of the store."""
    return trailing_indicators(read_stored_lines(warehouse))


def read_parsed_listing(warehouse: Warehouse) -> DataFrame:
    """Parse the landed listing pages once and materialize them for reuse by downstream steps."""
    return materialize(
        read_listing_pages(warehouse.read(LISTING_PAGES)), "listing-pages"
    )


def read_catalogue(warehouse: Warehouse, catalogue_csv: str | None = None) -> DataFrame:
    """Read the catalogue from ``catalogue_csv`` if given, otherwise from the warehouse."""
    return (
        parse_catalogue_csv(read_csv(warehouse.spark, catalogue_csv))
        if catalogue_csv
        else warehouse.read(CATALOGUE)
    )


def read_resolved_requests(
    warehouse: Warehouse,
    requests: DataFrame | None = None,
    catalogue_csv: str | None = None,
) -> DataFrame:
    """Resolve the issuers of ``requests`` (default: the landed requests) against ``read_catalogue``."""
    ingest_requests = warehouse.read(INGEST_REQUESTS) if requests is None else requests
    return resolve_issuers(ingest_requests, read_catalogue(warehouse, catalogue_csv))


def read_landed_documents(
    warehouse: Warehouse, sites: Sites = DEFAULT_SITES
) -> LandingZone:
    """Read the responses that the fetcher wrote to the landing zone."""
    return LandingZone(
        warehouse.read(API_RESPONSES), warehouse.read(FILING_RESPONSES), sites
    )
