"""Build the URLs for the fetcher to download. Spark derives the URLs; the HTTP requests are made elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from balancete.operators.companies import IS_INCOMPLETE
from balancete.operators.filings import (
    LandingZone,
    discover_filings,
    build_index_requests,
)
from balancete.operators.listing import read_listing_pages
from balancete.operators.pages import explode_statement_links
from balancete.operators.relational import union
from balancete.operators.responses import (
    select_lookup_responses,
    select_page_responses,
    find_pending_fetches,
)
from balancete.sites import DEFAULT_SITES, Sites
from balancete.sources.scratch import materialize
from balancete.statements import STATEMENTS


def build_listing_urls(
    listing_pages: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Build company listing URLs for page 1 and up to the highest page count reported by any earlier crawl."""
    first_pages = read_listing_pages(listing_pages.filter("page_number = 1"))
    last_page = first_pages.selectExpr("greatest(max(total_pages), 1)").first()[0]
    pages = listing_pages.sparkSession.range(1, last_page + 1)
    return pages.select(
        sites.listing_url(col("id")).alias("url"), lit("listing").alias("kind")
    )


def build_lookup_urls(
    requests: DataFrame, companies: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Build index URLs for ``resolve_issuers`` rows, plus detail and ticker URLs for incomplete companies."""
    indexes = build_index_requests(requests, sites).selectExpr("url", "'index' AS kind")
    details = companies.filter(IS_INCOMPLETE).select(
        sites.detail_url(col("id_empresa")).alias("url"), lit("detail").alias("kind")
    )
    tickers = companies.filter("ticker IS NOT NULL AND url_imagem IS NULL").select(
        sites.ticker_url(col("ticker")).alias("url"), lit("ticker").alias("kind")
    )
    return union(indexes, details, tickers).distinct()


def find_pending_urls(
    requests: DataFrame, companies: DataFrame, landing_zone: LandingZone
) -> DataFrame:
    """Return the required URLs that have no usable response yet. Fetching them may reveal more URLs."""
    index_requests = build_index_requests(requests, landing_zone.sites)
    discovered = discover_filings(index_requests, landing_zone.indexes(index_requests))
    filings = materialize(
        discovered.selectExpr("filing_url AS url", "'filing' AS kind"), "filings"
    )
    links = explode_statement_links(landing_zone.filing_pages(filings), STATEMENTS)
    statements = links.selectExpr("statement_url AS url", "'statement' AS kind")
    return union(
        find_pending_fetches(
            build_lookup_urls(requests, companies, landing_zone.sites),
            landing_zone.lookups,
            select_lookup_responses(landing_zone.lookups),
        ),
        find_pending_fetches(
            union(filings, statements),
            landing_zone.pages,
            select_page_responses(landing_zone.pages),
        ),
    )
