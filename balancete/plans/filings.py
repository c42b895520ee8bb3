"""Queries for each stage of the crawl, from ingest request to extracted facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import filings, pages
from balancete.operators.relational import union
from balancete.operators.responses import (
    select_lookup_responses,
    select_page_responses,
    filter_by_url_prefix,
)
from balancete.plans.inputs import read_landed_documents, read_resolved_requests
from balancete.sites import DEFAULT_SITES, Sites
from balancete.sources.tables import FILING_RESPONSES
from balancete.sources.warehouse import Warehouse
from balancete.statements import ASSETS, STATEMENTS


def _read_all_filing_pages(warehouse: Warehouse, sites: Sites) -> DataFrame:
    return pages.read_filing_pages(
        select_page_responses(
            filter_by_url_prefix(warehouse.read(FILING_RESPONSES), sites.filing_page)
        ),
        sites,
    )


def _read_all_statement_pages(warehouse: Warehouse, sites: Sites) -> DataFrame:
    return pages.read_statement_pages(
        select_page_responses(
            filter_by_url_prefix(warehouse.read(FILING_RESPONSES), sites.statement_page)
        )
    )


def issuer_resolution(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each request with its issuer's regulator code and trading name, if found in the catalogue."""
    resolved = read_resolved_requests(Warehouse(spark, source, output))
    return resolved.select(
        "request_id", "issuer", "fiscal_year", "id_empresa", "nome_empresa", "resolved"
    )


def landed_responses(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the landed responses to one decoded response per fetched URL."""
    landing_zone = read_landed_documents(Warehouse(spark, source, output))
    columns = ["url", "attempt", "outcome", "content"]
    return union(
        select_lookup_responses(landing_zone.lookups).selectExpr(
            "'api' AS origin", *columns
        ),
        select_page_responses(landing_zone.pages).selectExpr(
            "'filing' AS origin", *columns
        ),
    )


def filing_discovery(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Find the quarterly and annual filing URLs for each requested company and year."""
    warehouse = Warehouse(spark, source, output)
    index_requests = filings.build_index_requests(
        read_resolved_requests(warehouse), sites
    )
    return filings.discover_filings(
        index_requests, read_landed_documents(warehouse, sites).indexes(index_requests)
    )


def filing_selection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Select the filings that an ingest would load: one per requested company, year and date."""
    warehouse = Warehouse(spark, source, output)
    crawl = filings.build_crawl(
        read_resolved_requests(warehouse),
        read_landed_documents(warehouse, sites),
        titles=[ASSETS],
    )
    return filings.select_filings(crawl)


def statement_links(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Return the title and URL of each statement linked from a landed filing page."""
    return pages.explode_statement_links(
        _read_all_filing_pages(Warehouse(spark, source, output), sites)
    )


def statement_cells(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Explode the data table of each landed statement page into text cells with their positions."""
    tables = _read_all_statement_pages(
        Warehouse(spark, source, output), sites
    ).withColumnRenamed("url", "statement_url")
    return pages.explode_statement_cells(tables, ["statement_url"])


def statement_facts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Extract numbered labels, periods and amounts from the six statements of each landed filing."""
    warehouse = Warehouse(spark, source, output)
    links = pages.explode_statement_links(
        _read_all_filing_pages(warehouse, sites), STATEMENTS
    )
    return pages.extract_statement_facts(
        links, pages.with_layout(_read_all_statement_pages(warehouse, sites))
    ).drop("landed_at")
