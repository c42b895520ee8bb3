"""Queries over the company listing and the company table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import companies, listing
from balancete.plans.inputs import read_parsed_listing
from balancete.sites import DEFAULT_SITES, Sites
from balancete.sources.tables import API_RESPONSES, CATALOGUE, COMPANIES
from balancete.sources.warehouse import Warehouse


def listing_completeness(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Check each company listing snapshot for completeness and report its first missing or invalid page."""
    return listing.check_snapshot_completeness(
        read_parsed_listing(Warehouse(spark, source, output))
    )


def catalogue_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Diff the current catalogue against the latest complete listings to find added, removed and renamed companies."""
    warehouse = Warehouse(spark, source, output)
    return listing.diff_catalogue(
        warehouse.read(CATALOGUE),
        listing.get_latest_entries(read_parsed_listing(warehouse)),
    )


def company_details(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Return each stored company's ticker and first quotation date as reported by the exchange."""
    warehouse = Warehouse(spark, source, output)
    return companies.with_details(
        warehouse.read(COMPANIES), warehouse.read(API_RESPONSES), sites
    ).selectExpr(
        "id_empresa",
        "found",
        "listed_ticker AS ticker",
        "listed_ipo AS data_ipo",
        "bad_date",
    )


def logo_urls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Extract the logo URL from each landed ticker page."""
    return companies.extract_logo_urls(
        Warehouse(spark, source, output).read(API_RESPONSES), sites
    )


def company_identity_groups(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Group regulator codes linked by shared issuer codes or names: renamed, successor and same-name companies."""
    warehouse = Warehouse(spark, source, output)
    return companies.resolve_company_identities(
        warehouse.read(CATALOGUE), warehouse.read(COMPANIES)
    )
