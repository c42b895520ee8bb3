"""The company dimension: resolving issuers, registering new companies and backfilling missing attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, upper

from balancete.functions import html
from balancete.functions.dates import parse_day_first
from balancete.functions.documents import parse_json_lenient
from balancete.operators.graph import find_connected_components
from balancete.operators.relational import (
    earliest_per_key,
    null_safe_join,
    left_join_salting_nulls,
    union,
    with_column_evaluated_once,
)
from balancete.operators.responses import select_lookup_responses, filter_by_url_prefix
from balancete.sites import DEFAULT_SITES, Sites

IS_INCOMPLETE = "ticker IS NULL OR data_ipo IS NULL OR url_imagem IS NULL"


def resolve_issuers(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add to each request the code and trading name of the first catalogue entry for its ``issuer``."""
    first_entries = earliest_per_key(
        catalogue.filter("issuing_company IS NOT NULL"),
        ["issuing_company"],
        ["listing_pos"],
    )
    issuers = first_entries.selectExpr(
        "issuing_company AS issuer",
        "code_cvm AS id_empresa",
        "trading_name AS nome_empresa",
    )
    return null_safe_join(requests, issuers, ["issuer"]).withColumn(
        "resolved", col("id_empresa").isNotNull()
    )


def _with_first_catalogue_entry(
    df: DataFrame, catalogue: DataFrame, column_sql: str
) -> DataFrame:
    first_entries = earliest_per_key(
        catalogue.filter("code_cvm IS NOT NULL"), ["code_cvm"], ["listing_pos"]
    )
    return null_safe_join(
        df,
        first_entries.selectExpr("code_cvm AS id_empresa", column_sql),
        ["id_empresa"],
    )


def with_segment(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the ``segmento`` of the company's first catalogue entry, or null."""
    return _with_first_catalogue_entry(df, catalogue, "segmento")


def with_listed_name(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the trading name of the company's first catalogue entry as ``nome_empresa``, or null."""
    return _with_first_catalogue_entry(df, catalogue, "trading_name AS nome_empresa")


def with_details(
    companies: DataFrame, responses: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Add ``found``, ``listed_ticker``, ``listed_ipo`` and ``bad_date`` from the exchange's detail record."""
    detail_responses = select_lookup_responses(
        filter_by_url_prefix(responses, sites.detail)
    )
    details = with_column_evaluated_once(
        detail_responses,
        "detail",
        parse_json_lenient(col("content"), "code: string, dateQuotation: string"),
    )
    with_url = companies.withColumn("url", sites.detail_url(col("id_empresa")))
    joined = with_url.join(details.select("url", "detail"), "url", "left")
    return joined.withColumn(
        "listed_ipo", parse_day_first(col("detail.dateQuotation"))
    ).selectExpr(
        *companies.columns,
        "detail IS NOT NULL AS found",
        "detail.code AS listed_ticker",
        "listed_ipo",
        "detail.dateQuotation IS NOT NULL AND listed_ipo IS NULL AS bad_date",
    )


def extract_logo_urls(responses: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Return the URL of the first image with the logo CSS class on each readable ticker page, or null."""

    def parse_logo_url(page: str) -> str | None:
        attributes, _ = html.find_element(
            html.clean_markup(page), "img", "class", sites.logo_class
        )
        return attributes.get("src")

    pages = select_lookup_responses(
        filter_by_url_prefix(responses, sites.ticker)
    ).filter("outcome = 'ok'")
    logos = html.with_extracted_column(pages, "url_imagem", "string", parse_logo_url)
    return logos.selectExpr(
        f"substr(url, {len(sites.ticker) + 1}) AS ticker", "url_imagem"
    )


def enrich_incomplete_companies(
    companies: DataFrame, responses: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Return the companies missing a ticker, IPO date or logo, backfilled where possible, with an ``outcome``.

    Nothing is backfilled without a detail record (``lookup_failed``). If the IPO date is needed but cannot be parsed,
    the ticker is kept and the logo skipped (``bad_date``). Otherwise the logo is looked up by ticker, including a newly
    backfilled one.
    """
    detailed = with_details(
        companies.filter(IS_INCOMPLETE), responses, sites
    ).selectExpr(
        "id_empresa",
        "nome_empresa",
        "nvl(ticker, listed_ticker) AS ticker",
        "nvl(data_ipo, listed_ipo) AS data_ipo",
        "url_imagem",
        """CASE WHEN NOT found THEN 'lookup_failed'
                WHEN data_ipo IS NULL AND bad_date THEN 'bad_date'
                ELSE 'looked_up' END AS outcome""",
    )
    logos = extract_logo_urls(responses, sites).selectExpr(
        "ticker AS symbol", "url_imagem AS logo"
    )
    with_logo = left_join_salting_nulls(
        detailed.withColumn("symbol", upper("ticker")), logos, "symbol", "id_empresa"
    )
    enriched = with_logo.withColumn(
        "url_imagem", expr("nvl(url_imagem, if(outcome = 'looked_up', logo, NULL))")
    )
    return enriched.drop("symbol", "logo")


def find_missing_companies(
    companies: DataFrame, references: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Build company rows for referenced ids that are not yet stored, taking each name from the first reference."""
    missing = earliest_per_key(references, ["id_empresa"], order_by).join(
        companies, "id_empresa", "left_anti"
    )
    return missing.selectExpr(
        "id_empresa",
        "nome_empresa",
        "string(NULL) AS ticker",
        "date(NULL) AS data_ipo",
        "string(NULL) AS url_imagem",
    )


def flag_name_conflicts(companies: DataFrame, references: DataFrame) -> DataFrame:
    """Flag companies that are referenced under a different name or that share a name with another company."""
    name_bounds = references.groupBy("id_empresa").agg(
        F.min("nome_empresa").alias("least_name"),
        F.max("nome_empresa").alias("greatest_name"),
    )
    name_counts = (
        companies.filter("nome_empresa IS NOT NULL")
        .groupBy("nome_empresa")
        .agg(count("*").alias("bearers"))
    )
    return null_safe_join(
        companies.join(name_bounds, "id_empresa", "left"), name_counts, ["nome_empresa"]
    ).selectExpr(
        *companies.columns,
        "least_name IS NOT NULL AND NOT (least_name <=> nome_empresa AND greatest_name <=> nome_empresa) "
        "AS other_name_seen",
        "nvl(bearers, 0) > 1 AS name_shared",
    )


def resolve_company_identities(catalogue: DataFrame, companies: DataFrame) -> DataFrame:
    """Group company codes that are transitively linked by a shared issuer code or name."""
    listed = catalogue.filter("code_cvm IS NOT NULL").selectExpr(
        "code_cvm AS id_empresa",
        "stack(2, 'issuer', issuing_company, 'name', trading_name) AS (kind, text)",
    )
    aliases = union(
        listed,
        companies.selectExpr("id_empresa", "'name' AS kind", "nome_empresa AS text"),
    )
    components = find_connected_components(
        aliases.filter("text != ''"), "id_empresa", ["kind", "text"]
    )
    company_ids = aliases.select("id_empresa").distinct()
    return company_ids.join(components, "id_empresa", "left").selectExpr(
        "id_empresa",
        "nvl(least_member, id_empresa) AS group_id",
        "nvl(group_size, 1) AS group_size",
    )
