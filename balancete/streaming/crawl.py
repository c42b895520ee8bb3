"""Streaming jobs for a running crawl: extract facts as pages land and track fetcher health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from balancete.concurrency import meanwhile
from balancete.operators import pages
from balancete.operators.relational import union
from balancete.operators.responses import select_page_responses, filter_by_url_prefix
from balancete.sites import DEFAULT_SITES, Sites
from balancete.sources.scratch import materialize
from balancete.sources.tables import (
    API_RESPONSES,
    FETCH_ATTEMPTS,
    FETCH_HEALTH,
    FILING_RESPONSES,
    LIVE_LINKS,
    LIVE_PAGES,
    LIVE_STATEMENT_FACTS,
    UNREADABLE_PAGES,
)
from balancete.sources.warehouse import Warehouse
from balancete.statements import STATEMENTS
from balancete.streaming.increments import read_table_stream, start


def _parse_pages(responses: DataFrame, sites: Sites) -> DataFrame:
    """Parse filing and statement pages. ``earliness`` is the negated attempt number, so a URL's lowest attempt wins."""
    filing_pages_df = pages.read_filing_pages(
        select_page_responses(filter_by_url_prefix(responses, sites.filing_page)), sites
    )
    statement_pages_df = pages.read_statement_pages(
        select_page_responses(filter_by_url_prefix(responses, sites.statement_page))
    )
    parsed_df = filing_pages_df.unionByName(
        statement_pages_df, allowMissingColumns=True
    )
    return parsed_df.withColumn("earliness", expr("-bigint(attempt)"))


def _update_facts(warehouse: Warehouse, urls_df: DataFrame, sites: Sites) -> None:
    """Recompute the facts of every filing whose page is in ``urls_df`` or has ever linked to one of those URLs."""
    referrers_df = warehouse.read(
        LIVE_LINKS, within=urls_df.selectExpr("url AS statement_url")
    ).selectExpr("filing_url AS url")
    affected_filings_df = materialize(
        union(
            filter_by_url_prefix(urls_df, sites.filing_page), referrers_df
        ).distinct(),
        "touched",
    )
    links_df = materialize(
        pages.explode_statement_links(
            warehouse.read(LIVE_PAGES, within=affected_filings_df), STATEMENTS
        ),
        "links",
    )
    statement_pages_df = warehouse.read(
        LIVE_PAGES, within=links_df.selectExpr("statement_url AS url").distinct()
    )
    facts_df = pages.extract_statement_facts(
        links_df, pages.with_layout(statement_pages_df)
    )
    warehouse.upsert(
        LIVE_STATEMENT_FACTS,
        facts_df,
        clear=affected_filings_df.selectExpr("url AS filing_url"),
    )


def _update_quarantine(warehouse: Warehouse, urls_df: DataFrame) -> None:
    """Sync the quarantine table with the current page for each of the given URLs."""
    warehouse.upsert(
        UNREADABLE_PAGES,
        warehouse.read(LIVE_PAGES, within=urls_df).filter("fault IS NOT NULL"),
        clear=urls_df,
    )


def start_page_extraction(
    warehouse: Warehouse,
    responses: DataFrame,
    interval: str | None = None,
    sites: Sites = DEFAULT_SITES,
) -> StreamingQuery:
    """Start a query that upserts facts into ``live_statement_facts`` once both the statement and filing pages land.

    Each page is parsed once and retained indefinitely in ``live_pages``. A late response with a lower attempt number
    replaces the results of a higher attempt, including those in ``unreadable_pages``.
    """

    def process_batch(batch_df: DataFrame) -> None:
        parsed_df = materialize(_parse_pages(batch_df, sites), "pages")
        with meanwhile(
            warehouse.spark, lambda: warehouse.upsert(LIVE_PAGES, parsed_df)
        ):
            warehouse.upsert(
                LIVE_LINKS, pages.explode_statement_links(parsed_df, STATEMENTS)
            )
        with meanwhile(
            warehouse.spark,
            lambda: _update_quarantine(warehouse, parsed_df.select("url")),
        ):
            _update_facts(warehouse, parsed_df.select("url"), sites)

    return start(warehouse, "page_extraction", responses, process_batch, interval)


def stream_page_extraction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    landing: str | None = None,
    interval: str | None = None,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Run the page extraction stream and return the facts whose statement and filing pages have both landed."""
    warehouse = Warehouse(spark, source, output)
    start_page_extraction(
        warehouse,
        read_table_stream(warehouse, FILING_RESPONSES, landing),
        interval,
        sites,
    ).awaitTermination()
    return warehouse.read(LIVE_STATEMENT_FACTS)


def _aggregate_hourly_health(attempts_df: DataFrame) -> DataFrame:
    return attempts_df.groupBy(*FETCH_HEALTH.key).agg(
        expr("count(*) AS n_attempts"),
        expr("count_if(status = 200) AS n_ok"),
        expr("count_if(status = 429) AS n_throttled"),
        expr("count_if(status IS NULL) AS n_timeouts"),
        expr("count_if(attempt > 1) AS n_retries"),
        expr("sum(n_bytes) AS n_bytes"),
    )


def start_fetch_health(
    warehouse: Warehouse,
    responses: DataFrame,
    interval: str | None = None,
    sites: Sites = DEFAULT_SITES,
) -> StreamingQuery:
    """Start a query that maintains ``fetch_health``: hourly success, retry, throttle and timeout counts by lookup type.

    The hours affected by each micro-batch are recomputed from ``fetch_attempts``, which stores deduplicated attempts.
    """
    attempts_df = responses.select(
        "url",
        "attempt",
        sites.lookup_kind(col("url")).alias("kind"),
        # ``date_trunc`` would convert through the session time zone and shift hours that fall in a daylight saving gap.
        expr(
            "timestampadd(HOUR, hour(fetched_at), CAST(date(fetched_at) AS timestamp_ntz)) AS hour_start"
        ),
        "status",
        expr("bigint(nvl(octet_length(body), 0)) AS n_bytes"),
    )

    def process_batch(batch_df: DataFrame) -> None:
        deduplicated_df = materialize(batch_df.distinct(), "attempts")
        warehouse.upsert(FETCH_ATTEMPTS, deduplicated_df)
        affected_keys_df = deduplicated_df.select(*FETCH_HEALTH.key).distinct()
        warehouse.upsert(
            FETCH_HEALTH,
            _aggregate_hourly_health(
                warehouse.read(FETCH_ATTEMPTS, within=affected_keys_df)
            ),
        )

    return start(warehouse, "fetch_health", attempts_df, process_batch, interval)


def stream_fetch_health(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    landing: str | None = None,
    interval: str | None = None,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """Stream the landed API responses and return hourly fetch health metrics by lookup type."""
    warehouse = Warehouse(spark, source, output)
    start_fetch_health(
        warehouse, read_table_stream(warehouse, API_RESPONSES, landing), interval, sites
    ).awaitTermination()
    return warehouse.read(FETCH_HEALTH)
