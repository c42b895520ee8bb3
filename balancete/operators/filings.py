"""Extract facts for each requested issuer and year from the indexes and pages in the landing zone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    struct,
    transform,
    when,
)

from balancete.functions.dates import parse_date_part
from balancete.functions.documents import parse_json_lenient
from balancete.operators import pages
from balancete.operators.relational import (
    latest_per_key,
    latest_per_key_clustered,
    null_safe_join,
    left_join_salting_nulls,
    union,
    with_column_evaluated_once,
    with_new_ids,
)
from balancete.operators.responses import (
    select_lookup_responses,
    select_page_responses,
    filter_by_url_prefix,
)
from balancete.operators.store import is_balance_sheet
from balancete.sites import DEFAULT_SITES, Sites
from balancete.sources.scratch import materialize
from balancete.statements import (
    ANNUAL,
    ASSETS,
    COMPANY_STATEMENT_KEY,
    FACT_KEY,
    QUARTERLY,
    STATEMENTS,
)

COMPANY_YEAR = ("id_empresa", "fiscal_year")

# Filings are applied in this order, so the comparative column of a later filing restates an earlier figure.
_FILING_ORDER = ("fiscal_year", "filing_date", "col_pos", "row_pos")

_INDEX_FIELDS = "dfp: array<struct<urlSearch: string>>, itr: array<struct<dateTimeReference: string, urlSearch: string>>"

# The reason a request cannot be looked up, or null if it is valid.
REQUEST_ERROR_SQL = "CASE WHEN NOT resolved THEN 'unknown_issuer' WHEN fiscal_year IS NULL THEN 'no_year' END"


@dataclass(frozen=True)
class LandingZone:
    """The fetcher's raw responses and their source sites.

    Each method takes a DataFrame of requested ``url`` values and returns one row per distinct URL: the parsed document,
    or its ``fault``. Only requested documents are parsed.
    """

    lookups: DataFrame
    pages: DataFrame
    sites: Sites = DEFAULT_SITES

    def indexes(self, urls: DataFrame) -> DataFrame:
        return read_indexes(
            select_lookup_responses(
                filter_by_url_prefix(self.lookups, self.sites.index), urls
            )
        )

    def filing_pages(self, urls: DataFrame) -> DataFrame:
        return pages.read_filing_pages(
            self._pages(urls, self.sites.filing_page), self.sites
        )

    def statement_pages(self, urls: DataFrame) -> DataFrame:
        return pages.read_statement_pages(self._pages(urls, self.sites.statement_page))

    def _pages(self, urls: DataFrame, prefix: str) -> DataFrame:
        """Select page responses, scanning only bodies under the prefix unless a requested URL falls outside it."""
        matched = select_page_responses(
            filter_by_url_prefix(self.pages, prefix), filter_by_url_prefix(urls, prefix)
        )
        is_outside_prefix = ~col("url").startswith(prefix)
        if urls.filter(is_outside_prefix).isEmpty():
            return matched
        # A response for a different page type still counts as fetched, but has no content to parse.
        unmatched = select_page_responses(
            self.pages.filter(is_outside_prefix), urls.filter(is_outside_prefix)
        )
        return union(matched, unmatched.withColumn("content", lit(None)))


@dataclass(frozen=True)
class Crawl:
    """The documents reachable from a set of requests, each parsed once."""

    requests: DataFrame
    indexes: DataFrame
    filings: DataFrame
    filing_pages: DataFrame
    links: DataFrame
    statements: DataFrame


def build_index_requests(
    requests: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Build two index URLs per ``resolve_issuers`` company and year, as the annual filing is listed a year later."""
    company_years = (
        requests.filter(f"{REQUEST_ERROR_SQL} IS NULL").select(*COMPANY_YEAR).distinct()
    )
    return company_years.selectExpr(
        "*", "explode(array(0L, 1L)) AS years_later"
    ).withColumn(
        "url", sites.index_url(col("id_empresa"), expr("fiscal_year + years_later"))
    )


def read_indexes(responses: DataFrame) -> DataFrame:
    """Parse each ``select_lookup_responses`` row into an ``annual_url`` and ``quarterly`` entries, or a ``fault``."""

    def to_filing_struct(entry: Column) -> Column:
        date = parse_date_part(entry.dateTimeReference).alias("reference_date")
        return struct(
            lit(QUARTERLY).alias("kind"), date, entry.urlSearch.alias("filing_url")
        )

    return with_column_evaluated_once(
        responses, "index", parse_json_lenient(col("content"), _INDEX_FIELDS)
    ).select(
        "url",
        expr(
            "nvl(nullif(outcome, 'ok'), if(index IS NULL, 'bad_json', NULL)) AS fault"
        ),
        expr("get(index.dfp, 0).urlSearch AS annual_url"),
        coalesce(transform("index.itr", to_filing_struct), array()).alias("quarterly"),
    )


def discover_filings(
    index_requests: DataFrame, indexes: DataFrame, stop_at_invalid: bool = False
) -> DataFrame:
    """List the quarterly and annual filings for each ``build_index_requests`` company-year with both indexes readable.

    A quarterly entry without a date or URL is skipped; with ``stop_at_invalid``, the list is truncated there instead.
    Entries are deduplicated by date, keeping the last.
    """
    valid_indexes = index_requests.join(indexes.filter("fault IS NULL"), "url")
    company_years = valid_indexes.groupBy(*COMPANY_YEAR).agg(
        expr("count(*) AS n_indexes"),
        expr("first(quarterly) FILTER (WHERE years_later = 0) AS quarterly"),
        expr("first(annual_url) FILTER (WHERE years_later = 1) AS annual_url"),
    )
    is_valid = (
        "entry -> entry.reference_date IS NOT NULL AND entry.filing_url IS NOT NULL"
    )
    if stop_at_invalid:
        first_invalid_pos = f"array_position(array_append(transform(quarterly, {is_valid}), false), false)"
        quarterly_sql = f"slice(quarterly, 1, int({first_invalid_pos}) - 1)"
    else:
        quarterly_sql = f"filter(quarterly, {is_valid})"
    annual_sql = f"struct('{ANNUAL}' AS kind, date(NULL) AS reference_date, annual_url AS filing_url)"
    entries = (
        company_years.filter("n_indexes = 2")
        .selectExpr(
            *COMPANY_YEAR,
            f"posexplode(array_append({quarterly_sql}, {annual_sql})) AS (pos, entry)",
        )
        .selectExpr(*COMPANY_YEAR, "pos", "entry.*")
        .filter("filing_url IS NOT NULL")
    )
    return latest_per_key(
        entries, [*COMPANY_YEAR, "kind", "reference_date"], ["pos"]
    ).drop("pos")


def build_crawl(
    requests: DataFrame,
    landing_zone: LandingZone,
    titles: Sequence[str] = STATEMENTS,
    stop_at_invalid: bool = False,
) -> Crawl:
    """Resolve ``resolve_issuers`` rows to statement pages, materializing each stage because several outputs reuse it."""
    requests = materialize(requests, "requests")
    index_requests = build_index_requests(requests, landing_zone.sites)
    indexes = materialize(landing_zone.indexes(index_requests), "indexes")
    filings = materialize(
        discover_filings(index_requests, indexes, stop_at_invalid), "filings"
    )
    filing_pages = materialize(
        landing_zone.filing_pages(filings.selectExpr("filing_url AS url")),
        "filing-pages",
    )
    links = pages.explode_statement_links(filing_pages, titles)
    statements = pages.with_layout(
        landing_zone.statement_pages(links.selectExpr("statement_url AS url"))
    )
    return Crawl(
        requests,
        indexes,
        filings,
        filing_pages,
        links,
        materialize(statements, "statement-pages"),
    )


def _extract_balance_sheet_dates(crawl: Crawl) -> DataFrame:
    """Read each filing's date from the first column of its assets statement, as the index omits annual filing dates."""
    assets = pages.summarize_statement_pages(
        crawl.links.filter(col("title") == ASSETS), crawl.statements
    )
    return assets.selectExpr("filing_url", "first_date AS balance_date")


def _resolve_filing_dates(crawl: Crawl) -> DataFrame:
    """Return every discovered filing with its ``filing_date``, or the ``fault`` that makes it unusable."""
    faults = crawl.filing_pages.selectExpr("url AS filing_url", "fault")
    joined = null_safe_join(
        crawl.filings,
        faults.join(_extract_balance_sheet_dates(crawl), "filing_url", "left"),
        ["filing_url"],
    )
    with_date = joined.withColumn(
        "filing_date", expr(f"if(kind = '{ANNUAL}', balance_date, reference_date)")
    )
    return with_date.withColumn(
        "fault", expr("nvl(fault, if(filing_date IS NULL, 'undated', NULL))")
    )


def select_filings(crawl: Crawl) -> DataFrame:
    """Select one valid filing per company, year and date. An annual filing fully supersedes a quarterly one."""
    valid_filings = (
        _resolve_filing_dates(crawl)
        .filter("fault IS NULL")
        .withColumn("is_annual", col("kind") == ANNUAL)
    )
    return latest_per_key(
        valid_filings, [*COMPANY_YEAR, "filing_date"], ["is_annual"]
    ).select(*COMPANY_YEAR, "filing_date", "kind", "filing_url")


def _extract_filing_facts(filings: DataFrame, crawl: Crawl) -> DataFrame:
    return pages.extract_statement_facts(
        null_safe_join(filings, crawl.links, ["filing_url"], "inner"), crawl.statements
    )


def extract_crawled_facts(crawl: Crawl) -> DataFrame:
    """Extract the selected filings' values, keeping the latest per fact key."""
    values = _extract_filing_facts(select_filings(crawl), crawl).select(
        *FACT_KEY, *_FILING_ORDER, "valor", "landed_at"
    )
    facts = latest_per_key_clustered(
        materialize(values, "crawled-values"),
        COMPANY_STATEMENT_KEY,
        FACT_KEY,
        _FILING_ORDER,
    )
    return facts.drop(*_FILING_ORDER)


def extract_filed_values(crawl: Crawl) -> DataFrame:
    """Extract the selected filings' values without deduplication.

    ``landed_at`` is the later of the filing page and statement page fetch times.
    """
    fetch_times = crawl.filing_pages.selectExpr("url AS filing_url", "fetched_at")
    values = _extract_filing_facts(
        null_safe_join(select_filings(crawl), fetch_times, ["filing_url"]), crawl
    )
    timestamped = values.withColumn("landed_at", greatest("landed_at", "fetched_at"))
    return timestamped.drop("fetched_at", "kind", "filing_url")


def assign_load_batches(
    values: DataFrame, last_batch_id: int, last_fact_id: int
) -> DataFrame:
    """Assign batch and fact ids to ``extract_filed_values`` rows, with one batch per filing in ingestion order."""
    filing_key = [*COMPANY_YEAR, "filing_date"]
    batches = with_new_ids(
        values.select(*filing_key).distinct(),
        filing_key[:1],
        "batch_id",
        last_batch_id,
        filing_key[1:],
    )
    statement_key = ["batch_id", "tipo_relatorio"]
    return with_new_ids(
        null_safe_join(values, batches, filing_key),
        statement_key,
        "fact_id",
        last_fact_id,
        ["col_pos", "row_pos"],
    )


def extract_legacy_crawled_facts(crawl: Crawl) -> DataFrame:
    """Extract facts like ``extract_crawled_facts``, but with legacy rules and keyed by ``issuer``, not company code.

    The annual filing is dated 31 December, and quarterly filings with that date are dropped. A balance sheet period
    starts on 1 January and, if it falls outside the requested year, is extended to the end of its own year.
    """
    issuers = crawl.requests.select("issuer", *COMPANY_YEAR).distinct()
    year_end = "try_to_date(concat(fiscal_year, '-12-31'))"
    filings = (
        crawl.filings.join(issuers, list(COMPANY_YEAR))
        .filter(f"kind = '{ANNUAL}' OR reference_date != {year_end}")
        .withColumn("filing_date", expr(f"nvl(reference_date, {year_end})"))
    )
    should_extend = is_balance_sheet() & expr("year(data_fim) != fiscal_year")
    facts = _extract_filing_facts(filings, crawl).withColumns(
        {
            "data_inicio": expr("nvl(data_inicio, trunc(data_fim, 'year'))"),
            "data_fim": when(
                should_extend, expr("make_date(year(data_fim), 12, 31)")
            ).otherwise(col("data_fim")),
        }
    )
    key = ["issuer", *FACT_KEY[1:]]
    return latest_per_key(facts, key, _FILING_ORDER).select(*key, "valor", "landed_at")


def find_crawl_rejects(crawl: Crawl) -> DataFrame:
    """Return the ``stage``, ``subject`` and first ``reason`` of each fully or partly rejected request or document."""
    statements = pages.summarize_statement_pages(crawl.links, crawl.statements)
    validation_results = union(
        crawl.requests.selectExpr(
            "'request' AS stage",
            "string(request_id) AS subject",
            f"{REQUEST_ERROR_SQL} AS reason",
        ),
        crawl.indexes.selectExpr(
            "'index' AS stage", "url AS subject", "fault AS reason"
        ),
        _resolve_filing_dates(crawl).selectExpr(
            "'filing' AS stage", "filing_url AS subject", "fault AS reason"
        ),
        statements.selectExpr(
            "'statement' AS stage", "statement_url AS subject", "fault AS reason"
        ),
    )
    return validation_results.filter("reason IS NOT NULL").distinct()


def list_validated_subjects(crawl: Crawl) -> DataFrame:
    """Return the ``stage`` and ``subject`` of everything that ``find_crawl_rejects`` validates, rejected or not."""
    return union(
        crawl.requests.selectExpr(
            "'request' AS stage", "string(request_id) AS subject"
        ),
        crawl.indexes.selectExpr("'index' AS stage", "url AS subject"),
        crawl.filing_pages.selectExpr("'filing' AS stage", "url AS subject"),
        crawl.statements.selectExpr("'statement' AS stage", "statement_url AS subject"),
    )


def extract_annual_statements(
    requests: DataFrame, landing_zone: LandingZone
) -> DataFrame:
    """Return the page's ``headers`` and ``rows``, or a failure ``reason``, per ``resolve_issuers`` row and title.

    Uses the first annual filing in the index of the requested year itself. A request without a
    ``statement_title`` expands to all six statements.
    """

    def join_documents(
        targets: DataFrame, documents: DataFrame, stage: str
    ) -> DataFrame:
        joined = left_join_salting_nulls(targets, documents, "url", "request_id")
        return joined.withColumn(
            "reason", expr(f"nvl(reason, concat('{stage}_', fault))")
        ).drop("fault")

    def select_next_url(
        targets: DataFrame, url_sql: str, missing_reason: str
    ) -> DataFrame:
        with_url = targets.selectExpr(
            "request_id", "id_empresa", "title", "reason", f"{url_sql} AS url"
        )
        validated = with_url.withColumn(
            "reason", expr(f"nvl(reason, if(url IS NULL, '{missing_reason}', NULL))")
        )
        return materialize(validated, "routes")

    titles = when(col("statement_title").isNull(), lit(list(STATEMENTS))).otherwise(
        array("statement_title")
    )
    index_url = landing_zone.sites.index_url(col("id_empresa"), col("fiscal_year"))
    targets = requests.select(
        "*", explode(titles).alias("title"), expr(f"{REQUEST_ERROR_SQL} AS reason")
    )
    targets = targets.withColumn("url", when(col("reason").isNull(), index_url))
    targets = select_next_url(
        join_documents(targets, landing_zone.indexes(targets), "index"),
        "annual_url",
        "no_annual_filing",
    )
    link_sql = "get(filter(links, link -> link.title = title), 0).statement_url"
    targets = select_next_url(
        join_documents(targets, landing_zone.filing_pages(targets), "filing"),
        link_sql,
        "title_not_offered",
    )
    return join_documents(targets, landing_zone.statement_pages(targets), "statement")
