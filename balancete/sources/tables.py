"""Schemas and keys for every table that the jobs read or write."""

from __future__ import annotations

from dataclasses import dataclass, replace

from balancete.metrics import METRIC_NAMES
from balancete.statements import FILING_ORDER, FACT_KEY, FILING_KEY, PERIOD_KEY


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``schema`` is a DDL string with columns separated by a comma and a space. An upsert replaces rows with the same
    ``key``; if ``precedence`` is set, the row with the highest values in those columns wins regardless of write order.
    A ``landed`` table is delivered by an upstream system and must exist; all others start empty. An ``always_whole``
    table is fully rewritten on every upsert, so its latest version can be read as plain Parquet.

    A table is hash-partitioned on ``bucketed_by``, a column of the table or of its ``parent``. ``ids`` are the columns
    whose maximum value is available without a scan. An upsert never changes a row's parent.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    precedence: tuple[str, ...] = ()
    landed: bool = False
    always_whole: bool = False
    bucketed_by: str | None = None
    parent: Table | None = None
    ids: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(", ")]


def _double_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in names)


TRAILING_MEASURES = (
    *METRIC_NAMES,
    "capital_investido",
    "ebitda",
    "divida_bruta",
    "roic",
    "roe",
    "roa",
    "divida_liquida",
    "margem_ebit",
    "margem_liquida",
    "divida_liquida_ebitda",
)
VIEW_MEASURES = (
    "lucro_liquido",
    "margem_liquida",
    "ebit",
    "margem_ebit",
    "ebitda",
    "margem_ebitda",
    "ativo_total",
    "passivo_circulante",
    "total_emprestimos_e_financiamentos",
    "caixa_e_equivalentes_de_caixa",
    "aplicacoes_financeiras",
    "capital_investido",
    "patrimonio_liquido_consolidado",
    "patrimonio_liquido",
    "divida_bruta",
    "divida_liquida",
    "roic",
    "roe",
)

_FACT_KEY_SCHEMA = "id_empresa bigint, tipo_relatorio string, data_inicio date, data_fim date, descricao string"
_RESPONSE_SCHEMA = (
    "url string, attempt int, status int, fetched_at timestamp_ntz, body binary"
)

# Landing tables, populated by the fetcher, the ingest endpoint, bulk loads and users.
API_RESPONSES = Table(
    "api_responses", _RESPONSE_SCHEMA, ("url", "attempt"), landed=True
)
FILING_RESPONSES = Table(
    "filing_responses", _RESPONSE_SCHEMA, ("url", "attempt"), landed=True
)
LISTING_PAGES = Table(
    "listing_pages",
    "snapshot_id bigint, page_number int, status int, fetched_at timestamp_ntz, body string",
    ("snapshot_id", "page_number"),
    landed=True,
)
INGEST_REQUESTS = Table(
    "ingest_requests",
    "request_id bigint, issuer string, fiscal_year int, statement_title string, requested_at timestamp_ntz",
    ("request_id",),
    landed=True,
)
PAYLOADS = Table(
    "payloads",
    "payload_id bigint, received_at timestamp_ntz, body string",
    ("payload_id",),
    landed=True,
)
FILED_FACTS = Table(
    "filed_facts",
    "fact_id bigint, batch_id bigint, landed_at timestamp_ntz, id_empresa bigint, filing_date date, "
    "tipo_relatorio string, data_inicio date, data_fim date, conta string, descricao string, valor double",
    ("fact_id",),
    landed=True,
    ids=("fact_id", "batch_id"),
)
CUSTOM_METRICS = Table(
    "custom_metrics",
    "definition_id bigint, nome_metrica string, tipo_relatorio string, descricoes array<string>, ajustada boolean",
    ("definition_id",),
    landed=True,
)

# The active issuer listing.
CATALOGUE = Table(
    "catalogue",
    "listing_pos bigint, issuing_company string, code_cvm bigint, trading_name string, segmento string",
    ("listing_pos",),
)

# The statement store.
COMPANIES = Table(
    "empresa",
    "id_empresa bigint, nome_empresa string, ticker string, data_ipo date, url_imagem string",
    ("id_empresa",),
)
REPORTS = Table(
    "relatorio",
    "id_relatorio bigint, id_empresa bigint, data_inicio date, data_fim date, tipo_relatorio string, "
    "ultima_atualizacao timestamp_ntz",
    ("id_relatorio",),
    bucketed_by="id_empresa",
    ids=("id_relatorio",),
)
LINES = Table(
    "dados_relatorio",
    "id_dado bigint, id_relatorio bigint, descricao string, valor double",
    ("id_dado",),
    bucketed_by="id_empresa",
    parent=REPORTS,
    ids=("id_dado", "id_relatorio"),
)
INDICATORS = Table(
    "indicadores",
    f"id_empresa bigint, data_fim date, tempo_analisado int, {_double_columns_ddl(TRAILING_MEASURES)}, "
    "ultima_atualizacao timestamp_ntz",
    ("id_empresa", "data_fim", "tempo_analisado"),
)

# The last loaded version of each filing that a crawl has added to the filed facts.
CRAWLED_FILINGS = Table(
    "crawled_filings",
    f"{FILED_FACTS.schema}, fiscal_year int, row_pos int, col_pos int",
    ("id_empresa", "fiscal_year", "filing_date"),
    bucketed_by="id_empresa",
)

# State of a multi-load run: the steps completed so far, and the route that last refreshed each indicator row.
FINISHED_LOADS = Table(
    "finished_loads", "routes string, n_finished int", ("routes",), always_whole=True
)
INDICATOR_LOADS = Table(
    "indicator_loads",
    "id_empresa bigint, data_fim date, tempo_analisado int, last_load string",
    INDICATORS.key,
)

# The legacy store, in which balance sheets have a start date and companies have surrogate keys.
LEGACY_COMPANIES = Table(
    "legacy_empresa",
    "id_empresa bigint, nome_empresa string",
    COMPANIES.key,
    ids=COMPANIES.key,
)
LEGACY_REPORTS = replace(REPORTS, name="legacy_relatorio")
LEGACY_LINES = replace(LINES, name="legacy_dados_relatorio", parent=LEGACY_REPORTS)

# Tables published for downstream consumers.
FACTS = Table(
    "facts",
    f"{_FACT_KEY_SCHEMA}, valor double, store_version int",
    ("id_empresa",),
    ids=("store_version",),
)
EXPORTED_REPORTS = replace(
    REPORTS, name="export_relatorio", always_whole=True, bucketed_by=None
)
EXPORTED_LINES = replace(
    LINES, name="export_dados_relatorio", always_whole=True, bucketed_by=None
)
PERIOD_VIEW = Table(
    "period_indicators",
    f"id_empresa bigint, nome_empresa string, data_inicio date, data_fim date, {_double_columns_ddl(VIEW_MEASURES)}",
    PERIOD_KEY,
)
CORRECTED_PERIOD_VIEW = replace(PERIOD_VIEW, name="period_indicators_corrected")
LISTING_ENTRIES = Table(
    "listing_entries",
    "snapshot_id bigint, entry_pos bigint, issuing_company string, code_cvm bigint, trading_name string, "
    "segmento string",
    ("snapshot_id", "entry_pos"),
)

# Work queues for the fetcher.
FETCH_REQUESTS = Table("fetch_requests", "url string, kind string", ("url",))
FETCH_BACKLOG = Table(
    "fetch_backlog",
    "kind string, url string, attempts bigint, last_fetched_at timestamp_ntz",
    ("kind", "url"),
)

# Quarantine tables: rejected records and the reason for each rejection.
INGEST_REJECTS = Table(
    "ingest_rejects",
    "stage string, subject string, reason string",
    ("stage", "subject"),
)
UNSERVED_REQUESTS = Table(
    "unserved_requests",
    "request_id bigint, title string, reason string",
    ("request_id", "title"),
)
REJECTED_PAYLOADS = Table(
    "rejected_payloads", f"{PAYLOADS.schema}, verdict string", ("payload_id",)
)
REFUSED_HEADERS = Table(
    "refused_headers",
    "payload_id bigint, tipo_relatorio string, header string",
    ("payload_id",),
)
INCOMPLETE_SNAPSHOTS = Table(
    "incomplete_snapshots",
    "snapshot_id bigint, total_pages int, good_pages bigint, first_bad_page int",
    ("snapshot_id",),
)
REMOVED_REPORTS = Table(
    "removed_relatorio", f"{REPORTS.schema}, reason string", REPORTS.key
)
REMOVED_LINES = Table(
    "removed_dados_relatorio", f"{LINES.schema}, reason string", LINES.key
)

# Tables maintained by the streaming jobs.
LIVE_FACTS = Table(
    "live_facts",
    f"{_FACT_KEY_SCHEMA}, valor double, filing_date date, batch_id bigint, fact_id bigint",
    FACT_KEY,
    precedence=FILING_ORDER,
    bucketed_by="id_empresa",
)
LIVE_INDICATORS = Table(
    "live_indicators",
    f"id_empresa bigint, data_fim date, {_double_columns_ddl(TRAILING_MEASURES)}",
    ("id_empresa",),
)
LIVE_PAYLOAD_FACTS = Table(
    "live_payload_facts",
    f"{_FACT_KEY_SCHEMA}, valor double, payload_id bigint, received_at timestamp_ntz",
    FACT_KEY,
    precedence=("received_at", "payload_id"),
    bucketed_by="id_empresa",
)
LIVE_PAGES = Table(
    "live_pages",
    "url string, earliness bigint, fetched_at timestamp_ntz, fault string, "
    "links array<struct<title:string,statement_url:string>>, headers array<string>, rows array<array<string>>",
    ("url",),
    precedence=("earliness",),
    bucketed_by="url",
)
LIVE_LINKS = Table(
    "live_links",
    "statement_url string, filing_url string",
    ("statement_url", "filing_url"),
    bucketed_by="statement_url",
)
LIVE_STATEMENT_FACTS = Table(
    "live_statement_facts",
    "filing_url string, tipo_relatorio string, row_pos int, col_pos int, conta string, descricao string, "
    "data_inicio date, data_fim date, valor double",
    ("filing_url",),
)
UNREADABLE_PAGES = Table("unreadable_pages", "url string, fault string", ("url",))
RESTATEMENT_ALERTS = Table(
    "restatement_alerts",
    f"{_FACT_KEY_SCHEMA}, first_valor double, latest_valor double, first_filing_date date, latest_filing_date date",
    FACT_KEY,
)
STATEMENT_ARRIVALS = Table(
    "statement_arrivals",
    "id_empresa bigint, filing_date date, batch_id bigint, tipo_relatorio string, landed_at timestamp_ntz",
    (*FILING_KEY, "batch_id", "tipo_relatorio", "landed_at"),
    bucketed_by="id_empresa",
)
FILING_STATUS = Table(
    "filing_status",
    "id_empresa bigint, filing_date date, n_batches bigint, n_required int, first_landed_at timestamp_ntz, "
    "completed_at timestamp_ntz, lag_days int",
    FILING_KEY,
)
FETCH_ATTEMPTS = Table(
    "fetch_attempts",
    "url string, attempt int, kind string, hour_start timestamp_ntz, status int, n_bytes bigint",
    ("url", "attempt"),
    bucketed_by="hour_start",
)
FETCH_HEALTH = Table(
    "fetch_health",
    "kind string, hour_start timestamp_ntz, n_attempts bigint, n_ok bigint, n_throttled bigint, n_timeouts bigint, "
    "n_retries bigint, n_bytes bigint",
    ("kind", "hour_start"),
)
