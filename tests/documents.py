"""Test data builders for raw landing documents. All companies, URLs and figures are synthetic."""

from __future__ import annotations

import base64
import json
from collections.abc import Sequence

from tests.support import NOON


def make_response(
    url: str, body: str | bytes | None, attempt: int = 1, status: int | None = 200
) -> tuple:
    return url, attempt, status, NOON, body.encode() if isinstance(body, str) else body


def _encode_url(base_url: str, params: dict) -> str:
    return (
        base_url
        + base64.b64encode(json.dumps(params, separators=(",", ":")).encode()).decode()
    )


def index_url(company: int, year: int) -> str:
    params = {"codeCVM": company, "language": "pt-br", "status": True, "year": year}
    return _encode_url("https://exchange.example/reports/", params)


def detail_url(company: int) -> str:
    return _encode_url(
        "https://exchange.example/detail/",
        {"codeCVM": str(company), "language": "pt-br"},
    )


def filing_url(document_id: str) -> str:
    return f"https://filings.example/filing?Doc={document_id}"


def statement_url(document_id: str, title: str) -> str:
    return f"https://filings.example/statement?Quadro={title.replace(' ', '%20')}&Versao=1&Doc={document_id}"


def index(
    company: int, year: int, annual: Sequence[str] = (), quarterly: Sequence[tuple] = ()
) -> tuple:
    """Build an index response. Each quarterly entry is ``(date, document_id)``, and either value may be missing."""
    entries = [
        {
            "dateTimeReference": date and f"{date}T00:00:00",
            "urlSearch": document_id and filing_url(document_id),
        }
        for date, document_id in quarterly
    ]
    body = {
        "dfp": [{"urlSearch": filing_url(document_id)} for document_id in annual],
        "itr": entries,
    }
    return make_response(index_url(company, year), json.dumps(body))


def filing_page(document_id: str, titles: Sequence[str], attempt: int = 1) -> tuple:
    options = "".join(
        f'<option value="statement?Quadro={title}&amp;Versao=">{title}</option>'
        for title in titles
    )
    script = f"<script>frames[0].location='statement?Quadro=1&Versao=1&Doc={document_id}';</script>"
    return make_response(
        filing_url(document_id),
        f'<select id="cmbQuadro">{options}</select>{script}',
        attempt,
    )


def statement_page(
    document_id: str, title: str, rows: Sequence[Sequence[str]], attempt: int = 1
) -> tuple:
    rows_html = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return make_response(
        statement_url(document_id, title),
        f'<table id="ctl00_cphPopUp_tbDados">{rows_html}</table>',
        attempt,
    )


def make_filing_responses(
    document_id: str, statements: dict[str, Sequence[Sequence[str]]]
) -> list[tuple]:
    """A filing page and one statement page per title."""
    pages = [
        statement_page(document_id, title, rows) for title, rows in statements.items()
    ]
    return [filing_page(document_id, list(statements)), *pages]


def make_payload(code: object, data: object, name: object = "ALFA") -> str:
    return json.dumps({"company_name": name, "code_cvm": code, "data": data})


def make_listing_snapshot(snapshot_id: int, entries: Sequence[tuple]) -> tuple:
    """Build a complete single-page listing snapshot from ``(code, issuer, name)`` entries."""
    results = [
        {"codeCVM": str(code), "issuingCompany": issuer, "tradingName": name}
        for code, issuer, name in entries
    ]
    return (
        snapshot_id,
        1,
        200,
        NOON,
        json.dumps({"page": {"totalPages": 1}, "results": results}),
    )
