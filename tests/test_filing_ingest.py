"""Test filing ingestion with a small synthetic crawl that covers each failure mode once."""

import pytest
from balancete.jobs.fetching import fetch_backlog
from balancete.sources import tables
from balancete.statements import ASSETS, CASH_FLOW, INCOME, LIABILITIES, VALUE_ADDED
from tests.documents import (
    make_filing_responses,
    filing_page,
    filing_url,
    index,
    index_url,
    make_response,
    statement_url,
)
from tests.support import NOON, assert_rows, parse_date, make_store_rows, write_source

FIRST_QUARTER = "01/01/2023  a  31/03/2023"
STORE_TABLES = (tables.COMPANIES, tables.REPORTS, tables.LINES)


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    quarterly = [
        ("2023-03-31", "superseded"),
        ("2023-03-31", "march"),
        ("2023-12-31", "december"),
        ("2023-05-31", None),
        ("2023-06-30", "june"),
        ("2023-09-30", "lost"),
        ("2023-10-31", "error page"),
    ]
    api_responses = [
        index(1, 2023, quarterly=quarterly),
        index(1, 2024, annual=["annual", "ignored"]),
        index(2, 2023, quarterly=[("2023-03-31", "beta march")]),
        index(2, 2024, annual=["no assets"]),
        index(3, 2023, quarterly=[("2023-03-31", "march")]),
        make_response(index_url(3, 2024), '{"dfp": ['),
    ]
    filing_responses = [
        *make_filing_responses(
            "march",
            {
                ASSETS: [
                    ["Descrição", "31/03/2023", "30/09/2022"],
                    ["Total", "10", "9"],
                ],
                INCOME: [["Descrição", FIRST_QUARTER, "2022"], ["Receita", "1", "2"]],
                CASH_FLOW: [["Item", FIRST_QUARTER], ["Caixa", "3"]],
                LIABILITIES: [["Descrição", "31/03/2023"]],
            },
        ),
        *make_filing_responses(
            "december", {INCOME: [["Descrição", FIRST_QUARTER], ["Replaced", "4"]]}
        ),
        *make_filing_responses(
            "june", {INCOME: [["Descrição", FIRST_QUARTER], ["Receita", "5"]]}
        ),
        *make_filing_responses(
            "annual",
            {
                ASSETS: [
                    ["Conta", "Descrição", "31/12/2023"],
                    ["1", "Total", "1.200"],
                    ["2", "Total"],
                ]
            },
        ),
        *make_filing_responses(
            "beta march", {ASSETS: [["Descrição", "31/03/2023"], ["Total", "7"]]}
        ),
        filing_page("no assets", [VALUE_ADDED]),
        make_response(filing_url("error page"), "<h1>Erro</h1>", status=500),
    ]
    requests = [
        ("ALFA", 2023),
        ("ALFA", 2023),
        ("BETA", 2023),
        ("GAMA", 2023),
        ("alfa", 2023),
        ("ALFA", None),
        ("ALFA", 2024),
    ]
    issuers = [("ALFA", 1), ("ALFA", 9), ("BETA", 2), ("GAMA", 3)]
    stored_facts = [
        (1, ASSETS, None, parse_date("2023-03-31"), label, 99.0)
        for label in ("Total", "Omitted")
    ]
    rows_by_table = {
        tables.INGEST_REQUESTS: [
            (request_id, *request, ASSETS, NOON)
            for request_id, request in enumerate(requests)
        ],
        tables.CATALOGUE: [
            (pos, issuer, code, f"{issuer} S.A.", None)
            for pos, (issuer, code) in enumerate(issuers)
        ],
        tables.API_RESPONSES: api_responses * 2,
        tables.FILING_RESPONSES: filing_responses * 2,
    }
    return write_source(
        tmp_path_factory.mktemp("crawl"), rows_by_table | make_store_rows(stored_facts)
    )


def test_backlog_includes_missing_responses_and_excludes_unparseable_ones(spark, crawl):
    assert_rows(
        fetch_backlog(spark, crawl).filter("kind != 'detail'"),
        [
            ("index", index_url(1, 2025), 0, None),
            ("filing", filing_url("lost"), 0, None),
            ("statement", statement_url("no assets", VALUE_ADDED), 0, None),
        ],
    )
