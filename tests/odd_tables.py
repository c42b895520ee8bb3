"""Generate random synthetic source tables with a high proportion of edge cases.

Values are drawn from small sets to force key collisions. Columns that can be null or malformed frequently are.
"""

from __future__ import annotations

import itertools
import json
import math
import random
from datetime import date, datetime, timedelta

from balancete.metrics import (
    STANDARD_METRICS,
    TOTAL_LIABILITIES_AND_EQUITY,
    get_metric_labels,
)
from balancete.sources import tables
from balancete.sources.tables import Table
from balancete.statements import ASSETS, BALANCE_SHEETS, CASH_FLOW, INCOME, LIABILITIES
from tests import documents
from tests.support import NOON

COMPANIES = (-1, 0, 1, 2, 3, 2**40)
TITLES = (ASSETS, LIABILITIES, INCOME, CASH_FLOW, "")
NAMES = ("ALFA", "alfa", "ALFA ", "BETA", "GAMA", 'A,"B"\\', "", None)
YEARS = range(2021, 2025)
PERIOD_ENDS = [
    date(year, month, 1) - timedelta(days=1)
    for year in range(2021, 2026)
    for month in (1, 3, 4, 5, 7, 10)
]
EDGE_CASE_AMOUNTS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, 0.5, 1e9)
EDGE_CASE_LABELS = (
    "",
    "ab",
    "Outros",
    "Outros1",
    "OUTROS",
    "Ativo Total ",
    "ativo total",
    "Depreciacao e amortizacao",
)
ACCOUNT_CODES = (
    None,
    "",
    ".",
    "1",
    "1.",
    "1.1",
    "1.10",
    "1.1.1",
    "1.2.3.4",
    "10",
    "2.1",
    ".1",
)


class EdgeCaseTableGenerator:
    """Generate rows for every source table from a single seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def contents(self) -> dict[Table, list]:
        reports, lines = self._store()
        return {
            tables.COMPANIES: self._companies(),
            tables.REPORTS: reports,
            tables.LINES: lines,
            tables.INDICATORS: [
                (1, end, self._pick(6, 12), *[self._amount()] * 24, None)
                for end in PERIOD_ENDS
            ],
            tables.FILED_FACTS: self._with_copies(self._filed()),
            tables.PAYLOADS: self._with_copies(self._payloads()),
            tables.CATALOGUE: self._catalogue(),
            tables.LISTING_PAGES: self._with_copies(self._listing()),
            tables.INGEST_REQUESTS: self._requests(),
            tables.API_RESPONSES: self._with_copies(self._attempted(self._lookups())),
            tables.FILING_RESPONSES: self._with_copies(self._attempted(self._pages())),
            tables.CUSTOM_METRICS: [
                (
                    1,
                    "receita_liquida",
                    INCOME,
                    [None, *STANDARD_METRICS[0].labels * 2],
                    False,
                ),
                (2, "aplicacoes_financeiras", ASSETS, ["Ativo Total"], True),
                (3, "data_fim", ASSETS, [], True),
                (4, "", INCOME, ["absent", "", "Outros"], self._pick(True, False)),
            ],
        }

    def _pick(self, *choices):
        return self.random.choice(choices)

    def _mostly(self, default, *alternatives):
        return default if self.random.random() < 0.88 else self._pick(*alternatives)

    def _some(self, choices, max_count: int) -> list:
        return self.random.choices(choices, k=self.random.randint(0, max_count))

    def _with_copies(self, rows: list) -> list:
        rows = rows + self.random.sample(rows, len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def _amount(self) -> float | None:
        return self._mostly(float(self.random.randint(-100, 900)), *EDGE_CASE_AMOUNTS)

    def _time(self) -> datetime:
        return datetime(self._pick(2022, 2023, 2025), 12, 31, 23, 59, 59) + timedelta(
            seconds=self._pick(0, 1)
        )

    def _start(self, title: str, end: date, fiscal_start_month: int = 1) -> date | None:
        fiscal_year_start = date(
            end.year - (end.month < fiscal_start_month), fiscal_start_month, 1
        )
        alternative_starts = [
            date(year, month, 1)
            for year in (end.year - 1, end.year)
            for month in (1, 4, 10)
        ]
        return self._mostly(
            None if title in BALANCE_SHEETS else fiscal_year_start,
            None,
            end,
            *alternative_starts,
        )

    def _labels(self, title: str) -> list[str]:
        metrics = (*STANDARD_METRICS, TOTAL_LIABILITIES_AND_EQUITY)
        standard_labels = [
            self._mostly(metric.labels[0], *metric.labels)
            for metric in metrics
            if metric.statement == title
        ]
        return standard_labels + self._some(
            [*EDGE_CASE_LABELS, *get_metric_labels(metrics)], 3
        )

    def _header(self) -> str:
        end = self._pick(*PERIOD_ENDS[10:14])
        return self._mostly(
            f"01/01/{end.year}  a  {end:%d/%m/%Y}",
            f"{end:%d/%m/%Y}",
            "31/02/2023",
            "Conta",
            "",
        )

    def _companies(self) -> list:
        return [
            (
                code,
                self._pick(*NAMES),
                self._pick(*NAMES, None),
                self._pick(None, PERIOD_ENDS[0]),
                self._pick(None, None, ""),
            )
            for code in (*COMPANIES[:-2], *range(10, 30))
        ]

    def _store(self) -> tuple[list, list]:
        reports, lines = [], []
        for company, title, end in itertools.product(COMPANIES, TITLES, PERIOD_ENDS):
            for _ in range(self._mostly(1, 0, 2, 3)):
                start = self._start(title, end, 4 if company == 2 else 1)
                report_id = len(reports) - 5
                reports.append(
                    (
                        report_id,
                        self._mostly(company, None),
                        start,
                        end,
                        self._mostly(title, None),
                        None,
                    )
                )
                lines += [
                    (self._mostly(report_id, None, 10**9), label, self._amount())
                    for label in self._labels(title)
                ]
        lines += [(0, None, 1.0)] * 2
        return reports, [
            (index - 5, *line) for index, line in enumerate(self._with_copies(lines))
        ]

    def _filed(self) -> list:
        facts = []
        for company, title, period_index in itertools.product(
            COMPANIES[:4], TITLES, range(len(PERIOD_ENDS))
        ):
            for end in [
                PERIOD_ENDS[period_index],
                *self._some(
                    PERIOD_ENDS[max(0, period_index - 6) : period_index + 1], 2
                ),
            ]:
                shared_fields = (
                    self._mostly(2, -1, 1, 3),
                    self._time(),
                    company,
                    PERIOD_ENDS[period_index],
                    title,
                    self._start(title, end),
                    end,
                )
                facts += [
                    (*shared_fields, self._pick(*ACCOUNT_CODES), label, self._amount())
                    for label in self._labels(title)
                ]
        return [
            (index - 5, *fact) for index, fact in enumerate(self._with_copies(facts))
        ]

    def _payloads(self) -> list:
        def make_body() -> str:
            data = {
                title: self._mostly(
                    {self._header(): make_amounts() for _ in range(3)},
                    None,
                    {},
                    {"": None},
                )
                for title in self._some(TITLES, 4)
            }
            payload = documents.make_payload(
                self._pick(*COMPANIES, "1", "x", 77), data, self._pick(*NAMES)
            )
            return self._mostly(payload, None, payload[:-1])

        def make_amounts() -> dict:
            return {
                label: self._pick(1, 2.5, None)
                for label in self._some(["Ativo Total", *EDGE_CASE_LABELS], 4)
            }

        return [(payload_id, self._time(), make_body()) for payload_id in range(120)]

    def _catalogue(self) -> list:
        issuers = [*NAMES, *"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
        known_entries = [
            (issuer, code, None, self._mostly("Energia", "", None))
            for issuer, code in zip(NAMES, COMPANIES)
        ]
        random_entries = [
            (
                self._pick(*issuers),
                self._mostly(code // 2, None),
                self._pick(*issuers),
                "",
            )
            for code in range(30)
        ]
        return [
            (position, *entry)
            for position, entry in enumerate(known_entries + random_entries)
        ]

    def _listing(self) -> list:
        def make_entry() -> dict:
            return {
                "codeCVM": self._pick("1", "02", 3, "-1", "", None, "77"),
                "tradingName": self._pick(*NAMES),
            }

        pages = []
        for snapshot_id, page_number in itertools.product(range(12), range(4)):
            body = {
                "page": {"totalPages": self._pick(0, 1, 2, 3, 4, None)},
                "results": [make_entry() for _ in range(page_number)],
            }
            pages.append(
                (
                    snapshot_id,
                    page_number,
                    self._mostly(200, None),
                    NOON,
                    self._mostly(json.dumps(body), None, "{}"),
                )
            )
        return pages

    def _requests(self) -> list:
        return [
            (
                request_id,
                self._pick(*NAMES),
                self._pick(None, *YEARS),
                self._pick(None, *TITLES),
                NOON,
            )
            for request_id in range(40)
        ]

    def _attempted(self, responses: list) -> list:
        return [
            (
                url,
                attempt,
                self._mostly(200, None, 429),
                self._time(),
                self._mostly(body, None, b"", b"\xff", b"[]"),
            )
            for url, _, _, _, body in responses
            for attempt in self._mostly([1], [], [2, 3], [1, 2], [4])
        ]

    def _lookups(self) -> list:
        # Each filing belongs to one index entry, so filings for the same company and year cannot tie.
        filing_ids = (str(index % 60) for index in itertools.count())
        responses = []
        for company, year in itertools.product(COMPANIES, YEARS):
            dates = self._some(
                [None, "x", f"{year}-12-31", *map(str, PERIOD_ENDS[10:14])], 4
            )
            quarterly_filings = [
                (end, self._mostly(next(filing_ids), None)) for end in dates
            ]
            responses.append(
                documents.index(
                    company,
                    year,
                    self._mostly([next(filing_ids)], []),
                    quarterly_filings,
                )
            )
        for company in range(-1, 28):
            detail = {
                "code": self._pick(*NAMES),
                "dateQuotation": self._pick("5/2/2010", "31/02/2010", "", None),
            }
            responses.append(
                documents.make_response(
                    documents.detail_url(company), json.dumps(detail)
                )
            )
        logo_html = '<img class="logo xlarge" src="logo.svg">'
        return responses + [
            documents.make_response(f"https://quotes.example/symbols/{name}", logo_html)
            for name in NAMES[:-1]
        ]

    def _pages(self) -> list:
        def make_table() -> list[list[str]]:
            headers = [
                self._mostly("Conta", "Descrição"),
                self._mostly("Descrição", "Item"),
                self._header(),
                self._header(),
            ]
            rows = [
                [
                    "1",
                    self._pick("Ativo Total", "X", "X1", ""),
                    *self.random.choices(["1.234,5", "-7", "", "(1)"], k=2),
                ]
                for _ in range(5)
            ]
            return [headers, *(self._mostly(row, row[:1], row[:3], []) for row in rows)]

        return [
            page
            for filing_id in range(60)
            for page in documents.make_filing_responses(
                str(filing_id), {title: make_table() for title in TITLES}
            )
        ]
