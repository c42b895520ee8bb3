"""Test parsing of landed HTML. All pages, including the malformed ones, are synthetic."""

import html
import random

import pytest

from balancete.operators import pages
from balancete.operators.companies import extract_logo_urls
from balancete.operators.responses import select_lookup_responses, select_page_responses
from balancete.plans.filings import statement_facts
from balancete.sources.tables import API_RESPONSES, FILING_RESPONSES
from balancete.statements import ASSETS, CASH_FLOW, INCOME
from tests.documents import make_filing_responses, make_response
from tests.support import assert_rows, parse_date, make_df, write_source

TABLE_OPEN_TAG = '<table id="ctl00_cphPopUp_tbDados">'


def landed(spark, bodies):
    return select_page_responses(
        make_df(
            spark,
            FILING_RESPONSES.schema,
            [make_response(url, body) for url, body in bodies.items()],
        )
    )


def parse_tables(spark, bodies):
    parsed_pages = pages.read_statement_pages(landed(spark, bodies)).collect()
    return {page.url: page.fault or [page.headers, *page.rows] for page in parsed_pages}


def test_selects_first_success_for_lookups_and_first_attempt_for_pages(spark):
    responses_df = make_df(
        spark,
        API_RESPONSES.schema,
        [
            make_response("retried", "busy", 1, 429),
            make_response("retried", "second", 2),
            make_response("retried", "second", 2),
            make_response("retried", "third", 3),
            make_response("too late", None, 1, None),
            make_response("too late", "fourth", 4),
            make_response("blank", "", 1),
            make_response("blank", "repaired", 2),
            make_response("latin", "ação".encode("latin-1")),
        ],
    )
    columns = ["url", "attempt", "outcome", "content"]
    invalid_rows = [("blank", 1, "empty", None), ("latin", 1, "bad_encoding", None)]
    assert_rows(
        select_lookup_responses(responses_df).select(columns),
        [
            ("retried", 2, "ok", "second"),
            ("too late", None, "failed", None),
            *invalid_rows,
        ],
    )
    assert_rows(
        select_page_responses(responses_df).select(columns),
        [("retried", 1, "ok", "busy"), ("too late", 1, "empty", None), *invalid_rows],
    )
    urls_df = make_df(
        spark, "url string", [("too late",), ("absent",), ("absent",), (None,)]
    )
    assert_rows(
        select_lookup_responses(responses_df, urls_df).select("url", "outcome"),
        [("too late", "failed"), ("absent", "not_landed")],
    )


def test_parses_table_layout_variants(spark):
    rows_html = "<tr><td>h</td></tr><tr><td>x</td></tr>"
    bodies = {
        "sections": f"{TABLE_OPEN_TAG}<thead><tr><th>h</th></tr></thead><tbody><tr><td>x</td></tr></tbody><tfoot><tr><td>sum",
        "body only": f"{TABLE_OPEN_TAG}<tbody>{rows_html}</tbody></table>",
        "among others": f'<table data-id="ctl00_cphPopUp_tbDados"><tr><td>no</td></tr></table>{TABLE_OPEN_TAG}{rows_html}</table>'
        f"{TABLE_OPEN_TAG}<tr><td>no</td></tr></table>",
        "upper case": "<TABLE title='a > b' ID=ctl00_cphPopUp_tbDados><TR><TD>h</TD></TR><TR><TD>x</TD></TR></TABLE>",
        "no end tags": f"{TABLE_OPEN_TAG}<tr><td>h<tr><td>x",
        "hidden": f"<!-- {TABLE_OPEN_TAG} --><script>'{TABLE_OPEN_TAG}<!--'</script>{TABLE_OPEN_TAG}<!-- <tr><td>no</td></tr> -->{rows_html}</table>",
        "nested": f"{TABLE_OPEN_TAG}<tr><td><table><tr><td>h</td></tr></table></td></tr><tr><td>x</td></tr></table>",
    }
    assert parse_tables(spark, bodies) == dict.fromkeys(bodies, [["h"], ["x"]])


def test_deeply_nested_tables_are_flattened_into_the_parent_cell(spark):
    nested = "<table><tr><td>" * 50 + "7" + "</td></tr></table>" * 50
    body = f"{TABLE_OPEN_TAG}<tr><td>a<td>b<tr><td>{nested}</td><td>x</td></tr><tr><td>y<td>z</table><tr><td>outside"
    assert parse_tables(spark, {"deep": body}) == {
        "deep": [["a", "b"], ["7", "x"], ["y", "z"]]
    }


def test_character_references_are_decoded_as_in_html5(spark, tmp_path):
    decoded_labels = {
        "Servi&#231os": "Serviços",
        "e&sol;ou &AMP; &#150;": "e/ou & \N{EN DASH}",
        "Descri&ccedil;&atilde;o &#1114112;": "Descrição \N{REPLACEMENT CHARACTER}",
        f"&#{'0' * 5000}231;&#{'9' * 5000};": "ç\N{REPLACEMENT CHARACTER}",
        "&amp;lt; &unknown;": "&lt; &unknown;",
    }
    amounts = ["1.234,50&nbsp", "1&period;234&comma;50"]
    rows = [
        ["Descrição", "31/12/2023", "31/12/2022"],
        *[[label, *amounts] for label in decoded_labels],
    ]
    facts_df = statement_facts(
        spark,
        write_source(
            tmp_path, {FILING_RESPONSES: make_filing_responses("1", {ASSETS: rows})}
        ),
    )
    assert_rows(
        facts_df.select("descricao", "valor"),
        [(label, 1234.5) for label in decoded_labels.values()] * 2,
    )


def test_pages_without_usable_cells_are_flagged(spark):
    bodies = {
        "no table": "<p>Erro</p>",
        "other id": '<table id="CTL00_CPHPOPUP_TBDADOS"><tr><td>h</td></tr><tr><td>x</td></tr></table>',
        "empty table": f"{TABLE_OPEN_TAG}</table>",
        "headers only": f"{TABLE_OPEN_TAG}<tr><td>h</td></tr></table>",
        "overlong row": f"{TABLE_OPEN_TAG}<tr><td>h</td></tr><tr><td>x</td></tr><tr><td>y</td><td>z</td></tr></table>",
        "head without body": f"{TABLE_OPEN_TAG}<thead><tr><th>h</th></tr></thead><tr><td>x</td></tr></table>",
    }
    assert parse_tables(spark, bodies) == dict.fromkeys(bodies, "no_cells")


def test_random_tables_round_trip_through_html(spark):
    rng = random.Random(3)

    def generate_text():
        tokens = [
            "a",
            "ç",
            "😀",
            " ",
            "\xa0",
            "<",
            ">",
            "&",
            "&amp;",
            '"',
            "'",
            "<td>",
            "-->",
            "\n",
            "$1",
            "\\",
        ]
        return "".join(rng.choices(tokens, k=rng.randrange(6))).strip()

    def render_cell(cell):
        escaped = rng.choice(
            [html.escape(cell), "".join(f"&#{ord(character)};" for character in cell)]
        )
        return rng.choice(
            ["<td>{}</td>", "<TD class='v' title=\"a>b\">&nbsp; <b>{}</b> </TD >"]
        ).format(escaped)

    tables = {
        str(page): [
            [generate_text() for _ in range(3)] for _ in range(rng.randrange(2, 6))
        ]
        for page in range(200)
    }
    tables["long"] = [[generate_text() for _ in range(3)] for _ in range(20_000)]
    bodies = {
        url: TABLE_OPEN_TAG
        + "\n".join(f"<tr>{''.join(map(render_cell, row))}</tr>" for row in rows)
        + "</table>"
        for url, rows in tables.items()
    }
    assert parse_tables(spark, bodies) == tables


def test_extracts_statement_links(spark):
    menu = """<select id="other"><option value="no">No</option></select><SELECT ID='cmbQuadro'>
        <option value="first?v=">A</option><option>No value</option><!-- <option value="no">No</option> -->
        <OPTION selected VALUE='s?q=Balan&ccedil;o b&amp;v='> B&nbsp;</OPTION><option value=last?v=>A</select>"""
    script = "<script>frames[0].location='s?q=1&Versao=2&Doc=9'; other.location='Versao=3';</script>"
    bodies = {
        "good": f"<script>top.location='x?Versao=0';</script>{menu}{script}<!-- <script>old()</script> -->",
        "token not in last script": f"{menu}{script}<script>track()</script>",
        "no token": f"{menu}<script>location='s?q=1'; x='Versao=2'</script>",
        "no menu": script,
    }
    assert_rows(
        pages.explode_statement_links(pages.read_filing_pages(landed(spark, bodies))),
        [
            ("good", "A", "https://filings.example/last?v=2&Doc=9"),
            ("good", " B\xa0", "https://filings.example/s?q=Balanço%20b&v=2&Doc=9"),
        ],
    )


def test_logo_is_the_first_image_with_an_exact_class_match(spark):
    bodies = {
        "A": '<img class="logo" src="no"><img class="logo xlarge ad" src="no">'
        '<img class="logo xlarge" src="a?x=1&amp;y">',
        "B": "<!-- <img class='logo xlarge' src='no'> --><IMG data-src='no' alt=' src=no' SRC=b CLASS='logo xlarge'/>",
        "C": '<img class="logo xlarge"><img class="logo xlarge" src="no">',
        "E": '<img class="logo&#32;xlarge" src="e&sol;&#231?a=1&copy=2&AMP;b&notes&lt">',
        "d": '<img class="LOGO XLARGE" src="no">',
    }
    responses = [
        make_response(f"https://quotes.example/symbols/{ticker}", body)
        for ticker, body in bodies.items()
    ]
    logos_df = extract_logo_urls(make_df(spark, API_RESPONSES.schema, responses))
    assert_rows(
        logos_df,
        [
            ("A", "a?x=1&y"),
            ("B", "b"),
            ("C", None),
            ("E", "e/ç?a=1&copy=2&b&notes<"),
            ("d", None),
        ],
    )


def test_fact_extraction_suffixes_duplicate_labels_and_drops_only_invalid_columns(
    spark, tmp_path
):
    statements = {
        ASSETS: [
            ["Conta", "Descrição", "31/12/2023"],
            *[[f"1.{row}", "X", str(row)] for row in range(11)],
            ["9"],
        ],
        INCOME: [
            ["Descrição", "31/12/2023", "01/01/2023  a  31/12/2023"],
            ["Y", "1", "1.234,50"],
            ["Z"],
        ],
        CASH_FLOW: [["Conta", "Item", "01/01/2023  a  31/12/2023"], ["6", "Y", "1"]],
        "Notas": [["Descrição", "01/01/2023  a  31/12/2023"], ["Y", "1"]],
    }
    facts_df = statement_facts(
        spark,
        write_source(
            tmp_path, {FILING_RESPONSES: make_filing_responses("1", statements)}
        ),
    )
    start = parse_date("2023-01-01")
    end = parse_date("2023-12-31")
    assert_rows(
        facts_df.drop("filing_url"),
        [
            *[
                (ASSETS, row, 2, f"1.{row}", f"X{row or ''}", None, end, row)
                for row in range(11)
            ],
            (INCOME, 0, 2, None, "Y", start, end, 1234.5),
            (INCOME, 1, 2, None, "Z", start, end, 0),
        ],
    )


def test_pivot_preserves_wide_statement_headers_and_rejects_multiple_statements(spark):
    headers = ["Conta", "", "", *map(str, range(1200))]
    schema = "title string, headers array<string>, rows array<array<string>>"
    statements_df = make_df(
        spark, schema, [(title, headers, [headers, ["1"]]) for title in "AB"]
    )
    sheets_df = pages.explode_statement_rows(statements_df, ["title"])
    pivoted_df = pages.pivot_statement_sheet(sheets_df.filter("title = 'A'"))
    assert pivoted_df.columns == headers and list(map(list, pivoted_df.collect())) == [
        headers,
        ["1"] + [None] * 1202,
    ]
    with pytest.raises(ValueError, match="one statement"):
        pages.pivot_statement_sheet(sheets_df)
