"""Parse the regulator's HTML: filing pages link to statements, and each statement page contains one data table."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, transform

from balancete.functions import html
from balancete.functions.dates import parse_period
from balancete.functions.numbers import parse_amount
from balancete.operators.relational import null_safe_join, with_column_evaluated_once
from balancete.operators.store import accepts_period, period_dates
from balancete.sites import DEFAULT_SITES, Sites

# Element ids and column headers of the regulator's pages.
STATEMENT_MENU_ID = "cmbQuadro"
DATA_TABLE_ID = "ctl00_cphPopUp_tbDados"
CODE_HEADER = "Conta"
LABEL_HEADER = "Descrição"

# A filing page's script loads the first statement in a frame. That URL ends in a token required by every link.
_FRAME_URL_PATTERN = re.compile(r"location=[^']*+'([^']*+)'")
_TOKEN_PREFIX = "Versao="


def _parse_statement_links(page: str, base_url: str) -> list[tuple[str, str]]:
    """Return the title and URL of each statement in the menu, keeping the last option for duplicate titles."""
    url_match = _FRAME_URL_PATTERN.search(html.extract_last_script(page))
    if not url_match or _TOKEN_PREFIX not in url_match[1]:
        return []
    token = url_match[1].partition(_TOKEN_PREFIX)[2]
    paths_by_title = dict(html.options(html.clean_markup(page), STATEMENT_MENU_ID))
    return [
        (title, base_url + path.replace(" ", "%20") + token)
        for title, path in paths_by_title.items()
    ]


def _parse_data_table(page: str) -> tuple[list[str], list[list[str]]] | None:
    """Return the data table's headers and rows, or None if either is missing or a row has more cells than headers."""
    sections = html.parse_table_sections(html.clean_markup(page), DATA_TABLE_ID)
    first_by_tag = {section.tag: section for section in reversed(sections)}
    # Use the first row as the header unless both <thead> and <tbody> are present.
    if "thead" in first_by_tag and "tbody" in first_by_tag:
        rows = [first_by_tag["thead"].headings, *first_by_tag["tbody"].rows]
    else:
        rows = [row for section in sections for row in section.rows]
    if len(rows) < 2 or not 0 < max(map(len, rows)) <= len(rows[0]):
        return None
    headers, *data_rows = ([html.text(cell).strip() for cell in row] for row in rows)
    return headers, data_rows


def read_filing_pages(responses: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Parse each page from ``select_page_responses`` into ``links`` (title and URL), with any error in ``fault``."""
    links_schema = "array<struct<title: string, statement_url: string>>"
    pages = html.with_extracted_column(
        responses,
        "links",
        links_schema,
        lambda page: _parse_statement_links(page, sites.regulator),
    )
    fault_sql = (
        "nvl(nullif(outcome, 'ok'), if(array_size(links) > 0, NULL, 'no_links'))"
    )
    return pages.selectExpr(
        "url", "attempt", "fetched_at", f"{fault_sql} AS fault", "links"
    )


def explode_statement_links(
    filing_pages: DataFrame, titles: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per filing and linked statement, optionally filtered to the given ``titles``."""
    links = filing_pages.selectExpr("url AS filing_url", "inline(links)")
    return links if titles is None else links.filter(col("title").isin(*titles))


def read_statement_pages(responses: DataFrame) -> DataFrame:
    """Parse each page from ``select_page_responses`` into text ``headers`` and ``rows``, with any error in ``fault``."""
    pages = html.with_extracted_column(
        responses,
        "grid",
        "struct<headers: array<string>, rows: array<array<string>>>",
        _parse_data_table,
    )
    fault_sql = "nvl(nullif(outcome, 'ok'), if(grid IS NULL, 'no_cells', NULL))"
    return pages.selectExpr(
        "url",
        "attempt",
        "fetched_at",
        "grid.headers",
        "grid.rows",
        f"{fault_sql} AS fault",
    )


def explode_statement_cells(
    statement_pages: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode each page into one row per table cell, retaining ``keep_columns``. Short rows are padded with nulls."""
    rows = statement_pages.selectExpr(
        *keep_columns, "headers", "posexplode(rows) AS (row_pos, cells)"
    )
    return rows.selectExpr("*", "posexplode(headers) AS (col_pos, header)").selectExpr(
        *keep_columns, "row_pos", "col_pos", "header", "get(cells, col_pos) AS cell"
    )


def explode_statement_rows(
    statement_pages: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode each page into its data rows, retaining ``keep_columns`` and padding ``cells`` to match ``headers``."""
    rows = statement_pages.selectExpr(
        *keep_columns, "headers", "posexplode(rows) AS (row_pos, cells)"
    )
    return rows.selectExpr(
        *keep_columns,
        "row_pos",
        "headers",
        "transform(headers, (_, i) -> get(cells, i)) AS cells",
    )


def pivot_statement_sheet(statement_rows: DataFrame) -> DataFrame:
    """The ``statement_sheets`` rows of one statement laid out as on its page, with one column per header."""
    statements = statement_rows.drop("row_pos", "cells").distinct().take(2)
    if len(statements) != 1:
        raise ValueError("a table can be printed for exactly one statement")
    headers = statements[0].headers
    return (
        statement_rows.orderBy("row_pos")
        .selectExpr(*(f"cells[{i}]" for i in range(len(headers))))
        .toDF(*headers)
    )


def with_layout(statement_pages: DataFrame) -> DataFrame:
    """Find each page's label and code column positions (-1 if absent), and parse its other headers as periods."""

    def parse_header(header: Column, position: Column) -> Column:
        return struct(position.alias("col_pos"), parse_period(header).alias("period"))

    def is_amount_column(column: Column) -> Column:
        return ~column.col_pos.isin(col("label_pos"), col("code_pos"))

    with_positions = statement_pages.selectExpr(
        "url AS statement_url",
        "fetched_at AS landed_at",
        "fault",
        "headers",
        "rows",
        f"int(array_position(headers, '{LABEL_HEADER}')) - 1 AS label_pos",
        f"int(array_position(headers, '{CODE_HEADER}')) - 1 AS code_pos",
    )
    amount_columns = F.filter(transform("headers", parse_header), is_amount_column)
    return with_column_evaluated_once(
        with_positions, "amount_columns", amount_columns
    ).drop("headers")


def _explode_numbered_lines(pages_with_layout: DataFrame) -> DataFrame:
    """Explode each page into one row per labelled ``line``, with ``earlier`` counting prior occurrences of its label.

    To avoid a shuffle, occurrences are counted within the page's row by sorting its lines into runs of equal labels.
    """
    lines_sql = "transform(rows, (cells, i) -> struct(get(cells, label_pos) AS label, i AS row_pos, cells))"
    is_duplicate_sql = "line.label <=> get(lines, i - 1).label"
    run_length_sql = "nvl(get(run_starts, i + 1), size(lines)) - start"
    prior_counts_sql = f"flatten(transform(run_starts, (start, i) -> sequence(0, {run_length_sql} - 1)))"
    return (
        pages_with_layout.selectExpr(
            "*",
            f"sort_array(filter({lines_sql}, line -> line.label IS NOT NULL)) AS lines",
        )
        .selectExpr(
            "*",
            f"array_compact(transform(lines, (line, i) -> if({is_duplicate_sql}, NULL, i))) AS run_starts",
        )
        .selectExpr(
            "*", f"inline(arrays_zip(lines, {prior_counts_sql})) AS (line, earlier)"
        )
    )


def _join_links_to_pages(links: DataFrame, pages_with_layout: DataFrame) -> DataFrame:
    # Hint a sort-merge join: pages compress so well that Spark would underestimate their size and broadcast them.
    joined = null_safe_join(
        pages_with_layout.hint("merge"), links, ["statement_url"], "inner"
    )
    return joined.withColumnRenamed("title", "tipo_relatorio")


def extract_statement_facts(
    links: DataFrame, pages_with_layout: DataFrame
) -> DataFrame:
    """Extract one dated amount per link, line and period column.

    The inputs come from ``explode_statement_links`` and ``with_layout``. Duplicate labels on a page are suffixed with
    their number of prior occurrences: ``X``, ``X1``, ``X2``. If a header is not a valid period for the statement, only
    that column is dropped. Extra columns in ``links`` are passed through, so all joins can run before a statement is
    exploded.
    """
    lines = _explode_numbered_lines(_join_links_to_pages(links, pages_with_layout))
    cells = lines.selectExpr("*", "inline(amount_columns)").filter(
        accepts_period(col("period"))
    )
    return cells.select(
        *links.drop("title", "statement_url").columns,
        "tipo_relatorio",
        "line.row_pos",
        "col_pos",
        expr("get(line.cells, code_pos) AS conta"),
        expr("if(earlier = 0, line.label, concat(line.label, earlier)) AS descricao"),
        *period_dates(col("period")),
        parse_amount(expr("get(line.cells, col_pos)")).alias("valor"),
        "landed_at",
    )


def summarize_statement_pages(
    links: DataFrame, pages_with_layout: DataFrame
) -> DataFrame:
    """Summarize the expected outcome of ``extract_statement_facts`` for each linked page, without exploding it.

    ``fault`` is the reason a page cannot be fully extracted. ``first_date`` is the end date of its leftmost valid
    period, or null if the page yields no facts.
    """
    valid_periods = F.filter(col("amount_columns.period"), accepts_period)
    linked_pages = _join_links_to_pages(links, pages_with_layout).withColumn(
        "periods", valid_periods
    )
    return linked_pages.selectExpr(
        "filing_url",
        "statement_url",
        """CASE WHEN fault IS NOT NULL THEN fault
                WHEN label_pos < 0 THEN 'no_labels'
                WHEN size(periods) < size(amount_columns) THEN 'bad_period' END AS fault""",
        "if(exists(rows, cells -> get(cells, label_pos) IS NOT NULL), get(periods, 0).end, NULL) AS first_date",
    )
