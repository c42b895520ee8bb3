"""Helpers for building small test tables and comparing results with SQL specifications."""

from __future__ import annotations

import statistics
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from balancete.sources import tables
from balancete.sources.tables import Table
from balancete.specifications import build_specification_sql
from balancete.statements import ASSETS

SOURCE_TABLES = (
    tables.COMPANIES,
    tables.REPORTS,
    tables.LINES,
    tables.INDICATORS,
    tables.FILED_FACTS,
    tables.PAYLOADS,
    tables.CATALOGUE,
    tables.LISTING_PAGES,
    tables.INGEST_REQUESTS,
    tables.API_RESPONSES,
    tables.FILING_RESPONSES,
    tables.CUSTOM_METRICS,
)

FACT_SCHEMA = "id_empresa bigint, tipo_relatorio string, data_inicio date, data_fim date, descricao string, valor double"
NOON = datetime(2024, 5, 6, 12)


def parse_date(text: str | None) -> date | None:
    return text and date.fromisoformat(text)


def _make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        _make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_rows(path: Path, table: Table, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(table.schema, rows), path)


def write_source(
    source_dir: Path, rows_by_table: dict[Table, Iterable[Sequence]]
) -> str:
    """Write all source tables as Parquet and return the directory path. Unspecified tables are empty."""
    for table in SOURCE_TABLES:
        write_rows(
            source_dir / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(source_dir)


def make_store_rows(facts: Iterable[Sequence]) -> dict[Table, list]:
    """Normalize facts into company, report and line rows."""
    report_ids: dict[tuple, int] = {}
    lines = []
    for company, title, start, end, label, value in facts:
        report_id = report_ids.setdefault(
            (company, start, end, title), len(report_ids) + 1
        )
        lines.append((len(lines) + 1, report_id, label, value))
    companies = sorted({key[0] for key in report_ids})
    return {
        tables.COMPANIES: [
            (company, f"Company {company}", None, None, None) for company in companies
        ],
        tables.REPORTS: [
            (report_id, *key, NOON) for key, report_id in report_ids.items()
        ],
        tables.LINES: lines,
    }


def make_filed_value(
    fact_id: int,
    value: float | None,
    filing_date: str = "2022-12-31",
    batch: int = 1,
    company: int = 1,
    title: str = ASSETS,
    code: str | None = "1",
    label: str = "Ativo Total",
    landed_at: datetime = NOON,
) -> tuple:
    """Build a filed fact row with a balance sheet date of 2022-12-31."""
    return (
        fact_id,
        batch,
        landed_at,
        company,
        parse_date(filing_date),
        title,
        None,
        parse_date("2022-12-31"),
        code,
        label,
        value,
    )


def reference_sigma_clip(values: Sequence[float]) -> tuple:
    """Apply brute-force three-sigma clipping and return (input count, retained count, iterations, mean, stddev)."""
    retained, iterations = values, 0
    while True:
        mean, stddev = statistics.mean(retained), statistics.pstdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(retained):
            return len(values), len(retained), iterations, mean, stddev
        retained, iterations = inliers, iterations + 1


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def _stringify_list_columns(table: pa.Table) -> pa.Table:
    """Convert list columns to strings, since Arrow cannot sort or compare lists."""
    columns = [
        (
            pa.array(map(repr, column.to_pylist()))
            if pa.types.is_list(column.type)
            else column
        )
        for column in table
    ]
    return pa.table(columns, table.column_names)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    actual, expected = _stringify_list_columns(actual), _stringify_list_columns(
        expected
    )
    expected = pa.table(
        [column.cast(field.type) for column, field in zip(expected, actual.schema)],
        actual.column_names,
    )
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.num_rows == expected.num_rows
    ), f"found {actual[:20].to_pylist()}, expected {expected[:20].to_pylist()}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if name in float_columns:
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
            )
        else:
            is_equal = pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal | (left.is_null().to_numpy() != right.is_null().to_numpy())
        )[:3]
        assert (
            not mismatches.size
        ), f"{name}: found {actual.take(mismatches).to_pylist()}, not {expected.take(mismatches).to_pylist()}"


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
    assert_same_table(df.toArrow(), _make_arrow_table(schema, expected))


def run_sql(source_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        connection.read_parquet(f"{source_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection.sql(sql)


def fetch_specification_rows(
    source_dir: str, name: str, columns: Sequence[str]
) -> list[tuple]:
    return (
        run_sql(source_dir, build_specification_sql(name)).select(*columns).fetchall()
    )


def assert_matches_specification(df: DataFrame, source_dir: str, name: str) -> None:
    """Assert that the DataFrame has the columns and rows returned by the named SQL specification."""
    assert_same_table(
        df.toArrow(),
        run_sql(source_dir, build_specification_sql(name)).to_arrow_table(),
    )
